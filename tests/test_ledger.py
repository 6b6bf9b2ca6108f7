"""The ledger, its curve and the restatements against plain Python over the
loaded rows, and JSON types against Python's own parser."""

from __future__ import annotations

import json
import os
import re
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from ledgerline.plans import drift, ledger, payments
from ledgerline.sources.tables import TABLE_SCHEMAS

FOLDERS = ["sf0.001", "odd"]


def typed(row):
    """The typed row, or None for a rejected one."""
    digits = lambda text, most: None if text is None else int(text) if re.fullmatch("[0-9]+", text) and int(text) < most else 1 / 0
    try:
        amount = row.amount
        if amount is not None:
            assert re.fullmatch(r"-?[0-9]+([.,][0-9]{1,2})?", amount)
            amount = Decimal(amount.replace(",", "."))
            assert abs(amount) < 10 ** 16
        for text, pattern in ((row.due_date, r"\d{4}-\d\d-\d\d"), (row.paid_at, r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d")):
            assert text is None or re.fullmatch(pattern, text, re.ASCII)
        assert row.payment_id is not None
        return (digits(row.payment_id, 1 << 63), digits(row.customer_id, 1 << 63), digits(row.installment, 1 << 31),
                row.due_date and date.fromisoformat(row.due_date), row.paid_at and datetime.fromisoformat(row.paid_at),
                amount, (row.channel or "").strip().lower() or None, row.note,
                row.partner_code, row.logical_date, row.file_id, row.line_no)
    except (AssertionError, ValueError, ZeroDivisionError):
        return None


@pytest.mark.parametrize("folder", FOLDERS)
def test_ledger_and_curve(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    files, _ = payments.load_inputs(spark, root)
    arrived = {r.file_id: r.arrived_at for r in files.collect()}
    loaded = payments.load_weekday_payments(spark, root).collect()
    last = {}
    for row in sorted(loaded, key=lambda r: (r.logical_date, arrived[r.file_id], r.file_id, r.line_no)):
        value = typed(row)
        if value:
            last[value[0]] = value
    book = ledger.payment_ledger(spark, root)
    got = {r.payment_id: tuple(r) for r in book.collect()}
    assert len(got) == book.count() and got == last

    curve = defaultdict(lambda: [0, Decimal(0)])
    for v in last.values():
        if v[3] and v[4]:
            day = curve[v[3].replace(day=1), (v[4].date() - v[3]).days]
            day[0] += 1
            day[1] += v[5] or 0
    months = Counter()
    for (month, _), (n, _) in curve.items():
        months[month] += n
    for r in ledger.collection_by_day(book).collect():
        before = [v for (m, d), v in curve.items() if m == r.due_month and d <= r.days_late]
        assert [r.payments, r.amount] == curve[r.due_month, r.days_late]
        assert (r.payments_so_far, r.amount_so_far) == (sum(n for n, _ in before), sum(a for _, a in before))
        assert r.share_so_far == pytest.approx(r.payments_so_far / months[r.due_month])


def test_rejected_payments_name_their_faults(spark, tmp_path):
    header = "payment_id,customer_id,installment,due_date,paid_at,amount,channel,note"
    lines = [header, '1,2,3,2024-01-05,2024-01-04 10:00:00,"12,50", Pix ,x', "007,2,,,,,,", "7,2,,,,5.1,,",
             ",2,3,2024-02-30,2024-01-04,1.234,a,b"]
    files = spark.createDataFrame([(1, "p", date(2024, 1, 1), "a/b.csv", datetime(2024, 1, 2), 9)], TABLE_SCHEMAS["payment_files"])
    rows = spark.createDataFrame([(1, i, x) for i, x in enumerate(lines, 1)], TABLE_SCHEMAS["payment_lines"])
    ledger.write_ledger(files, rows, str(tmp_path))
    book = {r.payment_id: (r.amount, r.channel, r.line_no) for r in spark.read.parquet(f"{tmp_path}/ledger").collect()}
    assert book == {1: (Decimal("12.50"), "pix", 2), 7: (Decimal("5.10"), None, 4)}
    rejected = ledger.read_rejected_payments(spark, str(tmp_path)).collect()
    assert [(r.line_no, r.amount, r.faults) for r in rejected] == [(5, "1.234", ["payment_id", "due_date", "paid_at", "amount"])]


@pytest.mark.parametrize("folder", FOLDERS)
def test_restatements_replay_the_deliveries(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    files, lines = payments.load_inputs(spark, root)
    per_file = defaultdict(list)
    every = payments.parsed_records(payments.classified_lines(files, lines))
    for r in every.select("file_id", "amount").collect():
        per_file[r.file_id].append(r.amount)
    deliveries = sorted(files.collect(), key=lambda f: (f.arrived_at, f.file_id))
    expected = {}
    for logical, day in {(f.logical_date, f.arrived_at.date()) for f in deliveries if f.logical_date.weekday() < 5}:
        current = {f.path: f for f in deliveries if f.arrived_at.date() <= day}
        held = [f for f in current.values() if f.logical_date == logical]
        amounts = [a for f in held for a in per_file[f.file_id]]
        plain = [Decimal(a) for a in amounts if a and re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", a)]
        expected[logical, day] = (len(held), len(amounts), pytest.approx(float(sum(plain))) if plain else None)
    got = {(r.logical_date, r.known_on): tuple(r)[2:] for r in ledger.payment_restatements(spark, root).collect()}
    assert got == expected


def walk(value, path):
    kind = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}.get(type(value), "number")
    yield path, kind
    for key, inner in value.items() if isinstance(value, dict) else []:
        yield from walk(inner, f"{path}.{key}")
    for inner in value if isinstance(value, list) else []:
        yield from walk(inner, f"{path}[]")


def expected_types(rows):
    responses, occurrences = Counter(), Counter()
    for fetched, body in {r.response_id: (r.fetched_at, r.body) for r in rows if r.status_code == 200}.values():
        try:
            found = Counter(walk(json.loads(body), "$"))
        except ValueError:
            found = Counter([("$", "invalid")])
        for (path, kind), n in found.items():
            key = fetched.date().replace(day=1), path, kind
            responses[key] += 1
            occurrences[key] += n
    return {k: (n, occurrences[k]) for k, n in responses.items()}


@pytest.mark.parametrize("folder", FOLDERS)
def test_field_types_equal_those_of_a_json_parser(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    got = {tuple(r)[:3]: tuple(r)[3:] for r in drift.response_schema_drift(spark, root).collect()}
    assert got == expected_types(drift.load_responses(spark, root).collect())


def test_field_types_of_odd_bodies(spark):
    bodies = ['{"a":"7","A":7,"b":{"c":[null,true,{}]}}', '{"a":1} more', "1,2", "", " 5 ", '{"a":', "[]", '"x"']
    start = datetime(2024, 1, 31, 23)
    rows = spark.createDataFrame([(i, start + timedelta(hours=i), "/users", 200, b) for i, b in enumerate(bodies)]
                                 + [(0, start, "/users", 200, bodies[0]), (99, start, "/users", 500, "{}")],
                                 TABLE_SCHEMAS["user_responses"])
    assert {tuple(r)[:3]: tuple(r)[3:] for r in drift.field_types(rows).collect()} == expected_types(rows.collect())
    assert drift.field_types(rows.limit(0)).count() == 0
