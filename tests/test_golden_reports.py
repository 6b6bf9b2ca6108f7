"""Reports on deliveries, payments and table copies over a few made-up rows,
with the expected rows written by hand."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from ledgerline.plans import applications as A
from ledgerline.plans import payments as P

HEADER = "payment_id,customer_id,installment,due_date,paid_at,amount,channel,note"
MON, TUE, SAT = date(2024, 1, 15), date(2024, 1, 16), date(2024, 1, 20)


def record(payment, customer, amount):
    return f"{payment},{customer},1,2024-01-01,2024-01-01 10:00:00,{amount},pix,"


# file id, partner, logical date, arrival, lines
DELIVERIES = [
    (1, "p1", MON, datetime(2024, 1, 16, 1, 0), [HEADER, record(1, 7, "10.00")]),
    (2, "p1", MON, datetime(2024, 1, 16, 5, 30), [HEADER, record(1, 7, "12.50"), record(2, 7, "0.25"), "", "3,cut"]),
    (3, "p1", TUE, datetime(2024, 1, 17, 2, 0), [HEADER, record(4, 7, '"1,50"'), record(5, 8, "-3")]),
    (4, "p2", SAT, datetime(2024, 1, 21, 0, 0), [HEADER, record(4, 9, "5.00")]),
]


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("landed"))
    files = [(i, p, d, f"landing/{p}/{d}/payments.csv", at, 1) for i, p, d, at, _ in DELIVERIES]
    lines = [(i, n, text) for i, *_, content in DELIVERIES for n, text in enumerate(content, 1)]
    spark.createDataFrame(files, "file_id BIGINT, partner_code STRING, logical_date DATE, path STRING, "
                                 "arrived_at TIMESTAMP, size_bytes BIGINT").write.parquet(f"{root}/payment_files.parquet")
    spark.createDataFrame(lines, "file_id BIGINT, line_no INT, line STRING").write.parquet(f"{root}/payment_lines.parquet")
    return root


def rows(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns or df.columns).collect())


def test_late_and_repeated_deliveries(spark, landed):
    # The wait for a Monday's file ends on Tuesday at 02:00; an arrival at that moment is in time.
    assert rows(P.late_payment_arrivals(spark, landed), "file_id", "hours_late") == [(2, 3.5)]
    assert rows(P.redelivered_payment_files(spark, landed), "path", "deliveries", "current_file_id") == \
        [("landing/p1/2024-01-15/payments.csv", 2, 2)]


def test_days_without_a_file(spark, landed):
    missing = rows(P.missing_payment_files(spark, landed))
    assert missing == [("p1", date(2024, 1, d), name) for d, name in
                       [(17, "Wednesday"), (18, "Thursday"), (19, "Friday"), (20, "Saturday")]] + \
        [("p2", date(2024, 1, d), name) for d, name in
         [(15, "Monday"), (16, "Tuesday"), (17, "Wednesday"), (18, "Thursday"), (19, "Friday")]]


def test_payments_on_several_lines(spark, landed):
    # Earlier and weekend deliveries count too.
    assert rows(P.duplicate_payments(spark, landed), "payment_id", "occurrences", "files", "amounts") == \
        [("1", 2, 2, 2), ("4", 2, 2, 2)]


def test_daily_totals_of_customers(spark, landed):
    got = {(r.customer_id, r.logical_date): (r.payments, None if r.amount_total is None else float(r.amount_total))
           for r in P.customer_daily_payments(spark, landed).collect()}
    assert got[("7", MON)] == (2, 12.75) and got[("8", TUE)] == (1, -3.0)
    assert got[("7", TUE)][0] == 1 and not got[("7", TUE)][1] and len(got) == 3


def test_route_summary_and_audit(spark, landed):
    assert rows(P.daily_route_summary(spark, landed)) == [
        (MON, "Monday", "load", 1, 1, 4), (TUE, "Tuesday", "load", 1, 1, 2), (SAT, "Saturday", "archive", 1, 1, 1)]
    assert rows(P.payment_load_audit(spark, landed)) == [(2, "p1", MON, 4, 2, 1, 1), (3, "p1", TUE, 2, 2, 0, 0)]


def test_partner_reports(spark, landed):
    assert rows(P.partner_delivery_report(spark, landed)) == [
        ("p1", 3, 2, 1, 1, 4, 2, 0, 6, 0), ("p2", 1, 1, 0, 0, 5, 0, 1, 0, 1)]
    # Columns: payments, plain, negative, comma, empty, other amounts.
    assert rows(P.payment_amount_profile(spark, landed)) == [
        (MON, "p1", 2, 2, 0, 0, 0, 0), (TUE, "p1", 2, 1, 1, 1, 0, 0)]
    assert rows(P.payment_rejected_lines_by_partner(spark, landed)) == [("p1", MON, 1)]


@pytest.fixture(scope="module")
def copies(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("copies"))
    row = lambda i, gender="F", income=1.0, job="A": (i, gender, "Y", "Y", income, "W", -1, job)
    local = [row(5009000), row(5009000), row(5009000, job=None), row(5009001, " "), row(None), row(5009003)]
    remote = [row(5009000), row(5009001, "M", 2.0), row(5009002)]
    for name, content in (("local", local), ("remote", remote)):
        spark.createDataFrame(content, "id BIGINT, code_gender STRING, flag_own_car STRING, flag_own_realty STRING, "
                                       "amt_income_total DOUBLE, name_income_type STRING, days_birth BIGINT, "
                                       "occupation_type STRING").write.parquet(f"{root}/application_{name}.parquet")
    return root


def test_ids_that_are_no_keys(spark, copies):
    found = {tuple(r) for r in A.application_key_issues(spark, copies).select("side", "id", "rows", "distinct_rows").collect()}
    assert found == {("local", 5009000, 3, 2), ("local", None, 1, 1)}


def test_nulls_and_blanks_by_column(spark, copies):
    found = {(r.side, r.column_name): (r.rows, r.nulls, r.blanks) for r in A.application_null_profile(spark, copies).collect()}
    assert len(found) == 16
    assert {k: v for k, v in found.items() if v[1] or v[2]} == {
        ("local", "id"): (6, 1, 0), ("local", "code_gender"): (6, 0, 1), ("local", "occupation_type"): (6, 1, 0)}


def test_differences_by_column(spark, copies):
    found = {r.column_name: (r.differing_pairs, r.null_mismatches) for r in A.divergence_by_column(spark, copies).collect()}
    assert {k: v for k, v in found.items() if v != (0, 0)} == {
        "code_gender": (1, 0), "amt_income_total": (1, 0), "occupation_type": (1, 1)}


def test_first_findings(spark, copies):
    assert [(r.rank, r.tipo_inconsistencia, r.id_registro) for r in A.findings_preview(spark, copies).orderBy("rank").collect()] == [
        (1, "AUSENTE_GCP", 5009003), (2, "AUSENTE_LOCAL", 5009002),
        (3, "DIVERGENCIA_VALORES", 5009000), (4, "DIVERGENCIA_VALORES", 5009001)]
