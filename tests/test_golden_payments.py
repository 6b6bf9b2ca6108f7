"""Hand-sized routing case: six daily files, weekday and weekend."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest

from ledgerline.plans import payments as P

HEADER = "payment_id,customer_id,installment,due_date,paid_at,amount,channel,note"
REC = "{},100,1,2024-01-01,2024-01-01 10:00:00,12.50,pix,"

FILES = {
    date(2024, 1, 15): [HEADER, REC.format(1), REC.format(2), REC.format(3)],
    date(2024, 1, 12): [HEADER, REC.format(4), REC.format(5), ""],
    date(2024, 1, 16): [HEADER],
    date(2024, 1, 17): [],
    date(2024, 1, 13): [HEADER, REC.format(6), REC.format(7), REC.format(8)],
    date(2024, 1, 14): [HEADER, REC.format(9), '10,100,1,2024-01-01,x,"12,50",pix,"a, ""quoted"" note"',
                        "11,short,line"],
}


@pytest.fixture(scope="module")
def inputs(spark):
    files, lines = [], []
    for i, (d, content) in enumerate(FILES.items(), start=1):
        path = f"landing/p1/{d.isoformat()}/payments_d-1.csv"
        arrived = datetime.combine(d + timedelta(days=1), datetime.min.time()) + timedelta(minutes=30)
        files.append((i, "p1", d, path, arrived, sum(len(x) + 1 for x in content)))
        lines += [(i, n, text) for n, text in enumerate(content, start=1)]
    f = spark.createDataFrame(files, "file_id BIGINT, partner_code STRING, logical_date DATE, path STRING, "
                                     "arrived_at TIMESTAMP, size_bytes BIGINT")
    l_ = spark.createDataFrame(lines, "file_id BIGINT, line_no INT, line STRING")
    return f, l_


def test_manifest(inputs):
    files, lines = inputs
    got = {r.logical_date: (r.weekday_name, r.route, r.record_count, r.archive_name)
           for r in P.manifest(files, lines).collect()}
    assert got == {
        date(2024, 1, 15): ("Monday", "load", 3, None),
        date(2024, 1, 12): ("Friday", "load", 3, None),
        date(2024, 1, 16): ("Tuesday", "load", 0, None),
        date(2024, 1, 17): ("Wednesday", "load", 0, None),
        date(2024, 1, 13): ("Saturday", "archive", 3, "payments_d-1_20240113.csv"),
        date(2024, 1, 14): ("Sunday", "archive", 3, "payments_d-1_20240114.csv"),
    }


def test_load_and_archive_outputs(spark, inputs, tmp_path):
    files, lines = inputs
    out = str(tmp_path / "out")
    P.route_payments(files, lines, out)
    loaded = P.read_load(spark, out).collect()
    assert sorted(r.payment_id for r in loaded) == ["1", "2", "3", "4", "5"]
    archived = P.read_archive(spark, out).collect()
    assert {r.archive_name for r in archived} == {"payments_d-1_20240113.csv", "payments_d-1_20240114.csv"}
    assert len(archived) == 8  # every physical line, headers included
    # Running the same dates again replaces them instead of adding rows.
    P.route_payments(files, lines, out)
    assert P.read_load(spark, out).count() == 5
    assert P.read_archive(spark, out).count() == 8


def test_quoted_fields_and_bad_lines(spark, inputs):
    files, lines = inputs
    classified = P.classify_lines(lines)
    counts = {(r.file_id, r.line_no): r.n_fields for r in classified.collect()}
    assert counts[(6, 3)] == 8 and counts[(6, 4)] == 3
    parsed = P.parsed_records(P.classified_lines(files, lines)) \
        .where("file_id = 6 AND line_no = 3").collect()[0]
    assert parsed.amount == "12,50" and parsed.note == 'a, "quoted" note' and parsed.paid_at == "x"


def test_redelivery_replaces_the_earlier_file(spark, inputs):
    files, lines = inputs
    redelivered = spark.createDataFrame(
        [(99, "p1", date(2024, 1, 15), "landing/p1/2024-01-15/payments_d-1.csv",
          datetime(2024, 1, 17, 9, 0), 10)], files.schema)
    new_lines = spark.createDataFrame([(99, 1, HEADER), (99, 2, REC.format(42))], lines.schema)
    loaded = P.weekday_records(files.unionByName(redelivered), lines.unionByName(new_lines)) \
        .where("logical_date = '2024-01-15'").collect()
    assert [r.payment_id for r in loaded] == ["42"]


def test_rerun_with_an_empty_redelivery_empties_the_date(spark, inputs, tmp_path):
    files, lines = inputs
    out = str(tmp_path / "out")
    P.route_payments(files, lines, out)
    assert P.read_load(spark, out).where("logical_date = '2024-01-15'").count() == 3
    empty = spark.createDataFrame(
        [(98, "p1", date(2024, 1, 15), "landing/p1/2024-01-15/payments_d-1.csv",
          datetime(2024, 1, 18, 9, 0), len(HEADER) + 1)], files.schema)
    header_only = spark.createDataFrame([(98, 1, HEADER)], lines.schema)
    P.route_payments(files.unionByName(empty), lines.unionByName(header_only), out)
    assert P.read_load(spark, out).where("logical_date = '2024-01-15'").count() == 0
    # Other dates are rewritten with the same rows, not doubled.
    assert P.read_load(spark, out).count() == 2


def test_numbered_lines_from_delivered_files(spark, tmp_path):
    from ledgerline.sources.lines import scan_lines, scan_numbered_lines
    folder = tmp_path / "landing"
    folder.mkdir()
    (folder / "a.csv").write_bytes(b"h\r\n1\r\n\r\n2\r\n")
    (folder / "b.csv").write_bytes(b"")
    (folder / "c.csv").write_bytes(b"h\nlast-without-newline")
    got = sorted((r.file_path.rsplit("/", 1)[-1], r.line_no, r.line)
                 for r in scan_numbered_lines(spark, str(folder)).collect())
    assert got == [("a.csv", 1, "h\r"), ("a.csv", 2, "1\r"), ("a.csv", 3, "\r"), ("a.csv", 4, "2\r"),
                   ("c.csv", 1, "h"), ("c.csv", 2, "last-without-newline")]
    assert scan_lines(spark, str(folder / "a.csv")).count() == 4


def test_deliveries_from_a_landing_folder(spark, tmp_path):
    import os
    landing = tmp_path / "landing"
    monday = landing / "p7" / "2024-01-15"
    saturday = landing / "p7" / "2024-01-13"
    monday.mkdir(parents=True)
    saturday.mkdir(parents=True)
    monday_text = "\n".join([HEADER, REC.format(1), REC.format(2)]) + "\n"
    saturday_text = "\n".join([HEADER, REC.format(3)]) + "\n"
    (monday / "payments_d-1.csv").write_text(monday_text)
    (saturday / "payments_d-1.csv").write_text(saturday_text)
    os.utime(monday / "payments_d-1.csv", (1705370000, 1705370000))
    files, lines = P.deliveries_from_landing(spark, str(landing))
    got = {(r.partner_code, r.logical_date, r.path, r.size_bytes) for r in files.collect()}
    assert got == {("p7", date(2024, 1, 15), "landing/p7/2024-01-15/payments_d-1.csv", len(monday_text)),
                   ("p7", date(2024, 1, 13), "landing/p7/2024-01-13/payments_d-1.csv", len(saturday_text))}
    manifest = {r.logical_date: (r.route, r.record_count, r.archive_name) for r in P.manifest(files, lines).collect()}
    assert manifest == {date(2024, 1, 15): ("load", 2, None),
                        date(2024, 1, 13): ("archive", 1, "payments_d-1_20240113.csv")}
    assert sorted(r.payment_id for r in P.weekday_records(files, lines).collect()) == ["1", "2"]
