"""Delimited exports, findings for SQL users, and a payment stream that reads
each delivery's lines once."""

from __future__ import annotations

from datetime import date, datetime

from ledgerline.plans import applications
from ledgerline.sinks.store import TableStore
from ledgerline.sources.tables import TABLE_SCHEMAS
from ledgerline.streaming import payments as stream

HEADER = "id,code_gender,flag_own_car,flag_own_realty,amt_income_total,name_income_type,days_birth,occupation_type"


def write_exports(folder, local, remote):
    for name, sep, lines in (("local", ";", local), ("remote", ",", remote)):
        (folder / f"application_{name}.csv").write_text("\n".join([HEADER.replace(",", sep), *lines]) + "\n", encoding="utf-8")


def test_exports_are_loaded_and_reconciled(spark, tmp_path):
    write_exports(tmp_path, [
        '5008804;F;Y;N;112950.5;"say ""a; b""\nnext";-1;NA', "5008805;M;;N;1;x;-2;", "5008806;M;Y;N;1;x;-2;y;", "5008807;M", "x;F;Y;N;1;x;-1;y"],
        ['5008804,M,Y,N,112950.5,"a, b",-1,"null"', "5008809,M,Y,N,1,x,-2,y"])
    store = TableStore(spark, str(tmp_path / "tables"))
    summary = applications.validate_exports(spark, str(tmp_path), store.root)
    assert {tuple(r) for r in summary.collect()} == {("DIVERGENCIA_VALORES", 1), ("AUSENTE_GCP", 1), ("AUSENTE_LOCAL", 1)}
    loaded = {tuple(r) for r in store.read("application_local").collect()}
    assert loaded == {(5008804, "F", "Y", "N", 112950.5, 'say "a; b"\nnext', -1, None), (5008805, "M", None, "N", 1.0, "x", -2, None)}
    rejected = {r.record for r in store.read("application_local_rejected").collect()}
    assert rejected == {"5008806;M;Y;N;1;x;-2;y;", "5008807;M", "x;F;Y;N;1;x;-1;y"}
    assert store.read("application_remote_rejected").count() == 0
    applications.register_findings(store.read(applications.FINDINGS_TABLE))
    found = spark.sql("SELECT tipo_inconsistencia FROM findings_between(5008805, 5008900) ORDER BY id_registro").collect()
    assert [r[0] for r in found] == ["AUSENTE_GCP", "AUSENTE_LOCAL"]


def test_each_range_has_its_own_summary(spark, tmp_path):
    row = lambda key, income: (key, "F", "Y", "N", income, "Working", -100, None)
    local = spark.createDataFrame([row(1, 1.0), row(2, 1.0), row(3, 1.0)], TABLE_SCHEMAS["application_local"])
    remote = spark.createDataFrame([row(1, 2.0), row(2, 2.0)], TABLE_SCHEMAS["application_local"])
    findings, summary = applications.validate_ranges(spark, local, remote, TableStore(spark, str(tmp_path)), [(1, 2), (2, 9)])
    assert [tuple(r) for r in summary.collect()] == [
        (1, "DIVERGENCIA_VALORES", 2), (2, "AUSENTE_GCP", 1), (2, "DIVERGENCIA_VALORES", 1)]
    assert sorted((r.call_no, r.id_registro) for r in findings.collect()) == [(1, 1), (1, 2), (2, 2), (2, 3)]


def test_a_later_batch_leaves_other_paths_of_its_date_alone(spark, tmp_path):
    monday, out = date(2024, 1, 1), str(tmp_path)
    record = lambda n: f"{n},2,3,2024-01-05,2024-01-04 10:00:00,5.0,pix,x"
    files = lambda *rows: spark.createDataFrame([(i, "p", monday, path, datetime(2024, 1, 2, i), 9) for i, path in rows], TABLE_SCHEMAS["payment_files"])
    lines = spark.createDataFrame([(i, n, "header" if n == 1 else record(10 * i + n)) for i in (1, 2, 3) for n in (1, 2, 3)],
                                  TABLE_SCHEMAS["payment_lines"])
    stream.process_batch(out, lines, files((1, "a.csv"), (2, "b.csv")), 0)
    before = stream.state(spark, out).manifest(stream.RECORDS)["parts"]
    for _ in range(2):  # the second time as after a failure
        stream.process_batch(out, lines, files((3, "a.csv")), 1)
        parts = stream.state(spark, out).manifest(stream.RECORDS)["parts"]
        assert parts[:1] == before and len(parts) == 2
        written = spark.read.parquet(f"{out}/state/{stream.RECORDS}/{parts[1]}")
        assert {r.file_id for r in written.collect()} == {3} and written.count() == 2
        assert sorted(r.payment_id for r in stream.read_load(spark, out).collect()) == ["22", "23", "32", "33"]
        assert stream.read_manifest(spark, out).count() == 3
