"""Hand-sized reconciliation case over ids 5008804..5008900: both copies as
headed CSV files with their own separators, read with one shared schema."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from ledgerline.operators.metrics import count_by_type
from ledgerline.plans import applications as A
from ledgerline.sources.delimited import scan_delimited

SCHEMA = ("id BIGINT, code_gender STRING, flag_own_car STRING, flag_own_realty STRING, "
          "amt_income_total DOUBLE, name_income_type STRING, days_birth BIGINT, occupation_type STRING")

LOCAL = """id;code_gender;flag_own_car;flag_own_realty;amt_income_total;name_income_type;days_birth;occupation_type
5008803;M;Y;Y;1000.0;Working;-10000;Drivers
5008804;M;Y;Y;400000.0;Working;-12000;
5008805;F;N;Y;110000.0;Working;-21000;
5008806;F;N;Y;270000.0;Working;-19000;Managers
5008807;M;N;N;90000.0;Working;-15000;Drivers
5008808;;N;N;90000.0;Working;-15000;Drivers
5008809;F;Y;N;90000.0;Working;-15000;
5008810;F;Y;N;90000.0;Working;-15000;Drivers
5008811;M;N;N;100.0;Working;-15000;Drivers
5008811;M;N;N;200.0;Working;-15000;Drivers
5008812;F;N;N;50000.0;;-9000;Drivers
;F;N;N;50000.0;Working;-9000;Drivers
"""

REMOTE = """id,code_gender,flag_own_car,flag_own_realty,amt_income_total,name_income_type,days_birth,occupation_type
5008805,F,N,Y,110000.0,Working,-21000,
5008806,F,N,Y,270000.5,Working,-19000,Managers
5008807,M,N,N,90000.0,Pensioner,-15000,Drivers
5008808,M,N,N,90000.0,Working,-15000,Drivers
5008809,F,Y,N,90000.0,Working,-15000,Drivers
5008810,F,N,N,90000.0,Working,-15000,Drivers
5008811,M,N,N,100.0,Working,-15000,Drivers
5008811,M,N,N,200.0,Working,-15000,Drivers
5008900,F,N,N,70000.0,Student,-8000,
5008901,F,N,N,70000.0,Student,-8000,
"""

RUN_TS = datetime(2024, 2, 1, 12, 30, tzinfo=timezone.utc)


@pytest.fixture(scope="module")
def copies(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("copies")
    (folder / "local.csv").write_text(LOCAL)
    (folder / "remote.csv").write_text(REMOTE)
    local = scan_delimited(spark, str(folder / "local.csv"), ";", SCHEMA)
    remote = scan_delimited(spark, str(folder / "remote.csv"), ",", SCHEMA)
    return local, remote


def _findings(copies, mode):
    local, remote = copies
    return A.findings(local, remote, mode, 5008804, 5008900, RUN_TS)


def _totals(df):
    return {r[0]: r[1] for r in count_by_type(df, "tipo_inconsistencia", "n").collect()}


def test_whole_row_totals(copies):
    assert _totals(_findings(copies, "rows")) == {
        "DIVERGENCIA_VALORES": 7, "AUSENTE_GCP": 2, "AUSENTE_LOCAL": 1}


def test_column_mode_totals(copies):
    assert _totals(_findings(copies, "columns")) == {
        "DIVERGENCIA_VALORES": 5, "AUSENTE_GCP": 2, "AUSENTE_LOCAL": 1}


def test_column_mode_details(copies):
    rows = {(r.tipo_inconsistencia, r.id_registro): r for r in _findings(copies, "columns").collect()}
    assert rows[("AUSENTE_GCP", 5008804)].dados_local == "M|400000.0|Working"
    assert rows[("AUSENTE_GCP", 5008804)].dados_gcp is None
    # A null name_income_type nulls the whole payload.
    assert rows[("AUSENTE_GCP", 5008812)].dados_local is None
    assert rows[("DIVERGENCIA_VALORES", 5008809)].dados_local == "F|90000.0|-15000|NULL"
    # Flags differ but are not in the payload: both payloads look the same.
    same = rows[("DIVERGENCIA_VALORES", 5008810)]
    assert same.dados_local == same.dados_gcp
    assert rows[("AUSENTE_LOCAL", 5008900)].descricao == \
        "Registro ID 5008900 existe no GCP mas não foi encontrado no local"
    assert ("DIVERGENCIA_VALORES", 5008807) not in rows
    assert ("DIVERGENCIA_VALORES", 5008808) not in rows


def test_whole_row_payloads_and_stamps(copies):
    import json
    rows = _findings(copies, "rows").collect()
    missing = [r for r in rows if r.id_registro == 5008804][0]
    assert json.loads(missing.dados_local) == {
        "id": 5008804, "code_gender": "M", "flag_own_car": "Y", "flag_own_realty": "Y",
        "amt_income_total": 400000.0, "name_income_type": "Working", "days_birth": -12000,
        "occupation_type": None}
    assert {r.data_validacao.isoformat() for r in rows} == {"2024-02-01"}
    assert len({r.data_processamento for r in rows}) == 1
    assert sorted(r.id_registro for r in rows if r.tipo_inconsistencia == "DIVERGENCIA_VALORES") == [
        5008806, 5008807, 5008808, 5008809, 5008810, 5008811, 5008811]


def test_null_safe_column_mode(copies):
    ids = sorted(r.id_registro for r in _findings(copies, "columns_null_safe").collect()
                 if r.tipo_inconsistencia == "DIVERGENCIA_VALORES")
    # 5008808 (null gender against M) now differs; 5008807 (income type only) still does not.
    assert ids == [5008806, 5008808, 5008809, 5008810, 5008811, 5008811]


def test_different_columns_are_rejected(spark, copies):
    local, remote = copies
    with pytest.raises(ValueError):
        A.findings(local, remote.withColumnRenamed("occupation_type", "occupation"))


def test_summary_is_stored_then_counted(spark, copies, tmp_path):
    from ledgerline.sinks.store import TableStore
    local, remote = copies
    store = TableStore(spark, str(tmp_path / "store"))
    first = A.run_validation(spark, local, remote, store, "rows", 5008804, 5008900, run_ts=RUN_TS)
    assert [tuple(r) for r in first.collect()] == [
        ("DIVERGENCIA_VALORES", 7), ("AUSENTE_GCP", 2), ("AUSENTE_LOCAL", 1)]
    # A second range replaces the table: the first range's findings are gone.
    A.run_validation(spark, local, remote, store, "rows", 5008900, 5008900, run_ts=RUN_TS)
    assert store.read(A.FINDINGS_TABLE).count() == 1
    assert store.read(A.FINDINGS_TABLE).where(F.col("id_registro") == 5008900).count() == 1


def test_findings_report_of_the_stored_table(spark, copies, tmp_path):
    from ledgerline.sinks.store import TableStore
    local, remote = copies
    store = TableStore(spark, str(tmp_path / "store"))
    A.run_validation(spark, local, remote, store, "columns", 5008804, 5008900, run_ts=RUN_TS)
    summary, preview = A.findings_report(store.read(A.FINDINGS_TABLE), n=3)
    assert [tuple(r) for r in summary.collect()] == [
        ("DIVERGENCIA_VALORES", 5), ("AUSENTE_GCP", 2), ("AUSENTE_LOCAL", 1)]
    assert [(r.rank, r.tipo_inconsistencia, r.id_registro) for r in preview.collect()] == [
        (1, "AUSENTE_GCP", 5008804), (2, "AUSENTE_GCP", 5008812), (3, "AUSENTE_LOCAL", 5008900)]
    ordered = [(r.tipo_inconsistencia, r.id_registro) for r in A.sort_findings(store.read(A.FINDINGS_TABLE)).collect()]
    assert ordered == sorted(ordered)


def test_null_tokens_become_nulls_before_typing(spark, tmp_path):
    path = tmp_path / "tokens.csv"
    # Made-up rows for the test.
    path.write_text("id;code_gender;amt_income_total\n1;NA;10.5\n2;F;NULL\n3;;7.0\n")
    df = scan_delimited(spark, str(path), ";", "id BIGINT, code_gender STRING, amt_income_total DOUBLE",
                        null_tokens=["NA", "NULL"])
    assert [tuple(r) for r in df.orderBy("id").collect()] == [(1, None, 10.5), (2, "F", None), (3, None, 7.0)]


def test_range_digest_is_null_safe_and_order_free(spark, tmp_path):
    cols = "id BIGINT, code_gender STRING, flag_own_car STRING, flag_own_realty STRING, " \
           "amt_income_total DOUBLE, name_income_type STRING, days_birth BIGINT, occupation_type STRING"
    base = [(5010001, "F", "Y", "Y", 1.0, "W", -1, "A"), (5010002, "M", "N", "Y", 2.0, "W", -2, None),
            (5020003, None, "Y", "N", 3.0, "W", -3, "B")]
    swapped = [(5010001, "F", "Y", "Y", 1.0, "W", -1, "A"), (5010002, "M", "N", "Y", 2.0, "W", -2, None),
               (5020003, "Y", None, "N", 3.0, "W", -3, "B")]
    root = tmp_path / "copies"
    spark.createDataFrame(base, cols).write.parquet(str(root / "application_local.parquet"))
    spark.createDataFrame(list(reversed(swapped)), cols).write.parquet(str(root / "application_remote.parquet"))
    got = {r.bucket: (r.local_rows, r.remote_rows, r.differs)
           for r in A.reconcile_range_digest(spark, str(root)).collect()}
    assert got == {501: (2, 2, False), 502: (1, 1, True)}
