"""Small cases for histories, corrections and streams, with their results
written by hand. Users, payments and application rows are made up for the tests."""

from __future__ import annotations

import os
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from ledgerline.functions.numeric import decimal_total
from ledgerline.plans import applications as A
from ledgerline.plans import payments as P
from ledgerline.plans import users as U
from ledgerline.sources.tables import TABLE_SCHEMAS, read_table
from ledgerline.sinks.store import TableStore
from ledgerline.streaming import users as stream

from duck_tables import as_bag
from test_golden_users import PEOPLE, frame, response, user

HEADER = "payment_id,customer_id,installment,due_date,paid_at,amount,channel,note"


def bruno(age):
    return user(2, "Bruno", "Costa", age, "male", "Technology")


def land(df, root, name):
    df.write.parquet(os.path.join(str(root), f"{name}.parquet"))


def test_versions_of_a_user(spark, tmp_path):
    # Landed out of order; age 40 returns as a version of its own, and a day
    # starting with the values of the day before starts no version.
    land(frame(spark, [
        response(4, "2024-01-03 09:00:00", [bruno(41), bruno(40)]),
        response(1, "2024-01-02 10:00:00", [bruno(40)]),
        response(2, "2024-01-02 11:00:00", [bruno(41)]),
        response(3, "2024-01-02 12:00:00", [bruno(41)]),
    ]), tmp_path, "user_responses")
    got = U.user_history(spark, str(tmp_path)).orderBy("version").collect()
    assert [(r.version, r.idade, r.valid_from, r.valid_to) for r in got] == [
        (1, 40, datetime(2024, 1, 2, 10), datetime(2024, 1, 2, 11)),
        (2, 41, datetime(2024, 1, 2, 11), datetime(2024, 1, 3, 9)),
        (3, 40, datetime(2024, 1, 3, 9), None)]


def test_indicators_after_each_month(spark, tmp_path):
    land(frame(spark, [
        response(1, "2023-12-31 23:59:59", [bruno(40)]),
        response(2, "2024-01-01 00:00:00", [bruno(30)]),
        response(3, "2024-02-05 00:00:00", [bruno(99)], status=500),
        response(4, "2024-03-05 00:00:00", [user(1, "Ana", "Silva", 50, "female", "Sales")]),
    ]), tmp_path, "user_responses")
    got = {(r.month, r.nm_indicador): r.vlr_indicador for r in U.monthly_user_indicators(spark, str(tmp_path)).collect()}
    ages = {m: v for (m, name), v in got.items() if name == "media_idade"}
    assert ages == {date(2023, 12, 1): 40.0, date(2024, 1, 1): 30.0, date(2024, 3, 1): 40.0}
    assert got[date(2024, 3, 1), "total_departamentos_unicos"] == 2.0 and len(got) == 12


def payment(pid, amount, note=""):
    return f"{pid},100,1,2024-01-01,2024-01-01 10:00:00,{amount},pix,{note}"


def test_corrections_of_a_redelivered_file(spark):
    texts = {
        1: [HEADER, payment(1, "5.00"), payment(2, "6.00"), payment(3, "7.00"), payment(3, "7.00"), "broken,line"],
        2: [HEADER, payment(3, "7.00"), payment(1, "5.00"), payment(4, '"8,00"'), payment("", "1.50")],
        3: [HEADER, payment(4, '"8,00"'), payment("", "1.50"), payment(3, "7.00"), payment(1, "5.00", "late")],
        9: [HEADER, payment(1, "500.00")],
    }
    files = spark.createDataFrame(
        [(i, "p1", date(2024, 1, 13), "other.csv" if i == 9 else "a.csv", datetime(2024, 1, 14, i), 1) for i in texts],
        TABLE_SCHEMAS["payment_files"])
    lines = spark.createDataFrame([(i, n, t) for i, rows in texts.items() for n, t in enumerate(rows, 1)],
                                  TABLE_SCHEMAS["payment_lines"])
    assert as_bag(P.corrections(files, lines).collect()) == as_bag([
        (2, 1, "2", "removed", 6.0, None), (2, 1, "3", "changed", 14.0, 7.0), (2, 1, "4", "added", None, None),
        (2, 1, None, "added", None, 1.5), (3, 2, "1", "changed", 5.0, 5.0)])


def test_totals_keep_long_amounts(spark):
    rows = [("a", "1" + "0" * 30), ("a", "2.5"), ("b", "0.1"), ("b", "0.2"), ("b", "x"), ("c", "1,5"), ("c", None)]
    got = spark.createDataFrame(rows, "k STRING, v STRING").groupBy("k").agg(decimal_total(F.col("v")).alias("t"))
    assert {r.k: r.t for r in got.collect()} == {"a": 1e30, "b": 0.3, "c": None}


@pytest.fixture()
def copies(spark, tmp_path):
    row = lambda i, income: (i, "F", "Y", "N", income, "Working", -1, None)
    schema = TABLE_SCHEMAS["application_local"]
    land(spark.createDataFrame([row(6000000, 1.0), row(6000000, 1.0), row(6000001, 2.0), row(None, 3.0)], schema),
         tmp_path, "application_local")
    land(spark.createDataFrame([row(6000000, 1.0), row(6000001, float("nan")), row(6000002, 4.0), row(None, 3.0)], schema),
         tmp_path, "application_remote")
    return str(tmp_path)


def test_changes_that_repair_the_remote_copy(spark, copies):
    got = A.application_sync_changes(spark, copies).select("id", "amt_income_total", "change", "copies").collect()
    assert as_bag(got) == as_bag([(6000000, 1.0, "insert", 1), (6000001, 2.0, "insert", 1),
                                  (6000001, float("nan"), "delete", 1), (6000002, 4.0, "delete", 1)])


def test_findings_in_reading_order_and_of_one_type(spark, copies):
    got = A.findings_by_type(spark, copies).collect()
    assert [(r.position, r.tipo_inconsistencia, r.id_registro) for r in got] == [
        (1, "AUSENTE_LOCAL", 6000002), (2, "DIVERGENCIA_VALORES", 6000001)]
    one = A.findings_by_type(spark, copies, "DIVERGENCIA_VALORES").collect()
    assert [(r.position, r.id_registro) for r in one] == [(1, 6000001)]


def test_a_second_range_replaces_the_findings_of_the_first(spark, copies, tmp_path):
    got = A.reconcile_rows_range(spark, copies, ((6000000, 6000001), (6000002, 6000009))).collect()
    assert [(r.call_no, r.id_registro) for r in got] == [(1, 6000001), (2, 6000002)]
    folder = str(tmp_path / "store")
    for lo, found in ((6000001, 2), (6000002, 1)):
        A.validation_summary(spark, copies, lo=lo, store=folder)
        assert TableStore(spark, folder).read(A.FINDINGS_TABLE).count() == found


def test_loads_add_up_in_a_lasting_store(spark, tmp_path):
    for i, people in enumerate((PEOPLE[:3], PEOPLE[2:])):
        land(frame(spark, [response(i, f"2024-01-0{i + 1} 10:00:00", [user(*p) for p in people])]),
             tmp_path / str(i), "user_responses")
        U.ingest_users(spark, str(tmp_path / str(i)), store=str(tmp_path / "store"))
    store = TableStore(spark, str(tmp_path / "store"))
    assert store.read(U.USERS).count() == 7
    assert sorted(r.id for r in store.read(U.COMPANIES).collect()) == list(range(1, 9))


def test_stopped_and_restarted_stream_equals_one_run(spark, data_root, tmp_path):
    root = os.path.join(data_root, "sf0.001")
    responses = read_table(spark, root, "user_responses").cache()
    ids = sorted(r.response_id for r in responses.select("response_id").distinct().collect())
    cuts = [ids[0], ids[len(ids) // 3], ids[len(ids) // 2], ids[-1] + 1]
    landing, store = str(tmp_path / "landing"), TableStore(spark, str(tmp_path / "store"))
    for lo, hi in zip(cuts, cuts[1:]):
        part = responses.where(f"response_id >= {lo} and response_id < {hi}")
        # The first response of the part lands twice, in two files.
        for df in (part, part.where(f"response_id = {lo}")):
            df.coalesce(1).write.mode("append").parquet(landing)
        stream.start_user_ingest(stream.response_stream(spark, landing, 1), store,
                                 str(tmp_path / "checkpoint")).awaitTermination()
    assert as_bag(store.read(U.COMPANIES).select(*U.COMPANY_COLUMNS).collect()) \
        == as_bag(stream.stream_user_companies(spark, root).collect())
    assert as_bag(store.read(U.USERS).select(*U.USER_COLUMNS).collect()) == as_bag(U.ingest_users(spark, root).collect())
