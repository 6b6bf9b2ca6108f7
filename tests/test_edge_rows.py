"""Rows made up for the test that the landed tables seldom hold."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from ledgerline.functions import csv, text
from ledgerline.plans import applications, users
from ledgerline.sources.tables import TABLE_SCHEMAS

SCHEMA = TABLE_SCHEMAS["application_local"]


def fields(spark, line):
    df = spark.createDataFrame([(line,)], "line string")
    return df.select(csv.csv_fields(F.col("line")), csv.csv_field_count(F.col("line"))).first()


def test_csv_fields_keep_all_text(spark):
    assert fields(spark, '7,"a, b",c') == (["7", "a, b", "c"], 3)
    assert fields(spark, '7,"a note, trunc') == (["7", "a note, trunc"], 2)
    assert fields(spark, '7,"abc"def,x') == (["7", "abcdef", "x"], 3)
    assert fields(spark, '"say ""hi""",') == (['say "hi"', ""], 2)
    assert spark.range(1).select(csv.strip_one_cr(F.lit("a\r\r"))).first()[0] == "a\r"


def test_large_and_small_doubles_have_no_exponent(spark):
    values = [112950.0, 12345678.0, 12345678.25, -1e9, None, 0.0005, -0.000123, 1e-7, 0.001, 0.0]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    assert [r[0] for r in df.select(text.plain_double(F.col("v"))).collect()] == \
        ["112950.0", "12345678.0", "12345678.25", "-1000000000.0", None, "0.0005", "-0.000123", "0.0000001", "0.001", "0.0"]


def copies(spark, folder, local, remote):
    for name, rows in (("local", local), ("remote", remote)):
        spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/application_{name}.parquet")
    return str(folder)


def application(key, income=1.0):
    return key, "F", "Y", "N", income, "Working", -100, None


def test_empty_copy_still_counts(spark, tmp_path):
    root = copies(spark, tmp_path, [application(1)], [])
    assert sorted(applications.application_source_counts(spark, root).collect()) == [("local", 1), ("remote", 0)]
    assert applications.application_null_profile(spark, root).count() == 16


def test_buckets_of_large_and_negative_ids(spark, tmp_path):
    root = copies(spark, tmp_path, [application(5000000000000009999), application(-1)], [application(9999)])
    buckets = {r.bucket for r in applications.reconcile_range_digest(spark, root).collect()}
    assert buckets == {500000000000000, -1, 0}


def test_fanout_counts_pairs(spark, tmp_path):
    key = 5008804
    root = copies(spark, tmp_path, [application(key), application(key), application(key, 2.0)],
                  [application(key), application(key, 3.0)])
    assert [tuple(r) for r in applications.pair_fanout(spark, root).collect()] == [(key, 3, 2, 6, 4)]


def test_null_and_unreadable_users_reject_a_response(spark):
    company = {"department": "d", "name": "n", "title": "t"}
    user = {"id": 1, "firstName": "a", "lastName": "b", "email": "e", "age": 3, "gender": "f", "phone": "1",
            "company": company}
    bodies = [[user], [None], [user | {"id": "x"}], [user | {"company": "text"}]]
    df = spark.createDataFrame([(i, json.dumps({"users": b})) for i, b in enumerate(bodies)],
                               "response_id bigint, body string") \
        .selectExpr("response_id", "timestamp'2024-01-01' fetched_at", "'/users' endpoint", "200 status_code", "body")
    accepted = {r.response_id: r.accepted for r in users.checked_responses(df).collect()}
    assert accepted == {0: True, 1: False, 2: False, 3: False}
