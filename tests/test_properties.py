"""Properties checked against brute-force Python on generated rows."""

from __future__ import annotations

import csv
import io
import itertools
from collections import Counter

from hypothesis import HealthCheck, example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerline.functions.csv import csv_field_count, parse_csv_fields
from ledgerline.operators import reconcile as rc
from ledgerline.operators.dedupe import latest_per_key
from ledgerline.operators.sequence import preceding_weight

SLOW = settings(max_examples=8, deadline=None,
                suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])

ROW = st.tuples(st.one_of(st.none(), st.integers(1, 6)),
                st.one_of(st.none(), st.sampled_from(["a", "b", " a"])),
                st.one_of(st.none(), st.sampled_from([1.0, 2.5, 1.0000000001])))
SCHEMA = "id BIGINT, t STRING, x DOUBLE"
COLS = ["id", "t", "x"]


def brute_force(local, remote, lo, hi):
    """All findings of a whole-row comparison, pair by pair."""
    lin = [r for r in local if r[0] is not None and lo <= r[0] <= hi]
    rin = [r for r in remote if r[0] is not None and lo <= r[0] <= hi]
    out = Counter()
    rkeys, lkeys = {r[0] for r in rin}, {r[0] for r in lin}
    for r in lin:
        if r[0] not in rkeys:
            out[("AUSENTE_GCP", r[0])] += 1
    for r in rin:
        if r[0] not in lkeys:
            out[("AUSENTE_LOCAL", r[0])] += 1
    for a, b in itertools.product(lin, rin):
        if a[0] == b[0] and a != b:
            out[("DIVERGENCIA_VALORES", a[0])] += 1
    return out


@SLOW
@given(st.lists(ROW, max_size=12), st.lists(ROW, max_size=12), st.integers(1, 3), st.integers(3, 6))
def test_findings_match_pairwise_comparison(spark, local, remote, lo, hi):
    ldf, rdf = spark.createDataFrame(local, SCHEMA), spark.createDataFrame(remote, SCHEMA)
    got = Counter((r.tipo_inconsistencia, r.id_registro)
                  for r in rc.expand(_compact(ldf, rdf, lo, hi)).collect())
    assert got == brute_force(local, remote, lo, hi)


def _compact(ldf, rdf, lo, hi):
    pairs = rc.paired(rc.key_range(ldf, "id", lo, hi), rc.key_range(rdf, "id", lo, hi), "id", COLS)
    classified = rc.classify(pairs, rc.rows_differ(["t", "x"]))
    return rc.shape_findings(classified, "id", rc.whole_row_payload, rc.whole_row_payload, rc.now_utc())


@SLOW
@given(st.lists(ROW, max_size=12), st.lists(ROW, max_size=12))
def test_swapping_copies_swaps_missing_labels(spark, local, remote):
    ldf, rdf = spark.createDataFrame(local, SCHEMA), spark.createDataFrame(remote, SCHEMA)
    swap = {"AUSENTE_GCP": "AUSENTE_LOCAL", "AUSENTE_LOCAL": "AUSENTE_GCP",
            "DIVERGENCIA_VALORES": "DIVERGENCIA_VALORES"}
    ab = Counter((r.tipo_inconsistencia, r.id_registro) for r in rc.expand(_compact(ldf, rdf, 0, 9)).collect())
    ba = Counter((swap[r.tipo_inconsistencia], r.id_registro)
                 for r in rc.expand(_compact(rdf, ldf, 0, 9)).collect())
    assert ab == ba


def test_copy_with_unique_keys_reconciles_clean(spark):
    df = spark.createDataFrame([(i, "a" if i % 2 else None, float(i)) for i in range(1, 50)], SCHEMA)
    assert _compact(df, df, 0, 100).count() == 0


def test_large_multiplicity_is_expanded_exactly(spark):
    # One id repeated 70,000 times on one side: more than one expansion chunk.
    local = spark.range(70000).select(F.lit(1).cast("bigint").alias("id"), F.lit("a").alias("t"),
                                      F.lit(1.0).alias("x"))
    remote = spark.createDataFrame([(1, "b", 1.0)], SCHEMA)
    out = rc.expand(_compact(local, remote, 0, 9))
    assert out.count() == 70000
    assert out.where(F.col("tipo_inconsistencia") == "DIVERGENCIA_VALORES").count() == 70000


FIELD = st.text(alphabet=st.sampled_from(list('ab ,"é')), max_size=6)


def to_line(fields):
    buf = io.StringIO()
    csv.writer(buf, lineterminator="").writerow(fields)
    return buf.getvalue()


@settings(max_examples=30, deadline=None,
          suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])
@given(st.lists(st.lists(FIELD, min_size=1, max_size=10), min_size=1, max_size=40))
@example(rows=[["", "", "", "", "", "", "", ","]])
@example(rows=[[",", "", '"', 'a""b', "", " ", "é,", ""], ['"', ""], [""]])
def test_field_count_and_split_match_python_csv(spark, rows):
    lines = [to_line(f) for f in rows]
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i INT, line STRING")
    names = [f"f{i}" for i in range(8)]
    got = df.select("i", csv_field_count(F.col("line")).alias("n"),
                    parse_csv_fields(F.col("line"), names).alias("p")).collect()
    for r in got:
        expected = next(csv.reader([lines[r.i]]))
        assert r.n == max(len(expected), 1)
        if len(expected) == 8:
            assert [r.p[n] for n in names] == [v if v != "" else None for v in expected]


@SLOW
@given(st.lists(st.integers(0, 5), min_size=0, max_size=60))
def test_preceding_weight_is_a_prefix_sum(spark, weights):
    df = spark.createDataFrame([(i, w) for i, w in enumerate(weights)], "k INT, w BIGINT")
    got = {r.k: r.off for r in preceding_weight(df, ["k"], "w", "off", partitions=4).collect()}
    assert got == {i: sum(weights[:i]) for i in range(len(weights))}


def test_agreeing_keys_reach_no_join(spark, monkeypatch):
    rows = [(i, "a", 1.0) for i in range(100)]
    local, remote = rows + [(7, "b", 1.0), (200, "x", 1.0)], rows[:-1] + [(99, "z", 1.0)]
    cut = rc.cut_lineage
    joined = []
    monkeypatch.setattr(rc, "cut_lineage", lambda df: joined.append(cut(df)) or joined[-1])
    pairs = rc.paired(spark.createDataFrame(local, SCHEMA), spark.createDataFrame(remote, SCHEMA), "id", COLS)
    assert {(r.id, r.l and r.l.t, r.r and r.r.t) for r in pairs.collect()} == {(7, "b", "a"), (99, "a", "z"), (200, "x", None)}
    assert {r.id for r in joined[0].collect()} == {7}


MERGED_ROW = st.tuples(st.integers(1, 20), st.integers(0, 5), st.sampled_from(["a", "b", None]))


@SLOW
@given(st.lists(st.lists(MERGED_ROW, max_size=15), min_size=1, max_size=3))
def test_repeated_merges_keep_the_latest_row_per_key(spark, batches):
    schema, expected, table = "k BIGINT, o BIGINT, v STRING", {}, spark.createDataFrame([], "k BIGINT, o BIGINT, v STRING")
    for i, batch in enumerate(batches):
        # Make the order unique per key: o then the batch and row position.
        rows = [(k, o * 1000 + i * 100 + j, v) for j, (k, o, v) in enumerate(batch)]
        table = latest_per_key(table.unionByName(spark.createDataFrame(rows, schema)), ["k"], ["o"])
        for k, o, v in rows:
            expected[k] = max(expected.get(k, (-1, None)), (o, v), key=lambda x: x[0])
    assert {r.k: (r.o, r.v) for r in table.collect()} == expected
