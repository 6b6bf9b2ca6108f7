"""Quality rules whose cutoffs are chosen under a bound on false rejections.

Each rule rejects documents in which one measure is too high. Labelled good
documents show how often a cutoff would reject wrongly; a cutoff is used
only if an exact binomial test over them proves that the rate is below the
allowed one. All tests together (strata, measures and cutoffs) share one
error probability, so the promise holds for the whole rule set at once.
With too few labels nothing is proven and nothing is rejected.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.session import cut_lineage

SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
MIN_WORDS = 50
#: Documents are judged against others of about their length: upper bounds in words.
STRATA = (200, 1000)
#: Each measure, as a share between 0 and 1 of the words or of their characters.
MEASURES = {
    "symbols": lambda: F.col("n_symbols") / F.col("word_chars"),
    "capitals": lambda: F.col("n_capitals") / F.col("word_chars"),
    "repeats": lambda: F.col("n_repeat_words") / F.col("n_words"),
    "lines": lambda: F.col("n_dup_lines") / F.col("n_lines"),
}
CUTOFFS = 50


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def count_of(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def words_in_repeated_windows(words: Column) -> Column:
    """How many words lie in a three-word window that occurs twice or more."""
    hashes = F.transform(
        F.sequence(F.lit(0), F.size(words) - 3),
        lambda i: F.struct(F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).alias("h"),
                           i.alias("i")))
    # After sorting, windows that repeat stand next to each other.
    repeated = let(F.sort_array(hashes), lambda s: F.filter(
        s, lambda x, k: x["h"].eqNullSafe(F.get(s, k - 1)["h"]) | x["h"].eqNullSafe(F.get(s, k + 1)["h"])))
    covered = F.flatten(F.transform(repeated, lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2)))
    return F.when(F.size(words) < 4, F.lit(0)).otherwise(F.size(F.array_distinct(covered)))


def text_measures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts over each whole text; a null text has none of anything."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.translate(x, " \t\x0b\x0c\r", "")) > 0)
    n = lambda c: c.cast("bigint")
    split = docs.select(F.col(id_col).alias("doc_id"), text.alias("_text"), lines.alias("_lines"),
                        F.array_remove(F.split(text, SPACES), "").alias("_words"))
    return split.select(
        "doc_id", n(F.size("_words")).alias("n_words"),
        n(F.length(F.translate("_text", " \t\n\x0b\x0c\r", ""))).alias("word_chars"),
        n(count_of(F.col("_text"), SYMBOLS)).alias("n_symbols"),
        n(F.size("_lines") - F.size(F.array_distinct("_lines"))).alias("n_dup_lines"),
        n(words_in_repeated_windows(F.col("_words"))).alias("n_repeat_words"),
        n(count_of(F.col("_text"), CAPITALS)).alias("n_capitals"), n(F.size("_lines")).alias("n_lines"))


def log_binomial_tail(n: Column, k: Column, p: float) -> Column:
    """Log of the probability of at most ``k`` successes in ``n`` trials."""
    start = n * F.log1p(F.lit(-p))
    odds = F.lit(p / (1 - p))
    add = lambda a, b: F.greatest(a, b) + F.log1p(F.exp(-F.abs(a - b)))
    step = lambda s, j: let(s["term"] + F.log(odds * (n - j + 1) / j),
                            lambda t: F.struct(t.alias("term"), add(s["sum"], t).alias("sum")))
    terms = F.when(k > 0, F.sequence(F.lit(1).cast("bigint"), k)).otherwise(F.array().cast("array<bigint>"))
    return F.aggregate(terms, F.struct(start.alias("term"), start.alias("sum")), step, lambda s: s["sum"])


def choose_cutoffs(good: DataFrame, false_rejections: float, error: float) -> DataFrame:
    """The lowest proven cutoff of each ``(stratum, measure)``, from the
    measures of labelled good documents. At most strata x measures rows."""
    import math

    rate = false_rejections / len(MEASURES)
    tests = (len(STRATA) + 1) * len(MEASURES) * CUTOFFS
    long = good.select("stratum", F.explode(F.create_map(
        *[x for name, value in MEASURES.items() for x in (F.lit(name), F.coalesce(value(), F.lit(0.0)))]))
        .alias("measure", "value"))
    # A value is above the cutoffs 1 .. bin (in steps of 1 / CUTOFFS).
    binned = long.groupBy("stratum", "measure",
                          F.least(F.ceil(F.col("value") * CUTOFFS) - 1, F.lit(CUTOFFS)).alias("bin")) \
        .agg(F.count(F.lit(1)).alias("n"))
    per = binned.groupBy("stratum", "measure").agg(F.sum("n").alias("n"),
                                                   F.collect_list(F.struct("bin", F.col("n").alias("m"))).alias("bins"))
    above = F.aggregate("bins", F.lit(0).cast("bigint"),
                        lambda s, b: s + F.when(b["bin"] >= F.col("cutoff"), b["m"]).otherwise(0))
    tested = per.select("stratum", "measure", "n", "bins",
                        F.explode(F.sequence(F.lit(1), F.lit(CUTOFFS))).alias("cutoff")) \
        .withColumn("wrong", above).where(F.col("wrong") < F.col("n") * rate)
    proven = tested.where(log_binomial_tail(F.col("n"), F.col("wrong"), rate) <= math.log(error / tests))
    return proven.groupBy("stratum", "measure").agg((F.min("cutoff") / CUTOFFS).alias("cutoff"))


def judge(docs: DataFrame, labels: DataFrame, false_rejections: float = 0.02, error: float = 0.05,
          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Measures of every document with ``base_failed`` (under 50 words, or
    more than half of the words in repeated windows) and ``kept``.

    In every length stratum, with probability 1 - ``error``, the cutoffs
    reject at most the share ``false_rejections`` of good documents.
    ``labels`` has ``doc_id`` and ``quality`` (1: good); null labels are left
    out. Null texts fail; an empty table gives no rows; other columns are
    ignored."""
    stratum = F.lit(0)
    for bound in STRATA:
        stratum = stratum + (F.col("n_words") > bound).cast("int")
    base = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    measured = cut_lineage(text_measures(docs, id_col, text_col)
                           .withColumns({"stratum": stratum, "base_failed": base}))
    good = labels.where(F.col("quality") == 1).select("doc_id")
    cutoffs = choose_cutoffs(measured.where(~F.col("base_failed")).join(good, "doc_id", "left_semi"),
                             false_rejections, error)
    # One row per stratum at most.
    table = cutoffs.groupBy("stratum").pivot("measure", list(MEASURES)).agg(F.first("cutoff"))
    table = table.select("stratum", *[F.col(m).alias(f"_{m}") for m in MEASURES])
    rejected = F.lit(False)
    for name, value in MEASURES.items():
        rejected = rejected | F.coalesce(value() > F.col(f"_{name}"), F.lit(False))
    return measured.join(F.broadcast(table), "stratum", "left") \
        .withColumn("kept", ~F.col("base_failed") & ~rejected) \
        .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                "kept", "n_capitals", "n_lines", "stratum")
