"""Which fields the users API sends, with which JSON types, month by month.

Bodies are parsed into Spark's VARIANT type, which keeps the type of every
value as it was written, so an id sent as text is told apart from a number.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.calendar import utc_date
from ledgerline.plans.users import load_responses
from ledgerline.session import cut_lineage

# By the first character of a value's JSON text; all others are numbers.
JSON_TYPES = {"{": "object", "[": "array", '"': "string", "t": "boolean", "f": "boolean", "n": "null"}


def json_type(value: Column) -> Column:
    """The JSON type of a VARIANT value; ``invalid`` where there is none."""
    first = F.substring(F.to_json(value), 1, 1)
    named = F.create_map(*[F.lit(x) for pair in JSON_TYPES.items() for x in pair])
    return F.when(value.isNull(), "invalid").otherwise(F.coalesce(F.try_element_at(named, first), F.lit("number")))


def whole_value(body: Column) -> Column:
    """The JSON value that makes up a whole text, as VARIANT; null if the text
    is none. An object that repeats a key counts as invalid."""
    # Within brackets, text after the value is an error or a second element.
    listed = F.try_parse_json(F.concat(F.lit("["), body, F.lit("]")))
    element = lambda i: F.try_variant_get(listed, f"$[{i}]", "variant")
    return F.when(element(1).isNull(), element(0))


def field_types(responses: DataFrame) -> DataFrame:
    """Per month, path and JSON type: responses that hold such a value, and how
    many there are.

    Values are taken apart level by level; each level is written once, and the
    next one reads its objects and arrays."""
    spark = responses.sparkSession
    level = responses.where("status_code = 200").groupBy("response_id").agg(
        F.min(F.struct("fetched_at", "body")).alias("r")).select(
        "response_id", F.trunc(utc_date(F.col("r.fetched_at")), "month").alias("month"), F.lit("$").alias("path"),
        whole_value(F.col("r.body")).alias("value"))
    counted = []
    while True:
        level = cut_lineage(level.withColumn("json_type", json_type(F.col("value"))))
        if level.isEmpty():
            break
        counted.append(level.groupBy("month", "path", "json_type", "response_id").agg(F.count(F.lit(1)).alias("n")))
        step = F.when(F.col("json_type") == "array", "[]").otherwise(F.concat(F.lit("."), F.col("e.key")))
        level = level.where(F.col("json_type").isin("object", "array")) \
            .lateralJoin(spark.tvf.variant_explode(F.col("value").outer()).alias("e")) \
            .select("response_id", "month", F.concat("path", step).alias("path"), F.col("e.value").alias("value"))
    if not counted:
        counted = [level.groupBy("month", "path", "json_type", "response_id").agg(F.count(F.lit(1)).alias("n"))]
    return reduce(DataFrame.unionByName, counted).groupBy("month", "path", "json_type").agg(
        F.count(F.lit(1)).alias("responses"), F.sum("n").alias("occurrences"))


def response_schema_drift(spark: SparkSession, root: str) -> DataFrame:
    """Fields of the landed users responses and their types per month, to
    notice changes before they break the load."""
    return field_types(load_responses(spark, root))


# The jobs of this module: each takes (spark, root) and returns a DataFrame.
JOBS = ("response_schema_drift",)
