"""Dense, gap-free sequence numbers in a global order.

A global ``row_number`` would move every row into one task. Instead the
rows are range-partitioned on the order, each partition's total is summed
(one small row per partition), a prefix sum over those totals gives each
partition its start, and a running sum inside each partition adds the rest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import cut_lineage


def preceding_weight(df: DataFrame, order: Sequence[str], weight: str, out: str,
                     partitions: int | None = None) -> DataFrame:
    """Add ``out`` = sum of ``weight`` over all rows before this one in ``order``.

    ``order`` must be unique per row. With weight 1 this is a 0-based row
    number; with weight = number of children it is the offset of a parent's
    first child in a dense numbering of all children.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *[F.col(c) for c in order]) \
        .withColumn("_part", F.spark_partition_id())
    # The partition numbering must not change between the two uses below.
    ranged = cut_lineage(ranged)
    totals = ranged.groupBy("_part").agg(F.sum(weight).alias("_total"))
    before_part = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # At most one row per partition: a size bound known before the join.
    starts = totals.select("_part", F.coalesce(F.sum("_total").over(before_part), F.lit(0))
                           .alias("_start"))
    before_row = Window.partitionBy("_part").orderBy(*[F.col(c) for c in order]) \
        .rowsBetween(Window.unboundedPreceding, -1)
    return ranged.join(F.broadcast(starts), "_part") \
        .withColumn(out, (F.col("_start") + F.coalesce(F.sum(weight).over(before_row), F.lit(0)))
                    .cast("bigint")) \
        .drop("_part", "_start")
