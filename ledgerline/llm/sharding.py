"""Shards of near-equal size through fixed virtual slots.

Documents hash into a fixed number of slots, many more than there are
shards. A small map says which shard holds each slot, so rebalancing edits
the map and moves whole slots, and every version of the map is kept. Only
sums per slot reach the driver, as many as there are slots at any data size.
"""

from __future__ import annotations

import heapq
from bisect import bisect_left, insort

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.session import cut_lineage, join_path, new_run_dir

SLOTS = 16384
#: Bytes each record takes besides its text.
RECORD_BYTES = 8


def rebalance(shard_of: list[int], weights: list[int], shards: int) -> list[int]:
    """Move slots from the heaviest shard to the lightest, each time the one
    nearest to half their difference, until no move makes them more equal."""
    shard_of = list(shard_of)
    held: list[list[tuple[int, int]]] = [[] for _ in range(shards)]
    for slot, (shard, w) in enumerate(zip(shard_of, weights, strict=True)):
        if w:
            held[shard].append((w, slot))
    for slots in held:
        slots.sort()
    load = [sum(w for w, _ in slots) for slots in held]
    light = [(w, s) for s, w in enumerate(load)]
    heavy = [(-w, s) for s, w in enumerate(load)]
    heapq.heapify(light)
    heapq.heapify(heavy)
    while True:
        while -heavy[0][0] != load[heavy[0][1]]:
            heapq.heappop(heavy)
        while light[0][0] != load[light[0][1]]:
            heapq.heappop(light)
        top, low = heavy[0][1], light[0][1]
        gap = load[top] - load[low]
        at = bisect_left(held[top], (gap // 2, -1))
        fitting = [x for x in held[top][max(0, at - 1):at + 1] if x[0] < gap]
        if not fitting:
            return shard_of
        w, slot = best = min(fitting, key=lambda x: abs(2 * x[0] - gap))
        held[top].remove(best)
        insort(held[low], best)
        shard_of[slot] = low
        for shard, change in ((top, -w), (low, w)):
            load[shard] += change
            heapq.heappush(light, (load[shard], shard))
            heapq.heappush(heavy, (-load[shard], shard))


class SlotMaps:
    """The versions of a slot-to-shard map, one Parquet folder each."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def save(self, version: int, shard_of: list[int]) -> None:
        rows = self.spark.createDataFrame(list(enumerate(shard_of)), "virtual_slot int, shard int")
        rows.coalesce(1).write.parquet(join_path(self.root, f"version={version}"))

    def read(self, version: int) -> DataFrame:
        return self.spark.read.schema("virtual_slot int, shard int").parquet(
            join_path(self.root, f"version={version}"))


def assign_shards(docs: DataFrame, shards: int = 24, slots: int = SLOTS, map_root: str | None = None,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: ``doc_id``, ``size``, ``text_crc32``, ``shard``, ``slot``
    (its place in the shard, from 0 without gaps) and ``virtual_slot``.

    Shards differ in bytes by about the smallest slot at most. The first map
    deals slots evenly; the second is that map rebalanced by bytes. Both stay
    under ``map_root``. Null text counts as empty; a null id hashes like any
    other value; other columns are ignored; an empty table gives no rows."""
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = cut_lineage(docs.select(
        F.col(id_col).alias("doc_id"), (F.octet_length(text) + F.lit(RECORD_BYTES)).cast("bigint").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.pmod(F.xxhash64(F.col(id_col)), F.lit(slots)).cast("int").alias("virtual_slot")))
    weights, counts = [0] * slots, [0] * slots
    for slot, size, n in rows.groupBy("virtual_slot").agg(F.sum("size"), F.count(F.lit(1))).collect():
        weights[slot], counts[slot] = size, n
    maps = SlotMaps(spark, map_root or new_run_dir(spark, "slot_maps"))
    even = [slot % shards for slot in range(slots)]
    maps.save(1, even)
    maps.save(2, rebalance(even, weights, shards))
    # Where each slot's documents begin in their shard: one row per slot.
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    sizes = spark.createDataFrame(list(enumerate(counts)), "virtual_slot int, n bigint")
    begins = maps.read(2).join(sizes, "virtual_slot").select(
        "virtual_slot", "shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("begin"))
    within = Window.partitionBy("virtual_slot").orderBy("doc_id")
    return rows.withColumn("row", F.row_number().over(within)).join(F.broadcast(begins), "virtual_slot").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("begin") + F.col("row") - 1).cast("bigint").alias("slot"),
        "virtual_slot")
