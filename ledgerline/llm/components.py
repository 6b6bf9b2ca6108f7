"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import cut_lineage


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for links ``a``, ``b``.

    Every round points each node to its smallest neighbour, moves the links
    to where their ends point, and drops those that meet; chains shorten
    several times over per round. Neighbours are reduced to their smallest
    before the shuffle, so a node with very many links is no hot spot."""
    links = cut_lineage(links.where("a <> b").distinct())
    labels = links.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("component", F.col("node"))
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        target = cut_lineage(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("to"))
                             .select(F.col("a").alias("at"), "to"))
        move = lambda df, column: df.join(target, F.col(column) == F.col("at"), "left") \
            .withColumn(column, F.coalesce("to", column)).drop("at", "to")
        labels = cut_lineage(move(labels, "component"))
        links = cut_lineage(move(move(links, "a"), "b").where("a <> b").distinct())
    return labels
