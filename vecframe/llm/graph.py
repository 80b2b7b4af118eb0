"""Connected components of a link table of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vecframe.storage import new_output_dir, write_table


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for all nodes with links.

    ``links`` has columns ``a`` and ``b`` of one type. Each round hangs every node's larger
    neighbours on its smallest neighbour, then does the same with its smaller ones, until
    each component is a star. The smallest neighbours come from partial minima and are joined
    back, so the neighbours of one node can be spread over many tasks. The number of rounds
    grows with the logarithm of the longest chain. Every round's links are written to the shared folder, so a lost executor costs
    one round at most, and the driver sees only a count and a checksum.
    """
    spark = links.sparkSession

    def hang(pairs: DataFrame, larger: bool) -> DataFrame:
        seen = pairs.union(pairs.select("b", "a")) if larger else pairs
        least = seen.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
        stars = seen.join(least, "a")
        if larger:
            made = stars.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        else:
            made = stars.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        return made.where("a != b").distinct()

    pairs = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        pairs = write_table(hang(hang(pairs, True), False), new_output_dir(spark, "components"))
        now = pairs.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            break
        before = now
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        pairs.select("b", "b").distinct()
    )
