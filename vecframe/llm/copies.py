"""Find exact copies by merging sorted runs of text digests in a tree.

Every partition of the input gives a run: its digests in order, each with the one row that
stays and the number of its copies. Runs then merge in rounds. In each, up to 16 runs whose
numbers differ in the lowest four bits only become one, and equal digests, now neighbours,
become one entry. A round's work is dealt out by run and digest, so no task ever holds a
whole run, and a text that a third of all documents share arrives as one entry per run.

Only digests take part; no text is shuffled. Digests count as equal only if a second,
unrelated hash agrees.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vecframe.storage import new_output_dir, read_table, write_table

PARTITION_BITS = 33  # a generated row number holds the partition's number above these bits
MERGED_BITS = 4


def copies(documents: DataFrame, text: Column | None = None, largest: bool = True) -> DataFrame:
    """Which document stays of each group with the same ``text`` (the column, if not given).

    One row per input row: ``doc_id``, ``keep_id`` (the group's largest id, or its smallest),
    ``group_size``, ``kept`` and ``text_sha256``. A null text counts as empty. A null id stays
    only if the group has no other, and of rows that repeat the id that stays only one is
    kept. Other columns are ignored.
    """
    spark = documents.sparkSession
    text = F.coalesce(F.col("text") if text is None else text, F.lit(""))
    given = documents.select("doc_id", text.alias("text"), F.monotonically_increasing_id().alias("row"))
    rows = given.select("doc_id", "row", F.unhex(F.sha2("text", 256)).alias("digest"), F.xxhash64("text").alias("second"))
    rows = write_table(rows.sortWithinPartitions("digest"), new_output_dir(spark, "copies"))

    best = F.max if largest else F.min
    first = F.col("doc_id").isNotNull() if largest else F.col("doc_id").isNull()
    runs = rows.select(
        F.shiftright("row", PARTITION_BITS).alias("run"), "digest", "second",
        F.struct(first.alias("first"), "doc_id", "row").alias("keeper"), F.lit(1).cast("long").alias("group_size"),
    )
    merge = lambda entries, run: entries.groupBy(run.alias("run"), "digest", "second").agg(
        best("keeper").alias("keeper"), F.sum("group_size").alias("group_size")
    )
    merged = merge(runs, F.col("run"))
    last = (rows.agg(F.max("row")).first()[0] or 0) >> PARTITION_BITS
    while last:
        merged, last = merge(merged, F.shiftright("run", MERGED_BITS)), last >> MERGED_BITS

    groups = merged.where("group_size > 1").select("digest", "second", "keeper", "group_size")
    return rows.join(groups, ["digest", "second"], "left").select(
        "doc_id",
        F.when(F.col("keeper").isNull(), F.col("doc_id")).otherwise(F.col("keeper.doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        F.coalesce(F.col("keeper.row") == F.col("row"), F.lit(True)).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def without_copies(documents: DataFrame, text: Column | None = None, largest: bool = True) -> DataFrame:
    """The documents that stay, with all their columns; see :func:`copies`."""
    kept = copies(documents, text, largest).where("kept").select(F.col("doc_id").alias("id"), "text_sha256")
    digest = F.sha2(F.coalesce(F.col("text") if text is None else text, F.lit("")), 256)
    rows = documents.select(F.struct("*").alias("given"), F.col("doc_id").alias("id"), digest.alias("digest"))
    same = rows["id"].eqNullSafe(kept["id"]) & (rows["digest"] == kept["text_sha256"])
    return rows.join(kept, same, "left_semi").dropDuplicates(["id", "digest"]).select("given.*")


def document_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Exact copies among all documents; the one with the largest id stays."""
    return copies(read_table(spark, tables, "documents"))
