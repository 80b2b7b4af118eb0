"""Relational helpers: latest-version merge, schema binding, quarantine splits.

``latest_versions`` keeps one row per key with a single aggregation on the key: the
maximum of a struct whose leading fields are the ordering columns picks the winning row.
Spark runs it sort-based (the struct is variable-width) with partial maxima combined on
the map side, so repeats are dropped before the shuffle and a key that repeats only a
few times never concentrates work. The rule is deterministic, so merging the same rows again, or in any
split into batches, gives the same table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vecframe.storage import new_output_dir, write_table


def latest_versions(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """One row per ``key``: the row that is greatest by ``order`` (null lowest).

    Every non-key column must appear in ``order`` or be carried after it, so ties on
    the ordering columns are broken by the remaining columns and the result does not
    depend on input order.
    """
    rest = [c for c in df.columns if c != key and c not in order]
    fields = [F.col(c) for c in [*order, *rest]]
    best = df.groupBy(key).agg(F.max(F.struct(*fields)).alias("_best"))
    return best.select(key, *[F.col(f"_best.{c}").alias(c) for c in df.columns if c != key]).select(
        *df.columns
    )


def merge_latest(target: DataFrame | None, updates: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Upsert ``updates`` into ``target``: a later version replaces, an earlier one is ignored."""
    rows = updates if target is None else target.unionByName(updates)
    return latest_versions(rows, key, order)


def join_group_values(rows: DataFrame, groups: DataFrame, key: str, size: str, largest: int = 1000) -> DataFrame:
    """Join a stored table with a row per group back to the rows, however unequal the groups.

    ``size`` names the column of ``groups`` with the number of rows. The ``largest`` groups are
    sent to every task, so their rows stay where they are. None of the others can hold more
    than a ``largest``-th of all rows, and these are shuffled. Rows without a group are left out.
    """
    sent = groups.orderBy(F.desc(size), key).limit(largest)
    shuffled = groups.join(F.broadcast(sent.select(key)), key, "left_anti")
    there = rows.join(F.broadcast(sent), key)
    return there.unionByName(rows.join(F.broadcast(sent.select(key)), key, "left_anti").join(shuffled, key))


def count_by(df: DataFrame, key: Column | str, name: str = "n") -> DataFrame:
    """Rows per value of ``key``; null is its own group."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name))


_WIDENING = {
    T.ByteType: (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType),
    T.ShortType: (T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType),
    T.IntegerType: (T.IntegerType, T.LongType, T.FloatType, T.DoubleType),
    T.LongType: (T.LongType, T.FloatType, T.DoubleType),
    T.FloatType: (T.FloatType, T.DoubleType),
    T.DoubleType: (T.DoubleType,),
    T.StringType: (T.StringType,),
    T.BooleanType: (T.BooleanType,),
}


class SchemaMismatch(ValueError):
    """A table cannot be bound to a record type without an unsafe conversion."""


def conform_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Bind a table to a record type by column name, allowing only widening casts.

    Every field of ``schema`` must be present; a column may only be up-cast (int to
    long, long to double, ...). A missing field or a narrowing or string-to-number
    conversion raises :class:`SchemaMismatch`. Extra columns are dropped.
    """
    have = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for f in schema.fields:
        if f.name not in have:
            problems.append(f"missing column {f.name}")
            continue
        src = type(have[f.name])
        allowed = _WIDENING.get(src, (src,))
        if not isinstance(f.dataType, allowed):
            problems.append(f"{f.name}: {have[f.name].simpleString()} cannot be safely cast to {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch("; ".join(problems))
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def split_by_reason(
    checked: DataFrame, reason: str, path: str, clean_cols: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Write rows with a null ``reason`` to a clean table and the rest to a quarantine.

    Both tables come from one pass over the input: the rows are written once, partitioned
    by their status, and each status folder is read back as its own table. Returns
    ``(clean, quarantine)``; the clean table has ``clean_cols``, the quarantine table
    every column including the reason.
    """
    status = F.when(F.col(reason).isNull(), F.lit("clean")).otherwise(F.lit("quarantine"))
    out = checked.withColumn("_status", status)
    out.write.mode("errorifexists").partitionBy("_status").parquet(path)
    # Partition pruning makes each read touch only its own status folder.
    stored = checked.sparkSession.read.schema(out.schema).parquet(path)
    clean = stored.where(F.col("_status") == "clean").select(*clean_cols)
    bad = stored.where(F.col("_status") == "quarantine").drop("_status")
    return clean, bad


def number_in_order(df: DataFrame, key: str, name: str = "position") -> DataFrame:
    """Add ``name``: 1, 2, 3, ... in ascending order of ``key`` (rows with distinct keys).

    Distributed: a range sort spreads the rows over ordered partitions, rows are numbered
    within each partition, and each partition's offset is the number of rows in the
    partitions before it (a table with one row per partition). No step gathers all rows
    in one task, however many there are.
    """
    ordered = df.repartitionByRange(key).sortWithinPartitions(key).withColumn("_part", F.spark_partition_id())
    local = ordered.withColumn("_local", F.row_number().over(Window.partitionBy("_part").orderBy(key)))
    sizes = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.withColumn(
        "_offset",
        F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
    ).select("_part", F.coalesce("_offset", F.lit(0)).alias("_offset"))
    numbered = local.join(F.broadcast(offsets), "_part")
    return numbered.withColumn(name, (F.col("_offset") + F.col("_local")).cast("int")).drop(
        "_part", "_local", "_offset"
    )


def running_totals(df: DataFrame, key: str, order: Sequence[str], value: str, job: str) -> DataFrame:
    """Add ``position`` (from 1) and ``total``, the sum of ``value`` so far, within each key.

    ``order`` must tell the rows of a key apart. A key may hold most of the table: the rows are
    stored in ranges of (key, order), each range is numbered and summed up by itself, and the
    counts and sums of a key's earlier ranges, one row per range, are added.
    """
    run = new_output_dir(df.sparkSession, job, "ranges")
    stored = write_table(df.repartitionByRange(key, *order).withColumn("_range", F.spark_partition_id()), run)
    so_far = Window.partitionBy("_range", key).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    within = stored.withColumns({"position": F.count(F.lit(1)).over(so_far), "total": F.sum(value).over(so_far)})
    ranges = stored.groupBy(key, "_range").agg(F.count(F.lit(1)).alias("_n"), F.sum(value).alias("_sum"))
    earlier = Window.partitionBy(key).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = ranges.select(
        key, "_range", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_n"), F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_sum")
    )
    added = {"position": F.col("position") + F.col("_n"), "total": F.col("total") + F.col("_sum")}
    return within.join(before, [key, "_range"]).withColumns(added).drop("_range", "_n", "_sum")
