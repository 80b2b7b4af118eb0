"""Exactly-once micro-batch sinks for Structured Streaming jobs.

A query's checkpoint records which input files each micro-batch read; after a restart
Spark re-runs only the batch that was not committed, with the same id and the same
input. :func:`batch_writer` makes that replay harmless: each batch writes to its own
folder ``batch_id=<id>`` and a batch whose folder already holds a committed write
(``_SUCCESS``) is skipped, so no row is lost or written twice and nothing is deleted.

Tables made of batch folders are read back with :func:`read_batches`.

An upserted table is kept whole by :func:`version_writer`: each batch is merged with the
current version into a new one, ``version=<batch id>``, and becomes visible at once when
that write commits. :func:`current_version` finds the newest.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _file_system(spark: SparkSession, path: str):
    """``path`` for Hadoop, and the file system it is on."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where, where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _committed(spark: SparkSession, path: str) -> bool:
    marker, fs = _file_system(spark, f"{path}/_SUCCESS")
    return bool(fs.exists(marker))


def batch_writer(
    target: str, transform: Callable[[DataFrame], DataFrame]
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing ``transform(batch)`` to ``target/batch_id=<id>``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        path = f"{target}/batch_id={batch_id}"
        if _committed(spark, path):
            return
        transform(batch).write.mode("append").parquet(path)

    return write


def read_batches(spark: SparkSession, target: str, schema: T.StructType) -> DataFrame:
    """All committed batch folders of ``target`` with their ``batch_id`` column."""
    full = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])
    return spark.read.schema(full).parquet(target)


def current_version(spark: SparkSession, target: str, below: int | None = None) -> str | None:
    """Folder of the newest committed version (before batch ``below``), or None."""
    where, fs = _file_system(spark, target)
    names = [x.getPath().getName() for x in fs.listStatus(where)] if fs.exists(where) else []
    ids = sorted((int(x.removeprefix("version=")) for x in names if x.startswith("version=")), reverse=True)
    folders = (f"{target}/version={i}" for i in ids if below is None or i < below)
    return next((x for x in folders if _committed(spark, x)), None)


def version_writer(
    target: str, merge: Callable[[DataFrame | None, DataFrame], DataFrame]
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that makes ``merge(current table, batch)`` the new table.

    A batch without rows changes nothing. Of the versions that this run made, the newest two
    are kept, so that whoever has begun to read the last one can finish; earlier runs' stay.
    """
    made: list[str] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        path = f"{target}/version={batch_id}"
        if _committed(spark, path) or batch.isEmpty():
            return
        before = current_version(spark, target, batch_id)
        merge(None if before is None else spark.read.parquet(before), batch).write.mode("overwrite").parquet(path)
        made.append(path)
        if len(made) > 2:
            where, fs = _file_system(spark, made.pop(0))
            fs.delete(where, True)

    return write
