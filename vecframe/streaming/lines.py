"""Streaming jobs over landed line files and member actions.

Landing folders receive Parquet files of line records ``file_name, line_no, value``;
each landed file carries whole source files. A file stream source with a checkpoint
reads every landed file exactly once, across stops and restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from vecframe.operators import regression as R
from vecframe.sources import lines as L
from vecframe.streaming.sinks import batch_writer, read_batches

LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("value", T.StringType()),
    ]
)
ACTION_SCHEMA = T.StructType(
    [
        T.StructField("uid", T.LongType()),
        T.StructField("action", T.IntegerType()),
        T.StructField("at", T.TimestampNTZType()),
    ]
)
MODEL_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("n", T.LongType()),
        T.StructField("intercept", T.DoubleType()),
        T.StructField("weights", T.ArrayType(T.DoubleType())),
    ]
)
HOURLY_SCHEMA = T.StructType(
    [
        T.StructField("hour", T.TimestampNTZType()),
        T.StructField("action", T.IntegerType()),
        T.StructField("n", T.LongType()),
    ]
)


def _source(spark: SparkSession, source_dir: str, schema: T.StructType, files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")


def start_people_ingest(
    spark: SparkSession,
    source_dir: str,
    target_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Parse landed people text lines (``.txt`` source files) and append typed rows.

    A stateless projection into Spark's file sink, whose commit log makes the append
    exactly-once: after a restart no line is lost or written twice.
    """
    lines = _source(spark, source_dir, LINE_SCHEMA, files_per_batch)
    typed = L.people_text(L.with_suffix(lines, ".txt"))
    w = typed.writeStream.format("parquet").option("path", target_dir).option("checkpointLocation", checkpoint_dir)
    return _trigger(w, available_now).start()


def _fit_batch(batch: DataFrame) -> DataFrame:
    rows = L.study_records(batch)
    return R.ols_from_moments(R.moments(rows, "Y", ["X1", "X2"], ["file_name"]), 2, ["file_name"])


def start_study_fits(
    spark: SparkSession,
    source_dir: str,
    target_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Fit Y on X1 and X2 for every study file as it lands and append its model row.

    Each micro-batch holds whole source files, so a batch-local moment aggregation per
    file gives the file's fit; the batch folder writer keeps the appends exactly-once.
    """
    lines = _source(spark, source_dir, LINE_SCHEMA, files_per_batch)
    w = lines.writeStream.foreachBatch(batch_writer(target_dir, _fit_batch)).option(
        "checkpointLocation", checkpoint_dir
    )
    return _trigger(w, available_now).start()


def read_study_fits(spark: SparkSession, target_dir: str) -> DataFrame:
    """The model table: one row per study file (its latest fit, if a file came twice)."""
    batches = read_batches(spark, target_dir, MODEL_SCHEMA)
    latest = batches.groupBy("file_name").agg(F.max_by(F.struct("n", "intercept", "weights"), "batch_id").alias("m"))
    return latest.select("file_name", "m.n", "m.intercept", "m.weights")


# Not date_trunc, which reads a local time in the session's time zone.
HOUR_OF_ACTION = "at - make_dt_interval(0, 0, minute(at), extract(SECOND FROM at))"


def start_hourly_action_counts(
    spark: SparkSession,
    source_dir: str,
    target_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Count distinct actions per code and hour of occurrence as actions arrive.

    Repeated deliveries are dropped by streaming deduplication on the whole row, whose
    state lives in the state store partitioned by row hash; no watermark is used, so a
    row counts however late it arrives. Each micro-batch writes the counts it changed,
    and the table is the newest count per (hour, action).
    """
    actions = _source(spark, source_dir, ACTION_SCHEMA, files_per_batch)
    counts = (
        actions.dropDuplicates(["uid", "action", "at"])
        .groupBy(F.expr(HOUR_OF_ACTION).alias("hour"), "action")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    w = (
        counts.writeStream.outputMode("update")
        .foreachBatch(batch_writer(target_dir, lambda b: b))
        .option("checkpointLocation", checkpoint_dir)
    )
    return _trigger(w, available_now).start()


def read_hourly_action_counts(spark: SparkSession, target_dir: str) -> DataFrame:
    batches = read_batches(spark, target_dir, HOURLY_SCHEMA)
    key = [batches["hour"], batches["action"]]
    latest = batches.groupBy(*key).agg(F.max_by("n", "batch_id").alias("n"))
    return latest.select("hour", "action", "n")
