"""Streaming purchase jobs: latest-version upsert and event-time windowed spend.

Both read purchase records as they land in a folder (Parquet files with the purchases
schema) and keep their progress in a checkpoint folder, so they can be stopped and
restarted at any point.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from vecframe.operators import relational as rel
from vecframe.plans.purchases import PURCHASE_COLUMNS, VERSION_ORDER, local_timestamp, normalized_tz
from vecframe.plans.purchases import ZONE_OFFSET_HOURS
from vecframe.sources.lines import parsed_once
from vecframe.streaming.sinks import batch_writer, current_version, read_batches, version_writer

SPEND_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("n_records", T.LongType()),
        T.StructField("spend", T.DoubleType()),
    ]
)


def purchase_source(spark: SparkSession, source_dir: str, schema: T.StructType, files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def start_purchase_upsert(
    spark: SparkSession,
    source_dir: str,
    schema: T.StructType,
    target_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the upsert stream: each micro-batch is merged into the target table, which
    always holds one row per purchase_id. The merge orders versions by ``ingested_at`` and
    the tie-breaking columns, so one that arrives after a newer one never wins.

    With ``available_now`` the query processes what has landed and stops; otherwise it
    keeps running and picks up new files as they arrive.
    """
    stream = purchase_source(spark, source_dir, schema, files_per_batch).select(*PURCHASE_COLUMNS)
    writer = version_writer(target_dir, lambda table, batch: rel.merge_latest(table, batch, "purchase_id", VERSION_ORDER))
    w = stream.writeStream.foreachBatch(writer).option("checkpointLocation", checkpoint_dir)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def read_latest_purchases(spark: SparkSession, target_dir: str, schema: T.StructType) -> DataFrame:
    """The upserted table as the last batch left it: one row per purchase_id."""
    rows = T.StructType([schema[c] for c in PURCHASE_COLUMNS])
    folder = current_version(spark, target_dir)
    return spark.createDataFrame([], rows) if folder is None else spark.read.schema(rows).parquet(folder)


def event_time_utc() -> F.Column:
    """UTC instant of a purchase from its local date, time and normalized zone code."""
    offsets = F.create_map(*[x for k, v in ZONE_OFFSET_HOURS.items() for x in (F.lit(k), F.lit(v))])
    minutes = (offsets[normalized_tz()] * 60).cast("int")
    utc = F.timestamp_add("MINUTE", -minutes, local_timestamp())
    # An instant (TIMESTAMP) built from the UTC wall clock, whatever the session zone.
    return F.make_timestamp(
        F.year(utc), F.month(utc), F.dayofmonth(utc), F.hour(utc), F.minute(utc), F.second(utc), F.lit("UTC")
    )


def start_windowed_spend(
    spark: SparkSession,
    source_dir: str,
    schema: T.StructType,
    target_dir: str,
    checkpoint_dir: str,
    window: str = "1 day",
    lateness: str = "2 days",
    files_per_batch: int | None = None,
    available_now: bool = True,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start the windowed spend stream.

    Spend per customer in tumbling event-time windows of the purchase instant (UTC). The
    watermark trails the largest event time seen by ``lateness``; a window is written
    once the watermark passes its end, and records older than the watermark are dropped.

    The state holds the latest version of each purchase in an open window, so a correction
    takes the place of the old amount and a repeat changes nothing. All purchases of a window
    leave the state in one batch, which sums them up per customer. A correction that moves a
    purchase to another window leaves the old one as it was.

    Each batch with closed windows appends its rows to the target, once. ``state_partitions``
    sets how many parts the state has, each saved with every batch, also one without rows; it
    is fixed when a checkpoint begins and defaults to the session's shuffle partitions.
    """
    if state_partitions:
        spark = spark.newSession()  # the caller's settings stay as they are
        spark.conf.set("spark.sql.shuffle.partitions", state_partitions)
    version = F.struct("ingested_at", "amount", "customer_id")
    source = purchase_source(spark, source_dir, schema, files_per_batch)
    rows = source.select("purchase_id", version.alias("version"), event_time_utc().alias("event_time"))
    purchases = (
        parsed_once(rows)  # the filter on event_time would work it out many times over
        .where(F.col("event_time").isNotNull())
        .withWatermark("event_time", lateness)
        .groupBy(F.window("event_time", window).alias("w"), "purchase_id")
        .agg(F.max("version").alias("version"))
    )

    def spend(closed: DataFrame) -> DataFrame:
        sums = closed.where("version.customer_id IS NOT NULL").groupBy("version.customer_id", "w").agg(
            F.count(F.lit(1)).alias("n_records"), F.sum("version.amount").alias("spend")
        )
        return sums.select(
            "customer_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "n_records", "spend"
        )

    w = purchases.writeStream.outputMode("append").foreachBatch(batch_writer(target_dir, spend))
    w = w.option("checkpointLocation", checkpoint_dir)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def read_windowed_spend(spark: SparkSession, target_dir: str) -> DataFrame:
    """The closed windows: ``customer_id, window_start, window_end, n_records, spend``."""
    return read_batches(spark, target_dir, SPEND_SCHEMA).drop("batch_id")
