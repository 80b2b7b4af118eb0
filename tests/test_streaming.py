"""Streaming jobs survive stops and restarts: files land in waves, the query is stopped
after each wave and restarted from its checkpoint, and the final tables equal the batch
results with nothing lost or counted twice."""

import tempfile
from pathlib import Path

from pyspark.sql import functions as F
from pyspark.sql import types as T

from vecframe.operators.relational import latest_versions
from vecframe.plans.purchases import PURCHASE_COLUMNS, VERSION_ORDER
from vecframe.sources import lines as L
from vecframe.streaming import lines as SL
from vecframe.streaming import purchases as SP
from vecframe.streaming.sinks import current_version

PURCHASE_SCHEMA = T.StructType(
    [
        T.StructField("purchase_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("date", T.StringType()),
        T.StructField("time", T.StringType()),
        T.StructField("tz", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
    ]
)


def folders():
    base = tempfile.mkdtemp(prefix="vecframe-stream-")
    return f"{base}/landing", f"{base}/target", f"{base}/checkpoint"


def purchases(spark, rows):
    df = spark.createDataFrame(rows, "purchase_id long, customer_id long, date string, time string, tz string, amount double, ts string")
    return df.withColumn("ingested_at", F.col("ts").cast("timestamp_ntz")).drop("ts").select(*PURCHASE_COLUMNS)


def test_purchase_upsert_survives_restarts_and_late_old_versions(spark):
    landing, target, ckpt = folders()
    wave1 = purchases(
        spark,
        [
            (1, 7, "2025-01-01", "10:00", "UTC", 5.0, "2025-01-01 10:01:00"),
            (1, 7, "2025-01-01", "10:00", "UTC", 6.0, "2025-01-03 00:00:00"),  # correction
            (2, 8, "2025-01-02", "9:00", " pst", 2.0, "2025-01-02 17:00:00"),
        ],
    )
    wave2 = purchases(
        spark,
        [
            (1, 7, "2025-01-01", "10:00", "UTC", 5.0, "2025-01-01 10:01:00"),  # old version, late
            (2, 8, "2025-01-02", "9:00", " pst", 2.0, "2025-01-02 17:00:00"),  # repeat
            (3, None, None, None, None, None, "2025-01-05 00:00:00"),
        ],
    )
    all_rows = wave1.unionByName(wave2)
    for wave in (wave1, wave2):
        wave.repartition(2).write.mode("append").parquet(landing)
        SP.start_purchase_upsert(spark, landing, PURCHASE_SCHEMA, target, ckpt, files_per_batch=1).awaitTermination()
    # A restart with nothing new changes nothing.
    SP.start_purchase_upsert(spark, landing, PURCHASE_SCHEMA, target, ckpt).awaitTermination()
    got = SP.read_latest_purchases(spark, target, PURCHASE_SCHEMA)
    want = latest_versions(all_rows, "purchase_id", VERSION_ORDER)
    assert sorted(got.collect()) == sorted(want.collect())
    assert {r.purchase_id: r.amount for r in got.collect()}[1] == 6.0


def test_people_ingest_appends_each_line_once(spark):
    landing, target, ckpt = folders()
    lines = spark.createDataFrame(
        [("a.txt", 1, "Ann, 3"), ("a.txt", 2, ""), ("b.txt", 1, "Bo,x"), ("c.csv", 1, "name,age"), ("d.txt", 1, "Di, 4")],
        "file_name string, line_no int, value string",
    )
    waves = [lines.where(F.col("file_name").isin("a.txt", "c.csv")), lines.where(~F.col("file_name").isin("a.txt", "c.csv"))]
    for wave in waves:
        wave.repartition(2, "file_name").write.mode("append").parquet(landing)
        SL.start_people_ingest(spark, landing, target, ckpt, files_per_batch=1).awaitTermination()
    SL.start_people_ingest(spark, landing, target, ckpt).awaitTermination()
    got = spark.read.parquet(target)
    assert sorted(got.collect()) == sorted(L.people_text(lines.where(F.col("file_name").endswith(".txt"))).collect())


def test_study_fits_one_row_per_file(spark):
    landing, target, ckpt = folders()
    lines = spark.createDataFrame(
        [("s1.csv", i, f"d{i},{i},{(i * 7) % 5},{2 * i + 1}") for i in range(1, 9)]
        + [("s2.csv", i, f"d{i},{i % 4},{i},{i}") for i in range(1, 9)],
        "file_name string, line_no int, value string",
    )
    for name in ("s1.csv", "s2.csv"):
        lines.where(F.col("file_name") == name).coalesce(1).write.mode("append").parquet(landing)
        SL.start_study_fits(spark, landing, target, ckpt, files_per_batch=1).awaitTermination()
    SL.start_study_fits(spark, landing, target, ckpt).awaitTermination()
    got = {r.file_name: r for r in SL.read_study_fits(spark, target).collect()}
    assert set(got) == {"s1.csv", "s2.csv"}
    assert got["s1.csv"].weights[0] == 2.0 or abs(got["s1.csv"].weights[0] - 2.0) < 1e-9


def test_hourly_action_counts_drop_repeats_and_keep_late_rows(spark):
    landing, target, ckpt = folders()
    acts = spark.createDataFrame(
        [
            (1, 3, "2025-01-01 10:15:00"),
            (1, 3, "2025-01-01 10:15:00"),  # repeated delivery
            (2, None, "2025-01-01 10:59:59"),
            (2, 3, "2025-01-01 11:00:00"),
        ],
        "uid long, action int, at string",
    ).withColumn("at", F.col("at").cast("timestamp_ntz"))
    late = spark.createDataFrame([(1, 3, "2025-01-01 10:15:00"), (3, 3, "2024-12-31 10:20:00")], "uid long, action int, at string").withColumn(
        "at", F.col("at").cast("timestamp_ntz")
    )
    for wave in (acts, late):
        wave.write.mode("append").parquet(landing)
        SL.start_hourly_action_counts(spark, landing, target, ckpt).awaitTermination()
    got = {(str(r.hour), r.action): r.n for r in SL.read_hourly_action_counts(spark, target).collect()}
    assert got == {
        ("2025-01-01 10:00:00", 3): 1,
        ("2025-01-01 10:00:00", None): 1,
        ("2025-01-01 11:00:00", 3): 1,
        ("2024-12-31 10:00:00", 3): 1,
    }


def test_windowed_spend_closes_windows_by_watermark(spark):
    landing, target, ckpt = folders()
    early = purchases(
        spark,
        [
            (1, 7, "2025-01-01", "10:00", "UTC", 5.0, "2025-01-01 10:01:00"),
            (1, 7, "2025-01-01", "10:00", "UTC", 5.0, "2025-01-01 10:01:00"),  # repeat
            (2, 7, "2025-01-01", "23:00", "PST", 3.0, "2025-01-02 07:01:00"),  # 2025-01-02 07:00 UTC
        ],
    )
    later = purchases(spark, [(3, 7, "2025-01-10", "10:00", "UTC", 1.0, "2025-01-10 10:01:00")])
    too_late = purchases(spark, [(4, 7, "2025-01-01", "12:00", "UTC", 100.0, "2025-01-11 00:00:00")])
    for wave in (early, later, too_late, purchases(spark, [(5, 8, "2025-02-01", "10:00", "UTC", 1.0, "2025-02-01 10:00:00")])):
        wave.coalesce(1).write.mode("append").parquet(landing)
        SP.start_windowed_spend(spark, landing, PURCHASE_SCHEMA, target, ckpt).awaitTermination()
    got = {(str(r.window_start)[:10], r.customer_id): (r.n_records, r.spend) for r in spark.read.parquet(target).collect()}
    assert got[("2025-01-01", 7)] == (1, 5.0)  # the late 100.0 record was dropped
    assert got[("2025-01-02", 7)] == (1, 3.0)
    assert got[("2025-01-10", 7)] == (1, 1.0)


def test_windowed_spend_counts_a_corrected_purchase_once(spark):
    landing, target, ckpt = folders()
    first = [(1, 7, "2025-01-01", "10:00", "UTC", 5.0, "2025-01-01 10:01:00"), (2, 7, "2025-01-01", "11:00", "UTC", 1.0, "2025-01-01 11:00:00")]
    corrected = [(1, 7, "2025-01-01", "10:00", "UTC", 8.0, "2025-01-01 18:00:00"), (9, 8, "2025-01-02", "10:00", "UTC", None, "2025-01-02 10:00:00")]
    old = [(1, 7, "2025-01-01", "10:00", "UTC", 5.0, "2025-01-01 10:01:00"), (3, None, "2025-01-01", "10:00", "UTC", 5.0, "2025-01-01 10:01:00")]
    for wave in (first, corrected, old, [(5, 8, "2025-02-01", "10:00", "UTC", 1.0, "2025-02-01 10:00:00")]):
        purchases(spark, wave).coalesce(1).write.mode("append").parquet(landing)
        SP.start_windowed_spend(spark, landing, PURCHASE_SCHEMA, target, ckpt, state_partitions=2).awaitTermination()
    got = SP.read_windowed_spend(spark, target).selectExpr("customer_id", "string(date(window_start))", "n_records", "spend")
    assert sorted(map(tuple, got.collect())) == [(7, "2025-01-01", 2, 9.0), (8, "2025-01-02", 1, None)]
    assert spark.conf.get("spark.sql.shuffle.partitions") != "2"


def test_each_batch_leaves_one_row_per_purchase(spark):
    landing, target, ckpt = folders()
    for day in range(1, 6):
        purchases(spark, [(i, 7, None, None, None, float(day), f"2025-01-0{day} 00:00:00") for i in (1, day)]).coalesce(1).write.mode("append").parquet(landing)
    SP.start_purchase_upsert(spark, landing, PURCHASE_SCHEMA, target, ckpt, files_per_batch=1).awaitTermination()
    stored = spark.read.parquet(current_version(spark, target))
    assert sorted((r.purchase_id, r.amount) for r in stored.collect()) == [(1, 5.0), (2, 2.0), (3, 3.0), (4, 4.0), (5, 5.0)]
    assert len(list(Path(target).glob("version=*"))) == 2
