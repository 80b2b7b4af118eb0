"""Measured-body jobs: volumes, grouped volume statistics and a CSV round trip."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vecframe.functions import udfs
from vecframe.functions.scalar import box_volume
from vecframe.operators.relational import SchemaMismatch, conform_schema
from vecframe.sources import files
from vecframe.storage import new_output_dir, read_table

BODY_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("width", T.DoubleType()),
        T.StructField("height", T.DoubleType()),
        T.StructField("depth", T.DoubleType()),
        T.StructField("material", T.StringType()),
        T.StructField("color", T.StringType()),
    ]
)


def with_volume(bodies: DataFrame) -> DataFrame:
    return bodies.withColumn("volume", box_volume("width", "height", "depth"))


def body_volumes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Volume of each body: width times height times depth, null if a size is missing."""
    return with_volume(read_table(spark, base_dir, "bodies")).select("id", "volume")


COLOR_VOLUME_SQL = """
SELECT color, count(*) AS n, sum(box_volume(width, height, depth)) AS volume_sum
FROM bodies_raw
GROUP BY color
"""


def body_color_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bodies per color as stored (null its own group) with their total volume.

    The volume is the named SQL function ``box_volume``, reusable from any query.
    """
    udfs.register_box_volume(spark)
    read_table(spark, base_dir, "bodies").createOrReplaceTempView("bodies_raw")
    return spark.sql(COLOR_VOLUME_SQL)


def body_material_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per normalized material: body count and volume count, mean, sample sd and max."""
    bodies = with_volume(read_table(spark, base_dir, "bodies"))
    return (
        bodies.select(F.lower(F.trim("material")).alias("material"), "volume")
        .groupBy("material")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count("volume").alias("n_volume"),
            F.avg("volume").alias("mean_volume"),
            F.stddev_samp("volume").alias("stddev_volume"),
            F.max("volume").alias("max_volume"),
        )
    )


def body_csv_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write bodies as CSV with a header, read them back with the declared body schema
    and bind them to the body record type.

    Binding an all-string read of the same files is rejected (string to number is not
    a safe cast); see :func:`vecframe.operators.relational.conform_schema`.
    """
    bodies = read_table(spark, base_dir, "bodies").select(*BODY_SCHEMA.fieldNames())
    path = new_output_dir(spark, "body_csv")
    files.write_csv(bodies, path)
    if binds_as_strings(spark, path):
        raise SchemaMismatch("an all-string read of the body files was bound to the body record type")
    typed = files.read_csv(spark, path, BODY_SCHEMA)
    return conform_schema(typed, BODY_SCHEMA)


def binds_as_strings(spark: SparkSession, path: str) -> bool:
    """Whether the files read with header names and all-string columns bind to the body
    record type (they must not: string to number is not a safe cast)."""
    try:
        conform_schema(files.read_csv(spark, path), BODY_SCHEMA)
    except SchemaMismatch:
        return False
    return True


# Reference SQL (DuckDB) for the jobs above, over the tables registered as views.
BODY_VOLUMES_SQL = "SELECT id, width * height * depth AS volume FROM bodies"

COLOR_VOLUME_TOTALS_SQL = """
SELECT color, count(*)::BIGINT AS n, sum(width * height * depth) AS volume_sum FROM bodies GROUP BY color
"""

MATERIAL_STATS_SQL = """
SELECT lower(trim(material)) AS material, count(*)::BIGINT AS n, count(width * height * depth)::BIGINT AS n_volume,
       avg(width * height * depth) AS mean_volume, stddev_samp(width * height * depth) AS stddev_volume,
       max(width * height * depth) AS max_volume
FROM bodies GROUP BY lower(trim(material))
"""

BODY_ROWS_SQL = "SELECT id, width, height, depth, material, color FROM bodies"
