"""Where jobs put the tables they write.

Jobs that must persist a result (a clean table, a quarantine table, a saved model) write
it below the shared folder the cluster names in ``spark.checkpoint.dir``. Every call gets
its own fresh sub-folder, so concurrent or repeated runs never collide and nothing that
was written by someone else is ever overwritten or removed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide shared folder named by ``spark.checkpoint.dir``."""
    path = spark.conf.get(CHECKPOINT_KEY, None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            f"{CHECKPOINT_KEY} is not set: jobs that write tables need a shared folder "
            "visible to every executor"
        )
    return path.rstrip("/")


def new_output_dir(spark: SparkSession, job: str, part: str | None = None) -> str:
    """A fresh, not yet existing folder for one run of ``job``."""
    run = uuid.uuid4().hex
    base = f"{shared_dir(spark)}/vecframe/{job}/{run}"
    return f"{base}/{part}" if part else base


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to ``path`` and return the table read back.

    Reading the written files back cuts the lineage: later actions start from the
    stored table instead of recomputing the plan, and a lost executor only costs the
    re-read of a file.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def remove_table(spark: SparkSession, path: str) -> None:
    """Remove an intermediate table that the same run has written and no longer needs."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(where, True)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from the folder ``base_dir``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def materialize(df: DataFrame, job: str) -> DataFrame:
    """Store a small intermediate table (such as a moment table, one row per group) and
    return it read back.

    Several fits reading the same moment table would otherwise each re-run the scan and
    aggregation behind it, because the optimizer prunes different unused columns in each
    branch and no shuffle is shared. Writing the few rows once keeps the input read once.
    """
    return write_table(df, new_output_dir(df.sparkSession, job, "moments"))
