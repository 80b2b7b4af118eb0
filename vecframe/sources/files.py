"""File sources and sinks: CSV and JSON round trips, and model tables in storage.

Readers always take a declared schema when one is known, so no job spends a pass over
the data on inference, and every reader runs in Spark's permissive mode: a bad cell
becomes null rather than failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vecframe.storage import new_output_dir, write_table

# CSV options that keep strings exactly as stored: no trimming, and an empty string
# written in quotes so that it stays distinct from a null (written as nothing).
_CSV_WRITE = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "quoteAll": "false",
    "emptyValue": '""',
    "nullValue": "",
    "escape": '"',
}
# A file with line breaks in cells cannot be split between tasks, so files are kept small.
_RECORDS_PER_FILE = 1_000_000
# On reading, an unquoted empty cell is null and a quoted one ("") the empty string. The
# null marker is set to a NUL character, which text data does not hold, so that "" is
# not turned into null as well.
_CSV_READ = {
    "header": "true",
    "mode": "PERMISSIVE",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "",
    "nullValue": "\u0000",
    "enforceSchema": "true",
    "escape": '"',
    "multiLine": "true",
}
# Text files of up to this many bytes are read whole, unless their name says that they are packed.
_SMALL_FILE = 1 << 20
_PACKED = r"\.(bz2|deflate|gz|lz4|passthrough|snappy|zst)$"
# Spark gives a task a few dozen small files, and each task writes files of its own. This many tasks share them.
_SMALL_FILE_TASKS = 1000


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV files with a header line into a new folder ``path``."""
    df.write.mode("errorifexists").options(**_CSV_WRITE, maxRecordsPerFile=_RECORDS_PER_FILE).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read CSV files with a header line.

    With ``schema`` the cells bind by position to the declared columns (the header line
    is skipped); without it the names come from the header and every column is a string.
    Blank lines are skipped; an empty unquoted cell is null.
    """
    reader = spark.read.options(**_CSV_READ)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def read_csv_headerless(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV files without a header, binding cells by position to ``schema``."""
    return spark.read.options(**{**_CSV_READ, "header": "false"}).schema(schema).csv(path)


def name_within(spark: SparkSession, folder: str) -> Column:
    """The path of the file a row comes from, starting below ``folder``."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    top = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toUri().getPath()
    # Spark gives the path as a URI, in which a plus sign stands for itself.
    whole = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    local = F.regexp_replace(whole, r"^[^/:]+:(//[^/]*)?(?=/)", "")
    return F.substring(local, len(top.rstrip("/")) + 2, 1 << 30)


def _lines_of_files(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of the text files below ``folder``: ``file_name, part, place, value``.

    ``part`` is the byte of the file at which a task began to read, and ``place`` counts up
    over the lines of that part. Spark's text reader can split and unpack files, but takes
    longer to open one than to read a thousand lines. So small files are read whole.
    """
    reader = spark.read.option("recursiveFileLookup", "true")
    file_name = name_within(spark, folder).alias("file_name")
    small = (F.col("_metadata.file_size") <= _SMALL_FILE) & ~F.col("_metadata.file_name").rlike(_PACKED)
    parts = reader.text(folder).where(~small).select(
        file_name, F.col("_metadata.file_block_start").alias("part"), F.monotonically_increasing_id().alias("place"), "value"
    )
    # In this charset each byte is one character, so that text which isn't UTF-8 stays as it is.
    text = F.regexp_replace(F.decode("content", "ISO-8859-1"), r"\A\xEF\xBB\xBF", "")
    files = reader.format("binaryFile").load(folder).where(small).select(file_name, text.alias("text"))
    lines = F.split("text", r"(?>\r\n|\r|\n)(?!\z)", -1)  # the last line keeps its end
    whole = files.coalesce(_SMALL_FILE_TASKS).where("text != ''").select("file_name", F.posexplode(lines).alias("place", "line"))
    value = F.encode(F.rtrim("line", F.lit("\r\n")), "ISO-8859-1").cast("string")
    return parts.union(whole.select("file_name", F.lit(0).cast("long"), F.col("place").cast("long"), value))


def read_text_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The text files below ``folder`` as one row per line (``file_name, value``).

    A line ends at LF, CR or CR LF; blank lines are kept. Large files are split between
    tasks. ``file_name`` is the path below the folder.
    """
    return _lines_of_files(spark, folder).select("file_name", "value")


def land_text_files(spark: SparkSession, folder: str) -> DataFrame:
    """The text files below ``folder`` as a landing table: ``file_name, line_no, value``.

    Lines are those of :func:`read_text_lines`, numbered from 1 in each file. Tasks read a
    large file in parts and can't know how many lines come before theirs. So the lines are
    stored with the byte at which their part begins and their place in reading order. Then
    the lines of each part are counted, and those of earlier parts added to the place.
    """
    lines = write_table(_lines_of_files(spark, folder), new_output_dir(spark, "landed_lines"))
    parts = lines.groupBy("file_name", "part").agg(F.count(F.lit(1)).alias("n"), F.min("place").alias("first"))
    earlier = Window.partitionBy("file_name").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("n").over(earlier), F.lit(0))
    parts = parts.select("file_name", "part", (before - F.col("first") + 1).alias("shift"))
    return lines.join(parts, ["file_name", "part"]).select(
        "file_name", (F.col("place") + F.col("shift")).cast("int").alias("line_no"), "value"
    )


def read_json(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read JSON Lines files; without a schema Spark infers one (an extra pass)."""
    reader = spark.read.option("mode", "PERMISSIVE")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def save_model(model: DataFrame, path: str) -> DataFrame:
    """Persist a model table as Parquet and return it as read back from storage."""
    model.write.mode("errorifexists").parquet(path)
    return load_model(model.sparkSession, path)


def load_model(spark: SparkSession, path: str) -> DataFrame:
    """Read a model table saved with :func:`save_model`."""
    return spark.read.parquet(path)
