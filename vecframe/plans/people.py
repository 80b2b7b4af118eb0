"""People jobs over the landing tables of people text, CSV and JSON files.

Every job is a projection over the line table plus at most one per-file aggregation
(a CSV header, a JSON file's binding status) joined back by file name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vecframe.functions.scalar import is_blank
from vecframe.operators import relational as rel
from vecframe.sources import lines as L
from vecframe.storage import materialize, new_output_dir, read_table, write_table


def _text_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.with_suffix(read_table(spark, base_dir, "person_lines"), ".txt")


def _csv_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.with_suffix(read_table(spark, base_dir, "person_lines"), ".csv")


def people_text_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parse ``name, age`` text files into typed records and write them as a table."""
    typed = L.people_text(_text_lines(spark, base_dir))
    return write_table(typed, new_output_dir(spark, "people_text"))


def people_text_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validate people text lines: passing lines go to a typed table, failing lines with
    their reason to a quarantine table. Returns file_name, line_no, reason per line."""
    checked = L.people_text_checked(_text_lines(spark, base_dir))
    clean, bad = rel.split_by_reason(
        checked, "reason", new_output_dir(spark, "people_text_checked"), ["file_name", "line_no", "name", "age"]
    )
    return clean.select("file_name", "line_no", F.lit(None).cast("string").alias("reason")).unionByName(
        bad.select("file_name", "line_no", "reason")
    )


def people_csv_header_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """People CSV files read with the declared schema ``name string, age long``: the
    header line is skipped and cells bind by position."""
    return L.people_csv_positional(_csv_lines(spark, base_dir)).select("file_name", "name", "age")


def people_csv_all_strings(spark: SparkSession, base_dir: str) -> DataFrame:
    """People CSV files with column names from each file's header, all values strings."""
    return L.people_csv_by_header(_csv_lines(spark, base_dir)).select("file_name", "name", "age")


def people_json_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """JSON Lines people files to name, integral age and email, flagging bad lines."""
    return L.people_json(read_table(spark, base_dir, "person_json"))


OVER_50_SQL = """
SELECT file_name, line_no, name, age
FROM people_json_rows
WHERE age > 50
"""


def people_json_over_50(spark: SparkSession, base_dir: str) -> DataFrame:
    """People from the JSON files older than 50, through a named view and SQL."""
    rows = L.parsed_once(L.people_json(read_table(spark, base_dir, "person_json")))
    rows.createOrReplaceTempView("people_json_rows")
    return spark.sql(OVER_50_SQL)


def people_json_age_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Non-blank JSON people lines per integral age; unknown ages form one null group."""
    rows = L.people_json(read_table(spark, base_dir, "person_json"))
    return rel.count_by(rows, "age")


def _kind_flags(kind):
    number = (kind == "BIGINT") | (kind == "DOUBLE") | (kind == "FLOAT") | kind.startswith("DECIMAL")
    return number, kind == "BIGINT", kind == "BOOLEAN"


def people_json_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    """Inferred schema of the JSON people files: each top-level key and its type.

    The type holds all the key's values: bigint (all integral within long range),
    double (numbers, some not integral), boolean, else string. Keys are numbered in
    code-point order of their names.
    """
    lines = read_table(spark, base_dir, "person_json").where(~is_blank("value"))
    objs = lines.select(L.json_value("value").alias("_o")).where(F.col("_o").isNotNull())
    entries = F.explode(F.variant_get("_o", "$", "map<string, variant>"))
    fields = objs.select(entries.alias("key", "value")).select(
        "key", F.schema_of_variant("value").alias("kind")
    )
    number, integral, boolean = _kind_flags(F.col("kind"))
    present = F.col("kind") != "VOID"
    per_key = fields.groupBy("key").agg(
        F.count_if(present).alias("n"),
        F.count_if(present & integral).alias("n_int"),
        F.count_if(present & number).alias("n_num"),
        F.count_if(present & boolean).alias("n_bool"),
    )
    kind = (
        F.when(F.col("n") == 0, "string")
        .when(F.col("n_int") == F.col("n"), "bigint")
        .when(F.col("n_num") == F.col("n"), "double")
        .when(F.col("n_bool") == F.col("n"), "boolean")
        .otherwise("string")
    )
    # One row per field name, stored once so numbering does not re-read the lines.
    typed = materialize(per_key.select(F.col("key").alias("field"), kind.alias("type")), "people_json_schema")
    return rel.number_in_order(typed, "field").select("field", "type", "position")


def _json_binding(lines: DataFrame) -> DataFrame:
    obj = L.json_value("value")
    rows = lines.select("file_name", "line_no", obj.alias("_o"))
    name_kind = F.schema_of_variant(F.variant_get("_o", "$.name", "variant"))
    age_kind = F.schema_of_variant(F.variant_get("_o", "$.age", "variant"))
    name_ok = name_kind.isNull() | name_kind.isin("STRING", "VOID")
    age_ok = age_kind.isNull() | age_kind.isin("BIGINT", "VOID")
    return rows.select(
        "file_name",
        "line_no",
        F.col("_o").isNotNull().alias("is_object"),
        (F.col("_o").isNotNull() & ~(name_ok & age_ok)).alias("unsafe"),
        L.json_field_string(F.col("_o"), "name").alias("name"),
        L.json_field_long(F.col("_o"), "age").alias("age"),
    )


def people_json_conform(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bind each JSON people file to ``name string, age long``.

    A file is rejected when any of its JSON objects has a name that is not a string or
    an age that is not an integral number (null and missing are fine). Rows of bound
    files are written as a typed table; the result lists every file with its status.
    """
    lines = read_table(spark, base_dir, "person_json")
    checked = _json_binding(lines)
    # Blank and malformed lines are not objects and never make a file unsafe.
    per_file = checked.groupBy("file_name").agg(
        F.count_if("is_object").alias("n_objects"), F.max(F.col("unsafe").cast("int")).alias("_bad")
    )
    status = per_file.select(
        "file_name",
        F.when(F.col("_bad") == 1, "rejected").otherwise("bound").alias("status"),
        F.col("n_objects").cast("long").alias("n_objects"),
    )
    status = write_table(status, new_output_dir(spark, "people_json_conform", "status"))
    bound_rows = checked.where("is_object").join(
        status.where(F.col("status") == "bound").select("file_name"), "file_name", "left_semi"
    )
    write_table(
        bound_rows.select("file_name", "line_no", "name", "age"),
        new_output_dir(spark, "people_json_conform", "bound_rows"),
    )
    return status


def people_all_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """People from text, CSV and JSON files in one typed table with their source."""
    txt = L.people_text(_text_lines(spark, base_dir)).select(
        F.lit("txt").alias("source"), "file_name", "name", "age"
    )
    csv = L.people_csv_positional(_csv_lines(spark, base_dir)).select(
        F.lit("csv").alias("source"), "file_name", "name", "age"
    )
    json = (
        L.people_json(read_table(spark, base_dir, "person_json"))
        .where(~F.col("bad_line"))
        .select(F.lit("json").alias("source"), "file_name", "name", "age")
    )
    combined = txt.unionByName(csv).unionByName(json)
    return write_table(combined, new_output_dir(spark, "people_all_sources"))


def student_roster_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tab-separated student roster lines to typed records, written as a table."""
    typed = L.student_roster(read_table(spark, base_dir, "student_lines"))
    return write_table(typed, new_output_dir(spark, "student_roster"))


def student_dept_age_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per normalized department: students, ages known, mean, sample sd and max age."""
    roster = L.student_roster(read_table(spark, base_dir, "student_lines"))
    return (
        roster.where(F.col("dept").isNotNull())
        .select(F.lower(F.trim("dept")).alias("dept"), "age")
        .groupBy("dept")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count("age").alias("n_age"),
            F.avg("age").alias("mean_age"),
            F.stddev_samp("age").alias("stddev_age"),
            F.max("age").alias("max_age"),
        )
    )


# Reference SQL (DuckDB) for the jobs above, over the tables registered as views.
_TRIMMED_AGE = r"regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"
PEOPLE_TEXT_ROWS_SQL = (
    """
WITH parts AS (
    SELECT file_name, line_no, string_split(value, ',') AS f FROM person_lines
    WHERE ends_with(file_name, '.txt')
)
SELECT file_name, line_no, f[1] AS name,
       CASE WHEN regexp_full_match("""
    + _TRIMMED_AGE
    + """, '[+-]?[0-9]+') THEN TRY_CAST("""
    + _TRIMMED_AGE
    + """ AS BIGINT) END AS age
FROM parts WHERE len(list_filter(f, lambda x: x <> '')) > 0
"""
)

PEOPLE_TEXT_REASONS_SQL = (
    """
WITH parts AS (
    SELECT file_name, line_no, string_split(value, ',') AS f FROM person_lines
    WHERE ends_with(file_name, '.txt')
)
SELECT file_name, line_no,
  CASE
    WHEN len(f) < 2 THEN 'short'
    WHEN regexp_full_match(f[1], '[\\p{Z}\\t\\n\\x0B\\f\\r\\x{85}]*') THEN 'name'
    WHEN NOT regexp_full_match("""
    + _TRIMMED_AGE
    + """, '[+-]?[0-9]+') OR TRY_CAST("""
    + _TRIMMED_AGE
    + """ AS BIGINT) IS NULL THEN 'age'
    WHEN len(f) > 2 THEN 'extra'
  END AS reason
FROM parts WHERE len(list_filter(f, lambda x: x <> '')) > 0
"""
)

_JSON_ROWS_CTE = """
rows AS (
    SELECT file_name, line_no,
           CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END AS is_object,
           CASE WHEN json_valid(value) THEN json_type(value, '$.name') END AS name_kind,
           CASE WHEN json_valid(value) THEN json_type(value, '$.age') END AS age_kind,
           CASE WHEN json_valid(value) THEN json_type(value, '$.email') END AS email_kind,
           value
    FROM person_json
    WHERE regexp_replace(value, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') <> ''
), people AS (
    SELECT file_name, line_no,
           CASE WHEN is_object AND name_kind = 'VARCHAR' THEN json_extract_string(value, '$.name') END AS name,
           CASE WHEN is_object AND age_kind IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(json_extract_string(value, '$.age') AS BIGINT) END AS age,
           CASE WHEN is_object AND email_kind = 'VARCHAR' THEN json_extract_string(value, '$.email') END AS email,
           NOT is_object AS bad_line
    FROM rows
)
"""

PEOPLE_JSON_ROWS_SQL = "WITH " + _JSON_ROWS_CTE + " SELECT * FROM people"
PEOPLE_OVER_50_SQL = "WITH " + _JSON_ROWS_CTE + " SELECT file_name, line_no, name, age FROM people WHERE age > 50"
PEOPLE_PER_AGE_SQL = "WITH " + _JSON_ROWS_CTE + " SELECT age, count(*)::BIGINT AS n FROM people GROUP BY age"

JSON_FIELD_TYPES_SQL = """
WITH objs AS (
    SELECT value FROM person_json
    WHERE CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END
), kv AS (
    SELECT k, json_type(json_extract(value, '$."' || k || '"')) AS kind
    FROM (SELECT value, unnest(json_keys(value)) AS k FROM objs)
), per_key AS (
    SELECT k,
           count(*) FILTER (WHERE kind <> 'NULL') AS n,
           count(*) FILTER (WHERE kind IN ('BIGINT', 'UBIGINT')) AS n_int,
           count(*) FILTER (WHERE kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) AS n_num,
           count(*) FILTER (WHERE kind = 'BOOLEAN') AS n_bool
    FROM kv GROUP BY k
)
SELECT k AS field,
       CASE WHEN n = 0 THEN 'string' WHEN n_int = n THEN 'bigint' WHEN n_num = n THEN 'double'
            WHEN n_bool = n THEN 'boolean' ELSE 'string' END AS type,
       (row_number() OVER (ORDER BY k))::INTEGER AS position
FROM per_key
"""

JSON_FILE_BINDING_SQL = """
WITH rows AS (
    SELECT file_name,
           CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END AS is_object,
           CASE WHEN json_valid(value) THEN json_type(value, '$.name') END AS name_kind,
           CASE WHEN json_valid(value) THEN json_type(value, '$.age') END AS age_kind
    FROM person_json
)
SELECT file_name,
       CASE WHEN bool_or(is_object AND (coalesce(name_kind, 'NULL') NOT IN ('VARCHAR', 'NULL')
                                    OR coalesce(age_kind, 'NULL') NOT IN ('BIGINT', 'UBIGINT', 'NULL')))
            THEN 'rejected' ELSE 'bound' END AS status,
       count(*) FILTER (WHERE is_object)::BIGINT AS n_objects
FROM rows GROUP BY file_name
"""

_STUDENT_AGE = r"regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"
_STUDENT_PARTS_CTE = (
    """
parts AS (SELECT file_name, line_no, string_split(value, chr(9)) AS f FROM student_lines),
roster AS (
    SELECT file_name, line_no, f[1] AS name, f[2] AS dept,
           CASE WHEN regexp_full_match("""
    + _STUDENT_AGE
    + """, '[+-]?[0-9]+') THEN TRY_CAST("""
    + _STUDENT_AGE
    + """ AS INTEGER) END AS age
    FROM parts WHERE len(list_filter(f, lambda x: x <> '')) > 0
)
"""
)
STUDENT_ROSTER_SQL = "WITH " + _STUDENT_PARTS_CTE + " SELECT * FROM roster"
DEPT_AGE_STATS_SQL = (
    "WITH "
    + _STUDENT_PARTS_CTE
    + """
SELECT lower(trim(dept)) AS dept, count(*)::BIGINT AS n, count(age)::BIGINT AS n_age, avg(age) AS mean_age,
       stddev_samp(age) AS stddev_age, max(age) AS max_age
FROM roster WHERE dept IS NOT NULL GROUP BY lower(trim(dept))
"""
)

# CSV cells of a two-column line by pattern: a cell is a quoted string (with "" for a
# quote) or text up to the next comma; quotes are removed, an empty unquoted cell is null.
_CELL = """'^("([^"]|"")*"|[^,]*)'"""
_CSV_CELLS_CTE = (
    """
csv_lines AS (
    SELECT file_name, line_no, value FROM person_lines
    WHERE ends_with(file_name, '.csv') AND regexp_replace(value, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') <> ''
), headed AS (
    SELECT *, min(line_no) OVER (PARTITION BY file_name) AS header_line,
           first(value ORDER BY line_no) OVER (PARTITION BY file_name) AS header
    FROM csv_lines
), split1 AS (
    SELECT file_name, line_no, header, value, regexp_extract(value, """
    + _CELL
    + """, 1) AS raw1 FROM headed WHERE line_no > header_line
), split2 AS (
    SELECT *, CASE WHEN length(raw1) < length(value) THEN substr(value, length(raw1) + 2) END AS rest FROM split1
), raw AS (
    SELECT *, CASE WHEN rest IS NOT NULL THEN regexp_extract(rest, """
    + _CELL
    + """, 1) END AS raw2,
           regexp_extract(header, """
    + _CELL
    + """, 1) AS hraw1 FROM split2
), cells AS (
    SELECT file_name, line_no,
           CASE WHEN raw1 = '' THEN NULL WHEN raw1 LIKE '"%' THEN replace(substr(raw1, 2, length(raw1) - 2), '""', '"') ELSE raw1 END AS c1,
           CASE WHEN raw2 IS NULL OR raw2 = '' THEN NULL
                WHEN raw2 LIKE '"%' THEN replace(substr(raw2, 2, length(raw2) - 2), '""', '"') ELSE raw2 END AS c2,
           lower(trim(hraw1)) AS h1,
           lower(trim(CASE WHEN length(hraw1) < length(header) THEN regexp_extract(substr(header, length(hraw1) + 2), """
    + _CELL
    + """, 1) END)) AS h2
    FROM raw
)
"""
)

CSV_BY_POSITION_SQL = (
    "WITH "
    + _CSV_CELLS_CTE
    + """
SELECT file_name, c1 AS name, CASE WHEN regexp_full_match(c2, '[+-]?[0-9]+') THEN TRY_CAST(c2 AS BIGINT) END AS age
FROM cells
"""
)

CSV_BY_HEADER_SQL = (
    "WITH "
    + _CSV_CELLS_CTE
    + """
SELECT file_name,
       CASE WHEN h1 = 'name' THEN c1 WHEN h2 = 'name' THEN c2 END AS name,
       CASE WHEN h1 = 'age' THEN c1 WHEN h2 = 'age' THEN c2 END AS age
FROM cells
"""
)

ALL_SOURCES_SQL = (
    "WITH "
    + _CSV_CELLS_CTE
    + ", txt AS ("
    + PEOPLE_TEXT_ROWS_SQL
    + "), "
    + _JSON_ROWS_CTE.strip()
    + """
SELECT 'txt' AS source, file_name, name, age FROM txt
UNION ALL
SELECT 'csv', file_name, c1, CASE WHEN regexp_full_match(c2, '[+-]?[0-9]+') THEN TRY_CAST(c2 AS BIGINT) END FROM cells
UNION ALL
SELECT 'json', file_name, name, age FROM people WHERE NOT bad_line
"""
)
