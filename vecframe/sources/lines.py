"""Parsers for landing tables that hold text files line by line.

A landing table has ``file_name string, line_no int, value string``: one row per line of
a source file. Each parser is a single projection (plus a filter) over such a table, so
it is a narrow, pipelined stage that scales with the table and keeps ``file_name`` and
``line_no`` as the identity of every parsed record. Malformed input never fails a job:
a field that does not have the expected shape becomes null.

File-level context that some formats need (a CSV file's header line, a labeled file's
feature count) is aggregated per file and joined back, never gathered with a window
over a whole file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vecframe.functions.scalar import (
    empty_to_null,
    field,
    is_blank,
    is_white,
    parse_double,
    parse_int,
    parse_long,
    trim_control,
)

ID_COLS = ("file_name", "line_no")


def split_fields(value: Column | str, sep: str) -> Column:
    """Split at every occurrence of the literal separator, keeping empty fields."""
    import re

    v = F.col(value) if isinstance(value, str) else value
    return F.split(v, re.escape(sep), -1)


def all_fields_empty(fields: Column) -> Column:
    """True when every field of a split line is the empty string (``''``, ``',,'``)."""
    return ~F.exists(fields, lambda f: f != F.lit(""))


def with_suffix(lines: DataFrame, suffix: str) -> DataFrame:
    """Lines of the files whose name ends with ``suffix``."""
    return lines.where(F.col("file_name").endswith(suffix))


# ---------------------------------------------------------------------------------------
# Comma-separated people lines (``name, age``)
# ---------------------------------------------------------------------------------------


def people_text(lines: DataFrame) -> DataFrame:
    """``name, age`` lines to ``file_name, line_no, name, age bigint``.

    Lines whose comma-separated fields are all empty give no row. The name is field 1 as
    written; the age is field 2 trimmed of characters at or below U+0020, a long when it
    is a sign and digits, else null.
    """
    parts = split_fields("value", ",")
    return (
        lines.select(*ID_COLS, parts.alias("_f"))
        .where(~all_fields_empty(F.col("_f")))
        .select(
            *ID_COLS,
            field("_f", 1).alias("name"),
            parse_long(field("_f", 2)).alias("age"),
        )
    )


def people_text_reason(fields: Column) -> Column:
    """First failed check of a split people line: short, name, age, extra; else null."""
    name = field(fields, 1)
    age = parse_long(field(fields, 2))
    return (
        F.when(F.size(fields) < 2, F.lit("short"))
        .when(is_white(name), F.lit("name"))
        .when(age.isNull(), F.lit("age"))
        .when(F.size(fields) > 2, F.lit("extra"))
    )


def people_text_checked(lines: DataFrame) -> DataFrame:
    """People text lines with typed fields and the ``reason`` they fail, null if clean."""
    parts = split_fields("value", ",")
    return (
        lines.select(*ID_COLS, parts.alias("_f"))
        .where(~all_fields_empty(F.col("_f")))
        .select(
            *ID_COLS,
            field("_f", 1).alias("name"),
            parse_long(field("_f", 2)).alias("age"),
            people_text_reason(F.col("_f")).alias("reason"),
        )
    )


# ---------------------------------------------------------------------------------------
# Tab-separated student rosters
# ---------------------------------------------------------------------------------------


def student_roster(lines: DataFrame) -> DataFrame:
    """``name<TAB>dept<TAB>age`` lines to ``file_name, line_no, name, dept, age int``."""
    parts = split_fields("value", "\t")
    return (
        lines.select(*ID_COLS, parts.alias("_f"))
        .where(~all_fields_empty(F.col("_f")))
        .select(
            *ID_COLS,
            field("_f", 1).alias("name"),
            field("_f", 2).alias("dept"),
            parse_int(field("_f", 3)).alias("age"),
        )
    )


# ---------------------------------------------------------------------------------------
# CSV files held line by line
# ---------------------------------------------------------------------------------------


# A cell with the comma before it: quoted, with doubled quotes inside, or up to the next comma.
CSV_CELL = r',("(?:[^"]++|"")*+"(?=,|\z)|[^,]*+)'


def csv_fields(value: Column | str) -> Column:
    """The cells of one CSV record as written, quotes included."""
    v = F.col(value) if isinstance(value, str) else value
    return F.regexp_extract_all(F.concat(F.lit(","), v), F.lit(CSV_CELL), F.lit(1))


def csv_cells(value: Column | str) -> Column:
    """All cells of one CSV record, an array of strings.

    Double quotes enclose a cell, which may then hold commas and, doubled, quotes. An empty
    cell without quotes is null.
    """
    return unquoted(csv_fields(value))


def unquoted(fields: Column | str) -> Column:
    """Cells as written without the quotes that enclose them; an empty one is null."""
    quoted = r'(?s)"(.*)"'
    return F.transform(
        fields,
        lambda c: F.when(c.startswith('"') & c.rlike(rf"\A{quoted}\z"), F.replace(F.regexp_extract(c, quoted, 1), F.lit('""'), F.lit('"'))).when(
            c != "", c
        ),
    )


def study_records(lines: DataFrame) -> DataFrame:
    """Header-less study CSV lines bound by position to ``id, X1, X2, Y``.

    Blank lines give no row. Numbers may be surrounded by white space; an empty, missing
    or non-numeric number is null, and an empty id is null.
    """
    cells = csv_cells("value")
    return (
        lines.where(~is_blank("value"))
        .select(*ID_COLS, cells.alias("_c"))
        .select(
            *ID_COLS,
            F.get("_c", 0).alias("id"),
            parse_double(F.get("_c", 1), trim=True).alias("X1"),
            parse_double(F.get("_c", 2), trim=True).alias("X2"),
            parse_double(F.get("_c", 3), trim=True).alias("Y"),
        )
    )


def study_records_checked(lines: DataFrame) -> DataFrame:
    """Header-less study CSV lines with ``bad_record``, the whole line if it doesn't fit.

    A record fits ``id, X1, X2, Y`` when every quote that opens a cell is closed, there are
    exactly four cells, and each of the last three is empty or a decimal number, white space
    around it allowed. Of a record that doesn't fit nothing is bound. Blank lines give no row.
    """
    names = ("X1", "X2", "Y")
    unclosed = F.exists("_f", lambda c: c.startswith('"') & (F.regexp_count(c, F.lit('"')) % 2 == 1))
    fits = (F.size("_c") == 4) & ~unclosed
    for i in range(1, 4):
        cell = F.get("_c", i)
        fits = fits & (F.get("_x", i - 1).isNotNull() | cell.isNull() | is_blank(cell))
    # Each step is used several times by the next one, and worked out once.
    rows = lines.where(~is_blank("value")).withColumn("_f", csv_fields("value")).withColumn("_c", unquoted("_f"))
    rows = rows.withColumn("_x", F.array(*[parse_double(F.get("_c", i), trim=True) for i in range(1, 4)]))
    return rows.withColumn("_fits", fits).select(
        *[c for c in ID_COLS if c in lines.columns],
        F.when(F.col("_fits"), empty_to_null(F.get("_c", 0))).alias("id"),
        *[F.when(F.col("_fits"), F.get("_x", i)).alias(name) for i, name in enumerate(names)],
        F.when(~F.col("_fits"), F.col("value")).alias("bad_record"),
    )


def csv_with_header(lines: DataFrame) -> DataFrame:
    """Data lines of CSV files with a header, with the header line's cells attached.

    The header of a file is its first non-blank line; it is found by a per-file
    aggregation (one small row per file) joined back to the lines. Output:
    ``file_name, line_no, value, header`` for every non-blank line after the header.
    """
    body = lines.where(~is_blank("value"))
    headers = body.groupBy("file_name").agg(
        F.min_by(F.struct("line_no", "value"), "line_no").alias("_h")
    ).select("file_name", F.col("_h.line_no").alias("_h_line"), F.col("_h.value").alias("header"))
    return (
        body.join(headers, "file_name")
        .where(F.col("line_no") > F.col("_h_line"))
        .drop("_h_line")
    )


def people_csv_positional(lines: DataFrame) -> DataFrame:
    """People CSV data lines bound by position: cell 1 is name, cell 2 is age (long).

    The header's names are ignored. The age is a long only when the untrimmed cell is a
    sign and digits.
    """
    return csv_with_header(lines).select("file_name", "line_no", csv_cells("value").alias("_c")).select(
        "file_name",
        "line_no",
        F.get("_c", 0).alias("name"),
        parse_long(F.get("_c", 1), trim=False).alias("age"),
    )


def people_csv_by_header(lines: DataFrame) -> DataFrame:
    """People CSV data lines bound by the names in each file's header, all strings."""
    names = F.transform(csv_cells("header"), lambda c: F.lower(F.trim(c)))
    rows = csv_with_header(lines).select("file_name", "line_no", csv_cells("value").alias("_c"), names.alias("_names"))

    def pick(name: str) -> Column:
        return F.get("_c", F.array_position("_names", name).cast("int") - 1).alias(name)

    return rows.select("file_name", "line_no", pick("name"), pick("age"))


# ---------------------------------------------------------------------------------------
# Whitespace-separated training points
# ---------------------------------------------------------------------------------------


def pair_points(lines: DataFrame) -> DataFrame:
    """``x y`` lines to ``file_name, line_no, x, label`` (the label is the second field).

    Empty lines give no row. Fields are split at every single space and are doubles when
    they are decimal numbers, else null.
    """
    parts = split_fields("value", " ")
    return lines.where(F.col("value") != "").select(
        *ID_COLS,
        parse_double(field(parts, 1)).alias("x"),
        parse_double(field(parts, 2)).alias("label"),
    )


def labeled_points(lines: DataFrame) -> DataFrame:
    """``label,f1 f2 ...`` lines to ``file_name, line_no, label, features array<double>``.

    The line is cut at its first comma; the label (first part) is a double or null; the
    rest splits at every single space into features, each a double or null. A line with
    no comma has null features.
    """
    v = F.col("value")
    comma = F.instr(v, ",")
    head = F.when(comma > 0, F.substring(v, F.lit(1), comma - 1)).otherwise(v)
    rest = F.when(comma > 0, F.substring(v, comma + 1, F.length(v)))
    features = F.transform(split_fields(rest, " "), lambda f: parse_double(f))
    return lines.where(v != "").select(
        *ID_COLS,
        parse_double(head).alias("label"),
        features.alias("features"),
    )


def parsed_once(df: DataFrame) -> DataFrame:
    """Pass rows through a one-row generator.

    Filters on parsed columns are otherwise pushed below the parsing projection with the
    parse expressions inlined, evaluating an element-wise parse once per predicate; a
    generator is a boundary they are not pushed across, so each line is parsed once.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def usable_labeled_points(lines: DataFrame) -> DataFrame:
    """Labeled points with a label and all features numeric; adds ``k``, the feature count."""
    pts = parsed_once(labeled_points(lines))
    return pts.where(
        F.col("label").isNotNull()
        & F.col("features").isNotNull()
        & ~F.exists("features", lambda f: f.isNull())
    ).withColumn("k", F.size("features"))


def complete_labeled_points(lines: DataFrame) -> DataFrame:
    """Labeled points usable for fitting: a label, all features numeric, and the file's
    largest feature count among such rows. Adds ``k``, the feature count."""
    pts = usable_labeled_points(lines)
    widest = pts.groupBy("file_name").agg(F.max("k").alias("_kmax"))
    return pts.join(widest, "file_name").where(F.col("k") == F.col("_kmax")).drop("_kmax")


# ---------------------------------------------------------------------------------------
# JSON Lines
# ---------------------------------------------------------------------------------------


def json_value(value: Column | str) -> Column:
    """The line parsed as a JSON object (a VARIANT), null when it is not one object."""
    v = F.col(value) if isinstance(value, str) else value
    # The parser stops after the first complete value. Inside an array that ends with a 0 of
    # our own, anything after the object would show as another element or an error.
    parsed = F.try_parse_json(F.concat(F.lit("["), v, F.lit(",0]")))
    first = F.try_variant_get(parsed, "$[0]", "variant")
    alone = F.try_variant_get(parsed, "$[1]", "int").eqNullSafe(F.lit(0)) & F.try_variant_get(parsed, "$[2]", "variant").isNull()
    return F.when(alone & F.schema_of_variant(first).startswith("OBJECT"), first)


def json_kind(v: Column) -> Column:
    """Type name of a VARIANT value as Spark infers it (BIGINT, DOUBLE, STRING, ...)."""
    return F.schema_of_variant(v)


def json_field_long(obj: Column, key: str) -> Column:
    """``obj[key]`` when it is an integral JSON number within long range, else null."""
    v = F.variant_get(obj, f"$.{key}", "variant")
    return F.when(json_kind(v) == "BIGINT", F.try_variant_get(obj, f"$.{key}", "bigint"))


def json_field_string(obj: Column, key: str) -> Column:
    """``obj[key]`` when it is a JSON string, else null."""
    v = F.variant_get(obj, f"$.{key}", "variant")
    return F.when(json_kind(v) == "STRING", F.try_variant_get(obj, f"$.{key}", "string"))


def people_json(lines: DataFrame) -> DataFrame:
    """JSON people lines to ``file_name, line_no, name, age, email, bad_line``.

    Blank lines give no row. A line that is not one complete JSON object gives nulls and
    ``bad_line = true``. Fields of the wrong JSON type are null.
    """
    obj = json_value("value")
    return (
        lines.where(~is_blank("value"))
        .select(*ID_COLS, obj.alias("_o"))
        .select(
            *ID_COLS,
            json_field_string(F.col("_o"), "name").alias("name"),
            json_field_long(F.col("_o"), "age").alias("age"),
            json_field_string(F.col("_o"), "email").alias("email"),
            F.col("_o").isNull().alias("bad_line"),
        )
    )
