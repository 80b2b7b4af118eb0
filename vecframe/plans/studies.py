"""Study jobs: multivariate files ``id,X1,X2,Y`` held line by line in ``measure_lines``.

Each file is one study. Statistics and fits are grouped by ``file_name``: one scan with
map-side partial aggregation, so a very large study file costs the same per row as a
small one. Row-level outputs (centred values, z-scores, predictions) join the per-file
statistics back by file name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vecframe.functions import scalar as S
from vecframe.operators import regression as R
from vecframe.operators import stats
from vecframe.operators.relational import conform_schema, split_by_reason
from vecframe.sources import lines as L
from vecframe.sources.files import read_text_lines
from vecframe.storage import materialize, new_output_dir, read_table, write_table

BY = ["file_name"]
STUDY_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("id", T.StringType()),
        T.StructField("X1", T.DoubleType()),
        T.StructField("X2", T.DoubleType()),
        T.StructField("Y", T.DoubleType()),
    ]
)


def study_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parsed study records: file_name, line_no, id, X1, X2, Y."""
    return L.study_records(read_table(spark, base_dir, "measure_lines"))


def study_csv_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read header-less study CSV lines with the declared schema, check the binding to
    the study record type (names present, widening casts only) and write a table."""
    typed = conform_schema(study_rows(spark, base_dir), STUDY_SCHEMA)
    return write_table(typed, new_output_dir(spark, "study_records"))


def study_files_checked_load(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of header-less study CSV files; set aside records that don't fit.

    Fitting records are written to a table, the others, kept as written, to a quarantine
    table. Returns the rows of both, with the line in ``bad_record`` for those set aside.
    """
    checked = L.study_records_checked(read_text_lines(spark, folder))
    typed = [f.name for f in STUDY_SCHEMA.fields]
    clean, bad = split_by_reason(checked, "bad_record", new_output_dir(spark, "study_files"), typed)
    return clean.withColumn("bad_record", F.lit(None).cast("string")).unionByName(bad)


def _two_predictor_moments(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.moments(study_rows(spark, base_dir), "Y", ["X1", "X2"], BY)


def study_ols_two(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact least squares of Y on X1 and X2 with intercept, per study file."""
    return R.ols_from_moments(_two_predictor_moments(spark, base_dir), 2, BY)


def study_ols_three(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact least squares of Y on X1, X2 and X1*X2 with intercept, per study file."""
    features = F.array("X1", "X2", F.col("X1") * F.col("X2"))
    return R.fits_of_arrays(study_rows(spark, base_dir), "Y", features, BY).select(*BY, "n", "intercept", "weights")


def study_fit_mse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean squared residual of each study file's two-predictor exact fit, from one pass."""
    return R.fits_of_arrays(study_rows(spark, base_dir), "Y", F.array("X1", "X2"), BY).select(*BY, "n", "mse")


def study_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Prediction and residual of every study row with X1 and X2 set, from its file's
    two-predictor exact fit."""
    rows = study_rows(spark, base_dir)
    model = R.ols_from_moments(R.moments(rows, "Y", ["X1", "X2"], BY), 2, BY)
    scored = R.predict(
        rows.where(F.col("X1").isNotNull() & F.col("X2").isNotNull()).withColumn(
            "_x", F.array("X1", "X2")
        ),
        model,
        "_x",
        BY,
    )
    return scored.select(
        "file_name", "line_no", "id", "prediction", (F.col("Y") - F.col("prediction")).alias("residual")
    )


def study_collinearity_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per study file: det_ratio = 1 - r(X1, X2)^2 and whether it is near singular."""
    m = _two_predictor_moments(spark, base_dir)
    c11, c22, c12 = F.get("cov", 0), F.get("cov", 4), F.get("cov", 1)
    ratio = F.when(F.col("n") > 0, F.try_divide(c11 * c22 - c12 * c12, c11 * c22))
    return m.select(
        *BY,
        "n",
        ratio.alias("det_ratio"),
        (ratio.isNull() | (ratio < R.SINGULAR_RATIO)).alias("near_singular"),
    )


def study_stats_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per study file: means and centred lengths of X1 and X2 and their correlation,
    over rows where both are set."""
    rows = conform_schema(study_rows(spark, base_dir), STUDY_SCHEMA)
    # Masked, not filtered: a file without such rows stays, with n = 0.
    both = F.col("X1").isNotNull() & F.col("X2").isNotNull()
    masked = rows.select(*BY, F.when(both, F.col("X1")).alias("X1"), F.when(both, F.col("X2")).alias("X2"))
    report = masked.groupBy(*BY).agg(
        F.count("X1").alias("n"),
        F.avg("X1").alias("mean_x1"),
        F.avg("X2").alias("mean_x2"),
        stats.centred_norm("X1", "X2").alias("norm_cx1"),
        stats.centred_norm("X2", "X1").alias("norm_cx2"),
        stats.correlation("X1", "X2").alias("r_x1_x2"),
    )
    return report.select(*BY, "n", *[F.when(F.col("n") > 0, F.col(c)).alias(c) for c in report.columns[len(BY) + 1 :]])


def study_column_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per study file and column X1, X2, Y: count, mean, sample sd, max, length and the
    inner product with Y. One aggregation computes all three columns; the result is
    then unpivoted (a handful of rows per file)."""
    rows = study_rows(spark, base_dir)
    aggs = []
    for c in ("X1", "X2", "Y"):
        aggs += stats.describe(c, prefix=f"{c}_")
        aggs.append(stats.dot(c, "Y").alias(f"{c}_dot_y"))
    per_file = rows.groupBy(*BY).agg(*aggs)
    cells = F.array(
        *[
            F.struct(
                F.lit(c).alias("column"),
                F.col(f"{c}_n").alias("n"),
                F.col(f"{c}_mean").alias("mean"),
                F.col(f"{c}_stddev").alias("stddev"),
                F.col(f"{c}_max").alias("max"),
                F.col(f"{c}_norm").alias("norm"),
                F.col(f"{c}_dot_y").alias("dot_y"),
            )
            for c in ("X1", "X2", "Y")
        ]
    )
    return per_file.select(*BY, F.inline(cells))


PAIRS = [("X1,X2", "X1", "X2"), ("X1,Y", "X1", "Y"), ("X2,Y", "X2", "Y")]


def study_correlations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per study file and pair of columns: n, Pearson r and the angle in degrees."""
    rows = study_rows(spark, base_dir)
    aggs = []
    for name, a, b in PAIRS:
        k = name.replace(",", "_")
        aggs += [
            F.count_if(F.col(a).isNotNull() & F.col(b).isNotNull()).alias(f"{k}_n"),
            stats.correlation(a, b).alias(f"{k}_r"),
        ]
    per_file = rows.groupBy(*BY).agg(*aggs)
    cells = F.array(
        *[
            F.struct(
                F.lit(name).alias("pair"),
                F.col(f"{name.replace(',', '_')}_n").alias("n"),
                F.col(f"{name.replace(',', '_')}_r").alias("r"),
            )
            for name, _, _ in PAIRS
        ]
    )
    out = per_file.select(*BY, F.inline(cells))
    return out.withColumn("angle_deg", S.correlation_angle("r"))


def study_center(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each study value minus its file's column mean (over the column's non-null values)."""
    rows = study_rows(spark, base_dir)
    out = stats.center(rows, ["X1", "X2", "Y"], BY)
    return out.select("file_name", "line_no", "id", F.col("c_X1").alias("c_x1"), F.col("c_X2").alias("c_x2"), F.col("c_Y").alias("c_y"))


def study_standardize(spark: SparkSession, base_dir: str) -> DataFrame:
    """Z-scores of X1, X2 and Y per study file with the sample standard deviation."""
    rows = study_rows(spark, base_dir)
    out = stats.standardize(rows, ["X1", "X2", "Y"], BY)
    return out.select("file_name", "line_no", "id", F.col("z_X1").alias("z_x1"), F.col("z_X2").alias("z_x2"), F.col("z_Y").alias("z_y"))


def study_derived_columns(spark: SparkSession, base_dir: str, s: float = 2.5, c: float = 10.0) -> DataFrame:
    """Element-wise column arithmetic: sum, difference, scaling, division, shifts."""
    rows = study_rows(spark, base_dir)
    return rows.select(
        "file_name",
        "line_no",
        "id",
        S.add("X1", "X2").alias("x1_plus_x2"),
        S.subtract("X1", "X2").alias("x1_minus_x2"),
        S.scale("X1", s).alias("x1_times_s"),
        S.divide("X1", s).alias("x1_div_s"),
        S.shift("Y", c).alias("y_plus_c"),
        S.shift("Y", -c).alias("y_minus_c"),
        S.scalar_minus(c, "Y").alias("c_minus_y"),
    )


# Gradient-descent settings of the standardized experiment: those of the pair study.
GD_STEP = 2.0
GD_MAX_ITER = 600


def study_gd_standardized(spark: SparkSession, base_dir: str) -> DataFrame:
    """The standardized experiment on the multivariate study files.

    Per file, over rows with X1, X2 and Y set: gradient descent with intercept (step 2.0,
    at most 600 steps) on the z-scored predictors (sample sd), coefficients converted
    back to raw units (``C_i = c_i / sd_i``, ``I = i0 - sum(c_i * mean_i / sd_i)``), next
    to the exact two-predictor fit; both with training error on the raw rows. The moment
    table is computed once and stored; both fits read it.
    """
    m = materialize(_two_predictor_moments(spark, base_dir), "study_gd_standardized")
    sd = [
        F.when(F.col("n") > 1, F.sqrt(F.get("cov", i * 3 + i) * F.col("n") / (F.col("n") - 1)))
        for i in range(2)
    ]
    z = m.withColumn("_sd", F.array(*[F.when(v > 0, v) for v in sd])).withColumn(
        "_mx", F.slice("mean", 1, 2)
    )
    factors = F.array(*[F.try_divide(F.lit(1.0), F.get("_sd", i)) for i in range(2)], F.lit(1.0))
    z = R.scale_moments(z, factors)
    z = z.withColumn("mean", F.array(F.lit(0.0), F.lit(0.0), F.get("mean", 2)))
    fitted = R.gd_from_moments(z, [*BY, "_sd", "_mx", "mean", "cov"], GD_STEP, GD_MAX_ITER)
    raw = R.unscale_coefficients(
        fitted.select(*BY, "n", "intercept", "weights", "iterations"),
        fitted.select(*BY, F.col("_mx").alias("mean"), F.col("_sd").alias("sd")),
        BY,
        carry=["iterations"],
    )
    exact = R.ols_from_moments(m, 2, BY).select("*", F.lit(None).cast("int").alias("iterations"), F.lit("exact").alias("method"))
    both = exact.unionByName(raw.withColumn("method", F.lit("gd_standardized")))
    scored = R.with_training_error(both, L.parsed_once(study_rows(spark, base_dir)), "Y", F.array("X1", "X2"), BY, ["method"])
    return scored.select(*BY, "method", "n", "intercept", "weights", "mse", "iterations")


# Reference SQL (DuckDB) for the jobs above, over the tables registered as views.
def _num(cell: str) -> str:
    t = f"regexp_replace({cell}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"
    return (
        f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
        f"THEN TRY_CAST({t} AS DOUBLE) END"
    )


STUDY_ROWS_CTE = f"""
study AS (
    SELECT file_name, line_no, nullif(f[1], '') AS id, {_num('f[2]')} AS X1, {_num('f[3]')} AS X2,
           {_num('f[4]')} AS Y
    FROM (SELECT file_name, line_no, string_split(value, ',') AS f FROM measure_lines
          WHERE regexp_replace(value, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') <> '')
)
"""

STUDY_RECORDS_SQL = f"WITH {STUDY_ROWS_CTE} SELECT file_name, id, X1, X2, Y FROM study"

_TWO_FIT_CTE = f"""
{STUDY_ROWS_CTE}, full_rows AS (
    SELECT *, X1 IS NOT NULL AND X2 IS NOT NULL AND Y IS NOT NULL AS ok FROM study
), m AS (
    SELECT file_name, count(*) FILTER (WHERE ok) AS n, avg(X1) FILTER (WHERE ok) AS m1,
           avg(X2) FILTER (WHERE ok) AS m2, avg(Y) FILTER (WHERE ok) AS my,
           var_pop(X1) FILTER (WHERE ok) AS s11, var_pop(X2) FILTER (WHERE ok) AS s22,
           covar_pop(X1, X2) FILTER (WHERE ok) AS s12, covar_pop(X1, Y) FILTER (WHERE ok) AS s1y,
           covar_pop(X2, Y) FILTER (WHERE ok) AS s2y
    FROM full_rows GROUP BY file_name
), fit AS (
    SELECT *, s11 * s22 - s12 * s12 AS d,
           CASE WHEN s11 * s22 <> 0 THEN (s11 * s22 - s12 * s12) / (s11 * s22) END AS ratio
    FROM m
), model AS (
    SELECT file_name, n,
           CASE WHEN n > 2 AND ratio >= 1e-12 THEN (s22 * s1y - s12 * s2y) / d END AS b1,
           CASE WHEN n > 2 AND ratio >= 1e-12 THEN (s11 * s2y - s12 * s1y) / d END AS b2,
           m1, m2, my
    FROM fit
)
"""

TWO_PREDICTOR_FIT_SQL = f"""
WITH {_TWO_FIT_CTE}
SELECT file_name, n::BIGINT AS n, my - b1 * m1 - b2 * m2 AS intercept,
       CASE WHEN b1 IS NOT NULL THEN [b1, b2] END AS weights
FROM model
"""

TWO_PREDICTOR_MSE_SQL = f"""
WITH {_TWO_FIT_CTE}
SELECT m.file_name, m.n::BIGINT AS n,
       CASE WHEN m.b1 IS NOT NULL THEN avg(power(s.Y - (m.my - m.b1 * m.m1 - m.b2 * m.m2) - m.b1 * s.X1 - m.b2 * s.X2, 2)) END AS mse
FROM model m JOIN study s ON s.file_name = m.file_name
WHERE s.X1 IS NOT NULL AND s.X2 IS NOT NULL AND s.Y IS NOT NULL
GROUP BY m.file_name, m.n, m.b1
"""

TWO_PREDICTOR_SCORES_SQL = f"""
WITH {_TWO_FIT_CTE}
SELECT s.file_name, s.line_no, s.id,
       (m.my - m.b1 * m.m1 - m.b2 * m.m2) + m.b1 * s.X1 + m.b2 * s.X2 AS prediction,
       s.Y - ((m.my - m.b1 * m.m1 - m.b2 * m.m2) + m.b1 * s.X1 + m.b2 * s.X2) AS residual
FROM study s LEFT JOIN model m ON s.file_name = m.file_name
WHERE s.X1 IS NOT NULL AND s.X2 IS NOT NULL
"""

COLLINEARITY_SQL = f"""
WITH {_TWO_FIT_CTE}
SELECT file_name, n::BIGINT AS n, ratio AS det_ratio, (ratio IS NULL OR ratio < 1e-12) AS near_singular FROM fit
"""

# Three predictors X1, X2, X3 = X1 * X2 by Cramer's rule on the centred normal equations.
THREE_PREDICTOR_FIT_SQL = f"""
WITH {STUDY_ROWS_CTE}, r AS (
    SELECT file_name, X1 AS a1, X2 AS a2, X1 * X2 AS a3, Y AS y FROM study
    WHERE X1 IS NOT NULL AND X2 IS NOT NULL AND Y IS NOT NULL
), m AS (
    SELECT file_name, count(*) AS n, avg(a1) AS m1, avg(a2) AS m2, avg(a3) AS m3, avg(y) AS my,
           var_pop(a1) AS a, covar_pop(a1, a2) AS b, covar_pop(a1, a3) AS c, var_pop(a2) AS e,
           covar_pop(a2, a3) AS f, var_pop(a3) AS i,
           covar_pop(a1, y) AS k, covar_pop(a2, y) AS l, covar_pop(a3, y) AS q
    FROM r GROUP BY file_name
), d AS (
    SELECT *, a * (e * i - f * f) - b * (b * i - c * f) + c * (b * f - c * e) AS det,
           k * (e * i - f * f) - b * (l * i - f * q) + c * (l * f - e * q) AS d1,
           a * (l * i - f * q) - k * (b * i - c * f) + c * (b * q - l * c) AS d2,
           a * (e * q - f * l) - b * (b * q - l * c) + k * (b * f - c * e) AS d3
    FROM m
), w AS (
    SELECT file_name, n, m1, m2, m3, my,
           CASE WHEN n > 3 AND a > 0 AND e > 0 AND i > 0 AND det / (a * e * i) >= 1e-12 THEN true ELSE false END AS ok,
           d1 / det AS b1, d2 / det AS b2, d3 / det AS b3
    FROM d
)
SELECT file_name, n::BIGINT AS n,
       CASE WHEN ok THEN my - b1 * m1 - b2 * m2 - b3 * m3 END AS intercept,
       CASE WHEN ok THEN [b1, b2, b3] END AS weights
FROM w
"""

X1_X2_REPORT_SQL = f"""
WITH {STUDY_ROWS_CTE}
SELECT file_name, count(*)::BIGINT AS n, avg(X1) AS mean_x1, avg(X2) AS mean_x2,
       sqrt(var_pop(X1) * count(*)) AS norm_cx1, sqrt(var_pop(X2) * count(*)) AS norm_cx2,
       CASE WHEN var_pop(X1) > 0 AND var_pop(X2) > 0 THEN covar_pop(X1, X2) / sqrt(var_pop(X1) * var_pop(X2)) END AS r_x1_x2
FROM study WHERE X1 IS NOT NULL AND X2 IS NOT NULL GROUP BY file_name
"""

COLUMN_STATS_SQL = f"""
WITH {STUDY_ROWS_CTE}, long AS (
    SELECT file_name, 'X1' AS "column", X1 AS v, Y FROM study
    UNION ALL SELECT file_name, 'X2', X2, Y FROM study
    UNION ALL SELECT file_name, 'Y', Y, Y FROM study
)
SELECT file_name, "column", count(v)::BIGINT AS n, avg(v) AS mean, stddev_samp(v) AS stddev, max(v) AS max,
       sqrt(sum(v * v)) AS norm, sum(v * Y) AS dot_y
FROM long GROUP BY file_name, "column"
"""

PAIR_CORRELATIONS_SQL = f"""
WITH {STUDY_ROWS_CTE}, long AS (
    SELECT file_name, 'X1,X2' AS pair, X1 AS a, X2 AS b FROM study
    UNION ALL SELECT file_name, 'X1,Y', X1, Y FROM study
    UNION ALL SELECT file_name, 'X2,Y', X2, Y FROM study
), c AS (
    SELECT file_name, pair, count(*) FILTER (WHERE a IS NOT NULL AND b IS NOT NULL) AS n,
           CASE WHEN regr_sxx(b, a) > 0 AND regr_syy(b, a) > 0
                THEN regr_sxy(b, a) / sqrt(regr_sxx(b, a) * regr_syy(b, a)) END AS r
    FROM long GROUP BY file_name, pair
)
SELECT file_name, pair, n::BIGINT AS n, r, degrees(acos(CASE WHEN r > 1 THEN 1 WHEN r < -1 THEN -1 ELSE r END)) AS angle_deg
FROM c
"""

CENTERED_SQL = f"""
WITH {STUDY_ROWS_CTE}
SELECT file_name, line_no, id,
       X1 - avg(X1) OVER (PARTITION BY file_name) AS c_x1,
       X2 - avg(X2) OVER (PARTITION BY file_name) AS c_x2,
       Y - avg(Y) OVER (PARTITION BY file_name) AS c_y
FROM study
"""

Z_SCORES_SQL = f"""
WITH {STUDY_ROWS_CTE}
SELECT file_name, line_no, id,
       (X1 - avg(X1) OVER w) / nullif(stddev_samp(X1) OVER w, 0) AS z_x1,
       (X2 - avg(X2) OVER w) / nullif(stddev_samp(X2) OVER w, 0) AS z_x2,
       (Y - avg(Y) OVER w) / nullif(stddev_samp(Y) OVER w, 0) AS z_y
FROM study WINDOW w AS (PARTITION BY file_name)
"""

DERIVED_COLUMNS_SQL = f"""
WITH {STUDY_ROWS_CTE}
SELECT file_name, line_no, id, X1 + X2 AS x1_plus_x2, X1 - X2 AS x1_minus_x2, X1 * 2.5 AS x1_times_s,
       X1 / 2.5 AS x1_div_s, Y + 10.0 AS y_plus_c, Y - 10.0 AS y_minus_c, 10.0 - Y AS c_minus_y
FROM study
"""


def _standardized_rows_cte() -> str:
    return f"""{STUDY_ROWS_CTE}, complete AS (
    SELECT file_name, line_no, X1, X2, Y,
           avg(X1) OVER w AS m1, avg(X2) OVER w AS m2, stddev_samp(X1) OVER w AS s1, stddev_samp(X2) OVER w AS s2
    FROM study WHERE X1 IS NOT NULL AND X2 IS NOT NULL AND Y IS NOT NULL
    WINDOW w AS (PARTITION BY file_name)
), kept AS (
    SELECT file_name, line_no, Y AS label, [(X1 - m1) / s1, (X2 - m2) / s2] AS features FROM complete
)"""


def _gd_standardized_sql() -> str:
    from vecframe.plans.labeled import _gd_sql

    gd = _gd_sql(GD_STEP, GD_MAX_ITER, True, _standardized_rows_cte(), "SELECT DISTINCT file_name FROM study")
    return f"""
WITH RECURSIVE {_TWO_FIT_CTE}, scale AS (
    SELECT file_name, avg(X1) AS m1, avg(X2) AS m2, stddev_samp(X1) AS s1, stddev_samp(X2) AS s2
    FROM study WHERE X1 IS NOT NULL AND X2 IS NOT NULL AND Y IS NOT NULL GROUP BY file_name
), gd AS ({gd}), gd_raw AS (
    SELECT g.file_name, g.n, g.t,
           g.theta[3] - g.theta[1] * c.m1 / c.s1 - g.theta[2] * c.m2 / c.s2 AS intercept,
           [g.theta[1] / c.s1, g.theta[2] / c.s2] AS w
    FROM gd g LEFT JOIN scale c ON c.file_name = g.file_name
)
SELECT m.file_name, 'exact' AS method, m.n::BIGINT AS n, m.my - m.b1 * m.m1 - m.b2 * m.m2 AS intercept,
       CASE WHEN m.b1 IS NOT NULL THEN [m.b1, m.b2] END AS weights,
       (SELECT avg(power(s.Y - (m.my - m.b1 * m.m1 - m.b2 * m.m2) - m.b1 * s.X1 - m.b2 * s.X2, 2)) FROM study s
        WHERE s.file_name = m.file_name AND s.X1 IS NOT NULL AND s.X2 IS NOT NULL AND s.Y IS NOT NULL
          AND m.b1 IS NOT NULL) AS mse,
       NULL::INTEGER AS iterations
FROM model m
UNION ALL
SELECT r.file_name, 'gd_standardized', r.n::BIGINT, r.intercept, r.w,
       (SELECT avg(power(s.Y - r.intercept - r.w[1] * s.X1 - r.w[2] * s.X2, 2)) FROM study s
        WHERE s.file_name = r.file_name AND s.X1 IS NOT NULL AND s.X2 IS NOT NULL AND s.Y IS NOT NULL) AS mse,
       r.t::INTEGER
FROM gd_raw r
"""


GD_STANDARDIZED_SQL = _gd_standardized_sql()
