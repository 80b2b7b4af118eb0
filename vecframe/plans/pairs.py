"""Pair jobs: ``x y`` training files held line by line in ``pair_lines``.

One moment aggregation per file feeds the exact line, the unit-scaled variants (the
moments of ``x / |x|`` follow from those of ``x``) and gradient descent, so each job
reads the lines once; only scoring reads them a second time to join the model back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vecframe.operators import regression as R
from vecframe.operators import stats
from vecframe.sources import files
from vecframe.sources import lines as L
from vecframe.storage import materialize, new_output_dir, read_table

BY = ["file_name"]
# Gradient-descent settings of the pair study: step size 2.0 and at most 600 steps.
GD_STEP = 2.0
GD_MAX_ITER = 600
SWEEP_STEPS = (0.5, 1.0, 2.0, 4.0)


def pair_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.pair_points(read_table(spark, base_dir, "pair_lines"))


def pair_moments(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.moments(pair_rows(spark, base_dir), "label", ["x"], BY)


def unit_moments(m: DataFrame) -> DataFrame:
    """Moments of ``u = x / sqrt(sum x^2)`` over the same rows; ``unit`` is u for x = 1."""
    factors = R.unit_scale_factors(1)
    return R.scale_moments(m.withColumn("unit", F.get(factors, 0)), factors)


def with_errors(spark: SparkSession, base_dir: str, fitted: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Add the training error of models whose weight is for ``unit * x``."""
    raw = F.transform("weights", lambda w: w * F.col("unit"))
    return R.with_training_error(fitted, pair_rows(spark, base_dir), "label", F.array("x"), BY, keys, raw)


def pair_points_parse(spark: SparkSession, base_dir: str, scale: float = 1.0) -> DataFrame:
    """``x y`` lines to training rows: label (second field) and features ``[x / scale]``."""
    rows = pair_rows(spark, base_dir)
    return rows.select(
        "file_name",
        "line_no",
        "label",
        F.array(F.try_divide(F.col("x"), F.lit(float(scale)))).alias("features"),
    )


def pair_ols_by_file(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact least-squares line of label on x for every pair file, as a model table."""
    return R.ols_from_moments(pair_moments(spark, base_dir), 1, BY)


def pair_model_save_reload(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit every pair file exactly, save the model table and return it as read back."""
    model = pair_ols_by_file(spark, base_dir)
    return files.save_model(model, new_output_dir(spark, "pair_models"))


def pair_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every pair row with x set, scored with its file's exact line."""
    rows = pair_rows(spark, base_dir)
    model = R.ols_from_moments(R.moments(rows, "label", ["x"], BY), 1, BY)
    scored = R.predict(rows.where(F.col("x").isNotNull()).withColumn("_f", F.array("x")), model, "_f", BY)
    return scored.select("file_name", "line_no", "label", "prediction")


def pair_unit_scale(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each file's x column divided by its Euclidean length (the column, not the row)."""
    rows = pair_rows(spark, base_dir)
    return stats.unit_scale(rows, ["x"], BY).select(
        "file_name", "line_no", F.col("u_x").alias("x_unit"), "label"
    )


def _gd(
    m: DataFrame, step: float | str, max_iter: int, carry: tuple[str, ...] = (), intercept: bool = True
) -> DataFrame:
    """Gradient descent on unit-scaled x; a zero-length x gives no fit.

    ``step`` may name a carried column holding each row's step size.
    """
    return _gd_on(unit_moments(m), step, max_iter, (*carry, "unit"), intercept)


def _gd_on(
    u: DataFrame, step: float | str, max_iter: int, carry: tuple[str, ...] = (), intercept: bool = True
) -> DataFrame:
    """Gradient descent on a prepared one-feature moment table. Groups without rows or
    with a zero-length (or constant, when standardized) x have null moments and get null
    coefficients, ``iterations = 0`` and ``converged = false`` from the kernel."""
    return R.gd_from_moments(u, [*BY, *carry], step, max_iter, intercept=intercept)


def pair_gd_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gradient descent with intercept on unit-scaled x per pair file (step 2.0, <= 600)."""
    fitted = _gd(pair_moments(spark, base_dir), GD_STEP, GD_MAX_ITER)
    return fitted.select(*BY, "n", "intercept", "weights", "iterations", "converged")


def pair_fit_compare(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per pair file: exact fits on raw and unit-scaled x next to gradient descent on
    unit-scaled x, each with its training mean squared error. The moment table is
    stored once and read by all three fits."""
    m = materialize(pair_moments(spark, base_dir), "pair_fit_compare")
    fits = {
        "exact_raw": R.ols_from_moments(m.withColumn("unit", F.lit(1.0)), 1, [*BY, "unit"]),
        "exact_unit": R.ols_from_moments(unit_moments(m), 1, [*BY, "unit"]),
        "gd_unit": _gd(m, GD_STEP, GD_MAX_ITER).drop("converged"),
    }
    named = [x.withColumn("method", F.lit(name)) for name, x in fits.items()]
    every = named[0].unionByName(named[1]).unionByName(named[2], allowMissingColumns=True)
    scored = with_errors(spark, base_dir, every, ("method",))
    return scored.select(*BY, "method", "n", "intercept", F.get("weights", 0).alias("weight"), "mse", "iterations")


def pair_gd_step_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gradient descent per pair file for several step sizes: coefficients, error and
    convergence side by side. The moments are computed once and shared by every step."""
    m = pair_moments(spark, base_dir)
    # One moment row per (file, step): a handful of steps, so the copies stay small and all
    # runs go through a single Python stage.
    per_step = m.withColumn("step", F.explode(F.array(*[F.lit(float(a)) for a in SWEEP_STEPS])))
    fitted = with_errors(spark, base_dir, _gd(per_step, "step", GD_MAX_ITER, carry=("step",)), ("step",))
    return fitted.select(
        *BY,
        "step",
        "n",
        "intercept",
        F.get("weights", 0).alias("weight"),
        "mse",
        "iterations",
        "converged",
    )


def pair_gd_no_intercept(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gradient descent through the origin on unit-scaled x per pair file (step 2.0,
    at most 600 steps): the no-intercept variant of the pair study, with training error."""
    fitted = with_errors(spark, base_dir, _gd(pair_moments(spark, base_dir), GD_STEP, GD_MAX_ITER, intercept=False))
    return fitted.select(*BY, "n", F.get("weights", 0).alias("weight"), "mse", "iterations", "converged")


def standardized_moments(m: DataFrame) -> DataFrame:
    """Moments of ``z = (x - mean) / sd`` (sample sd) from those of ``x``; adds ``x_mean``
    and ``x_sd`` for converting coefficients back. A constant or single x gives null sd."""
    sd = F.when(F.col("n") > 1, F.sqrt(F.get("cov", 0) * F.col("n") / (F.col("n") - 1)))
    prepared = m.withColumn("x_mean", F.get("mean", 0)).withColumn("x_sd", F.when(sd > 0, sd))
    z = R.scale_moments(prepared, F.array(F.try_divide(F.lit(1.0), F.col("x_sd")), F.lit(1.0)))
    return z.withColumn("mean", F.array(F.lit(0.0), F.get("mean", 1)))


def pair_gd_standardized(spark: SparkSession, base_dir: str) -> DataFrame:
    """The standardized-feature experiment of the pair study, per pair file.

    Gradient descent with intercept (step 2.0, at most 600 steps) on the z-scored x,
    its coefficients converted back to raw units (``C = c / sd``,
    ``I = i0 - c * mean / sd``), next to the exact least-squares fit on raw x; both with
    training error on the raw rows. Standardizing speeds up convergence compared with the
    unit-length scaling of ``pair_gd_fit``.
    """
    m = materialize(pair_moments(spark, base_dir), "pair_gd_standardized")
    carry = ("x_mean", "x_sd")
    fitted = _gd_on(standardized_moments(m), GD_STEP, GD_MAX_ITER, carry)
    c = F.get("weights", 0)
    raw_weight = F.try_divide(c, F.col("x_sd"))
    raw = fitted.select(
        *BY,
        "n",
        (F.col("intercept") - c * F.col("x_mean") / F.col("x_sd")).alias("intercept"),
        F.when(raw_weight.isNotNull(), F.array(raw_weight)).alias("weights"),
        "iterations",
        "converged",
    )
    exact = R.ols_from_moments(m, 1, BY).withColumn("method", F.lit("exact_raw"))
    both = exact.unionByName(
        raw.drop("converged").withColumn("method", F.lit("gd_standardized")), allowMissingColumns=True
    ).withColumn("unit", F.lit(1.0))
    scored = with_errors(spark, base_dir, both, ("method",))
    return scored.select(*BY, "method", "n", "intercept", F.get("weights", 0).alias("weight"), "mse", "iterations")


# Reference SQL (DuckDB) for the jobs above, over the tables registered as views.
_DEC = "'[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?'"
PAIR_ROWS_CTE = f"""
pr AS (
    SELECT file_name, line_no,
           CASE WHEN regexp_full_match(f[1], {_DEC}) THEN TRY_CAST(f[1] AS DOUBLE) END AS x,
           CASE WHEN regexp_full_match(f[2], {_DEC}) THEN TRY_CAST(f[2] AS DOUBLE) END AS label
    FROM (SELECT file_name, line_no, string_split(value, ' ') AS f FROM pair_lines WHERE value <> '')
)
"""

PAIR_POINTS_SQL = f"WITH {PAIR_ROWS_CTE} SELECT file_name, line_no, label, [x / 1.0] AS features FROM pr"

_BOTH = "x IS NOT NULL AND label IS NOT NULL"
_LINE_CTE = f"""
{PAIR_ROWS_CTE}, m AS (
    SELECT file_name, count(*) FILTER (WHERE {_BOTH}) AS n, avg(x) FILTER (WHERE {_BOTH}) AS mx,
           avg(label) FILTER (WHERE {_BOTH}) AS my, covar_pop(x, label) FILTER (WHERE {_BOTH}) AS cxy,
           var_pop(x) FILTER (WHERE {_BOTH}) AS vx
    FROM pr GROUP BY file_name
), line AS (
    SELECT file_name, n, CASE WHEN vx > 0 THEN cxy / vx END AS slope, my, mx FROM m
)
"""

PAIR_LINES_SQL = f"""
WITH {_LINE_CTE}
SELECT file_name, n::BIGINT AS n, my - slope * mx AS intercept,
       CASE WHEN slope IS NOT NULL THEN [slope] END AS weights
FROM line
"""

PAIR_SCORES_SQL = f"""
WITH {_LINE_CTE}
SELECT p.file_name, p.line_no, p.label, (l.my - l.slope * l.mx) + l.slope * p.x AS prediction
FROM pr p LEFT JOIN line l ON l.file_name = p.file_name WHERE p.x IS NOT NULL
"""

UNIT_SCALED_X_SQL = f"""
WITH {PAIR_ROWS_CTE}
SELECT file_name, line_no, x / nullif(sqrt(sum(x * x) OVER (PARTITION BY file_name)), 0) AS x_unit, label FROM pr
"""


def _gd_sql(steps: tuple[float, ...], intercept: bool, standardize: bool = False) -> str:
    """Gradient descent on scaled x per file and step, iterated by a recursive CTE.

    x is scaled to unit length, or with ``standardize`` to z-scores (sample sd).
    Columns: file_name, step, n, b and w (intercept and weight on the scaled x), b_raw
    and w_raw (in raw x units), t (iterations), done (converged), bad (stopped on a
    non-finite value), mse (over the file's rows).
    """
    values = ", ".join(f"({a})" for a in steps)
    b0, db = ("1.0", "g.eu * it.w + it.b - g.ey") if intercept else ("0.0", "0.0")
    if standardize:
        scaled = "0.0 AS eu, vx / (sd * sd) AS euu, cxy / sd AS euy, ey, sd AS len"
        usable = "n > 1 AND sd > 0"
        raw = "f.w / m.sd", "f.b - f.w * m.ex / m.sd"
    else:
        scaled = "ex / len AS eu, exx / (len * len) AS euu, exy / len AS euy, ey, len"
        usable = "n > 0 AND len > 0"
        raw = "f.w / m.len", "f.b"
    return f"""
WITH RECURSIVE {PAIR_ROWS_CTE}, mom AS (
    SELECT file_name, count(*) FILTER (WHERE {_BOTH}) AS n, avg(x) FILTER (WHERE {_BOTH}) AS ex,
           avg(label) FILTER (WHERE {_BOTH}) AS ey, avg(x * x) FILTER (WHERE {_BOTH}) AS exx,
           avg(x * label) FILTER (WHERE {_BOTH}) AS exy, sqrt(sum(x * x) FILTER (WHERE {_BOTH})) AS len,
           var_pop(x) FILTER (WHERE {_BOTH}) AS vx, covar_pop(x, label) FILTER (WHERE {_BOTH}) AS cxy,
           stddev_samp(x) FILTER (WHERE {_BOTH}) AS sd
    FROM pr GROUP BY file_name
), steps(step) AS (VALUES {values}),
g AS (
    SELECT file_name, step, {scaled}
    FROM mom, steps WHERE {usable}
), it(file_name, step, t, w, b, done, bad) AS (
    SELECT file_name, step, 0, 0.0::DOUBLE, {b0}::DOUBLE, false, false FROM g
    UNION ALL
    SELECT s.file_name, s.step, s.t, s.nw, s.nb,
           s.t >= 2 AND sqrt((s.nw - s.w) * (s.nw - s.w) + (s.nb - s.b) * (s.nb - s.b))
                        < 0.001 * greatest(sqrt(s.nw * s.nw + s.nb * s.nb), 1.0),
           NOT (isfinite(s.nw) AND isfinite(s.nb))
    FROM (
        SELECT it.file_name, it.step, it.t + 1 AS t, it.w, it.b,
               it.w - g.step / sqrt(it.t + 1) * (g.euu * it.w + g.eu * it.b - g.euy) AS nw,
               it.b - g.step / sqrt(it.t + 1) * ({db}) AS nb
        FROM it JOIN g ON g.file_name = it.file_name AND g.step = it.step
        WHERE NOT it.done AND NOT it.bad AND it.t < 600
    ) s
), last AS (
    SELECT * FROM it QUALIFY t = max(t) OVER (PARTITION BY file_name, step)
), fit AS (
    SELECT m.file_name, st.step, m.n, f.t, f.done, f.bad,
           CASE WHEN NOT f.bad THEN f.b END AS b, CASE WHEN NOT f.bad THEN {raw[0]} END AS w_raw,
           CASE WHEN NOT f.bad THEN {raw[1]} END AS b_raw, CASE WHEN NOT f.bad THEN f.w END AS w
    FROM mom m CROSS JOIN steps st
    LEFT JOIN last f ON f.file_name = m.file_name AND f.step = st.step
)
SELECT fit.file_name, fit.step, fit.n, fit.b, fit.w, fit.b_raw, fit.w_raw, coalesce(fit.t, 0) AS t,
       coalesce(fit.done AND NOT fit.bad, false) AS done,
       avg(power(pr.label - fit.b_raw - fit.w_raw * pr.x, 2)) FILTER (WHERE pr.x IS NOT NULL AND pr.label IS NOT NULL) AS mse
FROM fit JOIN pr ON pr.file_name = fit.file_name
GROUP BY fit.file_name, fit.step, fit.n, fit.b, fit.w, fit.b_raw, fit.w_raw, fit.t, fit.done, fit.bad
"""


PAIR_GD_FIT_SQL = f"""
SELECT file_name, n::BIGINT AS n, b AS intercept, CASE WHEN w IS NOT NULL THEN [w] END AS weights,
       t::INTEGER AS iterations, done AS converged
FROM ({_gd_sql((2.0,), True)})
"""

PAIR_GD_STEP_SWEEP_SQL = f"""
SELECT file_name, step::DOUBLE AS step, n::BIGINT AS n, b AS intercept, w AS weight, mse,
       t::INTEGER AS iterations, done AS converged
FROM ({_gd_sql((0.5, 1.0, 2.0, 4.0), True)})
"""

PAIR_GD_NO_INTERCEPT_SQL = f"""
SELECT file_name, n::BIGINT AS n, w AS weight, mse, t::INTEGER AS iterations, done AS converged
FROM ({_gd_sql((2.0,), False)})
"""

PAIR_FIT_COMPARE_SQL = f"""
WITH {_LINE_CTE}, norms AS (
    SELECT file_name, sqrt(sum(x * x) FILTER (WHERE {_BOTH})) AS len FROM pr GROUP BY file_name
), errors AS (
    SELECT l.file_name, avg(power(p.label - (l.my - l.slope * l.mx) - l.slope * p.x, 2)) FILTER (WHERE p.x IS NOT NULL AND p.label IS NOT NULL) AS mse
    FROM line l JOIN pr p ON p.file_name = l.file_name GROUP BY l.file_name
)
SELECT l.file_name, 'exact_raw' AS method, l.n::BIGINT AS n, l.my - l.slope * l.mx AS intercept, l.slope AS weight,
       CASE WHEN l.slope IS NOT NULL THEN e.mse END AS mse, NULL::INTEGER AS iterations
FROM line l JOIN errors e ON e.file_name = l.file_name
UNION ALL
SELECT l.file_name, 'exact_unit', l.n::BIGINT, l.my - l.slope * l.mx, l.slope * nr.len,
       CASE WHEN l.slope IS NOT NULL THEN e.mse END, NULL::INTEGER
FROM line l JOIN errors e ON e.file_name = l.file_name JOIN norms nr ON nr.file_name = l.file_name
UNION ALL
SELECT file_name, 'gd_unit', n::BIGINT, b, w, mse, t::INTEGER FROM ({_gd_sql((2.0,), True)})
"""

PAIR_GD_STANDARDIZED_SQL = f"""
WITH {_LINE_CTE}, errors AS (
    SELECT l.file_name, avg(power(p.label - (l.my - l.slope * l.mx) - l.slope * p.x, 2)) FILTER (WHERE p.x IS NOT NULL AND p.label IS NOT NULL) AS mse
    FROM line l JOIN pr p ON p.file_name = l.file_name GROUP BY l.file_name
)
SELECT l.file_name, 'exact_raw' AS method, l.n::BIGINT AS n, l.my - l.slope * l.mx AS intercept, l.slope AS weight,
       CASE WHEN l.slope IS NOT NULL THEN e.mse END AS mse, NULL::INTEGER AS iterations
FROM line l JOIN errors e ON e.file_name = l.file_name
UNION ALL
SELECT file_name, 'gd_standardized', n::BIGINT, b_raw, w_raw, mse, t::INTEGER
FROM ({_gd_sql((2.0,), True, standardize=True)})
"""
