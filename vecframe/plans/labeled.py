"""Labeled-point jobs: ``label,f1 f2 ...`` files held line by line in ``labeled_lines``.

Feature counts differ between files, so features stay in an ``array<double>`` per row
and the moment table is built from position pairs (see
:func:`vecframe.operators.regression.moments_of_arrays`). Every fit -- exact, gradient
descent with or without intercept, on standardized features -- is read off that one
table; saved models are plain Parquet model tables.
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
# Gradient-descent settings used for labeled files.
GD_STEP = 0.1
GD_MAX_ITER = 100
NO_INTERCEPT_STEP = 1e-8
NO_INTERCEPT_MAX_ITER = 100


def labeled_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Complete labeled points of each file (label, all features numeric, widest count)."""
    return L.complete_labeled_points(read_table(spark, base_dir, "labeled_lines"))


def labeled_fits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Moments and exact fit of every labeled file; a file without usable rows gets n = 0.

    One pass fits each (file, feature count); each file then keeps the fit of its largest
    feature count, picked from that small table instead of joining every row with a
    per-file maximum.
    """
    lines = read_table(spark, base_dir, "labeled_lines")
    per_width = R.fits_of_arrays(L.usable_labeled_points(lines), "label", "features", [*BY, "k"])
    columns = [c for c in per_width.columns if c not in (*BY, "k")]
    widest = per_width.groupBy(*BY).agg(F.max_by(F.struct(*columns), "k").alias("_m")).select(*BY, "_m.*")
    files_seen = lines.select("file_name").distinct()
    return files_seen.join(widest, BY, "left").withColumn("n", F.coalesce("n", F.lit(0).cast("long")))


def labeled_moments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Moment table of every labeled file; a file without usable rows gets n = 0."""
    return labeled_fits(spark, base_dir).select(*BY, "n", "mean", "cov")


def labeled_points_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """``label,f1 f2 ...`` lines to a label and a dense feature array."""
    return L.labeled_points(read_table(spark, base_dir, "labeled_lines"))


def labeled_ols_exact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact least squares with intercept on all features per labeled file, with mse."""
    return labeled_fits(spark, base_dir).select(*BY, "n", "intercept", "weights", "mse")


def _with_errors(spark: SparkSession, base_dir: str, models: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Add each model's training error; rows of another width than the model do not count."""
    rows = L.usable_labeled_points(read_table(spark, base_dir, "labeled_lines"))
    return R.with_training_error(models, rows, "label", "features", BY, keys)


def labeled_gd_intercept(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gradient descent with intercept (step 0.1, 100 steps) per file, with training mse."""
    fitted = R.gd_from_moments(labeled_moments(spark, base_dir), BY, GD_STEP, GD_MAX_ITER)
    return _with_errors(spark, base_dir, fitted).select(*BY, "n", "intercept", "weights", "iterations", "converged", "mse")


def labeled_gd_no_intercept(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gradient descent through the origin (step 1e-8, 100 steps) per file.

    The fitted models are saved and reloaded; the training error is computed from the
    reloaded models, so the result shows that they score exactly as the fitted ones.
    """
    m = labeled_moments(spark, base_dir)
    fitted = R.gd_from_moments(m, BY, NO_INTERCEPT_STEP, NO_INTERCEPT_MAX_ITER, intercept=False)
    reloaded = files.save_model(fitted, new_output_dir(spark, "labeled_gd_no_intercept"))
    scored = _with_errors(spark, base_dir, reloaded)
    return scored.select(*BY, "n", "weights", "iterations", "converged", "mse")


def labeled_gd_vs_exact_compare(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per labeled file: exact fit next to gradient descent (step 0.1, 100 steps), both
    from one stored moment table."""
    m = materialize(labeled_moments(spark, base_dir), "labeled_gd_vs_exact_compare")
    exact = R.ols_general(m, BY).withColumn("method", F.lit("exact"))
    gd = R.gd_from_moments(m, BY, GD_STEP, GD_MAX_ITER).drop("converged").withColumn("method", F.lit("gd"))
    scored = _with_errors(spark, base_dir, exact.unionByName(gd, allowMissingColumns=True), ("method",))
    return scored.select(*BY, "method", "n", "intercept", "weights", "mse", "iterations")


def exact_models(spark: SparkSession, base_dir: str) -> DataFrame:
    return labeled_fits(spark, base_dir).select(*BY, "n", "intercept", "weights")


def save_labeled_models(spark: SparkSession, base_dir: str, path: str) -> DataFrame:
    """Fit each labeled file exactly and save the model table to ``path``."""
    return files.save_model(exact_models(spark, base_dir), path)


def score_with_saved_models(spark: SparkSession, base_dir: str, model_path: str) -> DataFrame:
    """Score every kept labeled row with its file's model loaded from ``model_path``."""
    model = files.load_model(spark, model_path)
    scored = R.predict(labeled_rows(spark, base_dir), model, "features", BY)
    return scored.select("file_name", "line_no", "label", "prediction")


def labeled_score_saved_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit and save per-file exact models, then score every labeled row from the saved
    models alone (a separate read of storage, as a later run would do)."""
    path = new_output_dir(spark, "labeled_models")
    save_labeled_models(spark, base_dir, path)
    return score_with_saved_models(spark, base_dir, path)


def labeled_gd_holdout_eval(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train per file on rows whose line_no is not divisible by 5, report the mean
    squared error on the held-out rows (line_no divisible by 5).

    The model is the exact least-squares fit on the training rows (the limit gradient
    descent converges to; for collinear features the one with the shortest weights); the held-out error is a second aggregation of scored rows.
    """
    rows = labeled_rows(spark, base_dir).withColumn("_test", (F.col("line_no") % 5) == 0)
    train = rows.where(~F.col("_test"))
    # The model table (stored once, a row per file) carries n_train; the scored test rows
    # give n_test and the error.
    fits = R.fits_of_arrays(train, "label", "features", BY, shortest=True)
    model = materialize(fits.select(*BY, "n", "intercept", "weights"), "holdout_models")
    test = R.predict(rows.where(F.col("_test")), model, "features", BY)
    err = test.groupBy(*BY).agg(
        F.count(F.lit(1)).alias("n_test"),
        F.avg(F.pow(F.col("label") - F.col("prediction"), 2)).alias("test_mse"),
    )
    every = read_table(spark, base_dir, "labeled_lines").select(*BY).distinct()
    return every.join(model.select(*BY, F.col("n").alias("n_train")), BY, "left").join(err, BY, "left").select(
        *BY,
        F.coalesce("n_train", F.lit(0)).cast("long").alias("n_train"),
        F.coalesce("n_test", F.lit(0)).cast("long").alias("n_test"),
        "test_mse",
    )


def labeled_feature_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per labeled file and feature position: count, mean, sample sd, max, length and
    correlation with the label. Rows are exploded to (position, value) and aggregated
    with partial aggregation per (file, position)."""
    rows = labeled_rows(spark, base_dir)
    cells = rows.select(*BY, "label", F.posexplode("features").alias("pos", "v"))
    return cells.groupBy(*BY, "pos").agg(
        F.count("v").alias("n"),
        F.avg("v").alias("mean"),
        F.stddev_samp("v").alias("stddev"),
        F.max("v").alias("max"),
        F.sqrt(F.sum(F.col("v") * F.col("v"))).alias("norm"),
        stats.correlation("v", "label").alias("r_label"),
    ).select(*BY, (F.col("pos") + 1).cast("int").alias("feature"), "n", "mean", "stddev", "max", "norm", "r_label")


def standardized_fit_unscale(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit on standardized features, then convert intercept and weights to raw units.

    The standardized fit reads its moments off the raw ones (z = (f - m) / s is an
    affine map), and ``unscale_coefficients`` maps the coefficients back.
    """
    fitted = standardized_fit(labeled_rows(spark, base_dir), BY)
    every = read_table(spark, base_dir, "labeled_lines").select(*BY).distinct()
    return every.join(fitted, BY, "left").withColumn("n", F.coalesce("n", F.lit(0).cast("long")))


def standardized_fit(rows: DataFrame, by: list[str]) -> DataFrame:
    """Exact fit on z-scored features, reported in raw feature units, per group."""
    # Stored once: the fit, the statistics for unscaling and the unfit groups all read it.
    m = materialize(R.moments_of_arrays(rows, "label", "features", by), "standardized_fit")
    m = m.withColumn("_k", F.size("mean") - 1)
    k = F.col("_k")
    # Sample standard deviations of the features from the population covariance.
    sd = F.transform(
        F.sequence(F.lit(0), k - 1),
        lambda i: F.when(
            F.col("n") > 1,
            F.sqrt(F.get("cov", i * (k + 1) + i) * F.col("n") / (F.col("n") - 1)),
        ),
    )
    m = m.withColumn("_sd", sd).withColumn("_fm", F.slice("mean", F.lit(1), k))
    stats_df = m.select(*by, F.col("_fm").alias("mean"), F.col("_sd").alias("sd"))
    ok = ~F.exists("_sd", lambda s: s.isNull() | (s == 0))
    factors = F.concat(F.transform("_sd", lambda s: F.try_divide(F.lit(1.0), s)), F.array(F.lit(1.0)))
    z = R.scale_moments(m.where(ok), factors)
    # Centring changes only the means: the standardized features have mean 0.
    z = z.withColumn("mean", F.transform("mean", lambda v, i: F.when(i < k, F.lit(0.0)).otherwise(v)))
    fit = R.ols_general(z.select(*by, "n", "mean", "cov"), by)
    raw = R.unscale_coefficients(fit, stats_df, by)
    unfit = m.where(~ok).select(
        *by, "n", F.lit(None).cast("double").alias("intercept"), F.lit(None).cast("array<double>").alias("weights")
    )
    return raw.unionByName(unfit)


# Reference SQL (DuckDB) for the jobs above, over the tables registered as views.
_DEC = "'[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?'"
LABELED_POINTS_SQL = f"""
WITH cut AS (
    SELECT file_name, line_no, value, instr(value, ',') AS c FROM labeled_lines WHERE value <> ''
), parts AS (
    SELECT file_name, line_no,
           CASE WHEN c > 0 THEN substr(value, 1, c - 1) ELSE value END AS head,
           CASE WHEN c > 0 THEN string_split(substr(value, c + 1), ' ') END AS tail
    FROM cut
)
SELECT file_name, line_no,
       CASE WHEN regexp_full_match(head, {_DEC}) THEN TRY_CAST(head AS DOUBLE) END AS label,
       list_transform(tail, lambda t: CASE WHEN regexp_full_match(t, {_DEC}) THEN TRY_CAST(t AS DOUBLE) END) AS features
FROM parts
"""

FEATURE_STATS_SQL = f"""
WITH pts AS ({LABELED_POINTS_SQL}), ok AS (
    SELECT * FROM pts WHERE label IS NOT NULL AND features IS NOT NULL
      AND len(list_filter(features, lambda v: v IS NULL)) = 0
), kept AS (
    SELECT * FROM ok QUALIFY len(features) = max(len(features)) OVER (PARTITION BY file_name)
), cells AS (
    SELECT file_name, label, unnest(features) AS v, unnest(range(1, len(features) + 1)) AS feature FROM kept
)
SELECT file_name, feature::INTEGER AS feature, count(v)::BIGINT AS n, avg(v) AS mean, stddev_samp(v) AS stddev,
       max(v) AS max, sqrt(sum(v * v)) AS norm,
       CASE WHEN regr_sxx(label, v) > 0 AND regr_syy(label, v) > 0
            THEN regr_sxy(label, v) / sqrt(regr_sxx(label, v) * regr_syy(label, v)) END AS r_label
FROM cells GROUP BY file_name, feature
"""


_KEPT_CTE = f"""
pts AS ({LABELED_POINTS_SQL}), ok AS (
    SELECT * FROM pts WHERE label IS NOT NULL AND features IS NOT NULL
      AND len(list_filter(features, lambda v: v IS NULL)) = 0
), kept AS (
    SELECT * FROM ok QUALIFY len(features) = max(len(features)) OVER (PARTITION BY file_name)
)
"""


def _gd_sql(
    step: float,
    max_iter: int,
    intercept: bool,
    rows_cte: str = _KEPT_CTE,
    files_sql: str = "SELECT DISTINCT file_name FROM labeled_lines",
) -> str:
    """Gradient descent per labeled file, iterated by a recursive CTE over list columns.

    ``G = mean(z z^T)`` and ``q = mean(z label)`` are averaged from the kept rows (``z``
    is the features, with a trailing 1 for the intercept); the training error is the
    mean squared residual over those rows. ``rows_cte`` must define
    ``kept(file_name, line_no, label, features)``; ``files_sql`` lists the files to
    report. Columns: file_name, n, theta (weights then intercept), t, done, bad, mse.
    """
    z = "list_append(features, 1.0::DOUBLE)" if intercept else "features"
    return f"""
WITH RECURSIVE {rows_cte}, zs AS (
    SELECT file_name, line_no, label, {z} AS z FROM kept
), cells AS (
    SELECT file_name, line_no, label, z, unnest(z) AS zi, unnest(range(1, len(z) + 1)) AS i FROM zs
), cross_cells AS (
    SELECT file_name, i, zi, unnest(z) AS zj, unnest(range(1, len(z) + 1)) AS j FROM cells
), gm AS (
    SELECT file_name, i, list(g ORDER BY j) AS grow
    FROM (SELECT file_name, i, j, avg(zi * zj) AS g FROM cross_cells GROUP BY file_name, i, j)
    GROUP BY file_name, i
), qm AS (
    SELECT file_name, i, avg(zi * label) AS q FROM cells GROUP BY file_name, i
), mat AS (
    SELECT gm.file_name, list(gm.grow ORDER BY gm.i) AS gmat, list(qm.q ORDER BY qm.i) AS qvec
    FROM gm JOIN qm ON qm.file_name = gm.file_name AND qm.i = gm.i GROUP BY gm.file_name
), it(file_name, t, theta, done, bad) AS (
    SELECT file_name, 0,
           list_transform(range(1, len(qvec) + 1),
                          lambda k: CASE WHEN {str(intercept).lower()} AND k = len(qvec) THEN 1.0 ELSE 0.0 END)::DOUBLE[],
           false, false
    FROM mat
    UNION ALL
    SELECT s.file_name, s.t, s.nt,
           s.t >= 2 AND sqrt(list_sum(list_transform(range(1, len(s.nt) + 1), lambda k: (s.nt[k] - s.theta[k]) * (s.nt[k] - s.theta[k]))))
                        < 0.001 * greatest(sqrt(list_sum(list_transform(s.nt, lambda v: v * v))), 1.0),
           NOT list_bool_and(list_transform(s.nt, lambda v: isfinite(v)))
    FROM (
        SELECT it.file_name, it.t + 1 AS t, it.theta,
               list_transform(range(1, len(it.theta) + 1),
                   lambda k: it.theta[k] - {step}::DOUBLE / sqrt(it.t + 1) * (list_dot_product(m.gmat[k], it.theta) - m.qvec[k])) AS nt
        FROM it JOIN mat m ON m.file_name = it.file_name
        WHERE NOT it.done AND NOT it.bad AND it.t < {max_iter}
    ) s
), last AS (
    SELECT * FROM it QUALIFY t = max(t) OVER (PARTITION BY file_name)
), files AS (
    SELECT file_name, count(k.line_no) AS n
    FROM ({files_sql}) f LEFT JOIN kept k USING (file_name) GROUP BY file_name
)
SELECT f.file_name, f.n, CASE WHEN NOT l.bad THEN l.theta END AS theta, coalesce(l.t, 0) AS t,
       coalesce(l.done AND NOT l.bad, false) AS done,
       CASE WHEN NOT l.bad THEN (SELECT avg(power(zs.label - list_dot_product(zs.z, l.theta), 2)) FROM zs WHERE zs.file_name = f.file_name) END AS mse
FROM files f LEFT JOIN last l ON l.file_name = f.file_name
"""


GD_WITH_INTERCEPT_SQL = f"""
SELECT file_name, n::BIGINT AS n, theta[len(theta)] AS intercept, theta[1:len(theta) - 1] AS weights,
       t::INTEGER AS iterations, done AS converged, mse
FROM ({_gd_sql(GD_STEP, GD_MAX_ITER, True)})
"""

GD_THROUGH_ORIGIN_SQL = f"""
SELECT file_name, n::BIGINT AS n, theta AS weights, t::INTEGER AS iterations, done AS converged, mse
FROM ({_gd_sql(NO_INTERCEPT_STEP, NO_INTERCEPT_MAX_ITER, False)})
"""


def _exact_models_cte(row_filter: str = "true") -> str:
    """CTEs ending in ``model(file_name, n, k, intercept, w)``: the exact least-squares fit
    of each file's kept rows matching ``row_filter``.

    The centred cross-product matrix comes from ``covar_pop`` per pair of positions; the
    normal equations are solved by Gaussian elimination (no pivoting: the matrix is
    symmetric positive semi-definite and near-singular files are rejected first by the
    determinant ratio) and back substitution, each a recursive CTE over list columns.
    """
    return f"""
{_KEPT_CTE}, fit_rows AS (
    SELECT file_name, line_no, label, features FROM kept WHERE {row_filter}
), cells AS (
    SELECT file_name, z, unnest(z) AS zi, unnest(range(1, len(z) + 1)) AS i
    FROM (SELECT file_name, list_append(features, label) AS z FROM fit_rows)
), cross_cells AS (
    SELECT file_name, i, zi, unnest(z) AS zj, unnest(range(1, len(z) + 1)) AS j FROM cells
), cm AS (
    SELECT file_name, i, j, covar_pop(zi, zj) AS c, count(*) AS n, avg(zi) AS mi
    FROM cross_cells GROUP BY file_name, i, j
), mrow AS (
    SELECT file_name, i, list(c ORDER BY j) AS crow, max(n) AS n, max(mi) AS mi FROM cm GROUP BY file_name, i
), mom AS (
    SELECT file_name, max(n) AS n, list(crow ORDER BY i) AS cov, list(mi ORDER BY i) AS mean
    FROM mrow GROUP BY file_name
), sys AS (
    SELECT file_name, n, mean, cov, len(mean) - 1 AS k,
           list_transform(range(1, len(mean)), lambda r: list_append(cov[r][1:len(mean) - 1], cov[r][len(mean)])) AS aug,
           list_transform(range(1, len(mean)), lambda r: cov[r][r]) AS diag
    FROM mom
), elim(file_name, step, a) AS (
    SELECT file_name, 0, aug FROM sys
    UNION ALL
    SELECT file_name, step + 1,
           list_transform(range(1, len(a) + 1), lambda i:
               CASE WHEN i <= step + 1 THEN a[i]
                    ELSE list_transform(range(1, len(a[i]) + 1),
                                        lambda j: a[i][j] - a[i][step + 1] / a[step + 1][step + 1] * a[step + 1][j]) END)
    FROM elim WHERE step < len(a) - 1
), upper_tri AS (
    SELECT * FROM elim QUALIFY step = max(step) OVER (PARTITION BY file_name)
), back(file_name, r, x, a) AS (
    SELECT file_name, len(a), list_transform(range(1, len(a) + 1), lambda j: 0.0::DOUBLE), a FROM upper_tri
    UNION ALL
    SELECT file_name, r - 1,
           list_transform(range(1, len(a) + 1), lambda j:
               CASE WHEN j = r THEN (a[r][len(a) + 1]
                                     - coalesce(list_sum(list_transform(range(r + 1, len(a) + 1), lambda c: a[r][c] * x[c])), 0.0)) / a[r][r]
                    ELSE x[j] END),
           a
    FROM back WHERE r >= 1
), solved AS (
    SELECT file_name, x, list_aggregate(list_transform(range(1, len(a) + 1), lambda i: a[i][i]), 'product') AS det
    FROM back QUALIFY r = min(r) OVER (PARTITION BY file_name)
), model AS (
    SELECT s.file_name, s.n, s.k,
           CASE WHEN s.n > s.k AND list_min(s.diag) > 0
                     AND v.det / list_aggregate(s.diag, 'product') >= 1e-12 THEN v.x END AS w,
           s.mean
    FROM sys s JOIN solved v ON v.file_name = s.file_name
), fitted AS (
    SELECT file_name, n, w,
           CASE WHEN w IS NOT NULL THEN mean[k + 1] - list_dot_product(w, mean[1:k]) END AS intercept
    FROM model
)
"""


EXACT_FIT_SQL = f"""
WITH RECURSIVE {_exact_models_cte()}, files AS (SELECT DISTINCT file_name FROM labeled_lines)
SELECT f.file_name, coalesce(m.n, 0)::BIGINT AS n, m.intercept, m.w AS weights,
       (SELECT avg(power(r.label - m.intercept - list_dot_product(m.w, r.features), 2))
        FROM fit_rows r WHERE r.file_name = f.file_name AND m.w IS NOT NULL) AS mse
FROM files f LEFT JOIN fitted m ON m.file_name = f.file_name
"""

EXACT_FIT_UNSCALED_SQL = f"""
SELECT file_name, n, intercept, weights FROM ({EXACT_FIT_SQL})
"""

GD_VS_EXACT_SQL = f"""
SELECT file_name, 'exact' AS method, n, intercept, weights, mse, NULL::INTEGER AS iterations FROM ({EXACT_FIT_SQL})
UNION ALL
SELECT file_name, 'gd', n, intercept, weights, mse, iterations FROM ({GD_WITH_INTERCEPT_SQL})
"""

SAVED_MODEL_SCORES_SQL = f"""
WITH RECURSIVE {_exact_models_cte()}
SELECT k.file_name, k.line_no, k.label, m.intercept + list_dot_product(m.w, k.features) AS prediction
FROM kept k LEFT JOIN fitted m ON m.file_name = k.file_name
"""

HOLDOUT_ERROR_SQL = f"""
WITH RECURSIVE {_exact_models_cte("line_no % 5 <> 0")}
SELECT k.file_name,
       count(*) FILTER (WHERE k.line_no % 5 <> 0)::BIGINT AS n_train,
       count(*) FILTER (WHERE k.line_no % 5 = 0)::BIGINT AS n_test,
       avg(power(k.label - m.intercept - list_dot_product(m.w, k.features), 2)) FILTER (WHERE k.line_no % 5 = 0) AS test_mse
FROM kept k LEFT JOIN fitted m ON m.file_name = k.file_name
GROUP BY k.file_name
"""
