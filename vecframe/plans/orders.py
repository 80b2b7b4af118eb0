"""Order revenue jobs over the ``lineitem`` table.

Raw line measures are nearly independent, so the fits first sum lines per order. That
per-order aggregation is the only wide step: partial sums are combined map-side, then
one shuffle by order key; the fit itself is a second, tiny aggregation per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vecframe.operators import regression as R
from vecframe.storage import read_table


def order_revenue_fit_by_flag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per return flag: how an order's revenue depends on its quantity, and the fit quality.

    Orders are (flag, order) groups with x = summed quantity and y = summed extended
    price. Per flag (null its own group): n, slope and intercept of the exact
    least-squares line, Pearson r and the root mean squared residual. Coefficients, r
    and rmse are null for a constant x; r also for a constant y.
    """
    li = read_table(spark, base_dir, "lineitem")
    per_order = li.groupBy("l_returnflag", "l_orderkey").agg(
        F.sum("l_quantity").alias("x"), F.sum("l_extendedprice").alias("y")
    )
    return fit_line_report(per_order, "y", "x", ["l_returnflag"])


def fit_line_report(df: DataFrame, label: str, feature: str, by: list[str]) -> DataFrame:
    """n, intercept, slope, r and rmse of a one-feature exact fit per group.

    The residuals are those of the rows; both passes share the shuffle that made ``df``.
    """
    m = R.moments(df, label, [feature], by)
    r = m.select(*by, R.correlation_from_moments(0, 1, 2).alias("r"))
    fits = R.join_on_keys(R.ols_from_moments(m, 1, by), r, by)
    return R.with_training_error(fits, df, label, F.array(feature), by).select(
        *by,
        "n",
        "intercept",
        F.get("weights", 0).alias("slope"),
        F.when(F.col("weights").isNotNull(), F.col("r")).alias("r"),
        F.sqrt("mse").alias("rmse"),
    )


def order_revenue_multi_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order revenue on line count and quantity, then also on summed discount.

    One per-order aggregation feeds both models; each model is one exact least-squares
    fit over the orders whose revenue and features are all set.
    """
    li = read_table(spark, base_dir, "lineitem")
    per_order = li.groupBy("l_orderkey").agg(
        F.sum("l_extendedprice").alias("revenue"),
        F.count(F.lit(1)).cast("double").alias("line_count"),
        F.sum("l_quantity").alias("quantity"),
        F.sum("l_discount").alias("discount"),
    )
    # Both models' moments come from one aggregation over the orders, as two rows (one
    # per model) solved together, so lineitem is read and shuffled once.
    stacked = R.stacked_moments(
        per_order,
        {
            "lines_quantity": ("revenue", ["line_count", "quantity"]),
            "lines_quantity_discount": ("revenue", ["line_count", "quantity", "discount"]),
        },
    )
    return R.ols_general(stacked, ["model"]).select("model", "n", "intercept", "weights")


# Reference SQL (DuckDB) for the jobs above, over the tables registered as views.
REVENUE_FIT_BY_FLAG_SQL = """
WITH per_order AS (
    SELECT l_returnflag, l_orderkey, sum(l_quantity) AS x, sum(l_extendedprice) AS y
    FROM lineitem GROUP BY l_returnflag, l_orderkey
), m AS (
    SELECT l_returnflag, count(*) AS n, avg(x) AS mx, avg(y) AS my,
           covar_pop(x, y) AS cxy, var_pop(x) AS vx, var_pop(y) AS vy
    FROM per_order WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY l_returnflag
)
SELECT l_returnflag, n::BIGINT AS n,
       CASE WHEN vx > 0 THEN my - (cxy / vx) * mx END AS intercept,
       CASE WHEN vx > 0 THEN cxy / vx END AS slope,
       CASE WHEN vx > 0 AND vy > 0 THEN cxy / sqrt(vx * vy) END AS r,
       CASE WHEN vx > 0 THEN sqrt(greatest(vy - (cxy / vx) * cxy, 0)) END AS rmse
FROM m
"""

# Both order models: two features in closed form, three by Cramer's rule on the centred
# normal equations; null when det(M) / prod(diag(M)) < 1e-12.
REVENUE_MULTI_FIT_SQL = """
WITH per_order AS (
    SELECT l_orderkey, sum(l_extendedprice) AS revenue, count(*)::DOUBLE AS line_count,
           sum(l_quantity) AS quantity, sum(l_discount) AS discount
    FROM lineitem GROUP BY l_orderkey
), m2 AS (
    SELECT count(*) AS n, avg(line_count) AS m1, avg(quantity) AS m2, avg(revenue) AS my,
           var_pop(line_count) AS a, covar_pop(line_count, quantity) AS b, var_pop(quantity) AS e,
           covar_pop(line_count, revenue) AS k, covar_pop(quantity, revenue) AS l
    FROM per_order WHERE revenue IS NOT NULL AND line_count IS NOT NULL AND quantity IS NOT NULL
), f2 AS (
    SELECT *, a * e - b * b AS det, (a * e - b * b) / nullif(a * e, 0) AS ratio FROM m2
), m3 AS (
    SELECT count(*) AS n, avg(line_count) AS m1, avg(quantity) AS m2, avg(discount) AS m3, avg(revenue) AS my,
           var_pop(line_count) AS a, covar_pop(line_count, quantity) AS b, covar_pop(line_count, discount) AS c,
           var_pop(quantity) AS e, covar_pop(quantity, discount) AS f, var_pop(discount) AS i,
           covar_pop(line_count, revenue) AS k, covar_pop(quantity, revenue) AS l, covar_pop(discount, revenue) AS q
    FROM per_order
    WHERE revenue IS NOT NULL AND line_count IS NOT NULL AND quantity IS NOT NULL AND discount IS NOT NULL
), f3 AS (
    SELECT *, a * (e * i - f * f) - b * (b * i - c * f) + c * (b * f - c * e) AS det,
           k * (e * i - f * f) - b * (l * i - f * q) + c * (l * f - e * q) AS d1,
           a * (l * i - f * q) - k * (b * i - c * f) + c * (b * q - l * c) AS d2,
           a * (e * q - f * l) - b * (b * q - l * c) + k * (b * f - c * e) AS d3
    FROM m3
)
SELECT 'lines_quantity' AS model, n::BIGINT AS n,
       CASE WHEN n > 2 AND ratio >= 1e-12 THEN my - (e * k - b * l) / det * m1 - (a * l - b * k) / det * m2 END AS intercept,
       CASE WHEN n > 2 AND ratio >= 1e-12 THEN [(e * k - b * l) / det, (a * l - b * k) / det] END AS weights
FROM f2
UNION ALL
SELECT 'lines_quantity_discount', n::BIGINT,
       CASE WHEN n > 3 AND a > 0 AND e > 0 AND i > 0 AND det / (a * e * i) >= 1e-12
            THEN my - d1 / det * m1 - d2 / det * m2 - d3 / det * m3 END,
       CASE WHEN n > 3 AND a > 0 AND e > 0 AND i > 0 AND det / (a * e * i) >= 1e-12
            THEN [d1 / det, d2 / det, d3 / det] END
FROM f3
"""
