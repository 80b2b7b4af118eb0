"""Column statistics and whole-column transforms.

Statistics are ordinary aggregations (partial on the map side, one small row per group
through the shuffle). A transform that combines each value with a statistic of its whole
column -- centring, z-scores, scaling to unit length -- aggregates the statistic per group
and joins it back, instead of using an unpartitioned window (which would pull every row
of a group, or of the table, into one task). The per-group statistics table is small and
adaptive execution broadcasts it at run time when its measured size allows.

Undefined statistics are null: the mean of no rows, the standard deviation of fewer than
two, a correlation with a constant, a division by a zero length.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vecframe.functions.scalar import clamp_unit

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def mean(x: ColumnOrName) -> Column:
    return F.avg(_col(x))


def stddev(x: ColumnOrName) -> Column:
    """Sample standard deviation (divisor n - 1); null for fewer than two values."""
    return F.stddev_samp(_col(x))


def norm(x: ColumnOrName) -> Column:
    """Euclidean length of a column (not centred): sqrt of the sum of squares."""
    c = _col(x)
    return F.sqrt(F.sum(c * c))


def dot(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Inner product of two columns over rows where both are set."""
    return F.sum(_col(x) * _col(y))


def correlation(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Pearson r over rows where both are set, as the cosine of the centred columns.

    ``regr_sxy / sqrt(regr_sxx * regr_syy)`` with stable centred sums; null for no rows
    or a constant column (where the built-in ``corr`` would fail under ANSI mode).
    """
    a, b = _col(y), _col(x)
    # Clamped: rounding can carry a perfect correlation a hair past 1.
    return clamp_unit(F.try_divide(F.regr_sxy(a, b), F.sqrt(F.regr_sxx(a, b) * F.regr_syy(a, b))))


def centred_norm(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Length of ``x`` centred on its mean, over rows where both ``x`` and ``y`` are set."""
    # regr_syy(a, b) is the centred sum of squares of its first argument.
    return F.sqrt(F.regr_syy(_col(x), _col(y)))


def describe(x: ColumnOrName, prefix: str = "") -> list[Column]:
    """Count of non-null values, mean, sample standard deviation, maximum and length."""
    c = _col(x)
    return [
        F.count(c).alias(f"{prefix}n"),
        F.avg(c).alias(f"{prefix}mean"),
        F.stddev_samp(c).alias(f"{prefix}stddev"),
        F.max(c).alias(f"{prefix}max"),
        norm(c).alias(f"{prefix}norm"),
    ]


def _join_stats(df: DataFrame, stats: DataFrame, by: Sequence[str]) -> DataFrame:
    if not by:
        # A single row of statistics, joined on a constant key; broadcasting one row is
        # bounded by construction.
        one = stats.withColumn("_all", F.lit(0))
        return df.withColumn("_all", F.lit(0)).join(F.broadcast(one), "_all").drop("_all")
    keys = [f"_k{i}" for i in range(len(by))]
    renamed = stats.select(*[F.col(b).alias(k) for b, k in zip(by, keys)], *[c for c in stats.columns if c not in by])
    cond = None
    for b, k in zip(by, keys):
        e = df[b].eqNullSafe(renamed[k])
        cond = e if cond is None else cond & e
    return df.join(renamed, cond, "left").drop(*keys)


def center(df: DataFrame, cols: Sequence[str], by: Sequence[str] = (), prefix: str = "c_") -> DataFrame:
    """Add ``prefix + col = col - mean(col)`` per group for each column."""
    stats = df.groupBy(*by).agg(*[F.avg(c).alias(f"_mean_{c}") for c in cols])
    out = _join_stats(df, stats, by)
    for c in cols:
        out = out.withColumn(f"{prefix}{c}", F.col(c) - F.col(f"_mean_{c}"))
    return out.drop(*[f"_mean_{c}" for c in cols])


def standardize(df: DataFrame, cols: Sequence[str], by: Sequence[str] = (), prefix: str = "z_") -> DataFrame:
    """Add z-scores ``(col - mean) / sd`` with the sample standard deviation per group.

    Null when the value is null, or the group has fewer than two values or sd 0.
    """
    aggs = []
    for c in cols:
        aggs += [F.avg(c).alias(f"_mean_{c}"), F.stddev_samp(c).alias(f"_sd_{c}")]
    stats = df.groupBy(*by).agg(*aggs)
    out = _join_stats(df, stats, by)
    for c in cols:
        out = out.withColumn(
            f"{prefix}{c}", F.try_divide(F.col(c) - F.col(f"_mean_{c}"), F.col(f"_sd_{c}"))
        )
    return out.drop(*[f"_{s}_{c}" for c in cols for s in ("mean", "sd")])


def unit_scale(df: DataFrame, cols: Sequence[str], by: Sequence[str] = (), prefix: str = "u_") -> DataFrame:
    """Divide each column by its Euclidean length per group (the column, not the row)."""
    stats = df.groupBy(*by).agg(*[norm(c).alias(f"_norm_{c}") for c in cols])
    out = _join_stats(df, stats, by)
    for c in cols:
        out = out.withColumn(f"{prefix}{c}", F.try_divide(F.col(c), F.col(f"_norm_{c}")))
    return out.drop(*[f"_norm_{c}" for c in cols])
