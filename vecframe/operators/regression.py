"""Least-squares regression as Spark jobs.

Every fit rests on one *moment table*: per group, the row count ``n``, the means of the
features and the label, and their population covariance matrix. It comes from a single
scan with partial (map-side) aggregation, so a hot group costs no more than a cold one
and only a few numbers per group cross the shuffle. Spark's ``covar_pop`` merges
partial moments in a numerically stable way, which keeps the centred sums of products
accurate even when values sit far from zero.

Moment table columns: ``by..., n bigint, mean array<double>, cov array<double>`` where
``mean`` holds the features in order and the label last (``p = k + 1`` entries) and
``cov`` is the ``p x p`` population covariance matrix in row-major order.

Fits are read off the moment table:

* one or two features: closed forms as JVM column expressions;
* more features, or features held in arrays: a tiny per-group solve with numpy through
  ``mapInPandas`` over the moment rows (one row per group, never input rows);
* gradient descent: the full-batch gradient depends on the data only through
  ``G = mean(z z^T)`` and ``q = mean(z y)``, both derived from the moments, so every
  iteration runs on the moment row and the data is read once.

A fitted model is a *model table* ``by..., n bigint, intercept double,
weights array<double>`` with the weights in the order the features were given.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark import TaskContext, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ColumnOrName = Column | str

# Relative determinant threshold below which the centred cross-product matrix is
# treated as singular: det(M) / prod(diag(M)) is the determinant of the correlation
# matrix of the features, 1 for uncorrelated and 0 for collinear ones.
SINGULAR_RATIO = 1e-12
# Factors that meet in one task of the first merge, for up to the square of this many tasks.
FACTORS_MERGED = 256
# A task that holds more numbers than this in its factors hands them on and starts again.
FACTOR_NUMBERS_PER_TASK = 1 << 23


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _by_cols(by: Sequence[str]) -> list[Column]:
    return [F.col(b) for b in by]


# ---------------------------------------------------------------------------------------
# Moments
# ---------------------------------------------------------------------------------------


def _masked_values(label: ColumnOrName, features: Sequence[ColumnOrName], prefix: str) -> list[Column]:
    """The variables as doubles, null in every row where any of them is null.

    Masking instead of filtering keeps groups without a complete row (they get n = 0 and
    null moments) and lets several variable sets share one aggregation.
    """
    values = [_col(f) for f in features] + [_col(label)]
    complete = F.lit(True)
    for v in values:
        complete = complete & v.isNotNull()
    return [F.when(complete, v.cast("double")).alias(f"{prefix}v{i}") for i, v in enumerate(values)]


def _moment_aggregates(prefix: str, p: int) -> list[Column]:
    names = [f"{prefix}v{i}" for i in range(p)]
    aggs = [F.count(names[0]).alias(f"{prefix}n")]
    aggs += [F.avg(n).alias(f"{prefix}m{i}") for i, n in enumerate(names)]
    aggs += [
        F.covar_pop(names[i], names[j]).alias(f"{prefix}c{i}_{j}")
        for i, j in combinations_with_replacement(range(p), 2)
    ]
    return aggs


def _moment_fields(prefix: str, p: int) -> list[Column]:
    cov = [F.col(f"{prefix}c{min(i, j)}_{max(i, j)}") for i in range(p) for j in range(p)]
    return [
        F.col(f"{prefix}n").alias("n"),
        F.array(*[F.col(f"{prefix}m{i}") for i in range(p)]).alias("mean"),
        F.array(*cov).alias("cov"),
    ]


def moments(
    df: DataFrame,
    label: ColumnOrName,
    features: Sequence[ColumnOrName],
    by: Sequence[str] = (),
) -> DataFrame:
    """Moment table of ``label`` on fixed feature columns, over rows where all are set.

    One aggregation: ``count``, ``avg`` of each variable and ``covar_pop`` of each pair.
    """
    p = len(features) + 1
    rows = df.select(*_by_cols(by), *_masked_values(label, features, ""))
    aggs = _moment_aggregates("", p)
    grouped = rows.groupBy(*by).agg(*aggs) if by else rows.agg(*aggs)
    return grouped.select(*_by_cols(by), *_moment_fields("", p))


def stacked_moments(
    df: DataFrame,
    specs: dict[str, tuple[ColumnOrName, Sequence[ColumnOrName]]],
    by: Sequence[str] = (),
    key: str = "model",
) -> DataFrame:
    """Moment tables of several ``{name: (label, features)}`` sets from one aggregation.

    Each set keeps its own complete-row mask; the result has one row per group and set,
    with the set's name in ``key``, ready for :func:`ols_general` with ``by=[*by, key]``.
    """
    masked, aggs, rows = [], [], []
    for idx, (name, (label, features)) in enumerate(specs.items()):
        prefix, p = f"_s{idx}_", len(features) + 1
        masked += _masked_values(label, features, prefix)
        aggs += _moment_aggregates(prefix, p)
        rows.append(F.struct(F.lit(name).alias(key), *_moment_fields(prefix, p)))
    values = df.select(*_by_cols(by), *masked)
    grouped = values.groupBy(*by).agg(*aggs) if by else values.agg(*aggs)
    return grouped.select(*_by_cols(by), F.inline(F.array(*rows)))


def _triangle(blocks: Sequence[np.ndarray]) -> np.ndarray:
    """The square triangular factor of all blocks' rows together."""
    rows = np.vstack(blocks)
    factor = np.zeros((rows.shape[1], rows.shape[1]))
    made = np.linalg.qr(rows, mode="r")
    factor[: len(made)] = made
    return factor


def _triangles(df: DataFrame, label: ColumnOrName, features: ColumnOrName, by: Sequence[str]) -> DataFrame:
    """Per group the factor ``R`` of a QR factorisation of its rows ``(1, features, label)``.

    ``R`` is all that a fit needs, and unlike sums of products it keeps small residuals next
    to large values. A task updates one factor per group while it reads; it hands on as many
    as it has groups, however many rows. These are merged in two stages, so that a group
    spread over thousands of tasks never meets whole in one. Values are taken relative to
    ``origin``, a row of the group, which makes a constant column exactly 0.
    """
    by = list(by)
    z = F.concat(_col(features), F.array(_col(label))).cast("array<double>")
    complete = F.coalesce(~F.exists(z, lambda e: e.isNull()), F.lit(False))
    rows = df.select(*_by_cols(by), F.when(complete, z).alias("z"))
    arrays = [T.StructField(c, T.ArrayType(T.DoubleType())) for c in ("origin", "factor")]
    schema = T.StructType([*(rows.schema[b] for b in by), T.StructField("n", T.LongType()), *arrays, T.StructField("part", T.IntegerType())])

    def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, groups, held = TaskContext.get().partitionId(), {}, 0

        def made() -> pd.DataFrame:
            flat = [[*keys, n, origin, None if factor is None else factor.ravel(), part] for keys, n, origin, factor in groups.values()]
            return pd.DataFrame(flat, columns=schema.names)

        for pdf in batches:
            for key, group in pdf.groupby(by, dropna=False, sort=False):
                keys, n, origin, factor = groups.get(key) or (list(group[by].iloc[0]), 0, None, None)
                found = group["z"].dropna().to_numpy()
                if len(found):
                    values = np.stack(found)
                    if factor is None:
                        origin, factor = values[0], np.zeros((0, values.shape[1] + 1))
                        held += (values.shape[1] + 1) ** 2
                    factor = _triangle([factor, np.column_stack([np.ones(len(values)), values - origin])])
                groups[key] = keys, n + len(found), origin, factor
            if held > FACTOR_NUMBERS_PER_TASK:
                yield made()
                groups, held = {}, 0
        if groups:
            yield made()

    def merged(parts: pd.DataFrame) -> pd.DataFrame:
        full = parts[parts["n"] > 0]
        origin = factor = None
        if len(full):
            origin, blocks = full["origin"].iloc[0], []
            for own, flat in zip(full["origin"], full["factor"]):
                block = np.array(flat).reshape(len(own) + 1, -1)
                block[:, 1:] += np.outer(block[:, 0], own - origin)
                blocks.append(block)
            factor = _triangle(blocks).ravel()
        return pd.DataFrame([[*parts[by].iloc[0], parts["n"].sum(), origin, factor, parts["part"].iloc[0]]], columns=schema.names)

    partial = rows.mapInPandas(summed, schema)
    some = partial.groupBy(*by, F.col("part") % FACTORS_MERGED).applyInPandas(merged, schema)
    return some.groupBy(*by).applyInPandas(merged, schema).drop("part")


def fits_of_arrays(
    df: DataFrame, label: ColumnOrName, features: ColumnOrName, by: Sequence[str], shortest: bool = False
) -> DataFrame:
    """Exact least squares per group from one pass, when each row holds its features in an array.

    Returns the moment table with ``intercept``, ``weights`` and ``mse``, the mean squared
    residual. Only rows without nulls count, and they must share one feature count per group.
    Collinear features give no fit or, with ``shortest``, the one with the shortest weights.
    """
    by = list(by)
    factors = _triangles(df, label, features, by)
    arrays = [T.StructField(c, T.ArrayType(T.DoubleType())) for c in ("mean", "cov", "weights")]
    numbers = [T.StructField(c, T.DoubleType()) for c in ("intercept", "mse")]
    schema = T.StructType([*(factors.schema[b] for b in by), T.StructField("n", T.LongType()), *arrays, *numbers])

    def solved(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            made = []
            for n, origin, flat in zip(pdf["n"], pdf["origin"], pdf["factor"]):
                if not n:
                    made.append([None] * 5)
                    continue
                factor = np.array(flat).reshape(len(origin) + 1, -1)
                mean, centred = origin + factor[0, 1:] / factor[0, 0], factor[1:, 1:]
                weights = solve_triangle(int(n), centred, shortest)
                made.append([mean, (centred.T @ centred / n).ravel(), weights, None, None])
                if weights is not None:
                    residual = centred[:, -1] - centred[:, :-1] @ weights
                    made[-1][3:] = mean[-1] - weights @ mean[:-1], residual @ residual / n
            out = pdf[[*by, "n"]].copy()
            for i, field in enumerate([*arrays, *numbers]):
                out[field.name] = pd.Series([x[i] for x in made], dtype="object" if i < 3 else "float64", index=pdf.index)
            yield out

    return factors.mapInPandas(solved, schema)


def solve_triangle(n: int, centred: np.ndarray, shortest: bool = False) -> np.ndarray | None:
    """Weights from the factor of a group's centred features and label; None if not identifiable.

    As in :func:`solve_normal`, but without squaring the features.
    """
    features, label = centred[:, :-1], centred[:, -1]
    k = features.shape[1]
    if n <= k or not np.all(np.isfinite(centred)):
        return None
    lengths = np.linalg.norm(features, axis=0)
    sizes = np.abs(np.diag(features))
    if np.all(lengths > 0) and np.all(sizes > 0) and 2 * np.log(sizes / lengths).sum() >= np.log(SINGULAR_RATIO):
        return np.linalg.solve(features[:k], label[:k])
    return np.linalg.pinv(features, rcond=1e-5) @ label if shortest else None


def moments_of_arrays(df: DataFrame, label: ColumnOrName, features: ColumnOrName, by: Sequence[str]) -> DataFrame:
    """Moment table when each row holds its features in an ``array<double>``.

    Groups without a complete row are left out; see :func:`fits_of_arrays`.
    """
    return fits_of_arrays(df, label, features, by).where("n > 0").select(*by, "n", "mean", "cov")


def scale_moments(m: DataFrame, factors: Column) -> DataFrame:
    """Moments of ``v_i * f_i`` given moments of ``v_i`` and an array of factors ``f``.

    Used to fit on unit-length or otherwise rescaled features without another scan.
    """
    p = F.size("mean")
    mean = F.zip_with("mean", factors, lambda a, f: a * f)
    cov = F.transform(
        "cov",
        lambda c, q: c
        * F.get(factors, F.floor(q / p).cast("int"))
        * F.get(factors, (q % p).cast("int")),
    )
    # New names first: an alias reused in the same select could be picked up by the
    # lambdas above in place of the input column.
    others = [c for c in m.columns if c not in ("mean", "cov")]
    scaled = m.select(*others, mean.alias("_scaled_mean"), cov.alias("_scaled_cov"))
    return scaled.withColumnsRenamed({"_scaled_mean": "mean", "_scaled_cov": "cov"})


def unit_scale_factors(k: int) -> Column:
    """Factors that scale each of the ``k`` features to unit Euclidean length.

    The length of a feature over the fitted rows is ``sqrt(n * (var + mean^2))``; the
    label keeps factor 1. A zero length gives a null factor.
    """
    p = k + 1

    def length(i: int) -> Column:
        mi = F.get("mean", i)
        return F.sqrt(F.col("n") * (F.get("cov", i * p + i) + mi * mi))

    return F.array(*[F.try_divide(F.lit(1.0), length(i)) for i in range(k)], F.lit(1.0))


# ---------------------------------------------------------------------------------------
# Exact least squares
# ---------------------------------------------------------------------------------------


def _cov(p: int, i: int, j: int) -> Column:
    return F.get("cov", i * p + j)


def ols_from_moments(m: DataFrame, k: int, by: Sequence[str] = ()) -> DataFrame:
    """Exact least squares with intercept from a moment table with ``k`` features.

    Coefficients are null when the group has at most ``k`` rows, a feature is constant,
    or ``det(M) / prod(diag(M)) < 1e-12`` for the centred cross-product matrix ``M``.
    """
    if k == 1:
        return _ols_one(m, by)
    if k == 2:
        return _ols_two(m, by)
    return _solve_general(m, by)


def _ols_one(m: DataFrame, by: Sequence[str]) -> DataFrame:
    sxx = _cov(2, 0, 0)
    slope = F.when((F.col("n") > 1) & (sxx != 0), F.try_divide(_cov(2, 0, 1), sxx))
    intercept = F.get("mean", 1) - slope * F.get("mean", 0)
    return m.select(
        *_by_cols(by),
        "n",
        intercept.alias("intercept"),
        F.when(slope.isNotNull(), F.array(slope)).alias("weights"),
    )


def _ols_two(m: DataFrame, by: Sequence[str]) -> DataFrame:
    c11, c22, c12 = _cov(3, 0, 0), _cov(3, 1, 1), _cov(3, 0, 1)
    c1y, c2y = _cov(3, 0, 2), _cov(3, 1, 2)
    det = c11 * c22 - c12 * c12
    ratio = F.try_divide(det, c11 * c22)
    ok = (F.col("n") > 2) & ratio.isNotNull() & (ratio >= SINGULAR_RATIO)
    b1 = F.when(ok, (c22 * c1y - c12 * c2y) / det)
    b2 = F.when(ok, (c11 * c2y - c12 * c1y) / det)
    intercept = F.get("mean", 2) - b1 * F.get("mean", 0) - b2 * F.get("mean", 1)
    return m.select(
        *_by_cols(by),
        "n",
        intercept.alias("intercept"),
        F.when(ok, F.array(b1, b2)).alias("weights"),
    )


def _kernel_input(by: Sequence[str]) -> list[str]:
    """Columns handed to a per-group kernel: the keys (and carried columns), n, moments."""
    return [*by, "n", *[c for c in ("mean", "cov") if c not in by]]


def _model_schema(m: DataFrame, by: Sequence[str], extra: Sequence[T.StructField]) -> T.StructType:
    fields = [m.schema[b] for b in by]
    fields += [
        T.StructField("n", T.LongType()),
        T.StructField("intercept", T.DoubleType()),
        T.StructField("weights", T.ArrayType(T.DoubleType())),
    ]
    return T.StructType(fields + list(extra))


def _unpack(row_mean, row_cov) -> tuple[np.ndarray, np.ndarray]:
    mean = np.asarray(row_mean, dtype=float)
    p = len(mean)
    cov = np.asarray(row_cov, dtype=float).reshape(p, p)
    return mean, cov


def solve_normal(
    n: int, mean: np.ndarray, cov: np.ndarray, shortest: bool = False
) -> tuple[float, np.ndarray] | None:
    """Solve the centred normal equations of one group; None when not identifiable.

    With ``shortest``, collinear or constant features give the solution of least length.
    """
    k = len(mean) - 1
    if n is None or n <= k or not (np.all(np.isfinite(mean)) and np.all(np.isfinite(cov))):
        return None
    mxx = cov[:k, :k]
    sxy = cov[:k, k]
    scale = np.sqrt(np.diag(mxx))
    identified = bool(np.all(scale > 0))
    if identified:
        # The determinant of the correlation matrix, as a logarithm: it cannot underflow.
        correlations = mxx / scale[:, None] / scale
        sign, size = np.linalg.slogdet(correlations)
        identified = sign > 0 and size >= np.log(SINGULAR_RATIO)
    if identified:
        b = np.linalg.solve(correlations, sxy / scale) / scale
    elif shortest:
        b = np.linalg.pinv(mxx, rcond=1e-10, hermitian=True) @ sxy
    else:
        return None
    a = float(mean[k] - b @ mean[:k])
    return a, b


def _solve_general(m: DataFrame, by: Sequence[str], shortest: bool = False) -> DataFrame:
    by = list(by)
    schema = _model_schema(m, by, [])

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            intercepts, weights = [], []
            for n, mean, cov in zip(pdf["n"], pdf["mean"], pdf["cov"]):
                fit = None
                if mean is not None and cov is not None:
                    fit = solve_normal(int(n), *_unpack(mean, cov), shortest)
                intercepts.append(None if fit is None else fit[0])
                weights.append(None if fit is None else [float(w) for w in fit[1]])
            out = pdf[by + ["n"]].copy()
            out["intercept"] = pd.Series(intercepts, dtype="float64", index=pdf.index)
            out["weights"] = pd.Series(weights, dtype="object", index=pdf.index)
            yield out

    return m.select(*_kernel_input(by)).mapInPandas(solve, schema)


def ols_general(m: DataFrame, by: Sequence[str] = (), shortest: bool = False) -> DataFrame:
    """Exact least squares from a moment table of any feature count (per-group solve).

    Collinear features give no fit or, with ``shortest``, the one with the shortest weights.
    """
    return _solve_general(m, by, shortest)


def ols(
    df: DataFrame,
    label: ColumnOrName,
    features: Sequence[ColumnOrName],
    by: Sequence[str] = (),
) -> DataFrame:
    """Exact least squares of ``label`` on feature columns, one model row per group."""
    return ols_from_moments(moments(df, label, features, by), len(features), by)


def ols_arrays(
    df: DataFrame, label: ColumnOrName, features: ColumnOrName, by: Sequence[str]
) -> DataFrame:
    """Exact least squares when features are held in one array column per row."""
    return fits_of_arrays(df, label, features, by).where("n > 0").select(*by, "n", "intercept", "weights")


def correlation_from_moments(i: int, j: int, p: int) -> Column:
    """Pearson r between variables ``i`` and ``j`` of a moment table; null if constant.

    Clamped to [-1, 1], which rounding can otherwise overshoot by an ulp.
    """
    r = F.try_divide(_cov(p, i, j), F.sqrt(_cov(p, i, i) * _cov(p, j, j)))
    return F.when(r > 1.0, F.lit(1.0)).when(r < -1.0, F.lit(-1.0)).otherwise(r)


# ---------------------------------------------------------------------------------------
# Gradient descent
# ---------------------------------------------------------------------------------------


def _normal_matrices(mean: np.ndarray, cov: np.ndarray, intercept: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``G = mean(z z^T)``, ``q = mean(z y)`` and the start point for one group."""
    k = len(mean) - 1
    exx = cov[:k, :k] + np.outer(mean[:k], mean[:k])
    exy = cov[:k, k] + mean[:k] * mean[k]
    if not intercept:
        return exx, exy, np.zeros(k)
    g = np.empty((k + 1, k + 1))
    g[:k, :k] = exx
    g[:k, k] = mean[:k]
    g[k, :k] = mean[:k]
    g[k, k] = 1.0
    theta = np.zeros(k + 1)
    theta[k] = 1.0
    return g, np.append(exy, mean[k]), theta


def gradient_descent_batch(
    g: np.ndarray, q: np.ndarray, theta: np.ndarray, step: np.ndarray, max_iter: int, tol: float = 1e-3
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Full-batch gradient descent for ``B`` groups of the same width at once.

    ``g`` is ``(B, p, p)``, ``q`` and ``theta`` are ``(B, p)``, ``step`` is ``(B,)``.
    Step ``t`` sets ``theta -= step / sqrt(t) * (G theta - q)``; from ``t = 2`` a group
    stops once its change is shorter than ``tol * max(|theta|, 1)``. Each group keeps
    its own stopping point. Returns ``(theta, iterations, converged, failed)`` where
    ``failed`` marks groups whose iterate stopped being finite.
    """
    b = len(theta)
    theta = theta.copy()
    active = np.all(np.isfinite(g.reshape(b, -1)), axis=1) & np.all(np.isfinite(q), axis=1)
    failed = ~active
    iterations = np.zeros(b, dtype=np.int64)
    converged = np.zeros(b, dtype=bool)
    for t in range(1, max_iter + 1):
        idx = np.flatnonzero(active)
        if idx.size == 0:
            break
        old = theta[idx]
        grad = np.einsum("bij,bj->bi", g[idx], old) - q[idx]
        new = old - (step[idx] / np.sqrt(t))[:, None] * grad
        iterations[idx] = t
        finite = np.all(np.isfinite(new), axis=1)
        failed[idx[~finite]] = True
        active[idx[~finite]] = False
        ok = idx[finite]
        new, old = new[finite], old[finite]
        theta[ok] = new
        if t >= 2:
            done = np.linalg.norm(new - old, axis=1) < tol * np.maximum(np.linalg.norm(new, axis=1), 1.0)
            converged[ok[done]] = True
            active[ok[done]] = False
    return theta, iterations, converged, failed


def gradient_descent(
    n: int,
    mean: np.ndarray,
    cov: np.ndarray,
    step: float,
    max_iter: int,
    intercept: bool = True,
    tol: float = 1e-3,
) -> tuple[np.ndarray | None, int, bool]:
    """Gradient descent on the mean squared error of one group (see the batch form).

    ``theta = (w, b)`` starts at weights 0 and intercept 1 (weights 0 without an
    intercept). Returns ``(theta, iterations, converged)``; ``theta`` is None when it
    stops being finite.
    """
    g, q, theta = _normal_matrices(mean, cov, intercept)
    th, it, conv, bad = gradient_descent_batch(g[None], q[None], theta[None], np.array([step]), max_iter, tol)
    return (None if bad[0] else th[0]), int(it[0]), bool(conv[0])


def gd_from_moments(
    m: DataFrame,
    by: Sequence[str],
    step: float | str,
    max_iter: int,
    intercept: bool = True,
    tol: float = 1e-3,
) -> DataFrame:
    """Gradient-descent fit per group from a moment table.

    ``step`` is a number, or the name of a column of ``m`` (listed in ``by``) holding each
    row's step size, so several step sizes run in one pass over the moment rows.
    Output: the model table plus ``iterations int`` and ``converged boolean``. Groups
    with no rows or non-finite moments get null coefficients and ``converged = false``.
    """
    by = list(by)
    extra = [T.StructField("iterations", T.IntegerType()), T.StructField("converged", T.BooleanType())]
    schema = _model_schema(m, by, extra)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            count = len(pdf)
            steps = np.asarray(pdf[step] if isinstance(step, str) else [step] * count, dtype=float)
            icpt = [None] * count
            wts = [None] * count
            iters = np.zeros(count, dtype=np.int32)
            conv = np.zeros(count, dtype=bool)
            # Rows of one batch are fitted together, grouped by their width.
            by_width: dict[int, list[tuple[int, np.ndarray, np.ndarray, np.ndarray]]] = {}
            for row, (n, mean, cov) in enumerate(zip(pdf["n"], pdf["mean"], pdf["cov"])):
                if mean is None or cov is None or not n or n <= 0:
                    continue
                if any(v is None for v in mean) or any(v is None for v in cov):
                    continue
                g, q, theta = _normal_matrices(*_unpack(mean, cov), intercept)
                by_width.setdefault(len(theta), []).append((row, g, q, theta))
            for items in by_width.values():
                rows = np.array([r for r, _, _, _ in items])
                th, it, ok, bad = gradient_descent_batch(
                    np.stack([x[1] for x in items]),
                    np.stack([x[2] for x in items]),
                    np.stack([x[3] for x in items]),
                    steps[rows],
                    max_iter,
                    tol,
                )
                for j, row in enumerate(rows):
                    iters[row] = it[j]
                    if bad[j]:
                        continue
                    conv[row] = ok[j]
                    if intercept:
                        icpt[row] = float(th[j, -1])
                        wts[row] = [float(w) for w in th[j, :-1]]
                    else:
                        icpt[row] = 0.0
                        wts[row] = [float(w) for w in th[j]]
            out = pdf[by + ["n"]].copy()
            out["intercept"] = pd.Series(icpt, dtype="float64", index=pdf.index)
            out["weights"] = pd.Series(wts, dtype="object", index=pdf.index)
            out["iterations"] = pd.Series(iters, dtype="int32", index=pdf.index)
            out["converged"] = pd.Series(conv, dtype="bool", index=pdf.index)
            yield out

    return m.select(*_kernel_input(by)).mapInPandas(run, schema)


# ---------------------------------------------------------------------------------------
# Scoring and unit conversion
# ---------------------------------------------------------------------------------------


def join_on_keys(left: DataFrame, right: DataFrame, by: Sequence[str], how: str = "left") -> DataFrame:
    """Join a per-group table on the group keys, matching null keys to each other.

    The right side's key columns are dropped; its other columns must not clash with the
    left side's.
    """
    keys = [f"_key{i}" for i in range(len(by))]
    renamed = right.select(*[F.col(b).alias(k) for b, k in zip(by, keys)], *[c for c in right.columns if c not in by])
    cond = None
    for b, k in zip(by, keys):
        e = left[b].eqNullSafe(renamed[k])
        cond = e if cond is None else cond & e
    return left.join(renamed, cond, how).drop(*keys)


def dot(weights: ColumnOrName, features: ColumnOrName) -> Column:
    """Inner product of two arrays; null when either is null or holds a null."""
    prods = F.zip_with(_col(weights), _col(features), lambda w, x: w * x)
    return F.aggregate(prods, F.lit(0.0).cast("double"), lambda s, v: s + v)


def predict(
    rows: DataFrame,
    model: DataFrame,
    features: ColumnOrName,
    by: Sequence[str],
    output: str = "prediction",
) -> DataFrame:
    """Score each row with its group's model: ``intercept + weights . features``.

    The model table has one row per group; it joins on the group keys and Spark's
    adaptive execution broadcasts it at run time when it is small. Rows of a group
    without a model (or with null coefficients) get a null prediction.
    """
    mt = model.select(*by, F.col("intercept").alias("_a"), F.col("weights").alias("_w"))
    if by:
        joined = join_on_keys(rows, mt, by)
    else:
        # One model row for the whole table, joined on a constant key.
        joined = rows.withColumn("_all", F.lit(0)).join(
            F.broadcast(mt.withColumn("_all", F.lit(0))), "_all", "left"
        ).drop("_all")
    pred = F.when(
        F.col("_a").isNotNull() & F.col("_w").isNotNull() & (F.size("_w") == F.size(_col(features))),
        F.col("_a") + dot("_w", features),
    )
    return joined.withColumn(output, pred).drop("_a", "_w")


def with_training_error(
    models: DataFrame,
    rows: DataFrame,
    label: ColumnOrName,
    features: ColumnOrName,
    by: Sequence[str],
    keys: Sequence[str] = (),
    weights: ColumnOrName = "weights",
) -> DataFrame:
    """Add ``mse``, the mean squared residual of each model over its group's complete rows.

    The residuals come from the rows themselves: taken from moments, a small error would
    drown in the rounding of large labels. ``keys`` tell the models of one group apart;
    ``weights`` are those for ``features`` as given. A model whose error is not finite has
    diverged: its coefficients and error are null, and ``converged``, if there, is false.
    """
    small = models.select(*by, *keys, F.col("intercept").alias("_a"), _col(weights).alias("_w"))
    points = rows.select(*by, _col(label).cast("double").alias("_y"), _col(features).alias("_f"))
    points = points.where(F.col("_y").isNotNull() & ~F.exists("_f", lambda v: v.isNull()))
    scored = join_on_keys(points, small, by, "inner").where(F.size("_w") == F.size("_f"))
    residual = F.col("_y") - F.col("_a") - dot("_w", "_f")
    errors = scored.groupBy(*by, *keys).agg(F.avg(residual * residual).alias("mse"))
    out = join_on_keys(models, errors, [*by, *keys])
    lost = F.coalesce(F.isnan("mse") | (F.col("mse") == float("inf")), F.lit(False))
    return out.withColumn("_lost", lost).withColumns(
        {c: F.when(~F.col("_lost"), F.col(c)) for c in ("intercept", "weights", "mse")}
        | ({"converged": F.col("converged") & ~F.col("_lost")} if "converged" in models.columns else {})
    ).drop("_lost")


def unscale_coefficients(
    model: DataFrame, stats: DataFrame, by: Sequence[str], carry: Sequence[str] = ()
) -> DataFrame:
    """Turn a fit on standardised features back into raw feature units.

    ``stats`` holds per group ``mean array<double>`` and ``sd array<double>`` of the
    features. With standardised coefficients ``c_i`` and intercept ``i0``:
    ``C_i = c_i / s_i`` and ``I = i0 - sum(c_i * m_i / s_i)``.
    """
    j = join_on_keys(model, stats.select(*by, F.col("mean").alias("_m"), F.col("sd").alias("_s")), by)
    raw = F.zip_with("weights", "_s", lambda c, s: F.try_divide(c, s))
    shift = F.aggregate(
        F.zip_with(raw, "_m", lambda c, mu: c * mu), F.lit(0.0), lambda s, v: s + v
    )
    ok = F.col("weights").isNotNull() & ~F.exists(raw, lambda v: v.isNull())
    return j.select(
        *by,
        *carry,
        "n",
        F.when(ok, F.col("intercept") - shift).alias("intercept"),
        F.when(ok, raw).alias("weights"),
    )


# The per-group kernels above run in Python workers. Ship them with the task by value,
# so executors need only numpy and pandas, not this package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
