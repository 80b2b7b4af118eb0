"""Differential tests: exact fits against Spark ML's normal-equation solver, gradient
descent against MLlib's full-batch SGD, and invariance properties of the moment fits."""

import warnings

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from vecframe.operators import regression as R


def synthetic(spark, n=60, k=3, seed=1, groups=("a", "b")):
    rng = np.random.default_rng(seed)
    rows = []
    for g in groups:
        X = rng.normal(size=(n, k)) * rng.uniform(0.5, 3, size=k) + rng.normal(size=k)
        y = X @ rng.normal(size=k) + rng.normal() + rng.normal(scale=0.3, size=n)
        rows += [(g, float(yi), [float(v) for v in xi]) for xi, yi in zip(X, y)]
    return spark.createDataFrame(rows, "g string, y double, f array<double>")


def test_exact_fit_matches_spark_ml_normal_solver(spark):
    df = synthetic(spark)
    ours = {r.g: r for r in R.ols_general(R.moments_of_arrays(df, "y", "f", ["g"]), ["g"]).collect()}
    flat = df.select("g", "y", *[F.col("f")[i].alias(f"x{i}") for i in range(3)])
    for g in ("a", "b"):
        part = VectorAssembler(inputCols=["x0", "x1", "x2"], outputCol="v").transform(flat.where(F.col("g") == g))
        model = LinearRegression(featuresCol="v", labelCol="y", solver="normal", regParam=0.0).fit(part)
        assert ours[g].intercept == pytest.approx(model.intercept, rel=1e-8)
        assert ours[g].weights == pytest.approx(list(model.coefficients), rel=1e-8)


def test_gradient_descent_matches_mllib_sgd(spark):
    from pyspark.mllib.regression import LabeledPoint, LinearRegressionWithSGD

    df = synthetic(spark, n=40, k=2, groups=("a",))
    rows = df.collect()
    points = spark.sparkContext.parallelize([LabeledPoint(r.y, r.f) for r in rows], 3)
    with warnings.catch_warnings():
        warnings.simplefilter("ignore")
        sgd = LinearRegressionWithSGD.train(points, iterations=100, step=0.1, intercept=True)
        sgd0 = LinearRegressionWithSGD.train(points, iterations=50, step=0.05, intercept=False)
    m = R.moments_of_arrays(df, "y", "f", ["g"])
    ours = R.gd_from_moments(m, ["g"], 0.1, 100, intercept=True).first()
    assert ours.intercept == pytest.approx(sgd.intercept, rel=1e-9)
    assert ours.weights == pytest.approx(list(sgd.weights), rel=1e-9)
    ours0 = R.gd_from_moments(m, ["g"], 0.05, 50, intercept=False).first()
    assert ours0.weights == pytest.approx(list(sgd0.weights), rel=1e-9)


def test_training_error_equals_mean_of_squared_residuals(spark):
    df = synthetic(spark, n=30, k=2)
    m = R.moments_of_arrays(df, "y", "f", ["g"])
    fitted = {r.g: r for r in R.with_training_error(R.ols_general(m, ["g"]), df, "y", "f", ["g"]).collect()}
    for g, model in fitted.items():
        rows = [(r.y, r.f) for r in df.where(F.col("g") == g).collect()]
        res = [y - model.intercept - np.dot(model.weights, f) for y, f in rows]
        assert model.mse == pytest.approx(float(np.mean(np.square(res))), rel=1e-9)
        assert abs(sum(res)) < 1e-8


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    shift=st.floats(-1e6, 1e6, allow_nan=False),
    scale=st.floats(0.01, 100, allow_nan=False),
    parts=st.integers(1, 5),
)
def test_fit_is_invariant_to_shift_scale_and_partitioning(spark, shift, scale, parts):
    rows = [(float(i), float((i * 37) % 11) + 0.5 * i) for i in range(25)]
    df = spark.createDataFrame(rows, "x double, y double")
    base = R.ols(df, "y", ["x"]).first()
    moved = R.ols(df.select(((F.col("x") * scale) + shift).alias("x"), "y").repartition(parts), "y", ["x"]).first()
    assert moved.weights[0] * scale == pytest.approx(base.weights[0], rel=1e-7)
    r0 = df.agg(F.corr("x", "y")).first()[0]
    m = R.moments(df.select(((F.col("x") * scale) + shift).alias("x"), "y"), "y", ["x"])
    r1 = m.select(R.correlation_from_moments(0, 1, 2)).first()[0]
    assert r1 == pytest.approx(r0, rel=1e-7)
