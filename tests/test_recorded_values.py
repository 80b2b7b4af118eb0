"""Recorded values of the regression study, reproduced from small tables the tests build.

The study files are two textbook examples: a multivariate file (id, X1, X2, Y) and a
bivariate ``x y`` file. Each test lands them as line tables, runs the job on that folder
and compares with the recorded numbers at 1e-9 relative tolerance.
"""

import math
import tempfile

import pytest

from vecframe.plans import labeled, pairs, studies

X1 = [2, 2, 4, 4, 5, 5, 5, 6, 7, 7, 8]
X2 = [3, 5, 4, 7, 5, 8, 9, 8, 7, 10, 11]
Y = [15, 16, 15, 10, 13, 9, 8, 7, 8, 5, 4]
BX = [1, 1, 3, 3, 4, 4, 5, 6, 6, 7]
BY = [4, 7, 9, 12, 11, 12, 17, 13, 18, 17]


def approx(v, rel=1e-9):
    return pytest.approx(v, rel=rel, abs=1e-12)


def land(spark, tables: dict) -> str:
    """Write ``{table: [(file_name, line_no, value), ...]}`` as Parquet tables; return the folder."""
    folder = tempfile.mkdtemp(prefix="vecframe-fixture-")
    for name, rows in tables.items():
        df = spark.createDataFrame(rows, "file_name string, line_no int, value string")
        df.write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture(scope="module")
def study_dir(spark):
    lines = [("studies/w.csv", i + 1, f"d{i + 1},{a},{b},{y}") for i, (a, b, y) in enumerate(zip(X1, X2, Y))]
    lines.append(("studies/w.csv", 12, ""))
    return land(spark, {"measure_lines": lines})


@pytest.fixture(scope="module")
def pair_dir(spark):
    lines = [("pairs/b.txt", i + 1, f"{x} {y}") for i, (x, y) in enumerate(zip(BX, BY))]
    return land(spark, {"pair_lines": lines})


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_study_means_norms_and_correlation(spark, study_dir):
    r = one(studies.study_stats_report(spark, study_dir))
    assert r.n == 11
    assert (r.mean_x1, r.mean_x2) == (approx(5.0), approx(7.0))
    assert r.norm_cx1 == approx(6.164414002968976)
    assert r.norm_cx2 == approx(8.0)
    assert r.r_x1_x2 == approx(0.8111071056538127)


def test_study_centered_columns(spark, study_dir):
    rows = sorted(studies.study_center(spark, study_dir).collect(), key=lambda r: r.line_no)
    assert [r.c_x1 for r in rows] == [approx(v) for v in [-3, -3, -1, -1, 0, 0, 0, 1, 2, 2, 3]]
    assert [r.c_x2 for r in rows] == [approx(v) for v in [-4, -2, -3, 0, -2, 1, 2, 1, 0, 3, 4]]


def test_study_two_predictor_fit_and_error(spark, study_dir):
    m = one(studies.study_ols_two(spark, study_dir))
    assert m.intercept == approx(1115 / 52)
    assert m.weights == [approx(-21 / 26), approx(-55 / 52)]
    assert one(studies.study_fit_mse(spark, study_dir)).mse == approx(0.8426573427, rel=1e-9)


def test_study_three_predictor_fit(spark, study_dir):
    m = one(studies.study_ols_three(spark, study_dir))
    assert m.intercept == approx(21.0828978754, rel=1e-9)
    assert m.weights == [
        approx(-0.7321172157, rel=1e-9),
        approx(-0.9959651739, rel=1e-9),
        approx(-0.0116614385342, rel=1e-9),
    ]


def test_study_angle_between_predictors(spark, study_dir):
    rows = {r.pair: r for r in studies.study_correlations(spark, study_dir).collect()}
    assert rows["X1,X2"].angle_deg == approx(35.7957599147, rel=1e-9)
    assert rows["X1,X2"].r == approx(0.8111071056538127)


def test_study_residuals_sum_to_zero(spark, study_dir):
    res = [r.residual for r in studies.study_predictions(spark, study_dir).collect()]
    assert abs(sum(res)) < 1e-9


def test_pair_exact_fit(spark, pair_dir):
    m = one(pairs.pair_ols_by_file(spark, pair_dir))
    assert (m.n, m.intercept, m.weights) == (10, approx(4.0), [approx(2.0)])


def test_pair_unit_scale(spark, pair_dir):
    rows = sorted(pairs.pair_unit_scale(spark, pair_dir).collect(), key=lambda r: r.line_no)
    assert rows[0].x_unit == approx(0.07106690545187015)
    assert rows[-1].x_unit == approx(0.49746833816309105)
    assert sum(r.x_unit**2 for r in rows) == approx(1.0)


def test_pair_gradient_descent_reproduces_recorded_run(spark, pair_dir):
    m = one(pairs.pair_gd_fit(spark, pair_dir))
    assert m.intercept == approx(6.508882762012921)
    assert m.weights == [approx(19.47322528598724)]
    assert m.iterations == 246
    assert m.converged is True


def test_pair_fit_compare_errors(spark, pair_dir):
    rows = {r.method: r for r in pairs.pair_fit_compare(spark, pair_dir).collect()}
    assert rows["exact_raw"].mse == approx(3.4)
    assert rows["exact_unit"].mse == approx(3.4)
    assert rows["exact_unit"].intercept == approx(4.000000000000001)
    assert rows["exact_unit"].weight == approx(28.142494558940577)
    assert rows["gd_unit"].mse == approx(4.844371665850742)
    assert rows["gd_unit"].iterations == 246
    assert rows["exact_raw"].iterations is None


def test_pair_gd_predictions_first_and_last(spark, pair_dir):
    m = one(pairs.pair_gd_fit(spark, pair_dir))
    norm = math.sqrt(sum(x * x for x in BX))
    first = m.intercept + m.weights[0] * BX[0] / norm
    last = m.intercept + m.weights[0] * BX[-1] / norm
    assert first == approx(7.892784622255143)
    assert last == approx(16.196195783708475)


def test_pair_step_sweep_includes_recorded_step(spark, pair_dir):
    rows = {r.step: r for r in pairs.pair_gd_step_sweep(spark, pair_dir).collect()}
    assert set(rows) == {0.5, 1.0, 2.0, 4.0}
    assert rows[2.0].intercept == approx(6.508882762012921)
    assert rows[2.0].iterations == 246


def test_sample_standard_deviations_and_z_scores(spark, pair_dir):
    # The pair file read as a study file: x in X1, y in Y.
    lines = [("studies/b.csv", i + 1, f"d{i + 1},{x},0,{y}") for i, (x, y) in enumerate(zip(BX, BY))]
    folder = land(spark, {"measure_lines": lines})
    stats = {r.column: r for r in studies.study_column_stats(spark, folder).collect()}
    assert stats["X1"].stddev == approx(2.0548046677, rel=1e-9)
    assert stats["Y"].stddev == approx(4.5460605657, rel=1e-9)
    assert stats["X1"].max == 7.0
    assert stats["X1"].norm == approx(14.071247279470288)
    z = [round(r.z_y, 6) for r in sorted(studies.study_standardize(spark, folder).collect(), key=lambda r: r.line_no)]
    assert z == [-1.759765, -1.099853, -0.659912, 0.0, -0.219971, 0.0, 1.099853, 0.219971, 1.319824, 1.099853]


def test_labeled_exact_fit_matches_study_fit(spark):
    # The multivariate example written as labeled points "Y,X1 X2".
    lines = [("labeled/w.data", i + 1, f"{y},{a} {b}") for i, (a, b, y) in enumerate(zip(X1, X2, Y))]
    folder = land(spark, {"labeled_lines": lines})
    m = one(labeled.labeled_ols_exact(spark, folder))
    assert m.intercept == approx(1115 / 52)
    assert m.weights == [approx(-21 / 26), approx(-55 / 52)]
    assert m.mse == approx(0.8426573427, rel=1e-9)
    s = one(labeled.standardized_fit_unscale(spark, folder))
    assert s.intercept == approx(1115 / 52)
    assert s.weights == [approx(-21 / 26), approx(-55 / 52)]


def brute_gd(x, y, step, max_iter, intercept=True, tol=1e-3):
    """Plain row-by-row full-batch gradient descent, for comparison."""
    import numpy as np

    x, y = np.asarray(x, float), np.asarray(y, float)
    theta = np.array([0.0, 1.0]) if intercept else np.array([0.0])
    t_done = 0
    for t in range(1, max_iter + 1):
        z = np.c_[x, np.ones_like(x)] if intercept else x[:, None]
        grad = z.T @ (z @ theta - y) / len(y)
        new = theta - step / math.sqrt(t) * grad
        t_done = t
        if t >= 2 and np.linalg.norm(new - theta) < tol * max(np.linalg.norm(new), 1.0):
            theta = new
            break
        theta = new
    return theta, t_done


def test_pair_gd_standardized_against_brute_force(spark, pair_dir):
    import numpy as np

    rows = {r.method: r for r in pairs.pair_gd_standardized(spark, pair_dir).collect()}
    x = np.array(BX, float)
    m, s = x.mean(), x.std(ddof=1)
    theta, iters = brute_gd((x - m) / s, BY, 2.0, 600)
    assert rows["gd_standardized"].iterations == iters
    assert rows["gd_standardized"].weight == approx(theta[0] / s, rel=1e-9)
    assert rows["gd_standardized"].intercept == approx(theta[1] - theta[0] * m / s, rel=1e-9)
    res = np.array(BY) - (rows["gd_standardized"].intercept + rows["gd_standardized"].weight * x)
    assert rows["gd_standardized"].mse == approx(float(np.mean(res**2)), rel=1e-9)
    assert rows["exact_raw"].mse == approx(3.4)
    assert rows["gd_standardized"].mse >= rows["exact_raw"].mse


def test_pair_gd_no_intercept_against_brute_force(spark, pair_dir):
    import numpy as np

    r = one(pairs.pair_gd_no_intercept(spark, pair_dir))
    x = np.array(BX, float)
    u = x / np.sqrt((x * x).sum())
    theta, iters = brute_gd(u, BY, 2.0, 600, intercept=False)
    assert r.iterations == iters
    assert r.weight == approx(theta[0], rel=1e-9)
    assert r.mse == approx(float(np.mean((np.array(BY) - theta[0] * u) ** 2)), rel=1e-9)


def test_reloaded_models_score_like_the_fitted_ones(spark):
    from vecframe.operators import regression as R

    lines = [("labeled/w.data", i + 1, f"{y},{a} {b}") for i, (a, b, y) in enumerate(zip(X1, X2, Y))]
    folder = land(spark, {"labeled_lines": lines})
    saved = one(labeled.labeled_gd_no_intercept(spark, folder))
    m = labeled.labeled_moments(spark, folder)
    fitted = one(R.gd_from_moments(m, ["file_name"], 1e-8, 100, intercept=False))
    assert saved.weights == fitted.weights
    errors = [y - sum(w * x for w, x in zip(fitted.weights, row)) for y, *row in zip(Y, X1, X2)]
    assert saved.mse == approx(sum(e * e for e in errors) / len(errors), rel=1e-12)
    assert (saved.iterations, saved.converged) == (fitted.iterations, fitted.converged)


def test_study_gd_standardized_against_brute_force(spark, study_dir):
    import numpy as np

    rows = {r.method: r for r in studies.study_gd_standardized(spark, study_dir).collect()}
    X = np.array([X1, X2], float).T
    y = np.array(Y, float)
    m, s = X.mean(axis=0), X.std(axis=0, ddof=1)
    Z = (X - m) / s
    theta = np.array([0.0, 0.0, 1.0])
    iters = 0
    for t in range(1, 601):
        A = np.c_[Z, np.ones(len(y))]
        new = theta - 2.0 / math.sqrt(t) * (A.T @ (A @ theta - y) / len(y))
        iters = t
        if t >= 2 and np.linalg.norm(new - theta) < 1e-3 * max(np.linalg.norm(new), 1.0):
            theta = new
            break
        theta = new
    w = theta[:2] / s
    b = theta[2] - float(np.sum(theta[:2] * m / s))
    gd = rows["gd_standardized"]
    assert gd.iterations == iters
    assert gd.weights == [approx(w[0], rel=1e-9), approx(w[1], rel=1e-9)]
    assert gd.intercept == approx(b, rel=1e-9)
    assert gd.mse == approx(float(np.mean((y - b - X @ w) ** 2)), rel=1e-9)
    assert rows["exact"].weights == [approx(-21 / 26), approx(-55 / 52)]
    assert rows["exact"].mse == approx(0.8426573427, rel=1e-9)
    assert gd.mse >= rows["exact"].mse
