"""Small tables with results worked out by hand. All rows here are made up for the tests."""

from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from vecframe.functions.scalar import parse_double, parse_long
from vecframe.operators import regression as R
from vecframe.operators.relational import join_group_values
from vecframe.plans import bodies, labeled, orders, people, purchases, studies


@pytest.fixture()
def tables(spark, tmp_path):
    """Write tables of text lines, given as {table: {file: [line, ...]}}, and return their folder."""

    def write(given):
        for table, files in given.items():
            rows = [(name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)]
            spark.createDataFrame(rows, "file_name string, line_no int, value string").write.parquet(f"{tmp_path}/{table}.parquet")
        return str(tmp_path)

    return write


def test_csv_columns_bind_by_the_whole_header(spark, tables):
    folder = tables({"person_lines": {"people/a.csv": ["email,name,age", "e@x,Bob,7", 'f@x,"a ""b"", c",8', '"C:\\",Al,9']}})
    found = people.people_csv_all_strings(spark, folder).collect()
    assert sorted((r.name, r.age) for r in found) == [("Al", "9"), ("Bob", "7"), ('a "b", c', "8")]


def test_json_lines_hold_one_object(spark, tables):
    lines = ['{"name":"a","age":3}', '{"a":1} {"b":2}', '{"name":"x","age":3}}', "[1]", '{"name":"b"},{"name":"c"}', ' {"age":4} ']
    folder = tables({"person_json": {"people-json/a.json": lines}})
    found = {r.line_no: (r.bad_line, r.age) for r in people.people_json_load(spark, folder).collect()}
    assert found == {1: (False, 3), 2: (True, None), 3: (True, None), 4: (True, None), 5: (True, None), 6: (False, 4)}


def test_numbers_end_where_the_text_ends(spark):
    row = spark.sql(r"SELECT '31\r' AS a, '1.5\n' AS b").select(parse_long("a", trim=False), parse_double("b")).first()
    assert tuple(row) == (None, None)


def test_bodies_keep_quotes_and_line_breaks(spark, tmp_path):
    rows = [(1, 1.0, 2.0, 3.0, 'a "b"\nc', "red"), (2, None, 1.0, 1.0, "", None), (3, 1.0, 1.0, 1.0, "x\\", "b,c")]
    schema = "id bigint, width double, height double, depth double, material string, color string"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/bodies.parquet")
    assert sorted(map(tuple, bodies.body_csv_load(spark, str(tmp_path)).collect())) == rows


def test_training_error_of_large_labels(spark, tables):
    noise = [0.9, -1.1, 0.7, -0.4, 1.2, -1.3]
    rows = [(i, i * i % 5, 1e8 + 3 * i + noise[i]) for i in range(6)]
    folder = tables({"measure_lines": {"studies/a.csv": [f"d{i},{a},{b},{y!r}" for i, (a, b, y) in enumerate(rows)]}})
    x = np.array([[1, a, b] for a, b, _ in rows], float)
    y = np.array([y - 1e8 for *_, y in rows])
    error = np.mean((y - x @ np.linalg.lstsq(x, y, rcond=None)[0]) ** 2)
    assert studies.study_fit_mse(spark, folder).first().mse == pytest.approx(error, rel=1e-6)


def test_diverging_fit_has_no_result(spark, tables):
    folder = tables({"labeled_lines": {"labeled/a.data": [f"{i},{i}e5 {i * i}e5" for i in range(1, 9)]}})
    row = labeled.labeled_gd_intercept(spark, folder).first()
    assert (row.intercept, row.weights, row.mse, row.converged) == (None, None, None, False)


def test_files_without_usable_rows_stay(spark, tables):
    folder = tables({
        "measure_lines": {"studies/a.csv": ["d1,1,,3", "d2,,2,3"]},
        "labeled_lines": {"labeled/a.data": ["x,1 2"], "labeled/b.data": [f"{i},{i} {2 * i}" for i in range(1, 21)]},
    })
    assert tuple(studies.study_stats_report(spark, folder).first())[1:] == (0, None, None, None, None, None)
    for job in (labeled.labeled_ols_exact, labeled.standardized_fit_unscale):
        assert {r.file_name: r.n for r in job(spark, folder).collect()} == {"labeled/a.data": 0, "labeled/b.data": 20}
    found = {r.file_name: r for r in labeled.labeled_gd_holdout_eval(spark, folder).collect()}
    assert found["labeled/a.data"].n_train == 0
    assert found["labeled/b.data"].test_mse == pytest.approx(0, abs=1e-12)  # collinear features still predict


def test_wide_fit_with_small_variances(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(0, 0.01, (2000, 200))
    rows = spark.createDataFrame([("g", r.tolist(), float(r[0] * 2 + 1)) for r in x], "g string, f array<double>, y double")
    model = R.ols_arrays(rows, "y", "f", ["g"]).first()
    assert model.n == 2000
    assert model.intercept == pytest.approx(1)
    assert model.weights[:2] == pytest.approx([2, 0], abs=1e-8)


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_local_times_ignore_the_session_time_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        row = spark.sql("SELECT '2025/03/09' AS date, '2:30' AS time").select(purchases.local_timestamp().cast("string")).first()
        assert row[0] == "2025-03-09 02:30:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_small_residuals_next_to_a_steep_line(spark):
    # y = 1e7 x + 3, but for residuals of 0.9 whose sum is 0 for each x.
    rows = [(g, float(x), 1e7 * x + 3 + e) for g in ("a", None) for x in range(1, 400) for e in (0.9, -0.9)]
    df = spark.createDataFrame(rows, "g string, x double, y double").repartition(5)
    fits = R.fits_of_arrays(df, "y", F.array("x"), ["g"])
    for r in [*orders.fit_line_report(df, "y", "x", ["g"]).collect(), *fits.select(F.get("weights", 0).alias("slope"), F.sqrt("mse").alias("rmse")).collect()]:
        assert (r.slope, r.rmse) == (pytest.approx(1e7, rel=1e-12), pytest.approx(0.9, abs=1e-6))


def test_fits_from_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(R, "FACTORS_MERGED", 3)
    monkeypatch.setattr(R, "FACTOR_NUMBERS_PER_TASK", 20)
    rng = np.random.default_rng(4)
    rows = []
    for g in range(6):
        x = rng.normal(1e6 * g, 1 + g, (60, 3))
        rows += [(g, v, float(y)) for v, y in zip(x.tolist(), x @ [1, -2, 3] + g + rng.normal(size=60))]
    rows += [(0, [1.0, None, 2.0], 1.0), (0, None, 1.0), (0, [1.0, 2.0, 3.0], None), (7, None, None), (8, [1.0, 2.0, 0.1], 3.0)]
    rows += [(9, [float(i), 0.1, float(i * i)], float(i)) for i in range(9)]
    df = spark.createDataFrame(rows, "g int, f array<double>, y double").repartition(11)
    found = {r.g: r for r in R.fits_of_arrays(df, "y", "f", ["g"]).collect()}
    for g in range(6):
        own = [(f, y) for h, f, y in rows[:360] if h == g]
        x, y = np.array([f for f, _ in own]), np.array([y for _, y in own])
        a = np.column_stack([np.ones(60), x - x.mean(axis=0)])
        w, *_ = np.linalg.lstsq(a, y, rcond=None)
        assert found[g].n == 60 and found[g].weights == pytest.approx(w[1:], rel=1e-6)
        assert found[g].mse == pytest.approx(np.mean((y - a @ w) ** 2), rel=1e-6)
    assert (found[7].n, found[7].mean, found[8].n, found[8].weights) == (0, None, 1, None)
    assert found[9].weights is None and found[9].cov[5] == 0  # a constant feature, exactly


def purchase_table(spark, folder, rows):
    schema = "purchase_id bigint, customer_id bigint, date string, time string, tz string, amount double, ingested_at timestamp_ntz"
    full = [(i, c, d, "10:00", "UTC", a, datetime(2025, 1, 1, minute=m)) for i, c, d, a, m in rows]
    spark.createDataFrame(full, schema).write.parquet(f"{folder}/purchases.parquet")
    return str(folder)


def test_outliers_of_a_busy_customer(spark, tmp_path, monkeypatch):
    rows = [(i, 1, None, 10.0 + i % 2, 0) for i in range(500)] + [(900, 1, None, 99.0, 0), (901, 1, None, -70.0, 0), (902, None, None, 1e9, 0)]
    rows += [(1000 + i, 2 + i % 20, None, 5.0 + (i == 7) * 1000, 0) for i in range(480)] + [(2000, 50, None, 1.0, 0), (900, 1, None, 10.0, 1)]
    folder = purchase_table(spark, tmp_path, rows)
    found = {(r.purchase_id, r.customer_id): r.z for r in purchases.purchase_amount_outliers(spark, folder).collect()}
    assert set(found) == {(901, 1), (1007, 9)}  # 900 was corrected to an ordinary amount
    one = np.array([5.0] * 23 + [1005.0])
    assert found[1007, 9] == pytest.approx((1005 - one.mean()) / one.std(ddof=1))


def test_only_the_largest_groups_are_sent_to_every_task(spark, tmp_path):
    rows = spark.range(1000).selectExpr("id", "CASE WHEN id < 600 THEN 0 ELSE id % 7 END AS k")
    rows.groupBy("k").agg(F.count("id").alias("n"), F.max("id").alias("top")).where("k != 3").write.parquet(f"{tmp_path}/groups")
    groups = spark.read.parquet(f"{tmp_path}/groups")
    tops = {r.k: r.top for r in groups.collect()}
    found = join_group_values(rows, groups, "k", "n", largest=2).collect()
    assert sorted(r.id for r in found) == sorted(r.id for r in rows.where("k != 3").collect())
    assert all(r.top == tops[r.k] for r in found)


@pytest.mark.parametrize("days, fitted", [({"2025-02-28": 6, "2025-03-03": 3}, lambda x: 3.6 - 0.9 * x), ({"2025-01-01": 5}, lambda x: None), ({}, None)])
def test_days_without_sales_count_in_the_forecast(spark, tmp_path, days, fitted):
    rows = [(i, 1, d, float(a), 0) for i, (d, a) in enumerate(days.items())] + [(90, 1, "2025-02-30", 9.0, 0), (91, 1, "2025/01/01", 9.0, 0), (92, 1, "2024-01-01", None, 0)]
    found = purchases.daily_revenue_forecast(spark, purchase_table(spark, tmp_path, rows), ahead=3).orderBy("day").collect()
    if days:
        first, last = (date.fromisoformat(f(days)) for f in (min, max))
        span = [first + timedelta(i) for i in range((last - first).days + 4)]
        assert [(r.day, r.revenue) for r in found] == [(d, days.get(str(d), 0) if d <= last else None) for d in span]
        assert [r.fitted for r in found] == [fitted(i) if fitted(i) is None else pytest.approx(fitted(i)) for i in range(len(span))]
    else:
        assert not found
