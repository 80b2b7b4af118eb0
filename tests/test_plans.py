"""Physical plan checks: filters and column pruning reach the Parquet scan, closed-form
fits stay in the JVM, and whole-column transforms never use an unpartitioned window."""

import contextlib
import io

from vecframe.plans import members, orders, pairs, purchases, studies


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def test_threshold_filter_and_projection_reach_the_scan(spark, sf001):
    p = plan(purchases.purchases_over_amount(spark, sf001))
    assert "PushedFilters: [IsNotNull(amount), GreaterThan(amount,1000.0)]" in p
    assert "ReadSchema: struct<purchase_id:bigint,customer_id:bigint,amount:double,ingested_at:timestamp_ntz>" in p


def test_projection_prunes_columns(spark, sf001):
    p = plan(members.member_name_lengths(spark, sf001))
    assert "ReadSchema: struct<uid:bigint,name:string>" in p


def test_closed_form_fits_run_without_python(spark, sf001):
    for df in (
        orders.order_revenue_fit_by_flag(spark, sf001),
        pairs.pair_ols_by_file(spark, sf001),
        studies.study_ols_two(spark, sf001),
        studies.study_collinearity_check(spark, sf001),
    ):
        p = plan(df)
        assert not any(node in p for node in PYTHON_NODES), p


def test_fits_aggregate_partially_before_the_shuffle(spark, sf001):
    p = plan(orders.order_revenue_fit_by_flag(spark, sf001))
    assert p.count("HashAggregate") >= 4  # partial and final, per order and per flag


def test_whole_column_transforms_use_no_window(spark, sf001):
    for df in (studies.study_center(spark, sf001), studies.study_standardize(spark, sf001), pairs.pair_unit_scale(spark, sf001)):
        assert "Window" not in plan(df)
