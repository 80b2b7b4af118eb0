"""The approximate jobs stay within their stated error against exact answers."""

import math

import pytest
from helpers import duck_rows

from vecframe.plans import purchases


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_distinct_buyers_within_five_percent(spark, request, folder):
    base = request.getfixturevalue(folder)
    got = {r.date: r for r in purchases.daily_distinct_buyers_approx(spark, base).collect()}
    _, exact = duck_rows(
        """SELECT date, count(*), count(DISTINCT customer_id) FROM purchases
           WHERE regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') GROUP BY date""",
        base,
    )
    assert set(got) == {d for d, _, _ in exact}
    for date, n_rows, buyers in exact:
        assert got[date].n_rows == n_rows
        assert abs(got[date].buyers - buyers) <= 0.05 * buyers


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_quantiles_within_rank_tolerance(spark, request, folder):
    base = request.getfixturevalue(folder)
    got = {r.tz: r for r in purchases.purchase_amount_quantiles_approx(spark, base).collect()}
    _, groups = duck_rows(
        "WITH " + purchases.EFFECTIVE_PURCHASES_CTE
        + " SELECT upper(trim(tz)), list(amount ORDER BY amount) FILTER (WHERE amount IS NOT NULL) FROM effective GROUP BY 1",
        base,
    )
    assert set(got) == {tz for tz, _ in groups}
    for tz, amounts in groups:
        amounts = list(amounts or [])
        n = len(amounts)
        row = got[tz]
        assert row.n == n
        for q, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            if n == 0:
                assert value is None
                continue
            target = math.ceil(q * n)
            ranks = [i + 1 for i, a in enumerate(amounts) if a == value]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n, (tz, q, value)
