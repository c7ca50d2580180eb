"""Approximate aggregates against exact answers, within their stated error."""

import math

from tests.frames import duck_views

from navlake.plans import quality, returns
from navlake.plans.sql import FIVE_YEAR_RETURNS_CTE


def test_approx_distinct_within_five_percent(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    got = {r.fetched_on: r.approx_schemes for r in quality.approx_distinct_schemes_per_day(spark, root).collect()}
    exact = duck_views(root).sql("SELECT fetched_on, count(DISTINCT scheme_code) n FROM nav_history GROUP BY 1").df()
    assert len(got) == len(exact)
    for day, n in zip(exact.fetched_on, exact.n):
        est = got[day.date()]
        assert est == n if n < 20 else abs(est - n) <= 0.05 * n


def test_approx_percentiles_within_rank_tolerance(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    got = returns.approx_return_percentiles(spark, root).toPandas().set_index("scheme_category")
    sql = "WITH " + FIVE_YEAR_RETURNS_CTE + """
        SELECT c.scheme_category, r.return_percentage AS v FROM rets r JOIN cats c USING (scheme_code)
        WHERE r.return_percentage IS NOT NULL"""
    exact = duck_views(root).sql(sql).df()
    assert set(got.index) == set(exact.scheme_category)
    for cat, g in exact.groupby("scheme_category"):
        values = sorted(g.v)
        n = len(values)
        assert got.loc[cat, "schemes"] == n
        for q, col in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got.loc[cat, col]]
            assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)
