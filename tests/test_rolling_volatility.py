"""Rolling volatility against a direct computation per date."""

import datetime as dt
import re

import numpy as np

from navlake.operators.resolve import resolve_nav
from navlake.plans import series
from navlake.sources.tables import read_table


def test_rolling_volatility_matches_direct_computation(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    got = {(r.scheme_code, r.nav_date): (r.returns, r.annualized_volatility)
           for r in series.rolling_volatility(spark, root).collect()}
    res = resolve_nav(read_table(spark, root, "nav_history")).toPandas().sort_values(["scheme_code", "nav_date"])
    checked = 0
    for code, g in res.groupby("scheme_code"):
        dates, navs = list(g.nav_date), list(g.nav)
        for i in range(0, len(dates), 97):
            d = dates[i]
            lo = d - dt.timedelta(days=365)
            rets = [navs[j] / navs[j - 1] - 1 for j in range(1, i + 1)
                    if dates[j - 1] >= lo and navs[j - 1] != 0]
            n, vol = got[(code, d)]
            assert n == len(rets)
            if len(rets) < 2:
                assert vol is None
            else:
                assert abs(vol - np.std(rets, ddof=1) * np.sqrt(252)) <= 1e-8 * max(1.0, vol)
            checked += 1
    assert checked > 0


def test_rolling_volatility_after_a_huge_jump_and_long_gaps(spark, scratch):
    rng = np.random.default_rng(3)
    day = dt.date(2015, 1, 1)
    rows = []
    for code in (1, 2, 3):
        dates = np.cumsum(rng.choice([1, 1, 2, 3, 30, 400], 300, p=[0.4, 0.3, 0.2, 0.08, 0.01, 0.01]))
        navs = 10 * np.cumprod(1 + rng.normal(0, 0.01, 300))
        navs[:100 * (code - 1)] *= 1e-9  # one return of about a billion
        navs[250] = 0.0
        rows += [(code, day + dt.timedelta(int(d)), float(v), "history", dt.date(2025, 1, 1)) for d, v in zip(dates, navs)]
    spark.createDataFrame(rows, "scheme_code long, nav_date date, nav double, kind string, fetched_on date").write.parquet(f"{scratch}/nav_history.parquet")
    for days in (1, 30, 365):
        got = {(r.scheme_code, r.nav_date): (r.returns, r.annualized_volatility) for r in series.rolling_volatility(spark, scratch, days).collect()}
        assert len(got) == len(rows)
        for i, (code, date, *_) in enumerate(rows):
            inside = [j for j in range(i + 1) if rows[j][0] == code and rows[j][1] >= date - dt.timedelta(days)]
            rets = [rows[j][2] / rows[j - 1][2] - 1 for j in inside[1:] if rows[j - 1][2] != 0]
            n, vol = got[code, date]
            assert n == len(rets)
            assert vol is None if n < 2 else abs(vol - np.std(rets, ddof=1) * np.sqrt(252)) <= 1e-6 * max(1.0, vol)


def test_rolling_volatility_does_not_read_its_window_again_for_every_row(spark, scratch):
    nav = spark.sql("SELECT 1L AS scheme_code, DATE'2024-01-05' AS nav_date, 1D AS nav, 'live' AS kind, DATE'2024-01-06' AS fetched_on")
    nav.write.parquet(f"{scratch}/nav_history.parquet")
    plan = series.rolling_volatility(spark, scratch)._jdf.queryExecution().optimizedPlan().toString()
    frames = re.findall(r"specifiedwindowframe\(([^)]*)", plan)
    assert frames and all("unboundedpreceding" in f or re.search(r"RowFrame, (-?1), \1", f) for f in frames), frames
