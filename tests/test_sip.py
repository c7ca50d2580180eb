"""SIP XIRR against a brute-force root of the cash-flow equation, computed in pandas."""

import datetime as dt

import numpy as np

from navlake.operators.resolve import resolve_nav
from navlake.plans import series
from navlake.sources.tables import read_table


def _npv(rate, days, amounts):
    return sum(a * (1 + rate) ** (-d / 365.0) for d, a in zip(days, amounts))


def _brute_xirr(days, amounts):
    grid = np.concatenate([-1 + np.logspace(-9, 0, 2000)[:-1], np.linspace(0, 50, 20001)])
    values = np.array([_npv(r, days, amounts) for r in grid])
    sign = np.where(np.diff(np.sign(values)) != 0)[0]
    if len(sign) == 0:
        return None
    lo, hi = grid[sign[0]], grid[sign[0] + 1]
    for _ in range(200):
        mid = (lo + hi) / 2
        if np.sign(_npv(mid, days, amounts)) == np.sign(_npv(lo, days, amounts)):
            lo = mid
        else:
            hi = mid
    return (lo + hi) / 2


def test_sip_xirr_matches_brute_force(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    got = series.sip_xirr(spark, root).toPandas().set_index("scheme_code")
    res = resolve_nav(read_table(spark, root, "nav_history")).toPandas()
    as_of, start = dt.date(2026, 12, 31), dt.date(2026, 12, 31) - dt.timedelta(days=1825)
    checked = 0
    for code, g in res.groupby("scheme_code"):
        g = g.sort_values("nav_date")
        w = g[(g.nav_date >= start) & (g.nav_date <= as_of)]
        firsts = w.groupby([w.nav_date.map(lambda d: (d.year, d.month))]).head(1)
        buys = firsts[firsts.nav > 0]
        if len(buys) < 2:
            assert code not in got.index
            continue
        last = g[g.nav_date <= as_of].iloc[-1]
        units = (1000.0 / buys.nav).sum()
        d0 = buys.nav_date.iloc[0]
        days = [(d - d0).days for d in buys.nav_date] + [(last.nav_date - d0).days]
        amounts = [-1000.0] * len(buys) + [units * last.nav]
        row = got.loc[code]
        assert row.installments == len(buys)
        assert np.isclose(row.final_value, units * last.nav, rtol=1e-9)
        expected = _brute_xirr(days, amounts)
        if expected is None:
            assert np.isnan(row.xirr_percent) or row.xirr_percent is None
        else:
            assert abs(row.xirr_percent / 100 - expected) <= 1e-6
        checked += 1
    assert checked > 0
