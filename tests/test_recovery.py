"""Drawdown recovery against a direct scan of each scheme's series."""

import datetime as dt

from navlake.operators.resolve import resolve_nav
from navlake.plans import series
from navlake.sources.tables import read_table


def test_recovery_matches_direct_scan(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    got = {r.scheme_code: r for r in series.drawdown_recovery(spark, root).collect()}
    dd = {r.scheme_code: r for r in series.max_drawdown(spark, root).collect()}
    res = resolve_nav(read_table(spark, root, "nav_history")).toPandas()
    as_of = dt.date(2026, 12, 31)
    start = as_of - dt.timedelta(days=1825)
    expected_codes = {c for c, r in dd.items() if r.max_drawdown is not None and r.max_drawdown > 0}
    assert set(got) == expected_codes
    for code in expected_codes:
        g = res[(res.scheme_code == code) & (res.nav_date >= start) & (res.nav_date <= as_of)].sort_values("nav_date")
        row = got[code]
        peak_nav = float(g[g.nav_date == row.peak_date].nav.iloc[0])
        after = g[(g.nav_date > row.trough_date) & (g.nav >= peak_nav)]
        expected = after.nav_date.iloc[0] if len(after) else None
        assert row.recovery_date == expected
        assert row.recovery_days == (None if expected is None else (expected - row.trough_date).days)
