"""Trailing returns on a hand-built series covering each edge of the rule."""

import datetime as dt

from navlake.operators.resolve import resolve_nav
from navlake.operators.returns import rank_top, trailing_returns

D = dt.date.fromisoformat

NAV_ROWS = [
    (1, "2020-01-01", 5.0), (1, "2020-01-02", 10.0), (1, "2024-12-31", 25.0),   # cutoff inclusive
    (2, "2020-01-06", 20.0), (2, "2022-06-30", 30.0),                           # stopped reporting
    (3, "2024-12-30", 10.0),                                                    # one observation
    (4, "2019-06-28", 10.0),                                                    # nothing in window
    (5, "2021-01-04", 0.0), (5, "2024-12-31", 12.0),                            # zero base
    (6, "2023-01-02", 8.0), (6, "2024-12-31", 12.0), (6, "2025-01-02", 99.0),   # young; future row
    (7, "2020-01-02", 40.0), (7, "2024-12-31", 30.0),                           # a loss
    (9, "2020-01-02", 1.0), (9, "2024-12-31", 100.0),                           # not in catalogue
]


def _nav(spark, rows):
    data = [(c, D(d), v, "history", D("2025-01-03")) for c, d, v in rows]
    return spark.createDataFrame(data, "scheme_code long, nav_date date, nav double, kind string, fetched_on date")


def test_top_returns_rule(spark):
    nav = _nav(spark, NAV_ROWS)
    schemes = spark.createDataFrame([(c, f"s{c}") for c in range(1, 8)], "scheme_code long, scheme_name string")
    rets = trailing_returns(resolve_nav(nav), "2024-12-31", 1825).join(schemes, "scheme_code")
    got = [(r.scheme_code, r.return_percentage) for r in rank_top(rets, 6).collect()]
    assert got == [(1, 150.0), (2, 50.0), (6, 50.0), (3, 0.0), (7, -25.0), (5, None)]


def test_resolution_prefers_latest_fetch_then_history_then_larger(spark):
    rows = [
        (1, D("2024-01-02"), 10.0, "history", D("2024-01-05")),
        (1, D("2024-01-02"), 11.0, "live", D("2024-01-05")),      # same day: history wins
        (2, D("2024-01-02"), 10.0, "history", D("2024-01-05")),
        (2, D("2024-01-02"), 12.0, "live", D("2024-01-06")),      # later fetch wins
        (3, D("2024-01-02"), 10.0, "history", D("2024-01-05")),
        (3, D("2024-01-02"), 13.0, "history", D("2024-01-05")),   # tie: larger NAV
        (4, D("2024-01-02"), float("nan"), "history", D("2024-01-09")),  # unusable values drop out
        (4, D("2024-01-02"), None, "history", D("2024-01-09")),
        (4, D("2024-01-02"), float("inf"), "history", D("2024-01-09")),
        (4, D("2024-01-02"), 14.0, "live", D("2024-01-03")),
    ]
    nav = spark.createDataFrame(rows, "scheme_code long, nav_date date, nav double, kind string, fetched_on date")
    got = {r.scheme_code: r.nav for r in resolve_nav(nav).collect()}
    assert got == {1: 10.0, 2: 12.0, 3: 13.0, 4: 14.0}
