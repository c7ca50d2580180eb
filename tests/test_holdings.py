"""As-of matches per event and the value of holdings, on hand-computed rows."""

import datetime as dt
import random

import pytest

from navlake.operators.asof import with_point
from navlake.plans.holdings import realised_gains, value_holdings


def day(d):
    return dt.date(2024, 1, d)


def series(spark, points):
    return spark.createDataFrame([(code, day(d), nav) for code, d, nav in points], "scheme_code long, nav_date date, nav double")


def test_each_event_meets_the_next_or_last_point(spark):
    nav = series(spark, [(1, 3, 10.0), (1, 5, 20.0), (2, 4, 7.0)])
    events = spark.createDataFrame([(k, code, day(d)) for k, (code, d) in enumerate([(1, 2), (1, 3), (1, 4), (1, 6), (2, 4), (3, 4), (1, 4)])],
                                   "event long, scheme_code long, traded_on date")
    following = {r.event: r.nav for r in with_point(events, nav, "traded_on", later=True).collect()}
    earlier = {r.event: (r.nav_date.day, r.nav) for r in with_point(events, nav, "traded_on", later=False).collect()}
    assert following == {0: 10.0, 1: 10.0, 2: 20.0, 4: 7.0, 6: 20.0}
    assert earlier == {1: (3, 10.0), 2: (3, 10.0), 3: (5, 20.0), 4: (4, 7.0), 6: (3, 10.0)}


def test_holdings_are_valued_at_the_latest_nav(spark):
    nav = series(spark, [(1, 2, 0.0), (1, 3, 10.0), (1, 9, 15.0), (2, 3, 4.0), (2, 8, 0.0), (1, 20, 99.0)])
    rows = [(5, 1, day(1), 100.0),  # the zero on the 2nd is skipped: 10 units
            (5, 1, day(4), 30.0),   # 2 units at 15
            (5, 2, day(3), 40.0),   # 10 units, worth nothing now
            (6, 1, day(10), 50.0)]  # no NAV until the 10th of January
    found = value_holdings(spark.createDataFrame(rows, "customer long, scheme_code long, bought_on date, amount double"), nav, as_of=day(10))
    assert [tuple(r) for r in found.collect()] == [(5, 3, 2, 170.0, 180.0, 10 / 170 * 100)]


def sold_oldest_first(trades, price):
    """(proceeds, cost) per sale, lot by lot."""
    lots, found = {}, {}
    for trade, customer, code, on, amount, sale in sorted(trades, key=lambda t: (t[3], t[0])):
        now, held = price[on], lots.setdefault((customer, code), [])
        left, taken, cost = amount / now, 0.0, 0.0
        if not sale:
            held.append([left, now])
            continue
        while left > 0 and held:
            part = min(left, held[0][0])
            taken, cost, left = taken + part, cost + part * held[0][1], left - part
            held[0][0] -= part
            if held[0][0] <= 0:
                held.pop(0)
        found[trade] = (taken * now, cost)
    return found


@pytest.mark.parametrize("bins", [1, 7, 1024])
def test_sales_take_the_oldest_units(spark, bins):
    draw = random.Random(bins)
    price = {day(d): float(draw.randint(5, 50)) for d in range(1, 31)}
    nav = series(spark, [(code, d.day, v) for code in (1, 2) for d, v in price.items()])
    trades = [(k, draw.choice([5, 5, 5, 6, 7]), draw.choice([1, 2]), day(draw.randint(1, 30)), float(draw.randint(1, 900)), draw.random() < 0.5)
              for k in range(400)]
    trades += [(1000, 8, 1, day(3), 10.0, True), (1001, 8, 1, day(4), 10.0, False), (1002, 8, 1, day(4), 1e6, True), (1003, 8, 1, day(5), 5.0, True)]
    table = spark.createDataFrame(trades, "trade_id long, customer long, scheme_code long, traded_on date, amount double, sale boolean")
    found = {r.trade_id: r for r in realised_gains(table, nav, bins).collect()}
    wanted = sold_oldest_first(trades, price)
    assert found.keys() == wanted.keys()
    for trade, (proceeds, cost) in wanted.items():
        row = found[trade]
        assert (row.proceeds, row.cost, row.gain) == pytest.approx((proceeds, cost, proceeds - cost), abs=1e-6)
    assert [found[k].proceeds for k in (1000, 1002, 1003)] == pytest.approx([0, 10, 0], abs=1e-6)
