"""Merging loads into the stored NAV table: replacement, replay and hidden live rows."""

import datetime as dt

from navlake.plans.loading import merge_nav_rows, read_nav_table

SCHEMA = "scheme_code long, nav_date date, nav double, kind string, fetched_on date"


def _rows(spark, kind, fetched_day, values):
    data = [(1, dt.date(2020, 2, d), v, kind, dt.date(2020, 2, fetched_day)) for d, v in values.items()]
    return spark.createDataFrame(data, SCHEMA)


def _table(spark, path):
    return {r.nav_date.day: r.nav for r in read_nav_table(spark, path).collect()}


def test_merge_sequence_and_replay(spark, scratch):
    path = f"{scratch}/nav"
    steps = [
        (("history", 4, {3: 10.0, 4: 11.0}), {3: 10.0, 4: 11.0}),
        (("live", 5, {5: 12.0}), {3: 10.0, 4: 11.0, 5: 12.0}),
        (("live", 6, {5: 12.5}), {3: 10.0, 4: 11.0, 5: 12.5}),
        (("live", 6, {5: 12.5}), {3: 10.0, 4: 11.0, 5: 12.5}),     # replayed batch: no change
        (("history", 7, {4: 11.1}), {4: 11.1, 5: 12.5}),           # newer history replaces older
    ]
    for (kind, day, values), expected in steps:
        merge_nav_rows(spark, path, _rows(spark, kind, day, values), buckets=4)
        assert _table(spark, path) == expected


def test_live_row_hidden_by_history_returns_when_history_is_replaced(spark, scratch):
    path = f"{scratch}/nav"
    merge_nav_rows(spark, path, _rows(spark, "live", 3, {10: 9.0}), buckets=4)
    merge_nav_rows(spark, path, _rows(spark, "history", 5, {10: 9.5, 11: 9.6}), buckets=4)
    assert _table(spark, path) == {10: 9.5, 11: 9.6}
    merge_nav_rows(spark, path, _rows(spark, "history", 8, {11: 9.7}), buckets=4)
    assert _table(spark, path) == {10: 9.0, 11: 9.7}


def test_other_buckets_untouched(spark, scratch):
    path = f"{scratch}/nav"
    other = spark.createDataFrame([(b, dt.date(2020, 1, 1), 1.0, "history", dt.date(2020, 1, 2)) for b in range(2, 40)],
                                  SCHEMA)
    merge_nav_rows(spark, path, other, buckets=8)
    before = {r.scheme_code: r.nav for r in read_nav_table(spark, path).collect() if r.scheme_code != 1}
    merge_nav_rows(spark, path, _rows(spark, "history", 4, {3: 10.0}), buckets=8)
    after = {r.scheme_code: r.nav for r in read_nav_table(spark, path).collect() if r.scheme_code != 1}
    assert before == after
