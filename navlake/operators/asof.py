"""As-of lookups on a resolved NAV series (one row per scheme and date).

Each is a single aggregation grouped by scheme: the extreme date with
``min``/``max`` and its NAV with ``min_by``/``max_by`` (dates are unique per
scheme once resolved). The buffers are fixed-width, so Spark plans a hash
aggregate with partial aggregation before the shuffle; no scheme's rows are
ever gathered into one task, and no join back to the series is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from navlake.functions.dates import date_lit


def last_point(df: DataFrame, keys=("scheme_code",)) -> DataFrame:
    """Per group, the row at the latest ``nav_date`` (unique within the group)."""
    return df.groupBy(*keys).agg(F.max("nav_date").alias("nav_date"), F.max_by("nav", "nav_date").alias("nav"))


def first_point(df: DataFrame, keys=("scheme_code",)) -> DataFrame:
    """Per group, the row at the earliest ``nav_date`` (unique within the group)."""
    return df.groupBy(*keys).agg(F.min("nav_date").alias("nav_date"), F.min_by("nav", "nav_date").alias("nav"))


def latest_nav(resolved: DataFrame) -> DataFrame:
    """Each scheme's row at its latest date, with no upper bound."""
    return last_point(resolved)


def first_nav_since(resolved: DataFrame, cutoff) -> DataFrame:
    """Each scheme's row at its earliest date on or after ``cutoff``."""
    return first_point(resolved.where(F.col("nav_date") >= date_lit(cutoff)))


def nav_as_of(resolved: DataFrame, as_of) -> DataFrame:
    """Each scheme's NAV in force on ``as_of``: its last row on or before it."""
    return last_point(resolved.where(F.col("nav_date") <= date_lit(as_of)))


def window_endpoints(resolved: DataFrame, start, end) -> DataFrame:
    """First and last row of each scheme inside the closed range [start, end].

    Gives ``base_date, base_nav, latest_date, latest_nav``; schemes with no
    row in the range are absent. If a scheme has any row in the range its
    latest row up to ``end`` lies in the range too, so one filtered
    aggregation answers both ends.
    """
    in_range = resolved.where((F.col("nav_date") >= start) & (F.col("nav_date") <= end))
    return in_range.groupBy("scheme_code").agg(
        F.min("nav_date").alias("base_date"), F.min_by("nav", "nav_date").alias("base_nav"),
        F.max("nav_date").alias("latest_date"), F.max_by("nav", "nav_date").alias("latest_nav"))


def with_point(events: DataFrame, resolved: DataFrame, on: str, later: bool) -> DataFrame:
    """``events`` (scheme_code, the date column ``on`` and any others) with the nav_date and nav in force for each.

    With ``later`` that is the scheme's first row on or after the event's date,
    else its last row on or before it; events without one are left out. The match is found once for every
    distinct scheme and date, of which the calendar allows only so many per scheme. Events then
    meet it by both, so those of one much-traded scheme are spread over its dates.
    """
    wanted = events.select("scheme_code", F.col(on).alias("nav_date")).distinct()
    dates = (resolved.select("scheme_code", "nav_date", "nav", F.lit(False).alias("wanted"))
             .unionByName(wanted.select("*", F.lit(None).cast("double").alias("nav"), F.lit(True).alias("wanted")))
             .groupBy("scheme_code", "nav_date").agg(F.max("nav").alias("nav"), F.max("wanted").alias("wanted")))
    order = F.col("nav_date").desc() if later else F.col("nav_date")
    upto = Window.partitionBy("scheme_code").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    point = F.last(F.when(F.col("nav").isNotNull(), F.struct("nav_date", "nav")), ignorenulls=True).over(upto)
    found = dates.select("scheme_code", F.col("nav_date").alias(on), "wanted", point.alias("point")).where("wanted AND point IS NOT NULL")
    return events.join(found.drop("wanted"), ["scheme_code", on]).select(*events.columns, "point.nav_date", "point.nav")
