"""Per-scheme time-series operators on a resolved NAV series.

Windows here partition by ``scheme_code`` over resolved rows, whose count
per scheme is bounded by the calendar (one row per published day), however
often the scheme was re-crawled; so no window partition grows with the
volume of loads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from navlake.functions.returns import return_pct



def by_scheme():
    """Each scheme's rows in date order."""
    return Window.partitionBy("scheme_code").orderBy("nav_date")


def epoch_day(c="nav_date") -> Column:
    """Days since 1970-01-01, for range frames over dates."""
    return F.datediff(F.col(c) if isinstance(c, str) else c, F.lit("1970-01-01").cast("date"))


def from_epoch_day(days: Column) -> Column:
    """The date ``days`` after 1970-01-01."""
    return F.date_add(F.lit("1970-01-01").cast("date"), days.cast("int"))


def with_previous(resolved: DataFrame) -> DataFrame:
    """Adds the previous resolved date and NAV of the same scheme."""
    return resolved.select("*", F.lag("nav_date").over(by_scheme()).alias("prev_nav_date"),
                           F.lag("nav").over(by_scheme()).alias("prev_nav"))


def daily_returns(resolved: DataFrame) -> DataFrame:
    """Day-over-day percentage change against the previous resolved row (gaps not filled)."""
    p = with_previous(resolved)
    return p.select("scheme_code", "nav_date", "nav", "prev_nav_date", "prev_nav",
                    return_pct("prev_nav", "nav").alias("daily_return"))


def rolling_returns(resolved: DataFrame, days: int = 365) -> DataFrame:
    """Return against the latest row dated on or before ``nav_date - days``.

    A range frame over epoch days (unbounded preceding .. -days) evaluated
    incrementally per scheme gives the as-of base without a self-join.
    """
    frame = (Window.partitionBy("scheme_code").orderBy(epoch_day())
             .rangeBetween(Window.unboundedPreceding, -days))
    base = F.last(F.struct(F.col("nav_date").alias("d"), F.col("nav").alias("v")), ignorenulls=True).over(frame)
    r = resolved.select("scheme_code", "nav_date", "nav", base.alias("base"))
    return (r.where(F.col("base").isNotNull())
            .select("scheme_code", "nav_date", F.col("base.d").alias("base_date"),
                    return_pct(F.col("base.v"), F.col("nav")).alias("rolling_return")))


def month_end(resolved: DataFrame) -> DataFrame:
    """Each scheme's last resolved row in every calendar month."""
    return (resolved.groupBy("scheme_code", F.trunc("nav_date", "month").alias("month"))
            .agg(F.max("nav_date").alias("nav_date"), F.max_by("nav", "nav_date").alias("nav")))


def calendar_years(resolved: DataFrame) -> DataFrame:
    """Return of every scheme in each calendar year with data.

    Per (scheme, year) the first and last rows come from one aggregation;
    the start of a year is the previous year-with-data's last row (a lag
    over at most one row per year), or the year's own first row for a
    partial first year.
    """
    per_year = (resolved.groupBy("scheme_code", F.year("nav_date").alias("year"))
                .agg(F.min("nav_date").alias("first_date"), F.min_by("nav", "nav_date").alias("first_nav"),
                     F.max("nav_date").alias("end_date"), F.max_by("nav", "nav_date").alias("end_nav")))
    w = Window.partitionBy("scheme_code").orderBy("year")
    y = per_year.select("*", F.lag("end_date").over(w).alias("prev_date"), F.lag("end_nav").over(w).alias("prev_nav"))
    partial = F.col("prev_date").isNull()
    return y.select("scheme_code", F.col("year").cast("int").alias("year"),
                    F.when(partial, F.col("first_date")).otherwise(F.col("prev_date")).alias("start_date"),
                    "end_date", partial.alias("partial_year"),
                    return_pct(F.when(partial, F.col("first_nav")).otherwise(F.col("prev_nav")), F.col("end_nav"))
                    .alias("year_return"))


def drawdowns(resolved: DataFrame) -> DataFrame:
    """Largest peak-to-trough fall of each scheme over the given rows.

    A running maximum of ``(nav, -day)`` keeps the peak value and the
    earliest date it was reached; one aggregation then takes the largest
    drawdown, ties to the earliest trough.
    """
    run = Window.partitionBy("scheme_code").orderBy("nav_date").rowsBetween(Window.unboundedPreceding, 0)
    peak = F.max(F.struct(F.col("nav").alias("v"), (-epoch_day()).alias("neg_day"))).over(run)
    rows = resolved.select("scheme_code", "nav_date", "nav", peak.alias("peak"))
    dd = F.when(F.col("peak.v") > 0, (F.col("peak.v") - F.col("nav")) / F.col("peak.v"))
    rows = rows.select("scheme_code", "nav_date", dd.alias("dd"), (-F.col("peak.neg_day")).alias("peak_day"))
    best = F.max(F.when(F.col("dd").isNotNull(),
                        F.struct(F.col("dd"), (-epoch_day()).alias("neg_trough"), F.col("peak_day"))))
    agg = rows.groupBy("scheme_code").agg(best.alias("b"))
    positive = F.col("b.dd") > 0
    return agg.select("scheme_code", F.col("b.dd").alias("max_drawdown"),
                      F.when(positive, from_epoch_day(F.col("b.peak_day"))).alias("peak_date"),
                      F.when(positive, from_epoch_day(-F.col("b.neg_trough"))).alias("trough_date"))


def forward_fill_weekdays(resolved: DataFrame) -> DataFrame:
    """One row per weekday from a scheme's first to last date, with the NAV in force.

    Each resolved row covers the days from its own date to the day before
    the next row; those weekdays are generated from the row itself, so the
    fill needs neither a calendar table nor a join.
    """
    nxt = F.lead("nav_date").over(by_scheme())
    r = resolved.select("scheme_code", "nav_date", "nav", nxt.alias("next_date"))
    until = F.coalesce(F.date_sub("next_date", 1), F.col("nav_date"))
    days = F.filter(F.sequence(F.col("nav_date"), until), lambda d: F.dayofweek(d).between(2, 6))
    return r.select("scheme_code", F.explode(days).alias("day"), "nav", F.col("nav_date").alias("source_date"))


def window_volatility(resolved: DataFrame, start: Column, end: Column, periods: int = 252) -> DataFrame:
    """Annualised sample volatility of simple daily returns between rows inside [start, end]."""
    inside = resolved.where((F.col("nav_date") >= start) & (F.col("nav_date") <= end))
    p = inside.select("scheme_code", F.lag("nav").over(by_scheme()).alias("prev"), "nav")
    r = F.when(F.col("prev").isNotNull() & (F.col("prev") != 0), F.col("nav") / F.col("prev") - 1)
    per = p.groupBy("scheme_code").agg(F.count(r).alias("returns"), F.stddev_samp(r).alias("sd"))
    vol = F.when(F.col("returns") >= 2, F.col("sd") * F.sqrt(F.lit(float(periods))))
    return per.select("scheme_code", "returns", vol.alias("annualized_volatility"))
