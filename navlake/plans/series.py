"""Time-series analytics: daily and rolling returns, calendar years, drawdown, volatility,
filled series, category indices, correlations and SIP returns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from navlake.functions.dates import date_lit, lookback_cutoff
from navlake.operators import series as S
from navlake.operators.cashflows import xirr_rate
from navlake.operators.pairs import pairwise_correlation
from navlake.operators.resolve import resolve_nav
from navlake.operators.returns import FIVE_YEARS, scheme_categories
from navlake.plans import REPORT_DATE
from navlake.plans.sql import RESOLVED_NAV_CTE
from navlake.sources.tables import read_table


def _resolved(spark: SparkSession, root: str) -> DataFrame:
    return resolve_nav(read_table(spark, root, "nav_history"))


_PREV_CTE = RESOLVED_NAV_CTE + """,
prev AS (
    SELECT scheme_code, nav_date, nav,
           lag(nav_date) OVER (PARTITION BY scheme_code ORDER BY nav_date) AS prev_nav_date,
           lag(nav) OVER (PARTITION BY scheme_code ORDER BY nav_date) AS prev_nav
    FROM resolved
),
rets AS (
    SELECT *, CASE WHEN prev_nav = 0 THEN NULL ELSE (nav - prev_nav) / prev_nav * 100 END AS daily_return
    FROM prev
)"""


def daily_returns(spark: SparkSession, root: str) -> DataFrame:
    """Day-over-day percentage change of every scheme's resolved NAV."""
    return S.daily_returns(_resolved(spark, root)).select(
        "scheme_code", "nav_date", "nav", "prev_nav_date", "daily_return")


DAILY_RETURNS_SQL = "WITH " + _PREV_CTE + """
SELECT scheme_code, nav_date, nav, prev_nav_date, daily_return FROM rets
"""


def suspicious_nav_jumps(spark: SparkSession, root: str, threshold_pct: float = 20.0) -> DataFrame:
    """Day-over-day moves larger than ``threshold_pct`` percent, a sign of bad source data."""
    d = S.daily_returns(_resolved(spark, root))
    return d.where(F.abs("daily_return") > threshold_pct).select(
        "scheme_code", "nav_date", "prev_nav_date", "prev_nav", "nav", "daily_return")


SUSPICIOUS_NAV_JUMPS_SQL = "WITH " + _PREV_CTE + """
SELECT scheme_code, nav_date, prev_nav_date, prev_nav, nav, daily_return FROM rets
WHERE abs(daily_return) > 20
"""


def rolling_one_year_returns(spark: SparkSession, root: str, days: int = 365) -> DataFrame:
    """Trailing one-year return of every scheme on every resolved date."""
    return S.rolling_returns(_resolved(spark, root), days)


ROLLING_ONE_YEAR_RETURNS_SQL = "WITH " + RESOLVED_NAV_CTE + """,
based AS (
    SELECT r.scheme_code, r.nav_date, r.nav,
           (SELECT max(b.nav_date) FROM resolved b
            WHERE b.scheme_code = r.scheme_code AND b.nav_date <= r.nav_date - INTERVAL 365 DAY) AS base_date
    FROM resolved r
)
SELECT x.scheme_code, x.nav_date, x.base_date,
       CASE WHEN b.nav = 0 THEN NULL ELSE (x.nav - b.nav) / b.nav * 100 END AS rolling_return
FROM based x JOIN resolved b ON b.scheme_code = x.scheme_code AND b.nav_date = x.base_date
"""


def calendar_year_returns(spark: SparkSession, root: str) -> DataFrame:
    """Return of every scheme in each calendar year with data."""
    return S.calendar_years(_resolved(spark, root))


CALENDAR_YEAR_RETURNS_SQL = "WITH " + RESOLVED_NAV_CTE + """,
years AS (
    SELECT scheme_code, CAST(year(nav_date) AS INTEGER) AS year, min(nav_date) AS first_date,
           max(nav_date) AS end_date
    FROM resolved GROUP BY 1, 2
),
starts AS (
    SELECT y.*, (SELECT max(nav_date) FROM resolved r WHERE r.scheme_code = y.scheme_code
                   AND r.nav_date < make_date(y.year, 1, 1)) AS before_date
    FROM years y
)
SELECT s.scheme_code, s.year, coalesce(s.before_date, s.first_date) AS start_date, s.end_date,
       s.before_date IS NULL AS partial_year,
       CASE WHEN b.nav = 0 THEN NULL ELSE (e.nav - b.nav) / b.nav * 100 END AS year_return
FROM starts s
JOIN resolved b ON b.scheme_code = s.scheme_code AND b.nav_date = coalesce(s.before_date, s.first_date)
JOIN resolved e ON e.scheme_code = s.scheme_code AND e.nav_date = s.end_date
"""


def month_end_nav(spark: SparkSession, root: str) -> DataFrame:
    """Each scheme's last resolved NAV in every calendar month."""
    return S.month_end(_resolved(spark, root))


MONTH_END_NAV_SQL = "WITH " + RESOLVED_NAV_CTE + """
SELECT scheme_code, month, nav_date, nav FROM (
    SELECT scheme_code, CAST(date_trunc('month', nav_date) AS DATE) AS month, nav_date, nav,
           row_number() OVER (PARTITION BY scheme_code, date_trunc('month', nav_date) ORDER BY nav_date DESC) rn
    FROM resolved
) WHERE rn = 1
"""


def max_drawdown(spark: SparkSession, root: str, as_of=REPORT_DATE, days: int = FIVE_YEARS) -> DataFrame:
    """Largest peak-to-trough fall of each scheme over the trailing ``days``."""
    r = _resolved(spark, root)
    inside = r.where((F.col("nav_date") >= lookback_cutoff(as_of, days)) & (F.col("nav_date") <= date_lit(as_of)))
    return S.drawdowns(inside)


MAX_DRAWDOWN_SQL = "WITH " + RESOLVED_NAV_CTE + """,
win AS (SELECT * FROM resolved WHERE nav_date >= DATE '2026-12-31' - INTERVAL 1825 DAY
                                AND nav_date <= DATE '2026-12-31'),
peaks AS (
    SELECT *, max(nav) OVER (PARTITION BY scheme_code ORDER BY nav_date
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak
    FROM win
),
dd AS (SELECT *, CASE WHEN peak > 0 THEN (peak - nav) / peak END AS dd FROM peaks),
best AS (
    SELECT scheme_code, max(dd) AS mdd FROM dd GROUP BY 1
),
trough AS (
    SELECT d.scheme_code, min(d.nav_date) AS trough_date FROM dd d JOIN best b USING (scheme_code)
    WHERE d.dd = b.mdd GROUP BY 1
),
tpeak AS (
    SELECT t.scheme_code, t.trough_date, d.peak FROM trough t
    JOIN dd d ON d.scheme_code = t.scheme_code AND d.nav_date = t.trough_date
)
SELECT b.scheme_code, b.mdd AS max_drawdown,
       CASE WHEN b.mdd > 0 THEN (SELECT min(w.nav_date) FROM win w WHERE w.scheme_code = b.scheme_code
                                  AND w.nav_date <= p.trough_date AND w.nav = p.peak) END AS peak_date,
       CASE WHEN b.mdd > 0 THEN p.trough_date END AS trough_date
FROM best b LEFT JOIN tpeak p USING (scheme_code)
"""


def volatility(spark: SparkSession, root: str, as_of=REPORT_DATE, days: int = 365) -> DataFrame:
    """Annualised volatility of each scheme's daily returns over the trailing ``days``."""
    return S.window_volatility(_resolved(spark, root), lookback_cutoff(as_of, days), date_lit(as_of))


VOLATILITY_SQL = "WITH " + RESOLVED_NAV_CTE + """,
win AS (SELECT * FROM resolved WHERE nav_date >= DATE '2026-12-31' - INTERVAL 365 DAY
                                AND nav_date <= DATE '2026-12-31'),
p AS (SELECT scheme_code, nav, lag(nav) OVER (PARTITION BY scheme_code ORDER BY nav_date) AS prev FROM win),
r AS (SELECT scheme_code, CASE WHEN prev IS NOT NULL AND prev <> 0 THEN nav / prev - 1 END AS ret FROM p)
SELECT scheme_code, count(ret) AS returns,
       CASE WHEN count(ret) >= 2 THEN stddev_samp(ret) * sqrt(252) END AS annualized_volatility
FROM r GROUP BY 1
"""


def forward_filled_nav(spark: SparkSession, root: str) -> DataFrame:
    """Each scheme's NAV carried onto every weekday between its first and last date."""
    return S.forward_fill_weekdays(_resolved(spark, root))


FORWARD_FILLED_NAV_SQL = "WITH " + RESOLVED_NAV_CTE + """,
per AS (SELECT scheme_code, min(nav_date) AS f, max(nav_date) AS l FROM resolved GROUP BY 1),
days AS (
    SELECT p.scheme_code, CAST(d AS DATE) AS day
    FROM per p, LATERAL (SELECT unnest(range(p.f, p.l + INTERVAL 1 DAY, INTERVAL 1 DAY)) AS d)
    WHERE isodow(CAST(d AS DATE)) <= 5
)
SELECT d.scheme_code, d.day, r.nav, r.nav_date AS source_date
FROM days d ASOF JOIN resolved r ON r.scheme_code = d.scheme_code AND r.nav_date <= d.day
"""


def _category_returns(spark: SparkSession, root: str) -> DataFrame:
    d = S.daily_returns(_resolved(spark, root))
    cats = scheme_categories(read_table(spark, root, "scheme_metadata"))
    return d.join(cats, "scheme_code")


def category_index(spark: SparkSession, root: str) -> DataFrame:
    """Chain-linked equal-weight NAV index per scheme category, starting at 100.

    Daily returns are averaged per (category, date) by a partially
    aggregated group-by; the running product then runs per category over
    one row per date.
    """
    r = _category_returns(spark, root).where(F.col("daily_return").isNotNull())
    per_day = r.groupBy("scheme_category", "nav_date").agg(
        F.count("*").alias("schemes"), F.avg("daily_return").alias("mean_return"))
    run = (Window.partitionBy("scheme_category").orderBy("nav_date")
           .rowsBetween(Window.unboundedPreceding, 0))
    growth = F.product(F.lit(1.0) + F.col("mean_return") / 100.0).over(run)
    return per_day.select("scheme_category", "nav_date", "schemes", "mean_return",
                          (F.lit(100.0) * growth).alias("index_value"))


CATEGORY_INDEX_SQL = "WITH " + _PREV_CTE + """,
cats AS (SELECT scheme_code, trim(max(scheme_category)) AS scheme_category
         FROM scheme_metadata WHERE scheme_category IS NOT NULL GROUP BY 1),
per_day AS (
    SELECT c.scheme_category, r.nav_date, count(*) AS schemes, avg(r.daily_return) AS mean_return
    FROM rets r JOIN cats c ON c.scheme_code = r.scheme_code
    WHERE r.daily_return IS NOT NULL GROUP BY 1, 2
)
SELECT scheme_category, nav_date, schemes, mean_return,
       100 * product(1 + mean_return / 100) OVER (PARTITION BY scheme_category ORDER BY nav_date
                                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS index_value
FROM per_day
"""


def category_return_correlation(spark: SparkSession, root: str, start="2025-12-31", end=REPORT_DATE,
                                min_common_days: int = 200, block_size: int = 256) -> DataFrame:
    """Correlation of daily returns between every pair of schemes of a category over a window."""
    r = (_category_returns(spark, root)
         .where((F.col("nav_date") >= date_lit(start)) & (F.col("nav_date") <= date_lit(end))
                & F.col("daily_return").isNotNull()))
    obs = r.select(F.col("scheme_category").alias("group_key"), F.col("scheme_code").alias("member"),
                   F.datediff("nav_date", F.lit("1970-01-01").cast("date")).alias("t"),
                   F.col("daily_return").alias("x"))
    pairs = pairwise_correlation(obs, min_common_days, block_size)
    return pairs.select(F.col("group_key").alias("scheme_category"), F.col("member_a").alias("scheme_a"),
                        F.col("member_b").alias("scheme_b"), F.col("common").alias("common_days"),
                        "correlation")


CATEGORY_RETURN_CORRELATION_SQL = "WITH " + _PREV_CTE + """,
cats AS (SELECT scheme_code, trim(max(scheme_category)) AS scheme_category
         FROM scheme_metadata WHERE scheme_category IS NOT NULL GROUP BY 1),
obs AS (
    SELECT c.scheme_category, r.scheme_code, r.nav_date, r.daily_return AS x
    FROM rets r JOIN cats c ON c.scheme_code = r.scheme_code
    WHERE r.daily_return IS NOT NULL AND r.nav_date >= DATE '2025-12-31' AND r.nav_date <= DATE '2026-12-31'
)
SELECT a.scheme_category, a.scheme_code AS scheme_a, b.scheme_code AS scheme_b, count(*) AS common_days,
       CASE WHEN var_pop(a.x) = 0 OR var_pop(b.x) = 0 THEN NULL ELSE corr(a.x, b.x) END AS correlation
FROM obs a JOIN obs b ON a.scheme_category = b.scheme_category AND a.nav_date = b.nav_date
                     AND a.scheme_code < b.scheme_code
GROUP BY 1, 2, 3 HAVING count(*) >= 200
"""


def sip_xirr(spark: SparkSession, root: str, as_of=REPORT_DATE, days: int = FIVE_YEARS,
             installment: float = 1000.0) -> DataFrame:
    """Annualised return (XIRR) of a monthly investment plan in each scheme over the window.

    The month's first and last resolved rows are found by one aggregation per
    (scheme, month); flows are then gathered per scheme (at most one per
    month of the window) and solved by an Arrow-batched pandas UDF.
    """
    inside = _resolved(spark, root).where((F.col("nav_date") >= lookback_cutoff(as_of, days)) & (F.col("nav_date") <= date_lit(as_of)))
    months = (inside.groupBy("scheme_code", F.trunc("nav_date", "month").alias("month"))
              .agg(F.min("nav_date").alias("d"), F.min_by("nav", "nav_date").alias("nav"),
                   F.max("nav_date").alias("last_date"), F.max_by("nav", "nav_date").alias("last_nav")))
    buy = F.when(F.col("nav") > 0, F.struct(F.col("d"), (F.lit(installment) / F.col("nav")).alias("units")))
    j = months.groupBy("scheme_code").agg(
        F.sort_array(F.collect_list(buy)).alias("buys"),
        F.max(F.struct(F.col("last_date").alias("nav_date"), F.col("last_nav").alias("nav"))).alias("t")).where(F.size("buys") >= 2)
    d0 = F.col("buys")[0]["d"]
    offsets = F.transform("buys", lambda b: F.datediff(b["d"], d0).cast("double"))
    amounts = F.transform("buys", lambda b: F.lit(-installment))
    units = F.aggregate("buys", F.lit(0.0), lambda acc, b: acc + b["units"])
    final_value = units * F.col("t.nav")
    rate = xirr_rate(offsets, amounts, F.datediff(F.col("t.nav_date"), d0).cast("double"), final_value)
    return j.select("scheme_code", F.size("buys").cast("long").alias("installments"),
                    (F.size("buys") * F.lit(installment)).alias("invested"),
                    final_value.alias("final_value"), (rate * 100.0).alias("xirr_percent"))


def drawdown_recovery(spark: SparkSession, root: str, as_of=REPORT_DATE, days: int = FIVE_YEARS) -> DataFrame:
    """How long each scheme took to climb back from its largest trailing drawdown.

    Uses the peak and trough of ``max_drawdown``; ``recovery_date`` is the
    first date after the trough, up to ``as_of``, whose NAV is at least the
    peak NAV, and ``recovery_days`` the days from trough to it (both NULL
    while unrecovered). Schemes without a drawdown are absent. The lookup
    is one join of per-scheme peaks with the scheme's own resolved rows
    and a ``min`` per scheme.
    """
    r = _resolved(spark, root)
    inside = r.where((F.col("nav_date") >= lookback_cutoff(as_of, days)) & (F.col("nav_date") <= date_lit(as_of)))
    dd = S.drawdowns(inside).where(F.col("max_drawdown") > 0)
    peaks = dd.join(inside.select("scheme_code", F.col("nav_date").alias("peak_date"), F.col("nav").alias("peak_nav")),
                    ["scheme_code", "peak_date"])
    later = inside.select("scheme_code", F.col("nav_date").alias("d"), F.col("nav").alias("v"))
    back = (F.col("d") > F.col("trough_date")) & (F.col("v") >= F.col("peak_nav"))
    out = (peaks.join(later, "scheme_code")
           .groupBy("scheme_code", "max_drawdown", "peak_date", "trough_date")
           .agg(F.min(F.when(back, F.col("d"))).alias("recovery_date")))
    return out.select("scheme_code", "max_drawdown", "peak_date", "trough_date", "recovery_date",
                      F.datediff("recovery_date", "trough_date").alias("recovery_days"))


def rolling_volatility(spark: SparkSession, root: str, days: int = 365, periods: int = 252) -> DataFrame:
    """Trailing annualised volatility of daily returns on every resolved date.

    For a row dated d, the returns are those between consecutive resolved
    rows with both dates in [d - days, d] (previous NAV 0 skipped), as
    simple fractions; ``annualized_volatility`` is their sample standard
    deviation times sqrt(periods), NULL with fewer than two.

    The calendar is cut into blocks as long as the window, so a window holds
    the end of one block and the start of the next. Running sums from both
    ends of each block give its parts, so the work doesn't grow with ``days``,
    and nothing is subtracted that could swallow small returns.
    """
    block = lambda date: F.floor(S.epoch_day(date) / (days + 1))
    p = S.with_previous(_resolved(spark, root))
    ret = F.when(F.col("prev_nav") != 0, F.col("nav") / F.col("prev_nav") - 1)
    # A return into a block starts in an earlier one.
    inner = block("prev_nav_date") == block("nav_date")
    rows = p.select("scheme_code", "nav_date", block("nav_date").alias("block"), F.when(inner, ret).alias("r"),
                    F.when(~inner, ret).alias("into"))

    def sums(frame) -> Column:
        zero = F.lit(0.0)
        return F.struct(F.count("r").over(frame).alias("n"), F.coalesce(F.sum("r").over(frame), zero).alias("s"),
                        F.coalesce(F.sum(F.col("r") * F.col("r")).over(frame), zero).alias("ss"))

    in_block = Window.partitionBy("scheme_code", "block")
    so_far = in_block.orderBy("nav_date").rowsBetween(Window.unboundedPreceding, 0)
    after = in_block.orderBy(F.desc("nav_date")).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.select("scheme_code", "nav_date", "block", F.first("into").over(so_far).alias("into"), sums(so_far).alias("so_far"),
                       F.struct("block", sums(after).alias("after")).alias("row"))
    # The window's first row follows the last one before the window, or is the scheme's first.
    by_day = Window.partitionBy("scheme_code").orderBy(S.epoch_day())
    rows = rows.withColumn("next", F.lead("row").over(by_day))
    start = F.coalesce(F.last("next").over(by_day.rangeBetween(Window.unboundedPreceding, -days - 1)),
                       F.first("row").over(by_day.rowsBetween(Window.unboundedPreceding, 0)))
    stats = rows.select("scheme_code", "nav_date", "block", "into", "so_far", start.alias("start"))
    earlier = F.col("start.block") < F.col("block")
    into = F.when(earlier, F.col("into"))
    n, s, ss = (F.col(f"so_far.{c}") + F.when(earlier, F.col(f"start.after.{c}")).otherwise(0) + F.coalesce(extra, F.lit(0))
                for c, extra in (("n", F.when(into.isNotNull(), 1)), ("s", into), ("ss", into * into)))
    var = F.greatest((ss - s * s / n) / (n - 1), F.lit(0.0))
    return stats.select("scheme_code", "nav_date", n.cast("long").alias("returns"),
                        F.when(n >= 2, F.sqrt(var) * F.sqrt(F.lit(float(periods)))).alias("annualized_volatility"))
