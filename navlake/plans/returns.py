"""Return analyses over the resolved NAV series."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from navlake.functions.dates import date_lit, lookback_cutoff
from navlake.functions.returns import cagr_pct, return_pct
from navlake.operators import asof
from navlake.operators.resolve import resolve_nav
from navlake.operators.returns import (FIVE_YEARS, rank_top, scheme_categories, scheme_houses,
                                       top_per_group, trailing_returns)
from navlake.plans import REPORT_DATE
from navlake.plans.sql import FIVE_YEAR_RETURNS_CTE, HOUSES_CTE, RESOLVED_NAV_CTE
from navlake.sources.tables import read_table


def _resolved(spark: SparkSession, root: str) -> DataFrame:
    return resolve_nav(read_table(spark, root, "nav_history"))


def top_returns(spark: SparkSession, root: str, as_of=REPORT_DATE, days: int = FIVE_YEARS,
                k: int = 5) -> DataFrame:
    """The ``k`` schemes with the best simple return over the trailing ``days``.

    Scan, partial aggregate per (scheme, date), final aggregate, one
    aggregate per scheme with min_by/max_by, a size-checked join to the
    catalogue, and a top-k that keeps only k rows per task.
    """
    rets = trailing_returns(_resolved(spark, root), as_of, days)
    schemes = read_table(spark, root, "schemes")
    named = rets.join(schemes, "scheme_code")
    return rank_top(named, k).select("scheme_code", "scheme_name", "return_percentage")


TOP_RETURNS_SQL = "WITH " + FIVE_YEAR_RETURNS_CTE + """
SELECT r.scheme_code, s.scheme_name, r.return_percentage
FROM rets r JOIN schemes s ON s.scheme_code = r.scheme_code
ORDER BY r.return_percentage DESC NULLS LAST, r.scheme_code
LIMIT 5
"""


def latest_nav(spark: SparkSession, root: str) -> DataFrame:
    """Each scheme's most recent NAV and its date."""
    return asof.latest_nav(_resolved(spark, root))


LATEST_NAV_SQL = "WITH " + RESOLVED_NAV_CTE + """
SELECT r.scheme_code, r.nav_date, r.nav FROM resolved r
JOIN (SELECT scheme_code, max(nav_date) AS d FROM resolved GROUP BY 1) m
  ON m.scheme_code = r.scheme_code AND m.d = r.nav_date
"""


def first_nav_since(spark: SparkSession, root: str,
                    cutoff="2022-01-01") -> DataFrame:
    """Each scheme's first NAV on or after ``cutoff`` (default: five years before the report date)."""
    return asof.first_nav_since(_resolved(spark, root), cutoff)


FIRST_NAV_SINCE_SQL = "WITH " + RESOLVED_NAV_CTE + """
SELECT r.scheme_code, r.nav_date, r.nav FROM resolved r
JOIN (SELECT scheme_code, min(nav_date) AS d FROM resolved
      WHERE nav_date >= DATE '2022-01-01' GROUP BY 1) m
  ON m.scheme_code = r.scheme_code AND m.d = r.nav_date
"""


def nav_as_of(spark: SparkSession, root: str, as_of_date="2025-03-31") -> DataFrame:
    """Each scheme's NAV in force on ``as_of_date``: its last NAV on or before it."""
    return asof.nav_as_of(_resolved(spark, root), as_of_date)


NAV_AS_OF_SQL = "WITH " + RESOLVED_NAV_CTE + """
SELECT r.scheme_code, r.nav_date, r.nav FROM resolved r
JOIN (SELECT scheme_code, max(nav_date) AS d FROM resolved
      WHERE nav_date <= DATE '2025-03-31' GROUP BY 1) m
  ON m.scheme_code = r.scheme_code AND m.d = r.nav_date
"""


HORIZONS = (365, 1095, 1825)


def returns_over_horizons(spark: SparkSession, root: str, as_of=REPORT_DATE) -> DataFrame:
    """Point-to-point returns over one, three and five years, and 3y/5y CAGR.

    One aggregation per scheme: the base for each horizon is a conditional
    ``min_by`` over the rows inside that horizon.
    """
    end = date_lit(as_of)
    rows = _resolved(spark, root).where(
        (F.col("nav_date") >= lookback_cutoff(as_of, max(HORIZONS))) & (F.col("nav_date") <= end))
    aggs = [F.max("nav_date").alias("latest_date"), F.max_by("nav", "nav_date").alias("latest_nav")]
    for h in HORIZONS:
        inside = F.col("nav_date") >= lookback_cutoff(as_of, h)
        day = F.when(inside, F.col("nav_date"))
        aggs += [F.min(day).alias(f"d{h}"), F.min_by(F.when(inside, F.col("nav")), day).alias(f"n{h}")]
    per = rows.groupBy("scheme_code").agg(*aggs)
    out = [F.col("scheme_code")]
    for h, name in zip(HORIZONS, ("return_1y", "return_3y", "return_5y")):
        out.append(return_pct(F.col(f"n{h}"), F.col("latest_nav")).alias(name))
    for h, name in ((1095, "cagr_3y"), (1825, "cagr_5y")):
        days = F.datediff(F.col("latest_date"), F.col(f"d{h}"))
        out.append(cagr_pct(F.col(f"n{h}"), F.col("latest_nav"), days).alias(name))
    return per.select(*out)


RETURNS_OVER_HORIZONS_SQL = "WITH " + RESOLVED_NAV_CTE + """,
win AS (SELECT * FROM resolved WHERE nav_date >= DATE '2026-12-31' - INTERVAL 1825 DAY
                                 AND nav_date <= DATE '2026-12-31'),
last AS (SELECT w.scheme_code, w.nav_date AS ld, w.nav AS ln FROM win w
         JOIN (SELECT scheme_code, max(nav_date) d FROM win GROUP BY 1) m
           ON m.scheme_code = w.scheme_code AND m.d = w.nav_date),
b AS (
    SELECT h.h, w.scheme_code, w.nav_date AS bd, w.nav AS bn
    FROM (VALUES (365), (1095), (1825)) h(h)
    JOIN (SELECT h2.h, scheme_code, min(nav_date) d FROM win, (VALUES (365), (1095), (1825)) h2(h)
          WHERE nav_date >= DATE '2026-12-31' - h2.h * INTERVAL 1 DAY GROUP BY 1, 2) m ON m.h = h.h
    JOIN win w ON w.scheme_code = m.scheme_code AND w.nav_date = m.d
),
j AS (
    SELECT l.scheme_code, l.ld, l.ln,
           b1.bn AS n1, b3.bn AS n3, b3.bd AS d3, b5.bn AS n5, b5.bd AS d5
    FROM last l
    LEFT JOIN b b1 ON b1.scheme_code = l.scheme_code AND b1.h = 365
    LEFT JOIN b b3 ON b3.scheme_code = l.scheme_code AND b3.h = 1095
    LEFT JOIN b b5 ON b5.scheme_code = l.scheme_code AND b5.h = 1825
)
SELECT scheme_code,
       CASE WHEN n1 = 0 THEN NULL ELSE (ln - n1) / n1 * 100 END AS return_1y,
       CASE WHEN n3 = 0 THEN NULL ELSE (ln - n3) / n3 * 100 END AS return_3y,
       CASE WHEN n5 = 0 THEN NULL ELSE (ln - n5) / n5 * 100 END AS return_5y,
       CASE WHEN n3 > 0 AND ln >= 0 AND ld > d3 THEN (pow(ln / n3, 365.0 / (ld - d3)) - 1) * 100 END AS cagr_3y,
       CASE WHEN n5 > 0 AND ln >= 0 AND ld > d5 THEN (pow(ln / n5, 365.0 / (ld - d5)) - 1) * 100 END AS cagr_5y
FROM j
"""


def _categorised_returns(spark: SparkSession, root: str, as_of, days: int) -> DataFrame:
    rets = trailing_returns(_resolved(spark, root), as_of, days)
    cats = scheme_categories(read_table(spark, root, "scheme_metadata"))
    return rets.join(cats, "scheme_code")


def category_top_returns(spark: SparkSession, root: str, as_of=REPORT_DATE,
                         days: int = FIVE_YEARS, k: int = 3) -> DataFrame:
    """The ``k`` best five-year returns within each scheme category."""
    ranked = top_per_group(_categorised_returns(spark, root, as_of, days), "scheme_category", k)
    return ranked.select("scheme_category", F.col("rank").cast("int").alias("rank"),
                         "scheme_code", "return_percentage")


CATEGORY_TOP_RETURNS_SQL = "WITH " + FIVE_YEAR_RETURNS_CTE + """
SELECT scheme_category, CAST(rnk AS INTEGER) AS rank, scheme_code, return_percentage FROM (
    SELECT c.scheme_category, r.scheme_code, r.return_percentage,
           row_number() OVER (PARTITION BY c.scheme_category
                              ORDER BY r.return_percentage DESC, r.scheme_code) AS rnk
    FROM rets r JOIN cats c ON c.scheme_code = r.scheme_code
    WHERE r.return_percentage IS NOT NULL
) WHERE rnk <= 3
"""


def category_return_stats(spark: SparkSession, root: str, as_of=REPORT_DATE,
                          days: int = FIVE_YEARS) -> DataFrame:
    """Count, mean, median, minimum and maximum five-year return per category."""
    r = _categorised_returns(spark, root, as_of, days).where(F.col("return_percentage").isNotNull())
    v = F.col("return_percentage")
    return r.groupBy("scheme_category").agg(
        F.count(v).alias("schemes"), F.avg(v).alias("mean_return"), F.median(v).alias("median_return"),
        F.min(v).alias("min_return"), F.max(v).alias("max_return"))


CATEGORY_RETURN_STATS_SQL = "WITH " + FIVE_YEAR_RETURNS_CTE + """
SELECT c.scheme_category, count(*) AS schemes, avg(r.return_percentage) AS mean_return,
       median(r.return_percentage) AS median_return, min(r.return_percentage) AS min_return,
       max(r.return_percentage) AS max_return
FROM rets r JOIN cats c ON c.scheme_code = r.scheme_code
WHERE r.return_percentage IS NOT NULL
GROUP BY 1
"""


def approx_return_percentiles(spark: SparkSession, root: str, as_of=REPORT_DATE,
                              days: int = FIVE_YEARS, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of five-year returns per category.

    ``percentile_approx`` keeps a bounded sketch per group (rank error about
    n / accuracy), so a category holding most schemes costs no more memory
    than a small one.
    """
    r = _categorised_returns(spark, root, as_of, days).where(F.col("return_percentage").isNotNull())
    q = F.percentile_approx("return_percentage", [0.1, 0.5, 0.9], accuracy)
    return (r.groupBy("scheme_category")
            .agg(F.count("return_percentage").alias("schemes"), q.alias("q"))
            .select("scheme_category", "schemes", F.col("q")[0].alias("p10"),
                    F.col("q")[1].alias("p50"), F.col("q")[2].alias("p90")))


def top_returns_by_fund_house(spark: SparkSession, root: str, as_of=REPORT_DATE,
                              days: int = FIVE_YEARS) -> DataFrame:
    """The best five-year performer of each fund house (normalised house key)."""
    rets = trailing_returns(_resolved(spark, root), as_of, days)
    houses = scheme_houses(read_table(spark, root, "scheme_metadata"))
    best = top_per_group(rets.join(houses, "scheme_code"), "fund_house", 1)
    return best.select("fund_house", "scheme_code", "return_percentage")


TOP_RETURNS_BY_FUND_HOUSE_SQL = "WITH " + FIVE_YEAR_RETURNS_CTE + "," + HOUSES_CTE + """
SELECT fund_house, scheme_code, return_percentage FROM (
    SELECT h.fund_house, r.scheme_code, r.return_percentage,
           row_number() OVER (PARTITION BY h.fund_house ORDER BY r.return_percentage DESC, r.scheme_code) rn
    FROM rets r JOIN houses h ON h.scheme_code = r.scheme_code
    WHERE r.return_percentage IS NOT NULL
) WHERE rn = 1
"""


def scheme_alpha(spark: SparkSession, root: str, as_of=REPORT_DATE,
                 days: int = FIVE_YEARS) -> DataFrame:
    """Each scheme's five-year return against the mean of its category.

    The category mean is an aggregate joined back on the category key; the
    aggregated side holds one row per category.
    """
    r = _categorised_returns(spark, root, as_of, days).where(F.col("return_percentage").isNotNull())
    means = r.groupBy("scheme_category").agg(F.avg("return_percentage").alias("category_mean"))
    return (r.join(means, "scheme_category")
            .select("scheme_code", "scheme_category", "return_percentage", "category_mean",
                    (F.col("return_percentage") - F.col("category_mean")).alias("excess_return")))


SCHEME_ALPHA_SQL = "WITH " + FIVE_YEAR_RETURNS_CTE + """,
rc AS (SELECT r.scheme_code, c.scheme_category, r.return_percentage
       FROM rets r JOIN cats c ON c.scheme_code = r.scheme_code WHERE r.return_percentage IS NOT NULL)
SELECT scheme_code, scheme_category, return_percentage,
       avg(return_percentage) OVER (PARTITION BY scheme_category) AS category_mean,
       return_percentage - avg(return_percentage) OVER (PARTITION BY scheme_category) AS excess_return
FROM rc
"""


def monthly_top_returns(spark: SparkSession, root: str, start="2022-01-31", end=REPORT_DATE,
                        days: int = FIVE_YEARS, k: int = 5) -> DataFrame:
    """Replay the trailing-return top ``k`` at every month end from ``start`` to ``end``.

    Each resolved row is the base for exactly those month ends M whose
    cutoff ``M - days`` falls after the scheme's previous date and on or
    before this one, and the latest row for those M from its own date up to
    the day before the next date. Both sets are short ranges of month ends,
    so one pass tags each row with its roles, and an aggregation keyed by
    ``(scheme_code, as_of)`` pairs base and latest: no cross join, no join
    of the series with itself and no pass per month.
    """
    first, last = dt.date.fromisoformat(str(start)), dt.date.fromisoformat(str(end))
    m_lo, m_hi = F.last_day(F.lit(first)), F.lit(last)
    res = _resolved(spark, root)
    w = Window.partitionBy("scheme_code").orderBy("nav_date")
    seq = res.select("scheme_code", "nav_date", "nav",
                     F.lag("nav_date").over(w).alias("prev_date"),
                     F.lead("nav_date").over(w).alias("next_date"))

    def month_ends_in(lo, hi):
        # month ends M with lo <= M <= hi, clipped to [start, end]; generated
        # from month starts, which adding months never shifts
        lo_c = F.greatest(lo, m_lo)
        hi_c = F.least(hi, m_hi)
        starts = F.sequence(F.trunc(lo_c, "month"), F.trunc(hi_c, "month"), F.expr("INTERVAL 1 MONTH"))
        ends = F.transform(starts, lambda d: F.last_day(d))
        return F.when(lo_c <= hi_c, F.filter(ends, lambda m: (m >= lo_c) & (m <= hi_c)))
    base_lo = F.coalesce(F.date_add("prev_date", days + 1), m_lo)
    base_hi = F.date_add("nav_date", days)
    latest_hi = F.coalesce(F.date_sub("next_date", 1), m_hi)

    def tagged(months, is_base: bool):
        return F.transform(months, lambda m: F.struct(m.alias("as_of"), F.lit(is_base).alias("is_base")))
    roles = F.concat(F.coalesce(tagged(month_ends_in(base_lo, base_hi), True), F.array()),
                     F.coalesce(tagged(month_ends_in(F.col("nav_date"), latest_hi), False), F.array()))
    points = seq.select("scheme_code", "nav_date", "nav", F.explode(roles).alias("r"))
    is_base = F.col("r.is_base")
    # each (scheme, month end) gets exactly one base row and at most one latest row
    ends = points.groupBy("scheme_code", F.col("r.as_of").alias("as_of")).agg(
        F.max(F.when(is_base, F.col("nav_date"))).alias("base_date"),
        F.max(F.when(is_base, F.col("nav"))).alias("base_nav"),
        F.max(F.when(~is_base, F.col("nav"))).alias("latest_nav"))
    schemes = read_table(spark, root, "schemes").select("scheme_code")
    rets = (ends.where((F.col("base_date") <= F.col("as_of")) & F.col("latest_nav").isNotNull())
            .join(schemes, "scheme_code", "left_semi")
            .withColumn("return_percentage", return_pct("base_nav", "latest_nav")))
    wr = Window.partitionBy("as_of").orderBy(F.desc_nulls_last("return_percentage"), "scheme_code")
    return (rets.withColumn("rank", F.row_number().over(wr)).where(F.col("rank") <= k)
            .select("as_of", F.col("rank").cast("int").alias("rank"), "scheme_code", "return_percentage"))


MONTHLY_TOP_RETURNS_SQL = "WITH " + RESOLVED_NAV_CTE + """,
months AS (
    SELECT CAST(last_day(d) AS DATE) AS m
    FROM range(DATE '2022-01-01', DATE '2027-01-01', INTERVAL 1 MONTH) t(d)
),
win AS (
    SELECT m.m, r.* FROM months m JOIN resolved r
      ON r.nav_date >= m.m - INTERVAL 1825 DAY AND r.nav_date <= m.m
),
ends AS (SELECT m, scheme_code, min(nav_date) d0, max(nav_date) d1 FROM win GROUP BY 1, 2),
rets AS (
    SELECT e.m, e.scheme_code,
           CASE WHEN b.nav = 0 THEN NULL ELSE (l.nav - b.nav) / b.nav * 100 END AS return_percentage
    FROM ends e
    JOIN win b ON b.m = e.m AND b.scheme_code = e.scheme_code AND b.nav_date = e.d0
    JOIN win l ON l.m = e.m AND l.scheme_code = e.scheme_code AND l.nav_date = e.d1
    WHERE e.scheme_code IN (SELECT scheme_code FROM schemes)
)
SELECT m AS as_of, CAST(rn AS INTEGER) AS rank, scheme_code, return_percentage FROM (
    SELECT *, row_number() OVER (PARTITION BY m ORDER BY return_percentage DESC NULLS LAST, scheme_code) rn
    FROM rets
) WHERE rn <= 5
"""
