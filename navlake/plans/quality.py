"""Data-quality and coverage reports over the NAV, catalogue, metadata and status tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from navlake.functions.dates import date_lit, weekdays_between
from navlake.functions.numbers import is_finite
from navlake.functions.text import squash_spaces
from navlake.operators import payloads as P
from navlake.operators.partitioning import spread
from navlake.operators.resolve import resolve_nav
from navlake.operators.returns import scheme_categories, scheme_houses
from navlake.plans import REPORT_DATE
from navlake.plans.loading import NORMALIZE_PAYLOADS_SQL
from navlake.plans.sql import HOUSES_CTE, RESOLVED_NAV_CTE
from navlake.sources.tables import read_table


def _nav(spark, root):
    return read_table(spark, root, "nav_history")


def history_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per scheme: resolved first/last date and observations, raw rows and distinct loads."""
    nav = _nav(spark, root)
    raw = nav.groupBy("scheme_code").agg(
        F.count("*").alias("raw_rows"),
        F.count_distinct("kind", "fetched_on").alias("loads"))
    res = resolve_nav(nav).groupBy("scheme_code").agg(
        F.min("nav_date").alias("first_date"), F.max("nav_date").alias("last_date"),
        F.count("*").alias("observations"))
    return raw.join(res, "scheme_code", "left").select(
        "scheme_code", "first_date", "last_date",
        F.coalesce("observations", F.lit(0)).cast("long").alias("observations"), "raw_rows", "loads")


HISTORY_COVERAGE_SQL = "WITH " + RESOLVED_NAV_CTE + """,
raw AS (SELECT scheme_code, count(*) AS raw_rows, count(DISTINCT (kind, fetched_on)) AS loads
        FROM nav_history GROUP BY 1),
res AS (SELECT scheme_code, min(nav_date) AS first_date, max(nav_date) AS last_date, count(*) AS observations
        FROM resolved GROUP BY 1)
SELECT r.scheme_code, s.first_date, s.last_date, coalesce(s.observations, 0) AS observations, r.raw_rows, r.loads
FROM raw r LEFT JOIN res s ON s.scheme_code = r.scheme_code
"""


def nav_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Per scheme: weekdays without a NAV between its first and last date, and the longest gap.

    Missing weekdays are counted arithmetically (weekdays strictly inside
    the range minus weekday rows strictly inside it), so no calendar is
    generated; the longest gap needs a lag over the scheme's resolved
    dates, whose number per scheme is bounded by the calendar.
    """
    res = resolve_nav(_nav(spark, root))
    w = Window.partitionBy("scheme_code").orderBy("nav_date")
    gaps = res.select("scheme_code", "nav_date",
                      F.datediff("nav_date", F.lag("nav_date").over(w)).alias("gap"))
    weekday = F.dayofweek("nav_date").between(2, 6)
    per = gaps.groupBy("scheme_code").agg(
        F.min("nav_date").alias("first_date"), F.max("nav_date").alias("last_date"),
        F.count(F.when(weekday, 1)).alias("weekday_rows"),
        F.coalesce(F.max("gap"), F.lit(0)).cast("int").alias("longest_gap_days"))
    inner_weekdays = weekdays_between(F.date_add("first_date", 1), F.date_sub("last_date", 1))
    first_last_weekdays = (F.when(F.dayofweek("first_date").between(2, 6), 1).otherwise(0)
                           + F.when((F.col("last_date") > F.col("first_date"))
                                    & F.dayofweek("last_date").between(2, 6), 1).otherwise(0))
    inner_rows = F.col("weekday_rows") - first_last_weekdays
    return per.select("scheme_code", "first_date", "last_date",
                      (inner_weekdays - inner_rows).cast("long").alias("missing_weekdays"),
                      "longest_gap_days")


NAV_GAPS_SQL = "WITH " + RESOLVED_NAV_CTE + """,
per AS (SELECT scheme_code, min(nav_date) AS first_date, max(nav_date) AS last_date FROM resolved GROUP BY 1),
days AS (
    SELECT p.scheme_code, CAST(d AS DATE) AS day
    FROM per p, LATERAL (SELECT unnest(range(p.first_date + INTERVAL 1 DAY, p.last_date, INTERVAL 1 DAY)) AS d)
),
missing AS (
    SELECT d.scheme_code, count(*) AS n FROM days d
    LEFT JOIN resolved r ON r.scheme_code = d.scheme_code AND r.nav_date = d.day
    WHERE isodow(d.day) <= 5 AND r.nav_date IS NULL GROUP BY 1
),
gaps AS (
    SELECT scheme_code, max(nav_date - prev) AS g FROM (
        SELECT scheme_code, nav_date, lag(nav_date) OVER (PARTITION BY scheme_code ORDER BY nav_date) AS prev
        FROM resolved) GROUP BY 1
)
SELECT p.scheme_code, p.first_date, p.last_date, coalesce(m.n, 0) AS missing_weekdays,
       CAST(coalesce(g.g, 0) AS INTEGER) AS longest_gap_days
FROM per p LEFT JOIN missing m USING (scheme_code) LEFT JOIN gaps g USING (scheme_code)
"""


def stale_schemes(spark: SparkSession, root: str, as_of=REPORT_DATE, threshold: int = 30) -> DataFrame:
    """Schemes whose last NAV is older than ``threshold`` days while live loads kept arriving.

    Live rows are pre-counted per (scheme, load day) before meeting the
    per-scheme last date, so the join input is bounded by days, not rows.
    """
    nav = _nav(spark, root)
    last = resolve_nav(nav).groupBy("scheme_code").agg(F.max("nav_date").alias("last_nav_date"))
    stale = last.where(F.col("last_nav_date") < F.date_sub(date_lit(as_of), threshold))
    live = (nav.where(F.col("kind") == "live").groupBy("scheme_code", "fetched_on")
            .agg(F.count("*").alias("n")))
    j = stale.join(live, "scheme_code", "left")
    after = F.when(F.col("fetched_on") > F.date_add("last_nav_date", threshold), F.col("n"))
    return (j.groupBy("scheme_code", "last_nav_date")
            .agg(F.coalesce(F.sum(after), F.lit(0)).cast("long").alias("live_loads_after"))
            .select("scheme_code", "last_nav_date",
                    F.datediff(date_lit(as_of), "last_nav_date").alias("days_stale"), "live_loads_after"))


STALE_SCHEMES_SQL = "WITH " + RESOLVED_NAV_CTE + """,
last AS (SELECT scheme_code, max(nav_date) AS last_nav_date FROM resolved GROUP BY 1)
SELECT l.scheme_code, l.last_nav_date, CAST(DATE '2026-12-31' - l.last_nav_date AS INTEGER) AS days_stale,
       (SELECT count(*) FROM nav_history h WHERE h.scheme_code = l.scheme_code AND h.kind = 'live'
          AND h.fetched_on > l.last_nav_date + INTERVAL 30 DAY) AS live_loads_after
FROM last l WHERE l.last_nav_date < DATE '2026-12-31' - INTERVAL 30 DAY
"""


def nav_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Scheme dates loaded with two or more distinct NAV values."""
    nav = _nav(spark, root).where(is_finite("nav"))
    return (nav.groupBy("scheme_code", "nav_date").agg(
        F.count_distinct("nav").alias("versions"), F.min("nav").alias("min_nav"),
        F.max("nav").alias("max_nav"), F.count("*").alias("rows"))
        .where(F.col("versions") >= 2))


NAV_REVISIONS_SQL = """
SELECT scheme_code, nav_date, count(DISTINCT nav) AS versions, min(nav) AS min_nav, max(nav) AS max_nav,
       count(*) AS rows
FROM nav_history WHERE nav IS NOT NULL AND NOT isnan(nav) AND NOT isinf(nav)
GROUP BY 1, 2 HAVING count(DISTINCT nav) >= 2
"""


def duplicate_load_report(spark: SparkSession, root: str) -> DataFrame:
    """Per scheme: raw rows, distinct dates, exact duplicate rows, history loads and live rows.

    Whole rows are first grouped (nulls equal), so the per-scheme step
    sees distinct rows with their multiplicity.
    """
    nav = _nav(spark, root)
    rows = nav.groupBy(*nav.columns).agg(F.count("*").alias("copies"))
    return rows.groupBy("scheme_code").agg(
        F.sum("copies").alias("raw_rows"),
        F.count_distinct("nav_date").alias("distinct_keys"),
        (F.sum("copies") - F.count("*")).alias("exact_duplicates"),
        F.count_distinct(F.when(F.col("kind") == "history", F.col("fetched_on"))).alias("history_loads"),
        F.coalesce(F.sum(F.when(F.col("kind") == "live", F.col("copies"))), F.lit(0)).cast("long")
        .alias("live_rows"))


DUPLICATE_LOAD_REPORT_SQL = """
SELECT scheme_code, count(*) AS raw_rows, count(DISTINCT nav_date) AS distinct_keys,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM nav_history h WHERE h.scheme_code IS NOT DISTINCT FROM n.scheme_code))
           AS exact_duplicates,
       count(DISTINCT CASE WHEN kind = 'history' THEN fetched_on END) AS history_loads,
       count(*) FILTER (WHERE kind = 'live') AS live_rows
FROM nav_history n GROUP BY scheme_code
"""


def catalog_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Scheme codes across catalogue, metadata and NAV tables, with name mismatches."""
    schemes = read_table(spark, root, "schemes")
    meta = read_table(spark, root, "scheme_metadata")
    nav_codes = _nav(spark, root).select("scheme_code").distinct().withColumn("has_nav", F.lit(True))
    cat = schemes.select("scheme_code", squash_spaces("scheme_name").alias("cat_name"),
                         F.lit(True).alias("in_catalog"))
    meta_names = meta.select("scheme_code", squash_spaces("scheme_name").alias("meta_name"))
    matches = (cat.where(F.col("cat_name").isNotNull()).join(meta_names, "scheme_code")
               .groupBy("scheme_code")
               .agg(F.bool_or(F.coalesce(F.col("meta_name") == F.col("cat_name"), F.lit(False))).alias("any_match")))
    in_meta = meta.select("scheme_code").distinct().withColumn("in_metadata", F.lit(True))
    codes = (cat.select("scheme_code", "in_catalog")
             .join(in_meta, "scheme_code", "full")
             .join(nav_codes, "scheme_code", "full")
             .join(matches, "scheme_code", "left"))
    return codes.select(
        "scheme_code",
        F.coalesce("in_catalog", F.lit(False)).alias("in_catalog"),
        F.coalesce("in_metadata", F.lit(False)).alias("in_metadata"),
        F.coalesce("has_nav", F.lit(False)).alias("has_nav"),
        (~F.col("any_match")).alias("name_mismatch"))


CATALOG_RECONCILIATION_SQL = """
WITH norm_s AS (
    SELECT scheme_code, regexp_replace(regexp_replace(scheme_name, '^[\\s\\p{Zs}]+|[\\s\\p{Zs}]+$', '', 'g'),
                                       '[\\s\\p{Zs}]+', ' ', 'g') AS n FROM schemes
),
norm_m AS (
    SELECT scheme_code, regexp_replace(regexp_replace(scheme_name, '^[\\s\\p{Zs}]+|[\\s\\p{Zs}]+$', '', 'g'),
                                       '[\\s\\p{Zs}]+', ' ', 'g') AS n FROM scheme_metadata
),
codes AS (
    SELECT scheme_code FROM schemes UNION SELECT scheme_code FROM scheme_metadata
    UNION SELECT scheme_code FROM nav_history
)
SELECT c.scheme_code,
       c.scheme_code IN (SELECT scheme_code FROM schemes) AS in_catalog,
       c.scheme_code IN (SELECT scheme_code FROM scheme_metadata) AS in_metadata,
       c.scheme_code IN (SELECT scheme_code FROM nav_history) AS has_nav,
       CASE WHEN c.scheme_code IN (SELECT scheme_code FROM norm_s WHERE n IS NOT NULL)
                 AND c.scheme_code IN (SELECT scheme_code FROM scheme_metadata)
            THEN NOT EXISTS (SELECT 1 FROM norm_m m JOIN norm_s s ON s.scheme_code = m.scheme_code
                             WHERE m.scheme_code = c.scheme_code AND m.n = s.n)
       END AS name_mismatch
FROM codes c
"""


def status_nav_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Schemes whose load flag disagrees with the presence of history rows."""
    status = read_table(spark, root, "historical_data_status").groupBy("scheme_code").agg(
        F.coalesce(F.bool_or("crawled_historical_data"), F.lit(False)).alias("loaded"),
        F.count("*").alias("status_rows"))
    hist = (_nav(spark, root).where(F.col("kind") == "history")
            .groupBy("scheme_code").agg(F.count("*").alias("history_rows")))
    j = status.join(hist, "scheme_code", "full").select(
        "scheme_code", F.coalesce("loaded", F.lit(False)).alias("loaded"),
        F.coalesce("history_rows", F.lit(0)).cast("long").alias("history_rows"),
        F.coalesce("status_rows", F.lit(0)).cast("long").alias("status_rows"))
    return j.where((F.col("loaded") & (F.col("history_rows") == 0))
                   | (~F.col("loaded") & (F.col("history_rows") > 0)))


STATUS_NAV_CONSISTENCY_SQL = """
WITH s AS (SELECT scheme_code, coalesce(bool_or(crawled_historical_data), FALSE) AS loaded, count(*) AS status_rows
           FROM historical_data_status GROUP BY 1),
h AS (SELECT scheme_code, count(*) AS history_rows FROM nav_history WHERE kind = 'history' GROUP BY 1),
j AS (SELECT coalesce(s.scheme_code, h.scheme_code) AS scheme_code, coalesce(s.loaded, FALSE) AS loaded,
             coalesce(h.history_rows, 0) AS history_rows, coalesce(s.status_rows, 0) AS status_rows
      FROM s FULL JOIN h ON h.scheme_code = s.scheme_code)
SELECT * FROM j WHERE (loaded AND history_rows = 0) OR (NOT loaded AND history_rows > 0)
"""


def loads_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Volume loaded per load day: rows, schemes, history and live rows, full loads."""
    by_scheme = _nav(spark, root).groupBy("fetched_on", "scheme_code").agg(
        F.count("*").alias("rows"), F.count_if(F.col("kind") == "history").alias("history_rows"),
        F.count_if(F.col("kind") == "live").alias("live_rows"))
    return by_scheme.groupBy("fetched_on").agg(
        F.sum("rows").alias("rows"), F.count("*").alias("schemes"), F.sum("history_rows").alias("history_rows"),
        F.sum("live_rows").alias("live_rows"), F.count_if(F.col("history_rows") > 0).alias("full_loads"))


LOADS_PER_DAY_SQL = """
SELECT fetched_on, count(*) AS rows, count(DISTINCT scheme_code) AS schemes,
       count(*) FILTER (WHERE kind = 'history') AS history_rows, count(*) FILTER (WHERE kind = 'live') AS live_rows,
       count(DISTINCT CASE WHEN kind = 'history' THEN scheme_code END) AS full_loads
FROM nav_history GROUP BY 1
"""


def approx_distinct_schemes_per_day(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct schemes loaded per load day (HyperLogLog++ with relative error ``rsd``)."""
    return (_nav(spark, root).groupBy("fetched_on")
            .agg(F.approx_count_distinct("scheme_code", rsd).alias("approx_schemes")))


def fund_house_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per normalised fund house: schemes, schemes with NAV, resolved rows and latest date."""
    houses = scheme_houses(read_table(spark, root, "scheme_metadata"))
    per = resolve_nav(_nav(spark, root)).groupBy("scheme_code").agg(
        F.count("*").alias("rows"), F.max("nav_date").alias("last"))
    j = houses.join(per, "scheme_code", "left")
    return j.groupBy("fund_house").agg(
        F.count_distinct("scheme_code").alias("schemes"),
        F.count(F.when(F.col("rows").isNotNull(), 1)).alias("schemes_with_nav"),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("nav_rows"),
        F.max("last").alias("latest_nav_date"))


FUND_HOUSE_SUMMARY_SQL = "WITH " + RESOLVED_NAV_CTE + "," + HOUSES_CTE + """,
per AS (SELECT scheme_code, count(*) AS rows, max(nav_date) AS last FROM resolved GROUP BY 1)
SELECT h.fund_house, count(DISTINCT h.scheme_code) AS schemes, count(p.rows) AS schemes_with_nav,
       coalesce(sum(p.rows), 0) AS nav_rows, max(p.last) AS latest_nav_date
FROM houses h LEFT JOIN per p ON p.scheme_code = h.scheme_code GROUP BY 1
"""


def new_fund_launches(spark: SparkSession, root: str) -> DataFrame:
    """Scheme launches (first resolved NAV date) per year and category, null category included."""
    first = resolve_nav(_nav(spark, root)).groupBy("scheme_code").agg(F.min("nav_date").alias("first"))
    cats = scheme_categories(read_table(spark, root, "scheme_metadata"))
    return (first.join(cats, "scheme_code", "left")
            .groupBy(F.year("first").alias("launch_year"), "scheme_category")
            .agg(F.count("*").alias("launches")))


NEW_FUND_LAUNCHES_SQL = "WITH " + RESOLVED_NAV_CTE + """,
cats AS (SELECT scheme_code, trim(max(scheme_category)) AS scheme_category
         FROM scheme_metadata WHERE scheme_category IS NOT NULL GROUP BY 1)
SELECT CAST(year(f.first) AS INTEGER) AS launch_year, c.scheme_category, count(*) AS launches
FROM (SELECT scheme_code, min(nav_date) AS first FROM resolved GROUP BY 1) f
LEFT JOIN cats c ON c.scheme_code = f.scheme_code GROUP BY 1, 2
"""


def audit_loaded_nav(spark: SparkSession, root: str) -> DataFrame:
    """Per scheme, how the loaded NAV rows agree with the raw payload files: dates missing, without a source, or in conflict.

    One aggregation per scheme and date holds the distinct values of both
    sides, which are few however often a date was loaded.
    """
    elements = P.with_fetch_day(P.explode_elements(P.parse_files(spread(read_table(spark, root, "nav_payloads")))))
    raw = P.accepted_rows(elements).select("scheme_code", "nav_date", F.col("nav").alias("raw"), F.lit(None).cast("double").alias("loaded"))
    loaded = _nav(spark, root).where(is_finite("nav")).select("scheme_code", "nav_date", F.lit(None).cast("double").alias("raw"), F.col("nav").alias("loaded"))
    # Adding zero makes a negative zero equal to a positive one.
    dates = (raw.unionByName(loaded).groupBy("scheme_code", "nav_date")
             .agg(*(F.collect_set(F.col(side) + F.lit(0.0)).alias(side) for side in ("raw", "loaded"))))
    in_raw, in_loaded = F.size("raw") > 0, F.size("loaded") > 0
    return dates.groupBy("scheme_code").agg(*(F.count_if(test).alias(name) for name, test in {
        "raw_dates": in_raw, "loaded_dates": in_loaded, "missing_dates": in_raw & ~in_loaded, "unbacked_dates": in_loaded & ~in_raw,
        "conflicting_dates": in_raw & in_loaded & ~F.arrays_overlap("raw", "loaded")}.items()))


AUDIT_LOADED_NAV_SQL = f"""
WITH sides AS (
    SELECT DISTINCT scheme_code, nav_date, nav, 'raw' AS side FROM ({NORMALIZE_PAYLOADS_SQL})
    UNION ALL
    SELECT DISTINCT scheme_code, nav_date, nav, 'loaded' FROM nav_history WHERE isfinite(nav)
),
points AS (SELECT scheme_code, nav_date, nav, bool_or(side = 'raw') AS r, bool_or(side = 'loaded') AS l FROM sides GROUP BY 1, 2, 3),
dates AS (SELECT scheme_code, nav_date, bool_or(r) AS r, bool_or(l) AS l, bool_or(r AND l) AS agree FROM points GROUP BY 1, 2)
SELECT scheme_code, count(*) FILTER (r) AS raw_dates, count(*) FILTER (l) AS loaded_dates, count(*) FILTER (r AND NOT l) AS missing_dates,
       count(*) FILTER (l AND NOT r) AS unbacked_dates, count(*) FILTER (r AND l AND NOT agree) AS conflicting_dates
FROM dates GROUP BY 1
"""
