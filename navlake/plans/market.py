"""Questions about the fund market: moves between categories, and direct against regular plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from navlake.functions.dates import date_lit, utc_day
from navlake.operators.resolve import resolve_nav
from navlake.plans import REPORT_DATE
from navlake.sources.tables import read_table


def category_flows(spark: SparkSession, root: str) -> DataFrame:
    """Schemes entering and leaving each category per day, from successive metadata loads.

    A load's predecessor is sought within its day first, then in the last
    load of the scheme's day before, so that no task orders all loads of a
    scheme that is loaded very often.
    """
    loads = (read_table(spark, root, "metadata_loads")
             .select("scheme_code", utc_day("loaded_at").alias("flow_date"), F.trim("scheme_category").alias("category"),
                     F.struct("loaded_at", "load_id").alias("at"))
             .where("category != ''"))
    last = loads.groupBy("scheme_code", "flow_date").agg(F.max(F.struct("at", "category")).alias("last"))
    by_day = Window.partitionBy("scheme_code").orderBy("flow_date")
    before = last.select("scheme_code", "flow_date", F.lag("last.category").over(by_day).alias("day_before"))
    in_day = Window.partitionBy("scheme_code", "flow_date").orderBy("at")
    moves = (loads.withColumn("left", F.lag("category").over(in_day)).join(before, ["scheme_code", "flow_date"])
             .withColumn("left", F.coalesce("left", "day_before")).where("left != category"))
    sides = F.array(F.struct(F.col("category").alias("scheme_category"), F.lit(1).alias("entered")),
                    F.struct(F.col("left").alias("scheme_category"), F.lit(0).alias("entered")))
    return (moves.select("flow_date", F.inline(sides)).groupBy("flow_date", "scheme_category")
            .agg(F.sum("entered").alias("schemes_entered"), F.sum(1 - F.col("entered")).alias("schemes_left")))


CATEGORY_FLOWS_SQL = """
WITH l AS (
    SELECT CAST(loaded_at AS DATE) AS flow_date, trim(scheme_category, ' ') AS c,
           lag(trim(scheme_category, ' ')) OVER (PARTITION BY scheme_code ORDER BY loaded_at, load_id) AS p
    FROM metadata_loads WHERE trim(scheme_category, ' ') <> ''
),
m AS (SELECT * FROM l WHERE p <> c)
SELECT flow_date, scheme_category, CAST(sum(e) AS BIGINT) AS schemes_entered, CAST(sum(1 - e) AS BIGINT) AS schemes_left
FROM (SELECT flow_date, c AS scheme_category, 1 AS e FROM m UNION ALL SELECT flow_date, p, 0 FROM m) GROUP BY 1, 2
"""

DIRECT, REGULAR = "direct plan", "regular plan"
# White space as Unicode defines it.
SPACES = r"(?U)\s+"


def direct_plan_advantage(spark: SparkSession, root: str, as_of=REPORT_DATE) -> DataFrame:
    """Five-year returns of the direct and the regular plan of each fund, over the dates that both have."""
    name = F.trim(F.regexp_replace(F.lower("scheme_name"), SPACES, " "))
    schemes = read_table(spark, root, "schemes").select("scheme_code", name.alias("name"))

    def plans(own: str, other: str, code: str) -> DataFrame:
        once = F.size(F.split("name", own)) == 2
        return (schemes.where(once & ~F.contains("name", F.lit(other)))
                .select(F.col("scheme_code").alias(code), F.replace("name", F.lit(own), F.lit("|")).alias("fund")))

    pairs = plans(DIRECT, REGULAR, "direct_code").join(plans(REGULAR, DIRECT, "regular_code"), "fund").drop("fund")
    window = F.col("nav_date").between(F.date_sub(date_lit(as_of), 1825), date_lit(as_of))
    nav = resolve_nav(read_table(spark, root, "nav_history").where(window)).where("nav > 0").select("scheme_code", "nav_date", "nav")
    direct, regular = (nav.withColumnsRenamed({"scheme_code": f"{p}_code", "nav": p}) for p in ("direct", "regular"))
    ends = [f(F.col(p), F.col("nav_date")).alias(f"{n}_{p}") for p in ("direct", "regular") for f, n in ((F.min_by, "first"), (F.max_by, "last"))]
    both = (pairs.join(direct, "direct_code").join(regular, ["regular_code", "nav_date"]).groupBy("direct_code", "regular_code")
            .agg(F.min("nav_date").alias("first_date"), F.max("nav_date").alias("last_date"), *ends).where("first_date < last_date"))
    gain = {p: (F.col(f"last_{p}") / F.col(f"first_{p}") - 1) * 100 for p in ("direct", "regular")}
    return both.select("direct_code", "regular_code", "first_date", "last_date", gain["direct"].alias("direct_return"),
                       gain["regular"].alias("regular_return"), (gain["direct"] - gain["regular"]).alias("advantage"))


DIRECT_PLAN_ADVANTAGE_SQL = """
WITH s AS (SELECT scheme_code, trim(regexp_replace(lower(scheme_name), '[\\s\\p{Z}]+', ' ', 'g')) AS n FROM schemes),
d AS (SELECT scheme_code, replace(n, 'direct plan', '|') AS f FROM s
      WHERE len(string_split(n, 'direct plan')) = 2 AND NOT contains(n, 'regular plan')),
r AS (SELECT scheme_code, replace(n, 'regular plan', '|') AS f FROM s
      WHERE len(string_split(n, 'regular plan')) = 2 AND NOT contains(n, 'direct plan')),
v AS (
    SELECT scheme_code, nav_date, nav FROM (
        SELECT *, row_number() OVER (PARTITION BY scheme_code, nav_date
                                     ORDER BY fetched_on DESC, (kind = 'history') DESC, nav DESC) AS rn
        FROM nav_history WHERE nav IS NOT NULL AND isfinite(nav)
              AND nav_date BETWEEN DATE '2026-12-31' - 1825 AND DATE '2026-12-31')
    WHERE rn = 1 AND nav > 0
),
b AS (
    SELECT d.scheme_code AS direct_code, r.scheme_code AS regular_code, min(x.nav_date) AS first_date, max(x.nav_date) AS last_date,
           (arg_max(x.nav, x.nav_date) / arg_min(x.nav, x.nav_date) - 1) * 100 AS direct_return,
           (arg_max(y.nav, y.nav_date) / arg_min(y.nav, y.nav_date) - 1) * 100 AS regular_return
    FROM d JOIN r ON r.f = d.f JOIN v x ON x.scheme_code = d.scheme_code
           JOIN v y ON y.scheme_code = r.scheme_code AND y.nav_date = x.nav_date
    GROUP BY 1, 2
)
SELECT *, direct_return - regular_return AS advantage FROM b WHERE first_date < last_date
"""
