"""Publish what each load day changed in the merged NAV table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from navlake.operators.resolve import KEY, usable_nav
from navlake.session import fresh_folder
from navlake.sources.tables import read_table


def nav_changes(nav: DataFrame) -> DataFrame:
    """Inserts, updates and deletes by load day (changed_on), as ``merge_loads`` would show them day after day.

    A scheme's history load counts until its next one, which clears the dates that it lacks; a live
    value counts until the next for its date. So each loaded value changes its date on at most two days, and
    no day's table is built as a whole.
    """
    values = usable_nav(nav).select(*KEY, "fetched_on", "nav", (F.col("kind") == "history").alias("is_history"))
    loads = values.where("is_history").select("scheme_code", "fetched_on", "is_history").distinct()
    next_load = F.lead("fetched_on").over(Window.partitionBy("scheme_code").orderBy("fetched_on"))
    loads = loads.withColumn("replaced_on", next_load).where("replaced_on IS NOT NULL")
    # Written out, so that Spark knows their size before the join and moves the values only if there are very many loads.
    path = fresh_folder(nav.sparkSession, "replaced-loads")
    loads.write.parquet(path)
    loads = nav.sparkSession.read.schema(loads.schema).parquet(path)

    # All further steps are by date of a scheme, so the values move once.
    values = values.join(loads, ["scheme_code", "fetched_on", "is_history"], "left").repartition(*KEY)
    none = F.lit(None).cast("double")
    loaded = F.struct(F.col("fetched_on").alias("day"), F.when(F.col("is_history"), F.col("nav")).alias("history"),
                      F.when(~F.col("is_history"), F.col("nav")).alias("live"), F.lit(False).alias("cleared"))
    cleared = F.struct(F.col("replaced_on").alias("day"), none.alias("history"), none.alias("live"), F.lit(True).alias("cleared"))
    events = F.when(F.col("replaced_on").isNull(), F.array(loaded)).otherwise(F.array(loaded, cleared))
    days = (values.select(*KEY, F.inline(events)).groupBy(*KEY, "day")
            .agg(F.max("history").alias("history"), F.max("live").alias("live"), F.max("cleared").alias("cleared")))

    by_day = Window.partitionBy(*KEY).orderBy("day")
    history = F.last(F.when(F.col("history").isNotNull() | F.col("cleared"), F.struct("day", F.col("history").alias("nav"))), ignorenulls=True)
    live = F.last(F.when(F.col("live").isNotNull(), F.struct("day", F.col("live").alias("nav"))), ignorenulls=True)
    state = days.select(*KEY, "day", history.over(by_day).alias("h"), live.over(by_day).alias("l"))
    use_history = F.col("h.nav").isNotNull() & (F.col("l").isNull() | (F.col("h.day") >= F.col("l.day")))
    state = state.select(*KEY, "day", F.when(use_history, F.col("h.nav")).otherwise(F.col("l.nav")).alias("new_nav"))
    state = state.withColumn("old_nav", F.lag("new_nav").over(by_day)).where("NOT (old_nav <=> new_nav)")
    change = F.when(F.col("old_nav").isNull(), "insert").when(F.col("new_nav").isNull(), "delete").otherwise("update")
    return state.select(F.col("day").alias("changed_on"), *KEY, change.alias("change"), "old_nav", "new_nav")


def publish_changes(changes: DataFrame, path: str) -> None:
    """Store changes in one folder per load day; a day with very many is written by several tasks."""
    changes.hint("rebalance", "changed_on").write.partitionBy("changed_on").parquet(path)


def read_changes(spark: SparkSession, path: str, after=None) -> DataFrame:
    """Published changes; with ``after``, only those of later load days, whose folders alone are read."""
    rows = spark.read.schema("scheme_code long, nav_date date, change string, old_nav double, new_nav double, changed_on date").parquet(path)
    rows = rows.select("changed_on", "scheme_code", "nav_date", "change", "old_nav", "new_nav")
    return rows if after is None else rows.where(F.col("changed_on") > F.lit(after).cast("date"))


def nav_change_feed(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """All changes of the merged NAV table, stored by load day in the new folder ``out``."""
    path = out or fresh_folder(spark, "nav-changes")
    publish_changes(nav_changes(read_table(spark, root, "nav_history")), path)
    return read_changes(spark, path)


NAV_CHANGE_FEED_SQL = """
WITH days AS (SELECT fetched_on AS day, lag(fetched_on) OVER (ORDER BY fetched_on) AS previous FROM (SELECT DISTINCT fetched_on FROM nav_history)),
visible AS (
    SELECT day, n.* FROM days JOIN nav_history n ON n.fetched_on <= day
    WHERE nav IS NOT NULL AND NOT isnan(nav) AND NOT isinf(nav)
),
counted AS (
    SELECT * FROM visible
    QUALIFY kind <> 'history' OR fetched_on = max(CASE WHEN kind = 'history' THEN fetched_on END) OVER (PARTITION BY day, scheme_code)
),
state AS (
    SELECT day, scheme_code, nav_date, nav FROM counted
    QUALIFY row_number() OVER (PARTITION BY day, scheme_code, nav_date ORDER BY fetched_on DESC, kind = 'history' DESC, nav DESC) = 1
),
before AS (SELECT d.day, scheme_code, nav_date, nav FROM state s JOIN days d ON d.previous = s.day)
SELECT coalesce(s.day, b.day) AS changed_on, coalesce(s.scheme_code, b.scheme_code) AS scheme_code, coalesce(s.nav_date, b.nav_date) AS nav_date,
       CASE WHEN b.nav IS NULL THEN 'insert' WHEN s.nav IS NULL THEN 'delete' ELSE 'update' END AS change, b.nav AS old_nav, s.nav AS new_nav
FROM state s FULL JOIN before b ON b.day = s.day AND b.scheme_code = s.scheme_code AND b.nav_date = s.nav_date
WHERE s.nav IS DISTINCT FROM b.nav
"""
