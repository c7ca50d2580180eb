"""One daily refresh: catalogue, plan, fetch, land, normalise and merge."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from navlake import schemas
from navlake.functions.dates import date_lit
from navlake.plans.catalog import refresh_catalog_snapshot
from navlake.plans.crawl import pending_groups, pending_targets, plan_tasks, write_plan
from navlake.plans.loading import load_payloads, read_nav_table
from navlake.plans.reservations import reserve, settle
from navlake.sinks.bucketed import BUCKET, read_bucketed
from navlake.sources.fetch import land_fetches, landed_payloads
from navlake.sources.tables import read_if_stored, table_path
from navlake.versions import replace_table

_PLAN = T.StructType([T.StructField("scheme_code", T.LongType()), T.StructField("crawl_historical", T.BooleanType()),
                      T.StructField("run_date", T.DateType())])


def plan_to_tasks(plan: DataFrame, run_date) -> DataFrame:
    """Turn a stored plan into crawl-task rows with stable ids for the run date."""
    day = date_lit(run_date)
    return plan.select(
        F.xxhash64(F.col("scheme_code"), F.col("crawl_historical"), day).alias("task_id"),
        F.col("scheme_code"), F.col("crawl_historical"), day.alias("run_date"), F.lit(True).alias("valid"))


def run_cycle(spark: SparkSession, catalogue_pages: DataFrame, status_log: DataFrame,
              fetch: Callable[[DataFrame], DataFrame], folder: str, run_date=None, buckets: int = 64,
              lease_seconds: int = 3600) -> DataFrame:
    """Run one refresh into ``folder`` and return the stored NAV table afterwards.

    1. Replace the catalogue snapshot from the response pages (kept on failure).
    2. Plan: a backfill for schemes never loaded, a latest value for the rest
       (once per run date; a re-run resumes the stored plan).
    3. Store the plan as the run date's tasks; drop tasks already fetched today,
       and reserve the others, so that another cycle at the same time doesn't fetch them too.
    4. ``fetch`` them (``fetch_targets`` with a transport, for example) and persist every attempt and body once.
    5. Normalise the landed batch (rejects, metadata, status) and merge its
       rows into the bucketed NAV table, rewriting only touched buckets.

    The tables are named as the analysis jobs expect, so ``folder`` can be the
    ``root`` of any of them. A second run of the same day resumes that day's stored plan, finds its
    earlier successes and fetches only what is still pending. ``lease_seconds`` should exceed the time a fetch
    takes; the work of a cycle that broke off while fetching is free again after it.
    """
    run_date = run_date or dt.date.today().isoformat()
    catalogue = refresh_catalog_snapshot(spark, catalogue_pages, f"{folder}/schemes")
    replace_table(catalogue, table_path(folder, "schemes"))
    stored_plan = _day_plan(spark, f"{folder}/crawl_plan", run_date)
    if stored_plan is None:
        stored_status = read_bucketed(spark, table_path(folder, "historical_data_status"), schemas.LOAD_STATUS).drop(BUCKET)
        write_plan(plan_tasks(catalogue, status_log.unionByName(stored_status)), f"{folder}/crawl_plan", run_date)
        stored_plan = _day_plan(spark, f"{folder}/crawl_plan", run_date)
    tasks = plan_to_tasks(stored_plan.select("scheme_code", "crawl_historical"), run_date)
    attempts = _attempts(spark, folder).select(F.xxhash64("task_id", "attempted_at").alias("attempt_id"),
                              "task_id", "attempted_at", "http_status", "error")
    run, leases = uuid.uuid4().hex[:12], f"{folder}/reservations"
    mine = reserve(spark, leases, pending_groups(tasks, attempts), run, dt.datetime.now(dt.timezone.utc), seconds=lease_seconds)
    fetched, _ = land_fetches(fetch(pending_targets(tasks, mine, run_date)), f"{folder}/fetch", run)
    settle(spark, leases, run, fetched.where("http_status = 200").select(date_lit(run_date).alias("run_date"), "scheme_code", "kind"))
    load_landed(spark, folder, buckets)
    return read_nav_table(spark, table_path(folder, "nav_history"))


_RUN = T.StructField("run", T.StringType())


def _attempts(spark: SparkSession, folder: str) -> DataFrame:
    return read_if_stored(spark, f"{folder}/fetch/attempts", T.StructType([*schemas.FETCH_RESULT.fields, _RUN]))


def load_landed(spark: SparkSession, folder: str, buckets: int = 64) -> None:
    """Load the payloads of every fetch run that isn't marked as loaded, then mark them.

    A cycle stopped before that mark leaves its payloads to the next one;
    loading a payload twice gives the same tables.
    """
    loaded = read_if_stored(spark, f"{folder}/fetch/loaded", T.StructType([_RUN]))
    waiting = _attempts(spark, folder).join(loaded, "run", "left_anti")
    runs = sorted(r["run"] for r in waiting.select("run").distinct().collect())
    if runs:
        load_payloads(spark, landed_payloads(waiting), folder, batch_id=runs[-1], buckets=buckets)
        spark.createDataFrame([(r,) for r in runs], T.StructType([_RUN])).write.mode("append").parquet(f"{folder}/fetch/loaded")


def _day_plan(spark: SparkSession, path: str, run_date) -> DataFrame | None:
    """The stored plan of ``run_date``, or None when that day has not been planned."""
    plan = read_if_stored(spark, path, _PLAN).where(F.col("run_date") == date_lit(run_date))
    return plan if plan.limit(1).count() > 0 else None
