"""Resolve repeated NAV loads to one value per scheme and date.

``nav_history`` holds every loaded observation: repeated full-history loads,
live values that overlap history, revisions and exact copies. Every
analysis first reduces it to one row per ``(scheme_code, nav_date)``.

Both reductions here are plain aggregations keyed by ``(scheme_code,
nav_date)``: Spark combines map-side before the shuffle, and the key spreads
even a scheme that holds a third of all rows across every reducer, because
its rows differ by date. The per-scheme steps that follow run on the reduced
data, whose size per scheme is bounded by the calendar (one row per
published day), not by how often the scheme was re-crawled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from navlake.functions.numbers import is_finite

KEY = ["scheme_code", "nav_date"]


def usable_nav(nav: DataFrame) -> DataFrame:
    """Rows whose NAV is a finite number (drops null, NaN and infinities)."""
    return nav.where(is_finite("nav"))


def resolve_nav(nav: DataFrame, lineage: bool = False) -> DataFrame:
    """One NAV per scheme and date.

    Per key the kept row has the latest ``fetched_on``, then kind
    ``history`` over ``live``, then the larger NAV. With ``lineage`` the
    kept row's ``kind`` and ``fetched_on`` are returned too.
    """
    best = (usable_nav(nav)
            .groupBy(*KEY)
            .agg(F.max(F.struct(F.col("fetched_on"),
                                (F.col("kind") == "history").alias("is_history"),
                                F.col("nav"))).alias("best")))
    cols = [F.col("scheme_code"), F.col("nav_date"), F.col("best.nav").alias("nav")]
    if lineage:
        cols += [F.when(F.col("best.is_history"), F.lit("history")).otherwise(F.lit("live")).alias("kind"),
                 F.col("best.fetched_on").alias("fetched_on")]
    return best.select(*cols)


def load_candidates(nav: DataFrame, load_order: tuple[str, ...] = ("fetched_on",)) -> DataFrame:
    """The rows a stored NAV table must keep so that later loads merge exactly.

    Per (scheme_code, nav_date) at most two candidates: the best live row
    (latest ``fetched_on``, then larger NAV) and the row of the scheme's
    newest history load, if that load covers the date. Live rows hidden by
    history are kept, because a newer history load that skips the date
    lets them through again. ``load_order`` orders history loads (for
    example ``("fetched_on", "landed_at", "payload_id")``); those columns
    are carried along.

    Computed without joining raw rows to a per-scheme table: per key, the
    newest history row and the best live row are aggregated first
    (map-side combined); a key's history row belongs to the scheme's newest
    load exactly when its load equals the newest load among the scheme's
    keys, which a window over the already reduced keys supplies.
    """
    usable = usable_nav(nav)
    order = list(load_order)
    extra = [c for c in order if c != "fetched_on"]
    is_hist = F.col("kind") == "history"
    load = F.struct(*[F.col(c) for c in order])
    per_key = usable.groupBy(*KEY).agg(
        F.max(F.when(is_hist, F.struct(load.alias("load"), F.col("nav"), *[F.col(c) for c in order]))).alias("h"),
        F.max(F.when(~is_hist, F.struct(F.col("fetched_on"), F.col("nav"), *[F.col(c) for c in extra]))).alias("l"),
    )
    per_key = per_key.withColumn("newest", F.max(F.col("h.load")).over(Window.partitionBy("scheme_code")))
    newest = F.col("newest")
    cols = ["nav", "kind", *order]
    h = F.when(F.col("h.load") == newest, F.struct(
        F.col("h.nav").alias("nav"), F.lit("history").alias("kind"), *[F.col(f"h.{c}").alias(c) for c in order]))
    l = F.when(F.col("l").isNotNull(), F.struct(
        F.col("l.nav").alias("nav"), F.lit("live").alias("kind"), *[F.col(f"l.{c}").alias(c) for c in order]))
    both = per_key.select(*KEY, F.explode(F.array_compact(F.array(h, l))).alias("c"))
    return both.select(*KEY, *[F.col(f"c.{c}").alias(c) for c in cols])


def pick_loaded(candidates: DataFrame) -> DataFrame:
    """One row per key from merge candidates: latest ``fetched_on``, then history, then larger NAV."""
    best = candidates.groupBy(*KEY).agg(F.max(F.struct(
        F.col("fetched_on"), (F.col("kind") == "history").alias("is_history"), F.col("nav"))).alias("b"))
    return best.select(*KEY, F.col("b.nav").alias("nav"),
                       F.when(F.col("b.is_history"), F.lit("history")).otherwise(F.lit("live")).alias("kind"),
                       F.col("b.fetched_on").alias("fetched_on"))


def merge_loads(nav: DataFrame) -> DataFrame:
    """Merge history and live loads the way the stored NAV table is read.

    A scheme's newest history load replaces its earlier history loads,
    while every live row applies; per key the kept row then has the
    latest ``fetched_on``, then history over live, then the larger NAV.
    """
    return pick_loaded(load_candidates(nav))
