"""Reserve queued crawl work, so that fetch runs at the same time never share any.

Reservations are a stored table whose versions are published one after the other (see
``navlake.versions``): of two runs that reserve at once, the second sees what the first took and
takes only what is left. A reservation lapses after some time, which frees the work of a run that broke off.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from navlake.session import work_root
from navlake.sinks.bucketed import BUCKET, merge_buckets, read_bucketed

WORK = ["run_date", "scheme_code", "kind"]
RESERVATIONS = T.StructType([
    T.StructField("run_date", T.DateType()), T.StructField("scheme_code", T.LongType()), T.StructField("kind", T.StringType()),
    T.StructField("first_run", T.StringType()), T.StructField("last_run", T.StringType()),
    T.StructField("reserved_at", T.TimestampType()),  # null once given back
    T.StructField("reservations", T.LongType()), T.StructField("finished", T.BooleanType())])


def reservations(spark: SparkSession, path: str) -> DataFrame:
    """One row per piece of work that was ever reserved."""
    return read_bucketed(spark, path, RESERVATIONS).drop(BUCKET)


def reserve(spark: SparkSession, path: str, work: DataFrame, run: str, now: dt.datetime, most: int | None = None,
            seconds: int = 600, buckets: int = 16) -> DataFrame:
    """Reserve free ``work`` (run_date, scheme_code, kind) for ``run`` and return it; empty once none is free.

    ``most`` limits how much one call takes. Work is free unless it is finished or was reserved
    less than ``seconds`` before ``now``. ``now`` has a time zone.
    """
    work_root(spark)  # checkpoints need it
    moment = F.timestamp_micros(F.lit(int(now.timestamp() * 1_000_000)))
    held = F.col("finished") | F.coalesce(F.col("reserved_at") > moment - F.make_dt_interval(secs=F.lit(seconds)), F.lit(False))
    own = {"first_run": F.lit(run), "last_run": F.lit(run), "reserved_at": moment, "reservations": F.lit(1).cast("long"), "finished": F.lit(False)}

    def take(current: DataFrame, wanted: DataFrame) -> DataFrame:
        kept = current.where(held)
        earlier = current.where(~held).select(*WORK, F.col("first_run").alias("_first"), F.col("reservations").alias("_earlier"))
        taken = (wanted.join(kept, WORK, "left_anti").join(earlier, WORK, "left")
                 .withColumns({"first_run": F.coalesce("_first", "first_run"), "reservations": F.coalesce("_earlier", F.lit(0)) + 1}))
        rest = current.where(~held).join(wanted, WORK, "left_anti")
        return kept.unionByName(rest).unionByName(taken.select(kept.columns))

    while True:
        free = work.select(WORK).distinct().join(reservations(spark, path).where(held), WORK, "left_anti")
        if most is not None:  # runs look in different orders, so they seldom want the same
            free = free.orderBy(F.xxhash64(F.lit(run), *WORK)).limit(most)
        free = free.checkpoint()
        if free.isEmpty():
            return free
        merge_buckets(spark, path, RESERVATIONS, free.withColumns(own), take, buckets=buckets)
        mine = reservations(spark, path).where((F.col("last_run") == run) & (F.col("reserved_at") == moment) & ~F.col("finished"))
        mine = free.join(mine, WORK, "left_semi")
        if not mine.isEmpty():
            return mine


def settle(spark: SparkSession, path: str, run: str, finished: DataFrame) -> None:
    """Mark the ``finished`` work of a run, and give back what else it still holds."""
    held = reservations(spark, path).where((F.col("last_run") == run) & ~F.col("finished") & F.col("reserved_at").isNotNull())
    done = finished.select(WORK).distinct().withColumn("_done", F.lit(True))
    settled = (held.join(done, WORK, "left").withColumn("finished", F.coalesce("_done", F.lit(False)))
               .withColumn("reserved_at", F.when(F.col("finished"), F.col("reserved_at"))).drop("_done"))

    def put(current: DataFrame, new: DataFrame) -> DataFrame:
        # What another run has taken over meanwhile stays with that run.
        still = new.join(current.where(F.col("last_run") == run).select(WORK), WORK, "left_semi")
        return current.join(still, WORK, "left_anti").unionByName(still)
    if not settled.isEmpty():
        merge_buckets(spark, path, RESERVATIONS, settled, put)
