"""Fetch NAV payloads over HTTP in parallel, one Arrow batch of tasks at a time.

The fetch is the only Python stage of a refresh: tasks are spread over
``concurrency`` partitions, each of which issues its requests from a small
thread pool. All share one budget of requests per second, and a task whose
requests are refused slows down. Results (successes and failures alike) must be persisted once
before anything else reads them, because Spark may re-run a stage and a
request is a side effect.
"""

from __future__ import annotations

import datetime as dt
import threading
import time
import urllib.error
import urllib.request
import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from email.utils import parsedate_to_datetime

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from navlake.operators.payloads import describe_names
from navlake.schemas import FETCH_RESULT
from navlake.session import ship_package

RETRY_STATUSES = (429, 500, 502, 503, 504)
LONGEST_WAIT = 300.0  # seconds that a service may ask a request to wait; asked for more, the request fails


class HttpTransport:
    """GET ``base_url + path`` with a timeout.

    Picklable (it holds only settings), so Spark ships it to the workers.
    Returns ``(status, body, error, delay)``: status is None when the request
    raised, error is None on success, and delay is the number of seconds after which the
    service wants to be asked again, if it says so.
    """

    def __init__(self, base_url: str, timeout: float = 30.0):
        self.base_url = base_url.rstrip("/")
        self.timeout = timeout

    def get(self, path: str) -> tuple[int | None, str | None, str | None, float | None]:
        try:
            with urllib.request.urlopen(self.base_url + path, timeout=self.timeout) as resp:
                return resp.status, resp.read().decode("utf-8"), None, None
        except urllib.error.HTTPError as exc:
            return exc.code, None, f"HTTP {exc.code} {exc.reason}", retry_delay(exc.headers.get("Retry-After"))
        except Exception as exc:  # timeouts, resets, DNS: recorded, never raised
            return None, None, f"{type(exc).__name__}: {exc}", None


def retry_delay(value: str | None) -> float | None:
    """The seconds in a Retry-After header, which gives a number of them or a date."""
    if not value:
        return None
    if value.strip().isdigit():
        return float(value)
    try:
        return max(0.0, (parsedate_to_datetime(value) - dt.datetime.now(dt.timezone.utc)).total_seconds())
    except (TypeError, ValueError):
        return None


class Pace:
    """Spaces the requests of one task: evenly as a rule, further apart while the service refuses them."""

    def __init__(self, per_second: float | None, clock=time.monotonic, sleep=time.sleep):
        self.usual = self.gap = 1 / per_second if per_second else 0.0
        self.turn, self.lock, self.clock, self.sleep = 0.0, threading.Lock(), clock, sleep

    def wait(self) -> None:
        """Wait for this request's turn."""
        with self.lock:
            turn = max(self.turn, self.clock())
            self.turn = turn + self.gap
        self.sleep(max(0.0, turn - self.clock()))

    def refused(self, delay: float) -> None:
        """No request for ``delay`` seconds, and twice the gap from then on."""
        with self.lock:
            self.gap = min(60.0, max(2 * self.gap, 0.1))
            self.turn = max(self.turn, self.clock() + delay)

    def answered(self) -> None:
        with self.lock:
            self.gap = max(self.usual, 0.98 * self.gap if self.gap > 0.01 else 0.0)


def _attempt(transport, path: str, pace: Pace, retries: int, backoff: float) -> tuple[int | None, str | None, str | None]:
    for attempt in range(retries + 1):
        pace.wait()
        try:
            status, body, error, *delay = transport.get(path)
        except Exception as exc:  # a faulty transport must not fail the task
            status, body, error, delay = None, None, f"{type(exc).__name__}: {exc}", []
        if status is not None and status not in RETRY_STATUSES:
            pace.answered()
            break
        asked = delay[0] if delay and delay[0] is not None else backoff * 2 ** attempt
        pace.refused(min(asked, LONGEST_WAIT))
        if asked > LONGEST_WAIT:
            break
    return status, body, error


def _fetch_partition(transport, threads: int, fetched_on: dt.date | None, per_second: float | None, retries: int, backoff: float):
    chunk = 16 * threads  # answers held at once

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pace = Pace(per_second)
        with ThreadPoolExecutor(max_workers=threads) as pool:
            for batch in (b.iloc[at:at + chunk] for b in batches for at in range(0, len(b), chunk)):
                def one(row):
                    started = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
                    return *_attempt(transport, row.request_path, pace, retries, backoff), started
                results = list(pool.map(one, batch.itertuples(index=False)))
                out = batch[["task_id", "scheme_code", "kind", "request_path", "file_name"]].copy()
                out["fetched_on"] = fetched_on or dt.datetime.now(dt.timezone.utc).date()
                out["attempted_at"] = [r[3] for r in results]
                out["http_status"] = pd.array([r[0] for r in results], dtype="Int32")
                out["body"] = [r[1] if r[0] == 200 else None for r in results]
                out["error"] = [r[2] if r[0] != 200 else None for r in results]
                yield out[[f.name for f in FETCH_RESULT.fields]]
    return run


def fetch_targets(targets: DataFrame, transport, concurrency: int = 8, threads: int = 4, fetched_on=None,
                  per_second: float | None = None, retries: int = 2, backoff: float = 1.0) -> DataFrame:
    """Issue one request per target ``(task_id, scheme_code, kind, request_path, file_name)``.

    At most ``concurrency * threads`` requests are in flight, and at most
    ``per_second`` are sent in a second over all tasks: each of the
    ``concurrency`` tasks has an equal share. A refused or failed request is repeated
    up to ``retries`` times, after the delay that the service asks for, or else ``backoff`` seconds and twice as long each time;
    meanwhile the task sends no other one. The result has one row per target with its last status, body
    (status 200 only) and error. Persist it before use: see the module note.
    """
    ship_package(targets.sparkSession)
    day = dt.date.fromisoformat(str(fetched_on)) if fetched_on else None
    share = per_second / concurrency if per_second else None
    spread = targets.repartition(concurrency, "task_id")
    return spread.mapInPandas(_fetch_partition(transport, threads, day, share, retries, backoff), FETCH_RESULT)


def fetch_from_archive(targets: DataFrame, payloads: DataFrame, fetched_on=None) -> DataFrame:
    """Answer ``targets`` from archived ``payloads`` instead of the service, for refreshes that are repeated offline.

    A request gets the newest archived body of its scheme and kind, or status
    404. The result has the columns of ``fetch_targets``.
    """
    files = describe_names(payloads).where("is_payload AND name_code IS NOT NULL")
    newest = (files.groupBy(F.col("name_code").alias("scheme_code"), "kind")
              .agg(F.max_by("body", F.struct("landed_at", "payload_id")).alias("body")))
    found = F.col("body").isNotNull()
    day = F.lit(fetched_on).cast("date") if fetched_on else F.current_date()
    return targets.join(newest, ["scheme_code", "kind"], "left").withColumns({
        "fetched_on": day, "attempted_at": F.current_timestamp(), "http_status": F.when(found, 200).otherwise(404),
        "error": F.when(~found, F.lit("HTTP 404 Not Found"))}).select([f.name for f in FETCH_RESULT.fields])


def landed_payloads(attempts: DataFrame) -> DataFrame:
    """The payload file of every successful attempt."""
    return (attempts.where(F.col("http_status") == 200)
            .select(F.xxhash64("task_id", "attempted_at", "request_path").alias("payload_id"),
                    "file_name", F.col("attempted_at").alias("landed_at"), "body"))


def land_fetches(results: DataFrame, folder: str, run_id: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Persist one run's fetch results once: every attempt, with the raw body of each successful one.

    They go to ``{folder}/attempts/run={run_id}``; a fresh run id per call keeps
    runs apart. Returns this run's attempts and landed payloads
    (``payload_id, file_name, landed_at, body``), both read from the
    written files so nothing downstream repeats a request.
    """
    path = f"{folder}/attempts/run={run_id or uuid.uuid4().hex[:12]}"
    results.write.mode("overwrite").parquet(path)
    attempts = results.sparkSession.read.parquet(path)
    return attempts, landed_payloads(attempts)
