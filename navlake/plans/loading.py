"""Loading jobs: landed payloads to NAV rows, metadata, load status and rejects."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from navlake import schemas
from navlake.functions.dates import utc_day
from navlake.operators import payloads as P
from navlake.operators.partitioning import spread
from navlake.operators.resolve import load_candidates, pick_loaded
from navlake.plans import REPORT_DATE
from navlake.plans.catalog import register_tables
from navlake.session import fresh_folder
from navlake.sinks.bucketed import BUCKET, merge_buckets, read_bucketed
from navlake.sources.tables import read_table, table_path
from navlake.versions import replace_table

NAV_COLUMNS = ["payload_id", "scheme_code", "nav_date", "nav", "kind", "fetched_on"]


def stage_files(spark: SparkSession, payloads: DataFrame, folder: str) -> DataFrame:
    """Parse every landed file once and keep the result as a staged table.

    Everything else a load produces (rows, rejects, metadata, status) is
    derived from this table, so each body is parsed once per load and the
    lineage is cut at a durable, shared location. Bodies are kept only for
    rejected files.
    """
    files = P.parse_files(spread(payloads))
    files.write.mode("overwrite").parquet(folder)
    return spark.read.schema(files.schema).parquet(folder)


def staging_folder(tables: str, batch: str) -> str:
    """Where a load keeps the parsed files of a batch."""
    return f"{tables}/staging/batch={batch}"


def load_payloads(spark: SparkSession, payloads: DataFrame, tables: str, batch_id: str | None = None,
                  buckets: int = 64, merge_nav: bool = True) -> DataFrame:
    """Normalise one batch of landed payloads into the tables under ``tables``; return its NAV rows.

    Writes, in order: the staged parse (``staging/batch=...``), rejects
    (whole files and single elements, each with a reason, under
    ``rejects/batch=...``), then the NAV rows merged into ``nav_history``
    (with ``merge_nav``), the metadata upsert from accepted history files,
    and the load status of their schemes. Every write is keyed by the batch
    or merged idempotently, so replaying a batch rewrites the same rows.
    History loads are ordered by fetch day, then landing time, then id.
    """
    batch = batch_id or uuid.uuid4().hex[:12]
    files = stage_files(spark, payloads, staging_folder(tables, batch))
    elements = P.with_fetch_day(P.explode_elements(files))
    rejects = P.file_rejects(files).unionByName(P.element_rejects(elements))
    rejects.write.mode("overwrite").parquet(f"{tables}/rejects/batch={batch}")
    rows = P.accepted_rows(elements).select(*NAV_COLUMNS, "file_name", "landed_at")
    if merge_nav:
        merge_nav_rows(spark, table_path(tables, "nav_history"), rows, buckets, LANDING_ORDER)
    history = P.loaded_history_files(files)
    # metadata and status hold one small row per scheme: fewer buckets suffice
    small = max(4, buckets // 4)
    upsert_metadata(spark, table_path(tables, "scheme_metadata"), P.newest_metadata(history), small)
    loaded = history.select("scheme_code", F.lit(True).alias("crawled_historical_data"))
    record_status(spark, table_path(tables, "historical_data_status"), loaded, small)
    return rows


# History loads of landed payloads: by fetch day, then landing time, then payload id.
LANDING_ORDER = ("fetched_on", "landed_at", "payload_id")


def upsert_metadata(spark: SparkSession, path: str, incoming: DataFrame, buckets: int = 64) -> None:
    """Replace the stored metadata row of every scheme in ``incoming``; keep the rest."""
    def merge(current: DataFrame, new: DataFrame) -> DataFrame:
        return current.join(new.select("scheme_code"), "scheme_code", "left_anti").unionByName(new)
    merge_buckets(spark, path, schemas.SCHEME_METADATA, incoming, merge, buckets=buckets)


def record_status(spark: SparkSession, path: str, incoming: DataFrame, buckets: int = 64) -> None:
    """Fold status rows into one flag per scheme: true once any row is true.

    One set-wise write per batch into Snappy Parquet partitioned by bucket.
    """
    def merge(current: DataFrame, new: DataFrame) -> DataFrame:
        return fold_status(current.unionByName(new))
    merge_buckets(spark, path, schemas.LOAD_STATUS, incoming, merge, buckets=buckets)


def fold_status(log: DataFrame) -> DataFrame:
    """One row per scheme: true if any row is true, else false (false or null rows only)."""
    return (log.groupBy("scheme_code")
            .agg(F.coalesce(F.bool_or("crawled_historical_data"), F.lit(False)).alias("crawled_historical_data")))


def _stored(spark: SparkSession, path: str, schema) -> DataFrame:
    return read_bucketed(spark, path, schema).drop(BUCKET)


def normalize_payloads(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Flatten the landed payloads under ``root`` into typed NAV rows.

    Side outputs (rejects, metadata, load status) go to ``out``, a new
    folder under the session's work root by default.
    """
    folder = out or fresh_folder(spark, "normalize")
    rows = load_payloads(spark, read_table(spark, root, "nav_payloads"), folder, merge_nav=False)
    return rows.select(*NAV_COLUMNS)


_PAYLOAD_SQL_CTE = """
files AS (
    SELECT payload_id, file_name, landed_at, body,
           ends_with(file_name, '.json') AS is_payload,
           CASE WHEN ends_with(file_name, '.live.json') THEN 'live' ELSE 'history' END AS kind,
           CASE WHEN ends_with(file_name, '.live.json')
                THEN CAST(try_strptime(regexp_extract(file_name, '^[^_]*_(.*)\\.live\\.json$', 1), '%Y-%m-%d') AS DATE)
           END AS name_date
    FROM nav_payloads
),
checked AS (
    SELECT *,
        CASE WHEN is_payload AND json_valid(body) THEN
             CASE WHEN json_type(body::JSON) = 'OBJECT' THEN body::JSON END END AS doc
    FROM files
),
typed AS (
    SELECT *,
        CASE WHEN json_type(doc->'meta') = 'OBJECT' THEN doc->'meta' END AS meta,
        CASE WHEN json_type(doc->'data') = 'ARRAY' THEN doc->'data' END AS data
    FROM checked
),
coded AS (
    SELECT *,
        CASE WHEN json_type(meta->'scheme_code') IN ('UBIGINT', 'BIGINT')
                  THEN try_cast(meta->>'scheme_code' AS BIGINT)
             WHEN json_type(meta->'scheme_code') = 'VARCHAR' AND regexp_full_match(meta->>'scheme_code', '[0-9]+')
                  THEN try_cast(meta->>'scheme_code' AS BIGINT)
        END AS scheme_code
    FROM typed
),
reasoned AS (
    SELECT *,
        CASE WHEN NOT is_payload THEN 'not_payload'
             WHEN doc IS NULL THEN 'bad_json'
             WHEN meta IS NULL THEN 'no_meta'
             WHEN scheme_code IS NULL THEN 'bad_code'
             WHEN data IS NULL OR json_array_length(data) = 0 THEN 'no_data'
        END AS file_reason
    FROM coded
),
accepted_files AS (
    SELECT payload_id, kind, landed_at, name_date, scheme_code,
           meta->>'fund_house' AS fund_house, meta->>'scheme_type' AS scheme_type,
           meta->>'scheme_category' AS scheme_category, meta->>'scheme_name' AS scheme_name,
           CAST(data AS VARCHAR) AS data_text
    FROM reasoned WHERE file_reason IS NULL
),
elements AS (
    SELECT f.payload_id, f.kind, f.landed_at, f.name_date, f.scheme_code, f.fund_house, f.scheme_type,
           f.scheme_category, f.scheme_name, e.j->>'date' AS d, e.j->>'nav' AS n
    FROM accepted_files f, LATERAL (SELECT unnest(json_extract(f.data_text, '$[*]')) AS j) e
),
parsed AS (
    SELECT *,
        CASE WHEN regexp_full_match(d, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
             THEN CAST(try_strptime(d, '%d-%m-%Y') AS DATE) END AS nav_date,
        CASE WHEN regexp_full_match(n, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
                  AND isfinite(try_cast(n AS DOUBLE)) THEN try_cast(n AS DOUBLE) END AS nav
    FROM elements
)"""

NORMALIZE_PAYLOADS_SQL = "WITH " + _PAYLOAD_SQL_CTE + """
SELECT payload_id, scheme_code, nav_date, nav, kind,
       CASE WHEN kind = 'live' THEN name_date ELSE CAST(landed_at AS DATE) END AS fetched_on
FROM parsed
WHERE nav_date IS NOT NULL AND nav IS NOT NULL AND (kind = 'history' OR name_date IS NOT NULL)
"""


def wide_pricing(spark: SparkSession, root: str) -> DataFrame:
    """One wide row per accepted observation, repeating the scheme's meta on each."""
    files = P.parse_files(spread(read_table(spark, root, "nav_payloads")))
    el = P.explode_elements(files).where(F.col("element_reason").isNull())
    return el.select("payload_id", "nav_date", "nav", "scheme_code", "fund_house", "scheme_type",
                     "scheme_category", "scheme_name")


WIDE_PRICING_SQL = "WITH " + _PAYLOAD_SQL_CTE + """
SELECT payload_id, nav_date, nav, scheme_code, fund_house, scheme_type, scheme_category, scheme_name
FROM parsed WHERE nav_date IS NOT NULL AND nav IS NOT NULL
"""


def upsert_scheme_metadata(spark: SparkSession, root: str, out: str | None = None,
                           buckets: int = 64) -> DataFrame:
    """Metadata of each scheme's newest loaded history payload, upserted into a bucketed table."""
    path = f"{out or fresh_folder(spark, 'metadata')}/scheme_metadata"
    files = P.parse_files(spread(read_table(spark, root, "nav_payloads")))
    upsert_metadata(spark, path, P.newest_metadata(P.loaded_history_files(files)), buckets)
    return _stored(spark, path, schemas.SCHEME_METADATA)


UPSERT_SCHEME_METADATA_SQL = "WITH " + _PAYLOAD_SQL_CTE + """,
loaded AS (
    SELECT DISTINCT payload_id, landed_at, scheme_code, fund_house, scheme_type, scheme_category, scheme_name
    FROM parsed WHERE kind = 'history' AND nav_date IS NOT NULL AND nav IS NOT NULL
)
SELECT fund_house, scheme_type, scheme_category, scheme_code, scheme_name FROM (
    SELECT *, row_number() OVER (PARTITION BY scheme_code ORDER BY landed_at DESC, payload_id DESC) rn
    FROM loaded
) WHERE rn = 1
"""


def record_load_status(spark: SparkSession, root: str, out: str | None = None,
                       buckets: int = 64) -> DataFrame:
    """One load flag per scheme from the status log plus accepted history payloads."""
    path = f"{out or fresh_folder(spark, 'status')}/historical_data_status"
    files = P.parse_files(spread(read_table(spark, root, "nav_payloads")))
    loaded = P.loaded_history_files(files).select(
        "scheme_code", F.lit(True).alias("crawled_historical_data"))
    log = read_table(spark, root, "historical_data_status")
    record_status(spark, path, log.unionByName(loaded), buckets)
    return _stored(spark, path, schemas.LOAD_STATUS)


RECORD_LOAD_STATUS_SQL = "WITH " + _PAYLOAD_SQL_CTE + """,
rows AS (
    SELECT scheme_code, crawled_historical_data FROM historical_data_status
    UNION ALL
    SELECT DISTINCT scheme_code, TRUE FROM parsed
    WHERE kind = 'history' AND nav_date IS NOT NULL AND nav IS NOT NULL
)
SELECT scheme_code, coalesce(bool_or(crawled_historical_data), FALSE) AS crawled_historical_data
FROM rows GROUP BY scheme_code
"""


def merge_nav_history(spark: SparkSession, root: str, out: str | None = None,
                      buckets: int = 64) -> DataFrame:
    """Merge the loaded NAV rows into the stored, deduplicated NAV table and read it back."""
    path = f"{out or fresh_folder(spark, 'nav')}/nav_history"
    merge_nav_rows(spark, path, read_table(spark, root, "nav_history"), buckets)
    return read_nav_table(spark, path)


def merge_nav_rows(spark: SparkSession, path: str, incoming: DataFrame, buckets: int = 64,
                   load_order: tuple[str, ...] = ("fetched_on",)) -> None:
    """Upsert NAV rows into the bucketed NAV table at ``path`` (touched buckets only).

    The table stores merge candidates (see ``load_candidates``); read it
    with ``read_nav_table``. ``load_order`` columns beyond ``fetched_on``
    (such as ``landed_at, payload_id``) are stored to order history loads.
    """
    schema = nav_table_schema(load_order)

    def merge(current: DataFrame, new: DataFrame) -> DataFrame:
        return load_candidates(current.unionByName(new), load_order)
    merge_buckets(spark, path, schema, incoming, merge, buckets=buckets)


def nav_table_schema(load_order: tuple[str, ...] = ("fetched_on",)) -> T.StructType:
    """Columns of the stored NAV table: the NAV columns plus any extra load-order columns."""
    extra = {"landed_at": T.TimestampType(), "payload_id": T.LongType()}
    fields = list(schemas.NAV_HISTORY.fields) + [T.StructField(c, extra[c]) for c in load_order if c != "fetched_on"]
    return T.StructType(fields)


def read_nav_table(spark: SparkSession, path: str) -> DataFrame:
    """The stored NAV table as one row per scheme and date."""
    return pick_loaded(read_bucketed(spark, path, schemas.NAV_HISTORY).drop(BUCKET))


MERGE_NAV_HISTORY_SQL = """
WITH usable AS (
    SELECT * FROM nav_history WHERE nav IS NOT NULL AND NOT isnan(nav) AND NOT isinf(nav)
),
newest AS (
    SELECT scheme_code, max(fetched_on) AS h FROM usable WHERE kind = 'history' GROUP BY 1
),
applied AS (
    SELECT u.* FROM usable u LEFT JOIN newest n ON n.scheme_code = u.scheme_code
    WHERE u.kind = 'live' OR u.fetched_on = n.h
)
SELECT scheme_code, nav_date, nav, kind, fetched_on FROM (
    SELECT *, row_number() OVER (PARTITION BY scheme_code, nav_date
                                 ORDER BY fetched_on DESC, (kind = 'history') DESC, nav DESC) rn
    FROM applied
) WHERE rn = 1
"""


# The stored NAV table once every landed file is loaded: a scheme's newest
# history file (fetch day, landing time, id) and all live rows apply.
LOADED_PAYLOADS_CTE = "accepted AS (" + NORMALIZE_PAYLOADS_SQL.replace(
    "SELECT payload_id, scheme_code, nav_date, nav, kind,",
    "SELECT payload_id, landed_at, scheme_code, nav_date, nav, kind,") + """),
newest AS (
    SELECT scheme_code, arg_max(payload_id, (fetched_on, landed_at, payload_id)) AS pid
    FROM accepted WHERE kind = 'history' GROUP BY 1
),
applied AS (
    SELECT a.* FROM accepted a LEFT JOIN newest n ON n.scheme_code = a.scheme_code
    WHERE a.kind = 'live' OR a.payload_id = n.pid
),
loaded AS (
    SELECT scheme_code, nav_date, nav, kind, fetched_on FROM (
        SELECT *, row_number() OVER (PARTITION BY scheme_code, nav_date
                                     ORDER BY fetched_on DESC, (kind = 'history') DESC, nav DESC) rn
        FROM applied
    ) WHERE rn = 1
)"""


def load_then_rank(spark: SparkSession, root: str, out: str | None = None, database: str = "navlake_loaded",
                   as_of=REPORT_DATE, days: int = 1825, k: int = 5) -> DataFrame:
    """Load the landed files and the catalogue into stored tables, and rank five-year returns on them by name."""
    tables = out or fresh_folder(spark, "loaded")
    load_payloads(spark, read_table(spark, root, "nav_payloads"), tables)
    replace_table(read_table(spark, root, "schemes"), table_path(tables, "schemes"))
    register_tables(spark, tables, database)
    return spark.sql(RANK_BY_NAME_SQL.format(database=database, days=days, k=k), args={"as_of": str(as_of or dt.date.today())})


RANK_BY_NAME_SQL = """
WITH ends AS (
    SELECT scheme_code, min_by(nav, nav_date) AS base, max_by(nav, nav_date) AS latest
    FROM {database}.resolved_nav
    WHERE nav_date BETWEEN date_sub(CAST(:as_of AS DATE), {days}) AND CAST(:as_of AS DATE)
    GROUP BY scheme_code
)
SELECT scheme_code, scheme_name, (latest - base) / nullif(base, 0) * 100 AS return_percentage
FROM ends JOIN {database}.schemes USING (scheme_code)
ORDER BY return_percentage DESC NULLS LAST, scheme_code LIMIT {k}
"""

LOAD_THEN_RANK_SQL = "WITH " + LOADED_PAYLOADS_CTE + """,
win AS (
    SELECT *, row_number() OVER (PARTITION BY scheme_code ORDER BY nav_date) AS first,
           row_number() OVER (PARTITION BY scheme_code ORDER BY nav_date DESC) AS last
    FROM loaded WHERE nav_date BETWEEN DATE '2026-12-31' - INTERVAL 1825 DAY AND DATE '2026-12-31'
)
SELECT s.scheme_code, s.scheme_name, CASE WHEN b.nav <> 0 THEN (l.nav - b.nav) / b.nav * 100 END AS return_percentage
FROM schemes s JOIN win b ON b.scheme_code = s.scheme_code AND b.first = 1
JOIN win l ON l.scheme_code = s.scheme_code AND l.last = 1
ORDER BY return_percentage DESC NULLS LAST, s.scheme_code LIMIT 5
"""


def rejects_by_reason(spark: SparkSession, root: str) -> DataFrame:
    """Rejected files and elements per reason, for loader data-quality monitoring."""
    files = P.parse_files(spread(read_table(spark, root, "nav_payloads")))
    of_element = F.col("reason").isin(P.BAD_DATE, P.BAD_NAV)
    return (files.select("payload_id", F.inline(P.reject_counts())).groupBy("reason")
            .agg(F.when(of_element, F.count_distinct("payload_id")).otherwise(F.count("*")).alias("files"),
                 F.sum("elements").alias("elements")))


REJECTS_BY_REASON_SQL = "WITH " + _PAYLOAD_SQL_CTE + """
SELECT file_reason AS reason, count(*) AS files, CAST(0 AS BIGINT) AS elements
FROM reasoned WHERE file_reason IS NOT NULL GROUP BY 1
UNION ALL
SELECT CASE WHEN nav_date IS NULL THEN 'bad_date' ELSE 'bad_nav' END AS reason,
       count(DISTINCT payload_id) AS files, count(*) AS elements
FROM parsed WHERE nav_date IS NULL OR nav IS NULL GROUP BY 1
"""


def read_payload_files(spark: SparkSession, root: str) -> DataFrame:
    """What each landed file's name says: payload or not, kind, scheme code and fetch day."""
    return P.describe_names(read_table(spark, root, "nav_payloads").drop("body")).select(
        "payload_id", "file_name", "is_payload", "kind", "name_code", "name_date")


READ_PAYLOAD_FILES_SQL = """
SELECT payload_id, file_name, ends_with(file_name, '.json') AS is_payload,
       CASE WHEN ends_with(file_name, '.live.json') THEN 'live'
            WHEN ends_with(file_name, '.json') THEN 'history' END AS kind,
       CASE WHEN ends_with(file_name, '.json') THEN
            CASE WHEN regexp_full_match(
                    CASE WHEN strpos(file_name, '_') > 0 THEN split_part(file_name, '_', 1)
                         ELSE left(file_name, length(file_name) - 5) END, '[0-9]+')
                 THEN try_cast(CASE WHEN strpos(file_name, '_') > 0 THEN split_part(file_name, '_', 1)
                                    ELSE left(file_name, length(file_name) - 5) END AS BIGINT) END
       END AS name_code,
       CASE WHEN ends_with(file_name, '.live.json') AND strpos(file_name, '_') > 0
                 AND regexp_full_match(regexp_extract(file_name, '^[^_]*_(.*)\\.live\\.json$', 1), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(try_strptime(regexp_extract(file_name, '^[^_]*_(.*)\\.live\\.json$', 1), '%Y-%m-%d') AS DATE)
       END AS name_date
FROM nav_payloads
"""


def late_landings(spark: SparkSession, root: str) -> DataFrame:
    """Latest-value files that landed one or more days after the fetch day in their name."""
    files = P.describe_names(read_table(spark, root, "nav_payloads").drop("body"))
    well_named = F.col("file_name").rlike(r"^[0-9]+_[0-9]{4}-[0-9]{2}-[0-9]{2}\.live\.json$")
    out = (files.where(well_named & F.col("name_date").isNotNull())
           .select("payload_id", "file_name", "name_date", utc_day("landed_at").alias("landed_on")))
    out = out.withColumn("lag_days", F.datediff("landed_on", "name_date"))
    return out.where(F.col("lag_days") >= 1)


LATE_LANDINGS_SQL = """
SELECT * FROM (
    SELECT payload_id, file_name,
           CAST(try_strptime(regexp_extract(file_name, '^[0-9]+_(.*)\\.live\\.json$', 1), '%Y-%m-%d') AS DATE) AS name_date,
           CAST(landed_at AS DATE) AS landed_on,
           CAST(date_diff('day', CAST(try_strptime(regexp_extract(file_name, '^[0-9]+_(.*)\\.live\\.json$', 1), '%Y-%m-%d') AS DATE),
                          CAST(landed_at AS DATE)) AS INTEGER) AS lag_days
    FROM nav_payloads
    WHERE regexp_full_match(file_name, '[0-9]+_[0-9]{4}-[0-9]{2}-[0-9]{2}\\.live\\.json')
) WHERE name_date IS NOT NULL AND lag_days >= 1
"""


def metadata_changes(spark: SparkSession, root: str) -> DataFrame:
    """Files whose fund house, type, category or name differ from the scheme's previous file.

    Files are ordered per scheme by landing time, then id. The previous
    file is found in two bounded steps, so a scheme with a large share of
    all files is never one task: a lag within each (scheme, landing day),
    and for a day's first file the last file of the scheme's previous
    landing day (a lag over one row per scheme and day), joined on
    (scheme, day).
    """
    files = (P.parse_files(spread(read_table(spark, root, "nav_payloads")))
             .where(F.col("file_reason").isNull())
             .select("scheme_code", "payload_id", "landed_at", *P.META_FIELDS,
                     utc_day("landed_at").alias("day"),
                     F.struct(*P.META_FIELDS).alias("meta")))
    in_day = Window.partitionBy("scheme_code", "day").orderBy("landed_at", "payload_id")
    lagged = files.select("*", F.lag("meta").over(in_day).alias("prev_in_day"))
    day_last = (files.groupBy("scheme_code", "day")
                .agg(F.max_by("meta", F.struct("landed_at", "payload_id")).alias("last_meta")))
    by_day = Window.partitionBy("scheme_code").orderBy("day")
    prev_day = day_last.select("scheme_code", "day", F.lag("last_meta").over(by_day).alias("prev_day_meta"))
    j = lagged.join(prev_day, ["scheme_code", "day"])
    prev = F.coalesce(F.col("prev_in_day"), F.col("prev_day_meta"))
    changed = F.array_compact(F.array(*[
        F.when(~F.col(f).eqNullSafe(prev[f]), F.lit(f)) for f in P.META_FIELDS]))
    return (j.where(prev.isNotNull())
            .select("scheme_code", "payload_id", "landed_at", changed.alias("changed_fields"))
            .where(F.size("changed_fields") > 0))


METADATA_CHANGES_SQL = "WITH " + _PAYLOAD_SQL_CTE + """,
accepted AS (
    SELECT payload_id, landed_at, scheme_code, meta->>'fund_house' AS fund_house,
           meta->>'scheme_type' AS scheme_type, meta->>'scheme_category' AS scheme_category,
           meta->>'scheme_name' AS scheme_name
    FROM reasoned WHERE file_reason IS NULL
),
prev AS (
    SELECT *, lag(fund_house) OVER w AS pf, lag(scheme_type) OVER w AS pt, lag(scheme_category) OVER w AS pc,
           lag(scheme_name) OVER w AS pn, lag(payload_id) OVER w AS pid
    FROM accepted WINDOW w AS (PARTITION BY scheme_code ORDER BY landed_at, payload_id)
),
diff AS (
    SELECT scheme_code, payload_id, landed_at,
           list_filter([CASE WHEN fund_house IS DISTINCT FROM pf THEN 'fund_house' END,
                        CASE WHEN scheme_type IS DISTINCT FROM pt THEN 'scheme_type' END,
                        CASE WHEN scheme_category IS DISTINCT FROM pc THEN 'scheme_category' END,
                        CASE WHEN scheme_name IS DISTINCT FROM pn THEN 'scheme_name' END], lambda x: x IS NOT NULL)
               AS changed_fields
    FROM prev WHERE pid IS NOT NULL
)
SELECT * FROM diff WHERE len(changed_fields) > 0
"""
