"""Declared schemas of the stored tables and of the wire formats."""

from pyspark.sql import types as T

SCHEMES = T.StructType([
    T.StructField("scheme_code", T.LongType()),
    T.StructField("scheme_name", T.StringType()),
])

SCHEME_METADATA = T.StructType([
    T.StructField("fund_house", T.StringType()),
    T.StructField("scheme_type", T.StringType()),
    T.StructField("scheme_category", T.StringType()),
    T.StructField("scheme_code", T.LongType()),
    T.StructField("scheme_name", T.StringType()),
])

LOAD_STATUS = T.StructType([
    T.StructField("scheme_code", T.LongType()),
    T.StructField("crawled_historical_data", T.BooleanType()),
])

NAV_HISTORY = T.StructType([
    T.StructField("scheme_code", T.LongType()),
    T.StructField("nav_date", T.DateType()),
    T.StructField("nav", T.DoubleType()),
    T.StructField("kind", T.StringType()),
    T.StructField("fetched_on", T.DateType()),
])

CRAWL_TASKS = T.StructType([
    T.StructField("task_id", T.LongType()),
    T.StructField("enqueued_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

FETCH_ATTEMPTS = T.StructType([
    T.StructField("attempt_id", T.LongType()),
    T.StructField("task_id", T.LongType()),
    T.StructField("scheme_code", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("attempted_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("error", T.StringType()),
    T.StructField("file_name", T.StringType()),
])

NAV_PAYLOADS = T.StructType([
    T.StructField("payload_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

# Rejected input: which stage refused it, the payload it came from, the raw
# text and a reason code.
REJECTS = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("payload_id", T.LongType()),
    T.StructField("scheme_code", T.LongType()),
    T.StructField("raw", T.StringType()),
    T.StructField("reason", T.StringType()),
])

# One HTTP request made for a crawl task.
FETCH_RESULT = T.StructType([
    T.StructField("task_id", T.LongType()),
    T.StructField("scheme_code", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("fetched_on", T.DateType()),
    T.StructField("request_path", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("attempted_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("error", T.StringType()),
])

METADATA_LOADS = T.StructType([
    T.StructField("load_id", T.LongType()),
    T.StructField("scheme_code", T.LongType()),
    T.StructField("loaded_at", T.TimestampType()),
    T.StructField("fund_house", T.StringType()),
    T.StructField("scheme_type", T.StringType()),
    T.StructField("scheme_category", T.StringType()),
    T.StructField("scheme_name", T.StringType()),
])

TABLES = {
    "metadata_loads": METADATA_LOADS,
    "schemes": SCHEMES,
    "scheme_metadata": SCHEME_METADATA,
    "historical_data_status": LOAD_STATUS,
    "nav_history": NAV_HISTORY,
    "crawl_tasks": CRAWL_TASKS,
    "fetch_attempts": FETCH_ATTEMPTS,
    "nav_payloads": NAV_PAYLOADS,
}
