"""navlake: fund NAV collection and analytics on Apache Spark.

The package loads the daily net asset value (NAV) of investment-fund schemes,
keeps a deduplicated NAV table, and answers return and data-quality questions
with DataFrames, Spark SQL and Structured Streaming.

Layout:
    sources/    readers: stored tables, landed payloads, CSV, queue messages, HTTP fetch
    functions/  column expressions (dates, numbers, names, returns)
    operators/  DataFrame -> DataFrame building blocks (resolution, as-of, series, quality)
    sinks/      writers: bucketed Parquet tables, CSV, table registration
    plans/      end-to-end jobs taking (spark, root, ...) and returning a DataFrame
    streaming/  incremental jobs on Structured Streaming
"""

__version__ = "0.1.0"
