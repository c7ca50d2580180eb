"""Headered CSV with standard quoting, written and read back without loss."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from navlake.versions import LOADS, new_load, newest, part_paths, publish

# Writer settings: quote where needed, double embedded quotes, keep
# surrounding spaces, and tell an empty text ("") from a missing one (no field).
_WRITE = {
    "header": "true", "quote": '"', "escape": '"', "quoteAll": "false",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "emptyValue": '""', "nullValue": "", "encoding": "UTF-8", "lineSep": "\n",
}
_READ = {
    "header": "true", "quote": '"', "escape": '"', "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    # an unquoted empty field is a missing value; "" is an empty text, so no
    # text may stand for null on read (a NUL character never occurs in names)
    "emptyValue": "", "nullValue": "\u0000", "encoding": "UTF-8", "mode": "FAILFAST",
}


def write_csv_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``df`` as comma-delimited text with a header line and standard quoting."""
    df.write.mode(mode).options(**_WRITE).csv(path)


def replace_csv_table(df: DataFrame, path: str) -> None:
    """Store ``df`` as the whole new content of the CSV table at ``path``; until it is complete, the old content stays."""
    spark, load = df.sparkSession, new_load()
    before = newest(spark, path)
    write_csv_table(df, f"{path}/{LOADS}/{load}", mode="error")
    publish(spark, path, before, {"": load})


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read headered CSV and bind columns by header name, then cast to ``schema``.

    Every field is first read as text, so a file whose columns come in a
    different order still lands in the right columns. Of a table stored in versions the newest is read.
    """
    version = newest(spark, path)
    raw = spark.read.options(**_READ).csv(part_paths(path, version) if version else path)
    return raw.select([F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields])
