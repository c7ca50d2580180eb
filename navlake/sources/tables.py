"""Read the stored fund tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from navlake.schemas import TABLES
from navlake.versions import newest, read_parts


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one table and project it onto its declared columns and types.

    Only the declared columns are selected, so the scan's ReadSchema is
    pruned further by whatever the caller uses; casts are no-ops when the
    files already carry the declared types. Of a table stored in versions the newest is read.
    """
    schema, path = TABLES[name], table_path(root, name)
    version = newest(spark, path)
    df = read_parts(spark, path, version) if version else spark.read.parquet(path)
    stored = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for f in schema.fields:
        if isinstance(f.dataType, T.TimestampType) and isinstance(stored.get(f.name), T.TimestampNTZType):
            cols.append(utc_instant(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
    return df.select(cols)


def read_if_stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet folder that may not exist yet; only a missing path reads as empty."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def utc_instant(wall_clock: Column) -> Column:
    """A time-zone-free timestamp, read as a UTC wall clock, as an instant.

    Independent of the session time zone (a plain cast would read the wall
    clock in the session's zone).
    """
    text = F.date_format(wall_clock, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    return F.to_timestamp(F.concat(text, F.lit(" +0000")), "yyyy-MM-dd HH:mm:ss.SSSSSS Z")
