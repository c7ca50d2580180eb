"""Intermediate tables in the shared work folder, so that lost executors cost no recomputation; objects for all tasks."""

from __future__ import annotations

import pickle
from functools import cached_property

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from navlake.session import fresh_folder


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared work folder and read it back."""
    spark = df.sparkSession
    path = fresh_folder(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def packed(rows: DataFrame, *needed: str) -> DataFrame:
    """The ``needed`` columns, and all others in one struct, whose names can't clash with new columns."""
    others = [c for c in rows.columns if c not in needed]
    return rows.select(*needed, F.struct(*others, F.lit(0).alias("_")).alias("_others"))


def unpacked(rows: DataFrame, columns: list[str], *added: str) -> DataFrame:
    """The original ``columns`` of packed rows, and the ``added`` ones."""
    inner = set(rows.schema["_others"].dataType.names)
    return rows.select(*(F.col(f"_others.`{c}`").alias(c) if c in inner else F.col(c) for c in columns), *added)


class Shared:
    """An object broadcast with its class, as Spark's own broadcast variables need the class installed on the workers."""

    def __init__(self, spark: SparkSession, value: object):
        self.data = spark.sparkContext.broadcast(cloudpickle.dumps(value))

    @cached_property
    def value(self):
        return pickle.loads(self.data.value)
