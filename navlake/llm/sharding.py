"""Shuffle documents into shards reproducibly, with a computable place for every row.

Rows are numbered in doc_id order. A keyed Feistel network permutes the
numbers; numbers that leave the table's range are permuted again until they
return (cycle walking). Row ``n`` then stands at ``p = permuted(n)``: shard
``p mod shards``, slot ``p div shards``. Shard sizes differ by one row at most,
and a reader can compute the place of any row number, or the row number of any place.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from navlake.llm.staging import packed, staged, unpacked
from navlake.llm.words import GOLDEN, mix
from navlake.sources.tables import table_path

ROUNDS = 6
PARTITION_BITS = 33  # monotonically_increasing_id keeps the row's place in its partition in the lower 33 bits


class Permutation:
    """A keyed permutation of the numbers 0 to ``count`` - 1, and its inverse."""

    def __init__(self, count: int, seed: int):
        self.count, self.seed = count, seed
        self.half = np.uint64(max(1, ((count - 1).bit_length() + 1) // 2))
        self.low = np.uint64((1 << int(self.half)) - 1)

    def _scrambled(self, half: np.ndarray, turn: int) -> np.ndarray:
        key = np.uint64((self.seed * ROUNDS + turn + 1) * GOLDEN % (1 << 64))
        return mix(half + key) & self.low

    def _forward(self, x: np.ndarray) -> np.ndarray:
        left, right = x >> self.half, x & self.low
        for turn in range(ROUNDS):
            left, right = right, left ^ self._scrambled(right, turn)
        return left << self.half | right

    def _backward(self, x: np.ndarray) -> np.ndarray:
        left, right = x >> self.half, x & self.low
        for turn in reversed(range(ROUNDS)):
            left, right = right ^ self._scrambled(left, turn), left
        return left << self.half | right

    def _walk(self, step, numbers: np.ndarray) -> np.ndarray:
        out = step(np.asarray(numbers, np.uint64))
        while (outside := out >= self.count).any():
            out[outside] = step(out[outside])
        return out.astype(np.int64)

    def place(self, row_number: np.ndarray) -> np.ndarray:
        return self._walk(self._forward, row_number)

    def row_number(self, place: np.ndarray) -> np.ndarray:
        return self._walk(self._backward, place)


def numbered(rows: DataFrame) -> DataFrame:
    """``rows`` with row_number, from 0 in doc_id order (nulls first; equal ids by the hash of the whole row)."""
    order = ["doc_id", F.xxhash64(*rows.columns)]
    kept = staged(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                  .withColumn("_at", F.monotonically_increasing_id()), "sorted-rows")
    part = F.shiftright("_at", PARTITION_BITS)
    ahead = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (kept.groupBy(part.alias("_part")).agg(F.count("*").alias("_rows"))
             .select("_part", F.coalesce(F.sum("_rows").over(ahead), F.lit(0)).alias("_before")))
    number = F.col("_before") + F.col("_at").bitwiseAND((1 << PARTITION_BITS) - 1)
    return (kept.withColumn("_part", part).join(parts, "_part")
            .withColumn("row_number", number).drop("_part", "_at", "_before"))


def sharded(rows: DataFrame, shards: int, seed: int = 1) -> DataFrame:
    """``rows`` (doc_id and any others) with shard (int) and slot (long).

    Every row has a place, rows with null or repeated ids and repeated rows
    included; which of two identical rows comes first makes no difference.
    An empty table stays empty. Columns named shard or slot are replaced; all others stay.
    """
    rows = rows.drop("shard", "slot")
    columns, rows = rows.columns, numbered(packed(rows, "doc_id"))
    count = rows.count()

    @F.pandas_udf("long")
    def place(number: pd.Series) -> pd.Series:
        return pd.Series(Permutation(count, seed).place(number.to_numpy()))

    placed = (rows.withColumn("_place", place("row_number"))
              .withColumn("shard", F.expr(f"CAST(_place % {shards} AS INT)")).withColumn("slot", F.expr(f"_place div {shards}")))
    return unpacked(placed, columns, "shard", "slot")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """The shard and slot of every document among 40 shards with equal row counts."""
    text = F.coalesce("text", F.lit(""))
    facts = spark.read.parquet(table_path(root, "documents")).select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return sharded(facts, 40).select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                                     F.lit(None).cast("int").alias("grown_shard"))
