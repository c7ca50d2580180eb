"""Prepare a training corpus from raw documents in five stages.

Language identification drops texts in no language, near-duplicate grouping
keeps one document of each group, decontamination drops documents that hold
benchmark items, mixing takes each source to its target weight (a document may
be taken more than once), and sharding gives every row its shard and slot.

Each stage takes (spark, docs, root) and returns a DataFrame, which is written
and read again before the next; ``root`` is the folder of the source tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from navlake.llm.decontamination import benchmark_leaks
from navlake.llm.language import UNDETERMINED, held_out, identify, train
from navlake.llm.mixing import mixed
from navlake.llm.near_duplicates import near_duplicate_groups
from navlake.llm.sharding import sharded
from navlake.llm.staging import packed, staged, unpacked
from navlake.sources.tables import table_path


# A longer text in which no language gets this probability is in none: encoded data or noise. Labelled
# documents of that length, also those that mix two languages, score 0.49 or more.
LEAST_SCORE, LONGER = 0.45, 100


def identify_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep documents that are in a language."""
    model = train(docs.where(~held_out(F.col("doc_id"))))
    found = identify(packed(docs, "text"), model)
    certain = (F.col("lang_pred") != UNDETERMINED) & ((F.col("score") >= LEAST_SCORE) | (F.length("text") < LONGER))
    return unpacked(found.where(certain) if model else found, docs.columns)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the first document of every group of near duplicates."""
    kept = near_duplicate_groups(docs).where("kept").select(F.col("doc_id").alias("_kept")).distinct()
    return docs.join(kept, F.col("doc_id").eqNullSafe(F.col("_kept")), "left_semi")


def remove_benchmark_items(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep documents that hold no benchmark item. Texts are told apart by their hash, as ids may be missing."""
    texts = docs.select(F.xxhash64("text").alias("doc_id"), "text")
    leaks = benchmark_leaks(texts, spark.read.parquet(table_path(root, "benchmark"))).select(F.col("doc_id").alias("_leak")).distinct()
    return docs.join(leaks, F.xxhash64("text") == F.col("_leak"), "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take every document as often as the mix of sources does."""
    taken = mixed(packed(docs, "doc_id", "text", "source"))
    return unpacked(taken.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), F.col("copies")))), docs.columns)


def assign_shards(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Add the shard and slot of every row."""
    return sharded(docs, 40)


STAGES = [
    ("language identification", identify_language),
    ("near-duplicate removal", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmark_items),
    ("source mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents table."""
    docs = spark.read.parquet(table_path(root, "documents"))
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
