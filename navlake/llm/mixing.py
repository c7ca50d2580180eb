"""Mix sources to target weights by weighted sampling without replacement.

A source whose target is r times its size gives floor(r) complete epochs; the
rest of its target is drawn by Efraimidis and Spirakis: each document's key is
an exponential variate divided by its quality weight, and the documents with
the smallest keys are taken until their words fill what is left.

The running sum of words in key order is computed in two levels: keys fall
into bins, bins get their sums from an aggregate, and rows are only ordered
within a bin. The number of bins grows with the square root of the rows, so
neither a bin nor the table of bins becomes large, even for a source that holds
most of the rows. Keys of low quality are larger; bins are spaced so that rows of
any one quality still spread over them.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from navlake.llm.words import WORD_PATTERN
from navlake.sources.tables import table_path


def text_quality(text: Column) -> Column:
    """The share of letters among a text's characters, 0.05 at least."""
    letters = F.length(F.regexp_replace(text, r"\P{L}+", ""))
    return F.greatest(F.lit(0.05), F.coalesce(letters / F.greatest(F.length(text), F.lit(1)), F.lit(0.0)))


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Add target to ``sizes`` (source, source_size): ``share`` of all words by weight.

    Weights repeat over the sources in code-point order, null last. No target
    exceeds ``most`` times its source's size; what is above is shared among
    the others by weight. Sources ordered by size per weight reach that limit
    first, so running sums in this order give the level of all the others.
    """
    by_name = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    sizes = (sizes.withColumn("_weight", F.get(F.array(*map(F.lit, map(float, weights))), (by_name - 1) % len(weights)))
             .withColumn("_cap", F.col("source_size") * most))
    order = Window.orderBy(F.col("_cap") / F.col("_weight"), F.col("source").asc_nulls_last())
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    later = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) * share - F.coalesce(F.sum("_cap").over(earlier), F.lit(0.0))
    sizes = sizes.withColumn("_level", left / F.sum("_weight").over(later))
    free = F.when(F.col("_level") * F.col("_weight") < F.col("_cap"), F.col("_level"))
    return (sizes.withColumn("_free", F.max(free).over(everything))
            .withColumn("target", F.least("_cap", F.coalesce(F.col("_free") * F.col("_weight"), F.col("_cap"))))
            .drop("_weight", "_cap", "_level", "_free"))


def keyed(docs: DataFrame, seed: int, bins: int) -> DataFrame:
    """``docs`` (doc_id, text and any others) with the _key that orders the draw, and the _bin it falls into.

    Bins rise with keys. For exponential keys of any quality from 0.05 to 1, a
    bin is expected to hold four times the average at most.
    """
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11) + 0.5) / float(1 << 53)
    return (docs.withColumn("_key", -F.log(uniform) / text_quality(F.col("text")))
            .withColumn("_bin", F.floor((1 - 4 / (F.col("_key") + 4)) * bins)))


def mixed(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0,
          seed: int = 1) -> DataFrame:
    """``docs`` (doc_id, text, source and any others) with size, source_size, target and copies.

    ``size`` is the number of words, ``copies`` how often the mix takes the
    document. A null text has no words; a null source is a source. Texts
    without words cost nothing and follow their source's epochs and draw.
    Repeated rows have equal keys and are drawn one after the other. Columns
    with the added names are replaced.
    """
    sized = (docs.drop("size", "source_size", "target", "copies")
             .withColumn("size", F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast("long")))
    docs = keyed(sized, seed, bins=isqrt(docs.count()) + 1)
    filled = docs.groupBy("source", "_bin").agg(F.sum("size").alias("_words"))
    targets = source_targets(filled.groupBy("source").agg(F.sum("_words").alias("source_size")), weights, share, most)
    ahead = Window.partitionBy("source").orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    starts = (filled.withColumn("_start", F.coalesce(F.sum("_words").over(ahead), F.lit(0))).drop("_words")
              .withColumnsRenamed({"source": "_source", "_bin": "_of_bin"}))
    starts = starts.join(targets, F.col("_source").eqNullSafe(F.col("source"))).drop("source")

    in_bin = Window.partitionBy("source", "_bin").orderBy("_key", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    docs = (docs.withColumn("_before", F.coalesce(F.sum("size").over(in_bin), F.lit(0)))
            .join(starts, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_bin") == F.col("_of_bin"))))
    epochs = F.coalesce(F.floor(F.col("target") / F.nullif("source_size", F.lit(0))), F.lit(0))
    rest = F.col("target") - epochs * F.col("source_size")
    drawn = (rest > 0) & (F.col("_start") + F.col("_before") + F.col("size") / 2 <= rest)
    return (docs.withColumn("copies", (epochs + drawn.cast("int")).cast("int"))
            .drop("_key", "_bin", "_before", "_start", "_source", "_of_bin"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words the mix of all sources takes from every document."""
    docs = spark.read.parquet(table_path(root, "documents")).select("doc_id", "text", "source")
    return mixed(docs).select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
