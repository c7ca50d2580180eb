"""Group near-duplicate documents with SuperMinHash signatures.

1. Each text becomes its set of distinct word shingles and a SuperMinHash
   signature. Texts with equal sets form one class and are compared once.
2. Signatures are cut into bands; classes that share a band meet in a bucket.
   Each is compared with the bucket's least class (its centre) on full sets.
   That takes as many comparisons as there are members, however large the bucket.
3. Classes around one centre that are still apart are compared in blocks:
   signatures first, full sets where they allow a link, and only until both are
   in one group. Members that the centre already joined aren't compared with each other.
4. Links become groups through connected components.

With 16 bands of 4 slots, two sets at a similarity of 0.85 miss every common
bucket with a probability of 1e-5, and less the more alike they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from navlake.llm.components import connected_components
from navlake.llm.staging import staged
from navlake.llm.words import GOLDEN, mix, shingle_sets
from navlake.sources.tables import table_path

SLOTS, ROWS = 64, 4
# Sets this far below the wanted similarity in agreeing slots (over six standard
# deviations at 0.8 and more) are not worth an exact comparison.
SLACK = 18
BLOCK_SHINGLES = 1_000_000
# Classes around one centre are dealt into parts of about this many for joins with what is known of the centre.
PART_CLASSES = 256


def super_minhash(shingles: np.ndarray, slots: int = SLOTS) -> np.ndarray:
    """The SuperMinHash signature of a non-empty set of shingle hashes.

    Each element visits the slots in an order of its own; its visit number j
    plus a random fraction is its rank in that slot, and each slot keeps its
    least rank. All elements make visit j together, so the loop ends as soon as
    every slot holds a rank that no later visit can beat.
    """
    signature = np.full(slots, np.iinfo(np.uint64).max, np.uint64)
    rows, order, first = np.arange(len(shingles)), None, None
    for j in range(slots):
        draw = mix(shingles + np.uint64((j + 1) * GOLDEN % (1 << 64)))
        pick = j + ((draw & np.uint64(0xFFFFFFFF)) * np.uint64(slots - j) >> np.uint64(32)).astype(np.int64)
        if j == 0:
            slot = first = pick
        else:
            if order is None:
                order = np.tile(np.arange(slots, dtype=np.uint8), (len(shingles), 1))
                order[rows, first] = 0
            slot = order[rows, pick]
            order[rows, pick] = order[rows, j]
        np.minimum.at(signature, slot, (draw >> np.uint64(32)) | np.uint64(j << 32))
        if int(signature.max()) >> 32 <= j:
            break
    return signature


def band_keys(signature: np.ndarray, rows: int = ROWS) -> np.ndarray:
    """One hash for each band of ``rows`` slots, different for equal slots in different bands."""
    bands = signature.reshape(-1, rows)
    keys = np.arange(len(bands), dtype=np.uint64)
    for k in range(rows):
        keys = mix(keys * np.uint64(GOLDEN) + bands[:, k])
    return keys.view(np.int64)


def _signatures(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, keys, bands = [], [], []
            for shingles in shingle_sets(batch.column(1).to_pylist(), size):
                counts.append(len(shingles))
                keys.append(xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None)
                bands.append(band_keys(super_minhash(shingles)) if len(shingles) else None)
            yield pa.record_batch([batch.column(0), pa.array(counts, pa.int64()), pa.array(keys, pa.binary()),
                                   pa.array(bands, pa.list_(pa.int64()))],
                                  ["doc_id", "n_shingles", "class", "bands"])
    return run


def _sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, shingles in enumerate(shingle_sets(batch.column(1).to_pylist(), size)):
                if xxhash.xxh3_128_digest(shingles.tobytes()) != batch.column(0)[k].as_py():
                    continue  # another text under the same doc_id
                signature = super_minhash(shingles).astype(np.uint8).tobytes()
                yield pa.record_batch([batch.column(0).slice(k, 1), pa.array([shingles.tobytes()], pa.binary()),
                                       pa.array([signature], pa.binary())], ["class", "shingles", "slots"])
    return run


def _overlap(one: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    """How many elements of ``one`` (sorted, not empty) each of the other sets holds."""
    joined = np.concatenate(others)
    at = np.minimum(np.searchsorted(one, joined), len(one) - 1)
    return np.add.reduceat((one[at] == joined).astype(np.int64), np.cumsum([0, *map(len, others)])[:-1])


def _linked(one: np.ndarray, others: list[np.ndarray], percent: int) -> np.ndarray:
    shared = _overlap(one, others)
    return 100 * shared >= percent * (len(one) + np.array([len(o) for o in others]) - shared)


def _with_centre(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members, centres = (batch.column(batch.schema.get_field_index(c)) for c in ("shingles", "centre_shingles"))
            near = [bool(_linked(np.frombuffer(a.as_py(), np.uint64), [np.frombuffer(b.as_py(), np.uint64)], percent)[0])
                    for a, b in zip(members, centres)]
            yield pa.record_batch([batch.column("class"), batch.column("centre"), pa.array(near, pa.bool_())],
                                  ["class", "centre", "near"])
    return run


def _between_blocks(percent: int):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        """Links between the two sides of one block pair that join groups not joined before."""
        sets = [np.frombuffer(s, np.uint64) for s in rows["shingles"]]
        sizes = np.array([len(s) for s in sets])
        slots = np.frombuffer(b"".join(rows["slots"]), np.uint8).reshape(len(rows), SLOTS)
        group = pd.factorize(rows["group"])[0]
        right = np.flatnonzero(rows["side"].to_numpy() != 0)
        links = []
        for i in np.flatnonzero(rows["side"].to_numpy() != 1):
            others = right[(group[right] != group[i]) & (100 * np.minimum(sizes[right], sizes[i]) >= percent * np.maximum(sizes[right], sizes[i]))]
            agree = (slots[others] == slots[i]).sum(1)
            others = others[agree * 100 >= percent * SLOTS - 100 * SLACK]
            while len(others):
                some, others = others[:256], others[256:]
                for j in some[_linked(sets[i], [sets[k] for k in some], percent)]:
                    if group[j] != group[i]:
                        links.append((rows["class"].iat[i], rows["class"].iat[j]))
                        group[group == group[j]] = group[i]
                others = others[group[others] != group[i]]
        return pd.DataFrame(links, columns=["a", "b"])
    return run


def _apart(pairs: DataFrame, groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between classes around one centre that are in different groups so far.

    ``pairs`` says in how many parts each centre's classes lie. Around each centre, members in its
    own group and the others are dealt into
    blocks of bounded size. Blocks of the others meet each other and those of the centre's group.
    """
    every_part = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")
    # A centre is a member of all its buckets, so its own row has the largest number of parts.
    own = (pairs.where("class = centre").join(groups, F.col("centre") == F.col("node"))
           .select("centre", F.col("component").alias("centre_group"), every_part))
    members = (pairs.withColumn("part", F.expr("pmod(xxhash64(class), parts)"))
               .join(groups.select(F.col("node").alias("class"), F.col("component").alias("group")), "class")
               .join(own, ["centre", "part"]).withColumn("loose", F.col("group") != F.col("centre_group"))
               .join(sets.select("class", F.expr("length(shingles) div 8").alias("size")), "class"))
    blocks = (members.groupBy("centre")
              .agg(F.max("parts").alias("parts"),
                   *(F.ceil(F.coalesce(F.sum(F.when(c, F.col("size"))), F.lit(0)) / BLOCK_SHINGLES).alias(n)
                     for n, c in (("loose_blocks", F.col("loose")), ("tied_blocks", ~F.col("loose")))))
              .where("loose_blocks > 0").select("centre", "loose_blocks", "tied_blocks", every_part))
    # A block pair is (low, high): low is always a loose block; tied blocks are numbered after the loose ones.
    meets = F.expr("""
        transform(sequence(0, loose_blocks - 1), k -> IF(loose, struct(least(k, block) AS low, greatest(k, block) AS high),
                                                                struct(k AS low, block AS high)))""")
    beyond = F.expr("""
        IF(loose AND tied_blocks > 0, transform(sequence(loose_blocks, loose_blocks + tied_blocks - 1),
                                                k -> struct(block AS low, k AS high)), array())""")
    dealt = (members.join(blocks, ["centre", "part"])
             .withColumn("block", F.expr("IF(loose, pmod(xxhash64(class), loose_blocks), loose_blocks + pmod(xxhash64(class), tied_blocks))"))
             .withColumn("meet", F.explode(F.concat(meets, beyond)))
             .select("class", "group", "centre", "meet.low", "meet.high",
                     F.expr("IF(meet.low = meet.high, 2, IF(block = meet.low, 0, 1))").alias("side")))
    return (dealt.join(sets, "class").groupBy("centre", "low", "high")
            .applyInPandas(_between_blocks(percent), "a binary, b binary"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): n_shingles, component_id and kept.

    Two documents are linked when their shingle sets' intersection holds at
    least ``percent`` hundredths of their union. ``component_id`` is the
    smallest doc_id that a chain of links reaches; ``kept`` marks that document.

    A null text, or one without words, has no shingles and is its own group.
    A text with fewer words than a shingle is one shingle as a whole. Rows that
    repeat a doc_id are one document where they are kept. Texts that only occur
    without a doc_id link with equal texts alone, and have no component_id.
    Other columns are ignored.
    """
    texts = docs.select("doc_id", "text")
    facts = staged(texts.mapInArrow(_signatures(shingle_words),
                                    "doc_id long, n_shingles long, class binary, bands array<long>"), "signatures")
    classes = facts.where("class IS NOT NULL").groupBy("class").agg(F.min("doc_id").alias("least_id"), F.first("bands").alias("bands"))
    in_bands = classes.select("class", F.explode("bands").alias("band"))
    buckets = in_bands.groupBy("band").agg(F.min("class").alias("centre"), F.count("*").alias("members")).where("members > 1")
    pairs = staged(in_bands.join(buckets, "band").groupBy("class", "centre")
                   .agg(F.max(F.expr(f"members div {PART_CLASSES} + 1")).alias("parts")), "pairs")

    wanted = pairs.select("class").distinct().join(classes.select("class", F.col("least_id").alias("doc_id")), "class")
    sets = staged(texts.join(wanted, "doc_id").select("class", "text")
                  .mapInArrow(_sets(shingle_words), "class binary, shingles binary, slots binary")
                  .dropDuplicates(["class"]), "shingle-sets")
    centres = sets.select(F.col("class").alias("centre"), F.col("shingles").alias("centre_shingles"))
    compared = staged(pairs.drop("parts").join(sets.select("class", "shingles"), "class").join(centres, "centre")
                      .mapInArrow(_with_centre(percent), "class binary, centre binary, near boolean"), "compared")
    links = compared.where("near").select(F.col("class").alias("a"), F.col("centre").alias("b"))
    alone = pairs.select(F.col("class").alias("a"), F.col("class").alias("b"))
    groups = connected_components(links.union(alone))
    links = groups.select(F.col("node").alias("a"), F.col("component").alias("b")).union(_apart(pairs, groups, sets, percent))
    groups = connected_components(links)

    grouped = classes.join(groups, classes["class"] == groups["node"], "left")
    grouped = grouped.select("class", "least_id", F.coalesce("component", "class").alias("component"))
    least = grouped.groupBy("component").agg(F.min("least_id").alias("component_id"))
    named = grouped.join(least, "component").select("class", "component_id")
    component = F.when(F.col("class").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return (facts.join(named, "class", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their five-word shingles."""
    return near_duplicate_groups(spark.read.parquet(table_path(root, "documents")), percent=85)
