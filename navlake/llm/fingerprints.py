"""Fingerprint texts by consistent weighted sampling.

A text is its words with their counts. For every slot of the fingerprint each
weighted word draws gamma and uniform variates that depend on the word and the slot alone;
they quantise its weight and give it a rank, and the slot keeps the least rank.
Two texts agree in a slot with the probability of their generalised Jaccard
similarity: the sum of the lesser counts over the sum of the greater ones.

To compare each text with the next one, documents are dealt into ranges of ids. The first
document of each range is also sent to the range before it, so texts are
shuffled once and no task needs more than its own range.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from navlake.llm.words import GOLDEN, WordHasher, in_chunks, mix
from navlake.sources.tables import table_path

SLOTS = 64
CHUNK = 1 << 20
PART = 1 << 14
WORD_BITS = 44  # of a word's hash; the bits above hold its text's place in the chunk


class Sampler:
    """Ranks of weighted words by consistent weighted sampling.

    Gamma variates come from tables of quantiles in single precision, so that all
    machines draw the same ones: one table with even steps, and one of logarithms
    whose steps shrink towards zero, where the least ranks come from.
    """

    def __init__(self):
        grid = np.geomspace(1e-6, 60, 1 << 20)
        share = -np.expm1(-grid) - grid * np.exp(-grid)  # of a gamma variate of shape 2 below each point
        self.steps = np.interp((np.arange(1 << 16) + 0.5) / (1 << 16), share, grid).astype(np.float32).astype(np.float64)
        octave, place = np.divmod(np.arange((1 << 16) + 1), 1 << 11)
        shares = np.ldexp(1 + (place + 0.5) / (1 << 11), octave - 32)
        self.logs = np.log(np.interp(np.minimum(shares, 1 - 2.0 ** -13), share, grid)).astype(np.float32).astype(np.float64)

    def ranks(self, words: np.ndarray, logs: np.ndarray, slot: int) -> np.ndarray:
        """The logarithm of each word's rank in a slot, given the logarithm of its weight."""
        draws = mix(words + np.uint64((slot + 1) * GOLDEN % (1 << 64)))
        quarters = draws.view(np.uint16).reshape(-1, 4)
        step, shift = self.steps[quarters[:, 0]], quarters[:, 1] * (1.0 / (1 << 16))
        share = (draws.view(np.uint32)[1::2] | np.uint32(1)).astype(np.float32)
        level = np.floor(logs / step + shift)
        return self.logs[(share.view(np.uint32) >> np.uint32(12)) - np.uint32(127 << 11)] - step * (level - shift + 1)


def signatures(texts: list[str | None]) -> np.ndarray:
    """One row of SLOTS 16-bit numbers for each text; zeros for a text without words."""
    hasher, sampler, rows = WordHasher(), Sampler(), []
    for chunk in in_chunks(texts, CHUNK):
        data, starts, ends, firsts = hasher.spans(chunk)
        text, words = np.repeat(np.arange(len(chunk), dtype=np.uint64), np.diff(firsts)), hasher.hashes(data, starts, ends)
        words = np.sort(text << np.uint64(WORD_BITS) | words >> np.uint64(64 - WORD_BITS))
        new = np.flatnonzero(np.diff(words, prepend=~words[:1]))
        counts, text = np.diff(np.append(new, len(words))), words[new] >> np.uint64(WORD_BITS)
        words = words[new] & np.uint64((1 << WORD_BITS) - 1)
        # Most words are in many texts: each distinct pair of word and count draws once.
        _, first, pair = np.unique(words + mix(counts.astype(np.uint64)), return_index=True, return_inverse=True)
        words, logs = words[first], np.log(counts[first]).astype(np.float32).astype(np.float64)
        filled, begins = np.unique(text.astype(np.int64), return_index=True)
        found = np.zeros((len(chunk), SLOTS), np.uint16)
        for slot in range(SLOTS if len(filled) else 0):
            ranks = np.concatenate([sampler.ranks(words[at:at + PART], logs[at:at + PART], slot) for at in range(0, len(words), PART)])
            # A rank names its word and level.
            found[filled, slot] = mix(np.minimum.reduceat(ranks[pair], begins).view(np.uint64)) >> np.uint64(48)
        rows.append(found)
    return np.concatenate(rows) if rows else np.zeros((0, SLOTS), np.uint16)


def likeness(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """The share of agreeing slots of fingerprints, row by row: an estimate of generalised Jaccard similarity."""
    return (one == other).mean(-1)


def edited(text: str, following: str) -> str:
    """``text`` with its second half replaced by as much of the start of ``following``, or all of it."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple[int, str, str]]]:
    """(doc_id, text, following text) of the sorted rows' own documents, in lists of about a chunk."""
    rows, size, last = [], 0, None
    for batch in batches:
        for doc_id, text, borrowed in zip(*(batch.column(k) for k in range(3))):
            text = text.as_py() or ""
            if last is not None:
                rows.append((*last, text))
                size += len(text)
                if size >= CHUNK:
                    yield rows
                    rows, size = [], 0
            last = None if borrowed.as_py() else (doc_id.as_py(), text)
            if last is None:
                break
    if rows:
        yield rows


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in _pairs(batches):
        ids, texts, following = zip(*rows)
        changed = [edited(a, b) for a, b in zip(texts, following)]
        # Each text but the last is followed by the next row's text.
        own = signatures([*texts, following[-1]])
        other = signatures(changed)
        yield pa.record_batch([
            pa.array(ids, pa.int64()), pa.array(map(len, texts), pa.int64()),
            pa.array([hashlib.sha256(t.encode("utf-8", "replace")).hexdigest() for t in changed]),
            pa.array([s.tobytes().hex() for s in own[:-1]]), pa.array([s.tobytes().hex() for s in other]),
            pa.array(likeness(own[:-1], other)), pa.array(likeness(own[:-1], own[1:]))],
            ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])


def with_following(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) in ranges of ids, one per partition, sorted, each with the row that follows it.

    That last row is ``borrowed`` from the next range (from the first one after the last).
    """
    spark = docs.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = [k / ranges for k in range(1, ranges)]
    bounds = sorted(set(docs.select(F.percentile_approx("doc_id", shares, max(10000, 10 * ranges))).first()[0] or [])) if shares else []
    at = F.size(F.filter(F.lit(bounds), lambda b: b <= F.col("doc_id"))) if bounds else F.lit(0)
    heads = sorted(docs.groupBy(at.alias("range")).agg(F.min(F.struct("doc_id")).alias("first")).collect())
    before = [(r["first"]["doc_id"], heads[k - 1]["range"]) for k, r in enumerate(heads)]
    lent = F.broadcast(spark.createDataFrame(before, "first long, lender int"))  # one row per range
    places = F.array_compact(F.array(F.struct(at.alias("range"), F.lit(False).alias("borrowed")),
                                     F.when(F.col("lender").isNotNull(), F.struct(F.col("lender").alias("range"), F.lit(True).alias("borrowed")))))
    return (docs.join(lent, F.col("doc_id").eqNullSafe(F.col("first")), "left")
            .select("doc_id", "text", F.inline(places))
            .repartitionById(ranges, "range")
            .sortWithinPartitions("borrowed", F.col("doc_id").asc_nulls_first(), "text"))


def fingerprinted(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text of ``docs`` (doc_id, text) and of its edited text, and how alike they are.

    In the edited text the next document by id has taken the place of the second half. A null
    text is an empty one; texts without words are alike and unlike all others.
    Rows with equal ids follow each other by text, and rows without an id come
    first; a single document follows itself. Other columns are ignored.
    """
    return with_following(docs.select("doc_id", "text")).select("doc_id", "text", "borrowed").mapInArrow(
        _compared, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """The fingerprint of every document, and its likeness to its edited text and to the next document."""
    return fingerprinted(spark.read.parquet(table_path(root, "documents")))
