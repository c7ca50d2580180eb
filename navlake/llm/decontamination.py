"""Find benchmark items in documents, also with other numbers, names or units.

Each text becomes a template: numbers, names and units turn into typed
placeholders, other words into lower case without punctuation. Windows of
templates are joined by hash. Along one alignment of a document and an item,
every value in an item's placeholder must stand for one value in the document,
as it does when a question was given new numbers but not when texts merely look
alike; windows over conflicting values don't count. A document that holds enough of an item's windows contains the item.
So does one that repeats a long passage of it, or all of a short item, word for word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from navlake.llm.staging import staged
from navlake.llm.words import GOLDEN, WordHasher, in_chunks, windows
from navlake.sources.tables import table_path

UNITS = b"""
mm cm dm m km inch inches foot feet yard yards mile miles mg g kg gram grams kilogram kilograms ounce ounces pound pounds
ton tons ml l liter liters litre litres gallon gallons second seconds minute minutes hour hours day days week weeks month
months year years dollar dollars euro euros cent cents usd eur percent degrees kmh mph
""".split()
NUMBER, NAME, UNIT = 1, 2, 3
FILTER_BITS = 24


class Templates:
    """Window hashes of texts' templates, with the value of each window's first placeholder."""

    def __init__(self, size: int):
        self.size, self.hasher = size, WordHasher()
        self.units = np.sort(self._literals(UNITS))
        self.digit, self.upper, self.mark, self.stop = np.zeros((4, 256), bool)
        self.digit[48:58] = True
        self.upper[65:91] = True
        self.mark[[c for c in range(33, 127) if not chr(c).isalnum()]] = True
        self.stop[list(b".!?:")] = True

    def _literals(self, words: list[bytes]) -> np.ndarray:
        data, starts, ends, _ = self.hasher.spans(words)
        return self.hasher.hashes(data, starts, ends)

    def of(self, chunk: list[bytes], sizes: list[int] | None = None) -> list[np.ndarray]:
        """For every window that lies in one text: hash, text, place, value, has_value, words.

        Windows of templates have mostly literal words, and 0 for ``words``. Those of the words as they are have
        their number of words: each of ``sizes``, or ``size`` and for a shorter text its length.
        """
        data, starts, ends, firsts = self.hasher.spans(chunk)
        text = np.repeat(np.arange(len(chunk)), np.diff(firsts))
        begins = np.ones(len(starts), bool)
        begins[1:] = self.stop[data[ends[:-1] - 1]] | (text[1:] != text[:-1])
        for _ in range(4):
            ends = ends - (self.mark[data[ends - 1]] & (ends - starts > 1))
            starts = starts + (self.mark[data[starts]] & (ends - starts > 1))
        literal = self.hasher.hashes(data, starts, ends)
        capital = self.upper[data[starts]] | ((data[starts] == 0xC3) & (data[starts + 1] < 0x9F))
        shouted = np.bincount(text, capital, len(chunk)) * 2 > np.diff(firsts)
        slot = np.where(capital & ~begins & ~shouted[text], NAME, 0)
        slot[np.isin(literal, self.units)] = UNIT
        slot[self.digit[data[starts]]] = NUMBER

        found = windows(np.where(slot > 0, slot.astype(np.uint64) * np.uint64(GOLDEN), literal), self.size)
        place = np.arange(len(found))
        filled = np.concatenate(([0], np.cumsum(slot > 0)))
        usable = (text[:len(found)] == text[self.size - 1:]) & (2 * (filled[self.size:] - filled[:len(found)]) < self.size)
        place = place[usable]
        parts = [(found[place], place, slot[place] > 0, np.zeros(len(place), np.int64))]
        for size in range(1, self.size + 1) if sizes is None else sizes:
            found = ~windows(literal, size)
            inside = text[:len(found)] == text[size - 1:]
            if sizes is None:
                inside &= np.minimum(np.diff(firsts), self.size)[text[:len(found)]] == size
            place = np.flatnonzero(inside)
            parts.append((found[place], place, np.zeros(len(place), bool), np.full(len(place), size)))
        found, place, has_value, words = map(np.concatenate, zip(*parts))
        return [found, text[place], place - firsts[text[place]], literal[place], has_value, words]


def _windows(df: DataFrame, size: int, name: str, wanted=None, sizes: list[int] | None = None) -> DataFrame:
    """window, ``name`` (the first column of ``df``), place, value and words of the windows of its second column.

    ``wanted`` is a broadcast table over the leading bits of the windows to keep; for ``sizes`` see ``Templates.of``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        templates = Templates(size)
        for batch in batches:
            at = 0
            for chunk in in_chunks(batch.column(1).to_pylist()):
                found, text, place, value, has_value, words = templates.of(chunk, sizes)
                keep = np.flatnonzero(wanted.value[found >> np.uint64(64 - FILTER_BITS)]) if wanted else slice(None)
                yield pa.record_batch([pa.array(found[keep].view(np.int64)), batch.column(0).take(pa.array(text[keep] + at)),
                                       pa.array(place[keep]), pa.array(value[keep].view(np.int64), mask=~has_value[keep]), pa.array(words[keep])],
                                      ["window", name, "place", "value", "words"])
                at += len(chunk)
    return df.mapInArrow(run, f"window long, {name} long, place long, value long, words long")


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, size: int = 5, enough: int = 9, share: float = 0.8) -> DataFrame:
    """(doc_id, item_id, windows, item_windows) of every benchmark item found in a document.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text; other columns
    are ignored. An item is found if ``enough`` of its windows of ``size`` words
    are (9 windows of 5 words are a passage of 13), or ``share`` of them if it is
    shorter; or if ``enough`` windows of its words as they are, or all of a shorter item's, stand in
    their order, whatever their templates say. ``windows`` then counts those. An item of one or two common words is in many
    documents. Null and empty texts hold nothing. Rows that repeat an id count as one text; null ids are ignored.
    """
    spark = docs.sparkSession
    items = staged(_windows(benchmark.select(F.col("item_id").cast("long"), "text"), size, "item_id").dropna(subset=["item_id"]), "item-windows")
    # The filter has a fixed size, whatever the size of the benchmark; what passes by chance finds no partner in the join.
    leading = items.select(F.shiftrightunsigned("window", 64 - FILTER_BITS).alias("bits")).distinct().toPandas()["bits"]
    wanted = np.zeros(1 << FILTER_BITS, bool)
    wanted[leading.to_numpy(np.int64)] = True
    sizes = [r.words for r in items.where("words > 0").select("words").distinct().collect()]
    hits = _windows(docs.select("doc_id", "text"), size, "doc_id", spark.sparkContext.broadcast(wanted), sizes).dropna(subset=["doc_id"])

    both = (hits.withColumnsRenamed({"place": "doc_place", "value": "doc_value"}).join(items, ["window", "words"])
            .groupBy("doc_id", "item_id", "words", (F.col("doc_place") - F.col("place")).alias("offset"))
            .agg(F.collect_set(F.struct("place", "value", "doc_value")).alias("met")))
    values = F.array_distinct(F.transform(F.filter("met", lambda w: w["value"].isNotNull()), lambda w: F.struct(w["value"], w["doc_value"])))
    once = both.withColumn("values", F.transform(values, lambda v: v["value"]))
    conflicts = F.filter(F.array_distinct("values"), lambda v: F.size(F.filter("values", lambda w: w == v)) > 1)
    # A window that starts with a placeholder has its value; all windows over that place fall with it.
    broken = F.transform(F.filter("met", lambda w: F.array_contains("conflicts", w["value"])), lambda w: w["place"])
    kept = F.filter(F.array_distinct(F.transform("met", lambda w: w["place"])),
                    lambda place: ~F.exists("broken", lambda other: (other >= place) & (other < place + size)))
    aligned = once.withColumn("conflicts", conflicts).withColumn("broken", broken).withColumn("places", kept)
    found = aligned.groupBy("doc_id", "item_id", "words").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("windows"), F.max(F.size("places")).alias("in_a_row"))
    totals = items.groupBy("item_id", "words").agg(F.count_distinct("place").alias("item_windows"))
    verbatim = (F.col("words") > 0) & (F.col("in_a_row") >= F.least(F.lit(enough), F.col("item_windows")))
    similar = (F.col("words") == 0) & (F.col("windows") >= F.least(F.lit(enough), F.ceil(F.col("item_windows") * share)))
    return (found.join(totals, ["item_id", "words"]).where(verbatim | similar)
            .groupBy("doc_id", "item_id").agg(F.min(F.struct("words", "windows", "item_windows")).alias("first"))
            .select("doc_id", "item_id", "first.windows", "first.item_windows"))


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item."""
    return benchmark_leaks(spark.read.parquet(table_path(root, "documents")), spark.read.parquet(table_path(root, "benchmark")))
