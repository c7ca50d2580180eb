"""Identify the language of texts with a sparse linear model of character n-grams.

A multinomial logistic regression on TF-IDF weighted n-grams of one to three
characters, trained with the follow-the-regularised-leader rule and elastic-net
penalties; a temperature fitted on part of the sample calibrates its
probabilities. Document frequencies come from all labelled training documents,
the weights from a bounded sample of them, and predictions read whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from navlake.llm.staging import Shared
from navlake.sources.tables import table_path

FEATURES = 1 << 16
ORDERS = (1, 2, 3)
CHUNK = 1 << 19
UNDETERMINED = "und"


class NGrams:
    """Turns texts into hashed character n-grams; anything but a letter separates words."""

    def __init__(self):
        self.letter = np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)

    def chunks(self, texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For runs of texts: hashed n-grams [orders, positions], where each text starts (plus the end), letters per text.

        Positions where an n-gram would reach beyond its text hold FEATURES.
        """
        at = 0
        while at < len(texts):
            some, size = [], 0
            while at < len(texts) and (not some or size + len(texts[at] or "") < CHUNK):
                some.append((texts[at] or "").lower())
                size += len(some[-1]) + 1
                at += 1
            codes = np.frombuffer(" ".join(some + [""]).encode("utf-32-le", "replace"), np.uint32)
            letters = self.letter[codes]
            begins = np.cumsum([0, *(len(t) + 1 for t in some)])
            kept = letters.copy()
            kept[1:] |= letters[:-1]
            sums = np.concatenate(([0], np.cumsum(kept)))
            counts = np.diff(np.concatenate(([0], np.cumsum(letters)))[begins])
            yield self._hashed(np.where(letters, codes, 32)[kept], sums[begins]), sums[begins], counts

    @staticmethod
    def _hashed(codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        out = np.full((len(ORDERS), len(codes)), FEATURES, np.int32)
        value = np.zeros(len(codes), np.uint32)
        for k, n in enumerate(ORDERS):
            value = value[:len(codes) - n + 1] * np.uint32(0x01000193) + codes[n - 1:] + np.uint32(n)
            mixed = (value ^ (value >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
            out[k, :len(mixed)] = mixed >> np.uint32(16)
            for back in range(1, n):
                out[k, np.maximum(starts[1:] - back, starts[:-1])[starts[1:] > starts[:-1]]] = FEATURES
        return out


class LanguageModel:
    """Weights by n-gram and language, and the temperature of the probabilities."""

    def __init__(self, languages: list[str], weights: np.ndarray, bias: np.ndarray, temperature: float):
        self.languages, self.bias, self.temperature, self.ngrams = languages, bias, temperature, NGrams()
        self.weights = np.vstack([weights, np.zeros((1, len(languages)))])

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        names, scores = [], []
        for grams, starts, letters in self.ngrams.chunks(texts):
            sums = sum(np.add.reduceat(np.vstack([self.weights[g], self.weights[-1:]]), starts[:-1]) for g in grams)
            counts = np.add.reduceat(np.append((grams < FEATURES).sum(0), 0), starts[:-1])
            logits = (sums / np.maximum(counts, 1)[:, None] + self.bias) / self.temperature
            odds = np.exp(logits - logits.max(1, keepdims=True))
            best = odds.argmax(1)
            names += [self.languages[b] if n else UNDETERMINED for b, n in zip(best, letters)]
            scores += [float(s) if n else 0.0 for s, n in zip(odds.max(1) / odds.sum(1), letters)]
        return names, scores


def fit_regression(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, classes: int, epochs: int = 4,
                   alpha: float = 1.0, beta: float = 0.1, l1: float = 1e-3, l2: float = 1e-3) -> tuple[np.ndarray, np.ndarray]:
    """Multinomial logistic regression on sparse rows (feature numbers, values) by FTRL-proximal updates."""
    pull, squares = np.zeros((2, FEATURES + 1, classes))

    def weights(at):
        z = pull[at]
        return np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / ((beta + np.sqrt(squares[at])) / alpha + l2))

    for epoch in range(epochs):
        for k in np.random.default_rng(epoch).permutation(len(rows)):
            at, values = np.append(rows[k][0], FEATURES), np.append(rows[k][1], 1.0)
            now = weights(at)
            odds = np.exp((scores := values @ now) - scores.max())
            error = odds / odds.sum()
            error[labels[k]] -= 1
            slope = values[:, None] * error
            grown = squares[at] + slope ** 2
            pull[at] += slope - (np.sqrt(grown) - np.sqrt(squares[at])) / alpha * now
            squares[at] = grown
    final = weights(np.arange(FEATURES + 1))
    return final[:-1], final[-1]


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The temperature with the least log loss; the loss is convex in its inverse."""
    def loss(sharpness):
        z = logits * sharpness
        z = z - z.max(1, keepdims=True)
        return float(np.mean(np.log(np.exp(z).sum(1)) - z[np.arange(len(labels)), labels]))

    low, high = 0.05, 20.0
    for _ in range(60):
        a, b = low + (high - low) / 3, high - (high - low) / 3
        low, high = (low, b) if loss(a) <= loss(b) else (a, high)
    return 2 / (low + high)


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    ngrams, total, seen = NGrams(), np.zeros(FEATURES + 1, np.int64), np.zeros(FEATURES + 1, bool)
    for batch in batches:
        for grams, starts, _ in ngrams.chunks(batch.column(0).to_pylist()):
            for first, end in zip(starts[:-1], starts[1:]):
                seen[grams[:, first:end]] = True
                total += seen
                seen[:] = False
    at = np.flatnonzero(total[:-1])
    yield pa.record_batch([pa.array(at, pa.int32()), pa.array(total[at])], ["feature", "documents"])


def _term_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    ngrams = NGrams()
    for batch in batches:
        features, shares = [], []
        for grams, starts, _ in ngrams.chunks(batch.column(1).to_pylist()):
            for first, end in zip(starts[:-1], starts[1:]):
                at, n = np.unique(grams[:, first:end], return_counts=True)
                at, n = at[at < FEATURES], n[at < FEATURES]
                features.append(at)
                shares.append((n / max(1, n.sum())).astype(np.float32))
        yield pa.record_batch([batch.column(0), pa.array(features, pa.list_(pa.int32())),
                               pa.array(shares, pa.list_(pa.float32()))], ["lang", "features", "shares"])


def train(labelled: DataFrame, per_language: int = 600) -> LanguageModel | None:
    """Learn from ``labelled`` (doc_id, text, lang); None without a labelled text that has letters.

    About ``per_language`` documents of each language, chosen by a hash of their
    id and text, fit the weights; a fifth of them fit the temperature. Copies count once, so rows
    without an id can't enlarge the sample. Each sends at most
    one number per feature to the driver. Rows without text or language are ignored.
    """
    labelled = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return None
    frequencies = (labelled.select("text").mapInArrow(_document_frequencies, "feature int, documents long")
                   .groupBy("feature").agg(F.sum("documents").alias("documents")).toPandas())
    idf = np.full(FEATURES, np.log(1.0 + sum(counts.values())) + 1)
    idf[frequencies["feature"]] -= np.log(1.0 + frequencies["documents"])

    languages = sorted(counts)
    wanted = F.create_map(*(F.lit(x) for k, n in counts.items() for x in (k, min(1.0, per_language / n))))
    drawn = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 11) / float(1 << 53) < F.element_at(wanted, F.col("lang"))
    sample = (labelled.where(drawn).select("lang", "text").distinct()
              .mapInArrow(_term_frequencies, "lang string, features array<int>, shares array<float>").toPandas())
    labels = sample["lang"].map(languages.index).to_numpy()
    rows = [(np.asarray(f), np.asarray(s) * idf[f]) for f, s in zip(sample["features"], sample["shares"])]
    held = np.arange(len(rows)) % 5 == 4
    weights, bias = fit_regression([r for r, h in zip(rows, held) if not h], labels[~held], len(languages))
    logits = np.array([v @ weights[at] + bias for (at, v), h in zip(rows, held) if h])
    temperature = fit_temperature(logits, labels[held]) if held.any() else 1.0
    return LanguageModel(languages, weights * idf[:, None], bias, temperature)


def identify(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``docs`` (text and any others) with lang_pred and score.

    A null text, or one without letters, is ``und`` with score 0, and so is
    every text without a model. Columns with the added names are replaced.
    """
    docs = docs.drop("lang_pred", "score")
    if model is None:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})
    shared = Shared(docs.sparkSession, model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = shared.value.predict(batch.column("text").to_pylist())
            yield pa.record_batch([*batch.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                  [*batch.schema.names, "lang_pred", "score"])

    added = docs.withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema
    return docs.mapInArrow(run, added)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a quarter of them, by the checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document, learned from the documents that aren't held out."""
    docs = spark.read.parquet(table_path(root, "documents")).select("doc_id", "text", "lang")
    model = train(docs.where(~held_out(F.col("doc_id"))))
    return identify(docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text"), model).drop("text")
