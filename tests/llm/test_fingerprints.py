"""Text fingerprints against exact similarities and direct computations."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from navlake.llm.fingerprints import CHUNK, document_fingerprints, fingerprinted, likeness, signatures


def texts_of(count):
    rng = random.Random(5)
    vocabulary = [f"w{k}" for k in range(300)]
    return [" ".join(rng.choices(vocabulary, k=rng.randrange(1, 200))) for _ in range(count)]


def test_agreement_estimates_generalised_jaccard_similarity():
    rng, errors = np.random.default_rng(1), []
    for k in range(300):
        a, b = rng.integers(0, 6, 60) * rng.integers(0, 3, 60), rng.integers(0, 6, 60)
        one, other = signatures([" ".join(f"w{k}x{i}" for i, n in enumerate(counts) for _ in range(n)) for counts in (a, b)])
        errors.append(likeness(one, other) - np.minimum(a, b).sum() / np.maximum(a, b).sum())
    assert abs(np.mean(errors)) < 0.012 and np.std(errors) < 0.08


def test_a_fingerprint_depends_on_word_counts_alone():
    long = " ".join(texts_of(2000))
    assert len(long) > CHUNK / 2
    rows = signatures(["b a b", None, long, "", "B\tb  a", " \n", long, "b a a", long * 3])
    assert (rows[0] == rows[4]).all() and (rows[2] == rows[6]).all() and not rows[[1, 3, 5]].any()
    assert (rows[0] != rows[7]).any() and likeness(rows[0], rows[2]) < 0.2


@pytest.mark.parametrize("partitions", [1, 5, 40])
def test_every_document_is_compared_with_the_next(spark, scratch, partitions):
    texts = [*texts_of(60), None, "", "é", "ab", "ab", "🙂 🙂🙂 x"]
    rows = [(7 * k % 101 - 20, t) for k, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string").repartition(4).write.parquet(f"{scratch}/documents.parquet")
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        found = sorted(document_fingerprints(spark, scratch).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)
    rows = [(i, t or "") for i, t in sorted(rows)]
    assert [r.doc_id for r in found] == [i for i, _ in rows]
    prints = {t: r.fingerprint for r, (_, t) in zip(found, rows)}
    for r, (_, text), (_, following) in zip(found, rows, rows[1:] + rows[:1]):
        half = len(text) // 2
        changed = text[:len(text) - half] + following[:half]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(changed.encode()).hexdigest())
        own, edited, other = (np.frombuffer(bytes.fromhex(x), np.uint16) for x in (r.fingerprint, r.edited_fingerprint, prints[following]))
        assert (edited == signatures([changed])[0]).all()
        assert r.near_edited == (own == edited).mean() and r.near_next == (own == other).mean()


def test_odd_tables(spark):
    schema = "doc_id long, text string, n_chars string, range int"
    assert fingerprinted(spark.createDataFrame([], schema)).count() == 0
    alone = fingerprinted(spark.createDataFrame([(4, "a b c", "x", 1)], schema)).first()
    assert alone.near_next == 1 and alone.edited_sha256 == hashlib.sha256(b"a ba ").hexdigest()
    # Rows without an id come first, rows with equal ids follow each other by text; repeated rows stay.
    rows = [(None, "n"), (None, None), (1, "b b"), (1, "a a"), (1, "a a"), (2, "last")]
    found = fingerprinted(spark.createDataFrame([(*r, "", 0) for r in rows], schema)).collect()
    order = ["", "n", "a a", "a a", "b b", "last"]
    changed = [t[:len(t) - len(t) // 2] + f[:len(t) // 2] for t, f in zip(order, order[1:] + order[:1])]
    assert Counter(r.edited_sha256 for r in found) == Counter(hashlib.sha256(t.encode()).hexdigest() for t in changed)
