"""Vector codes and clusters against direct computations in plain integers."""

import hashlib
import math

import numpy as np
import pytest

from navlake.llm.centroids import clustered, embedding_clusters
from navlake.llm.integers import exact_product, limit
from navlake.llm.vector_codes import embedding_codes, encoded, learn_codebooks

NAN, INF = float("nan"), float("inf")


def vectors_of(count, width=64, seed=1):
    rng = np.random.default_rng(seed)
    centres = rng.normal(0, 0.3, (7, width))
    return (centres[rng.integers(0, 7, count)] + rng.normal(0, 0.1, (count, width))).astype(np.float32).tolist()


def odd_rows():
    """(vec_id, embedding, label): repeated vectors, ties, nulls and broken values among ordinary rows."""
    rows = [(3 * k + 1, v, k % 5 if k % 7 else None) for k, v in enumerate(vectors_of(300))]
    rows += [(5000 + k, rows[0][1], 1) for k in range(40)]  # copies
    rows += [(0, None, 1), (2, [None] + [0.5] * 63, 2), (5, [NAN] * 64, 2), (8, [0.1] * 63 + [INF], None), (9000, [-0.0] * 64, None)]
    return rows


def whole(rows, steps=256):
    kept = [r for r in rows if r[1] and all(x is not None and math.isfinite(x) for x in r[1])]
    return sorted((i, [math.floor(steps * x) for x in v], label) for i, v, label in kept)


def nearest(vector, points):
    distances = [sum((a - b) ** 2 for a, b in zip(vector, p)) for p in points]
    return distances.index(min(distances)), min(distances)


def moved(points, members):
    return [[sum(c) // len(m) for c in zip(*m)] if m else p for p, m in zip(points, members)]


def stored(spark, scratch, rows):
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").write.parquet(f"{scratch}/embeddings.parquet")
    return scratch


@pytest.mark.parametrize("size", [1, 300, 1 << 20, 1 << 28])
def test_limb_products_are_exact(size):
    rng = np.random.default_rng(3)
    a, b = rng.integers(-size, size + 1, (20, 33)), rng.integers(-size, size + 1, (33, 9))
    assert exact_product(a, b).tolist() == (a.astype(object) @ b.astype(object)).tolist()


def test_codes_equal_plain_integer_computation(spark, scratch):
    rows = odd_rows()
    found = embedding_codes(spark, stored(spark, scratch, rows)).collect()
    kept = whole(rows)
    parts = [[v[4 * p:4 * p + 4] for _, v, _ in kept] for p in range(16)]
    books = [part[:64] for part in parts]
    for _ in range(2):
        for p in range(16):
            members = [[] for _ in books[p]]
            for part in parts[p]:
                members[nearest(part, books[p])[0]].append(part)
            books[p] = moved(books[p], members)
    digest = hashlib.sha256(",".join(str(x) for book in books for e in book for x in e).encode()).hexdigest()
    expected, by_label = {}, {}
    for i, v, label in kept:
        best = [nearest(v[4 * p:4 * p + 4], books[p]) for p in range(16)]
        expected[i] = "".join(f"{code:02x}" for code, _ in best), sum(e for _, e in best), label
        by_label[label] = by_label.get(label, 0) + expected[i][1]
    assert sorted((r.vec_id, r.code, r.error, r.label_error, r.codebooks_sha256) for r in found) == sorted(
        (i, code, error, by_label[label], digest) for i, (code, error, label) in expected.items())


def test_codes_of_small_odd_and_clashing_tables(spark):
    schema = "vec_id long, vector array<double>, code string, extra int"
    assert learn_codebooks(spark.createDataFrame([(1, None, "x", 1)], schema)) is None
    assert encoded(spark.createDataFrame([], schema), None).columns == ["vec_id", "extra", "code", "error"]
    rows = [(1, [0.5, 1e300, -2.0], "x", 7), (None, [0.25, 0.0, 0.0], "y", 8), (3, [1.0, 2.0], "z", 9), (4, [], "z", 9)]
    df = spark.createDataFrame(rows, schema)
    found = encoded(df, learn_codebooks(df, parts=2, entries=2)).orderBy("extra").collect()
    # Another length than the first vector's isn't usable; a huge component counts as the limit.
    assert [(r.vec_id, r.extra, bytes(r.code), r.error) for r in found] == [(1, 7, b"\0\0", 0), (None, 8, b"\1\1", 0)]
    assert 3 * (2 * limit(3)) ** 2 < 2 ** 63


def test_clusters_equal_plain_integer_computation(spark, scratch):
    rows = odd_rows() + [(7000, [0.5] * 63, 1)]
    found = embedding_clusters(spark, stored(spark, scratch, rows)).collect()
    kept = [(i, v) for i, v, _ in whole(rows) if len(v) == 64]
    points = [v for _, v in sorted(kept, key=lambda r: hashlib.sha256(f"2:{r[0]}".encode()).hexdigest())[:40]]
    for _ in range(5):
        members = [[] for _ in points]
        for _, v in kept:
            members[nearest(v, points)[0]].append(v)
        points = moved(points, members)
    best = {i: nearest(v, points) for i, v in kept}
    total = [sum(d for k, d in best.values() if k == c) for c in range(len(points))]
    digests = [hashlib.sha256(",".join(map(str, p)).encode()).hexdigest() for p in points]
    assert sorted(tuple(r) for r in found) == sorted((i, k, d, total[k], sum(total), digests[k]) for i, (k, d) in best.items())


def test_clusters_of_small_and_wide_tables(spark):
    schema = "vec_id long, vector array<double>"
    found, centroids = clustered(spark.createDataFrame([(1, None), (2, [1.0])], schema), width=3, count=4, rounds=2)
    assert found.count() == 0 and len(centroids) == 0
    rows = [(1, [0.0] * 70), (1, [1.0] * 70), (None, [1.0] * 70)]
    found, centroids = clustered(spark.createDataFrame(rows, schema), width=70, count=4, rounds=2)
    assert len(centroids) == 3 and sorted(r.distance for r in found.collect()) == [0, 0, 0]
