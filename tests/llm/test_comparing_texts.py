"""Near duplicates and benchmark items on small tables, against direct set comparisons."""

import random

import numpy as np
import pytest

from navlake.llm.components import connected_components
from navlake.llm.decontamination import benchmark_leaks
from navlake.llm.near_duplicates import ROWS, band_keys, near_duplicate_groups, super_minhash
from navlake.llm.words import shingle_sets

DOCS = "doc_id long, text string, n_shingles int"


def words(seed, n, vocabulary=5000):
    return [f"w{random.Random(seed * 100003 + k).randrange(vocabulary)}" for k in range(n)]


def direct_groups(rows, percent):
    """component by doc_id from all pairs of full shingle sets."""
    sets = []
    for _, text in rows:
        w = (text or "").lower().split()
        k = min(5, len(w))
        sets.append({tuple(w[i:i + k]) for i in range(len(w) - k + 1)} if w else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    return {rows[i][0]: (len(sets[i]), min(rows[j][0] for j in range(len(rows)) if group[j] == group[i])) for i in range(len(rows))}


def test_shingles_follow_the_word_rule():
    sizes = [len(s) for s in shingle_sets([None, "", " \t", "a", "b C d e", "A b c d e f", "a\x0bb c\x85d e f g"], 5)]
    assert sizes == [0, 0, 0, 1, 1, 2, 2]
    one, other = shingle_sets(["The cat SAT on a mat", "the cat sat on  a\nmat"], 5)
    assert (one == other).all()


def test_agreeing_slots_estimate_similarity():
    rng = np.random.default_rng(3)
    errors = []
    for _ in range(200):
        pool = rng.integers(0, 1 << 63, 150).astype(np.uint64)
        a, b = super_minhash(pool[:120]), super_minhash(pool[30:])
        errors.append((a == b).mean() - 90 / 150)
    assert abs(np.mean(errors)) < 0.02
    assert len(set(band_keys(np.zeros(64, np.uint64), ROWS))) == 16


def test_groups_match_all_pairs(spark):
    rows = [(i, " ".join(words(i, 60))) for i in range(40)]
    for i in range(40, 140):  # copies of the first ten texts with up to four changed words
        text = words(i % 10, 60)
        for k in range(i % 5):
            text[random.Random(i * 7 + k).randrange(60)] = f"new{i}{k}"
        rows.append((i, " ".join(text)))
    shared = words(999, 50)  # texts around one passage: alike, but mostly below the limit
    rows += [(i, " ".join(shared + words(i, i % 12))) for i in range(140, 200)]
    rows += [(200, None), (201, ""), (202, "one two"), (203, "ONE two"), (204, "one")]
    got = near_duplicate_groups(spark.createDataFrame([(*r, 7) for r in rows], DOCS), percent=85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == direct_groups(rows, 85)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_repeated_and_missing_ids(spark):
    rows = [(1, "a b c d e f", 0), (1, "a b c d e f", 0), (1, "quite another text with more words", 0), (None, "a b c d e f", 0), (None, None, 0)]
    got = near_duplicate_groups(spark.createDataFrame(rows, DOCS)).collect()
    assert len(got) == 5 and sorted(str(r.component_id) for r in got) == ["1", "1", "1", "1", "None"]
    assert near_duplicate_groups(spark.createDataFrame([], DOCS)).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 140)] + [(200, 200), (5, None)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(61), 0), **dict.fromkeys(range(100, 140), 100), 200: 200}


QUESTION = ("A farmer sells 12 boxes of apples for 30 dollars and then buys 12 crates for the market where Anna waits "
            "with 7 baskets until the evening train leaves")


@pytest.fixture(scope="module")
def leaks(spark):
    consistent = QUESTION.replace("12", "45").replace("30", "99").replace("Anna", "Peter").replace("dollars", "euros")
    inconsistent = QUESTION.replace("12", "45", 1).replace("7", "3")
    filler = " ".join(words(5, 80))
    docs = [(1, f"{filler} {QUESTION} {filler}"), (2, f"{filler} {consistent}. {filler}"), (3, f"{filler} {inconsistent} {filler}"),
            (4, filler), (5, None), (6, ""), (None, QUESTION), (1, filler), (7, QUESTION.upper()), (8, "A farmer sells 12 boxes")]
    items = [(10, QUESTION), (11, "too short"), (12, None), (None, QUESTION)]
    found = benchmark_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id int, text string"))
    return {(r.doc_id, r.item_id) for r in found.collect()}


def test_items_are_found_as_they_are_and_with_new_values(leaks):
    assert {(1, 10), (2, 10)} <= leaks


def test_one_changed_value_does_not_hide_a_long_passage(leaks):
    assert (3, 10) in leaks


def test_values_must_change_consistently(spark):
    item = "Take 12 apples then 12 pears then 12 plums from the old tree"
    docs = [(1, item.replace("12", "7")), (2, item.replace("12", "5", 1).replace("12", "6", 1).replace("12", "8"))]
    found = benchmark_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert [(r.doc_id, r.item_id) for r in found.collect()] == [(1, 1)]


def test_clean_and_empty_texts_are_left_alone(leaks):
    assert not {doc for doc, _ in leaks} & {4, 5, 6, 8, None}


def test_short_items_are_found_word_for_word(spark):
    items = [(1, "What is the capital of France?"), (2, "Define entropy."), (3, "Did Anna Maria Smith meet Peter Paul Jones?")]
    docs = [(1, "Quiz 1) What is the capital of France? 2) Define entropy. Then"), (2, "they ask: did Anna Maria Smith meet Peter Paul Jones?"),
            (3, "What is the capital of it? Define the entropy. Did Anna Maria Smith meet Peter?")]
    found = benchmark_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(1, 1), (1, 2), (2, 3)]


def test_empty_tables_have_no_leaks(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, QUESTION)], "item_id long, text string")
    assert benchmark_leaks(empty, items).count() == 0
    assert benchmark_leaks(items.toDF("doc_id", "text"), items.limit(0)).count() == 0
