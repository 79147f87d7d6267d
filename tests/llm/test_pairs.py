"""Near-duplicate texts, similar vectors and their groups, against brute force."""

import itertools
import math
import random
import re

import pytest

from pitchline.llm.components import connected_components
from pitchline.llm.near_text import near_duplicate_documents
from pitchline.llm.near_vectors import similar_vectors


def groups(n, linked):
    """Smallest reachable index of each of n rows."""
    parts = list(range(n))
    for i, j in itertools.combinations(range(n), 2):
        if linked(i, j):
            a, b = parts[i], parts[j]
            parts = [min(a, b) if p in (a, b) else p for p in parts]
    return parts


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, k) for k in range(101, 160)] + [(7, 7), (200, None), (300, 301), (301, 300)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {i: 0 for i in range(41)} | {k: 100 for k in range(100, 160)} | {300: 300, 301: 300}


def test_components_without_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).collect() == []


def shingle_set(text, size):
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def test_near_duplicates_equal_brute_force(spark):
    draw = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    texts = [None, "", " \n ", "one", "One", "two words", "Ünï wörds only", "x " * 5000]
    for _ in range(12):  # families of copies with a few words changed each, some just under the threshold
        first = draw.choices(words, k=draw.choice([12, 60, 200]))
        for _ in range(9):
            copy = list(first)
            for at in draw.sample(range(len(copy)), draw.choice([0, 1, 2, len(copy) // 20])):
                copy[at] = draw.choice(words)
            texts.append(draw.choice([" ", "\n"]).join(copy))
    rows = [(i, t, "extra") for i, t in enumerate(texts)]
    found = {r.doc_id: r for r in near_duplicate_documents(spark.createDataFrame(rows, "doc_id long, text string, component_id string"), 4).collect()}
    sets = [shingle_set(t, 4) for t in texts]
    expected = groups(len(texts), lambda i, j: sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]))
    assert [found[i].component_id for i in range(len(texts))] == expected
    assert [found[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    assert all(r.kept == (r.doc_id == r.component_id) for r in found.values())


def test_near_duplicates_of_repeated_and_missing_ids(spark):
    a, b = "a b c d e f g h", "p q r s t u v w"
    rows = [(5, a), (5, b), (7, a), (9, b), (None, a), (11, "z"), (11, "z")]
    found = near_duplicate_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in found) == [
        (0, 0, True), (5, 5, True), (5, 5, True), (7, 5, False), (9, 5, False), (11, 11, True), (11, 11, True)
    ]


def test_no_documents(spark):
    assert near_duplicate_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_similar_vectors_equal_brute_force(spark):
    draw = random.Random(5)
    rows = []
    for _ in range(20):
        centre = [draw.gauss(0, 1) for _ in range(12)]
        for _ in range(draw.choice([1, 3, 15])):
            spread = draw.choice([0.0, 0.02, 0.1, 0.15])
            rows.append((len(rows), [x + draw.gauss(0, spread) for x in centre], draw.choice([1, 1, 2])))
    odd = [None, [], [0.0] * 12, [1.0, None] * 6, [float("nan")] * 12, [float("inf")] + [1.0] * 11, [1.0, 2.0], [2.0, 4.0]]
    rows += [(len(rows) + i, v, 1) for i, v in enumerate(odd)] + [(900, rows[0][1], None)]
    found = {r.vec_id: r for r in similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}

    def linked(i, j):
        (_, a, la), (_, b, lb) = rows[i], rows[j]
        if la is None or la != lb or not a or not b or len(a) != len(b) or any(x is None or not math.isfinite(x) for x in a + b) or not any(a) or not any(b):
            return False
        return sum(x * y for x, y in zip(a, b)) / math.dist(a, [0] * len(a)) / math.dist(b, [0] * len(b)) >= 0.98

    parts = groups(len(rows), linked)
    for i, (vec_id, _, _) in enumerate(rows):
        assert found[vec_id].component_id == rows[parts[i]][0]
        assert found[vec_id].n_links == sum(linked(i, j) for j in range(len(rows)) if j != i)


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_no_usable_vectors(spark, rows):
    found = similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()
    assert [tuple(r) for r in found] == [(i, 0, i, True) for i, _, _ in rows]
