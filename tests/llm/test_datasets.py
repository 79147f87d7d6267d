"""Manifests, shards and hard negatives on made-up rows, against plain versions of the same rules."""

import hashlib
import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pitchline.llm import merkle
from pitchline.llm.hard_negatives import hard_negatives
from pitchline.llm.positions import with_positions
from pitchline.llm.sharding import balanced_shards


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def climb(nodes, fanout):
    """Root of a list of digests, and each one's siblings as (before, after)."""
    paths, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + fanout, len(nodes))) for i in range(0, len(nodes), fanout)]
        for run in runs:
            for k in run:
                for leaf in below[k]:
                    paths[leaf].append(("".join(nodes[run.start : k]), "".join(nodes[k + 1 : run.stop])))
        nodes, below = [sha(*(nodes[k] for k in run)) for run in runs], [[leaf for k in run for leaf in below[k]] for run in runs]
    return nodes[0], paths


@pytest.mark.parametrize("fanout", [2, 3])
def test_manifest_equals_a_plain_tree(spark, monkeypatch, fanout):
    monkeypatch.setattr(merkle, "BLOCK_LEAVES", fanout**2)
    groups = {None: 1, "": 2, "Z": 37, "a": 10, "é": fanout**3}
    rows = [(i, g, f"text {i % 30}", 0) for g, n in groups.items() for i in range(n)] + [(0, "a", "text 0", 0)] * 2
    random.Random(1).shuffle(rows)
    leaves = spark.createDataFrame(rows, "id long, part string, text string, root long").drop("root").withColumn("leaf", merkle.row_digest("id", "text"))
    found = merkle.merkle_manifest(leaves, "part", ["id"], fanout=fanout).withColumn("folded", merkle.folded_root(F.col("leaf"), F.col("proof")))
    found = Counter((r.id, r.part, r.leaf, r.subroot, r.root, tuple(map(tuple, r.proof)), r.folded) for r in found.collect())
    trees = []
    for part in groups:  # in order: null, then by bytes
        mine = sorted((i, sha(f"{len(str(i))}:{i}", f"{len(t)}:{t}")) for i, g, t, _ in rows if g == part)
        trees.append((part, mine, *climb([leaf for _, leaf in mine], fanout)))
    root, over = climb([t[2] for t in trees], fanout)
    expected = Counter(
        (i, part, leaf, subroot, root, tuple(path + up), root) for (part, mine, subroot, paths), up in zip(trees, over) for (i, leaf), path in zip(mine, paths)
    )
    assert found == expected


def test_row_digest_tells_null_from_text_and_manifest_of_nothing(spark):
    digest = spark.sql("SELECT CAST(NULL AS STRING) a, '-' b, '' c, 'é' d").select(merkle.row_digest("a", "b", "c", "d")).first()[0]
    assert digest == sha("-", "1:-", "0:", "2:é")
    none = spark.createDataFrame([], "id long, part string, leaf string")
    assert merkle.merkle_manifest(none, "part", ["id"]).collect() == []


def test_positions_have_no_gaps_in_groups_of_any_size(spark):
    rows = [(k, i % 50) for k, n in {None: 3, 1: 900, 2: 1}.items() for i in range(n)]
    found = with_positions(spark.createDataFrame(rows, "part int, at int").repartition(7), "part", ["at"]).collect()
    for part, n in {None: 3, 1: 900, 2: 1}.items():
        mine = sorted((r.position, r["at"]) for r in found if r.part == part)
        assert [p for p, _ in mine] == [*range(n)] and [a for _, a in mine] == sorted(i % 50 for i in range(n))
        assert {r.group_rows for r in found if r.part == part} == {n}


def test_shards_keep_links_and_even_counts(spark):
    texts = [None] * 40 + ["hot"] * 400 + [f"copy {i % 60}" for i in range(300)] + [f"own {i}" for i in range(463)] + [""] * 3
    rows = [(i % 1190, t, -1) for i, t in enumerate(texts)]  # some ids twice
    found = balanced_shards(spark.createDataFrame(rows, "doc_id long, text string, row long"), ["text"], shards=5).collect()
    assert Counter((r.doc_id, r.text, r.row) for r in found) == Counter(rows)
    counts = Counter(r.shard for r in found)
    assert set(counts) == set(range(5)) and max(counts.values()) - min(counts.values()) <= 1
    assert Counter((r.shard, r.slot) for r in found) == Counter((s, k) for s, n in counts.items() for k in range(n))
    spread = {t: {r.shard for r in found if r.text == t} for t in set(texts) - {None}}
    assert sum(len(s) > 1 for t, s in spread.items() if t != "hot") <= 5  # at most one cut per shard
    largest = Counter(r.shard for r in found if r.text == "hot").most_common(1)[0][1]
    assert largest > 0.9 * len(texts) / 5  # more copies than a shard holds: one shard is filled with them


def test_shards_of_linked_chains_and_of_nothing(spark):
    rows = [(i, i // 2, (i + 1) // 2) for i in range(200)]  # each row shares one value with the next
    found = sorted(balanced_shards(spark.createDataFrame(rows, "id long, a long, b long"), ["a", "b"], shards=4).collect())
    cut = sum(x.shard != y.shard for x, y in zip(found, found[1:]))
    assert cut < 0.5 * 150  # three of four links are cut in a random deal
    assert balanced_shards(spark.createDataFrame([], "id long, a long"), ["a"], shards=4).collect() == []
    assert [(r.shard, r.slot) for r in balanced_shards(spark.createDataFrame([(1, None)], "id long, a long"), ["a"], shards=4).collect()] == [(0, 0)]


def test_hard_negatives_equal_brute_force(spark):
    draw = random.Random(5)
    centre = [[draw.gauss(0, 1) for _ in range(6)] for _ in range(4)]
    rows = []
    for i in range(700):
        base = draw.choice(centre)
        rows.append((i, draw.choice([0, 0, 0, 1, 2]), [b + draw.gauss(0, 0.4) for b in base]))
    rows += [(1000 + i, i % 2, rows[50][2]) for i in range(30)]  # ties
    odd = [(2000, None, rows[0][2]), (2050, 1, None), (2100, 1, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (2150, 1, [math.nan] * 6), (2200, 1, [math.inf] * 6), (2250, 1, []), (None, 1, rows[0][2])]
    short = [(3000 + i, i % 3, [draw.gauss(1, 1), 1.0]) for i in range(40)]
    kept = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v in rows + short]
    expected = set()
    for a, label, v in kept:
        if a % 50:
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, k) for i, k, w in kept if i != a and len(w) == len(v))
        for p, i in [(-s, i) for s, i, k in scored if k == label][:5]:
            fits = [(n, -s) for s, n, k in scored if k != label and 50 * p <= -100 * s <= 95 * p]
            expected |= {(a, i, rank, n, p, s) for rank, (n, s) in enumerate(fits[:3], 1)}
    table = spark.createDataFrame([(*r, 0) for r in rows + odd + short + rows[:20]], "vec_id long, label int, embedding array<double>, block long")
    assert set(map(tuple, hard_negatives(table).collect())) == expected and len(expected) > 50
    assert hard_negatives(table.where("false")).collect() == []


def test_curve_visits_neighbouring_cells():
    import numpy as np

    from pitchline.llm.hard_negatives import hilbert_index

    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    path = cells[np.argsort(hilbert_index(cells, 3))]
    assert sorted(hilbert_index(cells, 3)) == [*range(512)]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()
