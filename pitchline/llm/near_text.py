"""Near-duplicate documents by b-bit MinHash over word shingles, every link confirmed on full shingle sets.

1. Each text's shingle set gives ``BANDS * ROWS`` minima. Groups of ``ROWS`` minima are
   hashed to band keys; of each minimum only ``BITS`` low bits are kept, packed to longs.
2. Texts with equal sets are one class from here on, however many copies there are.
3. Classes that share a band key are candidates. Each class is first compared with the
   smallest member of its bands alone (the one whose packed bits agree best), which
   joins large groups of copies with one comparison a text.
4. What is left, classes of one band in different groups, is compared block by block in
   tasks that hold two bounded blocks each, skipping pairs that are connected already.

A pair of similarity s shares a band with probability 1 - (1 - s**4)**24: all but 3 in a
million pairs at 0.8. The packed bits only dismiss pairs whose estimate lies below
``SIFT``, over six standard errors under the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchline.llm.components import connected_components
from pitchline.llm.words import hash_words, mix, shingles, text_slices

BANDS, ROWS, BITS = 24, 4, 4
MINIMA = BANDS * ROWS
#: Estimated similarity below which a pair isn't compared on full sets.
SIFT = 0.5
#: The lowest bit of each packed minimum (of four bits).
_LOWEST = 0x1111111111111111
#: Rows of one block of candidates in a task.
BLOCK = 256
#: Texts whose signatures a task holds at once.
SIGNED_TEXTS = 1000

_random = np.random.default_rng(23)
_FACTORS = (_random.integers(0, 2**32, (MINIMA, 1), dtype=np.uint64) | np.uint64(1)).astype(np.uint32)
_SHIFTS = _random.integers(0, 2**32, (MINIMA, 1), dtype=np.uint64).astype(np.uint32)


def shingle_sets(texts: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """(row, sorted distinct shingle hashes) of every text; none for a text without words."""
    for row, end, data, offsets in text_slices(texts):
        hashes, first = shingles(hash_words(data, offsets), size)
        for i in range(end - row):
            yield row + i, np.unique(hashes[first[i] : first[i + 1]])


def minima(shingle_set: np.ndarray) -> np.ndarray:
    """The least value of a shingle set under each of ``MINIMA`` permutations."""
    out = np.full(MINIMA, 2**32 - 1, dtype=np.uint32)
    high = (shingle_set >> np.uint64(32)).astype(np.uint32)
    for k in range(0, len(high), 4096):
        np.minimum(out, (_FACTORS * high[k : k + 4096] + _SHIFTS).min(axis=1), out=out)
    return out


def _signatures(size: int):
    steps = np.arange(ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(0x9E3779B97F4A7C15)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(k, SIGNED_TEXTS) for b in batches for k in range(0, b.num_rows, SIGNED_TEXTS)):
            n = batch.num_rows
            count = np.zeros(n, dtype=np.int64)
            prints = np.zeros((2, n), dtype=np.uint64)
            least = np.zeros((n, MINIMA), dtype=np.uint32)
            for i, found in shingle_sets(batch.column(1), size):
                if len(found):
                    count[i] = len(found)
                    prints[0, i], prints[1, i] = found.sum(), mix(found ^ np.uint64(0xD6E8FEB86659FD93)).sum()
                    least[i] = minima(found)
            keys = mix((mix(least.astype(np.uint64).reshape(n, BANDS, ROWS)) * steps).sum(axis=2) + np.arange(BANDS, dtype=np.uint64))
            low = (mix(least.astype(np.uint64)) & np.uint64(2**BITS - 1)).reshape(n, -1, 64 // BITS)
            packed = (low << (np.arange(64 // BITS, dtype=np.uint64) * np.uint64(BITS))).sum(axis=2, dtype=np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(count), *(pa.array(p.view(np.int64)) for p in prints), _lists(keys), _lists(packed)],
                names=["doc_id", "n_shingles", "print_a", "print_b", "bands", "bits"],
            )

    return run


def _lists(rows: np.ndarray) -> pa.Array:
    n, width = rows.shape
    return pa.ListArray.from_arrays(np.arange(n + 1, dtype=np.int32) * width, pa.array(rows.view(np.int64).ravel()))


def _estimate(a: str, b: str) -> Column:
    """Similarity by the number of equal packed minima, corrected for values that agree by chance."""
    unequal = F.lit(0)
    for k in range(MINIMA * BITS // 64):
        x = F.col(a)[k].bitwiseXOR(F.col(b)[k])
        x = x.bitwiseOR(F.shiftrightunsigned(x, 2))
        x = x.bitwiseOR(F.shiftrightunsigned(x, 1))
        unequal = unequal + F.bit_count(x.bitwiseAND(F.lit(_LOWEST)))
    return 1 - unequal / F.lit(MINIMA * (1 - 2.0**-BITS))


def _sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [s.view(np.int64) for _, s in shingle_sets(batch.column(1), size)]
            if found:
                ends = np.concatenate(([0], np.cumsum([len(s) for s in found]))).astype(np.int32)
                sets = pa.ListArray.from_arrays(ends, pa.array(np.concatenate(found)))
                prints = pa.array([int(s.sum()) for s in found], pa.int64())
                yield pa.RecordBatch.from_arrays([batch.column(0), prints, sets], names=["node", "print", "set"])

    return run


def _compare_blocks(percent: int):
    """Rows come sorted by group; a group is a block of leftover classes and a block of the band they share."""

    def links(group: dict[str, np.ndarray]) -> Iterator[tuple[int, int]]:
        parts = group["part"].copy()
        bits = group["bits"]
        others = np.arange(len(parts))
        for i in np.flatnonzero(group["minor"]):
            x = bits[i] ^ bits
            x |= x >> np.uint64(2)
            x |= x >> np.uint64(1)
            unequal = np.bitwise_count(x & np.uint64(_LOWEST)).sum(axis=1)
            near = 1 - unequal / MINIMA / (1 - 2.0**-BITS) >= SIFT
            for j in others[near & (parts != parts[i])]:
                if parts[i] == parts[j]:
                    continue
                a, b = group["set"][i], group["set"][j]
                if min(len(a), len(b)) * 100 < percent * max(len(a), len(b)):
                    continue
                shared = len(np.intersect1d(a, b, assume_unique=True))
                if 100 * shared >= percent * (len(a) + len(b) - shared):
                    yield int(group["node"][i]), int(group["node"][j])
                    parts[parts == parts[j]] = parts[i]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, 3):
            sets = group.column("set").combine_chunks()
            values, ends = sets.values.to_numpy(), sets.offsets.to_numpy()
            found = [*links({
                "node": group.column("node").to_numpy(), "part": group.column("part").to_numpy(),
                "minor": group.column("minor").to_numpy(),
                "bits": group.column("bits").combine_chunks().flatten().to_numpy().reshape(group.num_rows, -1).view(np.uint64),
                "set": [values[a:b] for a, b in zip(ends[:-1], ends[1:])],
            })]
            if found:
                a, b = zip(*found)
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    return run


def sorted_groups(batches: Iterator[pa.RecordBatch], n_keys: int) -> Iterator[pa.Table]:
    """The groups of rows that agree in the first ``n_keys`` number columns, by which the rows are sorted."""
    open_rows: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.stack([batch.column(k).to_numpy() for k in range(n_keys)], axis=1)
        cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts[:-1], cuts[1:]):
            key = tuple(keys[start])
            if open_rows and key != last:
                yield pa.Table.from_batches(open_rows)
                open_rows = []
            open_rows.append(batch.slice(start, end - start))
            last = key
    if open_rows:
        yield pa.Table.from_batches(open_rows)


def near_duplicate_documents(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Each document with its group of near duplicates.

    Two documents are linked if their sets of distinct ``words``-word shingles meet
    100 * intersection >= percent * union. A text of fewer words is one shingle of them all.
    Uses the columns doc_id and text and ignores others.

    Returns one row per input row: doc_id, n_shingles, component_id (the smallest doc_id
    that links lead to, itself included) and kept (doc_id = component_id). A null or empty
    text has no shingles and links with nothing. Rows that share a doc_id are one document:
    they are linked with whatever any of them is. A row without doc_id belongs to no group;
    its component_id is null and it is kept.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signed = texts.mapInArrow(
        _signatures(words), "doc_id long, n_shingles long, print_a long, print_b long, bands array<long>, bits array<long>"
    ).checkpoint()
    prints = ["print_a", "print_b", "n_shingles"]
    solid = signed.where("n_shingles > 0 and doc_id is not null")
    classes = (
        solid.groupBy(*prints)
        .agg(F.min("doc_id").alias("node"), F.first("bands").alias("bands"), F.first("bits").alias("bits")).checkpoint()
    )
    shared = _shared_bands(classes).checkpoint()
    sets = (
        texts.join(shared.select(F.col("node").alias("doc_id")).distinct(), "doc_id", "left_semi")
        .mapInArrow(_sets(words), "node long, print long, set array<long>").dropDuplicates(["node", "print"])
        .select("node", "set").checkpoint()
    )
    bits = classes.select("node", "bits")

    stars = _star_links(shared, bits, sets, percent).checkpoint()
    groups = connected_components(stars)
    rest = _leftover_links(shared, groups, bits, sets, percent)

    copies = solid.join(classes.select(*prints, "node"), prints).groupBy("doc_id", "node").count()
    owner = copies.groupBy("doc_id").agg(F.min("node").alias("owner"), F.count("*").alias("n_nodes")).checkpoint()
    repeated = copies.join(owner.where("n_nodes > 1"), "doc_id").select("node", "owner")
    groups = connected_components(stars.union(rest).union(repeated))

    found = (
        owner.join(groups.withColumnRenamed("node", "owner"), "owner", "left")
        .select("doc_id", F.coalesce("component", "owner").alias("component"))
    )
    return (
        signed.select("doc_id", "n_shingles").join(found, "doc_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def _shared_bands(classes: DataFrame) -> DataFrame:
    """(band, node, pivot, size) of every band key with two classes or more; of bands with the same members, one."""
    members = classes.select("node", F.explode("bands").alias("band"))
    bands = (
        members.groupBy("band")
        .agg(F.count("*").alias("size"), F.min("node").alias("pivot"), F.bit_xor(F.xxhash64("node")).alias("members"))
        .where("size > 1")
        .groupBy("size", "pivot", "members").agg(F.min("band").alias("band"))
    )
    return members.join(bands.drop("members"), "band")


def _star_links(shared: DataFrame, bits: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Confirmed links of each class with the one pivot that its packed bits agree with best."""
    best = (
        shared.where("node != pivot").select("node", "pivot").distinct()
        .join(bits, "node").join(bits.toDF("pivot", "pivot_bits"), "pivot")
        .select("node", "pivot", _estimate("bits", "pivot_bits").alias("estimate"))
        .where(F.col("estimate") >= SIFT)
        .groupBy("node").agg(F.max_by("pivot", F.struct("estimate", "pivot")).alias("pivot"))
    )
    pairs = best.join(sets, "node").join(sets.toDF("pivot", "pivot_set"), "pivot")
    pairs = pairs.withColumn("common", F.size(F.array_intersect("set", "pivot_set")))
    return pairs.where(100 * F.col("common") >= percent * (F.size("set") + F.size("pivot_set") - F.col("common"))).select("node", "pivot")


def _leftover_links(shared: DataFrame, groups: DataFrame, bits: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Confirmed links between classes of one band that are in different groups so far.

    The classes outside a band's largest group are its minor ones. Each block of minor
    classes meets each block of the whole band in one task.
    """
    placed = shared.join(groups, "node", "left").select("band", "node", "size", F.coalesce("component", "node").alias("part"))
    parts = placed.groupBy("band", "part").agg(F.count("*").alias("n"))
    mixed = (
        parts.groupBy("band")
        .agg(F.max(F.struct("n", "part")).alias("major"), F.sum("n").alias("total"), F.count("*").alias("n_parts"))
        .where("n_parts > 1")
        .select("band", F.col("major.part").alias("major"), F.ceil((F.col("total") - F.col("major.n")) / BLOCK).alias("n_minor"))
    )
    rows = placed.join(mixed, "band").withColumn("n_all", F.ceil(F.col("size") / BLOCK))
    draw = F.xxhash64("node")
    spread = lambda n: F.sequence(F.lit(0).cast("long"), F.col(n) - 1)
    every = rows.select("band", F.explode(spread("n_minor")).alias("i"), F.pmod(draw, "n_all").alias("j"), F.lit(False).alias("minor"), "node", "part")
    minor = rows.where("part != major").select("band", F.pmod(draw, "n_minor").alias("i"), F.explode(spread("n_all")).alias("j"), F.lit(True).alias("minor"), "node", "part")
    return (
        every.union(minor).join(bits, "node").join(sets, "node")
        .select("band", "i", "j", "minor", "node", "part", "bits", "set")
        .repartition("band", "i", "j").sortWithinPartitions("band", "i", "j")
        .mapInArrow(_compare_blocks(percent), "a long, b long")
    )
