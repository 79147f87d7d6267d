"""Similar vectors by an epsilon grid order join.

On the unit sphere, a cosine of c or more is a distance of sqrt(2 - 2c) or less. Vectors are
rotated to their principal axes and sorted by the grid cells, of that width, on the leading
ones. The sorted sequence is cut to blocks with a bounding box each. Two blocks are joined only
if their boxes come near enough; a joined pair is halved again and again, leaving out intervals
whose boxes are provably too far apart, and what remains is compared in double precision. The
rotation only decides how much is left out, never the result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchline.llm.components import connected_components
from pitchline.llm.sampling import hash_sample

#: Principal axes whose cells sort the vectors.
LEADING = 8
#: Vectors in a block, and in an interval that isn't halved further.
BLOCK, INTERVAL = 2048, 128
#: Vectors that the rotation is fitted on.
ROTATION_SAMPLE = 4000


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _matrix(column: pa.Array) -> np.ndarray:
    """Lists of equal length as rows."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _rotations(classes: DataFrame) -> dict[int, np.ndarray]:
    """Leading principal axes by number of dimensions, from a bounded sample."""
    sample = hash_sample(classes, F.col("class_id"), ROTATION_SAMPLE).select("vector").toPandas()["vector"]
    out = {}
    for dims in {len(v) for v in sample}:
        known = _unit(np.stack([np.asarray(v) for v in sample if len(v) == dims]))
        _, axes = np.linalg.eigh(known.T @ known)
        out[dims] = np.ascontiguousarray(axes[:, ::-1][:, :LEADING])
    return out


def _project(vectors: np.ndarray, axes: dict[int, np.ndarray]) -> np.ndarray:
    """Coordinates on the leading axes; vectors with fewer dimensions have zeros at the end."""
    found = vectors @ axes.get(vectors.shape[1], np.eye(vectors.shape[1])[:, :LEADING])
    return np.pad(found, ((0, 0), (0, LEADING - found.shape[1])))


def _cells(axes: dict[int, np.ndarray], width: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims = batch.column("dims").to_numpy()
            for d in np.unique(dims):
                rows = batch.filter(pa.array(dims == d))
                unit = _unit(_matrix(rows.column("vector")))
                cells = np.floor(_project(unit, axes) / width).astype(np.int64)
                flat = pa.array(unit.ravel())
                lists = lambda values, n: pa.ListArray.from_arrays(np.arange(len(unit) + 1, dtype=np.int32) * n, values)
                yield pa.RecordBatch.from_arrays(
                    [*(rows.column(c) for c in ("label", "dims")), lists(pa.array(cells.ravel()), LEADING), rows.column("class_id"), rows.column("n"), lists(flat, int(d))],
                    names=["label", "dims", "cells", "class_id", "n", "unit"],
                )

    return run


def _blocks(axes: dict[int, np.ndarray]):
    """Consecutive vectors of one label and number of dimensions as one row."""

    def row(part: pa.Table) -> pa.RecordBatch:
        unit = _matrix(part.column("unit").combine_chunks())
        at = _project(unit, axes)
        ids, n = (part.column(c).to_numpy() for c in ("class_id", "n"))
        return pa.RecordBatch.from_pylist([{
            "block": int(ids[0]), "label": part.column("label")[0].as_py(), "dims": unit.shape[1], "low": at.min(axis=0).tolist(),
            "high": at.max(axis=0).tolist(), "ids": ids.tobytes(), "counts": n.tobytes(), "units": unit.tobytes(), "at": at.tobytes(),
        }], schema=_BLOCK)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = np.stack([batch.column(c).to_numpy() for c in ("label", "dims")], axis=1)
            cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist(), batch.num_rows]
            for start, end in zip(cuts[:-1], cuts[1:]):
                if waiting and (waiting[-1].column("label")[0], waiting[-1].column("dims")[0]) != (batch.column("label")[start], batch.column("dims")[start]):
                    yield row(pa.Table.from_batches(waiting))
                    waiting = []
                while start < end:
                    room = BLOCK - sum(b.num_rows for b in waiting)
                    waiting.append(batch.slice(start, min(room, end - start)))
                    start += waiting[-1].num_rows
                    if waiting[-1].num_rows == room:
                        yield row(pa.Table.from_batches(waiting))
                        waiting = []
        if waiting:
            yield row(pa.Table.from_batches(waiting))

    return run


_BLOCK = pa.schema([
    ("block", pa.int64()), ("label", pa.int64()), ("dims", pa.int64()), ("low", pa.list_(pa.float64())), ("high", pa.list_(pa.float64())),
    ("ids", pa.binary()), ("counts", pa.binary()), ("units", pa.binary()), ("at", pa.binary()),
])
_BLOCK_SQL = "block long, label long, dims long, low array<double>, high array<double>, ids binary, counts binary, units binary, at binary"


class _Side:
    """One block of a joined pair."""

    def __init__(self, row: dict, side: str) -> None:
        self.ids = np.frombuffer(row[f"{side}_ids"], np.int64)
        self.counts = np.frombuffer(row[f"{side}_counts"], np.int64)
        self.units = np.frombuffer(row[f"{side}_units"]).reshape(len(self.ids), -1)
        self.at = np.frombuffer(row[f"{side}_at"]).reshape(len(self.ids), -1)
        self.links = np.zeros(len(self.ids), np.int64)


def _join_intervals(a: _Side, b: _Side, i: slice, j: slice, least: float, reach: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Joins two intervals; yields links, as class ids, that connect whatever is linked."""
    low, high = np.maximum(a.at[i].min(axis=0), b.at[j].min(axis=0)), np.minimum(a.at[i].max(axis=0), b.at[j].max(axis=0))
    if (np.maximum(low - high, 0) ** 2).sum() > reach**2:
        return
    if max(i.stop - i.start, j.stop - j.start) > INTERVAL:
        halves = [[slice(s.start, (s.start + s.stop) // 2), slice((s.start + s.stop) // 2, s.stop)] if s.stop - s.start > INTERVAL // 2 else [s] for s in (i, j)]
        for x in halves[0]:
            for y in halves[1]:
                if a is not b or x.start <= y.start:
                    yield from _join_intervals(a, b, x, y, least, reach)
        return
    near = a.units[i] @ b.units[j].T >= least
    if a is b and i == j:
        np.fill_diagonal(near, False)
    if not near.any():
        return
    a.links[i] += near @ b.counts[j]
    if a is not b or i != j:
        b.links[j] += near.T @ a.counts[i]
    none = len(near) + 1
    rows = np.where(near.any(axis=1), np.arange(len(near)), none)
    while True:  # the smallest row reachable from each row and column
        columns = np.where(near, rows[:, None], none).min(axis=0)
        after = np.minimum(rows, np.where(near, columns, none).min(axis=1))
        if (after == rows).all():
            break
        rows = after
    ids = a.ids[i]
    for part, own in ((rows, ids), (columns, b.ids[j])):
        linked = part < none
        yield own[linked], ids[part[linked]]


def _join_blocks(least: float):
    reach = math.sqrt(max(0.0, 2 - 2 * least)) + 1e-6

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1).to_pylist()[0]
                a = _Side(row, "a")
                b = a if row["a_block"] == row["b_block"] else _Side(row, "b")
                found = [*_join_intervals(a, b, slice(0, len(a.ids)), slice(0, len(b.ids)), least, reach)]
                pairs = np.unique(np.concatenate([np.stack(p, axis=1) for p in found]), axis=0) if found else np.zeros((0, 2), np.int64)
                pairs = pairs[pairs[:, 0] != pairs[:, 1]]
                counted = [(s.ids[s.links > 0], s.links[s.links > 0]) for s in ({id(a): a, id(b): b}).values()]
                ids = np.concatenate([*(i for i, _ in counted), pairs[:, 0]])
                links = np.concatenate([*(n for _, n in counted), np.zeros(len(pairs), np.int64)])
                other = np.concatenate([*(i for i, _ in counted), pairs[:, 1]])
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (ids, links, other)], names=["class_id", "links", "other"])

    return run


def similar_vectors(embeddings: DataFrame, least: float = 0.98) -> DataFrame:
    """Each vector with its number of links and its group.

    ``embeddings`` has vec_id, embedding (a list of numbers) and label (a whole number). Vectors
    are linked if their labels and lengths are equal and their cosine is ``least`` or more.
    Returns one row per input row: vec_id, n_links (rows linked with it, repeats counted),
    component_id (the smallest vec_id that links lead to, itself included) and kept (vec_id =
    component_id). A vector that is null, empty, zero or has null or non-finite components, or
    whose label is null, has no links. Equal vectors are compared once, however many there are.
    """
    vector = F.col("embedding").cast("array<double>")
    limit = float(np.finfo(float).max)
    usable = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) <= limit)) & F.exists("vector", lambda x: x != 0) & F.col("label").isNotNull()
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), vector.alias("vector"))
    rows = rows.withColumn("usable", F.coalesce(usable, F.lit(False)))
    prints = [F.xxhash64("label", "vector").alias("print_a"), F.xxhash64(F.lit(1), "vector", "label").alias("print_b")]
    keyed = rows.where("usable").select("*", *prints)
    classes = (
        keyed.groupBy("print_a", "print_b")
        .agg(F.first("label").alias("label"), F.first("vector").alias("vector"), F.min("vec_id").alias("least_id"), F.count("*").alias("n"))
        .withColumn("class_id", F.monotonically_increasing_id()).withColumn("dims", F.size("vector").cast("long")).checkpoint()
    )
    axes = _rotations(classes)
    reach = math.sqrt(2 - 2 * least)
    sequence = classes.select("label", "dims", "class_id", "n", "vector").mapInArrow(
        _cells(axes, reach), "label long, dims long, cells array<long>, class_id long, n long, unit array<double>"
    )
    order = ["label", "dims", "cells", "class_id"]
    blocks = sequence.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_blocks(axes), _BLOCK_SQL).checkpoint()

    width = lambda bound: F.floor(F.col(bound)[0] / reach)
    boxes = blocks.select("block", "label", "dims", "low", "high")
    a = boxes.select("label", "dims", F.explode(F.sequence(width("low") - 1, width("high") + 1)).alias("cell"), *(F.col(c).alias(f"a_{c}") for c in ("block", "low", "high")))
    b = boxes.select("label", "dims", F.explode(F.sequence(width("low"), width("high"))).alias("cell"), *(F.col(c).alias(f"b_{c}") for c in ("block", "low", "high")))
    gap = lambda k: F.greatest(F.lit(0.0), F.col("a_low")[k] - F.col("b_high")[k], F.col("b_low")[k] - F.col("a_high")[k])
    near = sum((gap(k) * gap(k) for k in range(LEADING)), F.lit(0.0)) <= (reach + 1e-6) ** 2
    pairs = a.join(b, ["label", "dims", "cell"]).where(near).select(
        F.least("a_block", "b_block").alias("a_block"), F.greatest("a_block", "b_block").alias("b_block")
    ).distinct()
    side = lambda s: blocks.select(*(F.col(c).alias(f"{s}_{c}") for c in ("block", "ids", "counts", "units", "at")))
    found = pairs.join(side("a"), "a_block").join(side("b"), "b_block").mapInArrow(_join_blocks(least), "class_id long, links long, other long").checkpoint()

    links = found.groupBy("class_id").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select("class_id", "other")).toDF("class_id", "component")
    told = classes.select("print_a", "print_b", "class_id", "n", "least_id").join(links, "class_id", "left").join(groups, "class_id", "left")
    told = told.withColumn("component", F.coalesce("component", "class_id")).checkpoint()
    least_ids = told.groupBy("component").agg(F.min("least_id").alias("component_id"))
    told = told.join(least_ids, "component").select("print_a", "print_b", (F.col("n") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), "component_id")
    linked = keyed.select("vec_id", "print_a", "print_b").join(told, ["print_a", "print_b"]).select("vec_id", "n_links", "component_id")
    alone = rows.where("not usable").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.union(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
