"""Hard negatives: rows of another label that come close to an anchor, but not as close as its positives.

Vectors are sorted along a Hilbert curve through their leading principal axes and written as
Parquet rows of whole blocks, each with a zone map: the least and greatest value of every
dimension. For a query, a zone map bounds all scores of its block from both sides. So the zone
maps alone tell which blocks can hold one of the best rows of the query's score window, and only
those are read and compared. The curve decides how much is left out, never the result.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchline.llm.positions import with_positions
from pitchline.llm.sampling import hash_sample
from pitchline.session import new_run_dir

#: Vectors in a block of candidates, and queries compared with it at once.
BLOCK = 2048
#: Zone maps that a task looks at together.
ZONES = 1024
#: Principal axes that the curve runs through, and bits of each.
AXES, BITS = 6, 8
#: Vectors that the axes are fitted on.
AXES_SAMPLE = 4000
#: Scores up to this size are exact in double precision.
_EXACT = 2.0**53


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place of each row of ``cells`` (whole numbers of ``bits`` bits) on the Hilbert curve."""
    axes = cells.astype(np.int64).T.copy()
    top = 1 << (bits - 1)
    level = top
    while level > 1:  # undo the turns of each level, coarse to fine
        low = level - 1
        for axis in axes:
            inside = (axis & level) == 0
            swap = np.where(inside, (axes[0] ^ axis) & low, 0)
            axes[0] ^= np.where(inside, swap, low)
            axis ^= swap
        level >>= 1
    for k in range(1, len(axes)):
        axes[k] ^= axes[k - 1]
    turn = np.zeros_like(axes[0])
    level = top
    while level > 1:
        turn ^= np.where(axes[-1] & level, level - 1, 0)
        level >>= 1
    axes ^= turn
    place = np.zeros_like(turn)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            place = (place << 1) | ((axis >> bit) & 1)
    return place


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _curve(sample: np.ndarray):
    """A function from vectors to places on the curve through the sample's principal axes."""
    middle = sample.mean(axis=0)
    _, axes = np.linalg.eigh((sample - middle).T @ (sample - middle))
    axes = axes[:, ::-1][:, :AXES]
    spread = 3 * ((sample - middle) @ axes).std(axis=0) + 1e-9

    def place(vectors: np.ndarray) -> np.ndarray:
        if vectors.shape[1] != len(axes):
            return np.zeros(len(vectors), np.int64)
        at = (vectors - middle) @ axes / spread
        return hilbert_index(np.clip((at + 1) * (1 << (BITS - 1)), 0, (1 << BITS) - 1).astype(np.int64), BITS)

    return place


def _place(place):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims = batch.column("dims").to_numpy()
            at = np.zeros(len(dims), np.int64)
            for d in np.unique(dims):
                at[dims == d] = place(_matrix(batch.filter(pa.array(dims == d)).column("vector")).astype(float))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(at)], names=[*batch.schema.names, "place"])

    return run


def _packed(rows: DataFrame, keys: Sequence[str], numbers: Sequence[str], key: str) -> DataFrame:
    """``rows`` along the curve, each ``BLOCK`` of them that agree on ``keys`` as one row, numbered by ``key``.

    The row holds their vectors, their other numbers and their zone map.
    """

    def pack(part: pa.Table) -> pa.Table:
        vectors = _matrix(part.column("vector").combine_chunks())
        low, high = vectors.min(axis=0), vectors.max(axis=0)
        kind = next(t for t in (np.int16, np.int32, np.int64) if np.iinfo(t).min <= low.min() and high.max() <= np.iinfo(t).max)
        return pa.table({
            **{k: part.column(k).slice(0, 1) for k in keys}, "n": [len(part)], "low": [low], "high": [high],
            "vectors": [vectors.astype(kind).tobytes()], **{c: [part.column(c).to_numpy().tobytes()] for c in numbers},
        })

    schema = ", ".join([*(f"{k} long" for k in keys), "n long, low array<long>, high array<long>", *(f"{c} binary" for c in ("vectors", *numbers))])
    placed = with_positions(rows.withColumn("_keys", F.struct(*keys)), "_keys", ["place", numbers[0]]).drop("_keys")
    blocks = placed.groupBy(*keys, F.floor(F.col("position") / BLOCK)).applyInArrow(pack, schema)
    return blocks.withColumn(key, F.monotonically_increasing_id())


def _vectors(row: dict, n: int, dims: int, column: str = "vectors") -> np.ndarray:
    return np.frombuffer(row[column], np.dtype(f"i{len(row[column]) // (n * dims)}")).reshape(n, dims).astype(float)


def _numbers(row: dict, *columns: str) -> list[np.ndarray]:
    return [np.frombuffer(row[c], np.int64) for c in columns]


def _choose(same: bool, k: int):
    """Blocks that some query of a chunk must read, by their zone maps."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for i in range(b.num_rows) for r in b.slice(i, 1).to_pylist()):
            queries = _vectors(row, row["n"], row["dims"])
            label, least, most = _numbers(row, "label", "least", "most")
            zones = row["zones"]
            low, high = (np.array([z[c] for z in zones], float).T for c in ("low", "high"))
            up, down = np.maximum(queries, 0), np.minimum(queries, 0)
            best, worst = up @ high + down @ low, up @ low + down @ high
            of = np.array([z["label"] for z in zones])[None, :]
            open_ = ((of == label[:, None]) == same) & (best >= least[:, None]) & (worst <= most[:, None])
            # A block that lies in the window as a whole holds k rows, the query itself aside, of this score or more.
            sure = open_ & (worst >= least[:, None]) & (best <= most[:, None]) & (np.array([z["n"] for z in zones]) > k)
            enough = np.where(sure, worst, -np.inf).max(axis=1)
            needed = np.flatnonzero((open_ & (best >= enough[:, None])).any(axis=0))
            blocks = np.array([z["block"] for z in zones], np.int64)[needed]
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(blocks), row["chunk"])), pa.array(blocks)], names=["chunk", "block"])

    return run


def _compare(same: bool, k: int):
    """The best ``k`` rows of a block for each query of a chunk."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for i in range(b.num_rows) for r in b.slice(i, 1).to_pylist()):
            queries = _vectors(row, row["n"], row["dims"])
            query, anchor, label, least, most = _numbers(row, "query", "anchor", "label", "least", "most")
            (ids,) = _numbers(row, "ids")
            vectors = _vectors(row, len(ids), row["dims"], "block_vectors")
            if np.abs(queries).sum(axis=1).max() * np.abs(vectors).max() >= _EXACT:
                queries, vectors = queries.astype(np.int64), vectors.astype(np.int64)
            order = np.argsort(ids)  # equal scores: smaller ids first
            ids, scores = ids[order], (queries @ vectors[order].T).astype(np.int64)
            fits = ((label == row["block_label"]) == same)[:, None] & (scores >= least[:, None]) & (scores <= most[:, None]) & (ids != anchor[:, None])
            found = []
            rows = np.flatnonzero(fits.any(axis=1))
            scores, fits = scores[rows], fits[rows]
            ranked = np.where(fits, scores, np.iinfo(np.int64).min)
            for _ in range(min(k, len(ids))):
                if not len(rows):
                    break
                at = ranked.argmax(axis=1)
                here = np.arange(len(rows))
                left = fits[here, at]
                found.append((query[rows[left]], ids[at[left]], scores[here[left], at[left]]))
                fits[here, at], ranked[here, at] = False, np.iinfo(np.int64).min
            columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * 3
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["query", "found_id", "score"])

    return run


def _best(queries: DataFrame, blocks: DataFrame, same: bool, k: int) -> DataFrame:
    """The ``k`` rows with the highest scores for each query, as query, found_id, score and rank.

    ``queries`` has query (a number of its own), anchor (a vec_id, which is left out), label, dims,
    place, vector, and the window ``least`` to ``most`` that scores must lie in. Found rows have
    the query's label if ``same``, else another.
    """
    chunks = _packed(queries, ["dims"], ["query", "anchor", "label", "least", "most"], "chunk").drop("low", "high").checkpoint()
    packs = max(1, -(-blocks.select("block").count() // ZONES))
    pack = F.pmod(F.xxhash64("block"), F.lit(packs))
    zones = blocks.groupBy("dims", pack.alias("pack")).agg(F.collect_list(F.struct("block", "label", "n", "low", "high")).alias("zones"))
    looks = chunks.withColumn("pack", F.explode(F.sequence(F.lit(0), F.lit(packs - 1)).cast("array<long>"))).join(zones, ["dims", "pack"])
    reads = looks.mapInArrow(_choose(same, k), "chunk long, block long")
    met = reads.join(blocks.select("block", F.col("label").alias("block_label"), "ids", F.col("vectors").alias("block_vectors")), "block").join(chunks, "chunk")
    found = met.mapInArrow(_compare(same, k), "query long, found_id long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    embeddings: DataFrame, every: int = 50, positives: int = 5, negatives: int = 3, window: tuple[int, int] = (50, 95), scale: int = 256
) -> DataFrame:
    """Negatives for each anchor and positive: the best-scoring rows of other labels whose score lies
    between the two percentages in ``window`` of the positive's.

    ``embeddings`` has vec_id, label and embedding. Components are taken as floor(scale * x); a
    score is the inner product of two such vectors. Anchors are the rows whose vec_id ``every``
    divides, their positives the best-scoring other rows of the label. Equal scores: smaller vec_id
    first. Rows with a null id or label, or an embedding that is null, empty or holds null or
    non-finite components, take no part; vectors of different lengths don't meet. Of rows that
    share a vec_id, the one with the smallest label, then vector, counts. Returns anchor_id,
    positive_id, rank (from 1), negative_id, positive_score and negative_score.
    """
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) <= float(np.finfo(float).max))) & (F.size("vector") > 0)
    whole = F.transform("vector", lambda x: F.floor(x * float(scale)))
    rows = (
        embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), vector.alias("vector"))
        .where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite).withColumn("vector", whole)
        .groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*").withColumn("dims", F.size("vector").cast("long"))
    )
    rows = rows.checkpoint()
    known = hash_sample(rows, F.col("vec_id"), AXES_SAMPLE).select("vector").toPandas()["vector"]
    longest = max(map(len, known), default=1)
    place = _curve(np.array([v for v in known if len(v) == longest] or [[0]], float))
    placed = rows.mapInArrow(_place(place), "vec_id long, label long, vector array<long>, dims long, place long")

    folder = new_run_dir(embeddings.sparkSession, "candidates")
    _packed(placed.withColumnRenamed("vec_id", "ids"), ["label", "dims"], ["ids"], "block").write.parquet(folder)
    blocks = embeddings.sparkSession.read.parquet(folder)

    anchors = placed.where(F.col("vec_id") % every == 0).withColumnRenamed("vec_id", "anchor").checkpoint()
    most = F.lit(2**62)
    near = _best(anchors.select("*", F.col("anchor").alias("query"), (-most).alias("least"), most.alias("most")), blocks, True, positives)
    near = near.where("score >= 0").select(F.col("query").alias("anchor"), F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score"))
    near = near.withColumn("query", F.monotonically_increasing_id()).checkpoint()
    low, high = window
    windows = near.join(anchors, "anchor").select(
        "query", "anchor", "label", "dims", "vector", "place",
        F.expr(f"(positive_score * {low} + 99) div 100").alias("least"), F.expr(f"positive_score * {high} div 100").alias("most"),
    )
    return near.join(_best(windows, blocks, False, negatives), "query").select(
        F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
