"""Cross-entropy difference: how much more a text resembles target texts than the whole corpus.

Two bigram models, of the target texts and of all texts, share one vocabulary (all words of the
corpus) and one smoothing, so that their losses differ only by what was counted. A text's score is
the mean, over its tokens, of the background model's loss minus the target model's. Tokens are runs
of letters and digits, and runs of signs. A text that the models are learned from is scored without
its own counts, so that target texts aren't favoured for being known.

Every word and every word pair is counted under its own 64-bit hash, however many there are, and no
process holds all counts. Texts are dealt into chunks. Each chunk counts its words and pairs and
sends them, by ranges of their hashes, to where the chunks' counts are added up; the sums of what it
asked for come back to it. So a frequent word costs one entry a chunk, not one a text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchline.llm.words import WORDS_AND_SIGNS, Words, hash_words, mix, text_slices

#: Bytes of text that a chunk holds, and fewest chunks.
CHUNK_BYTES, CHUNKS = 8_000_000, 64
#: Ranges of hashes (as a power of two) for each ``RANGED_BYTES`` of text.
RANGE_BITS, RANGED_BYTES = 9, 50_000_000_000
#: What a model believes before it counts, in tokens: how often each word of the vocabulary occurs in the
#: corpus, and after each word the single words' shares. Few texts tell much by their pairs, so those weigh little.
PRIOR, PAIR_PRIOR = 4.0, 10_000.0
#: Distinct words that a task gathers before it passes their counts on.
HELD_WORDS = 2_000_000


def _merge(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, at = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
    counts = np.zeros((len(keys), 2), dtype=np.int64)
    np.add.at(counts, at, np.concatenate([c for _, c in parts]))
    return keys, counts


def _count_rows(keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(keys.astype(np.uint64).view(np.int64)), pa.array(counts[:, 0]), pa.array(counts[:, 1])], names=["key", "target", "every"])


_COUNTS = "key long, target long, every long"


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Words, np.ndarray]]:
    """Words of the texts, and for each word whether its text is a target."""
    for batch in batches:
        target = batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
        for row, end, data, offsets in text_slices(batch.column(0)):
            words = hash_words(data, offsets, WORDS_AND_SIGNS)
            yield words, np.repeat(target[row:end], np.diff(words.first))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[tuple[np.ndarray, np.ndarray]] = []
    for words, target in _slices(batches):
        keys, at = np.unique(words.hashes, return_inverse=True)
        held.append((keys, np.stack([np.bincount(at, target, len(keys)), np.bincount(at, minlength=len(keys))], axis=1).astype(np.int64)))
        if sum(len(k) for k, _ in held) > HELD_WORDS:
            held = [_merge(held)]
            if len(held[0][0]) > HELD_WORDS // 2:
                yield _count_rows(*held.pop())
    if held:
        yield _count_rows(*_merge(held))


@dataclass
class ChunkWords:
    """The words of some texts, each with the hash of it and the word before it (0 where a text begins)."""

    owner: np.ndarray
    words: np.ndarray
    before: np.ndarray
    pairs: np.ndarray
    starts: np.ndarray  # the texts that have words

    @classmethod
    def of(cls, words: Words) -> ChunkWords:
        length = np.diff(words.first)
        before = np.concatenate((np.zeros(1, dtype=np.uint64), words.hashes))[:-1]
        before[words.first[:-1][length > 0]] = 0
        return cls(np.repeat(np.arange(len(length)), length), words.hashes, before, mix(before * np.uint64(3) + words.hashes), np.flatnonzero(length))

    def counted(self) -> tuple[np.ndarray, np.ndarray]:
        """What is counted, and for which text: words, pairs and beginnings of texts."""
        begins = np.zeros(len(self.starts), dtype=np.uint64)
        return np.concatenate((self.words, self.pairs, begins)), np.concatenate((self.owner, self.owner, self.starts))


def _learned(targets: pa.ChunkedArray) -> np.ndarray:
    """By model (target, background) and text, whether the model counts the text."""
    targets = targets.combine_chunks()
    return np.stack([x.to_numpy(zero_copy_only=False) for x in (targets.fill_null(False), targets.is_valid())])


def _chunk_slices(texts: pa.Table) -> Iterator[tuple[int, int, ChunkWords]]:
    for row, end, data, offsets in text_slices(texts["text"].cast(pa.large_string()).combine_chunks()):
        yield row, end, ChunkWords.of(hash_words(data, offsets, WORDS_AND_SIGNS))


def _pack(numbers: np.ndarray) -> bytes:
    """Whole numbers in as few bytes as the greatest needs, all first bytes first, then all second ones:
    the many zeros shrink in the shuffle."""
    kind = np.min_scalar_type(numbers.max())
    return bytes([kind.itemsize]) + numbers.astype(kind).reshape(-1).view(np.uint8).reshape(-1, kind.itemsize).T.tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(packed, np.uint8, offset=1).reshape(packed[0], -1).T).view(f"u{packed[0]}").reshape(-1)


def _unpack_counts(packed: bytes) -> np.ndarray:
    return _unpack(packed).reshape(2, -1).astype(np.int64)


_ASKED = "chunk long, part long, keys binary, counts binary"
_ANSWERED = "chunk long, part long, counts binary"


def _ask(bits: int):
    """A chunk's own counts of all that it holds, in ranges of hashes."""

    def run(texts: pa.Table) -> pa.Table:
        learned, held = _learned(texts["target"]), []
        for row, end, chunk in _chunk_slices(texts):
            values, owner = chunk.counted()
            keys, at = np.unique(values, return_inverse=True)
            held.append((keys, np.stack([np.bincount(at, k[row:end][owner], len(keys)) for k in learned], axis=1).astype(np.int64)))
        keys, counts = _merge(held)
        parts, first = np.unique(keys >> np.uint64(64 - bits), return_index=True)
        spans = list(zip(first, [*first[1:], len(keys)]))
        columns = [
            pa.array(np.full(len(parts), texts["chunk"][0].as_py())), pa.array(parts.astype(np.int64)),
            pa.array([_pack(np.diff(keys[a:b], prepend=np.uint64(0))) for a, b in spans], pa.binary()), pa.array([_pack(counts[a:b].T) for a, b in spans], pa.binary()),
        ]
        return pa.table(columns, names=["chunk", "part", "keys", "counts"])

    return run


def _answer(asked: pa.Table) -> pa.Table:
    """For each chunk, the sums over all chunks of what it asked for."""
    keys = [np.cumsum(_unpack(k), dtype=np.uint64) for k in asked["keys"].to_pylist()]
    known, at = np.unique(np.concatenate(keys), return_inverse=True)
    counts = np.concatenate([_unpack_counts(c) for c in asked["counts"].to_pylist()], axis=1)
    sums = np.stack([np.bincount(at, k, len(known)) for k in counts]).astype(np.int64)
    ends = np.cumsum([len(k) for k in keys])
    answers = [_pack(sums[:, at[end - len(k) : end]]) for k, end in zip(keys, ends)]
    return pa.table([asked["chunk"], asked["part"], pa.array(answers, pa.binary())], names=["chunk", "part", "counts"])


def _own_counts(owner: np.ndarray, values: np.ndarray, places: int) -> np.ndarray:
    """How often each value, a place among ``places``, is there for the same text."""
    _, at, times = np.unique(owner * places + values, return_inverse=True, return_counts=True)
    return times[at]


def _losses(chunk: ChunkWords, keys: np.ndarray, sums: np.ndarray, learned: np.ndarray, totals: np.ndarray, size: int) -> np.ndarray:
    """The loss of each word under both models, without the counts of its own text where they hold it."""
    values, owner = chunk.counted()
    at = np.searchsorted(keys, values)
    own = _own_counts(owner, at, len(keys))
    n = len(chunk.words)
    # The count of the word before is that of the word one place ahead, or of the beginning.
    context = np.arange(n) - 1
    context[chunk.before == 0] = 2 * n + np.arange(len(chunk.starts))
    left_out, length = learned[:, chunk.owner], np.bincount(chunk.owner, minlength=learned.shape[1])[chunk.owner]

    def counts(k: int, places: np.ndarray) -> np.ndarray:
        return sums[k, at[places]] - left_out[k] * own[places]

    words, pairs = np.arange(n), np.arange(n, 2 * n)
    total = totals[:, None] - left_out * length
    out = np.empty((2, n))
    for k in range(2):
        # The prior weighs as much against either model's counts, so a word that neither has seen favours none.
        prior = PRIOR * (total[k] + 1) / (total[1] + 1)
        single = (counts(k, words) + prior) / (total[k] + prior * size)
        out[k] = -np.log((counts(k, pairs) + PAIR_PRIOR * single) / (counts(k, context) + PAIR_PRIOR))
    return out


def _score(totals: np.ndarray, size: int):
    def run(texts: pa.Table, answers: pa.Table) -> pa.Table:
        learned = _learned(texts["target"])
        count, means = np.zeros(texts.num_rows, dtype=np.int64), np.zeros((2, texts.num_rows))
        slices = list(_chunk_slices(texts))
        keys = np.unique(np.concatenate([np.unique(chunk.counted()[0]) for _, _, chunk in slices]))
        if len(keys):
            sums = np.concatenate([_unpack_counts(c) for c in answers.sort_by("part")["counts"].to_pylist()], axis=1)
        for row, end, chunk in slices:
            if len(chunk.words):
                count[row:end] = np.bincount(chunk.owner, minlength=end - row)
                for k, losses in enumerate(_losses(chunk, keys, sums, learned[:, row:end], totals, size)):
                    means[k, row:end] = np.bincount(chunk.owner, losses, end - row) / np.maximum(count[row:end], 1)
        none = count == 0
        columns = [pa.array(count), pa.array(means[0], mask=none), pa.array(means[1], mask=none), pa.array(means[1] - means[0])]
        found = pa.StructArray.from_arrays(columns, names=["n_tokens", "target_loss", "background_loss", "score"])
        return texts.drop_columns(["chunk"]).append_column("found", found)

    return run


def cross_entropy_difference(texts: DataFrame) -> DataFrame:
    """The rows of ``texts`` with ``found``: n_tokens, target_loss, background_loss and score, means over the tokens of a text.

    ``texts`` has the columns text and target. Both models are learned from the rows whose target is
    true or false; rows where it is null are new texts, which are only scored. The score is above 0
    for texts more like the target. A null or empty text has no tokens, null losses and score 0. A
    column ``found`` of the input is left out.
    """
    texts = texts.withColumn("text", F.col("text").cast("string"))
    sums = [F.sum("target").alias("target"), F.sum("every").alias("every")]
    words = texts.where("target is not null").select("text", "target").mapInArrow(_count_words, _COUNTS).groupBy("key").agg(*sums)
    *totals, size = words.agg(F.coalesce(F.sum("target"), F.lit(0)), F.coalesce(F.sum("every"), F.lit(0)), F.count("key") + 1).first()
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = RANGE_BITS + (n_bytes // RANGED_BYTES).bit_length()
    # The other columns travel under names of their own. A chunk is told by the row itself, so that a repeated task finds the same rows in it.
    others = {c: f"c{i}" for i, c in enumerate(texts.columns) if c not in ("text", "target", "found")}
    chunk = F.pmod(F.xxhash64(*texts.columns), F.lit(max(CHUNKS, n_bytes // CHUNK_BYTES)))
    dealt = texts.select("text", "target", *(F.col(f"`{c}`").alias(name) for c, name in others.items()), chunk.alias("chunk"))
    answered = dealt.groupBy("chunk").applyInArrow(_ask(bits), _ASKED).groupBy("part").applyInArrow(_answer, _ANSWERED)
    found = "found struct<n_tokens:bigint,target_loss:double,background_loss:double,score:double>"
    kind = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in dealt.drop("chunk").schema), found])
    scored = dealt.groupBy("chunk").cogroup(answered.groupBy("chunk")).applyInArrow(_score(np.array(totals), size), kind)
    return scored.select(*(F.col(others.get(c, c)).alias(c) for c in texts.columns if c != "found"), "found")
