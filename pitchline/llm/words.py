"""Words and word shingles of whole texts as 64-bit hashes, computed on Arrow buffers.

A word is a maximal run of characters other than space and the controls 9 to 13;
A-Z count as a-z. A batch of texts is hashed as one byte array, so the cost is a
few array operations per byte and no Python object per word. Memory follows the
longest single text: batches are cut into slices of about ``SLICE_BYTES``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 500_000

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, *range(9, 14)]] = True
#: Byte classes that part letters and digits (1) from signs (2): "end.)" is a word and a run of signs.
WORDS_AND_SIGNS = np.where(_SPACE, 0, 2).astype(np.int8)
WORDS_AND_SIGNS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = 1
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)[_LOWER]
_BASE = 0x9E3779B97F4A7C15
_STEP = np.random.default_rng(11).integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (a bijection)."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _power(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, SLICE_BYTES), base, dtype=np.uint64)
        steps[0] = 1
        known = np.multiply.accumulate(steps)
        if n <= 4 * SLICE_BYTES:  # tables for an exceptionally long text aren't kept
            _powers[base] = known
    return known[:n]


@dataclass
class Words:
    """Words of consecutive texts: hashes, byte spans in ``data``, and each text's range of words."""

    data: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray  # text i has the words first[i] .. first[i + 1] - 1

    def text_ends(self) -> np.ndarray:
        """For each word the index after its text's last word."""
        return np.repeat(self.first[1:], np.diff(self.first))


def text_slices(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, row after the last, bytes, offsets into them) of slices of a string column; a null is empty."""
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    if not len(column):
        return
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, side="right")) - 1
        end = min(max(end, row + 1), len(column))
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def hash_words(data: np.ndarray, offsets: np.ndarray, classes: np.ndarray = ~_SPACE) -> Words:
    """The words of the texts that lie in ``data`` at ``offsets``.

    ``classes`` gives the class of each byte value; a word is a maximal run of bytes of one class other than 0.
    """
    n = len(data)
    kind = classes[data]
    solid, turn = kind != 0, kind[1:] != kind[:-1]
    edge = np.zeros(n + 1, dtype=bool)
    edge[offsets] = True
    before = np.concatenate(([True], turn)) if n else np.zeros(0, dtype=bool)
    after = np.concatenate((turn, [True])) if n else np.zeros(0, dtype=bool)
    starts = np.flatnonzero(solid & (before | edge[:n]))
    ends = np.flatnonzero(solid & (after | edge[1:])) + 1
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(_BYTE[data] * _power(_BASE, n), out=sums[1:])
    inverse = _power(pow(_BASE, -1, 2**64), n)
    hashes = mix((sums[ends] - sums[starts]) * inverse[starts]) if len(starts) else np.zeros(0, dtype=np.uint64)
    return Words(data, hashes, starts, ends, np.searchsorted(starts, offsets))


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each run of values from a start up to its end, the same wherever the run lies."""
    n = len(values)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(values * _power(_BASE, n), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power(pow(_BASE, -1, 2**64), n)[starts])


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and each text's range of them.

    A text with fewer words, but at least one, has one shingle: all its words.
    """
    n, last = len(words.hashes), words.text_ends()
    at = np.arange(n)
    opens = np.zeros(n + 1, dtype=bool)
    opens[words.first] = True
    at = at[(at + size <= last) | opens[:n]]
    out = np.zeros(len(at), dtype=np.uint64)
    padded, last = np.concatenate((words.hashes, np.zeros(size, dtype=np.uint64))), last[at]
    for k in range(size):
        out += np.where(at + k < last, padded[at + k], np.uint64(0)) * _STEP[k]
    return mix(out), np.searchsorted(at, words.first)
