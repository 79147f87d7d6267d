"""A recurrent labeller of page blocks: a bidirectional LSTM in numpy.

It reads a page's blocks in order, each as hashed names of its tag path and hashed words, and
tells for every block whether it belongs to the main text. Both directions carry what the rest
of the page looks like, so a block is judged in its surroundings.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np

from pitchline.llm.page_blocks import Block
from pitchline.llm.words import hash_words

#: Widths of the hashed tag path, of the hashed words and of one direction's state.
PATH, WORDS, STATE = 256, 32, 16
INPUT = PATH + WORDS + 3


def block_features(pages: list[list[Block]]) -> tuple[np.ndarray, np.ndarray]:
    """One row for each block of all pages, and the number of blocks of each page."""
    blocks = [b for page in pages for b in page]
    out = np.zeros((len(blocks), INPUT), dtype=np.float32)
    paths: dict[tuple[str, ...], list[int]] = {}
    for i, block in enumerate(blocks):
        if block.path not in paths:
            paths[block.path] = sorted({zlib.crc32(w.encode()) % PATH for name in block.path for w in name.split()})
        out[i, paths[block.path]] = 1
    encoded = [b.text.encode("utf-8", "replace") for b in blocks]
    offsets = np.concatenate(([0], np.cumsum([len(t) for t in encoded]))).astype(np.int64)
    words = hash_words(np.frombuffer(b"".join(encoded), np.uint8), offsets)
    count = np.diff(words.first)
    owner = np.repeat(np.arange(len(blocks)), count)
    buckets = np.bincount(owner * WORDS + (words.hashes >> np.uint64(59)).astype(np.int64), minlength=len(blocks) * WORDS)
    out[:, PATH : PATH + WORDS] = buckets.reshape(-1, WORDS) / np.maximum(count, 1)[:, None]
    out[:, -3] = np.log1p(count) / 5
    out[:, -2] = [b.linked for b in blocks]
    out[:, -1] = 1
    return out, np.array([len(p) for p in pages], dtype=np.int64)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class _Order:
    """Blocks of several pages step by step: at step t the t-th blocks of all pages that have one."""

    steps: list[np.ndarray]

    @classmethod
    def of(cls, lengths: np.ndarray, backwards: bool) -> _Order:
        first = np.concatenate(([0], np.cumsum(lengths)[:-1]))
        longest = np.argsort(-lengths, kind="stable")
        first, lengths = first[longest], lengths[longest]
        active = np.searchsorted(-lengths, -np.arange(1, lengths.max(initial=0) + 1), side="right")
        return cls([(first + lengths - 1 - t if backwards else first + t)[:n] for t, n in enumerate(active)])


class BlockLabeller:
    """Weights of both directions and of the output; ``fit`` trains them, ``main_text`` applies them."""

    def __init__(self, seed: int = 0) -> None:
        draw = np.random.default_rng(seed)
        scale = lambda *shape: (draw.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
        self.weights = {f"{d}{k}": scale(n, 4 * STATE) for d in "fb" for k, n in (("x", INPUT), ("h", STATE))}
        self.weights["out"] = scale(2 * STATE + 1, 1)

    def _read(self, features: np.ndarray, order: _Order, side: str) -> tuple[np.ndarray, list]:
        """The state after each block, and what training needs of each step."""
        given = features @ self.weights[f"{side}x"]
        states = np.zeros((len(features), STATE), dtype=np.float32)
        n = len(order.steps[0]) if order.steps else 0
        h = c = np.zeros((n, STATE), dtype=np.float32)
        kept = []
        for at in order.steps:
            h, c = h[: len(at)], c[: len(at)]
            gates = given[at] + h @ self.weights[f"{side}h"]
            i, f, o = (_sigmoid(gates[:, k * STATE : (k + 1) * STATE]) for k in range(3))
            g = np.tanh(gates[:, 3 * STATE :])
            after = f * c + i * g
            kept.append((h, c, i, f, o, g, np.tanh(after)))
            h, c = o * kept[-1][-1], after
            states[at] = h
        return states, kept

    def _both(self, features: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, list]:
        orders = [_Order.of(lengths, side == "b") for side in "fb"]
        read = [self._read(features, order, side) for order, side in zip(orders, "fb")]
        hidden = np.concatenate([r[0] for r in read] + [np.ones((len(features), 1), np.float32)], axis=1)
        return hidden, [(order, kept) for order, (_, kept) in zip(orders, read)]

    def main_text(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Whether each block belongs to its page's main text."""
        hidden, _ = self._both(features, lengths)
        return (hidden @ self.weights["out"])[:, 0] > 0

    def _slopes(self, features: np.ndarray, lengths: np.ndarray, main: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean cross-entropy, and its derivatives by all weights (back-propagation through the page)."""
        hidden, read = self._both(features, lengths)
        p = _sigmoid(hidden @ self.weights["out"])[:, 0]
        loss = -np.log(np.maximum(np.where(main, p, 1 - p), 1e-12)).mean()
        error = ((p - main) / len(main)).astype(np.float32)[:, None]
        slopes = {"out": hidden.T @ error}
        back = error @ self.weights["out"].T
        for k, (side, (order, kept)) in enumerate(zip("fb", read)):
            wanted = back[:, k * STATE : (k + 1) * STATE]
            by_gates = np.zeros((len(features), 4 * STATE), dtype=np.float32)
            by_state = np.zeros((STATE, 4 * STATE), dtype=np.float32)
            dh = dc = np.zeros((0, STATE), dtype=np.float32)
            for at, (h, c, i, f, o, g, t) in zip(reversed(order.steps), reversed(kept)):
                more = ((0, len(at) - len(dh)), (0, 0))
                dh, dc = np.pad(dh, more) + wanted[at], np.pad(dc, more)
                dc = dc + dh * o * (1 - t * t)
                gates = np.concatenate([dc * g * i * (1 - i), dc * c * f * (1 - f), dh * t * o * (1 - o), dc * i * (1 - g * g)], axis=1)
                by_gates[at] = gates
                by_state += h.T @ gates
                dh, dc = gates @ self.weights[f"{side}h"].T, dc * f
            slopes[f"{side}x"], slopes[f"{side}h"] = features.T @ by_gates, by_state
        return float(loss), slopes

    def fit(self, pages: list[tuple[list[Block], list[bool]]], passes: int = 30, goal: float = 0.002, seed: int = 0) -> BlockLabeller:
        """Train on pages with known blocks (Adam) until the loss of a pass falls under ``goal``."""
        draw = np.random.default_rng(seed)
        pages = [p for p in pages if p[0]]
        mean = {k: np.zeros_like(w) for k, w in self.weights.items()}
        square = {k: np.zeros_like(w) for k, w in self.weights.items()}
        step = 0
        for _ in range(passes if pages else 0):
            losses = []
            for chosen in np.array_split(draw.permutation(len(pages)), max(1, len(pages) // 32)):
                features, lengths = block_features([pages[i][0] for i in chosen])
                loss, slopes = self._slopes(features, lengths, np.array([m for i in chosen for m in pages[i][1]]))
                losses.append(loss)
                step += 1
                for k, slope in slopes.items():
                    mean[k] += 0.1 * (slope - mean[k])
                    square[k] += 0.01 * (slope**2 - square[k])
                    self.weights[k] -= 0.01 * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)
            if np.mean(losses) < goal:
                break
        return self
