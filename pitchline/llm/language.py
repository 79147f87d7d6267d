"""Language identification by unigram models of word pieces, summed over all segmentations.

Each language has a probability for every piece of one fixed public vocabulary. A word's
probability in a language is the sum over all ways to cut it into pieces, found by a forward
pass; a text's is the product over its words. So a word never seen before still tells by its
parts, and no choice of one segmentation is needed. Words are the letter runs of the whole
text in lower case; runs over ``MAX_WORD`` letters are cut there and scored in parts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START = "▁"
MAX_WORD = 31
#: Probability of a letter that no piece covers, in every language.
UNKNOWN = 1e-7
#: Words whose scores a Python worker keeps; when full, it starts anew.
CACHED_WORDS = 100_000

_LETTERS = re.compile(rf"[^\W\d_]{{1,{MAX_WORD}}}")
_MIX = np.uint64(0x9E3779B97F4A7C15)


def read_pieces(path: str) -> list[str]:
    """The pieces of a sentencepiece model that consist of letters, with or without the mark of a word start."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = {model.id_to_piece(i).lower() for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_byte(i) or model.is_unknown(i))}
    return sorted(p for p in pieces if p.removeprefix(START).isalpha() or p == START)


def letter_words(text: str | None) -> list[str]:
    words = _LETTERS.findall((text or "").lower())
    if all(map(str.isalpha, words)):
        return words
    # Signs such as ½, ² and Ⅳ look like letters to the pattern.
    return [letters for word in words if (letters := "".join(filter(str.isalpha, word)))]


class _Cuts:
    """Finds the vocabulary pieces at all places of many words at once."""

    def __init__(self, pieces: list[str]) -> None:
        self.longest = max(map(len, pieces), default=1)
        hashes = np.array([self._hash(p) for p in pieces], dtype=np.uint64)
        self.order = np.argsort(hashes)
        self.hashes = hashes[self.order]

    @staticmethod
    def _hash(piece: str) -> int:
        value = 0
        for char in piece:
            value = (value + ord(char)) * int(_MIX) % 2**64
        return value

    def find(self, words: list[str]) -> Iterator[tuple[np.ndarray, list[tuple[int, int, np.ndarray]]]]:
        """Of the words of each length: their places in ``words`` and (start, end, piece of each word).

        A piece index of -1 means no piece, -2 a single letter outside the vocabulary.
        """
        lengths = np.array([len(w) + 1 for w in words])
        for length in np.unique(lengths):
            at = np.flatnonzero(lengths == length)
            codes = np.array([START + words[i] for i in at], dtype=f"<U{length}").view(np.uint32).reshape(len(at), length).astype(np.uint64)
            found = []
            for start in range(length):
                value = np.zeros(len(at), dtype=np.uint64)
                for end in range(start + 1, min(length, start + self.longest) + 1):
                    value = (value + codes[:, end - 1]) * _MIX
                    place = np.minimum(np.searchsorted(self.hashes, value), len(self.hashes) - 1)
                    hit = self.hashes[place] == value
                    if hit.any() or end == start + 1:
                        found.append((start, end, np.where(hit, self.order[place], -2 if end == start + 1 else -1)))
            yield at, found


def _forward(length: int, cuts: list, table: np.ndarray, n: int) -> np.ndarray:
    """Summed probability of every beginning of the words: (letter, word, language)."""
    sums = np.zeros((length + 1, n, table.shape[1]))
    sums[0] = 1
    for start, end, piece in cuts:  # sorted by start, so sums[start] is complete
        sums[end] += sums[start] * table[piece]
    return sums


@dataclass
class LanguageModel:
    """Piece probabilities by language: rows are the pieces, then a row for unknown letters and one of zeros."""

    languages: list[str]
    pieces: list[str]
    table: np.ndarray
    _cuts: _Cuts | None = field(default=None, repr=False)
    _known: dict[str, int] = field(default_factory=dict, repr=False)
    _scores: list[np.ndarray] = field(default_factory=list, repr=False)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_cuts": None, "_known": {}, "_scores": []}

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Log probability of each word in each language."""
        self._cuts = self._cuts or _Cuts(self.pieces)
        out = np.empty((len(words), len(self.languages)))
        for at, cuts in self._cuts.find(words):
            length = cuts[-1][1]
            out[at] = np.log(_forward(length, cuts, self.table, len(at))[length])
        return out

    def text_scores(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Log probability of each text in each language, and its number of words."""
        split = [letter_words(t) for t in texts]
        if len(self._known) > CACHED_WORDS:
            self._known, self._scores = {}, []
        new = [*({w for words in split for w in words} - self._known.keys())]
        if new:
            self._known.update(zip(new, range(len(self._known), len(self._known) + len(new))))
            self._scores.append(self.word_scores(new))
            self._scores = [np.concatenate(self._scores)]
        out = np.zeros((len(texts), len(self.languages)))
        for i, words in enumerate(split):
            if words:
                out[i] = self._scores[0][np.fromiter(map(self._known.__getitem__, words), np.int64, len(words))].sum(axis=0)
        return out, np.array([len(w) for w in split])


def identify_language(text: Column, model: LanguageModel) -> Column:
    """Struct of the likeliest language and its probability among the model's languages.

    A text that is null or has no letter is ``und`` with score 0, as is every text if the
    model has no language.
    """
    shared = model

    @F.pandas_udf("language string, score double")
    def identify(texts: pd.Series) -> pd.DataFrame:
        language, score = [], []
        for k in range(0, len(texts), 500):
            sums, count = shared.text_scores(texts.iloc[k : k + 500].tolist()) if shared.languages else (None, np.zeros(len(texts[k : k + 500])))
            for i, n in enumerate(count):
                best = int(sums[i].argmax()) if n else -1
                language.append(shared.languages[best] if n else "und")
                score.append(1 / np.exp(sums[i] - sums[i, best]).sum() if n else 0.0)
        return pd.DataFrame({"language": language, "score": score})

    return identify(text)


def learn_languages(labelled: DataFrame, pieces: list[str], rounds: int = 4) -> LanguageModel:
    """Piece probabilities from texts in known languages, in the columns text and lang.

    ``labelled`` should be a bounded sample: its distinct words are gathered to fit the
    model by expectation maximisation over all segmentations.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = Counter()
            for text, lang in zip(batch["text"], batch["lang"]):
                counts.update((lang, w) for w in letter_words(text))
            yield pd.DataFrame([(lang, w, n) for (lang, w), n in counts.items()], columns=["lang", "word", "n"])

    rows = labelled.where("lang is not null").select(F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang"))
    counts = rows.mapInPandas(count, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counts["lang"].unique())
    code = {lang: k for k, lang in enumerate(languages)}
    place = {w: i for i, w in enumerate(dict.fromkeys(counts["word"]))}
    seen = np.zeros((len(place), len(languages)))
    seen[counts["word"].map(place), counts["lang"].map(code)] = counts["n"]

    table = np.zeros((len(pieces) + 2, len(languages)))
    table[:-2] = 1 / max(len(pieces), 1)
    table[-2] = UNKNOWN
    if languages:
        split = [*_Cuts(pieces).find([*place])]
        for _ in range(rounds):
            table[:-2] = _expected(split, seen, table) + 0.01
            table[:-2] /= table[:-2].sum(axis=0)
    return LanguageModel(languages, pieces, table)


def _expected(split: list, seen: np.ndarray, table: np.ndarray) -> np.ndarray:
    """How often each piece is expected in each language, over all segmentations of the seen words."""
    counts = np.zeros_like(table)
    for at, cuts in split:
        length = cuts[-1][1]
        left = _forward(length, cuts, table, len(at))
        right = np.zeros_like(left)
        right[length] = 1
        for start, end, piece in reversed(cuts):
            right[start] += table[piece] * right[end]
        share = seen[at] / left[length]
        for start, end, piece in cuts:
            part = left[start] * table[piece] * right[end] * share
            for k in range(table.shape[1]):
                counts[:, k] += np.bincount(piece % len(table), part[:, k], len(table))
    return counts[:-2]
