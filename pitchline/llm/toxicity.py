"""Toxicity by a weighted lexicon, matched on folded text and normalised by length.

Folding undoes simple disguises: case, look-alike letters of other scripts and
digits or signs in place of letters. An Aho-Corasick automaton finds all terms in one pass
over a text of any length; a term matches at the start of a word. Terms inside an exception
phrase don't count. The summed weights, divided by the number of words, pass through a
logistic curve, so that the score estimates how likely a text is labelled toxic.
"""

from __future__ import annotations

import math
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Letters of other scripts that look like Latin ones, and signs used for letters.
LOOKALIKES = {
    "а": "a", "в": "b", "с": "c", "е": "e", "н": "h", "і": "i", "ј": "j", "к": "k", "м": "m", "о": "o", "р": "p",
    "ѕ": "s", "т": "t", "у": "y", "х": "x", "α": "a", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p",
    "τ": "t", "υ": "u", "χ": "x", "ı": "i", "ɡ": "g",
    "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a", "$": "s",
}

#: Longest and shortest start of a word that can become a term.
MIN_TERM, MAX_TERM = 3, 12
#: How surprising a term's share of toxic texts must be (log-likelihood ratio) to count.
MIN_SURPRISE = 24.0
#: Most surprising starts of words that terms are chosen from.
MAX_FOUND = 50_000


class _Folding(dict):
    """Translation table for str.translate, filled as characters turn up."""

    def __missing__(self, code: int) -> str:
        char = chr(code).lower()
        if char not in LOOKALIKES:
            char = unicodedata.normalize("NFKC", char).lower()
        char = "".join(LOOKALIKES.get(c, c if c.isalpha() else " ") for c in char)
        self[code] = char
        return char


_FOLDING = _Folding()


def fold_words(text: str | None) -> list[str]:
    """The words of a text after folding; everything that isn't a letter parts words."""
    return (text or "").translate(_FOLDING).split()


@dataclass
class Lexicon:
    """Weighted terms (starts of words), phrases in which they don't count, and the logistic curve."""

    terms: dict[str, float]
    exceptions: tuple[str, ...] = ()
    intercept: float = -3.0
    slope: float = 4.0
    _automaton: ahocorasick.Automaton | None = field(default=None, repr=False, compare=False)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_automaton": None}

    def automaton(self) -> ahocorasick.Automaton | None:
        if self._automaton is None and self.terms:
            self._automaton = ahocorasick.Automaton()
            for term, weight in self.terms.items():
                start = " " + " ".join(fold_words(term))
                self._automaton.add_word(start, (len(start), weight))
            for phrase in self.exceptions:
                whole = " " + " ".join(fold_words(phrase)) + " "
                self._automaton.add_word(whole, (len(whole), None))
            self._automaton.make_automaton()
        return self._automaton

    def density(self, text: str | None) -> float:
        """Weight of the terms found for every hundred words (short texts count as 20 words)."""
        words, automaton = fold_words(text), self.automaton()
        if not words or automaton is None:
            return 0.0
        hits, spared = [], []
        for end, (length, weight) in automaton.iter(f" {' '.join(words)} "):
            (spared if weight is None else hits).append((end - length + 1, end, weight))
        total = sum(w for a, b, w in hits if not any(c <= a and b <= d for c, d, _ in spared))
        return 100 * total / max(len(words), 20)

    def score(self, text: str | None) -> float:
        return 1 / (1 + math.exp(-self.intercept - self.slope * math.log1p(self.density(text))))


def toxicity_score(text: Column, lexicon: Lexicon) -> Column:
    """Score between 0 and 1 of a text column; a null or empty text gets the score of a text without terms."""
    shared = lexicon

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.score(t) for t in texts], dtype="float64")

    return score(text)


def _count_starts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Texts of either label that hold a word with each start, summed over a batch."""
    for batch in batches:
        counts = {0: Counter(), 1: Counter()}
        for text, toxic in zip(batch["text"], batch["toxic"]):
            words = set(fold_words(text))
            counts[int(toxic)].update({w[:n] for w in words for n in range(MIN_TERM, min(len(w), MAX_TERM) + 1)})
        found = [*(counts[0].keys() | counts[1].keys())]
        yield pd.DataFrame({"start": found, "toxic": [counts[1][s] for s in found], "clean": [counts[0][s] for s in found]})


def learn_lexicon(labelled: DataFrame, exceptions: tuple[str, ...] = ()) -> Lexicon:
    """A lexicon from texts labelled toxic (1) or not (0), in the columns text and toxic.

    A start of a word becomes a term if far more of the toxic texts hold it than chance
    allows; its weight is its log odds. Of starts that begin one another, the most surprising
    one stands for all. ``labelled`` should be a bounded sample. Without
    terms or with labels of one kind only, every text gets the share of toxic labels.
    """
    rows = labelled.where("toxic in (0, 1)").select(F.col("text").cast("string").alias("text"), F.col("toxic").cast("int").alias("toxic")).checkpoint()
    counts = dict(rows.groupBy("toxic").count().collect())
    n_toxic, n_clean = counts.get(1, 0), counts.get(0, 0)
    share = (n_toxic + 0.5) / (n_toxic + n_clean + 1)
    flat = Lexicon({}, exceptions, math.log(share / (1 - share)), 0.0)
    if not n_toxic or not n_clean:
        return flat

    starts = (
        rows.mapInPandas(_count_starts, "start string, toxic long, clean long")
        .groupBy("start").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    )
    q = n_toxic / (n_toxic + n_clean)
    part = F.col("toxic") / (F.col("toxic") + F.col("clean"))
    surprise = 2 * (F.col("toxic") * F.log(part / q) + F.when(F.col("clean") > 0, F.col("clean") * F.log((1 - part) / (1 - q))).otherwise(0))
    weight = F.log((F.col("toxic") + 0.5) / (n_toxic + 1)) - F.log((F.col("clean") + 0.5) / (n_clean + 1))
    found = (
        starts.where((F.col("toxic") > 2) & (part > max(0.8, q)) & (surprise > MIN_SURPRISE))
        .select("start", weight.alias("weight")).orderBy(F.desc(surprise), F.desc(F.length("start")), "start").limit(MAX_FOUND).collect()
    )
    lexicon = Lexicon(_clearest_terms(found), exceptions)
    if not lexicon.terms:
        return flat

    @F.pandas_udf("double")
    def density(texts: pd.Series) -> pd.Series:
        return pd.Series([lexicon.density(t) for t in texts], dtype="float64")

    known = rows.select(density("text").alias("density"), "toxic").toPandas()
    lexicon.intercept, lexicon.slope = _logistic(np.log1p(known["density"].to_numpy()), known["toxic"].to_numpy(float))
    return lexicon


def _clearest_terms(found: list) -> dict[str, float]:
    """Terms of which none begins another: the most surprising form of each word family."""
    terms: dict[str, float] = {}
    taken: set[str] = set()
    for row in found:
        starts = [row.start[:n] for n in range(MIN_TERM, len(row.start) + 1)]
        if row.start not in taken and not any(s in terms for s in starts):
            terms[row.start] = row.weight
            taken.update(starts)
    return terms


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Intercept and slope of a logistic regression with a slight pull to small slopes (Newton's method)."""
    design, fit = np.stack([np.ones_like(x), x], axis=1), np.zeros(2)
    pull = np.diag([1e-6, 0.1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ fit, -30, 30)))
        step = np.linalg.solve((design.T * (p * (1 - p))) @ design + pull, design.T @ (y - p) - pull @ fit)
        fit += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-8:
            break
    return float(fit[0]), float(max(fit[1], 0.0))
