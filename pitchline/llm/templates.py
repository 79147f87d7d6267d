"""Benchmark leaks by templates: texts compared with their numbers, names and units left open.

Every token is either itself or a typed placeholder: a number, a unit of measure or a name (a
capitalised word inside a sentence, unless it is in capitals throughout). As case may differ in a
copy, texts are also compared with their names as they are. Windows of the documents are joined by
hash with those of the benchmark items. A window has ``WINDOW`` template tokens, or more if it takes
more to hold enough literal ones. An item no longer than a window is one itself, for which
``MIN_SHORT`` literal tokens will do; phrasing with fewer of them is found by its own values. So a
question is found again with other numbers or names. Each run of tokens that agree is compared on its own: one value of the item must
stand for one value in the document throughout, otherwise only the phrasing is alike. An item is
leaked if runs that are consistent with one another cover enough of it, whatever else the document holds.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchline.llm.words import Words, hash_words, run_hashes, text_slices
from pitchline.operators.dimensions import small_side

#: Fewest tokens of a window, and fewest of them that aren't placeholders.
WINDOW = 8
MIN_LITERAL = 5
#: Fewest literal tokens of an item that is found as a whole with other values.
MIN_SHORT = 3
#: Bits of the filter that documents' windows pass before they are joined (8 MB, whatever the benchmark's size).
FILTER_BITS = 26
#: Items that are compared with a text at a time.
ITEMS_AT_ONCE = 16
#: Units of measure, money and time.
UNITS = """
mm cm m km inch inches foot feet yard yards mile miles mg g kg ton tons tonne tonnes ounce ounces pound pounds lb lbs
ml l litre litres liter liters gallon gallons second seconds minute minutes hour hours day days week weeks month months
year years cent cents dollar dollars euro euros usd eur gbp percent degree degrees celsius fahrenheit kmh mph
watt watts kwh volt volts
""".split()

#: A token, as a pattern and as the bytes between tokens.
_TOKEN = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"
_APART = np.array([not chr(b).isalnum() and b < 128 for b in range(256)])
_DIGIT = np.zeros(256, dtype=bool)
_DIGIT[48:58] = True
_UPPER = np.zeros(256, dtype=bool)
_UPPER[65:91] = True
_STOP = np.zeros(256, dtype=bool)
_STOP[[10, 13, 33, 46, 58, 63]] = True
_NUMBER, _UNIT, _NAME = (np.uint64(k) for k in (1, 2, 3))


def _unit_hashes() -> np.ndarray:
    data = " ".join(UNITS).encode()
    return np.sort(hash_words(np.frombuffer(data, np.uint8), np.array([0, len(data)])).hashes)


_UNIT_HASHES = _unit_hashes()


def _lower_accented(data: np.ndarray) -> np.ndarray:
    """UTF-8 bytes with the capitals from À to Þ in lower case (A-Z count as a-z in any case)."""
    capital = np.zeros(len(data), dtype=bool)
    capital[1:] = (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97)
    return data + capital * np.uint8(32)


def template_tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[Words, np.ndarray]:
    """The tokens of some texts, and their templates: each token's placeholder or its hash.

    The second template leaves names as they are, so it is the same in whatever case a text is written.
    The third one has no placeholders.
    """
    words = hash_words(_lower_accented(data), offsets, ~_APART)
    templates = np.stack([words.hashes] * 3)
    if not len(words.hashes):
        return words, templates
    digits = np.concatenate(([0], np.cumsum(_DIGIT[data])))
    stops = np.concatenate(([0], np.cumsum(_STOP[data])))
    before = np.concatenate(([0], words.ends[:-1]))
    opens = stops[words.starts] > stops[before]
    opens[words.first[:-1][np.diff(words.first) > 0]] = True
    second = data[np.minimum(words.starts + 1, words.ends - 1)]
    templates[0, _UPPER[data[words.starts]] & ~_UPPER[second] & ~opens] = _NAME
    near = np.minimum(np.searchsorted(_UNIT_HASHES, words.hashes), len(_UNIT_HASHES) - 1)
    templates[:2, _UNIT_HASHES[near] == words.hashes] = _UNIT
    templates[:2, digits[words.ends] - digits[words.starts] == words.ends - words.starts] = _NUMBER
    return words, templates


def _form(length: np.ndarray | int) -> tuple[np.ndarray | int, np.ndarray | int]:
    """Fewest tokens and fewest literal ones in the windows of items of these lengths."""
    return np.minimum(length, WINDOW), np.minimum(length, MIN_LITERAL)


def window_forms(lengths: set[int]) -> list[tuple[int, int]]:
    """The forms of windows that find items of these lengths."""
    short = {(n, MIN_SHORT) for n in lengths if MIN_SHORT <= n <= WINDOW}
    return sorted({tuple(map(int, _form(n))) for n in lengths if n} | short)


def _windows(words: Words, templates: np.ndarray, forms: list[tuple[int, int]], of_items: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Where windows of the given forms start, and their hashes.

    A window has the fewest tokens from its start, ``size`` or more, that hold ``least`` literal ones.
    ``of_items`` gives each text only the windows of the forms that are meant for its length.
    """
    length = np.repeat(np.diff(words.first), np.diff(words.first))
    own_size, own_least = _form(length)
    found = [(np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64))]
    for template in templates:
        literal = template > _NAME
        before, places = np.cumsum(literal) - literal, np.flatnonzero(literal)
        for size, least in forms:
            last = before + least - 1
            at = np.flatnonzero(last < len(places))
            ends = np.maximum(at + size, places[last[at]] + 1)
            fits = ends <= words.text_ends()[at]
            if of_items:
                fits &= (own_size[at] == size) & ((own_least[at] == least) | (least == MIN_SHORT) & (length[at] <= WINDOW))
            found.append((at[fits], run_hashes(template, at[fits], ends[fits])))
    at, hashes = map(np.concatenate, zip(*found))
    return at, hashes


@dataclass
class TemplateIndex:
    """Template windows of a few benchmark items, sorted by hash."""

    first: np.ndarray
    values: np.ndarray
    templates: np.ndarray
    forms: list[tuple[int, int]]
    hashes: np.ndarray
    places: np.ndarray

    @classmethod
    def of(cls, items: list[str]) -> TemplateIndex:
        words, templates = template_tokens(*_joined(items))
        forms = window_forms(set(np.diff(words.first).tolist()))
        at, hashes = _windows(words, templates, forms, of_items=True)
        order = np.argsort(hashes)
        return cls(words.first, words.hashes, templates, forms, hashes[order], at[order])

    def leaks(self, words: Words, templates: np.ndarray, min_share: float) -> Iterator[tuple[int, float, bool]]:
        """(item, share of its tokens found, whether all open places hold the item's own values) of the items in a text."""
        at, hashes = _windows(words, templates, self.forms)
        low, times = _found(self.hashes, hashes)
        seeds = np.repeat(at, times), self.places[_ranges(low, times)]
        runs: dict[int, dict[tuple[int, int], set]] = defaultdict(lambda: defaultdict(set))
        for _, item, place, at, size in self._runs(words, templates, *seeds):
            values = self._values(words, place, at, size)
            if values is not None:
                runs[item][place, place + size].add(values)
        for item, parts in runs.items():
            length = int(self.first[item + 1] - self.first[item])
            covered, same = _largest_consistent(parts, min_share * length)
            if covered and covered >= min_share * length:
                yield item, covered / length, same

    def _runs(self, words: Words, templates: np.ndarray, at: np.ndarray, place: np.ndarray) -> Iterator[tuple[int, ...]]:
        """Longest runs of agreeing tokens around the places of matching windows: text, item, place, token, length."""
        if not len(at):
            return
        item = np.searchsorted(self.first, place, side="right") - 1
        text = np.searchsorted(words.first, at, side="right") - 1
        # Pairs of tokens at one distance belong to one alignment of the item with the text.
        order = np.lexsort((place, place - at, item, text))
        at, place, item, text = (x[order] for x in (at, place, item, text))
        new = np.ones(len(at), dtype=bool)
        new[1:] = (np.diff(place - at) != 0) | (np.diff(item) != 0) | (np.diff(text) != 0)
        lead = np.flatnonzero(new)
        back = np.minimum(place - self.first[item], at - words.first[text])[lead]
        ahead = np.minimum(self.first[item + 1] - place, words.first[text + 1] - at)[lead]
        places, tokens = (_ranges(x[lead] - back, back + ahead) for x in (place, at))
        agree = (self.templates[:, places] == templates[:, tokens]).any(axis=0)
        edge = np.ones(len(agree) + 1, dtype=bool)
        edge[1:-1] = agree[1:] != agree[:-1]
        begins = np.cumsum(back + ahead) - back - ahead
        edge[begins] = True
        edges = np.flatnonzero(edge)
        seed = begins[np.cumsum(new) - 1] + place - places[begins][np.cumsum(new) - 1]
        run, first = np.unique(np.searchsorted(edges, seed, side="right") - 1, return_index=True)
        start, end = edges[run], edges[run + 1]
        yield from zip(*(x[agree[start]].tolist() for x in (text[first], item[first], places[start], tokens[start], end - start)))

    def _values(self, words: Words, place: int, at: int, size: int) -> tuple[tuple[int, int], ...] | None:
        """What stands for each value of the item's open places in a run, None if it differs within the run."""
        is_open = np.flatnonzero(self.templates[0, place : place + size] <= _NAME)
        values = set(zip(self.values[place + is_open].tolist(), words.hashes[at + is_open].tolist()))
        return tuple(sorted(values)) if len({v for v, _ in values}) == len(values) else None


def _joined(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of some texts and where each begins."""
    encoded = [t.encode() for t in texts]
    return np.frombuffer(b"".join(encoded), np.uint8), np.cumsum([0, *map(len, encoded)], dtype=np.int64)


def _found(known: np.ndarray, asked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each asked value begins in the sorted ones, and how often it is there."""
    low = np.searchsorted(known, asked)
    return low, np.searchsorted(known, asked, side="right") - low


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ranges of these starts and lengths, one after the other."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())


def _largest_consistent(parts: dict[tuple[int, int], set], least: float) -> tuple[int, bool]:
    """Most tokens of an item that runs with consistent values cover, and whether those are its own values.

    ``parts`` has, by range of the item, the values that stand for its own in each run of that range.
    The item's own values and then those of each run are completed by runs that fit them, longest first.
    """
    order = sorted(parts, key=lambda p: p[0] - p[1])
    most = len({k for p in order for k in range(*p)})
    if most < least:
        return 0, False
    by_values: dict[tuple, dict[tuple, tuple]] = {}

    def complete(chosen: dict[int, int]) -> tuple[int, bool]:
        covered: set[int] = set()
        same = True
        for part in order:
            shared = tuple(v for v, _ in next(iter(parts[part])) if v in chosen)
            if (part, shared) not in by_values:
                by_values[part, shared] = {tuple(dict(run)[v] for v in shared): run for run in sorted(parts[part])}
            run = by_values[part, shared].get(tuple(chosen[v] for v in shared))
            if run is not None:
                chosen.update(run)
                covered.update(range(*part))
                same = same and all(a == b for a, b in run)
        return len(covered), same

    best = complete({v: v for runs in parts.values() for run in runs for v, _ in run})
    for run in (run for part in order for run in sorted(parts[part])):
        if best[0] == most:
            break
        best = max(best, complete(dict(run)))
    return best


def _text_windows(forms: list[tuple[int, int]], known: np.ndarray | None):
    """Texts with the distinct hashes of their windows: those that pass the filter, or for items (no filter) their own.

    Texts without any are left out.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(0)
            for row, end, data, offsets in text_slices(texts):
                words, templates = template_tokens(data, offsets)
                at, hashes = _windows(words, templates, forms, of_items=known is None)
                if known is not None:
                    bit = hashes >> np.uint64(64 - FILTER_BITS)
                    passes = (known[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1
                    at, hashes = at[passes], hashes[passes]
                text = np.searchsorted(words.first, at, side="right") - 1
                order = np.lexsort((hashes, text))
                text, hashes = text[order], hashes[order]
                new = np.ones(len(text), dtype=bool)
                new[1:] = (np.diff(text) != 0) | (hashes[1:] != hashes[:-1])
                text, hashes = text[new], hashes[new]
                found, starts = np.unique(text, return_index=True)
                lists = pa.ListArray.from_arrays(pa.array([*starts, len(text)], pa.int32()), pa.array(hashes.view(np.int64)))
                yield pa.RecordBatch.from_arrays([texts.slice(row, end - row).take(pa.array(found)), lists], ["text", "windows"])

    return find


def _window_filter(windows: DataFrame) -> np.ndarray:
    """One bit for each value that the first ``FILTER_BITS`` bits of the windows' hashes take."""
    value = F.shiftrightunsigned("window", 64 - FILTER_BITS) + 1
    bits = windows.groupBy(F.bitmap_bucket_number(value).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(value)).alias("bits"))
    known = np.zeros((1 << FILTER_BITS) // 8, dtype=np.uint8)
    for bucket, part in bits.collect():
        known[(bucket - 1) * len(part) : bucket * len(part)] = np.frombuffer(part, np.uint8)
    return known


_LEAKS = "array<struct<item:string,share:double,same_values:boolean>>"


def _leaks_in(min_share: float):
    kind = pa.list_(pa.struct([("item", pa.string()), ("share", pa.float64()), ("same_values", pa.bool_())]))

    @F.arrow_udf(_LEAKS)
    def leaks(texts: pa.Array, items: pa.Array) -> pa.Array:
        out = []
        for text, asked in zip(texts, items):
            tokens, found = template_tokens(*_joined([text.as_py()])), []
            asked = asked.as_py()
            for k in range(0, len(asked), ITEMS_AT_ONCE):
                some = asked[k : k + ITEMS_AT_ONCE]
                index = TemplateIndex.of([i["text"] for i in some])
                found += [{"item": some[i]["item"], "share": b, "same_values": c} for i, b, c in index.leaks(*tokens, min_share)]
            out.append(found)
        return pa.array(out, kind)

    return leaks


def benchmark_leaks(texts: DataFrame, benchmark: DataFrame, min_share: float = 0.5) -> DataFrame:
    """The benchmark items that texts hold: text_sha256, item_id, share and same_values.

    ``texts`` has a column text, ``benchmark`` the columns item_id and text. There is one row for each
    different text and item, whatever the number of documents with that text: join them by
    ``sha2(text, 256)``. A text leaks an item if windows of it cover ``min_share`` of the item's tokens
    or more and its open places are consistent. Null or empty texts and items match nothing.

    The windows of both sides are joined as tables. Only texts that share a window with an item are
    written (below the checkpoint folder) and compared with it, some items at a time.
    """
    digest = F.sha2("text", 256)
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
    items = items.where("text is not null").distinct().withColumn("item", digest)
    different = items.select("item", "text").dropDuplicates(["item"])
    lengths = items.select(F.least(F.regexp_count("text", F.lit(_TOKEN)), F.lit(WINDOW + 1)).alias("n")).distinct()
    forms = window_forms({r.n for r in lengths.collect()})
    phrases = "text string, windows array<bigint>"
    windows = different.select("text").mapInArrow(_text_windows(forms, None), phrases)
    windows = windows.select(digest.alias("item"), F.explode("windows").alias("window")).checkpoint()
    held = texts.select(F.col("text").cast("string").alias("text")).mapInArrow(_text_windows(forms, _window_filter(windows)), phrases)
    held = held.withColumn("text_sha256", digest).dropDuplicates(["text_sha256"]).checkpoint()
    met = held.select("text_sha256", F.explode("windows").alias("window")).join(small_side(windows), "window")
    turn = F.row_number().over(Window.partitionBy("text_sha256").orderBy("item"))
    groups = (
        met.select("text_sha256", "item").distinct().withColumn("part", F.floor(turn / (16 * ITEMS_AT_ONCE)))
        .join(small_side(different), "item")
        .groupBy("text_sha256", "part").agg(F.collect_list(F.struct("item", "text")).alias("items"))
    )
    found = held.select("text_sha256", "text").join(groups, "text_sha256").select("text_sha256", _leaks_in(min_share)("text", "items").alias("leaks"))
    found = found.select("text_sha256", F.inline("leaks"))
    return found.join(small_side(items.select("item", "item_id")), "item").select("text_sha256", "item_id", "share", "same_values")
