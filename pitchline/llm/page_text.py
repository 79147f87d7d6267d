"""Main text of HTML pages, by a recurrent labeller trained on the pages' own markup.

Pages that say which part is their article teach the labeller, as they are and with their blocks
dealt anew to many other layouts: articles in plain or named sections, with menus, side bars,
notices, adverts, forms and reader comments around and inside them. So it also reads pages
that don't mark their article.
"""

from __future__ import annotations

import random
import re

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchline.llm.block_labeller import BlockLabeller, block_features
from pitchline.llm.page_blocks import Block, page_blocks
from pitchline.llm.sampling import hash_sample

#: Pages that the labeller is trained on, and the blocks of each that it sees at most in training.
TRAINING_PAGES, TRAINING_BLOCKS = 300, 60

#: Wrappers of main text in training layouts: attributes of a div, or a tag of its own.
MAIN = [
    "<article>", "<main>", "<main><article>", "<div>", "<div class='content'>", "<div class='post-content'>", "<div id='article-body'>",
    "<section class='entry'>", "<div class='story text'>", "<div class='article'>", "<div class='main'>",
]
#: Wrappers of everything else.
ASIDE = [
    "<nav>", "<header>", "<footer>", "<aside>", "<form>", "<nav><ul>", "<ul class='menu'>", "<div class='nav'>", "<div class='navigation'>",
    "<div class='header'>", "<div id='footer'>", "<div class='sidebar'>", "<div class='ad'>", "<div class='ads'>", "<div class='advert'>",
    "<div class='advertisement'>", "<div class='sponsored'>", "<div class='promo'>", "<div class='banner'>", "<div class='cookie'>",
    "<div class='cookie-notice'>", "<div class='notice'>", "<div class='consent'>", "<div class='alert'>", "<div class='popup'>",
    "<div class='comments'>", "<section id='comments'>", "<ol class='comment-list'>", "<div class='comment'>", "<div class='related'>",
    "<div class='share'>", "<div class='social'>", "<div class='newsletter'>", "<div class='subscribe'>", "<div class='breadcrumb'>",
    "<div class='login'>", "<div class='search'>", "<div class='copyright'>", "<div class='widget'>", "<div class='tags'>",
]
_PLAIN = {"nav", "header", "footer", "aside", "form"} | {w for name in ASIDE for w in name.split("'")[1::2] for w in w.replace("-", " ").split()} - {"list"}


def marked_main(page: list[Block]) -> list[bool] | None:
    """Which blocks lie in the page's article element and in nothing that sets them apart; None without one."""
    names = [[set(n.split()) for n in b.path] for b in page]
    if not any({"article"} & n for path in names for n in path):
        return None
    out = []
    for path in names:
        inside = next((k for k, n in enumerate(path) if "article" in n), None)
        out.append(inside is not None and not any(n & (_PLAIN - {"header"}) for n in path[inside + 1 :]))
    return out


def _closing(opening: str) -> str:
    return "".join(f"</{part.split()[0].strip('<>')}>" for part in reversed(opening.split("><")))


def _relaid(main: list[str], rest: list[str], draw: random.Random) -> tuple[list[Block], list[bool]]:
    """A page of some known blocks in a layout drawn at random."""
    marked = {}

    def tagged(text: str, kind: bool, tag: str) -> str:
        marked[len(marked)] = kind, text
        inner = f"<a href='/'>[{len(marked) - 1}]</a>" if not kind and draw.random() < 0.4 else f"[{len(marked) - 1}]"
        return f"<{tag}>{inner}</{tag}>"

    def aside() -> str:
        around = draw.choice(ASIDE)
        tag = "li" if "<ul" in around or "<ol" in around else draw.choice(["p", "div", "span", "li", "h3"])
        return around + "".join(tagged(draw.choice(rest), False, tag) for _ in range(draw.choice([1, 1, 2, 4]))) + _closing(around)

    around = draw.choice(MAIN)
    body = [tagged(draw.choice(main)[:60], True, "h1")]
    if draw.random() < 0.3:
        body[0] = f"<header>{body[0]}</header>" if "article" in around else body[0]
    for _ in range(draw.choice([1, 3, 6, 12])):
        body.append(tagged(draw.choice(main), True, draw.choice(["p"] * 8 + ["h2", "li", "blockquote", "td"])))
        if draw.random() < 0.15:
            body.append(aside())
    if draw.random() < 0.5:
        body.append(aside())
    page = "".join([*(aside() for _ in range(draw.randint(0, 3))), around, *body, _closing(around), *(aside() for _ in range(draw.randint(0, 3)))])
    blocks = page_blocks(f"<html><body>{page}</body></html>")
    kinds = []
    for block in blocks:
        held = [marked[int(n)] for n in re.findall(r"\d+", block.text)]
        block.text = " ".join(text for _, text in held)
        kinds.append(held[0][0])
    return blocks, kinds


def learn_main_text(pages: DataFrame, seed: int = 0) -> BlockLabeller:
    """A labeller trained on about ``TRAINING_PAGES`` pages (column html) and as many layouts of their blocks."""
    sample = pages.where("html is not null").select(F.col("html").cast("string").alias("html"))
    sample = sorted(hash_sample(sample, F.col("html"), TRAINING_PAGES).collect())
    known = [(blocks, kinds) for (page,) in sample if (kinds := marked_main(blocks := page_blocks(page))) is not None]
    main = [b.text for blocks, kinds in known for b, k in zip(blocks, kinds) if k]
    rest = [b.text for blocks, kinds in known for b, k in zip(blocks, kinds) if not k]
    either = [b.text for (page,) in sample for b in page_blocks(page)] or ["text"]
    draw = random.Random(seed)
    shown = [(blocks[:TRAINING_BLOCKS], kinds[:TRAINING_BLOCKS]) for blocks, kinds in known]
    shown += [(blocks[-TRAINING_BLOCKS:], kinds[-TRAINING_BLOCKS:]) for blocks, kinds in known if len(blocks) > TRAINING_BLOCKS]
    laid = [_relaid(main or either, rest or either, draw) for _ in range(2 * TRAINING_PAGES)]
    return BlockLabeller(seed).fit(shown + laid)


def main_text(page: Column, labeller: BlockLabeller) -> Column:
    """The main blocks of each page, joined by an empty line; empty for a null page or one without main text."""

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        out = []
        for k in range(0, len(pages), 200):
            blocks = [page_blocks(p) for p in pages.iloc[k : k + 200]]
            features, lengths = block_features(blocks)
            kept = iter(labeller.main_text(features, lengths).tolist())
            out += ["\n\n".join([b.text for b in page if next(kept)]) for page in blocks]
        return pd.Series(out, dtype="object")

    return extract(page)
