"""The text blocks of an HTML page, each with the path of tags that it lies in."""

from __future__ import annotations

import html
import re
from dataclasses import dataclass

_TAG = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*>?|(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+[^>]*)>?)""", re.DOTALL
)
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_WORD = re.compile(r"[a-z]+")

#: Elements whose content isn't text of the page.
HIDDEN = frozenset("script style noscript template textarea title iframe object svg math select canvas audio video".split())
#: Elements that a tag ending in "/>" closes at once; on others that slash means nothing.
FOREIGN = frozenset({"svg", "math"})
#: Elements that have no end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that start and end a block of text.
BLOCKS = frozenset("""
address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset figcaption figure
footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol p pre section summary table tbody
td tfoot th thead tr ul
""".split())
#: Elements that end an open one of the same kind, unless one of the others lies between.
_RENEWED = {"li": {"ul", "ol", "menu"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"tr", "table"}, "th": {"tr", "table"}}


@dataclass
class Block:
    """A block's text, the names of its tags with their classes and ids, and its share of link text."""

    text: str
    path: tuple[str, ...]
    linked: float


def _names(tag: str, attributes: str) -> str:
    """A tag with the words of its class, id and role."""
    if "=" not in attributes:
        return tag
    words = {w for m in _NAMES.finditer(attributes) for w in _WORD.findall((m[2] or m[3] or m[4] or "").lower())}
    return " ".join([tag, *sorted(words)])


def page_blocks(page: str | None) -> list[Block]:
    """Blocks in page order: character references decoded, white space runs turned to one space, trimmed, none empty."""
    page = page or ""
    blocks: list[Block] = []
    tags: list[str] = []
    names: list[str] = []
    pieces: list[str] = []
    linked = 0

    def close_block() -> None:
        nonlocal linked
        text = " ".join("".join(pieces).split())
        if text:
            blocks.append(Block(text, tuple(names), min(1.0, linked / len(text))))
        pieces.clear()
        linked = 0

    def cut(depth: int) -> None:
        del tags[depth:], names[depth:]

    at = 0
    while True:
        tag = _TAG.search(page, at)
        piece = page[at : tag.start() if tag else len(page)]
        if piece:
            piece = html.unescape(piece) if "&" in piece else piece
            pieces.append(piece)
            if "a" in tags:
                linked += len(piece)
        if tag is None:
            break
        at = tag.end()
        if tag[2] is None:
            continue
        name = tag[2].lower()
        if name in BLOCKS:
            close_block()
        elif name == "br":
            pieces.append(" ")
        if tag[1]:
            if name in tags:
                cut(len(tags) - 1 - tags[::-1].index(name))
            continue
        if name in FOREIGN and tag[3].endswith("/"):
            continue
        if name in HIDDEN:
            end = re.compile(rf"</{name}\b[^>]*>?", re.IGNORECASE).search(page, at)
            at = end.end() if end else len(page)
            continue
        if name in VOID:
            continue
        if name in BLOCKS and "p" in tags:
            cut(tags.index("p"))
        if name in _RENEWED:
            for depth in range(len(tags) - 1, -1, -1):
                if tags[depth] == name:
                    cut(depth)
                if depth >= len(tags) or tags[depth] in _RENEWED[name]:
                    break
        tags.append(name)
        names.append(_names(name, tag[3]))
    close_block()
    return blocks
