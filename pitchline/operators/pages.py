"""Page readers: stored HTML pages in, raw strings out, in Arrow batches.

Each reader walks one page and returns plain strings and lists; the jobs in
``availability`` and ``odds_pages`` apply every rule to them as Spark
expressions. Filter captures by kind and status before calling these, since
Python evaluation stops predicate pushdown.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from pitchline.functions import markup as m


def _t(spec: str) -> T.DataType:
    return T._parse_datatype_string(spec)


# Pages read and converted together inside one Arrow batch.
PAGES_PER_SLICE = 256

# Result types of the readers, as DDL; parsed on the driver when a job is planned.
SQUAD_CARDS = ("array<struct<card_pos:int,name:string,red:boolean,injury:boolean>>")

GRID_ROWS = (
    "array<struct<event_pos:int,title:string,href:string,competitors:array<string>,time_text:string,"
    "markets:array<struct<market_pos:int,line:string,"
    "buttons:array<struct<spans:array<string>,text:string>>>>>>"
)

EVENT_MARKETS = (
    "array<struct<market_pos:int,header:string,selections:array<struct<name:string,odds:string>>>>"
)

TOKEN_PAGE = (
    "struct<classes:array<string>,candidates:array<struct<class_pos:int,element_pos:int,lines:array<string>>>>"
)

PRICE_SPANS = ("array<string>")


def read_squad_cards(html: str | None) -> list[dict]:
    """Player cards of a squad page: name text and the two status icons."""
    root = m.parse(html)
    cards = []
    for pos, card in enumerate(root.find_all(m.has_class("personCardCell__infos")), start=1):
        name = card.find(m.has_class("personCardCell__name"))
        if name is None:
            continue
        desc = card.find(m.has_class("personCardCell__description"))

        def icon(exact: str) -> bool:
            return desc is not None and desc.find(lambda e: e.attrs.get("class") == exact) is not None

        cards.append(
            {
                "card_pos": pos,
                "name": name.text().strip(),
                "red": icon("personCardCell__icon personCardCell__icon--redCard"),
                "injury": icon("personCardCell__icon personCardCell__icon--injury"),
            }
        )
    return cards


def _first_text(node: m.Element, *preds) -> str | None:
    found = node.select(*preds) if len(preds) > 1 else node.find_all(preds[0])
    return found[0].text().strip() if found else None


def read_grid_rows(html: str | None) -> list[dict]:
    """Event rows of a grid-book league page with their link, names, time and market buttons."""
    root = m.parse(html)
    rows = []
    for pos, row in enumerate(root.find_all(m.tag("asw-sports-grid-row-event")), start=1):
        link = row.find(m.has_attr("title", "a"))
        competitors = [
            s.text().strip()
            for s in row.select(m.tag("asw-mini-scoreboard-competitors"), m.has_class("underline-text", tag_name="span"))
        ]
        markets = []
        for market_pos, market in enumerate(row.find_all(m.tag("asw-sports-grid-row-market")), start=1):
            buttons = [
                {
                    "spans": [
                        s.text().strip()
                        for s in b.select(m.has_class("d-flex", "flex-column", tag_name="div"), m.tag("span"))
                    ],
                    "text": "\n".join(b.lines()),
                }
                for b in market.find_all(m.has_class("btn-selection", tag_name="button"))
            ]
            line = market.find(
                lambda e: e.tag == "div"
                and ("separator" in e.attrs.get("id", "") or all(c in e.classes for c in ("ms-1", "w-33", "text-center", "text-muted")))
            )
            markets.append(
                {"market_pos": market_pos, "line": line.text().strip() if line is not None else None, "buttons": buttons}
            )
        rows.append(
            {
                "event_pos": pos,
                "title": link.attrs.get("title") if link is not None else None,
                "href": link.attrs.get("href", "") if link is not None else None,
                "competitors": competitors,
                "time_text": _first_text(row, m.tag("asw-time-info"), m.tag("time")),
                "markets": markets,
            }
        )
    return rows


def read_event_markets(html: str | None) -> list[dict]:
    """Player markets of a grid-book event page: header line and selection name and price texts."""
    root = m.parse(html)
    markets = []
    for pos, market in enumerate(root.find_all(m.tag("asw-marketboard-market")), start=1):
        header = market.find(m.has_class("px-3", "sports-grid-py", tag_name="div"))
        header_lines = header.lines() if header is not None else []
        selections = []
        for button in market.select(m.tag("asw-marketboard-selection"), m.tag("button")):
            name = button.find(m.has_class("text-muted", tag_name="span"))
            odds = button.find(m.has_class("fw-bold", tag_name="span"))
            selections.append(
                {
                    "name": name.text().strip() if name is not None else "",
                    "odds": odds.text().strip() if odds is not None else "",
                }
            )
        markets.append(
            {"market_pos": pos, "header": header_lines[0] if header_lines else None, "selections": selections}
        )
    return markets


def read_token_page(html: str | None) -> dict:
    """Container classes of a token-book page and the text lines of each element carrying one.

    ``classes`` are the distinct first class tokens of ``div`` elements that
    contain ``container``, in document order; ``candidates`` lists, class by class,
    the elements carrying that class token with their rendered lines.
    """
    root = m.parse(html)
    classes: list[str] = []
    for div in root.find_all(m.tag("div")):
        cls = div.classes
        if cls and "container" in cls[0] and cls[0] not in classes:
            classes.append(cls[0])
    candidates = []
    for class_pos, name in enumerate(classes, start=1):
        for element_pos, e in enumerate(root.find_all(lambda e, n=name: n in e.classes), start=1):
            candidates.append({"class_pos": class_pos, "element_pos": element_pos, "lines": e.lines()})
    return {"classes": classes, "candidates": candidates}


def read_price_spans(html: str | None) -> list[str]:
    """Stripped texts of the spans inside grid-book selection buttons."""
    root = m.parse(html)
    return [
        s.text().strip()
        for s in root.select(
            m.has_class("btn-selection", tag_name="button"),
            m.has_class("d-flex", "flex-column", tag_name="div"),
            m.tag("span"),
        )
    ]


def read_pages(
    pages: DataFrame,
    reader: Callable[[str | None], object],
    result_type: T.DataType | str,
    keep: Sequence[str] = ("capture_id",),
    body: str = "body",
    name: str = "page",
) -> DataFrame:
    """Apply ``reader`` to every page body in Arrow batches; adds column ``name``.

    Runs as ``mapInArrow``: each task parses its own pages, so the work is
    spread like the input partitions and nothing is gathered on the driver.
    """
    keep = list(keep)
    if isinstance(result_type, str):
        result_type = _t(result_type)
    in_schema = pages.select(*keep).schema
    out_schema = T.StructType(list(in_schema.fields) + [T.StructField(name, result_type)])
    arrow_schema = to_arrow_schema(out_schema)

    def run(batches):
        for batch in batches:
            # Pages are large: convert and read them a slice at a time so the
            # Python objects built for one output batch stay small.
            for start in range(0, batch.num_rows, PAGES_PER_SLICE):
                part = batch.slice(start, PAGES_PER_SLICE)
                out = {k: part.column(k).to_pylist() for k in keep}
                out[name] = [reader(b) for b in part.column(body).to_pylist()]
                yield pa.RecordBatch.from_pydict(out, schema=arrow_schema)

    return pages.select(*keep, body).mapInArrow(run, out_schema)
