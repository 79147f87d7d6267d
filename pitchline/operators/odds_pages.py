"""Odds pages: grid-book league and event pages, and token-book pages, into rows and run payloads.

A page is read once (see :mod:`pitchline.operators.pages`) and keeps its
events as an array inside its own row. Every rule after that (team names,
selection prices, market classification, over/under shape, payload) is an
array expression on that row, so none of these steps shuffles; rows are only
unnested at the end for the tabular outputs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchline.functions.text import decimal_price, is_numeric_token, resolve_url, strip_ws
from pitchline.operators.pages import (
    EVENT_MARKETS,
    GRID_ROWS,
    PRICE_SPANS,
    TOKEN_PAGE,
    read_event_markets,
    read_grid_rows,
    read_pages,
    read_price_spans,
    read_token_page,
)

# Lines an odds block must hold, each as a whole line.
ODDS_BLOCK_MARKERS = ("1", "X", "2", "HANDICAP", "OVER", "UNDER")
# A token block needs more tokens than this to be trimmed.
MIN_ODDS_TOKENS = 21
EVENT_BASE_URL = "https://bets.example"


# ------------------------------------------------------------------ grid pages


def _teams(e: Column) -> Column:
    parts = F.transform(F.split(e["title"], ":"), strip_ws)
    fallback = F.slice(e["competitors"], 1, 2)
    return F.when((e["title"] == "") | (F.size(parts) < 2), fallback).otherwise(parts)


def _button_value(b: Column) -> Column:
    numeric = F.get(F.filter(b["spans"], is_numeric_token), 0)
    return F.coalesce(numeric, strip_ws(b["text"]), F.lit(""))


def _markets(e: Column) -> Column:
    """Non-empty markets of an event row: position, values in button order, over/under line."""
    valued = F.transform(
        e["markets"],
        lambda mk: F.struct(
            mk["market_pos"].alias("market_pos"),
            F.filter(F.transform(mk["buttons"], _button_value), lambda v: v != "").alias("values"),
            mk["line"].alias("line"),
        ),
    )
    return F.filter(valued, lambda mk: F.size(mk["values"]) > 0)


def _classified(e: Column) -> Column:
    """The 1X2 prices (first market with 3+ values, cut to 3) and over/under (first other market)."""
    markets = e["nonempty"]
    one_x_two = F.get(F.filter(markets, lambda mk: F.size(mk["values"]) >= 3), 0)
    ou = F.get(
        F.filter(
            markets,
            lambda mk: one_x_two.isNull() | (mk["market_pos"] != one_x_two["market_pos"]),
        ),
        0,
    )
    empty = F.array().cast("array<string>")
    ou_values = F.coalesce(ou["values"], empty)
    n = F.size(ou_values)
    return F.struct(
        F.coalesce(F.slice(one_x_two["values"], 1, 3), empty).alias("odds_1x2"),
        ou_values.alias("ou_values"),
        ou["line"].alias("ou_line"),
        F.when(n >= 2, "struct").when(n == 1, "list").otherwise("none").alias("ou_kind"),
    )


def grid_events(pages: DataFrame, keep: Sequence[str] = ("capture_id",)) -> DataFrame:
    """One row per grid page with ``events``: its titled event rows in page order.

    Each event carries ``event_pos``, ``teams``, ``time_text``, ``href``, the
    non-empty markets, ``odds_1x2``, ``ou_values``, ``ou_line`` and ``ou_kind``.
    """
    keep = list(keep)
    read = read_pages(pages, read_grid_rows, GRID_ROWS, keep=keep, name="rows")
    titled = F.filter("rows", lambda e: e["title"].isNotNull())
    step1 = F.transform(
        titled,
        lambda e: F.struct(
            e["event_pos"].alias("event_pos"),
            _teams(e).alias("teams"),
            F.coalesce(e["time_text"], F.lit("")).alias("time_text"),
            F.coalesce(e["href"], F.lit("")).alias("href"),
            _markets(e).alias("nonempty"),
        ),
    )
    step2 = F.transform(
        step1,
        lambda e: F.struct(
            e["event_pos"].alias("event_pos"),
            e["teams"].alias("teams"),
            e["time_text"].alias("time_text"),
            e["href"].alias("href"),
            e["nonempty"].alias("markets"),
            _classified(e).alias("c"),
        ),
    )
    return read.select(*keep, step2.alias("events"))


def event_rows(events: DataFrame, keep: Sequence[str] = ("capture_id",)) -> DataFrame:
    """Unnest :func:`grid_events` to one row per event."""
    return events.select(*keep, F.inline("events")).select(*keep, "event_pos", "teams", "time_text", "href", "markets", "c.*")


def selection_prices(events: DataFrame) -> DataFrame:
    rows = event_rows(events)
    return rows.select("capture_id", "event_pos", F.inline("markets")).select(
        "capture_id", "event_pos", "market_pos", "values"
    )


def over_under(rows: DataFrame) -> DataFrame:
    """Over/under shape per event: line, over and under; a one-price list; or nothing."""
    kind = F.col("ou_kind")
    values = F.col("ou_values")
    return rows.select(
        "capture_id",
        "event_pos",
        "ou_kind",
        F.when(kind == "struct", F.coalesce(F.col("ou_line"), F.lit(""))).alias("line"),
        F.when(kind == "struct", F.get(values, 0)).alias("over"),
        F.when(kind == "struct", F.get(values, 1)).alias("under"),
        F.when(kind == "list", F.slice(values, 1, 1)).alias("ou_list"),
    )


def _ou_value(e: Column) -> Column:
    values = e["c"]["ou_values"]
    kind = e["c"]["ou_kind"]
    shaped = F.struct(
        F.coalesce(e["c"]["ou_line"], F.lit("")).alias("line"),
        F.get(values, 0).alias("over"),
        F.get(values, 1).alias("under"),
    )
    return (
        F.when(kind == "struct", F.parse_json(F.to_json(shaped)))
        .when(kind == "list", F.parse_json(F.to_json(F.slice(values, 1, 1))))
        .otherwise(F.parse_json(F.lit("null")))
    )


def grid_payload(events: DataFrame, keep: Sequence[str] = ("capture_id",), player_markets: str | None = None) -> DataFrame:
    """The run payload of each grid page: its events in page order as a JSON array.

    ``player_markets``, when given, names a map column from ``event_pos`` to the event's
    player markets; events in the map carry them.
    """

    def item(e: Column) -> Column:
        fields = [
            e["time_text"].alias("time"),
            e["teams"].alias("teams"),
            e["c"]["odds_1x2"].alias("1X2"),
            _ou_value(e).alias("Over/Under"),
        ]
        if player_markets:
            # NULL for events outside the map, which leaves the key out of the JSON.
            fields.append(F.try_element_at(F.col(player_markets), e["event_pos"]).alias("player_markets"))
        return F.struct(*fields)

    items = F.transform("events", item)
    return events.select(
        *keep,
        F.size("events").cast("int").alias("n_events"),
        F.to_json(items).alias("payload"),
    )


def price_tokens(pages: DataFrame) -> DataFrame:
    """Every distinct price text on grid pages, classified as numeric with its decimal reading."""
    read = read_pages(pages, read_price_spans, PRICE_SPANS, keep=[], name="tokens")
    tokens = read.select(F.explode("tokens").alias("token")).distinct()
    return tokens.select(
        "token", is_numeric_token("token").alias("is_numeric"), decimal_price("token").alias("price")
    )


def event_urls(rows: DataFrame, base: str = EVENT_BASE_URL) -> DataFrame:
    """Absolute event-page address of every event with a link."""
    return rows.where(F.col("href") != "").withColumn("url", resolve_url("href", base))


# ----------------------------------------------------------------- event pages


def _kept_selections(mk: Column) -> Column:
    return F.filter(mk["selections"], lambda s: (s["name"] != "") | (s["odds"] != ""))


def player_markets(pages: DataFrame, keep: Sequence[str] = ("capture_id",)) -> DataFrame:
    """One row per event page with ``markets``: market name and kept selections, in page order.

    Markets left without a kept selection are dropped.
    """
    keep = list(keep)
    read = read_pages(pages, read_event_markets, EVENT_MARKETS, keep=keep, name="raw")
    shaped = F.transform(
        "raw",
        lambda mk: F.struct(
            mk["market_pos"].alias("market_pos"),
            F.coalesce(F.nullif(strip_ws(mk["header"]), F.lit("")), F.lit("Unknown")).alias("market"),
            _kept_selections(mk).alias("selections"),
        ),
    )
    return read.select(*keep, F.filter(shaped, lambda mk: F.size(mk["selections"]) > 0).alias("markets"))


def player_market_rows(markets: DataFrame) -> DataFrame:
    rows = markets.select("capture_id", F.inline("markets"))
    return rows.select(
        "capture_id", "market_pos", "market", F.posexplode("selections").alias("pos", "s")
    ).select(
        "capture_id",
        "market_pos",
        "market",
        (F.col("pos") + 1).cast("int").alias("selection_pos"),
        F.col("s.name").alias("name"),
        F.col("s.odds").alias("odds"),
    )


# ----------------------------------------------------------------- token pages


def token_blocks(pages: DataFrame, keep: Sequence[str] = ("capture_id",)) -> DataFrame:
    """Per token page: container classes, the odds block lines, the trimmed tokens and a reject reason."""
    keep = list(keep)
    read = read_pages(pages, read_token_page, TOKEN_PAGE, keep=keep, name="page")
    markers = F.array(*[F.lit(m) for m in ODDS_BLOCK_MARKERS])
    block = F.get(
        F.filter("page.candidates", lambda c: F.size(F.array_except(markers, c["lines"])) == 0), 0
    )
    found = read.select(*keep, F.col("page.classes").alias("classes"), block["lines"].alias("lines"))
    lines = F.col("lines")
    plus_positions = F.filter(
        F.transform(lines, lambda x, i: F.when(x.contains("+"), i + 1)), lambda i: i.isNotNull()
    )
    last_plus = F.array_max(plus_positions)
    reason = (
        F.when(lines.isNull(), "no_odds_block")
        .when(F.size(lines) <= MIN_ODDS_TOKENS, "too_few_tokens")
        .when(last_plus.isNull(), "no_plus_token")
    )
    return found.select(
        *keep,
        "classes",
        lines.isNotNull().alias("found"),
        "lines",
        F.when(reason.isNull(), F.slice(lines, 1, last_plus - 1)).alias("tokens"),
        reason.alias("reason"),
    )
