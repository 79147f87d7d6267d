"""Page readers and the odds page rules on small pages built here (made up for the tests)."""

import json

import pytest
from pyspark.sql import Row

from pitchline.functions import markup
from pitchline.operators import odds_pages as op
from pitchline.operators import pages


def test_lines_break_at_blocks_and_br():
    root = markup.parse("<div class='a'>x<br>y<div> z </div><span>w</span>v</div><p>tail")
    div = root.find(markup.tag("div"))
    assert div.lines() == ["x", "y", "z", "wv"]
    assert root.find(markup.tag("p")).lines() == ["tail"]


def test_squad_cards_match_icon_classes_exactly():
    html = (
        "<div class='personCardCell__infos'><a class='personCardCell__name'>\t Jonas Müller \n</a>"
        "<div class='personCardCell__description'>Tor<span class='personCardCell__icon personCardCell__icon--injury'>"
        "</span></div></div>"
        "<div class='personCardCell__infos'><a class='personCardCell__name'>Ana Silva</a>"
        "<div class='personCardCell__description'><span class='personCardCell__icon personCardCell__icon--redCard x'>"
        "</span><span class='personCardCell__icon--redCard personCardCell__icon'></span></div></div>"
        "<div class='personCardCell__infos'>no name here</div>"
        "<div class='personCardCell__infos'><span class='personCardCell__name'>Bill Roth</span>"
        "<div class='personCardCell__description'><i class='personCardCell__icon personCardCell__icon--redCard'></i></div></div>"
    )
    cards = pages.read_squad_cards(html)
    assert [(c["card_pos"], c["name"], c["red"], c["injury"]) for c in cards] == [
        (1, "Jonas Müller", False, True),
        (2, "Ana Silva", False, False),
        (4, "Bill Roth", True, False),
    ]


def _grid_row(title, href, spans, markets, time="Sa 16:00"):
    link = f"<a title='{title}' href='{href}'>" if title is not None else f"<a href='{href}'>"
    comp = "".join(f"<span class='underline-text'>{s}</span>" for s in spans)
    mk = ""
    for buttons, line in markets:
        inner = "".join(
            "<button class='btn-selection'><div class='d-flex flex-column'>"
            + "".join(f"<span>{s}</span>" for s in b)
            + "</div></button>"
            for b in buttons
        )
        if line is not None:
            inner += f"<div id='ou-separator-1' class='ms-1 w-33 text-center text-muted'>{line}</div>"
        mk += f"<asw-sports-grid-row-market>{inner}</asw-sports-grid-row-market>"
    t = f"<asw-time-info><time> {time} </time></asw-time-info>" if time is not None else ""
    return (
        f"<asw-sports-grid-row-event>{link}<asw-mini-scoreboard-competitors>{comp}"
        f"</asw-mini-scoreboard-competitors></a>{t}{mk}</asw-sports-grid-row-event>"
    )


@pytest.fixture(scope="module")
def grid(spark):
    three = [["1", "1.85"], ["X", "3,40"], ["2", "4.10"]]
    two = [["Over", "1.90"], ["Under", "1.95"]]
    html = "<html><body>" + "".join(
        [
            _grid_row("Home FC : Away FC", "/en/event/1", ["H", "A"], [(three, None), (two, "2.5")]),
            _grid_row("Left - Right", "event/2", ["Left", "Right", "Extra"], [(two, None), (three, None)]),
            _grid_row(None, "event/3", ["X", "Y"], [(three, None)]),
            _grid_row("A : B : C", "https://x.example/e/4", [], [([["9", "1.5"], ["9", "2.5"], ["9", "3.5"], ["9", "4.5"]], None), (three, None)], time=None),
            _grid_row("P : Q", "", [], [([["-"]], None), ([["+3.5"]], None)]),
        ]
    ) + "</body></html>"
    df = spark.createDataFrame([Row(capture_id="c1", body=html)])
    return op.event_rows(op.grid_events(df)).orderBy("event_pos").collect()


def test_grid_event_rows(grid):
    assert [r.event_pos for r in grid] == [1, 2, 4, 5]
    assert grid[0].teams == ["Home FC", "Away FC"]
    assert grid[1].teams == ["Left", "Right"]
    assert grid[2].teams == ["A", "B", "C"]
    assert grid[2].time_text == "" and grid[0].time_text == "Sa 16:00"
    assert grid[3].href == ""


def test_grid_market_classification(grid):
    # A button's value is its first numeric span, so the labels '1' and '2' win over their prices.
    assert grid[0].odds_1x2 == ["1", "3,40", "2"]
    assert (grid[0].ou_values, grid[0].ou_line, grid[0].ou_kind) == (["1.90", "1.95"], "2.5", "struct")
    assert grid[1].odds_1x2 == ["1", "3,40", "2"] and grid[1].ou_values == ["1.90", "1.95"]
    assert grid[2].odds_1x2 == ["9", "9", "9"] and grid[2].ou_values == ["1", "3,40", "2"]
    assert grid[3].odds_1x2 == []
    assert grid[3].ou_values == ["-"] and grid[3].ou_kind == "list"


def test_grid_payload_shapes(spark):
    html = _grid_row("A : B", "/e/1", [], [([["1", "2.0"], ["X", "3.0"], ["2", "4.0"]], None), ([["O", "1.9"]], None)])
    df = spark.createDataFrame([Row(capture_id="c", body=html)])
    payload = json.loads(op.grid_payload(op.grid_events(df)).first().payload)
    assert payload == [{"time": "Sa 16:00", "teams": ["A", "B"], "1X2": ["1", "3.0", "2"], "Over/Under": ["1.9"]}]


def test_event_page_markets(spark):
    html = (
        "<asw-marketboard-market><div class='px-3 sports-grid-py'>Booked<br>Info</div>"
        "<asw-marketboard-selection><button><span class='text-muted'> Ana </span><span class='fw-bold'>2.5</span></button>"
        "<button><span class='fw-bold'>3.0</span></button><button><span class='other'>x</span></button></asw-marketboard-selection>"
        "</asw-marketboard-market>"
        "<asw-marketboard-market><asw-marketboard-selection><button><span class='text-muted'>Bo</span></button>"
        "</asw-marketboard-selection></asw-marketboard-market>"
        "<asw-marketboard-market><div class='px-3 sports-grid-py'>Empty</div></asw-marketboard-market>"
    )
    df = spark.createDataFrame([Row(capture_id="e", body=html)])
    rows = op.player_market_rows(op.player_markets(df)).orderBy("market_pos", "selection_pos").collect()
    assert [(r.market_pos, r.market, r.selection_pos, r.name, r.odds) for r in rows] == [
        (1, "Booked", 1, "Ana", "2.5"),
        (1, "Booked", 2, "", "3.0"),
        (2, "Unknown", 1, "Bo", ""),
    ]


def _token_page(lines):
    body = "".join(f"<div>{x}</div>" for x in lines)
    return (
        "<div class='header-container main'>Menu</div><div class='nav container'>x</div>"
        f"<div class='row-container odds'>{body}</div><div class='row-container'>1<br>X</div>"
    )


def test_token_blocks(spark):
    markers = ["1", "X", "2", "HANDICAP", "OVER", "UNDER"]
    lines = markers + [f"t{i}" for i in range(1, 19)]
    lines[9] = "+0.5"
    lines[22] = "+30"
    short = markers + ["a", "+1"]
    no_plus = markers + [f"n{i}" for i in range(20)]
    df = spark.createDataFrame(
        [
            Row(capture_id="ok", body=_token_page(lines)),
            Row(capture_id="short", body=_token_page(short)),
            Row(capture_id="noplus", body=_token_page(no_plus)),
            Row(capture_id="none", body="<div class='x-container'>maintenance</div>"),
        ]
    )
    got = {r.capture_id: r for r in op.token_blocks(df).collect()}
    assert got["ok"].classes == ["header-container", "row-container"]
    assert got["ok"].tokens == lines[:22] and got["ok"].reason is None
    assert got["short"].reason == "too_few_tokens" and got["short"].tokens is None
    assert got["noplus"].reason == "no_plus_token"
    assert got["none"].reason == "no_odds_block" and got["none"].found is False
