"""Page readers on the stored pages, against a plain regular-expression reading of the same markup.

The regular expressions follow the markup the pages use and only read
complete pages (ending in ``</html>``); the Spark jobs must agree on those.
"""

import html
import re

import pytest

from pitchline.plans import availability, odds
from pitchline.sources.captures import read_captures

CARD = re.compile(r'<div class="personCardCell__infos">(.*?)</div></div>', re.S)
NAME = re.compile(r'class="personCardCell__name"[^>]*>(.*?)</a>', re.S)
DESC = re.compile(r'class="personCardCell__description">(.*)', re.S)
ROW = re.compile(r"<asw-sports-grid-row-event>(.*?)</asw-sports-grid-row-event>", re.S)
LINK = re.compile(r"<a ([^>]*)>")
TITLE = re.compile(r'title="([^"]*)"')
HREF = re.compile(r'href="([^"]*)"')


def _pages(spark, base, kind):
    captures = read_captures(spark, f"{base}/captures.parquet")
    rows = captures.where(f"kind = '{kind}' AND status = 200 AND body IS NOT NULL AND length(body) > 0").collect()
    return {r.capture_id: r for r in rows}


@pytest.mark.parametrize("tables", ["sf_small", "odd_dir"])
def test_squad_cards_match_regex_reading(spark, request, tables):
    base = request.getfixturevalue(tables)
    pages = _pages(spark, base, "squad_page")
    got = {
        (r.team_id, r.card_pos): (r.player_name, r.suspension_flag, r.injury_flag)
        for r in availability.extract_squad_status(spark, base).collect()
    }
    current = {}
    for p in pages.values():
        if p.team_id is None or not p.body.rstrip().endswith("</html>"):
            continue
        best = current.get(p.team_id)
        if best is None or (p.captured_at, p.capture_id) > (best.captured_at, best.capture_id):
            current[p.team_id] = p
    checked = 0
    for team, p in current.items():
        for pos, card in enumerate(CARD.findall(p.body), start=1):
            name = html.unescape(NAME.search(card).group(1)).strip()
            desc = DESC.search(card).group(1)
            red = 'class="personCardCell__icon personCardCell__icon--redCard"' in desc
            injured = 'class="personCardCell__icon personCardCell__icon--injury"' in desc
            assert got[(team, pos)] == (name, red, injured)
            checked += 1
    assert checked > 50


@pytest.mark.parametrize("tables", ["sf_small", "odd_dir"])
def test_grid_events_match_regex_reading(spark, request, tables):
    base = request.getfixturevalue(tables)
    pages = _pages(spark, base, "grid_page")
    got = {(r.capture_id, r.event_pos): (r.teams, r.href) for r in odds.extract_grid_events(spark, base).collect()}
    checked = 0
    for cid, p in pages.items():
        if not p.body.rstrip().endswith("</html>"):
            continue
        for pos, row in enumerate(ROW.findall(p.body), start=1):
            titled = [a for a in LINK.findall(row) if TITLE.search(a)]
            if not titled:
                assert (cid, pos) not in got
                continue
            title = html.unescape(TITLE.search(titled[0]).group(1))
            href = html.unescape(HREF.search(titled[0]).group(1)) if HREF.search(titled[0]) else ""
            teams, got_href = got[(cid, pos)]
            assert got_href == href
            parts = [t.strip() for t in title.split(":")]
            if title != "" and len(parts) >= 2:
                assert teams == parts
            checked += 1
    assert checked > 20
