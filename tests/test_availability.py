"""Name folding and the three matching tiers, on rosters and cards built here (made-up names)."""

import unicodedata

import pytest
from pyspark.sql import Row

from pitchline.functions.names import fold_names
from pitchline.operators import availability as av

ROSTER = "player_name string, player_name_clean string, player_shortname string, player_shortname_clean string, first_initial string, position string, player_id bigint, team_id bigint"
CARDS = "team_id bigint, card_pos int, player_name string, player_shortname_clean string, first_initial string, suspension_flag boolean, injury_flag boolean"


def test_fold_names(spark):
    df = spark.createDataFrame([("Đurić",), ("Müller",), ("Ødegård",), ("Weiß",), ("ﬁlip",), (None,)], "n string")
    got = [r.f for r in df.select(fold_names("n").alias("f")).collect()]
    assert got == ["Djuric", "Muller", "Ødegard", "Weiß", "filip", None]


def _fold(s):
    return "".join(c for c in unicodedata.normalize("NFKD", s.replace("Đ", "Dj")) if not unicodedata.combining(c))


def _roster(rows):
    out = []
    for team, pid, full, short in rows:
        surname = _fold(short.rsplit(" ", 1)[-1])
        out.append((full, _fold(full), short, surname, short[:1] or None, "M", pid, team))
    return out


@pytest.fixture(scope="module")
def fixture_frames(spark):
    # Each case is its own team; flags are (suspended, injured). Names are made up.
    roster = _roster(
        [
            (1, 11, "Jonas Muller", "J. Muller"),
            (2, 21, "Ana Silva Costa", "A. Costa"),
            (3, 31, "Luis Pedro Ramos Vega", "L. Vega"),
            (4, 41, "William Roth", "W. Roth"),
            (5, 51, "Émile Blanc", "É. Blanc"),
            (6, 61, "Tom Frei", "T. Frei"),
            (7, 71, "Noah Graf", "N. Graf"),
        ]
    )
    cards = [
        (1, 1, "Jonas Muller", "Muller", "J", False, True),
        (1, 2, "Karl Muller", "Muller", "K", True, False),
        (2, 1, "Ana Silva", "Silva", "A", True, False),
        (3, 1, "Pedro Ramos", "Ramos", "P", False, True),
        (4, 1, "Bill Roth", "Roth", "B", False, False),
        (5, 1, "Emile Blanc", "Blanc", "E", False, True),
        (6, 1, "Tom Frei", "Frei", "T", False, False),
        (6, 2, "Tim Frei", "Frei", "T", False, True),
        (8, 1, "Noah Graf", "Graf", "N", True, True),
    ]
    return spark.createDataFrame(roster, ROSTER), spark.createDataFrame(cards, CARDS)


def test_best_tier_per_player(fixture_frames):
    roster, cards = fixture_frames
    rows = av.player_availability(roster, cards).collect()
    got = sorted((r.team_id, r.tier, r.suspension_flag, r.injury_flag, r.ambiguous) for r in rows)
    assert got == [
        (1, 1, False, True, False),
        (2, 2, True, False, False),
        (3, 2, False, True, False),
        (4, 3, False, False, False),
        (5, 2, False, True, False),
        (6, 1, False, False, True),
        (6, 1, False, True, True),
        (7, None, None, None, False),
    ]


def _three_join(roster, cards):
    """The tiers as a direct comparison of every roster player with every card of its team."""

    def low(s):
        return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in s)

    out = set()
    for r in roster:
        tiers = {}
        for c in cards:
            if c.team_id != r.team_id:
                continue
            t1 = (
                r.player_shortname_clean is not None
                and r.player_shortname_clean == c.player_shortname_clean
                and r.first_initial is not None
                and r.first_initial == c.first_initial
            )
            n, s, i = r.player_name_clean, c.player_shortname_clean, c.first_initial
            t2 = (
                None not in (n, s, i)
                and low(s) in low(n)
                and ((" " + low(i)) in low(n) or low(n)[:1] == low(i))
            )
            t3 = r.player_shortname_clean is not None and r.player_shortname_clean == c.player_shortname_clean
            for tier, hit in ((1, t1), (2, t2), (3, t3)):
                if hit:
                    tiers.setdefault(tier, set()).add((c.suspension_flag, c.injury_flag))
        if tiers:
            best = min(tiers)
            for flags in tiers[best]:
                out.add((r.team_id, r.player_id, r.player_name, r.position, flags[0], flags[1], best))
        else:
            out.add((r.team_id, r.player_id, r.player_name, r.position, None, None, None))
    return out


def test_tiers_match_direct_comparison_on_stored_captures(spark, sf_small):
    from pitchline.plans.availability import _captures, _current_roster_and_cards

    roster, cards = _current_roster_and_cards(_captures(spark, sf_small))
    roster, cards = roster.cache(), cards.cache()
    got = {
        (r.team_id, r.player_id, r.player_name, r.position, r.suspension_flag, r.injury_flag, r.tier)
        for r in av.player_availability(roster, cards).collect()
    }
    assert got == _three_join(roster.collect(), cards.collect())


def test_empty_and_null_names_never_match(spark):
    roster = spark.createDataFrame(_roster([(1, 1, "Ana Lima", "A. Lima")]) + [(None, None, None, None, None, "G", 2, 1)], ROSTER)
    cards = spark.createDataFrame([(1, 1, "", "", None, True, True), (1, 2, None, None, None, False, False)], CARDS)
    rows = av.player_availability(roster, cards).collect()
    assert sorted((r.player_id, r.tier) for r in rows) == [(1, None), (2, None)]


def test_team_dimension_slug(spark):
    pages = spark.createDataFrame(
        [Row(capture_id="a", url="https://s.example/verein/fc-x-1/kader/", team_id=1),
         Row(capture_id="b", url="https://s.example/verein/other/kader/", team_id=2),
         Row(capture_id="c", url="https://s.example/team/none", team_id=None)]
    )
    teams = spark.createDataFrame([Row(slug="fc-x-1", team_id=1, name="X", season_id=9)])
    got = {r.capture_id: (r.slug, r.team_id, r.matches) for r in av.team_dimension(pages, teams).collect()}
    assert got == {"a": ("fc-x-1", 1, True), "b": ("other", None, False), "c": (None, None, False)}
