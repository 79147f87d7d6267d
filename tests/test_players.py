"""Players' seasons, absences and match features against plain counts over small made-up leagues."""

import json
import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from pitchline.operators import betting, players
from tests.test_games import GAMES, HISTORY, day

TEAMS = [10, 20, 30]


@pytest.fixture(scope="module")
def league(spark):
    """Made-up games, line-ups and availability rows with gaps, overlaps, unknown states and equal times."""
    draw = random.Random(3)
    games, lineups = [], []
    for g in range(1, 25):
        home, away = draw.sample(TEAMS, 2)
        score = [f'{{"current":{draw.randrange(3)}}}' for _ in range(2)]
        games.append((g, 7 + g % 2, f"T{home}", home, f"T{away}", away, *score, day(1 + g), draw.choice(["finished", "finished", "notstarted"])))
        if g % 5:
            side = lambda t: {"teamId": t, "players": [{"player": {"id": t + p}, "substitute": draw.random() < 0.3} for p in range(1, 5) if draw.random() < 0.7]}
            lineups.append((g, {"home": side(home), "away": side(away)}))
    flag = lambda: draw.choice([True, True, False, None])
    history = []
    for team in TEAMS:
        for player in range(1, 5):
            for _ in range(8):
                start = draw.randrange(1, 26)
                history.append((team, team + player, day(start), draw.choice([None, day(min(start + draw.randrange(4), 28))]), flag(), flag()))
    docs = spark.createDataFrame([(g, json.dumps(d)) for g, d in lineups], "game_id bigint, body string").select("game_id", F.parse_json("body").alias("doc"))
    return games, dict(lineups), history, spark.createDataFrame(games, GAMES), docs, spark.createDataFrame(history, HISTORY)


def test_spells_equal_a_plain_walk_through_the_snapshots(league):
    games, lineups, history, game_rows, docs, history_rows = league
    expected = []
    for team, player in sorted({r[:2] for r in history}):
        for reason, column in (("injury", 4), ("suspension", 5)):
            states = {}
            for r in history:
                if r[:2] == (team, player) and r[column] is not None:
                    states[r[2]] = states.get(r[2], False) or r[column]
            runs = [(absent, [at for at, _ in run]) for absent, run in groupby(sorted(states.items()), key=lambda s: s[1])]
            for (absent, times), after in zip(runs, [*runs[1:], None]):
                if not absent:
                    continue
                end, played, missed = after and after[1][0], 0, 0
                for g in games:
                    side = {g[3]: "home", g[5]: "away"}.get(team)
                    listed = [p["player"]["id"] for p in lineups.get(g[0], {}).get(side, {}).get("players", [])]
                    if listed and times[0] <= g[8] and (end is None or g[8] < end):
                        played, missed = played + 1, missed + (player not in listed)
                expected.append((team, player, reason, times[0].timestamp(), end and end.timestamp(), len(times), played, missed))
    rows = players.absence_spells(history_rows, game_rows, docs).select(
        "team_id", "player_id", "reason", F.unix_micros("started_at") / 1e6, F.unix_micros("ended_at") / 1e6, "n_snapshots", "n_games", "n_missed"
    )
    assert sorted(map(tuple, rows.collect()), key=str) == sorted(expected, key=str)


def test_player_seasons(spark):
    games = spark.createDataFrame([(1, 7, "A", 10, "B", 20, None, None, day(1), "finished"), (2, 7, "B", 20, "A", 10, None, None, day(2), "finished")], GAMES)
    parse = lambda rows: spark.createDataFrame([(g, json.dumps(d)) for g, d in rows], "game_id bigint, body string").select(
        "game_id", F.current_timestamp().alias("captured_at"), F.parse_json("body").alias("doc")
    )
    who = lambda i: {"id": i, "name": f"P{i}"}
    entry = lambda i, sub: {"player": who(i), "substitute": sub}
    lineups = parse([(1, {"home": {"players": [entry(1, False), entry(2, True), entry(0, False), {}]}, "away": None}), (2, {"away": {"players": [entry(1, True), entry(1, False)]}})])
    incident = lambda kind, home=True, **more: {"incidentType": kind, "isHome": home, **more}
    incidents = parse([(1, {"incidents": [
        incident("substitution", playerIn=who(2), playerOut=who(1)), incident("substitution", playerIn=who(1)),
        incident("goal", player=who(2), assist1=who(1)), incident("goal", player=who(2), incidentClass="ownGoal", assist1=who(1)),
        incident("goal", None, player=who(2)), incident("goal", False, player=who(3), incidentClass="penalty"),
        incident("card", player=who(1), incidentClass="yellow"), incident("card", player=who(1), incidentClass="yellowRed"),
        incident("card", player=who(1), incidentClass="red", rescinded=True), incident("period"),
    ]})])
    found = players.player_seasons(games, lineups, incidents).drop("season_id").orderBy("player_id").collect()
    assert list(map(tuple, found)) == [(10, 1, "P1", 2, 2, 0, 0, 1, 1, 1), (10, 2, "P2", 1, 0, 1, 1, 0, 0, 0), (20, 3, "P3", 0, 0, 0, 1, 0, 0, 0)]


PRICES = "run_id string, kind string, capture_id string, captured_at timestamp, season_id bigint, home string, away string, odds array<string>"


def test_bets_are_placed_once_where_the_grid_book_pays_too_much(spark):
    games = spark.createDataFrame([(1, 7, "Zürisee", 10, "Aare", 20, '{"current":2}', '{"current":1}', day(5), "finished"), (2, 7, "Aare", 20, "Zürisee", 10, None, None, day(9), "notstarted")], GAMES)
    fair, pair, back = ["2.00", "4.00", "4.00"], ("Zürisee", "Aare"), ("AARE", "ZURISEE")
    prices = spark.createDataFrame([
        ("r1", "grid_page", "a", day(2), 7, *pair, fair), ("r1", "token_page", "b", day(2, 13), 7, "ZURISEE", "AARE", fair),  # no value
        ("r2", "grid_page", "c", day(3), 7, *pair, ["9.00", "-", "4.00"]),  # replaced within its run
        ("r2", "grid_page", "d", day(3, 13), 7, *pair, ["2.20", "-", "5,00"]), ("r2", "token_page", "e", day(3), 7, *pair, fair),
        ("r3", "grid_page", "f", day(4), 7, *pair, ["3.00", "4.40", "4.00"]), ("r3", "token_page", "g", day(4), 7, *pair, fair),
        ("r4", "grid_page", "h", day(4), 7, *pair, ["9.00"] * 3),  # one book only
        ("r5", "grid_page", "i", day(6), 7, *back, ["2.20", "1.00", "1.00"]), ("r5", "token_page", "j", day(6), 7, *back, fair),
    ], PRICES)
    bets = betting.value_bets(games, prices).orderBy("game_id", "selection").collect()
    assert [(b.game_id, b.selection, b.run_id, float(b.price), round(b.value, 9), b.outcome, b.profit and float(b.profit)) for b in bets] == [
        (1, "1", "r2", 2.2, 0.1, "1", 1.2), (1, "2", "r2", 5.0, 0.25, "1", -1.0), (1, "X", "r3", 4.4, 0.1, "1", -1.0), (2, "1", "r5", 2.2, 0.1, None, None),
    ]
