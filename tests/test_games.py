"""Repairs, line-up changes, closing odds and absences on small tables with made-up games."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from pitchline.plans import matches, odds
from pitchline.sources.captures import read_captures

GAMES = (
    "game_id bigint, tournament_id bigint, home_team string, home_team_id bigint, away_team string, away_team_id bigint, "
    "home_team_statistics string, away_team_statistics string, kickoff timestamp, status string"
)
HISTORY = "team_id bigint, player_id bigint, valid_from timestamp, valid_to timestamp, injury_flag boolean, suspension_flag boolean"


def day(d, hour=12):
    return dt.datetime(2025, 1, d, hour, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def games(spark):
    rows = [
        (1, 7, "Zürisee", 10, "Aare", 20, '{"current":2}', '{"current":1}', day(5), "finished"),
        (2, 7, "Aare", 20, "Zürisee", 10, '{"current":0}', '{"current":0}', day(12), "finished"),
        (3, 7, "Zürisee", 10, "Aare", 20, "{}", None, day(19), "notstarted"),
    ]
    return spark.createDataFrame(rows, GAMES)


def test_repairs_leave_nothing_to_repair(spark, sf_small):
    captures = read_captures(spark, f"{sf_small}/captures.parquet")
    database = matches.open_match_tables(spark, sf_small, "repair")
    stored = lambda: matches.read_match_table(spark, database, "game_instances")
    repairs, changes = matches.repair_changes(stored(), captures)
    assert repairs.count() > 0
    matches.replace_rows(spark, database, changes)
    assert matches.repair_changes(stored(), captures)[0].count() == 0


def test_player_markets_enter_the_payload_on_request(spark, sf_small):
    captures = read_captures(spark, f"{sf_small}/captures.parquet")
    attached = {(r.capture_id, r.event_pos): r.player_markets for r in odds.attach_markets(captures).collect()}
    pages = {r.capture_id: r.events for r in odds.grid_pages_events(captures).collect()}
    runs = odds.grid_runs(captures, player_markets=True).collect()
    assert len(runs) == len(pages)
    for run in runs:
        for item, event in zip(json.loads(run.payload), pages[run.capture_id], strict=True):
            markets = attached[run.capture_id, event.event_pos]
            assert item.get("player_markets") == (None if markets is None else [m.asDict(recursive=True) for m in markets])
    assert not odds.grid_runs(captures).where(F.col("payload").contains("player_markets")).count()
