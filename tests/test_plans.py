"""Plan checks: no nested-loop or cartesian joins, and Python only where it is meant to run."""

import pytest

from pitchline.plans import availability, basketball, captures, football, odds

PAGE_QUERIES = {
    "extract_squad_status": availability.extract_squad_status,
    "player_availability": availability.player_availability,
    "extract_grid_events": odds.extract_grid_events,
    "find_odds_block": odds.find_odds_block,
    "extract_player_markets": odds.extract_player_markets,
    "cross_book_prices": odds.cross_book_prices,
}
JSON_QUERIES = {
    "latest_captures": captures.latest_captures,
    "flatten_games": football.flatten_games,
    "flatten_lineups": football.flatten_lineups,
    "flatten_incidents": football.flatten_incidents,
    "rating_breakdowns": football.rating_breakdowns,
    "odds_line_movement": odds.odds_line_movement,
    "game_summary": basketball.game_summary,
    "sample_game": basketball.sample_game,
}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted({**PAGE_QUERIES, **JSON_QUERIES}))
def test_no_pairwise_joins_or_row_udfs(spark, sf_small, name):
    plan = _plan({**PAGE_QUERIES, **JSON_QUERIES}[name](spark, sf_small))
    for forbidden in ("NestedLoopJoin", "CartesianProduct", "BatchEvalPython"):
        assert forbidden not in plan


@pytest.mark.parametrize("name", sorted(JSON_QUERIES))
def test_feed_queries_stay_in_the_jvm(spark, sf_small, name):
    plan = _plan(JSON_QUERIES[name](spark, sf_small))
    assert "ArrowEvalPython" not in plan and "MapInArrow" not in plan and "PythonUDF" not in plan


def test_filters_reach_the_scan(spark, sf_small):
    plan = _plan(football.flatten_incidents(spark, sf_small))
    assert "PushedFilters: [" in plan and "EqualTo(kind,incidents)" in plan
    assert "ReadSchema: struct<capture_id:string,kind:string,captured_at:timestamp,status:int,body:string,game_id:bigint>" in plan
