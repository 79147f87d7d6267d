"""Results do not depend on how rows are spread over tasks."""

import pytest

from pitchline.plans import availability, captures, football, odds


@pytest.mark.parametrize(
    "query",
    [
        captures.latest_captures,
        football.flatten_lineups,
        football.flatten_games,
        availability.player_availability,
        odds.odds_line_movement,
        odds.selection_prices,
    ],
)
def test_same_rows_for_any_shuffle_width(spark, sf_small, query):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for width in ("1", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", width)
            results.append(sorted(map(str, query(spark, sf_small).collect())))
        assert results[0] == results[1] and results[0]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
