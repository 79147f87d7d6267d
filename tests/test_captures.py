"""Picking the current capture of a resource (rows made up for the test, including a corrupted body)."""

import datetime as dt

from pitchline.sources.captures import CAPTURE_SCHEMA, current_json


def _capture(cid, game, minute, status, body):
    at = dt.datetime(2025, 1, 1, 12, minute, tzinfo=dt.timezone.utc)
    return (cid, "incidents", f"u/{game}", at, status, body, None, None, None, None, None, None, None, game, None, None)


def test_latest_valid_capture_wins(spark):
    rows = [
        _capture("a1", 1, 0, 200, '{"incidents": [1]}'),
        # The newest capture of game 1 looks complete but is not valid JSON (made up for the test).
        _capture("a2", 1, 5, 200, '{"incidents": [1, }'),
        _capture("a3", 1, 3, 500, '{"incidents": [3]}'),
        _capture("b1", 2, 0, 200, '{"incidents": [7]}'),
        _capture("b2", 2, 0, 200, '{"incidents": [8]}'),
        _capture("b2", 2, 0, 200, '{"incidents": [8]}'),
        _capture("c1", 3, 9, 200, '{"incidents": [9'),
        _capture("d1", None, 9, 200, '{"incidents": []}'),
    ]
    df = spark.createDataFrame(rows, CAPTURE_SCHEMA)
    got = {r.game_id: r.capture_id for r in current_json(df, "incidents").collect()}
    assert got == {1: "a1", 2: "b2"}


def test_only_one_complete_json_value_is_a_document(spark):
    from pyspark.sql import functions as F

    from pitchline.sources.captures import parsed_json

    # Made-up bodies: the first four are complete, the others are cut off or followed by text.
    bodies = ['{"a":1}', " [1, 2] ", "null", '"x"', '{"a":1}{"b":2}', '{"a":1} x}', "[1] junk", '{"a":', "", None]
    rows = spark.createDataFrame(list(enumerate(bodies)), "i int, body string").select("i", parsed_json(F.col("body")).isNotNull().alias("ok"))
    assert {r.i: r.ok for r in rows.collect()} == {i: i < 4 for i in range(len(bodies))}
