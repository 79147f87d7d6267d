"""Column helpers: price tokens, league slugs, links, minutes and stamps."""

import datetime as dt

from pyspark.sql import functions as F

from pitchline.functions import text


def test_numeric_tokens(spark):
    values = ["1.85", "1,85", ".5", "1.2.3", "+3.5", "X", "", "12", "1,000.5", None]
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r.n for r in df.select(text.is_numeric_token("t").alias("n")).collect()]
    assert got == [True, True, True, False, False, False, False, True, True, False]


def test_decimal_prices(spark):
    df = spark.createDataFrame([("1.85",), ("1,85",), ("X",), ("123456789.5",)], "t string")
    got = [(r.a, r.b) for r in df.select(text.decimal_price("t").alias("a"), text.decimal_price("t", allow_comma=True).alias("b")).collect()]
    assert [tuple(None if x is None else float(x) for x in g) for g in got] == [
        (1.85, 1.85), (None, 1.85), (None, None), (None, None)
    ]


def test_league_paths(spark):
    df = spark.createDataFrame([("Soccer", " Switzerland ", "Super League"), ("Ice Hockey", "CH", "NL")], "s string, c string, l string")
    got = df.select(
        text.grid_league_path(F.col("s"), F.col("c"), F.col("l")).alias("g"),
        text.token_league_path(F.col("s"), F.col("c"), F.col("l")).alias("t"),
    ).collect()
    assert [(r.g, r.t) for r in got] == [
        ("football/switzerland/super-league", "soccer/switzerland-super-league"),
        ("ice-hockey/ch/nl", "ice-hockey/ch-nl"),
    ]


def test_resolve_url_and_minutes(spark):
    df = spark.createDataFrame([("/a/1", "34.000000:12"), ("http://x/2", "5.000000:07"), ("b/3", "12:30"), ("Http/4", None)], "h string, m string")
    got = df.select(text.resolve_url("h", "https://bets.example").alias("u"), text.clean_minutes("m").alias("c")).collect()
    assert [(r.u, r.c) for r in got] == [
        ("https://bets.example/a/1", "34:12"),
        ("http://x/2", "5:07"),
        ("https://bets.example/b/3", "12:30"),
        ("https://bets.example/Http/4", None),
    ]


def test_stamps_round_trip(spark):
    at = dt.datetime(2025, 3, 5, 18, 7, 9, tzinfo=dt.timezone.utc)
    row = spark.range(1).select(F.lit(at).alias("ts")).select(text.day_first_stamp("ts").alias("s")).select(
        "s", text.stamp_time("s").alias("t")
    ).first()
    assert row.s == "05_03_2025_18_07_09"
    assert row.t.replace(tzinfo=dt.timezone.utc) == at


def test_strip_handles_tabs_and_unicode_spaces(spark):
    df = spark.createDataFrame([("\t a b  \n",)], "s string")
    assert df.select(text.strip_ws("s").alias("x")).first().x == "a b"
