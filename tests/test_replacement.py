"""Refreshes change only the partitions of what they replace; rows and files of all others stay."""

import datetime as dt
from urllib.parse import unquote

import pytest
from pyspark.sql import functions as F

from pitchline.operators.availability import HISTORY_COLUMNS
from pitchline.plans import availability, matches
from pitchline.plans import basketball as publication
from pitchline.sources.captures import read_captures
from pitchline.sources.store import create_database, create_table, in_partitions, stage_partitions, switch_partitions
from pitchline.sources.tables import GAME_INSTANCES, read_table


def files(spark, database, name):
    return {unquote(f) for f in spark.table(f"{database}.{name}").inputFiles()}


def counted(df):
    return sorted(map(str, map(tuple, df.collect())))


def test_purged_rounds_leave_the_table_and_no_other_file_changes(spark):
    # Made-up games; one has no round, one is stored twice.
    rows = [(i, 7 + i % 2, None if i == 40 else i % 4, "H", 1, "A", 2, None, "{}", "{}", None) for i in [*range(41), 5]]
    games = spark.createDataFrame(rows, GAME_INSTANCES)
    database = matches.create_match_tables(spark, {"game_instances": games}, "purge", ["game_instances"])
    before = files(spark, database, "game_instances")
    for _ in range(2):  # purging twice is purging once
        matches.purge_rounds(spark, "", database)
        after = files(spark, database, "game_instances")
        assert after < before and {f for f in before - after} == {f for f in before if "tournament_id=7/round=2" in f}
        assert counted(matches.read_match_table(spark, database, "game_instances")) == counted(games.where("not (tournament_id = 7 and round in (1, 2)) or round is null"))


def test_replaced_rounds_change_only_their_own_files(spark, sf_small):
    database = matches.open_match_tables(spark, sf_small, "rounds", ["game_instances"])
    rounds = {tuple(r) for r in matches.scope(read_table(spark, sf_small, "game_instances"), matches.AS_OF, matches.LOOKBACK_DAYS)[0].collect()}
    before = files(spark, database, "game_instances")
    first = counted(matches.replace_rounds(spark, sf_small, database))
    after = files(spark, database, "game_instances")
    in_scope = lambda f: any(f"/tournament_id={t}/round={r}/" in f for t, r in rounds)
    assert {f for f in before if not in_scope(f)} == {f for f in after if not in_scope(f)}
    assert rounds and not any(in_scope(f) for f in before & after)
    assert counted(matches.replace_rounds(spark, sf_small, database)) == first


def test_replaced_games_change_only_their_own_buckets(spark, sf_small):
    captures = read_captures(spark, f"{sf_small}/captures.parquet")
    database = matches.open_match_tables(spark, sf_small, "games", matches.TABLES)
    matches.replace_rows(spark, database, matches.backfill_changes(captures))
    stored = matches.read_match_table(spark, database, "game_events")
    game = stored.agg(F.min("game_id")).first()[0]
    before, others = files(spark, database, "game_events"), counted(stored.where(F.col("game_id") != game))
    none = captures.where("status = 404")
    matches.replace_games(spark, database, none, spark.createDataFrame([(game,)], "game_id bigint"))
    after = files(spark, database, "game_events")
    bucket = lambda fs: {f.split("game_bucket=")[1].split("/")[0] for f in fs}
    assert len(bucket(before - after)) == 1 and bucket(after - before) <= bucket(before - after)
    assert counted(matches.read_match_table(spark, database, "game_events")) == others


def test_refresh_keeps_what_has_no_capture(spark, sf_small):
    captures = read_captures(spark, f"{sf_small}/captures.parquet")
    database = matches.open_match_tables(spark, sf_small, "refresh")
    refresh = lambda from_: matches.replace_rows(
        spark, database,
        matches.refresh_changes(matches.read_match_table(spark, database, "game_instances"), from_, dt.datetime(2025, 5, 19), 400, shotmaps=True, ratings=True),
    )
    state = lambda: {name: counted(matches.read_match_table(spark, database, name)) for name in matches.PARTITIONS}
    refresh(captures)
    refresh(captures)  # the first refresh brought new games into the window
    first = state()
    assert all(first.values())
    refresh(captures.where("status = 404"))
    assert state() == first
    # Only one player's rating is captured again; the other ratings of the game stay.
    rated = matches.read_match_table(spark, database, "player_rating_breakdown")
    game, player = rated.groupBy("game_id").agg(F.count("*").alias("n"), F.min("player_id")).where("n > 1").orderBy("game_id").select("game_id", "min(player_id)").first()
    refresh(captures.where((F.col("kind") != "rating_breakdown") | ((F.col("game_id") == game) & (F.col("player_id") == player))))
    assert state() == first


def test_failed_write_leaves_the_table_as_it_was(spark):
    database = create_database(spark, "failing")
    rows = spark.createDataFrame([(k, p) for k in range(6) for p in ("a", None)], "k int, part string")
    create_table(rows, f"{database}.t", ["part"])
    lost = rows.withColumn("k", F.raise_error(F.lit("lost")).cast("int"))
    with pytest.raises(Exception, match="lost"):
        stage_partitions(lost, f"{database}.t", ["part"], [("a",)])
    assert counted(spark.table(f"{database}.t")) == counted(rows)
    # The partition without a value can be replaced, too, and a partition can come new.
    new = spark.createDataFrame([(9, None), (8, "b")], "k int, part string")
    switch_partitions(spark, stage_partitions(new, f"{database}.t", ["part"], [(None,), ("b",)]))
    assert counted(spark.table(f"{database}.t")) == counted(rows.where("part = 'a'").union(new))
    assert counted(in_partitions(spark.table(f"{database}.t"), ["part"], [(None,)])) == ["(9, None)"]


def test_availability_refresh_rewrites_open_rows_only(spark, sf_small):
    stored = read_table(spark, sf_small, "roster_availability").select(*HISTORY_COLUMNS)
    captures = read_captures(spark, f"{sf_small}/captures.parquet")
    teams = read_table(spark, sf_small, "teams")
    # All competitions count as supported ones here.
    tournaments = read_table(spark, sf_small, "tournaments").withColumn("name", F.lit("Super League"))
    at, rows = availability.newest_snapshot(captures, teams, tournaments)
    newest = captures.where("kind in ('team_players', 'squad_page') and status = 200").agg(F.unix_micros(F.max("captured_at"))).first()[0]
    assert at == dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=newest)
    current = availability.player_availability(spark, sf_small)
    flags = ["team_id", "player_id", "player_name", "injury_flag", "suspension_flag", "position"]
    assert rows.count() and counted(rows.select(*flags)) == counted(current.select(*flags))

    database = availability.create_history(spark, stored)
    table = lambda: spark.table(f"{database}.roster_availability").select(*HISTORY_COLUMNS)
    before = files(spark, database, "roster_availability")
    expected = counted(stored.withColumn("valid_to", F.coalesce("valid_to", F.lit(at))).union(rows))
    for _ in range(2):  # the same snapshot again changes nothing
        availability.append_snapshot(spark, database, at, rows)
        assert counted(table()) == expected
    after = files(spark, database, "roster_availability")
    assert before - after == {f for f in before if "closed_on=open" in f} and before & after
    with pytest.raises(ValueError, match="unsupported"):
        availability.newest_snapshot(captures, teams, tournaments, "Cup")


def test_availability_refresh_without_a_snapshot_changes_nothing(spark, sf_small):
    tournaments = read_table(spark, sf_small, "tournaments").withColumn("name", F.lit("Cup"))
    captures = read_captures(spark, f"{sf_small}/captures.parquet")
    assert availability.newest_snapshot(captures, read_table(spark, sf_small, "teams"), tournaments) == (None, None)


def test_publication_writes_the_open_version_and_its_own_box_score(spark, sf_small):
    day = lambda d: dt.datetime(2025, 3, d, tzinfo=dt.timezone.utc)
    # Made-up publications.
    row = lambda k, until: (k, day(k), until, f"g{k}", dt.date(2024, 1, k), "A", 1, 100, "B", 2, 90)
    schema = "id bigint, valid_from timestamp, valid_to timestamp, game_id string, game_date date, home_team string, home_team_id bigint, home_pts int, away_team string, away_team_id bigint, away_pts int"
    details = spark.createDataFrame([row(1, day(2)), row(2, None)], schema)
    box = publication.boxscores(publication._captures(spark, sf_small))
    played = [r[0] for r in box.select("game_id").distinct().orderBy("game_id").limit(2).collect()]
    versions = spark.createDataFrame([(2, played[0])], "id bigint, game_id string")
    database = publication.create_publications(spark, details, publication.bb.version_boxscores(versions, box))
    before = files(spark, database, "game_details") | files(spark, database, "boxscores")
    summary = spark.createDataFrame([row(9, None)], schema).select(*publication.bb.DETAIL_COLUMNS[3:]).withColumn("game_id", F.lit(played[1]))
    publication.publish_game(spark, database, summary, box, day(5))
    spans = {r.id: (r.valid_from, r.valid_to) for r in spark.table(f"{database}.game_details").collect()}
    local = lambda d: spark.range(1).select(F.lit(day(d)).cast("timestamp")).first()[0]
    assert spans == {1: (local(1), local(2)), 2: (local(2), local(5)), 3: (local(5), None)}
    assert {r.id: r["count"] for r in spark.table(f"{database}.boxscores").groupBy("id").count().collect()} == {
        k: box.where(F.col("game_id") == g).count() for k, g in ((2, played[0]), (3, played[1]))
    }
    gone = before - files(spark, database, "game_details") - files(spark, database, "boxscores")
    assert gone == {f for f in before if "closed_on=open" in f}
