"""Match table refreshes: purge, replace by round or game, incremental refresh and backfill.

Each job works out which rows of which tables to replace, and by which keys. The games table is
partitioned by season and round, the tables that hold rows per game by a bucket of the game id, so
a job reads and writes only the rounds and buckets of its keys. Stored tables are given as a folder
of Parquet files, which stays as it is, or as a database that a job before has written.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from typing import NamedTuple
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchline.operators import football as fb
from pitchline.operators.dimensions import small_side
from pitchline.operators.maintenance import replace_keys
from pitchline.session import new_run_dir
from pitchline.sources.captures import current_json, read_captures
from pitchline.sources.store import Staged, create_database, create_table, in_partitions, stage_partitions, switch_partitions
from pitchline.sources.tables import EVENT_SHOTMAP, SCHEMAS, empty_table, read_table, table_path

AS_OF = _dt.datetime(2025, 1, 20, 0, 0, 0)
LOOKBACK_DAYS = 7
KICKOFF_ZONE = fb.KICKOFF_ZONE
PURGE_ROUNDS = (1, 2)

CATCH_UP_AS_OF = _dt.datetime(2025, 5, 19, 0, 0, 0)
CATCH_UP_DAYS = 60

#: Buckets of game ids by which new tables with rows per game are partitioned. A table keeps its own number.
#: A refresh of G games touches up to G buckets, so large tables want many times as many buckets as that.
GAME_BUCKETS = 64
ROUND = ("tournament_id", "round")
GAME = ("game_id",)
PARTITIONS = {
    "game_instances": ROUND,
    "player_statistics": ("game_bucket",),
    "game_events": ("game_bucket",),
    "event_shotmap": ("game_bucket",),
    "player_rating_breakdown": ("game_bucket",),
}
#: The tables of every refresh; shot maps and ratings are refreshed on request.
TABLES = ("game_instances", "player_statistics", "game_events")


class Replacement(NamedTuple):
    """Rows that take the place of all stored rows with the given keys."""

    rows: DataFrame
    keys: DataFrame
    on: tuple[str, ...]


def _captures(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_captures(spark, table_path(base_dir, "captures"))


def _with_partition(rows: DataFrame, name: str, buckets: int) -> DataFrame:
    if "game_bucket" not in PARTITIONS[name]:
        return rows
    return rows.withColumn("game_bucket", F.pmod(F.xxhash64("game_id"), F.lit(buckets)).cast("int"))


def create_match_tables(
    spark: SparkSession, stored: dict[str, DataFrame], label: str = "matches", names: Sequence[str] = tuple(PARTITIONS), buckets: int = GAME_BUCKETS
) -> str:
    """A new database with the named match tables, those not in ``stored`` empty; returns its name."""
    database = create_database(spark, label)
    for name, columns in ((n, PARTITIONS[n]) for n in names):
        rows = stored.get(name, empty_table(spark, name)).select(*SCHEMAS[name].fieldNames())
        create_table(_with_partition(rows, name, buckets), f"{database}.{name}", columns)
        spark.sql(f"ALTER TABLE {database}.{name} SET TBLPROPERTIES ('game_buckets' = '{buckets}')")
    return database


def open_match_tables(spark: SparkSession, base_dir: str, label: str, names: Sequence[str] = tuple(PARTITIONS)) -> str:
    """A new database that begins with the stored games below ``base_dir``; the other tables begin empty."""
    return create_match_tables(spark, {"game_instances": read_table(spark, base_dir, "game_instances")}, label, names)


def read_match_table(spark: SparkSession, database: str, name: str) -> DataFrame:
    return spark.table(f"{database}.{name}").select(*SCHEMAS[name].fieldNames())


def stage_replacement(spark: SparkSession, database: str, name: str, change: Replacement) -> Staged:
    """Write the new content of the partitions that a replacement touches."""
    columns = PARTITIONS[name]
    stored = spark.table(f"{database}.{name}")
    keys = change.keys.select(*change.on).distinct().checkpoint()
    buckets = int(spark.sql(f"SHOW TBLPROPERTIES {database}.{name} ('game_buckets')").first()["value"])
    rows = _with_partition(change.rows.select(*SCHEMAS[name].fieldNames()), name, buckets)
    if set(columns) <= {*change.on, "game_bucket"}:
        touched = _with_partition(keys, name, buckets).select(*columns).dropna()
    else:  # the keys don't tell the partition: the rows do
        touched = stored.join(keys, list(change.on), "left_semi").select(*columns).union(
            rows.join(keys, list(change.on), "left_semi").select(*columns)
        )
    touched = [tuple(r) for r in touched.distinct().collect()]  # at most the partitions of the table
    content = replace_keys(in_partitions(stored, columns, touched), rows, keys, change.on)
    return stage_partitions(content, f"{database}.{name}", columns, touched)


def replace_rows(spark: SparkSession, database: str, changes: dict[str, Replacement]) -> None:
    """Carry out replacements in the tables of ``database``.

    All new partitions are written before any is shown. The games table, from which the next
    refresh takes its scope, is changed last, so a job that was stopped can simply run again.
    """
    staged = {name: stage_replacement(spark, database, name, change) for name, change in changes.items()}
    for name in sorted(staged, key=lambda name: name == "game_instances"):
        switch_partitions(spark, staged[name])


def row_counts(spark: SparkSession, database: str, names: Sequence[str]) -> DataFrame:
    """One row per named table with its row count, counted on the cluster."""
    parts = [spark.table(f"{database}.{n}").agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(n).alias("table_name"), "n_rows") for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --------------------------------------------------------------------- purge


def round_keys(spark: SparkSession, season: int, rounds: Sequence[int]) -> DataFrame:
    return spark.createDataFrame([(int(season), int(r)) for r in rounds], "tournament_id bigint, round int")


def purge_rounds(spark: SparkSession, base_dir: str, database: str | None = None) -> DataFrame:
    """Remove rounds 1 and 2 of the earliest stored season; their partitions leave the games table."""
    database = database or open_match_tables(spark, base_dir, "purge", ["game_instances"])
    games = read_match_table(spark, database, "game_instances")
    season = games.agg(F.min("tournament_id")).first()[0]
    if season is not None:
        keys = round_keys(spark, season, PURGE_ROUNDS)
        replace_rows(spark, database, {"game_instances": Replacement(games.limit(0), keys, ROUND)})
    return read_match_table(spark, database, "game_instances")


# ------------------------------------------------------------------- replace


def usable_before(captures: DataFrame, cutoff: _dt.datetime | None) -> DataFrame:
    """Captures taken strictly before ``cutoff`` (an instant); all of them when None."""
    if cutoff is None:
        return captures
    return captures.where(F.col("captured_at") < F.lit(cutoff).cast("timestamp"))


def scope(games: DataFrame, as_of: _dt.datetime, days: int) -> tuple[DataFrame, DataFrame]:
    """The refresh scope from stored games: (rounds, games) that started in the window."""
    window = fb.games_in_window(games, as_of, days)
    return window.select("tournament_id", "round").distinct(), window.select("game_id").distinct()


def replace_rounds(spark: SparkSession, base_dir: str, database: str | None = None) -> DataFrame:
    """Replace the stored games of the rounds that started in the week before the refresh clock."""
    database = database or open_match_tables(spark, base_dir, "replace-rounds", ["game_instances"])
    rounds, _ = scope(read_match_table(spark, database, "game_instances"), AS_OF, LOOKBACK_DAYS)
    fresh = fb.flatten_games(current_json(_captures(spark, base_dir), "round_events"))
    replace_rows(spark, database, {"game_instances": Replacement(fresh, rounds, ROUND)})
    return read_match_table(spark, database, "game_instances")


def refresh_changes(
    games: DataFrame,
    captures: DataFrame,
    as_of: _dt.datetime,
    days: int = LOOKBACK_DAYS,
    season: int | None = None,
    shotmaps: bool = False,
    ratings: bool = False,
    zone: str = KICKOFF_ZONE,
) -> dict[str, Replacement]:
    """The incremental match refresh as replacements by table.

    Scope is read from the stored games before anything is rewritten: the games
    (of ``season``, when given) that started in ``[as_of - days, as_of)`` (wall
    clock in ``zone``) and their rounds. Only captures taken before ``as_of``
    count. Scope rounds are replaced in the games table, scope games in the
    other tables; ``shotmaps`` and ``ratings`` switch on theirs. A round, game or
    rated player without a usable capture keeps its stored rows.
    """
    in_season = games if season is None else games.where(F.col("tournament_id") == season)
    counted = usable_before(captures, as_of.replace(tzinfo=ZoneInfo(zone)))
    rounds, game_ids = scope(in_season, as_of, days)
    round_caps = current_json(counted, "round_events")
    captured = rounds.join(round_caps.select(F.col("season_id").alias("tournament_id"), "round"), ["tournament_id", "round"], "left_semi")
    # Only the captures of scope games are parsed.
    of_games = counted.join(small_side(game_ids), "game_id", "left_semi")
    return {"game_instances": Replacement(fb.flatten_games(round_caps), captured, ROUND)} | game_changes(of_games, None, shotmaps, ratings)


def game_changes(captures: DataFrame, keys: DataFrame | None, shotmaps: bool = False, ratings: bool = False) -> dict[str, Replacement]:
    """Replacements in the tables that hold rows per game, from the captures of the games to replace.

    ``keys`` are the games to replace; without it, those that have a usable capture for the table,
    and ratings are replaced player by player, as they are captured.
    """
    # The captures tell what to replace and with what, so the few of a refresh are picked once.
    once = (lambda df: df.checkpoint()) if keys is None else (lambda df: df)
    lineups = once(current_json(captures, "lineups"))
    incidents = once(current_json(captures, "incidents"))
    of = lambda captured: captured if keys is None else keys
    changes = {
        "player_statistics": Replacement(fb.flatten_lineups(lineups), of(lineups), GAME),
        "game_events": Replacement(fb.flatten_incidents(incidents), of(incidents), GAME),
    }
    opaque = {"columns": ("capture_id", "captured_at", "body"), "object_only": False}
    if shotmaps:
        maps = once(fb.shotmap_payloads(current_json(captures, "shotmap", **opaque)))
        changes["event_shotmap"] = Replacement(maps, of(maps), GAME)
    if ratings:
        breakdowns = once(fb.rating_breakdowns(fb.rating_targets(lineups), current_json(captures, "rating_breakdown", **opaque)))
        changes["player_rating_breakdown"] = Replacement(breakdowns, of(breakdowns), GAME if keys is not None else ("game_id", "player_id"))
    return changes


def refresh_matches(
    spark: SparkSession,
    base_dir: str,
    database: str | None = None,
    as_of: _dt.datetime = AS_OF,
    days: int = LOOKBACK_DAYS,
    season: int | None = None,
) -> DataFrame:
    """Run the incremental refresh and report the row count of every refreshed table."""
    database = database or open_match_tables(spark, base_dir, "refresh", TABLES)
    changes = refresh_changes(read_match_table(spark, database, "game_instances"), _captures(spark, base_dir), as_of, days, season)
    replace_rows(spark, database, changes)
    return row_counts(spark, database, list(changes))


GAME_COUNTS = {
    "n_games": "game_instances",
    "n_players": "player_statistics",
    "n_incidents": "game_events",
    "n_shotmaps": "event_shotmap",
    "n_ratings": "player_rating_breakdown",
}


def rows_per_game(spark: SparkSession, database: str, game_ids: DataFrame, counts: dict[str, str]) -> DataFrame:
    """``game_ids`` with the number of rows each game has in the stored tables, 0 when it has none."""
    for column, name in counts.items():
        per_game = read_match_table(spark, database, name).groupBy("game_id").agg(F.count(F.lit(1)).alias(column))
        game_ids = game_ids.join(per_game, "game_id", "left")
    return game_ids.fillna(0, list(counts))


def catch_up_matches(
    spark: SparkSession,
    base_dir: str,
    database: str | None = None,
    as_of: _dt.datetime = CATCH_UP_AS_OF,
    days: int = CATCH_UP_DAYS,
    season: int | None = None,
) -> DataFrame:
    """Refresh all match tables after an outage, shot maps and ratings included, and count the rows of each scope game."""
    database = database or open_match_tables(spark, base_dir, "catch-up")
    games = read_match_table(spark, database, "game_instances")
    in_season = games if season is None else games.where(F.col("tournament_id") == season)
    in_scope = scope(in_season, as_of, days)[1].checkpoint()
    replace_rows(spark, database, refresh_changes(games, _captures(spark, base_dir), as_of, days, season, shotmaps=True, ratings=True))
    return rows_per_game(spark, database, in_scope, GAME_COUNTS)


def repair_changes(games: DataFrame, captures: DataFrame) -> tuple[DataFrame, dict[str, Replacement]]:
    """Games whose stored row is missing, doubled or stale, and the replacements that reload exactly those games."""
    current = fb.current_games(fb.flatten_games(current_json(captures, "round_events"))).checkpoint()
    # The repair list decides what every table replaces, so it is worked out once.
    repairs = fb.games_to_repair(games, current).checkpoint()
    keys = repairs.select("game_id")
    of_games = captures.join(small_side(keys), "game_id", "left_semi")
    return repairs, {"game_instances": Replacement(current, keys, GAME)} | game_changes(of_games, keys)


def repair_games(spark: SparkSession, base_dir: str, database: str | None = None) -> DataFrame:
    """Reload the games whose stored row is missing, doubled or out of date, and report them with their new row counts."""
    database = database or open_match_tables(spark, base_dir, "repair", TABLES)
    repairs, changes = repair_changes(read_match_table(spark, database, "game_instances"), _captures(spark, base_dir))
    replace_rows(spark, database, changes)
    return rows_per_game(spark, database, repairs, {c: GAME_COUNTS[c] for c in ("n_players", "n_incidents")})


def backfill_changes(captures: DataFrame, rounds: DataFrame | None = None, game_ids: DataFrame | None = None) -> dict[str, Replacement]:
    """Replacements that seed or repair the match tables for an explicit set of rounds or games (all captured rounds by default).

    ``rounds`` holds (``tournament_id``, ``round``) keys; the games listed in
    those rounds' captures are the game keys for player statistics and events.
    ``game_ids``, given instead, names the games themselves; only they change.
    """
    round_caps = current_json(captures, "round_events").select(
        F.col("season_id").alias("tournament_id"), "round", "capture_id", "captured_at", "doc"
    )
    if game_ids is not None:
        games = Replacement(fb.current_games(fb.flatten_games(round_caps)), game_ids, GAME)
    else:
        if rounds is None:
            rounds = round_caps.select("tournament_id", "round")
        keys = rounds.select("tournament_id", "round").distinct().checkpoint()
        listed = fb.flatten_games(round_caps.join(keys, ["tournament_id", "round"], "left_semi")).checkpoint()
        games, game_ids = Replacement(listed, keys, ROUND), listed.select("game_id").distinct()
    return {"game_instances": games} | game_changes(captures, game_ids)


def backfill_matches(spark: SparkSession, base_dir: str, database: str | None = None) -> DataFrame:
    """Rebuild all match tables for every captured round and report the row counts."""
    database = database or open_match_tables(spark, base_dir, "backfill", TABLES)
    changes = backfill_changes(_captures(spark, base_dir))
    replace_rows(spark, database, changes)
    return row_counts(spark, database, list(changes))


def replace_games(spark: SparkSession, database: str, captures: DataFrame, keys: DataFrame) -> DataFrame:
    """Replace the requested games in the stored events table by the rows of their current captures.

    A requested game with no fresh rows loses its stored rows; other games are
    never added or changed.
    """
    fresh = fb.flatten_incidents(current_json(captures, "incidents"))
    replace_rows(spark, database, {"game_events": Replacement(fresh, keys, GAME)})
    return read_match_table(spark, database, "game_events")


def scan_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """A stored table read with a predicate and a column list: the open (current) availability rows.

    The predicate and the columns reach the Parquet scan, so only open rows'
    row groups and the listed columns are read.
    """
    stored = read_table(spark, base_dir, "roster_availability")
    return stored.where(F.col("valid_to").isNull()).select(
        "team_id", "player_id", "player_name", "injury_flag", "suspension_flag", "valid_from"
    )


def append_table(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Append the current shot maps to the shot-map table and read the table back."""
    from pitchline.plans.football import shotmap_payloads

    table_dir = f"{out_dir or new_run_dir(spark, 'append')}/event_shotmap"
    shotmap_payloads(spark, base_dir).select(*EVENT_SHOTMAP.fieldNames()).write.mode("append").parquet(table_dir)
    return spark.read.schema(EVENT_SHOTMAP).parquet(table_dir)
