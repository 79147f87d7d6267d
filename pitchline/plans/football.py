"""Football tables built from the stored captures and games below a tables folder.

Every function takes ``(spark, base_dir)``, where ``base_dir`` holds the
Parquet tables (``captures.parquet``, ``game_instances.parquet``, ...), and
returns the result as a DataFrame.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchline.functions.json import epoch_to_wall_clock, vget
from pitchline.operators import football as fb
from pitchline.operators.dimensions import small_side
from pitchline.sources.captures import current_json, read_captures
from pitchline.sources.tables import read_table, table_path

# Default refresh clock and look-back (wall clock, like the stored kickoff times).
AS_OF = _dt.datetime(2025, 1, 20, 0, 0, 0)
LOOKBACK_DAYS = 7


def _captures(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_captures(spark, table_path(base_dir, "captures"))


def _current(spark: SparkSession, base_dir: str, kind: str) -> DataFrame:
    return current_json(_captures(spark, base_dir), kind)


def flatten_games(spark: SparkSession, base_dir: str) -> DataFrame:
    """The games table from the current round captures."""
    return fb.flatten_games(_current(spark, base_dir, "round_events"))


def flatten_lineups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Player statistics from the current lineup capture of each game."""
    return fb.flatten_lineups(_current(spark, base_dir, "lineups"))


def flatten_incidents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The game events table from the current incidents capture of each game."""
    return fb.flatten_incidents(_current(spark, base_dir, "incidents"))


def incident_cards(spark: SparkSession, base_dir: str) -> DataFrame:
    return fb.incident_cards(_current(spark, base_dir, "incidents"))


def incident_substitutions(spark: SparkSession, base_dir: str) -> DataFrame:
    return fb.incident_substitutions(_current(spark, base_dir, "incidents"))


def incident_injury_time(spark: SparkSession, base_dir: str) -> DataFrame:
    return fb.incident_injury_time(_current(spark, base_dir, "incidents"))


def incident_goals(spark: SparkSession, base_dir: str) -> DataFrame:
    return fb.incident_goals(_current(spark, base_dir, "incidents"))


def incident_var_decisions(spark: SparkSession, base_dir: str) -> DataFrame:
    return fb.incident_var_decisions(_current(spark, base_dir, "incidents"))


def game_incident_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return fb.game_incident_summary(_current(spark, base_dir, "incidents"))


def shotmap_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shot maps accept any complete JSON value, not only objects."""
    current = current_json(
        _captures(spark, base_dir), "shotmap", columns=("capture_id", "captured_at", "body"), object_only=False
    )
    return fb.shotmap_payloads(current)


def rating_targets(spark: SparkSession, base_dir: str) -> DataFrame:
    return fb.rating_targets(_current(spark, base_dir, "lineups"))


def rating_breakdowns(spark: SparkSession, base_dir: str) -> DataFrame:
    captures = _captures(spark, base_dir)
    targets = fb.rating_targets(current_json(captures, "lineups"))
    ratings = current_json(
        captures, "rating_breakdown", columns=("capture_id", "captured_at", "body"), object_only=False
    )
    return fb.rating_breakdowns(targets, ratings)


def recent_games(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored games that started in the week before the refresh clock."""
    games = read_table(spark, base_dir, "game_instances")
    return fb.recent_games(games, AS_OF, LOOKBACK_DAYS)


def refresh_scope(spark: SparkSession, base_dir: str) -> DataFrame:
    games = read_table(spark, base_dir, "game_instances")
    return fb.refresh_scope(games, AS_OF, LOOKBACK_DAYS)


def recent_incidents(spark: SparkSession, base_dir: str) -> DataFrame:
    """What happened in the games of the last seven days."""
    games = fb.games_in_window(read_table(spark, base_dir, "game_instances"), AS_OF, LOOKBACK_DAYS)
    games = games.select("game_id", "tournament_id", "round").distinct()
    games = small_side(games)
    # Only the captures of these games are parsed.
    captures = _captures(spark, base_dir).join(games, "game_id", "left_semi")
    incidents = fb.flatten_incidents(current_json(captures, "incidents"))
    return incidents.join(games, "game_id", "inner").select(
        "game_id", "tournament_id", "round", "ordinal", "incident_type", "time_mins", "isHome"
    )


def kickoff_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """Kickoff of every game in the current round captures: epoch seconds, the UTC instant and the
    New York wall clock the games table stores."""
    items = _current(spark, base_dir, "round_events").select(
        F.explode(vget(F.col("doc"), "$.events", "array<variant>")).alias("e")
    )
    epoch = vget(F.col("e"), "$.startTimestamp", "bigint")
    return items.select(
        vget(F.col("e"), "$.id", "bigint").alias("game_id"),
        epoch.alias("start_epoch"),
        F.timestamp_seconds(epoch).alias("start_utc"),
        epoch_to_wall_clock(epoch, fb.KICKOFF_ZONE).alias("start_timestamp_et"),
    ).where(F.col("game_id").isNotNull() & F.col("start_epoch").isNotNull()).distinct()


def composite_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Player-statistics ids (game id digits then player id digits) with the number of distinct
    (game, player) pairs that produce each one: a count above one is a collision such as
    game 12 with player 11 against game 121 with player 1. NULL ids did not fit a bigint."""
    rows = fb.flatten_lineups(_current(spark, base_dir, "lineups")).select("id", "game_id", "player_id").distinct()
    pairs = rows.groupBy(F.col("id").alias("_id")).agg(F.count(F.lit(1)).alias("n_pairs"))
    return rows.join(pairs, F.col("id").eqNullSafe(F.col("_id")), "inner").select("id", "game_id", "player_id", "n_pairs")
