"""Stored tables the jobs read and rewrite, with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from pitchline.sources.captures import CAPTURE_SCHEMA


_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "string": T.StringType(),
    "boolean": T.BooleanType(),
    "timestamp": T.TimestampType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "date": T.DateType(),
    "double": T.DoubleType(),
}


def table_schema(spec: str) -> T.StructType:
    """A flat schema from ``name type`` pairs separated by commas."""
    fields = []
    for item in spec.split(","):
        name, kind = item.split()
        fields.append(T.StructField(name, _TYPES[kind]))
    return T.StructType(fields)


GAME_INSTANCES = table_schema(
    "game_id bigint, tournament_id bigint, round int, home_team string, home_team_id bigint, "
    "away_team string, away_team_id bigint, start_timestamp_et timestamp_ntz, "
    "home_team_statistics string, away_team_statistics string, updated_at timestamp"
)
PLAYER_STATISTICS = table_schema(
    "id bigint, game_id bigint, current_team_id bigint, side string, player_name string, player_id bigint, "
    "position string, substitute boolean, player_number string, nationality string, game_stats string, "
    "formation string, player_raw_data string, updated_at timestamp"
)
GAME_EVENTS = table_schema(
    "id string, game_id bigint, ordinal int, incident_type string, time_mins int, isHome boolean, "
    "incident_sub_info string, updated_at timestamp"
)
EVENT_SHOTMAP = table_schema("game_id bigint, payload string, updated_at timestamp")
PLAYER_RATING_BREAKDOWN = table_schema(
    "game_id bigint, player_id bigint, team_id bigint, side string, payload string, updated_at timestamp"
)
ROSTER_AVAILABILITY = table_schema(
    "id string, team_id bigint, player_id bigint, player_name string, injury_flag boolean, "
    "suspension_flag boolean, position string, valid_from timestamp, valid_to timestamp"
)
TOURNAMENTS = table_schema("id bigint, name string")
TEAMS = table_schema("slug string, team_id bigint, name string, season_id bigint")
ODDS_RUNS = table_schema(
    "id string, scraped_at timestamp, source string, sport string, country string, league string, payload string"
)
ODDS_REQUESTS = table_schema(
    "request_id string, requested_at timestamp, sport string, country string, league string, output string, "
    "bucket string, folder_path string, folder_type string, supabase boolean"
)
HOOPS_TEAMS = table_schema("id bigint, full_name string, abbreviation string, city string")
GAME_DETAILS = table_schema(
    "id bigint, valid_from timestamp, valid_to timestamp, game_id string, game_date date, home_team string, "
    "home_team_id bigint, home_pts int, away_team string, away_team_id bigint, away_pts int"
)

SCHEMAS = {
    "captures": CAPTURE_SCHEMA,
    "game_instances": GAME_INSTANCES,
    "player_statistics": PLAYER_STATISTICS,
    "game_events": GAME_EVENTS,
    "event_shotmap": EVENT_SHOTMAP,
    "player_rating_breakdown": PLAYER_RATING_BREAKDOWN,
    "roster_availability": ROSTER_AVAILABILITY,
    "tournaments": TOURNAMENTS,
    "teams": TEAMS,
    "odds_runs": ODDS_RUNS,
    "odds_requests": ODDS_REQUESTS,
    "hoops_teams": HOOPS_TEAMS,
    "game_details": GAME_DETAILS,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read stored table ``name`` below ``base_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([], SCHEMAS[name])
