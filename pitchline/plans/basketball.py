"""Basketball jobs over captured game-finder and box-score feeds, and the daily game-quiz publication."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchline.functions.text import clean_minutes as clean_minutes_col
from pitchline.operators import basketball as bb
from pitchline.sources.captures import current_json, read_captures, usable_json
from pitchline.sources.store import OPEN, closed_on, create_database, create_table, in_partitions, stage_partitions, switch_partitions
from pitchline.sources.tables import read_table, table_path

SEED = 42
DRAWS = range(1, 21)
FIRST_PUBLICATION = _dt.datetime(2025, 3, 1, tzinfo=_dt.timezone.utc)


def _captures(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_captures(spark, table_path(base_dir, "captures"))


def finder_rows(captures: DataFrame) -> DataFrame:
    usable = usable_json(captures, "game_finder").dropDuplicates(["capture_id"])
    return bb.result_rows(usable, keep=["capture_id", "captured_at"])


def eligible_games(captures: DataFrame, min_season: int = bb.MIN_SEASON) -> DataFrame:
    return bb.games_since(finder_rows(captures), min_season)


def boxscores(captures: DataFrame) -> DataFrame:
    """Player rows of the current box score of each game feed address."""
    current = current_json(captures, "boxscore", keys=["url"])
    return bb.boxscore_rows(bb.result_rows(current, keep=["capture_id"]))


def summaries(captures: DataFrame) -> DataFrame:
    return bb.game_summary(eligible_games(captures), bb.boxscore_teams(boxscores(captures)))


def sampled(spark: SparkSession, base_dir: str, draws=DRAWS) -> DataFrame:
    captures = _captures(spark, base_dir)
    return bb.sample_games(read_table(spark, base_dir, "hoops_teams"), eligible_games(captures), SEED, draws)


# ------------------------------------------------------------------ queries


def result_set_table(spark: SparkSession, base_dir: str) -> DataFrame:
    usable = usable_json(_captures(spark, base_dir), ["game_finder", "boxscore"]).dropDuplicates(["capture_id"])
    return bb.result_rows(usable, keep=["capture_id", "kind"])


def games_since_season(spark: SparkSession, base_dir: str) -> DataFrame:
    return eligible_games(_captures(spark, base_dir)).select(
        "team_id", "game_id", "season_id", "game_date", "matchup", "pts", "plus_minus"
    )


def sample_game(spark: SparkSession, base_dir: str) -> DataFrame:
    return sampled(spark, base_dir)


def boxscore_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return boxscores(_captures(spark, base_dir)).drop("row_pos")


def clean_minutes(spark: SparkSession, base_dir: str) -> DataFrame:
    box = boxscores(_captures(spark, base_dir))
    values = box.select("minutes").where(F.col("minutes").isNotNull()).distinct()
    return values.select("minutes", clean_minutes_col("minutes").alias("cleaned"))


def boxscore_teams(spark: SparkSession, base_dir: str) -> DataFrame:
    return bb.boxscore_teams(boxscores(_captures(spark, base_dir)))


def game_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return summaries(_captures(spark, base_dir)).select(*bb.SUMMARY_COLUMNS)


def team_name_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    return bb.team_names(boxscores(_captures(spark, base_dir)), read_table(spark, base_dir, "hoops_teams"))


def published_versions(spark: SparkSession, base_dir: str, draws=DRAWS) -> DataFrame:
    """Draws published one a day from the first publication time, numbered from 1."""
    captures = _captures(spark, base_dir)
    picks = bb.sample_games(read_table(spark, base_dir, "hoops_teams"), eligible_games(captures), SEED, draws)
    return bb.publication_versions(picks, summaries(captures), FIRST_PUBLICATION)


def publish_boxscore(spark: SparkSession, base_dir: str) -> DataFrame:
    captures = _captures(spark, base_dir)
    return bb.version_boxscores(published_versions(spark, base_dir), boxscores(captures))


# ------------------------------------------------------------ publication job


def create_publications(spark: SparkSession, details: DataFrame, box: DataFrame, label: str = "publish") -> str:
    """A new database with published games, the open version apart from closed ones, and their box scores by version."""
    database = create_database(spark, label)
    create_table(details.select(*bb.DETAIL_COLUMNS, closed_on().alias("closed_on")), f"{database}.game_details", ["closed_on"])
    create_table(box, f"{database}.boxscores", ["id"])
    return database


def publish_game(spark: SparkSession, database: str, summary_row: DataFrame, box: DataFrame, at: _dt.datetime) -> None:
    """Publish one game: a new details version, its box score, and the previous version closed.

    The new id is the greatest stored id (floored at 0) plus one. Only the open version, versions
    closed on the same day and the new box score are written. The details, from which readers
    start, are changed last.
    """
    details = spark.table(f"{database}.game_details")
    at_col = F.lit(at).cast("timestamp")
    # One value: the next version id.
    next_id = details.agg(bb.next_version_id(details)).first()[0]
    new_row = summary_row.select(
        F.lit(next_id).cast("bigint").alias("id"), at_col.alias("valid_from"), F.lit(None).cast("timestamp").alias("valid_to"), *bb.DETAIL_COLUMNS[3:]
    ).checkpoint()
    touched = [(OPEN,), (at.astimezone(_dt.timezone.utc).strftime("%Y-%m-%d"),)]
    closed = in_partitions(details, ["closed_on"], touched).withColumn("valid_to", F.coalesce("valid_to", at_col)).select(*bb.DETAIL_COLUMNS)
    content = closed.unionByName(new_row).withColumn("closed_on", closed_on())
    new_box = bb.version_boxscores(new_row.select("id", "game_id"), box)
    staged = [
        stage_partitions(new_box, f"{database}.boxscores", ["id"], [(next_id,)]),
        stage_partitions(content, f"{database}.game_details", ["closed_on"], touched),
    ]
    for partitions in staged:
        switch_partitions(spark, partitions)


def next_version_id(spark: SparkSession, base_dir: str) -> DataFrame:
    """The id the next publication gets after the published versions: greatest id floored at 0, plus one."""
    versions = published_versions(spark, base_dir)
    return versions.agg(bb.next_version_id(versions).cast("bigint").alias("next_id"))


def opponent_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each eligible game-finder row with the other team's score: points minus plus-minus, truncated."""
    games = eligible_games(_captures(spark, base_dir))
    return games.select(
        "team_id", "game_id", "pts", "plus_minus",
        (F.col("pts") - F.col("plus_minus")).cast("int").alias("opponent_pts"),
    )
