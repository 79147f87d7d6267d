"""Basketball feeds: self-describing result sets, game sampling, box scores and published versions.

The feed ships tables as ``{"resultSets": [{"headers": [...], "rowSet": [[...]]}]}``.
Rows are turned into maps keyed by their own headers, so columns are taken by
name rather than by position.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchline.functions.json import digits_concat, vget
from pitchline.functions.text import clean_minutes
from pitchline.operators.dimensions import small_side

MIN_SEASON = 2023
SEASON_START_MONTH_DAY = (9, 1)

# Box-score columns: output name, feed header, type.
BOXSCORE_FIELDS = [
    ("game_id", "GAME_ID", "string"),
    ("team_id", "TEAM_ID", "bigint"),
    ("team_abbreviation", "TEAM_ABBREVIATION", "string"),
    ("team_city", "TEAM_CITY", "string"),
    ("player_id", "PLAYER_ID", "bigint"),
    ("player_name", "PLAYER_NAME", "string"),
    ("nickname", "NICKNAME", "string"),
    ("start_position", "START_POSITION", "string"),
    ("comment", "COMMENT", "string"),
    ("minutes", "MIN", "string"),
    ("fg_made", "FGM", "int"),
    ("fg_attempted", "FGA", "int"),
    ("fg_percentage", "FG_PCT", "double"),
    ("3pt_made", "FG3M", "int"),
    ("3pt_attempted", "FG3A", "int"),
    ("3pt_percentage", "FG3_PCT", "double"),
    ("ft_made", "FTM", "int"),
    ("ft_attempted", "FTA", "int"),
    ("ft_percentage", "FT_PCT", "double"),
    ("o_reb", "OREB", "int"),
    ("d_reb", "DREB", "int"),
    ("rebounds", "REB", "int"),
    ("assists", "AST", "int"),
    ("steals", "STL", "int"),
    ("blocks", "BLK", "int"),
    ("turnovers", "TO", "int"),
    ("points", "PTS", "int"),
    ("personal_fouls", "PF", "int"),
    ("plus_minus", "PLUS_MINUS", "double"),
]
# Box-score columns not carried into published versions.
UNPUBLISHED = ("team_abbreviation", "team_city", "nickname", "comment", "plus_minus")

SUMMARY_COLUMNS = [
    "season_id",
    "game_id",
    "game_date",
    "matchup",
    "home_team_id",
    "home_team",
    "home_pts",
    "away_team_id",
    "away_team",
    "away_pts",
]
DETAIL_COLUMNS = [
    "id",
    "valid_from",
    "valid_to",
    "game_id",
    "game_date",
    "home_team",
    "home_team_id",
    "home_pts",
    "away_team",
    "away_team_id",
    "away_pts",
]


def typed(field: Column, type_: str) -> Column:
    """A result-set value (text) as ``type_``; numbers are read through a double, so '12.0' is 12."""
    if type_ == "string":
        return field
    number = field.try_cast("double")
    if type_ == "double":
        return number
    return number.try_cast(type_)


def result_rows(captures: DataFrame, keep: Sequence[str] = ("capture_id",)) -> DataFrame:
    """One row per ``rowSet`` entry of the first result set, as a header -> text map.

    Strings are kept unquoted, numbers as decimal text, booleans as
    'true'/'false' and JSON null as NULL; a row longer or shorter than the
    headers is cut to the shorter of the two.
    """
    keep = list(keep)
    first = F.try_variant_get(F.col("doc"), "$.resultSets[0]", "variant")
    sets = captures.select(
        *keep,
        vget(first, "$.headers", "array<string>").alias("headers"),
        vget(first, "$.rowSet", "array<array<variant>>").alias("rows"),
    ).where(F.col("headers").isNotNull())
    rows = sets.select(*keep, "headers", F.posexplode("rows").alias("pos", "row"))
    values = F.transform("row", lambda v: vget(v, "$", "string"))
    n = F.least(F.size("headers"), F.size("row"))
    pairs = F.filter(
        F.arrays_zip(F.slice("headers", 1, n).alias("k"), F.slice(values, 1, n).alias("v")),
        lambda p, i: F.array_position("headers", p["k"]) == i + 1,  # the first of a repeated header
    )
    return rows.select(
        *keep,
        (F.col("pos") + 1).cast("int").alias("row_pos"),
        F.map_from_entries(pairs).alias("fields"),
    )


def games_since(finder_rows: DataFrame, min_season: int = MIN_SEASON) -> DataFrame:
    """Game-finder rows on or after the season start, one per (team, game) from its latest capture."""
    f = F.col("fields")
    start = _dt.date(min_season, *SEASON_START_MONTH_DAY)
    rows = finder_rows.select(
        "capture_id",
        "captured_at",
        typed(f["TEAM_ID"], "bigint").alias("team_id"),
        f["GAME_ID"].alias("game_id"),
        f["SEASON_ID"].alias("season_id"),
        f["GAME_DATE"].try_cast("date").alias("game_date"),
        f["MATCHUP"].alias("matchup"),
        typed(f["PTS"], "int").alias("pts"),
        typed(f["PLUS_MINUS"], "double").alias("plus_minus"),
    ).where(F.col("game_date") >= F.lit(start))
    cols = ["season_id", "game_date", "matchup", "pts", "plus_minus"]
    best = rows.groupBy("team_id", "game_id").agg(
        F.max_by(F.struct(*cols), F.struct("captured_at", "capture_id")).alias("b")
    )
    return best.select("team_id", "game_id", *[F.col(f"b.{c}").alias(c) for c in cols])


def _draw_hash(seed: int, draw: Column, value: Column) -> Column:
    return F.md5(F.concat_ws(":", F.lit(str(seed)), draw.cast("string"), value.cast("string")))


def sample_games(teams: DataFrame, eligible: DataFrame, seed: int = 42, draws: Sequence[int] = range(1, 21)) -> DataFrame:
    """Reproducible two-stage draws: a team uniformly, then one of its eligible games uniformly.

    Each draw ranks candidates by the MD5 of ``seed:draw:key``, so the same seed
    always gives the same games and all draws run in one job. The team
    dimension is a fixed list (30 teams), broadcast once its size is checked;
    the picks are one row per draw.
    """
    draw_list = F.array(*[F.lit(int(d)) for d in draws])
    team_ids = small_side(teams.select(F.col("id").alias("team_id")))
    with_games = team_ids.join(eligible.select("team_id").distinct(), "team_id", "left_semi")
    per_draw = with_games.select("team_id", F.explode(draw_list).alias("draw"))
    picked = per_draw.groupBy("draw").agg(
        F.min_by("team_id", _draw_hash(seed, F.col("draw"), F.col("team_id"))).alias("team_id")
    )
    # One row per requested draw: bounded by the draw list, so always broadcast.
    games = eligible.join(F.broadcast(picked), "team_id", "inner")
    best = games.groupBy("draw").agg(
        F.min_by(
            F.struct("team_id", "game_id", "season_id", "game_date", "matchup", "pts", "plus_minus"),
            _draw_hash(seed, F.col("draw"), F.col("game_id")),
        ).alias("g")
    )
    return best.select(F.col("draw").cast("int").alias("draw"), "g.*")


def boxscore_rows(rows: DataFrame) -> DataFrame:
    """Box-score player rows with columns taken by header name; absent headers give NULL."""
    f = F.col("fields")
    return rows.select(
        "row_pos",
        *[typed(f[header], type_).alias(name) for name, header, type_ in BOXSCORE_FIELDS],
    )


def boxscore_teams(box: DataFrame) -> DataFrame:
    """The two teams of each box score in order of first appearance; other team counts are rejected."""
    per_team = (
        box.where(F.col("team_id").isNotNull())
        .groupBy("game_id", "team_id")
        .agg(F.min_by(F.struct("row_pos", "team_abbreviation"), "row_pos").alias("first"))
    )
    games = per_team.groupBy("game_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.min_by(F.struct("team_id", F.col("first.team_abbreviation").alias("abbr")), "first.row_pos").alias("a"),
        F.max_by(F.struct("team_id", F.col("first.team_abbreviation").alias("abbr")), "first.row_pos").alias("b"),
    )
    return games.where(F.col("n") == 2).select(
        "game_id",
        F.col("a.team_id").alias("first_team_id"),
        F.col("a.abbr").alias("first_team"),
        F.col("b.team_id").alias("second_team_id"),
        F.col("b.abbr").alias("second_team"),
    )


def game_summary(eligible: DataFrame, teams: DataFrame) -> DataFrame:
    """Both teams in box-score order with each team's points assigned by team id."""
    finder = eligible.groupBy("game_id").agg(
        F.min_by(F.struct("team_id", "season_id", "game_date", "matchup", "pts", "plus_minus"), "team_id").alias("f")
    )
    joined = finder.join(teams, "game_id", "inner")
    other = (F.col("f.pts") - F.col("f.plus_minus")).cast("int")
    own = F.col("f.pts")
    return joined.select(
        F.col("f.season_id").alias("season_id"),
        "game_id",
        F.col("f.game_date").alias("game_date"),
        F.col("f.matchup").alias("matchup"),
        F.col("first_team_id").alias("home_team_id"),
        F.col("first_team").alias("home_team"),
        F.when(F.col("first_team_id") == F.col("f.team_id"), own).otherwise(other).alias("home_pts"),
        F.col("second_team_id").alias("away_team_id"),
        F.col("second_team").alias("away_team"),
        F.when(F.col("second_team_id") == F.col("f.team_id"), own).otherwise(other).alias("away_pts"),
    )


def team_names(box: DataFrame, teams: DataFrame) -> DataFrame:
    """Full name of every team id found in box scores (NULL when unknown)."""
    ids = box.select("team_id").where(F.col("team_id").isNotNull()).distinct()
    names = teams.select(F.col("id").alias("team_id"), "full_name")
    return ids.join(small_side(names), "team_id", "left")


def publication_versions(
    sampled: DataFrame, summary: DataFrame, first_at: _dt.datetime, step: _dt.timedelta = _dt.timedelta(days=1), first_id: int = 1
) -> DataFrame:
    """Publish sampled games one after another as numbered versions; only the newest stays open.

    Draws whose game has no summary are skipped. The ordering window spans the
    draws of one publication plan (a handful of rows), never the data.
    """
    plan = sampled.select("draw", "game_id").join(summary, "game_id", "inner")
    k = F.row_number().over(Window.orderBy("draw"))
    step_s = int(step.total_seconds())
    start = F.lit(first_at).cast("timestamp")
    numbered = plan.withColumn("_k", k)
    at = F.timestamp_add("SECOND", (F.col("_k") - 1) * F.lit(step_s), start)
    versions = numbered.withColumn("valid_from", at).withColumn("id", (F.col("_k") + first_id - 1).cast("bigint"))
    versions = versions.withColumn("valid_to", F.lead("valid_from").over(Window.orderBy("_k")))
    return versions.select(*DETAIL_COLUMNS)


def version_boxscores(versions: DataFrame, box: DataFrame) -> DataFrame:
    """Box-score rows of each published version's game under the version id, minutes cleaned."""
    carried = [name for name, _, _ in BOXSCORE_FIELDS if name not in UNPUBLISHED and name != "game_id"]
    joined = versions.select("id", "game_id").join(box, "game_id", "inner")
    out = joined.select(
        "id",
        digits_concat(F.col("id"), F.col("player_id")).try_cast("bigint").alias("instance_player_id"),
        "game_id",
        *[clean_minutes("minutes").alias("minutes") if c == "minutes" else F.col(c) for c in carried],
    )
    return out


def next_version_id(details: DataFrame) -> Column:
    """Greatest stored id floored at 0, plus one (an aggregate expression)."""
    return F.greatest(F.coalesce(F.max("id"), F.lit(0)), F.lit(0)) + 1
