"""Football feed flattening: games, lineups, incidents, shot maps and rating breakdowns.

Each function takes current captures (one per request key, see
:func:`pitchline.sources.captures.current_json`) carrying the parsed body in
``doc`` and returns the rows of one stored table. All work is native Spark
expressions over variants; nothing leaves the JVM.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchline.functions.json import (
    digits_concat,
    epoch_to_wall_clock,
    json_object,
    json_text,
    present,
    vget,
    vraw,
)

KICKOFF_ZONE = "America/New_York"

GAME_COLUMNS = [
    "game_id",
    "tournament_id",
    "round",
    "home_team",
    "home_team_id",
    "away_team",
    "away_team_id",
    "start_timestamp_et",
    "home_team_statistics",
    "away_team_statistics",
    "updated_at",
]


# --------------------------------------------------------------------------- games


def flatten_games(round_captures: DataFrame, zone: str = KICKOFF_ZONE) -> DataFrame:
    """The games table: :func:`listed_games` without the kickoff instant and the status."""
    return listed_games(round_captures, zone).select(*GAME_COLUMNS)


def listed_games(round_captures: DataFrame, zone: str = KICKOFF_ZONE) -> DataFrame:
    """One row per ``events[]`` item of the current round captures, with ``kickoff`` and ``status``.

    ``tournament_id`` is the season id from the body. Items lacking ``id``,
    ``startTimestamp``, ``homeTeam`` or ``awayTeam`` are rejected; an item
    repeating a (game, season, round) key keeps its first occurrence.
    """
    items = round_captures.select(
        "capture_id",
        "captured_at",
        F.posexplode(vget(F.col("doc"), "$.events", "array<variant>")).alias("pos", "e"),
    )
    e = F.col("e")
    rows = items.select(
        vget(e, "$.id", "bigint").alias("game_id"),
        vget(e, "$.season.id", "bigint").alias("tournament_id"),
        vget(e, "$.roundInfo.round", "int").alias("round"),
        vget(e, "$.homeTeam.name", "string").alias("home_team"),
        vget(e, "$.homeTeam.id", "bigint").alias("home_team_id"),
        vget(e, "$.awayTeam.name", "string").alias("away_team"),
        vget(e, "$.awayTeam.id", "bigint").alias("away_team_id"),
        epoch_to_wall_clock(vget(e, "$.startTimestamp", "bigint"), zone).alias("start_timestamp_et"),
        json_text(vraw(e, "$.homeScore")).alias("home_team_statistics"),
        json_text(vraw(e, "$.awayScore")).alias("away_team_statistics"),
        F.col("captured_at").alias("updated_at"),
        "pos",
        "capture_id",
        F.timestamp_seconds(vget(e, "$.startTimestamp", "bigint")).alias("kickoff"),
        vget(e, "$.status.type", "string").alias("status"),
        vget(e, "$.homeTeam", "variant").alias("_home"),
        vget(e, "$.awayTeam", "variant").alias("_away"),
    ).where(
        F.col("game_id").isNotNull()
        & F.col("kickoff").isNotNull()
        & F.col("_home").isNotNull()
        & ~F.is_variant_null("_home")
        & F.col("_away").isNotNull()
        & ~F.is_variant_null("_away")
    )
    key = ["game_id", "tournament_id", "round"]
    rest = [c for c in GAME_COLUMNS if c not in key] + ["kickoff", "status"]
    # The first listing per key, as an aggregate: map tasks combine before the shuffle.
    first = rows.groupBy(*key).agg(F.min_by(F.struct(*rest), F.struct("pos", "capture_id")).alias("f"))
    return first.select(*key, "f.*").select(*GAME_COLUMNS, "kickoff", "status")


def current_games(games: DataFrame) -> DataFrame:
    """One row per game: the latest ``updated_at``, ties to the smallest season, then round.

    A postponed game can be listed in two rounds.
    """
    rest = [c for c in games.columns if c != "game_id"]
    newest = F.struct("updated_at", -F.col("tournament_id"), -F.col("round"))
    return games.groupBy("game_id").agg(F.max_by(F.struct(*rest), newest).alias("g")).select("game_id", "g.*")


def goals(score: Column | str) -> Column:
    """The number ``current`` of a score's JSON text; NULL when it is absent or not a number."""
    score = F.col(score) if isinstance(score, str) else score
    current = vraw(F.try_parse_json(score), "$.current")
    return F.when(F.schema_of_variant(current).rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)"), vget(current, "$", "double"))


def games_to_repair(stored: DataFrame, current: DataFrame) -> DataFrame:
    """Current games whose stored row is missing, doubled or stale: ``game_id`` and ``reason``.

    A stored row is stale when season, round, a team id, the kickoff or a score differs.
    """
    same = ["tournament_id", "round", "home_team_id", "away_team_id", "start_timestamp_et"]
    state = F.struct(*same, goals("home_team_statistics").alias("home"), goals("away_team_statistics").alias("away"))
    held = stored.groupBy("game_id").agg(F.count(F.lit(1)).alias("n"), F.max(state).alias("held"))
    joined = current.select("game_id", state.alias("now")).join(held, "game_id", "left")
    reason = (
        F.when(F.col("n").isNull(), "missing").when(F.col("n") > 1, "doubled").when(~F.col("held").eqNullSafe(F.col("now")), "stale")
    )
    return joined.select("game_id", reason.alias("reason")).where("reason is not null")


def games_in_window(games: DataFrame, as_of: _dt.datetime, days: int = 7) -> DataFrame:
    """Stored games with ``as_of - days <= start_timestamp_et < as_of`` (wall clock)."""
    end = F.lit(as_of).cast("timestamp_ntz")
    start = end - F.make_dt_interval(F.lit(days))
    ts = F.col("start_timestamp_et")
    return games.where((ts >= start) & (ts < end))


def recent_games(games: DataFrame, as_of: _dt.datetime, days: int = 7) -> DataFrame:
    """Distinct (season, round, game) triples that started in the look-back window."""
    return games_in_window(games, as_of, days).select("tournament_id", "round", "game_id").distinct()


def refresh_scope(games: DataFrame, as_of: _dt.datetime, days: int = 7) -> DataFrame:
    """Per season, the sorted distinct rounds and games to refetch.

    The sets hold one entry per round or game of the window, which is small by
    construction (a few days of fixtures), so collecting them per season is bounded.
    """
    scoped = games_in_window(games, as_of, days)
    return scoped.groupBy("tournament_id").agg(
        F.array_sort(F.collect_set("round")).cast("array<int>").alias("rounds"),
        F.array_sort(F.collect_set("game_id")).cast("array<bigint>").alias("game_ids"),
    )


# ------------------------------------------------------------------------- lineups

LINEUP_COLUMNS = [
    "id",
    "game_id",
    "current_team_id",
    "side",
    "player_name",
    "player_id",
    "position",
    "substitute",
    "player_number",
    "nationality",
    "game_stats",
    "formation",
    "player_raw_data",
    "updated_at",
]

# Keys every lineup entry must carry; the first entry missing one ends its side.
_REQUIRED_PLAYER_PATHS = (
    "$.teamId",
    "$.player.name",
    "$.position",
    "$.substitute",
    "$.jerseyNumber",
    "$.player.country.name",
    "$.statistics",
)


def _malformed(p: Column) -> Column:
    ok = F.lit(True)
    for path in _REQUIRED_PLAYER_PATHS:
        ok = ok & present(p, path)
    return ~ok


def _sides(doc: Column) -> Column:
    return F.inline(
        F.array(
            F.struct(F.lit("home").alias("side"), vraw(doc, "$.home").alias("team")),
            F.struct(F.lit("away").alias("side"), vraw(doc, "$.away").alias("team")),
        )
    )


def flatten_lineups(lineup_captures: DataFrame, stop_at_malformed: bool = True) -> DataFrame:
    """One row per lineup player and side, home first.

    A side that is null or lacks ``formation`` or ``players`` gives no rows. The
    first malformed entry ends its side (earlier rows stay) unless
    ``stop_at_malformed`` is False, in which case only malformed entries are
    skipped. An entry whose ``player.id`` is null is rejected on its own.
    """
    sides = lineup_captures.select("game_id", "captured_at", _sides(F.col("doc")))
    team = F.col("team")
    sides = sides.where(present(team, "$.formation")).select(
        "game_id",
        "captured_at",
        "side",
        vget(team, "$.formation", "string").alias("formation"),
        vget(team, "$.players", "array<variant>").alias("players"),
    )
    players = F.col("players")
    if stop_at_malformed:
        first_bad = F.array_position(F.transform(players, _malformed), True)
        kept = F.when(first_bad == 0, players).otherwise(F.slice(players, 1, first_bad - 1))
    else:
        kept = F.filter(players, lambda p: ~_malformed(p))
    entries = sides.select(
        "game_id", "captured_at", "side", "formation", F.explode(kept).alias("p")
    )
    p = F.col("p")
    rows = entries.select(
        F.col("game_id"),
        vget(p, "$.teamId", "bigint").alias("current_team_id"),
        "side",
        vget(p, "$.player.name", "string").alias("player_name"),
        vget(p, "$.player.id", "bigint").alias("player_id"),
        vget(p, "$.position", "string").alias("position"),
        vget(p, "$.substitute", "boolean").alias("substitute"),
        vget(p, "$.jerseyNumber", "string").alias("player_number"),
        vget(p, "$.player.country.name", "string").alias("nationality"),
        json_text(vraw(p, "$.statistics")).alias("game_stats"),
        "formation",
        json_text(vraw(p, "$.player")).alias("player_raw_data"),
        F.col("captured_at").alias("updated_at"),
    ).where(F.col("player_id").isNotNull())
    rows = rows.withColumn(
        "id", digits_concat(F.col("game_id"), F.col("player_id")).try_cast("bigint")
    )
    return rows.select(*LINEUP_COLUMNS)


def lineup_entries(lineup_captures: DataFrame) -> DataFrame:
    """Every player entry ``p`` of both sides, malformed ones included, with the side's ``team_id``."""
    sides = lineup_captures.select("game_id", _sides(F.col("doc")))
    team = F.col("team")
    return sides.select(
        "game_id",
        "side",
        vget(team, "$.teamId", "bigint").alias("team_id"),
        F.explode(vget(team, "$.players", "array<variant>")).alias("p"),
    )


def rating_targets(lineup_captures: DataFrame) -> DataFrame:
    """Distinct (game, side, player) whose rating breakdown should exist.

    Every entry counts (no stop at malformed ones) when ``player.id`` is present
    and non-zero; ``team_id`` is the side's ``teamId``.
    """
    return (
        lineup_entries(lineup_captures).select(
            "game_id", "side", vget(F.col("p"), "$.player.id", "bigint").alias("player_id"), "team_id"
        )
        .where(F.col("player_id").isNotNull() & (F.col("player_id") != 0))
        .dropDuplicates(["game_id", "side", "player_id"])
    )


def rating_breakdowns(targets: DataFrame, rating_captures: DataFrame) -> DataFrame:
    """Pair each rating target with its current breakdown document; targets without one are dropped."""
    payloads = rating_captures.select(
        "game_id",
        "player_id",
        F.col("body").alias("payload"),
        F.col("captured_at").alias("updated_at"),
    )
    return targets.join(payloads, ["game_id", "player_id"], "inner").select(
        "game_id", "player_id", "team_id", "side", "payload", "updated_at"
    )


def shotmap_payloads(shotmap_captures: DataFrame) -> DataFrame:
    """The current shot map document of each game, kept opaque (the body as captured)."""
    return shotmap_captures.select(
        "game_id", F.col("body").alias("payload"), F.col("captured_at").alias("updated_at")
    )


# ----------------------------------------------------------------------- incidents

INCIDENT_COLUMNS = [
    "id",
    "game_id",
    "ordinal",
    "incident_type",
    "time_mins",
    "isHome",
    "incident_sub_info",
    "updated_at",
]


def numbered_incidents(incident_captures: DataFrame) -> DataFrame:
    """Every incident of each current capture, numbered from 1 in feed order (periods included)."""
    return incident_captures.select(
        "game_id",
        "captured_at",
        F.posexplode(vget(F.col("doc"), "$.incidents", "array<variant>")).alias("pos", "inc"),
    ).select(
        "game_id",
        "captured_at",
        (F.col("pos") + 1).cast("int").alias("ordinal"),
        vget(F.col("inc"), "$.incidentType", "string").alias("incident_type"),
        "inc",
    )


def _sub_info(inc: Column, kind: Column) -> Column:
    def raw(path: str) -> Column:
        return vraw(inc, path)

    card = json_object(
        ("player_id", raw("$.player.id")),
        ("player_name", raw("$.player.name")),
        ("type_card", raw("$.incidentClass")),
        ("reason", raw("$.reason")),
        ("rescinded", raw("$.rescinded")),
    )
    substitution = json_object(
        ("player_id_in", raw("$.playerIn.id")),
        ("player_name_in", raw("$.playerIn.name")),
        ("player_id_out", raw("$.playerOut.id")),
        ("player_name_out", raw("$.playerOut.name")),
        ("injury", raw("$.injury")),
    )
    injury_time = json_object(("addedTime", raw("$.addedTime")))
    goal = json_object(
        ("player_id_goal", raw("$.player.id")),
        ("player_name_goal", raw("$.player.name")),
        ("player_id_assist", raw("$.assist1.id")),
        ("player_name_assist", raw("$.assist1.name")),
        ("home_score", raw("$.homeScore")),
        ("away_score", raw("$.awayScore")),
        ("action_breakdown", raw("$.footballPassingNetworkAction")),
    )
    var_decision = json_object(
        ("player_id_check", raw("$.player.id")),
        ("player_name_check", raw("$.player.name")),
        ("type_check", raw("$.incidentClass")),
        ("confirmed", raw("$.confirmed")),
    )
    return (
        F.when(kind == "card", card)
        .when(kind == "substitution", substitution)
        .when(kind == "injuryTime", injury_time)
        .when(kind == "goal", goal)
        .when(kind == "varDecision", var_decision)
        .otherwise(F.lit("{}"))
    )


def flatten_incidents(incident_captures: DataFrame) -> DataFrame:
    """The game events table: numbered incidents, periods dropped (ordinals keep their gaps)."""
    inc = F.col("inc")
    return (
        numbered_incidents(incident_captures)
        .where(F.coalesce(F.col("incident_type") != "period", F.lit(True)))
        .select(
            digits_concat(F.col("game_id"), F.col("ordinal")).alias("id"),
            "game_id",
            "ordinal",
            "incident_type",
            vget(inc, "$.time", "int").alias("time_mins"),
            vget(inc, "$.isHome", "boolean").alias("isHome"),
            _sub_info(inc, F.col("incident_type")).alias("incident_sub_info"),
            F.col("captured_at").alias("updated_at"),
        )
    )


def _typed(incident_captures: DataFrame, kind: str, *cols: Column) -> DataFrame:
    return (
        numbered_incidents(incident_captures)
        .where(F.col("incident_type") == kind)
        .select("game_id", "ordinal", *cols)
    )


def incident_cards(incident_captures: DataFrame) -> DataFrame:
    inc = F.col("inc")
    return _typed(
        incident_captures,
        "card",
        vget(inc, "$.player.id", "bigint").alias("player_id"),
        vget(inc, "$.player.name", "string").alias("player_name"),
        vget(inc, "$.incidentClass", "string").alias("type_card"),
        vget(inc, "$.reason", "string").alias("reason"),
        vget(inc, "$.rescinded", "boolean").alias("rescinded"),
    )


def incident_substitutions(incident_captures: DataFrame) -> DataFrame:
    inc = F.col("inc")
    return _typed(
        incident_captures,
        "substitution",
        vget(inc, "$.playerIn.id", "bigint").alias("player_id_in"),
        vget(inc, "$.playerIn.name", "string").alias("player_name_in"),
        vget(inc, "$.playerOut.id", "bigint").alias("player_id_out"),
        vget(inc, "$.playerOut.name", "string").alias("player_name_out"),
        vget(inc, "$.injury", "boolean").alias("injury"),
    )


def incident_injury_time(incident_captures: DataFrame) -> DataFrame:
    inc = F.col("inc")
    return _typed(
        incident_captures,
        "injuryTime",
        vget(inc, "$.time", "int").alias("time_mins"),
        vget(inc, "$.addedTime", "int").alias("added_time"),
    )


def incident_goals(incident_captures: DataFrame) -> DataFrame:
    inc = F.col("inc")
    return _typed(
        incident_captures,
        "goal",
        vget(inc, "$.player.id", "bigint").alias("player_id_goal"),
        vget(inc, "$.player.name", "string").alias("player_name_goal"),
        vget(inc, "$.assist1.id", "bigint").alias("player_id_assist"),
        vget(inc, "$.assist1.name", "string").alias("player_name_assist"),
        vget(inc, "$.homeScore", "int").alias("home_score"),
        vget(inc, "$.awayScore", "int").alias("away_score"),
        json_text(vraw(inc, "$.footballPassingNetworkAction")).alias("action_breakdown"),
    )


def incident_var_decisions(incident_captures: DataFrame) -> DataFrame:
    inc = F.col("inc")
    return _typed(
        incident_captures,
        "varDecision",
        vget(inc, "$.player.id", "bigint").alias("player_id_check"),
        vget(inc, "$.player.name", "string").alias("player_name_check"),
        vget(inc, "$.incidentClass", "string").alias("type_check"),
        vget(inc, "$.confirmed", "boolean").alias("confirmed"),
    )


def game_incident_summary(incident_captures: DataFrame) -> DataFrame:
    """Per game counts of goals, cards, red cards, substitutions and video reviews.

    The counts are array expressions over each capture's incident list, so no
    shuffle is needed: there is already one current capture per game.
    """
    typed = F.transform(
        vget(F.col("doc"), "$.incidents", "array<variant>"),
        lambda i: F.struct(
            vget(i, "$.incidentType", "string").alias("t"),
            vget(i, "$.incidentClass", "string").alias("c"),
            vget(i, "$.time", "int").alias("m"),
        ),
    )

    def count(pred) -> Column:
        return F.coalesce(F.size(F.filter(typed, pred)), F.lit(0)).cast("bigint")

    def not_period(z: Column) -> Column:
        return F.coalesce(z["t"] != "period", F.lit(True))

    return incident_captures.select(
        "game_id",
        count(not_period).alias("n_incidents"),
        count(lambda z: z["t"] == "goal").alias("n_goals"),
        count(lambda z: z["t"] == "card").alias("n_cards"),
        count(lambda z: (z["t"] == "card") & z["c"].isin("red", "yellowRed")).alias("n_red_cards"),
        count(lambda z: z["t"] == "substitution").alias("n_substitutions"),
        count(lambda z: z["t"] == "varDecision").alias("n_var_decisions"),
        F.array_max(F.transform(F.filter(typed, not_period), lambda z: z["m"])).alias("last_minute"),
    )
