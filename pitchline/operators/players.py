"""Players over a season: their record, their absences, and what both tell about a game before it starts.

``games`` are current games, as in :mod:`pitchline.operators.games`; ``history`` is the availability history.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchline.functions.json import vget
from pitchline.operators.football import goals, lineup_entries, numbered_incidents, rating_targets
from pitchline.operators.games import by_side, compared_elevens

COUNTS = ["n_squad", "n_started", "n_came_on", "goals", "assists", "yellow_cards", "red_cards"]
#: Later than any game: the end of an absence that goes on.
NEVER = dt.datetime(9999, 1, 1, tzinfo=dt.timezone.utc)


def _team(side: str = "side") -> Column:
    return F.when(F.col(side) == "home", F.col("home_team_id")).when(F.col(side) == "away", F.col("away_team_id"))


def player_seasons(games: DataFrame, lineup_captures: DataFrame, incident_captures: DataFrame) -> DataFrame:
    """Games, goals and cards of every player per season and team.

    A substitute who comes on counts even if the line-ups don't list the player. Own goals, cards
    that were taken back and incidents without a side don't count.
    """

    def fact(path: str, **counts: Column) -> Column:
        given = {c: counts.get(c, F.lit(False)).cast("bigint").alias(c) for c in COUNTS}
        return F.struct(vget(F.col("doc"), f"{path}.id", "bigint").alias("player_id"), vget(F.col("doc"), f"{path}.name", "string").alias("player_name"), *given.values())

    yes = F.lit(True)
    listed = lineup_entries(lineup_captures).withColumnRenamed("p", "doc").select(
        "game_id", "side", F.inline(F.array(fact("$.player", n_squad=yes, n_started=~vget(F.col("doc"), "$.substitute", "boolean"))))
    )
    kind, grade = F.col("incident_type"), F.coalesce(vget(F.col("doc"), "$.incidentClass", "string"), F.lit(""))
    goal = (kind == "goal") & (grade != "ownGoal")
    card = (kind == "card") & ~F.coalesce(vget(F.col("doc"), "$.rescinded", "boolean"), F.lit(False))
    happened = numbered_incidents(incident_captures).withColumnRenamed("inc", "doc").where("incident_type in ('goal', 'card', 'substitution')").select(
        "game_id", F.when(vget(F.col("doc"), "$.isHome", "boolean"), "home").when(~vget(F.col("doc"), "$.isHome", "boolean"), "away").alias("side"),
        F.inline(F.array(
            fact("$.player", goals=goal, yellow_cards=card & (grade == "yellow"), red_cards=card & grade.isin("red", "yellowRed")),
            fact("$.assist1", assists=goal),
            fact("$.playerIn", n_came_on=kind == "substitution"),
        )),
    )
    once = [F.max(c).alias(c) for c in COUNTS[:3]] + [F.sum(c).alias(c) for c in COUNTS[3:]]
    per_game = listed.unionByName(happened).where("player_id != 0 and side is not null").groupBy("game_id", "side", "player_id").agg(
        F.max("player_name").alias("player_name"), *once
    ).withColumn("n_came_on", F.when(F.coalesce("n_started", F.lit(0)) == 0, F.col("n_came_on")))
    placed = per_game.join(games.select("game_id", F.col("tournament_id").alias("season_id"), "home_team_id", "away_team_id"), "game_id")
    seasons = placed.withColumn("team_id", _team()).where("team_id is not null").groupBy("season_id", "team_id", "player_id").agg(
        F.max("player_name").alias("player_name"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in COUNTS]
    )
    return seasons.where(F.greatest(*COUNTS) > 0)


def _with_count_before(rows: DataFrame, events: DataFrame, keys: list[str], name: str) -> DataFrame:
    """``rows`` with the number of events of the same keys whose ``kickoff`` lies before the row's ``at``."""
    timeline = rows.select(*keys, "at", F.struct(*[c for c in rows.columns if c not in (*keys, "at")]).alias("row")).unionByName(
        events.select(*keys, F.col("kickoff").alias("at")), allowMissingColumns=True
    )
    # Rows come before the events of the same time.
    so_far = Window.partitionBy(*keys).orderBy("at", F.col("row").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    return timeline.withColumn(name, F.count_if(F.col("row").isNull()).over(so_far)).where("row is not null").select(*keys, "at", "row.*", name)


def absence_spells(history: DataFrame, games: DataFrame, lineup_captures: DataFrame) -> DataFrame:
    """Each player's injuries and suspensions as spells, with the team's games in that time and those that the player missed.

    A spell lasts from the first snapshot that reports it to the first that denies it; snapshots that say neither are passed over.
    Only games with a line-up of the team count; a player who isn't in it missed the game.
    """
    who = ["team_id", "player_id"]
    snapshots = history.where("valid_from is not null").groupBy(*who, "valid_from").agg(
        F.max("injury_flag").alias("injury"), F.max("suspension_flag").alias("suspension")
    )
    known = snapshots.select(*who, "valid_from", F.inline(F.array(*[
        F.struct(F.lit(r).alias("reason"), F.col(r).alias("absent")) for r in ("injury", "suspension")
    ]))).where("absent is not null")
    line = Window.partitionBy(*who, "reason").orderBy("valid_from")
    known = known.withColumn("next", F.lead("valid_from").over(line)).withColumn("spell", F.count_if(~F.col("absent")).over(line))
    spells = known.where("absent").groupBy(*who, "reason", "spell").agg(
        F.min("valid_from").alias("started_at"), F.max_by("next", "valid_from").alias("ended_at"), F.count(F.lit(1)).alias("n_snapshots")
    ).drop("spell")
    listed = rating_targets(lineup_captures).drop("team_id").join(games.select("game_id", "kickoff", "home_team_id", "away_team_id"), "game_id").select(
        _team().alias("team_id"), "player_id", "game_id", "kickoff"
    ).distinct()
    ends = spells.select("*", F.inline(F.array(
        F.struct(F.col("started_at").alias("at"), F.lit(-1).alias("sign")), F.struct(F.coalesce("ended_at", F.lit(NEVER)).alias("at"), F.lit(1).alias("sign"))
    )))
    counted = _with_count_before(ends, listed.select("team_id", "game_id", "kickoff").distinct(), ["team_id"], "n_team")
    counted = _with_count_before(counted, listed, who, "n_own")
    return counted.groupBy(*who, "reason", "started_at", "ended_at", "n_snapshots").agg(
        F.sum(F.col("sign") * F.col("n_team")).alias("n_games"), F.sum(F.col("sign") * (F.col("n_team") - F.col("n_own"))).alias("n_missed")
    )


def absent_at_kickoff(sides: DataFrame, history: DataFrame) -> DataFrame:
    """``sides`` with ``n_injured`` and ``n_suspended``, the players of ``team_id`` who are so at ``kickoff``.

    Each player's rows become the times at which the player's status changes, so a player reported
    in many snapshots adds no more to a team's timeline than one reported twice.
    """
    flags = {"n_injured": "injury_flag", "n_suspended": "suspension_flag"}
    edges = history.where("team_id is not null and player_id is not null and (valid_to is null or valid_to > valid_from)").select(
        "team_id", "player_id", *flags.values(),
        F.inline(F.array(F.struct(F.col("valid_from").alias("at"), F.lit(1).alias("step")), F.struct(F.col("valid_to").alias("at"), F.lit(-1).alias("step")))),
    ).where("at is not null")
    steps = edges.groupBy("team_id", "player_id", "at").agg(*[F.sum(F.when(F.col(f), F.col("step")).otherwise(0)).alias(n) for n, f in flags.items()])
    player = Window.partitionBy("team_id", "player_id").orderBy("at")
    change = lambda n: (F.sum(n).over(player) > 0).cast("int") - (F.sum(n).over(player) - F.col(n) > 0).cast("int")
    changes = steps.select("team_id", "at", *[change(n).alias(n) for n in flags]).groupBy("team_id", "at").agg(*[F.sum(n).alias(n) for n in flags])
    timeline = sides.select("team_id", F.col("kickoff").alias("at"), F.struct(*[c for c in sides.columns if c != "team_id"]).alias("row")).unionByName(
        changes.where(" or ".join(f"{n} != 0" for n in flags)), allowMissingColumns=True
    )
    # What changes at kickoff counts.
    so_far = Window.partitionBy("team_id").orderBy("at", F.col("row").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    counted = timeline.select("team_id", "row", *[F.coalesce(F.sum(n).over(so_far), F.lit(0)).alias(n) for n in flags])
    return counted.where("row is not null").select("team_id", "row.*", *flags)


def match_features(games: DataFrame, started: DataFrame, history: DataFrame, closing: DataFrame) -> DataFrame:
    """Both sides of every game as they stand at kickoff: absences, new starters, form and price, with the points they then take.

    ``started`` are starters and ``closing`` closing odds of one book (:mod:`pitchline.operators.games`).
    """
    h, a = goals("home_team_statistics"), goals("away_team_statistics")
    points = lambda own, other: F.when(F.col("status") == "finished", F.when(own > other, 3).when(own == other, 1).when(own < other, 0))
    sides = games.select("*", F.lit("home").alias("home"), F.lit("away").alias("away"), points(h, a).alias("home_points"), points(a, h).alias("away_points")).select(
        "game_id", F.col("tournament_id").alias("season_id"), "kickoff",
        by_side(side=("home", "away"), team_id=("home_team_id", "away_team_id"), points=("home_points", "away_points")),
    )
    before = Window.partitionBy("season_id", "team_id").orderBy(F.unix_micros("kickoff")).rangeBetween(Window.unboundedPreceding, -1)
    known = F.when(F.col("team_id").isNotNull(), F.col("points"))
    form = sides.select("*", F.count(known).over(before).alias("games_before"), F.coalesce(F.sum(known).over(before), F.lit(0)).alias("points_before"))
    new = compared_elevens(started).groupBy("team_id", "game_id").agg(F.count_if(F.expr("n = 1 and change = 'in'")).alias("n_new_starters"))
    price = closing.select("game_id", F.inline(
        F.array(F.struct(F.lit("home").alias("side"), F.col("p_home").alias("p_win")), F.struct(F.lit("away").alias("side"), F.col("p_away").alias("p_win")))
    ))
    return absent_at_kickoff(form, history).join(new, ["team_id", "game_id"], "left").join(price, ["game_id", "side"], "left").select(
        "game_id", "side", "team_id", "n_injured", "n_suspended", "n_new_starters", "games_before", "points_before", "p_win", "points"
    )
