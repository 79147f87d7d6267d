"""Availability jobs: rosters, squad-page status, tiered matching and the availability history."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchline.functions.names import last_names as last_name_col
from pitchline.functions.names import name_initials as initial_col
from pitchline.operators import availability as av
from pitchline.operators.asof import latest_at_or_before
from pitchline.operators.dimensions import small_side
from pitchline.sources.captures import (
    current_json,
    current_pages,
    keys_present,
    latest_by,
    read_captures,
    usable_json,
    usable_pages,
)
from pitchline.sources.store import OPEN, closed_on, create_database, create_table, in_partitions, stage_partitions, switch_partitions
from pitchline.sources.tables import read_table, table_path


def _captures(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_captures(spark, table_path(base_dir, "captures"))


def _current_roster_and_cards(captures: DataFrame) -> tuple[DataFrame, DataFrame]:
    roster = av.flatten_roster(current_json(captures, "team_players"))
    cards = av.squad_status(current_pages(captures, "squad_page", ["team_id"]))
    return roster, cards


# ------------------------------------------------------------------ current state


def flatten_roster(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current squad list of each team, with folded names and initials."""
    return av.flatten_roster(current_json(_captures(spark, base_dir), "team_players"))


def fold_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct name and short name in usable squad lists, folded for matching."""
    return av.name_folding(usable_json(_captures(spark, base_dir), "team_players"))


def extract_squad_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Status cards of each team's current squad page."""
    pages = current_pages(_captures(spark, base_dir), "squad_page", ["team_id"])
    return av.squad_status(pages).select(*av.CARD_COLUMNS)


def match_surname_initial(spark: SparkSession, base_dir: str) -> DataFrame:
    roster, cards = _current_roster_and_cards(_captures(spark, base_dir))
    return av.match_surname_initial(roster, cards)


def match_name_contains(spark: SparkSession, base_dir: str) -> DataFrame:
    roster, cards = _current_roster_and_cards(_captures(spark, base_dir))
    return av.match_name_contains(roster, cards)


def match_surname(spark: SparkSession, base_dir: str) -> DataFrame:
    roster, cards = _current_roster_and_cards(_captures(spark, base_dir))
    return av.match_surname(roster, cards)


def player_availability(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current injury and suspension status of every roster player."""
    roster, cards = _current_roster_and_cards(_captures(spark, base_dir))
    return av.player_availability(roster, cards)


def supported_tournaments(spark: SparkSession, base_dir: str) -> DataFrame:
    return av.supported_tournaments(read_table(spark, base_dir, "tournaments"))


def season_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    return av.season_lookup(read_table(spark, base_dir, "tournaments"))


def team_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    captures = _captures(spark, base_dir)
    pages = captures.where((F.col("kind") == "squad_page") & (F.col("status") == 200))
    pages = pages.select("capture_id", "url", "team_id").dropDuplicates(["capture_id"])
    return av.team_dimension(pages, read_table(spark, base_dir, "teams"))


# -------------------------------------------------------------------- snapshots


def snapshot_inputs(captures: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Snapshots (one per run with a usable squad list) and each run's latest inputs per team.

    Returns ``(snapshots, rosters, pages)``: ``snapshots`` has ``run_id`` and
    ``snapshot_at``, the latest capture time of the run's usable squad lists and
    squad pages; ``rosters`` and ``pages`` hold the latest usable capture per
    (run, team).
    """
    lists = usable_json(captures, "team_players").where(
        keys_present(["run_id", "team_id"])
    )
    pages = usable_pages(captures, "squad_page").where(keys_present(["run_id", "team_id"]))
    times = (
        lists.select("run_id", "captured_at")
        .unionByName(pages.select("run_id", "captured_at"))
        .groupBy("run_id")
        .agg(F.max("captured_at").alias("snapshot_at"))
    )
    snapshots = times.join(lists.select("run_id").distinct(), "run_id", "left_semi")
    rosters = latest_by(lists.select("run_id", "team_id", "capture_id", "captured_at", "doc"), ["run_id", "team_id"])
    latest_pages = latest_by(
        pages.select("run_id", "team_id", "capture_id", "captured_at", "body"), ["run_id", "team_id"]
    )
    return snapshots, rosters, latest_pages


def snapshot_availability(rosters: DataFrame, pages: DataFrame) -> DataFrame:
    """Availability per run and team from that run's own captures."""
    roster = av.flatten_roster(rosters, group=["run_id"])
    cards = av.squad_status(pages, group=["run_id"])
    return av.player_availability(roster, cards, group=["run_id"])


def with_next_snapshot(snapshots: DataFrame) -> DataFrame:
    """Adds ``next_at``: the next later snapshot time, NULL for the last.

    The earliest time strictly after ``t`` is the latest time at or before
    ``t`` once times are negated (and shifted by one microsecond for
    strictness), so this is the range-sliced as-of join over all snapshot
    times: no single task ever holds the whole history.
    """
    micros = F.unix_micros("snapshot_at")
    times = snapshots.select("snapshot_at").distinct().withColumn("_all", F.lit(0))
    rows = times.select("_all", "snapshot_at", (-micros).alias("_neg"))
    later = times.select("_all", F.col("snapshot_at").alias("next_at"), (-micros + 1).alias("_neg_next"))
    found = latest_at_or_before(rows, later, ["_all"], "_neg", "_neg_next", ["_neg_next", "next_at"], slice_width=30 * 86_400e6)
    nxt = found.select("snapshot_at", F.col("marker.next_at").alias("next_at"))
    return snapshots.join(nxt, "snapshot_at", "inner")


def rebuild_history(captures: DataFrame, stored: DataFrame) -> DataFrame:
    """The availability history rebuilt from every captured snapshot plus the stored rows.

    Stored rows are kept, open ones closed at the first snapshot; each
    snapshot's rows are valid until the next snapshot.
    """
    snapshots, rosters, pages = snapshot_inputs(captures)
    # Run times are a small table that several joins need: work them out once.
    snapshots = snapshots.checkpoint()
    timed = with_next_snapshot(snapshots)
    rows = snapshot_availability(rosters, pages).join(timed, "run_id", "inner")
    new = av.history_rows(rows, F.col("snapshot_at"), F.col("next_at"))
    # One value: the earliest snapshot time, which closes the stored open rows.
    first_at = snapshots.agg(F.min("snapshot_at")).first()[0]
    closed = av.close_open_rows(stored, F.lit(first_at).cast("timestamp"))
    return closed.select(*av.HISTORY_COLUMNS).unionByName(new)


def availability_changes_from(captures: DataFrame) -> DataFrame:
    """Each change of a player's (injury, suspension) pair between consecutive snapshots it appears in."""
    snapshots, rosters, pages = snapshot_inputs(captures)
    rows = snapshot_availability(rosters, pages).join(snapshots, "run_id", "inner")

    def flag(c: str):
        return F.when(F.count(c) == 0, F.lit(None).cast("boolean")).otherwise(F.max(F.col(c).cast("int")) == 1)

    per_snapshot = rows.groupBy("team_id", "player_id", "snapshot_at").agg(
        flag("injury_flag").alias("injury"), flag("suspension_flag").alias("suspension")
    )
    w = Window.partitionBy("team_id", "player_id").orderBy("snapshot_at")
    with_prev = per_snapshot.select(
        "team_id",
        "player_id",
        F.col("snapshot_at").alias("changed_at"),
        F.lag("injury").over(w).alias("prev_injury"),
        "injury",
        F.lag("suspension").over(w).alias("prev_suspension"),
        "suspension",
        F.row_number().over(w).alias("_n"),
    )
    changed = ~(
        F.col("injury").eqNullSafe(F.col("prev_injury")) & F.col("suspension").eqNullSafe(F.col("prev_suspension"))
    )
    return with_prev.where((F.col("_n") > 1) & changed).drop("_n")


def newest_snapshot(
    captures: DataFrame, teams: DataFrame, tournaments: DataFrame, tournament: str | None = None, pattern: str = "super league"
) -> tuple[_dt.datetime | None, DataFrame | None]:
    """The time of the newest snapshot of supported teams, and its availability as open history rows.

    ``tournament``, when given, must name a supported competition; the job
    refuses any other. Without a snapshot both are None.
    """
    if tournament is not None and pattern not in tournament.lower():
        raise ValueError(f"unsupported tournament {tournament!r}: only names containing {pattern!r}")
    seasons = av.supported_tournaments(tournaments, pattern).select(F.col("id").alias("season_id"))
    supported = teams.join(seasons, "season_id", "left_semi").select("team_id").distinct()
    snapshots, rosters, pages = snapshot_inputs(captures)
    supported = small_side(supported)
    runs_of_supported = rosters.join(supported, "team_id", "left_semi").select("run_id").distinct()
    # One row: the supported run with the latest snapshot time (ties to the greatest run id), its time in microseconds.
    chosen = (
        snapshots.join(runs_of_supported, "run_id", "left_semi")
        .agg(F.max_by(F.struct("run_id", F.unix_micros("snapshot_at").alias("micros")), F.struct("snapshot_at", "run_id")).alias("s"))
        .first()["s"]
    )
    if chosen is None:
        return None, None
    in_run = F.col("run_id") == F.lit(chosen["run_id"])
    run_rosters = rosters.where(in_run).join(supported, "team_id", "left_semi")
    run_pages = pages.where(in_run).join(supported, "team_id", "left_semi")
    at = F.timestamp_micros(F.lit(chosen["micros"]))
    rows = av.history_rows(snapshot_availability(run_rosters, run_pages), at, F.lit(None).cast("timestamp"))
    return _dt.datetime.fromtimestamp(0, _dt.timezone.utc) + _dt.timedelta(microseconds=chosen["micros"]), rows


def create_history(spark: SparkSession, stored: DataFrame, label: str = "availability") -> str:
    """A new database with the availability history, open rows apart from closed ones; returns its name."""
    database = create_database(spark, label)
    create_table(stored.select(*av.HISTORY_COLUMNS, closed_on().alias("closed_on")), f"{database}.roster_availability", ["closed_on"])
    return database


def append_snapshot(spark: SparkSession, database: str, at: _dt.datetime, rows: DataFrame) -> None:
    """Close all open rows of the history at ``at`` and add the snapshot's rows.

    Only the open rows and those closed on the same day are read and written. Open rows that began
    at ``at`` come from the same snapshot, which then takes their place, so a rerun changes nothing.
    """
    table = f"{database}.roster_availability"
    instant = F.lit(at).cast("timestamp")
    touched = [(OPEN,), (at.astimezone(_dt.timezone.utc).strftime("%Y-%m-%d"),)]
    earlier = in_partitions(spark.table(table), ["closed_on"], touched).where(
        F.col("valid_to").isNotNull() | F.col("valid_from").isNull() | (F.col("valid_from") != instant)
    )
    content = av.close_open_rows(earlier, instant).unionByName(rows).withColumn("closed_on", closed_on())
    switch_partitions(spark, stage_partitions(content, table, ["closed_on"], touched))


# ------------------------------------------------------------------ table jobs


def roster_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """The availability history rebuilt from the stored rows and every captured snapshot."""
    return rebuild_history(_captures(spark, base_dir), read_table(spark, base_dir, "roster_availability"))


def availability_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return availability_changes_from(_captures(spark, base_dir))


def refresh_availability(spark: SparkSession, base_dir: str, database: str | None = None) -> DataFrame:
    """Run the scheduled refresh: the newest snapshot of supported teams closes all open rows and is added.

    The history is that of ``database``, or a new one that begins with the stored rows below ``base_dir``.
    """
    database = database or create_history(spark, read_table(spark, base_dir, "roster_availability"))
    at, rows = newest_snapshot(
        _captures(spark, base_dir), read_table(spark, base_dir, "teams"), read_table(spark, base_dir, "tournaments")
    )
    if at is not None:
        append_snapshot(spark, database, at, rows)
    return spark.table(f"{database}.roster_availability").select(*av.HISTORY_COLUMNS)


def union_rosters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Availability of all teams as one table (a bag union of the per-team results), six columns."""
    roster, cards = _current_roster_and_cards(_captures(spark, base_dir))
    return av.player_availability(roster, cards).select(
        "player_name", "player_id", "team_id", "suspension_flag", "injury_flag", "position"
    )


def _short_names(spark: SparkSession, base_dir: str) -> DataFrame:
    roster = av.flatten_roster(current_json(_captures(spark, base_dir), "team_players"))
    return roster.select(F.col("player_shortname").alias("short_name")).where(F.col("short_name").isNotNull()).distinct()


def last_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct short name of the current squad lists with the text after its last space."""
    return _short_names(spark, base_dir).select("short_name", last_name_col("short_name").alias("last_name"))


def name_initials(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct short name of the current squad lists with its first character, not folded."""
    return _short_names(spark, base_dir).select("short_name", initial_col("short_name").alias("initial"))
