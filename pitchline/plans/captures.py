"""Capture bookkeeping: validated ingest, the current capture of each resource, health and gaps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchline.functions.text import utc_wall
from pitchline.session import new_run_dir
from pitchline.sources.captures import (
    JSON_KINDS,
    KNOWN_KINDS,
    PAGE_KINDS,
    REQUEST_KEYS,
    distinct_captures,
    has_body,
    is_json_object,
    is_ok,
    read_captures,
)
from pitchline.operators import football as fb
from pitchline.operators.dimensions import small_side
from pitchline.sources.captures import usable_json, usable_pages
from pitchline.sources.store import new_version, version_path, write_version
from pitchline.sources.tables import read_table, table_path

KEY_COLUMNS = ["season_id", "round", "game_id", "team_id"]


def _captures(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_captures(spark, table_path(base_dir, "captures"))


def _missing_key() -> Column:
    cond = F.lit(False)
    for kind, keys in REQUEST_KEYS.items():
        missing = F.lit(False)
        for k in keys:
            missing = missing | F.col(k).isNull()
        cond = cond | ((F.col("kind") == kind) & missing)
    return cond


def rejection_reason() -> Column:
    """The first failing check of a capture, NULL when it passes them all."""
    json_kind = F.col("kind").isin(*JSON_KINDS)
    return (
        F.when(~F.coalesce(F.col("kind").isin(*KNOWN_KINDS), F.lit(False)), "unknown_kind")
        .when(~is_ok("status"), "http_error")
        .when(~has_body("body"), "no_body")
        .when(json_kind & ~F.coalesce(is_json_object("body"), F.lit(False)), "bad_json")
        .when(_missing_key(), "missing_key")
    )


def validate(captures: DataFrame) -> DataFrame:
    """Captures with ``reason`` (first failing check) and ``accepted``, one row per capture id."""
    checked = distinct_captures(captures).withColumn("reason", rejection_reason())
    return checked.withColumn("accepted", F.col("reason").isNull())


def ingest(captures: DataFrame, out_dir: str, version: str | None = None) -> dict[str, str]:
    """Split captures into a clean table and a quarantine table with reasons.

    Re-delivered copies collapse to one row. The clean table is partitioned by
    kind, so a job that reads one kind lists and scans only its folder; the
    rows are rebalanced by kind before the write, which lets adaptive
    execution split a large kind over many files and merge small ones. Both
    tables are written as one version below ``out_dir``; a rerun on the same
    files writes the same rows.
    """
    version = version or new_version()
    checked = validate(captures).persist()
    try:
        clean = checked.where("accepted").drop("reason", "accepted").hint("rebalance", "kind")
        quarantine = checked.where(~F.col("accepted")).drop("accepted")
        clean_path = version_path(f"{out_dir}/captures_clean", version)
        clean.write.mode("errorifexists").partitionBy("kind").parquet(clean_path)
        return {
            "captures_clean": clean_path,
            "captures_quarantine": write_version(quarantine, f"{out_dir}/captures_quarantine", version),
        }
    finally:
        checked.unpersist()


OUTCOME_COLUMNS = ["capture_id", "kind", "status", "accepted", "reason"]


def ingest_captures(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingest the stored capture files and report the outcome for each capture, read from the written tables."""
    paths = ingest(_captures(spark, base_dir), out_dir or new_run_dir(spark, "ingest"))
    clean = spark.read.parquet(paths["captures_clean"]).select(
        "capture_id", "kind", "status", F.lit(True).alias("accepted"), F.lit(None).cast("string").alias("reason")
    )
    rejected = spark.read.parquet(paths["captures_quarantine"]).select(
        "capture_id", "kind", "status", F.lit(False).alias("accepted"), "reason"
    )
    return clean.unionByName(rejected).select(*OUTCOME_COLUMNS)


def usable(captures: DataFrame) -> DataFrame:
    """Captures that hold a resource's state: status 200, a body, and complete JSON for JSON kinds."""
    page = F.col("kind").isin(*PAGE_KINDS)
    return captures.where(
        is_ok("status") & F.col("body").isNotNull() & (F.length("body") > 0) & (page | is_json_object("body"))
    )


def latest_captures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per (kind, url): the latest usable capture and the number of distinct usable captures.

    The count runs as a two-level aggregate (by capture first), so a resource
    polled millions of times is spread over many tasks before it is counted.
    """
    ok = usable(_captures(spark, base_dir)).select("kind", "url", "capture_id", "captured_at")
    per_capture = ok.groupBy("kind", "url", "capture_id").agg(F.max("captured_at").alias("captured_at"))
    return per_capture.groupBy("kind", "url").agg(
        F.max_by(F.struct("capture_id", "captured_at"), F.struct("captured_at", "capture_id")).alias("b"),
        F.count(F.lit(1)).alias("n_captures"),
    ).select("kind", "url", "b.capture_id", "b.captured_at", "n_captures")


def capture_health(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily volume and failures per kind (UTC days)."""
    captures = _captures(spark, base_dir)
    day = F.to_date(utc_wall("captured_at"))
    per_capture = captures.groupBy("kind", day.alias("day"), "capture_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.max(is_ok("status") & F.col("body").isNotNull()).alias("ok"),
        F.max(~is_ok("status")).alias("failed"),
    )
    return per_capture.groupBy("kind", "day").agg(
        F.sum("rows").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_captures"),
        F.count_if("ok").alias("n_ok"),
        F.count_if("failed").alias("n_failed"),
    ).withColumn("n_redelivered", F.col("n_rows") - F.col("n_captures"))


# Key columns each required resource kind is identified by.
RESOURCE_KEYS = {
    "round_events": ("season_id", "round"),
    "lineups": ("game_id",),
    "incidents": ("game_id",),
    "shotmap": ("game_id",),
    "team_players": ("team_id",),
    "squad_page": ("team_id",),
}
_KEY_TYPES = {"season_id": "bigint", "round": "int", "game_id": "bigint", "team_id": "bigint"}


def _resource_keys(kind: Column) -> list[Column]:
    """The key columns of a resource of ``kind``, NULL where the kind has no such key."""
    out = []
    for c in KEY_COLUMNS:
        kinds = [k for k, cols in RESOURCE_KEYS.items() if c in cols]
        out.append(F.when(kind.isin(*kinds), F.col(c)).cast(_KEY_TYPES[c]).alias(c))
    return out


def required_resources(games: DataFrame, teams: DataFrame) -> DataFrame:
    """Feed resources that stored games and teams need, one row each."""
    per_game = games.select(
        F.col("tournament_id").alias("season_id"), "round", "game_id", F.lit(None).cast("bigint").alias("team_id"),
        F.explode(F.array(*[F.lit(k) for k in ("round_events", "lineups", "incidents", "shotmap")])).alias("kind"),
    )
    per_team = teams.select(
        "team_id", F.explode(F.array(F.lit("team_players"), F.lit("squad_page"))).alias("kind")
    )
    games_part = per_game.select("kind", *_resource_keys(F.col("kind")))
    teams_part = per_team.select(
        "kind", *[(F.col(c) if c == "team_id" else F.lit(None)).cast(_KEY_TYPES[c]).alias(c) for c in KEY_COLUMNS]
    )
    return games_part.unionByName(teams_part).distinct()


def covered_resources(captures: DataFrame) -> DataFrame:
    """Resources with at least one successful, non-empty capture, keyed like :func:`required_resources`.

    One scan of the captures: each row is projected to its kind's key columns.
    """
    ok = captures.where(
        F.col("kind").isin(*RESOURCE_KEYS) & is_ok("status") & F.col("body").isNotNull() & (F.length("body") > 0)
    )
    return ok.select("kind", *_resource_keys(F.col("kind"))).distinct()


def capture_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Resources that stored games and teams need but no usable capture covers yet."""
    needed = required_resources(read_table(spark, base_dir, "game_instances"), read_table(spark, base_dir, "teams"))
    have = covered_resources(_captures(spark, base_dir))
    cond = F.lit(True)
    for c in ["kind", *KEY_COLUMNS]:
        cond = cond & needed[c].eqNullSafe(have[c])
    return needed.join(have, cond, "left_anti")


def scan_json_captures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every usable JSON feed capture once, with its request keys and the document's top-level keys."""
    docs = usable_json(_captures(spark, base_dir), JSON_KINDS).select(
        "capture_id", "kind", "captured_at", "season_id", "round", "game_id", "team_id", "player_id",
        F.json_object_keys("body").alias("keys"),
    )
    # Repeats are dropped after the projection: no body passes through the shuffle.
    return docs.dropDuplicates(["capture_id"])


def scan_html_captures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every usable page capture once, with what ties it to a request and its size in characters."""
    pages = usable_pages(_captures(spark, base_dir), PAGE_KINDS).select(
        "capture_id", "kind", "url", "captured_at", "run_id", "source", "team_id",
        F.length("body").cast("bigint").alias("n_chars"),
    )
    return pages.dropDuplicates(["capture_id"])


def scope_captures(spark: SparkSession, base_dir: str) -> DataFrame:
    """The usable captures a match refresh works on: round captures of the rounds and lineup and
    incident captures of the games that started in the week before the refresh clock."""
    from pitchline.plans.football import AS_OF, LOOKBACK_DAYS

    window = fb.games_in_window(read_table(spark, base_dir, "game_instances"), AS_OF, LOOKBACK_DAYS)
    rounds = small_side(window.select(F.col("tournament_id").alias("season_id"), "round").distinct())
    games = small_side(window.select("game_id").distinct())
    captures = _captures(spark, base_dir)
    cols = ["kind", "capture_id", "season_id", "round", "game_id", "captured_at"]
    # Captures outside the scope are dropped before any body is parsed.
    by_round = usable_json(captures.join(rounds, ["season_id", "round"], "left_semi"), "round_events")
    by_game = usable_json(captures.join(games, "game_id", "left_semi"), ["lineups", "incidents"])
    return by_round.select(*cols).unionByName(by_game.select(*cols)).dropDuplicates(["capture_id"])
