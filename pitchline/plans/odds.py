"""Odds jobs: stored league and event pages into rows and run payloads, the run log, and its archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchline.functions.text import day_first_stamp, grid_league_path, iso_utc
from pitchline.operators import odds_analysis as oa
from pitchline.operators import odds_pages as op
from pitchline.operators import odds_runs as orun
from pitchline.operators.asof import latest_at_or_before
from pitchline.session import new_run_dir
from pitchline.sources.archive import read_archive, write_archive
from pitchline.sources.captures import latest_by, read_captures, usable_pages
from pitchline.sources.store import append_log, new_version, read_log
from pitchline.sources.tables import ODDS_RUNS, read_table, table_path


RUN_COLUMNS = ["capture_id", "scraped_at", "source", "sport", "country", "league"]
PAGE_KEEP = ["capture_id", "run_id", "captured_at", "source", "sport", "country", "league"]


def _captures(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_captures(spark, table_path(base_dir, "captures"))


def grid_pages_events(captures: DataFrame) -> DataFrame:
    """Each distinct usable grid page once, with its event rows."""
    pages = usable_pages(captures, "grid_page")
    return op.grid_events(pages, keep=PAGE_KEEP).dropDuplicates(["capture_id"])


def token_pages_blocks(captures: DataFrame) -> DataFrame:
    """Each distinct usable token page once, with its odds block and trimmed tokens."""
    pages = usable_pages(captures, "token_page")
    return op.token_blocks(pages, keep=PAGE_KEEP).dropDuplicates(["capture_id"])


# ------------------------------------------------------------------ grid pages


def extract_grid_events(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = op.event_rows(grid_pages_events(_captures(spark, base_dir)))
    return rows.select("capture_id", "event_pos", "teams", "time_text", "href")


def selection_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    return op.selection_prices(grid_pages_events(_captures(spark, base_dir)))


def classify_markets(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = op.event_rows(grid_pages_events(_captures(spark, base_dir)))
    return rows.select("capture_id", "event_pos", "odds_1x2", "ou_values", "ou_line")


def shape_over_under(spark: SparkSession, base_dir: str) -> DataFrame:
    return op.over_under(op.event_rows(grid_pages_events(_captures(spark, base_dir))))


def nest_odds_payload(spark: SparkSession, base_dir: str) -> DataFrame:
    return op.grid_payload(grid_pages_events(_captures(spark, base_dir)))


def numeric_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    pages = usable_pages(_captures(spark, base_dir), "grid_page").dropDuplicates(["capture_id"])
    return op.price_tokens(pages)


def resolve_event_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = op.event_rows(grid_pages_events(_captures(spark, base_dir)))
    return op.event_urls(rows).select("capture_id", "event_pos", "href", "url")


# ----------------------------------------------------------------- event pages


def extract_player_markets(spark: SparkSession, base_dir: str) -> DataFrame:
    pages = usable_pages(_captures(spark, base_dir), "event_page")
    markets = op.player_markets(pages).dropDuplicates(["capture_id"])
    return op.player_market_rows(markets)


def attach_markets(captures: DataFrame) -> DataFrame:
    """Grid events with the player markets of the event page captured in the same run.

    Events without a link get NULL; a link whose page is missing or failed gets an
    empty list. Only the latest page per (run, address) is read.
    """
    events = op.event_rows(grid_pages_events(captures), keep=["capture_id", "run_id"])
    linked = op.event_urls(events)
    pages = usable_pages(captures, "event_page").where(F.col("run_id").isNotNull() & F.col("url").isNotNull())
    latest = latest_by(pages.select("run_id", "url", "capture_id", "captured_at", "body"), ["run_id", "url"])
    markets = op.player_markets(latest, keep=["run_id", "url"])
    shaped = markets.select(
        "run_id",
        "url",
        F.transform("markets", lambda mk: F.struct(mk["market"].alias("market"), mk["selections"].alias("selections"))).alias("pm"),
    )
    joined = linked.join(shaped, ["run_id", "url"], "left").select(
        "capture_id", "event_pos", F.coalesce("pm", F.array()).alias("player_markets")
    )
    unlinked = events.where(F.col("href") == "").select(
        "capture_id",
        "event_pos",
        F.lit(None).cast(joined.schema["player_markets"].dataType).alias("player_markets"),
    )
    return joined.unionByName(unlinked)


def attach_player_markets(spark: SparkSession, base_dir: str) -> DataFrame:
    return attach_markets(_captures(spark, base_dir))


# ----------------------------------------------------------------- token pages


def container_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    return token_pages_blocks(_captures(spark, base_dir)).select("capture_id", "classes")


def find_odds_block(spark: SparkSession, base_dir: str) -> DataFrame:
    return token_pages_blocks(_captures(spark, base_dir)).select("capture_id", "found", "lines")


def trim_odds_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    return token_pages_blocks(_captures(spark, base_dir)).select("capture_id", "tokens", "reason")


# ------------------------------------------------------------------- snapshots


def grid_runs(captures: DataFrame, player_markets: bool = False) -> DataFrame:
    """The run payload of each distinct grid page, on request with every linked event's player markets."""
    pages = grid_pages_events(captures)
    if not player_markets:
        return op.grid_payload(pages, keep=PAGE_KEEP)
    # One map per page, from its own events.
    per_page = attach_markets(captures).where("player_markets is not null").groupBy("capture_id").agg(
        F.map_from_entries(F.collect_list(F.struct("event_pos", "player_markets"))).alias("player_markets")
    )
    return op.grid_payload(pages.join(per_page, "capture_id", "left"), keep=PAGE_KEEP, player_markets="player_markets")


def snapshot_runs(captures: DataFrame, player_markets: bool = False) -> DataFrame:
    """One run per distinct league page of either book, accepted or rejected with a reason.

    Grid pages are always accepted with their payload; token pages carry their
    trimmed tokens, or a reason when the odds block is missing or unusable.
    Player markets are off unless asked for, as in the scheduled snapshot.
    """
    grid = grid_runs(captures, player_markets).select(
        *PAGE_KEEP,
        F.lit(True).alias("accepted"),
        F.lit(None).cast("string").alias("reason"),
        "payload",
    )
    tokens = token_pages_blocks(captures).select(
        *PAGE_KEEP,
        F.col("reason").isNull().alias("accepted"),
        "reason",
        F.when(F.col("reason").isNull(), F.to_json("tokens")).alias("payload"),
    )
    return grid.unionByName(tokens).withColumnRenamed("captured_at", "scraped_at")


ROUTE_FIELDS = ["requested_at", "request_id", "to_log", "to_archive", "folder", "bucket"]


def routing(requests: DataFrame) -> DataFrame:
    """Each snapshot request's output settings, keyed by the league it asks for."""
    return orun.route_outputs(requests).join(
        requests.select(
            "request_id",
            "requested_at",
            "bucket",
            grid_league_path(F.col("sport"), F.col("country"), F.col("league")).alias("league_path"),
        ),
        "request_id",
    )


def route_runs(runs: DataFrame, requests: DataFrame) -> DataFrame:
    """Runs with the output settings of the request in force when their page was captured:
    the latest request for the same league at or before the capture time (an as-of join)."""
    keyed = runs.withColumn("league_path", grid_league_path(F.col("sport"), F.col("country"), F.col("league")))
    routed = latest_at_or_before(keyed, routing(requests), ["league_path"], "scraped_at", "requested_at", ROUTE_FIELDS)
    return routed.select("*", *[F.col(f"marker.{c}").alias(c) for c in ROUTE_FIELDS if c != "requested_at"]).drop("marker")


def run_snapshots(
    captures: DataFrame,
    requests: DataFrame,
    out_dir: str,
    version: str | None = None,
    player_markets: bool = False,
) -> dict[str, str]:
    """The scheduled snapshot job for both books: :func:`store_runs` over the runs of the stored league pages."""
    return store_runs(snapshot_runs(captures, player_markets).checkpoint(), requests, out_dir, version)


def log_rows(runs: DataFrame) -> DataFrame:
    """Runs as rows of the odds run log."""
    return runs.select(F.col("capture_id").alias("id"), "scraped_at", "source", "sport", "country", "league", "payload")


def store_runs(runs: DataFrame, requests: DataFrame, out_dir: str, version: str | None = None) -> dict[str, str]:
    """Route the runs of league pages to the run log, the archive and the rejects.

    Each run takes the output settings of the latest request for its league at
    or before its capture. Accepted runs routed to the log are appended to
    ``odds_runs``; runs of requests naming a bucket are written as archive
    objects below ``archive``, each under its bucket and key; rejected pages go to ``odds_rejects``
    with their reason. Log and rejects only grow; captures they hold
    already are left out, so repeating a run adds nothing. The archive objects of a run
    are a new version folder. Returns the paths of what was written.
    """
    version = version or new_version()
    # Routing works on keys and times; the payloads join its result once.
    routes = route_runs(runs.select("capture_id", "scraped_at", "sport", "country", "league"), requests)
    routed = runs.join(routes.drop("scraped_at", "sport", "country", "league", "league_path"), "capture_id").persist()
    try:
        log = log_rows(routed.where(F.col("accepted") & F.coalesce(F.col("to_log"), F.lit(False))))
        rejects = routed.where(~F.col("accepted")).select(*RUN_COLUMNS, "reason")
        archived = routed.where(F.col("accepted") & F.coalesce(F.col("to_archive"), F.lit(False)))
        objects = orun.archive_objects(
            archived.select(F.col("capture_id").alias("id"), "scraped_at", "source", "league", "payload", "folder", "bucket"),
            folder=F.col("folder"),
            by=("bucket",),
        )
        paths = {
            "odds_runs": append_log(log, f"{out_dir}/odds_runs", "id", "scraped_at"),
            "odds_rejects": append_log(rejects, f"{out_dir}/odds_rejects", "capture_id", "scraped_at"),
        }
        paths["archive"] = write_archive(objects, f"{out_dir}/archive", version)
    finally:
        routed.unpersist()
    return paths


def odds_snapshots(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the snapshot job over the stored league pages and return every run with its outcome."""
    runs = snapshot_runs(_captures(spark, base_dir)).checkpoint()
    store_runs(runs, read_table(spark, base_dir, "odds_requests"), out_dir or new_run_dir(spark, "snapshots"))
    return runs.select(*RUN_COLUMNS, "accepted", "reason", "payload")


def player_market_snapshots(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Append the runs of the grid pages with every event's player markets to the run log, and return them from it."""
    runs = grid_runs(_captures(spark, base_dir), player_markets=True).withColumnRenamed("captured_at", "scraped_at")
    path = append_log(log_rows(runs), f"{out_dir or new_run_dir(spark, 'player-markets')}/odds_runs", "id", "scraped_at")
    markets = F.try_variant_get(F.try_parse_json("payload"), "$", "array<struct<player_markets:array<variant>>>")
    n_markets = F.aggregate(markets, F.lit(0), lambda n, e: n + F.coalesce(F.size(F.coalesce(e["player_markets"], F.array())), F.lit(0)))
    return read_log(spark, path, ODDS_RUNS).select(
        F.col("id").alias("capture_id"), *RUN_COLUMNS[1:], n_markets.cast("bigint").alias("n_markets"), "payload"
    )


# ------------------------------------------------------------------- run log


def league_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    return orun.league_urls(read_table(spark, base_dir, "odds_requests"))


def route_outputs(spark: SparkSession, base_dir: str) -> DataFrame:
    return orun.route_outputs(read_table(spark, base_dir, "odds_requests"))


def odds_archive(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every stored run as an archive object and return the objects written."""
    objects = orun.archive_objects(read_table(spark, base_dir, "odds_runs"))
    path = write_archive(objects, f"{out_dir or new_run_dir(spark, 'archive')}/archive")
    return read_archive(spark, path).join(objects.select("key", "stamp"), "key").select("key", "stamp", "body")


def archive_readback(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Archive the stored runs, then read the archive objects back into rows."""
    objects = orun.archive_objects(read_table(spark, base_dir, "odds_runs"))
    path = write_archive(objects, f"{out_dir or new_run_dir(spark, 'archive')}/archive")
    return orun.read_archive_objects(read_archive(spark, path))


def odds_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return orun.odds_history(read_table(spark, base_dir, "odds_runs")).select(
        "run_id", "scraped_at", "country", "league", "item_pos", "home", "away",
        "market", "selection", "line", "price_text", "price",
    )


def odds_implied_probability(spark: SparkSession, base_dir: str) -> DataFrame:
    return orun.implied_probability(read_table(spark, base_dir, "odds_runs"))


def odds_line_movement(spark: SparkSession, base_dir: str) -> DataFrame:
    return orun.line_movement(orun.odds_history(read_table(spark, base_dir, "odds_runs")))



# ------------------------------------------------------------------ analysis


def run_log_with_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored run log plus the accepted runs of the stored league pages."""
    stored = read_table(spark, base_dir, "odds_runs")
    captured = snapshot_runs(_captures(spark, base_dir)).where("accepted").select(
        F.col("capture_id").alias("id"), "scraped_at", "source", "sport", "country", "league", "payload"
    )
    return stored.unionByName(captured)


def cross_book_prices(spark: SparkSession, base_dir: str, tolerance_hours: int = 24) -> DataFrame:
    """Grid-book 1X2 prices beside the line-book prices of the same fixture from the nearest run.

    Both books' runs come from the stored run log and from the stored league
    pages; a line-book run counts when it is within ``tolerance_hours``.
    """
    runs = run_log_with_snapshots(spark, base_dir)
    # Pages and payloads are read once; the join below goes over both several times.
    grid = oa.grid_prices(orun.odds_history(runs)).checkpoint()
    line = oa.line_events(runs).checkpoint()
    return oa.cross_book(grid, line, tolerance_hours)


def odds_vs_availability(spark: SparkSession, base_dir: str, window_days: int = 7) -> DataFrame:
    """Grid-book price moves of a team's fixtures around each change in its players' availability.

    Changes come from the availability history rebuilt from stored rows and
    captured snapshots; prices from the stored run log and stored league pages.
    """
    from pitchline.plans.availability import rebuild_history

    captures = _captures(spark, base_dir)
    history = rebuild_history(captures, read_table(spark, base_dir, "roster_availability"))
    changes = oa.player_changes(history).checkpoint()
    prices = oa.grid_prices(orun.odds_history(run_log_with_snapshots(spark, base_dir))).checkpoint()
    return oa.odds_around_changes(changes, read_table(spark, base_dir, "teams"), prices, window_days)


def odds_run_log(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the snapshot job and return the run-log rows it appended: one per accepted run whose
    request routes it to the log, payload stored as JSON text."""
    out = out_dir or new_run_dir(spark, "run-log")
    paths = run_snapshots(_captures(spark, base_dir), read_table(spark, base_dir, "odds_requests"), out)
    return read_log(spark, paths["odds_runs"], ODDS_RUNS).select(*ODDS_RUNS.fieldNames())


def run_stamps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each stored run's time as the day-first archive stamp and as ISO 8601 text (UTC)."""
    runs = read_table(spark, base_dir, "odds_runs")
    return runs.select(
        "id", "scraped_at", day_first_stamp("scraped_at").alias("stamp"),
        iso_utc("scraped_at").alias("iso_utc"),
    )
