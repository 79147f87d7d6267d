"""The ``captures`` table: every stored feed response and page, one row per fetch.

Fetchers append rows; a row can arrive twice (identical copy, same
``capture_id``), out of time order, with an HTTP error, or cut off mid-body.
This module reads the table with its declared schema and picks, per requested
resource, the capture that holds its current state.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchline.operators.dimensions import small_side

CAPTURE_SCHEMA = T.StructType(
    [
        T.StructField("capture_id", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("captured_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("sport", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("league", T.StringType()),
        T.StructField("season_id", T.LongType()),
        T.StructField("round", T.IntegerType()),
        T.StructField("game_id", T.LongType()),
        T.StructField("team_id", T.LongType()),
        T.StructField("player_id", T.LongType()),
    ]
)

# Kinds whose body is a JSON document.
JSON_KINDS = (
    "round_events",
    "lineups",
    "team_players",
    "incidents",
    "shotmap",
    "rating_breakdown",
    "game_finder",
    "boxscore",
)
# Kinds whose body is an HTML page.
PAGE_KINDS = ("squad_page", "grid_page", "event_page", "token_page")
KNOWN_KINDS = JSON_KINDS + PAGE_KINDS

# Request key columns each kind is fetched by; a capture lacking one cannot be
# tied to its resource.
REQUEST_KEYS = {
    "round_events": ("season_id", "round"),
    "lineups": ("game_id",),
    "incidents": ("game_id",),
    "shotmap": ("game_id",),
    "rating_breakdown": ("game_id", "player_id"),
    "team_players": ("team_id",),
    "squad_page": ("team_id",),
    "game_finder": ("team_id",),
}

#: Re-delivered capture ids that are broadcast; they take about 100 MB.
MAX_REPEATED = 1_000_000


def read_captures(spark: SparkSession, path: str | list[str], min_partitions: int | None = None) -> DataFrame:
    """Read capture files with the declared schema (never inferred), in declared column order.

    Works on the raw capture files and on the clean table written by ingest,
    which is partitioned by kind (filters on kind then prune folders).

    The rows stay in the splits of the files. For a table that lies in few row groups,
    ``min_partitions`` or the setting ``spark.pitchline.capturePartitions`` spreads them
    round-robin over that many tasks, so that parsing runs on every slot; filters and
    column pruning still reach the scan below that exchange.
    """
    df = spark.read.schema(CAPTURE_SCHEMA).parquet(*([path] if isinstance(path, str) else path)).select(*CAPTURE_SCHEMA.fieldNames())
    target = min_partitions or int(spark.conf.get("spark.pitchline.capturePartitions", "0"))
    return df.repartition(target) if target else df


def has_body(body: Column | str = "body") -> Column:
    """Body present and not only white space."""
    body = F.col(body) if isinstance(body, str) else body
    return body.isNotNull() & (F.length(F.regexp_replace(body, r"^\s+", "")) > 0)


def _json_documents(body: Column | str) -> Column:
    """An array with the body as a variant, empty when it is not one complete JSON value.

    The parser ignores text after a document, so the body is parsed as the first of two
    list elements: with text after it, the list doesn't end there.
    """
    body = F.col(body) if isinstance(body, str) else body
    listed = F.array(F.try_parse_json(F.concat(F.lit("["), body, F.lit(",0]"))))
    listed = F.transform(listed, lambda v: F.try_variant_get(v, "$", "array<variant>"))
    return F.transform(F.filter(listed, lambda v: F.size(v) == 2), lambda v: v[0])


def parsed_json(body: Column | str = "body") -> Column:
    """The body as a variant, NULL when it is not one complete JSON value."""
    return F.get(_json_documents(body), F.lit(0))


def is_json_object(body: Column | str = "body") -> Column:
    """True when the body is exactly one complete JSON object."""
    body = F.col(body) if isinstance(body, str) else body
    return (
        parsed_json(body).isNotNull()
        & body.rlike(r"^\s*\{")
        & body.rlike(r"\}\s*$")
    )


def is_ok(status: Column | str = "status") -> Column:
    status = F.col(status) if isinstance(status, str) else status
    return F.coalesce(status == 200, F.lit(False))


def with_doc(df: DataFrame) -> DataFrame:
    """Adds ``doc``, the parsed body, and drops rows whose body is not one complete JSON value.

    The document comes out of a generator (zero or one per row) rather than a
    projection plus a filter: Catalyst copies a filtered projection into the
    filter below it, which would parse every body twice and, under an
    exchange, on the wrong side of it. Here each body is parsed once.
    """
    return df.select("*", F.explode(_json_documents("body")).alias("doc"))


def usable_json(captures: DataFrame, kinds: Sequence[str] | str, object_only: bool = True) -> DataFrame:
    """Successful captures of JSON ``kinds`` whose body parses; adds ``doc`` (variant).

    Filters on kind and status run first so they reach the Parquet scan; the
    body is parsed once and the parsed document travels with the row.
    """
    kinds = [kinds] if isinstance(kinds, str) else list(kinds)
    df = captures.where(F.col("kind").isin(kinds) & is_ok("status") & F.col("body").isNotNull())
    if object_only:
        df = df.where(F.col("body").rlike(r"^\s*\{") & F.col("body").rlike(r"\}\s*$"))
    return with_doc(df)


def usable_pages(captures: DataFrame, kinds: Sequence[str] | str) -> DataFrame:
    """Successful page captures with a non-empty body."""
    kinds = [kinds] if isinstance(kinds, str) else list(kinds)
    return captures.where(
        F.col("kind").isin(kinds) & is_ok("status") & F.col("body").isNotNull() & (F.length("body") > 0)
    )


def keys_present(keys: Sequence[str]) -> Column:
    """True when every key column is non-NULL."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def latest_by(df: DataFrame, keys: Sequence[str], columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``keys``: the row with the latest ``captured_at``, ties to the greatest ``capture_id``.

    Written as an aggregate, so each map task keeps only its own best row per key
    before the shuffle: a key polled millions of times (a live game) costs one
    row per task in the exchange, not millions, and never lands whole on one task.
    Re-delivered copies share ``capture_id`` and are identical, so any of them wins.
    """
    columns = [c for c in (columns or df.columns) if c not in keys]
    best = F.max_by(F.struct(*columns), F.struct("captured_at", "capture_id")).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, "_best.*")


def current_json(
    captures: DataFrame,
    kind: str,
    keys: Sequence[str] | None = None,
    columns: Sequence[str] = ("capture_id", "captured_at", "doc"),
    object_only: bool = True,
) -> DataFrame:
    """The current usable capture of ``kind`` per request key, with its parsed ``doc``."""
    keys = list(keys or REQUEST_KEYS[kind])
    df = usable_json(captures.where(keys_present(keys)), kind, object_only=object_only)
    return latest_by(df.select(*keys, *[c for c in columns if c not in keys]), keys)


def current_pages(
    captures: DataFrame,
    kind: str,
    keys: Sequence[str],
    columns: Sequence[str] = ("capture_id", "captured_at", "body"),
) -> DataFrame:
    """The current usable page of ``kind`` per key."""
    df = usable_pages(captures, kind)
    df = df.where(keys_present(keys))
    return latest_by(df.select(*keys, *[c for c in columns if c not in keys]), list(keys))


def distinct_captures(df: DataFrame) -> DataFrame:
    """Collapse re-delivered copies: one row per ``capture_id``.

    The few ids that occur more than once are found first, without the bodies. Only their rows
    are then shuffled; all others stay where they are, as long as those ids can be broadcast.
    """
    repeated = df.groupBy("capture_id").count().where(F.col("count") > 1).select(F.col("capture_id").alias("_repeated")).checkpoint()
    repeated = small_side(repeated, MAX_REPEATED)
    same = F.col("capture_id").eqNullSafe(F.col("_repeated"))
    return df.join(repeated, same, "left_anti").unionByName(df.join(repeated, same, "left_semi").dropDuplicates(["capture_id"]))
