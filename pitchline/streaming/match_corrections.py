"""Game incidents kept current from a capture stream.

Late corrections overwrite earlier rows, but only captures taken within the look-back after a
game's start count, and an older capture arriving late never replaces a newer one. The stream's
state holds, for each game, its start and where its captures lie, not their bodies. When another
capture becomes the one that counts, its body is read and the game's rows are replaced in the
bucket of the events table that holds them.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from urllib.parse import unquote

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from pitchline.functions.json import vget
from pitchline.operators.football import flatten_incidents
from pitchline.plans.matches import GAME, Replacement, create_match_tables, read_match_table, replace_rows
from pitchline.session import new_run_dir
from pitchline.sources.captures import CAPTURE_SCHEMA, is_ok, read_captures, usable_json

LOOKBACK_DAYS = 7


def capture_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Round and incident captures as they arrive, with the ``file`` that holds each."""
    reader = spark.readStream.schema(CAPTURE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.parquet(source).select("*", F.col("_metadata.file_path").alias("file"))
    return stream.where(F.col("kind").isin("round_events", "incidents") & is_ok("status"))


def game_facts(captures: DataFrame) -> DataFrame:
    """One row per game that a usable capture tells of: its start, in seconds, or a capture of its incidents."""
    docs = usable_json(captures, ["round_events", "incidents"]).where(F.col("captured_at").isNotNull())
    own = F.array(F.struct(F.col("game_id"), F.lit(None).cast("bigint").alias("start"), F.lit(True).alias("incidents")))
    listed = F.transform(
        vget(F.col("doc"), "$.events", "array<variant>"),
        lambda e: F.struct(vget(e, "$.id", "bigint").alias("game_id"), vget(e, "$.startTimestamp", "bigint").alias("start"), F.lit(False).alias("incidents")),
    )
    facts = docs.select(
        F.explode(F.when(F.col("kind") == "incidents", own).otherwise(listed)).alias("of"), F.unix_micros("captured_at").alias("captured"), "capture_id", "file"
    )
    return facts.select("of.*", "captured", "capture_id", "file").where(F.col("game_id").isNotNull())


def follow_game(days: int):
    """Keeps a game's start and captures, and tells when another capture counts (NULL: none does any more).

    Starts are whole seconds, so of the captures of one second only the last can ever count.
    """

    def follow(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        start, listed, captures, chosen = json.loads(state.get[0]) if state.exists else (None, [0, ""], {}, None)
        for frame in frames:
            for fact in frame.itertuples():
                place = [int(fact.captured), fact.capture_id]
                if fact.incidents:
                    second = str(-(-place[0] // 1_000_000))
                    captures[second] = max(captures.get(second, place), [*place, fact.file])
                elif place >= listed:
                    start, listed = None if pd.isna(fact.start) else int(fact.start), place
        counting = [] if start is None else [c for second, c in captures.items() if start < int(second) <= start + days * 86_400]
        _, capture_id, file = max(counting, default=(None, None, None))
        state.update((json.dumps((start, listed, captures, capture_id)),))
        if capture_id != chosen:
            yield pd.DataFrame({"game_id": [key[0]], "capture_id": [capture_id], "file": [file]})

    return follow


def apply_changes(changes: DataFrame, batch_id: int, database: str) -> None:
    """Replace the rows of the games for which another capture counts; the same changes again give the same rows."""
    spark = changes.sparkSession
    changes = changes.persist()
    try:
        chosen = changes.where(F.col("capture_id").isNotNull())
        files = [unquote(r.file) for r in chosen.select("file").distinct().collect()]  # mostly the files of this batch
        if files:
            captures = read_captures(spark, files).where(F.col("kind") == "incidents")
            bodies = captures.join(chosen.select("capture_id"), "capture_id", "left_semi").dropDuplicates(["capture_id"])
        else:
            bodies = spark.createDataFrame([], CAPTURE_SCHEMA)
        if files or changes.take(1):
            rows = flatten_incidents(usable_json(bodies, "incidents"))
            replace_rows(spark, database, {"game_events": Replacement(rows, changes.select("game_id"), GAME)})
    finally:
        changes.unpersist()


def start(
    spark: SparkSession,
    source: str,
    database: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    days: int = LOOKBACK_DAYS,
) -> StreamingQuery:
    """Start the stream into the table ``game_events`` of ``database``; with ``available_now`` it stops after what is there.

    The state lies in ``checkpoint``. The capture files must stay where they are.
    """
    changes = game_facts(capture_stream(spark, source, max_files_per_trigger)).groupBy("game_id").applyInPandasWithState(
        follow_game(days), "game_id bigint, capture_id string, file string", "game string", "update", GroupStateTimeout.NoTimeout
    )
    writer = changes.writeStream.outputMode("update").foreachBatch(lambda df, bid: apply_changes(df, bid, database))
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def game_events(spark: SparkSession, database: str) -> DataFrame:
    """The current events table."""
    return read_match_table(spark, database, "game_events")


def stream_match_corrections(spark: SparkSession, base_dir: str, database: str | None = None) -> DataFrame:
    """Stream the stored capture files through the corrections job and return the events table."""
    database = database or create_match_tables(spark, {}, "corrections-stream", ["game_events"])
    start(spark, f"{base_dir.rstrip('/')}/captures*.parquet", database, new_run_dir(spark, "corrections-state")).awaitTermination()
    return game_events(spark, database)
