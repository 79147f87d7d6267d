"""Odds snapshots as a stream: each new league page capture adds one run to the run log, once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pitchline.plans.odds import snapshot_runs
from pitchline.session import new_run_dir
from pitchline.sources.captures import CAPTURE_SCHEMA, is_ok
from pitchline.sources.store import append_log, read_log
from pitchline.sources.tables import table_schema

RUN_LOG = table_schema(
    "capture_id string, scraped_at timestamp, source string, sport string, country string, league string, payload string"
)
REJECTS = table_schema(
    "capture_id string, scraped_at timestamp, source string, sport string, country string, league string, reason string"
)
PAGE_KINDS = ("grid_page", "token_page")


def page_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Successful league page captures from capture files under ``source`` (a folder or glob)."""
    reader = spark.readStream.schema(CAPTURE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.parquet(source)
    return stream.where(F.col("kind").isin(*PAGE_KINDS) & is_ok("status") & (F.length("body") > 0))


def append_new_runs(batch: DataFrame, batch_id: int, out_dir: str) -> None:
    """Append the runs of one micro-batch that the run log does not hold yet.

    Runs are keyed by capture id: re-delivered pages and a replayed batch find
    their runs already logged and add nothing, so every capture is logged once.
    Both logs are partitioned by capture day, and only the days of the batch are looked up.
    """
    runs = snapshot_runs(batch).persist()
    try:
        append_log(runs.where("accepted").select(*RUN_LOG.fieldNames()), f"{out_dir}/odds_runs", "capture_id", "scraped_at")
        append_log(runs.where("not accepted").select(*REJECTS.fieldNames()), f"{out_dir}/odds_rejects", "capture_id", "scraped_at")
    finally:
        runs.unpersist()


def start(
    spark: SparkSession,
    source: str,
    out_dir: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the stream; with ``available_now`` it processes what is there and stops.

    Progress lives in ``checkpoint``, so a restarted stream resumes after the
    last committed batch without loss or repeats.
    """
    writer = (
        page_stream(spark, source, max_files_per_trigger)
        .writeStream.foreachBatch(lambda df, bid: append_new_runs(df, bid, out_dir))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_log(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_log(spark, f"{out_dir}/odds_runs", RUN_LOG).select(*RUN_LOG.fieldNames())


def stream_odds_runs(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the stored capture files into the run log and return the log."""
    out = out_dir or new_run_dir(spark, "odds-stream")
    start(spark, f"{base_dir.rstrip('/')}/captures*.parquet", out, f"{out}/_checkpoint").awaitTermination()
    return run_log(spark, out)
