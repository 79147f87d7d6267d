"""Streams over the stored capture files: same result as the batch jobs, and restarts add nothing."""

import datetime as dt
import json

from pyspark.sql import Window

from pitchline.plans import odds as odds_plans
from pitchline.plans.football import flatten_incidents
from pitchline.plans.matches import create_match_tables
from pitchline.sources.captures import CAPTURE_SCHEMA, read_captures
from pitchline.streaming import match_corrections, odds_runs


def test_odds_stream_logs_each_run_once(spark, sf_small, tmp_path):
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    source = f"{sf_small}/captures*.parquet"
    odds_runs.start(spark, source, out, ck).awaitTermination()
    first = odds_runs.run_log(spark, out)
    assert first.count() == first.select("capture_id").distinct().count()
    batch = odds_plans.snapshot_runs(read_captures(spark, f"{sf_small}/captures.parquet")).where("accepted")
    assert sorted(r.capture_id for r in first.collect()) == sorted(r.capture_id for r in batch.collect())
    odds_runs.start(spark, source, out, ck).awaitTermination()
    assert odds_runs.run_log(spark, out).count() == first.count()
    # A fresh checkpoint over the same files replays every batch; the log still holds each run once.
    odds_runs.start(spark, source, out, str(tmp_path / "ck2")).awaitTermination()
    assert odds_runs.run_log(spark, out).count() == first.count()


def _events_table(spark):
    return create_match_tables(spark, {}, "corrections", ["game_events"])


def _read(spark, database):
    return sorted(map(tuple, match_corrections.game_events(spark, database).collect()), key=str)


def test_corrections_stream_restart(spark, sf_small, tmp_path):
    events, ck = _events_table(spark), str(tmp_path / "ck")
    source = f"{sf_small}/captures*.parquet"
    match_corrections.start(spark, source, events, ck).awaitTermination()
    first = _read(spark, events)
    match_corrections.start(spark, source, events, ck).awaitTermination()
    assert first == _read(spark, events) and first
    batch_games = {r.game_id for r in flatten_incidents(spark, sf_small).select("game_id").distinct().collect()}
    assert {r[1] for r in first} <= batch_games
    # A fresh checkpoint over the same files replays every batch.
    match_corrections.start(spark, source, events, str(tmp_path / "ck2")).awaitTermination()
    assert first == _read(spark, events)


def test_later_listings_and_captures_decide_which_capture_counts(spark, tmp_path):
    """A made-up game that is postponed after its incidents were captured, file by file."""
    day = lambda d: dt.datetime(2025, 3, d, 12, tzinfo=dt.timezone.utc)
    listing = lambda d: json.dumps({"events": [{"id": 7, "startTimestamp": int(day(d).timestamp())}]})
    incident = lambda kind: json.dumps({"incidents": [{"incidentType": kind, "time": 5}]})
    steps = [  # id, kind, day captured, body, then the incident type that counts
        ("a", "incidents", 3, incident("early"), []),  # no start known yet
        ("b", "round_events", 1, listing(2), ["early"]),
        ("c", "incidents", 5, incident("later"), ["later"]),
        ("d", "incidents", 4, incident("late arrival"), ["later"]),
        ("e", "incidents", 20, incident("past the look-back"), ["later"]),
        ("f", "round_events", 6, listing(15), ["past the look-back"]),  # postponed
        ("g", "round_events", 2, listing(2), ["past the look-back"]),  # an older listing
        ("h", "round_events", 7, listing(28), []),
    ]
    events, source = _events_table(spark), tmp_path / "files 1"
    for capture_id, kind, captured, body, counts in steps:
        row = {"capture_id": capture_id, "kind": kind, "status": 200, "captured_at": day(captured), "body": body, "game_id": 7 if kind == "incidents" else None}
        spark.createDataFrame([{f: row.get(f) for f in CAPTURE_SCHEMA.fieldNames()}], CAPTURE_SCHEMA).write.mode("append").parquet(str(source))
        match_corrections.start(spark, str(source), events, str(tmp_path / "ck")).awaitTermination()
        assert [r.incident_type for r in match_corrections.game_events(spark, events).collect()] == counts, capture_id


def _split_newest_first(spark, sf_small, folder, parts=4):
    """The stored captures as several files, newest first, so older captures arrive in later batches."""
    from pyspark.sql import functions as F

    captures = read_captures(spark, f"{sf_small}/captures.parquet")
    ranked = captures.withColumn("_part", F.ntile(parts).over(Window.orderBy(F.col("captured_at").desc(), "capture_id")))
    for i in range(1, parts + 1):
        ranked.where(F.col("_part") == i).drop("_part").write.parquet(f"{folder}/part{i}")
    return f"{folder}/part*"


def test_corrections_stream_in_many_batches_equals_batch(spark, sf_small, tmp_path):
    from pitchline.plans.reference_sql import reference_sql
    from tests.compare import diff

    source, events = _split_newest_first(spark, sf_small, str(tmp_path / "files")), _events_table(spark)
    match_corrections.start(spark, source, events, str(tmp_path / "ck"), max_files_per_trigger=1).awaitTermination()
    only_stream, only_ref = diff(match_corrections.game_events(spark, events), sf_small, reference_sql("stream_match_corrections"))
    assert not only_stream and not only_ref


def test_odds_stream_in_many_batches_equals_batch(spark, sf_small, tmp_path):
    source = _split_newest_first(spark, sf_small, str(tmp_path / "files"))
    out = str(tmp_path / "out")
    odds_runs.start(spark, source, out, str(tmp_path / "ck"), max_files_per_trigger=1).awaitTermination()
    got = sorted(r.capture_id for r in odds_runs.run_log(spark, out).collect())
    batch = odds_plans.snapshot_runs(read_captures(spark, f"{sf_small}/captures.parquet")).where("accepted")
    assert got == sorted(r.capture_id for r in batch.collect())


def test_a_batch_looks_up_only_its_own_days_in_the_log(spark, sf_small, tmp_path):
    from pitchline.sources.store import not_logged

    out = str(tmp_path / "out")
    odds_runs.start(spark, f"{sf_small}/captures*.parquet", out, str(tmp_path / "ck")).awaitTermination()
    log = odds_runs.run_log(spark, out)
    first = log.orderBy("scraped_at").limit(1).checkpoint()
    again = not_logged(first, f"{out}/odds_runs", "capture_id", "scraped_at")
    assert again.count() == 0 and log.count() > 1
    day = first.first().scraped_at.date()
    plan = again._jdf.queryExecution().toString()
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    wanted = scan.split("PartitionFilters")[1] if "PartitionFilters" in scan else scan
    assert "logged_on" in wanted and str(day) in wanted
