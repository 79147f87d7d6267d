"""Replacement by key, history intervals and published versions on small tables built here (made-up rows)."""

import datetime as dt

from pyspark.sql import functions as F

from pitchline.operators import availability as av
from pitchline.operators import basketball as bb
from pitchline.plans import availability as plans


def test_snapshots_close_at_the_next_one(spark):
    t1, t2, t3 = (dt.datetime(2025, 1, d, tzinfo=dt.timezone.utc) for d in (1, 2, 3))
    snaps = spark.createDataFrame([("r1", t1), ("r2", t2), ("r3", t3)], "run_id string, snapshot_at timestamp")
    timed = {r.run_id: r.next_at for r in plans.with_next_snapshot(snaps).collect()}
    assert timed["r1"].day == 2 and timed["r2"].day == 3 and timed["r3"] is None
    avail = spark.createDataFrame(
        [("r1", 1, 10, "a"), ("r1", 1, 20, "b"), ("r2", 1, 10, "a"), ("r3", 1, 10, "a"), ("r3", 1, 20, "b")],
        "run_id string, team_id bigint, player_id bigint, player_name string",
    ).withColumn("injury_flag", F.lit(None).cast("boolean")).withColumn("suspension_flag", F.lit(None).cast("boolean")).withColumn("position", F.lit("M"))
    rows = av.history_rows(avail.join(plans.with_next_snapshot(snaps), "run_id"), F.col("snapshot_at"), F.col("next_at")).collect()
    spans = sorted((r.player_id, r.valid_from.day, r.valid_to.day if r.valid_to else None) for r in rows)
    assert spans == [(10, 1, 2), (10, 2, 3), (10, 3, None), (20, 1, 2), (20, 3, None)]
    assert {r.id for r in rows if r.player_id == 10 and r.valid_from.day == 1} == {str(int(t1.timestamp())) + "10"}


def test_versions_only_newest_open(spark):
    picks = spark.createDataFrame([(1, "g1"), (2, "gx"), (3, "g2")], "draw int, game_id string")
    summary = spark.createDataFrame(
        [("g1", dt.date(2024, 1, 1), "A", 1, 100, "B", 2, 90), ("g2", dt.date(2024, 1, 2), "C", 3, 80, "D", 4, 85)],
        "game_id string, game_date date, home_team string, home_team_id bigint, home_pts int, away_team string, away_team_id bigint, away_pts int",
    )
    first = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
    rows = bb.publication_versions(picks, summary, first).orderBy("id").collect()
    assert [(r.id, r.game_id) for r in rows] == [(1, "g1"), (2, "g2")]
    assert rows[0].valid_to == rows[1].valid_from and rows[1].valid_to is None


def test_jobs_read_the_partitioned_clean_table(spark, sf_small, tmp_path):
    """Ingest writes clean captures by kind; the jobs read that table like the raw one."""
    from pitchline.operators import football as fb
    from pitchline.plans.captures import ingest
    from pitchline.sources.captures import current_json, read_captures

    raw = read_captures(spark, f"{sf_small}/captures.parquet")
    paths = ingest(raw, str(tmp_path / "ingest"))
    clean = read_captures(spark, paths["captures_clean"])
    assert clean.columns == raw.columns
    got = sorted(map(tuple, fb.flatten_incidents(current_json(clean, "incidents")).collect()), key=str)
    want = sorted(map(tuple, fb.flatten_incidents(current_json(raw, "incidents")).collect()), key=str)
    assert got == want
    plan = current_json(clean, "incidents")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(kind" in plan and "(kind#" in plan


def test_next_snapshot_on_stored_captures(spark, sf_small):
    from pitchline.sources.captures import read_captures

    snapshots, _, _ = plans.snapshot_inputs(read_captures(spark, f"{sf_small}/captures.parquet"))
    got = {r.run_id: r.next_at for r in plans.with_next_snapshot(snapshots).collect()}
    times = sorted({r.snapshot_at for r in snapshots.collect()})
    following = {t: next((u for u in times if u > t), None) for t in times}
    want = {r.run_id: following[r.snapshot_at] for r in snapshots.collect()}
    assert got == want and len(got) >= 2
