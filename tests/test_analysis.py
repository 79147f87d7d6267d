"""The bucketed nearest-run pairing against a direct search, on rows built here (made-up prices)."""

import datetime as dt
import random

from pyspark.sql import functions as F

SCHEMA = "run_id string, scraped_at timestamp, home string, away string, selection string, price_text string"


def _rows(rng, n, prefix):
    start = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    out = []
    for i in range(n):
        at = start + dt.timedelta(minutes=rng.randrange(0, 60 * 24 * 20))
        fixture = rng.choice([("A", "B"), ("C", "D"), ("A", "C")])
        for sel in ("1", "X", "2"):
            out.append((f"{prefix}{i}", at, fixture[0], fixture[1], sel, f"{rng.uniform(1.1, 9):.2f}"))
    return out


def test_snapshot_runs_are_appended_once_to_the_log(spark, sf_small, tmp_path):
    from pitchline.plans.odds import _captures, run_snapshots
    from pitchline.sources.store import read_log
    from pitchline.sources.tables import ODDS_RUNS, read_table

    captures = _captures(spark, sf_small)
    # Every request asks for the log, and was made before the first capture.
    requests = read_table(spark, sf_small, "odds_requests").withColumns(
        {"supabase": F.lit(True), "requested_at": F.lit("2024-01-01").cast("timestamp")}
    )
    middle = "pmod(hash(capture_id), 2) = 0"
    log = lambda: sorted(r.id for r in read_log(spark, f"{tmp_path}/odds_runs", ODDS_RUNS).collect())
    run_snapshots(captures.where(middle), requests, str(tmp_path))
    first = log()
    run_snapshots(captures.where(f"not ({middle})"), requests, str(tmp_path))
    both = log()
    run_snapshots(captures, requests, str(tmp_path))
    assert set(first) < set(both) and log() == both == sorted(set(both))
