"""Comparing a Spark result with a DuckDB reference result as multisets of normalised rows."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math
from collections import Counter
from pathlib import Path

import duckdb

TABLES = [
    "captures", "tournaments", "teams", "game_instances", "roster_availability",
    "odds_runs", "odds_requests", "hoops_teams",
]

# Columns holding JSON text: compared as parsed values.
JSON_COLUMNS = {
    "home_team_statistics", "away_team_statistics", "incident_sub_info", "action_breakdown", "payload",
    "game_stats", "player_raw_data", "body",
}


def duckdb_rows(sf_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = Path(sf_dir) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(value, column: str):
    if value is None:
        return None
    if column in JSON_COLUMNS and isinstance(value, str):
        try:
            return json.dumps(_norm_json(json.loads(value)), sort_keys=True)
        except ValueError:
            return ("unparsed", value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, dict):
        return tuple(sorted((k, _number_or_text(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, "") for v in value)
    if hasattr(value, "asDict"):
        return tuple(_norm(v, "") for v in value)
    return value


def _number_or_text(v):
    """Map values that are numbers compare numerically ('13' equals '13.0')."""
    if isinstance(v, str):
        try:
            f = float(v)
        except ValueError:
            return v
        return ("number", round(f, 9)) if math.isfinite(f) else v
    return v


def _norm_json(v):
    if isinstance(v, float) and v == int(v):
        return int(v)
    if isinstance(v, dict):
        return {k: _norm_json(x) for k, x in v.items()}
    if isinstance(v, list):
        return [_norm_json(x) for x in v]
    return v


def normalise(columns: list[str], rows) -> Counter:
    return Counter(tuple(_norm(r[i], c) for i, c in enumerate(columns)) for r in rows)


def diff(spark_df, sf_dir: str, sql: str) -> tuple[Counter, Counter]:
    """(rows only Spark returned, rows only the reference returned)."""
    cols, ref = duckdb_rows(sf_dir, sql)
    got = spark_df.select(*cols).collect()
    a, b = normalise(cols, got), normalise(cols, ref)
    return a - b, b - a
