"""Stored tables: partitions replaced one by one, logs that only grow, and folders written once.

Tables that jobs change are external tables of Spark's catalog. A job writes the new content of the
partitions it changes to a new folder and then points these partitions to it, or drops them from
the table if no rows are left. Files of other partitions are neither read nor written, readers that
have begun keep the files they know, and nothing is deleted.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchline.functions.text import utc_wall
from pitchline.session import new_run_dir

VERSION_PREFIX = "v"


# ------------------------------------------------------- folders written once


def new_version() -> str:
    """A version id that sorts by creation time."""
    now = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%d%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def version_path(table_dir: str, version: str) -> str:
    return f"{table_dir.rstrip('/')}/{VERSION_PREFIX}{version}"


def write_version(df: DataFrame, table_dir: str, version: str | None = None) -> str:
    """Write ``df`` as a new version of the table; fails rather than touching an existing folder."""
    path = version_path(table_dir, version or new_version())
    df.write.mode("errorifexists").parquet(path)
    return path


# ------------------------------------------------------- logs that only grow

#: The UTC day of a row's time, by which logs are partitioned.
LOG_DAY = "logged_on"


def read_log(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All rows of a log with their ``logged_on``; none before the first write."""
    schema = T.StructType([*schema.fields, T.StructField(LOG_DAY, T.DateType())])
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if not folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def not_logged(rows: DataFrame, path: str, key: str, at: str) -> DataFrame:
    """``rows``, once per ``key``, that the log at ``path`` doesn't hold, with their ``logged_on``.

    A row that arrives again has the same time, so only the days of ``rows`` are read from the log.
    """
    dated = rows.withColumn(LOG_DAY, F.to_date(utc_wall(at))).dropDuplicates([key])
    days = [r[0] for r in dated.select(LOG_DAY).distinct().collect()]
    known = read_log(rows.sparkSession, path, rows.schema).where(F.col(LOG_DAY).isin(days) | F.col(LOG_DAY).isNull())
    return dated.join(known.select(key), key, "left_anti").select(*dated.columns)


def append_log(rows: DataFrame, path: str, key: str, at: str) -> str:
    """Append the rows whose ``key`` the log doesn't hold yet; writing the same rows again adds nothing."""
    not_logged(rows, path, key, at).hint("rebalance", LOG_DAY).write.mode("append").partitionBy(LOG_DAY).parquet(path)
    return path


# ------------------------------------------------------- tables with replaced partitions


def create_database(spark: SparkSession, label: str) -> str:
    """A new database whose tables lie in a folder of their own below the checkpoint root; returns its name."""
    folder = new_run_dir(spark, label)
    name = folder.rsplit("/", 1)[1].replace("-", "_")
    spark.sql(f"CREATE DATABASE {name} LOCATION '{folder}'")
    return name


def _folder(spark: SparkSession, table: str) -> str:
    """A new folder for data of ``table`` (``database.name``) below its database's folder."""
    database, name = table.split(".")
    return f"{spark.catalog.getDatabase(database).locationUri.rstrip('/')}/{name}/{new_version()}"


def create_table(rows: DataFrame, table: str, partition_by: Sequence[str]) -> None:
    """Create ``table`` (``database.name``) from ``rows``, one folder per partition."""
    writer = rows.hint("rebalance", *partition_by).write.partitionBy(*partition_by)
    writer.option("path", _folder(rows.sparkSession, table)).saveAsTable(table)


class Staged(NamedTuple):
    """Written partitions that a table doesn't show yet."""

    table: str
    folder: str
    columns: tuple[str, ...]
    touched: set[tuple]
    filled: set[tuple]


def in_partitions(rows: DataFrame, columns: Sequence[str], touched: Sequence[tuple]) -> DataFrame:
    """The rows of the given partitions; only their folders are read."""
    for k, column in enumerate(columns):
        values = {t[k] for t in touched}
        wanted = F.col(column).isin([v for v in values if v is not None])
        rows = rows.where(wanted | F.col(column).isNull() if None in values else wanted)
    if len(columns) == 1:
        return rows
    schema = T.StructType([T.StructField(f"_{c}", rows.schema[c].dataType) for c in columns])
    exact = rows.sparkSession.createDataFrame([tuple(t) for t in touched], schema)
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in columns]
    return rows.join(F.broadcast(exact), same, "left_semi")  # a row for each partition of the table at most


def stage_partitions(rows: DataFrame, table: str, columns: Sequence[str], touched: Sequence[tuple]) -> Staged:
    """Write ``rows``, the whole new content of the ``touched`` partitions, beside the table."""
    spark = rows.sparkSession
    folder = _folder(spark, table)
    rows.hint("rebalance", *columns).write.partitionBy(*columns).parquet(folder)
    written = spark.read.schema(rows.schema).parquet(folder).select(*columns).distinct().collect() if touched else []
    return Staged(table, folder, tuple(columns), {tuple(t) for t in touched}, {tuple(r) for r in written})


def _spec(staged: Staged, values: tuple) -> str:
    quoted = ("null" if v is None else f"'{v}'" for v in values)
    return f"PARTITION ({', '.join(f'{c} = {v}' for c, v in zip(staged.columns, quoted))})"


def switch_partitions(spark: SparkSession, staged: Staged) -> None:
    """Show the staged partitions in the table; those left without rows are dropped from it.

    Each statement takes effect as a whole, and a job that was stopped between two can run again.
    """
    if staged.touched:
        spark.sql(f"ALTER TABLE {staged.table} DROP IF EXISTS {', '.join(_spec(staged, t) for t in sorted(staged.touched, key=str))}")
    if staged.filled:
        name = lambda v: "__HIVE_DEFAULT_PARTITION__" if v is None else v
        places = (
            f"{_spec(staged, t)} LOCATION '{staged.folder}/{'/'.join(f'{c}={name(v)}' for c, v in zip(staged.columns, t))}'"
            for t in sorted(staged.filled, key=str)
        )
        spark.sql(f"ALTER TABLE {staged.table} ADD {' '.join(places)}")


#: Partition of intervals that are still open; closed ones lie under the UTC day of their end.
OPEN = "open"


def closed_on(valid_to: str | Column = "valid_to") -> Column:
    """The partition of a row whose validity ends at ``valid_to`` (NULL: open)."""
    return F.coalesce(F.date_format(utc_wall(valid_to), "yyyy-MM-dd"), F.lit(OPEN))
