"""Bounded samples of labelled rows for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def per_class_sample(rows: DataFrame, label: str, key: Column, limit: int) -> DataFrame:
    """About ``limit`` rows of each label value at most, drawn by the hash of ``key``.

    The draw is a filter with one threshold per class, so it needs no sort, gives the
    same rows again, and keeps every row of a class that has fewer than ``limit``.
    ``label`` must have few distinct values; rows without a label are left out.
    """
    counts = rows.where(F.col(label).isNotNull()).groupBy(label).count().collect()
    draw = F.pmod(F.xxhash64(key), F.lit(1 << 30)) / float(1 << 30)
    wanted = F.lit(False)
    for value, count in counts:
        wanted = wanted | ((F.col(label) == F.lit(value)) & (draw < limit / count))
    return rows.where(wanted)


def hash_sample(rows: DataFrame, key: Column, limit: int) -> DataFrame:
    """About ``limit`` rows at most, drawn by the hash of ``key``; all rows if there are no more.

    One threshold for all partitions, so no more than the sample itself reaches the driver.
    """
    draw = F.pmod(F.xxhash64(key), F.lit(1 << 30)) / float(1 << 30)
    return rows.where(draw < limit / max(1, rows.count()))
