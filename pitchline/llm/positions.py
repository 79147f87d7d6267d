"""Gapless row numbers inside groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchline.operators.dimensions import small_side

#: Bits of ``monotonically_increasing_id`` that count the rows of one partition.
_ROW_BITS = 33


def with_positions(rows: DataFrame, group: str, order: Sequence[str]) -> DataFrame:
    """``rows`` with ``position``, counted from 0 inside each value of ``group`` (null is one) in
    ``order``, and ``group_rows``, the number of rows of the group.

    A window would bring a whole group to one task. Here the rows are sorted over all partitions,
    and only the number of rows of each group in each partition is added up. The sorted rows are
    checkpointed, so the numbers hold when an executor is lost.
    """
    keys = [group, *order]
    placed = rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_at", F.monotonically_increasing_id()).checkpoint()
    piece = F.shiftright("_at", _ROW_BITS)
    pieces = placed.groupBy(piece.alias("_piece"), F.col(group).alias("_of")).agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    whole = Window.partitionBy("_of")
    before = F.sum("_n").over(whole.orderBy("_piece").rowsBetween(Window.unboundedPreceding, 0)) - F.col("_n")
    pieces = pieces.select("_piece", "_of", (before - F.col("_first")).alias("_shift"), F.sum("_n").over(whole).alias("group_rows"))
    met = placed.withColumn("_piece", piece).join(
        small_side(pieces.withColumnRenamed("_piece", "_in")), (F.col("_piece") == F.col("_in")) & F.col(group).eqNullSafe(F.col("_of"))
    )
    return met.select(*rows.columns, (F.col("_at") + F.col("_shift")).alias("position"), "group_rows")
