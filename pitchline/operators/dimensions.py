"""Broadcasting dimension tables only when their size is checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Largest dimension broadcast to every task; beyond it the join shuffles.
MAX_BROADCAST_ROWS = 100_000


def small_side(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` hinted for broadcast when it holds at most ``max_rows`` rows, else unchanged.

    The check counts at most ``max_rows + 1`` rows, so it stays cheap even when
    the table turns out large; a large table is then joined with a shuffle.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
