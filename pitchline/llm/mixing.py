"""Mixing sources to target weights by capped water-filling.

Every source gets words in proportion to its weight. A source that would be repeated more than
``max_epochs`` times is held there and its excess goes to the others by weight, until none is
above its cap. All of that follows from one running sum over the sources, in the order in which
they fill up.

A source's documents are then taken as many whole times as its target allows. What remains is
taken from documents in a seeded random order until the target is met, the last one in part.
Documents of one source are dealt to slices of bounded size that each meet their share of the
target, so no task sees a whole source. Uses DataFrame functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchline.operators.dimensions import small_side

#: Documents in a slice of a source, about.
SLICE_ROWS = 20_000


def word_count(text: Column) -> Column:
    """Number of runs of characters other than space and the controls 9 to 13; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, share: float, max_epochs: float) -> DataFrame:
    """Adds ``target`` to a table of sources with the columns ``source_size`` and ``weight`` (above 0).

    The targets add up to ``share`` times all sizes, unless all sources are at their caps.
    """
    cap = F.col("source_size") * float(max_epochs)
    fills = Window.orderBy(cap / F.col("weight"), "source")
    held = F.sum(cap).over(fills.rowsBetween(Window.unboundedPreceding, 0)) - cap
    left = F.sum("weight").over(fills.rowsBetween(0, Window.unboundedFollowing))
    every = Window.partitionBy(F.lit(0))
    level = (F.sum("source_size").over(every) * float(share) - held) / left
    table = sources.withColumn("_level", level)
    full = cap / F.col("weight") <= F.col("_level")
    level = F.max(F.when(~full, F.col("_level"))).over(every)
    return table.withColumn("target", F.when(full, cap).otherwise(F.col("weight") * level)).drop("_level")


def mix_sources(documents: DataFrame, weights: DataFrame, share: float = 1.0, max_epochs: float = 4.0, seed: int = 0, carry: tuple[str, ...] = ()) -> DataFrame:
    """Each document with the number of words that a mix of the sources takes from it.

    ``documents`` has doc_id, text and source, ``weights`` a row of source and weight for each
    source (null is a source, too). Returns one row per document with doc_id, source, size
    (its words), source_size, target (of its source) and taken (words taken, repeats
    counted, at most ``max_epochs`` times its size, rounded up to whole epochs). A null or
    empty text has size 0 and nothing is taken. Equal rows are treated alike. The same seed
    gives the same mix. Columns named in ``carry`` are returned as well, without a shuffle
    of the texts as long as the tables of sources and of slices are small.
    """
    kept = [F.struct(*carry).alias("_kept")] if carry else []  # apart, so that their names can't clash with those below
    draw = F.xxhash64(F.lit(seed), "doc_id", "text")
    measured = documents.select("doc_id", "source", word_count(F.col("text")).alias("size"), draw.alias("draw"), *kept)
    sized = measured.drop("_kept").checkpoint()
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    sources = sources.join(weights.toDF("_source", "weight"), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    times = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    sources = (
        source_targets(sources, share, max_epochs)
        .withColumn("whole", F.floor(times))
        .withColumn("rest", times - F.floor(times))
        .withColumn("slices", F.ceil(F.col("n") / SLICE_ROWS))
        .select(F.col("source").alias("_source"), "source_size", "target", "whole", "rest", "slices").checkpoint()
    )
    sources = small_side(sources)

    def deal(rows: DataFrame) -> DataFrame:
        rows = rows.join(sources, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
        return rows.withColumn("slice", F.pmod(F.xxhash64("draw"), "slices"))

    place = ["source", "slice"]
    order = Window.partitionBy(*place).orderBy("draw")
    budget = F.col("rest") * F.sum("words").over(Window.partitionBy(*place))
    cuts = (
        deal(sized).where("rest > 0 and size > 0").groupBy(*place, "draw", "rest").agg(F.sum("size").alias("words"))
        .withColumn("before", F.sum("words").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("words"))
        .withColumn("part", (budget - F.col("before")) / F.col("words"))
        .where("part > 0 and part <= 1")
        .select(F.col("source").alias("_source"), F.col("slice").alias("_slice"), F.col("draw").alias("cut"), "part")
    )
    taken = F.col("whole") + F.when(F.col("draw") < F.col("cut"), 1.0).when(F.col("draw") == F.col("cut"), F.col("part")).otherwise(0.0)
    return (
        deal(measured if carry else sized).join(small_side(cuts.checkpoint()), F.col("source").eqNullSafe(F.col("_source")) & (F.col("slice") == F.col("_slice")), "left")
        .select("doc_id", "source", "size", "source_size", "target", F.round(F.col("size") * taken).cast("long").alias("taken"), *(F.col(f"_kept.{c}") for c in carry))
    )
