"""Connected components of a link table, as repeated joins and minimum aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """Each linked node with the smallest node that links lead to.

    ``links`` has two columns of 64-bit ids; nulls and self links are ignored, repeated
    links do no harm. Returns (node, component) for every node that has a link.

    Each pass ties the larger neighbours of a node to its smallest neighbour, then the
    smaller ones (large star, small star), until every node hangs on its component's
    smallest node; that takes about as many passes as the logarithm of the longest
    chain. Passes are checkpointed, so a lost executor costs one pass at most. Minima
    are combined before the shuffle, and only joins (which Spark splits when one node
    has very many links) see single links.
    """
    a, b = links.columns
    high, low = F.greatest(a, b), F.least(a, b)
    pairs = links.where(F.col(a) != F.col(b)).select(high.alias("high"), low.alias("low")).distinct().checkpoint()
    state = _fingerprint(pairs)
    while True:
        both = pairs.union(pairs.select("low", "high")).toDF("node", "other")
        least = both.groupBy("node").agg(F.min("other").alias("least"))
        least = least.select("node", F.least("node", "least").alias("least"))
        pairs = (
            both.where("other > node").join(least, "node")
            .select(F.col("other").alias("high"), F.col("least").alias("low")).distinct()
        )
        least = pairs.groupBy("high").agg(F.min("low").alias("least"))
        pairs = (
            pairs.join(least, "high")
            .select(F.explode(F.array(
                F.struct(F.col("high"), F.col("least").alias("low")),
                F.struct(F.col("low").alias("high"), F.col("least").alias("low")),
            )).alias("pair")).select("pair.*").where("high != low").distinct().checkpoint()
        )
        before, state = state, _fingerprint(pairs)
        if state == before:
            break
    roots = pairs.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return pairs.toDF("node", "component").union(roots)


def _fingerprint(pairs: DataFrame) -> tuple:
    """Equal for equal sets of pairs: their number and the exclusive or of their hashes."""
    return tuple(pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first())
