"""Shards of equal row counts that keep linked rows together, by balanced label propagation.

Rows start out spread over the shards. In each round every linked row asks for the shard that
holds most of its neighbours, and moves there as far as quotas allow: as many rows as move the
other way, and a part of the room that the shard has left. In the end the few rows over a shard's
share go to those that lack some, rows without links first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchline.llm.positions import with_positions

#: Groups with more than this part of all rows are joined by broadcast, and may move in parts.
LARGE_PART = 1 / 1000


def _draw(*keys: Column | str) -> Column:
    """An even number from 0 to 1 that follows from the keys."""
    return F.pmod(F.xxhash64(*keys), F.lit(1 << 30)) / float(1 << 30)


def _meet(links: DataFrame, facts: DataFrame, total: int) -> DataFrame:
    """Joins one row per group to its links; the rows of a large group stay where they are."""
    large = F.col("members") > total * LARGE_PART
    few = F.broadcast(facts.where(large))  # fewer than 1 / LARGE_PART groups can be that large
    rest = links.join(few.select("group"), "group", "left_anti").join(facts.where(~large), "group")
    return links.join(few, "group").union(rest)


def _quotas(wishes: list, free: dict[int, float]) -> dict[tuple[int, int], float]:
    """The part of the rows of each wish (shard, wanted, count) that may move, given the room of each shard."""
    asked = {(w["shard"], w["wanted"]): w["count"] for w in wishes}
    into = {s: sum(n for (_, j), n in asked.items() if j == s) for s in free}
    return {(i, j): min(1.0, (asked.get((j, i), 0) + free[j] * n / into[j]) / n) for (i, j), n in asked.items()}


def propagate_labels(links: DataFrame, total: int, shards: int, rounds: int) -> DataFrame:
    """The shard of each linked row, as row and shard.

    ``links`` has row, draw and group, a row for each group that a row belongs to; ``total`` is the
    number of all rows, linked or not.
    """
    state = links.withColumn("shard", F.floor(_draw("draw") * shards).cast("int")).checkpoint()
    for turn in range(rounds):
        loads = {r[0]: r[1] for r in state.groupBy("shard").agg(F.count_distinct("row")).collect()}
        free = {s: max(0.0, total / shards - loads.get(s, 0)) for s in range(shards)}
        tally = state.groupBy("group", "shard").count()
        tally = tally.withColumn("could_hold", F.col("count") + F.array(*(F.lit(free[s]) for s in range(shards)))[F.col("shard")])
        facts = tally.groupBy("group").agg(
            F.sum("count").alias("members"), F.max("count").alias("near"),
            F.sort_array(F.collect_list(F.struct("count", _draw("group", "shard").alias("tie"), "could_hold", "shard")), asc=False).alias("held"),
        ).where("members > 1")
        # The shard with most of the group's rows, of those with room for all of them if there are any.
        roomy = F.filter("held", lambda h: h["could_hold"] >= F.col("members"))
        facts = facts.select("group", "members", "near", F.coalesce(F.get(roomy, F.lit(0)), F.col("held")[0])["shard"].alias("wanted"))
        votes = _meet(state, facts, total)
        # A row in several groups follows the one that has most of its rows in one shard.
        apart = F.when(F.col("members") > total * LARGE_PART, F.col("draw")).otherwise(F.lit(0))
        wishes = votes.groupBy("row", "shard").agg(
            F.max_by(F.struct("wanted", _draw(F.lit(turn), "group", apart).alias("patience")), F.struct("near", "group")).alias("wish")
        ).select("row", "shard", "wish.*").checkpoint()
        asked = wishes.where("shard != wanted").groupBy("shard", "wanted").count().collect()  # shards squared at most
        if not asked:
            break
        allowed = F.create_map(*(F.lit(v) for (i, j), part in _quotas(asked, free).items() for v in (i * shards + j, part)))
        moves = (F.col("shard") != F.col("wanted")) & (F.col("patience") < allowed[F.col("shard") * shards + F.col("wanted")])
        moved = wishes.where(moves).select("row", F.col("wanted").alias("to"))
        state = state.join(moved, "row", "left").withColumn("shard", F.coalesce("to", "shard")).drop("to").checkpoint()
    return state.groupBy("row").agg(F.first("shard").alias("shard"))


def balanced_shards(rows: DataFrame, linked_by: Sequence[str], shards: int, rounds: int = 8) -> DataFrame:
    """``rows`` with ``shard`` (0 to shards - 1) and ``slot``, the row's place in its shard, from 0 without gaps.

    Rows that share a value other than null in a column of ``linked_by`` are linked. Shards differ
    by one row at most. Rows equal in all columns are separate rows; an empty table stays empty.
    A group larger than a shard is split.
    """
    names = rows.columns
    keyed = rows.select(
        F.struct(*names).alias("_kept"), F.xxhash64(*names).alias("draw"), F.monotonically_increasing_id().alias("row"),
        F.filter(F.array(*(F.when(F.col(c).isNotNull(), F.xxhash64(F.lit(k), c)) for k, c in enumerate(linked_by))), lambda g: g.isNotNull()).alias("groups"),
    ).checkpoint()
    total = keyed.count()
    exploded = keyed.select("row", "draw", F.explode("groups").alias("group"))
    several = exploded.groupBy("group").agg(F.count("*").alias("members")).where("members > 1")
    links = _meet(exploded, several, total).select("row", "draw", "group")
    labels = propagate_labels(links, total, shards, rounds)
    dealt = keyed.join(labels, "row", "left").select(
        "_kept", "draw", "row", F.col("shard").isNull().alias("alone"), F.coalesce("shard", F.floor(_draw("draw") * shards).cast("int")).alias("shard"),
        F.array_min("groups").alias("group"),
    )
    placed = with_positions(dealt, "shard", ["alone", "group", "draw", "row"])

    counts = {r["shard"]: r["count"] for r in placed.groupBy("shard").count().collect()}
    share = [total // shards + (s < total % shards) for s in range(shards)]
    over, start = [0] * shards, 0
    for s in range(shards):
        over[s], start = start - share[s], start + max(0, counts.get(s, 0) - share[s])
    gaps, start = [(0, 0, 0)], 0  # (number of the first row that fills it, shard, first free slot)
    for s in range(shards):
        if counts.get(s, 0) < share[s]:
            gaps.append((start, s, counts.get(s, 0)))
            start += share[s] - counts.get(s, 0)
    at = lambda values, i: F.element_at(F.array(*map(F.lit, values)), i)
    number = F.col("position") + at(over, F.col("shard") + 1)
    gap = F.size(F.filter(F.array(*(F.lit(g[0]) for g in gaps)), lambda first: first <= F.col("number")))
    extra = F.col("position") >= at(share, F.col("shard") + 1)
    placed = placed.withColumn("number", F.when(extra, number)).withColumn("gap", F.when(extra, gap))
    return placed.select(
        "_kept.*", F.when(extra, at([g[1] for g in gaps], F.col("gap"))).otherwise(F.col("shard")).cast("int").alias("shard"),
        F.when(extra, F.col("number") - at([g[0] for g in gaps], F.col("gap")) + at([g[2] for g in gaps], F.col("gap"))).otherwise(F.col("position")).cast("long").alias("slot"),
    )
