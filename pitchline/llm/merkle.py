"""A manifest that proves each row of a dataset under one root digest.

Rows are the leaves of one hash tree per group, and the groups' roots are the leaves of the tree
above. The leaves lie in blocks that each cover a whole subtree. The blocks then learn the rest
of the tree by a butterfly exchange: in each round, as many blocks as a node has children swap
the digests of the subtrees they belong to, and every one of them hashes the parent for itself.
After the last round each block holds the root and all siblings on its way up, so nothing has to
be handed down again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchline.llm.positions import with_positions
from pitchline.operators.dimensions import small_side

#: A block holds at most this many leaves.
BLOCK_LEAVES = 1024

_PROOF = "array<struct<before:string,after:string>>"


def row_digest(*columns: Column | str) -> Column:
    """SHA-256 of the columns' texts, each led by its length in bytes; a null column counts as ``-``."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root digest that a leaf leads to by its proof."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all sibling digests of a proof, from the leaf up."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def _joined(digests: Column) -> Column:
    return F.array_join(digests, "")


def exchange_roots(nodes: DataFrame, fanout: int) -> DataFrame:
    """Tells every node the root of its tree and its siblings on the way there.

    ``nodes`` has tree, node (0 to nodes - 1), nodes (their number in the tree) and digest.
    Returns tree, node, root and proof. A tree whose nodes don't fill its last level gets empty
    ones, which take part in the exchange and are left out in the end.
    """
    most = nodes.agg(F.max("nodes")).first()[0] or 0
    steps = [1]
    while steps[-1] < most:
        steps.append(steps[-1] * fanout)
    full = F.array_min(F.filter(F.array(*map(F.lit, steps)), lambda p: p >= F.col("nodes"))).cast("long")
    known = nodes.select("tree", F.col("node").cast("long").alias("node"), F.col("nodes").cast("long").alias("nodes"), F.col("digest").alias("root"))
    empty = known.where((F.col("node") == F.col("nodes") - 1) & (full > F.col("nodes"))).select(
        "tree", F.explode(F.sequence(F.col("nodes"), full - 1)).alias("node"), "nodes", F.lit(None).cast("string").alias("root")
    )
    state = known.union(empty).withColumn("proof", F.array().cast(_PROOF))
    for step in steps[:-1]:
        digit = F.floor(F.col("node") / step) % fanout
        group = state.groupBy("tree", "nodes", (F.col("node") - digit * step).alias("group")).agg(
            F.array_sort(F.collect_list(F.struct("node", "root", "proof"))).alias("members")
        )
        side = lambda keep: _joined(F.transform(F.filter("members", keep), lambda m: m["root"]))
        seen = group.select("tree", "nodes", "members", F.explode("members").alias("own")).select(
            "tree", "nodes", "own", side(lambda m: m["node"] < F.col("own.node")).alias("before"), side(lambda m: m["node"] > F.col("own.node")).alias("after")
        )
        whole = F.concat("before", F.coalesce("own.root", F.lit("")), "after")
        parent = F.when(F.col("nodes") <= step, F.col("own.root")).when(whole != "", F.sha2(whole, 256))
        proof = F.when(F.col("nodes") <= step, F.col("own.proof")).otherwise(
            F.concat("own.proof", F.array(F.struct("before", "after")).cast(_PROOF))
        )
        state = seen.select("tree", F.col("own.node").alias("node"), "nodes", parent.alias("root"), proof.alias("proof"))
    return state.where("node < nodes").select("tree", "node", "root", "proof")


def merkle_manifest(rows: DataFrame, group: str, order: Sequence[str], leaf: str = "leaf", fanout: int = 2) -> DataFrame:
    """``rows`` with ``subroot``, ``root`` and ``proof``, from which ``folded_root`` leads any leaf to the root.

    ``leaf`` names the column with each row's digest. Inside a ``group`` (null is one, and comes
    first) leaves follow ``order``, rows equal there their digests. Every ``fanout`` consecutive
    nodes, the last ones maybe fewer, are hashed to their parent until one is left, the subroot;
    subroots in the order of their groups likewise lead to the root. Rows that are equal in all
    columns are separate leaves. An empty table has no rows and no root.
    """
    levels, leaves = 0, 1
    while leaves * fanout <= BLOCK_LEAVES:
        levels, leaves = levels + 1, leaves * fanout
    carried = F.struct("position", *(F.col(c) for c in rows.columns))
    placed = with_positions(rows, group, [*(c for c in order if c != leaf), leaf])
    groups = with_positions(placed.groupBy(group).agg(F.max("group_rows").alias("_rows")).withColumn("_one", F.lit(0)), "_one", [group])
    groups = groups.select(F.col(group).alias("_group"), F.col("position").alias("tree"), F.col("group_rows").alias("trees"))
    blocks = (
        placed.join(small_side(groups), F.col(group).eqNullSafe(F.col("_group")))
        .groupBy("tree", "trees", F.floor(F.col("position") / leaves).alias("node"), F.col("group_rows").alias("n"))
        .agg(F.array_sort(F.collect_list(carried)).alias("rows"))
        .withColumn("levels", F.array(F.transform("rows", lambda r: r[leaf])))
    )

    def risen(below: Column, k: Column) -> Column:
        """The levels of a block up to ``k``, and the parents of the last one's nodes."""
        last = F.element_at(below, -1)
        parents = F.transform(
            F.sequence(F.lit(0), F.ceil(F.size(last) / fanout).cast("int") - 1), lambda i: F.sha2(_joined(F.slice(last, i * fanout + 1, fanout)), 256)
        )
        return F.concat(below, F.array(F.when(F.col("n") > F.pow(F.lit(fanout), k), parents).otherwise(last)))

    blocks = blocks.withColumn("levels", F.aggregate(F.sequence(F.lit(0), F.lit(levels - 1)), F.col("levels"), risen)).checkpoint()

    top = exchange_roots(
        blocks.select("tree", "node", F.ceil(F.col("n") / leaves).alias("nodes"), F.col("levels")[levels][0].alias("digest")), fanout
    ).withColumnRenamed("root", "subroot").checkpoint()
    over = top.where("node = 0").join(blocks.where("node = 0").select("tree", "trees"), "tree").select(
        F.lit(0).alias("tree"), F.col("tree").alias("node"), F.col("trees").alias("nodes"), F.col("subroot").alias("digest")
    )
    over = exchange_roots(over, fanout).select(F.col("node").alias("tree"), "root", F.col("proof").alias("last"))
    above = top.join(small_side(over.checkpoint()), "tree").select("tree", "node", "subroot", "root", F.concat("proof", "last").alias("above"))

    def proof(i: Column) -> Column:
        """The siblings inside the block of its ``i``-th leaf, then those above."""
        steps = []
        for k in range(levels):
            at = F.floor(i / fanout**k).cast("int")
            first = at - at % fanout
            level = F.col("levels")[k]
            step = F.struct(
                _joined(F.slice(level, first + 1, at % fanout)).alias("before"), _joined(F.slice(level, at + 2, fanout - 1 - at % fanout)).alias("after")
            )
            steps.append(F.when(F.col("n") > fanout**k, step))
        return F.concat(F.filter(F.array(*steps), lambda s: s.isNotNull()).cast(_PROOF), F.col("above"))

    proved = F.transform("rows", lambda r, i: F.struct(r.alias("row"), proof(i).alias("proof")))
    return blocks.join(above, ["tree", "node"]).select("subroot", "root", F.explode(proved).alias("found")).select(
        *(F.col(f"found.row.{c}") for c in rows.columns), "subroot", "root", "found.proof"
    )
