"""Sums over the subtrees of any forest, by parallel tree contraction.

Each round rakes all leaves, adding their sums to their parents, and compresses unary chains: a node with one child left is
spliced out if a coin, tossed anew each round, falls for it and not for its child. Chains of any length and bushes of any
width thus shrink by a constant share a round. The spliced nodes then get their sums in the reverse order of rounds, each
from the child that it had.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cratedig.session import Materializer


def subtree_totals(tree: DataFrame, weights: list[str], keep: Materializer) -> DataFrame:
    """(node, *weights): for each node, the weights summed over its subtree, itself included.

    ``tree`` must be stored, as it is read more than once. It has the columns node, parent (null for roots), n_children and the weights. Nodes must be unique, and every
    parent must be a node. ``keep`` stores each round, so a lost executor costs one round at most. No task holds all
    children of a node: their sums are formed where they are stored.
    """
    extra = [f"_{w}" for w in weights]  # of the nodes spliced out between a node and its parent
    columns = ["node", "parent", "n_children", *weights, *extra]
    alive = tree.select("node", "parent", "n_children", *weights, *(F.lit(0).cast("long").alias(x) for x in extra))
    done, spliced, turn = [], [], 0
    while True:
        turn += 1
        leaves = alive.where("n_children = 0")
        done.append(leaves.select("node", *weights))
        sums = [F.sum(F.col(w) + F.col(x)).alias(f"add_{w}") for w, x in zip(weights, extra)]
        raked = leaves.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("gone"), *sums)
        left = F.col("n_children") - F.coalesce("gone", F.lit(0))
        coin = F.xxhash64("node", F.lit(turn)) % 2 == 0
        rest = keep(
            alive.where("n_children > 0").join(raked, "node", "left").select(
                "node", "parent", left.alias("n_children"), *((F.col(w) + F.coalesce(f"add_{w}", F.lit(0))).alias(w) for w in weights), *extra,
                ((left == 1) & F.col("parent").isNotNull() & coin).alias("chosen"),
            )
        )
        if rest.isEmpty():
            break
        chosen, others = rest.where("chosen"), rest.where("NOT chosen")
        above = chosen.select(F.col("node").alias("parent"), F.col("parent").alias("above"), *(F.col(c).alias(f"above{c}") for c in (*weights, *extra)))
        spliced.append(
            others.join(above, "parent").select(
                F.col("parent").alias("node"), F.col("node").alias("child"), *((F.col(f"above{w}") + F.col(x)).alias(w) for w, x in zip(weights, extra))
            )
        )
        moved = others.join(above, "parent", "left").select(
            "node", F.coalesce("above", "parent").alias("parent"), "n_children", *weights,
            *((F.col(x) + F.coalesce(F.col(f"above{w}") + F.col(f"above{x}"), F.lit(0))).alias(x) for w, x in zip(weights, extra)),
        )
        waiting = chosen.join(others.select(F.col("parent").alias("node")), "node", "left_anti")  # their child was chosen too
        alive = keep(moved.unionByName(waiting.select(columns)))
    totals = reduce(DataFrame.unionByName, done)
    for part in reversed(spliced):
        below = totals.select(F.col("node").alias("child"), *(F.col(w).alias(f"below_{w}") for w in weights))
        found = part.join(below, "child").select("node", *((F.col(w) + F.col(f"below_{w}")).alias(w) for w in weights))
        totals = totals.unionByName(keep(found))
    return totals
