"""Sums over every subtree of a forest, by parallel tree contraction.

A walk up the levels would take as many rounds as the tree is deep.  Here each round *rakes* all leaves, adding
their sums to their parents, and *compresses* unary chains: a node with one child steps out, and the child hangs on
its parent instead, owing it what the node held.  Of neighbours in a chain only that with the least hash steps out, so
about a third do at once.  The rounds grow with the logarithm of the number of nodes, however deep or
broad the forest is.  Afterwards the nodes that stepped out return in reverse order: the sum of each is its own part
plus that of the child that replaced it.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcrumbs.session import staged


def subtree_sums(nodes: DataFrame, values: Sequence[str]) -> DataFrame:
    """Every ``node`` with ``values`` summed over its subtree, itself included.

    ``nodes`` has ``node`` (unique), ``parent`` (null at a root), ``n_children`` and the numeric ``values``.
    """
    own, due, gap = ([f"{part}_{v}" for v in values] for part in ("own", "due", "gap"))
    forest = nodes.select("node", "parent", "n_children", *[F.col(v).alias(o) for v, o in zip(values, own)],
                          *[F.lit(0).cast("long").alias(d) for d in due])
    summed, stepped_out = [], []
    while True:
        forest = staged(forest, "forest")
        if forest.isEmpty():
            break
        summed.append(forest.where("n_children = 0").select("node", *[F.col(o).alias(v) for v, o in zip(values, own)]))
        if stepped_out:
            stepped_out[-1] = forest.where("replaced IS NOT NULL").select("replaced", "node", *gap)
        forest = _contracted(forest, own, due, gap, salt=len(summed))
        stepped_out.append(None)

    known = [summed.pop()] if summed else [nodes.select("node", *values)]
    for leaves, returning in zip(reversed(summed), reversed(stepped_out[:-1])):
        sums = reduce(DataFrame.unionByName, known)
        back = returning.join(sums, "node").select(
            F.col("replaced").alias("node"), *[(F.col(v) + F.col(g)).alias(v) for v, g in zip(values, gap)])
        known += [staged(back, "sums"), leaves]
    return reduce(DataFrame.unionByName, known)


def _contracted(forest: DataFrame, own: list[str], due: list[str], gap: list[str], salt: int) -> DataFrame:
    """The forest after one rake and one compress.

    ``replaced`` names the node that stepped out above a row, if one did, and ``gap`` what its sum has beyond the row's.
    """
    leaf = F.col("n_children") == 0
    below = forest.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(
        F.count_if(leaf).alias("raked"), F.max(F.when(~leaf, F.col("node"))).alias("only_child"),
        *[F.sum(F.when(leaf, F.col(o) + F.col(d))).alias(f"raked_{o}") for o, d in zip(own, due)])
    raked = forest.where(~leaf).join(below, "node").select(
        "node", "parent", (F.col("n_children") - F.col("raked")).alias("n_children"), "only_child",
        *[(F.col(o) + F.coalesce(f"raked_{o}", F.lit(0))).alias(o) for o in own], *due)

    def rank(node: str):
        return F.xxhash64(F.col(node), F.lit(salt))

    steps_out = F.coalesce((F.col("n_children") == 1) & F.col("parent").isNotNull()
                           & (rank("node") < rank("parent")) & (rank("node") < rank("only_child")), F.lit(False))
    out = raked.where(steps_out).select(
        F.col("node").alias("replaced"), F.col("parent").alias("new_parent"),
        *[F.col(o).alias(f"out_{o}") for o in own], *[F.col(d).alias(f"out_{d}") for d in due])
    kept = raked.where(~steps_out).join(out, F.col("parent") == F.col("replaced"), "left")
    held = [F.col(d) + F.coalesce(f"out_{o}", F.lit(0)) for o, d in zip(own, due)]
    return kept.select(
        "node", F.coalesce("new_parent", "parent").alias("parent"), "n_children", *own,
        *[(h + F.coalesce(f"out_{d}", F.lit(0))).alias(d) for h, d in zip(held, due)],
        "replaced", *[h.alias(g) for h, g in zip(held, gap)])
