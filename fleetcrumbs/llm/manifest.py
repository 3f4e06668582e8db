"""A Merkle manifest of a dataset: one root hash for all rows, and for every row a proof that it belongs.

Every row is a leaf, the hash of its values.  The leaves of a group (say, a language) form a tree in the order of
their ids, and the groups' roots form one more tree.  A *slot pivot* builds it: conditional aggregates spread
the children of a parent over one column per slot.  The columns side by side give the parent's hash; without the
own slot they are the siblings that a proof needs.  One pivot spans several levels of a narrow tree, so
ten billion rows take twelve joins, each over an eighth of the rows of the one before.

Defined results: a missing value is written as ``-`` and so differs from an empty text; a missing group is a group
of its own, before all others; rows without an id come first in theirs; repeated rows are leaves of their own.
An empty table has no root and gives no rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetcrumbs.operators.ordered import in_ranges, with_row_number
from fleetcrumbs.session import staged

# Children that one pivot spreads over columns: as many levels as fit, at least one.
SLOTS = 8


def leaf_digest(values: Sequence[Column]) -> Column:
    """The hash of a row: each value as its length in UTF-8 bytes, a colon and the value, or ``-`` if missing."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and the siblings on its way up lead to."""
    return F.aggregate(proof, leaf, lambda below, run: F.sha2(F.concat(run["before"], below, run["after"]), 256))


def siblings(proof: Column) -> Column:
    """The hashes of a proof side by side, from the leaf's siblings to those below the root."""
    return F.array_join(F.transform(proof, lambda run: F.concat(run["before"], run["after"])), "")


def _levels(fanout: int) -> int:
    levels = 1
    while fanout ** (levels + 1) <= SLOTS:
        levels += 1
    return levels


def _joined(columns: Sequence[str]) -> str:
    return f"concat_ws('', {', '.join(columns)})" if columns else "''"


def _pivot(nodes: DataFrame, fanout: int) -> DataFrame:
    """One row per block of nodes: ``slots`` (each child with its siblings, level by level) and the block's ``digest``.

    Blocks keep ``tree`` and ``position``; ``size`` counts the tree's nodes on this level, then on the next.
    The expressions are SQL text, which Spark takes in much faster than as many column objects.
    """
    levels = _levels(fanout)
    width = fanout ** levels
    blocks = nodes.groupBy("tree", "size", F.floor(F.col("position") / width).alias("position")).agg(
        *[F.expr(f"max(CASE WHEN position % {width} = {i} THEN struct(digest, row) END) AS slot{i}") for i in range(width)])
    # A small tree ends below the top of the block.
    height = " + ".join(f"int(size > {fanout ** level})" for level in range(levels))
    blocks = blocks.selectExpr("*", f"{height} AS height", *[f"slot{i}.digest AS h0_{i}" for i in range(width)])
    for level in range(levels):
        runs = [[f"h{level}_{i + j}" for j in range(fanout)] for i in range(0, width // fanout ** level, fanout)]
        blocks = blocks.selectExpr("*", *[f"CASE WHEN {run[0]} IS NOT NULL THEN sha2({_joined(run)}, 256) END "
                                          f"AS h{level + 1}_{i}" for i, run in enumerate(runs)])

    def siblings_of(slot: int, level: int) -> str:
        """The hashes before and after a slot's ancestor among the children of one parent."""
        own = slot // fanout ** level
        first = own - own % fanout
        before, after = range(first, own), range(own + 1, first + fanout)
        return (f"struct({_joined([f'h{level}_{i}' for i in before])} AS before, "
                f"{_joined([f'h{level}_{i}' for i in after])} AS after)")

    slots = ", ".join(
        f"CASE WHEN slot{i} IS NOT NULL THEN struct({i} AS slot, slot{i}.digest AS digest, slot{i}.row AS row, "
        f"slice(array({', '.join(siblings_of(i, level) for level in range(levels))}), 1, height) AS proof) END"
        for i in range(width))
    tops = ", ".join(f"h{level}_0" for level in range(levels + 1))
    return blocks.selectExpr("tree", "position", f"ceil(size / {width}) AS size", f"array_compact(array({slots})) AS slots",
                             f"element_at(array({tops}), height + 1) AS digest")


def _climb(nodes: DataFrame, fanout: int) -> list[DataFrame]:
    """The blocks of every level, from the leaves up, until each tree has one node left."""
    blocks = []
    while True:
        blocks.append(staged(_pivot(nodes, fanout), "blocks"))
        if blocks[-1].where("size > 1").isEmpty():
            return blocks
        nodes = blocks[-1].select("tree", "size", "position", "digest", F.lit(0).alias("row"))


def _descend(blocks: list[DataFrame], tops: DataFrame, fanout: int) -> DataFrame:
    """Every leaf's ``row`` and ``digest``, with its ``proof`` put before that of its tree in ``tops``."""
    width = fanout ** _levels(fanout)
    for level in reversed(blocks):
        below = (level.select("tree", "position", "slots").join(tops, ["tree", "position"])
                 .withColumn("child", F.explode("slots")))
        tops = below.select("tree", (F.col("position") * width + F.col("child.slot")).alias("position"),
                            "subroot", "root", F.concat("child.proof", "proof").alias("proof"),
                            F.col("child.row").alias("row"), F.col("child.digest").alias("digest"))
        if level is not blocks[0]:
            tops = tops.drop("row", "digest")
    return tops


def _numbered(leaves: DataFrame, order: list[str]) -> DataFrame:
    """Nodes with their ``position`` in their ``tree`` and its ``size``."""
    ranged = in_ranges(leaves, ["tree", *order])
    placed = with_row_number(ranged, group=["tree"], piece=["range_no"], order=order, out="position", start=0)
    return placed.join(ranged.groupBy("tree").agg(F.count("*").alias("size")), "tree")


def merkle_manifest(docs: DataFrame, columns: Sequence[str], group: str | None = "lang", id: str = "doc_id",
                    fanout: int = 2, keep: Sequence[str] = ()) -> DataFrame:
    """One row per input row: the columns ``keep``, then ``leaf``, ``subroot``, ``root`` and ``proof``.

    ``columns`` are hashed, in this order.  A parent has ``fanout`` children, the last of a level perhaps fewer.
    ``proof`` holds, for every level from the leaf to the root, the hashes ``before`` and ``after`` the own
    one; :func:`folded` leads from a leaf and its proof to the root.
    """
    tree = F.coalesce(F.concat(F.lit("+"), docs[f"`{group}`"].cast("string")), F.lit("")) if group else F.lit("")
    leaves = staged(docs.select(
        tree.alias("tree"), docs[f"`{id}`"].alias("id"), leaf_digest([docs[f"`{c}`"] for c in columns]).alias("digest"),
        F.struct(F.lit(0).alias("_"), *[docs[f"`{c}`"].alias(f"k{i}") for i, c in enumerate(keep)]).alias("row")), "leaves")
    blocks = _climb(_numbered(leaves, ["id", "digest"]), fanout)
    subroots = blocks[-1].select(F.lit("").alias("tree"), F.col("tree").alias("id"), "digest",
                                 F.struct(F.col("tree").alias("of"), F.col("digest").alias("subroot")).alias("row"))
    groups = _climb(_numbered(subroots, ["id"]), fanout)
    root = groups[-1].select("tree", "position", F.lit("").alias("subroot"), F.col("digest").alias("root"),
                             F.array().cast("array<struct<before:string,after:string>>").alias("proof"))
    tops = _descend(groups, root, fanout).select(F.col("row.of").alias("tree"), F.lit(0).cast("long").alias("position"),
                                                 F.col("row.subroot").alias("subroot"), "root", "proof")
    return _descend(blocks, tops, fanout).select(
        *[F.col(f"row.k{i}").alias(c) for i, c in enumerate(keep)], F.col("digest").alias("leaf"), "subroot", "root", "proof")
