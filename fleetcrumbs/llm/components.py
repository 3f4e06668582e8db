"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcrumbs.session import staged


def _rooted(neighbours: DataFrame) -> DataFrame:
    """Each edge (``a``, ``b``) with ``root``, the least of ``a`` and all its neighbours.

    The roots are written first, so that a join can split a node with very many edges.
    """
    roots = staged(neighbours.groupBy("a").agg(F.min("b").alias("least")), "roots")
    return neighbours.join(roots, "a").withColumn("root", F.least("a", "least"))


def connected_components(edges: DataFrame) -> DataFrame:
    """The ``root`` of every ``node``: the least node it is connected with.  Edges are pairs ``a``, ``b``.

    Each round links a node's larger neighbours, then its smaller ones, to the least among them.  The
    number of rounds grows with the logarithm of the graph's size.
    """
    edges = staged(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "edges")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")) \
                .union(edges.select("b", "b").distinct())
        before = state
        both = edges.union(edges.select("b", "a"))
        larger = staged(_rooted(both).where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
                        .distinct(), "edges")
        smaller = _rooted(larger)
        edges = staged(smaller.select(F.explode(F.array("a", "b")).alias("a"), F.col("root").alias("b"))
                       .where("a != b").distinct(), "edges")
