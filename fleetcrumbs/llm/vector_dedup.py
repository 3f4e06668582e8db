"""Near duplicates among embeddings: pairs of vectors whose cosine reaches a threshold, joined to groups.

**Finding.**  Each pass sorts all vectors by a signature, the signs of random projections one after
another, and compares every vector with the next ``window`` in that order.  Close vectors agree in most signs, so they are
neighbours in some pass; there are as many passes as a pair at the threshold needs to be found with
probability ``recall``, which grows with the logarithm of the number of vectors.  Cosines are checked in double
precision, and the pairs of all passes are united to groups.

**Counting.**  A group may hold a third of all vectors, so its pairs are not listed.  If the angles of two vectors to
the group's centre add up to no more than the threshold's angle, the two are linked, whatever lies between them: that
settles every vector of a dense group at once.  Only vectors that this leaves open are compared with their whole
group, in blocks that return counts.

Defined results: a vector that is missing, empty, zero or holds a missing or non-finite number has no links, nor has
one without an id; equal vectors are compared once and linked with each other; vectors of different lengths are never
linked; rows that repeat an id count like any others.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetcrumbs.llm.components import connected_components
from fleetcrumbs.operators.ordered import in_ranges, with_row_number
from fleetcrumbs.session import staged

BLOCK = 2048  # vectors whose windows one task compares at once
CENTRE_OF = 64  # about so many vectors of a group give its centre; any centre gives the same counts
_ROUNDING = 1e-6  # radians
_NODE = "struct<id:bigint,hash:bigint>"


def passes_needed(vectors: int, least: float, window: int, recall: float) -> int:
    """How many sorted passes find a pair of cosine ``least`` with probability ``recall``."""
    agree = 1 - math.acos(least) / math.pi
    found = agree ** max(0.0, math.log2(max(vectors, 1) / window))
    return max(1, math.ceil(math.log(1 - recall) / math.log1p(-found))) if found < 1 else 1


def _unit(vectors: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """The vectors of a column, all of one length, scaled to length 1."""
    rows = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    numbers = rows.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(rows), -1)
    numbers = numbers / np.abs(numbers).max(axis=1, keepdims=True)
    return numbers / np.linalg.norm(numbers, axis=1, keepdims=True)


def _signatures(passes: int):
    def sign(batches):
        planes = {}
        for batch in batches:
            lengths = batch["length"].to_numpy()
            for length in np.unique(lengths):
                rows = batch.filter(pa.array(lengths == length))
                if length not in planes:
                    planes[length] = np.random.default_rng(int(length)).standard_normal((passes, int(length), 64))
                unit = _unit(rows["vector"])
                for number, plane in enumerate(planes[length]):
                    signs = np.packbits(unit @ plane > 0, axis=1).view(">i8").ravel().astype(np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [rows["node"], rows["length"], pa.array(np.full(len(rows), number, np.int32)), pa.array(signs)],
                        ["node", "length", "pass", "signature"])
    return sign


def _linked_in_window(least: float, window: int):
    """The vectors of a block that are linked with a neighbour, each with the first of its group in the block."""
    def compare(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("place")
        unit, place = _unit(rows["vector"]), rows["place"].to_numpy()
        near = np.abs(place[:, None] - place[None, :]) <= window
        linked = near & (unit @ unit.T >= least)
        np.fill_diagonal(linked, True)
        group = np.arange(len(place))
        while True:  # every vector takes the first group among its neighbours
            first = np.where(linked, group[None, :], len(place)).min(axis=1)
            first = first[first]
            if (first == group).all():
                break
            group = first
        members = np.flatnonzero(group != np.arange(len(place)))
        node = rows["node"].combine_chunks()
        return pa.table({"a": node.take(pa.array(members)), "b": node.take(pa.array(group[members]))})
    return compare


def _pairs(vectors: DataFrame, least: float, window: int, recall: float) -> DataFrame:
    """Links ``a``, ``b`` that join the same vectors as all pairs found."""
    passes = passes_needed(vectors.count(), least, window, recall)
    signed = staged(vectors.select("node", "length", "vector").mapInArrow(
        _signatures(passes), f"node {_NODE}, length int, pass int, signature long"), "signatures")
    scan = ["length", "pass"]
    ranged = in_ranges(signed, [*scan, "signature", "node"])
    placed = with_row_number(ranged, group=scan, piece=["range_no"], order=["signature", "node"], out="place", start=0)
    block = F.floor(F.col("place") / BLOCK)
    # The first vectors of a block are also compared with the last of the block before.
    blocks = F.when((F.col("place") % BLOCK < window) & (block > 0), F.array(block, block - 1)).otherwise(F.array(block))
    spread = placed.select("node", *scan, "place", F.explode(blocks).alias("block"))
    return (spread.join(vectors.select("node", "vector"), "node").groupBy(*scan, "block")
            .applyInArrow(_linked_in_window(least, window), f"a {_NODE}, b {_NODE}"))


def _dot(one: str, other: str) -> Column:
    return F.aggregate(F.zip_with(one, other, lambda x, y: x.cast("double") * y), F.lit(0.0), lambda total, x: total + x)


def _angle(one: str, other: str) -> Column:
    """The angle between two vectors, NaN if a length has no finite square: NaN settles nothing."""
    cosine = _dot(one, other) / F.sqrt(_dot(one, one)) / F.nullif(F.sqrt(_dot(other, other)), F.lit(0.0))
    return F.acos(cosine * (1 - 1e-13))  # rounding must not lift it above 1


def _linked_counts(least: float):
    """How many vectors each open vector of a block is linked with, itself included."""
    def count(rows: pa.Table) -> pa.Table:
        unit, is_open = _unit(rows["vector"]), rows["open"].to_numpy()
        copies = np.where(is_open, 0, rows["copies"].to_numpy())
        links = (unit[is_open] @ unit[~is_open].T >= least) @ copies[~is_open]
        return pa.table({"node": rows["node"].combine_chunks().filter(pa.array(is_open)), "links": links.astype(np.int64)})
    return count


def _links(members: DataFrame, least: float) -> DataFrame:
    """The number of other vectors that each ``node`` of a group is linked with."""
    sizes = members.groupBy("root").agg(F.count("*").alias("size"), F.sum("copies").alias("total"))
    sized = staged(members.join(sizes, "root"), "groups")
    chosen = (F.pmod(F.xxhash64("node"), F.col("size")) < CENTRE_OF) | (F.col("node") == F.col("root"))
    centres = sized.where(chosen).groupBy("root").agg(F.collect_list(F.col("vector").cast("array<double>")).alias("v")).select(
        "root", F.aggregate(F.slice("v", 2, F.greatest(F.size("v") - 1, F.lit(0))), F.col("v")[0],
                            lambda total, v: F.zip_with(total, v, lambda x, y: x + y)).alias("centre"))
    angle = F.coalesce(_angle("vector", "centre"), F.lit(float("nan")))
    angled = staged(sized.join(centres, "root").withColumn("angle", angle).drop("centre"), "angles")
    widest = angled.groupBy("root").agg(F.max("angle").alias("widest"))
    settled = F.col("angle") + F.col("widest") <= math.acos(least) - _ROUNDING
    judged = angled.join(widest, "root").withColumn("settled", settled)
    certain = judged.where("settled").select("node", (F.col("total") - 1).alias("n_links"))

    unsettled = staged(judged.where("NOT settled"), "open-vectors")
    opened = unsettled.groupBy("root").agg(F.count("*").alias("n_open"))
    side = {"others": F.ceil(F.col("size") / BLOCK).cast("int"), "opened": F.ceil(F.col("n_open") / BLOCK).cast("int")}

    def dealt(rows: DataFrame, own: str, other: str, is_open: bool) -> DataFrame:
        """Rows dealt to blocks of their own side, each repeated for every block of the other side."""
        return rows.select("root", "node", "vector", "copies", F.lit(is_open).alias("open"),
                           F.pmod(F.xxhash64("node"), side[own]).cast("int").alias(own),
                           F.explode(F.sequence(F.lit(0), side[other] - 1)).alias(other))

    compared = dealt(unsettled.join(opened, "root"), "opened", "others", True).unionByName(
        dealt(angled.join(opened, "root"), "others", "opened", False))
    counted = compared.groupBy("root", "opened", "others").applyInArrow(_linked_counts(least), f"node {_NODE}, links long")
    return certain.unionByName(counted.groupBy("node").agg((F.sum("links") - 1).alias("n_links")))


def _usable(vector: Column) -> Column:
    """Whether a vector has a direction."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def near_vectors(vectors: DataFrame, id: str = "vec_id", vector: str = "embedding", least: float = 0.95,
                 window: int = 512, recall: float = 0.99) -> DataFrame:
    """One row per input row: its id, ``n_links`` (other vectors of cosine ``least`` or more in its group),
    ``component_id`` (the least id of its group) and ``kept`` (whether that is its own).
    """
    rows = vectors.select(vectors[f"`{id}`"].alias("id"), vectors[f"`{vector}`"].alias("vector"))
    usable = _usable(F.col("vector")) & F.col("id").isNotNull()
    distinct = staged(rows.where(usable).groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
                      .select(F.struct("id", F.xxhash64("vector").alias("hash")).alias("node"), "vector",
                              F.size("vector").alias("length"), "copies"), "vectors")
    groups = staged(connected_components(_pairs(distinct, least, window, recall)), "vector-groups")
    members = distinct.join(groups, "node").select("root", "node", "vector", "copies")
    grouped = groups.join(_links(members, least), "node")
    found = distinct.join(grouped, "node", "left").select(
        "vector", F.coalesce("n_links", F.col("copies") - 1).alias("n_links"),
        F.coalesce("root.id", "node.id").alias("component_id"))
    alone = rows.where(~usable).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return rows.where(usable).join(found, "vector").select("id", "n_links", "component_id").unionByName(alone).select(
        F.col("id").alias(id), "n_links", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
