"""Near-duplicate documents by similarity sketches, banding and exact verification.

1. Every text becomes its set of word shingles and a fast similarity sketch of it.  Texts with the same set form
   one class at once, so copies cost nothing further.
2. Classes that agree in all coordinates of a band are candidates.  They are not paired up: each is tied to
   one leader of the band's bucket, and what hangs together forms a loose group.
3. Inside a loose group all full sets are compared exactly, by counting common shingles through an inverted index.
   Groups larger than ``GROUP_SETS`` are cut into chunks and every two chunks meet in one task, so no
   task grows with a group and no link is lost.  A task returns a spanning forest of its links, not all pairs.
4. The connected components of those links are the groups of near duplicates.

With 25 bands of 5 coordinates, two texts of similarity 0.85 miss each other in all bands with a chance below
one in a million.  Defined results: a text without words is linked with nothing; rows with equal id and
text are one document; a missing id is never the one that names a component unless all are missing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcrumbs.llm.components import connected_components
from fleetcrumbs.llm.hashing import mix
from fleetcrumbs.llm.sketches import band_hashes, fast_sketches, shingle_sets
from fleetcrumbs.llm.texts import whole_text
from fleetcrumbs.session import staged

BANDS, BAND_ROWS = 25, 5
GROUP_SETS = 500
# Lists of documents up to this length (about 40 MB) are broadcast; longer ones are joined by a shuffle.
BROADCAST_ROWS = 1_000_000


def set_ids(shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A 128-bit hash of each set, as two numbers."""
    sums = [np.concatenate([[np.uint64(0)], np.cumsum(mix(shingles + np.uint64(salt)))]) for salt in (1, 2)]
    size = np.diff(starts).astype(np.uint64)
    return np.stack([mix(s[starts[1:]] - s[starts[:-1]] + size) for s in sums], axis=1)


def _signatures(width: int):
    @F.arrow_udf("struct<n:long,set:binary,bands:array<long>>")
    def signed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            parts = []
            for at in range(0, len(batch), 250):
                shingles, starts = shingle_sets(batch[at:at + 250], width)
                bands = band_hashes(fast_sketches(shingles, starts, BANDS * BAND_ROWS), BANDS)
                ids = set_ids(shingles, starts)
                parts.append(pa.StructArray.from_arrays([
                    pa.array(np.diff(starts), pa.int64()), pa.array([i.tobytes() for i in ids], pa.binary()),
                    pa.ListArray.from_arrays(np.arange(len(bands) + 1, dtype=np.int32) * BANDS,
                                             pa.array(bands.astype(np.int64).ravel()))], ["n", "set", "bands"]))
            yield pa.concat_arrays(parts) if parts else pa.array([], pa.struct(
                [("n", pa.int64()), ("set", pa.binary()), ("bands", pa.list_(pa.int64()))]))
    return signed


def similar_sets(shingles: np.ndarray, starts: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """A spanning forest of the pairs of sets whose intersection holds ``percent`` of their union."""
    sizes = np.diff(starts)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    order = np.argsort(shingles, kind="stable")
    _, inverse, held = np.unique(shingles, return_inverse=True, return_counts=True)
    begin, sharers = np.concatenate([[0], np.cumsum(held)]), owner[order]
    parent, forest = list(range(len(sizes))), []

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    for i in range(len(sizes)):
        mine = inverse[starts[i]:starts[i + 1]]
        mine = mine[held[mine] > 1]
        if not len(mine):
            continue
        length = held[mine]
        at = np.repeat(begin[mine] - np.concatenate([[0], np.cumsum(length)[:-1]]), length) + np.arange(length.sum())
        common = np.bincount(sharers[at], minlength=len(sizes))
        near = np.flatnonzero(100 * common >= percent * (sizes + sizes[i] - common))
        for j in near[near > i]:
            a, b = root(i), root(int(j))
            if a != b:
                parent[b] = a
                forest.append((i, int(j)))
    return forest


def _verified_links(sets: DataFrame, width: int, percent: int) -> DataFrame:
    """Links (``a``, ``b``) between the sets of one ``unit``; columns ``unit``, ``set`` and ``text``."""
    def links(unit: pa.Table) -> pa.Table:
        ids = unit["set"].to_pylist()
        shingles, starts = shingle_sets(unit["text"].combine_chunks(), width)
        found = similar_sets(shingles, starts, percent)
        return pa.table({"a": pa.array([ids[i] for i, _ in found], pa.binary()),
                         "b": pa.array([ids[j] for _, j in found], pa.binary())})
    return sets.groupBy("unit").applyInArrow(links, "a binary, b binary")


def _units(groups: DataFrame) -> DataFrame:
    """The tasks in which each set of a loose group meets the others (``set``, ``unit``).

    Small groups share a task.  A large group has a task for every two of its chunks.
    """
    total = groups.count()
    sizes = staged(groups.groupBy("root").count(), "groups")
    chunks = F.ceil(F.col("count") / GROUP_SETS).cast("int")
    dealt = groups.join(sizes, "root").withColumn("chunks", chunks) \
        .withColumn("chunk", F.pmod(F.xxhash64("set"), F.col("chunks")).cast("int"))
    packs = 1 + total // GROUP_SETS
    other = F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))
    pair = F.concat_ws("-", F.hex("root"), F.least("chunk", "other"), F.greatest("chunk", "other"))
    return dealt.withColumn("other", other).select("set", F.when(F.col("chunks") > 1, pair).otherwise(
        F.pmod(F.xxhash64("root"), F.lit(packs)).cast("string")).alias("unit"))


def near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", width: int = 5,
                    percent: int = 80) -> DataFrame:
    """One row per document: id, ``text_hash``, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked if the intersection of their sets of ``width``-word shingles holds ``percent`` of the union.
    ``component_id`` is the smallest id a document is connected with, and that document is kept.
    """
    plain = docs.select(docs[id].alias("id"), whole_text(docs[text]).alias("text")) \
        .withColumn("text_hash", F.xxhash64("text"))
    signed = staged(plain.select("id", "text_hash", _signatures(width)("text").alias("s"))
                    .select("id", "text_hash", "s.*"), "signatures")
    classes = signed.where("n > 0").groupBy("set").agg(
        F.min_by(F.struct("id", "text_hash"), F.struct(F.col("id").isNull(), "id")).alias("first"),
        F.any_value("bands").alias("bands"))
    classes = staged(classes, "classes")
    members = classes.select("set", F.posexplode("bands").alias("band", "hash"))
    buckets = staged(members.groupBy("band", "hash").agg(F.min("set").alias("leader"), F.count("*").alias("n"))
                     .where("n > 1").drop("n"), "buckets")
    tied = members.join(buckets, ["band", "hash"]).select(F.col("set").alias("a"), F.col("leader").alias("b"))
    groups = staged(connected_components(tied).withColumnRenamed("node", "set"), "loose-groups")

    candidates = staged(groups.join(classes.select("set", "first.*"), "set").select("set", "id", "text_hash"), "candidates")
    texts = plain.join(_sized(candidates), plain["id"].eqNullSafe(candidates["id"])
                       & (plain["text_hash"] == candidates["text_hash"])).select("set", "text")
    links = _verified_links(texts.join(_sized(_units(groups)), "set"), width, percent)
    found = connected_components(links).withColumnRenamed("node", "set")
    in_group = classes.select("set", "first.id").join(found, "set", "left") \
        .withColumn("root", F.coalesce("root", "set"))
    names = staged(in_group.groupBy("root").agg(F.min("id").alias("component_id")), "components")
    named = staged(in_group.join(names, "root").select("set", "component_id"), "components")
    component = F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id"))
    return signed.drop("bands").join(named, "set", "left").select(
        F.col("id").alias(id), "text_hash", F.col("n").alias("n_shingles"), component.alias("component_id"),
        F.col("id").eqNullSafe(component).alias("kept"))


def _sized(rows: DataFrame) -> DataFrame:
    """Hint a broadcast if the table is short enough to fit every machine."""
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def keep_one_of_each(docs: DataFrame, id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """The documents without those that have a near duplicate of smaller id; all columns unchanged."""
    dropped = staged(near_duplicates(docs, id, text, **options).where("not kept")
                     .select(F.col(id).alias("dropped_id"), "text_hash").distinct(), "near-copies")
    rows = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"))
    same = F.col("row")[id].eqNullSafe(F.col("dropped_id")) \
        & (F.xxhash64(whole_text(F.col("row")[text])) == F.col("text_hash"))
    return rows.join(_sized(dropped), same, "left_anti").select("row.*")
