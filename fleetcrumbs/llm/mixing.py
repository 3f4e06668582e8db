"""Mixing sources to target weights with a multivariate-hypergeometric splitting tree.

The documents of a source are hashed into up to 1,024 blocks.  A source's target, in words,
becomes an exact quota of block draws: whole passes over the source, then further blocks
in random order while they fit, and one more or another if that comes nearer.  A splitting tree deals the quotas out to the output shards:
each node hands its left half a multivariate-hypergeometric draw of the node's blocks, so every
shard holds a random sample of the whole mix and the quotas stay exact.  Shards then take
disjoint runs of each source's permuted draws and shuffle their documents locally.

Documents are taken whole, at most ``max_repeats`` times.  Only one row per source reaches the
Spark driver.  Defined results: a missing text has no words; a missing source is a source of its own,
sorted last; an empty table gives an empty mix; equal inputs and seed give the same mix.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetcrumbs.llm.texts import word_count
from fleetcrumbs.session import staged

BLOCKS = 1024
# Above this many blocks (about 10 MB) the block table is joined by a shuffle, not broadcast.
BROADCAST_BLOCKS = 200_000


def fill_targets(sizes: Sequence[int], weights: Sequence[float], max_repeats: float = 3.0) -> list[float]:
    """Share the sum of ``sizes`` by weight; what a source can't take is shared again by weight.

    >>> fill_targets([10, 100, 10], [5, 2, 1])
    [30.0, 60.0, 30.0]
    """
    targets, left, open_ = [0.0] * len(sizes), float(sum(sizes)), set(range(len(sizes)))
    while open_:
        share = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if share * weights[i] > max_repeats * sizes[i]}
        for i in full or open_:
            targets[i] = max_repeats * sizes[i] if full else share * weights[i]
        left -= sum(targets[i] for i in full)
        open_ = open_ - full if full else set()
    return targets


def split_quotas(quotas: Sequence[int], shards: int, seed: int = 0) -> np.ndarray:
    """Deal block quotas out to shards, ``[shard, source]``, by a hypergeometric splitting tree."""
    rng, dealt = np.random.default_rng(seed), np.zeros((shards, len(quotas)), dtype=np.int64)

    def split(counts: np.ndarray, first: int, width: int) -> None:
        if width == 1 or not len(counts):
            dealt[first] = counts
            return
        left = width // 2
        taken = rng.multivariate_hypergeometric(counts, int(counts.sum()) * left // width)
        split(taken, first, left)
        split(counts - taken, first + left, width - left)

    split(np.asarray(quotas, dtype=np.int64), 0, shards)
    return dealt


def _hashed(seed: int, *columns: Column) -> Column:
    return F.xxhash64(F.lit(seed), *columns)


def _permuted_blocks(blocks: DataFrame, plan: DataFrame, seed: int) -> DataFrame:
    """Per source its blocks in random order, and those of the last, partial pass.

    Blocks of the partial pass are accepted in that order while they fit in the words left.
    Then one rejected block is added, or exchanged for an accepted one, if that comes nearer to the
    target, which matters for sources of a few dozen documents and decides on those of one.
    """
    block = "struct<order:bigint,block:int,words:bigint>"
    nothing, none = F.array().cast(f"array<{block}>"), F.lit(None).cast(block)
    ordered = blocks.groupBy("source").agg(F.sort_array(F.collect_list(F.struct(
        _hashed(seed, F.col("source"), F.col("block")).alias("order"), "block", "words"))).alias("blocks"))
    fitted = ordered.join(plan, ordered["source"].eqNullSafe(plan["name"])).withColumn("fit", F.aggregate(
        "blocks", F.struct(F.col("partial").alias("left"), nothing.alias("taken")),
        lambda acc, b: F.when(b["words"] <= acc["left"], F.struct(
            (acc["left"] - b["words"]).alias("left"), F.array_append(acc["taken"], b).alias("taken"))).otherwise(acc)))
    fitted = fitted.select("source", "position", "passes", "blocks", "fit.*") \
        .withColumn("rejected", F.array_except("blocks", "taken"))
    swapped = fitted.withColumn("swap", F.array_min(F.flatten(F.transform("rejected", lambda new: F.transform(
        F.array_append("taken", none), lambda old: F.struct(
            F.abs(F.col("left") - new["words"] + F.coalesce(old["words"], F.lit(0))).alias("miss"),
            old.alias("old"), new.alias("new")))))))
    better = F.col("swap.miss") < F.col("left")
    extra = F.when(better, F.array_append(
        F.filter("taken", lambda b: ~b.eqNullSafe(F.col("swap.old"))), F.col("swap.new"))) \
        .otherwise(F.col("taken"))
    return swapped.select("source", "position", "passes", F.col("blocks.block").alias("all_blocks"),
                          extra["block"].alias("extra_blocks"))


def mixture(docs: DataFrame, weight_of: Callable[[int], float], id: str = "doc_id", text: str = "text",
            source: str = "source", shards: int = 64, max_repeats: int = 3, seed: int = 17) -> DataFrame:
    """The documents as ``row`` with ``size``, ``source_size``, ``target`` and ``shards``.

    ``shards`` lists the output shards that take the document, one entry per time it is taken.
    ``weight_of`` gives the weight of the n-th source in code-point order.
    """
    sized = docs.select(
        F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"), docs[source].alias("source"),
        word_count(docs[text]).alias("size"),
        F.pmod(_hashed(seed, docs[id], docs[text]), F.lit(BLOCKS)).cast("int").alias("block"))
    spark = docs.sparkSession
    blocks = staged(sized.groupBy("source", "block").agg(F.sum("size").alias("words")), "blocks")
    totals = blocks.groupBy("source").agg(F.sum("words").alias("words"), F.count("*").alias("blocks")) \
        .orderBy(F.col("source").asc_nulls_last()).collect()
    sizes = [r.words for r in totals]
    targets = fill_targets(sizes, [weight_of(i) for i in range(len(sizes))], max_repeats)
    passes = [int(t // s) if s else 0 for t, s in zip(targets, sizes)]
    plan = spark.createDataFrame(
        [(r.source, i, passes[i], float(targets[i] - passes[i] * sizes[i])) for i, r in enumerate(totals)],
        "name string, position int, passes int, partial double")
    drawn = staged(_permuted_blocks(blocks, plan, seed), "draws")
    extra = dict(drawn.select("position", F.size("extra_blocks")).collect())
    quotas = [passes[i] * r.blocks + extra[i] for i, r in enumerate(totals)]
    ends = np.cumsum(split_quotas(quotas, shards, seed), axis=0)
    dealt = spark.createDataFrame(
        [(i, sizes[i], float(targets[i]), ends[:, i].tolist()) for i in range(len(totals))],
        "position int, source_size long, target double, ends array<long>")

    # Draw n of a source goes to the first shard whose run of draws ends after n.
    draws = F.concat(F.flatten(F.transform(F.sequence(F.lit(1), F.greatest("passes", F.lit(1))), lambda p: F.when(
        p <= F.col("passes"), F.col("all_blocks")).otherwise(F.array().cast("array<int>")))), F.col("extra_blocks"))
    taken = drawn.select("position", F.posexplode(draws).alias("draw", "block")).join(dealt, "position").select(
        "position", "block", F.size(F.filter("ends", lambda e: e <= F.col("draw"))).alias("shard"))
    taken = taken.groupBy("position", "block").agg(F.sort_array(F.collect_list("shard")).alias("shards"))
    every = drawn.select("position", "source", F.explode("all_blocks").alias("block")) \
        .join(taken, ["position", "block"], "left").join(dealt.drop("ends"), "position") \
        .select(F.col("source").alias("of"), F.col("block").alias("in"), "source_size", "target",
                F.coalesce("shards", F.array().cast("array<int>")).alias("shards"))
    if sum(r.blocks for r in totals) <= BROADCAST_BLOCKS:
        every = F.broadcast(every)
    return sized.join(every, (F.col("block") == F.col("in")) & F.col("source").eqNullSafe(F.col("of"))) \
        .select("row", "size", "source_size", "target", "shards")


def mix(docs: DataFrame, weight_of: Callable[[int], float], id: str = "doc_id", seed: int = 17,
        shards: int = 64, **options) -> DataFrame:
    """The mixed corpus with the columns of ``docs``: a document appears as often as it was taken.

    Rows arrive grouped by output shard, in a random order within it.
    """
    taken = mixture(docs, weight_of, id=id, seed=seed, shards=shards, **options) \
        .select("row", F.explode("shards").alias("shard"))
    order = _hashed(seed + 1, F.col("row")[id], F.col("shard"))
    return taken.repartition(shards, "shard").sortWithinPartitions("shard", order).select("row.*")
