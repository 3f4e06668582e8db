"""Shards of near-equal bytes by histogram sort.

Every document gets a 63-bit sort key: 23 bits of its text's hash, so that equal texts
lie together, then 40 bits of its id's hash, so that even a text with very many copies
can be cut.  Boundaries between shards are found by counting exact bytes below candidate
keys over all partitions.  Each round looks only into the key ranges that still hold an
unsettled boundary and cuts those 4,096 times finer.  Once every boundary is within
tolerance, the documents are exchanged once.

Defined results: a missing text counts as empty; an empty table gives no rows; ``slot``
numbers the documents of a shard from 0 without gaps.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from fleetcrumbs.llm.texts import whole_text
from fleetcrumbs.session import staged

KEY_BITS, ROUND_BITS = 63, 12
# Documents numbered together in one task.
ROWS_PER_CELL = 50_000


def sort_key(id: Column, text: Column) -> Column:
    """The key documents are sorted by: equal texts together, then spread by id."""
    by_text = F.shiftrightunsigned(F.xxhash64(whole_text(text)), 41)
    by_id = F.shiftrightunsigned(F.xxhash64(id, F.lit("shard")), 24)
    return F.shiftleft(by_text, 40) + by_id


def find_boundaries(sizes: DataFrame, shards: int, tolerance: float) -> list[int]:
    """The ``shards - 1`` keys at which to cut (columns ``key`` and ``size``) for equal sums of size.

    A boundary is settled when the bytes below it miss its target by at most ``tolerance``
    of a shard.  A round returns 4,096 counts per open range, at most one range per boundary.
    """
    total = None
    open_ranges = {0: (0, list(range(1, shards)))}  # prefix: (bytes below it, boundaries inside it)
    found: dict[int, int] = {}
    for bits in range(ROUND_BITS, KEY_BITS, ROUND_BITS):
        rest = KEY_BITS - bits
        inside = sizes
        if total is not None:
            inside = sizes.where(F.shiftright("key", rest + ROUND_BITS).isin(list(open_ranges)))
        counted = inside.groupBy(F.shiftright("key", rest).alias("prefix")).agg(F.sum("size").alias("size"))
        counts = sorted((r.prefix, r.size) for r in counted.collect())
        if total is None:
            total = sum(size for _, size in counts)
        last, next_ranges = rest < ROUND_BITS, {}
        for parent, (below, wanted) in open_ranges.items():
            cells = [c for c in counts if c[0] >> ROUND_BITS == parent]
            if not cells:
                found.update(dict.fromkeys(wanted, 0))
                continue
            edges = [below, *accumulate((size for _, size in cells), initial=below)][1:]
            for i in wanted:
                target = total * i / shards
                at = min(max(bisect_right(edges, target) - 1, 0), len(cells) - 1)
                left, right = target - edges[at], edges[at + 1] - target
                if last or min(left, right) <= tolerance * total / shards:
                    found[i] = (cells[at][0] + (right < left)) << rest
                else:
                    next_ranges.setdefault(cells[at][0], (edges[at], []))[1].append(i)
        open_ranges = next_ranges
        if not open_ranges:
            break
    return [found[i] for i in range(1, shards)]


def balanced_shards(docs: DataFrame, shards: int, id: str = "doc_id", text: str = "text",
                    overhead: int = 16, tolerance: float = 0.005) -> DataFrame:
    """One row per document: id, ``size`` (UTF-8 bytes plus ``overhead``), ``text_crc32``, ``shard`` and ``slot``."""
    content = whole_text(docs[text])
    sized = staged(docs.select(
        docs[id].alias("id"), (F.octet_length(content) + F.lit(overhead)).cast("long").alias("size"),
        F.crc32(content.cast("binary")).alias("text_crc32"), sort_key(docs[id], docs[text]).alias("key")), "shard-keys")
    cuts = find_boundaries(sized, shards, tolerance)
    shard = sum(((F.col("key") >= F.lit(cut)).cast("int") for cut in cuts), F.lit(0))
    cells = 8 + sized.count() // (shards * ROWS_PER_CELL)
    placed = sized.withColumn("shard", shard).withColumn("cell", F.pmod(F.col("key"), F.lit(cells)))
    before = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("shard", "cell").count().select(
        "shard", "cell", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    within = Window.partitionBy("shard", "cell").orderBy("key", "id", "size", "text_crc32")
    numbered = placed.withColumn("rank", F.row_number().over(within) - 1)
    return numbered.join(starts, ["shard", "cell"]).select(
        F.col("id").alias(id), "size", "text_crc32", "shard", (F.col("start") + F.col("rank")).alias("slot"))
