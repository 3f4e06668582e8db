"""Removing passages that a corpus repeats: runs of words, or strings of bytes.

A *window* is a fixed number of items in a row, words or bytes, of one text.  Every item that a repeated window
covers is removed.  Windows are judged on the input, never on what is left.

1. The windows of a text fall into *cells*: neighbours that share their least *gram*, a shorter run of items.  Equal
   windows have equal least grams wherever they lie, so only cells whose gram occurs again can repeat.
2. Cells are brought together by gram and compared by the hash of their whole stretch, so a long copied passage is
   recognised cell by cell, and only its first occurrence is looked at further.
3. At the ends of a copied passage, stretches differ though some of their windows are equal.  Where a gram has
   several stretches, their first occurrences are cut into *runs* of neighbouring windows, at equal distances from
   the gram.  Runs are compared in the same way by the items that all their windows share, and those that still differ
   are cut into shorter runs, down to single windows.
4. Covered windows are joined into the longest possible spans and cut out of the text.

Each comparison moves its cells or runs once, and only texts that take part are moved to meet their runs, so the data
moved grows in proportion to the texts.  Cells of one gram are sorted in one task, except for the most common grams:
theirs are grouped, which combines before the shuffle, so a passage in a third of all documents doesn't fill a task.
A sample tells which grams these are; it has no influence on the result.  Hashes come from polynomial prefix sums: stretches of equal gram are told apart by 64 bits, runs and
single windows by 128.  Texts are not compared again.

Defined results: a missing text is empty; texts shorter than a window keep everything; rows with equal id and
text are one document; a missing id counts as larger than any other.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetcrumbs.llm.hashing import RangeHashes, byte_hashes, text_bytes, word_hashes
from fleetcrumbs.llm.texts import whole_text
from fleetcrumbs.session import staged

# Bytes of text hashed at a time, and items of them whose windows are compared at a time.
TEXT_BYTES, SLICE = 1 << 19, 1 << 18
# The hashes of up to this many documents are broadcast, to leave the texts of all others where they are.
BROADCAST_NUMBERS = 5_000_000
# One document in ``SAMPLED`` is searched for grams that occur ``COMMON`` times there; so many are compared by themselves.
SAMPLED, COMMON, COMMON_GRAMS = 64, 1000, 1000


@dataclass(frozen=True)
class Windows:
    """Windows of ``length`` items and their grams of ``gram`` items; an item is a word or a byte.

    Cells that differ are cut into runs of at most so many windows as ``runs`` lists, one after the other; the last is 1.
    """

    length: int
    gram: int
    words: bool
    runs: tuple[int, ...] = (1,)

    def items(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Hash, text number, start byte and end byte of every item."""
        if self.words:
            return word_hashes(texts)
        data, offsets = text_bytes(texts)
        place = np.arange(len(data))
        return byte_hashes(data), np.repeat(np.arange(len(texts)), np.diff(offsets)), place, place + 1


def _parts(texts: pa.Array) -> Iterator[slice]:
    """Neighbouring texts that together hold about ``TEXT_BYTES``; a longer text stands alone."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    at = 0
    while at < len(texts):
        before = sizes[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(sizes, before + TEXT_BYTES, side="right")))
        yield slice(at, end)
        at = end


def least_of_each(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbouring values."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[:len(values) - (width - reach)], values[width - reach:]) if width > reach else values


def cells(values: np.ndarray, owner: np.ndarray, windows: Windows) -> tuple[np.ndarray, ...]:
    """First window, number of windows, place of the gram, gram hash and stretch hash of every cell."""
    found = []
    for at in range(0, len(values) - windows.length + 1, SLICE):
        part, text = (x[at:at + SLICE + windows.length - 1] for x in (values, owner))
        hashes = RangeHashes(part)
        place = np.arange(len(part) - windows.gram + 1)
        grams = hashes.between(place, place + windows.gram)
        low = np.uint64((1 << 20) - 1)  # the leftmost of equal grams counts
        least = least_of_each((grams & ~low) | place.astype(np.uint64), windows.length - windows.gram + 1) & low
        whole = text[:len(least)] == text[windows.length - 1:]
        new = np.ones(len(least), dtype=bool)
        new[1:] = (least[1:] != least[:-1]) | (text[1:len(least)] != text[:len(least) - 1]) | (whole[1:] != whole[:-1])
        first = np.flatnonzero(new)
        count = np.diff(np.append(first, len(least)))
        first, count = first[whole[first]], count[whole[first]]
        anchor = least[first].astype(np.int64)
        found.append((first + at, count, anchor + at, grams[anchor],
                      hashes.between(first, first + count + windows.length - 1)))
    if not found:
        return tuple(np.empty(0, dtype=t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    return tuple(np.concatenate(x) for x in zip(*found))


RUNS = "array<struct<start:int,count:int,anchor:int,gram:long,stretch:long>>"


def _lists(owner: np.ndarray, texts: int, first: np.ndarray, count: np.ndarray, anchor: np.ndarray,
           gram: np.ndarray, stretch: np.ndarray) -> pa.Array:
    """The runs of each text in one list, with places counted from the text's first item."""
    text = owner[first]
    begin = np.searchsorted(owner, np.arange(texts))[text]
    columns = {"start": pa.array(first - begin, pa.int32()), "count": pa.array(count, pa.int32()),
               "anchor": pa.array(anchor - begin, pa.int32()),
               "gram": pa.array(gram.view(np.int64)), "stretch": pa.array(stretch.view(np.int64))}
    ends = np.searchsorted(text, np.arange(texts + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(list(columns.values()), list(columns)))


def _cells(windows: Windows):
    @F.arrow_udf(RUNS)
    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = [texts[:0]] if not len(texts) else [texts[p] for p in _parts(texts)]
            lists = []
            for part in parts:
                values, owner, _, _ = windows.items(part)
                lists.append(_lists(owner, len(part), *cells(values, owner, windows)))
            yield pa.concat_arrays(lists)
    return found


def _spread(lists: pa.Array, begin: np.ndarray, *fields: str) -> list[np.ndarray]:
    """Number of windows of all runs in the lists, and other fields, which are places counted from the first item."""
    text = pc.list_parent_indices(lists).to_numpy(zero_copy_only=False)
    flat = pc.list_flatten(lists)
    count, *places = (pc.struct_field(flat, f).to_numpy(zero_copy_only=False).astype(np.int64) for f in ("count", *fields))
    return [count, *(place + begin[text] for place in places)]


def shorter_runs(values: np.ndarray, count: np.ndarray, start: np.ndarray, anchor: np.ndarray, length: int,
                 width: int) -> tuple[np.ndarray, ...]:
    """Cut runs of windows where their distance from the anchor is a multiple of ``width``.

    Returns first window, number of windows, anchor, a hash of the items that all ``width`` windows share, and one of
    the whole stretch.  The shared items lie within each of the windows, so a run cut short by its cell has them too.
    """
    order = np.argsort(start, kind="stable")
    count, start, anchor = count[order], start[order], anchor[order]
    at = np.repeat(start - np.cumsum(count) + count, count) + np.arange(count.sum())
    run, anchor = np.repeat(np.arange(len(count)), count), np.repeat(anchor, count)
    step = (anchor - at) // width
    new = np.ones(len(at), dtype=bool)
    new[1:] = (run[1:] != run[:-1]) | (step[1:] != step[:-1])
    first = np.flatnonzero(new)
    size = np.diff(np.append(first, len(at)))
    at, anchor, last = at[first], anchor[first], (anchor - step * width)[first]
    return (at, size, anchor, RangeHashes(values).between(last, last - width + 1 + length),
            RangeHashes(values, 1).between(at, at + size - 1 + length))


def _shorter_runs(windows: Windows, width: int):
    @F.arrow_udf(RUNS)
    def found(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, chosen in batches:
            lists = []
            for p in _parts(texts) if len(texts) else [slice(0, 0)]:
                values, owner, _, _ = windows.items(texts[p])
                begin = np.searchsorted(owner, np.arange(len(texts[p])))
                runs = shorter_runs(values, *_spread(chosen[p], begin, "start", "anchor"), windows.length, width)
                lists.append(_lists(owner, len(texts[p]), *runs))
            yield pa.concat_arrays(lists)
    return found


def _cut(windows: Windows):
    """A text without the items that its repeated windows cover; words are joined by one space."""
    kind = pa.struct([("n", pa.int64()), ("removed", pa.int64()), ("spans", pa.int64()), ("kept", pa.binary())])

    def cut_part(texts: pa.Array, repeated: pa.Array) -> pa.Array:
        values, owner, starts, ends = windows.items(texts)
        bounds = np.searchsorted(owner, np.arange(len(texts) + 1))
        count, first = _spread(repeated, bounds[:-1], "start")
        steps = np.zeros(len(values) + 1, dtype=np.int64)
        np.add.at(steps, first, 1)
        np.add.at(steps, first + count + windows.length - 1, -1)
        gone = np.cumsum(steps)[:-1] > 0
        opens = gone.copy()
        opens[1:] &= ~gone[:-1] | (owner[1:] != owner[:-1])
        data, offsets = text_bytes(texts)
        if windows.words:
            kept = np.flatnonzero(~gone)
            last = np.ones(len(kept), dtype=bool)
            last[:-1] = owner[kept[1:]] != owner[kept[:-1]]
            data = data.copy()
            data[ends[kept[~last]]] = 0x20
            edges = np.zeros(len(data) + 1, dtype=np.int8)
            np.add.at(edges, starts[kept], 1)
            np.add.at(edges, ends[kept] + ~last, -1)
            stays = np.cumsum(edges[:-1], dtype=np.int8) > 0
        else:
            stays = ~gone
        total = lambda flags, at: np.diff(np.concatenate([[0], np.cumsum(flags)])[at])
        place = np.concatenate([[0], np.cumsum(stays)])[offsets].astype(np.int32)
        text = pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(place), pa.py_buffer(data[stays])])
        return pa.StructArray.from_arrays([pa.array(np.diff(bounds)), pa.array(total(gone, bounds)),
                                           pa.array(total(opens, bounds)), text], fields=list(kind))

    @F.arrow_udf("struct<n:long,removed:long,spans:long,kept:binary>")
    def cut(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, repeated in batches:
            yield pa.concat_arrays([cut_part(texts[p], repeated[p]) for p in _parts(texts)] or [pa.array([], kind)])
    return cut


def _common_grams(runs: DataFrame) -> list[int]:
    """The grams that are most common in a sample of the documents, at most ``COMMON_GRAMS``."""
    counted = runs.where(F.col("doc") % SAMPLED == 0).groupBy("gram").count().where(F.col("count") >= COMMON)
    return [r.gram for r in counted.orderBy(F.desc("count")).limit(COMMON_GRAMS).collect()]


def _compared(runs: DataFrame, rank: Column, earlier_only: bool) -> DataFrame:
    """Runs that are ``repeated``, and those left ``open``: the first of each stretch where a gram has several."""
    common = _common_grams(runs)
    equal, near = Window.partitionBy("gram", "stretch"), Window.partitionBy("gram")
    ranked = runs.where(~F.col("gram").isin(common)).repartition("gram").withColumn("rank", rank) \
        .sortWithinPartitions("gram", "stretch") \
        .select("*", F.min("rank").over(equal).alias("first"), F.max("rank").over(equal).alias("last"),
                (F.min("stretch").over(near) < F.max("stretch").over(near)).alias("several"))
    if common:
        often = staged(runs.where(F.col("gram").isin(common)), "common-runs").withColumn("rank", rank)
        ends = often.groupBy("gram", "stretch").agg(F.min("rank").alias("first"), F.max("rank").alias("last"))
        kinds = often.groupBy("gram").agg((F.min("stretch") < F.max("stretch")).alias("several"))
        ranked = ranked.unionByName(often.join(ends, ["gram", "stretch"]).join(F.broadcast(kinds), "gram"))
    repeated = F.col("first") < (F.col("rank") if earlier_only else F.col("last"))
    return staged(ranked.select("doc", "start", "count", "anchor", repeated.alias("repeated"),
                                (F.col("several") & (F.col("rank") == F.col("first"))).alias("open"))
                  .where("repeated or open"), "runs")


def _beside_texts(plain: DataFrame, runs: DataFrame, *fields: str) -> tuple[DataFrame, DataFrame | None]:
    """The texts of documents with runs, beside a list of these, and the other texts if they were told apart.

    Lists take many times the memory of their compressed files, so they are never broadcast.
    """
    lists = runs.groupBy("doc").agg(F.collect_list(F.struct("count", *fields)).alias("runs")).hint("merge")
    named = runs.select("doc").distinct()
    if named.count() > BROADCAST_NUMBERS:
        return plain.join(lists, "doc", "left"), None
    named = F.broadcast(named)
    return plain.join(named, "doc", "left_semi").join(lists, "doc", "left"), plain.join(named, "doc", "left_anti")


def _without_repeats(docs: DataFrame, id: str, text: str, windows: Windows, earlier_only: bool) -> DataFrame:
    """One row per document: its id, ``n`` items, ``removed`` ones, ``spans`` and the ``kept`` bytes.

    With ``earlier_only`` a window goes if a document of smaller id has it too, else if it starts anywhere else.
    """
    plain = docs.select(docs[id].alias("id"), whole_text(docs[text]).alias("text")) \
        .withColumn("doc", F.xxhash64("id", "text"))
    owner = ["doc", "id"] if earlier_only else ["doc"]
    rank = F.coalesce(F.col("id").cast("long"), F.lit((1 << 63) - 1)) if earlier_only else F.xxhash64("doc", "start")

    cells = plain.select(*owner, F.explode(_cells(windows)("text")).alias("run")).select(*owner, "run.*")
    known = _compared(cells, rank, earlier_only)
    found = known.where("repeated")
    for width in windows.runs:
        texts, _ = _beside_texts(plain, known.where("open"), "start", "anchor")
        runs = texts.where("runs is not null") \
            .select(*owner, F.explode(_shorter_runs(windows, width)("text", "runs")).alias("run")).select(*owner, "run.*")
        known = _compared(runs, rank, earlier_only)
        found = found.union(known.where("repeated"))

    texts, others = _beside_texts(plain, found, "start")
    if others is not None:
        texts = texts.unionByName(others.withColumn("runs", F.lit(None).cast(texts.schema["runs"].dataType)))
    return texts.select("id", _cut(windows)("text", "runs").alias("cut")).select(F.col("id").alias(id), "cut.*")


def without_copied_passages(docs: DataFrame, id: str = "doc_id", text: str = "text", words: int = 13) -> DataFrame:
    """Texts without the words of passages that a document of smaller id has too.

    Returns the id, ``n_words``, ``n_removed``, ``n_spans`` and ``kept``, the words left, joined by one space.
    """
    cut = _without_repeats(docs, id, text, Windows(words, (words + 1) // 2 - 1 or 1, words=True), earlier_only=True)
    return cut.select(id, F.col("n").alias("n_words"), F.col("removed").alias("n_removed"),
                      F.col("spans").alias("n_spans"), F.decode("kept", "UTF-8").alias("kept"))


def without_repeated_strings(docs: DataFrame, id: str = "doc_id", text: str = "text", size: int = 400) -> DataFrame:
    """Texts without the bytes of strings of ``size`` bytes that start anywhere else as well, in any document.

    Returns the id, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``, the bytes left, which may split a character.
    """
    gram = max(1, size // 2)
    windows = Windows(size, gram, words=False, runs=(min(16, gram), 1))
    cut = _without_repeats(docs, id, text, windows, earlier_only=False)
    return cut.select(id, F.col("n").alias("n_bytes"), F.col("removed").alias("n_removed"),
                      F.col("spans").alias("n_spans"), "kept")
