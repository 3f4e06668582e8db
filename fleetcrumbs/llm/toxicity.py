"""Toxicity scores from the nearest labelled examples.

Texts become vectors over all their terms (words and word beginnings, known by 64-bit hashes).  A term weighs its TF-IDF times the evidence
that ties it to a label, so insults outweigh ordinary words, and ordinary words still tell which texts are alike.
Each text is compared with every labelled example by exact cosine, and the nearest vote for their label.

The examples lie in an inverted index.  Terms of few examples are looked up there.  Of those of many examples, the ones
that add most to cosines have a column each.  The others share a few hundred columns, and the lengths of two texts in
each of these bound what such terms can add to their cosine.  Matrix products give the bounds for many texts at once, and
only examples that may be among the nearest are compared term by term, so the result is that of comparing all.

Examples are a bounded sample of the labelled rows (``max_examples``, chosen by a hash of their id), so the index
has a known size on every machine.  Document frequencies cover all documents, and every whole text is scored.

Defined results: a text without any term of the examples gets the share of toxic ones among them; with no labels
of one kind every score is 0.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetcrumbs.llm.hashing import RangeHashes, byte_hashes, mix, text_bytes
from fleetcrumbs.session import staged

PREFIXES = (4, 5, 6)
# Terms of more than one in so many examples are compared by columns first; those that add most to cosines have one each.
COMMON, COLUMNS, OWN_COLUMNS = 30, 1280, 1024
SHARED_COLUMNS = COLUMNS - OWN_COLUMNS
# Examples whose lengths in the shared columns are worked out at once.
BLOCK = 1024
# Bytes and texts handled at once, and examples in one part of the index.
BYTES, TEXTS, PART = 1 << 20, 128, 2048

Vector = tuple[np.ndarray, np.ndarray]
# An example that holds a term, read as one 64-bit value.
POSTING = np.dtype([("place", np.int32), ("weight", np.float32)])
_ASCII_LETTERS = np.array([chr(i).isalpha() and i < 128 for i in range(256)])


def word_terms(words: pa.Array) -> np.ndarray:
    """One row per word: the hashes of the word and of its beginnings, which inflected forms share; 0 for none."""
    data, offsets = text_bytes(words)
    hashes, begins = RangeHashes(byte_hashes(data)), offsets[:-1]
    characters = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
    first = np.searchsorted(characters, offsets)
    length, first = np.diff(first), first[:-1]
    terms = [np.where(length > 0, hashes.between(begins, offsets[1:]), np.uint64(0))]
    for n in PREFIXES:
        ends = characters[np.where(length > n, first + n, first)]
        terms.append(np.where(length > n, mix(hashes.between(begins, ends) + np.uint64(n)), np.uint64(0)))
    return np.stack(terms, axis=1).view(np.int64)


def letters(data: np.ndarray) -> np.ndarray:
    """Which bytes of a UTF-8 text belong to letters."""
    found = _ASCII_LETTERS[data]
    begins = np.flatnonzero(data >= 0xC0)
    if len(begins):
        sizes = 2 + (data[begins] >= 0xE0) + (data[begins] >= 0xF0)
        codes = np.zeros(len(begins), dtype=np.uint32)
        for at in range(4):
            codes = codes << 8 | np.where(at < sizes, data[np.minimum(begins + at, len(data) - 1)], 0).astype(np.uint32)
        distinct, which = np.unique(codes, return_inverse=True)
        characters = pa.array([int(c).to_bytes(4, "big").rstrip(b"\0").decode() for c in distinct])
        letter = pc.match_substring_regex(characters, r"\pL").to_numpy(zero_copy_only=False)[which]
        for at in range(4):
            found[begins[at < sizes] + at] = letter[at < sizes]
    return found


def stretches(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places in all stretches of an array, one stretch after the other."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def distinct_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The different words of some texts in lower case, and for every word in them its text and its number among those."""
    end, space = (pa.scalar(x, pa.large_string()) for x in ("", " "))
    lowered = pc.utf8_lower(texts.cast(pa.large_string()).fill_null(""))
    data, offsets = text_bytes(pc.binary_join_element_wise(lowered, end, space))
    edges = np.flatnonzero(np.diff(letters(data), prepend=False))
    starts, ends = edges[::2], edges[1::2]
    hashes = np.empty(len(starts), dtype=np.uint64)
    cuts = np.searchsorted(starts, np.arange(0, len(data) + BYTES, BYTES))
    for first, end in zip(cuts[:-1], cuts[1:]):
        if first < end:
            part, begin = slice(first, end), starts[first]
            hashes[part] = RangeHashes(byte_hashes(data[begin:ends[end - 1]])).between(starts[part] - begin, ends[part] - begin)
    encoded = pa.array(hashes).dictionary_encode()
    numbers = encoded.indices.to_numpy()
    example = np.empty(len(encoded.dictionary), dtype=np.int64)
    example[numbers] = np.arange(len(numbers))
    sizes = (ends - starts)[example]
    words = pa.Array.from_buffers(pa.large_string(), len(example), [
        None, pa.py_buffer(np.concatenate([[0], np.cumsum(sizes)])), pa.py_buffer(data[stretches(starts[example], sizes)])])
    return words, np.searchsorted(offsets, starts, side="right") - 1, numbers


class TermCounts(NamedTuple):
    """How often texts hold terms: one entry for each text and term in it, text after text, with ascending terms."""

    texts: np.ndarray
    terms: np.ndarray
    counts: np.ndarray

    def vectors(self, strength: np.ndarray, count: int) -> list[Vector]:
        """For each of ``count`` texts its terms with their weights, scaled to length 1."""
        weights = (1 + np.log(self.counts)) * strength[self.terms]
        lengths = np.sqrt(np.bincount(self.texts, weights * weights, count))
        weights = (weights / np.maximum(lengths, 1e-30)[self.texts]).astype(np.float32)
        ends = np.searchsorted(self.texts, np.arange(count + 1))
        return [(self.terms[a:b], weights[a:b]) for a, b in zip(ends[:-1], ends[1:])]


def term_counts(texts: pa.Array, terms: np.ndarray | None = None) -> tuple[np.ndarray, TermCounts]:
    """The sorted terms, by default all that the texts hold, and how often each text holds them, by their numbers."""
    words, owners, places = distinct_words(texts)
    distinct = word_terms(words)
    if terms is None:
        terms = np.unique(distinct[distinct != 0])
    numbers = np.full(distinct.shape, -1)
    if len(terms):
        order = np.argsort(distinct, axis=None)  # a search for ascending terms is several times as fast
        ascending = distinct.ravel()[order]
        near = np.minimum(np.searchsorted(terms, ascending), len(terms) - 1)
        numbers.ravel()[order] = np.where((terms[near] == ascending) & (ascending != 0), near, -1)
    held = numbers[places]
    keys = np.sort((held + owners[:, None] * len(terms))[held >= 0])
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    return terms, TermCounts(*np.divmod(keys[first], max(1, len(terms))), np.diff(first, append=len(keys)))


def few_at_a_time(texts: pa.Array) -> Iterator[pa.Array]:
    """The texts in slices, so that their words never lie in memory for a whole batch."""
    sizes = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
    at = 0
    while at < len(texts):
        end = np.searchsorted(sizes, (sizes[at - 1] if at else 0) + BYTES, side="right")
        end = min(max(at + 1, int(end)), at + TEXTS)
        yield texts.slice(at, end - at)
        at = end


class ExampleIndex:
    """Labelled examples in an inverted index, with bounds for what the terms of many examples add to a cosine.

    ``vectors`` are unit vectors as ``{term: weight}``.
    """

    def __init__(self, vectors: list[dict[int, float]], labels: list[int], terms: int):
        postings = sorted((t, place, w) for place, v in enumerate(vectors) for t, w in v.items())
        held, places, weights = map(np.array, zip(*postings))
        frequency = np.bincount(held, minlength=terms)
        self._build(frequency, np.bincount(held, weights ** 2, terms), [(frequency, places, weights)], np.array(labels))

    @classmethod
    def of_postings(cls, frequency: np.ndarray, influence: np.ndarray,
                    parts: Iterable[tuple[np.ndarray, np.ndarray, np.ndarray]], labels: np.ndarray) -> ExampleIndex:
        """The same from how many examples hold each term, and parts with their own such counts, examples and weights.

        A part lists its examples term after term; later parts hold later examples.  ``influence`` tells
        about how much each term adds to cosines; the result doesn't depend on it, only the time does.
        """
        index = cls.__new__(cls)
        index._build(frequency, influence, parts, labels)
        return index

    def _build(self, frequency, influence, parts, labels) -> None:
        self.labels = labels.astype(np.float64)
        rare = frequency <= len(labels) / COMMON
        common = np.flatnonzero(~rare)
        by_rank = common[np.argsort(-influence[common], kind="stable")]
        self.common, self.rank = len(common), np.full(len(frequency), -1, dtype=np.int32)
        self.rank[by_rank] = np.arange(len(common))
        self.starts = np.concatenate([[0], np.cumsum(np.where(rare, frequency, 0))])
        self.postings = np.empty(self.starts[-1], dtype=POSTING)
        free, sizes, shared = self.starts[:-1].copy(), np.zeros(len(labels), dtype=np.int64), []
        self.own = np.zeros((len(labels), OWN_COLUMNS), dtype=np.float32)
        for held, places, weights in parts:
            few = np.repeat(rare, held)
            at = stretches(free[rare], held[rare])
            self.postings["place"][at], self.postings["weight"][at] = places[few], weights[few]
            free[rare] += held[rare]
            places, weights = places[~few], weights[~few].astype(np.float32)
            order = np.argsort(places, kind="stable")
            places, weights, ranks = places[order], weights[order], np.repeat(self.rank[common], held[common])[order]
            alone = ranks < OWN_COLUMNS
            self.own[places[alone], ranks[alone]] = weights[alone]
            shared.append((ranks[~alone], weights[~alone]))
            sizes += np.bincount(places[~alone], minlength=len(labels))
        self.shared_ranks, self.shared_weights = map(np.concatenate, zip(*shared))
        self.shared_starts = np.concatenate([[0], np.cumsum(sizes)])
        self.lengths = np.empty((SHARED_COLUMNS, len(labels)), dtype=np.float32)
        for first in range(0, len(labels), BLOCK):
            block = slice(first, min(first + BLOCK, len(labels)))
            count, held = block.stop - first, slice(self.shared_starts[first], self.shared_starts[block.stop])
            cells = self.shared_ranks[held] % SHARED_COLUMNS * count + np.repeat(np.arange(count), sizes[block])
            squares = np.bincount(cells, self.shared_weights[held] ** 2, SHARED_COLUMNS * count)
            self.lengths[:, block] = np.sqrt(squares).reshape(SHARED_COLUMNS, count)

    def nearest(self, query: dict[int, float], k: int) -> Vector:
        """Places and cosines of the ``k`` nearest examples that share a term with the query."""
        return self.nearest_of_each([(np.array(list(query)), np.array(list(query.values())))], k)[0]

    def nearest_of_each(self, queries: list[Vector], k: int) -> list[Vector]:
        """The same for many queries, each given as its terms and their weights."""
        own = np.zeros((len(queries), OWN_COLUMNS), dtype=np.float32)
        lengths = np.zeros((len(queries), SHARED_COLUMNS), dtype=np.float32)
        sums = np.zeros((len(queries), len(self.labels)), dtype=np.float32)
        common, postings = [], self.postings.view(np.int64)
        for i, (terms, weights) in enumerate(queries):
            ranks = self.rank[terms]
            alone, shared, few = (ranks >= 0) & (ranks < OWN_COLUMNS), ranks >= OWN_COLUMNS, ranks < 0
            own[i, ranks[alone]] = weights[alone]
            common.append((ranks[shared], weights[shared]))
            lengths[i] = np.sqrt(np.bincount(ranks[shared] % SHARED_COLUMNS, weights[shared] ** 2, SHARED_COLUMNS))
            first, end = self.starts[terms[few]], self.starts[terms[few] + 1]
            held = np.concatenate([postings[:0], *(postings[a:b] for a, b in zip(first.tolist(), end.tolist()))]).view(POSTING)
            sums[i] = np.bincount(held["place"], held["weight"] * np.repeat(weights[few], end - first), len(self.labels))
        sums += own @ self.own.T
        bounds = lengths @ self.lengths
        bounds += sums
        return [self._nearest(*x, min(k, len(self.labels))) for x in zip(common, sums, bounds)]

    def _nearest(self, common: Vector, sums: np.ndarray, bounds: np.ndarray, k: int) -> Vector:
        """The nearest examples by bounds of the cosines, and by their sums over all terms without a shared column."""
        query = np.zeros(self.common, dtype=np.float32)
        query[common[0]] = common[1]

        def cosines(places: np.ndarray) -> np.ndarray:
            first = self.shared_starts[places]
            sizes = self.shared_starts[places + 1] - first
            at = stretches(first, sizes)
            added = query[self.shared_ranks[at]] * self.shared_weights[at]
            found, held = sums[places].astype(np.float64), sizes > 0
            found[held] += np.add.reduceat(added, (np.cumsum(sizes) - sizes)[held]) if held.any() else 0
            return found
        places = np.argpartition(bounds, -min(2 * k, len(bounds)))[-2 * k:]
        found = cosines(places)
        bounds[places] = 0
        left = np.flatnonzero(bounds >= self._enough(found, k))
        left = left[np.argsort(-bounds[left])]
        while len(left):  # the most promising first, as each raises what the others must reach
            places, left = np.concatenate([places, left[:len(places)]]), left[len(places):]
            found = np.concatenate([found, cosines(places[len(found):])])
            left = left[bounds[left] >= self._enough(found, k)]
        best = np.lexsort((places, -found))[:k]
        best = best[found[best] > 0]
        return places[best], found[best]

    @staticmethod
    def _enough(found: np.ndarray, k: int) -> float:
        """The least bound of examples that may still be among the ``k`` nearest, allowing for rounding."""
        return max(np.partition(found, -k)[-k] * (1 - 1e-5), 1e-30)


class Postings(NamedTuple):
    """A part of the examples: how many hold each term, which ones with what counts, term after term, and their labels.

    All are compressed arrays of 32-bit integers.
    """

    frequency: bytes
    places: bytes
    counts: bytes
    labels: bytes


def unpacked(numbers: bytes) -> np.ndarray:
    return np.frombuffer(pa.input_stream(pa.py_buffer(numbers), compression="zstd").read(), np.int32)


def example_index(postings: list[Postings], strength: np.ndarray) -> ExampleIndex:
    """One index of all parts."""
    labels = [unpacked(p.labels) for p in postings]

    def weighted() -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        before = 0
        for part, own in zip(postings, labels):
            frequency, places = unpacked(part.frequency), unpacked(part.places)
            weights = 1 + np.log(unpacked(part.counts).astype(np.float32))
            weights *= np.repeat(strength.astype(np.float32), frequency)
            weights /= np.sqrt(np.bincount(places, weights * weights, len(own))).astype(np.float32)[places]
            yield frequency, places + before, weights
            before += len(own)
    frequency = sum(unpacked(p.frequency) for p in postings)
    return ExampleIndex.of_postings(frequency, frequency * strength ** 2, weighted(), np.concatenate(labels))


class ToxicityModel:
    """Scores texts by the votes of their nearest examples.

    A vote counts the squared cosine, and more the closer that is to 1, so a copy of an example outvotes texts
    that are merely in the same language.
    """

    def __init__(self, terms: np.ndarray, strength: np.ndarray, postings: list[Postings], prior: float,
                 neighbours: int = 16, doubt: float = 0.1):
        self.terms, self.strength, self.postings = terms, strength, postings
        self.prior, self.neighbours, self.doubt = prior, neighbours, doubt

    def index(self) -> ExampleIndex:
        """The index of the examples, several times as large as the compressed counts.

        The model does not keep it, so a process has its memory back when the scoring ends.
        """
        return example_index(self.postings, self.strength)

    def scores(self, texts: pa.Array, index: ExampleIndex) -> list[float]:
        scores = []
        for some in few_at_a_time(texts):
            queries = term_counts(some, self.terms)[1].vectors(self.strength, len(some))
            scores += [self._vote(index.labels[places], cosines)
                       for places, cosines in index.nearest_of_each(queries, self.neighbours)]
        return scores

    def _vote(self, labels: np.ndarray, cosines: np.ndarray) -> float:
        alike = np.minimum(1.0, cosines ** 2)
        votes = alike / (1.01 - alike)
        return float((votes @ labels + self.doubt * self.prior) / (votes.sum() + self.doubt))

    def score(self, text: str | None) -> float:
        return self.scores(pa.array([text], pa.string()), self.index())[0]


def evidence(toxic_with: np.ndarray, clean_with: np.ndarray, toxic: int, clean: int) -> np.ndarray:
    """How strongly terms are tied to either label: 1 for none, and more by the log-likelihood ratio."""
    seen, total = toxic_with + clean_with, toxic + clean

    def part(n: np.ndarray, share: float) -> np.ndarray:
        return n * np.log(np.maximum(n, 1) / (seen * share))
    return 1 + 2 * np.maximum(0, part(toxic_with, toxic / total) + part(clean_with, clean / total))


def _term_labels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each term, the toxic and clean texts of a batch that hold it."""
    for batch in batches:
        toxic, at = batch["toxic"].to_numpy() != 0, 0
        for some in few_at_a_time(batch["text"]):
            terms, held = term_counts(some)
            with_toxic = np.bincount(held.terms[toxic[at:at + len(some)][held.texts]], minlength=len(terms))
            counts = terms, with_toxic, np.bincount(held.terms, minlength=len(terms)) - with_toxic
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in counts], ["term", "toxic", "clean"])
            at += len(some)


def _document_frequencies(docs: DataFrame, text: str, terms: np.ndarray) -> np.ndarray:
    """How many documents hold each term."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(len(terms), dtype=np.int64)
        for batch in batches:
            for some in few_at_a_time(batch.column(0)):
                np.add.at(seen, term_counts(some, terms)[1].terms, 1)
        held = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(seen[held])], ["term", "n"])
    sums = docs.select(docs[text]).mapInArrow(counted, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    frequency = np.zeros(len(terms), dtype=np.int64)
    frequency[sums["term"].to_numpy()] = sums["n"].to_numpy()
    return frequency


def _postings(examples: DataFrame, count: int, strength: np.ndarray, terms: np.ndarray) -> list[Postings]:
    """The postings of all examples, worked out and compressed part by part where the examples lie."""
    def inverted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labels, vectors, heaviest = [], [], []
        for batch in batches:
            labels += batch["toxic"].to_pylist()
            for some in few_at_a_time(batch["text"]):
                held = term_counts(some, terms)[1]
                ends = np.searchsorted(held.texts, np.arange(1, len(some)))
                vectors += zip(*(np.split(x.astype(np.int32), ends) for x in (held.terms, held.counts)))
                heaviest += [t[w.argmax()] if len(t) else -1 for t, w in held.vectors(strength, len(some))]
        if not vectors:
            return
        # Examples with the same heaviest term lie side by side, as the same texts ask for them.
        order = np.argsort(heaviest, kind="stable")
        held, counts = (np.concatenate([vectors[i][x] for i in order]) for x in (0, 1))
        places = np.repeat(np.arange(len(order)), [len(vectors[i][0]) for i in order])
        by_term = np.argsort(held, kind="stable")
        arrays = np.bincount(held, minlength=len(terms)), places[by_term], counts[by_term], np.array(labels)[order]
        yield pa.RecordBatch.from_arrays(
            [pa.array([pa.compress(x.astype(np.int32), "zstd", asbytes=True)], pa.binary()) for x in arrays], list(Postings._fields))
    rows = examples.select("text", "toxic").repartition(-(-count // PART)).mapInArrow(
        inverted, ", ".join(f"{name} binary" for name in Postings._fields))
    return [Postings(*map(bytes, row)) for row in rows.toLocalIterator()]


def fit(docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", label: str = "toxic",
        max_examples: int = 20_000) -> ToxicityModel | float:
    """A model from the labelled documents, or one score for all texts if the labels don't hold both kinds.

    ``max_examples`` bounds the labelled rows used, about.
    """
    known = labels.where(labels[id].isNotNull() & labels[label].isNotNull()) \
        .select(labels[id].alias("id"), labels[label].cast("int").alias("toxic"))
    share = min(1.0, max_examples / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(share * 1_000_000))
    examples = staged(docs.select(docs[id].alias("id"), docs[text].alias("text")).join(chosen, "id")
                      .select("text", "toxic"), "examples")
    sizes = dict(examples.groupBy("toxic").count().collect())
    toxic, clean = sum(n for k, n in sizes.items() if k), sizes.get(0, 0)
    if not toxic or not clean:
        return 1.0 if toxic else 0.0
    held = examples.mapInArrow(_term_labels, "term long, toxic long, clean long") \
        .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).toArrow().sort_by("term")
    terms = held["term"].to_numpy()
    total, frequency = docs.count(), _document_frequencies(docs, text, terms)
    strength = (1 + np.log((1 + total) / (1 + frequency))) \
        * evidence(held["toxic"].to_numpy(), held["clean"].to_numpy(), toxic, clean)
    return ToxicityModel(terms, strength, _postings(examples, toxic + clean, strength, terms),
                         (toxic + 0.5) / (toxic + clean + 1))


def toxicity(text: Column, model: ToxicityModel | float) -> Column:
    """The score of each text from 0 to 1; from 0.5 it is more likely toxic than not."""
    if isinstance(model, float):
        return F.lit(model)

    @F.arrow_udf("double")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = model.index()
        for batch in batches:
            yield pa.array(model.scores(batch, index), pa.float64())
    return scored(text)


def held_out(id: Column, folds: int = 5) -> Column:
    """Whether a document's label is kept from learning, to measure accuracy."""
    return F.coalesce(F.crc32(id.cast("string").cast("binary")) % folds == 0, F.lit(False))
