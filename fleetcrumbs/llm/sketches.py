"""Shingle sets and their similarity sketches, for many texts at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from fleetcrumbs.llm.hashing import mix, word_hashes


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text, hashed and sorted, end to end, and where each set begins.

    A shingle is ``width`` words in a row, with A to Z lower-cased.  A text with fewer words has one
    shingle, all its words; a text without words has none.
    """
    words, text, _, _ = word_hashes(texts, lower=True)
    count = np.bincount(text, minlength=len(texts))
    place = np.arange(len(words)) - np.repeat(np.cumsum(count) - count, count)
    held = np.minimum(count[text] - place, width)  # words from here to the end of the text, at most ``width``
    shingles = np.zeros(len(words), dtype=np.uint64)
    for i in range(width):
        reach = np.flatnonzero(held > i)
        shingles[reach] = mix(shingles[reach] + words[reach + i] + np.uint64(i + 1))
    valid = (held == width) | (place == 0)
    shingles, text = shingles[valid], text[valid]
    order = np.lexsort((shingles, text))
    shingles, text = shingles[order], text[order]
    new = np.ones(len(shingles), dtype=bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (text[1:] != text[:-1])
    shingles, text = shingles[new], text[new]
    return shingles, np.searchsorted(text, np.arange(len(texts) + 1))


def fast_sketches(shingles: np.ndarray, starts: np.ndarray, bins: int) -> np.ndarray:
    """One row of ``bins`` coordinates for each set; two sets agree in a coordinate with the chance of their similarity.

    In each round every element of a set falls into one bin with a random value, and a bin keeps its least
    value, earlier rounds first.  A set leaves once all its bins are filled.  After ``bins`` random
    rounds, round ``bins + j`` sends every element to bin ``j``, so every bin of a set with elements fills.
    """
    sets = len(starts) - 1
    sizes = np.diff(starts)
    sketch = np.full(sets * bins, np.iinfo(np.uint64).max, dtype=np.uint64)
    elements, owner = shingles, np.repeat(np.arange(sets), sizes)
    for i in range(2 * bins):
        if not len(elements):
            break
        values = mix(elements + np.uint64((0x632BE59BD9B4E019 * (i + 1)) % (1 << 64)))
        where = (values % np.uint64(bins)).astype(np.int64) if i < bins else i - bins
        ranked = (values >> np.uint64(10)) | np.uint64(i << 54)
        if i >= bins:  # only bins still empty take a value
            ranked = np.where(sketch[owner * bins + where] == np.iinfo(np.uint64).max, ranked, sketch[owner * bins + where])
        np.minimum.at(sketch, owner * bins + where, ranked)
        open_ = (sketch.reshape(sets, bins) == np.iinfo(np.uint64).max).any(axis=1)
        left = open_[owner]
        if not left.all():
            elements, owner = elements[left], owner[left]
    return sketch.reshape(sets, bins)


def band_hashes(sketch: np.ndarray, bands: int) -> np.ndarray:
    """One hash for each band of coordinates; sets that share one are candidates."""
    rows = sketch.reshape(len(sketch), bands, -1)
    hashes = np.broadcast_to(np.arange(bands, dtype=np.uint64), rows.shape[:2])
    for i in range(rows.shape[2]):
        hashes = mix(hashes + rows[:, :, i])
    return hashes
