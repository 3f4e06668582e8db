"""Token counts of whole texts, by the ``tokenizers`` library.

An Arrow function encodes texts in batches and hands back lengths only.  Batches hold about
the same number of bytes, whatever the lengths of the texts, and a long text is cut into pieces at
places where no token of a byte-level BPE vocabulary can reach across: a single space between two
word characters, which always starts a new token.  So memory stays bounded and counts stay exact.

Defined results: a missing or empty text has no tokens; a long text without such a place stays whole;
special strings inside a text are read as the library does by default.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetcrumbs.llm.vocabularies import vocabulary_path

PIECE_CHARS = 50_000
BATCH_CHARS = 500_000
_SAFE = re.compile(r"(?<=\w) (?=\w)")


@lru_cache(maxsize=2)
def load_tokenizer(path: str):
    """The tokenizer of a file, kept for the life of the worker; Spark's tasks are its parallelism."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer
    return Tokenizer.from_file(path)


def pieces(text: str, size: int = PIECE_CHARS) -> Iterator[str]:
    """Cut a text into pieces of at least ``size`` characters (the last may be shorter) at safe places."""
    start = 0
    while len(text) - start > size and (cut := _SAFE.search(text, start + size)):
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def balanced_batches(texts: list[str | None], size: int = BATCH_CHARS) -> Iterator[tuple[list[int], list[str]]]:
    """Batches of pieces, each with about ``size`` characters, beside the rows they come from."""
    rows, batch, held = [], [], 0
    for row, text in enumerate(texts):
        for piece in pieces(text or ""):
            rows.append(row)
            batch.append(piece)
            held += len(piece)
            if held >= size:
                yield rows, batch
                rows, batch, held = [], [], 0
    if batch:
        yield rows, batch


def count_tokens(tokenizer, texts: list[str | None]) -> list[int]:
    """The number of tokens of each text."""
    counts = [0] * len(texts)
    for rows, batch in balanced_batches(texts):
        for row, encoding in zip(rows, tokenizer.encode_batch_fast(batch, add_special_tokens=False)):
            counts[row] += len(encoding)
    return counts


def token_count(text: Column, vocabulary: str, folder: str | None = None) -> Column:
    """How many tokens each text has under a ``tokenizers`` vocabulary file."""
    @F.arrow_udf("long")
    def counted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = load_tokenizer(vocabulary_path(vocabulary, folder))
        tokenizer.no_truncation()
        tokenizer.no_padding()
        for batch in batches:
            yield pa.array(count_tokens(tokenizer, batch.to_pylist()), pa.int64())
    return counted(text)
