"""Byte-pair encoding and decoding for vocabularies with word ends.

The encoder does not replay merges.  An Aho-Corasick automaton gives the longest vocabulary token
at each place of a word; a token is accepted if it is *compatible* with the one before it, that is, if
merging would never have joined or split the two.  If it isn't, the next shorter token is tried, and
if none is left the encoder steps back once.  Each place is given up at most once, so the time is linear in
the word, and the result equals that of applying the merges by rank.  The decoder copies token texts out
of one byte string by an offset table.

Defined results: a missing or empty text has no tokens and decodes to an empty text.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetcrumbs.llm.vocabularies import vocabulary_path

WORD_END = "</w>"
# Encoded words and pairs of tokens that a worker remembers before it starts afresh (about 50 MB each).
REMEMBERED_WORDS = 250_000
REMEMBERED_PAIRS = 400_000
# Ids that are decoded at once: each takes some 100 bytes on the way.
DECODED_IDS = 200_000


def byte_characters() -> dict[str, int]:
    """The characters by which byte-level vocabularies write bytes: printable ones stand for themselves."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Remembered(dict):
    """Words with their packed token ids; a new word is encoded on first use."""

    def __init__(self, encode_word):
        super().__init__()
        self.encode_word = encode_word

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        ids = self[word] = np.array(self.encode_word(word), dtype=np.int32).tobytes()
        return ids


class Vocabulary:
    """A byte-level BPE vocabulary whose words end in a marked token.

    Inside, a token is a string with one character for each byte; the byte that ends a word is
    written 256 higher, so the end of a word is part of its last symbol.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self.vocab = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        as_byte = byte_characters()

        def symbols(token: str) -> str:
            ends = token.endswith(WORD_END) and len(token) > len(WORD_END)
            plain = "".join(chr(as_byte[c]) for c in (token[:-len(WORD_END)] if ends else token))
            return plain[:-1] + chr(ord(plain[-1]) + 256) if ends else plain

        ids = {symbols(t): i for t, i in self.vocab.items() if t not in self.special}
        self.text = {i: t for t, i in ids.items()}
        # Rank of the merge that makes a token, and the two tokens it joins; single symbols have none.
        self.parts: dict[int, tuple[int, int]] = {}
        self.rank: dict[int, int] = {}
        self.joined: dict[tuple[int, int], int] = {}
        for rank, (left, right) in enumerate(spec["model"]["merges"]):
            pair = self.vocab[left], self.vocab[right]
            whole = self.vocab[left + right]
            self.joined[pair] = rank
            if whole not in self.parts:
                self.parts[whole], self.rank[whole] = pair, rank
        self.automaton = ahocorasick.Automaton()
        for token, i in ids.items():
            self.automaton.add_word(token, (len(token), i))
        self.automaton.make_automaton()
        self.ids = ids
        self.shorter: dict[int, int | None] = {}
        self.compatible: dict[tuple[int, int], bool] = {}

        special = "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True)))
        self.cut_special = regex.compile(f"({special})") if special else None
        # The words of a text: contractions, runs of letters, single digits, runs of other signs.
        self.words = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
        self.remembered = Remembered(self.encode_word)

    def next_shorter(self, token: int) -> int | None:
        """The longest token that is a proper prefix of this one."""
        if token not in self.shorter:
            text = self.text[token]
            self.shorter[token] = next(
                (self.ids[text[:n]] for n in range(len(text) - 1, 0, -1) if text[:n] in self.ids), None)
        return self.shorter[token]

    def are_compatible(self, left: int, right: int) -> bool:
        """Whether merging keeps these two neighbours apart, kept in a table once worked out."""
        known = self.compatible.get((left, right))
        if known is None:
            if len(self.compatible) >= REMEMBERED_PAIRS:
                self.compatible.clear()
            known = self.compatible[left, right] = self._stay_apart(left, right)
        return known

    def _stay_apart(self, left: int, right: int) -> bool:
        """Undo the merges inside both tokens, latest first, and look for a merge across the border.

        ``made_left`` and ``made_right`` are the ranks at which the symbols beside the border were used up by
        a merge inside their own token.  A merge across the border wins if it comes before both; at
        equal rank the one further left wins.
        """
        made_left = made_right = len(self.joined) + 1
        while True:
            across = self.joined.get((left, right))
            if across is not None and across < made_left and across <= made_right:
                return False
            rank_left, rank_right = self.rank.get(left, -1), self.rank.get(right, -1)
            if rank_left < 0 and rank_right < 0:
                return True
            if rank_left > rank_right:
                made_left, left = rank_left, self.parts[left][1]
            else:
                made_right, right = rank_right, self.parts[right][0]

    def encode_word(self, word: str) -> list[int]:
        """The tokens of one word."""
        plain = word.encode("utf-8").decode("latin-1")
        text = plain[:-1] + chr(ord(plain[-1]) + 256)
        whole = self.ids.get(text)
        if whole is not None and self._reachable(whole):
            return [whole]
        longest: list[int | None] = [None] * len(text)
        lengths = [0] * len(text)
        for end, (length, token) in self.automaton.iter(text):
            start = end - length + 1
            if length > lengths[start]:
                lengths[start], longest[start] = length, token
        tokens: list[int] = []
        given_up = [False] * (len(text) + 1)
        at, token = 0, longest[0]
        while at < len(text):
            end = at + len(self.text[token])
            if not given_up[end] and (not tokens or self.are_compatible(tokens[-1], token)):
                tokens.append(token)
                at = end
                token = longest[at] if at < len(text) else None
                continue
            token = self.next_shorter(token)
            while token is None:
                given_up[at] = True
                last = tokens.pop()
                at -= len(self.text[last])
                token = self.next_shorter(last)
        return tokens

    def _reachable(self, token: int) -> bool:
        return token in self.parts or len(self.text[token]) == 1

    def encode(self, text: str) -> np.ndarray:
        """The token ids of a whole text."""
        found: list[bytes] = []
        for i, part in enumerate(self.cut_special.split(text) if self.cut_special else [text]):
            if i % 2:
                found.append(np.int32(self.special[part]).tobytes())
                continue
            # Lower-casing goes letter by letter, so a capital sigma never becomes a final one.
            plain = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            found.extend(map(self.remembered.__getitem__, self.words.findall(plain)))
        return np.frombuffer(b"".join(found), dtype=np.int32)


class TokenTexts:
    """The offset table of a vocabulary: all token texts, each followed by a space, end to end, and where each begins."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        names = {i: t for t, i in spec["model"]["vocab"].items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
        texts = [(names.get(i, "") + " ").encode("utf-8") for i in range(max(names) + 1)]
        self.starts = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
        self.data = np.frombuffer(b"".join(texts), dtype=np.uint8)

    def decode(self, documents: pa.ListArray) -> pa.Array:
        """The text of each document: the texts of its tokens joined by one space."""
        ends = np.concatenate([[0], np.cumsum(documents.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))])
        ids = documents.flatten().to_numpy(zero_copy_only=False)
        cuts = [0]
        while cuts[-1] < len(documents):  # whole documents, one at least
            cuts.append(max(cuts[-1] + 1, int(np.searchsorted(ends, ends[cuts[-1]] + DECODED_IDS, side="right")) - 1))
        parts = [self._texts(ids[ends[a]:ends[b]], ends[a:b + 1] - ends[a]) for a, b in zip(cuts, cuts[1:])]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.string())

    def _texts(self, ids: np.ndarray, ends: np.ndarray) -> pa.Array:
        lengths = self.starts[ids + 1] - self.starts[ids]
        behind = np.cumsum(lengths)
        total = int(behind[-1]) if len(behind) else 0
        data = self.data[np.repeat(self.starts[ids] - (behind - lengths), lengths) + np.arange(total)]
        bounds = np.concatenate([[0], behind])[ends]
        # Drop the space behind the last token of each document.
        last = bounds[1:][bounds[1:] > bounds[:-1]] - 1
        data = np.delete(data, last)
        bounds = bounds - np.concatenate([[0], np.cumsum(bounds[1:] > bounds[:-1])])
        return pa.LargeStringArray.from_buffers(
            len(ends) - 1, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)).cast(pa.string())


@lru_cache(maxsize=2)
def load_vocabulary(path: str) -> Vocabulary:
    return Vocabulary(path)


@lru_cache(maxsize=2)
def load_token_texts(path: str) -> TokenTexts:
    return TokenTexts(path)


def encode(text: Column, vocabulary: str, folder: str | None = None) -> Column:
    """The token ids of each text, as ``array<int>``."""
    @F.arrow_udf("array<int>")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = load_vocabulary(vocabulary_path(vocabulary, folder))
        for batch in batches:
            ids = [known.encode(t.as_py() or "") for t in batch]
            ends = np.concatenate([[0], np.cumsum([len(i) for i in ids])]).astype(np.int32)
            yield pa.ListArray.from_arrays(ends, pa.array(np.concatenate(ids) if ids else [], pa.int32()))
    return encoded(text)


def decode(ids: Column, vocabulary: str, folder: str | None = None) -> Column:
    """The text of each list of token ids; a missing list gives an empty text."""
    @F.arrow_udf("string")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = load_token_texts(vocabulary_path(vocabulary, folder))
        for batch in batches:
            yield known.decode(batch)
    return decoded(ids)
