"""Removal of repeated passages and strings against brute force, on small made-up texts with odd ones among them."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from fleetcrumbs.llm import repeats

SCHEMA = "doc_id long, text string, doc string, gram string, start string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_rows() -> list[tuple]:
    """Texts pasted together from shared passages, with copies, repeats within a text and very regular ones."""
    dice = random.Random(3)
    words = ["".join(dice.choices("abcdeé", k=dice.randint(1, 5))) for _ in range(200)]
    shared = [dice.choices(words, k=dice.randint(5, 40)) for _ in range(8)]
    texts = []
    for _ in range(60):
        text = []
        for _ in range(dice.randint(1, 6)):
            part = dice.choice(shared) if dice.random() < 0.6 else dice.choices(words, k=dice.randint(1, 30))
            cut = dice.randint(0, 6)
            text += part[cut:] if dice.random() < 0.5 else part
        texts.append(dice.choice([" ", "\n", " \t "]).join(text))
    texts += [texts[3], texts[4], "", None, "one", "a " * 300, "a " * 200 + "b", " a" * 90, "x" * 700, "yx" + "x" * 500]
    rows = [(i * 7 % 101, t, "x", "y", "z") for i, t in enumerate(texts)]
    return rows + [(None, texts[5], None, None, None), rows[6], (rows[7][0], texts[8], None, None, None)]


def covered(windows: list, repeated: list[bool], length: int, items: int) -> list[bool]:
    gone = [False] * items
    for at, again in enumerate(repeated):
        if again:
            gone[at:at + length] = [True] * length
    return gone


@pytest.fixture(scope="module")
def rows():
    return made_up_rows()


@pytest.mark.parametrize("numbers", [repeats.BROADCAST_NUMBERS, 0])
def test_copied_passages_match_brute_force(spark, rows, monkeypatch, numbers):
    monkeypatch.setattr(repeats, "BROADCAST_NUMBERS", numbers)
    rank = lambda i: float("inf") if i is None else i
    cut = [WORD.findall(t or "") for _, t, *_ in rows]
    grams = [[tuple(w[i:i + 13]) for i in range(len(w) - 12)] for w in cut]
    first = {}
    for (i, *_), own in zip(rows, grams):
        for g in own:
            first[g] = min(first.get(g, float("inf")), rank(i))
    expected = Counter()
    for (i, *_), w, own in zip(rows, cut, grams):
        gone = covered(own, [first[g] < rank(i) for g in own], 13, len(w))
        expected[i, len(w), sum(gone), " ".join(x for x, g in zip(w, gone) if not g)] += 1
    got = repeats.without_copied_passages(spark.createDataFrame(rows, SCHEMA)).drop("n_spans")
    assert Counter(tuple(r) for r in got.collect()) == expected
    assert sum(n for _, _, n, _ in expected) > 500


@pytest.mark.parametrize("size", [40, 100])
def test_repeated_strings_match_brute_force(spark, rows, size):
    documents = {(i, t or "") for i, t, *_ in rows}
    strings = Counter(t.encode()[a:a + size] for _, t in documents for a in range(len(t.encode()) - size + 1))
    expected = Counter()
    for i, t, *_ in rows:
        data = (t or "").encode()
        own = [data[a:a + size] for a in range(len(data) - size + 1)]
        gone = covered(own, [strings[s] > 1 for s in own], size, len(data))
        spans = sum(g and not (a and gone[a - 1]) for a, g in enumerate(gone))
        expected[i, len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone) if not g)] += 1
    got = repeats.without_repeated_strings(spark.createDataFrame(rows, SCHEMA), size=size)
    assert Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got.collect()) == expected


def test_nothing_to_remove(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert repeats.without_copied_passages(none).count() == repeats.without_repeated_strings(none).count() == 0


def test_texts_without_runs_stay_where_they_are(spark):
    plain = spark.createDataFrame([(i, i, f"text {i}") for i in range(6)], "id long, doc long, text string")
    runs = spark.createDataFrame([(1, 0, 2), (1, 9, 1), (4, 3, 1)], "doc long, start int, count int")
    texts, others = repeats._beside_texts(plain, runs, "start")
    assert {r.doc: sorted(x.start for x in r.runs) for r in texts.collect()} == {1: [0, 9], 4: [3]}
    assert sorted(r.doc for r in others.collect()) == [0, 2, 3, 5]
    plans = [x._jdf.queryExecution().executedPlan().toString() for x in (texts, others)]
    assert ["SortMergeJoin" in plan for plan in plans] == [True, False]


def test_common_passages_are_compared_alike(spark, rows, monkeypatch):
    docs = spark.createDataFrame(rows, SCHEMA)
    cuts = [lambda: repeats.without_copied_passages(docs), lambda: repeats.without_repeated_strings(docs, size=40)]
    expected = [Counter(map(str, cut().collect())) for cut in cuts]
    monkeypatch.setattr(repeats, "SAMPLED", 1)
    monkeypatch.setattr(repeats, "COMMON", 5)
    assert [Counter(map(str, cut().collect())) for cut in cuts] == expected
