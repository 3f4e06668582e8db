"""The document operators against brute force, on small made-up rows with odd ones among them."""

from __future__ import annotations

import gc
import hashlib
import math
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fleetcrumbs.llm import (bpe, exact_dedup, mixing, near_dedup, quality_rules, sharding, sketches, token_counts,
                             toxicity)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, hash string"
WORDS = [a + b for a in ("ba", "do", "ki", "lu", "me") for b in ("n", "ra", "s", "to", "")]


def prose(seed: int, words: int = 60) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=words))


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, a null text, an empty one, a null id, a null source and clashing column names."""
    texts = [prose(i) for i in range(12)] + [prose(0), prose(1).upper(), prose(2) + " end", None, "", "one", "é " * 3000]
    rows = [(i, t, "en", f"s{i % 3}", 0, "x", "y") for i, t in enumerate(texts)]
    rows += [(None, prose(3), None, None, None, None, None), rows[4]]
    return spark.createDataFrame(rows, SCHEMA).cache()


def lowered(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


@pytest.mark.parametrize("fingerprint", [F.md5, lambda c: (F.length(c) % 3).cast("string")])
def test_exact_duplicates_survive_hash_collisions(docs, fingerprint):
    rows = docs.select("doc_id", "text").collect()
    groups = {}
    for r in rows:
        groups.setdefault(lowered(r.text), []).append(r.doc_id)
    best = {t: max((i for i in ids if i is not None), default=None) for t, ids in groups.items()}
    expected = Counter((r.doc_id, best[lowered(r.text)], len(groups[lowered(r.text)]), r.doc_id == best[lowered(r.text)],
                        hashlib.sha256(lowered(r.text).encode()).hexdigest()) for r in rows)
    got = exact_dedup.exact_duplicates(docs, keep="largest", fingerprint=fingerprint)
    assert Counter(tuple(r) for r in got.collect()) == expected
    kept = exact_dedup.keep_one_copy(docs, fingerprint=fingerprint)
    assert kept.columns == docs.columns and kept.count() == len(groups)


def test_empty_tables(docs):
    none = docs.where("false")
    assert exact_dedup.exact_duplicates(none).count() == 0
    assert sharding.balanced_shards(none, 4).count() == 0
    assert mixing.mix(none, lambda i: 1).count() == 0
    assert near_dedup.near_duplicates(none).count() == 0
    assert quality_rules.judge(none).count() == 0


def test_shards_are_even_and_numbered(spark, docs):
    many = docs.unionByName(spark.range(100, 3000).select(F.col("id").alias("doc_id"), F.lit("copy").alias("text")),
                            allowMissingColumns=True)
    got = sharding.balanced_shards(many, 8).collect()
    by_shard = {}
    for r in got:
        by_shard.setdefault(r.shard, []).append(r)
    assert len(got) == many.count() and len(by_shard) == 8
    assert all(sorted(r.slot for r in rows) == list(range(len(rows))) for rows in by_shard.values())
    sizes = [sum(r.size for r in rows) for rows in by_shard.values()]
    assert max(sizes) - min(sizes) <= 2 * max(r.size for r in got)


def test_mix_meets_its_targets(docs):
    weight = lambda i: (5, 2, 1)[i % 3]
    taken = mixing.mixture(docs, weight).select("row.source", "size", "target", F.size("shards").alias("times")).collect()
    assert len(taken) == docs.count() and max(r.times for r in taken) <= 3
    for source in {r.source for r in taken}:
        mine = [r for r in taken if r.source == source]
        assert abs(sum(r.size * r.times for r in mine) - mine[0].target) <= max(r.size for r in mine)
    mixed = mixing.mix(docs, weight)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.times for r in taken)


def test_mix_takes_a_single_document_if_that_is_nearer_to_the_target(spark):
    rows = [(i, prose(i, 100), f"s{i:02}") for i in range(12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken = mixing.mixture(docs, lambda i: (5, 2, 1)[i % 3]).select("row.doc_id", F.size("shards")).collect()
    assert dict(taken) == {i: (2, 1, 0)[i % 3] for i in range(12)}


def test_split_quotas_are_exact():
    dealt = mixing.split_quotas([100, 0, 37, 5], 7)
    assert dealt.sum(axis=0).tolist() == [100, 0, 37, 5] and np.ptp(dealt.sum(axis=1)) <= 3


def test_near_duplicates_match_brute_force(docs):
    def shingles(text):
        words = lowered(text).split()
        return {tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))} if words else set()
    rows = [(r.doc_id, shingles(r.text)) for r in docs.collect()]
    group = list(range(len(rows)))
    for i, (_, a) in enumerate(rows):
        for j, (_, b) in enumerate(rows[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min((rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None), default=None)
             for g in group}
    got = near_dedup.near_duplicates(docs, width=3, percent=85).select("doc_id", "n_shingles", "component_id")
    assert Counter(map(tuple, got.collect())) == Counter((i, len(s), least[group[k]]) for k, (i, s) in enumerate(rows))


def test_sketches_estimate_similarity():
    values = np.random.default_rng(1).integers(0, 1 << 63, 300, dtype=np.uint64)
    sets = np.concatenate([np.sort(values[:200]), np.sort(values[100:]), values[:1]])
    sketch = sketches.fast_sketches(sets, np.array([0, 200, 400, 401, 401]), 512)
    assert abs((sketch[0] == sketch[1]).mean() - 1 / 3) < 0.1
    assert (sketch[:3] < np.iinfo(np.uint64).max).all()


def test_tokens_equal_the_library(spark, docs):
    folder = os.environ["TOKENIZER_DIR"]
    words = token_counts.load_tokenizer(os.path.join(folder, "word_bpe_49k.json"))
    plain = token_counts.load_tokenizer(os.path.join(folder, "byte_bpe_50k.json"))
    odd = ["Σίσυφος  İs\tO'Neill's <|endoftext|> x", "a\x1cb\x85c é", "aaaa" * 50, "12345 $$$!!", prose(9, 30_000)]
    texts = spark.createDataFrame([(t,) for t in odd], "text string").union(docs.select("text"))
    ids = texts.select("text", token_counts.token_count(texts["text"], "byte_bpe_50k.json").alias("n"),
                       bpe.encode(texts["text"], "word_bpe_49k.json").alias("ids"))
    for r in ids.withColumn("back", bpe.decode(F.col("ids"), "word_bpe_49k.json")).collect():
        expected = words.encode(r.text or "", add_special_tokens=False).ids
        assert r.ids == expected and r.back == words.decode(expected, skip_special_tokens=False)
        assert r.n == len(plain.encode(r.text or "", add_special_tokens=False))


def test_quality_rules(spark):
    good = "\n".join(prose(i, 20).capitalize() + "." for i in range(5))
    menu = "\n".join(" | ".join(prose(i, 12).split()) for i in range(5))
    rows = [(1, good), (2, menu), (3, "All rights reserved.\n" + good), (4, "ba do " * 60), (5, None), (6, good + "\n" + good)]
    got = {r.doc_id: r for r in quality_rules.judge(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {i for i, r in got.items() if r.kept} == {1, 3}
    assert got[3].cleaned == good and got[6].n_dup_lines == 5 and got[4].n_repeat_words == 120 and got[5].n_words == 0


def test_nearest_examples_match_brute_force():
    rng = random.Random(5)
    vectors = []
    for _ in range(700):
        v = {t: rng.random() for t in rng.sample(range(40), rng.randint(1, 5))}
        length = math.sqrt(sum(x * x for x in v.values()))
        vectors.append({t: x / length for t, x in v.items()})
    index = toxicity.ExampleIndex(vectors, [i % 2 for i in range(700)], 40)
    for query in vectors[:60]:
        exact = sorted((sum(w * v.get(t, 0) for t, w in query.items()) for v in vectors), reverse=True)[:16]
        assert np.allclose(index.nearest(query, 16)[1], [c for c in exact if c > 0])


def test_nearest_examples_with_common_and_rare_terms():
    # Terms grow rarer with their number: the first have columns of their own, the next share some, the last are looked up.
    rng = np.random.default_rng(3)
    dense = rng.random((600, 6000)) * (rng.random((600, 6000)) < 0.3 / (1 + np.arange(6000) / 400))
    dense /= np.sqrt((dense ** 2).sum(axis=1, keepdims=True))
    vectors = [{int(t): row[t] for t in np.flatnonzero(row)} for row in dense]
    index = toxicity.ExampleIndex(vectors, [0] * 600, 6000)
    shared = (index.rank >= toxicity.OWN_COLUMNS).sum()
    assert shared > toxicity.COLUMNS - toxicity.OWN_COLUMNS and (index.rank < 0).sum() > 1000
    for query in range(0, 600, 10):
        places, cosines = index.nearest(vectors[query], 16)
        exact = dense @ dense[query]
        assert np.allclose(cosines, np.sort(exact)[:-17:-1], atol=1e-6) and np.allclose(exact[places], cosines, atol=1e-6)


def test_terms_that_add_most_to_cosines_have_their_own_columns():
    # Every second term weighs 20 times as much as the others, which more examples hold.
    rng = np.random.default_rng(4)
    terms = np.arange(2 * toxicity.OWN_COLUMNS)
    dense = (rng.random((200, len(terms))) < np.where(terms % 2, 0.15, 0.3)) * np.where(terms % 2, 20.0, 1.0)
    dense /= np.sqrt((dense ** 2).sum(axis=1, keepdims=True))
    index = toxicity.ExampleIndex([{int(t): row[t] for t in np.flatnonzero(row)} for row in dense], [0] * 200, len(terms))
    alone = (index.rank >= 0) & (index.rank < toxicity.OWN_COLUMNS)
    assert (terms[alone] % 2).mean() > 0.95
    places, cosines = index.nearest({int(t): dense[7, t] for t in np.flatnonzero(dense[7])}, 16)
    assert places[0] == 7 and np.allclose(cosines, np.sort(dense @ dense[7])[:-17:-1], atol=1e-6)


def test_the_index_of_a_model_is_freed_after_scoring(spark):
    docs = spark.createDataFrame([(i, prose(i), i % 2) for i in range(20)], "doc_id long, text string, toxic int")
    model = toxicity.fit(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"))
    model.score(prose(1))
    assert not any(isinstance(x, toxicity.ExampleIndex) for x in gc.get_objects())


def test_toxicity_on_held_out_rows(spark):
    # "grobble" and its forms stand for insults here; the texts are made up.
    rows = [(i, prose(i, 30) + (f" grobble{i % 4} grobble" if i % 5 == 0 else ""), int(i % 5 == 0)) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    held = toxicity.held_out(F.col("doc_id"))
    model = toxicity.fit(docs.select("doc_id", "text"), docs.where(~held).select("doc_id", "toxic"))
    scored = docs.where(held).select("toxic", toxicity.toxicity(docs["text"], model).alias("score")).collect()
    assert all((r.score >= 0.5) == bool(r.toxic) for r in scored) and len(scored) > 40
    assert toxicity.fit(docs, docs.where("false")) == 0.0 and 0 <= model.score(None) < 0.5


def test_copies_of_toxic_examples_are_flagged_without_a_common_insult(spark):
    # Each text has words of its own, so no term is tied to the label by more than one example; all are made up.
    texts = [" ".join("".join(random.Random(f"{i} {n}").choices("abdegiklmnorstu", k=7)) for n in range(20)) for i in range(60)]
    rows = [(i, t + " " + prose(i, 20), int(i % 6 == 0)) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"))
    assert [int(model.score(text) >= 0.5) for _, text, _ in rows] == [toxic for _, _, toxic in rows]


def test_column_names_with_dots(docs):
    dotted = docs.withColumnRenamed("row", "meta.url")
    for kept in (exact_dedup.keep_one_copy(dotted), near_dedup.keep_one_of_each(dotted), mixing.mix(dotted, lambda i: 1)):
        assert kept.columns == dotted.columns and kept.count() > 0


@pytest.mark.parametrize("label", [0, 1])
def test_labels_of_one_kind(docs, label):
    known = docs.where("doc_id < 5").select("doc_id", F.lit(label).alias("toxic"))
    scored = docs.select(toxicity.toxicity(docs["text"], toxicity.fit(docs, known)).alias("score"))
    assert {r.score for r in scored.collect()} == {float(label)}
