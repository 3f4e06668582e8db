"""Merkle manifests against a tree built in plain Python, on made-up rows."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from fleetcrumbs.llm.manifest import folded, leaf_digest, merkle_manifest

COLUMNS = ["doc_id", "lang", "text"]


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    return digest(*["-" if row[c] is None else f"{len(str(row[c]).encode())}:{row[c]}" for c in COLUMNS])


def root_of(nodes, fanout):
    while len(nodes) > 1:
        nodes = [digest(*nodes[i:i + fanout]) for i in range(0, len(nodes), fanout)]
    return nodes[0]


@pytest.fixture(scope="module")
def docs(spark):
    """Languages of one to 70 rows, with a missing language, text and id, a repeated row and clashing column names."""
    rows = [(i, "en", f"é {i}", "x", 1) for i in range(70)] + [(i, "de", "", "x", 2) for i in range(100, 109)]
    rows += [(200, None, None, None, None), (201, "", "alone", "x", 3), (None, "de", "no id", "x", 4), rows[3]]
    return spark.createDataFrame(rows, "doc_id long, lang string, text string, `tree.size` string, position int")


@pytest.mark.parametrize("fanout", [2, 3, 20])
def test_roots_and_proofs(docs, fanout):
    rows = docs.collect()
    groups = sorted({r.lang for r in rows}, key=lambda g: (g is not None, (g or "").encode()))
    order = {g: sorted((r for r in rows if r.lang == g), key=lambda r: (r.doc_id is not None, r.doc_id or 0)) for g in groups}
    subroots = {g: root_of([leaf_of(r) for r in order[g]], fanout) for g in groups}
    root = root_of([subroots[g] for g in groups], fanout)
    made = merkle_manifest(docs, COLUMNS, fanout=fanout, keep=["lang", "tree.size"]).withColumn(
        "led_to", folded(F.col("leaf"), F.col("proof"))).collect()
    assert sorted(r.leaf for r in made) == sorted(map(leaf_of, rows))
    assert all((r.subroot, r.root, r.led_to) == (subroots[r.lang], root, root) for r in made)


def test_a_changed_row_leads_elsewhere(docs):
    delivered = docs.withColumn("delivered", leaf_digest([docs.doc_id, docs.lang, F.upper("text")]))
    made = merkle_manifest(delivered, COLUMNS, keep=["text", "delivered"])
    for r in made.withColumn("same", folded(F.col("delivered"), F.col("proof")) == F.col("root")).collect():
        assert r.same == (r.text is None or r.text == r.text.upper())


def test_one_group_and_no_rows(docs):
    assert merkle_manifest(docs.where("false"), COLUMNS).count() == 0
    whole = merkle_manifest(docs, COLUMNS, group=None).select("root", "subroot").distinct().collect()
    assert len(whole) == 1 and whole[0].root == whole[0].subroot
