"""Prefix tries against one built turn by turn in plain Python, on made-up conversations."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from fleetcrumbs.llm import prefix_trie as tries
from fleetcrumbs.llm.contraction import subtree_sums

SCHEMA = "conv_id long, turn long, role string, text string, conv string, node string"


def conversations():
    """Made-up chats: shared openings, one long chat, missing and repeated turns, missing roles and texts."""
    draw = random.Random(5)
    rows = []
    for conv in range(40):
        rows += [(conv, t, "user" if t % 2 == 0 else "assistant", draw.choice(["hi", "yes  no", "a b c"]), "x", "y")
                 for t in range(draw.randint(1, 6))]
    rows += [(50, t, "user", f"step {t}", None, None) for t in range(60)]
    rows += [(51, t, "user", f"step {t}", None, None) for t in range(45)]
    return rows + [(52, None, "user", "hi", None, None), (52, 0, None, None, None, None), (52, 0, None, None, None, None),
                   (None, 0, "user", "hi", None, None), (53, 0, "", "", None, None)]


def expected(rows, silent=()):
    chats = {conv: [] for conv in silent}
    for conv, turn, role, text, *_ in rows:
        if conv is not None:
            chats.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    members = defaultdict(list)
    for conv, turns in chats.items():
        said = tuple(t[2:] for t in sorted(turns))
        for depth in range(len(said) + 1):
            members[said[:depth]].append(conv)
    nodes = []
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        parents = {n[:-1] for n in members if n}
        nodes.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
                      sum(len(n) == len(node) + 1 for n in below), sum(n not in parents for n in below),
                      sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in below if n)))
    return Counter(nodes)


@pytest.mark.parametrize("piece", [7, 4096])
def test_every_node(spark, monkeypatch, piece):
    monkeypatch.setattr(tries, "PIECE", piece)
    rows = conversations()
    silent = spark.createDataFrame([(1,), (60,)], "conv long")
    trie = tries.prefix_trie(tries.numbered_turns(spark.createDataFrame(rows, SCHEMA)), silent=silent)
    assert Counter(tuple(r) for r in trie.nodes.drop("node").collect()) == expected(rows, [1, 60])
    ends = trie.endings.join(trie.nodes.select("node", "depth"), "node").collect()
    lengths = Counter(r[0] for r in rows if r[0] is not None)
    assert {r.conv: r.depth for r in ends} == {**lengths, 60: 0}


def test_no_conversations(spark):
    trie = tries.prefix_trie(tries.numbered_turns(spark.createDataFrame([], SCHEMA)))
    assert trie.nodes.count() == 0 and trie.endings.count() == 0


def test_sums_over_a_deep_and_a_broad_tree(spark):
    """A chain of 200 nodes with a fan of 50 leaves at its end, and a second tree of one node."""
    parents = {0: None, **{i: i - 1 for i in range(1, 200)}, **{i: 199 for i in range(200, 250)}, 300: None}
    kids = Counter(parents.values())
    nodes = spark.createDataFrame([(n, p, kids[n], n) for n, p in parents.items()], "node long, parent long, n_children long, v long")
    want = dict.fromkeys(parents, 0)
    for n in parents:
        up = n
        while up is not None:
            want[up] += n
            up = parents[up]
    assert {r.node: r.v for r in subtree_sums(nodes, ["v"]).collect()} == want
