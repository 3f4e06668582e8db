"""Near duplicates among made-up vectors against all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from fleetcrumbs.llm import vector_dedup

SCHEMA = "vec_id long, embedding array<float>, label int, root string, size string"


def made_up_vectors():
    """A dense group, a chain whose ends are far apart, equal vectors, scaled ones, and vectors without a direction."""
    draw = np.random.default_rng(3)
    centre = draw.standard_normal(8)
    dense = [centre / np.linalg.norm(centre) + 0.03 * draw.standard_normal(8) for _ in range(40)]
    arc = [[np.cos(a), np.sin(a), *[0] * 6] for a in np.radians(np.arange(0, 200, 6))]
    lone = list(draw.standard_normal((60, 8)))
    vectors = [list(map(float, v)) for v in [*dense, *arc, *lone, lone[0], lone[0], lone[1] * 1e30, lone[2] * 1e-30]]
    vectors += [None, [], [0.0] * 8, [1.0, None, *[0.0] * 6], [float("nan")] * 8, [float("inf")] * 8, [1.0, 0.0], [2.0, 0.0]]
    return [(i + 5, v, 0, "x", "y") for i, v in enumerate(vectors)] + [(None, vectors[0], 0, "x", "y"), (5, vectors[0], 0, "x", "y")]


def all_pairs(rows, least):
    """Links and least reachable id of each row, by its place; rows without id or direction have none."""
    units = {}
    for i, (vec_id, v, *_) in enumerate(rows):
        v = None if v is None or any(x is None for x in v) else np.float32(v).astype(float)
        if vec_id is not None and v is not None and len(v) and np.isfinite(v).all() and v.any():
            v = v / np.abs(v).max()
            units[i] = v / np.linalg.norm(v)
    links = {i: [j for j in units if j != i and len(units[i]) == len(units[j]) and units[i] @ units[j] >= least] for i in units}
    result = []
    for i, (vec_id, *_) in enumerate(rows):
        seen, todo = {i}, [i]
        while todo:
            new = set(links.get(todo.pop(), ())) - seen
            seen |= new
            todo += new
        result.append((vec_id, len(links.get(i, ())), vec_id if i not in units else min(rows[j][0] for j in seen)))
    return result


@pytest.mark.parametrize("block", [16, 2048])
def test_links_and_groups(spark, monkeypatch, block):
    monkeypatch.setattr(vector_dedup, "BLOCK", block)
    rows = made_up_vectors()
    found = vector_dedup.near_vectors(spark.createDataFrame(rows, SCHEMA), window=min(block, 512), recall=0.9999)
    key = str
    assert sorted([tuple(r)[:3] for r in found.collect()], key=key) == sorted(all_pairs(rows, 0.95), key=key)
    assert all(r.kept == (r.vec_id == r.component_id) for r in found.collect())


def test_no_vectors(spark):
    assert vector_dedup.near_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_pairs_among_many_vectors_are_found(spark):
    """600 pairs at a cosine of about 0.96 among 3,000 vectors, with windows far smaller than the table."""
    draw = np.random.default_rng(9)
    lone = draw.standard_normal((3000, 32))
    lone /= np.linalg.norm(lone, axis=1, keepdims=True)
    aside = draw.standard_normal((600, 32)) * 0.29 / np.sqrt(32)
    near = lone[:600] + aside
    linked = ((lone[:600] * near).sum(axis=1) / np.linalg.norm(near, axis=1) >= 0.95).sum()
    rows = [(i, list(map(float, v)), 0, "", "") for i, v in enumerate([*lone, *near])]
    found = vector_dedup.near_vectors(spark.createDataFrame(rows, SCHEMA), window=32, recall=0.95)
    assert linked > 300 and found.where("n_links > 0").count() >= 2 * linked * 0.95
