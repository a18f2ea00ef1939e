"""Links and groups of similar vectors against all pairs."""

import math

import numpy as np
import pytest

from tidelake.llm import vectors


@pytest.mark.parametrize("cell, block", [(512, 1024), (40, 16)])
def test_links_match_all_pairs(spark, monkeypatch, cell, block):
    monkeypatch.setattr(vectors, "CELL", cell)
    monkeypatch.setattr(vectors, "BLOCK", block)
    rng = np.random.default_rng(3)
    base = rng.standard_normal((120, 16))
    near = np.concatenate([base[:40] + rng.standard_normal((40, 16)) * s for s in (0.0, 0.1, 0.2, 0.3)])
    rows = [r.tolist() for r in np.concatenate([base, near, np.repeat(base[:1], 30, 0)])]
    rows += [None, [], [0.0] * 16, [math.nan] * 16, [math.inf] + [1.0] * 15, [None] + [1.0] * 15, [1.0, 2.0], [2.0, 4.0]]
    data = [(i, r, "own") for i, r in enumerate(rows)]
    found = {r["vec_id"]: r for r in vectors.similar_vectors(spark.createDataFrame(data, "vec_id long, embedding array<double>, kept string")).collect()}
    sound = lambda r: bool(r) and None not in r and all(map(math.isfinite, r)) and any(r)
    links = {i: set() for i in range(len(rows))}
    for i, a in enumerate(rows):
        for j, b in enumerate(rows[:i]):
            if sound(a) and sound(b) and len(a) == len(b) and np.dot(a, b) / np.linalg.norm(a) / np.linalg.norm(b) >= 0.95:
                links[i].add(j)
                links[j].add(i)
    right = sum(found[i]["n_links"] == len(links[i]) for i in links)
    assert len(found) == len(rows) and right >= 0.99 * len(rows)
    assert all(found[i]["n_links"] <= len(links[i]) for i in links)
    for i in links:
        seen, todo = {i}, [i]
        while todo:
            new = links[todo.pop()] - seen
            seen |= new
            todo += new
        assert found[i]["component_id"] == min(seen) and found[i]["kept"] == (min(seen) == i)


def test_no_vectors(spark):
    assert vectors.similar_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_near_copies_give_one_row_each(spark):
    rng = np.random.default_rng(5)
    near = rng.standard_normal(16) + rng.standard_normal((300, 16)) * 0.01
    rows = spark.createDataFrame([(i, r.tolist(), 1) for i, r in enumerate(near)], "id long, vector array<double>, copies long")
    found = vectors.linked(rows, 16, 0.95).collect()
    assert len(found) == 300 and all(r["b"] == found[0]["b"] and r["others"] == 299 for r in found)
