"""The cover-tree join against a full comparison, with odd vectors."""

from __future__ import annotations

import numpy as np

from tidewater.llm import cover_tree


def test_links_and_groups_match_full_comparison(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(30, 8))
    x = np.concatenate([centres[rng.integers(0, 30, 500)] + 0.25 * rng.normal(size=(500, 8)), rng.normal(size=(300, 8))])
    x = np.concatenate([x, x[:40]])
    odd = [None, [0.0] * 8, [float("nan")] + [1.0] * 7, [float("inf")] * 8, [None] + [1.0] * 7, []]
    rows = [(i, v) for i, v in enumerate([*x.tolist(), *odd])]
    found = cover_tree.near_duplicate_vectors(spark.createDataFrame(rows, "id long, embedding array<double>"))
    got = {r["id"]: (r["n_links"], r["component_id"]) for r in found.collect()}

    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    group = np.arange(len(x))
    while True:
        lower = np.where(linked, group[None, :], len(x)).min(1)
        if (lower == group).all():
            break
        group = lower
    expected = {i: (int(linked[i].sum()) - 1, int(group[i])) for i in range(len(x))}
    expected |= {i: (0, i) for i in range(len(x), len(rows))}
    assert got == expected


def test_no_vectors(spark):
    empty = spark.createDataFrame([], "id long, embedding array<float>")
    assert cover_tree.near_duplicate_vectors(empty).count() == 0


def test_forest_keeps_groups_whole():
    linked = np.ones((50, 60), bool)
    assert len(cover_tree.forest(linked)) == 109


def test_each_vector_length_is_searched(spark):
    rng = np.random.default_rng(4)
    pairs = [(length, rng.normal(size=length)) for length in (8, 5) for _ in range(100)]
    vectors = [[1.0, 2.0, 3.0], *(v.tolist() for _, x in pairs for v in (x, x + 0.001))]
    found = cover_tree.near_duplicate_vectors(
        spark.createDataFrame(list(enumerate(vectors)), "id long, embedding array<double>"), cosine=0.9999
    )
    got = {r["id"]: (r["n_links"], r["component_id"]) for r in found.collect()}
    for i in range(1, len(vectors), 2):
        assert got[i] == got[i + 1] == (1, i)
    assert got[0] == (0, 0)
