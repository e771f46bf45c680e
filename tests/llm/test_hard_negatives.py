"""Hard negatives against a full comparison, with odd rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tidewater.llm import hard_negatives

KIND = "id long, label int, vector array<double>, score int"


def _plain(rows: list[tuple], k: int = 5) -> set[tuple]:
    found = set()
    x = {i: np.floor(256 * np.array(v)).astype(int) for i, _, v, _ in rows}
    for anchor, own, _, _ in rows:
        if anchor % 10:
            continue
        near = sorted((-int(x[i] @ x[anchor]), i, label) for i, label, v, _ in rows if i != anchor and len(v) == len(x[anchor]))
        for score, positive, _ in [n for n in near if n[2] == own][:k]:
            hard = [n for n in near if n[2] != own and 80 * -score <= 100 * -n[0] <= 100 * -score][:k]
            found |= {(anchor, positive, r + 1, i, -score, -s) for r, (s, i, _) in enumerate(hard)}
    return found


def test_matches_full_comparison(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "TILE_ROWS", 100)  # several tiles, parts and blocks even for few rows
    monkeypatch.setattr(hard_negatives, "PART_ROWS", 60)
    monkeypatch.setattr(hard_negatives, "SEARCHES", 70)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(5, 6))
    x = np.concatenate([centres[rng.integers(0, 5, 500)] + 0.4 * rng.normal(size=(500, 6)), np.tile(centres[0], (200, 1))])
    rows = [(i, int(rng.integers(0, 4)), v.tolist(), 0) for i, v in enumerate(x)]
    rows += [(i, i % 2, rng.normal(size=3).tolist(), 0) for i in range(700, 760)]
    odd = [(800, 1, None, 0), (810, None, [1.0] * 6, 0), (820, 1, [float("nan")] * 6, 0), (830, 1, [None] * 6, 0), (840, 1, [float("inf")] * 6, 0)]
    df = spark.createDataFrame([*rows, *odd, rows[30]], KIND)
    found = [tuple(r) for r in hard_negatives.mine_hard_negatives(df, F.col("id") % 10 == 0).collect()]
    assert len(found) == len(set(found)) and set(found) == _plain(rows)


def test_no_rows(spark):
    assert hard_negatives.mine_hard_negatives(spark.createDataFrame([], KIND), F.lit(True)).count() == 0
