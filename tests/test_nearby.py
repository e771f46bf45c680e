"""Nearest listings on the globe against plain SQL and a full comparison."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest

from tests.compare import assert_same
from tests.conftest import data_root, duck_for
from tidewater.operators import nearby
from tidewater.operators.nearby import EARTH_RADIUS, nearest_by_spot
from tidewater.plans import listings


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_comparable_prices_match_reference_sql(spark, folder):
    base = os.path.join(data_root(), folder)
    assert_same(listings.comparable_prices_job(spark, base), duck_for(base).sql(listings.COMPARABLE_PRICES_SQL))


def test_crowded_spots_poles_and_date_line(spark):
    rng = np.random.default_rng(5)
    spots = [(40.7, -74.0)] * 60 + [(0.0, 179.9999), (0.0, -179.9999), (90.0, 0.0), (89.999, 120.0), (-90.0, 5.0)]
    spots += list(zip(40.7 + rng.normal(size=80) / 50, -74 + rng.normal(size=80) / 50))
    rows = [(i, float(a), float(b), i % 7, "flat" if i % 3 else "room") for i, (a, b) in enumerate(spots)]
    df = spark.createDataFrame(rows, "id long, latitude double, longitude double, price long, kind string")
    found = {(r["kind"], r["latitude"], r["longitude"]): [(n["metres"], n["id"]) for n in r["near"]]
             for r in nearest_by_spot(df, "kind", 5).collect()}
    for _, a, b, _, kind in rows:
        near = []
        for i, c, d, _, other in rows:
            if other == kind:
                p, q, r, s = np.radians([a, b, c, d])
                half = np.sin((r - p) / 2) ** 2 + np.cos(p) * np.cos(r) * np.sin((s - q) / 2) ** 2
                near.append((int(np.floor(0.5 + 2 * EARTH_RADIUS * np.arcsin(min(1, np.sqrt(half))))), i))
        assert found[kind, a, b] == sorted(near)[:5]


def test_a_listing_alone_has_no_comparables(spark):
    df = spark.createDataFrame([(1, "room", 50, 1.0, 2.0)], "id long, room_type string, price long, latitude double, longitude double")
    assert [tuple(r) for r in listings.comparable_prices(df).collect()] == [(1, "room", 50, 0, None, None, None)]


def test_a_block_returns_one_row_per_search():
    """All neighbours of a search travel together, the nearest first."""
    places = pd.DataFrame({"block": 0, "id": [1, 2, 3], "price": [5.0, 6.0, 7.0], "x": [0.0, 30.0, 10.0], "y": 0.0, "z": 0.0})
    asked = pd.DataFrame({"block": 0, "blocks": 1, "spot": [1, 2], "x": [0.0, 30.0], "y": 0.0, "z": 0.0})
    found = nearby._closest(2, ["block"])(asked, places)
    assert [list(ids) for ids in found["id"]] == [[1, 3], [2, 3]]
    assert [list(metres) for metres in found["metres"]] == [[0, 10], [0, 20]]
