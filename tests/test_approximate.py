"""Approximate jobs stay within their stated error bounds against exact answers."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

from tests.conftest import data_root
from tidewater.plans import listings as L
from tidewater.plans import price_studies as P
from tidewater.plans import shop

VALID = ("regexp_full_match(event_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
         "AND try_strptime(event_date, '%Y-%m-%d') IS NOT NULL")


def test_product_reach_bounds(spark, sf_dir):
    got = shop.approx_product_reach_job(spark, sf_dir).toPandas().set_index("product_id")
    path = os.path.join(sf_dir, "shop_events.parquet")
    exp = duckdb.sql(f"""
        SELECT product_id,
               count(DISTINCT CASE WHEN event = 'view' THEN user_id END) AS v,
               count(DISTINCT CASE WHEN event = 'cart' THEN user_id END) AS c,
               count(DISTINCT CASE WHEN event = 'purchase' THEN user_id END) AS p
        FROM '{path}' WHERE product_id IS NOT NULL AND event IN ('view', 'cart', 'purchase')
        GROUP BY product_id""").df().set_index("product_id")
    assert set(got.index) == set(exp.index)
    j = got.join(exp)
    est = np.concatenate([j.view_users, j.cart_users, j.purchase_users]).astype(float)
    true = np.concatenate([j.v, j.c, j.p]).astype(float)
    err = np.abs(est - true)
    ok = err <= np.maximum(0.05 * true, 2)
    assert ok.mean() >= 0.99
    assert (err <= 0.15 * true + 1e-9).all()


def test_daily_active_users_bounds(spark):
    base = os.path.join(data_root(), "odd")
    got = shop.approx_daily_active_users_job(spark, base).toPandas().set_index("event_date")
    path = os.path.join(base, "shop_events.parquet")
    exp = duckdb.sql(f"""
        SELECT CAST(try_strptime(event_date, '%Y-%m-%d') AS DATE) AS d, count(DISTINCT user_id) AS n
        FROM '{path}' WHERE {VALID} GROUP BY 1""").df().set_index("d")
    got.index = pd.to_datetime(got.index)
    exp.index = pd.to_datetime(exp.index)
    assert set(got.index) == set(exp.index)
    j = got.join(exp)
    assert (np.abs(j.active_users - j.n) <= np.maximum(0.05 * j.n, 2)).all()


def test_price_quantile_estimates_rank_within_one_percent(spark, sf_dir):
    cleaned = L.clean_listings(L.read_table(spark, sf_dir, "listings"))
    got = P.approx_price_quantiles(cleaned).toPandas()
    pdf = cleaned.select("neighbourhood_group", "room_type", "price").toPandas()
    for r in got.itertuples():
        prices = np.sort(pdf[(pdf.neighbourhood_group == r.neighbourhood_group)
                             & (pdf.room_type == r.room_type)].price.to_numpy())
        n = len(prices)
        assert r.n == n and r.price_estimate in set(prices)
        target = math.ceil(r.prob * n)
        ranks = np.nonzero(prices == r.price_estimate)[0] + 1
        assert np.min(np.abs(ranks - target)) <= max(1, 0.01 * n)
