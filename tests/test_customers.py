"""Customer jobs against their reference SQL, and cases the tables rarely hold."""

from __future__ import annotations

import datetime as dt
import os
from itertools import combinations

import pytest

from tests.compare import assert_same
from tests.conftest import data_root, duck_for
from tidewater.plans import customers

CASES = [
    ("bought_together", customers.bought_together_job, customers.BOUGHT_TOGETHER_SQL),
    ("abandoned_carts", customers.abandoned_carts_job, customers.ABANDONED_CARTS_SQL),
    ("signup_retention", customers.signup_retention_job, customers.SIGNUP_RETENTION_SQL),
    ("customer_rfm", customers.customer_rfm_job, customers.CUSTOMER_RFM_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf_dir, name, job, sql):
    assert_same(job(spark, sf_dir), duck_for(sf_dir).sql(sql))


@pytest.mark.parametrize("name,job,sql", CASES[:2], ids=[c[0] for c in CASES[:2]])
def test_repeated_rows(spark, name, job, sql):
    base = os.path.join(data_root(), "odd")
    assert_same(job(spark, base), duck_for(base).sql(sql))


def test_large_baskets_are_paired_in_blocks(spark):
    rows = [(1, p) for p in range(50)] + [(2, 3), (2, 7), (3, 1)]
    baskets = spark.createDataFrame(rows, "order_id long, product_id long")
    found = sorted(map(tuple, customers.basket_pairs(baskets, block=8).collect()))
    assert found == sorted([(1, a, b) for a, b in combinations(range(50), 2)] + [(2, 3, 7)])


def test_purchase_at_the_same_instant_closes_the_cart(spark):
    at = lambda hour: dt.datetime(2024, 1, 1, hour)
    rows = [(1, 1, 1, "cart", at(1)), (2, 1, 1, "purchase", at(1)),
            (3, 1, 2, "purchase", at(1)), (4, 1, 2, "cart", at(2)), (4, 1, 2, "cart", at(2)), (5, 1, 2, "cart", at(3)),
            (6, 2, 1, "cart", at(1)), (7, 2, 1, "view", at(5))]
    events = spark.createDataFrame(rows, "event_id long, user_id long, product_id long, event string, event_time timestamp_ntz")
    catalog = spark.createDataFrame([(1, None)], "product_id long, price decimal(12,2)")
    found = {tuple(r) for r in customers.abandoned_carts(events, catalog).collect()}
    assert found == {(1, 2, at(3), 2, None), (2, 1, at(1), 1, None)}


def test_equal_values_share_a_score(spark):
    values = [1, 1, 1, 2, 2, 5, 5, 5, 5, 9, None]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, v long")
    found = {r["id"]: r["s"] for r in customers.worse_share_scores(df, {"s": "v"}).collect()}
    known = [v for v in values if v is not None]
    assert found == {
        i: None if v is None else 1 + 5 * sum(x < v for x in known) // len(known) for i, v in enumerate(values)}
