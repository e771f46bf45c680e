"""Shop jobs against their reference SQL, on the sf0.01 tables and the odd-rows copy."""

from __future__ import annotations

import os

import pytest

from tests.compare import assert_same
from tests.conftest import data_root, duck_for
from tidewater.plans import shop

CASES = [
    ("sales_funnel", shop.sales_funnel_job, shop.SALES_FUNNEL_SQL),
    ("funnel_by_product", shop.funnel_by_product_job, shop.FUNNEL_BY_PRODUCT_SQL),
    ("shop_overview", shop.shop_overview_job, shop.SHOP_OVERVIEW_SQL),
    ("category_income", shop.category_income_job, shop.CATEGORY_INCOME_SQL),
    ("top_buyers", shop.top_buyers_job, shop.TOP_BUYERS_SQL),
    ("first_repeat_orders", shop.first_repeat_orders_job, shop.FIRST_REPEAT_ORDERS_SQL),
    ("repeat_rate", shop.repeat_rate_job, shop.REPEAT_RATE_SQL),
    ("top_purchased", shop.top_purchased_job, shop.TOP_PURCHASED_SQL),
    ("top_viewed", shop.top_viewed_job, shop.TOP_VIEWED_SQL),
    ("active_days", shop.active_days_job, shop.ACTIVE_DAYS_SQL),
    ("daily_sales", shop.daily_sales_job, shop.DAILY_SALES_SQL),
    ("popular_categories", shop.popular_categories_job, shop.POPULAR_CATEGORIES_SQL),
    ("shop_integrity_check", shop.shop_integrity_check_job, shop.SHOP_INTEGRITY_CHECK_SQL),
    ("purchase_sequence", shop.purchase_sequence_job, shop.PURCHASE_SEQUENCE_SQL),
    ("funnel_by_category", shop.funnel_by_category_job, shop.FUNNEL_BY_CATEGORY_SQL),
    ("monthly_order_value", shop.monthly_order_value_job, shop.MONTHLY_ORDER_VALUE_SQL),
    ("load_shop_tables", shop.load_shop_tables_job, shop.LOAD_SHOP_TABLES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, folder, name, job, sql):
    base = os.path.join(data_root(), folder)
    assert_same(job(spark, base), duck_for(base).sql(sql))
