"""Small made-up inputs with answers known by hand."""

from __future__ import annotations

from pyspark.sql import functions as F

from tidewater.plans import listings as L
from tidewater.plans import shop


def test_funnel_integer_rates(spark):
    rows = [(1, 1, 1, "view"), (2, 2, 1, "view"), (3, 3, 1, "view"), (4, 1, 1, "cart"), (5, 2, 1, "cart"),
            (6, 1, 1, "purchase"), (7, 9, None, "wishlist")]
    ev = spark.createDataFrame(rows, "event_id long, user_id long, product_id long, event string")
    r = shop.sales_funnel(ev).first()
    assert (r.views, r.carts, r.purchase) == (3, 2, 1)
    assert (r.cart_conver, r.purchase_conver, r.total_conver) == (66, 50, 33)
    per = {x.product_id: x for x in shop.funnel_by_product(ev).collect()}
    assert per[None].views == 0 and per[None].cart_conver is None


def test_repeat_purchases(spark):
    users = spark.createDataFrame([(1,), (2,), (3,)], "user_id long")
    ev = spark.createDataFrame([(10, 2, "purchase"), (11, 3, "purchase"), (12, 3, "purchase"),
                                (13, 3, "purchase"), (13, 3, "purchase")],
                               "event_id long, user_id long, event string")
    got = {r.user_id: (r.first_orders, r.second_orders) for r in shop.first_repeat_orders(users, ev).collect()}
    assert got == {1: (0, 0), 2: (1, 0), 3: (1, 2)}
    assert shop.repeat_rate(users, ev).first().repeat_rate == 0.33


def _listings(spark, rows):
    cols = ["id", "price", "number_of_reviews", "minimum_nights"]
    df = spark.createDataFrame(rows, ", ".join(f"{c} long" for c in cols))
    return df.select(
        "id", F.lit("n").alias("name"), (F.col("id") % 3).alias("host_id"), F.lit("h").alias("host_name"),
        F.lit("D").alias("neighbourhood_group"), F.lit("N").alias("neighbourhood"),
        F.lit(40.0).alias("latitude"), F.lit(-73.0).alias("longitude"), F.lit("Private room").alias("room_type"),
        "price", "minimum_nights", "number_of_reviews", F.lit(None).cast("string").alias("last_review"),
        F.lit(None).cast("double").alias("reviews_per_month"),
        F.lit(1).cast("long").alias("calculated_host_listings_count"),
        F.lit(0).cast("long").alias("availability_365"))


def test_cleaning_rules(spark):
    raw = _listings(spark, [(1, 0, 50, 1), (2, 1000, 0, 1), (3, 1001, 9, 1), (4, 1001, 10, 1),
                            (5, -5, 0, 1), (6, 50, 0, 366), (2, 1000, 0, 1)])
    kept = sorted(r.id for r in L.clean_listings(raw).collect())
    assert kept == [2, 4, 5]


def test_single_listing_neighbourhood_is_premium(spark):
    raw = _listings(spark, [(1, 80, 1, 1)])
    assert L.price_tiers(L.clean_listings(raw)).first().price_type == "premium"


def test_segment_boundaries(spark):
    sizes = spark.createDataFrame([(1096,), (1097,)], "n long")
    out = sizes.select(F.when(F.ln("n") > 7, "high").otherwise("low").alias("d")).collect()
    assert [r.d for r in out] == ["low", "high"]
    rows = []
    next_id = 0
    for host, count in ((1, 9), (2, 10), (3, 50), (4, 51)):
        for _ in range(count):
            rows.append((next_id, host))
            next_id += 1
    df = spark.createDataFrame(rows, "id long, host_id long").withColumn("price", F.lit(10).cast("long"))
    seg = {r.host_id: r.host_size for r in L.host_size_segments(df).select("host_id", "host_size").distinct().collect()}
    assert seg == {1: "small", 2: "medium", 3: "medium", 4: "big"}


def test_rolling_mean_window(spark):
    df = spark.createDataFrame([(i, i, 300 + i) for i in range(1, 5)],
                               "id long, price long, number_of_reviews long")
    out = [r.rolling_reviews for r in L.rolling_reviews_by_price(df, window=3, min_reviews=200)
           .orderBy("row_no").collect()]
    assert out == [None, None, 302.0, 303.0]


def test_constant_column_correlation_is_null(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "a double, b double")
    r = {(x.col_a, x.col_b): x.r for x in L.correlation_matrix(df, ["a", "b"]).collect()}
    assert r[("a", "b")] is None and r[("a", "a")] == 1.0


def test_dashboard_slice_filters_and_empty_slice(spark):
    import tempfile

    from tidewater.plans import dashboard as D

    raw = _listings(spark, [(1, 80, 1, 1), (2, 90, 3, 1), (3, 100, 5, 1)])
    cleaned = L.clean_listings(raw)
    k = D.dashboard_slice(spark, cleaned, tempfile.mkdtemp(prefix="tidewater-dash-") + "/s",
                          room_types=["Private room"]).first()
    assert (k.listings, k.hosts, k.neighbourhoods, k.avg_reviews) == (3, 3, 1, 3.0)
    e = D.dashboard_slice(spark, cleaned, tempfile.mkdtemp(prefix="tidewater-dash-") + "/s",
                          room_types=["Shared room"]).first()
    assert (e.listings, e.hosts, e.neighbourhoods, e.avg_reviews) == (0, 0, 0, None)
