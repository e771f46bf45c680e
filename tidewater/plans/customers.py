"""Customer marketing: products bought together, open carts, retention and customer scores.

Inputs are the storefront tables. The click log holds redelivered copies of events (rows equal in
``event_id``), which change none of the results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.columns import iso_date
from tidewater.operators.ordering import attach_row, running_totals, value_counts
from tidewater.plans.listings import run_folder, write_table
from tidewater.session import cut_lineage
from tidewater.sources import read_table

BASKET_BLOCK = 500
"""Products of one basket that are paired in one go; larger baskets are cut into blocks."""


def basket_pairs(baskets: DataFrame, block: int = BASKET_BLOCK) -> DataFrame:
    """All pairs ``product_a`` < ``product_b`` of products in the same order, once per order.

    ``baskets`` holds distinct rows of ``order_id`` and ``product_id``. A basket with more than
    ``block`` products is cut into blocks by hash, and each pair of blocks is a join key of its own.
    """
    sizes = baskets.groupBy("order_id").agg(F.count(F.lit(1)).alias("__n")).where("__n > 1")
    blocks = F.floor(F.col("__n") / block) + 1
    items = baskets.join(sizes, "order_id").select(
        "order_id", "product_id", F.pmod(F.xxhash64("product_id"), blocks).alias("__own"),
        F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("__other"))
    a = items.withColumnRenamed("product_id", "product_a")
    b = items.select("order_id", F.col("product_id").alias("product_b"),
                     F.col("__own").alias("__other"), F.col("__other").alias("__own"))
    return a.join(b, ["order_id", "__own", "__other"]).where("product_a < product_b").select(
        "order_id", "product_a", "product_b")


def bought_together(lines: DataFrame) -> DataFrame:
    """How often two products share an order, and how much more often than by chance (lift)."""
    baskets = cut_lineage(lines.select("order_id", "product_id").distinct())
    orders = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("__orders"))
    n = baskets.agg(F.count_distinct("order_id")).scalar()
    pairs = basket_pairs(baskets).groupBy("product_a", "product_b").agg(
        F.count(F.lit(1)).cast("long").alias("orders_together"))
    both = pairs.join(orders.toDF("product_a", "orders_a"), "product_a").join(
        orders.toDF("product_b", "orders_b"), "product_b")
    together = F.col("orders_together").cast("double")
    return both.select(
        "product_a", "product_b", "orders_together", "orders_a", "orders_b",
        (together / F.col("orders_a")).alias("confidence_ab"),
        (together / F.col("orders_b")).alias("confidence_ba"),
        (together * n / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift"),
    )


def abandoned_carts(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Products a user put in the cart after last buying them, with the number of such events.

    Read from the latest event back, a cart event is open as long as no purchase has been passed.
    A purchase at the same instant closes it.
    """
    steps = events.where(F.col("event").isin("cart", "purchase") & F.col("product_id").isNotNull())
    back = Window.partitionBy("user_id", "product_id").orderBy(F.desc("event_time")).rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    bought = F.count_if(F.col("event") == "purchase").over(back)
    open_carts = steps.select("user_id", "product_id", "event_id", "event", "event_time", bought.alias("__bought")).where(
        "event = 'cart' AND __bought = 0")
    carts = open_carts.groupBy("user_id", "product_id").agg(
        F.max("event_time").alias("last_cart"), F.count_distinct("event_id").alias("cart_events"))
    return carts.join(catalog.select("product_id", "price"), "product_id", "left").select(
        "user_id", "product_id", "last_cart", "cart_events", "price")


def signup_retention(users: DataFrame, events: DataFrame) -> DataFrame:
    """Share of each signup month's users who buy in that month and in every later one."""
    month = lambda day: F.year(day) * 12 + F.month(day) - 1
    bought = events.where(F.col("event") == "purchase").select(
        "user_id", month(iso_date("event_date")).alias("__month")).where("__month IS NOT NULL").distinct()
    joined = users.select("user_id", F.trunc("signup_date", "month").alias("cohort_month"))
    active = cut_lineage(joined.join(bought, "user_id").groupBy("cohort_month", "__month").agg(
        F.count(F.lit(1)).alias("active_users")))
    last = active.agg(F.max("__month")).scalar()
    cohorts = joined.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_users"))
    start = month(F.col("cohort_month"))
    grid = cohorts.where(start <= last).select(
        "cohort_month", "cohort_users", F.explode(F.sequence(start, last)).alias("__month"))
    return grid.join(active, ["cohort_month", "__month"], "left").select(
        "cohort_month", (F.col("__month") - start).cast("int").alias("month_no"), "cohort_users",
        F.coalesce("active_users", F.lit(0)).cast("long").alias("active_users"),
        (F.coalesce("active_users", F.lit(0)) / F.col("cohort_users")).alias("retention"))


def worse_share_scores(df: DataFrame, measures: dict[str, str], levels: int = 5) -> DataFrame:
    """Score columns from 1 to ``levels`` by the share of rows that are strictly worse.

    ``measures`` maps each score's name to a column where higher is better; rows with NULL there have no score.
    A row scores above ``s`` if its value exceeds the value at position ``s * n / levels`` of the
    order from worst to best, so a few cut values per measure are all that is looked up.
    """
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("score"), F.col(col).cast("decimal(38,2)").alias("value"))
        for name, col in measures.items()])).alias("s")).select("s.*")
    counts = cut_lineage(value_counts(long, "value", ["score"]))
    sizes = counts.groupBy("score").agg(F.sum("t").alias("n"))
    upto = running_totals(counts, ["value"], {"__upto": F.col("t")}, by=["score"]).join(sizes, "score")
    cuts = upto.groupBy().agg(*[
        F.min(F.when((F.col("score") == name) & (F.col("__upto") * levels >= F.col("n") * s), F.col("value")))
        .alias(f"__{name}_{s}") for name in measures for s in range(1, levels)])
    scored = attach_row(df, cuts)
    for name, col in measures.items():
        above = sum(F.when(F.col(col) > F.col(f"__{name}_{s}"), 1).otherwise(0) for s in range(1, levels))
        scored = scored.withColumn(name, F.when(F.col(col).isNotNull(), 1 + above).cast("int"))
    return scored.select(*df.columns, *measures)


def customer_rfm(users: DataFrame, orders: DataFrame, lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Orders, revenue, recency and scores of every registered user.

    Revenue adds up per order first: quantities of repeated lines count once, and lines without a
    price or quantity add nothing. Users without orders have neither recency nor scores.
    """
    priced = lines.distinct().join(catalog.select("product_id", "price"), "product_id")
    value = priced.groupBy("order_id").agg(F.sum(F.col("price") * F.col("quantity")).alias("__value"))
    own = orders.join(users.select("user_id"), "user_id", "left_semi")
    per_user = own.join(value, "order_id", "left").groupBy("user_id").agg(
        F.count(F.lit(1)).alias("orders"), F.max("order_date").alias("__last"), F.sum("__value").alias("__revenue"))
    last = own.agg(F.max("order_date")).scalar()
    revenue = F.coalesce("__revenue", F.lit(0)).cast("decimal(38,2)")
    days = F.date_diff(last, F.col("__last"))
    table = cut_lineage(users.select("user_id").join(per_user, "user_id", "left").select(
        "user_id", F.coalesce("orders", F.lit(0)).cast("long").alias("orders"), revenue.alias("revenue"),
        days.alias("recency_days"), (-days).alias("__recent"),
        F.when(F.col("__last").isNotNull(), F.col("orders")).alias("__often"),
        F.when(F.col("__last").isNotNull(), revenue).alias("__spent")))
    scored = worse_share_scores(table, {"r_score": "__recent", "f_score": "__often", "m_score": "__spent"})
    return scored.select("user_id", "orders", "revenue", "recency_days", "r_score", "f_score", "m_score")


# ---------------------------------------------------------------- jobs over a table folder


def bought_together_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of products ordered together, with confidence and lift."""
    return bought_together(read_table(spark, base_dir, "order_lines"))


def abandoned_carts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products put in the cart and not bought since."""
    return abandoned_carts(read_table(spark, base_dir, "shop_events"), read_table(spark, base_dir, "catalog"))


def signup_retention_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Buyers per signup month and month since."""
    return signup_retention(read_table(spark, base_dir, "shop_users"), read_table(spark, base_dir, "shop_events"))


def customer_rfm_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the customer table to a new run folder and return it."""
    names = ("shop_users", "shop_orders", "order_lines", "catalog")
    table = customer_rfm(*(read_table(spark, base_dir, name) for name in names))
    return write_table(table, f"{run_folder(spark, 'customer_rfm')}/customers")


# ---------------------------------------------------------------- reference SQL (DuckDB)

BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_lines),
o AS (SELECT product_id, count(*) AS orders FROM b GROUP BY ALL),
p AS (SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS orders_together
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY ALL)
SELECT product_a, product_b, orders_together, a.orders AS orders_a, c.orders AS orders_b,
       orders_together / a.orders AS confidence_ab, orders_together / c.orders AS confidence_ba,
       orders_together * (SELECT count(DISTINCT order_id) FROM b) / (a.orders * c.orders) AS lift
FROM p JOIN o a ON a.product_id = product_a JOIN o c ON c.product_id = product_b
"""

ABANDONED_CARTS_SQL = """
WITH e AS (SELECT DISTINCT event_id, user_id, product_id, event, event_time FROM shop_events
           WHERE event IN ('cart', 'purchase') AND product_id IS NOT NULL),
p AS (SELECT user_id, product_id, max(event_time) AS bought FROM e WHERE event = 'purchase' GROUP BY ALL)
SELECT user_id, product_id, max(event_time) AS last_cart, count(DISTINCT event_id) AS cart_events,
       any_value(price) AS price
FROM e LEFT JOIN p USING (user_id, product_id) LEFT JOIN catalog USING (product_id)
WHERE event = 'cart' AND (bought IS NULL OR event_time > bought)
GROUP BY user_id, product_id
"""

SIGNUP_RETENTION_SQL = r"""
WITH u AS (SELECT user_id, CAST(date_trunc('month', signup_date) AS DATE) AS cohort_month FROM shop_users),
b AS (SELECT DISTINCT user_id, cohort_month,
             date_diff('month', cohort_month, CAST(TRY_CAST(event_date AS DATE) AS DATE)) AS month_no,
             date_trunc('month', TRY_CAST(event_date AS DATE)) AS bought
      FROM shop_events JOIN u USING (user_id)
      WHERE event = 'purchase' AND regexp_full_match(event_date, '\d{4}-\d{2}-\d{2}')
        AND TRY_CAST(event_date AS DATE) IS NOT NULL),
c AS (SELECT cohort_month, count(*) AS cohort_users,
             date_diff('month', cohort_month, (SELECT CAST(max(bought) AS DATE) FROM b)) AS months
      FROM u GROUP BY cohort_month),
g AS (SELECT cohort_month, cohort_users, unnest(range(0, months + 1)) AS month_no FROM c WHERE months >= 0)
SELECT g.cohort_month, CAST(g.month_no AS INTEGER) AS month_no, cohort_users, count(b.user_id) AS active_users,
       count(b.user_id) / cohort_users AS retention
FROM g LEFT JOIN b ON b.cohort_month = g.cohort_month AND b.month_no = g.month_no
GROUP BY g.cohort_month, g.month_no, cohort_users
"""

CUSTOMER_RFM_SQL = """
WITH o AS (SELECT * FROM shop_orders WHERE user_id IN (SELECT user_id FROM shop_users)),
v AS (SELECT order_id, sum(price * quantity) AS v FROM (SELECT DISTINCT * FROM order_lines)
      JOIN catalog USING (product_id) GROUP BY order_id),
s AS (SELECT user_id, count(*) AS orders, CAST(coalesce(sum(v), 0) AS DECIMAL(38,2)) AS revenue,
             date_diff('day', max(order_date), (SELECT max(order_date) FROM o)) AS recency_days
      FROM o LEFT JOIN v USING (order_id) GROUP BY user_id),
r AS (SELECT *, count(*) OVER () AS n, rank() OVER (ORDER BY recency_days DESC) - 1 AS rw,
             rank() OVER (ORDER BY orders) - 1 AS fw, rank() OVER (ORDER BY revenue) - 1 AS mw FROM s)
SELECT user_id, coalesce(orders, 0) AS orders, coalesce(revenue, 0) AS revenue, CAST(recency_days AS INTEGER),
       CAST(1 + 5 * rw // n AS INTEGER), CAST(1 + 5 * fw // n AS INTEGER), CAST(1 + 5 * mw // n AS INTEGER)
FROM shop_users LEFT JOIN r USING (user_id)
"""
