"""Shop analytics: totals, funnels, repeat purchases, top products and daily sales.

Inputs are the storefront tables: ``catalog`` (products), ``shop_users``,
``shop_orders``, ``order_lines`` and the click log ``shop_events``. The click log is
the large table; it is stored with redelivered copies (rows equal in ``event_id``) and
with malformed dates, so every job states how it treats them.

Design notes for large logs:

* Distinct-user counts per step are computed from one row per (key, user) with step
  flags, so a single partially aggregated shuffle replaces Spark's ``Expand`` of
  several ``COUNT(DISTINCT)``. A hot product spreads over many (product, user) keys.
* The catalog is joined after the log has been reduced to one row per product (or
  per (day, product)), so the join input no longer grows with the log.
* Events are deduplicated by ``event_id`` only where a job counts events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.columns import int_div_percent, iso_date, round_money
from tidewater.operators.ordering import running_totals
from tidewater.sources import read_table

FUNNEL_STEPS = ("view", "cart", "purchase")
_FUNNEL_COLS = ("views", "carts", "purchase")


def _t(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, base_dir, name)


def purchases(events: DataFrame) -> DataFrame:
    """Purchase events (``event`` exactly ``purchase``), each ``event_id`` once."""
    return events.where(F.col("event") == "purchase").dropDuplicates(["event_id"])


def _step_flags(events: DataFrame, keys: list[str]) -> DataFrame:
    """One row per (keys, user_id) with a 0/1 flag per funnel step."""
    flags = [
        F.max(F.when(F.col("event") == step, 1).otherwise(0)).alias(f"__{col}")
        for step, col in zip(FUNNEL_STEPS, _FUNNEL_COLS)
    ]
    return events.groupBy(*keys, "user_id").agg(*flags)


def _funnel_rates(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.select(
        *keys,
        *[F.col(c).cast("long").alias(c) for c in _FUNNEL_COLS],
        int_div_percent("carts", "views").alias("cart_conver"),
        int_div_percent("purchase", "carts").alias("purchase_conver"),
        int_div_percent("purchase", "views").alias("total_conver"),
    )


def sales_funnel(events: DataFrame) -> DataFrame:
    """Distinct users per step over the whole log, with truncated integer conversions.

    Steps are counted independently (no ordering), so a rate can exceed 100.
    """
    flags = _step_flags(events.where(F.col("event").isin(*FUNNEL_STEPS)), [])
    totals = flags.agg(*[F.coalesce(F.sum(f"__{c}"), F.lit(0)).alias(c) for c in _FUNNEL_COLS])
    return _funnel_rates(totals, [])


def funnel_by_product(events: DataFrame) -> DataFrame:
    """The funnel per ``product_id`` (NULL is a group).

    Every product seen in the log appears, with zero counts when none of its events is
    a funnel step. Rows are unordered: sort by ``purchase`` descending to rank by buyers
    (a global sort of all products is left to the reader of the result).
    """
    flags = _step_flags(events, ["product_id"])
    totals = flags.groupBy("product_id").agg(
        *[F.sum(f"__{c}").alias(c) for c in _FUNNEL_COLS]
    )
    return _funnel_rates(totals, ["product_id"])


def shop_overview(users: DataFrame, orders: DataFrame, lines: DataFrame,
                  catalog: DataFrame) -> DataFrame:
    """Headline figures, each from its own table, as one row of scalar subqueries.

    ``total_users`` merges namesakes (distinct names) and ``total_products`` counts
    distinct order lines, as the shop's reporting has always defined them.
    """
    n_users = users.agg(F.count_distinct("name")).scalar()
    n_orders = orders.agg(F.count("order_id")).scalar()
    n_lines = lines.where(F.col("product_id").isNotNull()).distinct().agg(F.count(F.lit(1))).scalar()
    mean_price = catalog.agg(round_money(F.sum("price") / F.count("price"))).scalar()
    return users.sparkSession.range(1).select(
        n_users.cast("long").alias("total_users"),
        n_orders.cast("long").alias("total_orders"),
        n_lines.cast("long").alias("total_products"),
        mean_price.cast("decimal(16,2)").alias("avg_price"),
    )


def category_income(catalog: DataFrame, lines: DataFrame) -> DataFrame:
    """Revenue per category: sum of catalogue price times quantity over distinct lines.

    Quantities are summed per product before the catalogue join, so the join sees one
    row per product whatever the number of lines.
    """
    per_product = (
        lines.distinct()
        .where(F.col("quantity").isNotNull())
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("__qty"))
    )
    joined = per_product.join(catalog.select("product_id", "category", "price"), "product_id")
    return joined.groupBy("category").agg(
        F.sum(F.col("price") * F.col("__qty")).cast("decimal(38,2)").alias("income")
    )


def top_buyers(events: DataFrame, catalog: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` users with the most distinct purchased products and their mean check.

    ``avg_check`` is the mean catalogue price over the user's purchase events whose
    product has a price (a catalogue mean, not an order value).
    """
    buys = purchases(events).select("user_id", "product_id")
    per_product = buys.groupBy("user_id", "product_id").agg(F.count(F.lit(1)).alias("__n"))
    priced = per_product.join(
        catalog.select("product_id", "price"), "product_id", "left"
    )
    per_user = priced.groupBy("user_id").agg(
        F.count("product_id").alias("products"),
        F.sum(F.col("price") * F.col("__n")).alias("__total"),
        F.sum(F.when(F.col("price").isNotNull(), F.col("__n"))).alias("__priced"),
    )
    out = per_user.select(
        "user_id",
        F.col("products").cast("long").alias("products"),
        round_money(F.try_divide(F.col("__total").cast("decimal(22,2)"), F.col("__priced"))).alias("avg_check"),
    )
    return out.orderBy(
        F.desc("products"), F.desc_nulls_first("avg_check"), F.asc("user_id")
    ).limit(k)


def purchase_counts(events: DataFrame) -> DataFrame:
    """Distinct purchase events per user."""
    return (
        events.where(F.col("event") == "purchase")
        .groupBy("user_id")
        .agg(F.count_distinct("event_id").alias("n"))
    )


def first_repeat_orders(users: DataFrame, events: DataFrame) -> DataFrame:
    """Per registered user: ``first_orders`` (0 or 1) and ``second_orders`` (the rest)."""
    n = F.coalesce(F.col("n"), F.lit(0))
    return users.select("user_id").join(purchase_counts(events), "user_id", "left").select(
        "user_id",
        F.least(n, F.lit(1)).cast("long").alias("first_orders"),
        F.greatest(n - 1, F.lit(0)).cast("long").alias("second_orders"),
    )


def repeat_rate(users: DataFrame, events: DataFrame) -> DataFrame:
    """Share of all registered users (buyers or not) with two or more purchases."""
    counted = users.select("user_id").join(purchase_counts(events), "user_id", "left")
    agg = counted.agg(
        F.count(F.lit(1)).alias("total_users"),
        F.count_if(F.col("n") >= 2).alias("repeat_buyers"),
    )
    return agg.select(
        F.col("total_users").cast("long"),
        F.col("repeat_buyers").cast("long"),
        F.round(F.try_divide(F.col("repeat_buyers").cast("double"), F.col("total_users")), 2)
        .alias("repeat_rate"),
    )


def top_purchased(events: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with the most purchase events (NULL product is a group)."""
    counts = purchases(events).groupBy("product_id").agg(F.count(F.lit(1)).alias("purchases"))
    return counts.orderBy(F.desc("purchases"), F.asc_nulls_last("product_id")).limit(k)


def top_viewed(events: DataFrame, catalog: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` catalogue products with the most view events, with their names.

    Views of products missing from the catalogue (or with NULL id) form one NULL group.
    """
    views = (
        events.where(F.col("event") == "view")
        .dropDuplicates(["event_id"])
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("__n"))
    )
    cat = catalog.select(F.col("product_id").alias("__pid"), "product_name")
    joined = views.join(cat, views["product_id"] == cat["__pid"], "left")
    grouped = joined.groupBy(
        F.col("__pid").alias("product_id"), F.col("product_name")
    ).agg(F.sum("__n").cast("long").alias("view_count"))
    return grouped.orderBy(F.desc("view_count"), F.asc_nulls_last("product_id")).limit(k)


def active_days(events: DataFrame) -> DataFrame:
    """Distinct valid event dates over all events."""
    return events.agg(F.count_distinct(iso_date("event_date")).cast("long").alias("active_days"))


def daily_sales(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per valid date: total and mean catalogue price of purchases and the purchase count.

    Counted per (day, product) before the catalogue join.
    """
    buys = purchases(events.where(F.col("event") == "purchase")).select(
        iso_date("event_date").alias("event_date"), "product_id"
    ).where(F.col("event_date").isNotNull())
    per_product = buys.groupBy("event_date", "product_id").agg(F.count(F.lit(1)).alias("__n"))
    priced = per_product.join(catalog.select("product_id", "price"), "product_id", "left")
    per_day = priced.groupBy("event_date").agg(
        F.sum(F.col("price") * F.col("__n")).alias("__total"),
        F.sum(F.when(F.col("price").isNotNull(), F.col("__n"))).alias("__priced"),
        F.sum("__n").alias("purchases"),
    )
    return per_day.select(
        "event_date",
        F.col("__total").cast("decimal(22,2)").alias("total_price"),
        round_money(F.try_divide(F.col("__total").cast("decimal(22,2)"), F.col("__priced"))).alias("avg_price"),
        F.col("purchases").cast("long"),
    )


def popular_categories(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Categories ranked by purchase events of catalogue products (dense 1, 2, 3 order)."""
    per_product = purchases(events).groupBy("product_id").agg(F.count(F.lit(1)).alias("__n"))
    joined = per_product.join(catalog.select("product_id", "category"), "product_id")
    per_cat = joined.groupBy("category").agg(F.sum("__n").cast("long").alias("purchases"))
    # One row per category: the ranking window runs over the aggregated categories.
    w = Window.orderBy(F.desc("purchases"), F.asc_nulls_last("category"))
    return per_cat.withColumn("rank", F.row_number().over(w).cast("int"))


def _integrity(name: str, child: DataFrame, key: str, parent: DataFrame, pkey: str) -> DataFrame:
    keys = child.groupBy(F.col(key).alias("__k")).agg(F.count(F.lit(1)).alias("__n"))
    parents = parent.select(F.col(pkey).alias("__k"), F.lit(True).alias("__known")).distinct()
    rows = lambda found: F.coalesce(F.sum(F.when(found, F.col("__n"))), F.lit(0)).cast("long")
    missing = F.col("__k").isNull()
    return keys.join(parents, "__k", "left").agg(
        rows(F.lit(True)).alias("child_rows"),
        rows(missing).alias("null_keys"),
        rows(~missing & F.col("__known").isNull()).alias("orphan_rows"),
    ).select(F.lit(name).alias("check_name"), "child_rows", "null_keys", "orphan_rows")


def shop_integrity_check(users: DataFrame, orders: DataFrame, lines: DataFrame,
                         catalog: DataFrame, events: DataFrame) -> DataFrame:
    """Rows of each child table whose key is NULL or has no parent row."""
    checks = [
        _integrity("orders_user", orders, "user_id", users, "user_id"),
        _integrity("lines_order", lines, "order_id", orders, "order_id"),
        _integrity("lines_product", lines, "product_id", catalog, "product_id"),
        _integrity("events_user", events, "user_id", users, "user_id"),
        _integrity("events_product", events, "product_id", catalog, "product_id"),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


def purchase_sequence(events: DataFrame) -> DataFrame:
    """Number each user's purchases by time (ties by event id); first or repeat.

    The per-user numbering is a running count split into time ranges, so a user with a
    large share of all purchases does not end up in a single sorting task.
    """
    buys = purchases(events).select(
        "event_id", "user_id", "event_time", "event_date",
        # Microseconds since the epoch read off the wall-clock value, with no time zone.
        F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', event_time)").alias("__ts"),
    )
    numbered = running_totals(
        buys, ["__ts", "event_id"], {}, by=["user_id"], row_number="purchase_no"
    )
    return numbered.select(
        "event_id", "user_id", "event_time", "event_date",
        F.col("purchase_no").cast("int"),
        F.when(F.col("purchase_no") == 1, "first").otherwise("second").alias("order_type"),
    )


def funnel_by_category(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """The funnel per catalogue category over events of catalogue products.

    Events are joined to the (small) catalogue first, then reduced to one row per
    (category, user) with step flags, exactly as the per-product funnel.
    """
    cat = catalog.select("product_id", "category")
    flags = _step_flags(events.join(cat, "product_id"), ["category"])
    totals = flags.groupBy("category").agg(*[F.sum(f"__{c}").alias(c) for c in _FUNNEL_COLS])
    return _funnel_rates(totals, ["category"])


def monthly_order_value(orders: DataFrame, lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per month of order date: orders, distinct order lines, revenue and mean order value.

    Lines count once per distinct row; revenue sums catalogue price times quantity over
    lines with a quantity and a priced catalogue product. Orders without such a line still
    count as orders (value 0 is not assumed: they add nothing to revenue and are left out
    of the mean).
    """
    d = lines.distinct()
    priced = d.where(F.col("quantity").isNotNull()).join(
        catalog.select("product_id", "price").where(F.col("price").isNotNull()), "product_id")
    per_order_value = priced.groupBy("order_id").agg(
        F.sum(F.col("price") * F.col("quantity")).alias("__value"))
    per_order_lines = d.groupBy("order_id").agg(F.count(F.lit(1)).alias("__lines"))
    o = orders.select("order_id", F.trunc("order_date", "month").alias("month"))
    j = o.join(per_order_lines, "order_id", "left").join(per_order_value, "order_id", "left")
    out = j.groupBy("month").agg(
        F.count(F.lit(1)).cast("long").alias("orders"),
        F.coalesce(F.sum("__lines"), F.lit(0)).cast("long").alias("order_lines"),
        F.sum("__value").cast("decimal(38,2)").alias("revenue"),
        F.count("__value").alias("__valued"),
    )
    return out.select("month", "orders", "order_lines", "revenue",
                      round_money(F.try_divide(F.col("revenue").cast("decimal(22,2)"), F.col("__valued")), 38)
                      .alias("avg_order_value"))


def funnel_by_category_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run :func:`funnel_by_category` on the tables under ``base_dir``."""
    return funnel_by_category(_t(spark, base_dir, "shop_events"), _t(spark, base_dir, "catalog"))


def monthly_order_value_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run :func:`monthly_order_value` on the tables under ``base_dir``."""
    return monthly_order_value(_t(spark, base_dir, "shop_orders"), _t(spark, base_dir, "order_lines"),
                               _t(spark, base_dir, "catalog"))


# ---------------------------------------------------------------- batch load


SHOP_TABLES = ("catalog", "shop_users", "shop_orders", "order_lines", "shop_events")


def event_checks(events: DataFrame) -> DataFrame:
    """Add the parsed ``__date`` and a ``reason`` that is NULL for valid events."""
    d = iso_date("event_date")
    reason = (
        F.when(F.col("event_date").isNull(), "missing event_date")
        .when(d.isNull(), "malformed event_date")
        .when(F.col("event").isNull(), "missing event")
        .when(~F.col("event").isin(*FUNNEL_STEPS), "unknown event")
    )
    return events.withColumn("__date", d).withColumn("reason", reason)


def load_shop_tables(spark: SparkSession, source_dir: str, target_dir: str) -> DataFrame:
    """Read the raw shop tables with fixed schemas and write clean tables to ``target_dir``.

    Events get a typed ``event_date``; invalid events (bad date, missing or unknown
    event) go to ``quarantine_events`` with a reason, and redelivered events are written
    once. Order lines are written once per distinct row. Orphan keys are kept. Returns a
    load report with one row per input table. The output depends only on the input, so
    a rerun into a new folder writes the same tables.
    """
    report = []
    for name in ("catalog", "shop_users", "shop_orders"):
        df = read_table(spark, source_dir, name)
        df.write.mode("errorifexists").parquet(f"{target_dir}/{name}")
        n = spark.read.parquet(f"{target_dir}/{name}").count()
        report.append((name, n, n, 0))
    lines = read_table(spark, source_dir, "order_lines")
    lines.distinct().write.mode("errorifexists").parquet(f"{target_dir}/order_lines")
    read_n = lines.count()
    report.append(("order_lines", read_n, spark.read.parquet(f"{target_dir}/order_lines").count(), 0))
    checked = event_checks(read_table(spark, source_dir, "shop_events"))
    clean = checked.where(F.col("reason").isNull()).withColumn("event_date", F.col("__date")).drop(
        "__date", "reason").dropDuplicates(["event_id"])
    clean.sortWithinPartitions("event_date").write.mode("errorifexists").parquet(f"{target_dir}/shop_events")
    bad = checked.where(F.col("reason").isNotNull()).drop("__date")
    bad.write.mode("errorifexists").parquet(f"{target_dir}/quarantine_events")
    totals = checked.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("reason").isNotNull()).alias("q")).first()
    written = spark.read.parquet(f"{target_dir}/shop_events").count()
    report.append(("shop_events", totals["n"], written, totals["q"]))
    return spark.createDataFrame(
        report, "table_name string, rows_read bigint, rows_written bigint, rows_quarantined bigint")


def load_shop_tables_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the shop tables from ``base_dir`` into a new run folder; return the report."""
    import uuid

    from tidewater.session import output_root

    target = f"{output_root(spark)}/tidewater/load_shop_tables/{uuid.uuid4().hex}"
    return load_shop_tables(spark, base_dir, target)


# ---------------------------------------------------------------- jobs over a table folder


def sales_funnel_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run :func:`sales_funnel` on the tables under ``base_dir``."""
    return sales_funnel(_t(spark, base_dir, "shop_events"))


def funnel_by_product_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run :func:`funnel_by_product` on the tables under ``base_dir``."""
    return funnel_by_product(_t(spark, base_dir, "shop_events"))


def shop_overview_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run :func:`shop_overview` on the tables under ``base_dir``."""
    return shop_overview(*(_t(spark, base_dir, n) for n in
                           ("shop_users", "shop_orders", "order_lines", "catalog")))


def category_income_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run :func:`category_income` on the tables under ``base_dir``."""
    return category_income(_t(spark, base_dir, "catalog"), _t(spark, base_dir, "order_lines"))


def top_buyers_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run :func:`top_buyers` on the tables under ``base_dir``."""
    return top_buyers(_t(spark, base_dir, "shop_events"), _t(spark, base_dir, "catalog"))


def first_repeat_orders_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run :func:`first_repeat_orders` on the tables under ``base_dir``."""
    return first_repeat_orders(_t(spark, base_dir, "shop_users"), _t(spark, base_dir, "shop_events"))


def repeat_rate_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run :func:`repeat_rate` on the tables under ``base_dir``."""
    return repeat_rate(_t(spark, base_dir, "shop_users"), _t(spark, base_dir, "shop_events"))


def top_purchased_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run :func:`top_purchased` on the tables under ``base_dir``."""
    return top_purchased(_t(spark, base_dir, "shop_events"))


def top_viewed_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run :func:`top_viewed` on the tables under ``base_dir``."""
    return top_viewed(_t(spark, base_dir, "shop_events"), _t(spark, base_dir, "catalog"))


def active_days_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run :func:`active_days` on the tables under ``base_dir``."""
    return active_days(_t(spark, base_dir, "shop_events"))


def daily_sales_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run :func:`daily_sales` on the tables under ``base_dir``."""
    return daily_sales(_t(spark, base_dir, "shop_events"), _t(spark, base_dir, "catalog"))


def popular_categories_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run :func:`popular_categories` on the tables under ``base_dir``."""
    return popular_categories(_t(spark, base_dir, "shop_events"), _t(spark, base_dir, "catalog"))


def shop_integrity_check_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run :func:`shop_integrity_check` on the tables under ``base_dir``."""
    return shop_integrity_check(*(_t(spark, base_dir, n) for n in
                                  ("shop_users", "shop_orders", "order_lines", "catalog",
                                   "shop_events")))


def purchase_sequence_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run :func:`purchase_sequence` on the tables under ``base_dir``."""
    return purchase_sequence(_t(spark, base_dir, "shop_events"))


def approx_product_reach(events: DataFrame, log_entries: int = 12) -> DataFrame:
    """Estimated distinct users per product and funnel step, in one pass over the log.

    Every (product, step) gets a theta sketch of at most 2^``log_entries`` hashes, so memory
    per group does not grow with the log. A sketch that is not full counts exactly; beyond
    that the standard error is about 1.6%.
    """
    steps = events.where(F.col("product_id").isNotNull() & F.col("event").isin(*FUNNEL_STEPS))
    return steps.groupBy("product_id").agg(*[
        F.theta_sketch_estimate(F.theta_sketch_agg(F.when(F.col("event") == s, F.col("user_id")), log_entries))
        .cast("long").alias(c)
        for s, c in zip(FUNNEL_STEPS, ("view_users", "cart_users", "purchase_users"))
    ])


def approx_daily_active_users(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct users with any event per valid event date."""
    dated = events.select(iso_date("event_date").alias("event_date"), "user_id").where(
        F.col("event_date").isNotNull()
    )
    return dated.groupBy("event_date").agg(
        F.approx_count_distinct("user_id", rsd).cast("long").alias("active_users")
    )


def approx_product_reach_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run :func:`approx_product_reach` on the tables under ``base_dir``."""
    return approx_product_reach(_t(spark, base_dir, "shop_events"))


def approx_daily_active_users_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run :func:`approx_daily_active_users` on the tables under ``base_dir``."""
    return approx_daily_active_users(_t(spark, base_dir, "shop_events"))


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Plain SQL statements of the same results over the raw tables, used by the tests.

def _mean_half_up_sql(col: str) -> str:
    """Exact mean of a two-decimal money column, rounded half up (in integer cents)."""
    cents = f"CAST(sum({col}) * 100 AS BIGINT)"
    return (f"CAST((2 * {cents} + count({col})) // nullif(2 * count({col}), 0) / 100.0 "
            f"AS DECIMAL(16,2))")


_VALID_DATE_SQL = (
    "CASE WHEN regexp_full_match(event_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "THEN CAST(try_strptime(event_date, '%Y-%m-%d') AS DATE) END"
)

SALES_FUNNEL_SQL = """
WITH c AS (
  SELECT count(DISTINCT CASE WHEN event = 'view' THEN user_id END) AS views,
         count(DISTINCT CASE WHEN event = 'cart' THEN user_id END) AS carts,
         count(DISTINCT CASE WHEN event = 'purchase' THEN user_id END) AS purchase
  FROM shop_events)
SELECT views, carts, purchase,
       CAST(100 * carts // nullif(views, 0) AS BIGINT) AS cart_conver,
       CAST(100 * purchase // nullif(carts, 0) AS BIGINT) AS purchase_conver,
       CAST(100 * purchase // nullif(views, 0) AS BIGINT) AS total_conver
FROM c
"""

FUNNEL_BY_PRODUCT_SQL = """
WITH c AS (
  SELECT product_id,
         count(DISTINCT CASE WHEN event = 'view' THEN user_id END) AS views,
         count(DISTINCT CASE WHEN event = 'cart' THEN user_id END) AS carts,
         count(DISTINCT CASE WHEN event = 'purchase' THEN user_id END) AS purchase
  FROM shop_events GROUP BY product_id)
SELECT product_id, views, carts, purchase,
       CAST(100 * carts // nullif(views, 0) AS BIGINT) AS cart_conver,
       CAST(100 * purchase // nullif(carts, 0) AS BIGINT) AS purchase_conver,
       CAST(100 * purchase // nullif(views, 0) AS BIGINT) AS total_conver
FROM c ORDER BY purchase DESC, product_id NULLS LAST
"""

SHOP_OVERVIEW_SQL = f"""
SELECT (SELECT count(DISTINCT name) FROM shop_users) AS total_users,
       (SELECT count(order_id) FROM shop_orders) AS total_orders,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM order_lines) d
         WHERE product_id IS NOT NULL) AS total_products,
       (SELECT {_mean_half_up_sql("price")} FROM catalog) AS avg_price
"""

CATEGORY_INCOME_SQL = """
SELECT c.category, CAST(sum(c.price * l.quantity) AS DECIMAL(38,2)) AS income
FROM (SELECT DISTINCT * FROM order_lines) l
JOIN catalog c ON c.product_id = l.product_id
WHERE l.quantity IS NOT NULL
GROUP BY c.category
"""

TOP_BUYERS_SQL = f"""
WITH p AS (SELECT DISTINCT ON (event_id) * FROM shop_events WHERE event = 'purchase')
SELECT p.user_id, count(DISTINCT p.product_id) AS products,
       {_mean_half_up_sql("c.price")} AS avg_check
FROM p LEFT JOIN catalog c ON c.product_id = p.product_id
GROUP BY p.user_id
ORDER BY products DESC, avg_check DESC NULLS FIRST, user_id
LIMIT 5
"""

FIRST_REPEAT_ORDERS_SQL = """
WITH n AS (SELECT user_id, count(DISTINCT event_id) AS n FROM shop_events
           WHERE event = 'purchase' GROUP BY user_id)
SELECT u.user_id, CAST(least(coalesce(n.n, 0), 1) AS BIGINT) AS first_orders,
       CAST(greatest(coalesce(n.n, 0) - 1, 0) AS BIGINT) AS second_orders
FROM shop_users u LEFT JOIN n ON n.user_id = u.user_id
"""

REPEAT_RATE_SQL = """
WITH n AS (SELECT user_id, count(DISTINCT event_id) AS n FROM shop_events
           WHERE event = 'purchase' GROUP BY user_id),
a AS (SELECT count(*) AS total_users, count(*) FILTER (WHERE n.n >= 2) AS repeat_buyers
      FROM shop_users u LEFT JOIN n ON n.user_id = u.user_id)
SELECT total_users, repeat_buyers,
       round(CAST(repeat_buyers AS DOUBLE) / nullif(total_users, 0), 2) AS repeat_rate
FROM a
"""

TOP_PURCHASED_SQL = """
SELECT product_id, count(DISTINCT event_id) AS purchases
FROM shop_events WHERE event = 'purchase'
GROUP BY product_id ORDER BY purchases DESC, product_id NULLS LAST LIMIT 10
"""

TOP_VIEWED_SQL = """
WITH v AS (SELECT DISTINCT ON (event_id) * FROM shop_events WHERE event = 'view')
SELECT c.product_id, c.product_name, count(*) AS view_count
FROM v LEFT JOIN catalog c ON c.product_id = v.product_id
GROUP BY c.product_id, c.product_name
ORDER BY view_count DESC, c.product_id NULLS LAST LIMIT 10
"""

ACTIVE_DAYS_SQL = f"""
SELECT count(DISTINCT {_VALID_DATE_SQL}) AS active_days FROM shop_events
"""

DAILY_SALES_SQL = f"""
WITH p AS (SELECT DISTINCT ON (event_id) event_id, product_id, {_VALID_DATE_SQL} AS d
           FROM shop_events WHERE event = 'purchase')
SELECT p.d AS event_date, CAST(sum(c.price) AS DECIMAL(22,2)) AS total_price,
       {_mean_half_up_sql("c.price")} AS avg_price,
       count(*) AS purchases
FROM p LEFT JOIN catalog c ON c.product_id = p.product_id
WHERE p.d IS NOT NULL
GROUP BY p.d ORDER BY p.d
"""

POPULAR_CATEGORIES_SQL = """
WITH p AS (SELECT DISTINCT ON (event_id) * FROM shop_events WHERE event = 'purchase'),
c AS (SELECT c.category, count(*) AS purchases FROM p JOIN catalog c ON c.product_id = p.product_id
      GROUP BY c.category)
SELECT category, purchases,
       CAST(row_number() OVER (ORDER BY purchases DESC, category NULLS LAST) AS INTEGER) AS rank
FROM c
"""

LOAD_SHOP_TABLES_SQL = f"""
SELECT 'catalog' AS table_name, count(*) AS rows_read, count(*) AS rows_written,
       0 AS rows_quarantined FROM catalog
UNION ALL SELECT 'shop_users', count(*), count(*), 0 FROM shop_users
UNION ALL SELECT 'shop_orders', count(*), count(*), 0 FROM shop_orders
UNION ALL SELECT 'order_lines', (SELECT count(*) FROM order_lines),
                 (SELECT count(*) FROM (SELECT DISTINCT * FROM order_lines)), 0
UNION ALL SELECT 'shop_events', count(*),
       count(DISTINCT CASE WHEN {_VALID_DATE_SQL} IS NOT NULL
                            AND event IN ('view', 'cart', 'purchase') THEN event_id END),
       count(*) FILTER (WHERE {_VALID_DATE_SQL} IS NULL OR event IS NULL
                        OR event NOT IN ('view', 'cart', 'purchase'))
FROM shop_events
"""

FUNNEL_BY_CATEGORY_SQL = """
WITH c AS (
  SELECT k.category,
         count(DISTINCT CASE WHEN e.event = 'view' THEN e.user_id END) AS views,
         count(DISTINCT CASE WHEN e.event = 'cart' THEN e.user_id END) AS carts,
         count(DISTINCT CASE WHEN e.event = 'purchase' THEN e.user_id END) AS purchase
  FROM shop_events e JOIN catalog k ON k.product_id = e.product_id GROUP BY k.category)
SELECT category, views, carts, purchase,
       CAST(100 * carts // nullif(views, 0) AS BIGINT) AS cart_conver,
       CAST(100 * purchase // nullif(carts, 0) AS BIGINT) AS purchase_conver,
       CAST(100 * purchase // nullif(views, 0) AS BIGINT) AS total_conver
FROM c
"""

MONTHLY_ORDER_VALUE_SQL = """
WITH d AS (SELECT DISTINCT * FROM order_lines),
v AS (SELECT d.order_id, sum(c.price * d.quantity) AS value FROM d
      JOIN catalog c ON c.product_id = d.product_id
      WHERE d.quantity IS NOT NULL AND c.price IS NOT NULL GROUP BY d.order_id),
l AS (SELECT order_id, count(*) AS n FROM d GROUP BY order_id)
SELECT CAST(date_trunc('month', o.order_date) AS DATE) AS month, count(*) AS orders,
       coalesce(sum(l.n), 0) AS order_lines, CAST(sum(v.value) AS DECIMAL(38,2)) AS revenue,
       CAST((2 * CAST(sum(v.value) * 100 AS HUGEINT) + count(v.value))
            // nullif(2 * count(v.value), 0) / 100.0 AS DECIMAL(38,2)) AS avg_order_value
FROM shop_orders o LEFT JOIN l ON l.order_id = o.order_id LEFT JOIN v ON v.order_id = o.order_id
GROUP BY 1
"""

SHOP_INTEGRITY_CHECK_SQL = """
SELECT 'orders_user' AS check_name, count(*) AS child_rows,
       count(*) FILTER (WHERE user_id IS NULL) AS null_keys,
       count(*) FILTER (WHERE user_id IS NOT NULL
                        AND user_id NOT IN (SELECT user_id FROM shop_users)) AS orphan_rows
FROM shop_orders
UNION ALL
SELECT 'lines_order', count(*), count(*) FILTER (WHERE order_id IS NULL),
       count(*) FILTER (WHERE order_id IS NOT NULL
                        AND order_id NOT IN (SELECT order_id FROM shop_orders))
FROM order_lines
UNION ALL
SELECT 'lines_product', count(*), count(*) FILTER (WHERE product_id IS NULL),
       count(*) FILTER (WHERE product_id IS NOT NULL
                        AND product_id NOT IN (SELECT product_id FROM catalog))
FROM order_lines
UNION ALL
SELECT 'events_user', count(*), count(*) FILTER (WHERE user_id IS NULL),
       count(*) FILTER (WHERE user_id IS NOT NULL
                        AND user_id NOT IN (SELECT user_id FROM shop_users))
FROM shop_events
UNION ALL
SELECT 'events_product', count(*), count(*) FILTER (WHERE product_id IS NULL),
       count(*) FILTER (WHERE product_id IS NOT NULL
                        AND product_id NOT IN (SELECT product_id FROM catalog))
FROM shop_events
"""

PURCHASE_SEQUENCE_SQL = """
WITH p AS (SELECT DISTINCT ON (event_id) * FROM shop_events WHERE event = 'purchase')
SELECT event_id, user_id, event_time, event_date,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY event_time, event_id) AS INTEGER)
         AS purchase_no,
       CASE WHEN row_number() OVER (PARTITION BY user_id ORDER BY event_time, event_id) = 1
            THEN 'first' ELSE 'second' END AS order_type
FROM p
"""
