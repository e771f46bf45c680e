"""Dashboard tables over cleaned listings: KPIs, top hosts, price breakdown, monthly trend.

:func:`dashboard_slice` refreshes all four for a chosen set of room types and districts;
its job filters before copies are removed, so that the filters reach the Parquet scan.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.plans.listings import CLEANED_CTE_SQL, _clean, clean_listings, write_table
from tidewater.session import output_root
from tidewater.sources import read_table


def dashboard_kpis(cleaned: DataFrame) -> DataFrame:
    """Listings, distinct hosts, distinct (district, neighbourhood) pairs, mean reviews."""
    return cleaned.agg(
        F.count(F.lit(1)).cast("long").alias("listings"),
        F.count_distinct("host_id").cast("long").alias("hosts"),
        F.count_distinct(F.struct("neighbourhood_group", "neighbourhood")).cast("long").alias("neighbourhoods"),
        F.avg("number_of_reviews").alias("avg_reviews"),
    )


def top_hosts(cleaned: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` hosts with the most reviews over their listings (ties by host id)."""
    per_host = cleaned.groupBy("host_id").agg(
        F.max("host_name").alias("host_name"),
        F.sum("number_of_reviews").cast("long").alias("total_reviews"),
        F.count(F.lit(1)).cast("long").alias("listings"),
    )
    return per_host.orderBy(F.desc("total_reviews"), F.asc("host_id")).limit(k)


def price_breakdown(cleaned: DataFrame) -> DataFrame:
    """Price count, mean and quartiles by district x room type, each alone, and overall.

    A ``cube`` over counts per (district, room type, price): each cell's quantile buffer
    holds distinct prices only. ``level`` is the grouping id (1: room type rolled up,
    2: district rolled up, 3: overall).
    """
    vc = cleaned.groupBy("neighbourhood_group", "room_type", "price").agg(
        F.count(F.lit(1)).alias("__t"))
    cube = vc.cube("neighbourhood_group", "room_type").agg(
        F.grouping_id().alias("level"),
        F.sum("__t").alias("n"),
        F.sum(F.col("price") * F.col("__t")).alias("__sum"),
        F.percentile(F.col("price").cast("double"), [0.25, 0.5, 0.75], F.col("__t")).alias("__q"),
    )
    return cube.select(
        "neighbourhood_group", "room_type", F.col("level").cast("int"), F.col("n").cast("long"),
        (F.col("__sum") / F.col("n")).cast("double").alias("mean_price"),
        F.col("__q")[0].alias("q1"), F.col("__q")[1].alias("median"), F.col("__q")[2].alias("q3"),
    )


def monthly_activity(cleaned: DataFrame) -> DataFrame:
    """Listings, reviews and mean price by the month of each listing's last review."""
    dated = cleaned.where(F.col("last_review").isNotNull())
    return dated.groupBy(F.trunc("last_review", "month").alias("month")).agg(
        F.count(F.lit(1)).cast("long").alias("listings"),
        F.sum("number_of_reviews").cast("long").alias("reviews"),
        F.avg("price").alias("avg_price"),
    ).orderBy("month")


def slice_listings(cleaned: DataFrame, room_types: Sequence[str] = (),
                   districts: Sequence[str] = ()) -> DataFrame:
    """Listings in the chosen room types and districts; an empty list means all."""
    out = cleaned
    if room_types:
        out = out.where(F.col("room_type").isin(*room_types))
    if districts:
        out = out.where(F.col("neighbourhood_group").isin(*districts))
    return out


def dashboard_slice(spark: SparkSession, cleaned: DataFrame, target_dir: str,
                    room_types: Sequence[str] = (), districts: Sequence[str] = ()) -> DataFrame:
    """Write the four dashboard tables of a slice under ``target_dir``; return its KPIs."""
    part = slice_listings(cleaned, room_types, districts)
    kpis = write_table(dashboard_kpis(part), f"{target_dir}/kpis")
    write_table(top_hosts(part), f"{target_dir}/top_hosts")
    write_table(price_breakdown(part), f"{target_dir}/price_breakdown")
    write_table(monthly_activity(part), f"{target_dir}/monthly_activity")
    return kpis


def dashboard_kpis_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run :func:`dashboard_kpis` on the tables under ``base_dir``."""
    return dashboard_kpis(_clean(spark, base_dir))


def top_hosts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run :func:`top_hosts` on the tables under ``base_dir``."""
    return top_hosts(_clean(spark, base_dir))


def price_breakdown_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run :func:`price_breakdown` on the tables under ``base_dir``."""
    return price_breakdown(_clean(spark, base_dir))


def monthly_activity_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run :func:`monthly_activity` on the tables under ``base_dir``."""
    return monthly_activity(_clean(spark, base_dir))


def dashboard_slice_job(spark: SparkSession, base_dir: str, room_types: Sequence[str] = (),
                        districts: Sequence[str] = ()) -> DataFrame:
    """Refresh the dashboard tables for a slice (empty lists: every room type and district)."""
    folder = f"{output_root(spark)}/tidewater/dashboard_slice/{uuid.uuid4().hex}"
    # Copies of a listing are equal, so the slice can be taken before they are removed.
    part = slice_listings(read_table(spark, base_dir, "listings"), room_types, districts)
    return dashboard_slice(spark, clean_listings(part), folder)


# ---------------------------------------------------------------- reference SQL (DuckDB)

DASHBOARD_KPIS_SQL = f"""
WITH {CLEANED_CTE_SQL}
SELECT count(*) AS listings, count(DISTINCT host_id) AS hosts,
       count(DISTINCT (neighbourhood_group, neighbourhood)) AS neighbourhoods,
       avg(number_of_reviews) AS avg_reviews
FROM cleaned
"""

TOP_HOSTS_SQL = f"""
WITH {CLEANED_CTE_SQL}
SELECT host_id, max(host_name) AS host_name, sum(number_of_reviews) AS total_reviews,
       count(*) AS listings
FROM cleaned GROUP BY host_id ORDER BY total_reviews DESC, host_id LIMIT 10
"""

PRICE_BREAKDOWN_SQL = f"""
WITH {CLEANED_CTE_SQL}
SELECT neighbourhood_group, room_type,
       CAST(grouping(neighbourhood_group, room_type) AS INTEGER) AS level, count(*) AS n,
       avg(price) AS mean_price, quantile_cont(price, 0.25) AS q1,
       quantile_cont(price, 0.5) AS median, quantile_cont(price, 0.75) AS q3
FROM cleaned GROUP BY CUBE (neighbourhood_group, room_type)
"""

MONTHLY_ACTIVITY_SQL = f"""
WITH {CLEANED_CTE_SQL}
SELECT CAST(date_trunc('month', last_review) AS DATE) AS month, count(*) AS listings,
       sum(number_of_reviews) AS reviews, avg(price) AS avg_price
FROM cleaned WHERE last_review IS NOT NULL GROUP BY 1
"""

DASHBOARD_SLICE_SQL = f"""
WITH {CLEANED_CTE_SQL}
SELECT count(*) AS listings, count(DISTINCT host_id) AS hosts,
       count(DISTINCT (neighbourhood_group, neighbourhood)) AS neighbourhoods,
       avg(number_of_reviews) AS avg_reviews
FROM cleaned
"""
