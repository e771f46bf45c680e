"""Listings and dashboard jobs against their reference SQL on sf0.01 and the odd-rows copy."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same
from tests.conftest import data_root, duck_for
from tidewater.plans import dashboard as D
from tidewater.plans import listings as L
from tidewater.sources import read_table

CASES = [
    ("clean_listings", L.clean_listings_job, L.CLEAN_LISTINGS_SQL),
    ("listings_missing_audit", L.listings_missing_audit_job, L.LISTINGS_MISSING_AUDIT_SQL),
    ("listings_profile", L.listings_profile_job, L.LISTINGS_PROFILE_SQL),
    ("listings_describe", L.listings_describe_job, L.LISTINGS_DESCRIBE_SQL),
    ("price_quantiles", L.price_quantiles_job, L.PRICE_QUANTILES_SQL),
    ("frequent_neighbourhoods", L.frequent_neighbourhoods_job, L.FREQUENT_NEIGHBOURHOODS_SQL),
    ("neighbourhood_price_extremes", L.neighbourhood_price_extremes_job,
     L.NEIGHBOURHOOD_PRICE_EXTREMES_SQL),
    ("price_quartile_table", L.price_quartile_table_job, L.PRICE_QUARTILE_TABLE_SQL),
    ("price_tiers", L.price_tiers_job, L.PRICE_TIERS_SQL),
    ("tier_summary", L.tier_summary_job, L.TIER_SUMMARY_SQL),
    ("density_segments", L.density_segments_job, L.DENSITY_SEGMENTS_SQL),
    ("host_size_segments", L.host_size_segments_job, L.HOST_SIZE_SEGMENTS_SQL),
    ("rolling_reviews_by_price", L.rolling_reviews_by_price_job, L.ROLLING_REVIEWS_BY_PRICE_SQL),
    ("price_zscores", L.price_zscores_job, L.PRICE_ZSCORES_SQL),
    ("price_midranks", L.price_midranks_job, L.PRICE_MIDRANKS_SQL),
    ("listings_correlation", L.listings_correlation_job, L.LISTINGS_CORRELATION_SQL),
    ("room_type_distribution", L.room_type_distribution_job, L.ROOM_TYPE_DISTRIBUTION_SQL),
    ("neighbourhood_size_histogram", L.neighbourhood_size_histogram_job,
     L.NEIGHBOURHOOD_SIZE_HISTOGRAM_SQL),
    ("price_histogram", L.price_histogram_job, L.PRICE_HISTOGRAM_SQL),
    ("locality_dimension", L.locality_dimension_job, L.LOCALITY_DIMENSION_SQL),
    ("hosts_dimension", L.hosts_dimension_job, L.HOSTS_DIMENSION_SQL),
    ("listings_star_schema", L.listings_star_schema_job, L.LISTINGS_STAR_SCHEMA_SQL),
    ("dashboard_kpis", D.dashboard_kpis_job, D.DASHBOARD_KPIS_SQL),
    ("top_hosts", D.top_hosts_job, D.TOP_HOSTS_SQL),
    ("price_breakdown", D.price_breakdown_job, D.PRICE_BREAKDOWN_SQL),
    ("monthly_activity", D.monthly_activity_job, D.MONTHLY_ACTIVITY_SQL),
    ("dashboard_slice", D.dashboard_slice_job, D.DASHBOARD_SLICE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, folder, name, job, sql):
    base = os.path.join(data_root(), folder)
    assert_same(job(spark, base), duck_for(base).sql(sql))


def test_star_schema_takes_the_smallest_of_repeated_neighbourhoods(spark, small_dir):
    cleaned = L.clean_listings(read_table(spark, small_dir, "listings"))
    places = read_table(spark, small_dir, "neighbourhoods")
    twice = places.union(places.withColumn("neigh_id", F.col("neigh_id") + 1000))
    fact, _, locality = L.star_schema(cleaned, twice)
    assert fact.count() == cleaned.count() and fact.agg(F.max("neigh_id")).first()[0] < 1000
    assert locality.count() == cleaned.select(*L.LOCALITY).distinct().count()


def test_slice_filters_reach_the_scan(spark, small_dir, capsys):
    raw = read_table(spark, small_dir, "listings")
    part = L.clean_listings(D.slice_listings(raw, ["Private room"]))
    part.explain("formatted")
    assert "EqualTo(room_type,Private room)" in capsys.readouterr().out
    assert part.count() == L.clean_listings(raw).where("room_type = 'Private room'").count()


def test_encoded_correlation_matches_pandas(spark, small_dir):
    cleaned = L.clean_listings(read_table(spark, small_dir, "listings"))
    pdf = cleaned.toPandas()
    frame = pdf[L.CORRELATION_COLUMNS].astype(float)
    for level in sorted(pdf.room_type.dropna().unique())[1:]:
        frame[f"room_type_{level}"] = (pdf.room_type == level).astype(float)
    expected = frame.corr()
    got = L.encoded_correlation(cleaned).toPandas()
    assert len(got) == len(frame.columns) ** 2
    for row in got.itertuples():
        assert row.r == pytest.approx(expected.loc[row.col_a, row.col_b], abs=1e-9)
