"""Cases at the edge of a definition: empty groups, bin edges, half cents, folder tables."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tidewater.operators import distributions, stats
from tidewater.operators.distributions import kde_2d
from tidewater.operators.knn_estimator import AdaptiveKNNClassifier
from tidewater.plans import experiment, listings, price_studies, shop
from tidewater.sources import SCHEMAS
from tidewater.streaming import events


def test_streams_read_a_folder_of_parts(spark, small_dir, tmp_path):
    log = spark.read.schema(SCHEMAS["shop_events"]).parquet(os.path.join(small_dir, "shop_events.parquet"))
    log.repartition(3).write.parquet(str(tmp_path / "shop_events.parquet"))
    for job in (events.event_stream_ingest_job, events.streaming_daily_funnel_job):
        one, parts = job(spark, small_dir), job(spark, str(tmp_path))
        key = [c for c in one.columns if c in ("event_id", "event_date")]
        assert one.count() == parts.count() > 0
        assert one.select(key).exceptAll(parts.select(key)).count() == 0


def test_undefined_tests_have_no_p_value(spark):
    rows = spark.createDataFrame([(1.0, "a"), (1.0, "a"), (2.0, "a")], "price double, g string")
    row = stats.mann_whitney(rows, "price", "g", [("a", "b")]).first()
    assert row["p_two_sided"] is None and row["p_greater"] is None
    tests = spark.createDataFrame([(0.01,), (None,), (0.6,)], "p double")
    found = {r["p"]: (r["p_holm"], r["p_bonf"]) for r in stats.adjust_pvalues(tests, "p").collect()}
    assert found[None] == (None, None) and found[0.6][1] == 1.0


def test_study_of_an_empty_group(spark, sf_dir):
    rows = price_studies.study_density_job(spark, sf_dir).filter("p_value is null").collect()
    assert all(r["dof"] is None for r in rows)


def test_values_on_an_edge_open_their_bin(spark):
    values = spark.createDataFrame([(float(i),) for i in range(1, 32)], "x double")
    for row in distributions.histogram(values, "x", bins=30).collect():
        inside = sum(row["bin_lo"] <= i < row["bin_hi"] or (row["bin"] == 29 and i == 31) for i in range(1, 32))
        assert row["count"] == inside


def test_filters_reach_the_listings_scan(spark, small_dir, capsys):
    spark.conf.set("spark.sql.maxMetadataStringLength", 2000)
    listings.clean_listings(spark.read.parquet(os.path.join(small_dir, "listings.parquet"))).explain()
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "LessThanOrEqual(minimum_nights,365)" in capsys.readouterr().out


def test_repeated_splits_skip_undefined_rounds(spark, small_dir):
    cohort = experiment.experiment_cohort_job(spark, small_dir).withColumn("clnt_age", F.lit(40.0))
    rounds = {r["metric"]: r["rounds"] for r in experiment.aa_repeated(cohort, rounds=3).collect()}
    assert rounds["clnt_age"] == 0 and max(rounds.values()) == 3


def test_mean_rounds_once(spark):
    total = F.lit("50.00").cast("decimal(38,2)").cast("decimal(22,2)")
    mean = shop.round_money(F.try_divide(total, F.lit(10_001)))
    assert str(spark.range(1).select(mean.alias("m")).first()["m"]) == "0.00"


def test_estimator_leaves_out_invalid_points(spark):
    rows = [(i, [float(i), 1.0], "A" if i < 5 else "B") for i in range(10)]
    odd = [(20, None, "A"), (21, [1.0], "A"), (22, [None, 1.0], "B")]
    points = spark.createDataFrame(rows + odd, "point_id long, features array<double>, label string")
    out = AdaptiveKNNClassifier(baseK=1, maxK=2).fit(points).transform(points)
    assert {r["point_id"]: r["prediction"] for r in out.collect()} == {i: label for i, _, label in rows}


def test_density_of_correlated_points_is_close_to_exact(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=400)
    y = 0.98 * x + math.sqrt(1 - 0.98**2) * rng.normal(size=400)
    df = spark.createDataFrame(list(zip(x.tolist(), y.tolist())), "x double, y double")
    got = kde_2d(df, "x", "y", grid=60).toPandas()
    cov = np.cov(x, y) * (0.5 * 400 ** (-1 / 6)) ** 2
    off = got[["lon", "lat"]].to_numpy()[:, None, :] - np.column_stack([x, y])[None]
    exact = np.exp(-0.5 * np.einsum("ijk,kl,ijl->ij", off, np.linalg.inv(cov), off)).mean(1)
    exact /= 2 * math.pi * math.sqrt(np.linalg.det(cov))
    assert np.abs(got["density"] - exact).max() < 0.005 * exact.max()
