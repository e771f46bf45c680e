"""Experiment, price-study and neighbour jobs against their reference SQL."""

from __future__ import annotations

import os

import pytest

from tests.compare import assert_same
from tests.conftest import data_root, duck_for
from tidewater.plans import classify as C
from tidewater.plans import experiment as X
from tidewater.plans import price_studies as P

CASES = [
    ("experiment_log", X.experiment_log_job, X.EXPERIMENT_LOG_SQL),
    ("conversion_by_segment", X.conversion_by_segment_job, X.CONVERSION_BY_SEGMENT_SQL),
    ("client_conversion", X.client_conversion_job, X.CLIENT_CONVERSION_SQL),
    ("experiment_cohort", X.experiment_cohort_job, X.EXPERIMENT_COHORT_SQL),
    ("arm_shares", X.arm_shares_job, X.ARM_SHARES_SQL),
    ("gender_by_arm", X.gender_by_arm_job, X.GENDER_BY_ARM_SQL),
    ("cohort_describe", X.cohort_describe_job, X.COHORT_DESCRIBE_SQL),
    ("covariate_histograms", X.covariate_histograms_job, X.COVARIATE_HISTOGRAMS_SQL),
    ("price_box_stats", P.price_box_stats_job, P.PRICE_BOX_STATS_SQL),
    ("price_effect_sizes", P.price_effect_sizes_job, P.PRICE_EFFECT_SIZES_SQL),
    ("knn_join", C.knn_join_job, C.KNN_JOIN_SQL),
    ("local_density_k", C.local_density_k_job, C.LOCAL_DENSITY_K_SQL),
    ("fixed_knn_predict", C.fixed_knn_predict_job, C.FIXED_KNN_PREDICT_SQL),
    ("holdout_split", C.holdout_split_job, C.HOLDOUT_SPLIT_SQL),
    ("adaptive_knn_predict", C.adaptive_knn_predict_job, C.ADAPTIVE_KNN_PREDICT_SQL),
    ("price_normality_screen", P.price_normality_screen_job, P.PRICE_NORMALITY_SCREEN_SQL),
    ("price_density_curve", P.price_density_curve_job, P.PRICE_DENSITY_CURVE_SQL),
    ("price_violin_stats", P.price_violin_stats_job, P.PRICE_VIOLIN_STATS_SQL),
    ("classification_metrics", C.classification_metrics_job, C.CLASSIFICATION_METRICS_SQL),
    ("compare_classifiers", C.compare_classifiers_job, C.COMPARE_CLASSIFIERS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, folder, name, job, sql):
    base = os.path.join(data_root(), folder)
    assert_same(job(spark, base), duck_for(base).sql(sql), rel=1e-6, abs_=1e-9)
