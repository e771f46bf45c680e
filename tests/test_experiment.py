"""Experiment jobs: cohort rules, A/A batching, A/B report and the logistic fit."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same
from tests.conftest import duck_for
from tidewater.operators.logit import fit_logits
from tidewater.plans import experiment as X


def _cohort(spark, sf_dir):
    return X.experiment_cohort_job(spark, sf_dir)


def test_cohort_rules(spark):
    # Made-up clients: one converts, one has gender X, one has no age, one has NULL gender.
    log = spark.createDataFrame(
        [(1, "v", "a", "start", None), (1, "v", "a", "confirm", None), (2, "w", "b", "start", None),
         (3, "x", "c", "confirm", None), (4, "y", "d", "start", None), (5, "z", "e", "start", None)],
        "client_id long, visitor_id string, visit_id string, process_step string, date_time timestamp_ntz")
    arms = spark.createDataFrame([(1, "Test"), (2, "Control"), (3, "Test"), (4, "Control"), (5, None)],
                                 "client_id long, variation string")
    prof = spark.createDataFrame(
        [(1, 1.0, 12.0, 30.0, "M", 1.0, 10.0, 1.0, 2.0), (2, 1.0, 12.0, 40.0, "X", 1.0, 10.0, 1.0, 2.0),
         (3, 1.0, 12.0, None, "F", 1.0, 10.0, 1.0, 2.0), (4, 1.0, 12.0, 50.0, None, 1.0, 10.0, 1.0, 2.0),
         (5, 1.0, 12.0, 50.0, "U", 1.0, 10.0, 1.0, 2.0)],
        "client_id long, clnt_tenure_yr double, clnt_tenure_mnth double, clnt_age double, gendr string, "
        "num_accts double, bal double, calls_6_mnth double, logons_6_mnth double")
    got = {r.client_id: (r.variation, r.converted) for r in X.experiment_cohort(log, arms, prof).collect()}
    assert got == {1: ("Test", True), 4: ("Control", False)}


def test_aa_batch_equals_single_rounds(spark, sf_dir):
    cohort = _cohort(spark, sf_dir).cache()
    batch = X.aa_tests(cohort, [1, 2, 3]).toPandas()
    for seed in (1, 3):
        one = X.aa_test(cohort, seed).toPandas().set_index("metric")
        part = batch[batch["round"] == seed].set_index("metric")
        assert np.allclose(one.loc[part.index, "p_value"], part["p_value"], equal_nan=True)
    assert set(batch["metric"]) == {"gendr", "converted", "clnt_age", "clnt_tenure_yr", "bal",
                                    "num_accts", "calls_6_mnth", "logons_6_mnth"}


def test_aa_pass_rates_near_nominal(spark, sf_dir):
    res = X.aa_repeated(_cohort(spark, sf_dir), rounds=40).toPandas()
    assert len(res) == 8 and (res["pass_share"] > 0.75).all()


def test_ab_report_matches_hand_computation(spark, sf_dir):
    cohort = _cohort(spark, sf_dir).toPandas()
    rep = X.ab_report(_cohort(spark, sf_dir)).toPandas().set_index("variation")
    c = cohort[cohort.variation == "Control"].converted
    t = cohort[cohort.variation == "Test"].converted
    p = (c.sum() + t.sum()) / (len(c) + len(t))
    z = (c.mean() - t.mean()) / math.sqrt(p * (1 - p) * (1 / len(c) + 1 / len(t)))
    assert rep.loc["Control", "z_stat"] == pytest.approx(z, rel=1e-9)
    assert rep.loc["Test", "rate"] == pytest.approx(t.mean())


def test_logit_matches_numpy_newton(spark):
    rng = np.random.default_rng(11)
    n = 2000
    x1, x2 = rng.normal(size=n), rng.normal(size=n)
    y = (rng.random(n) < 1 / (1 + np.exp(-(0.3 + 0.8 * x1 - 0.5 * x2)))).astype(float)
    df = spark.createDataFrame(pd.DataFrame({"y": y, "x1": x1, "x2": x2}))
    fit = fit_logits(df, "y", {"m": [("intercept", F.lit(1.0)), ("x1", F.col("x1")), ("x2", F.col("x2"))]})["m"]
    X_ = np.column_stack([np.ones(n), x1, x2])
    b = np.zeros(3)
    for _ in range(50):
        p = 1 / (1 + np.exp(-X_ @ b))
        h = X_.T @ (X_ * (p * (1 - p))[:, None])
        b = b + np.linalg.solve(h, X_.T @ (y - p))
    p = 1 / (1 + np.exp(-X_ @ b))
    se = np.sqrt(np.diag(np.linalg.inv(X_.T @ (X_ * (p * (1 - p))[:, None]))))
    assert np.allclose(fit.coef, b, rtol=1e-7) and np.allclose(fit.std_err, se, rtol=1e-6)
    assert fit.converged
    ll = (y * np.log(p) + (1 - y) * np.log(1 - p)).sum()
    assert fit.log_lik == pytest.approx(ll, rel=1e-9)


def test_logit_reports_separation(spark):
    df = spark.createDataFrame(pd.DataFrame({"y": [0.0, 0.0, 0.0, 1.0, 1.0, 1.0],
                                             "x": [1.0, 2.0, 3.0, 4.0, 5.0, 6.0]}))
    fit = fit_logits(df, "y", {"m": [("intercept", F.lit(1.0)), ("x", F.col("x"))]})["m"]
    assert not fit.converged


def test_interaction_scan_shape(spark, sf_dir):
    out = X.interaction_scan(_cohort(spark, sf_dir)).toPandas()
    assert len(out) == 6 * 9 and set(out["moderator"]) == set(X.MODERATORS)
    assert out["converged"].all()


def test_adjusted_logit_matches_numpy_on_cohort(spark, sf_dir):
    cohort = _cohort(spark, sf_dir).toPandas()
    d = cohort[cohort.gendr.isin(["F", "M", "U"])].dropna(
        subset=["clnt_age", "num_accts", "bal", "calls_6_mnth", "logons_6_mnth"])
    x = np.column_stack([
        np.ones(len(d)), (d.variation == "Test").astype(float), d.clnt_age,
        (d.gendr == "M").astype(float), (d.gendr == "U").astype(float), d.num_accts, d.bal,
        d.calls_6_mnth, d.logons_6_mnth]).astype(float)
    y = d.converted.astype(float).to_numpy()
    b = np.zeros(x.shape[1])
    for _ in range(60):
        p = 1 / (1 + np.exp(-x @ b))
        b = b + np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]), x.T @ (y - p))
    got = X.logit_adjusted(_cohort(spark, sf_dir)).toPandas().set_index("term")
    assert list(got.index) == X.ADJUSTED_TERMS and got["n"].iloc[0] == len(d)
    assert np.allclose(got.loc[X.ADJUSTED_TERMS, "coef"], b, rtol=1e-6, atol=1e-9)
    p = 1 / (1 + np.exp(-x @ b))
    ll = (y * np.log(p) + (1 - y) * np.log(1 - p)).sum()
    assert got["log_lik"].iloc[0] == pytest.approx(ll, rel=1e-9)


def _u_two_sided(a: np.ndarray, b: np.ndarray) -> tuple[float, float]:
    u = (a[:, None] > b[None, :]).sum() + 0.5 * (a[:, None] == b[None, :]).sum()
    n1, n2 = len(a), len(b)
    t = pd.Series(np.concatenate([a, b])).value_counts().to_numpy().astype(float)
    n = n1 + n2
    sigma = math.sqrt(n1 * n2 / 12 * ((n + 1) - (t ** 3 - t).sum() / (n * (n - 1))))
    z = (max(u, n1 * n2 - u) - n1 * n2 / 2 - 0.5) / sigma
    return u, min(1.0, math.erfc(z / math.sqrt(2)))


def test_aa_test_matches_brute_force(spark, sf_dir):
    import hashlib

    cohort = _cohort(spark, sf_dir).toPandas()
    ctrl = cohort[cohort.variation == "Control"].copy()
    h = ctrl.client_id.map(lambda c: int(hashlib.md5(f"1:{c}".encode()).hexdigest()[:8], 16))
    ctrl["half"] = np.where(h % 2 == 0, "AA_1", "AA_2")
    got = X.aa_test(_cohort(spark, sf_dir), 1).toPandas().set_index("metric")
    for c in X.BALANCE_COVARIATES:
        a = ctrl[(ctrl.half == "AA_1") & ctrl[c].notna()][c].to_numpy(float)
        b = ctrl[(ctrl.half == "AA_2") & ctrl[c].notna()][c].to_numpy(float)
        u, p = _u_two_sided(a, b)
        assert got.loc[c, "statistic"] == pytest.approx(u) and got.loc[c, "p_value"] == pytest.approx(p, rel=1e-7)
    c1 = ctrl[ctrl.half == "AA_1"].converted
    c2 = ctrl[ctrl.half == "AA_2"].converted
    pp = (c1.sum() + c2.sum()) / (len(c1) + len(c2))
    z = (c1.mean() - c2.mean()) / math.sqrt(pp * (1 - pp) * (1 / len(c1) + 1 / len(c2)))
    assert got.loc["converted", "statistic"] == pytest.approx(z, rel=1e-9)
    tab = pd.crosstab(ctrl.half, ctrl.gendr).to_numpy().astype(float)
    e = tab.sum(1)[:, None] * tab.sum(0)[None, :] / tab.sum()
    dof = (tab.shape[0] - 1) * (tab.shape[1] - 1)
    diff = np.abs(tab - e)
    if dof == 1:
        diff = np.maximum(diff - 0.5, 0)
    assert got.loc["gendr", "statistic"] == pytest.approx((diff ** 2 / e).sum(), rel=1e-9)


def test_covariate_balance_matches_brute_force(spark, sf_dir):
    cohort = _cohort(spark, sf_dir).toPandas()
    got = X.covariate_balance(_cohort(spark, sf_dir)).toPandas().set_index("covariate")
    for c in X.BALANCE_COVARIATES:
        a = cohort[(cohort.variation == "Test") & cohort[c].notna()][c].to_numpy(float)
        b = cohort[(cohort.variation == "Control") & cohort[c].notna()][c].to_numpy(float)
        u, p = _u_two_sided(a, b)
        assert got.loc[c, "statistic"] == pytest.approx(u) and got.loc[c, "p_value"] == pytest.approx(p, rel=1e-7)
        assert got.loc[c, "median_a"] == pytest.approx(np.median(a))
        assert got.loc[c, "median_b"] == pytest.approx(np.median(b))


def test_process_steps_match_reference_sql(spark, sf_dir):
    assert_same(X.process_steps_by_arm_job(spark, sf_dir), duck_for(sf_dir).sql(X.PROCESS_STEPS_BY_ARM_SQL))


def test_process_steps_of_one_visit(spark):
    # Made-up visit: it goes back once, repeats a step, and two steps share an instant.
    at = lambda second: dt.datetime(2023, 4, 1, 0, 0, second)
    steps = [("start", 0), ("step_1", 5), ("start", 7), ("step_1", 9), ("step_2", 9), ("step_2", 12), ("help", 13)]
    log = spark.createDataFrame([(1, "x", "v", name, at(s)) for name, s in steps],
                                "client_id long, visitor_id string, visit_id string, process_step string, date_time timestamp_ntz")
    arms = spark.createDataFrame([(1, "Test"), (2, "Control"), (3, None)], "client_id long, variation string")
    found = {(r[0], r[1]): tuple(r)[2:] for r in X.process_steps_by_arm(log, arms).collect()}
    assert found["Test", "start"] == (1, None, None, 0)
    assert found["Test", "step_1"] == (1, 1.0, 5.0, 1)
    assert found["Test", "step_2"] == (1, 1.0, 4.0, 1)
    assert found["Test", "step_3"] == (0, 0.0, None, 0) and found["Test", "confirm"] == (0, None, None, 0)
    assert found["Control", "start"] == (0, None, None, 0) and len(found) == 10
