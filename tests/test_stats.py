"""Statistical operators against brute-force NumPy and pandas versions on small inputs."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tidewater.operators import ordering as O
from tidewater.operators import stats as S
from tidewater.operators.distributions import box_stats, histogram, kde_1d, kde_2d


def _frame(spark, data: dict):
    return spark.createDataFrame(pd.DataFrame(data))


@pytest.fixture(scope="module")
def sample():
    rng = np.random.default_rng(7)
    n = 400
    # Integer values with many ties, two groups of different sizes, and a few odd rows.
    g = np.where(rng.random(n) < 0.35, "a", "b")
    x = np.round(rng.gamma(2.0, 20.0, n)).astype("int64")
    x[:5] = 0
    return pd.DataFrame({"g": g, "x": x, "id": np.arange(n, dtype="int64")})


def test_running_totals_match_cumsum(spark, sample):
    df = spark.createDataFrame(sample)
    out = O.running_totals(df, ["x", "id"], {"cs": F.col("x")}, by=["g"], ranges=8,
                           row_number="rn").toPandas()
    exp = sample.sort_values(["g", "x", "id"]).copy()
    exp["cs"] = exp.groupby("g")["x"].cumsum()
    exp["rn"] = exp.groupby("g").cumcount() + 1
    m = out.merge(exp, on="id", suffixes=("", "_e"))
    assert (m["cs"] == m["cs_e"]).all() and (m["rn"] == m["rn_e"]).all()


def test_midranks_match_pandas(spark, sample):
    df = spark.createDataFrame(sample)
    got = O.midranks(df, "x", ["g"]).toPandas()
    exp = sample.assign(r=sample.groupby("g")["x"].rank(method="average")).drop_duplicates(["g", "x"])
    m = got.merge(exp, on=["g", "x"])
    assert len(m) == len(got) and np.allclose(m["midrank"], m["r"])


def test_running_totals_split_a_frequent_value_and_keep_the_null_group(spark):
    rows = [(None if i % 3 == 0 else "a", 7 if i % 10 else i, i) for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, x int, id int")
    out = O.running_totals(df, ["x", "id"], {"total": F.col("x")}, by=["g"], ranges=6, row_number="rn").toPandas()
    assert len(out) == len(rows)
    for _, part in out.groupby("g", dropna=False):
        part = part.sort_values(["x", "id"])
        assert (part.total.to_numpy() == part.x.cumsum().to_numpy()).all()
        assert part.rn.tolist() == list(range(1, len(part) + 1))


def test_positions_of_a_frequent_value_and_of_the_null_group(spark):
    n = 2 * O.POSITIONS_PER_ROW + 5
    df = spark.range(n).selectExpr("1 AS x", "CAST(NULL AS string) AS g").unionByName(
        spark.createDataFrame([(0, None), (2, "b")], "x int, g string"))
    got = O.positions(df, "x", ["g"]).toPandas().sort_values(["g", "position"])
    assert got[got.g == "b"][["x", "position", "n"]].to_numpy().tolist() == [[2, 1, 1]]
    rest = got[got.g.isna()]
    assert rest.position.tolist() == list(range(1, n + 2))
    assert rest.x.tolist() == [0] + [1] * n and set(rest.n) == {n + 1}


@pytest.mark.parametrize("method", ["counts", "ranks"])
def test_exact_quantiles_interpolate(spark, sample, method):
    df = spark.createDataFrame(sample)
    got = O.exact_quantiles(df, "x", [0.25, 0.5, 0.99], ["g"], ["a", "b", "c"], method=method).toPandas()
    for _, r in got.iterrows():
        v = sample.loc[sample.g == r.g, "x"].to_numpy()
        assert np.allclose([r.a, r.b, r.c], np.quantile(v, [0.25, 0.5, 0.99]))
    small = spark.createDataFrame(pd.DataFrame({"v": [1.0, 2.0, 3.0, 10.0]}))
    q = O.exact_quantiles(small, "v", [0.25, 0.5], [], ["q1", "m"], method=method).first()
    assert q.q1 == pytest.approx(1.75) and q.m == pytest.approx(2.5)


def test_mann_whitney_known_case(spark):
    df = _frame(spark, {"g": ["a", "a", "a", "b", "b"], "v": [1, 2, 2, 2, 3]})
    r = S.mann_whitney(df, "v", "g", [("a", "b")]).first()
    assert r.u == 1 and r.cles == pytest.approx(1 / 6) and r.rbc == pytest.approx(-2 / 3)


def test_mann_whitney_brute_force(spark, sample):
    df = spark.createDataFrame(sample)
    r = S.mann_whitney(df, "x", "g", [("a", "b")]).first()
    a = sample.loc[sample.g == "a", "x"].to_numpy()
    b = sample.loc[sample.g == "b", "x"].to_numpy()
    u = (a[:, None] > b[None, :]).sum() + 0.5 * (a[:, None] == b[None, :]).sum()
    assert r.u == pytest.approx(u)
    n1, n2 = len(a), len(b)
    t = pd.Series(np.concatenate([a, b])).value_counts().to_numpy().astype(float)
    n = n1 + n2
    sigma = math.sqrt(n1 * n2 / 12 * ((n + 1) - (t ** 3 - t).sum() / (n * (n - 1))))
    z = (u - n1 * n2 / 2 - 0.5) / sigma
    assert r.p_greater == pytest.approx(0.5 * math.erfc(z / math.sqrt(2)), rel=1e-9)
    z2 = (max(u, n1 * n2 - u) - n1 * n2 / 2 - 0.5) / sigma
    assert r.p_two_sided == pytest.approx(min(1, math.erfc(z2 / math.sqrt(2))), rel=1e-9)


def _k2(x: np.ndarray) -> float:
    n = len(x)
    m = x.mean()
    m2, m3, m4 = ((x - m) ** 2).mean(), ((x - m) ** 3).mean(), ((x - m) ** 4).mean()
    b1, b2 = m3 / m2 ** 1.5, m4 / m2 ** 2
    y = b1 * math.sqrt((n + 1) * (n + 3) / (6.0 * (n - 2)))
    beta2 = 3.0 * (n * n + 27 * n - 70) * (n + 1) * (n + 3) / ((n - 2) * (n + 5) * (n + 7) * (n + 9))
    w2 = -1 + math.sqrt(2 * (beta2 - 1))
    zs = math.asinh(y / math.sqrt(2 / (w2 - 1))) / math.sqrt(0.5 * math.log(w2))
    e = 3.0 * (n - 1) / (n + 1)
    var = 24.0 * n * (n - 2) * (n - 3) / ((n + 1) ** 2 * (n + 3) * (n + 5))
    xk = (b2 - e) / math.sqrt(var)
    sb = 6.0 * (n * n - 5 * n + 2) / ((n + 7) * (n + 9)) * math.sqrt(6.0 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))
    a = 6.0 + 8.0 / sb * (2.0 / sb + math.sqrt(1 + 4.0 / sb ** 2))
    den = 1 + xk * math.sqrt(2 / (a - 4.0))
    t2 = math.copysign(abs((1 - 2.0 / a) / den) ** (1 / 3), den)
    zk = (1 - 2 / (9.0 * a) - t2) / math.sqrt(2 / (9.0 * a))
    return zs * zs + zk * zk


def test_normality_matches_formula(spark, sample):
    df = spark.createDataFrame(sample)
    got = S.normality(df, F.col("x").cast("double"), ["g"]).toPandas().set_index("g")
    for g in ("a", "b"):
        k2 = _k2(sample.loc[sample.g == g, "x"].to_numpy().astype(float))
        assert got.loc[g, "k2"] == pytest.approx(k2, rel=1e-9)
        assert got.loc[g, "p"] == pytest.approx(math.exp(-k2 / 2), rel=1e-9)
    tiny = _frame(spark, {"g": ["a"] * 7, "x": [1.0, 2, 3, 4, 5, 6, 8]})
    assert S.normality(tiny, "x", ["g"]).first().k2 is None


def test_levene_matches_formula(spark, sample):
    df = spark.createDataFrame(sample)
    r = S.levene(df, "x", "g").first()
    groups = [sample.loc[sample.g == g, "x"].to_numpy().astype(float) for g in ("a", "b")]
    z = [np.abs(v - np.median(v)) for v in groups]
    n = sum(len(v) for v in z)
    zbar = np.concatenate(z).mean()
    ssb = sum(len(v) * (v.mean() - zbar) ** 2 for v in z)
    ssw = sum(((v - v.mean()) ** 2).sum() for v in z)
    f = (ssb / 1) / (ssw / (n - 2))
    assert r.statistic == pytest.approx(f, rel=1e-9) and r.df2 == n - 2


def test_pvalue_corrections(spark):
    df = _frame(spark, {"name": ["x", "y", "z"], "p": [0.01, 0.03, 0.04]})
    got = S.adjust_pvalues(df, "p").toPandas().set_index("name")
    assert np.allclose(got.loc[["x", "y", "z"], "p_holm"], [0.03, 0.06, 0.06])
    assert np.allclose(got.loc[["x", "y", "z"], "p_bonf"], [0.03, 0.09, 0.12])


def test_chi_square_with_yates_and_empty_cells(spark):
    rows = {"arm": ["T"] * 30 + ["C"] * 20, "sex": ["M"] * 10 + ["F"] * 20 + ["M"] * 15 + ["F"] * 5}
    r = S.chi_square(_frame(spark, rows), "arm", "sex").first()
    obs = np.array([[10, 20], [15, 5]], float)
    e = obs.sum(1)[:, None] * obs.sum(0)[None, :] / obs.sum()
    stat = (np.maximum(np.abs(obs - e) - 0.5, 0) ** 2 / e).sum()
    assert r.dof == 1 and r.statistic == pytest.approx(stat, rel=1e-12)
    three = {"arm": ["T", "T", "C", "C"], "sex": ["M", "U", "M", "M"]}
    r3 = S.chi_square(_frame(spark, three), "arm", "sex").first()
    obs = np.array([[1, 1], [2, 0]], float)
    e = obs.sum(1)[:, None] * obs.sum(0)[None, :] / obs.sum()
    assert r3.dof == 1 and r3.statistic == pytest.approx((np.maximum(np.abs(obs - e) - 0.5, 0) ** 2 / e).sum())


def test_wilson_interval_published_case(spark):
    df = spark.range(1).select(F.lit(0.6558 * 23532).alias("x"), F.lit(23532.0).alias("n"))
    lo, hi = S.wilson_interval(F.col("x"), F.col("n"))
    r = df.select(lo.alias("lo"), hi.alias("hi")).first()
    assert round(r.lo, 4) == 0.6497 and round(r.hi, 4) == 0.6618


def test_histogram_edges(spark):
    df = _frame(spark, {"v": [0.0, 5.0, 10.0, 11.0]})
    got = histogram(df, "v", bins=2, lo=0, hi=10).toPandas()
    assert list(got["count"]) == [1, 2]
    same = histogram(_frame(spark, {"v": [3.0, 3.0]}), "v", bins=2).toPandas()
    assert list(same["count"]) == [1, 1] or same["count"].sum() == 2


def test_box_stats_whiskers(spark, sample):
    df = spark.createDataFrame(sample)
    got = box_stats(df, "x", ["g"]).toPandas().set_index("g")
    for g in ("a", "b"):
        v = sample.loc[sample.g == g, "x"].to_numpy().astype(float)
        q1, q3 = np.quantile(v, [0.25, 0.75])
        iqr = q3 - q1
        assert got.loc[g, "lower_whisker"] == v[v >= q1 - 1.5 * iqr].min()
        assert got.loc[g, "upper_whisker"] == v[v <= q3 + 1.5 * iqr].max()
        assert got.loc[g, "outliers_high"] == (v > q3 + 1.5 * iqr).sum()


def test_kde_1d_brute_force(spark, sample):
    df = spark.createDataFrame(sample)
    got = kde_1d(df, F.col("x").cast("double"), "g", grid=50, cut=1.0).toPandas()
    v = sample.loc[sample.g == "b", "x"].to_numpy().astype(float)
    h = v.std(ddof=1) * len(v) ** -0.2
    grid = np.linspace(v.min() - h, v.max() + h, 50)
    dens = np.exp(-0.5 * ((grid[:, None] - v[None, :]) / h) ** 2).sum(1) / (len(v) * h * math.sqrt(2 * math.pi))
    b = got[got.g == "b"].sort_values("grid_index")
    assert np.allclose(b["grid_x"], grid) and np.allclose(b["density"], dens, rtol=1e-9)


def test_kde_2d_within_tolerance(spark):
    rng = np.random.default_rng(3)
    pts = np.concatenate([rng.normal([0, 0], [1, 0.5], (300, 2)), rng.normal([3, 1], [0.3, 0.3], (100, 2))])
    df = spark.createDataFrame(pd.DataFrame({"x": pts[:, 0], "y": pts[:, 1]}))
    got = kde_2d(df, "x", "y", grid=40).toPandas().sort_values(["ix", "iy"])
    n = len(pts)
    cov = np.cov(pts.T) * (0.5 * n ** (-1 / 6)) ** 2
    inv = np.linalg.inv(cov)
    g = np.stack([got["lon"].to_numpy(), got["lat"].to_numpy()], 1)
    d = g[:, None, :] - pts[None, :, :]
    q = np.einsum("ijk,kl,ijl->ij", d, inv, d)
    exact = np.exp(-0.5 * q).sum(1) / (n * 2 * math.pi * math.sqrt(np.linalg.det(cov)))
    assert np.max(np.abs(got["density"].to_numpy() - exact)) <= 0.005 * exact.max()
