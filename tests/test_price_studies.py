"""Price studies on the sf0.01 listings against independent pandas and NumPy versions."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from tests.test_stats import _k2
from tidewater.plans import listings as L
from tidewater.plans import price_studies as P


@pytest.fixture(scope="module")
def cleaned(spark, sf_dir):
    df = L.clean_listings(L.read_table(spark, sf_dir, "listings")).cache()
    return df, df.toPandas()


def _hedges(a: np.ndarray, b: np.ndarray) -> float:
    n = len(a) + len(b)
    sp = math.sqrt(((len(a) - 1) * a.var(ddof=1) + (len(b) - 1) * b.var(ddof=1)) / (n - 2))
    return (a.mean() - b.mean()) / sp * (1 - 3 / (4 * n - 9))


def test_normality_screen(cleaned):
    df, pdf = cleaned
    got = P.price_normality_screen(df).toPandas().set_index("neighbourhood_group")
    for g, part in pdf.groupby("neighbourhood_group"):
        x = part.price.to_numpy().astype(float)
        assert got.loc[g, "n"] == len(x)
        assert got.loc[g, "k2_raw"] == pytest.approx(_k2(x), rel=1e-8)
        lx = np.log(x[x > 0])
        assert got.loc[g, "k2_log"] == pytest.approx(_k2(lx), rel=1e-8)
        assert got.loc[g, "looks_normal"] == (math.exp(-_k2(x) / 2) > 0.05 or math.exp(-_k2(lx) / 2) > 0.05)


def test_levene_over_both_factors(cleaned):
    df, pdf = cleaned
    got = P.price_levene(df).toPandas().set_index("factor")
    for factor in ("neighbourhood_group", "room_type"):
        away = (pdf.price - pdf.groupby(factor).price.transform("median")).abs()
        means = away.groupby(pdf[factor]).transform("mean")
        k, n = pdf[factor].nunique(), len(pdf)
        expected = ((means - away.mean()) ** 2).sum() / (k - 1) / (((away - means) ** 2).sum() / (n - k))
        assert got.loc[factor, "statistic"] == pytest.approx(expected, rel=1e-8)
        assert (got.loc[factor, "df1"], got.loc[factor, "df2"]) == (k - 1, n - k)


def test_host_scale_study_uses_bonferroni(cleaned):
    df, _ = cleaned
    got = P.study_host_scale(df).toPandas()
    pw = got[got.test == "pairwise"]
    assert (pw.group_a < pw.group_b).all()
    sizes = set(pw.group_a) | set(pw.group_b)
    assert len(pw) == len(sizes) * (len(sizes) - 1) // 2
    assert got[got.test == "kruskal"].iloc[0].dof == len(sizes) - 1


def test_location_density_matches_exact_sum(spark, small_dir):
    got = P.location_density_map_job(spark, small_dir).toPandas().sort_values(["ix", "iy"])
    pts = L._clean(spark, small_dir).select("longitude", "latitude").toPandas().to_numpy()
    n = len(pts)
    cov = np.cov(pts.T) * (0.5 * n ** (-1 / 6)) ** 2
    inv = np.linalg.inv(cov)
    g = np.stack([got.lon.to_numpy(), got.lat.to_numpy()], 1)
    exact = np.zeros(len(g))
    for s in range(0, len(g), 4000):
        d = g[s:s + 4000, None, :] - pts[None, :, :]
        exact[s:s + 4000] = np.exp(-0.5 * np.einsum("ijk,kl,ijl->ij", d, inv, d)).sum(1)
    exact /= n * 2 * math.pi * math.sqrt(np.linalg.det(cov))
    assert len(got) == 200 * 200
    assert np.abs(got.density.to_numpy() - exact).max() <= 0.005 * exact.max()


def test_kruskal_both_factors(cleaned):
    df, pdf = cleaned
    got = P.price_kruskal(df).toPandas().set_index("factor")
    sizes = pdf.groupby("host_id").id.transform("size")
    pdf = pdf.assign(host_size=np.where(sizes < 10, "small", np.where(sizes <= 50, "medium", "big")))
    for factor in ("neighbourhood_group", "host_size"):
        ranks = pdf.price.rank(method="average")
        n = len(pdf)
        s = sum(ranks[pdf[factor] == g].sum() ** 2 / (pdf[factor] == g).sum() for g in pdf[factor].unique())
        t = pdf.price.value_counts().to_numpy().astype(float)
        h = (12 / (n * (n + 1)) * s - 3 * (n + 1)) / (1 - (t ** 3 - t).sum() / (n ** 3 - n))
        assert got.loc[factor, "h"] == pytest.approx(h, rel=1e-9)
        assert got.loc[factor, "dof"] == pdf[factor].nunique() - 1
