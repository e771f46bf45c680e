"""Nearest-neighbour jobs against brute force and the classifier's known cases."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tests.compare import assert_same
from tests.conftest import duck_for
from tidewater.operators import neighbors as N
from tidewater.plans import classify as C


def _brute(points: pd.DataFrame, k: int) -> dict:
    ok = points.features.apply(lambda f: f is not None and len(f) == 20 and all(v is not None for v in f))
    v = points[ok]
    tr, q = v[v.label.notna()], v[v.label.isna()]
    t = np.stack(tr.features.values)
    out = {}
    for qid, f in zip(q.point_id, q.features):
        d = np.sqrt(((t - np.asarray(f)) ** 2).sum(1))
        order = np.lexsort((tr.point_id.values, d))[:k]
        out[qid] = list(tr.point_id.values[order])
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_knn_join_is_exact(spark, folder):
    import os

    from tests.conftest import data_root

    base = os.path.join(data_root(), folder)
    exact = _brute(pd.read_parquet(os.path.join(base, "feature_points.parquet")), 20)
    got = C.knn_join_job(spark, base).toPandas()
    for qid, g in got.groupby("query_id"):
        assert list(g.sort_values("rank").neighbor_id) == exact[qid]
    assert set(got.query_id) == set(exact)
    approx = C.approx_knn_join_job(spark, base).toPandas()
    recall = np.mean([len(set(g.neighbor_id) & set(exact[q])) / 20 for q, g in approx.groupby("query_id")])
    assert recall >= 0.9


def test_adaptive_k_known_values(spark):
    df = spark.createDataFrame([(i, 1, float(d)) for i, d in enumerate([100, 1, 0.1, 0.001])],
                               "query_id long, rank int, distance double")
    # One neighbour at distance d gives density 1 / (d + 1e-5); pick d so density hits the targets.
    dens = [100.0, 1.0, 0.1, 0.001]
    rows = [(i, r, 1.0 / dv - 1e-5) for i, dv in enumerate(dens) for r in range(1, 21)]
    nb = spark.createDataFrame(rows, "query_id long, rank int, distance double")
    got = {r.query_id: r.adaptive_k for r in N.local_density(nb, 3, 20).collect()}
    assert got == {0: 3, 1: 5, 2: 10, 3: 20}
    del df


def test_adaptive_classifier_small_case(spark):
    train = spark.createDataFrame([(1, [0.0], "A"), (2, [10.0], "B")], "point_id long, features array<double>, label string")
    q = spark.createDataFrame([(9, [0.1])], "point_id long, features array<double>")
    r = N.adaptive_knn(train, q, base_k=1, max_k=2).first()
    assert r.k == 1 and r.prediction == "A"


def test_empty_training_set_fails(spark):
    train = spark.createDataFrame([], "point_id long, features array<double>, label string")
    q = spark.createDataFrame([(9, [0.1])], "point_id long, features array<double>")
    with pytest.raises(ValueError):
        N.adaptive_knn(train, q).collect()


def test_holdout_split_sizes(spark, sf_dir):
    roles = C.holdout_split_job(spark, sf_dir).toPandas()
    n = len(roles)
    assert (roles.role == "test").sum() == int(np.ceil(0.2 * n))
    again = C.holdout_split_job(spark, sf_dir).toPandas()
    assert roles.sort_values("point_id").role.tolist() == again.sort_values("point_id").role.tolist()


def test_compare_classifiers_rows(spark, small_dir):
    out = C.compare_classifiers_job(spark, small_dir).toPandas()
    assert set(out.model) == {"adaptive", "fixed"} and "all" in set(out.density_group)
    assert ((out.accuracy >= 0) & (out.accuracy <= 1)).all()


def test_estimator_matches_function(spark, small_dir):
    from tidewater.operators.knn_estimator import AdaptiveKNNClassifier

    train, queries, _ = C.split_points(C._points(spark, small_dir))
    model = AdaptiveKNNClassifier(baseK=3, maxK=20).fit(train)
    got = {r.point_id: (r.k, r.prediction) for r in model.transform(queries).collect()}
    exp = {r.point_id: (r.k, r.prediction) for r in N.adaptive_knn(train, queries).collect()}
    assert got == exp and len(got) == queries.count()
    empty = spark.createDataFrame([], "point_id long, features array<double>, label string")
    with pytest.raises(ValueError):
        AdaptiveKNNClassifier().fit(empty)


def test_tuning_matches_reference_sql(spark, small_dir):
    assert_same(C.tune_adaptive_knn_job(spark, small_dir), duck_for(small_dir).sql(C.TUNE_ADAPTIVE_KNN_SQL))


def test_search_skips_the_own_fold(spark):
    rng = np.random.default_rng(2)
    x, fold = rng.normal(size=(300, 3)), rng.integers(0, 3, 300)
    x[:100] = x[0]
    fold[:100] = 0
    df = spark.createDataFrame([(i, v.tolist(), "A", int(f)) for i, (v, f) in enumerate(zip(x, fold))],
                               "point_id long, features array<double>, label string, fold int")
    found = N.knn_join(df, df, 4, apart="fold").toPandas().sort_values("rank")
    for i, near in found.groupby("query_id").neighbor_id:
        d = np.where(fold == fold[i], np.inf, np.sqrt(((x - x[i]) ** 2).sum(1)))
        assert list(near) == list(np.lexsort((np.arange(300), d))[:4])


def test_search_in_many_cells_and_groups(spark, monkeypatch):
    monkeypatch.setattr(N, "GROUP", 3_000)
    rng = np.random.default_rng(3)
    x = rng.normal(size=(8_000, 6)) * rng.choice([0.1, 1, 5], size=(8_000, 1)) + 1e4
    x[:2_000] = x[0]
    q = np.concatenate([x[::400], rng.normal(size=(20, 6)) + 1e4])
    frame = lambda a: spark.createDataFrame(
        pd.DataFrame({"point_id": np.arange(len(a)), "features": a.tolist(), "label": "A"}))
    searched = N.knn_join(frame(x), frame(q), 7)
    found = searched.toPandas().sort_values("rank")
    assert found.groupby("query_id").size().tolist() == [7] * len(q)
    for i, near in found.groupby("query_id").neighbor_id:
        d = np.sqrt(sum((a - b) ** 2 for a, b in zip(x.T, q[i])))
        assert list(near) == list(np.lexsort((np.arange(len(x)), d))[:7])


def test_a_group_of_many_cells_returns_k_rows_per_query():
    rng = np.random.default_rng(4)
    table = lambda name, n, fold: pa.table({
        name: np.arange(n), "features": rng.normal(size=(n, 20)).tolist(), "label": ["A"] * n, "fold": [fold] * n})
    found = N._nearest(20, 1.0)(table("point_id", 5_000, 0), table("query_id", 300, 1))
    assert found.num_rows == 300 * 20
