"""Properties that must hold whatever the data layout."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tidewater.operators import ordering as O
from tidewater.operators import stats as S
from tidewater.operators.distributions import histogram


@pytest.fixture(scope="module")
def values():
    rng = np.random.default_rng(21)
    n = 600
    return pd.DataFrame({
        "id": np.arange(n, dtype="int64"),
        "g": rng.choice(["x", "y", "z"], n, p=[0.6, 0.3, 0.1]),
        "v": np.round(rng.lognormal(3, 1, n), 1),
    })


@pytest.mark.parametrize("parts", [1, 3, 17])
def test_ranks_do_not_depend_on_partitioning(spark, values, parts):
    df = spark.createDataFrame(values).repartition(parts)
    got = O.midranks(df, "v", ["g"]).toPandas().sort_values(["g", "v"]).reset_index(drop=True)
    ref = O.midranks(spark.createDataFrame(values).coalesce(1), "v", ["g"]).toPandas().sort_values(
        ["g", "v"]).reset_index(drop=True)
    assert np.allclose(got["midrank"], ref["midrank"])
    rn = O.running_totals(df, ["v", "id"], {}, row_number="rn").toPandas().sort_values("rn")
    assert list(rn["rn"]) == list(range(1, len(values) + 1))
    assert list(rn["id"]) == list(values.sort_values(["v", "id"])["id"])


def test_u_statistics_add_up(spark, values):
    df = spark.createDataFrame(values)
    both = S.mann_whitney(df, "v", "g", [("x", "y"), ("y", "x")]).toPandas().set_index("group_a")
    n1, n2 = both.loc["x", "n_a"], both.loc["x", "n_b"]
    assert both.loc["x", "u"] + both.loc["y", "u"] == pytest.approx(n1 * n2)
    assert both.loc["x", "p_two_sided"] == pytest.approx(both.loc["y", "p_two_sided"])


def test_histogram_counts_every_value_in_range(spark, values):
    df = spark.createDataFrame(values)
    h = histogram(df, "v", bins=7, lo=10.0, hi=60.0).toPandas()
    inside = ((values.v >= 10) & (values.v <= 60)).sum()
    assert h["count"].sum() == inside and len(h) == 7


def test_quantile_methods_agree(spark, values):
    df = spark.createDataFrame(values).withColumn("w", (F.col("v") * 10).cast("long"))
    a = O.exact_quantiles(df, "w", [0.1, 0.5, 0.9], ["g"], ["a", "b", "c"], method="counts").toPandas()
    b = O.exact_quantiles(df, "w", [0.1, 0.5, 0.9], ["g"], ["a", "b", "c"], method="ranks").toPandas()
    m = a.merge(b, on="g")
    for c in "abc":
        assert np.allclose(m[f"{c}_x"], m[f"{c}_y"])
