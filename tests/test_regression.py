"""Least squares against NumPy, and the price regression built on it."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tidewater.operators.regression import least_squares


def _plain(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    coef, *_ = np.linalg.lstsq(x, y, rcond=None)
    rss = ((y - x @ coef) ** 2).sum()
    errors = np.sqrt(np.diag(np.linalg.inv(x.T @ x)) * rss / (len(y) - x.shape[1]))
    return coef, errors, 1 - rss / ((y - y.mean()) ** 2).sum()


def test_large_offsets_keep_their_digits(spark):
    rng = np.random.default_rng(1)
    a, b = 1e6 + rng.normal(size=500), rng.normal(size=500)
    y = 3 + 2 * a - b + rng.normal(size=500)
    df = spark.createDataFrame(pd.DataFrame({"a": a, "b": b, "y": y}))
    fit = least_squares(df, F.col("y"), {"a": F.col("a"), "b": F.col("b")})
    coef, errors, r2 = _plain(np.column_stack([np.ones(500), a - 1e6, b]), y)
    assert np.allclose(fit.coef[1:], coef[1:]) and np.allclose(fit.std_err[1:], errors[1:]) and math.isclose(fit.r2, r2)


@pytest.mark.parametrize("terms", [{"a": "a", "twice": "2 * a"}, {"a": "a", "same": "a - a"}, {"a": "a", "b": "b", "sum": "a + b - 3"}])
def test_dependent_terms_have_no_coefficients(spark, terms):
    df = spark.range(100).selectExpr("CAST(id AS DOUBLE) AS a", "sin(id) AS b", "cos(id) AS y")
    fit = least_squares(df, F.col("y"), {name: F.expr(e) for name, e in terms.items()})
    assert set(fit.coef) == {None} and fit.r2 is None and fit.n == 100


def test_too_few_rows(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 1.0)], "a double, y double")
    assert least_squares(df, F.col("y"), {"a": F.col("a")}).rows() == [
        ("intercept", None, None, None, None, None), ("a", None, None, None, None, None)]
