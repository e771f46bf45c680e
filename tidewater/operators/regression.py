"""Ordinary least squares from one pass over the rows.

Rows are reduced to the sums of products of all terms, a small square table whatever the number of rows; the
driver solves the equations from there.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.distributions import t_ppf

DEPENDENT = 1e-10
"""Share of a term's own variation, not explained by the other terms, below which terms count as dependent."""


@dataclass(frozen=True)
class LinearFit:
    """Per term, coefficient and standard error; all None if terms are dependent or rows too few."""

    terms: list[str]
    coef: list[float | None]
    std_err: list[float | None]
    n: int
    r2: float | None

    def rows(self, confidence: float = 0.95) -> list[tuple]:
        """(term, coef, std_err, t, ci_low, ci_high) per term."""
        width = t_ppf(0.5 + confidence / 2, self.n - len(self.terms)) if self.r2 is not None else None
        return [
            (term, None, None, None, None, None) if b is None
            else (term, b, s, b / s if s else None, b - width * s, b + width * s)
            for term, b, s in zip(self.terms, self.coef, self.std_err)
        ]


def least_squares(df: DataFrame, target: Column, terms: dict[str, Column]) -> LinearFit:
    """Regress ``target`` on an intercept and ``terms``; rows with a NULL among them are left out."""
    names = [f"x{i}" for i in range(len(terms))]
    rows = df.select(*(c.cast("double").alias(n) for n, c in zip([*names, "y"], [*terms.values(), target]))).dropna()
    columns = [*names, "y"]
    # Sums around a value near the middle lose fewer digits than raw sums.
    middle = rows.agg(*(F.coalesce(F.avg(c), F.lit(0.0)).alias(c) for c in columns)).first()
    moved = [F.col(c) - F.lit(middle[c]) for c in columns]
    pairs = [(i, j) for i in range(len(columns)) for j in range(i, len(columns))]
    sums = rows.agg(F.count(F.lit(1)), *(F.sum(c) for c in moved), *(F.sum(moved[i] * moved[j]) for i, j in pairs)).first()
    n, p = sums[0], len(terms) + 1
    nothing = LinearFit(["intercept", *terms], [None] * p, [None] * p, n, None)
    if n <= p:
        return nothing
    first = np.array(sums[1:len(columns) + 1])
    spread = np.zeros((len(columns), len(columns)))
    for (i, j), value in zip(pairs, sums[len(columns) + 1:]):
        spread[i, j] = spread[j, i] = value - first[i] * first[j] / n
    xx, xy, yy = spread[:-1, :-1], spread[:-1, -1], spread[-1, -1]
    scale = np.sqrt(np.diag(xx))
    if not (scale > 0).all():
        return nothing
    correlation = xx / np.outer(scale, scale)
    if len(terms) and np.linalg.eigvalsh(correlation)[0] < DEPENDENT:
        return nothing
    inverse = np.linalg.inv(correlation) / np.outer(scale, scale) if len(terms) else xx
    slopes = inverse @ xy
    residual = max(float(yy - slopes @ xy), 0.0)
    variance = residual / (n - p)
    means = np.array([middle[c] for c in columns]) + first / n
    intercept = means[-1] - slopes @ means[:-1]
    errors = np.sqrt(variance * np.append(1 / n + means[:-1] @ inverse @ means[:-1], np.diag(inverse)))
    r2 = 1 - residual / yy if yy > 0 else math.nan
    return LinearFit(nothing.terms, [float(intercept), *slopes.tolist()], errors.tolist(), n, float(r2))
