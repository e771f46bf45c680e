"""Unpenalised logistic regression fitted by Newton's method (IRLS) on Spark.

Each Newton step is one Spark aggregation: per model, the sums of w * x_i * x_j (the
information matrix), of (y - p) * x_i (the score) and of the log-likelihood, with
p the fitted probability at the current coefficients. Only these sums, a few dozen
numbers per model, reach the driver, which solves the small linear system and sends
the new coefficients back as literals. Several models are fitted in the same passes:
the design rows carry a model key, so a scan of interaction models costs no more jobs
than a single fit.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.distributions import chi2_sf, norm_two_sided
from tidewater.session import cut_lineage

Z_95 = 1.959963984540054


@dataclass
class LogitFit:
    """Coefficients and inference of one fitted model."""

    terms: list[str]
    coef: list[float]
    std_err: list[float | None]
    n: int
    log_lik: float | None
    null_log_lik: float | None
    converged: bool
    iterations: int
    notes: list[str] = field(default_factory=list)

    def rows(self) -> list[dict]:
        k = len(self.terms)
        llr = None
        pseudo = None
        if self.log_lik is not None and self.null_log_lik is not None:
            if self.null_log_lik != 0:
                pseudo = 1.0 - self.log_lik / self.null_log_lik
            llr = chi2_sf(2.0 * (self.log_lik - self.null_log_lik), k - 1) if k > 1 else None
        out = []
        for name, b, se in zip(self.terms, self.coef, self.std_err):
            z = b / se if se not in (None, 0) and b is not None else None
            out.append({
                "term": name, "coef": b, "std_err": se, "z": z,
                "p_value": norm_two_sided(z) if z is not None else None,
                "ci_low": b - Z_95 * se if se is not None else None,
                "ci_high": b + Z_95 * se if se is not None else None,
                "odds_lift": math.expm1(b) if b is not None and abs(b) < 700 else None,
                "n": self.n, "log_lik": self.log_lik, "pseudo_r2": pseudo, "llr_p": llr,
                "converged": self.converged,
            })
        return out


def fit_logits(
    df: DataFrame, label: Column | str, models: dict[str, Sequence[tuple[str, Column]]],
    max_iter: int = 50, tol: float = 1e-10,
) -> dict[str, LogitFit]:
    """Fit each model ``name -> [(term, column), ...]`` on the rows of ``df``.

    Rows with a NULL label or term are dropped per model. An intercept must be listed
    as a term when wanted. A model is reported as not converged when Newton's method
    does not settle, when the information matrix is singular, or when the fitted
    probabilities separate the outcomes (coefficients running off to infinity).
    """
    y = (F.col(label) if isinstance(label, str) else label).cast("double")
    names = list(models)
    width = max(len(t) for t in models.values())
    design_rows = []
    for m, terms in models.items():
        xs = [c.cast("double") for _, c in terms] + [F.lit(0.0)] * (width - len(terms))
        ok = F.lit(True)
        for _, c in terms:
            ok = ok & c.isNotNull()
        design_rows.append(F.when(ok & y.isNotNull(), F.struct(
            F.lit(m).alias("model"), F.array(*xs).alias("x"))))
    design = df.select(y.alias("y"), F.explode(F.array(*design_rows)).alias("d")).where(
        F.col("d").isNotNull()).select("y", "d.model", "d.x")
    design = cut_lineage(design)

    beta = {m: np.zeros(width) for m in names}
    fits: dict[str, LogitFit] = {}
    active = set(names)
    history: dict[str, list[float]] = {m: [] for m in names}
    info_cache: dict[str, tuple] = {}
    for it in range(max_iter + 1):
        stats = _newton_sums(design, beta, width, active)
        done = set()
        for m in list(active):
            if m not in stats:
                fits[m] = LogitFit([t for t, _ in models[m]], [None] * len(models[m]),
                                   [None] * len(models[m]), 0, None, None, False, it, ["no rows"])
                done.add(m)
                continue
            k = len(models[m])
            h, g, ll, n, sy = stats[m]
            h, g = h[:k, :k], g[:k]
            info_cache[m] = (h, ll, n, sy)
            history[m].append(ll)
            try:
                step = np.linalg.solve(h, g)
            except np.linalg.LinAlgError:
                step = None
            if step is None or not np.all(np.isfinite(step)):
                fits[m] = _finish(models[m], beta[m][:k], None, ll, n, sy, False, it, "singular")
                done.add(m)
                continue
            if np.max(np.abs(step)) < tol * max(1.0, np.max(np.abs(beta[m][:k]))) or it == max_iter:
                converged = it < max_iter
                fits[m] = _finish(models[m], beta[m][:k], h, ll, n, sy, converged, it,
                                  "" if converged else "no convergence or separation")
                done.add(m)
                continue
            beta[m][:k] = beta[m][:k] + step
        active -= done
        if not active:
            break
    design.unpersist()
    return fits


def _finish(terms, b, h, ll, n, sy, converged, it, note) -> LogitFit:
    se = [None] * len(terms)
    if h is not None:
        try:
            cov = np.linalg.inv(h)
            se = [math.sqrt(v) if v > 0 else None for v in np.diag(cov)]
        except np.linalg.LinAlgError:
            converged = False
    ll0 = None
    if n and 0 < sy < n:
        pbar = sy / n
        ll0 = n * (pbar * math.log(pbar) + (1 - pbar) * math.log(1 - pbar))
    elif n:
        ll0 = 0.0
    return LogitFit([t for t, _ in terms], [float(v) for v in b], se, int(n), float(ll), ll0,
                    bool(converged), it, [note] if note else [])


def _newton_sums(design: DataFrame, beta: dict[str, np.ndarray], width: int,
                 active: set[str]) -> dict[str, tuple]:
    """One pass: per model, information matrix, score, log-likelihood, n and sum of y."""
    branches = []
    for m in sorted(active):
        lin = " + ".join(f"x[{i}] * {float(beta[m][i])!r}" for i in range(width))
        branches.append(f"WHEN model = '{m}' THEN {lin}")
    eta = "CASE " + " ".join(branches) + " END"
    rows = design.where(F.col("model").isin(*active)).withColumn("__eta", F.expr(eta))
    rows = rows.withColumn("__p", F.expr("1.0 / (1.0 + exp(-__eta))")).withColumn(
        "__w", F.expr("__p * (1 - __p)"))
    # log(1 + exp(eta)) written to stay finite for large |eta|.
    aggs = ["count(1) AS n", "sum(y) AS sy",
            "sum(y * __eta - (greatest(__eta, 0.0) + log1p(exp(-abs(__eta))))) AS ll"]
    for i in range(width):
        aggs.append(f"sum((y - __p) * x[{i}]) AS g{i}")
        for j in range(i, width):
            aggs.append(f"sum(__w * x[{i}] * x[{j}]) AS h{i}_{j}")
    out = {}
    for r in rows.groupBy("model").agg(*[F.expr(a) for a in aggs]).collect():
        h = np.zeros((width, width))
        g = np.zeros(width)
        for i in range(width):
            g[i] = r[f"g{i}"] or 0.0
            for j in range(i, width):
                h[i, j] = h[j, i] = r[f"h{i}_{j}"] or 0.0
        out[r["model"]] = (h, g, float(r["ll"]), int(r["n"]), float(r["sy"] or 0.0))
    return out
