"""Quality classification by regularised quadratic discriminant analysis.

A text becomes a short vector of transformed counts (length, shares of symbols, capitals,
repetition and punctuation, word length, vocabulary). For each class, good and bad, the
labelled vectors give a mean and a covariance, which is shrunk towards the pooled covariance
and towards a multiple of the identity so that it can always be inverted. A text scores the
difference of the two Gaussian log densities, taken from Mahalanobis distances with Cholesky
factors that are computed once per model, plus the log ratio of the class sizes.

Only sums and sums of products leave the executors, whatever the number of labels. Null and
empty texts are scored like any other vector of counts. Without labels of both classes every
score is the share of good labels, or one half without any.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from tidewater.llm.quality_rules import MEASURES, measure_text
from tidewater.llm.text import fold, labelled, read_table, text_function, utf8

N_STATISTICS = 12


def text_statistics(texts: list[bytes]) -> np.ndarray:
    """One row of transformed statistics per UTF-8 text; shares are on a log scale."""
    counts = np.array([measure_text(t) for t in texts], float).reshape(-1, len(MEASURES))
    m = dict(zip(MEASURES, counts.T, strict=True))
    distinct = np.array([len(set(t.split())) for t in texts], float)
    letters, words, lines = m["n_upper"] + m["n_lower"], m["n_words"], m["n_lines"]
    share = lambda part, whole: np.log((part + 0.5) / (whole + 1.0))
    return np.column_stack(
        [
            np.log1p(words),
            share(m["n_symbols"], m["word_chars"]),
            share(m["n_symbol_lines"], lines),
            share(m["n_upper"], letters),
            share(m["n_repeat_words"], words),
            share(m["n_dup_lines"], lines),
            share(m["n_marks"], words),
            share(m["n_stutters"], words),
            share(m["n_ends"], words),
            share(m["word_chars"], words),
            share(distinct, words),
            np.log1p(lines),
        ]
    )


def _statistics_column(texts: pa.Array) -> pa.Array:
    x = text_statistics(list(utf8(texts)))
    ends = pa.array(np.arange(0, x.size + 1, N_STATISTICS, dtype=np.int32))
    return pa.ListArray.from_arrays(ends, pa.array(x.ravel()))


def statistics(text: str) -> Column:
    """The transformed statistics of a text column as an array of doubles."""
    return text_function(_statistics_column, ArrayType(DoubleType()))(text)


@dataclass(frozen=True)
class Discriminant:
    """Class means, inverted Cholesky factors, log determinants and log shares; 0 bad, 1 good."""

    means: np.ndarray
    whiteners: np.ndarray
    log_dets: np.ndarray
    log_shares: np.ndarray

    def probability(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for the rows of ``x``."""
        scores = []
        for c in range(2):
            z = (x - self.means[c]) @ self.whiteners[c].T
            scores.append(self.log_shares[c] - 0.5 * (z * z).sum(1) - 0.5 * self.log_dets[c])
        return 1 / (1 + np.exp(np.clip(scores[0] - scores[1], -500, 500)))


def discriminant_from_sums(
    sizes: np.ndarray, sums: np.ndarray, products: np.ndarray, pooled: float = 0.1, ridge: float = 0.01
) -> Discriminant:
    """The model from each class's row count, sum vector and sum of outer products.

    ``pooled`` is the weight of the pooled covariance and ``ridge`` that of the identity, scaled
    to the mean variance.
    """
    d = sums.shape[1]
    shares = (sizes + 0.5) / (sizes.sum() + 1)
    if min(sizes) < 2:
        flat = np.zeros((2, d, d))
        return Discriminant(np.zeros((2, d)), flat, np.zeros(2), np.log(shares))
    means = sums / sizes[:, None]
    scatter = products - sizes[:, None, None] * means[:, :, None] * means[:, None, :]
    common = scatter.sum(0) / sizes.sum()
    whiteners, log_dets = [], []
    for c in range(2):
        own = (1 - pooled) * scatter[c] / sizes[c] + pooled * common
        shrunk = (1 - ridge) * own + ridge * (np.trace(own) / d + 1e-6) * np.eye(d)
        factor = np.linalg.cholesky(shrunk)
        whiteners.append(np.linalg.inv(factor))
        log_dets.append(2 * np.log(np.diag(factor)).sum())
    return Discriminant(means, np.array(whiteners), np.array(log_dets), np.log(shares))


def _partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per class: row count, sums and sums of products, as numbered cells."""
    d = N_STATISTICS
    cells = np.zeros((2, 1 + d + d * d))
    for batch in batches:
        x = batch["x"].flatten().to_numpy(zero_copy_only=False).reshape(-1, d)
        label = batch["label"].to_numpy(zero_copy_only=False)
        for c in range(2):
            own = x[label == c]
            cells[c] += np.concatenate([[len(own)], own.sum(0), (own.T @ own).ravel()])
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.arange(cells.size)), pa.array(cells.ravel())], names=["cell", "value"]
    )


def fit_discriminant(vectors: DataFrame) -> Discriminant:
    """Fit on rows ``x`` (statistics) and ``label`` (0 or 1)."""
    partial = vectors.select("x", "label").mapInArrow(_partial_sums, "cell long, value double")
    rows = partial.groupBy("cell").agg(F.sum("value").alias("value")).collect()
    d = N_STATISTICS
    cells = np.zeros(2 * (1 + d + d * d))
    for row in rows:
        cells[row["cell"]] = row["value"]
    cells = cells.reshape(2, -1)
    return discriminant_from_sums(
        cells[:, 0], cells[:, 1 : 1 + d], cells[:, 1 + d :].reshape(2, d, d)
    )


def quality_probability(x: str, model: Discriminant) -> Column:
    """Probability that a text with the statistics in column ``x`` is good."""

    def score(vectors: pa.Array) -> pa.Array:
        rows = vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, N_STATISTICS)
        return pa.array(model.probability(rows))

    return F.arrow_udf(score, DoubleType())(x)


def quality_classifier_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learnt on four of five folds of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = fold(F.col("doc_id"), 5) == 0
    known = labelled(docs.filter(~held_out), read_table(spark, tables_dir, "labels"), "quality")
    model = fit_discriminant(known.select(statistics("text").alias("x"), "label"))
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), statistics("text").alias("x")
    ).withColumn("score", quality_probability("x", model))
    return scored.select(
        "doc_id", "held_out", "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )
