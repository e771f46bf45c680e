"""Quality filtering by weak supervision.

Each rule looks at one trait of a text and votes that it is good, that it is bad, or
abstains. Nobody labels texts: expectation-maximisation estimates how reliable every rule is
from how the votes agree over the whole collection, and a text is kept when the posterior
probability that it is good reaches a threshold. One odd trait therefore doesn't reject a
text, as it would if every rule had to pass.

The votes of a text form one of at most 3^rules patterns, so the estimation needs only the
number of texts per pattern.

Null and empty texts have no words; every rule abstains on them and they are not kept.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.text import read_table, text_function, utf8

SYMBOLS = b"#*$%&|<>"
UPPER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER = UPPER.lower()

MEASURES = {
    "n_words": "long",
    "word_chars": "long",
    "n_symbols": "long",
    "n_dup_lines": "long",
    "n_repeat_words": "long",
    "n_lines": "long",
    "n_upper": "long",
    "n_lower": "long",
    "n_marks": "long",
    "n_stutters": "long",
    "n_ends": "long",
    "n_symbol_lines": "long",
}
"""What is counted in a text.

Words and their code points, symbol characters, repeated lines, words in repeated three-word
windows, lines with a word, capital and small ASCII letters, exclamation and question marks,
words equal to the word before, words that end in a punctuation mark, and lines with three
symbol characters or more.
"""

MEASURES_TYPE = "struct<" + ",".join(f"{k}:{v}" for k, v in MEASURES.items()) + ">"

RULES = (
    # name, numerator, denominator, good if the ratio lies in this range, bad if outside this one
    ("symbols", "n_symbols", "word_chars", (0.0, 0.01), (0.0, 0.05)),
    ("symbols_per_word", "n_symbols", "n_words", (0.0, 0.03), (0.0, 0.2)),
    ("symbol_lines", "n_symbol_lines", "n_lines", (0.0, 0.05), (0.0, 0.25)),
    ("capitals", "n_upper", "n_upper + n_lower", (0.0, 0.15), (0.0, 0.5)),
    ("repeated_windows", "n_repeat_words", "n_words", (0.0, 0.15), (0.0, 0.5)),
    ("repeated_lines", "n_dup_lines", "n_lines", (0.0, 0.05), (0.0, 0.5)),
    ("stutter", "n_stutters", "n_words", (0.0, 0.02), (0.0, 0.2)),
    ("marks", "n_marks", "n_words", (0.0, 0.05), (0.0, 0.3)),
    ("word_length", "word_chars", "n_words", (3.0, 10.0), (2.0, 16.0)),
    ("phrasing", "n_ends", "n_words", (0.03, 0.35), (0.01, 0.6)),
)
"""Each rule compares the ratio of two counts with a good and a tolerable range.

Inside the first range it votes good, outside the second bad, and in between it abstains.
"""


def _repeated_window_words(words: list[bytes]) -> int:
    """Words covered by three-word windows that occur at least twice."""
    if len(words) < 4:
        return 0
    h = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = h[:-2] * np.uint64(0x9E3779B97F4A7C15) + h[1:-1] * np.uint64(0xC2B2AE3D27D4EB4F) + h[2:]
    order = np.argsort(windows, kind="stable")
    same = windows[order[1:]] == windows[order[:-1]]
    if not same.any():
        return 0
    covered = np.zeros(len(words), bool)
    for found in (order[1:][same], order[:-1][same]):
        for step in range(3):
            covered[found + step] = True
    return int(covered.sum())


def measure_text(text: bytes) -> tuple[int, ...]:
    """The counts named in ``MEASURES`` for one UTF-8 text."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(b"".join(words).decode("utf-8", "replace")),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        _repeated_window_words(words),
        len(lines),
        len(text) - len(text.translate(None, UPPER)),
        len(text) - len(text.translate(None, LOWER)),
        text.count(b"!") + text.count(b"?"),
        sum(map(bytes.__eq__, words, words[1:])),
        sum(map(text.count, (b". ", b", ", b"; ", b": ", b".\n", b",\n", b"! ", b"? ")))
        + text.endswith((b".", b"!", b"?")),
        sum(len(line) - len(line.translate(None, SYMBOLS)) > 2 for line in lines),
    )


def _measure_texts(texts: pa.Array) -> pa.Array:
    rows = np.array([measure_text(t) for t in utf8(texts)], np.int64).reshape(-1, len(MEASURES))
    return pa.StructArray.from_arrays([pa.array(c) for c in rows.T], names=list(MEASURES))


def text_measures(text: str) -> Column:
    """The counts of ``MEASURES`` for a text column, as one struct."""
    return text_function(_measure_texts, MEASURES_TYPE)(text)


def rule_votes(measures: str) -> Column:
    """Votes of all rules on the counts in struct column ``measures``: 1 good, -1 bad, 0 none."""
    votes = []
    for _, part, whole, good, fair in RULES:
        whole = " + ".join(f"{measures}.{name}" for name in whole.split(" + "))
        ratio = F.expr(f"{measures}.{part} / nullif({whole}, 0)")
        votes.append(
            F.when(ratio.between(*good), 1).when(~ratio.between(*fair), -1).otherwise(0)
        )
    return F.array(*votes)


@dataclass(frozen=True)
class RuleModel:
    """Share of good texts, and for each rule how often its vote is right on good and bad ones."""

    good: float
    right_on_good: tuple[float, ...]
    right_on_bad: tuple[float, ...]

    def posterior(self, votes: Column) -> Column:
        """Probability that a text with these votes is good."""
        score = F.lit(math.log(self.good / (1 - self.good)))
        for i, (a, b) in enumerate(zip(self.right_on_good, self.right_on_bad, strict=True)):
            score = score + (
                F.when(votes[i] == 1, math.log(a / (1 - b)))
                .when(votes[i] == -1, math.log((1 - a) / b))
                .otherwise(0.0)
            )
        return 1 / (1 + F.exp(-score))


def estimate_rules(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> RuleModel:
    """Expectation-maximisation over distinct vote patterns and how many texts show each.

    Rules start out as right nine times in ten on good texts and half the time on bad ones,
    with weight of a few texts, which also settles which class is the good one.
    """
    m = len(RULES)
    patterns = np.asarray(patterns, float).reshape(-1, m)
    counts = np.asarray(counts, float)
    up, down = patterns == 1, patterns == -1
    good, a, b = 0.8, np.full(m, 0.9), np.full(m, 0.5)
    for _ in range(rounds):
        score = math.log(good / (1 - good)) + up @ np.log(a / (1 - b)) + down @ np.log((1 - a) / b)
        p = 1 / (1 + np.exp(-np.clip(score, -500, 500)))
        w, v = counts * p, counts * (1 - p)
        a = (w @ up + 9) / (w @ (up | down) + 10)
        b = (v @ down + 5) / (v @ (up | down) + 10)
        before, good = good, (w.sum() + 8) / (counts.sum() + 10)
        if abs(good - before) < 1e-9:
            break
    return RuleModel(float(good), tuple(map(float, a)), tuple(map(float, b)))


def fit_rules(docs: DataFrame) -> RuleModel:
    """Estimate the rules' reliability from the votes on all texts of ``docs``."""
    votes = docs.select(text_measures("text").alias("m")).filter("m.n_words > 0")
    rows = votes.groupBy(rule_votes("m").alias("votes")).count().orderBy("votes").collect()
    return estimate_rules([r["votes"] for r in rows], [r["count"] for r in rows])


def judge_quality(docs: DataFrame, model: RuleModel | None = None) -> DataFrame:
    """Rows ``document`` (the input row), ``measures``, ``votes`` and ``posterior`` of ``docs``.

    Without a model the rules are estimated from ``docs`` itself. The input row stays packed in
    one struct, so its columns can have any names.
    """
    model = model or fit_rules(docs)
    measured = docs.select(F.struct("*").alias("document"), text_measures("text").alias("measures"))
    voted = measured.withColumn("votes", rule_votes("measures"))
    judged = F.when(F.col("measures.n_words") > 0, model.posterior(F.col("votes"))).otherwise(0.0)
    return voted.withColumn("posterior", judged)


def base_failed(measures: str) -> Column:
    """Too short to judge (under 50 words), or over half of the words stand in repeated windows."""
    return F.expr(
        f"{measures}.n_words < 50 or 100 * {measures}.n_repeat_words > 50 * {measures}.n_words"
    )


def keep_good_documents(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that pass the base checks and are probably good."""
    judged = judge_quality(docs)
    return judged.filter(~base_failed("measures") & (F.col("posterior") >= threshold)).select(
        "document.*"
    )


def quality_rules_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, base checks and the rules' verdict for every document."""
    judged = judge_quality(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    failed = base_failed("measures")
    return judged.select(
        "document.doc_id",
        *(f"measures.{c}" for c in list(MEASURES)[:5]),
        failed.alias("base_failed"),
        (~failed & (F.col("posterior") >= 0.5)).alias("kept"),
        "posterior",
        "votes",
    )
