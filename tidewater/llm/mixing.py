"""Mixing sources of documents to target weights.

Sources rarely hold text in the proportions a model should see. Each source gets a budget of
words from its weight; budgets stop at a few times what the source holds, and what that leaves
over goes to the other sources. The documents of a source are put in random order by a hash,
and taken in that order, epoch after epoch, until the budget is reached.

The order never passes through one task. Hash keys are cut into equal ranges, as many for a
source as its size asks for, so even a source with most of the rows is spread out; a running
total over the ranges' sums tells each range where it starts, and rows are added up within
their range only.

Null texts have no words and are never taken; a null source is a source of its own, in last
place. Equal rows stand next to each other in the order and may be taken unequally.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.text import read_table, word_count
from tidewater.session import cut_lineage

WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3.0
RANGE_ROWS = 2000
"""Rows per hash range that a source is cut into, on average."""


def share_budget(
    sizes: dict[str | None, int], weights: dict[str | None, float], max_epochs: float = MAX_EPOCHS
) -> dict[str | None, float]:
    """Words to take from each source: all words, shared out by weight.

    No source gets over ``max_epochs`` times its size. The excess is shared again by weight among
    those below their limit, until none is above.
    """
    targets = dict.fromkeys(sizes, 0.0)
    free = {s for s in sizes if sizes[s] > 0 and weights[s] > 0}
    left = float(sum(sizes.values()))
    while free:
        total = math.fsum(weights[s] for s in free)
        full = {s for s in free if left * weights[s] / total > max_epochs * sizes[s]}
        if not full:
            for s in free:
                targets[s] = left * weights[s] / total
            break
        for s in full:
            targets[s] = max_epochs * sizes[s]
        left -= math.fsum(targets[s] for s in full)
        free -= full
    return targets


def repeating_weights(
    sources: list[str | None], weights: tuple[float, ...] = WEIGHTS
) -> dict[str | None, float]:
    """Weights dealt in turn to the sources by code point, null last."""
    ordered = sorted(sources, key=lambda s: (s is None, s or ""))
    return {s: weights[i % len(weights)] for i, s in enumerate(ordered)}


def take_to_budget(sized: DataFrame, weights: dict[str | None, float] | None = None) -> DataFrame:
    """Add ``source_size``, ``target`` and ``times`` to rows ``key``, ``source``, ``size``.

    ``times`` says how often the mix takes a row. The last epoch of a source ends at the row
    whose middle lies beyond the budget, so the source misses it by at most half a document.
    """
    totals = sized.groupBy("source").agg(F.sum("size").alias("n"), F.count("*").alias("rows")).collect()
    sizes = {r["source"]: r["n"] for r in totals}
    targets = share_budget(sizes, weights or repeating_weights(list(sizes)))
    plan = sized.sparkSession.createDataFrame(
        [
            (r["source"], i, r["n"], targets[r["source"]], math.ceil(r["rows"] / RANGE_ROWS))
            for i, r in enumerate(totals)
        ],
        "name string, number int, source_size long, target double, ranges int",
    )
    place = F.xxhash64("key", "size")
    part = F.floor((place / F.lit(2.0**64) + 0.5) * F.col("ranges"))
    rows = (
        sized.join(plan, F.col("source").eqNullSafe(F.col("name")))
        .withColumn("place", place)
        .withColumn("part", F.least(part, F.col("ranges") - 1))
    )
    earlier = Window.partitionBy("number").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        rows.groupBy("number", "part")
        .agg(F.sum("size").alias("words"))
        .select("number", "part", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("start"))
    )
    above = (
        Window.partitionBy("number", "part")
        .orderBy("place", "key", "size")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    placed = rows.withColumn("before", F.coalesce(F.sum("size").over(above), F.lit(0))).join(
        starts, ["number", "part"]
    )
    epochs = F.floor(F.col("target") / F.col("source_size"))
    rest = F.col("target") - epochs * F.col("source_size")
    middle = F.col("start") + F.col("before") + F.col("size") / 2
    times = F.when(F.col("size") > 0, epochs + F.when(middle <= rest, 1).otherwise(0)).otherwise(0)
    return placed.select("key", "source", "size", "source_size", "target", times.cast("int").alias("times"))


def mix_documents(docs: DataFrame, weights: dict[str | None, float] | None = None) -> DataFrame:
    """The rows of ``docs`` that the mix takes, each as often as it is taken.

    Rows alike in all columns are taken together as often as the mix takes any of them.
    """
    key = F.xxhash64(*docs.columns).alias("key")
    sized = cut_lineage(docs.select(key, "source", word_count(F.col("text")).alias("size")))
    taken = take_to_budget(sized, weights).groupBy("key").agg(F.sum("times").alias("times"))
    rows = docs.select(F.struct("*").alias("document"), key).join(taken.filter("times > 0"), "key")
    once = rows.groupBy("key").agg(F.first("document").alias("document"), F.first("times").alias("times"))
    return once.select("document", F.explode(F.sequence(F.lit(1), "times"))).select("document.*")


def mix_sources_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document the mix takes, with its source's size and target."""
    docs = read_table(spark, tables_dir, "documents")
    size = word_count(F.col("text")).alias("size")
    mixed = take_to_budget(cut_lineage(docs.select(F.col("doc_id").alias("key"), "source", size)))
    return mixed.select(
        F.col("key").alias("doc_id"),
        "size",
        "source_size",
        "target",
        (F.col("times") * F.col("size")).alias("taken"),
        "source",
    )
