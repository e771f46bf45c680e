"""Order-dependent operators that must not fall back to one task.

A window with no ``partitionBy`` sorts the whole input in a single task. The running
totals here avoid that: rows are range-partitioned by (group, order) and written once
with the number of their range, every range is summed on its own, and the totals of the
earlier ranges are added. The number of ranges follows ``spark.sql.shuffle.partitions``
and the size of the data; a large group, or one very frequent value with a tie-breaking
second order column, is spread over several ranges.

Ranks, positions and exact quantiles build on value counts: a group of n rows with d
distinct values costs d rows after the first (partially aggregated) shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.session import cut_lineage

POSITIONS_PER_ROW = 1024


def _same_group(by: Sequence[str]) -> Column:
    """Whether the columns ``by`` equal ``__g_0``, ``__g_1``, ..., NULL being a value."""
    pairs = [F.col(name).eqNullSafe(F.col(f"__g_{i}")) for i, name in enumerate(by)]
    return reduce(lambda a, b: a & b, pairs, F.lit(True))


def attach_groups(df: DataFrame, per_group: DataFrame, by: Sequence[str]) -> DataFrame:
    """Append the other columns of ``per_group`` to the rows of its group; NULL is a group too."""
    if not by:
        return attach_row(df, per_group)
    renamed = per_group.withColumnsRenamed({name: f"__g_{i}" for i, name in enumerate(by)})
    return df.join(renamed, _same_group(by)).drop(*[f"__g_{i}" for i in range(len(by))])


def running_totals(
    df: DataFrame,
    order: Sequence[str],
    sums: dict[str, Column],
    by: Sequence[str] = (),
    ranges: int | None = None,
    row_number: str | None = None,
) -> DataFrame:
    """Add inclusive running sums of ``sums`` along ``order`` within each ``by`` group.

    ``order`` must be a total order of the rows inside a group (add a unique key as the
    last element when values can tie). ``row_number``, when given, names an extra column
    with the 1-based position. ``ranges`` fixes the number of ranges. NULL is a group of
    its own. The input is read once to find the ranges and once to fill them.
    """
    by = list(by)
    sums = dict(sums)
    if row_number:
        sums[row_number] = F.lit(1).cast("long")
    keys = [*by, *order]
    weighted = df.select("*", *[expr.alias(f"__w_{name}") for name, expr in sums.items()])
    cut = weighted.repartitionByRange(ranges, *keys) if ranges else weighted.repartitionByRange(*keys)
    cut = cut_lineage(cut.withColumn("__range", F.spark_partition_id()))

    totals = cut.groupBy(*by, "__range").agg(*[F.sum(f"__w_{name}").alias(f"__t_{name}") for name in sums])
    before = Window.partitionBy(*by).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    # A range starts inside at most one group, so there are fewer of these rows than ranges.
    carried = totals.select(
        F.col("__range").alias("__r"),
        *[F.col(name).alias(f"__g_{i}") for i, name in enumerate(by)],
        *[F.sum(f"__t_{name}").over(before).alias(f"__o_{name}") for name in sums],
        F.count(F.lit(1)).over(before).alias("__earlier"),
    ).where("__earlier > 0")
    same = _same_group(by) & (F.col("__range") == F.col("__r"))
    within = Window.partitionBy(*by, "__range").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return cut.join(F.broadcast(carried), same, "left").select(
        *df.columns,
        *[(F.sum(f"__w_{name}").over(within) + F.coalesce(f"__o_{name}", F.lit(0))).alias(name)
          for name in sums],
    )


def value_counts(df: DataFrame, value: str, by: Sequence[str] = (), count: str = "t",
                 weight: str | None = None) -> DataFrame:
    """Rows per distinct (group, value), NULL values dropped; partially aggregated map-side.

    ``weight`` names a column saying how many rows each input row stands for.
    """
    rows = F.sum(weight) if weight else F.count(F.lit(1))
    return df.where(F.col(value).isNotNull()).groupBy(*by, value).agg(rows.alias(count))


def midranks(
    df: DataFrame, value: str, by: Sequence[str] = (), rank: str = "midrank",
    weight: str | None = None,
) -> DataFrame:
    """Average 1-based rank of each distinct value within its group: one row per value.

    Columns: ``by``, ``value``, ``t`` (ties) and ``rank``. Values 1, 2, 2, 3 give
    1, 2.5, 2.5, 4.
    """
    vc = value_counts(df, value, by, weight=weight)
    cum = running_totals(vc, [value], {"__cum": F.col("t")}, by=by)
    return cum.select(
        *by, value, "t", (F.col("__cum") - (F.col("t") - 1) / 2.0).cast("double").alias(rank)
    )


_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def exact_quantiles(
    df: DataFrame, value: str, probs: Sequence[float], by: Sequence[str] = (),
    names: Sequence[str] | None = None, method: str = "auto", weight: str | None = None,
) -> DataFrame:
    """Quantiles interpolated linearly at 0-based position (n - 1)p, per group.

    Two exact methods, both starting from counts per (group, value):

    * ``counts`` feeds the counts to Spark's ``percentile`` as frequencies; each group's
      buffer then holds that group's distinct values. Chosen for integral columns, whose
      distinct values stay few (prices, review counts).
    * ``ranks`` computes running counts (split into value ranges) and reads the values at
      the two positions around (n - 1)p, so no group is ever held in one buffer. Chosen
      for fractional columns, where nearly every value is distinct.

    ``weight`` names a column saying how many rows each input row stands for.
    """
    names = list(names) if names is not None else [f"q{i}" for i in range(len(probs))]
    by = list(by)
    if method == "auto":
        method = "counts" if isinstance(df.schema[value].dataType, _INTEGRAL) else "ranks"
    if method == "counts":
        vc = value_counts(df, value, by, count="__t", weight=weight)
        agg = vc.groupBy(*by).agg(
            F.percentile(F.col(value).cast("double"), [float(p) for p in probs], F.col("__t"))
            .alias("__q")
        )
        return agg.select(*by, *[F.col("__q")[i].alias(n) for i, n in enumerate(names)])
    return _quantiles_by_rank(value_counts(df, value, by, weight=weight), value, probs, by, names)


def _quantiles_by_rank(vc: DataFrame, value: str, probs: Sequence[float], by: list[str],
                       names: list[str]) -> DataFrame:
    cum = running_totals(vc, [value], {"__c": F.col("t")}, by=by)
    sizes = cum.groupBy(*by).agg(F.sum("t").alias("__n"))
    joined = attach_groups(cum, sizes, by)
    pa = F.array(*[F.lit(float(p)) for p in probs])
    x = joined.select(*by, F.col(value).cast("double").alias("__v"), "__c", "t", "__n",
                      F.posexplode(pa).alias("__i", "__p"))
    pos = (F.col("__n") - 1) * F.col("__p")
    lo, hi = F.floor(pos), F.ceil(pos)
    start = F.col("__c") - F.col("t")
    in_lo = (lo >= start) & (lo < F.col("__c"))
    in_hi = (hi >= start) & (hi < F.col("__c"))
    picked = x.where(in_lo | in_hi).groupBy(*by, "__i").agg(
        F.max(F.when(in_lo, F.col("__v"))).alias("__vlo"),
        F.max(F.when(in_hi, F.col("__v"))).alias("__vhi"),
        F.first(pos).alias("__pos"),
    )
    q = F.col("__vlo") + (F.col("__pos") - F.floor("__pos")) * (F.col("__vhi") - F.col("__vlo"))
    long = picked.select(*by, "__i", q.alias("__q"))
    wide = long.groupBy(*by).agg(
        *[F.max(F.when(F.col("__i") == i, F.col("__q"))).alias(n) for i, n in enumerate(names)]
    )
    return wide


def exact_median(df: DataFrame, value: str, by: Sequence[str] = (), name: str = "median") -> DataFrame:
    """Median per group, interpolated between the two middle values."""
    return exact_quantiles(df, value, [0.5], by, [name])


def positions(
    df: DataFrame, value: str, by: Sequence[str] = (), position: str = "position",
) -> DataFrame:
    """One row per non-null value with its 1-based position in ascending order per group.

    Equal values occupy consecutive positions. They are expanded from value counts in
    steps of at most ``POSITIONS_PER_ROW``, dealt out over the tasks in between, so a very
    frequent value is not expanded by one task. Also returns the group size ``n``.
    """
    vc = value_counts(df, value, by)
    cum = running_totals(vc, [value], {"__cum": F.col("t")}, by=by)
    sizes = cum.groupBy(*by).agg(F.sum("t").alias("n"))
    sized = attach_groups(cum, sizes, by)
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    steps = sized.select(
        *by, value, "n", "__cum",
        F.explode(F.sequence(F.col("__cum") - F.col("t") + 1, F.col("__cum"), F.lit(POSITIONS_PER_ROW)))
        .alias("__from"),
    ).repartition(tasks, *by, value, "__from")
    last = F.least(F.col("__from") + POSITIONS_PER_ROW - 1, F.col("__cum"))
    return steps.select(*by, value, F.explode(F.sequence("__from", last)).alias(position), "n")


def attach_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Append the columns of a one-row global aggregate to every row of ``df``.

    The single row is broadcast; its size is fixed by construction (a global aggregate).
    """
    return df.withColumn("__k", F.lit(0)).join(
        F.broadcast(one_row.withColumn("__k", F.lit(0))), on="__k", how="inner"
    ).drop("__k")


def surrogate_keys(df: DataFrame, cols: Sequence[str], order_col: str, key: str = "key") -> DataFrame:
    """Distinct ``cols`` tuples numbered 0, 1, 2, ... by the smallest ``order_col`` of each.

    NULL is a value of its own. The numbering depends on the data only, not on how rows
    are stored, and is a running count split into ranges (no single-task sort).
    """
    firsts = df.groupBy(*cols).agg(F.min(order_col).alias("__first"))
    numbered = running_totals(firsts, ["__first"], {}, row_number="__rn")
    return numbered.select((F.col("__rn") - 1).cast("long").alias(key), *cols)
