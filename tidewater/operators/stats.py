"""Hypothesis tests expressed as Spark aggregations.

Every test first reduces the data to per-group moments, to counts per (group, value),
or to cell counts; the statistic is a column expression over those few rows, and tail
probabilities come from :mod:`tidewater.functions.distributions`. Rank tests never sort
raw rows: midranks are derived from running totals over value counts (see
:mod:`tidewater.operators.ordering`), so ties cost nothing extra and a hot group is
pre-aggregated on the map side.

Groups are the levels of a categorical column; where a test needs the list of pairs of
levels, the distinct levels are read once (a small categorical domain).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.distributions import (
    chi2_sf_col,
    f_sf_col,
    norm_sf_col,
    t_ppf_col,
    t_two_sided_col,
)
from tidewater.operators.ordering import attach_groups, attach_row, exact_quantiles, running_totals, value_counts

Z_95 = 1.959963984540054
_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def levels(df: DataFrame, col: str) -> list:
    """Sorted distinct non-null values of a categorical column."""
    return sorted(r[0] for r in df.select(col).where(F.col(col).isNotNull()).distinct().collect())


# ---------------------------------------------------------------- normality


def k2_sql(n: str, g1: str, g2: str, sign: str = "signum") -> str:
    """SQL for the D'Agostino-Pearson K^2 statistic from n, population skewness and
    excess kurtosis (the skewness and kurtosis z-scores, squared and summed).

    ``sign`` names the SQL sign function of the target dialect.
    """
    nd = f"CAST({n} AS DOUBLE)"
    y = f"({g1} * sqrt(({nd} + 1) * ({nd} + 3) / (6.0 * ({nd} - 2))))"
    beta2 = (f"(3.0 * ({nd} * {nd} + 27 * {nd} - 70) * ({nd} + 1) * ({nd} + 3) "
             f"/ (({nd} - 2) * ({nd} + 5) * ({nd} + 7) * ({nd} + 9)))")
    w2 = f"(sqrt(2.0 * ({beta2} - 1)) - 1)"
    zs = f"((1.0 / sqrt(0.5 * ln({w2}))) * asinh({y} / sqrt(2.0 / ({w2} - 1))))"
    e = f"(3.0 * ({nd} - 1) / ({nd} + 1))"
    varb2 = f"(24.0 * {nd} * ({nd} - 2) * ({nd} - 3) / (({nd} + 1) * ({nd} + 1) * ({nd} + 3) * ({nd} + 5)))"
    x = f"((({g2}) + 3.0 - {e}) / sqrt({varb2}))"
    sb1 = (f"(6.0 * ({nd} * {nd} - 5 * {nd} + 2) / (({nd} + 7) * ({nd} + 9)) "
           f"* sqrt(6.0 * ({nd} + 3) * ({nd} + 5) / ({nd} * ({nd} - 2) * ({nd} - 3))))")
    a = f"(6.0 + 8.0 / {sb1} * (2.0 / {sb1} + sqrt(1 + 4.0 / ({sb1} * {sb1}))))"
    denom = f"(1 + {x} * sqrt(2.0 / ({a} - 4)))"
    term2 = f"({sign}({denom}) * CASE WHEN {denom} != 0 THEN cbrt((1 - 2.0 / {a}) / abs({denom})) END)"
    zk = f"((1 - 2.0 / (9 * {a}) - {term2}) / sqrt(2.0 / (9 * {a})))"
    ok = f"({n} >= 8 AND {g1} IS NOT NULL AND {g2} IS NOT NULL AND NOT isnan({g1}) AND NOT isnan({g2}))"
    return f"CASE WHEN {ok} THEN {zs} * {zs} + {zk} * {zk} END"


def normality(df: DataFrame, value: Column | str, by: Sequence[str] = (),
              prefix: str = "") -> DataFrame:
    """Omnibus normality test per group: ``n``, ``k2`` and ``p`` (needs n >= 8).

    Skewness and kurtosis are scale-invariant, so the values are not standardised first.
    """
    return normality_many(df, {prefix: F.col(value) if isinstance(value, str) else value}, by)


def _central_sums(df: DataFrame, values: dict[str, Column], by: Sequence[str], weight: str) -> DataFrame:
    """Per group and prefix of ``values``: ``n``, ``mean`` and the sums ``s2`` to ``s4`` of powers of
    the distance from the mean, for rows that each stand for ``weight`` equal ones."""
    w = F.col(weight)
    means = []
    for prefix, v in values.items():
        n = F.coalesce(F.sum(F.when(v.isNotNull(), w)), F.lit(0))
        means += [n.alias(f"{prefix}n"), (F.sum(v * w) / F.when(n > 0, n)).alias(f"{prefix}mean")]
    centred = attach_groups(df, df.groupBy(*by).agg(*means), by)
    sums = []
    for prefix, v in values.items():
        sums += [F.first(f"{prefix}{name}").alias(f"{prefix}{name}") for name in ("n", "mean")]
        away = v - F.col(f"{prefix}mean")
        sums += [F.sum(w * F.pow(away, F.lit(k))).alias(f"{prefix}s{k}") for k in (2, 3, 4)]
    return centred.groupBy(*by).agg(*sums)


def normality_many(df: DataFrame, values: dict[str, Column], by: Sequence[str] = (),
                   weight: str | None = None) -> DataFrame:
    """Several normality tests per group in one aggregation.

    ``values`` maps a column-name prefix to the value tested; the result has
    ``<prefix>n``, ``<prefix>k2`` and ``<prefix>p`` for each. ``weight`` names a column
    saying how many equal rows each row stands for.
    """
    shape = []
    for prefix, v in values.items():
        if weight:
            n, s2, s3, s4 = (F.col(f"{prefix}{name}") for name in ("n", "s2", "s3", "s4"))
            g1 = F.when(s2 > 0, F.sqrt(n) * s3 / F.pow(s2, F.lit(1.5)))
            g2 = F.when(s2 > 0, n * s4 / (s2 * s2) - 3)
        else:
            n, g1, g2 = F.count(v), F.skewness(v), F.kurtosis(v)
        shape += [n.alias(f"{prefix}n"), g1.alias(f"__g1{prefix}"), g2.alias(f"__g2{prefix}")]
    m = _central_sums(df, values, by, weight).select(*by, *shape) if weight else df.groupBy(*by).agg(*shape)
    cols = []
    for prefix in values:
        k2 = F.expr(k2_sql(f"`{prefix}n`", f"`__g1{prefix}`", f"`__g2{prefix}`"))
        cols += [F.col(f"{prefix}n"), k2.alias(f"{prefix}k2"), F.exp(-k2 / 2.0).alias(f"{prefix}p")]
    return m.select(*by, *cols)


def _tested(df: DataFrame, value: str, groups: Sequence[str], weight: str | None) -> DataFrame:
    """The rows a test reads: groups, the value as ``__x`` and the weight; NULL levels are left out."""
    kept = df.select(*groups, F.col(value).cast("double").alias("__x"), *([weight] if weight else []))
    return kept.where(F.col(groups[-1]).isNotNull() & F.col("__x").isNotNull())


# ---------------------------------------------------------------- variance


def levene(df: DataFrame, value: str, group: str, weight: str | None = None) -> DataFrame:
    """Median-centred Levene (Brown-Forsythe) test across the levels of ``group``.

    Columns: groups, n, statistic, df1, df2, p_value. ``weight`` names a column saying how
    many equal rows each row stands for.
    """
    vc = value_counts(_tested(df, value, [group], weight), "__x", [group], weight=weight)
    med = exact_quantiles(vc, "__x", [0.5], [group], ["__med"], weight="t", method="counts"
                          if isinstance(df.schema[value].dataType, _INTEGRAL) else "ranks")
    z = vc.join(med, group).select(group, "t", F.abs(F.col("__x") - F.col("__med")).alias("__z"))
    g = z.groupBy(group).agg(
        F.sum("t").alias("__n"), (F.sum(F.col("t") * F.col("__z")) / F.sum("t")).alias("__m"))
    within = z.join(g, group).groupBy(group, "__n", "__m").agg(
        F.sum(F.col("t") * (F.col("__z") - F.col("__m")) ** 2).alias("__ssw"))
    # Between-group sum of squares from per-group totals: sum n*m^2 - (sum n*m)^2 / N.
    tot = within.agg(
        F.count(F.lit(1)).alias("groups"), F.sum("__n").alias("n"),
        F.sum(F.col("__n") * F.col("__m")).alias("__sm"),
        F.sum(F.col("__n") * F.col("__m") * F.col("__m")).alias("__smm"),
        F.sum("__ssw").alias("__ssw"),
    )
    ssb = F.col("__smm") - F.col("__sm") * F.col("__sm") / F.col("n")
    k, n = F.col("groups"), F.col("n")
    stat = F.when((F.col("__ssw") > 0) & (k > 1) & (n > k),
                  (ssb / (k - 1)) / (F.col("__ssw") / (n - k)))
    out = tot.select(F.col("groups").cast("long"), F.col("n").cast("long"),
                     stat.alias("statistic"), (k - 1).cast("double").alias("df1"),
                     (n - k).cast("double").alias("df2"))
    return out.withColumn("p_value", f_sf_col("statistic", "df1", "df2"))


# ---------------------------------------------------------------- rank tests


def _pair_frame(spark: SparkSession, group: str, pairs: Sequence[tuple]) -> DataFrame:
    rows = []
    for i, (a, b) in enumerate(pairs):
        rows.append((i, a, "a"))
        rows.append((i, b, "b"))
    schema = f"__pair int, `{group}` string, __role string"
    return spark.createDataFrame(rows, schema)


def rank_sums_by_pair(df: DataFrame, value: str, group: str, pairs: Sequence[tuple],
                      by: Sequence[str] = (), weight: str | None = None) -> DataFrame:
    """Per pair (a, b) and ``by`` key: n_a, n_b, a's rank sum in the pooled pair, tie term.

    Each row of counts per (key, group, value) is routed to the pairs its group is in;
    the pooled midranks of each pair come from a running count over its distinct values.
    """
    by = list(by)
    spark = df.sparkSession
    named = df.withColumn(group, F.col(group).cast("string"))
    vc = value_counts(_tested(named, value, [*by, group], weight), "__x", [*by, group], weight=weight)
    mapping = F.broadcast(_pair_frame(spark, group, pairs))
    routed = vc.join(mapping, group).groupBy(*by, "__pair", "__x").agg(
        F.sum(F.when(F.col("__role") == "a", F.col("t")).otherwise(0)).alias("__ta"),
        F.sum(F.when(F.col("__role") == "b", F.col("t")).otherwise(0)).alias("__tb"),
    ).withColumn("__tt", F.col("__ta") + F.col("__tb"))
    cum = running_totals(routed, ["__x"], {"__c": F.col("__tt")}, by=by + ["__pair"])
    mid = F.col("__c") - (F.col("__tt") - 1) / 2.0
    tt = F.col("__tt").cast("double")
    sums = cum.groupBy(*by, "__pair").agg(
        F.sum("__ta").cast("long").alias("n_a"), F.sum("__tb").cast("long").alias("n_b"),
        F.sum(F.col("__ta") * mid).alias("rank_sum_a"),
        F.sum(tt * tt * tt - tt).alias("tie_term"),
    )
    labels = spark.createDataFrame(
        [(i, a, b) for i, (a, b) in enumerate(pairs)], "__pair int, group_a string, group_b string")
    joined = sums.join(F.broadcast(labels), "__pair", "right") if not by else sums.join(
        F.broadcast(labels), "__pair")
    return joined.select(
        *by, "__pair", "group_a", "group_b",
        F.coalesce("n_a", F.lit(0)).alias("n_a"), F.coalesce("n_b", F.lit(0)).alias("n_b"),
        "rank_sum_a", "tie_term")


def _at_most_one(p: Column) -> Column:
    """A p-value cut at 1; NULL stays NULL, which ``least`` alone would turn into 1."""
    return F.when(p.isNotNull(), F.least(F.lit(1.0), p))


def mann_whitney_from_sums(sums: DataFrame) -> DataFrame:
    """U, both p-values, common-language effect and rank-biserial correlation."""
    na, nb = "CAST(n_a AS DOUBLE)", "CAST(n_b AS DOUBLE)"
    n = f"({na} + {nb})"
    prod = f"({na} * {nb})"
    sigma = f"sqrt({prod} / 12.0 * (({n} + 1) - tie_term / ({n} * ({n} - 1))))"
    ok = f"({na} > 0 AND {nb} > 0 AND {sigma} > 0)"
    out = sums.withColumn("u", F.expr(
        f"CASE WHEN {na} > 0 AND {nb} > 0 THEN rank_sum_a - {na} * ({na} + 1) / 2.0 END"))
    out = out.withColumn("__zg", F.expr(f"CASE WHEN {ok} THEN (u - {prod} / 2.0 - 0.5) / {sigma} END"))
    out = out.withColumn("__z2", F.expr(
        f"CASE WHEN {ok} THEN (greatest(u, {prod} - u) - {prod} / 2.0 - 0.5) / {sigma} END"))
    out = out.withColumn("cles", F.expr(f"u / {prod}")).withColumn("rbc", F.expr(f"2.0 * u / {prod} - 1.0"))
    return out.select(
        *[c for c in sums.columns if c not in ("rank_sum_a", "tie_term")], "u",
        norm_sf_col("__zg").alias("p_greater"),
        _at_most_one(2.0 * norm_sf_col("__z2")).alias("p_two_sided"),
        "cles", "rbc",
    )


def mann_whitney(df: DataFrame, value: str, group: str, pairs: Sequence[tuple],
                 by: Sequence[str] = (), weight: str | None = None) -> DataFrame:
    """Mann-Whitney U for each (a, b) pair of group levels, pooled midranks per pair."""
    return mann_whitney_from_sums(rank_sums_by_pair(df, value, group, pairs, by, weight))


def kruskal_wallis(df: DataFrame, value: str, group: str, by: Sequence[str] = (),
                   weight: str | None = None) -> DataFrame:
    """Tie-corrected Kruskal-Wallis H across the levels of ``group``, per ``by`` key.

    Columns: by, groups, n, h, dof, p_value. Several factors can be tested in one pass
    by stacking them under a ``by`` key.
    """
    by = list(by)
    vc = value_counts(_tested(df, value, [*by, group], weight), "__x", [*by, group], weight=weight)
    pooled = vc.groupBy(*by, "__x").agg(F.sum("t").alias("__tt"))
    cum = running_totals(pooled, ["__x"], {"__c": F.col("__tt")}, by=by)
    mid = cum.select(*by, "__x", "__tt", (F.col("__c") - (F.col("__tt") - 1) / 2.0).alias("__mr"))
    per_group = vc.join(mid, by + ["__x"]).groupBy(*by, group).agg(
        F.sum("t").alias("__n"), F.sum(F.col("t") * F.col("__mr")).alias("__r"))
    tt = F.col("__tt").cast("double")
    ties = mid.groupBy(*by).agg(F.sum(tt * tt * tt - tt).alias("__ties"))
    tot = per_group.groupBy(*by).agg(
        F.count(F.lit(1)).alias("groups"), F.sum("__n").alias("n"),
        F.sum(F.col("__r") * F.col("__r") / F.col("__n")).alias("__s"),
    )
    tot = tot.join(ties, by) if by else attach_row(tot, ties)
    nd = F.col("n").cast("double")
    corr = 1 - F.col("__ties") / (nd * nd * nd - nd)
    h = F.when(corr > 0, (12.0 / (nd * (nd + 1)) * F.col("__s") - 3 * (nd + 1)) / corr)
    out = tot.select(*by, F.col("groups").cast("long"), F.col("n").cast("long"), h.alias("h"),
                     (F.col("groups") - 1).cast("long").alias("dof"))
    return out.withColumn("p_value", F.when(F.col("h").isNotNull(), chi2_sf_col("h", "dof")))


# ---------------------------------------------------------------- moments, t-tests, effects


def group_moments(df: DataFrame, value: Column | str, group: str, weight: str | None = None) -> DataFrame:
    """Count, mean and sample variance of ``value`` per level of ``group``."""
    v = (F.col(value) if isinstance(value, str) else value).cast("double")
    df = df.where(F.col(group).isNotNull())
    if weight:
        return _central_sums(df, {"": v}, [group], weight).select(
            group, F.col("n").alias("__n"), F.col("mean").alias("__m"),
            F.when(F.col("n") > 1, F.col("s2") / (F.col("n") - 1)).alias("__v"))
    return df.groupBy(group).agg(
        F.count(v).alias("__n"), F.avg(v).alias("__m"), F.var_samp(v).alias("__v"))


def _pair_moments(moments: DataFrame, group: str, pairs: Sequence[tuple]) -> DataFrame:
    spark = moments.sparkSession
    labels = spark.createDataFrame(
        [(i, a, b) for i, (a, b) in enumerate(pairs)], "__pair int, group_a string, group_b string")
    m = moments.select(F.col(group).cast("string").alias("__g"), "__n", "__m", "__v")
    ma = m.select(F.col("__g").alias("group_a"), F.col("__n").alias("n_a"),
                  F.col("__m").alias("mean_a"), F.col("__v").alias("var_a"))
    mb = m.select(F.col("__g").alias("group_b"), F.col("__n").alias("n_b"),
                  F.col("__m").alias("mean_b"), F.col("__v").alias("var_b"))
    return F.broadcast(labels).join(ma, "group_a", "left").join(mb, "group_b", "left")


def _cohen_d() -> Column:
    na, nb = F.col("n_a").cast("double"), F.col("n_b").cast("double")
    pooled = F.sqrt(((na - 1) * F.col("var_a") + (nb - 1) * F.col("var_b")) / (na + nb - 2))
    return F.when((na + nb >= 3) & (pooled > 0), (F.col("mean_a") - F.col("mean_b")) / pooled)


def _hedges(d: Column) -> Column:
    n = F.col("n_a") + F.col("n_b")
    return d * (1 - 3.0 / (4 * n - 9))


def effect_sizes(df: DataFrame, value: Column | str, group: str, pairs: Sequence[tuple],
                 weight: str | None = None) -> DataFrame:
    """Cohen's d and Hedges' g for each (a, b) pair of group levels."""
    pm = _pair_moments(group_moments(df, value, group, weight), group, pairs)
    d = _cohen_d()
    return pm.select("__pair", "group_a", "group_b", d.alias("cohen_d"), _hedges(d).alias("hedges_g"))


def welch_ttest(df: DataFrame, value: Column | str, group: str, a: str, b: str,
                weight: str | None = None) -> DataFrame:
    """Welch's t-test of a against b with 95% interval of the mean difference and Cohen's d."""
    pm = _pair_moments(group_moments(df, value, group, weight), group, [(a, b)])
    va = F.col("var_a") / F.col("n_a")
    vb = F.col("var_b") / F.col("n_b")
    ok = (F.col("n_a") >= 2) & (F.col("n_b") >= 2)
    se = F.sqrt(va + vb)
    t = F.when(ok & (se > 0), (F.col("mean_a") - F.col("mean_b")) / se)
    dof = F.when(ok, (va + vb) ** 2 / (va * va / (F.col("n_a") - 1) + vb * vb / (F.col("n_b") - 1)))
    out = pm.select(
        F.coalesce(F.col("n_a"), F.lit(0)).cast("long").alias("n_a"),
        F.coalesce(F.col("n_b"), F.lit(0)).cast("long").alias("n_b"),
        t.alias("t"), dof.alias("dof"), F.when(ok, F.col("mean_a") - F.col("mean_b")).alias("__diff"),
        F.when(ok, se).alias("__se"), F.when(ok, _cohen_d()).alias("cohen_d"),
    )
    out = out.withColumn("p_value", t_two_sided_col("t", "dof")).withColumn(
        "__q", t_ppf_col(F.lit(0.975), F.col("dof")))
    return out.select(
        "n_a", "n_b", "t", "dof", "p_value",
        (F.col("__diff") - F.col("__q") * F.col("__se")).alias("ci_low"),
        (F.col("__diff") + F.col("__q") * F.col("__se")).alias("ci_high"),
        "cohen_d",
    )


# ---------------------------------------------------------------- corrections


def adjust_pvalues(df: DataFrame, p: str) -> DataFrame:
    """Add ``p_bonf`` and ``p_holm`` over all rows of a small table of tests."""
    m = F.count(F.lit(1)).over(Window.partitionBy())
    asc = Window.orderBy(F.asc_nulls_last(p), F.monotonically_increasing_id())
    ranked = df.withColumn("__m", m).withColumn("__i", F.row_number().over(asc))
    step = _at_most_one((F.col("__m") - F.col("__i") + 1) * F.col(p))
    run = Window.orderBy("__i").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return ranked.withColumn(
        "p_holm", F.when(F.col(p).isNotNull(), F.max(step).over(run))
    ).withColumn("p_bonf", _at_most_one(F.col("__m") * F.col(p))).drop("__m", "__i")


# ---------------------------------------------------------------- contingency and proportions


def chi_square(df: DataFrame, row: str, col: str, by: Sequence[str] = (),
               weight: str | None = None) -> DataFrame:
    """Chi-square test of independence over the full grid of levels, empty cells included.

    Yates' continuity correction applies at one degree of freedom. NULL values of
    ``col`` are left out; ``row`` must be non-null. Columns: by, statistic, dof, p_value.
    """
    keys = list(by) or ["__all"]
    x = df.where(F.col(row).isNotNull() & F.col(col).isNotNull())
    if not by:
        x = x.withColumn("__all", F.lit(0))
    seen = F.sum(weight) if weight else F.count(F.lit(1))
    cells = x.groupBy(*keys, row, col).agg(seen.alias("__o"))
    rows_t = cells.groupBy(*keys, row).agg(F.sum("__o").alias("__r"))
    cols_t = cells.groupBy(*keys, col).agg(F.sum("__o").alias("__c"))
    tot = cells.groupBy(*keys).agg(
        F.sum("__o").alias("__n"), F.count_distinct(row).alias("__kr"),
        F.count_distinct(col).alias("__kc"))
    # The grid of levels per key: every row level meets every column level of its key.
    full = rows_t.join(cols_t, keys).join(tot, keys).join(cells, keys + [row, col], "left")
    full = full.withColumn("__o", F.coalesce("__o", F.lit(0)))
    e = F.col("__r") * F.col("__c") / F.col("__n")
    dof = (F.col("__kr") - 1) * (F.col("__kc") - 1)
    diff = F.abs(F.col("__o") - e)
    diff = F.when(dof == 1, F.greatest(diff - 0.5, F.lit(0.0))).otherwise(diff)
    stat = full.groupBy(*keys, "__kr", "__kc").agg(F.sum(diff * diff / e).alias("statistic"))
    out = stat.select(*list(by), F.when(dof > 0, F.col("statistic")).alias("statistic"),
                      dof.cast("long").alias("dof"))
    return out.withColumn("p_value", F.when(F.col("dof") > 0, chi2_sf_col("statistic", "dof")))


def proportions_ztest(df: DataFrame, outcome: str, group: str, a: str, b: str,
                      by: Sequence[str] = (), weight: str | None = None) -> DataFrame:
    """Pooled two-proportion z-test of a minus b, two-sided. Columns: by, z_stat, p_value."""
    by = list(by)
    w = F.col(weight) if weight else F.lit(1)
    y = F.col(outcome).cast("int") * w
    agg = df.where(F.col(group).isin(a, b)).groupBy(*by).agg(
        F.sum(F.when(F.col(group) == a, y)).alias("__xa"),
        F.coalesce(F.sum(F.when(F.col(group) == a, w)), F.lit(0)).alias("__na"),
        F.sum(F.when(F.col(group) == b, y)).alias("__xb"),
        F.coalesce(F.sum(F.when(F.col(group) == b, w)), F.lit(0)).alias("__nb"),
    )
    na, nb = (F.when(F.col(name) > 0, F.col(name)) for name in ("__na", "__nb"))
    pa = F.col("__xa") / na
    pb = F.col("__xb") / nb
    pp = (F.col("__xa") + F.col("__xb")) / (na + nb)
    se = F.sqrt(pp * (1 - pp) * (1.0 / na + 1.0 / nb))
    z = F.when((F.col("__na") > 0) & (F.col("__nb") > 0) & (se > 0), (pa - pb) / se)
    out = agg.select(*by, z.alias("z_stat"))
    return out.withColumn("p_value", _at_most_one(2.0 * norm_sf_col(F.abs(F.col("z_stat")))))


def wilson_interval(successes: Column, n: Column, z: float = Z_95) -> tuple[Column, Column]:
    """Lower and upper Wilson score bounds of a proportion (95% by default)."""
    p = successes / n
    z2 = z * z
    centre = p + z2 / (2 * n)
    half = z * F.sqrt(p * (1 - p) / n + z2 / (4 * n * n))
    den = 1 + z2 / n
    return (centre - half) / den, (centre + half) / den

