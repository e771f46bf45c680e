"""Price distributions and hypothesis tests over cleaned listings.

The chart tables (box plots, Q-Q points, density curves, a location density surface)
and the tests behind five questions about nightly prices: is one district dearer, are
entire homes dearer than shared rooms, do popular listings cost more, do dense
neighbourhoods cost more, and does price differ with host size.

All study results share one long layout: test, group_a, group_b, statistic, dof,
p_value, effect; values a test does not define are NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.distributions import jzs_bayes_factor_col, welch_power_col
from tidewater.operators import stats as S
from tidewater.operators.distributions import box_stats, kde_1d, kde_2d, qq_normal, violin_stats
from tidewater.operators.regression import least_squares
from tidewater.plans.listings import (
    CLEANED_CTE_SQL,
    LOCALITY,
    _clean,
    density_segments,
    host_size_segments,
    neighbourhood_counts,
)
from tidewater.session import cut_lineage

STUDY_COLUMNS = ["test", "group_a", "group_b", "statistic", "dof", "p_value", "effect"]
DEFAULT_FOCUS = "Westmoor"


def _log_price() -> Column:
    return F.when(F.col("price") > 0, F.ln(F.col("price")))


def price_counts(rows: DataFrame, *groups: str) -> DataFrame:
    """Listings per price and level of ``groups``, written once: all that the tests of a study read."""
    return cut_lineage(rows.groupBy(*groups, "price").agg(F.count(F.lit(1)).alias("listings")))


def _row(df: DataFrame, test: str, group_a: Column | str | None, group_b: Column | str | None,
         statistic: Column | None = None, dof: Column | None = None, p: Column | None = None,
         effect: Column | None = None) -> DataFrame:
    def lit_or(c, typ="double"):
        if c is None:
            return F.lit(None).cast(typ)
        if isinstance(c, str):
            return F.lit(c)
        return c.cast(typ)

    return df.select(
        F.lit(test).alias("test"),
        (group_a if isinstance(group_a, Column) else lit_or(group_a, "string")).cast("string").alias("group_a"),
        (group_b if isinstance(group_b, Column) else lit_or(group_b, "string")).cast("string").alias("group_b"),
        lit_or(statistic).alias("statistic"), lit_or(dof).alias("dof"),
        lit_or(p).alias("p_value"), lit_or(effect).alias("effect"),
    )


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# ---------------------------------------------------------------- chart tables


def price_box_stats(cleaned: DataFrame) -> DataFrame:
    """Box-plot numbers of price per district."""
    return box_stats(cleaned, "price", ["neighbourhood_group"])


def price_qq_normal(cleaned: DataFrame) -> DataFrame:
    """Normal Q-Q points of price per district with the fitted reference line."""
    return qq_normal(cleaned, "price", ["neighbourhood_group"], ordered="ordered_price")


def price_density_curve(cleaned: DataFrame) -> DataFrame:
    """Kernel density of log price per host-size group (200 points over the data range)."""
    seg = host_size_segments(cleaned).where(F.col("price") > 0)
    return kde_1d(seg, F.ln(F.col("price")), "host_size", grid=200, cut=0.0)


def price_violin_stats(cleaned: DataFrame) -> DataFrame:
    """Violin numbers of log price per host-size group: density plus box statistics."""
    seg = host_size_segments(cleaned).where(F.col("price") > 0)
    return violin_stats(seg, F.ln(F.col("price")), "host_size", grid=100, cut=2.0)


def location_density_map(cleaned: DataFrame, grid: int = 200) -> DataFrame:
    """Density surface of listing locations on a ``grid`` x ``grid`` lattice."""
    return kde_2d(cleaned, "longitude", "latitude", grid=grid, bw_adjust=0.5, cut=3.0)


def approx_price_quantiles(cleaned: DataFrame, probs: Sequence[float] = (0.25, 0.5, 0.75, 0.99),
                           accuracy: int = 10000) -> DataFrame:
    """Sketch-based price quantiles per (district, room type): a bounded buffer per group."""
    g = cleaned.groupBy("neighbourhood_group", "room_type").agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.percentile_approx("price", list(probs), accuracy).alias("__q"),
    )
    return g.select(
        "neighbourhood_group", "room_type",
        F.posexplode(F.array(*[F.lit(float(p)) for p in probs])).alias("__i", "prob"), "n", "__q",
    ).select("neighbourhood_group", "room_type", "prob", "n",
             F.col("__q")[F.col("__i")].cast("long").alias("price_estimate"))


# ---------------------------------------------------------------- single tests


def price_normality_screen(cleaned: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Per district: K^2 tests of raw and logged price and whether either looks normal."""
    j = S.normality_many(cleaned, {"r_": F.col("price").cast("double"), "l_": _log_price()},
                         ["neighbourhood_group"])
    looks = F.when(F.col("r_p").isNull() & F.col("l_p").isNull(), F.lit(None).cast("boolean")).otherwise(
        F.coalesce(F.col("r_p") > alpha, F.lit(False)) | F.coalesce(F.col("l_p") > alpha, F.lit(False)))
    return j.select("neighbourhood_group", F.col("r_n").cast("long").alias("n"),
                    F.col("r_k2").alias("k2_raw"), F.col("r_p").alias("p_raw"),
                    F.col("l_k2").alias("k2_log"), F.col("l_p").alias("p_log"),
                    looks.alias("looks_normal"))


def price_levene(cleaned: DataFrame) -> DataFrame:
    """Levene tests of equal price variance across districts and across room types."""
    factors = ("neighbourhood_group", "room_type")
    counts = price_counts(cleaned, *factors)
    parts = [S.levene(counts, "price", f, "listings").select(F.lit(f).alias("factor"), "*") for f in factors]
    return parts[0].unionByName(parts[1])


def _ordered_pairs(values: Sequence[str]) -> list[tuple[str, str]]:
    return [(a, b) for a in values for b in values if a != b]


def price_mann_whitney(cleaned: DataFrame) -> DataFrame:
    """Mann-Whitney comparison of price for every ordered pair of room types."""
    counts = price_counts(cleaned, "room_type")
    pairs = _ordered_pairs(S.levels(counts, "room_type"))
    mw = S.mann_whitney(counts, "price", "room_type", pairs, weight="listings")
    return mw.select("group_a", "group_b", F.col("n_a").cast("long"), F.col("n_b").cast("long"),
                     "u", "p_greater", "p_two_sided", "cles", "rbc")


def price_kruskal(cleaned: DataFrame) -> DataFrame:
    """Kruskal-Wallis tests of price across districts and across host-size groups.

    Both factors are stacked under a ``factor`` key and tested in one pass.
    """
    factors = {"neighbourhood_group": cleaned, "host_size": host_size_segments(cleaned)}
    stacked = _union([rows.select(F.lit(factor).alias("factor"), F.col(factor).alias("level"), "price")
                      for factor, rows in factors.items()])
    counts = price_counts(stacked, "factor", "level")
    return S.kruskal_wallis(counts, "price", "level", by=["factor"], weight="listings")


def _unordered_pairs(values: Sequence[str], focus: str | None = None) -> list[tuple[str, str]]:
    values = sorted(values)
    pairs = []
    for i, a in enumerate(values):
        for b in values[i + 1:]:
            if focus is not None and b == focus:
                pairs.append((b, a))
            else:
                pairs.append((a, b))
    return pairs


def pairwise_tests(df: DataFrame, value: str, group: str, alternative: str = "greater",
                   focus: str | None = None, weight: str | None = None) -> DataFrame:
    """Mann-Whitney per unordered pair of levels with Holm and Bonferroni corrections."""
    pairs = _unordered_pairs(S.levels(df, group), focus)
    mw = S.mann_whitney(df, value, group, pairs, weight=weight)
    p = "p_greater" if alternative == "greater" else "p_two_sided"
    eff = S.effect_sizes(df, value, group, pairs, weight).select("__pair", "hedges_g")
    j = mw.join(eff, "__pair").select("group_a", "group_b", "u", F.col(p).alias("p_unc"), "hedges_g")
    adj = S.adjust_pvalues(j, "p_unc")
    return adj.select("group_a", "group_b", "u", "p_unc", "p_holm", "p_bonf", "hedges_g")


def pairwise_price_tests(cleaned: DataFrame, alternative: str = "greater",
                         focus: str = DEFAULT_FOCUS) -> DataFrame:
    """Corrected Mann-Whitney tests of price for each pair of districts, focus first."""
    counts = price_counts(cleaned, "neighbourhood_group")
    return pairwise_tests(counts, "price", "neighbourhood_group", alternative, focus, "listings")


def price_welch_ttest(cleaned: DataFrame, log_cut: float = 7.0) -> DataFrame:
    """Welch t-tests of raw and logged price, dense against sparse neighbourhoods."""
    counts = price_counts(density_segments(cleaned, log_cut), "density")
    raw, log = (S.welch_ttest(counts, value, "density", "high", "low", "listings")
                for value in (F.col("price"), _log_price()))
    return raw.select(F.lit("raw").alias("scale"), "*").unionByName(
        log.select(F.lit("log").alias("scale"), "*"))


def welch_report(cleaned: DataFrame, log_cut: float = 7.0) -> DataFrame:
    """The Welch comparison of dense and sparse neighbourhoods with power and Bayes factor.

    Adds to :func:`price_welch_ttest` the two-sided power at 5% for the observed Cohen's d
    (two-sample t law with pooled degrees of freedom) and the JZS Bayes factor BF10 of the
    t statistic (Cauchy prior of scale 0.707).
    """
    base = price_welch_ttest(cleaned, log_cut)
    return base.withColumn("power", welch_power_col(F.abs(F.col("cohen_d")), "n_a", "n_b")).withColumn(
        "bayes_factor", jzs_bayes_factor_col("t", "n_a", "n_b"))


def price_effect_sizes(cleaned: DataFrame) -> DataFrame:
    """Cohen's d and Hedges' g of price for every ordered pair of room types."""
    pairs = _ordered_pairs(S.levels(cleaned, "room_type"))
    return S.effect_sizes(cleaned, "price", "room_type", pairs).select(
        "group_a", "group_b", "cohen_d", "hedges_g")


# ---------------------------------------------------------------- studies


def _normality_rows(df: DataFrame, group: str,
                    tests: Sequence[str] = ("normality_raw", "normality_log"),
                    groups: Sequence[str] | None = None) -> list[DataFrame]:
    """K^2 rows per group of price counts (one aggregation for all tests); with ``groups`` given, absent
    groups get rows of NULLs."""
    values = {f"t{i}_": (_log_price() if test == "normality_log" else F.col("price").cast("double"))
              for i, test in enumerate(tests)}
    nt = S.normality_many(df, values, [group], "listings")
    if groups is not None:
        names = df.sparkSession.createDataFrame([(g,) for g in groups], f"`{group}` string")
        nt = names.join(nt, group, "left")
    return [_row(nt, test, F.col(group), None, F.col(f"t{i}_k2"), None, F.col(f"t{i}_p"))
            for i, test in enumerate(tests)]


def _levene_two(df: DataFrame, group: str, a: str, b: str) -> DataFrame:
    lv = S.levene(df.where(F.col(group).isin(a, b)), "price", group, "listings")
    return _row(lv, "levene", a, b, F.col("statistic"),
                F.when(F.col("p_value").isNotNull(), F.col("df2")), F.col("p_value"))


def _mw_row(df: DataFrame, group: str, a: str, b: str, alternative: str, test: str = "mann_whitney"
            ) -> DataFrame:
    mw = S.mann_whitney(df, "price", group, [(a, b)], weight="listings")
    p = F.col("p_greater") if alternative == "greater" else F.col("p_two_sided")
    return _row(mw, test, a, b, F.col("u"), None, p, F.col("rbc"))


def study_location(cleaned: DataFrame, focus: str = DEFAULT_FOCUS) -> DataFrame:
    """Is ``focus`` dearer than the other districts? One-sided, omnibus and pairwise tests."""
    counts = price_counts(cleaned, "neighbourhood_group")
    sides = counts.withColumn(
        "__side", F.when(F.col("neighbourhood_group") == focus, F.lit(focus)).otherwise(F.lit("rest")))
    rows = _normality_rows(sides, "__side", ("normality",))
    rows.append(_mw_row(sides, "__side", focus, "rest", "greater"))
    kw = S.kruskal_wallis(counts, "price", "neighbourhood_group", weight="listings")
    rows.append(_row(kw, "kruskal", None, None, F.col("h"), F.col("dof"), F.col("p_value")))
    pw = pairwise_tests(counts, "price", "neighbourhood_group", "greater", focus, "listings")
    rows.append(_row(pw, "pairwise_holm", F.col("group_a"), F.col("group_b"), F.col("u"), None,
                     F.col("p_holm"), F.col("hedges_g")))
    rows.append(_row(pw, "pairwise_bonf", F.col("group_a"), F.col("group_b"), F.col("u"), None,
                     F.col("p_bonf"), F.col("hedges_g")))
    return _union(rows)


def _two_group_study(counts: DataFrame, group: str, a: str, b: str, alternative: str) -> list[DataFrame]:
    two = counts.where(F.col(group).isin(a, b))
    rows = _normality_rows(two, group, groups=[a, b])
    rows.append(_levene_two(two, group, a, b))
    rows.append(_mw_row(two, group, a, b, alternative))
    return rows


def study_room_type(cleaned: DataFrame, a: str = "Entire home/apt", b: str = "Shared room") -> DataFrame:
    """Are entire homes dearer than shared rooms? Private rooms are left out."""
    return _union(_two_group_study(price_counts(cleaned, "room_type"), "room_type", a, b, "greater"))


def study_popularity(cleaned: DataFrame, cut: int = 100) -> DataFrame:
    """Do listings with more than ``cut`` reviews differ in price from the rest?"""
    seg = cleaned.withColumn(
        "__pop", F.when(F.col("number_of_reviews") > cut, F.lit("popular")).otherwise(F.lit("other")))
    return _union(_two_group_study(price_counts(seg, "__pop"), "__pop", "popular", "other", "two-sided"))


def study_density(cleaned: DataFrame, log_cut: float = 7.0) -> DataFrame:
    """Do listings in dense neighbourhoods cost more? Rank and Welch tests."""
    counts = price_counts(density_segments(cleaned, log_cut), "density")
    rows = _two_group_study(counts, "density", "high", "low", "two-sided")
    for scale, value in (("welch_raw", F.col("price")), ("welch_log", _log_price())):
        w = S.welch_ttest(counts, value, "density", "high", "low", "listings")
        rows.append(_row(w, scale, "high", "low", F.col("t"), F.col("dof"), F.col("p_value"),
                         F.col("cohen_d")))
    return _union(rows)


def study_host_scale(cleaned: DataFrame) -> DataFrame:
    """Does price differ across host sizes? Normality, Kruskal-Wallis, Bonferroni pairs."""
    counts = price_counts(host_size_segments(cleaned), "host_size")
    rows = _normality_rows(counts, "host_size")
    kw = S.kruskal_wallis(counts, "price", "host_size", weight="listings")
    rows.append(_row(kw, "kruskal", None, None, F.col("h"), F.col("dof"), F.col("p_value")))
    pw = pairwise_tests(counts, "price", "host_size", "two-sided", weight="listings")
    rows.append(_row(pw, "pairwise", F.col("group_a"), F.col("group_b"), F.col("u"), None,
                     F.col("p_bonf"), F.col("hedges_g")))
    return _union(rows)


# ---------------------------------------------------------------- jobs over a table folder


def _job(fn, reuse: bool = False):
    """Job over the cleaned listings of ``base_dir``.

    With ``reuse`` the cleaned listings are materialised once (checkpointed to the shared
    folder when one is configured, cached otherwise), because the job runs several tests
    over them and each would otherwise repeat the scan and de-duplication.
    """

    def run(spark: SparkSession, base_dir: str) -> DataFrame:
        cleaned = _clean(spark, base_dir)
        return fn(cut_lineage(cleaned) if reuse else cleaned)

    run.__name__ = f"{fn.__name__}_job"
    run.__doc__ = fn.__doc__
    return run


def price_drivers(cleaned: DataFrame) -> DataFrame:
    """Linear regression of log price on location, room type, reviews, density and host size.

    One row per term; ``price_effect`` is the relative change of the price with one more of the term.
    """
    hosts = cleaned.groupBy("host_id").agg(F.count(F.lit(1)).alias("host_listings"))
    rows = cleaned.where("price > 0").join(neighbourhood_counts(cleaned), LOCALITY).join(hosts, "host_id")
    terms = {
        f"{column}_{level}": (F.col(column) == level).cast("int")
        for column in ("neighbourhood_group", "room_type")
        for level in S.levels(cleaned.where("price > 0"), column)[1:]
    }
    terms |= {
        "log_reviews": F.log1p("number_of_reviews"),
        "log_density": F.ln("neighbourhood_listings"),
        "log_host_size": F.ln("host_listings"),
    }
    fit = least_squares(rows, F.ln("price"), terms)
    columns = "term string, coef double, std_err double, t double, ci_low double, ci_high double"
    return cleaned.sparkSession.createDataFrame(fit.rows(), columns).select(
        "*", F.expm1("coef").alias("price_effect"), F.lit(fit.n).cast("long").alias("n"),
        F.lit(fit.r2).cast("double").alias("r2"))


price_drivers_job = _job(price_drivers, reuse=True)
price_box_stats_job = _job(price_box_stats)
price_qq_normal_job = _job(price_qq_normal)
price_density_curve_job = _job(price_density_curve)
price_violin_stats_job = _job(price_violin_stats, reuse=True)
location_density_map_job = _job(location_density_map)
approx_price_quantiles_job = _job(approx_price_quantiles)
price_normality_screen_job = _job(price_normality_screen)
price_levene_job = _job(price_levene)
price_mann_whitney_job = _job(price_mann_whitney)
price_kruskal_job = _job(price_kruskal)
pairwise_price_tests_job = _job(pairwise_price_tests)
price_welch_ttest_job = _job(price_welch_ttest)
welch_report_job = _job(welch_report)
price_effect_sizes_job = _job(price_effect_sizes)
study_location_job = _job(study_location)
study_room_type_job = _job(study_room_type)
study_popularity_job = _job(study_popularity)
study_density_job = _job(study_density)
study_host_scale_job = _job(study_host_scale)


# ---------------------------------------------------------------- reference SQL (DuckDB)

PRICE_BOX_STATS_SQL = f"""
WITH {CLEANED_CTE_SQL},
q AS (SELECT neighbourhood_group, count(*) AS n, quantile_cont(price, 0.25) AS q1,
             quantile_cont(price, 0.5) AS median, quantile_cont(price, 0.75) AS q3
      FROM cleaned GROUP BY 1)
SELECT q.neighbourhood_group, q.n, q.q1, q.median, q.q3, q.q3 - q.q1 AS iqr,
       min(CASE WHEN c.price >= q.q1 - 1.5 * (q.q3 - q.q1) THEN c.price END) AS lower_whisker,
       max(CASE WHEN c.price <= q.q3 + 1.5 * (q.q3 - q.q1) THEN c.price END) AS upper_whisker,
       count(*) FILTER (WHERE c.price < q.q1 - 1.5 * (q.q3 - q.q1)) AS outliers_low,
       count(*) FILTER (WHERE c.price > q.q3 + 1.5 * (q.q3 - q.q1)) AS outliers_high
FROM cleaned c JOIN q USING (neighbourhood_group)
GROUP BY q.neighbourhood_group, q.n, q.q1, q.median, q.q3
"""

PRICE_EFFECT_SIZES_SQL = f"""
WITH {CLEANED_CTE_SQL},
m AS (SELECT room_type, count(*) AS n, avg(price) AS mean, var_samp(price) AS v
      FROM cleaned GROUP BY room_type),
p AS (SELECT a.room_type AS group_a, b.room_type AS group_b, a.n + b.n AS nn,
             (a.mean - b.mean) / sqrt(((a.n - 1) * a.v + (b.n - 1) * b.v) / (a.n + b.n - 2)) AS d
      FROM m a JOIN m b ON a.room_type <> b.room_type)
SELECT group_a, group_b, d AS cohen_d, d * (1 - 3.0 / (4 * nn - 9)) AS hedges_g FROM p
"""

_MOMENTS_SQL = """
SELECT neighbourhood_group, count(*) AS n,
       avg(d * d * d) / pow(avg(d * d), 1.5) AS g1, avg(d * d * d * d) / pow(avg(d * d), 2) - 3 AS g2
FROM (SELECT neighbourhood_group, x - avg(x) OVER (PARTITION BY neighbourhood_group) AS d FROM {src})
GROUP BY neighbourhood_group
"""

PRICE_NORMALITY_SCREEN_SQL = f"""
WITH {CLEANED_CTE_SQL},
xr AS (SELECT neighbourhood_group, CAST(price AS DOUBLE) AS x FROM cleaned),
xl AS (SELECT neighbourhood_group, ln(price) AS x FROM cleaned WHERE price > 0),
mr AS ({_MOMENTS_SQL.format(src="xr")}),
ml AS ({_MOMENTS_SQL.format(src="xl")}),
k AS (SELECT mr.neighbourhood_group, mr.n,
             {S.k2_sql("mr.n", "mr.g1", "mr.g2", sign="sign")} AS k2_raw,
             {S.k2_sql("ml.n", "ml.g1", "ml.g2", sign="sign")} AS k2_log
      FROM mr LEFT JOIN ml USING (neighbourhood_group))
SELECT neighbourhood_group, n, k2_raw, exp(-k2_raw / 2) AS p_raw, k2_log, exp(-k2_log / 2) AS p_log,
       CASE WHEN k2_raw IS NULL AND k2_log IS NULL THEN NULL
            ELSE coalesce(exp(-k2_raw / 2) > 0.05, false) OR coalesce(exp(-k2_log / 2) > 0.05, false)
       END AS looks_normal
FROM k
"""

_LOG_PRICE_BY_HOST_SIZE_SQL = """
hc AS (SELECT host_id, count(*) AS c FROM cleaned GROUP BY host_id),
x AS (SELECT CASE WHEN c.host_id IS NULL THEN 'unknown' WHEN hc.c < 10 THEN 'small'
                  WHEN hc.c <= 50 THEN 'medium' ELSE 'big' END AS host_size, ln(c.price) AS x
      FROM cleaned c LEFT JOIN hc USING (host_id) WHERE c.price > 0),
s AS (SELECT host_size, count(*) AS n, stddev_samp(x) * pow(count(*), -0.2) AS bw,
             min(x) AS mn, max(x) AS mx
      FROM x GROUP BY host_size HAVING count(*) >= 2 AND stddev_samp(x) > 0)
"""

PRICE_DENSITY_CURVE_SQL = f"""
WITH {CLEANED_CTE_SQL}, {_LOG_PRICE_BY_HOST_SIZE_SQL},
g AS (SELECT s.*, t.range AS grid_index, mn + t.range * (mx - mn) / 199 AS gx
      FROM s CROSS JOIN range(200) t)
SELECT g.host_size, CAST(g.grid_index AS INTEGER) AS grid_index, g.gx AS grid_x,
       sum(exp(-0.5 * ((g.gx - x.x) / g.bw) * ((g.gx - x.x) / g.bw))) / (g.n * g.bw * sqrt(2 * pi()))
         AS density, g.bw AS bandwidth
FROM g JOIN x USING (host_size)
GROUP BY g.host_size, g.grid_index, g.gx, g.n, g.bw
"""

PRICE_VIOLIN_STATS_SQL = f"""
WITH {CLEANED_CTE_SQL}, {_LOG_PRICE_BY_HOST_SIZE_SQL},
g AS (SELECT s.*, t.range AS grid_index,
             (mn - 2 * bw) + t.range * ((mx + 2 * bw) - (mn - 2 * bw)) / 99 AS gx
      FROM s CROSS JOIN range(100) t),
d AS (SELECT g.host_size, g.grid_index, g.gx,
             sum(exp(-0.5 * ((g.gx - x.x) / g.bw) * ((g.gx - x.x) / g.bw))) / (g.n * g.bw * sqrt(2 * pi()))
               AS density
      FROM g JOIN x USING (host_size) GROUP BY g.host_size, g.grid_index, g.gx, g.n, g.bw),
q AS (SELECT host_size, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
             quantile_cont(x, 0.75) AS q3 FROM x GROUP BY host_size),
w AS (SELECT q.host_size, min(CASE WHEN x.x >= q.q1 - 1.5 * (q.q3 - q.q1) THEN x.x END) AS lw,
             max(CASE WHEN x.x <= q.q3 + 1.5 * (q.q3 - q.q1) THEN x.x END) AS uw
      FROM q JOIN x USING (host_size) GROUP BY q.host_size)
SELECT d.host_size, CAST(d.grid_index AS INTEGER) AS grid_index, d.gx AS grid_x, d.density,
       q.q1, q.median, q.q3, w.lw AS lower_whisker, w.uw AS upper_whisker
FROM d JOIN q USING (host_size) JOIN w USING (host_size)
"""
