"""Web experiment analysis: cohort, randomisation checks, A/A, A/B and adjusted effects.

Inputs: ``web_log`` (steps of an online process, possibly delivered in several parts),
``experiment_arms`` (client to Test, Control or NULL) and ``client_profiles``
(demographics). Every client-level job first reduces the log to one row per client,
then joins the one-row-per-client arm and profile tables; demographics are never
copied onto log rows before aggregation.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.columns import hash_split
from tidewater.operators import stats as S
from tidewater.operators.distributions import grouped_histogram, qq_normal
from tidewater.operators.logit import fit_logits
from tidewater.operators.ordering import exact_median, exact_quantiles, midranks
from tidewater.plans.listings import describe_columns, write_table
from tidewater.session import cut_lineage, output_root
from tidewater.sources import SCHEMAS, read_table

PROFILE_COLUMNS = ["clnt_tenure_yr", "clnt_tenure_mnth", "clnt_age", "gendr", "num_accts", "bal",
                   "calls_6_mnth", "logons_6_mnth"]
COHORT_COLUMNS = ["client_id", "variation", "converted", "clnt_age", "gendr", "clnt_tenure_yr",
                  "num_accts", "bal", "calls_6_mnth", "logons_6_mnth"]
COVARIATES = ["clnt_age", "clnt_tenure_yr", "num_accts", "bal", "calls_6_mnth", "logons_6_mnth"]
BALANCE_COVARIATES = ["clnt_age", "clnt_tenure_yr", "bal", "num_accts", "calls_6_mnth",
                      "logons_6_mnth"]
GOAL_STEP = "confirm"
STEPS = ("start", "step_1", "step_2", "step_3", "confirm")


# ---------------------------------------------------------------- log and cohort


def read_log_parts(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read every web-log part with the declared schema and append them by name."""
    parts = [spark.read.schema(SCHEMAS["web_log"]).parquet(p) for p in paths]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def experiment_log(log: DataFrame, arms: DataFrame, profiles: DataFrame) -> DataFrame:
    """All log rows once, enriched with the client's arm and demographics.

    Enrichment is a function of ``client_id`` (one arm row and one profile row per
    client), so deduplicating the narrow log rows first is the same as deduplicating
    the wide combined rows, and much cheaper.
    """
    return log.distinct().join(arms.select("client_id", "variation"), "client_id", "left").join(
        profiles.select("client_id", *PROFILE_COLUMNS), "client_id", "left"
    ).select(*log.columns, "variation", *PROFILE_COLUMNS)


def client_conversion(log: DataFrame, arms: DataFrame, goal: str = GOAL_STEP) -> DataFrame:
    """Per assigned client seen in the log: did any of their rows reach ``goal``?"""
    per_client = log.groupBy("client_id").agg(
        F.coalesce(F.bool_or(F.col("process_step") == goal), F.lit(False)).alias("converted"))
    assigned = arms.where(F.col("variation").isNotNull()).select("client_id", "variation")
    return per_client.join(assigned, "client_id").select("client_id", "variation", "converted")


def experiment_cohort(log: DataFrame, arms: DataFrame, profiles: DataFrame) -> DataFrame:
    """Converted flag and covariates per client, without missing ages or gender X."""
    conv = client_conversion(log, arms)
    j = conv.join(profiles, "client_id").where(
        F.col("clnt_age").isNotNull() & ~F.col("gendr").eqNullSafe("X"))
    return j.select(*COHORT_COLUMNS)


def process_steps_by_arm(log: DataFrame, arms: DataFrame, steps: Sequence[str] = STEPS) -> DataFrame:
    """Visits per arm and process step, the time from the step before, and how often visits turn back.

    A setback is a row followed by one of the same or an earlier step in the same visit; rows of the
    same instant follow the order of the steps.
    """
    assigned = arms.where(F.col("variation").isNotNull()).select("client_id", "variation").distinct()
    step = F.array_position(F.array(*map(F.lit, steps)), F.col("process_step"))
    rows = log.distinct().withColumn("step", step).where("step > 0").join(assigned, "client_id")
    visit = ["variation", "client_id", "visit_id"]
    following = F.lead("step").over(Window.partitionBy(*visit).orderBy("date_time", "step"))
    reached = rows.select(*visit, "step", "date_time", (following <= F.col("step")).alias("__back")).groupBy(
        *visit, "step").agg(F.min("date_time").alias("__first"), F.count_if("__back").alias("__setbacks"))
    before = F.lag(F.struct("step", "__first")).over(Window.partitionBy(*visit).orderBy("step"))
    timed = cut_lineage(reached.withColumn("__before", before).select(
        "variation", "step", "__setbacks",
        F.when(F.col("__before.step") == F.col("step") - 1,
               F.timestamp_diff("MICROSECOND", F.col("__before.__first"), F.col("__first")) / 1e6).alias("seconds")))
    key = ["variation", "step"]
    counts = timed.groupBy(*key).agg(F.count(F.lit(1)).alias("visits"), F.sum("__setbacks").alias("setbacks"))
    medians = exact_median(timed.where("seconds >= 0"), "seconds", key, "median_seconds")
    grid = assigned.select("variation").distinct().select(
        "variation", F.posexplode(F.array(*map(F.lit, steps))).alias("__at", "process_step")).withColumn(
        "step", (F.col("__at") + 1).cast("long"))
    filled = grid.join(counts, key, "left").join(medians, key, "left").withColumn(
        "visits", F.coalesce("visits", F.lit(0)))
    earlier = F.lag("visits").over(Window.partitionBy("variation").orderBy("step"))
    return filled.select(
        "variation", "process_step", "visits", F.try_divide("visits", earlier).alias("step_rate"), "median_seconds",
        F.coalesce("setbacks", F.lit(0)).alias("setbacks"))


def _inputs(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (read_table(spark, base_dir, "web_log"), read_table(spark, base_dir, "experiment_arms"),
            read_table(spark, base_dir, "client_profiles"))


def _cohort(spark: SparkSession, base_dir: str) -> DataFrame:
    return experiment_cohort(*_inputs(spark, base_dir))


def arm_shares(cohort: DataFrame) -> DataFrame:
    """Clients per arm and each arm's share of the cohort."""
    counts = cohort.groupBy("variation").agg(F.count(F.lit(1)).cast("long").alias("clients"))
    total = cohort.agg(F.count(F.lit(1))).scalar()
    return counts.select("variation", "clients", (F.col("clients") / total).alias("share"))


def cohort_describe(cohort: DataFrame) -> DataFrame:
    """Count, mean, deviation, extremes and quartiles of each covariate per arm."""
    return describe_columns(cohort, COVARIATES, key="covariate", by=["variation"])


def balance_qq_by_arm(cohort: DataFrame) -> DataFrame:
    """Normal Q-Q points of client balance per arm, to judge normality before testing."""
    return qq_normal(cohort.where(F.col("bal").isNotNull()), "bal", ["variation"], ordered="ordered_bal")


def _long_covariates(cohort: DataFrame, covariates: Sequence[str], keep: Sequence[str]) -> DataFrame:
    return cohort.select(*keep, F.explode(F.array(*[
        F.struct(F.lit(c).alias("covariate"), F.col(c).cast("double").alias("value"))
        for c in covariates])).alias("s")).select(*keep, "s.covariate", "s.value")


def covariate_balance(cohort: DataFrame, a: str = "Test", b: str = "Control") -> DataFrame:
    """Medians and two-sided Mann-Whitney per numeric covariate; chi-square on gender."""
    long = _long_covariates(cohort, BALANCE_COVARIATES, ["variation"]).where(F.col("value").isNotNull())
    med = exact_quantiles(long, "value", [0.5], ["covariate", "variation"], ["__med"], method="ranks")
    meds = med.groupBy("covariate").agg(
        F.max(F.when(F.col("variation") == a, F.col("__med"))).alias("median_a"),
        F.max(F.when(F.col("variation") == b, F.col("__med"))).alias("median_b"))
    mw = S.mann_whitney(long, "value", "variation", [(a, b)], by=["covariate"])
    numeric = mw.join(meds, "covariate", "left").select(
        "covariate", "median_a", "median_b", F.col("u").alias("statistic"),
        F.lit(None).cast("long").alias("dof"), F.col("p_two_sided").alias("p_value"))
    chi = S.chi_square(cohort.where(F.col("variation").isin(a, b)), "variation", "gendr")
    gender = chi.select(F.lit("gendr").alias("covariate"), F.lit(None).cast("double").alias("median_a"),
                        F.lit(None).cast("double").alias("median_b"), "statistic", "dof", "p_value")
    return numeric.unionByName(gender)


def gender_by_arm(cohort: DataFrame) -> DataFrame:
    """Counts and within-arm shares over the full arm x gender grid (NULL is a level)."""
    cells = cohort.groupBy("variation", "gendr").agg(F.count(F.lit(1)).alias("__n"))
    arms = cells.groupBy("variation").agg(F.sum("__n").alias("__arm")).withColumn("__k", F.lit(0))
    genders = cells.select("gendr").distinct().withColumn("__k", F.lit(0))
    grid = arms.join(genders, "__k").drop("__k")
    found = cells.select(F.col("variation").alias("__v"), F.col("gendr").alias("__g"), "__n")
    cond = grid["variation"].eqNullSafe(found["__v"]) & grid["gendr"].eqNullSafe(found["__g"])
    j = grid.join(found, cond, "left")
    n = F.coalesce(F.col("__n"), F.lit(0))
    return j.select("variation", "gendr", n.cast("long").alias("clients"), (n / F.col("__arm")).alias("share"))


def covariate_histograms(cohort: DataFrame, bins: int = 30) -> DataFrame:
    """Per covariate, both arms' histograms on shared equal-width bins (counts, densities)."""
    long = _long_covariates(cohort, BALANCE_COVARIATES, ["variation"])
    h = grouped_histogram(long, "covariate", "variation", "value", bins)
    return h.select("covariate", "variation", "bin", "bin_lo", "bin_hi",
                    F.col("count").alias("clients"), "density")


# ---------------------------------------------------------------- A/A checks


def aa_tests(cohort: DataFrame, seeds: Sequence[int] | int, control: str = "Control") -> DataFrame:
    """A/A tests of the control arm for every seed at once: (round, metric, statistic, p).

    A client's half depends only on (seed, client_id), and the pooled midranks of a
    covariate do not depend on the split. So each client becomes one row with its ranks,
    which is repeated once per round and summed by round, half and gender; all tests read
    that small table.
    """
    if isinstance(seeds, int):
        seeds = list(range(1, seeds + 1))
    ctrl = cohort.where(F.col("variation") == control)
    long = _long_covariates(ctrl, BALANCE_COVARIATES, ["client_id", "gendr", "converted"])
    mid = midranks(long, "value", ["covariate"])
    tt = F.col("t").cast("double")
    pool = mid.groupBy("covariate").agg(F.sum("t").alias("__n"), F.sum(tt * tt * tt - tt).alias("tie_term"))

    def of(covariate: str, value: Column | str) -> Column:
        return F.when(F.col("covariate") == covariate, F.col(value) if isinstance(value, str) else value)

    first = BALANCE_COVARIATES[0]
    clients = long.join(mid, ["covariate", "value"], "left").groupBy("client_id", "gendr").agg(
        F.count(of(first, F.lit(1))).alias("clients"),
        F.sum(of(first, F.col("converted").cast("int"))).alias("conversions"),
        *[F.count(of(c, "midrank")).alias(f"n_{c}") for c in BALANCE_COVARIATES],
        *[F.sum(of(c, "midrank")).alias(f"ranks_{c}") for c in BALANCE_COVARIATES])
    sums = [name for name in clients.columns if name not in ("client_id", "gendr")]
    rounds = clients.withColumn("round", F.explode(F.array(*[F.lit(seed) for seed in seeds]))).withColumn(
        "half", hash_split(F.col("round"), F.col("client_id"), ["AA_1", "AA_2"]))
    cells = cut_lineage(rounds.groupBy("round", "half", "gendr").agg(*[F.sum(c).alias(c) for c in sums]))

    chi = S.chi_square(cells, "half", "gendr", by=["round"], weight="clients").select(
        "round", F.lit("gendr").alias("metric"), "statistic", "p_value")
    outcomes = cells.select("round", "half", F.explode(F.array(
        F.struct(F.lit(1).alias("converted"), F.col("conversions").alias("clients")),
        F.struct(F.lit(0).alias("converted"), (F.col("clients") - F.col("conversions")).alias("clients")),
    )).alias("s")).select("round", "half", "s.*")
    z = S.proportions_ztest(outcomes, "converted", "half", "AA_1", "AA_2", by=["round"], weight="clients").select(
        "round", F.lit("converted").alias("metric"), F.col("z_stat").alias("statistic"), "p_value")

    ranks = cells.select("round", "half", F.explode(F.array(*[
        F.struct(F.lit(c).alias("covariate"), F.col(f"n_{c}").alias("n"), F.col(f"ranks_{c}").alias("ranks"))
        for c in BALANCE_COVARIATES])).alias("s")).select("round", "half", "s.*")
    in_first = F.col("half") == "AA_1"
    first_half = ranks.groupBy("round", "covariate").agg(
        F.sum(F.when(in_first, F.col("n")).otherwise(0)).alias("n_a"),
        F.sum(F.when(in_first, F.col("ranks")).otherwise(0.0)).alias("rank_sum_a"))
    mw = S.mann_whitney_from_sums(first_half.join(pool, "covariate").select(
        "round", "covariate", "n_a", (F.col("__n") - F.col("n_a")).alias("n_b"), "rank_sum_a", "tie_term"))
    return chi.unionByName(z).unionByName(mw.select(
        "round", F.col("covariate").alias("metric"), F.col("u").alias("statistic"),
        F.col("p_two_sided").alias("p_value")))


def aa_test(cohort: DataFrame, seed: int = 1) -> DataFrame:
    """One A/A split of the control arm: gender, six covariates and conversion tested."""
    return aa_tests(cohort, [seed]).select("metric", "statistic", "p_value")


def aa_repeated(cohort: DataFrame, rounds: int = 100, alpha: float = 0.05) -> DataFrame:
    """Per metric, the share of ``rounds`` random A/A splits whose p-value exceeds ``alpha``."""
    res = aa_tests(cohort, list(range(1, rounds + 1)))
    return res.groupBy("metric").agg(
        F.count("p_value").cast("long").alias("rounds"),
        F.avg(F.when(F.col("p_value").isNotNull(), (F.col("p_value") > alpha).cast("double"))).alias("pass_share"),
    )


# ---------------------------------------------------------------- A/B result and models


def ab_report(cohort: DataFrame, a: str = "Control", b: str = "Test") -> DataFrame:
    """Conversion per arm with 95% Wilson intervals and the z-test of a minus b."""
    per_arm = cohort.groupBy("variation").agg(
        F.count(F.lit(1)).cast("long").alias("clients"),
        F.count_if(F.col("converted")).cast("long").alias("converted"))
    lo, hi = S.wilson_interval(F.col("converted").cast("double"), F.col("clients").cast("double"))
    z = S.proportions_ztest(cohort, "converted", "variation", a, b)
    out = per_arm.select("variation", "clients", "converted",
                         (F.col("converted") / F.col("clients")).alias("rate"),
                         lo.alias("ci_lower"), hi.alias("ci_upper"))
    return out.withColumn("z_stat", z.select("z_stat").scalar()).withColumn(
        "p_value", z.select("p_value").scalar())


def _treat() -> Column:
    return F.when(F.col("variation") == "Test", 1.0).when(F.col("variation") == "Control", 0.0)


ADJUSTED_TERMS = ["intercept", "variation", "clnt_age", "gendr_M", "gendr_U", "num_accts", "bal",
                  "calls_6_mnth", "logons_6_mnth"]


def logit_adjusted(cohort: DataFrame) -> DataFrame:
    """Covariate-adjusted treatment effect on conversion (gender base level F)."""
    g = F.col("gendr")
    known = g.isin("F", "M", "U")
    cols = {
        "intercept": F.lit(1.0), "variation": _treat(), "clnt_age": F.col("clnt_age"),
        "gendr_M": F.when(known, (g == "M").cast("double")),
        "gendr_U": F.when(known, (g == "U").cast("double")),
        "num_accts": F.col("num_accts"), "bal": F.col("bal"),
        "calls_6_mnth": F.col("calls_6_mnth"), "logons_6_mnth": F.col("logons_6_mnth"),
    }
    fit = fit_logits(cohort, "converted", {"adjusted": [(t, cols[t]) for t in ADJUSTED_TERMS]})
    schema = ("term string, coef double, std_err double, z double, p_value double, ci_low double, "
              "ci_high double, odds_lift double, n bigint, log_lik double, pseudo_r2 double, "
              "llr_p double, converged boolean")
    return cohort.sparkSession.createDataFrame(fit["adjusted"].rows(), schema)


INTERACTION_BASE = ["intercept", "variation", "gendr_M", "clnt_age", "num_accts", "calls_6_mnth",
                    "logons_6_mnth", "clnt_tenure_yr"]
MODERATORS = ["gendr_M", "clnt_age", "logons_6_mnth", "calls_6_mnth", "num_accts", "clnt_tenure_yr"]


def interaction_scan(cohort: DataFrame) -> DataFrame:
    """Six logits, each adding treatment x one moderator, fitted in shared passes."""
    cols = {
        "intercept": F.lit(1.0), "variation": _treat(),
        "gendr_M": F.when(F.col("gendr") == "M", 1.0).otherwise(0.0),
        "clnt_age": F.col("clnt_age"), "num_accts": F.col("num_accts"),
        "calls_6_mnth": F.col("calls_6_mnth"), "logons_6_mnth": F.col("logons_6_mnth"),
        "clnt_tenure_yr": F.col("clnt_tenure_yr"),
    }
    models = {
        m: [(t, cols[t]) for t in INTERACTION_BASE] + [("interaction", _treat() * cols[m])]
        for m in MODERATORS
    }
    fits = fit_logits(cohort, "converted", models)
    rows = []
    for m in MODERATORS:
        for r in fits[m].rows():
            rows.append({"moderator": m, "term": r["term"], "coef": r["coef"], "std_err": r["std_err"],
                         "z": r["z"], "p_value": r["p_value"], "converged": r["converged"]})
    schema = ("moderator string, term string, coef double, std_err double, z double, "
              "p_value double, converged boolean")
    return cohort.sparkSession.createDataFrame(rows, schema)


AGE_BANDS = ((None, 30, "under 30"), (30, 45, "30-44"), (45, 60, "45-59"), (60, None, "60 and over"))


def conversion_by_segment(cohort: DataFrame) -> DataFrame:
    """Conversion per arm within each gender and age band, with 95% Wilson intervals.

    Age bands: under 30, 30-44, 45-59, 60 and over. NULL gender is a segment of its own.
    Reading the treatment effect segment by segment complements the interaction scan.
    """
    age = F.col("clnt_age")
    band = F.lit(None).cast("string")
    for lo, hi, name in reversed(AGE_BANDS):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (age >= lo)
        if hi is not None:
            cond = cond & (age < hi)
        band = F.when(cond, F.lit(name)).otherwise(band)
    seg = cohort.withColumn("age_band", band).groupBy("gendr", "age_band", "variation").agg(
        F.count(F.lit(1)).cast("long").alias("clients"),
        F.count_if(F.col("converted")).cast("long").alias("converted"))
    lo_, hi_ = S.wilson_interval(F.col("converted").cast("double"), F.col("clients").cast("double"))
    return seg.select("gendr", "age_band", "variation", "clients", "converted",
                      (F.col("converted") / F.col("clients")).alias("rate"),
                      lo_.alias("ci_lower"), hi_.alias("ci_upper"))


# ---------------------------------------------------------------- jobs over a table folder


def experiment_log_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge the log parts with arms and demographics and write the merged log table."""
    from tidewater.sources import table_path

    log = read_log_parts(spark, [table_path(base_dir, "web_log")])
    merged = experiment_log(log, read_table(spark, base_dir, "experiment_arms"),
                            read_table(spark, base_dir, "client_profiles"))
    folder = f"{output_root(spark)}/tidewater/experiment_log/{uuid.uuid4().hex}"
    return write_table(merged, f"{folder}/log")


def process_steps_by_arm_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Visits, times and setbacks per arm and process step."""
    log, arms, _ = _inputs(spark, base_dir)
    return process_steps_by_arm(log, arms)


def client_conversion_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run :func:`client_conversion` on the tables under ``base_dir``."""
    log, arms, _ = _inputs(spark, base_dir)
    return client_conversion(log, arms)


def _cohort_job(fn, reuse: bool = False):
    """Job over the cohort of ``base_dir``; with ``reuse`` the cohort is materialised once
    because the job runs several passes over it."""

    def run(spark: SparkSession, base_dir: str) -> DataFrame:
        cohort = _cohort(spark, base_dir)
        return fn(cut_lineage(cohort) if reuse else cohort)

    run.__name__ = f"{fn.__name__}_job"
    run.__doc__ = fn.__doc__
    return run


def experiment_cohort_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run :func:`experiment_cohort` on the tables under ``base_dir``."""
    return _cohort(spark, base_dir)


arm_shares_job = _cohort_job(arm_shares)
cohort_describe_job = _cohort_job(cohort_describe, reuse=True)
balance_qq_by_arm_job = _cohort_job(balance_qq_by_arm)
covariate_balance_job = _cohort_job(covariate_balance, reuse=True)
gender_by_arm_job = _cohort_job(gender_by_arm, reuse=True)
covariate_histograms_job = _cohort_job(covariate_histograms, reuse=True)
aa_test_job = _cohort_job(aa_test, reuse=True)
aa_repeated_job = _cohort_job(aa_repeated, reuse=True)
ab_report_job = _cohort_job(ab_report, reuse=True)
logit_adjusted_job = _cohort_job(logit_adjusted)
interaction_scan_job = _cohort_job(interaction_scan)
conversion_by_segment_job = _cohort_job(conversion_by_segment)


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Plain SQL statements of the same results over the raw tables, used by the tests.

COHORT_CTE_SQL = """
conv AS (
  SELECT w.client_id, a.variation, bool_or(w.process_step = 'confirm') AS converted
  FROM web_log w JOIN experiment_arms a ON a.client_id = w.client_id
  WHERE a.variation IS NOT NULL GROUP BY w.client_id, a.variation),
cohort AS (
  SELECT c.client_id, c.variation, c.converted, p.clnt_age, p.gendr, p.clnt_tenure_yr,
         p.num_accts, p.bal, p.calls_6_mnth, p.logons_6_mnth
  FROM conv c JOIN client_profiles p ON p.client_id = c.client_id
  WHERE p.clnt_age IS NOT NULL AND p.gendr IS DISTINCT FROM 'X')
"""

EXPERIMENT_LOG_SQL = """
SELECT DISTINCT w.client_id, w.visitor_id, w.visit_id, w.process_step, w.date_time, a.variation,
       p.clnt_tenure_yr, p.clnt_tenure_mnth, p.clnt_age, p.gendr, p.num_accts, p.bal,
       p.calls_6_mnth, p.logons_6_mnth
FROM web_log w LEFT JOIN experiment_arms a ON a.client_id = w.client_id
LEFT JOIN client_profiles p ON p.client_id = w.client_id
"""

CLIENT_CONVERSION_SQL = f"WITH {COHORT_CTE_SQL} SELECT client_id, variation, converted FROM conv"

EXPERIMENT_COHORT_SQL = f"WITH {COHORT_CTE_SQL} SELECT * FROM cohort"

ARM_SHARES_SQL = f"""
WITH {COHORT_CTE_SQL}
SELECT variation, count(*) AS clients, count(*) / sum(count(*)) OVER () AS share
FROM cohort GROUP BY variation
"""

GENDER_BY_ARM_SQL = f"""
WITH {COHORT_CTE_SQL},
cells AS (SELECT variation, gendr, count(*) AS n FROM cohort GROUP BY ALL),
arms AS (SELECT variation, count(*) AS total FROM cohort GROUP BY variation),
genders AS (SELECT DISTINCT gendr FROM cohort)
SELECT a.variation, g.gendr, coalesce(c.n, 0) AS clients, coalesce(c.n, 0) / a.total AS share
FROM arms a CROSS JOIN genders g
LEFT JOIN cells c ON c.variation = a.variation AND c.gendr IS NOT DISTINCT FROM g.gendr
"""

COHORT_DESCRIBE_SQL = f"WITH {COHORT_CTE_SQL}" + "\nUNION ALL\n".join(
    f"SELECT variation, '{c}' AS covariate, count({c}) AS count, avg({c}) AS mean, "
    f"stddev_samp({c}) AS stddev, min({c}) AS min, quantile_cont({c}, 0.25) AS p25, "
    f"quantile_cont({c}, 0.5) AS p50, quantile_cont({c}, 0.75) AS p75, max({c}) AS max "
    f"FROM cohort GROUP BY variation"
    for c in COVARIATES
)

COVARIATE_HISTOGRAMS_SQL = f"WITH {COHORT_CTE_SQL}" + "\nUNION ALL\n".join(
    f"""SELECT * FROM (
  WITH x AS (SELECT variation, CAST({c} AS DOUBLE) AS v FROM cohort WHERE {c} IS NOT NULL),
  b AS (SELECT CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
               CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi FROM x),
  k AS (SELECT variation, e.range AS bin, count(*) AS n FROM x, b, range(30) e
        WHERE v >= lo + e.range * ((hi - lo) / 30)
          AND (e.range = 29 OR v < lo + (e.range + 1) * ((hi - lo) / 30)) GROUP BY ALL),
  s AS (SELECT variation, count(*) AS total FROM x GROUP BY variation)
  SELECT '{c}' AS covariate, s.variation, CAST(g.bin AS INTEGER) AS bin,
         lo + g.bin * (hi - lo) / 30 AS bin_lo, lo + (g.bin + 1) * (hi - lo) / 30 AS bin_hi,
         coalesce(k.n, 0) AS clients, coalesce(k.n, 0) / (s.total * (hi - lo) / 30) AS density
  FROM s CROSS JOIN (SELECT range AS bin FROM range(30)) g CROSS JOIN b
  LEFT JOIN k ON k.variation = s.variation AND k.bin = g.bin)"""
    for c in BALANCE_COVARIATES
)

CONVERSION_BY_SEGMENT_SQL = f"""
WITH {COHORT_CTE_SQL},
s AS (SELECT gendr,
             CASE WHEN clnt_age < 30 THEN 'under 30' WHEN clnt_age < 45 THEN '30-44'
                  WHEN clnt_age < 60 THEN '45-59' ELSE '60 and over' END AS age_band,
             variation, count(*) AS clients, count(*) FILTER (WHERE converted) AS converted
      FROM cohort GROUP BY ALL),
r AS (SELECT *, converted / clients AS p, 1.959963984540054 AS z FROM s)
SELECT gendr, age_band, variation, clients, converted, p AS rate,
       (p + z * z / (2 * clients) - z * sqrt(p * (1 - p) / clients + z * z / (4 * clients * clients)))
         / (1 + z * z / clients) AS ci_lower,
       (p + z * z / (2 * clients) + z * sqrt(p * (1 - p) / clients + z * z / (4 * clients * clients)))
         / (1 + z * z / clients) AS ci_upper
FROM r
"""

PROCESS_STEPS_BY_ARM_SQL = """
WITH o AS (SELECT unnest(['start', 'step_1', 'step_2', 'step_3', 'confirm']) AS process_step,
                  unnest([1, 2, 3, 4, 5]) AS step),
l AS (SELECT DISTINCT w.*, step, variation FROM web_log w JOIN o USING (process_step)
      JOIN (SELECT DISTINCT client_id, variation FROM experiment_arms) USING (client_id)
      WHERE variation IS NOT NULL),
f AS (SELECT *, lead(step) OVER (PARTITION BY client_id, visit_id, variation ORDER BY date_time, step) AS following
      FROM l),
v AS (SELECT variation, client_id, visit_id, step, min(date_time) AS first,
             count(*) FILTER (WHERE following <= step) AS setbacks FROM f GROUP BY ALL),
t AS (SELECT v.*, epoch_us(v.first) / 1e6 - epoch_us(b.first) / 1e6 AS seconds
      FROM v LEFT JOIN v b ON b.variation = v.variation AND b.client_id = v.client_id AND b.visit_id = v.visit_id
                          AND b.step = v.step - 1),
s AS (SELECT variation, step, count(*) AS visits, median(seconds) FILTER (WHERE seconds >= 0) AS median_seconds,
             sum(setbacks) AS setbacks FROM t GROUP BY ALL),
g AS (SELECT variation, process_step, step, coalesce(visits, 0) AS visits, median_seconds,
             coalesce(setbacks, 0) AS setbacks
      FROM (SELECT DISTINCT variation FROM experiment_arms WHERE variation IS NOT NULL) CROSS JOIN o
      LEFT JOIN s USING (variation, step))
SELECT variation, process_step, visits,
       visits / nullif(lag(visits) OVER (PARTITION BY variation ORDER BY step), 0) AS step_rate,
       median_seconds, setbacks
FROM g
"""
