"""Rental listings: cleaning, star schema, profiles, segments and distribution tables.

The raw export (``listings``) holds exact repeated rows, zero and extreme prices, over-long
minimum stays and review dates stored as text. :func:`clean_listings` is the single
definition of "cleaned listings" that every other job starts from.

Per-group statistics (quartiles, medians, counts) are computed once per group and
joined back to the listings; the group tables are small, so adaptive execution turns
those joins into broadcasts at run time, and its skew handling splits a hot host or
neighbourhood when the group table is large.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.columns import strict_iso_date
from tidewater.operators.distributions import histogram
from tidewater.operators.nearby import nearest_by_spot
from tidewater.operators.ordering import exact_quantiles, midranks, running_totals, surrogate_keys
from tidewater.session import cut_lineage, output_root
from tidewater.sources import read_table

LOCALITY = ["neighbourhood_group", "neighbourhood"]
NUMERIC_COLUMNS = [
    "latitude", "longitude", "price", "minimum_nights", "number_of_reviews",
    "reviews_per_month", "calculated_host_listings_count", "availability_365",
]
CORRELATION_COLUMNS = [
    "price", "minimum_nights", "number_of_reviews", "reviews_per_month",
    "calculated_host_listings_count", "availability_365",
]


def distinct_listings(raw: DataFrame) -> DataFrame:
    """Drop exact repeats. Rows equal in ``id`` are copies, so the id alone is the key."""
    return raw.dropDuplicates(["id"])


def clean_listings(raw: DataFrame, cap: int = 1000, min_reviews: int = 10,
                   max_nights: int = 365) -> DataFrame:
    """Cleaned listings: repeats dropped, review dates typed, rates filled, outliers removed.

    Keeps rows with price <> 0, minimum_nights <= ``max_nights`` and (price <= ``cap`` or
    number_of_reviews >= ``min_reviews``). Negative prices are kept. ``last_review``
    becomes a date (malformed text fails the job) and a missing ``reviews_per_month``
    becomes 0.
    """
    # Copies pass or fail together, so filtering comes first and reaches the scan.
    kept = distinct_listings(raw.where(
        (F.col("price") != 0)
        & (F.col("minimum_nights") <= max_nights)
        & ((F.col("price") <= cap) | (F.col("number_of_reviews") >= min_reviews))
    ))
    return kept.withColumn("last_review", strict_iso_date("last_review")).withColumn(
        "reviews_per_month", F.coalesce(F.col("reviews_per_month"), F.lit(0.0))
    ).select(*raw.columns)


def _raw(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "listings")


def _clean(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_listings(_raw(spark, base_dir))


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for this run's output tables (never an existing path)."""
    return f"{output_root(spark)}/tidewater/{job}/{uuid.uuid4().hex}"


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to a new ``path`` and return the written table."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


# ---------------------------------------------------------------- audits and profiles


def listings_missing_audit(raw: DataFrame) -> DataFrame:
    """For each review column with missing values: listings per review count.

    ``unexpected`` flags missing values on listings that do have reviews.
    """
    d = distinct_listings(raw)
    parts = []
    for col in ("last_review", "reviews_per_month"):
        parts.append(
            d.where(F.col(col).isNull()).groupBy("number_of_reviews").agg(
                F.count(F.lit(1)).alias("listings")
            ).select(
                F.lit(col).alias("column_name"), "number_of_reviews", "listings",
                (F.col("number_of_reviews") != 0).alias("unexpected"),
            )
        )
    return parts[0].unionByName(parts[1])


def listings_profile(raw: DataFrame) -> DataFrame:
    """Row count and, per column, its type and present and missing counts (one pass)."""
    cols = raw.columns
    agg = raw.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count(F.col(f"`{c}`")).alias(f"__nn_{i}") for i, c in enumerate(cols)],
    )
    types = {f.name: f.dataType.simpleString() for f in raw.schema.fields}
    stack = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(types[c]).alias("data_type"),
                 F.col(f"__nn_{i}").alias("non_null"), F.lit(i).alias("__pos"))
        for i, c in enumerate(cols)
    ])).alias("s")
    out = agg.select("__rows", stack).select(
        "s.column_name", "s.data_type", F.col("__rows").cast("long").alias("row_count"),
        F.col("s.non_null").cast("long").alias("non_null"),
        (F.col("__rows") - F.col("s.non_null")).cast("long").alias("null_count"),
    )
    return out


def describe_columns(df: DataFrame, cols: Sequence[str], key: str = "column_name",
                     by: Sequence[str] = ()) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max per column (and group).

    The columns are unpivoted into (column, value) rows so that one aggregation and one
    quantile pass serve them all.
    """
    by = list(by)
    long = df.select(*by, F.explode(F.array(*[
        F.struct(F.lit(c).alias("__col"), F.col(c).cast("double").alias("__v")) for c in cols
    ])).alias("s")).select(*by, F.col("s.__col").alias(key), F.col("s.__v").alias("__v"))
    long = long.where(F.col("__v").isNull() | ~F.isnan("__v"))
    moments = long.groupBy(*by, key).agg(
        F.count("__v").cast("long").alias("count"), F.avg("__v").alias("mean"),
        F.stddev_samp("__v").alias("stddev"), F.min("__v").alias("min"), F.max("__v").alias("max"),
    )
    q = exact_quantiles(long, "__v", [0.25, 0.5, 0.75], by + [key], ["p25", "p50", "p75"],
                        method="ranks")
    return moments.join(q, by + [key], "left").select(
        *by, key, "count", "mean", "stddev", "min", "p25", "p50", "p75", "max"
    )


def listings_describe(raw: DataFrame) -> DataFrame:
    """Summary statistics of the numeric columns of the cleaned listings."""
    return describe_columns(clean_listings(raw), NUMERIC_COLUMNS)


def price_quantiles(raw: DataFrame, probs: Sequence[float] = (0.99, 0.995)) -> DataFrame:
    """Upper price quantiles of the distinct raw listings, to choose the price cap."""
    names = [f"__q{i}" for i in range(len(probs))]
    q = exact_quantiles(distinct_listings(raw), "price", probs, [], names)
    return q.select(F.explode(F.array(*[
        F.struct(F.lit(float(p)).alias("prob"), F.col(n).alias("price_quantile"))
        for p, n in zip(probs, names)
    ])).alias("s")).select("s.*")


# ---------------------------------------------------------------- star schema


def locality_dimension(cleaned: DataFrame) -> DataFrame:
    """Distinct (district, neighbourhood) pairs numbered 0, 1, ... by their smallest id.

    The numbering is a running count over the pairs, split into id ranges, so it does
    not depend on storage order and never sorts all pairs in one task.
    """
    return surrogate_keys(cleaned, LOCALITY, "id", key="neigh_id")


def hosts_dimension(cleaned: DataFrame) -> DataFrame:
    """One row per (host_id, host_name) as stored, NULL name its own value, with counts."""
    return cleaned.groupBy("host_id", "host_name").agg(
        F.count(F.lit(1)).cast("long").alias("listings")
    )


def missing_hosts(cleaned: DataFrame, hosts: DataFrame) -> DataFrame:
    """Listings whose (host_id, host_name) is absent from ``hosts`` (null-safe match)."""
    h = hosts.select(F.col("host_id").alias("__hid"), F.col("host_name").alias("__hname"))
    cond = cleaned["host_id"].eqNullSafe(h["__hid"]) & cleaned["host_name"].eqNullSafe(h["__hname"])
    return cleaned.join(h, cond, "left_anti")


def star_schema(cleaned: DataFrame, neighbourhoods: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Split cleaned listings into (fact, hosts, locality).

    The fact table keeps every listing column except the host name and the two locality
    names, and gains ``neigh_id`` from the neighbourhood reference table (exact match of
    district and neighbourhood, the smallest if several, NULL when absent). Locality holds
    the reference rows in use; hosts is one row per distinct (host_id, host_name).
    """
    ref = neighbourhoods.groupBy(*LOCALITY).agg(F.min("neigh_id").alias("neigh_id"))
    fact = cleaned.join(ref, LOCALITY, "left").select(
        *[c for c in cleaned.columns if c not in ("host_name", *LOCALITY)], "neigh_id"
    )
    hosts = cleaned.select("host_id", "host_name").distinct()
    locality = ref.join(cleaned.select(*LOCALITY).distinct(), LOCALITY, "left_semi")
    return fact, hosts, locality


def star_schema_checks(cleaned: DataFrame, fact: DataFrame, hosts: DataFrame,
                       locality: DataFrame) -> dict[str, int]:
    """Orphan counts of fact keys against both dimensions and rows lost by the join back.

    A listing is lost when no row of fact x hosts x locality equals it on every column
    (NULL matching NULL). Listings whose neighbourhood isn't in the reference table are
    locality orphans; for them the two locality names are left out of the comparison.
    """
    host_orphans = fact.join(hosts.select("host_id").distinct(), "host_id", "left_anti").count()
    loc_orphans = fact.join(locality.select("neigh_id"), "neigh_id", "left_anti").count()
    rebuilt = fact.join(hosts, "host_id", "left").join(locality, "neigh_id", "left").select(
        *[F.col(c).alias(f"__r_{c}") for c in cleaned.columns]
    )
    cond = None
    for c in cleaned.columns:
        term = cleaned[c].eqNullSafe(rebuilt[f"__r_{c}"])
        if c in LOCALITY:
            term = term | rebuilt[f"__r_{c}"].isNull()
        cond = term if cond is None else cond & term
    lost = cleaned.join(rebuilt, cond, "left_anti").count()
    return {"host_orphans": host_orphans, "locality_orphans": loc_orphans, "rows_lost": lost}


# ---------------------------------------------------------------- segments


def neighbourhood_counts(cleaned: DataFrame) -> DataFrame:
    """Cleaned listings per (district, neighbourhood)."""
    return cleaned.groupBy(*LOCALITY).agg(F.count(F.lit(1)).alias("neighbourhood_listings"))


def frequent_neighbourhoods(cleaned: DataFrame, more_than: int = 1000) -> DataFrame:
    """Neighbourhoods with more than ``more_than`` listings, largest first."""
    return neighbourhood_counts(cleaned).where(F.col("neighbourhood_listings") > more_than).select(
        *LOCALITY, F.col("neighbourhood_listings").cast("long").alias("listings")
    ).orderBy(F.desc("listings"), *LOCALITY)


def neighbourhood_price_extremes(cleaned: DataFrame, n: int = 5) -> DataFrame:
    """Per district, the ``n`` cheapest and ``n`` dearest neighbourhoods by median price."""
    med = exact_quantiles(cleaned, "price", [0.5], LOCALITY, ["median_price"])
    asc = Window.partitionBy("neighbourhood_group").orderBy(F.asc("median_price"), F.asc("neighbourhood"))
    desc = Window.partitionBy("neighbourhood_group").orderBy(F.desc("median_price"), F.asc("neighbourhood"))
    ranked = med.select(*LOCALITY, "median_price",
                        F.row_number().over(asc).alias("__a"), F.row_number().over(desc).alias("__d"))
    cheap = ranked.where(F.col("__a") <= n).select(
        "neighbourhood_group", F.lit("cheapest").alias("side"), F.col("__a").cast("int").alias("position"),
        "neighbourhood", "median_price")
    dear = ranked.where(F.col("__d") <= n).select(
        "neighbourhood_group", F.lit("dearest").alias("side"), F.col("__d").cast("int").alias("position"),
        "neighbourhood", "median_price")
    return cheap.unionByName(dear)


def price_quartile_table(cleaned: DataFrame) -> DataFrame:
    """First and third price quartiles of every neighbourhood."""
    return exact_quantiles(cleaned, "price", [0.25, 0.75], LOCALITY, ["q1", "q3"])


def price_tiers(cleaned: DataFrame) -> DataFrame:
    """Tier of each listing against its neighbourhood's quartiles (strict bounds)."""
    q = price_quartile_table(cleaned)
    j = cleaned.select("id", *LOCALITY, "price", "number_of_reviews").join(q, LOCALITY, "left")
    p, q1, q3 = F.col("price"), F.col("q1"), F.col("q3")
    tier = (F.when(p < q1, "low").when(p < q3, "medium").when(p < q3 + 1.5 * (q3 - q1), "high")
            .when(p.isNull() | q1.isNull() | q3.isNull(), "error").otherwise("premium"))
    return j.select("id", *LOCALITY, "price", "number_of_reviews", "q1", "q3", tier.alias("price_type"))


def tier_summary(cleaned: DataFrame) -> DataFrame:
    """Median reviews and listing count per price tier."""
    tiers = price_tiers(cleaned)
    med = exact_quantiles(tiers, "number_of_reviews", [0.5], ["price_type"], ["median_reviews"])
    counts = tiers.groupBy("price_type").agg(F.count(F.lit(1)).cast("long").alias("listings"))
    return med.join(counts, "price_type", "right").select("price_type", "median_reviews", "listings")


def density_segments(cleaned: DataFrame, log_cut: float = 7.0) -> DataFrame:
    """High density when ln(listings of the neighbourhood) > ``log_cut``, else low."""
    counts = neighbourhood_counts(cleaned)
    j = cleaned.select("id", *LOCALITY, "price").join(counts, LOCALITY)
    return j.select(
        "id", *LOCALITY, "price", F.col("neighbourhood_listings").cast("long"),
        F.when(F.ln(F.col("neighbourhood_listings")) > log_cut, "high").otherwise("low").alias("density"),
    )


def host_size_segments(cleaned: DataFrame, medium_from: int = 10, big_above: int = 50) -> DataFrame:
    """Host size by the host's count of cleaned listings: small, medium, big or unknown."""
    counts = cleaned.where(F.col("host_id").isNotNull()).groupBy("host_id").agg(
        F.count(F.lit(1)).alias("host_listings"))
    j = cleaned.select("id", "host_id", "price").join(counts, "host_id", "left")
    n = F.col("host_listings")
    size = (F.when(F.col("host_id").isNull(), "unknown").when(n < medium_from, "small")
            .when(n <= big_above, "medium").otherwise("big"))
    return j.select("id", "host_id", "price", n.cast("long").alias("host_listings"), size.alias("host_size"))


def rolling_reviews_by_price(cleaned: DataFrame, window: int = 100, min_reviews: int = 200) -> DataFrame:
    """Trailing mean of review counts over ``window`` rows sorted by (price, id).

    Prefix sums give the window mean as (S_i - S_{i-window}) / window; S_{i-window} is
    fetched by an equi-join on the row number, so no window spans partitions.
    """
    busy = cleaned.where(F.col("number_of_reviews") > min_reviews).select(
        "id", "price", "number_of_reviews")
    pref = cut_lineage(running_totals(busy, ["price", "id"], {"__s": F.col("number_of_reviews")},
                                      row_number="row_no"))
    prev = pref.select((F.col("row_no") + window).alias("row_no"), F.col("__s").alias("__sp"))
    j = pref.join(prev, "row_no", "left")
    roll = F.when(F.col("row_no") >= window,
                  (F.col("__s") - F.coalesce(F.col("__sp"), F.lit(0))) / float(window))
    return j.select(F.col("row_no").cast("long"), "id", "price", "number_of_reviews",
                    roll.cast("double").alias("rolling_reviews"))


def price_zscores(cleaned: DataFrame) -> DataFrame:
    """Standardised price and log price within each district (sample deviation)."""
    lp = F.when(F.col("price") > 0, F.ln(F.col("price")))
    stats = cleaned.groupBy("neighbourhood_group").agg(
        F.avg("price").alias("__m"), F.stddev_samp("price").alias("__s"),
        F.avg(lp).alias("__lm"), F.stddev_samp(lp).alias("__ls"),
    )
    j = cleaned.select("id", "neighbourhood_group", "price").join(stats, "neighbourhood_group")
    z = F.when(F.col("__s") > 0, (F.col("price") - F.col("__m")) / F.col("__s"))
    lz = F.when((F.col("__ls") > 0) & (F.col("price") > 0),
                (F.ln(F.col("price")) - F.col("__lm")) / F.col("__ls"))
    return j.select("id", "neighbourhood_group", "price", z.alias("price_z"), lz.alias("log_price_z"))


def price_midranks(cleaned: DataFrame) -> DataFrame:
    """Average rank of each listing's price overall and within its district."""
    base = cleaned.select("id", "neighbourhood_group", "price")
    within = midranks(base, "price", ["neighbourhood_group"], rank="group_rank")
    overall = midranks(within, "price", rank="price_rank", weight="t").drop("t")
    return base.join(overall, "price", "left").join(
        within.drop("t"), ["neighbourhood_group", "price"], "left").select(
        "id", "neighbourhood_group", "price", "price_rank", "group_rank")


# ---------------------------------------------------------------- correlation


def comparable_prices(cleaned: DataFrame, k: int = 20) -> DataFrame:
    """Each listing's price against the median of the ``k`` nearest others of its room type.

    Distances count in whole metres, ties go to the smaller id, and listings at the same spot
    are comparable too. A listing without any comparable has NULL for all but their count.
    """
    spot = ["room_type", "latitude", "longitude"]
    near = nearest_by_spot(cleaned.select("id", *spot, "price"), "room_type", k + 1)
    others = F.slice(F.filter("near", lambda x: x["id"] != F.col("id")), 1, k)
    found = cleaned.select("id", "price", *spot).join(near, spot).withColumn("__near", others)
    n = F.size("__near")
    ordered = F.array_sort(F.transform("__near", lambda x: x["price"]))
    middle = (F.get("__prices", F.floor((n - 1) / 2).cast("int")) + F.get("__prices", F.floor(n / 2).cast("int"))) / 2
    return found.withColumn("__prices", ordered).withColumn("median_price", F.when(n > 0, middle)).select(
        "id", "room_type", "price", n.alias("comparables"),
        F.when(n > 0, F.element_at("__near", -1)["metres"]).alias("radius_m"), "median_price",
        F.when(F.col("median_price") != 0, F.col("price") / F.col("median_price")).alias("price_ratio"))


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson r for every ordered pair, over rows where both values are present.

    One aggregation of co-moment sums for all pairs; NULL for a constant column or
    fewer than two complete rows.
    """
    cols = list(cols)
    aggs = []
    pairs = []
    for i, a in enumerate(cols):
        for b in cols[i:]:
            k = len(pairs)
            pairs.append((a, b))
            x, y = F.col(f"`{a}`").cast("double"), F.col(f"`{b}`").cast("double")
            both = x.isNotNull() & y.isNotNull()
            aggs += [F.regr_sxy(y, x).alias(f"__sxy{k}"), F.regr_sxx(y, x).alias(f"__sxx{k}"),
                     F.regr_syy(y, x).alias(f"__syy{k}"), F.regr_count(y, x).alias(f"__n{k}"),
                     (F.min(F.when(both, x)) < F.max(F.when(both, x))).alias(f"__vx{k}"),
                     (F.min(F.when(both, y)) < F.max(F.when(both, y))).alias(f"__vy{k}")]
    sums = df.agg(*aggs)
    structs = []
    for k, (a, b) in enumerate(pairs):
        r = F.when((F.col(f"__n{k}") >= 2) & F.col(f"__vx{k}") & F.col(f"__vy{k}")
                   & (F.col(f"__sxx{k}") > 0) & (F.col(f"__syy{k}") > 0),
                   F.col(f"__sxy{k}") / F.sqrt(F.col(f"__sxx{k}") * F.col(f"__syy{k}")))
        r = F.when(r.isNotNull(), F.least(F.lit(1.0), F.greatest(F.lit(-1.0), r)))
        structs.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), r.alias("r")))
        if a != b:
            structs.append(F.struct(F.lit(b).alias("col_a"), F.lit(a).alias("col_b"), r.alias("r")))
    return sums.select(F.explode(F.array(*structs)).alias("s")).select("s.*")


def listings_correlation(cleaned: DataFrame) -> DataFrame:
    """Pearson correlations between price, stay, review and availability measures."""
    return correlation_matrix(cleaned, CORRELATION_COLUMNS)


def one_hot(df: DataFrame, col: str, levels: Sequence[str], drop_first: bool = True) -> tuple[DataFrame, list[str]]:
    """0/1 indicator columns ``<col>_<level>``; the first sorted level is dropped."""
    levels = sorted(levels)
    if drop_first:
        levels = levels[1:]
    names = [f"{col}_{lv}" for lv in levels]
    out = df.select("*", *[F.when(F.col(col) == lv, 1).otherwise(0).alias(n)
                           for lv, n in zip(levels, names)])
    return out, names


def encoded_correlation(cleaned: DataFrame) -> DataFrame:
    """Correlations of the numeric measures together with room-type indicators.

    The room-type levels are a small categorical domain, read once to name the
    indicator columns.
    """
    levels = [r[0] for r in cleaned.select("room_type").where(F.col("room_type").isNotNull())
              .distinct().collect()]
    enc, names = one_hot(cleaned, "room_type", levels)
    return correlation_matrix(enc, CORRELATION_COLUMNS + names)


# ---------------------------------------------------------------- distribution tables


def room_type_distribution(cleaned: DataFrame) -> DataFrame:
    """Counts and within-district shares of each room type."""
    c = cleaned.groupBy("neighbourhood_group", "room_type").agg(
        F.count(F.lit(1)).cast("long").alias("listings"))
    w = Window.partitionBy("neighbourhood_group")
    return c.select("neighbourhood_group", "room_type", "listings",
                    (F.col("listings") / F.sum("listings").over(w)).alias("share"))


def neighbourhood_size_histogram(cleaned: DataFrame, bins: int = 10) -> DataFrame:
    """Histogram of ln(listings per neighbourhood) over 10 equal-width bins."""
    sizes = neighbourhood_counts(cleaned)
    return histogram(sizes, F.ln(F.col("neighbourhood_listings")), bins=bins, name="neighbourhoods")


def price_histogram(cleaned: DataFrame, bins: int = 10, log: bool = False,
                    lo: float | None = None, hi: float | None = None) -> DataFrame:
    """Equal-width histogram of price, or of ln(price) over positive prices."""
    if log:
        x = cleaned.where(F.col("price") > 0).select(F.ln(F.col("price")).alias("__x"))
    else:
        x = cleaned.select(F.col("price").cast("double").alias("__x"))
    return histogram(x, "__x", bins=bins, lo=lo, hi=hi, name="listings")


# ---------------------------------------------------------------- jobs over a table folder


def clean_listings_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the cleaned listings table to a new run folder and return it."""
    return write_table(_clean(spark, base_dir), f"{run_folder(spark, 'clean_listings')}/listings")


def listings_missing_audit_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run :func:`listings_missing_audit` on the tables under ``base_dir``."""
    return listings_missing_audit(_raw(spark, base_dir))


def listings_star_schema_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write fact, hosts and locality tables; fail if joining them back loses rows."""
    cleaned = _clean(spark, base_dir)
    fact, hosts, locality = star_schema(cleaned, read_table(spark, base_dir, "neighbourhoods"))
    folder = run_folder(spark, "listings_star_schema")
    fact_w = write_table(fact, f"{folder}/fact")
    hosts_w = write_table(hosts, f"{folder}/hosts")
    loc_w = write_table(locality, f"{folder}/locality")
    report = star_schema_checks(cleaned, fact_w, hosts_w, loc_w)
    write_table(spark.createDataFrame([report]), f"{folder}/checks")
    if report["rows_lost"]:
        raise RuntimeError(f"star schema join back lost {report['rows_lost']} listings")
    return fact_w


def listings_profile_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run :func:`listings_profile` on the tables under ``base_dir``."""
    return listings_profile(_raw(spark, base_dir))


def listings_describe_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run :func:`listings_describe` on the tables under ``base_dir``."""
    return listings_describe(_raw(spark, base_dir))


def price_quantiles_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run :func:`price_quantiles` on the tables under ``base_dir``."""
    return price_quantiles(_raw(spark, base_dir))


def frequent_neighbourhoods_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run :func:`frequent_neighbourhoods` on the tables under ``base_dir``."""
    return frequent_neighbourhoods(_clean(spark, base_dir))


def neighbourhood_price_extremes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run :func:`neighbourhood_price_extremes` on the tables under ``base_dir``."""
    return neighbourhood_price_extremes(_clean(spark, base_dir))


def price_tiers_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run :func:`price_tiers` on the tables under ``base_dir``."""
    return price_tiers(_clean(spark, base_dir))


def tier_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run :func:`tier_summary` on the tables under ``base_dir``."""
    return tier_summary(_clean(spark, base_dir))


def density_segments_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run :func:`density_segments` on the tables under ``base_dir``."""
    return density_segments(_clean(spark, base_dir))


def host_size_segments_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run :func:`host_size_segments` on the tables under ``base_dir``."""
    return host_size_segments(_clean(spark, base_dir))


def rolling_reviews_by_price_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run :func:`rolling_reviews_by_price` on the tables under ``base_dir``."""
    return rolling_reviews_by_price(_clean(spark, base_dir))


def price_zscores_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run :func:`price_zscores` on the tables under ``base_dir``."""
    return price_zscores(_clean(spark, base_dir))


def price_midranks_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run :func:`price_midranks` on the tables under ``base_dir``."""
    return price_midranks(_clean(spark, base_dir))


def comparable_prices_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Price of each listing against the nearest listings of its room type."""
    return comparable_prices(_clean(spark, base_dir))


def listings_correlation_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run :func:`listings_correlation` on the tables under ``base_dir``."""
    return listings_correlation(_clean(spark, base_dir))


def encoded_correlation_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run :func:`encoded_correlation` on the tables under ``base_dir``."""
    return encoded_correlation(_clean(spark, base_dir))


def room_type_distribution_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run :func:`room_type_distribution` on the tables under ``base_dir``."""
    return room_type_distribution(_clean(spark, base_dir))


def neighbourhood_size_histogram_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run :func:`neighbourhood_size_histogram` on the tables under ``base_dir``."""
    return neighbourhood_size_histogram(_clean(spark, base_dir))


def price_quartile_table_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run :func:`price_quartile_table` on the tables under ``base_dir``."""
    return price_quartile_table(_clean(spark, base_dir))


def price_histogram_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run :func:`price_histogram` on the tables under ``base_dir``."""
    return price_histogram(_clean(spark, base_dir))


def locality_dimension_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the locality table to a new run folder and return it."""
    dim = locality_dimension(_clean(spark, base_dir))
    return write_table(dim, f"{run_folder(spark, 'locality_dimension')}/locality")


def hosts_dimension_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the hosts table and the ids of cleaned listings whose host it lacks; return the former."""
    cleaned = _clean(spark, base_dir)
    folder = run_folder(spark, "hosts_dimension")
    hosts = write_table(hosts_dimension(cleaned), f"{folder}/hosts")
    missing = write_table(missing_hosts(cleaned, hosts).select("id", "host_id", "host_name"), f"{folder}/missing_hosts")
    if not missing.isEmpty():
        raise RuntimeError(f"cleaned listings without a row in the hosts table: {folder}/missing_hosts")
    return hosts


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Plain SQL statements of the same results over the raw tables, used by the tests.

CLEANED_CTE_SQL = """
cleaned AS (
  SELECT id, name, host_id, host_name, neighbourhood_group, neighbourhood, latitude,
         longitude, room_type, price, minimum_nights, number_of_reviews,
         CAST(strptime(last_review, '%Y-%m-%d') AS DATE) AS last_review,
         coalesce(reviews_per_month, 0.0) AS reviews_per_month,
         calculated_host_listings_count, availability_365
  FROM (SELECT DISTINCT * FROM listings)
  WHERE price <> 0 AND minimum_nights <= 365 AND (price <= 1000 OR number_of_reviews >= 10))
"""

CLEAN_LISTINGS_SQL = f"WITH {CLEANED_CTE_SQL} SELECT * FROM cleaned"

LISTINGS_MISSING_AUDIT_SQL = """
WITH d AS (SELECT DISTINCT * FROM listings)
SELECT 'last_review' AS column_name, number_of_reviews, count(*) AS listings,
       number_of_reviews <> 0 AS unexpected
FROM d WHERE last_review IS NULL GROUP BY number_of_reviews
UNION ALL
SELECT 'reviews_per_month', number_of_reviews, count(*), number_of_reviews <> 0
FROM d WHERE reviews_per_month IS NULL GROUP BY number_of_reviews
"""

_PROFILE_TYPES = {
    "id": "bigint", "name": "string", "host_id": "bigint", "host_name": "string",
    "neighbourhood_group": "string", "neighbourhood": "string", "latitude": "double",
    "longitude": "double", "room_type": "string", "price": "bigint",
    "minimum_nights": "bigint", "number_of_reviews": "bigint", "last_review": "string",
    "reviews_per_month": "double", "calculated_host_listings_count": "bigint",
    "availability_365": "bigint",
}

LISTINGS_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, '{t}' AS data_type, count(*) AS row_count, "
    f"count({c}) AS non_null, count(*) - count({c}) AS null_count FROM listings"
    for c, t in _PROFILE_TYPES.items()
)

LISTINGS_DESCRIBE_SQL = f"WITH {CLEANED_CTE_SQL}" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean, "
    f"stddev_samp({c}) AS stddev, CAST(min({c}) AS DOUBLE) AS min, "
    f"quantile_cont({c}, 0.25) AS p25, quantile_cont({c}, 0.5) AS p50, "
    f"quantile_cont({c}, 0.75) AS p75, CAST(max({c}) AS DOUBLE) AS max FROM cleaned"
    for c in NUMERIC_COLUMNS
)

PRICE_QUANTILES_SQL = """
WITH d AS (SELECT DISTINCT * FROM listings)
SELECT 0.99 AS prob, quantile_cont(price, 0.99) AS price_quantile FROM d
UNION ALL
SELECT 0.995, quantile_cont(price, 0.995) FROM d
"""

FREQUENT_NEIGHBOURHOODS_SQL = f"""
WITH {CLEANED_CTE_SQL}
SELECT neighbourhood_group, neighbourhood, count(*) AS listings FROM cleaned
GROUP BY ALL HAVING count(*) > 1000 ORDER BY listings DESC
"""

NEIGHBOURHOOD_PRICE_EXTREMES_SQL = f"""
WITH {CLEANED_CTE_SQL},
m AS (SELECT neighbourhood_group, neighbourhood, median(price) AS median_price
      FROM cleaned GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY neighbourhood_group
                                   ORDER BY median_price, neighbourhood) AS a,
                row_number() OVER (PARTITION BY neighbourhood_group
                                   ORDER BY median_price DESC, neighbourhood) AS d
      FROM m)
SELECT neighbourhood_group, 'cheapest' AS side, CAST(a AS INTEGER) AS position,
       neighbourhood, median_price FROM r WHERE a <= 5
UNION ALL
SELECT neighbourhood_group, 'dearest', CAST(d AS INTEGER), neighbourhood, median_price
FROM r WHERE d <= 5
"""

PRICE_QUARTILE_TABLE_SQL = f"""
WITH {CLEANED_CTE_SQL}
SELECT neighbourhood_group, neighbourhood, quantile_cont(price, 0.25) AS q1,
       quantile_cont(price, 0.75) AS q3
FROM cleaned GROUP BY ALL
"""

PRICE_TIERS_SQL = f"""
WITH {CLEANED_CTE_SQL},
q AS (SELECT neighbourhood_group, neighbourhood, quantile_cont(price, 0.25) AS q1,
             quantile_cont(price, 0.75) AS q3 FROM cleaned GROUP BY ALL)
SELECT c.id, c.neighbourhood_group, c.neighbourhood, c.price, c.number_of_reviews, q.q1, q.q3,
       CASE WHEN c.price < q.q1 THEN 'low' WHEN c.price < q.q3 THEN 'medium'
            WHEN c.price < q.q3 + 1.5 * (q.q3 - q.q1) THEN 'high'
            WHEN c.price IS NULL OR q.q1 IS NULL OR q.q3 IS NULL THEN 'error'
            ELSE 'premium' END AS price_type
FROM cleaned c JOIN q USING (neighbourhood_group, neighbourhood)
"""

TIER_SUMMARY_SQL = f"""
WITH t AS ({PRICE_TIERS_SQL})
SELECT price_type, median(number_of_reviews) AS median_reviews, count(*) AS listings
FROM t GROUP BY price_type
"""

DENSITY_SEGMENTS_SQL = f"""
WITH {CLEANED_CTE_SQL},
n AS (SELECT neighbourhood_group, neighbourhood, count(*) AS neighbourhood_listings
      FROM cleaned GROUP BY ALL)
SELECT c.id, c.neighbourhood_group, c.neighbourhood, c.price, n.neighbourhood_listings,
       CASE WHEN ln(n.neighbourhood_listings) > 7 THEN 'high' ELSE 'low' END AS density
FROM cleaned c JOIN n USING (neighbourhood_group, neighbourhood)
"""

HOST_SIZE_SEGMENTS_SQL = f"""
WITH {CLEANED_CTE_SQL},
h AS (SELECT host_id, count(*) AS host_listings FROM cleaned GROUP BY host_id)
SELECT c.id, c.host_id, c.price, h.host_listings,
       CASE WHEN c.host_id IS NULL THEN 'unknown' WHEN h.host_listings < 10 THEN 'small'
            WHEN h.host_listings <= 50 THEN 'medium' ELSE 'big' END AS host_size
FROM cleaned c LEFT JOIN h USING (host_id)
"""

ROLLING_REVIEWS_BY_PRICE_SQL = f"""
WITH {CLEANED_CTE_SQL},
b AS (SELECT id, price, number_of_reviews,
             row_number() OVER (ORDER BY price, id) AS row_no,
             avg(number_of_reviews) OVER (ORDER BY price, id
                                          ROWS BETWEEN 99 PRECEDING AND CURRENT ROW) AS r
      FROM cleaned WHERE number_of_reviews > 200)
SELECT row_no, id, price, number_of_reviews,
       CASE WHEN row_no >= 100 THEN r END AS rolling_reviews
FROM b
"""

PRICE_ZSCORES_SQL = f"""
WITH {CLEANED_CTE_SQL},
s AS (SELECT neighbourhood_group, avg(price) AS m, stddev_samp(price) AS sd,
             avg(CASE WHEN price > 0 THEN ln(price) END) AS lm,
             stddev_samp(CASE WHEN price > 0 THEN ln(price) END) AS lsd
      FROM cleaned GROUP BY neighbourhood_group)
SELECT c.id, c.neighbourhood_group, c.price,
       CASE WHEN s.sd > 0 THEN (c.price - s.m) / s.sd END AS price_z,
       CASE WHEN s.lsd > 0 AND c.price > 0 THEN (ln(c.price) - s.lm) / s.lsd END AS log_price_z
FROM cleaned c JOIN s USING (neighbourhood_group)
"""

PRICE_MIDRANKS_SQL = f"""
WITH {CLEANED_CTE_SQL}
SELECT id, neighbourhood_group, price,
       rank() OVER (ORDER BY price) + (count(*) OVER (PARTITION BY price) - 1) / 2.0
         AS price_rank,
       rank() OVER (PARTITION BY neighbourhood_group ORDER BY price)
         + (count(*) OVER (PARTITION BY neighbourhood_group, price) - 1) / 2.0 AS group_rank
FROM cleaned
"""

LISTINGS_CORRELATION_SQL = f"WITH {CLEANED_CTE_SQL}" + "\nUNION ALL\n".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, "
    f"CASE WHEN regr_sxx({b}, {a}) > 0 AND regr_syy({b}, {a}) > 0 "
    f"THEN regr_sxy({b}, {a}) / sqrt(regr_sxx({b}, {a}) * regr_syy({b}, {a})) END AS r "
    f"FROM cleaned"
    for a in CORRELATION_COLUMNS for b in CORRELATION_COLUMNS
)

ROOM_TYPE_DISTRIBUTION_SQL = f"""
WITH {CLEANED_CTE_SQL},
c AS (SELECT neighbourhood_group, room_type, count(*) AS listings FROM cleaned GROUP BY ALL)
SELECT *, listings / sum(listings) OVER (PARTITION BY neighbourhood_group) AS share FROM c
"""

NEIGHBOURHOOD_SIZE_HISTOGRAM_SQL = f"""
WITH {CLEANED_CTE_SQL},
x AS (SELECT ln(count(*)) AS x FROM cleaned GROUP BY neighbourhood_group, neighbourhood),
b AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM x),
k AS (SELECT e.range AS bin, count(*) AS n FROM x, b, range(10) e
        WHERE x >= lo + e.range * ((hi - lo) / 10)
          AND (e.range = 9 OR x < lo + (e.range + 1) * ((hi - lo) / 10)) GROUP BY ALL)
SELECT CAST(g.bin AS INTEGER) AS bin, lo + g.bin * (hi - lo) / 10 AS bin_lo,
       lo + (g.bin + 1) * (hi - lo) / 10 AS bin_hi, coalesce(k.n, 0) AS neighbourhoods
FROM (SELECT range AS bin FROM range(10)) g CROSS JOIN b LEFT JOIN k ON k.bin = g.bin
"""

PRICE_HISTOGRAM_SQL = f"""
WITH {CLEANED_CTE_SQL},
b AS (SELECT CAST(min(price) AS DOUBLE) AS lo, CAST(max(price) AS DOUBLE) AS hi FROM cleaned),
k AS (SELECT e.range AS bin, count(*) AS n FROM cleaned, b, range(10) e
        WHERE price >= lo + e.range * ((hi - lo) / 10)
          AND (e.range = 9 OR price < lo + (e.range + 1) * ((hi - lo) / 10)) GROUP BY ALL)
SELECT CAST(g.bin AS INTEGER) AS bin, lo + g.bin * (hi - lo) / 10 AS bin_lo,
       lo + (g.bin + 1) * (hi - lo) / 10 AS bin_hi, coalesce(k.n, 0) AS listings
FROM (SELECT range AS bin FROM range(10)) g CROSS JOIN b LEFT JOIN k ON k.bin = g.bin
"""

LOCALITY_DIMENSION_SQL = f"""
WITH {CLEANED_CTE_SQL},
p AS (SELECT neighbourhood_group, neighbourhood, min(id) AS f FROM cleaned GROUP BY ALL)
SELECT row_number() OVER (ORDER BY f) - 1 AS neigh_id, neighbourhood_group, neighbourhood FROM p
"""

HOSTS_DIMENSION_SQL = f"""
WITH {CLEANED_CTE_SQL}
SELECT host_id, host_name, count(*) AS listings FROM cleaned GROUP BY ALL
"""

LISTINGS_STAR_SCHEMA_SQL = f"""
WITH {CLEANED_CTE_SQL}
SELECT c.id, c.name, c.host_id, c.latitude, c.longitude, c.room_type, c.price,
       c.minimum_nights, c.number_of_reviews, c.last_review, c.reviews_per_month,
       c.calculated_host_listings_count, c.availability_365, n.neigh_id
FROM cleaned c LEFT JOIN (SELECT neighbourhood_group, neighbourhood, min(neigh_id) AS neigh_id
                           FROM neighbourhoods GROUP BY ALL) n
  ON n.neighbourhood_group = c.neighbourhood_group AND n.neighbourhood = c.neighbourhood
"""

COMPARABLE_PRICES_SQL = f"""
WITH {CLEANED_CTE_SQL},
d AS (SELECT a.id, a.room_type, a.price, b.id AS other, b.price AS other_price,
             CAST(floor(0.5 + 2 * 6371000 * asin(least(1, sqrt(
               power(sin(radians(b.latitude - a.latitude) / 2), 2)
               + cos(radians(a.latitude)) * cos(radians(b.latitude))
                 * power(sin(radians(b.longitude - a.longitude) / 2), 2))))) AS BIGINT) AS metres
      FROM cleaned a LEFT JOIN cleaned b ON a.room_type = b.room_type AND a.id <> b.id),
r AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY metres, other) AS place FROM d),
s AS (SELECT id, room_type, price, CAST(count(other) AS INTEGER) AS comparables, max(metres) AS radius_m,
             median(other_price) AS median_price
      FROM r WHERE place <= 20 GROUP BY id, room_type, price)
SELECT *, price / nullif(median_price, 0) AS price_ratio FROM s
"""
