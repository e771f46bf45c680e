"""Nearest-neighbour classification of feature points.

``feature_points`` holds labelled points (training data) and points with a NULL label
(to be classified). A point is valid when its feature array holds 20 non-null numbers;
invalid points are reported and left out.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.columns import md5_bucket
from tidewater.operators import neighbors as N
from tidewater.operators.ordering import running_totals
from tidewater.plans.listings import write_table
from tidewater.session import output_root
from tidewater.sources import read_table

DIMENSIONS = 20


def split_points(points: DataFrame, dims: int = DIMENSIONS) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(training points, query points, invalid points)."""
    ok = N.valid_points(points, dims)
    valid = points.where(ok)
    train = valid.where(F.col("label").isNotNull()).select("point_id", "features", "label")
    queries = valid.where(F.col("label").isNull()).select("point_id", "features", "density_group")
    invalid = points.where(~ok | ok.isNull()).select(
        "point_id", F.when(F.col("features").isNull(), "missing features")
        .when(F.size("features") != dims, F.concat(F.lit("expected "), F.lit(dims), F.lit(" values, found "),
                                                    F.size("features").cast("string")))
        .otherwise("missing values").alias("reason"))
    return train, queries, invalid


def holdout_split(labelled: DataFrame, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Test or train role for each labelled point: the first ceil(test_size * n) by hash.

    The hash depends only on (seed, point_id), and the cut is a distributed running count
    over the hash order, so the split does not depend on partitioning.
    """
    keyed = labelled.select("point_id", md5_bucket(seed, "point_id").alias("__h"))
    numbered = running_totals(keyed, ["__h", "point_id"], {}, row_number="__rn")
    n = numbered.agg(F.count(F.lit(1))).scalar()
    cut = F.ceil(F.lit(float(test_size)) * n)
    return numbered.select("point_id", F.when(F.col("__rn") <= cut, "test").otherwise("train").alias("role"))


def classification_report(pred: DataFrame, truth: str = "label", predicted: str = "prediction",
                          by: list[str] | None = None) -> DataFrame:
    """Per class and macro precision, recall and F1, support, and accuracy per ``by`` key.

    Classes are the labels present among the true or predicted values of the key.
    """
    by = list(by or [])
    keys = by or ["__all"]
    p = pred if by else pred.withColumn("__all", F.lit(0))
    tp = p.groupBy(*keys, F.col(truth).alias("class")).agg(
        F.count(F.lit(1)).alias("support"),
        F.sum(F.when(F.col(truth) == F.col(predicted), 1).otherwise(0)).alias("__tp"))
    pc = p.groupBy(*keys, F.col(predicted).alias("class")).agg(F.count(F.lit(1)).alias("__pred"))
    per = tp.join(pc, keys + ["class"], "full").select(
        *keys, "class", F.coalesce("support", F.lit(0)).alias("support"),
        F.coalesce("__tp", F.lit(0)).alias("__tp"), F.coalesce("__pred", F.lit(0)).alias("__pred"))
    prec = F.when(F.col("__pred") > 0, F.col("__tp") / F.col("__pred"))
    rec = F.when(F.col("support") > 0, F.col("__tp") / F.col("support"))
    per = per.select(*keys, "class", F.col("support").cast("long"), prec.alias("precision"), rec.alias("recall"))
    f1 = F.when((F.col("precision") + F.col("recall")) > 0,
                2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall")))
    per = per.withColumn("f1", f1)
    acc = p.groupBy(*keys).agg(
        F.avg(F.when(F.col(truth) == F.col(predicted), 1.0).otherwise(0.0)).alias("accuracy"),
        F.count(F.lit(1)).cast("long").alias("test_points"))
    macro = per.groupBy(*keys).agg(
        F.lit("macro").alias("class"), F.sum("support").cast("long").alias("support"),
        F.avg("precision").alias("precision"), F.avg("recall").alias("recall"), F.avg("f1").alias("f1"))
    out = per.unionByName(macro).join(acc, keys)
    return out.drop("__all") if not by else out


def tune_adaptive_knn(labelled: DataFrame, base_ks: Sequence[int] = (1, 3, 5, 7), max_ks: Sequence[int] = (10, 20),
                      folds: int = 5, seed: int = 42) -> DataFrame:
    """Cross-validated accuracy of the adaptive classifier for each pair of settings, best first.

    One neighbour search serves all folds and settings: a point skips those of its own fold, and
    every setting votes over the first of the same neighbours.
    """
    dealt = labelled.withColumn("fold", (md5_bucket(seed, "point_id") % folds).cast("int"))
    near = N.knn_join(dealt, dealt, max(max_ks), apart="fold")
    by = ["base_k", "max_k"]
    settings = F.explode(F.array(*[
        F.struct(F.lit(b).alias("base_k"), F.lit(m).alias("max_k")) for b in base_ks for m in max_ks]))
    tried = near.withColumn("s", settings).select("*", "s.*").drop("s").where("rank <= max_k")
    ks = N.local_density(tried, F.col("base_k"), F.col("max_k"), by)
    votes = N.weighted_vote(near, ks, by=by)
    truth = labelled.select(F.col("point_id").alias("query_id"), "label")
    scores = votes.join(truth, "query_id").groupBy(*by).agg(
        F.count(F.lit(1)).alias("points"), F.count_if(F.col("prediction") == F.col("label")).alias("correct"))
    rated = scores.withColumn("accuracy", F.col("correct") / F.col("points"))
    # One row per setting, so a single ordered window is enough.
    order = Window.orderBy(F.desc("accuracy"), *by)
    return rated.select(*by, "points", "correct", "accuracy", F.row_number().over(order).alias("rank"))


# ---------------------------------------------------------------- jobs over a table folder


def _points(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "feature_points")


def knn_join_job(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """Read the tables under ``base_dir`` and run the knn join job."""
    train, queries, _ = split_points(_points(spark, base_dir))
    return N.knn_join(train, queries, k)


def approx_knn_join_job(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """Read the tables under ``base_dir`` and run the approx knn join job."""
    train, queries, _ = split_points(_points(spark, base_dir))
    return N.knn_join(train, queries, k, exact=False)


def local_density_k_job(spark: SparkSession, base_dir: str, base_k: int = 3, max_k: int = 20) -> DataFrame:
    """Read the tables under ``base_dir`` and run the local density k job."""
    train, queries, _ = split_points(_points(spark, base_dir))
    return N.local_density(N.knn_join(train, queries, max_k), base_k, max_k)


def adaptive_knn_predict_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write predictions and the invalid-point report to a new run folder; return predictions."""
    train, queries, invalid = split_points(_points(spark, base_dir))
    folder = f"{output_root(spark)}/tidewater/adaptive_knn_predict/{uuid.uuid4().hex}"
    write_table(invalid, f"{folder}/invalid_points")
    return write_table(N.adaptive_knn(train, queries), f"{folder}/predictions")


def fixed_knn_predict_job(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """Read the tables under ``base_dir`` and run the fixed knn predict job."""
    train, queries, _ = split_points(_points(spark, base_dir))
    return N.fixed_knn(train, queries, k)


def holdout_split_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run :func:`holdout_split` on the tables under ``base_dir``."""
    train, _, _ = split_points(_points(spark, base_dir))
    return holdout_split(train)


def _holdout_predictions(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    points = _points(spark, base_dir)
    labelled, _, _ = split_points(points)
    roles = holdout_split(labelled)
    part_train = labelled.join(roles.where(F.col("role") == "train"), "point_id", "left_semi")
    test = labelled.join(roles.where(F.col("role") == "test"), "point_id", "left_semi").join(
        points.select("point_id", "density_group"), "point_id")
    return part_train, test


def tune_adaptive_knn_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five-fold cross-validation of the adaptive classifier's settings."""
    labelled, _, _ = split_points(_points(spark, base_dir))
    return tune_adaptive_knn(labelled)


def classification_metrics_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read the tables under ``base_dir`` and run the classification metrics job."""
    part_train, test = _holdout_predictions(spark, base_dir)
    pred = N.adaptive_knn(part_train, test.select("point_id", "features")).join(
        test.select("point_id", "label"), "point_id")
    return classification_report(pred).select("class", "support", "precision", "recall", "f1", "accuracy")


def compare_classifiers_job(spark: SparkSession, base_dir: str, base_k: int = 3, max_k: int = 20,
                            fixed_k: int = 5) -> DataFrame:
    """Adaptive against fixed-k classification on the same holdout, overall and per group.

    One neighbour join serves both models: the fixed model votes over the first
    ``fixed_k`` of the ``max(max_k, fixed_k)`` nearest points the adaptive model uses.
    """
    part_train, test = _holdout_predictions(spark, base_dir)
    q = test.select("point_id", "features")
    truth = test.select("point_id", "label", "density_group")
    nb = N.knn_join(part_train, q, max(max_k, fixed_k))
    nb_adaptive = nb.where(F.col("rank") <= max_k)
    adaptive = N.weighted_vote(nb_adaptive, N.local_density(nb_adaptive, base_k, max_k))
    adaptive = adaptive.select(F.col("query_id").alias("point_id"), "prediction").withColumn(
        "model", F.lit("adaptive"))
    fixed = N.majority_vote(nb, fixed_k).select(F.col("query_id").alias("point_id"), "prediction").withColumn(
        "model", F.lit("fixed"))
    preds = adaptive.unionByName(fixed).join(truth, "point_id")
    both = preds.unionByName(preds.withColumn("density_group", F.lit("all")))
    rep = classification_report(both, by=["model", "density_group"])
    return rep.where(F.col("class") == "macro").select(
        "model", "density_group", "test_points", "accuracy",
        F.col("precision").alias("macro_precision"), F.col("recall").alias("macro_recall"),
        F.col("f1").alias("macro_f1"))


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Brute-force statements of the same results (every query against every training point),
# used only as an independent check on small tables.

POINTS_CTE_SQL = """
v AS (SELECT * FROM feature_points
      WHERE features IS NOT NULL AND len(features) = 20
        AND len(list_filter(features, lambda x: x IS NULL)) = 0),
t AS (SELECT point_id, features, label FROM v WHERE label IS NOT NULL),
q AS (SELECT point_id, features FROM v WHERE label IS NULL),
d AS (SELECT q.point_id AS query_id, t.point_id AS neighbor_id,
             list_distance(q.features, t.features) AS distance, t.label
      FROM q CROSS JOIN t),
r AS (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY distance, neighbor_id) AS rank
      FROM d)
"""

KNN_JOIN_SQL = f"""
WITH {POINTS_CTE_SQL}
SELECT query_id, CAST(rank AS INTEGER) AS rank, neighbor_id, distance, label FROM r WHERE rank <= 20
"""

LOCAL_DENSITY_K_SQL = f"""
WITH {POINTS_CTE_SQL},
s AS (SELECT query_id, avg(CASE WHEN rank <= 3 THEN 1.0 / (distance + 1e-5) END) AS density,
             count(*) AS found
      FROM r WHERE rank <= 20 GROUP BY query_id)
SELECT query_id, density,
       CAST(least(greatest(floor(3 * (1 + ln(1 + 1.0 / (density + 1e-5)))), 3), 20, found) AS INTEGER)
         AS adaptive_k
FROM s
"""

FIXED_KNN_PREDICT_SQL = f"""
WITH {POINTS_CTE_SQL},
c AS (SELECT query_id, label, count(*) AS n FROM r WHERE rank <= 5 GROUP BY ALL),
w AS (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY n DESC, label) AS o FROM c)
SELECT query_id AS point_id, label AS prediction FROM w WHERE o = 1
"""

HOLDOUT_SPLIT_SQL = """
WITH v AS (SELECT point_id FROM feature_points
           WHERE features IS NOT NULL AND len(features) = 20
             AND len(list_filter(features, lambda x: x IS NULL)) = 0 AND label IS NOT NULL),
h AS (SELECT point_id, ('0x' || substr(md5('42:' || point_id), 1, 8))::BIGINT AS h FROM v),
o AS (SELECT point_id, row_number() OVER (ORDER BY h, point_id) AS rn, count(*) OVER () AS n FROM h)
SELECT point_id, CASE WHEN rn <= ceil(0.2 * n) THEN 'test' ELSE 'train' END AS role FROM o
"""

ADAPTIVE_KNN_PREDICT_SQL = f"""
WITH {POINTS_CTE_SQL},
s AS (SELECT query_id, avg(CASE WHEN rank <= 3 THEN 1.0 / (distance + 1e-5) END) AS density,
             count(*) AS found
      FROM r WHERE rank <= 20 GROUP BY query_id),
k AS (SELECT query_id,
             CAST(least(greatest(floor(3 * (1 + ln(1 + 1.0 / (density + 1e-5)))), 3), 20, found)
                  AS INTEGER) AS k
      FROM s),
votes AS (SELECT r.query_id, k.k, r.label, sum(1.0 / (r.distance + 1e-5)) AS score, min(r.rank) AS best
          FROM r JOIN k USING (query_id) WHERE r.rank <= k.k GROUP BY ALL),
o AS (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, best, label) AS o
      FROM votes)
SELECT query_id AS point_id, k, label AS prediction FROM o WHERE o = 1
"""


def _holdout_predictions_sql() -> str:
    """CTEs ending in ``preds(model, point_id, density_group, truth, prediction)`` for the
    adaptive and fixed classifiers on the default holdout."""
    return """
v AS (SELECT * FROM feature_points
      WHERE features IS NOT NULL AND len(features) = 20
        AND len(list_filter(features, lambda x: x IS NULL)) = 0),
lab AS (SELECT point_id, features, label, density_group FROM v WHERE label IS NOT NULL),
hs AS (SELECT *, ('0x' || substr(md5('42:' || point_id), 1, 8))::BIGINT AS hh FROM lab),
os AS (SELECT *, row_number() OVER (ORDER BY hh, point_id) AS rn, count(*) OVER () AS n FROM hs),
tr AS (SELECT point_id, features, label FROM os WHERE rn > ceil(0.2 * n)),
te AS (SELECT point_id, features, label, density_group FROM os WHERE rn <= ceil(0.2 * n)),
d AS (SELECT te.point_id AS query_id, tr.point_id AS neighbor_id,
             list_distance(te.features, tr.features) AS distance, tr.label
      FROM te CROSS JOIN tr),
r AS (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY distance, neighbor_id) AS rank FROM d),
s AS (SELECT query_id, avg(CASE WHEN rank <= 3 THEN 1.0 / (distance + 1e-5) END) AS density,
             count(*) FILTER (WHERE rank <= 20) AS found
      FROM r GROUP BY query_id),
k AS (SELECT query_id,
             least(greatest(floor(3 * (1 + ln(1 + 1.0 / (density + 1e-5)))), 3), 20, found) AS k
      FROM s),
votes AS (SELECT r.query_id, r.label, sum(1.0 / (r.distance + 1e-5)) AS score, min(r.rank) AS best
          FROM r JOIN k USING (query_id) WHERE r.rank <= k.k GROUP BY ALL),
ad AS (SELECT query_id, label AS prediction,
              row_number() OVER (PARTITION BY query_id ORDER BY score DESC, best, label) AS o
       FROM votes),
fc AS (SELECT query_id, label, count(*) AS c FROM r WHERE rank <= 5 GROUP BY ALL),
fx AS (SELECT query_id, label AS prediction,
              row_number() OVER (PARTITION BY query_id ORDER BY c DESC, label) AS o FROM fc),
preds AS (
  SELECT 'adaptive' AS model, te.point_id, te.density_group, te.label AS truth, ad.prediction
  FROM te JOIN ad ON ad.query_id = te.point_id AND ad.o = 1
  UNION ALL
  SELECT 'fixed', te.point_id, te.density_group, te.label, fx.prediction
  FROM te JOIN fx ON fx.query_id = te.point_id AND fx.o = 1)
"""


CLASSIFICATION_METRICS_SQL = f"""
WITH {_holdout_predictions_sql()},
p AS (SELECT * FROM preds WHERE model = 'adaptive'),
classes AS (SELECT truth AS c FROM p UNION SELECT prediction FROM p),
per AS (SELECT c AS class, count(*) FILTER (WHERE truth = c) AS support,
               count(*) FILTER (WHERE truth = c AND prediction = c) AS tp,
               count(*) FILTER (WHERE prediction = c) AS pc
        FROM classes CROSS JOIN p GROUP BY c),
m AS (SELECT class, support, CASE WHEN pc > 0 THEN tp / pc END AS precision,
             CASE WHEN support > 0 THEN tp / support END AS recall FROM per),
f AS (SELECT *, CASE WHEN precision + recall > 0
                     THEN 2 * precision * recall / (precision + recall) END AS f1 FROM m),
acc AS (SELECT avg(CASE WHEN truth = prediction THEN 1.0 ELSE 0.0 END) AS accuracy FROM p)
SELECT class, support, precision, recall, f1, accuracy FROM f CROSS JOIN acc
UNION ALL
SELECT 'macro', sum(support), avg(precision), avg(recall), avg(f1), any_value(accuracy)
FROM f CROSS JOIN acc
"""

COMPARE_CLASSIFIERS_SQL = f"""
WITH {_holdout_predictions_sql()},
p AS (SELECT model, density_group, truth, prediction FROM preds
      UNION ALL SELECT model, 'all', truth, prediction FROM preds),
classes AS (SELECT DISTINCT model, density_group, truth AS c FROM p
            UNION SELECT DISTINCT model, density_group, prediction FROM p),
per AS (SELECT cl.model, cl.density_group, cl.c,
               count(*) FILTER (WHERE p.truth = cl.c) AS support,
               count(*) FILTER (WHERE p.truth = cl.c AND p.prediction = cl.c) AS tp,
               count(*) FILTER (WHERE p.prediction = cl.c) AS pc
        FROM classes cl JOIN p ON p.model = cl.model AND p.density_group = cl.density_group
        GROUP BY cl.model, cl.density_group, cl.c),
m AS (SELECT model, density_group, CASE WHEN pc > 0 THEN tp / pc END AS precision,
             CASE WHEN support > 0 THEN tp / support END AS recall FROM per),
f AS (SELECT *, CASE WHEN precision + recall > 0
                     THEN 2 * precision * recall / (precision + recall) END AS f1 FROM m),
acc AS (SELECT model, density_group, count(*) AS test_points,
               avg(CASE WHEN truth = prediction THEN 1.0 ELSE 0.0 END) AS accuracy
        FROM p GROUP BY model, density_group)
SELECT acc.model, acc.density_group, acc.test_points, acc.accuracy, avg(f.precision) AS macro_precision,
       avg(f.recall) AS macro_recall, avg(f.f1) AS macro_f1
FROM acc JOIN f USING (model, density_group)
GROUP BY acc.model, acc.density_group, acc.test_points, acc.accuracy
"""

TUNE_ADAPTIVE_KNN_SQL = """
WITH v AS (SELECT point_id, features, label,
                  CAST('0x' || substr(md5('42:' || point_id), 1, 8) AS BIGINT) % 5 AS fold
           FROM feature_points
           WHERE label IS NOT NULL AND features IS NOT NULL AND len(features) = 20
             AND len(list_filter(features, lambda x: x IS NULL)) = 0),
d AS (SELECT q.point_id, q.label AS truth, t.label, t.point_id AS other,
             list_distance(q.features, t.features) AS distance
      FROM v q JOIN v t ON q.fold <> t.fold),
r AS (SELECT *, row_number() OVER (PARTITION BY point_id ORDER BY distance, other) AS place FROM d),
s AS (SELECT * FROM r, unnest([1, 3, 5, 7]) b(base_k), unnest([10, 20]) m(max_k) WHERE place <= max_k),
k AS (SELECT *, avg(CASE WHEN place <= base_k THEN 1 / (distance + 1e-5) END)
                OVER (PARTITION BY point_id, base_k, max_k) AS density FROM s),
w AS (SELECT base_k, max_k, point_id, truth, label, sum(1 / (distance + 1e-5)) AS weight, min(place) AS first
      FROM k WHERE place <= least(greatest(floor(base_k * (1 + ln(1 + 1 / (density + 1e-5)))), base_k), max_k)
      GROUP BY ALL),
p AS (SELECT *, row_number() OVER (PARTITION BY base_k, max_k, point_id ORDER BY weight DESC, first, label) AS o
      FROM w),
a AS (SELECT base_k, max_k, count(*) AS points, count(*) FILTER (WHERE truth = label) AS correct
      FROM p WHERE o = 1 GROUP BY ALL)
SELECT *, correct / points AS accuracy,
       CAST(row_number() OVER (ORDER BY correct / points DESC, base_k, max_k) AS INTEGER) AS rank
FROM a
"""
