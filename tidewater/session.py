"""Session helpers: the settings the jobs are tuned for, and lineage cutting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", app: str = "tidewater", **conf: str) -> SparkSession:
    """A session with adaptive execution on; extra settings override the defaults."""
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster names in ``spark.checkpoint.dir``, if any."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    return value or None


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably when a shared checkpoint folder is configured.

    With ``spark.checkpoint.dir`` set the frame is checkpointed there, so lost executors
    cost a re-read rather than a recomputation of the whole plan. Without it the frame
    is cached, which Spark recomputes from lineage if blocks are lost.
    """
    spark = df.sparkSession
    folder = checkpoint_dir(spark)
    if folder:
        sc = spark.sparkContext
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(folder)
        return df.checkpoint(eager=True)
    return df.cache()


def output_root(spark: SparkSession) -> str:
    """Base folder for tables written by batch and streaming jobs run without a target.

    The shared checkpoint folder when configured, else the session's warehouse folder.
    """
    folder = checkpoint_dir(spark)
    if folder:
        return folder.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
