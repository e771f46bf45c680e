"""Structured Streaming jobs over the storefront click log.

:func:`ingest_events` reads the log as a file stream with the declared schema, splits
valid from invalid rows, drops redelivered events (rows repeating an ``event_id``)
across micro-batches and appends clean events to a Parquet table; invalid rows go to a
quarantine table with a reason. Both sinks are exactly-once file sinks tied to their
checkpoints, so stopping and restarting at any point neither loses nor repeats a row.

:func:`run_daily_funnel` keeps the per-day funnel (distinct viewers, carters and buyers)
current: a stateful de-duplication of (day, step, user) feeds a stateful count per day
in update mode, and every micro-batch appends its changed days, tagged with the batch
id, to an updates table. The current funnel is the latest update of each day.

Redelivered copies are identical rows and a first copy may arrive arbitrarily late, so a
watermark (which would drop late first copies) is not used: de-duplication state is
keyed by event id and kept; it is partitioned across the shuffle partitions and
persisted with the checkpoint (a RocksDB state store suits very large key counts).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.columns import ISO_DATE_PATTERN, iso_date
from tidewater.session import output_root
from tidewater.sources import SCHEMAS

FUNNEL_STEPS = ("view", "cart", "purchase")
CLEAN_COLUMNS = ["event_id", "user_id", "product_id", "event", "event_date", "event_time", "received_at"]


def event_stream(spark: SparkSession, source_dir: str, file_glob: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """The click log under ``source_dir`` as a stream, read with the declared schema."""
    reader = spark.readStream.schema(SCHEMAS["shop_events"])
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(source_dir)


def validity(events: DataFrame) -> DataFrame:
    """Add ``__date`` (the parsed event date) and ``reason`` (NULL for a valid row)."""
    d = iso_date("event_date")
    reason = (
        F.when(F.col("event_date").isNull(), "missing event_date")
        .when(~F.col("event_date").rlike(ISO_DATE_PATTERN) | d.isNull(), "malformed event_date")
        .when(F.col("event").isNull(), "missing event")
        .when(~F.col("event").isin(*FUNNEL_STEPS), "unknown event")
    )
    return events.withColumn("__date", d).withColumn("reason", reason)


def ingest_events(spark: SparkSession, source_dir: str, target_dir: str, file_glob: str | None = None,
                  max_files_per_trigger: int | None = None) -> None:
    """Process every file now in ``source_dir`` into ``target_dir``; resumable.

    ``target_dir`` holds ``events`` (clean), ``quarantine`` and the ``_checkpoints`` of
    both streams. Calling again with the same folders continues where the last run
    stopped.
    """
    checked = validity(event_stream(spark, source_dir, file_glob, max_files_per_trigger))
    clean = checked.where(F.col("reason").isNull()).withColumn("event_date", F.col("__date")).select(
        *CLEAN_COLUMNS).dropDuplicates(["event_id"])
    bad = checked.where(F.col("reason").isNotNull()).select(*SCHEMAS["shop_events"].fieldNames(), "reason")
    queries = [
        clean.writeStream.format("parquet").outputMode("append")
        .option("path", f"{target_dir}/events")
        .option("checkpointLocation", f"{target_dir}/_checkpoints/events")
        .trigger(availableNow=True).start(),
        bad.writeStream.format("parquet").outputMode("append")
        .option("path", f"{target_dir}/quarantine")
        .option("checkpointLocation", f"{target_dir}/_checkpoints/quarantine")
        .trigger(availableNow=True).start(),
    ]
    for q in queries:
        q.awaitTermination()


def clean_events_table(spark: SparkSession, target_dir: str) -> DataFrame:
    """The clean events written so far under ``target_dir``."""
    schema = ("event_id bigint, user_id bigint, product_id bigint, event string, event_date date, "
              "event_time timestamp_ntz, received_at timestamp_ntz")
    return spark.read.schema(schema).parquet(f"{target_dir}/events")


def run_daily_funnel(spark: SparkSession, source_dir: str, target_dir: str, file_glob: str | None = None,
                     max_files_per_trigger: int | None = None) -> None:
    """Update the per-day funnel from every file now in ``source_dir``; resumable."""
    checked = validity(event_stream(spark, source_dir, file_glob, max_files_per_trigger))
    steps = checked.where(F.col("reason").isNull()).select(
        F.col("__date").alias("event_date"), "event", "user_id").dropDuplicates(
        ["event_date", "event", "user_id"])
    counts = steps.groupBy("event_date").agg(
        *[F.sum(F.when(F.col("event") == s, 1).otherwise(0)).cast("long").alias(c)
          for s, c in zip(FUNNEL_STEPS, ("views", "carts", "purchase"))])
    updates_path = f"{target_dir}/updates"

    def append_updates(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(updates_path)

    q = (counts.writeStream.outputMode("update").foreachBatch(append_updates)
         .option("checkpointLocation", f"{target_dir}/_checkpoints/funnel")
         .trigger(availableNow=True).start())
    q.awaitTermination()


def current_daily_funnel(spark: SparkSession, target_dir: str) -> DataFrame:
    """Latest update of each day. A batch replayed after a failure repeats identical rows."""
    updates = spark.read.parquet(f"{target_dir}/updates")
    w = Window.partitionBy("event_date").orderBy(F.desc("batch_id"))
    return updates.withColumn("__r", F.row_number().over(w)).where(F.col("__r") == 1).select(
        "event_date", "views", "carts", "purchase")


# ---------------------------------------------------------------- jobs over a table folder


def _run_folder(spark: SparkSession, job: str) -> str:
    return f"{output_root(spark)}/tidewater/{job}/{uuid.uuid4().hex}"


def _event_files(base_dir: str) -> str:
    """The click log as a pattern, which a stream accepts for one file and for a folder of parts."""
    return f"{base_dir}/shop_events.parque[t]"


def event_stream_ingest_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the whole click log into a new clean events table and return it."""
    target = _run_folder(spark, "event_stream_ingest")
    ingest_events(spark, _event_files(base_dir), target)
    return clean_events_table(spark, target)


def streaming_daily_funnel_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the whole click log through the daily funnel and return the current table."""
    target = _run_folder(spark, "streaming_daily_funnel")
    run_daily_funnel(spark, _event_files(base_dir), target)
    return current_daily_funnel(spark, target)


# ---------------------------------------------------------------- reference SQL (DuckDB)

_VALID_DATE_SQL = (
    "CASE WHEN regexp_full_match(event_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "THEN CAST(try_strptime(event_date, '%Y-%m-%d') AS DATE) END"
)

EVENT_STREAM_INGEST_SQL = f"""
SELECT DISTINCT ON (event_id) event_id, user_id, product_id, event, {_VALID_DATE_SQL} AS event_date,
       event_time, received_at
FROM shop_events
WHERE {_VALID_DATE_SQL} IS NOT NULL AND event IN ('view', 'cart', 'purchase')
"""

STREAMING_DAILY_FUNNEL_SQL = f"""
SELECT {_VALID_DATE_SQL} AS event_date,
       count(DISTINCT CASE WHEN event = 'view' THEN user_id END) AS views,
       count(DISTINCT CASE WHEN event = 'cart' THEN user_id END) AS carts,
       count(DISTINCT CASE WHEN event = 'purchase' THEN user_id END) AS purchase
FROM shop_events
WHERE {_VALID_DATE_SQL} IS NOT NULL AND event IN ('view', 'cart', 'purchase')
GROUP BY 1
"""
