"""Streaming jobs: equal to the batch result, and restartable without loss or repeats."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime, timedelta

import pandas as pd

from tests.compare import assert_same
from tests.conftest import data_root, duck_for
from tidewater.streaming import events as E


def test_stream_equals_batch(spark):
    base = os.path.join(data_root(), "odd")
    assert_same(E.event_stream_ingest_job(spark, base), duck_for(base).sql(E.EVENT_STREAM_INGEST_SQL))
    assert_same(E.streaming_daily_funnel_job(spark, base), duck_for(base).sql(E.STREAMING_DAILY_FUNNEL_SQL))


def _part(rows):
    df = pd.DataFrame(rows, columns=["event_id", "user_id", "product_id", "event", "event_date",
                                     "event_time", "received_at"])
    return df.astype({"event_id": "int64", "user_id": "int64", "product_id": "Int64"})


def test_restart_neither_loses_nor_repeats(spark):
    src = tempfile.mkdtemp(prefix="tidewater-src-")
    out = tempfile.mkdtemp(prefix="tidewater-out-")
    t0 = datetime(2024, 1, 1, 10)
    # Made-up click events: a copy of event 2 arrives in a later file, plus invalid rows.
    first = _part([(1, 10, 5, "view", "2024-01-01", t0, t0), (2, 10, 5, "cart", "2024-01-01", t0, t0),
                   (3, 11, 5, "view", "2024-02-30", t0, t0)])
    second = _part([(2, 10, 5, "cart", "2024-01-01", t0, t0), (4, 12, 6, "purchase", "2024-01-02", t0, t0),
                    (5, 12, 6, "wishlist", "2024-01-02", t0, t0)])
    third = _part([(6, 13, None, "view", "02.01.2024", t0, t0 + timedelta(hours=50)),
                   (7, 13, 6, "view", "2024-01-01", t0, t0 + timedelta(hours=70))])
    for i, part in enumerate((first, second)):
        part.to_parquet(os.path.join(src, f"part-{i}.parquet"), index=False, coerce_timestamps="us")
    E.ingest_events(spark, src, out, max_files_per_trigger=1)
    E.run_daily_funnel(spark, src, out, max_files_per_trigger=1)
    third.to_parquet(os.path.join(src, "part-2.parquet"), index=False, coerce_timestamps="us")
    E.ingest_events(spark, src, out, max_files_per_trigger=1)
    E.ingest_events(spark, src, out, max_files_per_trigger=1)
    E.run_daily_funnel(spark, src, out, max_files_per_trigger=1)
    clean = sorted(r.event_id for r in E.clean_events_table(spark, out).collect())
    assert clean == [1, 2, 4, 7]
    quarantined = spark.read.parquet(os.path.join(out, "quarantine")).count()
    assert quarantined == 3
    funnel = {str(r.event_date): (r.views, r.carts, r.purchase) for r in E.current_daily_funnel(spark, out).collect()}
    assert funnel == {"2024-01-01": (2, 1, 0), "2024-01-02": (0, 0, 1)}
