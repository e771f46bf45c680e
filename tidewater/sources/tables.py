"""Explicit schemas of the raw input tables and a reader that applies them.

Reading with a declared schema skips footer-based inference, fixes the column
types the jobs rely on, and lets Catalyst prune columns and push filters into
the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L, _S, _D = T.LongType(), T.StringType(), T.DoubleType()
_TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "catalog": _schema(
        ("product_id", _L), ("product_name", _S), ("category", _S),
        ("price", T.DecimalType(12, 2)),
    ),
    "shop_users": _schema(
        ("user_id", _L), ("name", _S), ("city", _S), ("signup_date", T.DateType()),
    ),
    "shop_orders": _schema(
        ("order_id", _L), ("user_id", _L), ("order_date", T.DateType()),
    ),
    "order_lines": _schema(("order_id", _L), ("product_id", _L), ("quantity", _L)),
    "shop_events": _schema(
        ("event_id", _L), ("user_id", _L), ("product_id", _L), ("event", _S),
        ("event_date", _S), ("event_time", _TS), ("received_at", _TS),
    ),
    "listings": _schema(
        ("id", _L), ("name", _S), ("host_id", _L), ("host_name", _S),
        ("neighbourhood_group", _S), ("neighbourhood", _S),
        ("latitude", _D), ("longitude", _D), ("room_type", _S),
        ("price", _L), ("minimum_nights", _L), ("number_of_reviews", _L),
        ("last_review", _S), ("reviews_per_month", _D),
        ("calculated_host_listings_count", _L), ("availability_365", _L),
    ),
    "neighbourhoods": _schema(
        ("neigh_id", _L), ("neighbourhood_group", _S), ("neighbourhood", _S),
    ),
    "client_profiles": _schema(
        ("client_id", _L), ("clnt_tenure_yr", _D), ("clnt_tenure_mnth", _D),
        ("clnt_age", _D), ("gendr", _S), ("num_accts", _D), ("bal", _D),
        ("calls_6_mnth", _D), ("logons_6_mnth", _D),
    ),
    "experiment_arms": _schema(("client_id", _L), ("variation", _S)),
    "web_log": _schema(
        ("client_id", _L), ("visitor_id", _S), ("visit_id", _S),
        ("process_step", _S), ("date_time", _TS),
    ),
    "feature_points": _schema(
        ("point_id", _L), ("features", T.ArrayType(_D, True)), ("label", _S),
        ("density_group", _S),
    ),
}


def table_path(base_dir: str, name: str, fmt: str = "parquet") -> str:
    """Location of table ``name`` under ``base_dir`` (one dataset per table)."""
    return f"{base_dir.rstrip('/')}/{name}.{fmt}"


def read_table(spark: SparkSession, base_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read table ``name`` from ``base_dir`` with its declared schema.

    ``fmt`` is ``parquet`` or ``csv``; CSV exports are read with a header row and
    double-quoted fields (quoted commas and apostrophes in names survive). Records that
    span lines need ``multiLine``, which stops Spark from splitting files, so it is not
    the default.
    """
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    if fmt == "csv":
        return reader.options(header=True, escape='"').csv(table_path(base_dir, name, "csv"))
    return reader.parquet(table_path(base_dir, name))
