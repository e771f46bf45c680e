"""Column expressions that stay inside Spark's generated code."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def iso_date(col: str | Column) -> Column:
    """Date of text written exactly ``yyyy-MM-dd`` that names a real day, else NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def strict_iso_date(col: str | Column) -> Column:
    """Date of ISO text; NULL stays NULL and malformed text raises an error."""
    c = F.col(col) if isinstance(col, str) else col
    parsed = F.to_date(c, "yyyy-MM-dd")
    return F.when(c.isNull(), F.lit(None).cast("date")).when(
        c.rlike(ISO_DATE_PATTERN), parsed
    ).otherwise(F.raise_error(F.concat(F.lit("malformed ISO date: "), c)).cast("date"))


def int_div_percent(num: str, den: str) -> Column:
    """``100 * num div nullif(den, 0)`` as a SQL expression (truncating integer division)."""
    return F.expr(f"CAST(100 * {num} div nullif({den}, 0) AS BIGINT)")


def round_money(col: Column, precision: int = 16) -> Column:
    """Round a decimal half up to two places and fix its type to ``decimal(precision, 2)``."""
    return F.round(col, 2).cast(f"decimal({precision},2)")


def md5_bucket(seed: str | int | Column, key: str | Column) -> Column:
    """First 8 hex digits of ``md5(seed || ':' || key)`` read as a non-negative integer.

    Depends only on the seed and the key, so splits built on it are the same however the
    rows are partitioned or ordered.
    """
    s = seed if isinstance(seed, Column) else F.lit(str(seed))
    k = F.col(key) if isinstance(key, str) else key
    hexed = F.substring(F.md5(F.concat(s.cast("string"), F.lit(":"), k.cast("string"))), 1, 8)
    return F.conv(hexed, 16, 10).cast("long")


def hash_split(seed: str | int | Column, key: str | Column, labels: list[str]) -> Column:
    """Label chosen by ``md5_bucket(seed, key) mod len(labels)``: independent, equally likely.

    With two labels the first goes to keys whose hash is even. The assignment depends
    only on the seed and the key, never on row order or partitioning.
    """
    idx = md5_bucket(seed, key) % len(labels)
    out = F.lit(labels[-1])
    for i in range(len(labels) - 2, -1, -1):
        out = F.when(idx == i, F.lit(labels[i])).otherwise(out)
    return out
