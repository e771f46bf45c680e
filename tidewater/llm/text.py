"""Helpers shared by the document operators: words, folds, byte access and saved tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tidewater.session import output_root

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
"""A word: a run of characters other than ASCII white space. ``bytes.split()`` cuts alike."""


MAX_LABELLED = 50_000
"""Labelled documents, about, that a classifier learns from."""

BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def utf8(column: pa.Array) -> Iterator[bytes]:
    """The texts of an Arrow column as UTF-8 bytes, few at a time; null becomes empty."""
    for start in range(0, len(column), 256):
        yield from column.slice(start, 256).cast(pa.binary()).fill_null(b"").to_pylist()


def bound_batches(spark: SparkSession) -> None:
    """Hand texts to Python about 8 MB at a time, unless the session names a size itself.

    A batch exists several times over, in the JVM and in Python, and for each running task.
    """
    if spark.conf.get(BATCH_BYTES, None) is None:
        spark.conf.set(BATCH_BYTES, "8m")


def text_function(function: Callable[[pa.Array], pa.Array], returns: DataType | str) -> Callable[[str], Column]:
    """An Arrow function on text columns, called with batches of bounded size."""
    bound_batches(SparkSession.active())
    return F.arrow_udf(function, returns)


def word_count(text: Column) -> Column:
    """Number of words in a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def fold(key: Column, folds: int) -> Column:
    """Stable fold number of a row from the CRC-32 of its key as text; null counts as ''."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % folds


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` in a folder of tables."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder all executors share, and read it back.

    Later passes then start from the files, whatever happens to the executors that
    computed them.
    """
    folder = f"{output_root(df.sparkSession)}/{name}-{uuid4().hex}"
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def labelled(docs: DataFrame, labels: DataFrame, label: str, most: int = MAX_LABELLED) -> DataFrame:
    """Rows ``doc_id``, ``text`` and ``label`` of documents whose label is known and undisputed.

    Repeated labels of one document count once; a document labelled both 0 and 1 has none. Of more
    than ``most`` labels about that many are drawn by hash, so that they can be sent to all tasks and
    no text is shuffled.
    """
    known = (
        labels.groupBy(F.col("doc_id").alias("labelled_id"))
        .agg(F.min(label).alias("low"), F.max(label).alias("high"))
        .filter("low = high")
        .select("labelled_id", F.col("low").cast("int").alias("label"))
    )
    texts = docs.select("doc_id", "text")
    share = F.xxhash64("labelled_id", F.lit("labelled")) / F.lit(2.0**64) + 0.5
    drawn = known.filter(share < F.lit(most / max(known.count(), 1)))
    return texts.join(F.broadcast(drawn), texts["doc_id"] == drawn["labelled_id"]).drop("labelled_id")
