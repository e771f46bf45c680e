"""From raw documents to packed training sequences, stage by stage.

Each stage takes what the stage before it kept, as written to Parquet, so a failed stage can be
repeated from there. The order saves work: poor texts go before near-duplicates are searched,
secrets are masked before anything is repeated, and packing sees the final mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.mixing import mix_documents
from tidewater.llm.packing import pack_documents, read_tokenizer
from tidewater.llm.quality_rules import keep_good_documents
from tidewater.llm.secrets import mask_secrets
from tidewater.llm.simhash import drop_near_duplicates
from tidewater.llm.text import read_table, saved


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the quality rules together find good."""
    return keep_good_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return drop_near_duplicates(docs)


def secret_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets in the texts, and correct the character counts."""
    masked = mask_secrets(docs)
    counts = F.length("text").cast(docs.schema["n_chars"].dataType)
    return masked.select(*(counts.alias(c) if c == "n_chars" else c for c in docs.columns))


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take every source as often as its weight asks for."""
    return mix_documents(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, placed in sequences of fixed length."""
    return pack_documents(docs, read_tokenizer(), keep_ids=True)


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("secret_scan", secret_scan),
    ("source_mix", source_mix),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name)
    return docs
