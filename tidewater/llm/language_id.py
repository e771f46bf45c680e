"""Language identification by compression.

Every language gets a zstandard dictionary of raw text in that language. A text is encoded
with each of them, and the language whose dictionary makes it smallest wins, as the encoder
finds more of the text's words and endings there. When the runner-up comes close the text is
rejected rather than guessed.

The dictionaries are filled from a bounded sample: for each language the documents with the
smallest text hashes, ``sample_docs`` of them, up to ``dictionary_bytes``. Texts are encoded
whole, in blocks, so that a long text is compared with the dictionary throughout and not with
its own beginning. A text that is null or has no letter has no language.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
import regex
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

from tidewater.llm.text import fold, read_table, text_function

OTHER_THAN_LETTERS = regex.compile(r"[^\p{L}\p{M}]+")
"""Marks belong to the letters they stand on, as vowels do in many scripts."""
BLOCK = 8192
STRETCH = 50
"""Words of a text that are looked at together to tell whether they repeat."""
GUESS_TYPE = StructType(
    [
        StructField("language", StringType()),
        StructField("nearest", StringType()),
        StructField("score", DoubleType()),
        StructField("narrow", BooleanType()),
    ]
)


@dataclass(frozen=True)
class Dictionaries:
    """Raw text per language, the zstandard level, and the margin under which texts are rejected."""

    languages: tuple[str, ...]
    contents: tuple[bytes, ...]
    level: int = 6
    margin: float = 0.01


def letters_only(text: str) -> bytes:
    """Lower-case words with single spaces for all else, which tells nothing of the language.

    Empty if there is no letter.
    """
    words = OTHER_THAN_LETTERS.sub(" ", text.lower()).strip()
    return words.encode("utf-8", "replace") if any(map(str.isalpha, words)) else b""


@lru_cache(maxsize=2)
def _encoders(model: Dictionaries) -> list[zstandard.ZstdCompressor]:
    encoders = []
    for content in model.contents:
        words = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        words.precompute_compress(level=model.level)
        encoders.append(
            zstandard.ZstdCompressor(
                dict_data=words, write_content_size=False, write_checksum=False, write_dict_id=False
            )
        )
    return encoders


def encoded_sizes(data: bytes, model: Dictionaries) -> np.ndarray:
    """Bytes that the whole text takes with each language's dictionary."""
    blocks = [data[i : i + BLOCK] for i in range(0, len(data), BLOCK)]
    return np.array([sum(len(e.compress(b)) for b in blocks) for e in _encoders(model)], float)


def guess_language(text: str | None, model: Dictionaries) -> tuple[str | None, str | None, float, bool]:
    """Accepted language, nearest language, confidence from 0 to 1, and whether it was too close."""
    data = letters_only(text or "")
    if not data or not model.languages:
        return None, None, 0.0, False
    sizes = encoded_sizes(data, model)
    best = int(sizes.argmin())
    excess = sizes / sizes[best] - 1
    narrow = len(sizes) > 1 and float(np.partition(excess, 1)[1]) < model.margin
    name = model.languages[best]
    return None if narrow else name, name, float(1 / np.exp(-excess / 0.02).sum()), narrow


def language_guess(text: str, model: Dictionaries) -> Column:
    """Struct of ``language`` (null if rejected), ``nearest``, ``score`` and ``narrow``."""

    def guess(texts: pa.Array) -> pa.Array:
        rows = [guess_language(t, model) for t in texts.to_pylist()]
        columns = list(zip(*rows, strict=True)) or [[]] * 4
        types = (pa.string(), pa.string(), pa.float64(), pa.bool_())
        arrays = [pa.array(c, t) for c, t in zip(columns, types, strict=True)]
        return pa.StructArray.from_arrays(arrays, names=GUESS_TYPE.names)

    return text_function(guess, GUESS_TYPE)(text)


def varied_text(texts: Iterable[bytes], room: int) -> bytes:
    """Up to ``room`` bytes of the texts, less stretches that mostly repeat words or earlier phrases.

    Texts that consist of such stretches only are taken as they are.
    """
    kept, spare, size = [], b"", 0
    seen: set[tuple[bytes, ...]] = set()
    for text in texts:
        spare = spare or text[:room]
        words = text.split()
        for start in range(0, len(words), STRETCH):
            stretch = words[start : start + STRETCH]
            phrases = {tuple(stretch[i : i + 3]) for i in range(len(stretch))} - seen
            if 2 * min(len(set(stretch)), len(phrases)) > len(stretch):
                seen |= phrases
                kept.append(b" ".join(stretch))
                size += len(kept[-1]) + 1
            if size > room:
                return b" ".join(kept)[:room]
    return b" ".join(kept) or spare


def fit_dictionaries(
    docs: DataFrame, sample_docs: int = 200, dictionary_bytes: int = 200_000
) -> Dictionaries:
    """Fill a dictionary per value of ``lang`` from about ``sample_docs`` documents each.

    The sample is the share of documents with the smallest hashes of their texts, so it is the
    same in every run; copies of one text count once, and stretches that mostly repeat are left
    out, as they would fill a dictionary with few words. Every language with a letter to learn from
    gets a dictionary.
    """
    named = docs.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    distinct = F.approx_count_distinct(F.xxhash64("text")).alias("n")
    sizes = {r["lang"]: max(r["n"], 1) for r in named.groupBy("lang").agg(distinct).collect()}
    if not sizes:
        return Dictionaries((), ())
    place = F.xxhash64("text") / F.lit(2.0**64) + 0.5
    share = F.create_map(*(F.lit(x) for k, n in sizes.items() for x in (k, sample_docs / n)))
    sample = named.filter(place < share[F.col("lang")]).select("lang", "text", place.alias("place"))
    rows = sample.distinct().orderBy("lang", "place", "text").toLocalIterator()
    contents = {
        name: varied_text((letters_only(row["text"]) for row in own), dictionary_bytes)
        for name, own in groupby(rows, lambda row: row["lang"])
    }
    # An encoder takes no dictionary of under 8 bytes.
    filled = {k: v if len(v) >= 8 else b" ".join([v] * 8) for k, v in contents.items() if v}
    return Dictionaries(tuple(filled), tuple(filled.values()))


def language_id_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learnt on three of four folds of the named ones."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = fold(F.col("doc_id"), 4) == 2
    model = fit_dictionaries(docs.filter(~held_out))
    guessed = docs.select(
        "doc_id", held_out.alias("held_out"), language_guess("text", model).alias("guess")
    )
    return guessed.select(
        "doc_id",
        "held_out",
        F.coalesce("guess.nearest", F.lit("und")).alias("lang_pred"),
        "guess.score",
        F.col("guess.narrow").alias("rejected"),
    )
