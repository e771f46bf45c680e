"""Aligning the tokens of two tokenizers over the same texts.

Two tokenizers cut a text at different places. Tokens of one are linked to the tokens of the other
whose bytes they share, and wherever both end a token, the text falls into groups that correspond
as wholes. Counted over a collection, links tell which token of one vocabulary
stands for which of the other, for instance to carry embeddings or token losses over.

The texts of a batch are merged in lockstep: each has a pointer into either token sequence, and every
step emits one link per text, cuts where both tokens end together, and moves the pointers
whose tokens end first. Finished texts leave. Long texts are entered at several such common
ends at once, so that one of them doesn't keep a batch busy alone.

Texts are encoded after a space. Texts that are null or empty, or that a tokenizer changes, have no
tokens. Repeated rows count each.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType, LongType, StringType, StructField, StructType
from tokenizers import Tokenizer

from tidewater.llm.text import bound_batches, read_table, saved

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
"""Where byte-level tokenizers of this family split a text before merging."""
SPACE_AFTER_SPACE = re.compile(r"\s ")
WORD_START = re.compile(r"(?<=\S)(?= )")
CACHED_WORDS = 300_000
LANE_TOKENS = 512
"""Tokens after which a text is entered anew, if both tokenizers end a token around there."""
BLOCK_TOKENS = 1_000_000
"""Tokens of texts that are merged together, and whose links are counted before they are shuffled."""
PAIR_BITS = 31
"""A pair of ids is one number: the first id shifted by this many bits, plus the second."""


def byte_alphabet() -> dict[str, int]:
    """The printable stand-ins of byte-level vocabularies: bytes that print stand for themselves, the
    others for the characters from U+0100 on, in order."""
    prints = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in prints]
    return {chr(b): b for b in prints} | {chr(256 + i): b for i, b in enumerate(others)}


@dataclass(frozen=True)
class Vocabularies:
    """The files of both tokenizers: a byte-level BPE as JSON, and a sentence-piece model."""

    byte_level: str
    pieces: bytes


def read_vocabularies(
    folder: str | None = None, byte_level: str = "byte_bpe_50k.json", pieces: str = "piece_bpe_32k.model"
) -> Vocabularies:
    """Both tokenizers, read by the driver so that executors need no files.

    The folder defaults to that in the environment variable TOKENIZER_DIR.
    """
    root = Path(folder or os.environ["TOKENIZER_DIR"])
    return Vocabularies((root / byte_level).read_text(encoding="utf-8"), (root / pieces).read_bytes())


class PairEncoder:
    """Token ids of texts by both tokenizers, word by word, with the ids of recent words kept.

    No token of either vocabulary goes on from the end of a word into the space after it, so words with the
    spaces before them can be encoded apart.
    """

    def __init__(self, vocabularies: Vocabularies):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one task, one thread
        definition = json.loads(vocabularies.byte_level)
        special = {token["content"] for token in definition["added_tokens"]}
        alphabet = byte_alphabet()
        ranks = {
            bytes(map(alphabet.get, token)): i
            for token, i in definition["model"]["vocab"].items()
            if token not in special
        }
        self.byte_level = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.any_length = Tokenizer.from_str(vocabularies.byte_level)
        self.any_length.encode_special_tokens = True
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=vocabularies.pieces)
        self.piece_bytes = list(map(self._piece_bytes, range(self.pieces.get_piece_size())))
        self.byte_lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        self.byte_lengths[list(ranks.values())] = list(map(len, ranks))
        self.piece_lengths = np.array(list(map(len, self.piece_bytes)), np.int64)
        self.known: dict[str, tuple[bytes, bytes]] = {}

    def _piece_bytes(self, i: int) -> bytes:
        piece = self.pieces.id_to_piece(i)
        return bytes([int(piece[3:-1], 16)]) if self.pieces.is_byte(i) else piece.replace("\u2581", " ").encode()

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a text after a space; none if it isn't the join of its tokens."""
        text = " " + text
        if SPACE_AFTER_SPACE.search(text):
            words = WORD_START.split(text)
        else:
            words = [" " + word for word in text[1:].split(" ")]
        new = set(words).difference(self.known)
        if new:
            if len(self.known) + len(new) > CACHED_WORDS:
                self.known.clear()
                new = set(words)
            self._learn(list(new))
        a, b = zip(*map(self.known.__getitem__, words))
        if text == " " or b"" in b:
            return np.zeros(0, np.uint32), np.zeros(0, np.uint32)
        return np.frombuffer(b"".join(a), np.uint32), np.frombuffer(b"".join(b), np.uint32)

    def _learn(self, words: list[str]) -> None:
        """Add words to those known, most in one go; words that a tokenizer changes have no pieces."""
        # Long runs of white space overflow the faster library's stack.
        plain = [w for w in words if len(w) < 10_000 and not w[-1].isspace()]
        text = "".join(plain)
        pieces = self.pieces.encode(text[1:], num_threads=1)
        if b"".join(map(self.piece_bytes.__getitem__, pieces)) == text.encode():
            ends = np.cumsum([len(word.encode()) for word in plain])
            sides = []
            for ids, lengths in (
                (self.byte_level.encode_ordinary(text), self.byte_lengths),
                (pieces, self.piece_lengths),
            ):
                data = np.array(ids, np.uint32)
                stops = (4 * (np.searchsorted(np.cumsum(lengths[data]), ends) + 1)).tolist()
                sides.append(map(data.tobytes().__getitem__, map(slice, [0, *stops], stops)))
            self.known.update(zip(plain, zip(*sides)))
            words = set(words).difference(plain)
        for word in words:
            ids = self.any_length.encode(word, add_special_tokens=False).ids
            # The space put before a text only shows if the text isn't empty.
            pieces = self.pieces.encode(word[1:], num_threads=1) or [self.pieces.piece_to_id("\u2581")]
            same = b"".join(map(self.piece_bytes.__getitem__, pieces)) == word.encode()
            self.known[word] = array("I", ids).tobytes(), array("I", pieces if same else ()).tobytes()


@lru_cache(maxsize=1)
def pair_encoder(vocabularies: Vocabularies) -> PairEncoder:
    """The process's tokenizers, shared by all its tasks."""
    return PairEncoder(vocabularies)


def merge_in_lockstep(end_a: np.ndarray, end_b: np.ndarray, first_a: np.ndarray, first_b: np.ndarray):
    """Links and cuts of many texts laid end to end.

    ``end_a`` and ``end_b`` hold the last byte's place of each token, ``first_a`` and ``first_b`` the first
    tokens of each text. Returns the two sides of all links and the last tokens of all groups,
    each in the order of the texts.
    """
    near = np.flatnonzero(np.arange(len(end_a)) % LANE_TOKENS < 32)
    other = np.minimum(np.searchsorted(end_b, end_a[near]), len(end_b) - 1)
    common = end_b[other] == end_a[near]
    near, other = near[common] + 1, other[common] + 1
    _, one = np.unique(near // LANE_TOKENS, return_index=True)
    start_a, at = np.unique(np.concatenate([first_a, near[one], [len(end_a)]]), return_index=True)
    start_b = np.concatenate([first_b, other[one], [len(end_b)]])[at]
    a, b, stop = start_a[:-1], start_b[:-1], start_a[1:]
    links_a, links_b, cuts_a, cuts_b = [], [], [], []
    while len(a):
        links_a.append(a)
        links_b.append(b)
        here, there = end_a[a], end_b[b]
        both = here == there
        cuts_a.append(a[both])
        cuts_b.append(b[both])
        a, b = a + (here <= there), b + (there <= here)
        going = a < stop
        if not going.all():
            a, b, stop = a[going], b[going], stop[going]
    link_a, link_b = np.concatenate(links_a), np.concatenate(links_b)
    order = np.argsort(link_a + link_b)
    return link_a[order], link_b[order], np.sort(np.concatenate(cuts_a)), np.sort(np.concatenate(cuts_b))


@dataclass(frozen=True)
class Aligned:
    """Tokens, links and groups of several texts; all places count from the first text's first token."""

    ids_a: np.ndarray
    ids_b: np.ndarray
    starts_a: np.ndarray
    """First token of each text, and the number of all tokens."""
    starts_b: np.ndarray
    link_a: np.ndarray
    link_b: np.ndarray
    cut_a: np.ndarray
    """Last token of each group."""
    cut_b: np.ndarray


def align(tokens: list[tuple[np.ndarray, np.ndarray]], encoder: PairEncoder) -> Aligned:
    """Merge the token sequences of texts; at least one must have tokens."""
    sides = []
    for side, lengths in zip(zip(*tokens), (encoder.byte_lengths, encoder.piece_lengths)):
        ids = np.concatenate(side)
        sides.append((ids, np.cumsum([0, *map(len, side)]), np.cumsum(lengths[ids])))
    (ids_a, starts_a, end_a), (ids_b, starts_b, end_b) = sides
    filled = np.flatnonzero(np.diff(starts_a))
    return Aligned(
        ids_a, ids_b, starts_a, starts_b, *merge_in_lockstep(end_a, end_b, starts_a[filled], starts_b[filled])
    )


def _blocks(batches: Iterator[pa.RecordBatch], encoder: PairEncoder) -> Iterator[tuple[list, Aligned | None]]:
    """Ids and alignment of documents, about ``BLOCK_TOKENS`` at a time; no alignment without tokens."""
    ids, tokens, size = [], [], 0
    for batch in batches:
        for at in range(0, len(batch), 64):
            part = batch.slice(at, 64)
            ids += part["doc_id"].to_pylist()
            new = [encoder.encode(text or "") for text in part["text"].to_pylist()]
            tokens += new
            size += sum(len(a) for a, _ in new)
            if size >= BLOCK_TOKENS:
                yield ids, align(tokens, encoder)
                ids, tokens, size = [], [], 0
    if ids:
        yield ids, align(tokens, encoder) if size else None


def align_documents(docs: DataFrame, vocabularies: Vocabularies) -> DataFrame:
    """Tokens of every document by both tokenizers, their links, and the last tokens of their groups.

    Links are pairs of places ``link_a[i]``, ``link_b[i]`` in the token lists ``a`` and ``b``, and so
    are the groups' ends ``cut_a[i]``, ``cut_b[i]``.
    """
    bound_batches(docs.sparkSession)
    names = ["a", "b", "link_a", "link_b", "cut_a", "cut_b"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, found in _blocks(batches, pair_encoder(vocabularies)):
            lists = [[[]] * len(ids)] * 6
            if found:
                a, b = found.starts_a, found.starts_b
                cut = lambda values, places, starts: np.split(values, np.searchsorted(places, starts[1:-1]))
                links = cut(found.link_a, found.link_a, a), cut(found.link_b, found.link_a, a)
                groups = cut(found.cut_a, found.cut_a, a), cut(found.cut_b, found.cut_a, a)
                lists = [np.split(found.ids_a, a[1:-1]), np.split(found.ids_b, b[1:-1])]
                lists += [[x - s for x, s in zip(side, starts)] for pair in (links, groups) for side, starts in zip(pair, (a, b))]
            kind = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(ids), *(pa.array(x, kind) for x in lists)], ["doc_id", *names])

    schema = StructType([docs.schema["doc_id"], *(StructField(n, ArrayType(LongType())) for n in names)])
    return docs.select("doc_id", "text").mapInArrow(run, schema)


@lru_cache(maxsize=8)
def _numerals(count: int, mark: str) -> np.ndarray:
    return np.array([f"{i}{mark}" for i in range(count)], "S")


def _group_digests(found: Aligned) -> list[str]:
    """SHA-256 of each text's groups: ids of both sides, joined by ``,`` within a side, ``|`` and ``;``."""
    groups_a, groups_b = (np.diff(cut, prepend=-1) for cut in (found.cut_a, found.cut_b))
    before_a = np.repeat(found.cut_b + 1 - groups_b, groups_a)  # tokens of the other side written earlier
    before_b = np.repeat(found.cut_a + 1, groups_b)
    most = int(max(found.ids_a.max(), found.ids_b.max())) + 1
    written = np.empty(len(found.ids_a) + len(found.ids_b), f"S{len(str(most)) + 1}")
    for ids, before, cut, mark in (
        (found.ids_a, before_a, found.cut_a, "|"),
        (found.ids_b, before_b, found.cut_b, ";"),
    ):
        numerals = _numerals(most, ",")[ids]
        numerals[cut] = _numerals(most, mark)[ids[cut]]
        written[np.arange(len(ids)) + before] = numerals
    bounds = (found.starts_a + found.starts_b).tolist()
    return [
        hashlib.sha256(written[i:j].tobytes().translate(None, b"\0")[:-1]).hexdigest() if j > i else ""
        for i, j in zip(bounds, bounds[1:])
    ]


COUNTS = ("n_a", "n_b", "n_groups", "n_links")


def count_links(docs: DataFrame, vocabularies: Vocabularies) -> DataFrame:
    """Per document: numbers of tokens, groups and links, and how common its links are.

    The count of a link is how many links of all documents join the same two ids. ``n_best`` counts
    the links whose count is the highest of their second id, ties included, and ``count_sum`` sums
    the counts. ``groups_sha256`` is a digest of the groups, empty without tokens.

    Counts of a block of texts are summed before the shuffle, and only distinct pairs return to it.
    """
    bound_batches(docs.sparkSession)

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, found in _blocks(batches, pair_encoder(vocabularies)):
            n = len(ids)
            pairs = times = places = np.zeros(0, np.int64)
            counts, digests, sizes = np.zeros((4, n), np.int64), [""] * n, np.zeros(n, np.int64)
            if found:
                links = found.ids_a[found.link_a].astype(np.int64) << PAIR_BITS | found.ids_b[found.link_b]
                pairs, place = np.unique(links, return_inverse=True)
                times = np.bincount(place)
                link_starts = np.searchsorted(found.link_a, found.starts_a)
                cut_starts = np.searchsorted(found.cut_a, found.starts_a)
                counts = np.diff([found.starts_a, found.starts_b, cut_starts, link_starts])
                digests = _group_digests(found)
                row = np.repeat(np.arange(n), counts[3])
                entries, repeats = np.unique(row * len(pairs) + place, return_counts=True)
                sizes = np.bincount(entries // len(pairs), minlength=n)
                places = np.stack([entries % len(pairs), repeats], axis=1).ravel()
            cuts = 2 * np.cumsum([0, *sizes])
            rows = [
                {"doc_id": i, **dict(zip(COUNTS, c)), "groups_sha256": d, "entries": places[s:e].astype("<u4").tobytes()}
                for i, c, d, s, e in zip(ids, counts.T.tolist(), digests, cuts, cuts[1:])
            ]
            yield pa.RecordBatch.from_pylist(
                [{"block": uuid4().int >> 65, "docs": rows, "pairs": pairs.tolist(), "times": times.tolist()}],
                to_arrow_schema(block_schema),
            )

    doc_type = StructType(
        [
            docs.schema["doc_id"],
            *(StructField(c, LongType()) for c in COUNTS),
            StructField("groups_sha256", StringType()),
            StructField("entries", BinaryType()),
        ]
    )
    numbers = ArrayType(LongType())
    block_schema = StructType(
        [
            StructField("block", LongType()),
            StructField("docs", ArrayType(doc_type)),
            StructField("pairs", numbers),
            StructField("times", numbers),
        ]
    )
    blocks = saved(docs.select("doc_id", "text").mapInArrow(summarise, block_schema), "token-links")
    listed = blocks.select("block", F.posexplode(F.arrays_zip("pairs", "times")).alias("at", "x"))
    totals = listed.groupBy(F.col("x.pairs").alias("pair")).agg(F.sum("x.times").alias("total"))
    second = F.col("pair").bitwiseAND(F.lit((1 << PAIR_BITS) - 1))
    ranked = totals.withColumn("highest", F.max("total").over(Window.partitionBy(second)))
    told = (
        listed.select("block", "at", F.col("x.pairs").alias("pair"))
        .join(ranked, "pair")
        .groupBy("block")
        .agg(F.sort_array(F.collect_list(F.struct("at", "total", (F.col("total") == F.col("highest")).alias("best")))).alias("told"))
    )
    result = StructType(
        [*(f for f in doc_type if f.name != "entries"), StructField("n_best", LongType()), StructField("count_sum", LongType())]
    )

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, told in zip(batch["docs"].to_pylist(), batch["told"].to_pylist()):
                total = np.array([t["total"] for t in told or ()], np.int64)
                best = np.array([t["best"] for t in told or ()], np.int64)
                for row in rows:
                    place, times = np.frombuffer(row.pop("entries"), "<u4").reshape(-1, 2).T.astype(np.int64)
                    row |= {"n_best": int(best[place] @ times), "count_sum": int(total[place] @ times)}
                yield pa.RecordBatch.from_pylist(rows, to_arrow_schema(result))

    return blocks.select("block", "docs").join(told, "block", "left").mapInArrow(finish, result)


def token_links_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents: how the tokens of two public tokenizers correspond."""
    found = count_links(read_table(spark, tables_dir, "documents"), read_vocabularies())
    return found.select("doc_id", *COUNTS, "n_best", "count_sum", "groups_sha256")
