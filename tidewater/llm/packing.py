"""Packing tokenised documents into training sequences of fixed length.

Documents are joined into sequences of at most ``SEQUENCE_TOKENS`` tokens with as little room
left over as possible, and only documents longer than a sequence are cut. Pieces are first put,
longest first, where they fit best. Then a local search works on the sequences that are not
full: the emptiest gives a piece away, or exchanges one or two of its pieces for a smaller one,
whenever that raises the sum of squared fills. Squares reward fuller sequences at the cost of
emptier ones, so the emptiest drain until they can be dropped.

Pieces are dealt by hash into groups of bounded size, each packed by one task; only the last
sequences of a group can stay partly empty. Every token covers at least one byte, so the bytes of
the texts bound the tokens of a group.

A null text counts as empty and packs as its end token alone. Repeated rows are packed each.
"""

from __future__ import annotations

import os
import zlib
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StructField, StructType
from tokenizers import Tokenizer

from tidewater.llm.text import read_table, text_function, utf8

SEQUENCE_TOKENS = 2048
END_ID = 0
GROUP_BYTES = 16_000_000
"""Text in one group; each document counts as 1,000 bytes more, which bounds their number."""
CACHED_WORDS = 600_000
SIGNS = b".,;:!?*&#%$"
"""Signs that a tokenizer keeps apart from the letters before them, as one run."""

PIECE_TYPE = ArrayType(
    StructType(
        [
            StructField("piece", IntegerType()),
            StructField("start", LongType()),
            StructField("length", LongType()),
            StructField("ids_crc32", LongType()),
            StructField("ids", BinaryType()),
        ]
    )
)


class WordTokenizer:
    """Token ids of texts, word by word, with the ids of recent words kept.

    Only for tokenizers that ignore case, drop white space and never join tokens across it, nor
    across the border between letters and other signs, and that mark the last token of a word
    with ``</w>``. Ids are little-endian unsigned 32-bit integers.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one task, one thread
        self.tokenizer = Tokenizer.from_str(definition)
        self.known: dict[bytes, bytes] = {}
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True

    def encode(self, text: bytes) -> bytes:
        words = (text if b"<|" in text else text.lower()).split()
        new = set(words).difference(self.known)
        if new:
            if len(self.known) + len(new) > CACHED_WORDS:
                self.known.clear()
                new = set(words)
            self._learn(new)
        return b"".join(map(self.known.__getitem__, words))

    def _learn(self, words: set[bytes]) -> None:
        """Add words to those known; letters and the signs after them are looked up apart."""
        parts = {w: (body, w[len(body) :]) for w in words if (body := w.rstrip(SIGNS)) and len(body) < len(w)}
        split = {w: p for w, p in parts.items() if p[0].decode("utf-8", "replace").lower().isalpha()}
        missing = words.difference(split).union(*split.values()).difference(self.known)
        texts = {w: w.decode("utf-8", "replace") for w in missing}
        # In lower case some letters turn into a letter and a mark, which joins the sign after it.
        plain = [w for w, text in texts.items() if text.lower().isalpha()]
        ids = np.array(self.tokenizer.encode(" ".join(map(texts.get, plain)), add_special_tokens=False).ids, "<u4")
        ends = np.flatnonzero(self.ends_word[ids]) + 1 if len(ids) else ids
        if len(ends) == len(plain):
            data, stops = ids.tobytes(), (4 * ends).tolist()
            self.known.update(zip(plain, map(data.__getitem__, map(slice, [0, *stops], stops))))
            missing = missing.difference(plain)
        for word in missing:
            found = self.tokenizer.encode(texts[word], add_special_tokens=False).ids
            self.known[word] = np.array(found, "<u4").tobytes()
        self.known.update((w, self.known[body] + self.known[signs]) for w, (body, signs) in split.items())


@lru_cache(maxsize=1)
def word_tokenizer(definition: str) -> WordTokenizer:
    """The process's tokenizer, shared by all its tasks."""
    return WordTokenizer(definition)


def token_pieces(text: str, definition: str, keep_ids: bool = False) -> Column:
    """Pieces of a text column: number, start, length, checksum and, if wanted, the ids themselves."""
    width = 4 * SEQUENCE_TOKENS
    end = np.array([END_ID], "<u4").tobytes()

    def cut(texts: pa.Array) -> pa.Array:
        encode = word_tokenizer(definition).encode
        rows = []
        for value in utf8(texts):
            ids = encode(value) + end
            rows.append(
                [
                    {
                        "piece": i,
                        "start": i * SEQUENCE_TOKENS,
                        "length": len(part := ids[at : at + width]) // 4,
                        "ids_crc32": zlib.crc32(part),
                        "ids": part if keep_ids else None,
                    }
                    for i, at in enumerate(range(0, len(ids), width))
                ]
            )
        kinds = {"piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids_crc32": pa.int64()}
        return pa.array(rows, pa.list_(pa.struct(kinds | {"ids": pa.binary()})))

    return text_function(cut, PIECE_TYPE)(text)


def best_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Sequence number of each piece: longest first, each into the fullest sequence with room."""
    place = np.zeros(len(lengths), np.int64)
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set if some sequence has exactly r tokens of room
    used = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            number = with_room[room].pop()
            if not with_room[room]:
                rooms &= ~(1 << room)
        else:
            room, number, used = capacity, used, used + 1
        place[i] = number
        left = room - size
        if left:
            with_room[left].append(number)
            rooms |= 1 << left
    return place


def exchange_pieces(lengths: np.ndarray, place: np.ndarray, capacity: int) -> np.ndarray:
    """Improve ``place`` by moves and exchanges until none raises the sum of squared fills.

    From the emptiest sequence on, each gives away one piece, or one or two pieces for a smaller
    one, to the sequence where this gains most. Moving d tokens from fill s to fill t changes the
    sum by 2 d (t - s + d).
    """
    place = place.copy()
    fill = np.bincount(place, lengths).astype(np.int64)
    fewest = -(-int(lengths.sum()) // capacity)
    active = np.flatnonzero(fill[place] < capacity)
    changed = True
    while changed and np.count_nonzero(fill) > fewest:
        changed = False
        donors = np.flatnonzero((fill > 0) & (fill < capacity))
        for donor in donors[np.argsort(fill[donors], kind="stable")].tolist():
            while 0 < fill[donor] < capacity:
                active = active[fill[place[active]] < capacity]
                own = active[place[active] == donor]
                others = active[place[active] != donor]
                if not len(others):
                    break
                given = [(int(a),) for a in own]
                sums = lengths[own][:, None] + lengths[own][None, :]
                _, first = np.unique(np.triu(sums, 1), return_index=True)
                pairs = [divmod(int(i), len(own)) for i in first]
                given += [(int(own[i]), int(own[j])) for i, j in pairs if i < j]
                target = fill[place[others]]
                best, step = 0, None
                for pieces in given:
                    size = int(lengths[list(pieces)].sum())
                    taken = (lengths[others], np.zeros_like(others)) if len(pieces) == 1 else (lengths[others],)
                    for kind, back in enumerate(taken):
                        moved = size - back
                        fits = (moved > 0) & (moved <= capacity - target)
                        gain = np.where(fits, 2 * moved * (target - fill[donor] + moved), 0)
                        top = int(gain.argmax())
                        if gain[top] > best:
                            best, step = int(gain[top]), (pieces, int(others[top]), kind == 0)
                if step is None:
                    break
                pieces, other, exchanged = step
                receiver = place[other]
                moved = int(lengths[list(pieces)].sum()) - (int(lengths[other]) if exchanged else 0)
                place[list(pieces)] = receiver
                if exchanged:
                    place[other] = donor
                fill[receiver] += moved
                fill[donor] -= moved
                changed = True
    return place


def pack_group(lengths: np.ndarray, capacity: int = SEQUENCE_TOKENS) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece of a group."""
    place = exchange_pieces(lengths, best_fit(lengths, capacity), capacity)
    order = np.argsort(place, kind="stable")
    ends = np.cumsum(lengths[order])
    first = np.flatnonzero(np.diff(place[order], prepend=-1))
    sizes = np.diff(np.append(first, len(order)))
    offset = np.empty(len(lengths), np.int64)
    offset[order] = ends - lengths[order] - np.repeat(ends[first] - lengths[order][first], sizes)
    return place, offset


def _pack_table(pieces: pa.Table) -> pa.Table:
    place, offset = pack_group(pieces["length"].to_numpy())
    group = pieces["group"].to_numpy().astype(np.int64)
    numbered = pieces.drop_columns(["group"]).append_column("sequence_id", pa.array((group << 32) + place))
    return numbered.append_column("offset", pa.array(offset))


def pack_documents(docs: DataFrame, definition: str, keep_ids: bool = False) -> DataFrame:
    """One row per piece of each document: where it starts there, and its sequence and offset.

    ``definition`` is the tokenizer's JSON text. With ``keep_ids`` the token ids come along as
    little-endian 32-bit integers, ready to be written out sequence by sequence.
    """
    size = docs.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 1000)).first()[0] or 0
    groups = size // GROUP_BYTES + 1
    pieces = docs.select("doc_id", F.explode(token_pieces("text", definition, keep_ids)).alias("p"))
    flat = pieces.select("doc_id", "p.*") if keep_ids else pieces.select("doc_id", "p.*").drop("ids")
    dealt = flat.withColumn("group", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))
    schema = StructType([*flat.schema, StructField("sequence_id", LongType()), StructField("offset", LongType())])
    return dealt.groupBy("group").applyInArrow(_pack_table, schema)


def read_tokenizer(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """A tokenizer's JSON text, read by the driver so that executors need no file.

    The folder defaults to that in the environment variable TOKENIZER_DIR.
    """
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def pack_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as pieces placed in sequences."""
    return pack_documents(read_table(spark, tables_dir, "documents"), read_tokenizer())
