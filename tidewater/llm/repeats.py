"""Removing passages that repeat, within a text or across a whole collection.

A byte goes if a string of ``PASSAGE`` bytes that covers it also starts earlier. Repeats are found
with a run-length index: the suffixes of a text are sorted, the characters before them form its
Burrows-Wheeler transform, and only the transform's runs are kept, with the place of the suffix at
each run's head and of the one above it. Between two such places, the longest earlier match of
a suffix follows from that of the suffix before it, one byte shorter. So lengths and places of
matches for every position stream out of a few samples, and repetitive texts have few runs.

No index spans the collection. Windows of ``PASSAGE`` bytes are dealt by the smallest hash among
the short strings inside them, which equal windows share wherever they stand. Neighbouring
windows mostly share it too and travel together as one stretch. Stretches whose hash occurs
only once are dropped before any text moves; the others are indexed in blocks of bounded size,
whole hashes at a time. Copies of a stretch met in the same batch are settled there, so
that a passage found in very many texts sends one stretch for each batch.

Texts are taken as UTF-8 bytes; null counts as empty. A null id counts as the smallest. Equal rows
get equal results: they are one document, not copies of each other. Rows that share an id but not
the text are told apart by their texts' checksums, in that order.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.text import bound_batches, read_table, text_function, utf8

PASSAGE = 100
GRAM = 37
"""Length of the strings whose hashes deal the windows out."""
WINDOWS = PASSAGE - GRAM + 1
"""Strings of that length in a window, a power of two; also the most windows in a stretch.

One string can be the smallest of so many windows in a row. Shorter stretches would cut them in two and make
single passages look repeated."""
CHUNK = 1 << 17
INDEX_BYTES = 200_000
"""Text indexed at a time; more only if a single hash has more."""
GROUP_BYTES = 8_000_000
"""Text of the collection for each group of stretches."""
START = 5
"""Bytes that suffixes are first sorted by; with a place in the text they fit one number."""
MULTIPLIER = 0x9E3779B97F4A7C15
NO_ID = -(2**63)


@lru_cache(maxsize=2)
def _powers(base: int) -> np.ndarray:
    steps = np.full(CHUNK + PASSAGE, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps)


def stretches(text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, number of windows and hash of each stretch of a text given as bytes.

    The last array tells where the hash occurs again within a window, as it does if the stretch
    holds two equal windows.
    """
    found = []
    up, down = _powers(MULTIPLIER), _powers(pow(MULTIPLIER, -1, 1 << 64))
    for at in range(0, len(text) - PASSAGE + 1, CHUNK):
        part = text[at : at + CHUNK + PASSAGE - 1]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(up[: len(part)] * (part + np.uint64(1)), out=sums[1:])
        low = (sums[GRAM:] - sums[:-GRAM]) * down[: len(sums) - GRAM]
        low = (low ^ (low >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        low ^= low >> np.uint64(32)
        again = np.zeros(len(low), bool)
        width = 1
        while width < WINDOWS:
            a, b = low[:-width], low[width:]
            again = (a == b) | np.where(a < b, again[:-width], again[width:])
            low = np.minimum(a, b)
            width *= 2
        first = np.flatnonzero(np.append(True, low[1:] != low[:-1]))
        size = np.diff(np.append(first, len(low)))
        pieces = -(-size // WINDOWS)
        inner = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        start = np.repeat(first, pieces) + WINDOWS * inner
        size = np.minimum(np.repeat(size, pieces) - WINDOWS * inner, WINDOWS)
        found.append((start + at, size, low[start].view(np.int64), np.logical_or.reduceat(again, start)))
    if not found:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, bool),)
    return tuple(map(np.concatenate, zip(*found)))


def _sorted_places(key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of non-negative keys in rising order, and the keys' dense ranks in that order.

    Key and place are sorted as one number where both fit.
    """
    bits = len(key).bit_length()
    if int(key.max()).bit_length() + bits > 63:
        order = np.argsort(key)
        key = key[order]
    else:
        key = np.sort(key << bits | np.arange(len(key)))
        order = key & ((1 << bits) - 1)
        key >>= bits
    return order, np.cumsum(np.append(False, key[1:] != key[:-1]), dtype=np.int32)


def run_index(text: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The run-length index of a text: places of run heads, of the suffixes above, and match lengths.

    ``text`` holds a 0 after each of its strings and bytes plus one elsewhere; ``stop`` is the place of
    the 0 after each position. Suffixes are sorted by their first characters, then by twice as many
    each time; strings that end alike are ordered by place.
    """
    n = len(text)
    left = stop - np.arange(n)
    key = text.astype(np.int64)
    for width in range(1, START):
        after = np.append(text[width:], np.zeros(width, text.dtype))
        key = key << 9 | np.where(left >= width, after, 0)
    ranks, width = [], START
    while True:
        order, dense = _sorted_places(key)
        if dense[-1] == n - 1:
            break
        rank = np.empty(n, np.int32)
        rank[order] = dense
        ranks.append((width, rank))
        if left.max() < 2 * width:  # one round is left, and only for strings that are still alike
            same = dense[1:] == dense[:-1]
            alike = np.append(False, same) | np.append(same, False)
            some = order[alike]
            after = np.where(left[some] >= width, rank[np.minimum(some + width, n - 1)], stop[some])
            order[alike] = some[np.argsort(rank[some] * np.int64(n + 1) + after)]
            break
        after = np.append(rank[width:], np.zeros(width, np.int32))
        key = rank * np.int64(n + 1) + np.where(left >= width, after, stop)
        width *= 2
    before = text[order - 1]
    heads = np.flatnonzero((before[1:] != before[:-1]) | (before[1:] == 0)) + 1
    place, above = order[heads], order[heads - 1]
    length = np.zeros(len(heads), np.int64)
    most = np.minimum(left[place], left[above])
    for width, rank in reversed(ranks):
        a, b = np.minimum(place + length, n - 1), np.minimum(above + length, n - 1)
        length += width * (rank[a] == rank[b])
    for _ in range(START - 1):
        a, b = np.minimum(place + length, n - 1), np.minimum(above + length, n - 1)
        length += text[a] == text[b]
    top = order[0]
    by_place = np.argsort(np.append(place, top))
    return (
        np.append(place, top)[by_place],
        np.append(above, top)[by_place],
        np.append(np.minimum(length, most), 0)[by_place],
    )


def seen_earlier(strings: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """For all strings joined, each followed by one more position: which windows start earlier too.

    Also returns where each string begins.
    """
    sizes = np.fromiter(map(len, strings), np.int64, len(strings)) + 1
    ends = np.cumsum(sizes)
    text = np.frombuffer(b"\0".join(strings) + b"\0", np.uint8).astype(np.int16) + 1
    text[ends - 1] = 0
    place, above, length = run_index(text, np.repeat(ends - 1, sizes))
    here = np.arange(len(text))
    sample = np.searchsorted(place, here, "right") - 1
    shift = here - place[sample]
    known = sample >= 0
    match = np.where(known & (length[sample] - shift >= PASSAGE), above[sample] + shift, here)
    while True:  # follow matches to the first suffix of each group of equal windows
        further = match[match]
        if (further == match).all():
            break
        match = further
    first = here.copy()
    first[match[::-1]] = here[::-1]
    return first[match] < here, ends - sizes


def _variant(text: bytes) -> int:
    return zlib.crc32(text) >> 1 << 32


def _list_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash, document and place of all stretches.

    If a hash occurs twice in a batch, one row speaks for it and counts double; the others need no
    partner any more and travel under hashes of their own.
    """
    for batch in batches:
        keys, docs, places, doubles = [], [], [], []
        for doc, text in zip(batch["doc"].to_pylist(), utf8(batch["text"])):
            start, _, key, again = stretches(np.frombuffer(text, np.uint8))
            keys.append(key)
            doubles.append(again)
            docs.append(np.full(len(key), doc))
            places.append(start + _variant(text))
        if not keys:
            continue
        key, doc, place = map(np.concatenate, (keys, docs, places))
        _, first, group, count = np.unique(key, return_index=True, return_inverse=True, return_counts=True)
        repeated = (count[group] > 1) | np.concatenate(doubles)
        own = first[group] != np.arange(len(key))
        key = np.where(own, key ^ (place * np.int64(0x5851F42D4C957F2D) + doc), key)
        yield pa.RecordBatch.from_arrays(
            [pa.array(key), pa.array(doc), pa.array(place), pa.array(1 + repeated.astype(np.int32))],
            ["key", "doc", "place", "times"],
        )


CUT_SCHEMA = "key long, doc long, place long, windows int, stretch binary"


def _cut_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text of stretches whose hash is repeated; null where an earlier copy is in the same batch."""
    for batch in batches:
        rows = []
        for doc, packed, places in zip(*(batch[c].to_pylist() for c in ("doc", "packed", "places"))):
            text = zstandard.decompress(packed)
            start, size, key, _ = stretches(np.frombuffer(text, np.uint8))
            variant = _variant(text)
            wanted = np.isin(start + variant, places)
            for s, n, k in zip(start[wanted].tolist(), size[wanted].tolist(), key[wanted].tolist()):
                rows.append((doc, s + variant, n, k, text[s : s + n + PASSAGE - 1]))
        rows.sort()
        seen: dict[bytes, tuple] = {}
        copies = [seen.setdefault(row[4], row)[:2] != row[:2] for row in rows]
        doc, place, size, key, stretch = zip(*rows) if rows else ((),) * 5
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(key, pa.int64()),
                pa.array(doc, pa.int64()),
                pa.array(place, pa.int64()),
                pa.array(size, pa.int32()),
                pa.array([None if c else s for c, s in zip(copies, stretch)], pa.binary()),
            ],
            ["key", "doc", "place", "windows", "stretch"],
        )


def _match_stretches(group: pa.Table) -> pa.Table:
    """First place and end of each run of bytes to remove in a group of stretches."""
    told = group.filter(group["stretch"].is_null())
    found = [(told["doc"].to_numpy(), told["place"].to_numpy(), told["windows"].to_numpy() + PASSAGE - 1)]
    rest = group.filter(group["stretch"].is_valid()).sort_by([("key", "ascending")])
    key = rest["key"].to_numpy()
    first = np.flatnonzero(np.append(True, key[1:] != key[:-1])) if len(key) else key
    size = np.add.reduceat(rest["windows"].to_numpy().astype(np.int64) + PASSAGE, first) if len(key) else key
    block = (np.cumsum(size) - size) // INDEX_BYTES
    cuts = [*first[np.flatnonzero(np.diff(block, prepend=-1))].tolist(), len(key)]
    for start, stop in zip(cuts, cuts[1:]):
        part = rest.slice(start, stop - start).sort_by([("doc", "ascending"), ("place", "ascending")])
        # Equal rows are one document.
        doc, place = part["doc"].to_numpy(), part["place"].to_numpy()
        new = np.append(True, (doc[1:] != doc[:-1]) | (place[1:] != place[:-1]))
        part, doc, place = part.filter(pa.array(new)), doc[new], place[new]
        removed, begin = seen_earlier(part["stretch"].to_pylist())
        edges = np.diff(removed.astype(np.int8), prepend=0)
        low, high = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        row = np.searchsorted(begin, low, "right") - 1
        found.append((doc[row], place[row] + low - begin[row], high - low + PASSAGE - 1))
    doc, place, length = map(np.concatenate, zip(*found))
    return pa.table({"doc": doc, "place": place, "length": length.astype(np.int32)})


RESULT_SCHEMA = "doc long, n_bytes long, n_removed long, n_spans long, kept binary"


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc, packed, found in zip(*(batch[c].to_pylist() for c in ("doc", "packed", "found"))):
            text = zstandard.decompress(packed)
            if not found:
                rows.append((doc, len(text), 0, 0, text))
                continue
            variant = _variant(text)
            edges = np.zeros(len(text) + 1, np.int32)
            for span in found:
                start = span["place"] - variant
                if 0 <= start < len(text):
                    edges[start] += 1
                    edges[start + span["length"]] -= 1
            gone = np.cumsum(edges[:-1]) > 0
            kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
            spans = int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))
            rows.append((doc, len(text), len(text) - len(kept), spans, kept))
        names = ["doc", "n_bytes", "n_removed", "n_spans", "kept"]
        types = [pa.int64()] * 4 + [pa.binary()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Rows ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` for all documents.

    ``kept`` holds the bytes that stay, and ``n_spans`` counts the runs of bytes removed.
    """
    bound_batches(docs.sparkSession)
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc"), "text")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = size // GROUP_BYTES + 1
    listed = texts.mapInArrow(_list_stretches, "key long, doc long, place long, times int")
    repeated = listed.withColumn("times", F.expr("sum(times) over (partition by key)")).filter("times > 1")
    places = repeated.groupBy("doc").agg(F.collect_set("place").alias("places"))
    # Both joins below read the same shuffled texts.
    pack = text_function(lambda column: pa.array([zstandard.compress(t, 1) for t in utf8(column)], pa.binary()), "binary")
    packed = texts.select("doc", pack("text").alias("packed"))
    cut = packed.join(places.hint("merge"), "doc").mapInArrow(_cut_stretches, CUT_SCHEMA)
    known_copy = F.xxhash64("doc", "place")
    dealt = cut.withColumn(
        "group", F.pmod(F.when(F.col("stretch").isNull(), known_copy).otherwise(F.col("key")), F.lit(groups))
    )
    removed = dealt.groupBy("group").applyInArrow(_match_stretches, "doc long, place long, length int")
    found = removed.groupBy("doc").agg(F.collect_list(F.struct("place", "length")).alias("found"))
    result = packed.join(found.hint("merge"), "doc", "left").mapInArrow(_remove, RESULT_SCHEMA)
    return result.select(F.nullif("doc", F.lit(NO_ID)).alias("doc_id"), "n_bytes", "n_removed", "n_spans", "kept")


def repeats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without their repeated passages: counts, and a digest of what is left."""
    found = remove_repeats(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
