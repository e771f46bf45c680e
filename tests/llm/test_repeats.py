"""Removal of repeated passages against a plain version that remembers every window."""

from __future__ import annotations

import numpy as np

from tidewater.llm import repeats


def _plain(documents: dict[int, str | None]) -> dict[int, tuple[int, int, int, bytes]]:
    seen, found = set(), {}
    for doc, text in sorted(documents.items()):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - 99):
            window = data[i : i + 100]
            if window in seen:
                gone[i : i + 100] = True
            seen.add(window)
        kept = bytes(b for b, g in zip(data, gone) if not g)
        spans = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        found[doc] = (len(data), int(gone.sum()), spans, kept)
    return found


def _texts() -> dict[int, str | None]:
    rng = np.random.default_rng(8)
    words = ["".join(map(chr, rng.choice([97, 98, 99, 233, 0x4E2D], rng.integers(1, 9)))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choice(words, n))
    shared = [prose(60) for _ in range(4)]
    texts = [None, "", "short", "a" * 5000, "ab\0" * 400, shared[0], shared[0][:99], shared[0][1:101]]
    for i in range(60):
        texts.append(prose(rng.integers(0, 40)) + shared[i % 4][i % 30 :] + prose(rng.integers(0, 40)))
    texts += texts[5:20] + [prose(30_000)]
    return dict(enumerate(texts))


def test_matches_plain_version(spark):
    texts = _texts()
    rows = [(i, t, "extra", -1) for i, t in texts.items()]
    rows.append(rows[10])  # a repeated row is the same document
    docs = spark.createDataFrame(rows, "doc_id long, text string, place string, key long").repartition(5)
    found = [tuple(r) for r in repeats.remove_repeats(docs).collect()]
    assert len(found) == len(rows)
    assert {r[0]: (r[1], r[2], r[3], bytes(r[4])) for r in found} == _plain(texts)


def test_null_id_and_no_documents(spark):
    rows = [(None, "x" * 50 + "y" * 70), (4, "x" * 50 + "y" * 70)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r["doc_id"]: r["n_removed"] for r in repeats.remove_repeats(docs).collect()} == {None: 0, 4: 120}
    assert repeats.remove_repeats(docs.limit(0)).count() == 0


def test_index_finds_the_matches_of_a_full_comparison():
    rng = np.random.default_rng(9)
    for letters in (1, 2, 5):
        base = rng.integers(97, 97 + letters, 160).astype(np.uint8).tobytes()
        strings = [base[i:j] for i, j in np.sort(rng.integers(0, 161, (40, 2)))]
        seen, expected = set(), []
        for string in strings:
            for i in range(len(string) + 1):
                window = string[i : i + 100]
                expected.append(len(window) == 100 and window in seen)
                seen.add(window)
        assert repeats.seen_earlier(strings)[0].tolist() == expected
