"""Token alignment against a plain version, with the tokenizers' own encoders on whole texts."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from tidewater.llm import alignment

TEXTS = [
    None, "", " ", "  two  spaces ", "Hello there, general.", "naïve café 中文字 😀​!", "tab\tand\nlines \n\n  end",
    "it's <|endoftext|> <s> here", "a▁b", "x" * 3000, " " * 12_000 + "wide", "don't stop123,456 " * 900, "Hello there, general.",
]


def _plain(vocabularies: alignment.Vocabularies) -> list[tuple]:
    byte_level = Tokenizer.from_str(vocabularies.byte_level)
    byte_level.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_proto=vocabularies.pieces)
    alphabet = alignment.byte_alphabet()
    found, counts = [], Counter()
    for text in TEXTS:
        a = byte_level.encode(" " + (text or ""), add_special_tokens=False).ids
        b = pieces.encode(text or "")
        bytes_a = [bytes(alphabet[c] for c in byte_level.id_to_token(i)) for i in a]
        bytes_b = [
            bytes([int(pieces.id_to_piece(i)[3:-1], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode()
            for i in b
        ]
        if not text or not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
            found.append(([], [], [], []))
            continue
        end_a, end_b = (np.cumsum(list(map(len, x))).tolist() for x in (bytes_a, bytes_b))
        links, groups, i, j, first = [], [], 0, 0, (0, 0)
        while i < len(a):
            links.append((a[i], b[j]))
            x, y = end_a[i], end_b[j]
            i, j = i + (x <= y), j + (y <= x)
            if x == y:
                groups.append(",".join(map(str, a[first[0] : i])) + "|" + ",".join(map(str, b[first[1] : j])))
                first = i, j
        counts.update(links)
        found.append((a, b, links, groups))
    best = Counter()
    for (_, second), n in counts.items():
        best[second] = max(best[second], n)
    return [
        (len(a), len(b), len(groups), len(links), hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "",
         sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links))
        for a, b, links, groups in found
    ]


def test_counts_match_plain_version(spark):
    vocabularies = alignment.read_vocabularies(os.environ["TOKENIZER_DIR"])
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(TEXTS)], "doc_id long, text string, pairs int")
    found = sorted(map(tuple, alignment.count_links(docs, vocabularies).collect()))
    assert [r[1:] for r in found] == _plain(vocabularies)
    assert alignment.count_links(docs.limit(0), vocabularies).count() == 0


def test_links_and_cuts_of_each_text(spark):
    vocabularies = alignment.read_vocabularies(os.environ["TOKENIZER_DIR"])
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    encoder = alignment.pair_encoder(vocabularies)
    for row in alignment.align_documents(docs, vocabularies).collect():
        end_a, end_b = np.cumsum(encoder.byte_lengths[row["a"]]), np.cumsum(encoder.piece_lengths[row["b"]])
        start_a, start_b = end_a - encoder.byte_lengths[row["a"]], end_b - encoder.piece_lengths[row["b"]]
        overlap = [(i, j) for i in range(len(end_a)) for j in range(np.searchsorted(end_b, start_a[i], "right"), len(end_b))
                   if start_b[j] < end_a[i]] if len(end_a) < 2000 else None
        if overlap is not None:
            assert list(zip(row["link_a"], row["link_b"])) == overlap
        assert end_a[row["cut_a"]].tolist() == end_b[row["cut_b"]].tolist() == sorted(set(end_a.tolist()) & set(end_b.tolist()))
