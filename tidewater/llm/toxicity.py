"""Toxicity scores that see through disguised spelling.

Insults are often hidden by digits for letters, signs between letters, spaced or repeated
letters. Such writing is treated as a noisy channel: for a disguised word, a lattice holds what
each sign may stand for, and the Viterbi path through it is the likeliest original under a
character trigram model of the collection's words. Words in plain letters stand for themselves.
The restored words are then scored.

Terms that tell toxic from other texts are learnt from labels: restored words, and their
beginnings, found in toxic documents far more often than chance allows. A text scores by its
strongest terms, so a long text isn't toxic for its length.

Null and empty texts have no terms and get the score of texts without any. Without labels of
both classes no term is learnt and all texts score alike.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from tidewater.llm.text import bound_batches, fold, labelled, read_table, text_function, utf8
from tidewater.session import cut_lineage

STANDS_FOR = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e", "(": "c",
}
"""Letters that digits and signs are written for."""

SPACED = re.compile(r"(?<!\S)(?:\S[ \t]+){2,}\S(?!\S)")
"""Three or more single characters in a row with white space between them."""

OUTER = ".,;:?\"'()[]{}<>*#%&=_-–—…«»“”„¿¡"
"""Punctuation that surrounds words and stands for nothing there."""

REPLACED, DROPPED, KEPT_SIGN, BREAK = 1.5, 2.5, 6.0, 1.0
"""Costs in nats of a letter written as a sign, of a sign or repeat without meaning, of a sign
that means itself, and of a space that is real."""
TOP_TERMS = 3
MAX_TERMS = 50_000
"""Most terms that a model holds, the most telling ones."""
MAX_FITTED = 20_000
"""Labelled documents, about, on which the final curve is fitted."""
CACHED_WORDS = 300_000
COUNTED_WORDS = 1_000_000
"""Distinct words that a task counts before it hands them on."""


@dataclass
class CharacterModel:
    """Interpolated trigram model over lower-case letters, with a space at either end of a word."""

    counts: dict[str, int]
    costs: dict[str, float] = field(default_factory=dict)

    def cost(self, three: str) -> float:
        """Nats for the last of three characters after the first two."""
        if three not in self.costs:
            get = self.counts.get
            one = (get(three[2], 0) + 0.1) / (get("", 0) + 100)
            two = (get(three[1:], 0) + 5 * one) / (get(three[1] + "*", 0) + 5)
            self.costs[three] = -math.log((get(three, 0) + 5 * two) / (get(three[:2] + "*", 0) + 5))
        return self.costs[three]


def character_counts(words: Counter[str]) -> Counter[str]:
    """How often characters, pairs and triples occur, and how often pairs and singles go on."""
    counts: Counter[str] = Counter()
    for word, n in words.items():
        text = f"  {word} "
        for i in range(2, len(text)):
            three = text[i - 2 : i + 1]
            for key in (three, three[1:], three[2], three[:2] + "*", three[1] + "*", ""):
                counts[key] += n
    return counts


def _meanings(sign: str, run: int) -> list[tuple[str, float]]:
    """What a run of one character may stand for, each with its cost."""
    if sign == " ":
        return [("", 0.0), (" ", BREAK)]
    if sign.isalpha():
        once = [(sign, 0.0 if run == 1 else DROPPED / 2)]
        return once if run == 1 else [*once, (sign * 2, 0.0 if run == 2 else DROPPED / 2)]
    letters = [(x * n, REPLACED) for x in STANDS_FOR.get(sign, "") for n in range(1, min(run, 2) + 1)]
    return [*letters, ("", DROPPED), (sign, KEPT_SIGN)]


def restore(written: str, model: CharacterModel) -> str:
    """The likeliest original of a disguised word, or of several with spaces between."""
    paths: dict[str, tuple[float, tuple]] = {"  ": (0.0, ())}
    for run in re.finditer(r"(.)\1*", written, re.DOTALL):
        reached: dict[str, tuple[float, tuple]] = {}
        for last, (cost, path) in paths.items():
            for letters, price in _meanings(run[1], len(run[0])):
                here, total = last, cost + price
                for letter in letters:
                    total += model.cost(here + letter)
                    here = here[1] + letter
                if here not in reached or total < reached[here][0]:
                    reached[here] = (total, (path, letters) if letters else path)
        paths = reached
    path = min(paths.items(), key=lambda p: p[1][0] + model.cost(p[0] + " "))[1][1]
    letters = []
    while path:
        path, last = path
        letters.append(last)
    return "".join(reversed(letters)).strip()


def restored_word(word: str, model: CharacterModel) -> str:
    """A lower-case word without outer punctuation, restored if its spelling is disguised."""
    inner = word.strip(OUTER)
    plain = inner.rstrip("!?.,")
    if not any(c.isalpha() for c in inner):
        return plain
    if plain.isalpha() and not re.search(r"(.)\1\1", plain):
        return plain
    return restore(inner, model)


def restored_text(text: str | None, model: CharacterModel) -> str:
    """A whole text in lower case with disguised words restored."""
    joined = SPACED.sub(lambda m: restore(re.sub(r"\s+", " ", m[0]), model), (text or "").lower())
    return " ".join(restored_word(w, model) for w in joined.split())


def terms(word: str) -> tuple[str, ...]:
    """A restored word and its beginnings of four and five letters."""
    return (word, word[:4] + "~", word[:5] + "~") if len(word) > 5 else (word,) if word else ()


@dataclass
class TermReader:
    """Looks up what the words of a text stand for; keeps recent answers."""

    model: CharacterModel
    value: Callable[[str], object]
    known: dict[bytes, object] = field(default_factory=dict)

    def read(self, text: bytes) -> list:
        """The values of the distinct words of a UTF-8 text, spaced-out words included."""
        words = set(text.lower().split())
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        for word in words.difference(self.known):
            self.known[word] = self.value(restored_word(word.decode("utf-8", "replace").lower(), self.model))
        values = list(map(self.known.__getitem__, words))
        for spaced in SPACED.finditer(text.decode("utf-8", "replace").lower()):
            values += map(self.value, restore(re.sub(r"\s+", " ", spaced[0]), self.model).split())
        return values


def fit_characters(docs: DataFrame) -> CharacterModel:
    """Count characters over the plain words of all texts, each distinct word once."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: Counter[bytes] = Counter()

        def told() -> pa.RecordBatch:
            columns = [pa.array(list(words), pa.binary()), pa.array(list(words.values()), pa.int64())]
            return pa.RecordBatch.from_arrays(columns, names=["word", "n"])

        for batch in batches:
            for text in utf8(batch["text"]):
                words.update(text.lower().split())
            if len(words) > COUNTED_WORDS:
                yield told()
                words.clear()
        yield told()

    def count_characters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()
        for batch in batches:
            plain: Counter[str] = Counter()
            for word, n in zip(batch["word"].to_pylist(), batch["n"].to_pylist(), strict=True):
                inner = word.decode("utf-8", "replace").lower().strip(OUTER + "!")
                if inner.isalpha():
                    plain[inner] += n
            found.update(character_counts(plain))
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())], names=["key", "n"]
        )

    words = docs.select("text").mapInArrow(count_words, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    counted = words.mapInArrow(count_characters, "key string, n long").groupBy("key").agg(F.sum("n").alias("n"))
    rare = counted.filter("n >= 5 or length(key) < 3").collect()
    return CharacterModel({r["key"]: r["n"] for r in rare})


@dataclass(frozen=True)
class ToxicityModel:
    """Characters, the weight of telling terms, and the curve from term strength to probability."""

    characters: CharacterModel
    weights: dict[str, float]
    slope: float = 1.0
    offset: float = 0.0

    def word_strength(self, word: str) -> float:
        return max((self.weights.get(t, 0.0) for t in terms(word)), default=0.0)


@lru_cache(maxsize=2)
def _strength_reader(shared: Broadcast) -> TermReader:
    model = shared.value
    return TermReader(model.characters, model.word_strength)


def term_strength(text: str, shared: Broadcast) -> Column:
    """Mean weight of a text's strongest terms."""

    def strength(texts: pa.Array) -> pa.Array:
        reader = _strength_reader(shared)
        return pa.array([sum(sorted(reader.read(t))[-TOP_TERMS:]) / TOP_TERMS for t in utf8(texts)], pa.float64())

    return text_function(strength, DoubleType())(text)


def restored(text: str, shared: Broadcast) -> Column:
    """A text column with disguised words restored."""

    def restore_all(texts: pa.Array) -> pa.Array:
        return pa.array([restored_text(t, shared.value.characters) for t in texts.to_pylist()], pa.string())

    return text_function(restore_all, StringType())(text)


def fit_terms(known: DataFrame, characters: CharacterModel) -> dict[str, float]:
    """Log odds of terms that mark toxic texts, from rows ``text``, ``label``.

    A term counts once per document. It is kept if a likelihood-ratio test rules out chance.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = TermReader(characters, terms)
        counts: tuple[Counter[str], Counter[str]] = (Counter(), Counter())

        def told() -> pa.RecordBatch:
            keys = list(counts[0] | counts[1])
            columns = [pa.array(keys, pa.string()), *(pa.array([c[k] for k in keys], pa.int64()) for c in counts)]
            return pa.RecordBatch.from_arrays(columns, names=["term", "clean", "toxic"])

        for batch in batches:
            for text, label in zip(utf8(batch["text"]), batch["label"].to_pylist(), strict=True):
                counts[label].update({t for word in reader.read(text) for t in word})
                counts[label][""] += 1
            if len(counts[0]) + len(counts[1]) > CACHED_WORDS:
                yield told()
                for side in counts:
                    side.clear()
        yield told()

    counted = known.select("text", "label").mapInArrow(count, "term string, clean long, toxic long")
    sums = cut_lineage(counted.groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).filter("toxic > 3 or term = ''"))
    totals = sums.filter("term = ''").first()
    if not totals or not totals["clean"] or not totals["toxic"]:
        return {}
    share = totals["toxic"] / (totals["toxic"] + totals["clean"])
    found = F.col("toxic") + F.col("clean")
    side = lambda seen, expected: F.when(seen > 0, seen * F.log(seen / (found * expected))).otherwise(0.0)
    chance = 2 * (side(F.col("toxic"), share) + side(F.col("clean"), 1 - share))
    weight = F.log((F.col("toxic") + 0.5) / (F.col("clean") + 0.5) * ((1 - share) / share))
    telling = sums.filter("term != ''").select("term", weight.alias("weight"), chance.alias("chance"))
    rows = telling.filter("weight > 1 and chance > 25").orderBy(F.desc("chance"), "term").limit(MAX_TERMS).collect()
    return {r["term"]: r["weight"] for r in rows}


def fitted_sample(known: DataFrame) -> DataFrame:
    """About ``MAX_FITTED`` of the rows; copies of a text are drawn one by one, by their ``doc_id``."""
    place = F.xxhash64("doc_id", "text") / F.lit(2.0**64) + 0.5
    return known.filter(place < F.lit(MAX_FITTED / max(known.count(), 1)))


def fit_toxicity(docs: DataFrame, known: DataFrame) -> ToxicityModel:
    """Learn characters from all of ``docs``, and terms and curve from ``known`` (doc_id, text, label)."""
    bound_batches(docs.sparkSession)
    characters = fit_characters(docs)
    weights = fit_terms(known, characters)
    model = ToxicityModel(characters, weights)
    if not weights:
        return ToxicityModel(characters, weights, 0.0, 0.0)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = fitted_sample(known).select(term_strength("text", shared).alias("x"), "label").collect()
    x, y = np.array([[r["x"], 1.0] for r in rows]), np.array([r["label"] for r in rows], float)
    curve = np.zeros(2)
    for _ in range(50):  # Newton's method with a slight pull to zero, which bounds separable data
        p = 1 / (1 + np.exp(-np.clip(x @ curve, -500, 500)))
        pull = np.diag([0.05, 0.01])
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + pull, x.T @ (y - p) - pull @ curve)
        curve += step
        if np.abs(step).max() < 1e-8:
            break
    return ToxicityModel(characters, weights, float(curve[0]), float(curve[1]))


def toxicity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learnt on two of three folds of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = fold(F.col("doc_id"), 3) == 1
    known = labelled(docs.filter(~held_out), read_table(spark, tables_dir, "labels"), "toxic")
    model = fit_toxicity(docs, known.select("doc_id", "text", "label"))
    shared = spark.sparkContext.broadcast(model)
    strength = docs.select("doc_id", held_out.alias("held_out"), term_strength("text", shared).alias("strength"))
    score = 1 / (1 + F.exp(-(F.col("strength") * model.slope + model.offset)))
    return strength.select("doc_id", "held_out", score.alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.7).cast("int")
    )
