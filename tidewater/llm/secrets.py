"""Finding and masking secrets in texts with a trigram index.

Running every pattern over every text is slow, and most texts hold no secret. From each
pattern a Boolean query over trigrams is derived: three-letter strings that every match must
contain, joined by "and", with "or" between alternatives. The index has one posting per
wanted trigram and text, kept as a bitmap beside the text, so that intersecting postings is
bit arithmetic on the row and nothing is shuffled. Only texts that satisfy a pattern's query are
searched with it. A pattern without any mandatory trigram, such as a run of hexadecimal
digits, is searched in all texts.

Everything runs as DataFrame expressions. Spans count code points, with the end excluded. Null
texts count as empty and have no spans. Repeated rows are searched and returned one by one.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.text import read_table


@dataclass(frozen=True)
class Rule:
    """A pattern; a match counts if its group ``group`` has at least ``least`` characters.

    A match that fails still takes up its characters: none is looked for inside it.
    """

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
)
"""Values assigned to telling names, access key ids, and long runs of hexadecimal digits."""

MORE_RULES = (
    Rule("webtoken", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    Rule("hosting", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{15,}"),
    Rule("mapkey", r"AIza[A-Za-z0-9_-]{35,}"),
    Rule("private", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
)
"""Signed web tokens, tokens of code hosting, chat and map services, and private key headers."""

RULES = BASE_RULES + MORE_RULES
TRIGRAM_CASES = 64
"""Alternatives that a derived query may have; what would add more is left out of the query."""
BLOCK = 1000
"""Characters of a text that are kept together while it is masked."""
NO_SPANS = "cast(array() as array<struct<start:int,rank:int,end:int,kind:string>>)"


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Alternatives, one of which has all its trigrams in every matching text; empty: no claim.

    Trigrams are in lower case, to be looked up in lower-cased texts. The pattern is read with
    the regular-expression parser of the standard library; anything but literals, groups,
    alternatives and small character sets ends a run of known characters.
    """
    breaks = "\0"

    def strings(items) -> list[str]:
        found = [""]
        for op, value in items:
            name = str(op)
            if name == "LITERAL":
                options = [chr(value)]
            elif name == "SUBPATTERN":
                options = strings(value[3])
            elif name == "BRANCH":
                options = [s for branch in value[1] for s in strings(branch)]
            elif name == "IN" and len(value) <= 5 and all(str(k) == "LITERAL" for k, _ in value):
                options = [chr(v) for _, v in value]
            elif name == "MAX_REPEAT" and tuple(value[:2]) == (0, 1):
                options = ["", *strings(value[2])]
            elif name == "MAX_REPEAT" and value[0] > 0:
                options = [s + breaks for s in strings(value[2])]
            else:
                options = [breaks]
            if len(found) * len(options) > TRIGRAM_CASES:
                options = [breaks]
            found = list(dict.fromkeys(a + b for a, b in product(found, options)))
        return found

    cases = set()
    for text in strings(re._parser.parse(pattern)):
        runs = [run.lower() for run in text.split(breaks)]
        cases.add(frozenset(run[i : i + 3] for run in runs for i in range(len(run) - 2)))
    if frozenset() in cases:
        return []
    return sorted((c for c in cases if not any(d < c for d in cases)), key=sorted)


def candidates(text: Column, rules: tuple[Rule, ...]) -> tuple[Column, dict[str, list[int]]]:
    """The trigram bitmap of a text, and per kind the bit sets of which one must be full.

    At most 63 different trigrams fit the bitmap. Rules whose trigrams find no room get no bit
    set and are searched in all texts.
    """
    bit: dict[str, int] = {}
    wanted: dict[str, list[int]] = {}
    for rule in rules:
        query = trigram_query(rule.pattern)
        new = dict.fromkeys(t for case in query for t in sorted(case) if t not in bit)
        if query and len(bit) + len(new) <= 63:
            bit |= {t: len(bit) + i for i, t in enumerate(new)}
            wanted[rule.kind] = [sum(1 << bit[t] for t in case) for case in query]
    postings = [F.when(F.contains(text, F.lit(t)), F.lit(1 << b)).otherwise(F.lit(0)) for t, b in bit.items()]
    return reduce(lambda a, b: a.bitwiseOR(b), postings, F.lit(0)).cast("long"), wanted


def _running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Each element of an array of at least one combined with all before it.

    Every pass combines elements twice as far apart as the last one, so that an array of n takes
    n log n steps; appending to a growing result would copy it n times.
    """

    def further(found: Column, distance: Column) -> Column:
        before = F.concat(
            F.transform(F.slice(found, 1, distance), lambda _: F.lit(None).cast("int")),
            F.slice(found, 1, F.size(found) - distance),
        )
        return F.zip_with(found, before, lambda x, y: F.when(y.isNull(), x).otherwise(combine(x, y)))

    powers = F.sequence(F.lit(0), F.floor(F.log2(F.size(values))).cast("int"))
    return F.aggregate(powers, values, lambda found, k: further(found, F.pow(F.lit(2), k).cast("int")))


def _rule_spans(text: str, rule: Rule, rank: int) -> Column:
    """Spans of one rule: leftmost matches without overlap, from the lengths of what lies between."""
    lengths = lambda parts: F.transform(parts, F.length)
    matches = lambda group: lengths(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(group)))
    between = lengths(F.split(text, rule.pattern))
    steps = F.zip_with(between, matches(0), lambda gap, size: gap + F.coalesce(size, F.lit(0)))
    ends = _running(steps, lambda x, y: x + y)
    sizes = F.zip_with(matches(0), matches(rule.group), lambda size, told: F.struct(size.alias("size"), told.alias("told")))
    found = F.zip_with(ends, sizes, lambda end, match: F.struct(end.alias("end"), match.alias("match")))
    return F.transform(
        F.filter(found, lambda x: x["match"]["told"] >= rule.least),
        lambda x: F.struct(
            (x["end"] - x["match"]["size"]).alias("start"),
            F.lit(rank).alias("rank"),
            x["end"].alias("end"),
            F.lit(rule.kind).alias("kind"),
        ),
    )


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Rows ``document`` (the input row) and ``spans``, sorted by start and then by rule.

    A span has ``start``, ``rank`` (place of its rule), ``end`` and ``kind``.
    """
    rows = docs.select(F.struct("*").alias("document"), F.coalesce("text", F.lit("")).alias("text"))
    postings, wanted = candidates(F.lower("text"), rules)
    indexed = rows.withColumn("postings", postings)
    found = []
    for rank, rule in enumerate(rules):
        verified = F.col("text").rlike(rule.pattern)
        if rule.kind in wanted:
            full = [F.col("postings").bitwiseAND(F.lit(bits)) == bits for bits in wanted[rule.kind]]
            verified = reduce(lambda a, b: a | b, full) & verified
        found.append(F.when(verified, _rule_spans("text", rule, rank)).otherwise(F.expr(NO_SPANS)))
    # Exploding one element keeps the optimiser from repeating the search wherever spans are used.
    return indexed.select("document", F.explode(F.array(F.array_sort(F.concat(*found)))).alias("spans"))


def mask_secrets(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask``; overlapping spans count as one."""
    found = find_secrets(docs).withColumn("text", F.col("document.text"))
    reached = _running(F.transform("spans", lambda x: x["end"]), F.greatest)
    before = F.concat(F.array(F.lit(0)), reached)
    gaps = F.filter(
        F.zip_with("spans", before, lambda x, at: F.struct(at.alias("at"), x["start"].alias("start"))),
        lambda x: x["start"] >= x["at"],
    )

    def between(blocks: Column, start: Column, end: Column) -> Column:
        first = F.floor(start / BLOCK).cast("int")
        there = F.slice(blocks, first + 1, F.floor(end / BLOCK).cast("int") - first + 1)
        return F.array_join(there, "").substr(start - first * BLOCK + 1, end - start)

    # What stands before each span that starts behind all earlier ones, and a mask; then the rest.
    # Characters are looked up by block, as finding one in a long text means reading up to it.
    blocks = F.array(F.regexp_extract_all("text", F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0)))
    pieces = F.transform(
        blocks, lambda b: F.array_join(F.transform(gaps, lambda x: F.concat(between(b, x["at"], x["start"]), F.lit(mask))), "")
    )
    rest = F.col("text").substr(F.element_at(reached, -1) + 1, F.length("text"))
    masked = F.concat(pieces[0], rest)
    text = F.when(F.size("spans") > 0, masked).otherwise(F.col("text"))
    return found.select(*(text.alias(c) if c == "text" else F.col("document")[c].alias(c) for c in docs.columns))


def secrets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts and a digest of the base rules' spans, and all spans."""
    found = find_secrets(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    listed = lambda spans: F.array_join(
        F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ","
    )
    count = lambda kind: F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long")
    base = F.filter("spans", lambda x: x["rank"] < len(BASE_RULES))
    return found.select(
        "document.doc_id",
        *(count(rule.kind).alias(f"n_{rule.kind}") for rule in BASE_RULES),
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
