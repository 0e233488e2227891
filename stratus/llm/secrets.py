"""Secret scans with a trigram index, in DataFrame expressions only.

A regular expression for a secret nearly always demands some fixed text, such
as ``AKIA`` or ``password``.  From each rule's expression a Boolean query over
trigrams is derived that every matching text satisfies.  The index holds the
posting lists of these trigrams as bitmaps: one bit per trigram for every
document, kept beside the document, as a search engine keeps the lists of each
shard.  Intersecting lists is then a bitwise AND, and neither the lists nor the
texts are shuffled.  Only the documents left over are searched with the
expression itself.  A rule without a mandatory trigram searches every text.

Trigrams are taken from lower-cased text, so that rules that ignore case share
the index; this can only add candidates.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from itertools import product
from re import _constants as op
from re import _parser
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.tables import read_table


class Rule(NamedTuple):
    """What to search for.  Matches whose ``group`` is shorter than ``least``
    characters are dropped after the search."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


BASE_RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
                   r"""([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
)
#: Formats of well-known issuers, found besides the base rules.
ISSUER_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]*"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
)

_MOST_STRINGS = 40
_WORD = 62  # posting bits per long
#: Matches handled together, so that a text with very many takes little time.
_BLOCK = 200


def mandatory_trigrams(pattern: str) -> list[set[frozenset[str]]]:
    """Trigram query of a regular expression: each member of the list must
    hold, and holds when all trigrams of one of its sets occur.  Empty if
    nothing is mandatory."""
    clauses: list[set[frozenset[str]]] = []

    def close(strings: set[str]) -> None:
        sets = {frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in strings}
        if all(sets):
            clauses.append({s for s in sets if not any(other < s for other in sets)})

    close(_strings(_parser.parse(pattern), {""}, close))
    return [c for c in clauses if c]


def _strings(items, open_: set[str], close) -> set[str]:
    """Extend the possible strings ``open_`` by ``items``.  Where they become
    unknown or too many, ``close`` takes them and a new run begins."""
    for kind, value in items:
        options = _finite(kind, value)
        if options is not None and len(options) * len(open_) <= _MOST_STRINGS:
            open_ = {a + b for a, b in product(open_, options)}
        elif kind is op.SUBPATTERN:
            open_ = _strings(value[3], open_, close)
        else:
            close(open_)
            open_ = {""}
    return open_


def _finite(kind, value) -> set[str] | None:
    """All strings, in lower case, that one item can match, if they are few."""
    if kind is op.LITERAL:
        return {chr(value).lower()}
    if kind is op.IN and all(k is op.LITERAL for k, _ in value):
        return {chr(v).lower() for _, v in value}
    if kind is op.SUBPATTERN:
        return _finite_sequence(value[3])
    if kind is op.BRANCH:
        parts = [_finite_sequence(branch) for branch in value[1]]
        return None if None in parts else set().union(*parts)
    if kind is op.MAX_REPEAT and value[1] <= 8:
        one = _finite_sequence(value[2])
        if one is None or len(one) ** int(value[1]) > _MOST_STRINGS:
            return None
        return {"".join(p) for n in range(value[0], value[1] + 1) for p in product(one, repeat=n)}
    return None


def _finite_sequence(items) -> set[str] | None:
    parts = [_finite(kind, value) for kind, value in items]
    if None in parts or reduce(lambda n, p: n * len(p), parts, 1) > _MOST_STRINGS:
        return None
    return {"".join(p) for p in product(*parts)}


def with_secret_spans(docs: DataFrame, text_col: str = "text", out: str = "spans",
                      rules: Sequence[Rule] = BASE_RULES + ISSUER_RULES) -> DataFrame:
    """``docs`` with an array ``out`` of all secrets: ``start``, ``rule`` (place
    in ``rules``), ``end`` and ``kind``, sorted by start, then rule.

    Positions count code points; the end is exclusive.  Matches of one rule are
    the leftmost that do not overlap.  A NULL or empty text has an empty array.
    The whole text is searched.
    """
    queries = [mandatory_trigrams(rule.pattern) for rule in rules]
    grams = sorted({g for q in queries for clause in q for option in clause for g in option})
    place = {g: divmod(i, _WORD) for i, g in enumerate(grams)}
    text, low = F.coalesce(F.col(text_col), F.lit("")), F.col("__low")
    posted = {
        f"__posted{w}": reduce(Column.bitwiseOR, (
            F.when(F.contains(low, F.lit(g)), F.lit(1 << bit)).otherwise(F.lit(0)).cast("long")
            for g, (word, bit) in place.items() if word == w))
        for w in range(-(-len(grams) // _WORD))}

    def all_posted(option: frozenset[str]) -> Column:
        need: dict[int, int] = {}
        for word, bit in map(place.get, option):
            need[word] = need.get(word, 0) | 1 << bit
        return reduce(Column.__and__, (F.col(f"__posted{w}").bitwiseAND(F.lit(m).cast("long")) == m
                                       for w, m in need.items()))

    found = []
    for number, (rule, query) in enumerate(zip(rules, queries)):
        spans = _spans(text, rule, number)
        if query:
            candidate = reduce(Column.__and__, (
                reduce(Column.__or__, map(all_posted, sorted(clause, key=sorted))) for clause in query))
        else:
            candidate = text.rlike(rule.pattern)
        found.append(F.when(candidate, spans).otherwise(F.array().cast(_SPANS)))
    return (docs.withColumn("__low", F.lower(text)).withColumns(posted)
            .withColumn(out, F.array_sort(F.concat(*found))).drop("__low", *posted))


_SPANS = "array<struct<start:int,rule:int,end:int,kind:string>>"


def _spans(text: Column, rule: Rule, number: int) -> Column:
    """Spans of all matches: what lies between the matches, and the matches
    themselves, give their places by adding up lengths."""
    pattern = F.lit(rule.pattern)
    matches = F.regexp_extract_all(text, pattern, F.lit(0))
    steps = F.zip_with(
        F.transform(F.split(text, rule.pattern, -1), F.length), F.transform(matches, F.length),
        lambda gap, match: F.struct(gap.alias("gap"), match.alias("match")))
    if rule.least > 1:
        sizes = F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.length)
        steps = F.zip_with(steps, sizes, lambda s, size: s.withField("size", size))
    else:
        steps = F.transform(steps, lambda s: s.withField("size", s["match"]))

    def add(done: Column, step: Column) -> Column:
        begin = done["at"] + step["gap"]
        end = begin + step["match"]
        span = F.struct(begin.alias("start"), F.lit(number).alias("rule"), end.alias("end"),
                        F.lit(rule.kind).alias("kind"))
        # The last gap has no match after it.
        return F.struct(
            F.coalesce(end, begin).alias("at"),
            F.when(step["size"] >= rule.least, F.concat(done["spans"], F.array(span)))
            .otherwise(done["spans"]).alias("spans"))

    def located(before: Column, block: Column) -> Column:
        at = F.reduce(before, F.lit(0), lambda n, step: n + step["gap"] + step["match"])
        start = F.struct(at.alias("at"), F.array().cast(_SPANS).alias("spans"))
        return F.reduce(block, start, add, lambda done: done["spans"])

    return F.flatten(_by_block(steps, located))


def _by_block(items: Column, work: Callable[[Column, Column], Column]) -> Column:
    """Array of what ``work`` makes of each block of ``items`` and all items before it."""
    def each(known: Column) -> Column:
        last = F.greatest(F.floor((F.size(known) - 1) / _BLOCK), F.lit(0)).cast("int")
        return F.transform(F.sequence(F.lit(0), last), lambda number: work(
            F.slice(known, F.lit(1), number * _BLOCK), F.slice(known, number * _BLOCK + 1, F.lit(_BLOCK))))

    # As an element of an array, ``items`` is computed once and not for each block.
    return F.get(F.transform(F.array(items), each), F.lit(0))


def redact_secrets(docs: DataFrame, text_col: str = "text", length_col: str = "n_chars",
                   mask: str = "[secret]", rules: Sequence[Rule] = BASE_RULES + ISSUER_RULES) -> DataFrame:
    """``docs`` with every secret replaced by ``mask``, overlapping ones by one
    mask.  All rows and columns stay; ``length_col``, if there is one, gets the
    new length where a text has changed."""
    text, spans = F.col(text_col), F.col("__spans")

    def last_end(earlier: Column) -> Column:
        return F.coalesce(F.array_max(F.transform(earlier, lambda span: span["end"])), F.lit(0))

    def masked_block(before: Column, block: Column) -> Column:
        begin = last_end(before)
        # Finding a place takes time in proportion to it, so each block has its own piece of text.
        piece = F.substring(text, begin + 1, F.greatest(F.element_at(block, -1)["start"] - begin, F.lit(0)))

        def add(done: Column, span: Column) -> Column:
            start, end = span["start"] - done["begin"], span["end"] - done["begin"]
            fresh = F.concat(done["out"], F.substring(done["piece"], done["at"] + 1, start - done["at"]), F.lit(mask))
            return F.struct(done["begin"].alias("begin"), done["piece"].alias("piece"),
                            F.greatest(done["at"], end).alias("at"),
                            F.when(start >= done["at"], fresh).otherwise(done["out"]).alias("out"))

        first = F.struct(begin.alias("begin"), piece.alias("piece"), F.lit(0).alias("at"), F.lit("").alias("out"))
        return F.reduce(block, first, add, lambda done: done["out"])

    masked = F.concat(F.array_join(_by_block(spans, masked_block), ""),
                      F.substring(text, last_end(spans) + 1, F.length(text)))
    found = with_secret_spans(docs, text_col, "__spans", rules)
    changed = found.withColumn(text_col, F.when(F.size(spans) > 0, masked).otherwise(text))
    if length_col in docs.columns:
        changed = changed.withColumn(length_col, F.when(
            F.size(spans) > 0, F.length(text).cast(docs.schema[length_col].dataType)).otherwise(F.col(length_col)))
    return changed.select(*docs.columns)


def secret_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every whole text of ``documents``: counts of the base kinds, a
    digest of their spans, and all spans as ``kind:start:end``."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = with_secret_spans(docs).select("doc_id", "spans")
    base = F.filter("spans", lambda s: s["rule"] < len(BASE_RULES))

    def listed(spans: Column) -> Column:
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *(count(rule.kind) for rule in BASE_RULES),
                        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
