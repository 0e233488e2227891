"""Toxic passages as maximum-scoring segments of word log-odds.

A word's score is the log-odds of its rate in toxic against other documents, with
a Dirichlet prior in proportion to the word's overall rate, less some standard
errors: only words that are surely toxic score above zero.  Inflected and compound
forms are rare one by one, so the beginnings of words are scored as well, and a
word counts with the best of its scores.  All other words cost a little.  One linear
scan then finds every maximal segment, that is every passage that scores more than
any part of it and cannot be extended with profit.

How many standard errors are asked for depends on how much there is to learn from.
Each labelled document is scored with words learnt from the other documents only,
and the number that predicts the labels best is taken.

How high a passage scores by chance depends on the length of the text: in clean
documents the number of passages above ``s`` falls off as ``K * words * exp(-s)``,
the extreme-value law for log-odds scores.  ``K`` is estimated from clean
documents in the same way; passages expected less than once count as significant, and their
evidence is turned into a probability by a logistic curve.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.tables import read_table, stored

_WORD = re.compile(r"[^\W_]+")
#: What a word that is not surely toxic takes from a passage.
_COST = 0.05
#: Weight of the Dirichlet prior, as a part of the words learnt from.
_PRIOR = 0.05
#: Lengths of the word beginnings that are scored besides whole words.
_BEGINNINGS = (3, 4, 5, 6, 7)
#: Words remembered per process before starting afresh.
_REMEMBERED = 400_000
#: Standard errors that may be taken off a score, and parts to choose among them.
_ERRORS = (1.5, 2.0, 2.5, 3.0)
_PARTS = 5
#: Calibration without any labels: base and slope.
_UNTAUGHT = np.array([-3.0, 1.0])


class Lexicon(dict):
    """Scores of words; 0 unless the word or its beginning is surely toxic.

    ``known`` has whole words, and beginnings with a star at the end.
    """

    def __init__(self, known: dict[str, float]):
        super().__init__()
        self.known = known

    def __missing__(self, word: str) -> float:
        if len(self) > _REMEMBERED:
            self.clear()
        score = max(self.known.get(form, 0.0) for form in forms(word))
        self[word] = score
        return score

    def __reduce__(self):
        return Lexicon, (self.known,)


class Model(NamedTuple):
    """Word scores and calibration; as small as the list of toxic words."""

    words: Lexicon
    chance: float = 1e-6
    slope: float = 1.0
    base: float = -3.0


def best_segments(places: list[int], scores: list[float], cost: float = _COST) -> list[tuple[int, int, float]]:
    """Maximal scoring segments ``(first, last, score)`` of a sequence in which
    only ``places`` score above zero and every other place costs ``cost``."""
    found: list[tuple[int, int, float, float]] = []  # first, last, sum before, sum after
    lower: list[int] = []  # for each of them, the nearest earlier one that starts lower
    total, at = 0.0, -1
    for place, score in zip(places, scores):
        before = total - cost * (place - at - 1)
        total, at = before + score, place
        first, low = place, before
        while True:
            left = len(found) - 1
            while left >= 0 and found[left][2] >= low:
                left = lower[left]
            if left < 0 or found[left][3] >= total:
                found.append((first, place, low, total))
                lower.append(left)
                break
            first, _, low, _ = found[left]
            del found[left:], lower[left:]
    return [(first, last, after - before) for first, last, before, after in found]


def passages(text: str, model: Model) -> tuple[int, list[tuple[int, int, float]]]:
    """Number of words, and the segments by word number."""
    scores = list(map(model.words.__getitem__, _WORD.findall(text.lower())))
    places = [i for i, score in enumerate(scores) if score] if any(scores) else []
    return len(scores), best_segments(places, [scores[i] for i in places])


def evidence(words: int, segments: list[tuple[int, int, float]], chance: float) -> float:
    """Sum over significant passages of how unexpected they are."""
    expected = np.log(max(chance * words, 1e-300))
    return sum(max(0.0, score - expected) for _, _, score in segments)


def held_out(id_: Column) -> Column:
    """Rows kept out of training: a quarter, by a checksum of the id."""
    return F.coalesce(F.crc32(id_.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def forms(word: str) -> list[str]:
    """A word and its beginnings, as they are scored."""
    return [word, *(word[:n] + "*" for n in _BEGINNINGS if len(word) > n)]


def _damped_counts(text: Column) -> Column:
    """How often each form occurs; every doubling counts as one more use, so that
    a text that repeats one word does not outweigh many texts."""

    @F.arrow_udf("array<struct<form string, n double>>")
    def count(texts: pa.Array) -> pa.Array:
        ends, names, uses = [0], [], []
        for text in texts:
            seen: dict[str, int] = {}
            for word, n in Counter(_WORD.findall(text.as_py().lower())).items():
                for form in forms(word):
                    seen[form] = seen.get(form, 0) + n
            names += seen
            uses += seen.values()
            ends.append(len(names))
        damped = pa.array(1 + np.log2(np.array(uses, float)))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(
            [pa.array(names, pa.string()), damped], ["form", "n"]))

    return count(text)


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
        label_col: str = "toxic", *, most_rows: int = 20_000) -> Model:
    """Learn from labelled rows that are not held out, ``most_rows`` at most.

    The rows are drawn by a hash of their id.  Of a family of similar documents
    (those whose smallest hash of three words agrees) one is counted, so that many
    copies of one text weigh as one.  Without labels nothing is found toxic.
    """
    drawn = stored(labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull() & ~held_out(F.col(id_col)))
                   .select(F.col(id_col).alias("id"), (F.col(label_col) == 1).alias("toxic"))
                   .orderBy(F.xxhash64("id"), "id", "toxic").limit(most_rows), "labelled-ids")
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))
    # At most ``most_rows`` ids are broadcast; the texts stay where they are.
    sample = stored(docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
                    .join(F.broadcast(drawn), "id").withColumn("words", words)
                    .withColumn("family", F.coalesce(F.array_min(F.transform("words", lambda word, i: F.xxhash64(
                        word, F.get("words", i + 1), F.get("words", i + 2)))), F.lit(0)))
                    .select("id", "toxic", "text", "family", F.pmod("family", F.lit(_PARTS)).alias("part")),
                    "labelled-sample")
    scores = _form_scores(sample)

    @F.arrow_udf("struct<words long, scores array<array<double>>>")
    def scan(texts: pa.Array, parts: pa.Array) -> pa.Array:
        counts, found = [], []
        for text, part in zip(texts, parts.to_pylist()):
            all_words = _WORD.findall(text.as_py().lower())
            known = {word: [scores[part][form] for form in forms(word) if form in scores[part]] for word in set(all_words)}
            hits = [(i, known[word]) for i, word in enumerate(all_words) if known[word]]
            counts.append(len(all_words))
            found.append([])
            for errors in _ERRORS:
                best = [(i, max(odds - errors * error for odds, error in options)) for i, options in hits]
                best = [(i, score) for i, score in best if score > 0]
                found[-1].append([s for _, _, s in best_segments([i for i, _ in best], [score for _, score in best])])
        return pa.StructArray.from_arrays(
            [pa.array(counts, pa.int64()), pa.array(found, pa.list_(pa.list_(pa.float64())))], ["words", "scores"])

    rows = sample.select("toxic", scan("text", "part").alias("s")).select("toxic", "s.*").collect()
    models = []
    for place, errors in enumerate(_ERRORS):
        surely = {form: odds - errors * error for form, (odds, error) in scores[_PARTS].items() if odds > errors * error}
        models.append(_calibrated(Model(Lexicon(surely)), [(r.toxic, r.words, r.scores[place]) for r in rows]))
    return min(models, key=lambda found: found[0])[1]


def _form_scores(sample: DataFrame) -> list[dict[str, tuple[float, float]]]:
    """Log-odds and standard error of each form that may be toxic: learnt without
    each part of the sample in turn, and last from all of it."""
    one = sample.groupBy("family", "toxic").agg(F.min("id").alias("id"))
    seen = stored(sample.join(F.broadcast(one), ["family", "toxic", "id"])
                  .select("toxic", "part", F.explode(_damped_counts(F.col("text"))).alias("use"))
                  .groupBy(F.col("use.form").alias("form"), "toxic", "part")
                  .agg(F.sum("use.n").alias("uses"), F.count("*").alias("docs")), "form-counts")
    sizes = {(r.toxic, r.part): r.uses for r in seen.where(~F.endswith("form", F.lit("*"))).groupBy("toxic", "part")
             .agg(F.sum("uses").alias("uses")).collect()}
    sides = (True, False)
    sums = {(what, side, part): f"{what}_{side}_{part}" for what in ("uses", "docs") for side in sides for part in range(_PARTS)}
    forms_seen = seen.groupBy("form").agg(*(
        F.sum(F.when((F.col("toxic") == side) & (F.col("part") == part), F.col(what)).otherwise(0)).cast("double").alias(name)
        for (what, side, part), name in sums.items()))

    learnt = []
    for left_out in range(_PARTS + 1):
        def total(what: str, side: bool) -> Column:
            return reduce(Column.__add__, (F.col(sums[what, side, part]) for part in range(_PARTS) if part != left_out))

        def with_prior(what: str, side: bool) -> Column:
            return (1 + _PRIOR) * total(what, side) + _PRIOR * total(what, not side)

        words = {side: sum(n for (toxic, part), n in sizes.items() if toxic == side and part != left_out) for side in sides}
        among = {side: words[side] + _PRIOR * sum(words.values()) for side in sides}
        base = float(np.log(among[False] / among[True])) if sum(words.values()) else 0.0
        # A form that only the part left out has is unknown without it.
        learnt.append(F.when(with_prior("docs", True) > 0, F.struct(
            (F.log(with_prior("uses", True) / with_prior("uses", False)) + base).alias("odds"),
            F.sqrt(1 / with_prior("docs", True) + 1 / with_prior("docs", False)).alias("error"))))
    # Few forms pass: each must stand in a good part of the toxic documents.
    rows = (forms_seen.where(reduce(Column.__add__, (F.col(sums["docs", True, part]) for part in range(_PARTS))) > 0)
            .select("form", F.array(*learnt).alias("by_part"))
            .where(F.exists("by_part", lambda s: s["odds"] > _ERRORS[0] * s["error"])).collect())
    return [{r.form: tuple(r.by_part[k]) for r in rows if r.by_part[k] and r.by_part[k].odds > _ERRORS[0] * r.by_part[k].error}
            for k in range(_PARTS + 1)]


def _calibrated(model: Model, rows: list[tuple[bool, int, list[float]]]) -> tuple[float, Model]:
    """Loss on ``rows`` (toxic, number of words, scores of passages), and the model
    with its calibration."""
    clean = [row for row in rows if not row[0]]
    # exp(score) times the number above it estimates K * words; half a passage is
    # added, as none may have been seen.
    level = min(model.words.known.values(), default=1.0)
    above = sum(s >= level for _, _, scores in clean for s in scores)
    chance = (above + 0.5) * np.exp(level) / max(sum(words for _, words, _ in clean), 1)
    x = np.log1p([evidence(words, [(0, 0, s) for s in scores], chance) for _, words, scores in rows])
    y = np.array([toxic for toxic, _, _ in rows], float)
    weight = _UNTAUGHT
    design = np.stack((np.ones_like(x), x), axis=1)

    def likely() -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(design @ weight, -30, 30)))

    for _ in range(30):  # Newton steps; the small ridge keeps separable data finite
        p = likely()
        slope = design.T @ (y - p) - 0.1 * (weight - _UNTAUGHT)
        weight = weight + np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + 0.1 * np.eye(2), slope)
    loss = -float(np.log(np.where(y == 1, likely(), 1 - likely())).sum())
    return loss, model._replace(chance=float(chance), base=float(weight[0]), slope=float(max(weight[1], 0.0)))


def toxicity(text: Column, model: Model) -> Column:
    """``score`` (0 to 1) and ``passages`` (first and last word, score) of a text
    column; the whole text is scanned, and NULL counts as empty."""
    kind = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64()), ("score", pa.float64())]))

    @F.arrow_udf("struct<score double, passages array<struct<first long, last long, score double>>>")
    def scan(texts: pa.Array) -> pa.Array:
        scores, spans = [], []
        for text in texts:
            words, segments = passages(text.as_py() or "", model)
            x = np.log1p(evidence(words, segments, model.chance))
            scores.append(float(1 / (1 + np.exp(-np.clip(model.base + model.slope * x, -30, 30)))))
            spans.append([{"first": a, "last": b, "score": s} for a, b, s in segments
                          if evidence(words, [(a, b, s)], model.chance) > 0])
        return pa.StructArray.from_arrays([pa.array(scores, pa.float64()), pa.array(spans, kind)],
                                          ["score", "passages"])

    return scan(text)


def without_toxic(docs: DataFrame, model: Model, text_col: str = "text", threshold: float = 0.3) -> DataFrame:
    """Rows of ``docs`` that score below ``threshold``; columns are unchanged."""
    # coalesce() keeps Spark from adding a NULL test that would scan the text again.
    return docs.where(F.coalesce(toxicity(F.col(text_col), model)["score"], F.lit(0.0)) < threshold)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every whole text of ``documents``, learnt from ``labels``."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = fit(docs, read_table(spark, tables_dir, "labels"))
    scored = docs.select("doc_id", toxicity(F.col("text"), model).alias("found"))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("found.score").alias("score"),
                         (F.col("found.score") >= 0.3).cast("int").alias("predicted"),
                         F.size("found.passages").alias("n_passages"))
