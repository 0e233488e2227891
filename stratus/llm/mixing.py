"""Mixing sources to target weights along a curriculum.

Each source has a weight that may change over the training run.  The integral
of its weight gives the source's share of all words; inverting the cumulative
integral gives the moment at which its n-th word is due.  Documents are placed
by the words of their source that come before them, and the mix is read in the
order of these positions.

Words are summed per source in buckets of documents, and only within a bucket
document by document, so a source of any size spreads over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from math import isqrt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from stratus.llm.tables import read_table, stored

#: A weight schedule: (moment from 0 to 1, weight) pairs, linear in between.
Schedule = Sequence[tuple[float, float]]

#: Schedules for sources in order, repeating, with weights of 5, 2 and 1 over
#: the whole run: the first kind leads at the start, the last kind towards the end.
CURRICULUM: Sequence[Schedule] = (
    ((0.0, 7.5), (1.0, 2.5)),
    ((0.0, 2.0), (1.0, 2.0)),
    ((0.0, 0.5), (0.5, 0.75), (1.0, 2.0)),
)
#: A document of more than this part of its source's words counts as large.
LARGE = 0.01


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _segments(schedule: Schedule) -> tuple[list[tuple], float]:
    """``(start, length, weight, slope, area before)`` of each piece, and the whole area."""
    area, pieces = 0.0, []
    for (t0, w0), (t1, w1) in zip(schedule, schedule[1:]):
        pieces.append((t0, t1 - t0, w0, (w1 - w0) / (t1 - t0), area))
        area += (w0 + w1) / 2 * (t1 - t0)
    return pieces, area


def moment(schedule: Schedule, share: Column) -> Column:
    """When a source has delivered ``share`` (0 to 1) of its words."""
    pieces, area = _segments(schedule)
    share = F.least(share, F.lit(1.0))
    result = F.lit(None).cast("double")
    for start, length, weight, slope, before in pieces:
        # weight * x + slope / 2 * x**2 = rest, solved for x
        rest = F.greatest(share * area - before, F.lit(0.0))
        root = F.sqrt(F.greatest(F.lit(weight ** 2) + 2 * slope * rest, F.lit(0.0)))
        x = F.when(rest > 0, 2 * rest / (weight + root)).otherwise(F.lit(0.0))
        result = F.when(share * area >= before, start + F.least(x, F.lit(length))).otherwise(result)
    return result


def _targets(sources: DataFrame, curriculum: Sequence[Schedule], total: float, most: float) -> DataFrame:
    """Add ``kind`` (place in the curriculum) and ``target`` to one row per source.

    Sources share ``total`` times all words by weight.  None gets more than
    ``most`` times its own words; what is over goes to the others by weight.
    So each target is ``min(weight * level, most * words)`` for one level.  If
    the k sources that run out first were at their limit, the rest would reach
    some level; the true level is the highest over all k.
    """
    everything = W.orderBy(F.asc_nulls_last("source"))
    weight = F.element_at(F.array(*(F.lit(_segments(s)[1]) for s in curriculum)), F.col("kind") + 1)
    by_limit = W.orderBy(F.col("limit") / F.col("weight"), F.asc_nulls_last("source"))
    ranked = (sources.withColumn("kind", ((F.row_number().over(everything) - 1) % len(curriculum)).cast("int"))
              .withColumn("weight", weight).withColumn("limit", most * F.col("source_size"))
              .withColumn("full", F.sum("limit").over(by_limit) - F.col("limit"))
              .withColumn("rest", F.sum("weight").over(
                  by_limit.rowsBetween(W.currentRow, W.unboundedFollowing))))
    whole = W.partitionBy()
    leveled = ranked.withColumn("all", F.sum("source_size").over(whole)).withColumn(
        "level", F.max((total * F.col("all") - F.col("full")) / F.col("rest")).over(whole))
    return leveled.select("source", "source_size", "kind",
                          F.least(F.col("weight") * F.col("level"), "limit").alias("target"))


def plan_mix(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text", *,
             curriculum: Sequence[Schedule] = CURRICULUM, total: float = 1.5, most: int = 2,
             seed: int = 11) -> DataFrame:
    """One row per document id and source: how often the mix takes it, and when.

    Columns: ``id``, ``source``, ``size``, ``source_size``, ``target`` (words wanted
    from the source), ``times`` and ``moments`` (one per time taken, from 0 to 1).
    Sources stand in code point order, NULL last, and take the schedules of
    ``curriculum`` in turn.  Documents are taken whole.  A source is read through as
    often as its target allows; of a last, partial pass the large documents are
    drawn first, so that small ones can fill what is left, and those without words
    take no part.  A source without any words is never read.  The draw depends on
    ids and ``seed`` only: reruns agree.  Rows with the same id and source are
    taken together.  Words are as in ``word_count``.
    """
    units = stored(docs.select(F.col(source_col).alias("source"), F.col(id_col).alias("id"),
                               word_count(F.col(text_col)).alias("size"))
                   .groupBy("source", "id").agg(F.sum("size").alias("size")), "sizes")
    buckets = isqrt(units.count()) + 1  # about as many as there are documents in each
    sources = stored(_targets(units.groupBy("source").agg(F.sum("size").alias("source_size")),
                              curriculum, total, most), "targets")
    drawn = _same_source(units, sources).withColumns({
        "large": F.col("size") > LARGE * F.col("source_size"), "draw": F.xxhash64(F.lit(seed), "id")})
    drawn = drawn.withColumn("bucket", F.pmod("draw", F.lit(buckets)))
    part = ["source", "large"]
    sums = drawn.groupBy(*part, "bucket").agg(F.sum("size").alias("words"))
    sums = stored(sums.withColumns({
        "earlier": F.sum("words").over(W.partitionBy(*part).orderBy("bucket")) - F.col("words"),
        "part_size": F.sum("words").over(W.partitionBy(*part))}), "bucket-sums")
    inside = W.partitionBy(*part, "bucket").orderBy("draw", F.asc_nulls_first("id"))
    placed = drawn.withColumn("middle", F.sum("size").over(inside) - F.col("size") / 2)
    placed = stored(
        placed.join(sums.select(F.col("source").alias("s"), F.col("large").alias("l"), F.col("bucket").alias("b"),
                                "earlier", "part_size"),
                    F.col("source").eqNullSafe(F.col("s")) & (F.col("large") == F.col("l"))
                    & (F.col("bucket") == F.col("b"))).drop("s", "l", "b")
        .withColumn("middle", F.col("middle") + F.col("earlier"))
        .withColumn("passes", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size")))
                    .otherwise(F.lit(0)))
        .withColumn("partial", F.col("target") - F.col("passes") * F.col("source_size")), "placed")
    # Large documents of the partial pass: their share of it, to the nearest document.
    share = F.col("partial") / F.col("source_size")
    large = (placed.where("large").where(F.col("middle") <= share * F.col("part_size"))
             .groupBy("source").agg(F.sum("size").alias("large_words")))
    rest = F.col("partial") - F.coalesce("large_words", F.lit(0))
    chosen = _same_source(placed, large, "left").withColumn(
        "reach", F.when(F.col("large"), share * F.col("part_size")).otherwise(rest))
    again = F.coalesce((F.col("middle") <= F.col("reach")) & (F.col("size") > 0), F.lit(False))
    position = F.coalesce(F.try_divide("middle", "part_size"), F.lit(0.0))  # a part may have no words
    # Of one pass after another, the share of the target that comes before the document.
    full = F.transform(F.sequence(F.lit(1), F.col("passes").cast("int"), F.lit(1)),
                       lambda n: (n - 1 + position) * F.col("source_size") / F.col("target"))
    full = F.when(F.col("passes") > 0, full).otherwise(F.array().cast("array<double>"))
    last = F.array((F.col("passes") * F.col("source_size")
                    + F.col("middle") / F.col("reach") * F.col("partial")) / F.col("target"))
    shares = F.concat(full, F.when(again, last).otherwise(F.array().cast("array<double>")))
    moments = F.lit(None).cast("array<double>")
    for kind, schedule in enumerate(curriculum):
        moments = F.when(F.col("kind") == kind, F.transform(shares, partial(moment, schedule))).otherwise(moments)
    return chosen.select("id", "source", "size", "source_size", "target",
                         (F.col("passes") + again.cast("int")).cast("int").alias("times"),
                         moments.alias("moments"))


def _same_source(rows: DataFrame, sources: DataFrame, how: str = "inner") -> DataFrame:
    sources = sources.withColumnRenamed("source", "__source")
    return rows.join(sources, F.col("source").eqNullSafe(F.col("__source")), how).drop("__source")


def reading_order(plan: DataFrame) -> DataFrame:
    """Where the documents of a plan lie in the mix, read from its first word to its last.

    ``plan`` is that of ``plan_mix``.  Returns ``id``, ``source`` and ``starts``: for
    each time that the document is taken, the words of the mix before it.  The mix is
    sorted in parts; words are summed by part, and only within a part one by one.
    """
    order = ["moment", "id", "source"]
    taken = stored(plan.select("id", "source", "size", F.explode("moments").alias("moment")).orderBy(*order)
                   .withColumn("part", F.spark_partition_id()), "mix-order")
    parts = taken.groupBy("part").agg(F.sum("size").alias("words"))  # one row per part
    earlier = parts.select("part", (F.sum("words").over(W.orderBy("part")) - F.col("words")).alias("earlier"))
    so_far = W.partitionBy("part").orderBy(*order).rowsBetween(W.unboundedPreceding, W.currentRow)
    placed = taken.withColumn("inside", F.sum("size").over(so_far) - F.col("size")).join(F.broadcast(earlier), "part")
    return placed.groupBy("id", "source").agg(
        F.sort_array(F.collect_list(F.col("earlier") + F.col("inside"))).alias("starts"))


def mix(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
        **options) -> DataFrame:
    """The mixed corpus: rows of ``docs`` as often as the mix takes them, sorted
    by the moment at which they are due (the order of ``reading_order``).  Columns are those of ``docs``."""
    plan = stored(plan_mix(docs, id_col, source_col, text_col, **options).where("size(moments) > 0")
                  .select(F.col("id").alias("__id"), F.col("source").alias("__source"),
                          F.col("moments").alias("__moments")), "mix-plan")
    due = docs.join(plan, docs[id_col].eqNullSafe(F.col("__id")) & docs[source_col].eqNullSafe(F.col("__source")))
    return (due.withColumn("__moment", F.explode("__moments")).orderBy("__moment", "__id", "__source")
            .select(*(docs[c] for c in docs.columns)))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a mix of 1.5 times all ``documents`` takes from each, and where it reads them:
    sources weigh 5, 2 and 1 in turn, and none is read more than twice."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    plan = stored(plan_mix(docs), "mix-plan")
    order = reading_order(plan).withColumnsRenamed({"id": "__id", "source": "__source"})
    placed = plan.drop("size").join(order, F.col("id").eqNullSafe(F.col("__id"))
                                    & F.col("source").eqNullSafe(F.col("__source")), "left").select(
        F.col("id").alias("__id"), F.col("source").alias("__source"), "source_size", "target", "moments",
        F.coalesce("starts", F.array().cast("array<bigint>")).alias("starts"))
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return (sized.join(placed, F.col("doc_id").eqNullSafe(F.col("__id"))
                       & F.col("source").eqNullSafe(F.col("__source")))
            .select("doc_id", "size", "source_size", "target", (F.size("starts") * F.col("size")).alias("taken"),
                    "moments", "starts"))
