"""Runs, gaps and segments over ordered sequences.

Two shapes:

* ``date_runs`` / ``date_gaps`` work on one row per entity and day, where an
  entity holds at most one row per calendar day, so a per-entity window is
  bounded by the calendar however much raw data the entity has.
* ``segment_ordered`` splits a long per-entity event sequence into segments
  (sessions, periods of one value).  One entity may hold a large share of
  all events, so it never puts an entity's whole sequence in one task: the
  window runs per (entity, bucket) and the few facts that cross bucket
  boundaries travel through a small per-bucket summary.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def date_runs(df: DataFrame, keys: Sequence[str], date_col: str) -> DataFrame:
    """Tag rows with ``_run`` so rows on consecutive dates share a tag.

    ``df`` holds at most one row per (keys, date).  The classic
    date-minus-row-number trick: consecutive dates give a constant
    difference.
    """
    w = Window.partitionBy(*keys).orderBy(date_col)
    return df.withColumn("_run", F.date_sub(F.col(date_col), F.row_number().over(w)))


def date_gaps(df: DataFrame, keys: Sequence[str], date_col: str) -> DataFrame:
    """Maximal runs of uncovered dates between an entity's covered dates.

    ``df`` holds the covered (keys, date) rows.  Returns keys plus
    ``gap_start``, ``gap_end`` (inclusive) and ``gap_days``.
    """
    covered = df.select(*keys, date_col).distinct()
    w = Window.partitionBy(*keys).orderBy(date_col)
    nxt = covered.withColumn("_next", F.lead(date_col).over(w))
    gaps = nxt.where(F.datediff("_next", date_col) > 1)
    return gaps.select(
        *keys,
        F.date_add(F.col(date_col), 1).alias("gap_start"),
        F.date_sub(F.col("_next"), 1).alias("gap_end"),
        (F.datediff("_next", date_col) - 1).cast("int").alias("gap_days"),
    )


def segment_ordered(df: DataFrame, keys: Sequence[str], bucket: Column,
                    order: Sequence[str], compare: Sequence[str],
                    is_break: Callable[[dict, dict], Column],
                    segment_col: str = "_segment") -> DataFrame:
    """Number the segments of each entity's ordered sequence.

    ``order`` (ascending, a total order) sorts each entity's rows; ``bucket``
    is a coarse, order-compatible grouping of them (such as the day of a
    timestamp): rows of a later bucket always sort after rows of an earlier
    one.  ``is_break(prev, cur)`` receives dicts of the ``compare`` columns
    of the previous and current row and says whether the current row opens
    a new segment; an entity's first row always does.

    Returns ``df`` with ``segment_col``: 1, 2, ... in sequence order per
    entity.  Each window holds one entity's rows of one bucket; the previous
    row across a bucket edge and the count of segments opened in earlier
    buckets come from a per-(entity, bucket) summary, which is small.
    """
    keys = list(keys)
    tagged = df.withColumn("_bucket", bucket)
    part = keys + ["_bucket"]
    w_in = Window.partitionBy(*part).orderBy(*order)

    # Last row of each bucket, then the previous bucket's last row.
    order_struct = F.struct(*[F.col(c) for c in order])
    last = tagged.groupBy(*part).agg(
        F.max_by(F.struct(*[F.col(c).alias(c) for c in compare]), order_struct).alias("_last"))
    w_bucket = Window.partitionBy(*keys).orderBy("_bucket")
    prev_bucket = last.select(*part, F.lag("_last").over(w_bucket).alias("_prev_last"))

    with_prev = _join_null_safe(tagged, prev_bucket, part)
    first_in_bucket = F.row_number().over(w_in) == 1
    prev = {c: F.when(first_in_bucket, F.col("_prev_last")[c]).otherwise(F.lag(c).over(w_in))
            for c in compare}
    has_prev = F.when(first_in_bucket, F.col("_prev_last").isNotNull()).otherwise(F.lit(True))
    cur = {c: F.col(c) for c in compare}
    opens = (~has_prev) | F.coalesce(is_break(prev, cur), F.lit(False))
    flagged = with_prev.withColumn("_opens", opens.cast("int")).drop("_prev_last")

    # Segments opened in earlier buckets of the same entity.
    opened = flagged.groupBy(*part).agg(F.sum("_opens").alias("_opened"))
    w_before = w_bucket.rowsBetween(Window.unboundedPreceding, -1)
    offsets = opened.select(*part, F.coalesce(F.sum("_opened").over(w_before), F.lit(0))
                            .alias("_offset"))
    running = F.sum("_opens").over(w_in.rowsBetween(Window.unboundedPreceding, 0))
    return (_join_null_safe(flagged, offsets, part)
            .withColumn(segment_col, (F.col("_offset") + running).cast("bigint"))
            .drop("_opens", "_offset", "_bucket"))


def _join_null_safe(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Left join on ``on`` where NULL keys match each other."""
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") for c in on],
                           *[c for c in right.columns if c not in on])
    cond = None
    for c in on:
        term = left[c].eqNullSafe(renamed[f"_r_{c}"])
        cond = term if cond is None else cond & term
    return left.join(renamed, cond, "left").drop(*[f"_r_{c}" for c in on])
