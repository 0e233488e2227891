"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

A fingerprint summarises a text's word shingles in 64 bits; texts that share
most shingles differ in few bits.  All pairs of fingerprints within a given
number of bits are found exactly:

1. A small tree of vantage points is fitted on a bounded sample.  Each of its
   nodes splits the fingerprints by their Hamming distance to one vantage
   point: nearer than a threshold, or not.
2. Every fingerprint goes down the tree to a shard.  By the triangle
   inequality two fingerprints within ``r`` bits differ by at most ``r`` in
   their distance to any vantage point, so a branch is pruned unless a
   partner could lie in it; a fingerprint less than ``r`` inside a threshold
   goes both ways.  Hence every close pair meets in some shard.
3. Each shard splits its members in the same way down to small leaves,
   compares within the leaves, and returns each linked fingerprint once, with
   the smallest member of its group there: never all pairs.
4. Connected components join the groups of all shards.

With random fingerprints, the copies made at the thresholds grow as the square
root of the number of shards.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.components import connected_components
from stratus.llm.tables import read_table, stored

#: Bit patterns of all bytes, used to add up bits from byte counts.
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)
_PLACES = (np.arange(8, dtype=np.int64) * 256)[None, :]
#: Fingerprints compared with each other at once.
_LEAF = 512


def simhash(text: bytes | None, shingle_words: int) -> int:
    """Signed 64-bit fingerprint of one UTF-8 text; 0 if it has no words."""
    words = (text or b"").lower().split()  # on bytes: A-Z and ASCII white space only
    if not words:
        return 0
    if len(words) <= shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(s, 42) for s in shingles), "<u8")
    counts = np.bincount((hashes.view(np.uint8).reshape(-1, 8) + _PLACES).ravel(), minlength=2048)
    ones = counts.reshape(8, 256) @ _BITS  # byte (little end first) x bit (high first)
    bits = np.packbits(ones * 2 > len(hashes), axis=1).ravel()
    return int(bits.view("<i8")[0])


def fingerprint(text: Column, shingle_words: int) -> Column:
    """SimHash fingerprint (long) of a text column; NULL counts as empty."""

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array((simhash(t.as_py(), shingle_words) for t in texts), pa.int64())

    return fingerprints(text.cast("binary"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *,
                    shingle_words: int = 3, max_bits: int = 3,
                    shard_rows: int = 50_000, sample_rows: int = 20_000) -> DataFrame:
    """``(<id_col>, fingerprint, component_id)`` for every row of ``docs``.

    Documents link when their fingerprints differ in ``max_bits`` bits or
    fewer; ``component_id`` is the smallest id reachable over links, the
    document's own included.  NULL and empty texts have fingerprint 0 and link
    like any other.  A row without an id links with nothing and has no
    component.  Rows with equal ids each get their own result.  Other columns
    of ``docs`` are not read.

    ``sample_rows`` fingerprints shape the tree; they do not affect the
    result.  ``shard_rows`` is the shard size aimed at.
    """
    prints = stored(docs.select(F.col(id_col).alias("id"),
                                fingerprint(F.col(text_col), shingle_words).alias("fingerprint")),
                    "fingerprints")
    # Equal fingerprints are one node, named by their smallest document.
    nodes = stored(prints.where("id IS NOT NULL").groupBy("fingerprint")
                   .agg(F.min("id").alias("node")), "distinct-fingerprints")
    total = nodes.count()
    sample = [r[0] for r in nodes.select("fingerprint").orderBy(F.xxhash64("fingerprint"))
              .limit(sample_rows).collect()]
    links = _links(nodes, np.array(sample, np.int64).view(np.uint64), max_bits,
                   shard_rows * len(sample) / max(total, 1))
    components = connected_components(links, "node", "other")
    named = stored(
        nodes.join(components, "node", "left")
        .select("fingerprint", F.coalesce("component", "node").alias("component_id")), "components")
    return prints.join(named, "fingerprint", "left").select(
        F.col("id").alias(id_col), "fingerprint",
        F.when(F.col("id").isNotNull(), F.col("component_id")).alias("component_id"))


def _distance(points: np.ndarray, point: np.uint64) -> np.ndarray:
    return np.bitwise_count(points ^ point)


def _split(points: np.ndarray, radius: int) -> tuple[np.uint64, int] | None:
    """Vantage point and threshold that halve ``points``, or None.

    The larger half, copies included, is made as small as possible.  None
    means that all points lie too close together for a split to help; no more
    than some 44,000 different fingerprints fit within 3 bits of one point.
    """
    best = (0.9 * len(points), None)
    for point in (points[0], points[len(points) // 2], ~points[-1]):
        seen = np.bincount(_distance(points, point), minlength=65)
        below = np.concatenate(([0], np.cumsum(seen)))  # below[t]: nearer than t
        cut = np.arange(1, 65)
        larger = np.maximum(below[cut], len(points) - below[np.maximum(cut - radius, 0)])
        at = int(larger.argmin())
        if larger[at] < best[0]:
            best = (larger[at], (point, int(cut[at])))
    return best[1]


def _sides(points: np.ndarray, split: tuple[np.uint64, int], radius: int) -> tuple[np.ndarray, np.ndarray]:
    away = _distance(points, split[0]).astype(np.int64)
    return np.flatnonzero(away < split[1]), np.flatnonzero(away >= split[1] - radius)


def _tree(points: np.ndarray, radius: int, leaf_rows: float, shards: Iterator[int]):
    """Nested ``(split, near, far)``, with shard numbers as leaves."""
    split = _split(points, radius) if len(points) > max(leaf_rows, 32) else None
    if split is None:
        return next(shards)
    near, far = _sides(points, split, radius)
    return (split, _tree(points[near], radius, leaf_rows, shards),
            _tree(points[far], radius, leaf_rows, shards))


def _route(points: np.ndarray, rows: np.ndarray, tree, radius: int) -> Iterator[tuple[int, np.ndarray]]:
    """Shards with the rows of ``points`` that go there."""
    if not len(rows):
        return
    if isinstance(tree, int):
        yield tree, rows
        return
    for side, below in zip(_sides(points[rows], tree[0], radius), tree[1:]):
        yield from _route(points, rows[side], below, radius)


def _leaves(points: np.ndarray, rows: np.ndarray, radius: int) -> Iterator[np.ndarray]:
    """Row sets, in one of which any two points within ``radius`` meet."""
    split = _split(points[rows], radius) if len(rows) > _LEAF else None
    if split is None:
        yield rows
        return
    for side in _sides(points[rows], split, radius):
        yield from _leaves(points, rows[side], radius)


def _group_leaf(points: np.ndarray, radius: int) -> np.ndarray:
    """For each point of a leaf, the index of one point of its group."""
    n = len(points)
    group = np.arange(n)
    if n <= 2 * _LEAF:
        near = np.bitwise_count(points[:, None] ^ points[None, :]) <= radius
        if near.sum() == n:
            return group
        while True:
            lower = np.where(near, group[None, :], n).min(axis=1)
            if (lower == group).all():
                return group
            group = lower
    # A crowd that no vantage point splits: grow one group at a time, and take
    # what has been reached out of the rest.
    rest = np.arange(n)
    while len(rest):
        first, reached, rest = rest[0], [rest[0]], rest[1:]
        while reached and len(rest):
            near = _distance(points[rest], points[reached.pop()]) <= radius
            if near.any():
                found, rest = rest[near], rest[~near]
                group[found] = first
                reached.extend(found)
    return group


def group_shard(points: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links ``(row, row)`` that connect all points within ``radius`` of each other."""
    ends = []
    for rows in _leaves(points, np.arange(len(points)), radius):
        group = _group_leaf(points[rows], radius)
        linked = np.flatnonzero(group != np.arange(len(rows)))
        ends.append(np.stack((rows[linked], rows[group[linked]]), axis=1))
    a, b = np.unique(np.concatenate(ends), axis=0).T
    return a, b


def _links(nodes: DataFrame, sample: np.ndarray, radius: int, leaf_rows: float) -> DataFrame:
    tree = _tree(sample, radius, leaf_rows, iter(range(1 << 30))) if len(sample) else 0

    def to_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = batch.column("fingerprint").to_numpy(zero_copy_only=False).view(np.uint64)
            for shard, rows in _route(points, np.arange(len(points)), tree, radius):
                taken = batch.take(pa.array(rows))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(rows), shard, np.int64)), *taken.columns],
                    ["shard", *taken.schema.names])

    def compare(shard: pd.DataFrame) -> pd.DataFrame:
        ids = shard["node"].to_numpy()
        a, b = group_shard(shard["fingerprint"].to_numpy(np.int64).view(np.uint64), radius)
        return pd.DataFrame({"node": ids[a], "other": ids[b]})

    kind = nodes.schema["node"].dataType.simpleString()
    return (nodes.mapInArrow(to_shards, f"shard long, fingerprint long, node {kind}")
            .groupBy("shard").applyInPandas(compare, f"node {kind}, other {kind}"))


def one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  **options) -> DataFrame:
    """Rows of ``docs`` less all but one document of each near-duplicate group.

    The document with the smallest id stays; of several rows with that id, one
    stays.  Rows without an id stay, as they link with nothing.  Columns and
    their order are those of ``docs``.
    """
    found = near_duplicates(docs, id_col, text_col, **options)
    chosen = (found.where(F.col(id_col) == F.col("component_id"))
              .groupBy(F.col(id_col).alias("__chosen")).agg(F.count("*").alias("__rows")))
    chosen = stored(chosen, "chosen")
    kept = docs.join(chosen, docs[id_col] == F.col("__chosen"))
    # Only ids that several rows share need their rows brought together.
    repeated = (kept.where("__rows > 1").drop("__chosen", "__rows")
                .dropDuplicates([id_col]))
    return (kept.where("__rows = 1").drop("__chosen", "__rows")
            .unionByName(repeated)
            .unionByName(docs.where(F.col(id_col).isNull())))


def simhash_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all ``documents``: 3-word shingles, 3 bits."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=3, max_bits=3)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                        "component_id")
