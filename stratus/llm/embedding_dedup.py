"""Near-duplicate embeddings by random-hyperplane hashing and exact cosines.

Each of several tables hashes a vector to the signs of its products with a few
random directions; similar vectors often share all signs of a table.  Vectors
that meet in a table's bucket are compared exactly.  The number of signs grows
with the logarithm of the data, so buckets keep their size, and the number of
tables follows from the recall asked for at the threshold itself (closer pairs
are found with greater certainty).

A bucket too large for one task is cut into blocks, and every pair of blocks
becomes a task: nothing is capped.  Equal vectors are compared once and
weighted with their number.  Tasks return sums and one link per vector, never
all pairs.
"""

from __future__ import annotations

from math import acos, ceil, log, log2, pi

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.components import connected_components
from stratus.llm.tables import read_table, stored
from stratus.llm.vectors import is_finite_vector, matrix


def table_plan(rows: int, threshold: float, recall: float, bucket_rows: int) -> tuple[int, int]:
    """``(signs per table, tables)`` for a number of vectors."""
    signs = min(62, max(6, round(log2(max(rows, 1) / bucket_rows))))
    meet = (1 - acos(threshold) / pi) ** signs
    return signs, ceil(log(1 - recall) / log(1 - meet))


def sign_keys(vector: Column, signs: int, tables: int, seed: int) -> Column:
    """One bucket key per table: the signs of the vector's random projections."""
    weights = 1 << np.arange(signs, dtype=np.int64)

    @F.arrow_udf("array<long>")
    def keys(vectors: pa.Array) -> pa.Array:
        lengths = np.diff(vectors.offsets.to_numpy())
        values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
        starts = np.concatenate(([0], np.cumsum(lengths)))
        out = np.empty((len(vectors), tables), np.int64)
        for dim in np.unique(lengths):
            rows = np.flatnonzero(lengths == dim)
            planes = np.random.default_rng([seed, int(dim)]).standard_normal((dim, tables * signs))
            data = values[starts[rows][:, None] + np.arange(dim)]
            out[rows] = ((data @ planes > 0).reshape(len(rows), tables, signs) * weights).sum(axis=2)
        return pa.ListArray.from_arrays(
            pa.array(np.arange(len(vectors) + 1) * tables, pa.int32()), pa.array(out.ravel()))

    return keys(vector)


def compare_block(node: np.ndarray, copies: np.ndarray, unit: np.ndarray, keys: np.ndarray,
                  block: np.ndarray, table: int, threshold: float) -> pd.DataFrame:
    """Links of one task: per linked row, how many vectors it links with, and
    one row of its group.  With two blocks, only pairs across them count.  A
    pair that an earlier table has brought together is left to that table."""
    links = np.zeros(len(node), np.int64)
    group = np.arange(len(node))
    across = block.min() != block.max()
    left = np.flatnonzero(block == block.min()) if across else group
    right = np.flatnonzero(block == block.max()) if across else group
    edges = []
    for start in range(0, len(left), 512):
        rows = left[start:start + 512]
        a, b = np.nonzero(unit[rows] @ unit[right].T >= threshold)
        a, b = rows[a], right[b]
        new = np.ones(len(a), bool) if across else a < b
        for earlier in range(table):
            new &= keys[a, earlier] != keys[b, earlier]
        a, b = a[new], b[new]
        links += np.bincount(a, copies[b], len(node)).astype(np.int64)
        links += np.bincount(b, copies[a], len(node)).astype(np.int64)
        edges.append(_forest(a, b, len(node)))
    a, b = np.concatenate(edges, axis=1) if edges else np.empty((2, 0), np.int64)
    group = _smallest_reached(a, b, len(node))
    linked = np.flatnonzero(links)
    return pd.DataFrame({"node": node[linked], "links": links[linked], "other": node[group[linked]]})


def _smallest_reached(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    group = np.arange(n)
    while True:
        before = group.copy()
        low = np.minimum(group[a], group[b])
        np.minimum.at(group, a, low)
        np.minimum.at(group, b, low)
        group = group[group]
        if (group == before).all():
            return group


def _forest(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """At most ``n`` links with the same components as the links given."""
    if len(a) <= n:
        return np.stack((a, b))
    group = _smallest_reached(a, b, n)
    rows = np.flatnonzero(group != np.arange(n))
    return np.stack((rows, group[rows]))


def near_duplicates(vectors: DataFrame, threshold: float = 0.93, id_col: str = "vec_id",
                    vector_col: str = "embedding", label_col: str = "label", *,
                    recall: float = 0.995, bucket_rows: int = 1_000, block_rows: int = 2_000,
                    seed: int = 7) -> DataFrame:
    """``(<id_col>, n_links, component_id, kept)`` for every row of ``vectors``.

    Two vectors link when their labels are equal and not NULL, and their cosine
    in float64 is ``threshold`` or more.  ``n_links`` counts the other vectors
    linked directly, ``component_id`` is the smallest id reachable, and
    ``kept`` marks the row that bears it.  Vectors that are NULL, empty or all
    zeros, or hold NULL or non-finite components, and rows without an id or a
    label, link with nothing and are kept.  Vectors of different lengths don't
    link.  ``recall`` is the least chance that a pair at the threshold is found.
    """
    vector = F.col(vector_col)
    usable = (is_finite_vector(vector) & F.exists(vector, lambda x: x != 0)
              & F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
    doubles = vector.cast("array<double>")
    # 128 bits of content hash stand for the vector where rows are matched up.
    rows = vectors.select(
        F.col(id_col).alias("id"), F.col(label_col).alias("label"), usable.alias("usable"),
        F.when(usable, doubles).alias("vector"),
        F.when(usable, F.xxhash64(doubles)).alias("h1"),
        F.when(usable, F.xxhash64(F.lit(seed), doubles)).alias("h2"))
    classes = stored(rows.where("usable").groupBy("label", "h1", "h2").agg(
        F.min("id").alias("node"), F.count("*").alias("copies"),
        F.any_value("vector").alias("vector")), "distinct-vectors")
    signs, tables = table_plan(classes.count(), threshold, recall, bucket_rows)
    hashed = stored(classes.select("label", "node", "copies", "vector",
                                   sign_keys(F.col("vector"), signs, tables, seed).alias("keys")), "hashed")
    found = stored(_compare_buckets(hashed, threshold, block_rows), "links")
    components = connected_components(found, "node", "other")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    named = stored(
        classes.join(links, "node", "left").join(components, "node", "left")
        .select("label", "h1", "h2", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                F.coalesce("component", "node").alias("component_id")), "components")
    own = F.coalesce("component_id", "id")
    return (rows.select("id", "label", "h1", "h2").join(named, ["label", "h1", "h2"], "left")
            .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    own.alias("component_id"), F.coalesce(F.col("id") == own, F.lit(True)).alias("kept")))


def _compare_buckets(hashed: DataFrame, threshold: float, block_rows: int) -> DataFrame:
    key = ["label", "dim", "table", "bucket"]
    member = hashed.select("label", F.size("vector").alias("dim"), F.posexplode("keys").alias("table", "bucket"),
                           "node")
    sizes = stored(member.groupBy(*key).agg(F.count("*").alias("rows")).where("rows > 1")
                   .withColumn("blocks", F.ceil(F.col("rows") / block_rows).cast("int")), "buckets")
    placed = (hashed.select("label", F.size("vector").alias("dim"), "node", "copies", "vector", "keys",
                            F.posexplode("keys").alias("table", "bucket"))
              .join(sizes, key)
              .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
              .withColumn("other_block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .withColumns({"first": F.least("block", "other_block"), "second": F.greatest("block", "other_block")}))

    def compare(task: pd.DataFrame) -> pd.DataFrame:
        task = task.sort_values("node")
        unit = matrix(task["vector"])
        unit /= np.abs(unit).max(axis=1, keepdims=True)  # no square overflows or vanishes
        unit /= np.sqrt((unit * unit).sum(axis=1, keepdims=True))
        first, second, block = task["first"].iloc[0], task["second"].iloc[0], task["block"].to_numpy()
        if first != second and (block == block[0]).all():
            return pd.DataFrame({"node": [], "links": [], "other": []}, dtype="int64")
        return compare_block(task["node"].to_numpy(), task["copies"].to_numpy(), unit,
                             np.stack(task["keys"].to_numpy()), block, int(task["table"].iloc[0]), threshold)

    kind = hashed.schema["node"].dataType.simpleString()
    return (placed.groupBy(*key, "first", "second")
            .applyInPandas(compare, f"node {kind}, links long, other {kind}"))


def embedding_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all ``embeddings`` at a cosine of 0.93 within a label."""
    return near_duplicates(read_table(spark, tables_dir, "embeddings"), 0.93)
