"""Exact top-k inner-product search with a KD-tree per shard.

All vectors are dealt to shards and all queries to blocks; a task searches one
shard for one block.  It splits its vectors at the median of their widest
dimension down to small leaves with tight bounding boxes.  A box bounds the
score of everything in it, so each query visits leaves from the best bound on,
and stops at the first bound below the k-th best score found so far.

Every query first searches the shard that it belongs to.  The k-th score found
there goes with it to the other shards, where most leaves are then ruled out
before the first visit if the data cluster at all.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from stratus.llm.tables import read_table, stored
from stratus.llm.vectors import is_finite_vector, matrix

_LEAF = 128
#: Largest integer up to which sums of float64 integers are exact.
_EXACT = 2.0 ** 53
_FOUND = "query_id long, vec_id long, score long"


def quantized(vector: Column, factor: int) -> Column:
    """``floor(factor * x)`` of every component, as whole float64 numbers."""
    def whole(x: Column) -> Column:
        scaled = x.cast("double") * factor
        # floor() of a double is a long in Spark; numbers past 2**53 are whole already.
        return F.when(F.abs(scaled) < _EXACT, F.floor(scaled).cast("double")).otherwise(scaled)

    return F.transform(vector, whole)


def kd_leaves(points: np.ndarray) -> list[np.ndarray]:
    """Row sets of at most 128 points, split at medians of the widest dimension."""
    done, open_ = [], [np.arange(len(points))]
    while open_:
        rows = open_.pop()
        if len(rows) <= _LEAF:
            done.append(rows)
            continue
        part = points[rows]
        widest = int(np.argmax(part.max(axis=0) - part.min(axis=0)))
        half = len(rows) // 2
        order = np.argpartition(part[:, widest], half)
        open_ += [rows[order[:half]], rows[order[half:]]]
    return done


def search(points: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray,
           floor: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(query row, point id, score)`` of each query's ``k`` best points.

    Ties go to the smaller id.  A point with the query's own id is left out,
    as are scores below the query's ``floor``.
    """
    if np.abs(points).max() * np.abs(queries).max() * points.shape[1] >= _EXACT:
        return _search_large(points, ids, queries, query_ids, k)
    leaves = kd_leaves(points)
    low = np.stack([points[rows].min(axis=0) for rows in leaves])
    high = np.stack([points[rows].max(axis=0) for rows in leaves])
    bound = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
    order = np.argsort(-bound, axis=1, kind="stable")
    least = floor.astype(np.float64).copy()
    best = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
    every = np.arange(len(queries))
    for step in range(len(leaves)):
        leaf = order[:, step]
        live = bound[every, leaf] >= least  # an equal score may have a smaller id
        if not live.any():
            break
        found = [best]
        for at in np.unique(leaf[live]):
            asking = np.flatnonzero(live & (leaf == at))
            rows = leaves[at]
            score = queries[asking] @ points[rows].T
            score[query_ids[asking][:, None] == ids[rows][None, :]] = -np.inf
            q, p = np.nonzero((score >= least[asking][:, None]) & (score > -np.inf))
            found.append((asking[q], ids[rows[p]], score[q, p]))
        best, least = _best(found, least, k)
    return best


def _best(found: list[tuple], least: np.ndarray, k: int) -> tuple[tuple, np.ndarray]:
    query, point, score = (np.concatenate(x) for x in zip(*found))
    order = np.lexsort((point, -score, query))
    query, point, score = query[order], point[order], score[order]
    rank = np.arange(len(query)) - np.searchsorted(query, query)
    least = least.copy()
    kth = rank == k - 1
    least[query[kth]] = np.maximum(least[query[kth]], score[kth])
    top = rank < k
    return (query[top], point[top], score[top]), least


def _search_large(points, ids, queries, query_ids, k):
    """The same for numbers whose products float64 cannot hold: whole-number
    arithmetic over all points.  Scores outside the range of long are cut to it."""
    whole = np.vectorize(int, otypes=[object])
    points, best = whole(points), []
    for row, query in enumerate(whole(queries)):
        score = np.array([max(-2**63, min(2**63 - 1, s)) for s in points @ query], object)
        top = sorted((-s, i) for s, i in zip(score, ids) if i != query_ids[row])[:k]
        best += [(row, i, -s) for s, i in top]
    rows, near, score = zip(*best) if best else ((), (), ())
    return np.array(rows, np.int64), np.array(near, np.int64), np.array(score, object)


def top_k(vectors: DataFrame, is_query: Column, k: int, id_col: str = "vec_id",
          vector_col: str = "embedding", *, factor: int = 256,
          shard_rows: int = 10_000, block_rows: int = 20_000) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: each query's ``k`` highest scores.

    Components are scaled by ``factor`` and rounded down; the score is the
    inner product of the whole numbers.  Ranks count from 1, ties go to the
    smaller id, and a query with fewer than ``k`` other vectors gets them all.
    Vectors that are NULL, empty or hold a NULL or non-finite component take no
    part, nor do rows without an id; vectors of different lengths are not
    compared.  A query meets no row that has its own id.  Result and memory do
    not depend on ``shard_rows`` and ``block_rows`` beyond the size of a task.
    """
    usable = stored(
        vectors.where(is_finite_vector(F.col(vector_col)) & F.col(id_col).isNotNull())
        .select(F.col(id_col).cast("long").alias("id"), is_query.alias("asks"),
                quantized(F.col(vector_col), factor).alias("vector")), "vectors")
    sizes = usable.agg(F.count("*"), F.count_if("asks")).first()
    shards, blocks = ceil(sizes[0] / shard_rows) or 1, ceil(sizes[1] / block_rows) or 1
    data = usable.select(
        F.size("vector").alias("dim"), F.pmod(F.xxhash64("id"), F.lit(shards)).alias("shard"),
        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), "id", "vector")
    queries = stored(usable.where("asks").select(
        F.size("vector").alias("dim"), F.pmod(F.xxhash64("id"), F.lit(shards)).alias("home"),
        F.pmod(F.xxhash64("id", F.lit(1)), F.lit(blocks)).cast("int").alias("block"), "id", "vector"),
        "queries")
    none = F.lit(float("-inf"))
    first = stored(_search_shards(data, queries.withColumns({"shard": F.col("home"), "floor": none}), k),
                   "home-shard")
    kth = first.groupBy("query_id").agg(
        F.when(F.count("*") >= k, F.min("score").cast("double")).otherwise(none).alias("floor"))
    elsewhere = (queries.join(kth, F.col("id") == F.col("query_id"), "left")
                 .withColumn("floor", F.coalesce("floor", none))
                 .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)).cast("array<bigint>")))
                 .where("shard <> home"))
    found = first.unionByName(_search_shards(data, elsewhere, k))
    order = W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _search_shards(data: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    def compare(points: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        if not len(points) or not len(asking):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        ids = asking["id"].to_numpy()
        rows, near, score = search(
            matrix(points["vector"]), points["id"].to_numpy(), matrix(asking["vector"]), ids,
            asking["floor"].to_numpy(), k)
        return pd.DataFrame({"query_id": ids[rows], "vec_id": near, "score": score.astype(np.int64)})

    keys = ["dim", "shard", "block"]
    return (data.groupBy(*keys).cogroup(queries.select(*keys, "id", "vector", "floor").groupBy(*keys))
            .applyInPandas(compare, _FOUND))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 best matches in ``embeddings`` of every vector whose id divides by 50."""
    return top_k(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0, 5)
