"""Compressing vectors to short codes with a codebook for each part of a vector.

Components are scaled to whole numbers, so that every run gives the same codes.
Codebooks are refined by Lloyd's algorithm.  The exact distance of each part to its
entry is stored with its code: while that entry keeps still, only entries that
moved can come closer, so the part is compared with those alone.  Parts whose own
entry moved are compared with all.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.tables import read_table, stored

#: Vectors compared at once.
_ROWS = 4096


def usable(vector: Column) -> Column:
    """True for vectors that are not NULL and hold only finite numbers."""
    ok = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    return F.coalesce(ok, F.lit(False))


def _whole(vectors: pa.ListArray, width: int, scale: int) -> np.ndarray:
    """Scaled vectors, floored, filled up with zeros to ``width``.  Values are held
    within the range in which a squared distance fits 64 bits."""
    limit = math.isqrt(2**62 // width) // 2
    lengths = np.diff(vectors.offsets.to_numpy())
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    out = np.zeros((len(vectors), width), np.int32)
    out[np.arange(width) < lengths[:, None]] = np.clip(np.floor(values * scale), -limit, limit)
    return out


def _distances(part: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distance of every row of ``part`` to every entry."""
    total = np.zeros((len(part), len(entries)), np.int64)
    for column, values in zip(part.T, entries.T):
        gap = column[:, None] - values
        total += gap * gap
    return total


def assign(part: np.ndarray, entries: np.ndarray, code: np.ndarray, distance: np.ndarray,
           moved: np.ndarray) -> None:
    """Bring the codes of one part of some vectors up to date, in place.

    ``distance`` holds each row's distance to its entry as that stood before the
    entries marked in ``moved`` moved.  Of equally near entries the first one wins.
    """
    stale = moved[code]
    if stale.any():
        near = _distances(part[stale], entries)
        code[stale] = near.argmin(axis=1)
        distance[stale] = near.min(axis=1)
    active, still = np.flatnonzero(moved), np.flatnonzero(~stale)
    if len(active) and len(still):
        near = _distances(part[still], entries[active])
        best = near.argmin(axis=1)
        least, best = near[np.arange(len(still)), best], active[best]
        wins = (least < distance[still]) | (least == distance[still]) & (best < code[still])
        code[still[wins]], distance[still[wins]] = best[wins], least[wins]


def _assigned(rows: DataFrame, books: np.ndarray, moved: np.ndarray) -> DataFrame:
    """``rows`` with ``codes`` and ``distances`` for the given codebooks."""
    parts, _, size = books.shape

    def update(batches):
        for batch in batches:
            table = {name: batch.column(name) for name in batch.schema.names}
            vectors = np.frombuffer(b"".join(table["parts"].to_pylist()), np.int32).reshape(-1, parts, size)
            codes = np.frombuffer(b"".join(table["codes"].to_pylist()), np.uint8).reshape(-1, parts).copy()
            distances = np.frombuffer(b"".join(table["distances"].to_pylist()), np.int64).reshape(-1, parts).copy()
            for start in range(0, len(vectors), _ROWS):
                near = slice(start, start + _ROWS)
                for p in range(parts):
                    assign(vectors[near, p].astype(np.int64), books[p], codes[near, p], distances[near, p], moved[p])
            table["codes"] = pa.array(map(bytes, codes), pa.binary())
            table["distances"] = pa.array(map(np.ndarray.tobytes, distances), pa.binary())
            yield pa.RecordBatch.from_pydict(table)

    return rows.mapInArrow(update, rows.schema)


def _refined(rows: DataFrame, books: np.ndarray) -> np.ndarray:
    """Codebooks with every used entry moved to the floored mean of its parts."""
    parts, entries, size = books.shape

    def add(batches):
        count, total = np.zeros(parts * entries, np.int64), np.zeros((parts * entries, size), np.int64)
        for batch in batches:
            vectors = np.frombuffer(b"".join(batch.column(0).to_pylist()), np.int32).reshape(-1, size)
            codes = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint8).reshape(-1, parts)
            slot = (codes + np.arange(parts) * entries).ravel()
            count += np.bincount(slot, minlength=len(count))
            np.add.at(total, slot, vectors)
        used = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), pa.array(count[used]), pa.array(list(total[used]), pa.list_(pa.int64()))],
            ["slot", "n", "total"])

    sums = rows.select("parts", "codes").mapInArrow(add, "slot long, n long, total array<long>").groupBy("slot").agg(
        F.sum("n"), F.array(*[F.sum(F.col("total")[i].cast("decimal(20,0)")) for i in range(size)]))
    books = books.copy()
    for slot, n, total in sums.collect():  # one row per codebook entry at most
        books[slot // entries, slot % entries] = [int(x) // n for x in total]
    return books


def compress(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", *, keep: tuple[str, ...] = (),
             parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks as ``[part, entry, component]``.

    The rows hold the id, the columns in ``keep``, ``codes`` (one byte per part) and
    ``distances`` (one 64-bit integer per part, to the entry of its code).

    Components become ``floor(scale * x)``; values in the hundred thousands and
    beyond are held at a bound.  Codebooks (of 256 ``entries`` at most) start from
    the vectors with the smallest ids; among equal ids the vector decides.  NULL
    vectors and those holding NULL or non-finite components are left out.  Vectors
    are filled up with zeros to the longest one and to a multiple of ``parts``.
    """
    found = vectors.where(usable(F.col(vector_col))).select(
        F.struct(*dict.fromkeys([id_col, *keep])).alias("row"), F.col(vector_col).cast("array<double>").alias("vector"))
    size = max(1, -(-(found.agg(F.max(F.size("vector"))).first()[0] or 0) // parts))

    @F.arrow_udf("binary")
    def whole(batch: pa.Array) -> pa.Array:
        return pa.array(map(np.ndarray.tobytes, _whole(batch, parts * size, scale)), pa.binary())

    rows = stored(found.select("row", whole("vector").alias("parts")), "whole-vectors")
    first = rows.orderBy(F.col(f"row.{id_col}").asc_nulls_last(), "parts").limit(entries).collect()
    books = np.array([np.frombuffer(r.parts, np.int32) for r in first], np.int64).reshape(len(first), parts, size)
    books = books.transpose(1, 0, 2)
    # At first every entry counts as moved, so that all parts are compared with all.
    moved = np.ones(books.shape[:2], bool)
    rows = rows.withColumns({"codes": F.lit(bytes(parts)), "distances": F.lit(bytes(8 * parts))})
    for _ in range(rounds if first else 0):
        rows = stored(_assigned(rows, books, moved), "vector-codes")
        before, books = books, _refined(rows, books)
        moved = (books != before).any(axis=2)
    return _assigned(rows, books, moved).select("row.*", "codes", "distances"), books


def vector_code_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes and squared errors of all ``embeddings``, with the error summed over
    the vectors of the same label and a digest of the codebooks."""
    coded, books = compress(read_table(spark, tables_dir, "embeddings"), keep=("label",))

    @F.arrow_udf("long")
    def total(distances: pa.Array) -> pa.Array:
        return pa.array((int(np.frombuffer(d.as_buffer(), np.int64).sum()) for d in distances), pa.int64())

    rows = stored(coded.select("vec_id", "label", F.lower(F.hex("codes")).alias("code"),
                               total("distances").alias("error")), "coded-vectors")
    labels = rows.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return rows.join(labels, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
