"""Token files: ids ranked by frequency in a byte-aligned variable-length code.

The corpus is tokenized once.  Ids are then renumbered by how often the whole
corpus has them, so that the most frequent ones take a single byte, sorted by
document id over all files, and written.  A file is a Parquet file with one row per
document: its control bytes, its data bytes and the number of ids (see
``byte_codec``).  Spark commits such files as a whole, so a lost executor leaves
no broken ones, and readers can fetch a single document.  The table of ranks is
a small table beside them.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stratus.llm.byte_codec import pack, unpack
from stratus.llm.tables import read_table, stored
from stratus.llm.text_pieces import (PieceMemory, byte_of_character, cut_apart, joined_bytes, small_batches,
                                     text_values)
from stratus.session import scratch_dir

#: Bytes of text encoded together, and text pieces encoded as one text.
_BATCH_BYTES, _TOGETHER = 8 << 20, 500


class ChunkEncoder:
    """Encodes with the tokenizers library, each different piece of a batch once.

    Texts are cut wherever the vocabulary has no entry that could reach across.  Many
    pieces are encoded as one text, with a line feed between them, and the ids are
    divided up again by the bytes that they stand for.
    """

    def __init__(self, definition: bytes):
        self.library = Tokenizer.from_buffer(definition)
        self.library.encode_special_tokens = True  # their names in a text are text
        vocabulary = self.library.get_vocab()
        spelled = byte_of_character()
        entries = {token: bytes(spelled.get(c, 63) for c in piece) for piece, token in vocabulary.items()}
        self.lengths = np.zeros(max(entries) + 1, np.int64)
        self.lengths[list(entries)] = list(map(len, entries.values()))
        self.joined = joined_bytes(entries.values())
        self.memory = PieceMemory()

    def _piece_ids(self, encoded: list[bytes]) -> list[bytes]:
        """Ids of each piece as packed 32-bit integers."""
        pieces = [piece.decode() for piece in encoded]
        # White space at the end of a piece, or a run of it at the start, would be
        # split together with the line feed.
        alone = [p[-1].isspace() or p[:2].isspace() for p in pieces]
        groups, group, feeds = [], [], np.ones(len(pieces), np.int64)
        for i, piece in enumerate(pieces):
            if group and (alone[i] or alone[i - 1] or len(group) == _TOGETHER):
                groups.append("\n".join(group))
                group, feeds[i - 1] = [], 0
            group.append(piece)
        groups.append("\n".join(group))
        feeds[-1] = 0
        found = self.library.encode_batch_fast(groups, add_special_tokens=False)
        ids = np.concatenate([np.array(f.ids, np.uint32) for f in found])
        sizes = np.stack([list(map(len, encoded)), feeds], axis=1).ravel()
        ends = np.searchsorted(np.cumsum(self.lengths[ids]), np.cumsum(sizes), side="right") * 4
        packed = ids.tobytes()
        return [packed[start:end] for start, end in zip([0, *ends[1:-1:2].tolist()], ends[::2].tolist())]

    def encode_batch(self, texts: pa.Array, end_id: int | None = None) -> Iterator[np.ndarray]:
        """Ids of each text, closed with ``end_id`` if given."""
        for _, batch in small_batches(texts, _BATCH_BYTES):
            pieces, codes, starts = cut_apart(batch, self.joined)
            ids = self.memory.values(pieces.to_pylist(), self._piece_ids)
            ids, borders = text_values(ids, np.uint32, codes, starts, end_id)
            yield from map(ids.__getitem__, map(slice, borders, borders[1:]))


@lru_cache(maxsize=1)
def _encoder(definition: bytes) -> ChunkEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs the tasks side by side
    return ChunkEncoder(definition)


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Tokenize every whole text and write token files to ``path``.

    NULL counts as empty; ``end_id`` closes every document.  Documents are in
    ascending order of their id within and across the files, NULL first.  The
    folder gets ``tokens`` and ``ranks``, both Parquet.
    """
    with open(tokenizer_file, "rb") as file:
        definition = file.read()

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        return pa.array((ids.astype(width).tobytes() for ids in _encoder(definition).encode_batch(texts, end_id)),
                        pa.binary())

    width = np.uint16 if max(end_id, Tokenizer.from_buffer(definition).get_vocab_size()) <= 0xFFFF else np.uint32
    plain = stored(docs.select(F.col(id_col).alias("id"), encode(F.col(text_col)).alias("ids")), "plain-ids",
                   compression="zstd")

    def count(batches):
        total = np.zeros(0, np.int64)
        for batch in batches:
            found = np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), width))
            if len(found) > len(total):
                found, total = total, found
            total[:len(found)] += found
        token = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(token), pa.array(total[token])], ["token", "seen"])

    # One row per token of the vocabulary at most.
    ranked = [r[0] for r in plain.select("ids").mapInArrow(count, "token long, seen long")
              .groupBy("token").agg(F.sum("seen").alias("seen")).orderBy(F.desc("seen"), "token").collect()]
    rank = np.zeros(max(ranked, default=0) + 1, np.uint32)
    rank[ranked] = np.arange(len(ranked))

    @F.arrow_udf("struct<control binary, data binary, n_tokens long>")
    def code(batch: pa.Array) -> pa.Array:
        ids = [np.frombuffer(x.as_buffer(), width) for x in batch]
        control, data = zip(*(pack(rank[x]) for x in ids)) if ids else ((), ())
        return pa.StructArray.from_arrays(
            [pa.array(control, pa.binary()), pa.array(data, pa.binary()), pa.array(map(len, ids), pa.int64())],
            ["control", "data", "n_tokens"])

    spark = docs.sparkSession
    # Documents are put in order before they are coded: finding the ranges reads a
    # sample first, and would code all of them twice.
    (plain.repartitionByRange("id").sortWithinPartitions("id", "ids")
     .select("id", F.spark_partition_id().alias("part"), code(F.col("ids")).alias("code"))
     .select("id", "part", "code.n_tokens", "code.control", "code.data")
     .write.option("compression", "zstd").parquet(f"{path}/tokens"))
    spark.createDataFrame(list(enumerate(ranked)), "rank long, token long").coalesce(1).write.parquet(f"{path}/ranks")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``(id, part, n_tokens, ids)`` from token files; ``ids`` holds the ids as
    little-endian unsigned 32-bit integers."""
    rows = spark.read.parquet(f"{path}/ranks").orderBy("rank").collect()
    token = np.array([r.token for r in rows], "<u4")

    @F.arrow_udf("binary")
    def restore(control: pa.Array, data: pa.Array, count: pa.Array) -> pa.Array:
        return pa.array((token[unpack(c.as_buffer(), d.as_buffer(), n.as_py())].tobytes()
                         for c, d, n in zip(control, data, count)), pa.binary())

    return spark.read.parquet(f"{path}/tokens").select(
        "id", "part", "n_tokens", restore("control", "data", "n_tokens").alias("ids"))


def with_starts(tokens: DataFrame) -> DataFrame:
    """Add ``start``: the number of ids of all documents before each one.  Sums
    per file part come first, so that only the parts are ordered in one place."""
    within = W.partitionBy("part").orderBy("id", "n_tokens", "digest")
    parts = tokens.groupBy("part").agg(F.sum("n_tokens").alias("part_tokens"))
    before = parts.select("part", (F.sum("part_tokens").over(W.orderBy("part")) - F.col("part_tokens")).alias("before"))
    return (tokens.withColumn("within", F.sum("n_tokens").over(within.rowsBetween(W.unboundedPreceding, -1)))
            .join(before, "part")
            .withColumn("start", F.col("before") + F.coalesce("within", F.lit(0))).drop("within", "before"))


def tokenizer_path(folder: str | None = None) -> str:
    """The byte-level BPE in a tokenizer folder, by default ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_file_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all ``documents`` as token files, with id 2 at the end of each, read
    the files back, and return where each document lies and a checksum of its ids."""
    path = scratch_dir(spark, "token-files")
    write_token_files(read_table(spark, tables_dir, "documents"), path, tokenizer_path(), 2)

    @F.arrow_udf("long")
    def checksum(ids: pa.Array) -> pa.Array:
        return pa.array((zlib.crc32(x.as_buffer()) for x in ids), pa.int64())

    found = stored(read_token_files(spark, path)
                   .select("id", "part", "n_tokens", checksum("ids").alias("digest")), "token-index")
    return with_starts(found).select(
        F.col("id").alias("doc_id"), "start", "n_tokens", F.col("digest").alias("ids_crc32"))
