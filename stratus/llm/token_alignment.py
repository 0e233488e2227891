"""Which tokens of one tokenizer stand for which tokens of another.

Both tokenizers cut the same bytes.  Where tokens of both end together, the text
falls into groups, and the tokens of a group are linked with each other.  How many
documents link a pair of ids tells how firmly the two belong together.

Documents are counted like in an external sort.  Each batch of documents (a segment)
leaves its links as sorted, compressed runs, one per part of the first tokenizer's
ids.  Runs of a part are merged, some dozens at a time, until one is left.  It has
all pairs of an id side by side, so that the best one shows at once, and the counts
flow back to the documents of every segment.
"""

from __future__ import annotations

import hashlib
import heapq
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stratus.llm.tables import read_table, stored
from stratus.llm.text_pieces import byte_of_character, cut_before_spaces, small_batches, spread

#: Bytes of text in a segment, parts of the ids, runs merged at once, pairs of a run
#: looked at together, and text pieces encoded as one text.
_SEGMENT_BYTES, _PARTS, _RUNS, _BLOCK, _TOGETHER = 8 << 20, 16, 64, 1 << 16, 1000


class TokenAligner:
    """Two tokenizers and the bytes that each of their tokens stands for."""

    def __init__(self, byte_level: bytes, pieces: bytes):
        self.a = Tokenizer.from_buffer(byte_level)
        self.a.encode_special_tokens = True  # their names in a text are text
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        spelled, vocabulary = byte_of_character(), self.a.get_vocab()
        self.a_bytes = [b""] * (max(vocabulary.values()) + 1)
        for piece, token in vocabulary.items():
            self.a_bytes[token] = bytes(spelled.get(c, 63) for c in piece)
        self.b_bytes = [bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
                        for i, piece in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))]
        self.a_size, self.b_size = (np.array(list(map(len, x)), np.int64) for x in (self.a_bytes, self.b_bytes))
        # White space after a letter is encoded as in the middle of a text.
        self.before = len(self.b.encode("a"))

    def _encode(self, texts: list[bytes]) -> Iterator[tuple[list[int], list[int]] | None]:
        """Ids of both tokenizers, or None where they stand for other bytes."""
        whole = [t.decode() for t in texts]
        for text, a, b in zip(texts, self.a.encode_batch_fast(whole, add_special_tokens=False),
                              self.b.encode(["a" + t for t in whole], num_threads=1)):
            a, b = a.ids, b[self.before:]
            same = all(b"".join(map(table.__getitem__, ids)) == text
                       for table, ids in ((self.a_bytes, a), (self.b_bytes, b)))
            yield (a, b) if same else None

    def encode(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``(ids of A, ids of B, bad)`` for pieces that begin with white space.

        ``bad`` marks pieces whose tokens stand for other bytes; they get no ids.
        """
        pieces = pieces.to_pylist()
        groups, start = [], 0
        for end in range(1, len(pieces) + 1):
            # White space at the end of a piece would run together with the next one's.
            if end == len(pieces) or end - start == _TOGETHER or pieces[end - 1][-1:].isspace() \
                    or pieces[end - 1][-1] in range(0x80, 0xB0):
                groups.append((start, end))
                start = end
        ids, bad = ([], []), np.zeros(len(pieces), bool)
        for (start, end), found in zip(groups, self._encode([b"".join(pieces[s:e]) for s, e in groups])):
            for number, pair in enumerate([found] if found else self._encode(pieces[start:end]), start):
                if pair:
                    ids[0].append(np.array(pair[0], np.int64))
                    ids[1].append(np.array(pair[1], np.int64))
                else:
                    bad[number] = True
        return *(np.concatenate([np.zeros(0, np.int64), *x]) for x in ids), bad


@lru_cache(maxsize=1)
def _aligner(byte_level: bytes, pieces: bytes) -> TokenAligner:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs the tasks side by side
    return TokenAligner(byte_level, pieces)


def _counted(keys: np.ndarray, weights: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Different keys in ascending order, each with the sum of its weights (or rows)."""
    if weights is None:
        return np.unique(keys, return_counts=True)
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    return keys[first], np.add.reduceat(weights[order], first) if len(first) else weights[:0]


class PieceLinks:
    """Groups and links within text pieces."""

    def __init__(self, aligner: TokenAligner, pieces: pa.Array):
        a, b, self.bad = aligner.encode(pieces)
        size = np.diff(np.frombuffer(pieces.buffers()[1], np.int64)[pieces.offset:][:len(pieces) + 1])
        ends = np.cumsum(np.where(self.bad, 0, size))
        a_end, b_end = np.cumsum(aligner.a_size[a]), np.cumsum(aligner.b_size[b])
        shared = np.intersect1d(a_end, b_end, assume_unique=True)
        group_piece = np.searchsorted(ends, shared)
        if not np.isin(ends[~self.bad], shared, assume_unique=True).all():
            raise ValueError("a tokenizer joins characters to the white space after them")
        a_group, b_group = np.searchsorted(shared, a_end), np.searchsorted(shared, b_end)
        count = len(pieces)
        self.n_a, self.n_b = (np.bincount(group_piece[g], minlength=count) for g in (a_group, b_group))
        self.n_groups = np.bincount(group_piece, minlength=count)

        # Equal ids of a group are counted first: a long one may have thousands.
        (a_key, a_times), (b_key, b_times) = _counted(a_group << 32 | a), _counted(b_group << 32 | b)
        b_first = np.searchsorted(b_key >> 32, np.arange(len(shared) + 1))
        partners = np.diff(b_first)[a_key >> 32]
        left, right = np.repeat(np.arange(len(a_key)), partners), spread(b_first[a_key >> 32], partners)
        pair = (a_key[left] & 0xFFFFFFFF) << 32 | b_key[right] & 0xFFFFFFFF
        #: Links of all pieces one after the other: the pair of ids, and how often.
        self.pairs, self.pair = np.unique(pair, return_inverse=True)
        self.times = a_times[left] * b_times[right]
        piece = group_piece[a_key[left] >> 32]
        self.links = np.bincount(piece, minlength=count)
        self.first_link = np.cumsum(self.links) - self.links
        self.n_links = np.zeros(count, np.int64)
        np.add.at(self.n_links, piece, self.times)
        self.groups = self._written(a, b, a_group, b_group, group_piece)

    def _written(self, a, b, a_group, b_group, group_piece) -> np.ndarray:
        """Groups of every piece as text: ``a1,a2|b1;a3|b2``."""
        a, b = a.astype(str).tolist(), b.astype(str).tolist()
        number = np.arange(len(group_piece) + 1)
        a_at, b_at = np.searchsorted(a_group, number).tolist(), np.searchsorted(b_group, number).tolist()
        groups = [f"{','.join(a[i:j])}|{','.join(b[k:m])}" for i, j, k, m in zip(a_at, a_at[1:], b_at, b_at[1:])]
        at = np.searchsorted(group_piece, np.arange(len(self.bad) + 1)).tolist()
        return np.array([";".join(groups[i:j]) for i, j in zip(at, at[1:])], object)


def _packed(values: np.ndarray) -> bytes:
    return zstandard.compress(np.diff(values, prepend=values.dtype.type(0)).tobytes(), 1)


def _unpacked(data: bytes | pa.Buffer) -> np.ndarray:
    return np.cumsum(np.frombuffer(zstandard.decompress(data), np.int64))


def link_runs(docs: DataFrame, id_col: str, text_col: str, byte_level_file: str, piece_file: str) -> DataFrame:
    """Links of all documents as sorted runs: one row per segment and part of the ids.

    ``pairs`` holds the different pairs in ascending order, ``n_docs`` the number of
    documents that have each, and ``docs`` and ``links`` those documents (numbered
    within the segment) with the number of their links.  The row of part 0 lists the
    documents themselves in ``listed``.
    """
    with open(byte_level_file, "rb") as a, open(piece_file, "rb") as b:
        definitions = a.read(), b.read()
    id_type = docs.schema[id_col].dataType.simpleString()

    def runs(batches):
        segment = TaskContext.get().partitionId() << 32
        for batch in batches:
            for start, texts in small_batches(batch.column(1), _SEGMENT_BYTES):
                listed, records = _segment(_aligner(*definitions), texts)
                listed = pa.StructArray.from_arrays(
                    [batch.column(0).slice(start, len(texts)), *map(pa.array, listed.values())], ["id", *listed])
                lists = pa.ListArray.from_arrays(pa.array([0, len(texts)] + [len(texts)] * (_PARTS - 1), pa.int32()), listed)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([segment] * _PARTS), pa.array(range(_PARTS), pa.int32()), lists,
                     *(pa.array([_packed(r[i]) for r in records], pa.binary()) for i in range(4))],
                    ["segment", "part", "listed", "pairs", "n_docs", "docs", "links"])
                segment += 1

    return docs.select(id_col, text_col).mapInArrow(
        runs, f"segment long, part int, listed array<struct<id {id_type}, n_a long, n_b long, n_groups long, "
              "n_links long, groups_sha256 string>>, pairs binary, n_docs binary, docs binary, links binary")


def _segment(aligner: TokenAligner, texts: pa.Array) -> tuple[dict, list[tuple[np.ndarray, ...]]]:
    """Figures of each text, and the runs of each part of the ids."""
    joined = pa.array([" " + t if t else "" for t in texts.to_pylist()], pa.large_string())
    pieces, codes, starts = cut_before_spaces(joined)
    links = PieceLinks(aligner, pieces)
    doc = np.repeat(np.arange(len(texts)), np.diff(starts))
    bad = np.zeros(len(texts), bool)
    bad[doc[links.bad[codes]]] = True
    listed = {}
    for name in "n_a", "n_b", "n_groups", "n_links":
        total = np.append(0, np.cumsum(getattr(links, name)[codes]))[starts]
        listed[name] = np.where(bad, 0, np.diff(total))
    written = links.groups[codes]
    listed["groups_sha256"] = [
        "" if none or start == end else hashlib.sha256(";".join(written[start:end]).encode()).hexdigest()
        for none, start, end in zip(bad, starts, starts[1:])]

    keep = ~bad[doc]
    seen, often = _counted(doc[keep] * len(pieces) + codes[keep])
    doc, piece = np.divmod(seen, max(len(pieces), 1))
    at = spread(links.first_link[piece], links.links[piece])
    record, n_links = _counted(links.pair[at] * len(texts) + np.repeat(doc, links.links[piece]),
                               links.times[at] * np.repeat(often, links.links[piece]))
    pair, doc = np.divmod(record, max(len(texts), 1))
    part = (links.pairs[pair] >> 32) % _PARTS
    out = []
    for number in range(_PARTS):
        mine = part == number
        pairs, n_docs = _counted(links.pairs[pair[mine]])
        out.append((pairs, n_docs, doc[mine], n_links[mine]))
    return listed, out


def merged_runs(runs: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Merge ascending runs of ``(pairs, counts)``, adding up the counts of equal pairs.

    Every run shows a block at a time.  A heap finds the block that ends first: up to
    its end no run has anything more to come, so that this stretch is complete.
    """
    done = [0] * len(runs)
    blocks = [(int(pairs[min(_BLOCK, len(pairs)) - 1]), i) for i, (pairs, _) in enumerate(runs) if len(pairs)]
    heapq.heapify(blocks)
    while blocks:
        border = blocks[0][0]
        stretch = []
        for i, (pairs, counts) in enumerate(runs):
            end = done[i] + int(np.searchsorted(pairs[done[i]:done[i] + _BLOCK], border, side="right"))
            stretch.append((pairs[done[i]:end], counts[done[i]:end]))
            done[i] = end
        yield _counted(*map(np.concatenate, zip(*stretch)))
        while blocks and blocks[0][0] <= border:
            i = heapq.heappop(blocks)[1]
            if done[i] < len(runs[i][0]):
                heapq.heappush(blocks, (int(runs[i][0][min(done[i] + _BLOCK, len(runs[i][0])) - 1]), i))


def count_pairs(runs: DataFrame) -> DataFrame:
    """``part``, ``pairs`` and ``n_docs``: one run per part, over all documents."""
    def merge(table: pa.Table) -> pa.Table:
        found = list(merged_runs([(_unpacked(p.as_buffer()), _unpacked(n.as_buffer()))
                                  for p, n in zip(table["pairs"], table["n_docs"])]))
        pairs, n_docs = map(np.concatenate, zip((np.zeros(0, np.int64),) * 2, *found))
        return pa.table({"part": table["part"][:1], "run": table["next"][:1],
                         "pairs": pa.array([_packed(pairs)]), "n_docs": pa.array([_packed(n_docs)])})

    runs = runs.select("part", F.xxhash64("segment").alias("run"), "pairs", "n_docs")
    left = runs.where("part = 0").count()
    while True:
        left = -(-left // _RUNS)
        runs = stored(runs.withColumn("next", F.pmod("run", F.lit(max(left, 1)))).groupBy("part", "next").applyInArrow(
            merge, "part int, run long, pairs binary, n_docs binary"), "merged-runs")
        if left <= 1:
            return runs.drop("run")


def token_links(docs: DataFrame, byte_level_file: str, piece_file: str, id_col: str = "doc_id",
                text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """Link the tokens of two tokenizers in every text.

    The first one is a byte-level BPE, which gets a space before the text; the second
    one a SentencePiece model, which adds that space itself.

    Returns one row per document (the id, ``n_a``, ``n_b``, ``n_groups``, ``n_links``,
    ``groups_sha256``, ``n_best`` and ``count_sum``), and the counted pairs as runs
    (see ``pair_table``).  Texts that are NULL or empty have no tokens, nor have
    those whose tokens stand for other bytes than the text's; they get zeros and ''.
    Repeated documents count each on its own.  Other columns are ignored.
    """
    runs = stored(link_runs(docs, id_col, text_col, byte_level_file, piece_file), "link-runs",
                  batch_bytes=_SEGMENT_BYTES)
    counts = count_pairs(runs)
    id_type = docs.schema[id_col].dataType.simpleString()
    # The counts of a part meet the runs of some dozens of segments at a time.
    deals = -(-runs.where("part = 0").count() // _RUNS)
    dealt = runs.withColumn("deal", F.pmod(F.xxhash64("segment"), F.lit(max(deals, 1))).cast("int"))
    offered = counts.withColumn("deal", F.explode(F.sequence(F.lit(0), F.lit(max(deals, 1) - 1))))
    shares = dealt.drop("listed").groupBy("part", "deal").cogroup(offered.groupBy("part", "deal")).applyInArrow(
        _contribute, "segment long, best binary, total binary")
    rows = shares.groupBy("segment").cogroup(
        runs.where("part = 0").select("segment", "listed").groupBy("segment")).applyInArrow(
        _add_up, f"id {id_type}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
                 "n_best long, count_sum long")
    return rows.withColumnRenamed("id", id_col), counts


def _contribute(runs: pa.Table, counts: pa.Table) -> pa.Table:
    """What one part of the ids adds to the documents of some segments."""
    counted = counts.slice(0, 1).to_pylist()
    all_pairs, count = (_unpacked(counted[0][x]) if counted else np.zeros(0, np.int64) for x in ("pairs", "n_docs"))
    side = all_pairs >> 32
    first = np.flatnonzero(np.append(True, side[1:] != side[:-1])[:len(side)])
    highest = np.maximum.reduceat(count, first) if len(first) else count
    best = count == np.repeat(highest, np.diff(np.append(first, len(side))))
    out = {"segment": runs["segment"], "best": [], "total": []}
    for run in runs.to_batches(max_chunksize=1):
        pairs, n_docs, doc, links = (_unpacked(run[x][0].as_buffer()) for x in ("pairs", "n_docs", "docs", "links"))
        at = np.repeat(np.searchsorted(all_pairs, pairs), n_docs)
        n_best, total = np.zeros((2, doc.max(initial=-1) + 1), np.int64)
        np.add.at(n_best, doc, links * best[at])
        np.add.at(total, doc, links * count[at])
        out["best"].append(_packed(n_best))
        out["total"].append(_packed(total))
    return pa.table(out, pa.schema([("segment", pa.int64()), ("best", pa.binary()), ("total", pa.binary())]))


def _add_up(shares: pa.Table, listing: pa.Table) -> pa.Table:
    """All figures of a segment's documents."""
    listed = listing["listed"].combine_chunks().flatten()
    fields = dict(zip([f.name for f in listed.type], listed.flatten()))
    for name, source in ("n_best", "best"), ("count_sum", "total"):
        total = np.zeros(len(listed), np.int64)
        for share in shares[source]:
            share = _unpacked(share.as_buffer())
            total[:len(share)] += share
        fields[name] = pa.array(total)
    return pa.table(fields)


def pair_table(counts: DataFrame) -> DataFrame:
    """Counted pairs as rows: ``a_id``, ``b_id`` and ``n_docs``, the number of
    documents in which they are linked."""
    def rows(batches):
        for batch in batches:
            for pairs, n_docs in zip(batch["pairs"], batch["n_docs"]):
                pairs = _unpacked(pairs.as_buffer())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(pairs >> 32), pa.array(pairs & 0xFFFFFFFF), pa.array(_unpacked(n_docs.as_buffer()))],
                    ["a_id", "b_id", "n_docs"])

    return counts.select("pairs", "n_docs").mapInArrow(rows, "a_id long, b_id long, n_docs long")


def tokenizer_paths(folder: str | None = None) -> tuple[str, str]:
    """The byte-level BPE and the piece model in a folder, by default ``$TOKENIZER_DIR``."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def token_link_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two vocabularies correspond in every text of ``documents``."""
    rows, _ = token_links(read_table(spark, tables_dir, "documents"), *tokenizer_paths())
    return rows.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
