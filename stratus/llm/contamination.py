"""Benchmark passages in a corpus, found with a positional inverted index.

The index is a stored table of segments.  A segment holds some documents laid end
to end, and for each of their words the ascending places where it stands.  A phrase is
looked up from its rarest word: every place of that word proposes one place for
the phrase, and the lists of the other words, rarest first, keep or reject it.

Segments are independent, so indexing shuffles nothing, and a corpus grows by
appending segments.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.tables import read_table, stored
from stratus.llm.text_pieces import lower_case_words, small_batches

#: Bytes of text in a segment, words in a block of phrases, places tried at once.
_SEGMENT_BYTES, _BLOCK_WORDS, _TRIED = 8 << 20, 500_000, 1_000_000


def _one_list(values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Index every word of every text, NULL counting as empty.

    One row per segment: ``segment``, its documents' ids in ``docs`` with the number
    of their words in ``n_words``, and its different ``words`` with the ``sizes`` of
    their lists.  ``places`` holds all lists in
    the order of ``words``, each place as its distance from the one before.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def index(batches):
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for start, texts in small_batches(batch.column(1), _SEGMENT_BYTES):
                words, found, starts = lower_case_words(texts)
                order = np.argsort(found, kind="stable").astype(np.uint32)
                yield pa.RecordBatch.from_pydict({
                    "segment": [number],
                    "docs": _one_list(batch.column(0).slice(start, len(texts))),
                    "n_words": [np.diff(starts)],
                    "words": _one_list(words.cast(pa.binary())),
                    "sizes": [np.bincount(found, minlength=len(words)).astype(np.uint32).tobytes()],
                    "places": [np.diff(order, prepend=np.uint32(0)).tobytes()]})
                number += 1

    return docs.select(id_col, text_col).mapInArrow(
        index, f"segment long, docs array<{id_type}>, n_words array<long>, words array<binary>, sizes binary, places binary")


def phrase_blocks(items: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Words of all phrases, in blocks that a task can hold: ``block``, their ids in
    ``items``, their ``lengths``, and ``phrase_words`` one phrase after the other."""
    id_type = items.schema[id_col].dataType.simpleString()

    def split(batches):
        for batch in batches:
            for start, texts in small_batches(batch.column(1), _SEGMENT_BYTES):
                words, found, starts = lower_case_words(texts)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, len(texts)),
                     pa.LargeListArray.from_arrays(pa.array(starts), words.take(pa.array(found))).cast(
                         pa.list_(pa.binary()))], ["id", "words"])

    rows = stored(items.select(id_col, text_col).mapInArrow(split, f"id {id_type}, words array<binary>")
                  .where(F.size("words") > 0), "phrases")
    total = rows.agg(F.sum(F.size("words"))).first()[0] or 0
    block = F.pmod(F.xxhash64("id", "words"), F.lit(total // _BLOCK_WORDS + 1)).cast("int")
    return rows.groupBy(block.alias("block")).agg(F.collect_list(F.struct("id", "words")).alias("phrases")).select(
        "block", F.col("phrases.id").alias("items"), F.transform("phrases", lambda p: F.size(p["words"])).alias("lengths"),
        F.flatten("phrases.words").alias("phrase_words"))


def _windows(lengths: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(phrase, first word, words)`` of all windows; a short phrase is one window."""
    count = np.maximum(lengths - width, 0) + 1
    phrase = np.repeat(np.arange(len(lengths)), count)
    within = np.arange(len(phrase)) - np.repeat(np.cumsum(count) - count, count)
    return phrase, (np.cumsum(lengths) - lengths)[phrase] + within, np.minimum(lengths, width)[phrase]


def _look_up(words: np.ndarray, real: np.ndarray, lists: np.ndarray, sizes: np.ndarray,
             slack: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(window, first place, last place)`` wherever a window's words stand.

    ``words`` has one row per window, -1 for words that the segment lacks.
    ``lists`` has the places of all words, with the word in the upper half.
    """
    size = np.where(real, np.append(sizes, 0)[words], np.iinfo(np.int64).max)
    rarest_first = np.argsort(size, axis=1, kind="stable")
    least = size.min(axis=1)
    begins = np.cumsum(sizes) - sizes
    window = np.flatnonzero(least > 0)
    tried = np.cumsum(least[window])
    out = []
    for part in np.split(window, np.searchsorted(tried, np.arange(_TRIED, tried[-1], _TRIED))) if len(window) else []:
        at = np.repeat(part, least[part])
        offset = rarest_first[at, 0]
        nth = np.arange(len(at)) - np.repeat(np.cumsum(least[part]) - least[part], least[part])
        first = last = lists[begins[words[at, offset]] + nth] & 0xFFFFFFFF
        origin = first - offset
        for k in range(1, words.shape[1]):
            offset = rarest_first[at, k]
            wanted = (words[at, offset].astype(np.int64) << 32) + origin + offset
            found = lists[np.minimum(np.searchsorted(lists, wanted - slack), len(lists) - 1)]
            counts = real[at, offset]
            keep = ~counts | (np.abs(found - wanted) <= slack)
            place = np.where(counts, found & 0xFFFFFFFF, first)
            at, origin = at[keep], origin[keep]
            first, last = np.minimum(first, place)[keep], np.maximum(last, place)[keep]
        out.append((at, first, last))
    return tuple(map(np.concatenate, zip(*out))) if out else (np.zeros(0, np.int64),) * 3


def find_phrases(index: DataFrame, items: DataFrame, id_col: str = "item_id", text_col: str = "text", *,
                 width: int = 10, slack: int = 0) -> DataFrame:
    """Every stretch of a document that matches ``width`` successive words of an item.

    With ``slack`` 0 the words must stand there as a phrase.  Otherwise each may
    stand up to ``slack`` words away from its place in the phrase, counted from the
    rarest one (proximity).  An item with fewer words must match as a whole; one
    without words matches nothing.

    Returns ``segment``, ``doc`` (its number within the segment, from 0), ``item``,
    ``first`` and ``last`` (words of the document, from 0), overlapping stretches of
    one item joined into one.
    """
    id_type = items.schema[id_col].dataType.simpleString()

    def search(batches):
        for batch in batches:
            for number in range(batch.num_rows):
                row = {name: batch.column(name)[number] for name in batch.schema.names}
                item, first, last = _search_segment(row, width, slack)
                starts = np.cumsum(np.append(0, row["n_words"].values))
                doc = np.searchsorted(starts, first, side="right") - 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(doc), row["segment"].as_py())), pa.array(doc.astype(np.int32)),
                     row["items"].values.take(pa.array(item)), pa.array(first - starts[doc]),
                     pa.array(last - starts[doc])], ["segment", "doc", "item", "first", "last"])

    # Every segment meets every block.  Spark sends the blocks to all executors if
    # they are small; otherwise adaptive execution divides the segments of a block.
    blocks = stored(phrase_blocks(items, id_col, text_col), "phrase-blocks")
    numbers = F.sequence(F.lit(0), F.lit(blocks.agg(F.max("block")).first()[0] or 0))
    return index.drop("docs").withColumn("block", F.explode(numbers)).join(blocks, "block").mapInArrow(
        search, f"segment long, doc int, item {id_type}, first long, last long")


def _search_segment(row: dict[str, pa.Scalar], width: int, slack: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(phrase, first place, last place)`` of all stretches, by phrase and place."""
    places = np.cumsum(np.frombuffer(row["places"].as_buffer(), np.uint32), dtype=np.uint32)
    sizes = np.frombuffer(row["sizes"].as_buffer(), np.uint32).astype(np.int64)
    lists = np.repeat(np.arange(len(sizes)) << 32, sizes) + places
    known = pc.fill_null(pc.index_in(row["phrase_words"].values, row["words"].values), -1).to_numpy()
    phrase, begin, length = _windows(row["lengths"].values.to_numpy().astype(np.int64), width)
    real = np.arange(width) < length[:, None]
    words = known[np.minimum(begin[:, None] + np.arange(width), len(known) - 1)]
    window, first, last = _look_up(words, real, lists, sizes, slack)
    ends = np.cumsum(row["n_words"].values)
    inside = np.searchsorted(ends, first, side="right") == np.searchsorted(ends, last, side="right")
    phrase, first, last = phrase[window][inside], first[inside], last[inside]
    order = np.lexsort((first, phrase))
    phrase, first, last = phrase[order], first[order], last[order]
    reach = np.maximum.accumulate((phrase << 32) + last)
    opens = np.flatnonzero(np.append(True, (phrase[1:] << 32) + first[1:] > reach[:-1])[:len(phrase)])
    closes = np.append(opens[1:], len(phrase))[:len(opens)] - 1
    return phrase[opens], first[opens], reach[closes] & 0xFFFFFFFF


def contamination(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", *,
                  item_id_col: str = "item_id", item_text_col: str = "text", width: int = 10,
                  slack: int = 0) -> DataFrame:
    """One row per document with what it shares with the items.

    Returns the id, ``n_words``, ``n_hit`` (its words inside a matching stretch) and
    ``items``: the different ids of matching items, as text in ascending order.
    Repeated documents are judged each on its own.  Matches of an item without an
    id count in ``n_hit`` only.  Other columns of both tables are ignored.
    """
    index = stored(build_index(docs, id_col, text_col), "positional-index", batch_bytes=_SEGMENT_BYTES)
    # One segment at a time: a batch of many would take a task's whole share of the index.
    hits = stored(find_phrases(index, items, item_id_col, item_text_col, width=width, slack=slack), "phrase-hits",
                  batch_bytes=_SEGMENT_BYTES)
    found = hits.groupBy("segment", "doc").agg(
        F.array_sort(F.collect_set(F.col("item").cast("string"))).alias("items"),
        _covered(F.array_sort(F.collect_list(F.struct("first", "last")))).alias("n_hit"))
    listed = index.select("segment", F.posexplode(F.arrays_zip("docs", "n_words")).alias("doc", "entry"))
    return listed.join(found, ["segment", "doc"], "left").select(
        F.col("entry.docs").alias(id_col), F.col("entry.n_words").alias("n_words"),
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def _covered(stretches: Column) -> Column:
    """Words inside any of some stretches in ascending order."""
    def add(state: Column, stretch: Column) -> Column:
        new = stretch["last"] - F.greatest(state["reach"], stretch["first"] - 1)
        return F.struct((state["n"] + F.greatest(new, F.lit(0))).alias("n"),
                        F.greatest(state["reach"], stretch["last"]).alias("reach"))

    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(-1).cast("long").alias("reach"))
    return F.aggregate(stretches, start, add, lambda state: state["n"])


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of ten words that ``documents`` share with ``benchmark`` items."""
    found = contamination(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
