"""Benchmark passages in documents against a plain search of every window."""

from __future__ import annotations

import hashlib
import random
import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stratus.llm import contamination
from stratus.llm.tables import stored

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
DOCS, ITEMS = "doc_id long, text string, item string", "item_id long, text string, doc_id string"


def words_of(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def plain_hits(text, items, width=10):
    """Words inside any window of an item, and the items that have one there."""
    words, hit, found = words_of(text), set(), set()
    for item, passage in items:
        sought = words_of(passage)
        size = min(width, len(sought))
        windows = {tuple(sought[i:i + size]) for i in range(len(sought) - size + 1)} if sought else ()
        for i in range(len(words) - size + 1):
            if tuple(words[i:i + size]) in windows:
                hit |= set(range(i, i + size))
                found.add(str(item))
    return len(words), len(hit), sorted(found - {"None"})


def made_up_rows():
    draw = random.Random(4)
    prose = [" ".join(draw.choices(["one", "Two", "drei,", "été", "5", "a-b"], k=60)) for _ in range(30)]
    items = [(i, " ".join(p.split()[5:5 + 3 * i + 4])) for i, p in enumerate(prose[:12])]
    items += [(50, "One"), (51, None), (52, ""), (53, " - "), (3, prose[20]), (None, prose[21]), (54, "a " * 30)]
    docs = list(enumerate(prose + [None, "", "...", "one", "a " * 5000, "x".join(prose[:3]), prose[4]]))
    return docs + [(4, prose[4]), (None, prose[5])], items


def test_hits_match_a_plain_search(spark, monkeypatch):
    docs, items = made_up_rows()
    expected = sorted((str(i), *plain_hits(t, items)) for i, t in docs)
    for segment_bytes, block_words, tried in (8 << 20, 500_000, 1_000_000), (500, 100, 50):
        monkeypatch.setattr(contamination, "_SEGMENT_BYTES", segment_bytes)
        monkeypatch.setattr(contamination, "_BLOCK_WORDS", block_words)
        monkeypatch.setattr(contamination, "_TRIED", tried)
        found = contamination.contamination(
            spark.createDataFrame([(i, t, "x") for i, t in docs], DOCS),
            spark.createDataFrame([(i, t, "x") for i, t in items], ITEMS))
        assert sorted((str(r.doc_id), r.n_words, r.n_hit, r["items"]) for r in found.collect()) == expected


@pytest.mark.parametrize("docs, items", [([], [(1, "a b")]), ([(1, "a b")], []), ([(1, None)], [(1, None)])])
def test_tables_without_rows_or_words(spark, docs, items):
    found = contamination.contamination(spark.createDataFrame(docs, "doc_id long, text string"),
                                        spark.createDataFrame(items, "item_id long, text string"))
    assert [tuple(r)[1:] for r in found.collect()] == [(len(words_of(t)), 0, []) for _, t in docs]


def test_proximity_allows_displaced_words(spark):
    text = "the big red fox ran over a hill"
    docs = spark.createDataFrame([(1, text), (2, "fox hill the over ran big a red")], "doc_id long, text string")
    items = spark.createDataFrame([(7, "big red sly fox ran"), (8, "the red big fox")], "item_id long, text string")
    index = contamination.build_index(docs)
    assert contamination.find_phrases(index, items, width=4).count() == 0
    near = contamination.find_phrases(index, items, width=4, slack=1).collect()
    assert [(r.doc, r["item"], r["first"], r["last"]) for r in near] == [(0, 8, 0, 3)]


def test_report_digests_the_item_ids(spark, small_tables):
    items = spark.read.parquet(f"{small_tables}/benchmark.parquet").collect()
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{small_tables}/documents.parquet").collect()}
    report = contamination.benchmark_contamination(spark, small_tables)
    assert report.dtypes == [("doc_id", "bigint"), ("n_words", "bigint"), ("n_hit", "bigint"), ("n_items", "bigint"),
                             ("items_sha256", "string"), ("contaminated", "boolean")]
    rows = report.collect()
    assert len(rows) == len(texts) and any(r.contaminated for r in rows)
    for r in rows:
        n_words, n_hit, found = plain_hits(texts[r.doc_id], [(i.item_id, i.text) for i in items])
        digest = hashlib.sha256(",".join(found).encode()).hexdigest()
        assert tuple(r)[1:] == (n_words, n_hit, len(found), digest, n_hit > 0)


def test_python_helpers_get_no_more_bytes_at_once_than_asked(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"rows": [batch.num_rows]})

    # Made-up rows of 100 kB each.
    wide = spark.range(0, 40, 1, 1).select(F.repeat(F.lit("x"), F.lit(100_000)).alias("text"))
    counted = stored(wide.mapInArrow(sizes, "rows long"), "batch-sizes", batch_bytes=1_000_000)
    found = [r.rows for r in counted.collect()]
    assert sum(found) == 40 and max(found) <= 11
