"""Token codes, secrets, mixing, toxicity and page texts on small built rows."""

from __future__ import annotations

import hashlib
import os
import re
import time
import zlib

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from stratus.llm import html_text, mixing, piece_bpe, secrets, token_files, toxicity
from stratus.llm.byte_codec import pack, unpack

TEXTS = [None, "", " ", "Hello world", "two  spaces\n\n and\ttabs ", "▁mark </s> <0x0A> 中文 🙂é", "aaaa" * 300,
         "thereinafter unbelievably " * 40, " x y z", "a\x1cb !\x1c!", "<|endoftext|> end"]


def numbered(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_piece_ids_equal_the_library(spark):
    path = piece_bpe.model_path()
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    rows = piece_bpe.tokenized(numbered(spark, TEXTS)).collect()
    for row in rows:
        assert row.ids == library.encode(row.text or "", add_eos=True)


def test_round_trip_report(spark, small_tables):
    library = sentencepiece.SentencePieceProcessor(model_file=piece_bpe.model_path())
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{small_tables}/documents.parquet").collect()}
    report = piece_bpe.token_round_trip(spark, small_tables)
    assert report.dtypes == [("doc_id", "bigint"), ("n_tokens", "bigint"), ("ids_sha256", "string"),
                             ("decoded_sha256", "string")]
    rows = report.collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = library.encode(texts[row.doc_id], add_eos=True)
        digests = (hashlib.sha256(t.encode()).hexdigest() for t in (" ".join(map(str, ids)), library.decode(ids)))
        assert tuple(row)[1:] == (len(ids), *digests)


def test_token_files_round_trip_in_id_order(spark, workdir):
    docs = numbered(spark, TEXTS).orderBy("text")
    path = os.path.join(workdir, "files")
    token_files.write_token_files(docs, path, token_files.tokenizer_path(), 2)
    read = token_files.read_token_files(spark, path)
    library = Tokenizer.from_file(token_files.tokenizer_path())
    library.encode_special_tokens = True
    expected = [library.encode(t or "", add_special_tokens=False).ids + [2] for t in TEXTS]
    rows = sorted(read.collect(), key=lambda r: r.id)
    assert [np.frombuffer(r.ids, "<u4").tolist() for r in rows] == expected
    found = token_files.with_starts(read.withColumn("digest", read.n_tokens)).collect()
    starts = np.cumsum([0, *map(len, expected)])
    assert {r.id: r.start for r in found} == dict(enumerate(starts[:-1].tolist()))


def test_white_space_at_the_end_keeps_its_ids():
    with open(token_files.tokenizer_path(), "rb") as file:
        encoder = token_files.ChunkEncoder(file.read())
    texts = ["One\n", "One\n\n", "One\n ", "One\n\nWord", "One\n\n\nWord", "One\n  Word", "end!", "\x1c!"]
    found = [ids.tolist() for ids in encoder.encode_batch(pa.array(texts))]
    assert found == [encoder.library.encode(t, add_special_tokens=False).ids for t in texts]


def test_codes_of_all_lengths():
    values = np.array([0, 255, 256, 65535, 65536, 2**24 - 1, 2**24, 2**32 - 1, 7], np.uint32)
    for count in range(len(values) + 1):
        control, data = pack(values[:count])
        assert len(control) == -(-count // 4)
        assert (unpack(control, data, count) == values[:count]).all()


# Credentials below are made up for the test.
SECRETS = ["token = 'abcdefgh12345678'", "PassWord:short token==longenough9", "AKIA" + "A" * 12 + " AKIAB",
           "é🙂 api_key:\"ABCDEFGHIJ\" " + "0f" * 20, "secret:secret:abcdefghi", None, "", "f" * 31 + "g" + "a" * 32,
           "token: " * 50 + "x" * 9, "ghp_" + "a1B2" * 9]


def plain_spans(text):
    assign = re.compile(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
                        r"([A-Za-z0-9+/_.=-]+)", re.A)
    return sorted([(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[2]) >= 8]
                  + [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
                  + [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32])


def test_secret_spans_and_masks(spark):
    docs = numbered(spark, SECRETS).selectExpr("doc_id", "text", "length(text) AS n_chars", "1 AS spans")
    for row in secrets.with_secret_spans(docs.drop("spans")).collect():
        found = [(s.start, s.rule, s.end) for s in row.spans if s.rule < 3]
        assert found == plain_spans(row.text or "")
    masked = {r.doc_id: r for r in secrets.redact_secrets(docs).collect()}
    assert masked[0].text == "[secret]'" and masked[0].n_chars == 9
    assert masked[3].text == "é🙂 [secret]\" [secret]"
    assert masked[9].text == "[secret]" and masked[5].text is None and masked[6].text == ""


def test_very_many_secrets_in_one_text(spark):
    # Made-up keys for the test.
    text = "é ".join(f"password=abcdefgh{i:06d} and more" for i in range(30_000))
    docs = numbered(spark, [text, "", None])
    start = time.perf_counter()
    rows = secrets.with_secret_spans(docs).collect()
    assert [(s.start, s.end) for s in rows[0].spans] == [m.span() for m in re.finditer(r"password=\w+", text)]
    assert [len(r.spans) for r in rows[1:]] == [0, 0]
    masked = secrets.redact_secrets(docs).collect()
    assert masked[0].text == re.sub(r"password=\w+", "[secret]", text)
    assert [r.text for r in masked[1:]] == ["", None]
    assert time.perf_counter() - start < 60


def test_trigram_queries():
    assert secrets.mandatory_trigrams("AKIA[A-Z]+") == [{frozenset({"aki", "kia"})}]
    assert secrets.mandatory_trigrams("[0-9a-f]{32,}") == []
    assert secrets.mandatory_trigrams("(abc|xyz)+") == []
    assert secrets.mandatory_trigrams("(abc|wxyz)[0-9]+") == [{frozenset({"abc"}), frozenset({"wxy", "xyz"})}]


def test_mix_meets_its_targets(spark):
    rows = [(i, f"s{i % 4}" if i % 5 else None, "w " * (i % 60 + 1)) for i in range(2000)] + [(9999, "s9", None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    plan = mixing.plan_mix(docs).collect()
    size = {i: len((t or "").split()) for i, _, t in rows}
    total = 0.0
    for source in {r.source for r in plan}:
        part = [r for r in plan if r.source == source]
        own = sum(size[r.id] for r in part)
        assert part[0].source_size == own and part[0].target <= 2 * own
        assert abs(sum(r.times * size[r.id] for r in part) - part[0].target) <= 0.01 * own + 1
        total += part[0].target
    assert total == pytest.approx(1.5 * sum(size.values()))
    assert all(r.times <= 2 and len(r.moments) in (r.times, 0) and all(0 <= m <= 1 for m in r.moments) for r in plan)
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(len(r.moments) for r in plan)


def test_mix_is_read_in_the_order_of_its_moments(spark, tmp_path):
    rows = [(i, f"s{i % 4}" if i % 5 else None, "w " * (i % 60)) for i in range(600)]
    spark.createDataFrame(rows, "doc_id long, source string, text string").write.parquet(f"{tmp_path}/documents.parquet")
    report = mixing.source_mix(spark, str(tmp_path)).collect()
    assert len(report) == len(rows) and all(r.taken == len(r.starts) * r["size"] for r in report)
    read = sorted((moment, r.doc_id, start, r["size"])
                  for r in report for moment, start in zip(r.moments, r.starts, strict=True))
    before = 0
    for *_, start, size in read:
        assert start == before
        before += size
    assert before == sum(r.taken for r in report)


def test_documents_without_words_are_read_with_their_source(spark):
    rows = [(i, "a", text) for i, text in enumerate(["w " * 50, "w " * 40, None, "", " \n"])]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    plan = {r.id: r for r in mixing.plan_mix(docs).collect()}
    assert all(len(r.moments) == r.times and r.times >= 1 for r in plan.values())
    assert {r.doc_id for r in mixing.mix(docs).collect()} == set(range(5))


def test_segments_match_the_definition():
    # Cut out the best segment, then do the same on both sides of it.
    def cut(scores, start=0):
        best = max(((sum(scores[i:j]), -(j - i), i, j) for i in range(len(scores))
                    for j in range(i + 1, len(scores) + 1)), default=(0,))
        if best[0] <= 1e-9:
            return []
        _, _, i, j = best
        return [*cut(scores[:i], start), (start + i, start + j - 1), *cut(scores[j:], start + j)]

    rng = np.random.default_rng(2)
    for _ in range(200):
        scores = np.where(rng.random(25) < 0.4, rng.uniform(0.1, 2, 25), -0.7)
        places = np.flatnonzero(scores > 0).tolist()
        found = toxicity.best_segments(places, scores[places].tolist(), 0.7)
        assert [(a, b) for a, b, _ in found] == cut(scores.tolist())


def test_toxicity_on_held_out_rows(spark):
    rng = np.random.default_rng(4)
    # Made-up words stand in for insults.
    words, bad = [f"w{i:03d}" for i in range(300)], ["grobnik", "zlopas", "wutkopf"]
    rows = []
    for i in range(1200):
        text = list(rng.choice(words, 60))
        if i % 5 == 0:
            text[10:12] = rng.choice(bad, 2)
        rows.append((i, " ".join(text), int(i % 5 == 0)))
    docs = spark.createDataFrame([r[:2] for r in rows] + [(5000, None), (5001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows] + [(7, None)], "doc_id long, toxic int")
    model = toxicity.fit(docs, labels)
    scored = docs.select("doc_id", toxicity.toxicity(docs.text, model).alias("t"),
                         toxicity.held_out(docs.doc_id).alias("out")).collect()
    assert all(r.out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in scored)
    assert all((r.t.score >= 0.3) == (r.doc_id < 5000 and r.doc_id % 5 == 0) for r in scored)
    assert [len(r.t.passages) > 0 for r in scored[:2]] == [True, False]


def test_few_labels_teach_and_none_find_nothing(spark, medium_tables):
    docs = spark.read.parquet(f"{medium_tables}/documents.parquet")
    labels = spark.read.parquet(f"{medium_tables}/labels.parquet")
    model = toxicity.fit(docs, labels)
    score = toxicity.toxicity(docs.text, model)["score"]
    found = (docs.where(toxicity.held_out(docs.doc_id)).select("doc_id", (score >= 0.3).cast("int").alias("p"))
             .join(labels, "doc_id").groupBy("toxic").avg("p"))
    shares = dict(found.collect())
    assert shares[1] > 0.7 and shares[0] < 0.1
    for none in (labels.limit(0), labels.where("toxic = 0")):
        untaught = toxicity.fit(docs, none)
        assert toxicity.without_toxic(docs, untaught).count() == docs.count()


PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var t="</p><p>no";</script></head><body class="has-sidebar">
<header><a href="/">Site</a></header><nav><ul><li><a href="/a">Menu</a></li></ul></nav>
<div class="cookie-notice">We use cookies.</div>
<article><h1>Title &amp; more</h1><p>First   <b>bold</b>
 part&#46;<br>Next.<p>Yes.</p><div class="ad">Buy now!</div><ul><li>Point 1 &lt;x&gt;</li></ul></article>
<section id="comments"><p>First! A reader wrote a rather long comment here about the article.</p></section>
<aside>See also</aside><form><label>Mail</label><input></form><footer>&copy; Site"""


def test_main_text_of_a_page(spark):
    assert html_text.main_text(PAGE) == "Title & more\nFirst bold part. Next.\nYes.\nPoint 1 <x>"
    pages = spark.createDataFrame([(1, PAGE), (2, None), (3, ""), (4, "<p"), (5, "<script>x")], "id int, html string")
    texts = {r.id: r.text for r in pages.select("id", html_text.extract(pages.html).alias("text")).collect()}
    assert texts[1].startswith("Title") and texts[2] == texts[3] == texts[5] == ""


def test_minimum_cut_matches_all_labellings():
    rng = np.random.default_rng(6)
    for _ in range(150):
        n = int(rng.integers(1, 8))
        evidence = rng.normal(size=n).tolist()
        edges = {(i, j): float(rng.random()) for i in range(n) for j in range(i + 1, n) if rng.random() < 0.5}

        def cost(side):
            return (sum(abs(e) for e, s in zip(evidence, side) if (e > 0) != s)
                    + sum(w for (i, j), w in edges.items() if side[i] != side[j]))

        best = min(cost([bool(k >> i & 1) for i in range(n)]) for k in range(2**n))
        assert cost(html_text.minimum_cut(evidence, edges)) == pytest.approx(best)


@pytest.mark.parametrize("attributes", ['title="the hidden valley"', 'class="md-flex hidden lg-block"',
                                        'class="post category-notices"', 'class="product-search results"',
                                        'id="comment-policy"'])
def test_names_of_an_article_do_not_hide_it(attributes):
    story = "A long story about the valley and its people. " * 5
    page = f"<body><nav>Home</nav><article {attributes}><p>{story}</p><article class='comment'>{story}!</article></article>"
    assert html_text.main_text(page) == story.strip()
    assert html_text.main_text(f"<article hidden><p>{story}</p></article>") == ""


def test_unclosed_tags_and_comments_take_little_time():
    start = time.perf_counter()
    assert html_text.main_text("<a " * 300_000) != "x"
    assert html_text.main_text("<p>One two three four.</p><!-- never closed <b>x</b>") == html_text.main_text(
        "<p>One two three four.</p>")
    places = list(range(0, 10_000_000, 100))
    assert len(toxicity.best_segments(places, [1.0] * len(places))) == len(places)
    assert time.perf_counter() - start < 5
