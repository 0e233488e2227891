"""Links between the tokens of two tokenizers against a plain count."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from stratus.llm import token_alignment


@pytest.fixture(scope="module")
def tokenizers():
    a_file, b_file = token_alignment.tokenizer_paths()
    a = Tokenizer.from_file(a_file)
    a.encode_special_tokens = True
    return a, sentencepiece.SentencePieceProcessor(model_file=b_file)


def plain_groups(tokenizers, text):
    """Groups of a text as pairs of id lists, from whole-text encodings."""
    a, b = tokenizers
    if not text or "▁" in text:
        return []
    found = a.encode(" " + text, add_special_tokens=False)
    a_sizes = [len(t) for t in found.tokens]
    pieces = [b.id_to_piece(i) for i in b.encode(text)]
    b_sizes = [1 if len(p) == 6 and p.startswith("<0x") else len(p.replace("▁", " ").encode()) for p in pieces]
    assert sum(a_sizes) == sum(b_sizes) == 1 + len(text.encode())
    shared = sorted(set(np.cumsum(a_sizes).tolist()) & set(np.cumsum(b_sizes).tolist()))
    groups = [([], []) for _ in shared]
    for side, ids, sizes in (0, found.ids, a_sizes), (1, b.encode(text), b_sizes):
        for token, end in zip(ids, np.cumsum(sizes)):
            groups[int(np.searchsorted(shared, end))][side].append(token)
    return groups


def plain_report(tokenizers, rows):
    groups = [plain_groups(tokenizers, text) for _, text in rows]
    links = [Counter((a, b) for left, right in g for a in left for b in right) for g in groups]
    docs = Counter(pair for found in links for pair in found)
    highest = {}
    for (a, _), n in docs.items():
        highest[a] = max(highest.get(a, 0), n)
    for (doc_id, _), g, found in zip(rows, groups, links):
        written = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in g)
        yield (doc_id, sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), sum(found.values()),
               sum(n for p, n in found.items() if docs[p] == highest[p[0]]),
               sum(n * docs[p] for p, n in found.items()), hashlib.sha256(written.encode()).hexdigest() if g else "")


def made_up_texts():
    draw = random.Random(8)
    alphabet = ["a", "the", "Wort", " ", "  ", "\n", "\n\n", "\t", "\r\n", "é", "ü ", "“", " ", "　", " 漢字", "🙂",
                "'s", "...", "123", "<s>", "</s>", "<|endoftext|>", "<0x41>", "\x00", "\x1c"]
    texts = ["".join(draw.choices(alphabet, k=draw.randrange(1, 40))) for _ in range(300)]
    return texts + ["", None, " ", "\n", "a ", "a\n", "x▁y", "▁", "▁ a b", "x" + "a" * 3000, "=-" * 2000, "the " * 3000]


def test_report_matches_a_plain_count(spark, tokenizers, monkeypatch):
    rows = [(i % 290, t) for i, t in enumerate(made_up_texts())]
    expected = sorted(plain_report(tokenizers, rows), key=str)
    df = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, id string, part int")
    for segment_bytes, runs in (8 << 20, 64), (700, 3):
        monkeypatch.setattr(token_alignment, "_SEGMENT_BYTES", segment_bytes)
        monkeypatch.setattr(token_alignment, "_RUNS", runs)
        found, counts = token_alignment.token_links(df, *token_alignment.tokenizer_paths())
        found = found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
        assert sorted(map(tuple, found.collect()), key=str) == expected
    docs = Counter(p for _, t in rows for p in {(a, b) for g in plain_groups(tokenizers, t) for a in g[0] for b in g[1]})
    assert {(r.a_id, r.b_id): r.n_docs for r in token_alignment.pair_table(counts).collect()} == docs


def test_runs_merge_in_small_blocks(monkeypatch):
    monkeypatch.setattr(token_alignment, "_BLOCK", 3)
    draw, total, runs = random.Random(1), Counter(), []
    for size in (0, 1, 50, 200, 7):
        run = Counter(draw.choices(range(300), k=size))
        total += run
        runs.append(tuple(np.array(x, np.int64) for x in zip(*sorted(run.items()))) or (np.zeros(0, np.int64),) * 2)
    merged = [pair for pairs, counts in token_alignment.merged_runs(runs) for pair in zip(pairs, counts)]
    assert merged == sorted(total.items())


def test_table_without_rows(spark):
    found, counts = token_alignment.token_links(
        spark.createDataFrame([], "doc_id long, text string"), *token_alignment.tokenizer_paths())
    assert found.count() == 0 and token_alignment.pair_table(counts).count() == 0
