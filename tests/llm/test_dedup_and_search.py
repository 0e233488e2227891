"""SimHash groups, embedding groups and top-k search against brute force."""

from __future__ import annotations

import numpy as np
import pytest
import xxhash

from stratus.llm import embedding_dedup, simhash, topk
from stratus.llm.components import connected_components


def components_of(ids, linked):
    """Smallest id reachable from each id, by repeated relabelling."""
    smallest = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(smallest[a], smallest[b])
            if smallest[a] != low or smallest[b] != low:
                smallest[a] = smallest[b] = low
                changed = True
    return smallest


def plain_fingerprint(text):
    words = [w for w in "".join(c.lower() if c.isascii() else c for c in text or "")
             .translate(str.maketrans("\t\n\x0b\x0c\r", "     ")).split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_groups_match_brute_force(spark):
    rng = np.random.default_rng(3)
    base = [" ".join(rng.choice(["red", "GREEN", "blau", "été", "x"], 300)) for _ in range(12)]
    texts = base + [t + " end" for t in base] + [None, "", " \t\n", "one", "One two", "a b", base[0]]
    rows = [(i, t, "extra") for i, t in enumerate(texts)] + [(None, "one", "extra")]
    found = {r.doc_id: r for r in simhash.near_duplicates(
        spark.createDataFrame(rows, "doc_id long, text string, component_id string")).collect()}
    prints = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    expected = components_of(prints, [(a, b) for a in prints for b in prints
                                      if (prints[a] ^ prints[b]).bit_count() <= 3])
    assert found.pop(None).component_id is None
    assert {i: r.fingerprint % 2**64 for i, r in found.items()} == prints
    assert {i: r.component_id for i, r in found.items()} == expected


@pytest.mark.parametrize("crowded", [False, True])
def test_vantage_point_shards_lose_no_pair(crowded):
    rng = np.random.default_rng(5)
    points = rng.integers(0, 2**64, 3000, dtype=np.uint64)
    if crowded:  # all within a few bits of one point
        flips = np.uint64(1) << rng.integers(0, 24, (3000, 4)).astype(np.uint64)
        points = np.unique(np.bitwise_xor.reduce(flips, axis=1))
    else:
        points[1500:] = points[:1500] ^ (np.uint64(1) << rng.integers(0, 64, 1500).astype(np.uint64))
    tree = simhash._tree(points[:500], 3, 100, iter(range(10_000)))
    together = set()
    for _, rows in simhash._route(points, np.arange(len(points)), tree, 3):
        a, b = simhash.group_shard(points[rows], 3)
        assert len(a) <= 40 * len(rows)
        together |= set(zip(rows[a].tolist(), rows[b].tolist()))
    near = [(i, int(j)) for i in range(len(points)) for j in
            np.flatnonzero(np.bitwise_count(points[i + 1:] ^ points[i]) <= 3) + i + 1]
    ids = range(len(points))
    assert components_of(ids, together) == components_of(ids, near)


def test_one_document_of_each_group_stays(spark):
    rows = [(1, "a b c d"), (2, "a b c d"), (3, "other words here"), (3, "other words here"), (None, "a b c d")]
    kept = simhash.one_per_group(spark.createDataFrame(rows, "doc_id long, text string"))
    assert kept.columns == ["doc_id", "text"]
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 1, 3]
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.one_per_group(empty).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3), (200, 200)]
    found = {r.node: r.component for r in connected_components(
        spark.createDataFrame(links, "x long, y long"), "x", "y").collect() if r.node != r.component}
    assert found == {**{i: 0 for i in range(1, 41)}, **{i: 100 for i in range(101, 130)}}


def vector_rows():
    rng = np.random.default_rng(9)
    rows = [(i, rng.normal(size=8).tolist(), i % 2) for i in range(120)]
    rows += [(200 + i, (np.array(rows[i][1]) + rng.normal(size=8) * 0.05).tolist(), i % 2) for i in range(40)]
    rows += [(300 + i, rows[0][1], 0) for i in range(5)]  # equal vectors: ties
    return rows


ODD = [(400, None, 0), (401, [], 0), (402, [0.0] * 8, 0), (403, [1.0, None] + [0.0] * 6, 0),
       (404, [float("nan")] * 8, 1), (405, [float("inf")] + [0.0] * 7, 1), (406, [1.0] * 8, None)]
SCHEMA = "vec_id long, embedding array<float>, label int"


@pytest.mark.parametrize("block_rows", [2000, 16])
def test_embedding_groups_match_brute_force(spark, block_rows):
    df = spark.createDataFrame(vector_rows() + ODD, SCHEMA)
    found = {r.vec_id: r for r in embedding_dedup.near_duplicates(df, 0.93, block_rows=block_rows).collect()}
    usable = [(r.vec_id, np.array(r.embedding, float), r.label) for r in df.collect() if r.vec_id < 400]
    near = [(a, b) for a, x, k in usable for b, y, m in usable if a != b and k == m
            and x @ y / np.sqrt((x @ x) * (y @ y)) >= 0.93]
    expected = components_of([a for a, _, _ in usable], near)
    for vec_id, component in expected.items():
        row = found[vec_id]
        assert (row.n_links, row.component_id) == (sum(a == vec_id for a, _ in near), component)
        assert row.kept == (vec_id == component)
    assert all((found[i].n_links, found[i].component_id, found[i].kept) == (0, i, True) for i, _, _ in ODD)


def test_top_k_matches_brute_force(spark):
    rows = vector_rows()
    df = spark.createDataFrame(rows + ODD[:6], SCHEMA)
    found = topk.top_k(df, df.vec_id % 50 == 0, 5, shard_rows=40, block_rows=3)
    whole = {r.vec_id: np.floor(256 * np.array(r.embedding, float)).astype(int)
             for r in df.collect() if r.vec_id < 400 or r.vec_id == 402}
    expected = [(q, rank, vec, score) for q in whole if q % 50 == 0 for rank, (score, vec) in enumerate(
        sorted(((int(whole[q] @ v), i) for i, v in whole.items() if i != q), key=lambda x: (-x[0], x[1]))[:5], 1)]
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_top_k_with_few_and_huge_vectors(spark):
    few = spark.createDataFrame([(0, [1.0, 2.0], 1), (1, [3.0, 1.0], 1), (2, [1e30, 0.0], 1)], SCHEMA)
    rows = topk.top_k(few, few.vec_id == 0, 5).collect()
    assert [(r["rank"], r.vec_id) for r in rows] == [(1, 2), (2, 1)]
    assert rows[0].score == 2**63 - 1  # beyond the range of long
    assert topk.top_k(few.limit(0), few.vec_id == 0, 5).count() == 0
