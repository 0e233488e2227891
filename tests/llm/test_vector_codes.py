"""Vector codes against a plain version of Lloyd's algorithm in whole numbers."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from stratus.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, codes string"


def plain_codes(vectors, parts, entries, rounds, scale=256):
    """``(codes, errors, books)`` of vectors in ascending order of their ids."""
    whole = [[math.floor(scale * float(np.float32(x))) for x in v] for v in vectors]
    size = len(whole[0]) // parts
    cut = [[v[p * size:(p + 1) * size] for p in range(parts)] for v in whole]
    books = [[v[p] for v in cut[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), i) for i, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            members = {}
            for v in cut:
                members.setdefault(nearest(v[p], book)[1], []).append(v[p])
            for i, rows in members.items():
                book[i] = [sum(column) // len(rows) for column in zip(*rows)]
    near = [[nearest(v[p], books[p]) for p in range(parts)] for v in cut]
    return [bytes(i for _, i in n) for n in near], [sum(d for d, _ in n) for n in near], books


def made_up_vectors():
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(150, 8)).round(1)
    vectors[40:60] = vectors[0]  # ties between equal entries
    return vectors.tolist()


@pytest.mark.parametrize("entries, rounds", [(64, 2), (5, 4), (200, 1)])
def test_codes_match_the_plain_algorithm(spark, entries, rounds):
    vectors = made_up_vectors()
    rows = [(i, v, None, "extra") for i, v in enumerate(vectors)]
    odd = [(-1, None, 1, ""), (-2, [None] + [1.0] * 7, 1, ""), (-3, [float("nan")] * 8, 1, ""),
           (-4, [float("inf")] * 8, 1, "")]
    df = spark.createDataFrame(rows[::-1] + odd, SCHEMA).repartition(5)
    coded, books = vector_codes.compress(df, parts=4, entries=entries, rounds=rounds)
    found = sorted((r.vec_id, bytes(r.codes), int(np.frombuffer(r.distances, np.int64).sum())) for r in coded.collect())
    codes, errors, expected = plain_codes(vectors, 4, entries, rounds)
    assert books.tolist() == expected
    assert found == list(zip(range(len(vectors)), codes, errors))


def test_odd_lengths_huge_values_and_repeated_ids(spark):
    rows = [(1, [1.0, 2.0, 3.0], 1, ""), (1, [1.0], 1, ""), (2, [], 1, ""), (3, [3e38, -3e38, 0.0], None, "")]
    coded, books = vector_codes.compress(spark.createDataFrame(rows, SCHEMA), parts=2, keep=("label",))
    assert books.shape == (2, 4, 2)
    assert coded.columns == ["vec_id", "label", "codes", "distances"]
    assert [int(np.frombuffer(r.distances, np.int64).sum()) for r in coded.collect()] == [0] * 4
    empty, _ = vector_codes.compress(spark.createDataFrame([], SCHEMA))
    assert empty.count() == 0


def test_report_sums_errors_by_label(spark, small_tables):
    report = vector_codes.vector_code_report(spark, small_tables)
    assert report.dtypes == [("vec_id", "bigint"), ("code", "string"), ("error", "bigint"), ("label_error", "bigint"),
                             ("codebooks_sha256", "string")]
    table = sorted(spark.read.parquet(f"{small_tables}/embeddings.parquet").collect(), key=lambda r: r.vec_id)
    table = [r for r in table if r.embedding and None not in r.embedding and np.isfinite(r.embedding).all()]
    codes, errors, books = plain_codes([r.embedding for r in table], 16, 64, 2)
    by_label = {}
    for r, error in zip(table, errors):
        by_label[r.label] = by_label.get(r.label, 0) + error
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    assert sorted(map(tuple, report.collect())) == [
        (r.vec_id, c.hex(), e, by_label[r.label], digest) for r, c, e in zip(table, codes, errors)]
