"""Vector codes against plain k-means that computes every distance, on vectors made up for the test."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from rosterflow.llm import vector_codes as vc

ROWS = "vec_id long, label int, vector array<long>, error string, near int"


def plain_codes(rows, parts, entries, rounds):
    rows = sorted((r[0], r[2]) for r in rows if r[2] is not None and None not in r[2])
    x = np.array([v for _, v in rows]).reshape(len(rows), parts, -1)
    books = x[:entries].transpose(1, 0, 2).copy()

    def closest():
        return np.stack([((x[:, p, None] - books[p]) ** 2).sum(2).argmin(1) for p in range(parts)], 1)

    for _ in range(rounds):
        codes = closest()
        for p in range(parts):
            for e in range(books.shape[1]):
                own = x[codes[:, p] == e, p]
                if len(own):
                    books[p, e] = own.sum(0) // len(own)
    codes = closest()
    error = sum(((x[:, p] - books[p][codes[:, p]]) ** 2).sum(1) for p in range(parts))
    return sorted(zip([i for i, _ in rows], codes.tolist(), error.tolist())), books


@pytest.mark.parametrize("count, spread, entries, rounds", [(900, 400, 16, 6), (700, 3, 16, 9), (300, 1, 8, 3), (5, 9, 16, 6)])
def test_codes_equal_plain_k_means(spark, count, spread, entries, rounds):
    rng = np.random.default_rng(count)
    centres = rng.integers(-spread * 5, spread * 5 + 1, (20, 12))
    rows = [(i, None if i % 9 == 0 else i % 3, (centres[rng.integers(20)] + rng.integers(-spread, spread + 1, 12)).tolist(),
             None, i) for i in range(count)]
    rows += [rows[0], rows[1], rows[1], (count, 1, None, None, 0), (count + 1, 1, [None] * 12, None, 0)]
    df = spark.createDataFrame(rows, ROWS).repartition(5)
    codes, books = vc.compress(df, parts=4, entries=entries, rounds=rounds)
    want, want_books = plain_codes(rows, 4, entries, rounds)
    assert (books == want_books).all()
    assert sorted((r.vec_id, list(r.entries), r.error) for r in codes.collect()) == want


def test_bounds_hold_and_spare_distances():
    rng = np.random.default_rng(3)
    x = (rng.integers(0, 12, (2000, 1)) * 300 + rng.integers(-40, 41, (2000, 8)))
    book = x[:16].copy()
    near, bounds = vc.search_all(x, book, 4)
    spared = 0
    for _ in range(12):
        moved = book + rng.integers(-3, 4, book.shape)
        used = vc.search_again(x, near, bounds, moved, np.sqrt(((moved - book) ** 2).sum(1).astype(float)))
        book = moved
        squares = ((x[:, None] - book) ** 2).sum(2)
        assert (near[:, 0] == squares.argmin(1)).all()
        spared += len(x) - used.sum()
        outside = np.ones(squares.shape, bool)
        np.put_along_axis(outside, near.astype(int), False, 1)
        assert (np.where(outside, squares, 2**40).min(1) >= bounds[:, -1].astype(float) ** 2 * np.sign(bounds[:, -1])).all()
    assert spared > 2000


def test_codes_of_no_rows_and_of_uneven_vectors(spark):
    codes, books = vc.compress(spark.createDataFrame([], ROWS))
    assert codes.count() == 0 and books.size == 0
    with pytest.raises(ValueError, match="equal parts"):
        vc.compress(spark.createDataFrame([(1, 1, [1] * 8, None, 1), (2, 1, [1] * 16, None, 1)], ROWS))
    with pytest.raises(ValueError, match="equal parts"):
        vc.compress(spark.createDataFrame([(1, 1, [1] * 12, None, 1)], ROWS))


def test_label_errors_add_up(spark, data_root):
    got = vc.compress_embeddings(spark, f"{data_root}/sf0.001")
    table = spark.read.parquet(f"{data_root}/sf0.001/embeddings.parquet").select("vec_id", "label")
    sums = got.join(table, "vec_id").groupBy("label").agg(F.sum("error"), F.min("label_error"), F.max("label_error"))
    assert all(r[1] == r[2] == r[3] for r in sums.collect())
    assert {len(r.code) for r in got.collect()} == {16}
