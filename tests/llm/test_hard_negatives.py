"""Hard negatives against brute force in plain Python, on vectors made up for the test."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from rosterflow.llm import hard_negatives as hn

ROWS = "vec_id long, label int, vector array<long>, shard string, size int"


@pytest.mark.parametrize("size, largest", [(1, 3), (64, 256), (200, 4096), (7, 2**29), (1000, 2**26), (64, 510)])
def test_products_are_exact(size, largest):
    rng = np.random.default_rng(size)
    left = rng.integers(-largest, largest + 1, (33, size))
    right = rng.integers(-largest, largest + 1, (70, size))
    left[0], right[0], right[1] = largest, largest, -largest
    assert (hn.exact_products(hn.Numbers(left), hn.Numbers(right)) == left @ right.T).all()


def brute_force(rows, anchors, positives=5, negatives=3):
    rows = list({r[:2] + (tuple(r[2]),) for r in rows
                 if None not in r[:3] and len(r[2]) and None not in r[2]})
    out = []
    for a in (r for r in rows if r[0] in anchors):
        def ranked(keep):
            scored = [(-sum(x * y for x, y in zip(a[2], r[2])), r[0]) for r in rows
                      if r[0] != a[0] and len(r[2]) == len(a[2]) and keep(r)]
            return [(i, -s) for s, i in sorted(scored)]
        for positive, score in ranked(lambda r: r[1] == a[1])[:positives]:
            hard = [n for n in ranked(lambda r: r[1] != a[1]) if 50 * score <= 100 * n[1] <= 95 * score]
            out += [(a[0], positive, rank, i, score, s) for rank, (i, s) in enumerate(hard[:negatives], 1)]
    return sorted(out)


@pytest.mark.parametrize("shard_rows, spread", [(10_000, 9), (40, 9), (40, 1)])
def test_negatives_equal_brute_force(spark, shard_rows, spread):
    rng = random.Random(shard_rows + spread)
    rows = [(i, rng.randrange(4), [rng.randint(-spread, spread * 2) for _ in range(5)], None, i) for i in range(200)]
    rows += [(200, None, [1] * 5, "x", 0), (201, 1, None, "x", 0), (202, 1, [1, None, 1, 1, 1], "x", 0), (203, 1, [], "x", 0),
             (210, 1, [3, 4], "x", 0), (211, 1, [3, 4], "x", 0), (212, 2, [2, 3], "x", 0), (205, 9, [0] * 5, "x", 0)]
    rows += rows[:20]  # repeated rows count once
    got = hn.mine_hard_negatives(spark.createDataFrame(rows, ROWS), F.col("vec_id") % 5 == 0, shard_rows=shard_rows)
    want = brute_force(rows, range(0, 300, 5))
    assert sorted(tuple(r) for r in got.collect()) == want and len(want) > 100


def test_negatives_of_no_rows(spark):
    got = hn.mine_hard_negatives(spark.createDataFrame([], ROWS), F.col("vec_id") % 5 == 0)
    assert got.count() == 0
