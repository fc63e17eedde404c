"""Memory and training samples of operators on large batches and long texts, made up for the test."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pyarrow as pa

from rosterflow.llm import near_duplicates, quality_cnn
from rosterflow.llm.hashing import slices


def test_slices_cover_a_column_in_bounded_parts():
    rng = random.Random(1)
    values = [b"x" * rng.choice([0, 1, 30, 200]) for _ in range(300)] + [b"", b"y" * 5000, b""]
    column = pa.array([b"skipped"] + values)[1:]
    parts = list(slices(column, 400))
    assert [v for p in parts for v in column[p].to_pylist()] == values
    assert all(sum(map(len, column[p].to_pylist())) <= 400 or p.stop - p.start == 1 for p in parts)
    assert not list(slices(pa.array([], pa.binary()), 10))


def test_signing_a_large_batch_takes_little_memory():
    rng = np.random.default_rng(2)
    texts = [" ".join(map(str, rng.integers(0, 10**6, 300))).encode() for _ in range(500)]
    batch = pa.RecordBatch.from_pydict({"node": [str(i) for i in range(10_000)], "body": pa.array(texts * 20)})
    assert batch.nbytes > 20_000_000
    sign = near_duplicates._signatures(9, 14, 5)
    tracemalloc.start()
    signed = [part["bands"] for part in sign(iter([batch]))]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sum(map(len, signed)) == 10_000 and peak < 60_000_000
    alone = next(sign(iter([batch.slice(7, 1)])))["bands"]
    assert alone[0] == pa.concat_arrays(signed)[7] == pa.concat_arrays(signed)[507]


def test_long_texts_alone_train_the_classifier(spark):
    rng = random.Random(3)

    def text(good: bool, size: int) -> str:
        words = ["plain", "words", "in", "order", "make", "sense"] if good else ["$$$", "#1", "BUY", "!!", "NOW", "%%"]
        return " ".join(rng.choice(words) for _ in range(size))

    rows = [(i, text(i % 3 > 0, 12_000), int(i % 3 > 0)) for i in range(24)]
    rows += [(i, text(i % 3 > 0, 50), None) for i in range(24, 60)]
    df = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    labels = df.select("doc_id", "quality").union(df.select("doc_id", "quality").limit(5))
    drawn = quality_cnn.draw(df, labels)
    assert drawn.count() == 24
    scores = quality_cnn.add_scores(df, quality_cnn.fit(drawn)).collect()
    assert all((r.quality_score > 0.5) == (r.doc_id % 3 > 0) for r in scores)
