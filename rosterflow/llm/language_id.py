"""Language identification by sparse multinomial logistic regression on character n-grams.

A text's features are its n-grams of one to three characters in lower case, hashed to buckets, each
weighing its share of the text times its inverse document frequency.  Document frequencies
come from all training texts.  The weights are trained on a bounded sample for each language with the
follow-the-regularised-leader rule under L1 and L2 penalties; a temperature, fitted on a part of the
sample that trained no weight, then turns the outputs into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.llm.common import fold, join_lookup, read_table, unit_hash
from rosterflow.llm.hashing import column_bytes

BUCKETS = 1 << 16
SAMPLE = 1_000  # training texts of each language
SAMPLE_CHARS = 50_000  # characters of one text that train weights
PASSAGES = 10  # that stand for a longer text
UNKNOWN = "und"
_STEP = 1 << 18


def _grams(texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """The buckets of the texts' n-grams, some texts at a time.

    Yields which texts, where each of them begins, and a row of buckets for each n-gram length.
    """
    own = [x.as_py().lower() for x in texts]
    at = 0
    while at < len(own):
        stop, size = at, 0
        while stop < len(own) and (stop == at or size + len(own[stop]) < _STEP):
            size += len(own[stop]) + 2
            stop += 1
        # Two blanks after each text keep the n-grams of neighbours apart.
        codes = np.frombuffer(("  ".join(own[at:stop]) + "    ").encode("utf-32-le"), np.uint32)
        one, two, three = codes[:-2], codes[1:-1], codes[2:]
        single = one * np.uint32(0x9E3779B1)
        double = (single ^ (two * np.uint32(0x85EBCA77))) * np.uint32(0xC2B2AE3D)
        triple = (double ^ (three * np.uint32(0x27D4EB2F))) * np.uint32(0x165667B1)
        lengths = np.array([len(x) + 2 for x in own[at:stop]])
        yield (slice(at, stop), np.cumsum(lengths) - lengths,
               np.stack([single, double, triple]) >> np.uint32(16))
        at = stop


def _distinct(buckets: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct buckets of one text and their counts; ``last`` is scratch space."""
    place = np.arange(len(buckets))
    last[buckets] = place
    final = last[buckets]
    return buckets[final == place], np.bincount(final, minlength=len(buckets))[final == place]


def _each(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    last = np.zeros(BUCKETS, np.int64)
    for part, first, rows in _grams(texts):
        ends = np.append(first[1:], rows.shape[1])
        for start, end in zip(first, ends):
            yield _distinct(rows[:, start:end].ravel(), last)


def _document_frequency(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for buckets, _ in _each(batch["text"]):
            seen[buckets] += 1
    some = np.flatnonzero(seen)
    yield pa.RecordBatch.from_pydict({"bucket": some.astype(np.int32), "texts": seen[some]})


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [(b.astype(np.uint16).tobytes(), n.astype(np.float32).tobytes()) for b, n in _each(batch["text"])]
        yield pa.RecordBatch.from_pydict({
            "lang": batch["lang"], "buckets": pa.array([b for b, _ in rows], pa.binary()),
            "counts": pa.array([n for _, n in rows], pa.binary())})


@dataclass
class LanguageModel:
    languages: list[str]
    idf: np.ndarray  # by bucket
    weights: np.ndarray  # by language and bucket, multiplied by the idf
    temperature: float = 1.0

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """A row for each text, a column for each language."""
        out = np.zeros((len(texts), len(self.languages)))
        for part, first, rows in _grams(texts):
            total = sum(np.add.reduceat(self.idf[row], first) for row in rows)
            for i, weights in enumerate(self.weights):
                out[part, i] = sum(np.add.reduceat(weights[row], first) for row in rows) / total
        return softmax(out / self.temperature)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def train_weights(rows: list[tuple[np.ndarray, np.ndarray, int]], languages: int, rate: float = 2.0,
                  smooth: float = 1e-3, l1: float = 1e-5, l2: float = 1e-4, epochs: int = 4) -> np.ndarray:
    """Follow-the-regularised-leader over sparse rows of (buckets, values, language)."""
    order = np.random.Generator(np.random.PCG64(3))
    gradient = np.zeros((BUCKETS, languages))
    squares = np.zeros((BUCKETS, languages))

    def weights(at: np.ndarray | slice) -> np.ndarray:
        pull = gradient[at]
        shrunk = np.sign(pull) * np.maximum(np.abs(pull) - l1, 0)
        return -shrunk / ((smooth + np.sqrt(squares[at])) / rate + l2)

    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            at, values, language = rows[i]
            now = weights(at)
            error = softmax(values @ now)
            error[language] -= 1
            step = values[:, None] * error
            more = squares[at] + step**2
            gradient[at] += step - (np.sqrt(more) - np.sqrt(squares[at])) / rate * now
            squares[at] = more
    return weights(slice(None))


def _passages(chars: int) -> Column:
    """The text, or passages of ``chars`` in total spread evenly over a longer one."""
    size = max(1, chars // PASSAGES)
    spread = F.transform(F.sequence(F.lit(0), F.lit(PASSAGES - 1)), lambda i: F.substring(
        "text", (1 + F.floor(i * (F.length("text") - size) / (PASSAGES - 1))).cast("int"), F.lit(size)))
    return F.when(F.length("text") <= chars, F.col("text")).otherwise(F.array_join(spread, "  "))


def fit(docs: DataFrame, sample: int = SAMPLE, sample_chars: int = SAMPLE_CHARS) -> LanguageModel | None:
    """Learn to tell the values of ``lang`` from ``text``; rows where either is null are left out.

    Document frequencies come from all rows.  Weights are trained on about ``sample`` different
    texts of each value; of texts longer than ``sample_chars`` they see passages of that length in total.  None if no row is left.
    """
    rows = docs.select("text", F.col("lang").cast("string").alias("lang")).where(
        "lang is not null and text is not null")
    sizes = {r.lang: r["count"] for r in
             rows.select("lang", F.xxhash64("text")).distinct().groupBy("lang").count().collect()}
    if not sizes:
        return None
    names = sorted(sizes)
    shares = docs.sparkSession.createDataFrame([(x, sample / n) for x, n in sizes.items()], "lang string, share double")
    drawn = (join_lookup(rows, shares, "lang", "inner").where(unit_hash("text", seed=5) < F.col("share"))
             .select(_passages(sample_chars).alias("text"), "lang").distinct()
             .mapInArrow(_features, "lang string, buckets binary, counts binary").toArrow())
    frequency = (rows.select("text").mapInArrow(_document_frequency, "bucket int, texts long")
                 .groupBy("bucket").agg(F.sum("texts").alias("texts")).toArrow())
    texts = np.zeros(BUCKETS)
    texts[frequency["bucket"].to_numpy()] = frequency["texts"].to_numpy()
    idf = np.log((rows.count() + 1) / (texts + 1)) + 0.05

    # The texts stay slices of two flat arrays, which take little memory and give it back at once.
    order = pc.sort_indices(drawn, [(c, "ascending") for c in ("lang", "buckets", "counts")]).to_numpy()
    number = {name: i for i, name in enumerate(names)}
    truths = [number[x] for x in drawn["lang"].to_pylist()]
    data, ends = column_bytes(drawn["buckets"])
    buckets, ends = data.view(np.uint16), ends // 2
    values = column_bytes(drawn["counts"])[0].view(np.float32).copy()
    examples = []
    for i in order:
        own = slice(ends[i], ends[i + 1])
        values[own] *= idf[buckets[own]]
        values[own] /= values[own].sum()
        examples.append((buckets[own], values[own], truths[i]))
    kept = examples[::5]
    weights = train_weights([x for i, x in enumerate(examples) if i % 5] or examples, len(names))
    outputs = np.array([values @ weights[at] for at, values, _ in kept]).reshape(len(kept), len(names))
    truth = np.array([language for *_, language in kept], int)

    def loss(temperature: float) -> float:
        own = softmax(outputs / temperature)[np.arange(len(kept)), truth]
        return -np.log(own + 1e-12).mean() if len(kept) else 0.0

    best = min(np.geomspace(0.05, 20, 60), key=loss)
    return LanguageModel(names, idf.astype(np.float32), (weights * idf[:, None]).T.astype(np.float32).copy(),
                         float(best))


def predict(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Add ``lang_pred`` and ``lang_score``, its probability, replacing columns of these names.

    A text that is null or has no letter is ``und`` with score 0, as is every text without a model.
    """
    if model is None:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "lang_score": F.lit(0.0)})

    @F.arrow_udf("struct<lang string, score double>")
    def guess(texts: pa.Array) -> pa.Array:
        own = model.probabilities(texts)
        best = own.argmax(1) if len(own) else np.zeros(0, int)
        return pa.StructArray.from_arrays(
            [pa.array([model.languages[i] for i in best], pa.string()), pa.array(own.max(1, initial=0))],
            ["lang", "score"])

    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    guessed = docs.withColumn("_guess", guess(F.coalesce("text", F.lit(""))))
    return guessed.withColumns({
        "lang_pred": F.when(letters, F.col("_guess.lang")).otherwise(UNKNOWN),
        "lang_score": F.when(letters, F.col("_guess.score")).otherwise(0.0)}).drop("_guess")


def identify_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of all documents after learning from four fifths of them."""
    docs = read_table(spark, folder, "documents")
    held_out: Column = fold("doc_id", 5) == 0
    model = fit(docs.where(~held_out))
    return predict(docs.select("doc_id", "text", held_out.alias("held_out")), model).select(
        "doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score"))
