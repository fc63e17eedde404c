"""A byte-level convolutional network that scores the quality of whole texts, in numpy.

Each byte becomes a small fixed code.  Learned filters slide over the bytes of overlapping chunks
that cover the text from its first byte to its last; a chunk's mean filter responses pass through a
hidden layer, the strongest response of each hidden unit over all chunks is kept, and a
logistic unit combines these into one probability.  The means let a chunk show repetition and
letter case as well as single marks.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.llm.common import fold, join_lookup, read_table, text_bytes, unit_hash
from rosterflow.llm.hashing import column_bytes

WIDTH, STRIDE = 8, 2  # bytes that a filter sees, and between its positions
HALF = 32  # bytes of half a chunk; neighbouring chunks share a half
FILTERS, HIDDEN = 24, 32
SAMPLE = 2_500  # training texts of each label
SAMPLE_BYTES = 40_000  # of a text that train; longer ones are seen in passages
PASSAGES = 8
KEEP = 0.7  # least score of a good text
_POSITIONS = HALF // STRIDE
_STEP = 1 << 11  # halves convolved at a time


def _byte_codes() -> np.ndarray:
    """A code of 16 numbers for each byte: its kind, then signs that tell bytes of a kind apart."""
    byte = np.arange(256)
    letters = (byte | 32 >= 97) & (byte | 32 <= 122)
    kinds = [letters & (byte < 97), letters & (byte >= 97), (byte >= 48) & (byte <= 57), byte == 32,
             byte == 10, byte >= 128, byte == 0]
    kinds.append(~np.any(kinds, axis=0))
    signs = np.random.Generator(np.random.PCG64(11)).choice([-0.5, 0.5], (256, 8))
    return np.concatenate([np.array(kinds).T, signs], 1).astype(np.float32)


CODES = _byte_codes()


def _lay_out(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes with each text filled up to whole halves, two at least, and their halves.

    Zeros before each text keep filters at the end of one text from seeing the next.
    """
    sizes = np.diff(offsets)
    halves = np.maximum(2, -(-(sizes + WIDTH) // HALF))
    first = (np.cumsum(halves) - halves) * HALF + WIDTH
    out = np.zeros(int(halves.sum()) * HALF + WIDTH, np.uint8)
    out[np.arange(len(data)) + np.repeat(first - offsets[:-1], sizes)] = data
    return out, halves


@dataclass
class QualityNet:
    filters: np.ndarray
    filter_bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    out: np.ndarray  # the last value is the bias

    @classmethod
    def new(cls, seed: int = 1) -> QualityNet:
        random = np.random.Generator(np.random.PCG64(seed))

        def draw(*shape: int) -> np.ndarray:
            return (random.standard_normal(shape) * np.sqrt(2 / shape[0])).astype(np.float32)

        zeros = np.zeros(FILTERS, np.float32), np.zeros(HIDDEN, np.float32)
        return cls(draw(WIDTH * CODES.shape[1], FILTERS), zeros[0], draw(FILTERS, HIDDEN), zeros[1],
                   np.zeros(HIDDEN + 1, np.float32))

    def parts(self) -> list[np.ndarray]:
        return [self.filters, self.filter_bias, self.hidden, self.hidden_bias, self.out]

    def _responses(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """What the filters see at each position of some halves, and how they respond."""
        codes = CODES[data]
        seen = np.lib.stride_tricks.sliding_window_view(codes.ravel(), WIDTH * CODES.shape[1])
        seen = np.ascontiguousarray(seen[::STRIDE * CODES.shape[1]][:(len(data) - WIDTH) // STRIDE])
        return seen, np.maximum(seen @ self.filters + self.filter_bias, 0)

    def _pool(self, sums: np.ndarray, halves: np.ndarray) -> tuple:
        """From the halves' summed responses to the texts' outputs before the logistic function."""
        last = np.cumsum(halves) - 1
        is_chunk = np.ones(len(sums), bool)
        is_chunk[last] = False
        start = np.flatnonzero(is_chunk)
        chunks = (sums[start] + sums[start + 1]) / _POSITIONS
        active = np.maximum(chunks @ self.hidden + self.hidden_bias, 0)
        first = np.cumsum(halves - 1) - (halves - 1)
        top = np.maximum.reduceat(active, first)
        return start, chunks, active, top, top @ self.out[:-1] + self.out[-1]

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The probability of good quality for each text."""
        laid, halves = _lay_out(data, offsets)
        sums = np.empty((int(halves.sum()), FILTERS), np.float32)
        for at in range(0, len(sums), _STEP):
            part = laid[at * HALF:min(at + _STEP, len(sums)) * HALF + WIDTH]
            sums[at:at + _STEP] = self._responses(part)[1].reshape(-1, _POSITIONS, FILTERS).sum(1)
        return 1 / (1 + np.exp(-self._pool(sums, halves)[-1].astype(np.float64)))

    def gradients(self, data: np.ndarray, offsets: np.ndarray, good: np.ndarray) -> list[np.ndarray]:
        """Of the mean log loss over the texts, for each of the parts."""
        laid, halves = _lay_out(data, offsets)
        seen, response = self._responses(laid)
        sums = response.reshape(-1, _POSITIONS, FILTERS).sum(1)
        start, chunks, active, top, z = self._pool(sums, halves)
        error = ((1 / (1 + np.exp(-z)) - good) / len(good)).astype(np.float32)
        text = np.repeat(np.arange(len(good)), halves - 1)
        wins = (active == top[text]) & (active > 0)
        share = np.add.reduceat(wins, np.cumsum(halves - 1) - (halves - 1), dtype=np.float32)
        down = wins * (error[:, None] * self.out[:-1] / np.maximum(share, 1))[text]
        to_chunks = down @ self.hidden.T / _POSITIONS
        to_sums = np.zeros_like(sums)
        to_sums[start] = to_chunks
        to_sums[start + 1] += to_chunks
        to_filters = np.repeat(to_sums, _POSITIONS, 0) * (response > 0)
        return [seen.T @ to_filters, to_filters.sum(0), chunks.T @ down, down.sum(0),
                np.append(top.T @ error, error.sum()).astype(np.float32)]


def train(texts: list[bytes], good: np.ndarray, epochs: int = 6, least_steps: int = 400,
          rate: float = 0.004, step_bytes: int = 100_000) -> QualityNet:
    """Fit a network by Adam, each step on texts of about ``step_bytes`` in total.

    Few texts are gone over more often and in smaller steps, to make ``least_steps``.
    """
    net = QualityNet.new()
    mean = [np.zeros_like(p) for p in net.parts()]
    square = [np.zeros_like(p) for p in net.parts()]
    random = np.random.Generator(np.random.PCG64(2))
    sizes = np.array([len(t) for t in texts])
    steps = 0
    step_bytes = min(step_bytes, int(sizes.sum()) // 8 + 1)
    each = int(sizes.sum()) // step_bytes + 1
    total = max(epochs * each, least_steps)
    while steps < total:
        order = random.permutation(len(texts))
        for batch in np.split(order, np.flatnonzero(np.diff(np.cumsum(sizes[order]) // step_bytes)) + 1):
            offsets = np.concatenate([[0], np.cumsum(sizes[batch])])
            data = np.frombuffer(b"".join(texts[i] for i in batch), np.uint8)
            steps += 1
            now = rate * max(0.05, 1 - steps / total)
            for p, g, m, s in zip(net.parts(), net.gradients(data, offsets, good[batch]), mean, square):
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                p -= now * (m / (1 - 0.9**steps)) / (np.sqrt(s / (1 - 0.99**steps)) + 1e-8)
    return net


def _passages(size: int) -> Column:
    """The bytes of a text, or passages of ``size`` in total spread evenly over a longer one."""
    each = max(1, size // PASSAGES)
    spread = [F.substring("body", 1 + F.floor((F.octet_length("body") - each) * i / (PASSAGES - 1)).cast("int"), F.lit(each))
              for i in range(PASSAGES)]
    return F.when(F.octet_length("body") <= size, F.col("body")).otherwise(F.concat(*spread))


def _share(sizes: dict[int, int], sample: int) -> Column:
    """The share of the different texts of each label that makes up a sample."""
    return F.when(F.col("quality") == 1, sample / sizes.get(1, 1)).otherwise(sample / sizes.get(0, 1))


def _sizes(rows: DataFrame) -> dict[int, int]:
    """The number of different texts of each label, from rows of quality and the texts' hashes."""
    return {r.quality: r["count"] for r in rows.select("quality", "mark").distinct().groupBy("quality").count().collect()}


def draw(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """About ``sample`` different texts of each label, as ``text`` and ``quality``.

    ``docs`` holds ``doc_id`` and ``text``, ``labels`` holds ``doc_id`` and ``quality``; a document with several labels
    takes the lowest.  Only ids and hashes are joined, and the drawn ids then pick their texts.
    """
    marks = docs.select("doc_id", F.xxhash64(text_bytes()).alias("mark"))
    known = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").cast("int").alias("quality"))
    rows = marks.join(known, "doc_id")
    sizes = _sizes(rows)
    drawn = (rows.where(unit_hash("mark", seed=4) < _share(sizes, sample)).groupBy("quality", "mark")
             .agg(F.min("doc_id").alias("doc_id")).select("doc_id", "quality"))
    return join_lookup(docs.select("doc_id", "text"), drawn, "doc_id", "inner").select("text", "quality")


def fit(labelled: DataFrame, sample: int = SAMPLE, sample_bytes: int = SAMPLE_BYTES) -> QualityNet:
    """Learn ``quality`` (1 good, 0 bad) from ``text``.

    The network is trained on about ``sample`` different texts of each label.  Of texts longer than
    ``sample_bytes`` it sees passages of that size in total.  Rows with another or no label are left out; without any,
    all scores are 0.5.
    """
    rows = labelled.where("quality in (0, 1)").select(F.col("quality").cast("int").alias("quality"),
                                                      text_bytes().alias("body"))
    rows = rows.withColumn("mark", F.xxhash64("body"))
    sizes = _sizes(rows)
    if not sizes:
        return QualityNet.new()
    chosen = rows.where(unit_hash("mark", seed=6) < _share(sizes, sample)).select("quality", _passages(sample_bytes).alias("body"))
    drawn = sorted((r.quality, bytes(r.body)) for r in chosen.distinct().collect())
    return train([body for _, body in drawn], np.array([q for q, _ in drawn], np.float32)) if drawn \
        else QualityNet.new()


def add_scores(docs: DataFrame, net: QualityNet, column: str = "quality_score") -> DataFrame:
    """Add the network's score of every ``text``; a null text counts as empty and is scored too."""
    @F.arrow_udf("double")
    def score(bodies: pa.Array) -> pa.Array:
        return pa.array(net.score(*column_bytes(bodies)) if len(bodies) else [], pa.float64())

    return docs.withColumn(column, score(text_bytes()))


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents with a network that learned from three quarters of the labelled ones."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").select("doc_id", "quality")
    held_out = fold("doc_id", 4) == 2
    net = fit(draw(docs.where(~held_out), labels))
    return add_scores(docs.withColumn("held_out", held_out), net, "score").select(
        "doc_id", "held_out", "score", (F.col("score") >= KEEP).cast("int").alias("predicted"))

