"""Mines hard negatives: rows of another label that score close below an anchor's positives.

Scores are exact inner products of whole numbers, computed in a residue number system.  Vectors are
reduced modulo several small primes, so that their products, summed over a stretch of components, are whole numbers that
32-bit floating point holds exactly.  One matrix product per prime gives the scores' residues, and
Chinese remaindering turns them into the signed scores.

Vectors are dealt into shards and every anchor passes through each shard: once for its positives, and once for the
negatives within the windows that the positives' scores set.  Each shard keeps only what can still be among an
anchor's first, and window functions make the final choice.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterflow.llm.common import read_table, saved

SHARD_ROWS = 65_536
STRETCH = 64  # components summed at a time: 64 products of residues around 510 stay below 2**24
PRIMES = (1021, 1019, 1013, 1009, 997, 991, 983)  # their product exceeds all 64-bit scores
_CELLS = 1 << 21  # scores held at a time
_CACHED = 1 << 17  # scores computed at a time
_ROW = "shard int, size int, asked boolean, vec_id long, label long, vector array<long>, scores array<long>"


def _centred(x: np.ndarray, prime: int) -> np.ndarray:
    """Reduce whole numbers below 2**24 in place to about -(prime - 1) / 2 up to (prime - 1) / 2.

    Where a quotient is close to half a number, rounding may leave a result just outside, still congruent.
    """
    quotient = x * np.float32(1 / prime)
    np.rint(quotient, out=quotient)
    quotient *= np.float32(prime)
    x -= quotient
    return x


class Numbers:
    """A matrix of whole numbers with its residues, each computed once."""

    def __init__(self, rows: np.ndarray):
        self.rows, self.known = rows, {}
        self.largest = float(np.abs(rows.astype(np.float64)).max(initial=0))

    def residues(self, prime: int) -> np.ndarray:
        if prime not in self.known:
            low = self.rows % prime
            self.known[prime] = np.where(low > prime // 2, low - prime, low).astype(np.float32)
        return self.known[prime]


def exact_products(left: Numbers, right: Numbers) -> np.ndarray:
    """Inner products of all rows of two matrices; they must fit 64 bits."""
    size, width = left.rows.shape
    # Both signs, and some more for digits just outside their range.
    bound, covered, primes = 2.1 * left.largest * right.largest * width + 3, 1, []
    for prime in PRIMES:
        primes.append(prime)
        covered *= prime
        if covered > bound:
            break
    scores = np.empty((size, len(right.rows)), np.int64)
    step = max(1, _CACHED // size)
    for start in range(0, len(right.rows), step):
        columns = slice(start, start + step)
        _remainder_products([(left.residues(p), right.residues(p)[columns]) for p in primes], primes, scores[:, columns])
    return scores


def _remainder_products(sides: list, primes: list[int], scores: np.ndarray) -> None:
    """Fill ``scores`` with the numbers whose residues are the products of each prime's two matrices."""
    digits: list[np.ndarray] = []
    for (a, b), prime in zip(sides, primes):
        total = _centred(a[:, :STRETCH] @ b[:, :STRETCH].T, prime)
        for at in range(STRETCH, a.shape[1], STRETCH):
            total += a[:, at:at + STRETCH] @ b[:, at:at + STRETCH].T
            _centred(total, prime)
        # The score is a sum of digits, each weighted by the primes before its own.
        weight = 1
        for before, digit in zip(primes, digits):
            total -= np.float32(_small(weight, prime)) * digit
            _centred(total, prime)
            weight *= before
        if digits:
            total *= np.float32(_small(pow(weight, -1, prime), prime))
            _centred(total, prime)
        digits.append(total)
    scores[:] = digits[-1]
    for prime, digit in zip(reversed(primes[:-1]), reversed(digits[:-1])):
        scores *= prime
        scores += digit.astype(np.int64)


def _small(number: int, prime: int) -> int:
    """A whole number modulo a prime, centred around zero."""
    return (number + prime // 2) % prime - prime // 2


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


class Shard:
    """The vectors of one shard, in order of id, so that the first of equal scores has the smallest id."""

    def __init__(self, batches: list[pa.RecordBatch]):
        ids = np.concatenate([b["vec_id"].to_numpy() for b in batches])
        order = np.argsort(ids, kind="stable")
        self.ids = ids[order]
        self.labels = np.concatenate([b["label"].to_numpy() for b in batches])[order]
        self.numbers: Numbers | None = None
        self.vectors = np.concatenate([_matrix(b["vector"]) for b in batches])[order]


def _through_shards(find: Callable[[Shard, pa.RecordBatch], Iterator[dict]]):
    """Runs ``find`` on each batch of anchors with its shard; a shard's own rows come before the anchors."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, rows, shard = None, [], None
        for batch in batches:
            keys = np.stack([batch[c].to_numpy(zero_copy_only=False).astype(np.int64)
                             for c in ("shard", "size", "asked")], axis=1)
            cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1
            for start, stop in zip([0, *cuts], [*cuts, len(keys)]):
                if start == stop:
                    continue
                part = batch.slice(start, stop - start)
                if key != (own := tuple(keys[start, :2])):
                    key, rows, shard = own, [], None
                if not keys[start, 2]:
                    rows.append(part)
                elif rows:
                    shard = shard or Shard(rows)
                    for found in find(shard, part):
                        yield pa.RecordBatch.from_pydict(found)
    return run


def _positives(k: int):
    """The ``k`` rows of an anchor's label with the highest scores in a shard."""
    def find(shard: Shard, anchors: pa.RecordBatch) -> Iterator[dict]:
        ids, labels, vectors = anchors["vec_id"].to_numpy(), anchors["label"].to_numpy(), _matrix(anchors["vector"])
        for label in np.intersect1d(labels, shard.labels):
            peers, asked = np.flatnonzero(shard.labels == label), np.flatnonzero(labels == label)
            same, step = Numbers(shard.vectors[peers]), max(1, _CELLS // len(peers))
            for at in range(0, len(asked), step):
                own = asked[at:at + step]
                scores = exact_products(Numbers(vectors[own]), same)
                lowest = np.iinfo(np.int64).min
                scores[ids[own, None] == shard.ids[peers]] = lowest
                every = np.arange(len(own))
                for _ in range(min(k, len(peers))):
                    best = scores.argmax(1)
                    score = scores[every, best]
                    scores[every, best] = lowest
                    some = score > lowest
                    yield {"anchor_id": ids[own][some], "positive_id": shard.ids[peers[best[some]]],
                           "positive_score": score[some]}
    return find


def _negatives(k: int, low: int, high: int):
    """For each of an anchor's positive scores, the first ``k`` rows of other labels within its window in a shard."""
    def find(shard: Shard, anchors: pa.RecordBatch) -> Iterator[dict]:
        ids, labels, vectors = anchors["vec_id"].to_numpy(), anchors["label"].to_numpy(), _matrix(anchors["vector"])
        counts = np.diff(anchors["scores"].offsets.to_numpy())
        positive = anchors["scores"].flatten().to_numpy()
        # Windows in whole numbers: low * positive <= 100 * score <= high * positive.
        floor, ceiling = -(-low * positive // 100), high * positive // 100
        first = np.cumsum(counts) - counts
        step = max(1, _CELLS // len(shard.ids))
        shard.numbers = shard.numbers or Numbers(shard.vectors)
        for at in range(0, len(ids), step):
            own = slice(at, at + step)
            scores = exact_products(Numbers(vectors[own]), shard.numbers)
            least = np.minimum.reduceat(floor, first[own])
            most = np.maximum.reduceat(ceiling, first[own]) if at + step >= len(ids) else \
                np.maximum.reduceat(ceiling[:first[at + step]], first[own])
            inside = (scores >= least[:, None]) & (scores <= most[:, None]) & (labels[own, None] != shard.labels)
            row, column = np.nonzero(inside)
            score = scores[row, column]
            order = np.lexsort((column, -score, row))
            row, column, score = row[order], column[order], score[order]
            ends = np.searchsorted(row, np.arange(len(least) + 1))
            anchor, window, place = [], [], []
            for i in range(len(least)):
                mine = -score[ends[i]:ends[i + 1]]  # ascending
                for w in range(first[at + i], first[at + i] + counts[at + i]):
                    begin, end = np.searchsorted(mine, -ceiling[w]), np.searchsorted(mine, -floor[w], "right")
                    took = range(ends[i] + begin, ends[i] + min(end, begin + k))
                    place += took
                    anchor += [at + i] * len(took)
                    window += [w] * len(took)
            place = np.array(place, np.int64)
            yield {"anchor_id": ids[np.array(anchor, np.int64)], "positive_score": positive[np.array(window, np.int64)],
                   "negative_id": shard.ids[column[place]], "negative_score": score[place]}
    return find


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                        low: int = 50, high: int = 95, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Hard negatives of every anchor, for each of its positives.

    ``vectors`` holds ``vec_id``, ``label`` and ``vector``, an array of whole numbers; rows with a null in any of
    them or an empty vector take no part.  An anchor's positives are the other rows of its label with the highest
    inner products, up to ``positives``.  Its negatives for a positive are the first rows of other labels whose
    score lies between ``low`` and ``high`` hundredths of the positive's, up to ``negatives``.  Equal scores go to
    the smaller id.  Vectors are compared with those of the same length.  Rows that repeat as a whole count once.  If
    different rows share an anchor's id, the least of them is the anchor and the others are no rows of its own.
    """
    own = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
                         F.col("vector").cast("array<long>").alias("vector"))
    own = own.where("vec_id is not null and label is not null and size(vector) > 0 and forall(vector, x -> x is not null)")
    own = own.distinct().withColumn("size", F.size("vector"))
    shards = own.count() // shard_rows + 1
    anchors = own.where(is_anchor).groupBy("vec_id").agg(F.min(F.struct("size", "label", "vector")).alias("row"))
    anchors = anchors.select("vec_id", "row.*")
    dealt = own.select(F.pmod(F.xxhash64("vec_id", "label"), F.lit(shards)).cast("int").alias("shard"), "size",
                       F.lit(False).alias("asked"), "vec_id", "label", "vector",
                       F.lit(None).cast("array<long>").alias("scores"))

    def through(asked: DataFrame, find, schema: str) -> DataFrame:
        every = asked.select(F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), "size",
                             F.lit(True).alias("asked"), "vec_id", "label", "vector", "scores")
        return (dealt.union(every).repartition("shard", "size").sortWithinPartitions("shard", "size", "asked")
                .mapInArrow(_through_shards(find), schema))

    near = through(anchors.withColumn("scores", F.lit(None).cast("array<long>")), _positives(positives),
                   "anchor_id long, positive_id long, positive_score long")
    first = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    near = saved(near.withColumn("place", F.row_number().over(first)).where(F.col("place") <= positives))
    windows = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_set("positive_score").alias("scores"))
    hard = through(anchors.join(windows, "vec_id"), _negatives(negatives, low, high),
                   "anchor_id long, positive_score long, negative_id long, negative_score long")
    best = Window.partitionBy("anchor_id", "positive_score").orderBy(F.desc("negative_score"), "negative_id")
    hard = hard.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= negatives)
    return near.join(hard, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def mine_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every fiftieth embedding.

    Components count in steps of 1/256.  Every seventh row takes the next label, so that some neighbours carry a
    wrong one, as in mined data.  Rows with a null label or vector, or a null or non-finite component, take no part.
    """
    rows = read_table(spark, folder, "embeddings")
    wide = F.col("embedding").cast("array<double>")
    sound = F.coalesce(F.forall(wide, lambda x: x.isNotNull() & ~F.isnan(x)
                                & (F.abs(x) < F.lit(float("inf")))), F.lit(False))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    whole = rows.where(sound).select("vec_id", label.alias("label"),
                                     F.transform(wide, lambda x: F.floor(x * 256)).alias("vector"))
    return mine_hard_negatives(whole, F.col("vec_id") % 50 == 0)
