"""Compresses vectors to one codebook entry for each of their parts, by k-means with adaptive distance bounds.

Codebooks are refined in rounds.  Between rounds each part of a vector keeps the codebook entries closest to it, in
order, with an upper bound on its distance to the first and lower bounds on those to the others; the last
lower bound holds for all entries that are not listed.  When entries move, bounds move by as much.  While
the upper bound stays below all lower ones, the part keeps its entry and no distance is computed.  Otherwise
distances are computed in whole numbers: to the listed entries, or to all if one that isn't listed may be closer.
The lists shorten to what nearly all parts make use of.

A round is one pass over the vectors.  Only sums of the parts that changed their entry leave the tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.llm.common import join_lookup, read_table, saved

PARTS = 8
ENTRIES = 16
ROUNDS = 6
#: A list keeps a place that more than this share of the parts made use of in the round before.
USED = 0.01
_STATE = ("vec_id long, label string, vector array<long>, near array<tinyint>, bounds array<float>, "
          "moved array<long>, error long")


def _below(x: np.ndarray) -> np.ndarray:
    return np.nextafter(x.astype(np.float32), np.float32(-np.inf))


def _above(x: np.ndarray) -> np.ndarray:
    return np.nextafter(x.astype(np.float32), np.float32(np.inf))


def _squares(own: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances in whole numbers of each row to its entries or to those common to all."""
    return ((own[:, None] - entries) ** 2).sum(2)


def search_all(own: np.ndarray, book: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The closest entries of each part in order, ties to the lower index, and its bounds."""
    squares = _squares(own, book)
    order = np.argsort(squares, axis=1, kind="stable")
    far = np.sqrt(np.take_along_axis(squares, order[:, :length + 1], 1).astype(np.float64))
    bounds = np.full((len(own), length + 1), np.inf, np.float32)
    bounds[:, :1] = _above(far[:, :1])
    bounds[:, 1:far.shape[1]] = _below(far[:, 1:])
    return order[:, :length].astype(np.int8), bounds


def search_again(own: np.ndarray, near: np.ndarray, bounds: np.ndarray, book: np.ndarray,
                 drift: np.ndarray) -> np.ndarray:
    """Bring lists and bounds up to date, in place, after the entries moved by ``drift``.

    Returns how many parts made use of each number of listed entries; the last number stands for all.
    """
    length = near.shape[1]
    bounds[:, 0] = _above(bounds[:, 0] + drift[near[:, 0]])
    bounds[:, 1:-1] = _below(bounds[:, 1:-1] - drift[near[:, 1:]])
    bounds[:, -1] = _below(bounds[:, -1] - drift.max())
    # Each lower bound also holds for all entries further down the list.
    bounds[:, 1:] = np.minimum.accumulate(bounds[:, :0:-1], axis=1)[:, ::-1]
    used = np.zeros(length + 1, np.int64)
    unsure = np.flatnonzero(bounds[:, 0] >= bounds[:, 1])
    squares = _squares(own[unsure], book[near[unsure]])
    # Equal distances go to the lower index.
    order = np.lexsort((near[unsure], squares), axis=1)
    far = np.sqrt(np.take_along_axis(squares, order, 1).astype(np.float64))
    listed = far[:, 0] < bounds[unsure, -1]
    at, own_order = unsure[listed], order[listed]
    used[:length] += np.bincount(own_order[:, 0], minlength=length)
    near[at] = np.take_along_axis(near[at], own_order, 1)
    bounds[at, 0] = _above(far[listed, 0])
    bounds[at, 1:-1] = np.minimum(_below(far[listed, 1:]), bounds[at, -1:])
    rest = unsure[~listed]
    if len(rest):
        near[rest], bounds[rest] = search_all(own[rest], book, length)
        used[length] += len(rest)
    return used


def _sums(own: np.ndarray, entry: np.ndarray, entries: int) -> np.ndarray:
    """For each entry the number of its parts and their sum, exactly."""
    out = np.zeros((entries, own.shape[1] + 1), np.int64)
    if len(entry):
        order = np.argsort(entry, kind="stable")
        present, start = np.unique(entry[order], return_index=True)
        out[present, 0] = np.diff([*start, len(entry)])
        out[present, 1:] = np.add.reduceat(own[order], start)
    return out


def _lists(rows: np.ndarray) -> pa.ListArray:
    flat = rows.reshape(len(rows), -1)
    ends = np.arange(len(flat) + 1, dtype=np.int32) * flat.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat.ravel()))


def _unpacked(column: pa.Array, parts: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), parts, -1).copy()


def _assign(books: np.ndarray, before: np.ndarray | None, length: int):
    """Assign all parts to their closest entries, given the codebooks of the round before."""
    parts, entries, _ = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        drift = None if before is None else np.sqrt(((books - before) ** 2).sum(2).astype(np.float64)) * (1 + 1e-12)
        for batch in batches:
            if not len(batch):
                continue
            own = _unpacked(batch["vector"], parts)
            near = np.zeros((len(batch), parts, length), np.int8)
            bounds = np.zeros((len(batch), parts, length + 1), np.float32)
            if before is not None:
                near[:] = _unpacked(batch["near"], parts)[:, :, :length]
                bounds[:] = _unpacked(batch["bounds"], parts)[:, :, :length + 1]
            moved, used, error = [], np.zeros(length + 1, np.int64), np.zeros(len(batch), np.int64)
            for p in range(parts):
                x = own[:, p]
                if before is None:
                    near[:, p], bounds[:, p] = search_all(x, books[p], length)
                    moved.append(_sums(x, near[:, p, 0], entries))
                else:
                    old, mine, limits = near[:, p, 0].copy(), near[:, p], bounds[:, p]
                    used += search_again(x, mine, limits, books[p], drift[p])
                    new = np.flatnonzero(mine[:, 0] != old)
                    moved.append(_sums(x[new], mine[new, 0], entries) - _sums(x[new], old[new], entries))
                error += ((x - books[p][near[:, p, 0]]) ** 2).sum(1)
            # The sums of a batch travel with its first row.
            told = [np.concatenate([np.ravel(moved), used])] + [None] * (len(batch) - 1)
            yield pa.RecordBatch.from_pydict({
                "vec_id": batch["vec_id"], "label": batch["label"], "vector": batch["vector"], "near": _lists(near),
                "bounds": _lists(bounds), "moved": pa.array(told, pa.list_(pa.int64())), "error": error})
    return run


def _gathered(state: DataFrame) -> np.ndarray:
    """The batches' sums added up; their number depends on the codebooks' size alone."""
    sums = state.where("moved is not null").select(F.posexplode("moved")).groupBy("pos").agg(F.sum("col"))
    return np.array([total for _, total in sorted(map(tuple, sums.collect()))], np.int64)


def compress(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES,
             rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks as an array by part, entry and component.

    ``vectors`` holds ``vec_id``, ``label`` and ``vector``, an array of whole numbers; rows without a vector or with
    a null component are left out, and repeated rows each count.  Codebooks start as the parts of the vectors of the
    smallest ids, fewer if there are fewer rows.  Rows: vec_id, label as text, ``entries``, the index chosen for each
    part, and ``error``, the sum of the squared distances, which must fit 64 bits.  All vectors must be of
    one length that can be cut into ``parts``; other tables raise ValueError.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"),
                          F.col("vector").cast("array<long>").alias("vector"))
    rows = rows.where("vector is not null and forall(vector, x -> x is not null)")
    least, most = rows.agg(F.min(F.size("vector")), F.max(F.size("vector"))).first()
    if least is None:
        return (rows.select("vec_id", "label", F.array().cast("array<int>").alias("entries"),
                            F.lit(0).cast("long").alias("error")), np.zeros((parts, 0, 0), np.int64))
    if least != most or not most or most % parts:
        raise ValueError(f"vectors of {least} to {most} components can't be cut into {parts} equal parts")
    first = rows.orderBy(F.asc_nulls_last("vec_id"), "vector").limit(entries).collect()
    books = np.array([r.vector for r in first], np.int64).reshape(len(first), parts, -1).transpose(1, 0, 2)
    length, before, state = max(1, len(first) // 4), None, rows
    sums, held = np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64), []
    for number in range(rounds + 1):
        # Kept between rounds; a lost part is computed again from the vectors, through all rounds so far.
        state = state.mapInArrow(_assign(books, before, length), _STATE).persist()
        held.append(state)
        if number == rounds:
            break
        told = _gathered(state)
        sums += told[:sums.size].reshape(sums.shape)
        counts = sums[:, :, :1]
        before, books = books, np.where(counts > 0, sums[:, :, 1:] // np.maximum(counts, 1), books)
        used = told[sums.size:]
        if number:  # places beyond those that nearly all parts' choices came from are dropped
            beyond = used[:-1][::-1].cumsum()[::-1]
            length = max(1, len(first) // 8, int((beyond > USED * max(1, used.sum())).sum()))
        for old in held[:-1]:
            old.unpersist()
        held = held[-1:]
    chosen = F.filter("near", lambda x, i: i % length == 0).cast("array<int>")
    codes = saved(state.select("vec_id", "label", chosen.alias("entries"), "error"))
    for old in held:
        old.unpersist()
    return codes, books


def compress_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Code and error of every embedding, and the error of all embeddings of its label.

    Components count in steps of 1/4096.  Vectors that are null or hold a null, infinite or undefined component
    take no part.
    """
    rows = read_table(spark, folder, "embeddings")
    wide = F.col("embedding").cast("array<double>")
    sound = F.coalesce(F.forall(wide, lambda x: x.isNotNull() & ~F.isnan(x)
                                & (F.abs(x) < F.lit(float("inf")))), F.lit(False))
    codes, books = compress(rows.where(sound).select(
        "vec_id", "label", F.transform(wide, lambda x: F.floor(x * 4096)).alias("vector")))
    numbers = ",".join(map(str, books.ravel().tolist()))
    codes = codes.withColumn("label", F.coalesce("label", F.lit("none")))
    errors = saved(codes.groupBy("label").agg(F.sum("error").alias("label_error")))
    code = F.array_join(F.transform("entries", lambda x: F.lpad(F.lower(F.hex(x)), 2, "0")), "")
    return join_lookup(codes, errors, "label").select(
        "vec_id", code.alias("code"), "error", "label_error",
        F.lit(hashlib.sha256(numbers.encode()).hexdigest()).alias("codebooks_sha256"))
