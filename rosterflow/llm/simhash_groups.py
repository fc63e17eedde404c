"""Groups documents whose SimHash fingerprints differ in few bits, by fuzzy hashing with the Golay code.

The binary Golay code has 4,096 words of 23 bits, and every 23 bits lie within three flips of exactly one of
them.  A segment of 23 bits is looked up together with its 23 neighbours at one flip, which leads to one or six
words.  Two segments that differ in up to two bits have a neighbour in common, and so a word.

A fingerprint has 64 bits, four segments of 16.  Three differing bits leave at least one segment
whole.  A key is a whole segment with a word of the 23 bits that follow it.  However three flips fall, there is a
whole segment with at most two of them in the bits that follow: if only one segment is whole, each of the
others has one flip; if more are, the flips can't all follow each of the whole ones.  So fingerprints within
three bits share a key, and what shares a key is compared in full.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.llm.common import join_lookup, read_table, saved, text_bytes
from rosterflow.operators.components import connected_components

SHINGLE = 3
SEED = 42
#: Fingerprints link at this many differing bits or fewer; the keys find no more than three.
BITS = 3
CROWD = 128  # fingerprints of one key that are compared on the spot; more are dealt out
PART = 4_096  # fingerprints in one part of a crowded key
_PIECE = 1 << 20  # bytes of a text that are hashed at a time
_GAP = re.compile(rb"[\x20\x09-\x0D]")
_GENERATOR = 0b110001110101  # of the Golay code
_LINKS = "a long, b long"


def fingerprint(text: bytes, size: int = SHINGLE) -> int:
    """The SimHash of a text's word shingles; a text of fewer words has one shingle, an empty one gives 0."""
    votes, shingles, at = np.zeros(64, np.int64), 0, 0
    words: list[bytes] = []
    while at < len(text):
        gap = _GAP.search(text, at + _PIECE)
        stop = gap.start() if gap else len(text)
        words += text[at:stop].lower().split()
        at = stop
        if len(words) < size and (at < len(text) or shingles):
            continue
        if not words:
            break
        line = b" ".join(words)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(lengths + 1) - 1
        last = ends[min(size, len(words)) - 1:]
        first = (ends - lengths)[:len(last)]
        hashes = np.array([xxhash.xxh64_intdigest(line[a:b], SEED) for a, b in zip(first.tolist(), last.tolist())],
                          "<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
        shingles += len(hashes)
        words = words[-(size - 1):] if size > 1 else []
    return int(np.packbits(2 * votes > shingles, bitorder="little").view("<i8")[0])


def _fingerprints(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(text.as_py(), size) for text in batch["body"]]
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "bits": pa.array(found, pa.int64())})
    return run


@lru_cache(maxsize=1)
def _nearest_word() -> np.ndarray:
    """The number of the code word within three flips, for all 23-bit segments."""
    numbers = np.arange(4096, dtype=np.uint32)
    words = np.zeros(4096, np.uint32)
    for bit in range(12):
        words ^= (numbers >> np.uint32(bit) & np.uint32(1)) * np.uint32(_GENERATOR << bit)
    nearest = np.zeros(1 << 23, np.uint16)
    for flips in range(4):
        for places in combinations(range(23), flips):
            nearest[words ^ np.uint32(sum(1 << p for p in places))] = numbers
    return nearest


def golay_keys(bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All keys of the fingerprints, and the place of the fingerprint that each belongs to."""
    nearest, keys, places = _nearest_word(), [], []
    flips = np.concatenate([[0], 1 << np.arange(23)]).astype(np.uint64)
    for segment in range(4):
        turned = bits >> np.uint64(16 * segment) | bits << np.uint64((64 - 16 * segment) % 64)
        after = turned >> np.uint64(16) & np.uint64((1 << 23) - 1)
        words = np.sort(nearest[after[:, None] ^ flips], axis=1)
        new = np.ones(words.shape, bool)
        new[:, 1:] = words[:, 1:] != words[:, :-1]
        place, column = np.nonzero(new)
        whole = (turned & np.uint64(0xFFFF)).astype(np.int64)[place]
        keys.append(segment << 28 | whole << 12 | words[place, column].astype(np.int64))
        places.append(place)
    return np.concatenate(keys), np.concatenate(places)


def _keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bits = batch["bits"].to_numpy()
        keys, places = golay_keys(bits.view(np.uint64))
        yield pa.RecordBatch.from_pydict({"key": keys, "bits": bits[places]})


def _join(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The least member of each group after the groups of a[i] and b[i] are joined for every i."""
    while True:
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        apart = low < high
        if not apart.any():
            return root
        a, b = a[apart], b[apart]
        np.minimum.at(root, high[apart], low[apart])
        while (root[root] != root).any():
            root = root[root]


def _tied(bits: np.ndarray, root: np.ndarray) -> dict:
    """Links from each fingerprint of a group to the group's first, as columns."""
    moved = np.flatnonzero(root != np.arange(len(root)))
    return {"a": bits[moved], "b": bits[root[moved]]}


def _near(a: np.ndarray, b: np.ndarray, limit: int) -> np.ndarray:
    return np.bitwise_count(a ^ b) <= limit


def _link_small(keys: np.ndarray, bits: np.ndarray, limit: int) -> dict:
    """Links among the fingerprints of equal keys, which stand next to each other."""
    root = np.arange(len(keys))
    at = np.arange(len(keys))
    for step in range(1, len(keys)):
        at = at[at + step < len(keys)]
        at = at[keys[at] == keys[at + step]]
        if not len(at):
            break
        near = at[_near(bits[at], bits[at + step], limit)]
        root = _join(root, near, near + step)
    return _tied(bits, root)


def _link_sorted(limit: int, crowd: int):
    """Links within the keys of a partition sorted by key; rows of crowded keys are handed on as they are."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, bits = np.zeros(0, np.int64), np.zeros(0, np.int64)
        crowded = None  # the key whose rows are being handed on

        def out(columns: dict, key) -> pa.RecordBatch:
            key = pa.nulls(len(columns["a"]), pa.int64()) if key is None else pa.array(key)
            return pa.RecordBatch.from_pydict({"key": key} | columns)

        for batch in batches:
            keys = np.concatenate([keys, batch["key"].to_numpy()])
            bits = np.concatenate([bits, batch["bits"].to_numpy()])
            start, counts = np.unique(keys, return_index=True, return_counts=True)[1:]
            many = (counts > crowd) | (keys[start] == crowded)
            handed = np.repeat(many, counts)
            yield out({"a": bits[handed], "b": bits[handed]}, keys[handed])
            crowded = keys[-1] if len(keys) and many[-1] else None
            # The last key may go on in the next batch.
            open_ = ~handed
            if len(keys) and not many[-1]:
                open_[start[-1]:] = False
                yield out(_link_small(keys[open_], bits[open_], limit), None)
                keys, bits = keys[start[-1]:], bits[start[-1]:]
            else:
                yield out(_link_small(keys[open_], bits[open_], limit), None)
                keys, bits = keys[:0], bits[:0]
        yield out(_link_small(keys, bits, limit), None)
    return run


def _link_parts(limit: int):
    """Links between two parts of a crowded key, or within one."""
    def run(table: pa.Table) -> pa.Table:
        bits, parts = table["bits"].to_numpy(), table["part"].to_numpy()
        left, right = (np.flatnonzero(parts == table[side][0].as_py()) for side in ("low", "high"))
        root = np.arange(len(bits))
        for start in range(0, len(left), 256):
            own = left[start:start + 256]
            a, b = np.nonzero(_near(bits[own, None], bits[right], limit))
            root = _join(root, own[a], right[b])
        return pa.table(_tied(bits, root))
    return run


def near_fingerprints(distinct: DataFrame, limit: int = BITS, crowd: int = CROWD, part: int = PART) -> DataFrame:
    """Links a, b that connect all of the distinct ``bits`` that differ in ``limit`` places or fewer.

    Every link is within the limit or joins the ends of a chain of such links.  A crowded key is cut into parts,
    and every two parts are compared in a task of their own.
    """
    if not 0 <= limit <= BITS:
        raise ValueError(f"keys find up to {BITS} differing bits, not {limit}")
    keyed = distinct.mapInArrow(_keyed, "key long, bits long")
    found = saved(keyed.repartition("key").sortWithinPartitions("key")
                  .mapInArrow(_link_sorted(limit, crowd), "key long, " + _LINKS))
    crowded = found.where("key is not null").select("key", F.col("a").alias("bits"))
    parts = crowded.groupBy("key").agg((F.count("*") / part).cast("int").alias("last"))
    dealt = (join_lookup(crowded, parts, "key")
             .withColumn("part", F.pmod(F.xxhash64("bits"), F.col("last") + 1).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), "last")))
             .select("key", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"),
                     "part", "bits"))
    return found.where("key is null").select("a", "b").union(
        dealt.groupBy("key", "low", "high").applyInArrow(_link_parts(limit), _LINKS))


def simhash_groups(docs: DataFrame, limit: int = BITS, shingle: int = SHINGLE) -> DataFrame:
    """Each row's ``doc_id``, ``fingerprint`` and ``component_id``, the least doc_id that links lead to.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Rows whose texts are null, empty or blank
    have a fingerprint of zeros and link like any others.  Repeated rows each keep a row.  A component whose
    rows all lack a doc_id has none either.
    """
    rows = saved(docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_bytes().alias("body"))
                 .mapInArrow(_fingerprints(shingle), "doc_id long, bits long"))
    first = saved(rows.groupBy("bits").agg(F.min("doc_id").alias("first")))
    roots = saved(connected_components(near_fingerprints(first.select("bits"), limit))
                  .withColumnRenamed("node", "bits"))
    member = first.join(roots, "bits", "left").select("bits", "first", F.coalesce("root", "bits").alias("root"))
    least = saved(member.groupBy("root").agg(F.min("first").alias("component_id")))
    known = saved(member.join(least, "root").select("bits", "component_id"))
    return join_lookup(rows, known, "bits").select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def group_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and component of every document."""
    return simhash_groups(read_table(spark, folder, "documents"))
