"""Scores texts with a word bigram model run as a backoff automaton.

The model has one state for each training word, one for the start of a text and a root.  A
state has an arc for every word seen after it in training and a failure arc to the root, which
has an arc for every word.  With c the training counts, N the training tokens, V the distinct
ones and s the strength of the smoothing:

* root:         P(w)   = (c(w) + 0.5) / (N + 0.5 (V + 1))
* arc v -> w:   P(w|v) = (c(v w) + s P(w)) / (c(v) + s)
* failure arc:  s / (c(v) + s), then the root's arc

so the probabilities of each state add up to one.  All counts come from the whole training part.

The model grows with the corpus and is never gathered in one place.  Texts are dealt into blocks
of bounded size.  Each block counts its own n-grams; the counts are sorted by n-gram into shards,
where each block learns how often its n-grams occur in other blocks; then the block builds the part of
the automaton that its texts can reach, and runs them through it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.llm.common import fold, read_table, text_bytes
from rosterflow.llm.hashing import column_bytes, mix, word_hashes

#: Hashes of the tokens that stand before and after the words of a text.
START, END = np.uint64(1), np.uint64(2)
BLOCK_BYTES = 12 << 20
STRENGTH = 1000.0

_COUNTS = "shard int, block int, grams binary, counts binary"
_SCORES = ("doc_id long, held_out boolean, n_tokens long, n_known long, "
           "base_score double, score double")


def _tokens(body: pa.ChunkedArray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all texts' tokens, each text closed by an end token, and where each text begins."""
    words, counts = word_hashes(*column_bytes(body), fold_case=True)
    first = np.concatenate([[0], np.cumsum(counts + 1)])
    tokens = np.full(first[-1], END)
    is_word = np.ones(first[-1], bool)
    is_word[first[1:] - 1] = False
    tokens[is_word] = words
    return tokens, first


def _pairs(tokens: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A hash of every token together with the one before it."""
    before = np.empty_like(tokens)
    before[1:] = tokens[:-1]
    before[first[:-1]] = START
    return mix(before * np.uint64(0x9FB21C651E98DF25) + tokens)


def _own_counts(tokens: np.ndarray, pairs: np.ndarray,
                trains: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of a block, sorted, and their counts in its training texts."""
    grams = np.unique(np.concatenate([tokens, pairs]))
    seen = np.sort(np.concatenate([tokens[trains], pairs[trains]]))
    counts = np.searchsorted(seen, grams, "right") - np.searchsorted(seen, grams, "left")
    return grams, counts.astype(np.uint32)


def _pack(values: np.ndarray) -> bytes:
    """An array's first bytes, then all second ones and so on: sorted or small numbers compress well so."""
    return values.view(np.uint8).reshape(len(values), -1).T.tobytes()


def _unpack(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def _to_shards(grams: np.ndarray, counts: np.ndarray, shards: int) -> Iterator[tuple]:
    """Cut sorted n-grams into the shards' equal ranges of hashes."""
    cuts = (np.arange(1, shards, dtype=object) * 2**64 // shards).astype(np.uint64)
    cuts = np.concatenate([[0], np.searchsorted(grams, cuts), [len(grams)]])
    for shard in np.flatnonzero(np.diff(cuts)):
        part = slice(cuts[shard], cuts[shard + 1])
        yield int(shard), _pack(grams[part]), _pack(counts[part])


def _arrays(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The packed n-grams and counts of all rows, and how many each row has."""
    grams = [_unpack(x.as_py(), np.uint64) for x in table["grams"]]
    counts = [_unpack(x.as_py(), np.uint32) for x in table["counts"]]
    return (np.concatenate(grams), np.concatenate(counts).astype(np.int64),
            np.array([len(x) for x in grams], np.int64))


def _vocabulary(shards: int):
    """For each task, the distinct training tokens by shard."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens, _ = _tokens(batch["body"])
            words, counts = np.unique(tokens, return_counts=True)
            rows = [(s, 0, g, c) for s, g, c in _to_shards(words, counts.astype(np.uint32), shards)]
            if rows:
                yield _batch(rows, "shard block grams counts")
    return run


def _batch(rows: list[tuple], names: str) -> pa.RecordBatch:
    kinds = {"grams": pa.binary(), "counts": pa.binary()}
    columns = [pa.array(x, kinds.get(n, pa.int32())) for n, x in zip(names.split(), zip(*rows))]
    return pa.RecordBatch.from_arrays(columns, names.split())


def _shard_size(table: pa.Table) -> pa.Table:
    grams, counts, _ = _arrays(table)
    return pa.table({"distinct": [len(np.unique(grams))], "total": [int(counts.sum())]})


def _count_block(shards: int):
    def run(table: pa.Table) -> pa.Table:
        tokens, first = _tokens(table["body"])
        trains = np.repeat(table["trains"].to_numpy(), np.diff(first))
        grams, counts = _own_counts(tokens, _pairs(tokens, first), trains)
        block = table["block"][0].as_py()
        rows = [(s, block, g, c) for s, g, c in _to_shards(grams, counts, shards)]
        return pa.Table.from_batches([_batch(rows, "shard block grams counts")])
    return run


def _counts_elsewhere(table: pa.Table) -> pa.Table:
    """For each block, how often other blocks have its n-grams of this shard, in the order of the n-grams."""
    grams, counts, sizes = _arrays(table)
    order = np.argsort(grams, kind="stable")
    new = np.concatenate([[True], np.diff(grams[order]) != 0])
    totals = np.add.reduceat(counts[order], np.flatnonzero(new))
    elsewhere = np.empty_like(counts)
    elsewhere[order] = totals[np.cumsum(new) - 1]
    elsewhere -= counts
    rows = []
    for block, end, size in zip(table["block"].to_pylist(), np.cumsum(sizes), sizes):
        rows.append((table["shard"][0].as_py(), block, _pack(elsewhere[end - size:end].astype(np.uint32))))
    return pa.Table.from_batches([_batch(rows, "shard block counts")])


class Automaton:
    """The states and arcs that a block of texts can reach."""

    def __init__(self, root: np.ndarray, failure: np.ndarray, arcs: np.ndarray,
                 weights: np.ndarray):
        self.root = root  # log10 weight of the root's arc for each word
        self.failure = failure  # log10 weight of each state's failure arc; a state is its last word
        self.arcs = np.append(arcs, np.iinfo(np.int64).max)  # state * words + word, sorted
        self.weights = np.append(weights, 0.0)

    def run(self, words: np.ndarray, first: np.ndarray, start: int) -> np.ndarray:
        """Log10 probability of every text, all read side by side from left to right."""
        length = np.diff(first)
        order = np.argsort(-length, kind="stable")
        at = first[:-1][order]
        active = np.searchsorted(-length[order], -np.arange(length.max(initial=0)), "left")
        state = np.full(len(order), start)
        score = np.zeros(len(order))
        for step, texts in enumerate(active):
            word = words[at[:texts] + step]
            wanted = state[:texts] * len(self.root) + word
            arc = np.searchsorted(self.arcs, wanted)
            score[:texts] += np.where(self.arcs[arc] == wanted, self.weights[arc],
                                      self.failure[state[:texts]] + self.root[word])
            state[:texts] = word
        out = np.empty(len(order))
        out[order] = score
        return out


def _score_block(train_tokens: int, vocabulary: int, strength: float):
    def run(texts: pa.Table, elsewhere: pa.Table) -> pa.Table:
        tokens, first = _tokens(texts["body"])
        pairs = _pairs(tokens, first)
        trains = texts["trains"].to_numpy()
        grams, counts = _own_counts(tokens, pairs, np.repeat(trains, np.diff(first)))
        by_shard = elsewhere.sort_by("shard")["counts"]
        counts = counts + np.concatenate([_unpack(x.as_py(), np.uint32) for x in by_shard]).astype(np.int64)

        hashes, words = np.unique(tokens, return_inverse=True)
        known = counts[np.searchsorted(grams, hashes)]
        uniform = (known + 0.5) / (train_tokens + 0.5 * (vocabulary + 1))
        base = np.log10(uniform)
        # The last state is the start of a text; it is left as often as texts end.
        start = len(hashes)
        leaves = np.append(known, known[np.searchsorted(hashes, END)])
        before = np.empty_like(words)
        before[1:] = words[:-1]
        before[first[:-1]] = start
        arcs, sample = np.unique(before * len(hashes) + words, return_index=True)
        seen = counts[np.searchsorted(grams, pairs[sample])]
        arcs, sample, seen = (x[seen > 0] for x in (arcs, sample, seen))
        weights = np.log10((seen + strength * uniform[words[sample]])
                           / (leaves[before[sample]] + strength))
        model = Automaton(base, np.log10(strength / (leaves + strength)), arcs, weights)
        return pa.table({
            "doc_id": texts["doc_id"], "held_out": pa.array(~trains),
            "n_tokens": np.diff(first),
            "n_known": np.add.reduceat((known > 0)[words].astype(np.int64), first[:-1]),
            "base_score": np.add.reduceat(base[words], first[:-1]),
            "score": model.run(words, first, start)})
    return run


def score_texts(docs: DataFrame, held_out: Column, strength: float = STRENGTH,
                block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Log10 probability of every text under a bigram model of the texts that aren't held out.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Tokens are the words of a
    text with A-Z in lower case, then one end token.  Every row gets a row, repeated ones too.  A null
    text counts as empty and has the end token alone.  If nothing is left to train on, every token
    has the root's probability for an unseen word.  ``base_score`` is the score by the root alone.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_bytes().alias("body"),
                       (~F.coalesce(held_out, F.lit(False))).alias("trains"))
    size = rows.agg(F.sum(F.octet_length("body"))).first()[0] or 0
    blocks = int(size // block_bytes) + 1
    found = (rows.where("trains").select("body").mapInArrow(_vocabulary(blocks), _COUNTS)
             .groupBy("shard").applyInArrow(_shard_size, "distinct long, total long")
             .agg(F.sum("distinct"), F.sum("total")).first())
    vocabulary, train_tokens = found[0] or 0, found[1] or 0

    dealt = rows.withColumn("block", F.pmod(F.xxhash64("doc_id", "body"), F.lit(blocks)).cast("int"))
    dealt = dealt.repartition(blocks, "block")
    elsewhere = (dealt.groupBy("block").applyInArrow(_count_block(blocks), _COUNTS)
                 .groupBy("shard")
                 .applyInArrow(_counts_elsewhere, "shard int, block int, counts binary"))
    return (dealt.groupBy("block").cogroup(elsewhere.groupBy("block"))
            .applyInArrow(_score_block(train_tokens, vocabulary, strength), _SCORES)
            .select("doc_id", "held_out", "n_tokens", "n_known",
                    F.lit(train_tokens).cast("long").alias("train_tokens"), "base_score", "score"))


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents with a model of the four fifths that train it."""
    return score_texts(read_table(spark, folder, "documents"), fold("doc_id", 5) == 1)
