"""Byte-level BPE encoding and decoding as a reduction over a tree of text halves.

Encodings of neighbouring texts can be joined without encoding everything again.  A piece of the split
pattern never has white space after another character, so each place where white space follows a
letter or digit starts a new piece, whatever stands further left or right.  The join therefore looks
back and ahead from the seam, in growing windows, for the nearest such places, encodes only the
text between them again and keeps all tokens outside.  Texts are halved down to leaves, encoded there
and joined upwards, so the cost of a very long text stays in proportion to its length.  Decoding
joins the bytes of halves in the same way.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.llm.common import read_table

#: The split pattern that belongs to the rank files.
PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
RANKS = "byte_bpe_multi_50k.tiktoken"
LEAF = 1 << 14  # characters encoded at once
#: White space after a letter or digit, where a piece always starts.
_START = re.compile(r"(?<=[^\W_])[ \n]")


@lru_cache(maxsize=4)
def load_encoding(path: str) -> tiktoken.Encoding:
    """The vocabulary of a rank file: a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=PATTERN, mergeable_ranks=ranks,
                             special_tokens={})


def _last_start(text: str, low: int, high: int) -> int:
    """The last sure start of a piece within text[low:high], or low."""
    window = 64
    while True:
        begin = max(low, high - window)
        found = [m.start() for m in _START.finditer(text, begin, high)]
        if found or begin == low:
            return found[-1] if found else low
        window *= 4


def _next_start(text: str, low: int, high: int) -> int:
    """The first sure start of a piece within text[low:high], or high."""
    found = _START.search(text, low, high)
    return found.start() if found else high


def _tokens_of(encoding: tiktoken.Encoding, tokens: list[int], size: int, from_end: bool) -> int:
    """How many tokens at one end of a list make up ``size`` bytes."""
    count = 0
    while size > 0:
        size -= len(encoding.decode_single_token_bytes(tokens[-1 - count if from_end else count]))
        count += 1
    return count


def encode(encoding: tiktoken.Encoding, text: str, leaf: int = LEAF) -> list[int]:
    """The token ids of a text, equal to encoding it in one go."""
    return _encode(encoding, text, 0, len(text), leaf)


def _encode(encoding: tiktoken.Encoding, text: str, low: int, high: int, leaf: int) -> list[int]:
    if high - low <= leaf:
        return encoding.encode_ordinary(text[low:high])
    middle = (low + high) // 2
    left = _encode(encoding, text, low, middle, leaf)
    right = _encode(encoding, text, middle, high, leaf)
    begin, end = _last_start(text, low, middle), _next_start(text, middle + 1, high)
    seam = encoding.encode_ordinary(text[begin:end])
    dropped = _tokens_of(encoding, left, len(text[begin:middle].encode()), True)
    skipped = _tokens_of(encoding, right, len(text[middle:end].encode()), False)
    del left[len(left) - dropped:]
    left += seam
    left += right[skipped:]
    return left


def decode(encoding: tiktoken.Encoding, tokens: list[int], leaf: int = LEAF) -> bytes:
    """The bytes that token ids stand for."""
    if len(tokens) <= leaf:
        return encoding.decode_bytes(tokens)
    middle = len(tokens) // 2
    return decode(encoding, tokens[:middle], leaf) + decode(encoding, tokens[middle:], leaf)


def encode_texts(docs: DataFrame, ranks: str) -> DataFrame:
    """Add ``token_ids``, the tokens of ``text``, to every row.

    ``ranks`` is the path of a rank file that every executor can open.  A null text has no tokens.
    An existing ``token_ids`` column is replaced.
    """
    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        encoding = load_encoding(ranks)
        own = [np.array(encode(encoding, x.as_py()), np.int32) for x in texts]
        ends = np.cumsum([0] + [len(x) for x in own]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(own or [np.zeros(0, np.int32)])))

    return docs.withColumn("token_ids", ids(F.coalesce("text", F.lit(""))))


def decode_tokens(docs: DataFrame, ranks: str) -> DataFrame:
    """Add ``decoded``, the bytes of ``token_ids``, to every row; null ids give no bytes."""
    @F.arrow_udf("binary")
    def text(ids: pa.Array) -> pa.Array:
        encoding = load_encoding(ranks)
        return pa.array([decode(encoding, x.as_py() or []) for x in ids], pa.binary())

    return docs.withColumn("decoded", text("token_ids"))


def round_trip(docs: DataFrame, ranks: str) -> DataFrame:
    """Digests of every text's token ids and of the bytes decoded from them.

    One pass per text: encoded, decoded and reduced to digests before it leaves the task.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(ranks)
        digits = [str(i) for i in range(encoding.n_vocab)]
        for batch in batches:
            sizes, ids, bytes_ = [], [], []
            for text in batch["text"]:
                tokens = encode(encoding, text.as_py())
                sizes.append(len(tokens))
                ids.append(hashlib.sha256(",".join([digits[t] for t in tokens]).encode()).hexdigest())
                bytes_.append(hashlib.sha256(decode(encoding, tokens)).hexdigest())
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"],
                                              "n_tokens": pa.array(sizes, pa.int64()),
                                              "ids_sha256": ids, "decoded_sha256": bytes_})

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS)


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode all documents and return the digests of both."""
    return round_trip(read_table(spark, folder, "documents"), default_ranks())
