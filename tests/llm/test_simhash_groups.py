"""SimHash groups against brute force, on texts and fingerprints made up for the test."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from rosterflow.llm import simhash_groups as sh

DOCS = "doc_id long, text string, source string, bits long"


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    if not words:
        return 0
    grams = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(g, seed=42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(bits, ids):
    """The least id of each fingerprint's group, found by comparing all pairs."""
    group = dict(zip(range(len(bits)), ids))
    for a, b in itertools.combinations(range(len(bits)), 2):
        if (bits[a] ^ bits[b]).bit_count() <= 3 and group[a] != group[b]:
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = {k: new if g == old else g for k, g in group.items()}
    return list(group.values())


def test_keys_find_every_pattern_of_three_flips():
    for whole in [0, 2**64 - 1, *np.random.default_rng(1).integers(0, 2**64, 4, dtype=np.uint64).tolist()]:
        flips = [sum(1 << p for p in places) for n in range(4) for places in itertools.combinations(range(64), n)]
        near = np.array([whole ^ f for f in flips], np.uint64)
        own = sh.golay_keys(np.array([whole], np.uint64))[0]
        keys, places = sh.golay_keys(near)
        assert len(np.unique(places[np.isin(keys, own)])) == len(near) == 43_745
        assert len(own) <= 24 and len(keys) == len(np.unique(np.stack([keys, places]), axis=1).T)


def test_groups_equal_brute_force(spark):
    rng = random.Random(2)
    texts = [None, "", " \n\t ", "One", "one", "two words", "Two  WORDS", "Été été A b c"]
    for _ in range(12):
        words = [rng.choice("ant bee cat dog elk fox gnu hen owl pig rat yak".split()) + str(rng.randrange(99))
                 for _ in range(rng.randint(3, 400))]
        for _ in range(rng.randint(1, 6)):
            changed = list(words)
            changed[rng.randrange(len(changed))] = "new"
            texts.append(rng.choice([" ", "\n"]).join(changed))
    texts += [texts[10]] * 30
    rows = [(1000 - i, t, None, i) for i, t in enumerate(texts)]
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in
           sh.simhash_groups(spark.createDataFrame(rows, DOCS)).collect()}
    bits = [plain_fingerprint(t) for t in texts]
    want = components(bits, [r[0] for r in rows])
    assert got == {r[0]: (f"{b:016x}", c) for r, b, c in zip(rows, bits, want)}


def test_long_text_is_hashed_in_pieces(monkeypatch):
    rng = random.Random(6)
    text = " ".join(str(rng.randrange(10**rng.randint(1, 9))) for _ in range(3000)) + "  "
    whole = sh.fingerprint(text.encode())
    for piece in (1, 7, 500, 20_000):
        monkeypatch.setattr(sh, "_PIECE", piece)
        assert sh.fingerprint(text.encode()) == whole
        assert sh.fingerprint(b" a  b c ") == sh.fingerprint(b"a b c")
        assert sh.fingerprint(b" a   b ") == sh.fingerprint(b"a b")
    assert whole & (2**64 - 1) == plain_fingerprint(text)


@pytest.mark.parametrize("crowd, part", [(1, 3), (5, 40), (10_000, 10_000)])
def test_crowded_keys_lose_no_link(spark, crowd, part):
    rng = random.Random(8)
    bits = {rng.getrandbits(64) & ~0xFFFFFF for _ in range(3)}
    bits = sorted({b ^ rng.getrandbits(12) for b in bits for _ in range(120)} | {rng.getrandbits(64) for _ in range(50)})
    signed = [b - 2**64 if b >= 2**63 else b for b in bits]
    links = sh.near_fingerprints(spark.createDataFrame([(b,) for b in signed], "bits long").repartition(3),
                                 crowd=crowd, part=part)
    roots = {r.node: r.root for r in sh.connected_components(links).collect()}
    want = components(bits, signed)
    assert [roots.get(b, b) for b in signed] == want


def test_groups_of_no_documents(spark):
    docs = spark.createDataFrame([], DOCS)
    assert sh.simhash_groups(docs).columns == ["doc_id", "fingerprint", "component_id"]
    assert sh.simhash_groups(docs).count() == 0


def test_rows_without_id_and_repeated_rows(spark):
    docs = spark.createDataFrame([(None, "a b c", None, 1), (None, None, None, 1), (7, "a b c", None, 1),
                                  (7, "a b c", None, 1)], DOCS)
    got = sh.simhash_groups(docs).groupBy("doc_id", "component_id").agg(F.count("*")).collect()
    assert {tuple(r) for r in got} == {(None, 7, 1), (None, None, 1), (7, 7, 2)}
