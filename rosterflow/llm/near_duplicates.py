"""Joins texts whose sets of word n-grams have a Jaccard similarity of at least a threshold.

1. Every text gets a MinHash signature, cut into bands.  Two texts that agree in a whole band
   are candidates.  The numbers of bands and rows follow from the recall wanted at the threshold.
2. Band hashes are shuffled; each text is tied to the first text of each of its buckets, so a bucket
   of any size gives one tie per text.  Connected ties make up a cluster of candidates.
3. The texts of each cluster come together, in parts of bounded size for large clusters, and all
   their pairs are verified on the full n-gram sets by counting common n-grams.  A text's links are
   summed where they are found; linked pairs themselves never become rows.
4. Connected links give the classes.

Exact copies count as one text up to the last step, which gives each document its text's class.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.llm.common import WHITE, read_table, saved, text_bytes
from rosterflow.llm.hashing import column_bytes, mix, slices, word_hashes

NGRAM = 5
THRESHOLD = 0.8
RECALL = 0.9995
HASHES = 128
PART_NGRAMS = 1 << 20  # n-grams of one part of a cluster
PART_TEXTS = 2_000  # texts of one part, as all its pairs are counted in one matrix
_CELLS = 1 << 23  # of the matrices that count common n-grams
_SLICE = 1 << 20  # bytes of text signed at a time


def bands_and_rows(threshold: float, recall: float, hashes: int) -> tuple[int, int]:
    """The longest bands that still find the wanted share of pairs at the threshold."""
    for rows in range(hashes, 0, -1):
        bands = hashes // rows
        if 1 - (1 - threshold**rows) ** bands >= recall:
            return bands, rows
    return hashes, 1


def ngram_sets(body: pa.ChunkedArray | pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the texts' word n-grams, and each text's number of them.

    A text of fewer words than ``size`` has one n-gram of all its words; one without words has none.
    """
    words, counts = word_hashes(*column_bytes(body))
    if not len(words):
        return words, counts
    first = np.cumsum(counts) - counts
    grams = np.zeros(len(words), np.uint64)
    for step in range(size):
        # Words of the next text may enter here; the positions they reach are dropped below.
        moved = np.zeros_like(words)
        moved[:max(0, len(words) - step)] = words[step:]
        grams = mix(grams * np.uint64(0x9FB21C651E98DF25) + moved)
    short = np.flatnonzero((counts > 0) & (counts < size))
    for text in short:
        own = np.uint64(0)
        for word in words[first[text]:first[text] + counts[text]]:
            own = mix(np.array([own]) * np.uint64(0x9FB21C651E98DF25) + word)[0]
        grams[first[text]] = own
    kept = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    place = np.arange(len(words)) - np.repeat(first, counts)
    return grams[place < np.repeat(kept, counts)], kept


def _band_hashes(grams: np.ndarray, counts: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """The band hashes of texts that have n-grams, a row for each text."""
    random = np.random.Generator(np.random.PCG64(7))
    factors = random.integers(0, 2**31, bands * rows, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    shifts = random.integers(0, 2**32, bands * rows, dtype=np.uint32)
    small = (grams >> np.uint64(32)).astype(np.uint32)
    first = np.cumsum(counts) - counts
    out = np.zeros((len(counts), bands), np.uint64)
    lowest = np.empty((len(counts), bands * rows), np.uint32)
    at = 0
    while at < len(counts):  # as many texts at a time as fit the cache, one at least
        stop = max(at + 1, int(np.searchsorted(first, first[at] + (1 << 16))))
        part = small[first[at]:first[stop - 1] + counts[stop - 1]]
        for i, (factor, shift) in enumerate(zip(factors, shifts)):
            lowest[at:stop, i] = np.minimum.reduceat((part ^ shift) * factor, first[at:stop] - first[at])
        at = stop
    for row in range(rows):
        out = mix(out * np.uint64(0x9FB21C651E98DF25) + lowest[:, row::rows])
    return out


def _signatures(bands: int, rows: int, size: int):
    def sign(node: pa.Array, body: pa.Array) -> pa.RecordBatch:
        grams, counts = ngram_sets(body, size)
        some = counts > 0
        hashes = _band_hashes(grams, counts[some], bands, rows).view(np.int64)
        ends = np.arange(0, hashes.size + 1, bands, dtype=np.int32)
        return pa.RecordBatch.from_pydict({
            "node": node.filter(pa.array(some)), "n_grams": counts[some],
            "bands": pa.ListArray.from_arrays(pa.array(ends), pa.array(hashes.ravel()))})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch["body"], _SLICE):
                yield sign(batch["node"][part], batch["body"][part])
    return run


def connected(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the least node of its component, for all nodes of the edges a, b.

    Every node looks for its least neighbour and hands it to the others, once among all neighbours
    and once among the lesser ones, until nothing changes.  Only aggregates and joins are used, so a
    node may have any number of neighbours.
    """
    def star(pairs: DataFrame) -> DataFrame:
        """Tie each node's neighbours (column b of its pairs) to the least of them and itself."""
        least = pairs.groupBy("a").agg(F.min("b").alias("least"))
        least = least.select("a", F.least("a", "least").alias("least"))
        tied = pairs.join(least, "a")
        return tied.select("a", "b", "least")

    edges = saved(edges.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                               F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (star(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .distinct())
        small = star(large)
        edges = saved(small.select(F.col("b").alias("a"), F.col("least").alias("b"))
                      .union(small.select("a", F.col("least").alias("b"))).where("a <> b").distinct())
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())


def _common(left: tuple, right: tuple) -> np.ndarray:
    """How many n-grams each text of one part shares with each text of another.

    A part is its distinct (text, n-gram) pairs and its number of texts.
    """
    (texts_a, grams_a, size_a), (texts_b, grams_b, size_b) = left, right
    shared = np.intersect1d(grams_a, grams_b)
    if left is right:  # an n-gram of a single text is in no other
        shared, times = np.unique(grams_a, return_counts=True)
        shared = shared[times > 1]
    out = np.zeros((size_a, size_b), np.float32)
    step = max(1, _CELLS // max(size_a, size_b))

    def columns(texts: np.ndarray, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        place = np.searchsorted(shared, grams)
        found = place < len(shared)
        found[found] = shared[place[found]] == grams[found]
        order = np.argsort(place[found], kind="stable")
        return texts[found][order], place[found][order]

    a, b = columns(texts_a, grams_a), columns(texts_b, grams_b)
    for start in range(0, len(shared), step):
        sides = []
        for (texts, place), size in ((a, size_a), (b, size_b)):
            part = slice(*np.searchsorted(place, [start, start + step]))
            cells = np.zeros((size, min(step, len(shared) - start)), np.float32)
            cells[texts[part], place[part] - start] = 1
            sides.append(cells)
        out += sides[0] @ sides[1].T
    return out


def _verify(threshold: float, size: int):
    """Links among the texts of two parts of a cluster, or within one part."""
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("part", "ascending"), ("node", "ascending")])
        grams, counts = ngram_sets(table["body"], size)
        text, gram = _distinct(grams, counts)
        sizes = np.bincount(text, minlength=len(counts))
        copies = table["copies"].to_numpy()
        parts = table["part"].to_numpy()
        second = int(np.searchsorted(parts, parts[0], "right"))
        cut = int(np.searchsorted(text, second))
        left = (text[:cut], gram[:cut], second)
        same = table["low"][0].as_py() == table["high"][0].as_py()
        right = left if same else (text[cut:] - second, gram[cut:], len(counts) - second)
        offset = 0 if same else second
        links = np.zeros(len(counts), np.int64)
        texts = np.zeros(len(counts), np.int64)
        root = np.arange(len(counts))
        if right[2]:
            common = _common(left, right)
            either = sizes[:second, None] + sizes[offset:offset + right[2]][None] - common
            linked = common >= threshold * either - 1e-6
            if same:
                np.fill_diagonal(linked, False)
            links[:second] += linked @ copies[offset:offset + right[2]]
            texts[:second] += linked.sum(1)
            if not same:
                links[second:] += copies[:second] @ linked
                texts[second:] += linked.sum(0)
            root = _roots(linked, offset, len(counts))
        node = table["node"]
        return pa.table({"node": node, "peer": node.take(pa.array(root)), "links": links, "texts": texts})
    return run


def _distinct(grams: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct pairs of a text's number and one of its n-grams, by text."""
    text = np.repeat(np.arange(len(counts)), counts)
    order = np.lexsort((grams, text))
    text, grams = text[order], grams[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (grams[1:] != grams[:-1])
    return text[new], grams[new]


def _roots(linked: np.ndarray, offset: int, size: int) -> np.ndarray:
    """The least text of each text's component, given links of texts to texts from ``offset`` on."""
    root = np.arange(size)
    while True:
        before = root.copy()
        rows, columns = root[:linked.shape[0]], root[offset:offset + linked.shape[1]]
        for i in np.flatnonzero(linked.any(1)):
            own = linked[i]
            least = min(rows[i], columns[own].min())
            rows[i] = least
            columns[own] = least  # views of root, which may overlap
        root = root[root]
        if (root == before).all():
            return root


def link_texts(docs: DataFrame, threshold: float = THRESHOLD, ngram: int = NGRAM,
               recall: float = RECALL, hashes: int = HASHES,
               part_ngrams: int = PART_NGRAMS, part_texts: int = PART_TEXTS) -> DataFrame:
    """Each distinct text that has words: ``node`` (its MD5), its class and its number of links.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  ``copies`` counts the rows of the
    text and ``first_id`` is the least doc_id among them.  ``root`` names the class, ``class_id`` is the least doc_id of all texts linked to it directly or through others,
    ``links`` counts the other rows whose n-gram sets reach the threshold with it, copies included, and
    ``linked_texts`` the other distinct texts that do.  Texts that are null, empty or white space only
    have no n-grams and don't appear.
    """
    bands, rows = bands_and_rows(threshold, recall, hashes)
    bodies = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_bytes().alias("body"))
    bodies = bodies.withColumn("node", F.md5("body"))
    signed = saved(bodies.select("node", "body")
                   .mapInArrow(_signatures(bands, rows, ngram), "node string, n_grams long, bands array<long>")
                   .groupBy("node").agg(F.count("*").alias("copies"), F.max("n_grams").alias("n_grams"),
                                        F.max("bands").alias("bands")))
    in_band = signed.select("node", F.posexplode("bands").alias("band", "hash"))
    buckets = (in_band.groupBy("band", "hash").agg(F.min("node").alias("first"), F.count("*").alias("n"))
               .where("n > 1").drop("n"))
    ties = in_band.join(buckets, ["band", "hash"]).select(F.col("node").alias("a"), F.col("first").alias("b"))
    clusters = connected(ties)

    member = clusters.join(signed.select("node", "copies", "n_grams"), "node")
    # A frequent root is met by counting first and by leaving the join to split its rows.
    weight = member.groupBy("root").agg(F.greatest(
        F.sum("n_grams") / part_ngrams, F.count("*") / part_texts).alias("weight"))
    member = (member.join(weight, "root")
              .withColumn("parts", F.col("weight").cast("int") + 1)
              .withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")))
    texts = bodies.groupBy("node").agg(F.first("body").alias("body"))
    placed = (texts.join(member, "node")
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
              .select("root", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"),
                      "part", "node", "body", "copies"))
    found = saved(placed.groupBy("root", "low", "high")
                  .applyInArrow(_verify(threshold, ngram), "node string, peer string, links long, texts long"))
    classes = connected(found.select(F.col("node").alias("a"), F.col("peer").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"), F.sum("texts").alias("texts"))

    first = bodies.groupBy("node").agg(F.min("doc_id").alias("first_id"))
    known = (signed.select("node", "copies").join(first, "node").join(classes, "node", "left")
             .join(links, "node", "left")
             .withColumn("root", F.coalesce("root", "node")))
    least = known.groupBy("root").agg(F.min("first_id").alias("class_id"))
    return known.join(least, "root").select(
        "node", "root", "first_id", "class_id", "copies", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
        F.coalesce("texts", F.lit(0)).alias("linked_texts"))


def near_duplicate_classes(docs: DataFrame, threshold: float = THRESHOLD, ngram: int = NGRAM) -> DataFrame:
    """The class and the number of links of every row of ``docs``.

    Rows without words are a class of their own with no links.  Repeated rows are copies of each other.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.md5(text_bytes()).alias("node"))
    linked = link_texts(docs, threshold, ngram)
    return (rows.join(linked, "node", "left")
            .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"),
                    F.coalesce("links", F.lit(0)).alias("n_links"),
                    F.coalesce("linked_texts", F.lit(0)).alias("n_linked_texts")))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without near duplicates: one row of each class stays, that of the least doc_id.

    Rows without words are no duplicates and all stay.  Columns are those of ``docs``.
    """
    words = F.translate(F.coalesce("text", F.lit("")), WHITE, "") != ""
    best = (link_texts(docs).groupBy("root").agg(F.min(F.struct("first_id", "node")).alias("best"))
            .select(F.col("best.node").alias("_node"), F.col("best.first_id").alias("_first")))
    keyed = docs.where(words).withColumn("_node", F.md5(text_bytes()))
    # The id is part of the key, which spreads the copies of a frequent text.
    same = (keyed["_node"] == best["_node"]) & keyed["doc_id"].eqNullSafe(best["_first"])
    kept = keyed.join(best, same, "left_semi").dropDuplicates(["_node", "doc_id"]).drop("_node")
    return kept.union(docs.where(~words))


def join_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class and links of every document."""
    return near_duplicate_classes(read_table(spark, folder, "documents"))
