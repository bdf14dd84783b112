"""Groups near-duplicate documents by DartMinHash signatures.

A document is a weighted set of shingles, five words each. Every shingle owns a region as
high as its weight, and hashed darts fall on the regions over time, the same ones for equal
shingles of any document. Each dart belongs to one coordinate of the signature, which keeps its
earliest. Two documents agree at a coordinate with the probability of their
weighted Jaccard similarity, and only about as many darts as coordinates
are thrown per document, however long it is.

Signatures are cut into bands; documents that agree on a band are candidates. Within a
band's bucket, each document is first compared with two hubs: the one that meets most
documents over all buckets, as an original does among its edited copies, and the one with
the smallest id. Where that leaves a bucket in several classes, the similar pairs among its
other documents are found by their rarest shingles, those like a hub included. A comparison
is exact, on the sets of shingles. Exact copies are merged before, so a text that occurs a
million times costs one signature row, and the similar pairs are joined into classes in
passes over tables.

Words are runs of letters and digits in lower case. Every row is a document of its own, also
where ids repeat: rows that share an id and a text are copies, rows that share an id alone have nothing in
common. Results for odd rows: texts without words (NULL, empty) are copies of each other; a text of one to four
words has one shingle; a document without id has a NULL class; an input column named like the output
column is replaced; an empty table gives an empty table.
"""

from __future__ import annotations


import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleaner.llm.caching import Cached
from gleaner.llm.components import connected_components
from gleaner.session import stage
from gleaner.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: With 20 bands of 5, a pair of similarity 0.8 shares a band with a probability of 0.9996.
BANDS, BAND_ROWS = 20, 5

# Turns all ASCII characters other than letters and digits into spaces.
_WORD_BYTES = bytes(b if chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))
_ODD = np.uint64(0x9E3779B97F4A7C15)
_HALF, _LOW = np.uint64(32), np.uint64(0xFFFFFFFF)
_MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit numbers over their whole range."""
    x = (x ^ (x >> np.uint64(30))) * _MIX[0]
    x = (x ^ (x >> np.uint64(27))) * _MIX[1]
    return x ^ (x >> np.uint64(31))


def combined(parts: list[np.ndarray]) -> np.ndarray:
    """One hash for each place from several lists of hashes."""
    total = np.zeros(len(parts[0]), np.uint64)
    for part in parts:
        total = total * _ODD + part
    return mixed(total)


@Cached
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2 ** 64."""
    inverse = np.uint64(pow(int(_ODD), -1, 1 << 64))
    return tuple(np.cumprod(np.concatenate([[np.uint64(1)], np.full(size, base)])) for base in (_ODD, inverse))


def word_hashes(text: str, piece: int = 1 << 20) -> np.ndarray:
    """A 64-bit hash of each word in order.

    A word's hash is the polynomial of its bytes, the difference of two sums over the text.
    Long texts are cut into pieces between words, which bounds the memory."""
    data, at, found = text.lower().encode().translate(_WORD_BYTES), 0, []
    while at < len(data):
        end = data.find(b" ", at + piece)
        raw = np.frombuffer(data[at:end if end >= 0 else None], np.uint8)
        at += len(raw) + 1
        powers, inverse = _powers(1 << max(12, len(raw).bit_length()))
        edges = np.flatnonzero(np.diff(raw != 32, prepend=False, append=False))
        sums = np.concatenate([[np.uint64(0)], np.cumsum(raw * powers[:len(raw)])])
        found.append(mixed((sums[edges[1::2]] - sums[edges[::2]]) * inverse[edges[::2]]))
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def shingles(hashes: np.ndarray, n: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """The distinct runs of ``n`` words, given the words' hashes, and how often each occurs."""
    n = min(n, len(hashes))
    if not n:
        return hashes, hashes
    return np.unique(combined([hashes[k:len(hashes) - n + 1 + k] for k in range(n)]), return_counts=True)


def dart_signature(elements: np.ndarray, weights: np.ndarray, size: int) -> np.ndarray:
    """The earliest dart of each of ``size`` coordinates, for a set of hashed
    elements with positive weights.

    An element's region is made of layers, each twice as high as the one before. On a
    layer, darts fall at random times, as many per time as it is high; those above the
    element's weight miss. Time runs until every coordinate has a dart."""
    layers = np.ceil(np.log2(weights + 1.0)).astype(int)
    owner = np.repeat(np.arange(len(elements)), layers)
    layer = np.arange(len(owner)) - np.repeat(np.cumsum(layers) - layers, layers)
    height = 2.0 ** layer
    # The part of the layer that the element fills.
    filled = (weights[owner] + 1) / height - 1
    key = mixed(elements[owner] + layer.astype(np.uint64) * _ODD)
    until = size * (np.log(size) + 3) / weights.sum()
    while True:
        active, time, thrown, darts, times = np.arange(len(owner)), np.zeros((len(owner), 1)), 0, [], []
        while len(active):
            expected = until * height[active].max()
            numbers = np.arange(thrown + 1, thrown + 2 + int(expected + expected ** 0.5), dtype=np.uint64)
            dart = mixed(key[active, None] + numbers * _ODD)
            # The upper half of a dart's hash gives its time after the one before, the lower its coordinate.
            gaps = -np.log(((dart >> _HALF) + np.uint64(1)) * 2.0 ** -32) / height[active, None]
            when = time[active] + np.cumsum(gaps, axis=1)
            hit = when <= until
            if (filled[active] < 1).any():
                hit &= (mixed(dart) >> _HALF) * 2.0 ** -32 < filled[active, None]
            darts.append(dart[hit])
            times.append(when[hit])
            time[active] = when[:, -1:]
            active = active[when[:, -1] <= until]
            thrown += len(numbers)
        dart, when = np.concatenate(darts), np.concatenate(times)
        latest_first = dart[np.argsort(-when)]
        signature = np.zeros(size, np.uint64)
        signature[((latest_first & _LOW) * np.uint64(size)) >> _HALF] = latest_first
        if signature.all():
            return signature
        until *= 2


def band_keys(signature: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One hash per band of ``rows`` coordinates."""
    table = signature[:bands * rows].reshape(bands, rows)
    return combined([np.arange(bands, dtype=np.uint64), *table.T]).view(np.int64)


SIGNATURE = "struct<copy:binary,bands:array<bigint>,shingles:binary>"


def signed(docs: DataFrame, id_: str, text: str, bands: int, rows: int, n_words: int, by_count: bool) -> DataFrame:
    """Per document: ``own`` (its id), ``copy`` (equal for equal word lists), ``bands``, and
    ``shingles``, sorted 32-bit hashes."""
    @F.arrow_udf(SIGNATURE)
    def sign(texts: pa.Array) -> pa.Array:
        copies, keys, sets = [], [], []
        for value in texts:
            words = word_hashes(value.as_py() or "")
            copies.append(xxhash.xxh3_128_digest(words.tobytes()))
            found, counts = shingles(words, n_words)
            weights = counts.astype(float) if by_count else np.ones(len(found))
            keys.append(band_keys(dart_signature(found, weights, bands * rows), bands, rows) if len(words) else [])
            sets.append((found >> _HALF).astype(np.uint32).tobytes())
        return pa.StructArray.from_arrays(
            [pa.array(copies, pa.binary()), pa.array(keys, pa.list_(pa.int64())), pa.array(sets, pa.binary())],
            ["copy", "bands", "shingles"])

    return docs.select(F.col(id_).alias("own"), sign(F.col(text)).alias("s")).select("own", "s.*")


def similar_pairs(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs (``a``, ``b``) whose shingle sets reach the Jaccard ``similarity``."""
    @F.arrow_udf("boolean")
    def alike(left: pa.Array, right: pa.Array) -> pa.Array:
        out = []
        for x, y in zip(left, right, strict=True):
            a, b = np.frombuffer(x.as_py(), np.uint32), np.frombuffer(y.as_py(), np.uint32)
            possible = min(len(a), len(b)) >= similarity * max(len(a), len(b))
            common = len(np.intersect1d(a, b, assume_unique=True)) if possible else 0
            out.append(possible and common >= similarity * (len(a) + len(b) - common))
        return pa.array(out, pa.bool_())

    return (pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("_a")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("_b")), "b")
            .where(alike("_a", "_b")).select("a", "b"))


def possible_pairs(docs: DataFrame, similarity: float) -> DataFrame:
    """All pairs (``a``, ``b``) of documents (``id``, ``class``, ``shingles``) of different
    classes that can reach the Jaccard ``similarity``, and few others.

    Each set is put in order, rarest shingle first. Two similar sets share one so early in
    both that enough shingles follow it; so only the first ones of each set are joined, and
    what all documents have in common stays out."""
    @F.arrow_udf("array<int>")
    def members(sets: pa.Array) -> pa.Array:
        found = [np.frombuffer(s.as_py(), np.int32) for s in sets]
        ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int32), *found])))

    all_ = docs.select("id", "class", (F.length("shingles") / 4).cast("int").alias("size"),
                       F.explode(members("shingles")).alias("shingle"))
    # A shingle of one document only takes up a place at the front.
    counts = all_.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1")
    ordered = (all_.join(counts, "shingle").groupBy("id", "class", "size")
               .agg(F.array_sort(F.collect_list(F.struct("n", "shingle"))).alias("known")))
    early = stage(ordered.select("id", "class", "size", F.posexplode("known").alias("at", "s"),
                                 (F.col("size") - F.size("known")).alias("before"))
                  .select("id", "class", "size", F.col("s.shingle").alias("shingle"),
                          (F.col("size") - F.col("before") - F.col("at")).alias("left"))
                  .where(F.col("left") >= similarity * F.col("size") - 1e-6), "rare-shingles")
    several = early.groupBy("shingle").agg(F.min("class").alias("l"), F.max("class").alias("h")).where("l < h")
    early = early.join(several.select("shingle"), "shingle", "left_semi")
    # Of the documents that share a shingle, the larger set is x.
    share = similarity / (1 + similarity)
    x, y = early.alias("x"), early.where(F.col("left") >= 2 * share * F.col("size") - 1e-6).alias("y")
    enough = F.least("x.left", "y.left") >= share * (F.col("x.size") + F.col("y.size")) - 1e-6
    return (x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.class") != F.col("y.class"))
                   & (F.col("x.size") >= F.col("y.size")) & enough)
            .select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct())


def similar_classes(signatures: DataFrame, similarity: float) -> DataFrame:
    """``node`` and ``component``, the smallest id it is connected to, of all documents
    with a similar one."""
    rows = signatures.select("id", F.explode("bands").alias("bucket"))
    counts = rows.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    rows = stage(rows.join(counts, "bucket"), "buckets")
    inside = stage(signatures.join(rows.select("id").distinct(), "id", "left_semi").select("id", "shingles"), "candidates")
    # The centre of a bucket is the document that meets most others over all buckets.
    meets = rows.groupBy("id").agg((F.sum("n") * (1 << 20) + F.pmod(F.xxhash64("id"), F.lit(1 << 20))).alias("m"))
    rows = rows.join(meets, "id")
    hubs = rows.groupBy("bucket").agg(F.max_by("id", "m").alias("centre"), F.min("id").alias("first"))
    compared = stage(rows.join(hubs, "bucket"), "compared")
    pairs = (compared.select(F.col("id"), F.explode(F.array_distinct(F.array("centre", "first"))).alias("hub"))
             .where("id != hub").select(F.least("id", "hub").alias("a"), F.greatest("id", "hub").alias("b")).distinct())
    links = stage(similar_pairs(pairs, inside, similarity), "links")
    classes = connected_components(links)
    # The others of a bucket, like a hub or not, can still be like each other, unless all are connected by now.
    rest = (compared.where("id != centre and id != first").join(classes, F.col("id") == F.col("node"), "left")
            .select("id", "bucket", F.coalesce("component", "id").alias("class")))
    open_ = rest.groupBy("bucket").agg(F.min("class").alias("l"), F.max("class").alias("h")).where("l < h")
    left = stage(rest.join(open_, "bucket", "left_semi").select("id", "class").distinct().join(inside, "id"), "rest")
    if left.isEmpty():
        return classes
    found = stage(similar_pairs(possible_pairs(left, similarity), inside, similarity), "links")
    return classes if found.isEmpty() else connected_components(links.unionByName(found))


def group_near_duplicates(docs: DataFrame, id_: str = "doc_id", text: str = "text", output: str = "class_id",
                          similarity: float = SIMILARITY, bands: int = BANDS, band_rows: int = BAND_ROWS,
                          shingle_words: int = SHINGLE_WORDS, by_count: bool = False) -> DataFrame:
    """One row per document: its id, of any type that can be sorted, and ``output``, the smallest id of its class.

    Documents are in one class if a chain of similar ones connects them. With
    ``by_count``, candidates are sought by how often each shingle occurs, else by whether it does."""
    signed_rows = signed(docs, id_, text, bands, band_rows, shingle_words, by_count)
    signatures = stage(signed_rows.withColumn("id", F.monotonically_increasing_id()), "signatures")
    copies = signatures.groupBy("copy").agg(F.min("id").alias("first"), F.min("own").alias("own"))
    single = signatures.join(copies.select(F.col("first").alias("id")), "id", "left_semi")
    classes = similar_classes(single, similarity)
    texts = (copies.join(classes, copies["first"] == classes["node"], "left")
             .select("copy", "own", F.coalesce("component", "first").alias("class")))
    names = texts.groupBy("class").agg(F.min("own").alias("name"))
    return (signatures.select("own", "copy").join(texts.join(names, "class").select("copy", "name"), "copy")
            .select(F.col("own").alias(id_), F.when(F.col("own").isNotNull(), F.col("name")).alias(output)))


def query_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-duplicates that each document belongs to."""
    return group_near_duplicates(read_table(spark, folder, "documents").select("doc_id", "text"))
