"""Near-duplicate documents by an LSH forest over MinHash signatures.

Each document's signature is written down in several orders, and each order is
sorted as a whole: documents with a long common prefix stand together.
Candidates are a document and its neighbour, and a document and the first one
that shares its prefix, at a depth that grows where a region is crowded.
Sorting by range spreads a large group over many tasks, and a document has a
fixed number of candidates however large its group is. Candidates are
confirmed on their full shingle sets, and only as long as they are not yet in
one component. Where many documents share a prefix, most of them never met;
an exact join over all documents that met any other finds the similar ones
that are still in different components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from order_mart.llm.common import chunk_count, documents, text_bytes, written
from order_mart.llm.links import components
from order_mart.llm.rolling import PrimeHash, distinct
from order_mart.llm.set_join import not_too_different, possible_pairs, sketches

SIMILAR_PERCENT = 80
HASHES = 64
ORDERS = 16
# Signature values that one order looks at, and the common prefixes that make candidates.
DEPTH = 12
PREFIXES = (4, 6, 9, 12)

_RNG = np.random.Generator(np.random.PCG64(20240229))
_FACTORS = (_RNG.integers(1, 1 << 63, HASHES, dtype=np.uint64) << np.uint64(1)) | np.uint64(1)

SIGNED = "doc_id long, n_shingles long, set_hash binary, signature binary"
# Bits of the map that picks documents for confirmation at most, and of one part of it.
MARK_BITS = 1 << 28
SLICE_BITS = 1 << 16
SORTED_TEXT_BYTES = 48 * 1024 * 1024


class Shingler:
    """Hashes of the distinct runs of ``size`` lower-cased words of a text."""

    def __init__(self, size: int):
        self.size, self.hashes = size, PrimeHash()

    def __call__(self, text: str | None) -> np.ndarray:
        words = (text or "").encode("utf-8", "replace").lower().split()
        if not words:
            return np.zeros(0, np.uint64)
        spaced = np.frombuffer(b" ".join([b"", *words, b""]), np.uint8)
        edges = np.flatnonzero(spaced == 32)
        size = min(self.size, len(words))
        return distinct(self.hashes.between(self.hashes.sums(spaced[1:]), edges[:-size], edges[size:]))


def signature(shingles: np.ndarray) -> np.ndarray:
    """Per hash function the smallest value over a set, as 32-bit integers."""
    least = np.full(HASHES, ~np.uint64(0))
    for i in range(0, len(shingles), 4096):
        least = np.minimum(least, (shingles[i : i + 4096, None] * _FACTORS).min(axis=0))
    return (least >> np.uint64(32)).astype(">u4")


def signed(docs: DataFrame, words: int) -> DataFrame:
    """One row per document: set size, a hash of the whole set, and the signature (NULL for an empty set)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingle = Shingler(words)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found = shingle(text)
                whole = np.array([found.sum(), np.bitwise_xor.reduce(found * (found >> np.uint64(7) | np.uint64(1)))])
                full = len(found) > 0
                rows.append((doc_id, len(found), whole.tobytes() if full else None, signature(found).tobytes() if full else None))
            kinds = (pa.int64(), pa.int64(), pa.binary(), pa.binary())
            names = [c.split()[0] for c in SIGNED.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    return docs.where(F.col("doc_id").isNotNull()).select("doc_id", "text").mapInArrow(run, SIGNED)


def _orders(signs: DataFrame) -> DataFrame:
    """Each signature in every order: ``path`` is the order's number and then its first DEPTH values."""
    step = 4 * HASHES // ORDERS
    paths = [
        F.concat(F.unhex(F.lit(f"{k:08X}")), F.substring(F.concat("signature", "signature"), k * step + 1, 4 * DEPTH))
        for k in range(ORDERS)
    ]
    return signs.select("doc_id", F.explode(F.array(*paths)).alias("path"))


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Candidates within a sorted partition; its first and last rows come too, with a path and without a partner."""
    part, last_id, last_path = TaskContext.get().partitionId(), None, None
    heads: dict[int, int] = {}

    def made(a, b, path, place):
        columns = (pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(path, pa.binary()), pa.array(place, pa.int64()))
        return pa.RecordBatch.from_arrays(list(columns), names=["a", "b", "path", "place"])

    for batch in batches:
        if not batch.num_rows:
            continue
        ids, raw = batch.column(0).to_numpy(), batch.column(1).to_pylist()
        paths = np.frombuffer(b"".join(raw), ">u4").reshape(len(ids), DEPTH + 1)
        if last_id is None:
            yield made([ids[0]], [None], [raw[0]], [2 * part])
            last_id, last_path = ids[0], np.full(DEPTH + 1, 0xFFFFFFFF)  # no order has this number
        before = np.vstack([last_path, paths[:-1]])
        common = np.cumprod(paths == before, axis=1).sum(axis=1) - 1
        pairs = [np.stack([np.r_[last_id, ids[:-1]], ids])[:, common >= PREFIXES[0]]]
        for depth in PREFIXES:
            start = np.where(common < depth, np.arange(1, len(ids) + 1), 0)
            head = np.r_[heads.get(depth, ids[0]), ids][np.maximum.accumulate(start)]
            heads[depth] = int(head[-1])
            pairs.append(np.stack([head, ids])[:, common >= depth])
        a, b = np.concatenate(pairs, axis=1)
        low, high = np.minimum(a, b)[a != b], np.maximum(a, b)[a != b]
        if len(low):
            low, high = np.unique(np.stack([low, high]), axis=1)
            yield made(low, high, [None] * len(low), [None] * len(low))
        last_id, last_path, last_raw = ids[-1], paths[-1], raw[-1]
    if last_id is not None:
        yield made([last_id], [None], [last_raw], [2 * part + 1])


def candidates(signs: DataFrame, parts: int) -> DataFrame:
    """Pairs (a < b) of documents that stand together in some order."""
    ordered = _orders(signs).repartitionByRange(parts, "path").sortWithinPartitions("path", "doc_id")
    found = written(ordered.mapInArrow(_neighbours, "a long, b long, path binary, place long"), "neighbours")
    # Neighbours across the edge of two partitions: two rows for each partition.
    edges = found.where("b IS NULL").select(
        "a", "path", F.lead("a").over(Window.orderBy("place")).alias("next"), F.lead("path").over(Window.orderBy("place")).alias("next_path")
    )
    bytes_in_common = 4 * (1 + PREFIXES[0])
    met = edges.where((F.col("a") != F.col("next")) & (F.substring("path", 1, bytes_in_common) == F.substring("next_path", 1, bytes_in_common)))
    across = met.select(F.least("a", "next").alias("a"), F.greatest("a", "next").alias("b"))
    return found.where("b IS NOT NULL").select("a", "b").unionByName(across).distinct()


def _marks(wanted: DataFrame) -> np.ndarray:
    """A bit map of hashed ids, eight bits for each wanted document up to MARK_BITS in all."""
    size = SLICE_BITS
    count = wanted.count()
    while size < min(8 * count, MARK_BITS):
        size *= 2
    bit = F.pmod(F.xxhash64("doc_id"), F.lit(size))
    placed = wanted.select(F.floor(bit / SLICE_BITS).alias("slice"), (bit % SLICE_BITS).alias("bit")).distinct()

    def pack(table: pa.Table) -> pa.Table:
        bits = np.zeros(SLICE_BITS, bool)
        bits[table.column("bit").to_numpy()] = True
        return pa.table({"slice": table.column("slice")[:1], "bits": [np.packbits(bits).tobytes()]})

    marks = np.zeros(size, bool)
    for row in placed.groupBy("slice").applyInArrow(pack, "slice long, bits binary").toLocalIterator():
        marks[row.slice * SLICE_BITS :][:SLICE_BITS] = np.unpackbits(np.frombuffer(row.bits, np.uint8))
    return np.packbits(marks)


def _sets(docs: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """Full shingle sets of the wanted documents (doc_id).

    A bit map of bounded size keeps most other documents from being read into
    sets at all, so that texts never shuffle; the join then decides.
    """
    packed = _marks(wanted)
    marks = docs.sparkSession.sparkContext.broadcast(packed)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingle = Shingler(words)
        for batch in batches:
            bit = batch.column(2).to_numpy()
            own = batch.filter(pa.array((marks.value[bit >> 3] >> (7 - (bit & 7)).astype(np.uint8)) & 1 == 1))
            sets = [shingle(t).tobytes() for t in own.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([own.column(0), pa.array(sets, pa.binary())], names=["doc_id", "shingles"])

    hashed = F.pmod(F.xxhash64("doc_id"), F.lit(8 * len(packed))).alias("bit")
    sets = docs.where(F.col("doc_id").isNotNull()).select("doc_id", "text", hashed)
    return sets.mapInArrow(run, "doc_id long, shingles binary").join(wanted, "doc_id", "left_semi")


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose sets have 100 * intersection >= percent * union."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                both = np.sort(np.concatenate([np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)]))
                shared = int((both[1:] == both[:-1]).sum())
                keep.append(100 * shared >= percent * (len(both) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    first = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("x"))
    second = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("y"))
    return pairs.join(second, "b").join(first, "a").select("a", "b", "x", "y").mapInArrow(run, "a long, b long")


def _ends(pairs: DataFrame) -> DataFrame:
    """Every document (doc_id) that is in a pair."""
    return pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()


def _confirmed_among(pairs: DataFrame, sets: DataFrame, sketched: DataFrame, percent: int) -> DataFrame:
    """:func:`confirmed` for pairs of which many are not similar.

    Short sketches rule out most of these; only the sets of the others are shuffled.
    """
    likely = written(not_too_different(pairs, sketched, percent), "likely_pairs")
    return confirmed(likely, sets.join(_ends(likely), "doc_id", "left_semi"), percent)


def _across(pairs: DataFrame, known: DataFrame) -> DataFrame:
    """Pairs whose ends are in different components, with the components as ``a_in`` and ``b_in``."""
    ends = pairs
    for end in ("b", "a"):
        own = known.select(F.col("id").alias(end), F.col("component_id").alias(f"{end}_in"))
        ends = ends.join(own, end, "left").withColumn(f"{end}_in", F.coalesce(f"{end}_in", end))
    return ends.where("a_in != b_in")


def _stars(known: DataFrame) -> DataFrame:
    """Links (a, b) that connect what is known to be in one component."""
    return known.select(F.col("component_id").alias("a"), F.col("id").alias("b"))


def _equal_sets(full: DataFrame) -> DataFrame:
    """Each document (b) whose set others have too, with the smallest id of these (a), and the set's hash and size.

    The groups are written first: the join then reads both sides as they are,
    and Spark can broadcast the groups or split a large one over many tasks.
    """
    same_set = ["set_hash", "n_shingles"]
    groups = full.groupBy(*same_set).agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("last")).where("a < last")
    return full.join(written(groups.drop("last"), "set_groups"), same_set).select("a", F.col("doc_id").alias("b"), *same_set)


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """Groups of documents whose shingle sets are similar, directly or through others.

    ``docs``: doc_id, text. Returns doc_id, n_shingles, component_id (the
    smallest connected doc_id) and ``kept`` (true for that document). Texts
    without words, and missing ones, are linked with nothing; rows without an
    id are left out; rows that share an id are one document to the links.
    """
    signs = written(signed(docs, words), "signatures")
    full = signs.where("signature IS NOT NULL")
    # Equal sets are one candidate, the smallest id, to which the others are linked at once.
    same = written(_equal_sets(full), "equal_sets")
    copies = same.where("a != b").select(F.col("b").alias("doc_id"), "set_hash", "n_shingles")
    single = full.join(copies, ["doc_id", "set_hash", "n_shingles"], "left_anti")
    pairs = written(candidates(single, chunk_count(text_bytes(docs), SORTED_TEXT_BYTES)), "candidates")
    sets = written(_sets(docs, written(_ends(pairs), "met"), words).dropDuplicates(["doc_id"]), "shingle_sets")
    sketched = written(sketches(sets), "sketches")
    # One partner of each document first; then those that this leaves in different components.
    nearest = pairs.groupBy("b").agg(F.min("a").alias("a")).select("a", "b")
    known = components(_confirmed_among(nearest, sets, sketched, percent))
    rest = pairs.join(nearest.withColumnRenamed("a", "nearest"), "b").where("a != nearest").select("a", "b")
    rest = written(_across(rest, known).select("a", "b"), "unconnected")
    known = components(_stars(known).unionByName(_confirmed_among(rest, sets, sketched, percent)))
    # In a crowd most documents never met: all that are similar and still apart.
    placed = sets.join(known.withColumnRenamed("id", "doc_id"), "doc_id", "left").withColumn("component_id", F.coalesce("component_id", "doc_id"))
    hidden = written(possible_pairs(placed, percent).join(pairs, ["a", "b"], "left_anti"), "hidden_pairs")
    links = _stars(known).unionByName(_confirmed_among(hidden, sets, sketched, percent))
    groups = components(links.unionByName(same.select("a", "b")))
    found = signs.join(groups.withColumnRenamed("id", "doc_id"), "doc_id", "left")
    component = F.coalesce("component_id", "doc_id")
    return found.select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))


def without_near_duplicates(docs: DataFrame, words: int = 5, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """``docs`` with one document of each group; documents without an id stay."""
    dropped = near_duplicates(docs.select("doc_id", "text"), words, percent).where("NOT kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents, on sets of two-word shingles."""
    return near_duplicates(documents(spark, folder), words=2)
