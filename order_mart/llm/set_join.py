"""Pairs of similar sets by an exact join on their rarest members.

All sets list their members in one order, rare ones first. Two sets that are
similar enough share a member near the start of both lists, with enough of
either list behind it to reach the overlap they need. Sets that have only
common members in common, like texts built on one template, do not meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from order_mart.llm.common import written

# Classes into which members fall by their hash, and those of one part. The occurrences of a
# class in all sets put its members in order; how fine the classes are sets the speed, not the result.
CLASSES = 1 << 20
PART_CLASSES = 1 << 12
# Sets with one member that meet in one place; more of them are dealt into blocks, and each two blocks meet.
BLOCK_SETS = 1000
SKETCH_BITS = 1024

POSTINGS = "member long, doc_id long, size long, rest long, component_id long"


def _classes(members: np.ndarray) -> np.ndarray:
    return (members % np.uint64(CLASSES)).astype(np.int64)


def _frequencies(sets: DataFrame) -> np.ndarray:
    """For each class of members how often they occur in all sets, as a rounded logarithm."""
    kind = "part long, counts binary"

    def rows(counts: dict[int, np.ndarray]) -> pa.RecordBatch:
        # Equal bytes of all counts together: most are zero and compress well in the shuffle.
        raw = [c.view(np.uint8).reshape(-1, 8).T.tobytes() for c in counts.values()]
        return pa.RecordBatch.from_arrays([pa.array(counts, pa.int64()), pa.array(raw, pa.binary())], names=["part", "counts"])

    def values(raw: bytes) -> np.ndarray:
        return np.frombuffer(raw, np.uint8).reshape(8, -1).T.copy().view(np.int64).ravel()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(CLASSES, np.int64)
        for batch in batches:
            counts += np.bincount(_classes(np.frombuffer(b"".join(batch.column(0).to_pylist()), np.uint64)), minlength=CLASSES)
        if counts.any():
            yield rows(dict(enumerate(counts.reshape(-1, PART_CLASSES))))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, raw in zip(*(c.to_pylist() for c in batch.columns)):
                sums[part] = sums.get(part, 0) + values(raw)
        yield rows(sums)

    summed = sets.select("shingles").mapInArrow(count, kind).repartition("part").mapInArrow(add, kind)
    common = np.zeros((CLASSES // PART_CLASSES, PART_CLASSES), np.uint8)
    for row in summed.toLocalIterator():
        common[row.part] = np.rint(4 * np.log2(1 + values(row.counts)))
    return common.ravel()


def _postings(sets: DataFrame, percent: int) -> DataFrame:
    """For each set the members of which one must be shared, with the length of its list from there on."""
    common = sets.sparkSession.sparkContext.broadcast(_frequencies(sets))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [np.zeros((5, 0), np.int64)]
            for doc_id, raw, component in zip(*(c.to_pylist() for c in batch.columns)):
                own = np.frombuffer(raw, np.uint64)
                rest = np.arange(len(own), 0, -1)
                first = own[np.lexsort((own, common.value[_classes(own)]))][100 * rest >= percent * len(own)].view(np.int64)
                n = len(first)
                rows.append(np.stack([first, np.full(n, doc_id), np.full(n, len(own)), rest[:n], np.full(n, component)]))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in np.concatenate(rows, axis=1)], names=[c.split()[0] for c in POSTINGS.split(", ")])

    return sets.select("doc_id", "shingles", "component_id").mapInArrow(run, POSTINGS)


def _meetings(rows: np.ndarray, percent: int) -> np.ndarray:
    """Pairs among rows (member, block, other block, own block, doc_id, size, rest, component) sorted by the first three."""
    found = [np.zeros((2, 0), np.int64)]
    group = np.cumsum(np.r_[False, (rows[:3, 1:] != rows[:3, :-1]).any(axis=0)]) if rows.shape[1] else rows[0]
    _, block, other, own, doc_id, size, rest, component = rows
    i, lag = np.arange(len(group)), 1
    while len(i := i[i + lag < len(group)]) and len(i := i[group[i] == group[i + lag]]):
        j = i + lag
        near = (100 + percent) * np.minimum(rest[i], rest[j]) >= percent * (size[i] + size[j])
        near &= (component[i] != component[j]) & ((block[i] == other[i]) | (own[i] != own[j]))
        a, b = doc_id[i[near]], doc_id[j[near]]
        found.append(np.stack([np.minimum(a, b), np.maximum(a, b)]))
        lag += 1
    return np.unique(np.concatenate(found, axis=1), axis=1)


def sketches(sets: DataFrame) -> DataFrame:
    """For each set its size, and for each of SKETCH_BITS classes of members whether it holds an odd number of them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [np.frombuffer(raw, np.uint64) for raw in batch.column(1).to_pylist()]
            odd = [np.bincount((x % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS) & 1 for x in own]
            columns = [batch.column(0), pa.array([len(x) for x in own], pa.int64()), pa.array([np.packbits(x).tobytes() for x in odd], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "size", "sketch"])

    return sets.select("doc_id", "shingles").mapInArrow(run, "doc_id long, size long, sketch binary")


def not_too_different(pairs: DataFrame, sketched: DataFrame, percent: int) -> DataFrame:
    """``pairs`` (a, b) without those whose sketches, as from :func:`sketches`, prove that too many members are in one set only.

    Each class in which two sketches differ holds at least one such member.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint64).reshape(-1, SKETCH_BITS // 64) for c in (3, 4))
            differ = np.bitwise_count(x ^ y).sum(axis=1, dtype=np.int64)
            near = (100 + percent) * differ <= (100 - percent) * batch.column(2).to_numpy()
            yield batch.select(["a", "b"]).filter(pa.array(near))

    first = sketched.select(F.col("doc_id").alias("a"), F.col("size").alias("m"), F.col("sketch").alias("x"))
    second = sketched.select(F.col("doc_id").alias("b"), F.col("size").alias("n"), F.col("sketch").alias("y"))
    both = pairs.join(second, "b").join(first, "a")
    return both.select("a", "b", (F.col("m") + F.col("n")).alias("sizes"), "x", "y").mapInArrow(run, "a long, b long")


def possible_pairs(sets: DataFrame, percent: int) -> DataFrame:
    """Every pair (a < b) of different components that may have 100 * intersection >= percent * union.

    ``sets``: doc_id, shingles (sorted distinct 64-bit members), component_id.
    No pair that reaches ``percent`` is left out.
    """
    postings = written(_postings(sets, percent), "postings")
    # The smaller set of a pair shares a member with this much of its list behind it.
    leads = F.max(F.expr(f"{100 + percent} * rest >= {2 * percent} * size"))
    apart = F.min("component_id") != F.max("component_id")
    crowds = postings.groupBy("member").agg(F.count("*").alias("crowd"), (leads & apart).alias("meets")).where(f"crowd > {BLOCK_SETS}")
    blocks = F.coalesce(F.ceil(F.col("crowd") / BLOCK_SETS), F.lit(1))
    dealt = (
        postings.join(F.broadcast(crowds), "member", "left")
        .where("meets IS NULL OR meets")
        .withColumn("own", F.pmod(F.xxhash64("doc_id"), blocks))
        .withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
    )
    keys = ["member", "block", "other"]
    placed = dealt.select(
        "member", F.least("own", "with").alias("block"), F.greatest("own", "with").alias("other"), "own", "doc_id", "size", "rest", "component_id"
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def made(rows):
            return pa.RecordBatch.from_arrays([pa.array(c) for c in _meetings(rows, percent)], names=["a", "b"])

        held = np.zeros((8, 0), np.int64)
        for batch in batches:
            held = np.concatenate([held, np.stack([c.to_numpy() for c in batch.columns])], axis=1)
            # The last group may go on in the next batch.
            ends = np.flatnonzero((held[:3, 1:] != held[:3, :-1]).any(axis=0))
            if len(ends):
                yield made(held[:, : ends[-1] + 1])
                held = held[:, ends[-1] + 1 :]
        yield made(held)

    return placed.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, "a long, b long").distinct()
