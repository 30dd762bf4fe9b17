"""Removal of byte strings that occur more than once, by distributed prefix doubling.

The suffixes that are ranked start at anchors: positions whose following bytes
hash lowest in some stretch of 96. Equal strings have equal anchors in their
middle. An anchor's first rank stands for the 96 bytes from it on. Spark then
pairs each anchor's rank with the rank 1, 2, ... anchors further on, drops the
pairs that occur once and ranks the rest anew, so that each step doubles the
number of anchors in the repeated prefix, until that is about as long as the
threshold allows. Only 400-byte strings whose anchors still repeat are compared
exactly, and what they cover is removed.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from order_mart.llm.common import chunk_count, documents, text_bytes, written
from order_mart.llm.rolling import (
    REQUESTS,
    PrimeHash,
    RangeHash,
    answer_repeated,
    bucket_count,
    by_chunk,
    in_order,
    members,
    repeated_keys,
    requests,
)

THRESHOLD = 400
# Anchors are minima over STRETCH hashes of GRAM bytes each. Any THRESHOLD bytes then hold
# at least two anchors that do not depend on what surrounds them, with the STRETCH bytes that follow.
STRETCH, GRAM = 96, 16
# Doublings: four anchors are about all that lie surely within the threshold.
DOUBLINGS = 2
SPAN = 1 << DOUBLINGS

RANKS = "place long, rank long, next long"
CLEANED = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"


def _extreme(x: np.ndarray, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over every STRETCH consecutive values."""
    size = 1
    while 2 * size <= STRETCH:
        x = pick(x[:-size], x[size:])
        size *= 2
    rest = STRETCH - size
    return pick(x[:-rest], x[rest:]) if rest else x


class _Document:
    """A document's anchors and their first ranks; what else its bytes give is worked out when needed."""

    def __init__(self, hashes: RangeHash, exact: PrimeHash, text: bytes):
        self.exact, self.text = exact, text
        self.anchors, self.ranks = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        if len(text) < THRESHOLD:
            return
        sums = hashes.sums(np.frombuffer(text, np.uint8))
        grams = (hashes.windows(sums, GRAM) >> np.uint64(32)).astype(np.uint32)
        lowest = np.pad(_extreme(grams, np.minimum), STRETCH - 1)
        self.anchors = np.flatnonzero(_extreme(lowest, np.maximum) == grams)
        self.ranks = hashes.between(sums, self.anchors, np.minimum(self.anchors + STRETCH, len(text)))

    def candidates(self, levels: np.ndarray) -> np.ndarray:
        """Starts of the THRESHOLD-byte strings whose anchors repeat as far as ``levels`` tells."""
        n = len(self.text) - THRESHOLD + 1
        before = np.zeros(len(self.text) + 1, np.int32)  # anchors before each position
        before[self.anchors + 1] = 1
        before = np.cumsum(before, dtype=np.int32)
        first = before[STRETCH - 1 :][:n]
        anchors = before[THRESHOLD - GRAM - STRETCH + 2 :][:n] - first
        needed = np.array([0, 0, *(min(DOUBLINGS, k.bit_length() - 1) for k in range(2, THRESHOLD))], np.int8)
        return np.flatnonzero(levels[first] >= needed[anchors]).astype(np.int32)

    def strings(self, starts: np.ndarray) -> np.ndarray:
        """Hashes of the THRESHOLD-byte strings at ``starts``."""
        if not len(starts):
            return np.zeros(0, np.uint64)
        return self.exact.between(self.exact.sums(np.frombuffer(self.text, np.uint8)), starts, starts + THRESHOLD)


def _documents(table: pa.Table) -> tuple[list[int], list[bytes], list[_Document]]:
    ids, texts = in_order(table)
    hashes, exact = RangeHash(), PrimeHash()
    return ids, texts, [_Document(hashes, exact, t) for t in texts]


def _ask_ranks(buckets: int):
    def run(table: pa.Table) -> pa.Table:
        _, _, docs = _documents(table)
        return requests(table.column("chunk")[0].as_py(), np.concatenate([d.ranks for d in docs]), buckets)

    return run


def _answers(table: pa.Table) -> dict[int, bytes]:
    pairs = zip(table.column("bucket").to_pylist(), table.column("bits").to_pylist())
    return {b: bits for b, bits in pairs if bits is not None}


def _places(chunk: int, docs: list[_Document]) -> np.ndarray:
    """The place of each document's first anchor; documents are SPAN places apart."""
    return (chunk << 32) + np.cumsum([0, *(len(d.ranks) + SPAN for d in docs[:-1])])


def _first_ranks(buckets: int):
    """Anchors whose first rank is repeated, with the rank of the next anchor if that is too."""

    def run(table: pa.Table, answers: pa.Table) -> pa.Table:
        out = [np.zeros((3, 0), np.int64)]
        if table.num_rows:
            _, _, docs = _documents(table)
            repeated = repeated_keys(np.concatenate([d.ranks for d in docs]), buckets, _answers(answers))
            places = _places(table.column("chunk")[0].as_py(), docs)
            for place, doc, known in zip(places, docs, members([d.ranks for d in docs], repeated)):
                if not known.any():
                    continue
                found = np.flatnonzero(known)
                follower = np.where(np.r_[known[1:], False], np.r_[doc.ranks[1:], doc.ranks[:1]], np.uint64(0))
                out.append(np.stack([place + found, *(r[found].view(np.int64) for r in (doc.ranks, follower))]))
        place, rank, follower = np.concatenate(out, axis=1)
        return pa.table({"place": place, "rank": rank, "next": pa.array(follower, mask=follower == 0)})

    return run


def paired(ranks: DataFrame, offset: int) -> DataFrame:
    """Each anchor's rank (place, rank) with the rank ``offset`` anchors on."""
    further = ranks.select((F.col("place") - offset).alias("place"), F.col("rank").alias("next"))
    return ranks.join(further, "place")


def reranked(pairs: DataFrame) -> DataFrame:
    """A new rank for every pair of ranks that occurs more than once; the others are dropped."""
    repeated = pairs.groupBy("rank", "next").count().where("count > 1").select("rank", "next")
    return pairs.join(repeated, ["rank", "next"]).select("place", F.xxhash64("rank", "next").alias("rank"))


def _levels(facts: pa.Table, chunk: int, docs: list[_Document]) -> list[np.ndarray | None]:
    """Per document and anchor the doublings through which it stayed repeated, -1 for unique ones."""
    facts = facts.filter(pc.is_valid(facts.column("place")))
    starts = _places(chunk, docs)
    levels = np.full(int(starts[-1] - starts[0]) + len(docs[-1].ranks) + SPAN, -1, np.int8)
    np.maximum.at(levels, facts.column("place").to_numpy() - starts[0], facts.column("level").to_numpy().astype(np.int8))
    out = []
    for start, doc in zip(starts - starts[0], docs):
        # One more than there are anchors: a string may begin after the last one.
        own = levels[start : start + len(doc.ranks) + 1]
        out.append(own if own.max() >= 0 else None)
    return out


def _candidates(table: pa.Table, facts: pa.Table) -> Iterator[tuple[int, bytes, np.ndarray, np.ndarray]]:
    """Per document its id, its text, and the starts and hashes of the strings to compare."""
    ids, texts, docs = _documents(table)
    for doc_id, text, doc, levels in zip(ids, texts, docs, _levels(facts, table.column("chunk")[0].as_py(), docs)):
        starts = doc.candidates(levels) if levels is not None else np.zeros(0, np.int32)
        yield doc_id, text, starts, doc.strings(starts)


def _ask_strings(buckets: int):
    def run(table: pa.Table, facts: pa.Table) -> pa.Table:
        if not table.num_rows:
            return requests(0, np.zeros(0, np.uint64), buckets)
        keys = np.concatenate([keys for *_, keys in _candidates(table, facts)])
        return requests(table.column("chunk")[0].as_py(), keys, buckets)

    return run


def _remove(buckets: int):
    def run(table: pa.Table, facts: pa.Table) -> pa.Table:
        out = []
        if table.num_rows:
            ids, texts, starts, keys = zip(*_candidates(table, facts))
            repeated = repeated_keys(np.concatenate(keys), buckets, _answers(facts))
            for doc_id, text, start, known in zip(ids, texts, starts, members(keys, repeated)):
                start = start[known]
                removed = spans = 0
                kept = text
                if len(start):
                    change = np.zeros(len(text) + 1, np.int32)
                    change[start] += 1
                    change[start + THRESHOLD] -= 1
                    keep = np.cumsum(change[:-1]) == 0
                    removed = int(len(text) - keep.sum())
                    spans = int((~keep & np.r_[True, keep[:-1]]).sum())
                    kept = np.frombuffer(text, np.uint8)[keep].tobytes()
                out.append((doc_id, len(text), removed, spans, kept))
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
        names = [c.split()[0] for c in CLEANED.split(", ")]
        return pa.table([pa.array(c, k) for c, k in zip(zip(*out) if out else [[]] * 5, kinds)], names=names)

    return run


def remove_repeated_bytes(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) without any byte of a THRESHOLD-byte string that occurs more than once.

    All occurrences go, the first one too, also within one document. Returns
    doc_id, n_bytes, n_removed, n_spans (maximal removed runs) and ``kept``,
    the remaining bytes. Missing texts are empty, rows without an id are left
    out, and repeated rows are repeats of one another. Strings are compared by
    64-bit hashes.
    """
    total = text_bytes(docs)
    buckets = bucket_count(total)
    grouped = by_chunk(docs, chunk_count(total)).groupBy("chunk")
    first = answer_repeated(grouped.applyInArrow(_ask_ranks(buckets), REQUESTS))
    pairs = written(grouped.cogroup(first.groupBy("chunk")).applyInArrow(_first_ranks(buckets), RANKS), "ranks")
    known = [pairs.select("place", F.lit(0).alias("level"))]
    pairs = pairs.where("next IS NOT NULL")
    for step in range(1, DOUBLINGS + 1):
        ranks = written(reranked(pairs), "ranks")
        known.append(ranks.select("place", F.lit(step).alias("level")))
        pairs = paired(ranks, 1 << step)
    chunk = F.shiftright("place", 32).cast("int").alias("chunk")
    facts = functools.reduce(DataFrame.unionByName, known).select(
        chunk, "place", "level", F.lit(None).cast("int").alias("bucket"), F.lit(None).cast("binary").alias("bits")
    )
    strings = answer_repeated(grouped.cogroup(facts.groupBy("chunk")).applyInArrow(_ask_strings(buckets), REQUESTS))
    told = facts.unionByName(
        strings.select("chunk", F.lit(None).cast("long").alias("place"), F.lit(None).cast("int").alias("level"), "bucket", "bits")
    )
    return grouped.cogroup(told.groupBy("chunk")).applyInArrow(_remove(buckets), CLEANED)


def deduplicated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes removed from every document because their surroundings occur elsewhere."""
    cleaned = remove_repeated_bytes(documents(spark, folder))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
