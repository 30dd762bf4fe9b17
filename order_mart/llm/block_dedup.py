"""Removal of passages that an earlier document already has, by fixed-block anchors.

A passage counts from 50 consecutive words on. Every document is cut into
non-overlapping blocks of 25 words, which are indexed; each of its rolling
25-word windows is a probe. Any 50 words contain a whole indexed block, so no
repeat escapes the probes. Where a probe hits, the hit is extended: the
50-word windows around it are compared across documents, and consecutive
repeated windows join to the maximal repeat. A word is removed if one of the
windows over it also starts in a document with a smaller id.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from order_mart.llm.common import chunk_count, documents, text_bytes
from order_mart.llm.rolling import PrimeHash, RangeHash, bucket_count, bucket_slices, by_chunk, distinct, in_order, member, repeated_within

WINDOW = 50
BLOCK = WINDOW // 2

PROBES = "bucket int, chunk int, probes binary, blocks binary, shared binary"
OWNED = "bucket int, chunk int, keys binary, owners binary, shared binary"


class _Words:
    """The words of a document, and the hash of every run of n of them."""

    def __init__(self, text: bytes):
        self.words = text.split()

    def runs(self, n: int, hashes: RangeHash | PrimeHash) -> np.ndarray:
        if len(self.words) < n:
            return np.zeros(0, np.uint64)
        spaced = np.frombuffer(b" ".join([b"", *self.words, b""]), np.uint8)
        edges = np.flatnonzero(spaced == 32)
        return hashes.between(hashes.sums(spaced[1:]), edges[:-n], edges[n:])


def _read(table: pa.Table) -> tuple[list[int], list[_Words]]:
    ids, texts = in_order(table)
    return ids, [_Words(t) for t in texts]


def _first_owner(keys: list[np.ndarray], ids: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys, the smallest id that has each, and whether other ids have it too; ids ascend."""
    every, owner = np.concatenate(keys), np.repeat(np.array(ids, np.int64), [len(k) for k in keys])
    if not len(every):
        return every, owner, np.zeros(0, bool)
    order = np.argsort(every, kind="stable")
    every, owner = every[order], owner[order]
    first = np.flatnonzero(np.r_[True, every[1:] != every[:-1]])
    last = np.r_[first[1:], len(every)] - 1
    return every[first], owner[first], owner[first] != owner[last]


def _table(schema: str, rows: list[tuple]) -> pa.Table:
    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary(), "string": pa.string()}
    fields = [f.split() for f in schema.split(", ")]
    columns = zip(*rows) if rows else [[]] * len(fields)
    return pa.table([pa.array(c, kinds[k]) for c, (_, k) in zip(columns, fields)], names=[n for n, _ in fields])


def _low(keys: np.ndarray) -> np.ndarray:
    """The half of a hash that is sent for probes; its bucket adds the rest. They only select candidates."""
    return (keys & np.uint64(0xFFFFFFFF)).astype(np.uint32)


def _ask_probes(buckets: int):
    def run(table: pa.Table) -> pa.Table:
        _, docs = _read(table)
        hashes = RangeHash()
        runs = [d.runs(BLOCK, hashes) for d in docs]
        every = np.concatenate(runs)
        probes = distinct(every)
        shared = member(probes, repeated_within(every))
        indexed = member(probes, distinct(np.concatenate([r[::BLOCK] for r in runs])))
        chunk = table.column("chunk")[0].as_py()
        rows = [
            (b, chunk, _low(probes[i:j]).tobytes(), np.packbits(indexed[i:j]).tobytes(), np.packbits(shared[i:j]).tobytes())
            for b, i, j in bucket_slices(probes, buckets)
        ]
        return _table(PROBES, rows)

    return run


def _answer_probes(table: pa.Table) -> pa.Table:
    """Probes that hit an indexed block and occur more than once, as bits for each chunk."""
    rows = table.to_pylist()
    probes = [np.frombuffer(r["probes"], np.uint32) for r in rows]

    def chosen(name: str) -> list[np.ndarray]:
        bits = [np.unpackbits(np.frombuffer(r[name], np.uint8), count=len(p)) for r, p in zip(rows, probes)]
        return [p[b.astype(bool)] for p, b in zip(probes, bits)]

    several = distinct(np.concatenate([repeated_within(np.concatenate(probes)), *chosen("shared")]))
    hits = several[member(several, distinct(np.concatenate(chosen("blocks"))))]
    out = [(r["chunk"], r["bucket"], np.packbits(member(p, hits)).tobytes(), None) for r, p in zip(rows, probes)]
    return _table(ANSWERS, out)


ANSWERS = "chunk int, bucket int, keys binary, owners binary"


def _ask_owners(buckets: int):
    def run(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not table.num_rows:
            return _table(OWNED, [])
        ids, docs = _read(table)
        hashes, exact = RangeHash(), PrimeHash()
        runs = [d.runs(BLOCK, hashes) for d in docs]
        probes = distinct(np.concatenate(runs))
        flags = dict(zip(answers.column("bucket").to_pylist(), answers.column("keys").to_pylist()))
        hits = [probes[:0]]
        for b, i, j in bucket_slices(probes, buckets):
            hits.append(probes[i:j][np.unpackbits(np.frombuffer(flags[b], np.uint8), count=j - i).astype(bool)])
        hits = np.concatenate(hits)
        near = []
        for doc, run in zip(docs, runs):
            before = np.r_[0, np.cumsum(member(run, hits))]
            windows = doc.runs(WINDOW, exact) if before[-1] else run[:0]
            start = np.arange(len(windows))
            near.append(windows[before[start + WINDOW - BLOCK + 1] > before[start]])
        keys, owners, shared = _first_owner(near, ids)
        chunk = table.column("chunk")[0].as_py()
        rows = [
            (b, chunk, keys[i:j].tobytes(), owners[i:j].tobytes(), np.packbits(shared[i:j]).tobytes())
            for b, i, j in bucket_slices(keys, buckets)
        ]
        return _table(OWNED, rows)

    return run


def _answer_owners(table: pa.Table) -> pa.Table:
    """For each chunk the windows of its documents that also start in a smaller one, with the smallest such id."""
    rows = table.to_pylist()
    keys = [np.frombuffer(r["keys"], np.uint64) for r in rows]
    owners = [np.frombuffer(r["owners"], np.int64) for r in rows]
    every, owner = np.concatenate(keys), np.concatenate(owners)
    order = np.lexsort((owner, every))
    every, owner = every[order], owner[order]
    first = np.r_[True, every[1:] != every[:-1]]
    least_key, least = every[first], owner[first]
    out = []
    for r, k, own in zip(rows, keys, owners):
        smallest = least[np.searchsorted(least_key, k)]
        shared = np.unpackbits(np.frombuffer(r["shared"], np.uint8), count=len(k)).astype(bool)
        told = shared | (smallest < own)
        out.append((r["chunk"], r["bucket"], k[told].tobytes(), smallest[told].tobytes()))
    return _table(ANSWERS, out)


CLEANED = "doc_id long, n_words long, n_removed long, kept string"


def _remove(table: pa.Table, answers: pa.Table) -> pa.Table:
    if not table.num_rows:
        return _table(CLEANED, [])
    ids, docs = _read(table)
    rows = sorted(answers.select(["bucket", "keys", "owners"]).to_pylist(), key=lambda r: r["bucket"])
    keys = np.frombuffer(b"".join(r["keys"] for r in rows), np.uint64)
    owners = np.frombuffer(b"".join(r["owners"] for r in rows), np.int64)
    exact = PrimeHash()
    out = []
    for doc_id, doc in zip(ids, docs):
        windows = doc.runs(WINDOW, exact) if len(keys) else keys
        repeated = np.flatnonzero(member(windows, keys))
        repeated = repeated[owners[np.searchsorted(keys, windows[repeated])] < doc_id]
        words = doc.words
        removed = 0
        if len(repeated):
            change = np.zeros(len(words) + 1, np.int64)
            np.add.at(change, repeated, 1)
            np.add.at(change, repeated + WINDOW, -1)
            keep = np.cumsum(change[:-1]) == 0
            removed = int(len(words) - keep.sum())
            words = [w for w, k in zip(words, keep.tolist()) if k]
        out.append((doc_id, len(doc.words), removed, b" ".join(words).decode("utf-8", "replace")))
    return _table(CLEANED, out)


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) without the passages that a document with a smaller id has too.

    Returns doc_id, n_words, n_removed and ``kept``: the words left, joined by
    one space. Missing texts have no words; rows without an id are left out;
    rows that share an id are never repeats of one another. Windows are
    compared by 64-bit hashes.
    """
    total = text_bytes(docs)
    chunked, buckets = by_chunk(docs, chunk_count(total)), bucket_count(total)
    grouped = chunked.groupBy("chunk")
    asked = grouped.applyInArrow(_ask_probes(buckets), PROBES)
    hits = asked.groupBy("bucket").applyInArrow(_answer_probes, ANSWERS)
    owned = grouped.cogroup(hits.groupBy("chunk")).applyInArrow(_ask_owners(buckets), OWNED)
    earlier = owned.groupBy("bucket").applyInArrow(_answer_owners, ANSWERS)
    return grouped.cogroup(earlier.groupBy("chunk")).applyInArrow(_remove, CLEANED)


def deduplicated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words removed from every document because an earlier one has the passage."""
    cleaned = remove_repeated_passages(documents(spark, folder))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
