"""Benchmark passages in training text.

Every run of 13 words of a benchmark item (or the whole item, if shorter) is a
window. The windows go to all tasks as a hash set; each document's rolling
windows are looked up in it and each hit is verified word by word. Documents
never shuffle. A benchmark too large for one broadcast is handled in slices of
bounded size, one pass over the documents each.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField

from order_mart.llm.common import append_columns, documents, rows_where, written

WINDOW = 13
# Benchmark text that one pass holds in every task.
SLICE_BYTES = 16 * 1024 * 1024
# A document is contaminated if at least one word in so many is covered by benchmark windows.
CONTAMINATED_ONE_IN = 20

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_TABLE = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_FILTER_BITS = 22


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased words (A-Z only is lowered): runs of digits, letters and everything beyond ASCII."""
    return (text or "").encode("utf-8", "replace").translate(_TABLE).split()


def _rolling(hashes: np.ndarray, length: int) -> np.ndarray:
    out = np.zeros(max(0, len(hashes) - length + 1), np.uint64)
    for k in range(length):
        out = out * _FACTOR + hashes[k : k + len(out)]
    return out


def _hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)


class _Windows:
    """The benchmark's windows: a bit filter over their hashes, and the exact windows behind it."""

    def __init__(self, items: list[tuple[str, str]]):
        self.items: dict[tuple[bytes, ...], set[str]] = {}
        for item, text in items:
            words = words_of(text)
            size = min(WINDOW, len(words))
            for i in range(len(words) - size + 1 if words else 0):
                self.items.setdefault(tuple(words[i : i + size]), set()).add(item)
        self.filters: dict[int, np.ndarray] = {}
        for window in self.items:
            bits = self.filters.setdefault(len(window), np.zeros(1 << _FILTER_BITS, bool))
            bits[_rolling(_hashes(list(window)), len(window)) >> np.uint64(64 - _FILTER_BITS)] = True

    def find(self, text: str | None) -> tuple[int, list[tuple[int, int]], set[str]]:
        """Words of the text, its hit words as merged [from, to) runs, and the items found."""
        words, hits, found = words_of(text), [], set()
        hashes = _hashes(words)
        for size, bits in self.filters.items():
            for i in np.flatnonzero(bits[_rolling(hashes, size) >> np.uint64(64 - _FILTER_BITS)]).tolist():
                if items := self.items.get(tuple(words[i : i + size])):
                    hits.append((i, i + size))
                    found |= items
        return len(words), merged(hits), found


def merged(runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping or touching [from, to) runs joined, in order."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(runs):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, text_col: str = "text", slice_bytes: int = SLICE_BYTES
) -> DataFrame:
    """``docs`` with ``n_words``, ``hit_runs`` (from, to, from, to, ... in words) and ``hit_items``.

    ``benchmark``: item_id, text. Items without an id or without words are left
    out, repeated items count once. Missing or empty texts have no words. Item
    ids are returned as strings.
    """
    items = benchmark.where(F.col("item_id").isNotNull()).select(
        F.col("item_id").cast("string").alias("item_id"), F.coalesce("text", F.lit("")).alias("text")
    )
    items = written(items.distinct(), "benchmark_items")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    slices = int(size // slice_bytes) + 1
    for k in range(slices):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(slices)) == k).collect()
        rows = docs.sparkSession.sparkContext.broadcast([tuple(r) for r in part])
        docs = _scan(docs, text_col, rows, first=k == 0)
        if k + 1 < slices:
            docs = written(docs, "decontaminate")
    return docs


def _scan(docs: DataFrame, text_col: str, rows, first: bool) -> DataFrame:
    fields = [
        StructField("n_words", LongType()),
        StructField("hit_runs", ArrayType(LongType())),
        StructField("hit_items", ArrayType(StringType())),
    ]

    def start():
        windows = _Windows(rows.value)

        def compute(texts, *before):
            out = []
            for i, text in enumerate(texts):
                n, hits, found = windows.find(text)
                if before:
                    runs, items = before[0][i], before[1][i]
                    hits, found = merged([*zip(runs[::2], runs[1::2]), *hits]), found | set(items)
                out.append((n, [x for run in hits for x in run], sorted(found)))
            return list(zip(*out)) if out else [[], [], []]

        return compute

    return append_columns(docs, [text_col] + ([] if first else ["hit_runs", "hit_items"]), start, fields)


def n_hit():
    """Hit words of a row of :func:`find_contamination`."""
    return F.expr("aggregate(hit_runs, 0L, (total, x) -> x - total)")


def contaminated():
    """True where the hit words are at least one in CONTAMINATED_ONE_IN."""
    return (n_hit() > 0) & (CONTAMINATED_ONE_IN * n_hit() >= F.col("n_words"))


def without_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without its contaminated documents; all others are unchanged."""
    return rows_where(docs, text_col, lambda df, text: find_contamination(df, benchmark, text), ~contaminated())


def cut_passages(text: str, hit_runs: list[int]) -> str:
    """``text`` without its hit words and what stands between them."""
    spans = [m.span() for m in WORD.finditer(text)]
    parts, at = [], 0
    for start, end in zip(hit_runs[::2], hit_runs[1::2]):
        parts.append(text[at : spans[start][0]])
        at = spans[end - 1][1]
    return "".join([*parts, text[at:]])


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in every document."""
    found = find_contamination(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select(
        "doc_id",
        "n_words",
        n_hit().alias("n_hit"),
        F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "hit_items"), 256).alias("items_sha256"),
        contaminated().alias("contaminated"),
        "hit_runs",
    )
