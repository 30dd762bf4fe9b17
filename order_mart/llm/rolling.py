"""Hashes of byte ranges, and finding equal ones across chunks of documents.

Documents are dealt into chunks of bounded size. A chunk sends the sorted
distinct hashes it wants compared, cut into buckets by value; a bucket sees the
hashes of all chunks and answers each of them. A hash that occurs everywhere
reaches its bucket once per chunk, however often its text repeats.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from order_mart.llm.common import chunk_count

_ALL = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_PRIME = (1 << 31) - 1
_PRIME_BASES = (1_220_703_125, 1_644_637_051)
# Text bytes behind the hashes that meet in one bucket.
BUCKET_TEXT_BYTES = 32 * 1024 * 1024
# Keys that are sorted at a time to be looked up.
LOOKUP_KEYS = 1 << 20

REQUESTS = "bucket int, chunk int, keys binary, several binary"


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


_BYTE = _mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE)) | np.uint64(1)


class RangeHash:
    """64-bit hashes of any ranges of a byte string, from wrapped prefix sums of a polynomial.

    Fast, for choosing candidates. Some families of long, regular texts have
    equal hashes; what is decided by a hash alone takes :class:`PrimeHash`.
    """

    def __init__(self):
        self.powers = self.inverses = np.ones(1, np.uint64)

    def sums(self, data: np.ndarray) -> np.ndarray:
        """Prefix sums over an array of bytes."""
        n = len(data)
        if len(self.powers) <= n:
            size = max(n + 1, 1 << 16)
            self.powers, self.inverses = (
                np.cumprod(np.r_[np.ones(1, np.uint64), np.full(size, b, np.uint64)]) for b in (_BASE, _INVERSE)
            )
        out = np.zeros(n + 1, np.uint64)
        np.cumsum(_BYTE[data] * self.powers[:n], out=out[1:])
        return out

    def between(self, sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return _mixed((sums[ends] - sums[starts]) * self.inverses[starts])

    def windows(self, sums: np.ndarray, length: int) -> np.ndarray:
        """Hashes of all ranges of one length, by start."""
        n = len(sums) - length
        if n <= 0:
            return np.zeros(0, np.uint64)
        return _mixed((sums[length:] - sums[:n]) * self.inverses[:n])


def _rest(x: np.ndarray) -> np.ndarray:
    """``x`` modulo the prime (numpy divides by a constant much faster than it takes remainders)."""
    return x - x // np.uint64(_PRIME) * np.uint64(_PRIME)


def _prime_powers(base: int, count: int) -> np.ndarray:
    out = np.ones(1, np.uint64)
    while len(out) < count:
        out = np.concatenate([out, _rest(out * np.uint64(pow(base, len(out), _PRIME)))])
    return out[:count]


class PrimeHash:
    """As :class:`RangeHash`, from two polynomials modulo a prime, which no family of texts defeats."""

    def __init__(self):
        self.powers = self.inverses = np.ones((2, 1), np.uint64)

    def sums(self, data: np.ndarray) -> np.ndarray:
        """Two rows of prefix sums over an array of bytes."""
        n = len(data)
        if self.powers.shape[1] <= n:
            size = max(n + 1, 1 << 16)
            self.powers = np.stack([_prime_powers(b, size) for b in _PRIME_BASES])
            self.inverses = np.stack([_prime_powers(pow(b, -1, _PRIME), size) for b in _PRIME_BASES])
        out = np.zeros((2, n + 1), np.uint64)
        np.cumsum(_rest((data + np.uint64(1)) * self.powers[:, :n]), axis=1, out=out[:, 1:])
        return _rest(out)

    def between(self, sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        high, low = _rest((sums[:, ends] + np.uint64(_PRIME) - sums[:, starts]) * self.inverses[:, starts])
        return _mixed(high << np.uint64(32) | low)


def distinct(keys: np.ndarray) -> np.ndarray:
    """Sorted distinct keys (numpy's own ``unique`` may hash, which is slower for this many)."""
    keys = np.sort(keys)
    return keys[np.r_[True, keys[1:] != keys[:-1]]] if len(keys) else keys


def bucket_count(total_bytes: int) -> int:
    return chunk_count(total_bytes, BUCKET_TEXT_BYTES)


def bucket_slices(keys: np.ndarray, buckets: int):
    """(bucket, from, to) of sorted keys; a bucket is a range of values."""
    edges = np.array([b * (_ALL // buckets) for b in range(1, buckets)], np.uint64)
    cuts = [0, *np.searchsorted(keys, edges).tolist(), len(keys)]
    return [(b, cuts[b], cuts[b + 1]) for b in range(buckets) if cuts[b] < cuts[b + 1]]


def packed(keys: np.ndarray) -> bytes:
    """Sorted keys as differences, equal bytes of all of them together: these compress well in a shuffle."""
    return np.diff(keys, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def unpacked(data: bytes) -> np.ndarray:
    """The keys of :func:`packed`."""
    return np.cumsum(np.frombuffer(data, np.uint8).reshape(8, -1).T.copy().view(np.uint64).ravel(), dtype=np.uint64)


def counted(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys, and which of them occur more than once. Sorts ``keys`` where they are."""
    keys.sort()
    first = np.ones(len(keys) + 1, bool)
    np.not_equal(keys[1:], keys[:-1], out=first[1:-1])
    return keys[first[:-1]], ~first[1:][first[:-1]]


def requests(chunk: int, keys: np.ndarray, buckets: int) -> pa.Table:
    """Rows of REQUESTS for the keys of a chunk: ``several`` has a bit for each key that occurs more than once.

    Sorts ``keys`` where they are.
    """
    single, several = counted(keys)
    rows = [
        (b, chunk, packed(single[i:j]), np.packbits(several[i:j]).tobytes())
        for b, i, j in bucket_slices(single, buckets)
    ]
    columns = zip(*rows) if rows else [[]] * 4
    kinds = (pa.int32(), pa.int32(), pa.binary(), pa.binary())
    return pa.table([pa.array(c, k) for c, k in zip(columns, kinds)], names=["bucket", "chunk", "keys", "several"])


def answer_repeated(asked: DataFrame) -> DataFrame:
    """For each row of REQUESTS a row (chunk, bucket, bits): which of its keys occur more than once in all chunks."""
    return asked.groupBy("bucket").applyInArrow(bucket_answers, "chunk int, bucket int, bits binary")


def bucket_answers(table: pa.Table) -> pa.Table:
    """The answers to the requests of one bucket.

    The keys of all requests are held once, to be sorted together; those of a
    single request are unpacked again when it is answered.
    """
    asked = [keys.as_buffer() for keys in table.column("keys")]
    every, end = np.empty(sum(data.size for data in asked) // 8, np.uint64), 0
    for data in asked:
        every[end : end + data.size // 8] = unpacked(data)
        end += data.size // 8
    every.sort()
    twice = _repeated(every)
    del every
    bits = []
    for data, several in zip(asked, table.column("several")):
        own = np.unpackbits(np.frombuffer(several.as_buffer(), np.uint8), count=data.size // 8).astype(bool)
        bits.append(np.packbits(own | member(unpacked(data), twice)).tobytes())
    return pa.table({"chunk": table.column("chunk"), "bucket": table.column("bucket"), "bits": pa.array(bits, pa.binary())})


def repeated_keys(keys: np.ndarray, buckets: int, answers: dict[int, bytes]) -> np.ndarray:
    """Those of a chunk's keys that the answers call repeated; ``keys`` as they were asked for.

    Sorts ``keys`` where they are.
    """
    single, found = counted(keys)
    for b, i, j in bucket_slices(single, buckets):
        found[i:j] = np.unpackbits(np.frombuffer(answers[b], np.uint8), count=j - i)
    return single[found]


def repeated_within(keys: np.ndarray) -> np.ndarray:
    """Sorted distinct keys among those that occur more than once."""
    return _repeated(np.sort(keys))


def _repeated(keys: np.ndarray) -> np.ndarray:
    again = keys[1:][keys[1:] == keys[:-1]]
    return again[np.r_[True, again[1:] != again[:-1]]] if len(again) else again


def member(keys: np.ndarray, among: np.ndarray) -> np.ndarray:
    """Which keys are in the sorted array ``among``."""
    if not len(among):
        return np.zeros(len(keys), bool)
    return among[np.minimum(np.searchsorted(among, keys), len(among) - 1)] == keys


def members(keys: list[np.ndarray], among: np.ndarray) -> list[np.ndarray]:
    """:func:`member` for the keys of each document.

    Many documents are looked up at once and in sorted order, which meets
    ``among`` from start to end instead of all over memory.
    """
    together = np.concatenate(keys)
    found = np.zeros(len(together), bool)
    for i in range(0, len(together) if len(among) else 0, LOOKUP_KEYS):
        part = together[i : i + LOOKUP_KEYS]
        order = np.argsort(part)
        found[i + order] = member(part[order], among)
    return np.split(found, np.cumsum([len(k) for k in keys[:-1]], dtype=np.int64))


def by_chunk(docs: DataFrame, chunks: int) -> DataFrame:
    """``chunk``, ``doc_id`` and ``text`` of documents with an id, dealt by a hash of the id."""
    dealt = F.pmod(F.xxhash64("doc_id"), F.lit(chunks)).cast("int").alias("chunk")
    return docs.where(F.col("doc_id").isNotNull()).select(dealt, "doc_id", "text")


def in_order(table: pa.Table) -> tuple[list[int], list[bytes]]:
    """Ids and UTF-8 texts of a chunk, in an order that does not depend on how its rows arrived."""
    table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    texts = table.column("text").cast(pa.binary()).to_pylist()
    return table.column("doc_id").to_pylist(), [t or b"" for t in texts]
