"""Packing of documents into training sequences of several context sizes.

Each task packs the documents of its partition as they stream by. Whole
windows of the longest context are cut off a document first; the rest goes to
the tier of the smallest context that holds it. Tiers are packed longest first.
A gap in a window is filled with the best fitting rest of the same or a
shorter tier, and where none fits exactly, by cutting one, so windows come out
full. What a task has left over at its end is cut into windows of powers of
two, which need no padding. Sequences of one context size are dealt in turn to
step groups of equal token counts.
"""

from __future__ import annotations

import bisect
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from order_mart.llm.common import documents
from order_mart.llm.encoding import tokenizer_file, worker_encoder

END_ID = 1
TIERS = (256, 512, 1024, 2048)
# Rests that a task holds before it packs them; tokens of one step group.
POOL = 4096
STEP_TOKENS = 64 * 2048
# Sequences of one task at most; the task's number stands above them in sequence_id.
TASK_SEQUENCES = 1 << 40

PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
    "sequence_id long, offset long, context int, step_group long"
)


class Packer:
    """Packs (doc_id, doc_tokens, start, ids) pieces into full windows.

    ``pool`` is kept sorted by length, so that the best fit is found by bisection.
    """

    def __init__(self, first_sequence: int):
        self.next = self.first = first_sequence
        self.pool: list[tuple[int, int, int, int, np.ndarray]] = []
        self.order = 0
        self.grouped = dict.fromkeys(range(TIERS[-1] + 1), 0)

    def add(self, doc_id: int | None, ids: np.ndarray) -> Iterator[tuple]:
        longest, total = TIERS[-1], len(ids)
        whole = total - total % longest
        for start in range(0, whole, longest):
            yield from self._sequence([(doc_id, total, start, ids[start : start + longest])])
        if whole < total:
            self._hold(doc_id, total, whole, ids[whole:])
        if len(self.pool) > POOL:
            yield from self._pack(POOL // 2)

    def finish(self) -> Iterator[tuple]:
        yield from self._pack(0)

    def _hold(self, doc_id, total, start, ids) -> None:
        self.order += 1
        bisect.insort(self.pool, (len(ids), self.order, total, start, doc_id if doc_id is not None else -1, doc_id is None, ids), key=lambda x: x[:2])

    def _take(self, room: int) -> tuple:
        """The longest rest that fits into ``room``, or the shortest one, cut to fit."""
        at = bisect.bisect_right(self.pool, room, key=lambda x: x[0]) - 1
        _, _, total, start, doc_id, missing, ids = self.pool.pop(max(at, 0))
        doc_id = None if missing else doc_id
        if len(ids) > room:
            self._hold(doc_id, total, start + room, ids[room:])
        return doc_id, total, start, ids[:room]

    def _pack(self, keep: int) -> Iterator[tuple]:
        """Fill windows, each of the tier of the longest rest, until ``keep`` rests are left."""
        tokens = sum(x[0] for x in self.pool)
        while len(self.pool) > keep:
            longest = self.pool[-1][0]
            context = next(t for t in TIERS if t >= longest)
            if tokens < context:  # the last few: the largest power of two that can be filled
                context = 1 << (tokens.bit_length() - 1)
            parts, room = [], context
            while room:
                parts.append(self._take(room))
                room -= len(parts[-1][3])
            tokens -= context
            yield from self._sequence(parts)

    def _sequence(self, parts: list[tuple]) -> Iterator[tuple]:
        context = sum(len(ids) for *_, ids in parts)
        group = self.first + self.grouped[context] * context // STEP_TOKENS
        self.grouped[context] += 1
        offset = 0
        for doc_id, total, start, ids in parts:
            yield doc_id, start, len(ids), zlib.crc32(ids), total, self.next, offset, context, group, ids
            offset += len(ids)
        self.next += 1


def pack_documents(
    docs: DataFrame, tokenizer: str, text_col: str = "text", id_col: str = "doc_id", with_ids: bool = True
) -> DataFrame:
    """The pieces of all documents, each with its place in a sequence.

    A missing text counts as empty: it has only the end id. Every row of
    ``docs`` is packed, repeated ids and missing ids included. ``context`` is
    the length of the piece's sequence; sequences of one context and
    step_group make up STEP_TOKENS tokens.
    """
    names = [c.split()[0] for c in PIECES.split(", ")] + ["ids"] * with_ids
    kinds = [pa.int64()] * 7 + [pa.int32(), pa.int64()] + [pa.list_(pa.int32())] * with_ids

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(tokenizer, END_ID)
        packer = Packer(TaskContext.get().partitionId() * TASK_SEQUENCES)

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*rows)) if rows else [[]] * 10
            made = [pa.array(c, type=k) for c, k in zip(columns[: 9], kinds)]
            if with_ids:
                made.append(pa.array([x.astype("i4") for x in columns[9]], type=kinds[9]))
            return pa.RecordBatch.from_arrays(made, names=names)

        rows: list[tuple] = []
        for batch in batches:
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoder.encode_all(batch.column(1))):
                rows += packer.add(doc_id, np.frombuffer(ids, "<u4"))
                if len(rows) >= POOL:
                    yield batch_of(rows)
                    rows = []
        rows += packer.finish()
        yield batch_of(rows)

    return docs.select(id_col, text_col).mapInArrow(run, PIECES + ", ids array<int>" * with_ids)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in sequences of at most 2048 tokens."""
    return pack_documents(documents(spark, folder), tokenizer_file("byte_bpe_50k.json"), with_ids=False)
