"""A compact store of token ids with access to single documents.

A store is a folder with two Parquet tables. ``dictionary`` holds one
zstandard dictionary, trained on serialized id arrays. ``blocks`` holds the
documents in ascending id order: each row is a block of documents, every one
compressed on its own with the shared dictionary, with their ids, lengths and
the offsets of their frames in the payload. Blocks name the dictionary by its
hash. Reading one short document touches one block and decompresses one frame.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from order_mart.llm.common import documents, text_bytes
from order_mart.llm.encoding import tokenizer_file, worker_encoder
from order_mart.session import checkpoint_root

END_ID = 1
# The dictionary learns from so many documents at most, and so many characters of each.
SAMPLE_DOCUMENTS = 1000
SAMPLE_CHARS = 8000
DICTIONARY_BYTES = 64 * 1024
LEVEL = 3
# Payload after which a block is closed, and text bytes of one shard (one task, one file).
BLOCK_BYTES = 1024 * 1024
SHARD_TEXT_BYTES = 48 * 1024 * 1024

BLOCKS = (
    "shard int, tokens_before long, first_doc long, last_doc long, dictionary_hash string, "
    "doc_ids array<long>, n_tokens array<long>, offsets array<long>, payload binary"
)


def _dictionary(docs: DataFrame, tokenizer: str) -> bytes:
    """A dictionary trained on the ids of a bounded sample, chosen by a hash of the document id."""
    hashed = docs.where(F.col("text").isNotNull()).select("doc_id")
    chosen = [r.doc_id for r in hashed.orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCUMENTS).collect()]
    sample = docs.where(F.col("doc_id").isin(chosen)).select("doc_id", F.substring("text", 1, SAMPLE_CHARS))
    encoder = worker_encoder(tokenizer, END_ID)
    texts = [text for _, text in sorted(map(tuple, sample.limit(2 * SAMPLE_DOCUMENTS).collect()), key=str)]
    arrays = list(encoder.encode_all(pa.array(texts, pa.string())))
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, arrays).as_bytes()
    except zstandard.ZstdError:  # too few documents to train on: their ids serve as they are
        return b"".join(arrays)[:DICTIONARY_BYTES].ljust(8, b"\0")


def write_token_store(docs: DataFrame, path: str, tokenizer: str) -> None:
    """Encode ``docs`` (doc_id, text) and write them to the new store ``path``.

    Missing texts are stored as empty ones, rows without an id are left out,
    and rows that share an id are all kept.
    """
    spark = docs.sparkSession
    docs = docs.where(F.col("doc_id").isNotNull()).select("doc_id", "text")
    content = _dictionary(docs, tokenizer)
    digest = hashlib.sha256(content).hexdigest()
    spark.createDataFrame([(digest, bytearray(content))], "dictionary_hash string, content binary").coalesce(
        1
    ).write.parquet(f"{path}/dictionary")

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(tokenizer, END_ID)
        shared = zstandard.ZstdCompressionDict(content)
        shared.precompute_compress(level=LEVEL)
        compressor = zstandard.ZstdCompressor(level=LEVEL, dict_data=shared)
        shard, before = TaskContext.get().partitionId(), 0
        ids, sizes, frames = [], [], []

        def block():
            ends = np.cumsum([0, *map(len, frames)])
            row = (shard, before, ids[0], ids[-1], digest, ids, sizes, ends[:-1].tolist(), b"".join(frames))
            return pa.RecordBatch.from_arrays([pa.array([v], type=f.type) for v, f in zip(row, schema)], schema=schema)

        held = 0
        for batch in batches:
            for doc_id, data in zip(batch.column(0).to_pylist(), encoder.encode_all(batch.column(1))):
                ids.append(doc_id)
                sizes.append(len(data) // 4)
                frames.append(compressor.compress(data))
                held += len(frames[-1])
                if held >= BLOCK_BYTES:
                    yield block()
                    before, held = before + sum(sizes), 0
                    ids, sizes, frames = [], [], []
        if ids:
            yield block()

    schema = _arrow_schema()
    shards = int(text_bytes(docs) // SHARD_TEXT_BYTES) + 1
    ordered = docs.repartitionByRange(shards, "doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(blocks, BLOCKS).write.parquet(f"{path}/blocks")


def _arrow_schema() -> pa.Schema:
    long, longs = pa.int64(), pa.list_(pa.int64())
    kinds = (pa.int32(), long, long, long, pa.string(), longs, longs, longs, pa.binary())
    return pa.schema([(c.split()[0], kind) for c, kind in zip(BLOCKS.split(", "), kinds)])


def _content(spark: SparkSession, path: str) -> tuple[str, bytes]:
    row = spark.read.parquet(f"{path}/dictionary").first()
    content = bytes(row.content)
    if hashlib.sha256(content).hexdigest() != row.dictionary_hash:
        raise ValueError(f"the dictionary of {path} is damaged")
    return row.dictionary_hash, content


def read_token_store(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """Every document of a store, from its files.

    Returns doc_id, ``start`` (ids of all documents before it), n_tokens,
    ids_crc32 (of the ids as little-endian unsigned 32-bit integers) and, if
    asked for, the ids themselves.
    """
    digest, content = _content(spark, path)
    table = spark.read.parquet(f"{path}/blocks")
    totals = table.groupBy("shard").agg(F.sum(F.expr("aggregate(n_tokens, 0L, (a, n) -> a + n)")).alias("shard_tokens"))
    # One row per shard (file): few enough for one task and for a broadcast.
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("shard", F.coalesce(F.sum("shard_tokens").over(earlier), F.lit(0)).alias("shard_start"))
    placed = table.join(F.broadcast(starts), "shard").select(
        (F.col("shard_start") + F.col("tokens_before")).alias("start"), *BLOCK_PARTS
    )

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content))
        for batch in batches:
            for r in batch.to_pylist():
                if r["dictionary_hash"] != digest:
                    raise ValueError(f"a block of {path} was written with another dictionary")
                arrays = [decompressor.decompress(x) for x in _frames(r)]
                begin = r["start"] + np.cumsum([0, *r["n_tokens"][:-1]])
                columns = [r["doc_ids"], begin, [len(a) // 4 for a in arrays], [zlib.crc32(a) for a in arrays]]
                made = [pa.array(c, type=pa.int64()) for c in columns]
                if with_ids:
                    made.append(pa.array([np.frombuffer(a, "<u4").astype("i4") for a in arrays], pa.list_(pa.int32())))
                yield pa.RecordBatch.from_arrays(made, names=names)

    names = ["doc_id", "start", "n_tokens", "ids_crc32"] + ["ids"] * with_ids
    kinds = ["long"] * 4 + ["array<int>"] * with_ids
    return placed.mapInArrow(rows, ", ".join(f"{n} {k}" for n, k in zip(names, kinds)))


BLOCK_PARTS = ("dictionary_hash", "doc_ids", "n_tokens", "offsets", "payload")


def _frames(block: dict) -> list[bytes]:
    ends = [*block["offsets"][1:], len(block["payload"])]
    return [block["payload"][a:b] for a, b in zip(block["offsets"], ends)]


def read_document(spark: SparkSession, path: str, doc_id: int) -> list[np.ndarray]:
    """The id arrays of one document (one for each row that had its id), by way of the offset index."""
    _, content = _content(spark, path)
    decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content))
    near = spark.read.parquet(f"{path}/blocks").where((F.col("first_doc") <= doc_id) & (F.col("last_doc") >= doc_id))
    found = near.where(F.array_contains("doc_ids", F.lit(doc_id).cast("long"))).orderBy("shard", "tokens_before")
    return [
        np.frombuffer(decompressor.decompress(frame), "<u4")
        for block in found.select("doc_ids", "offsets", "payload").toLocalIterator()
        for i, frame in zip(block.doc_ids, _frames(block.asDict()))
        if i == doc_id
    ]


def stored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to a new token store and describe them from its files."""
    path = f"{checkpoint_root(spark)}/token_store/{uuid.uuid4().hex}"
    write_token_store(documents(spark, folder), path, tokenizer_file("word_bpe_49k.json"))
    return read_token_store(spark, path, with_ids=False)
