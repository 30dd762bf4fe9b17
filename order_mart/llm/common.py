"""Helpers shared by the text operators."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType

from order_mart.session import checkpoint_root

# Text of one chunk: a group of documents that one task holds in memory at a time.
CHUNK_BYTES = 12 * 1024 * 1024


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id`` and ``text`` of the documents table."""
    return spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")


def append_columns(
    df: DataFrame,
    inputs: list[str],
    start: Callable[[], Callable[..., list[Iterable]]],
    fields: list[StructField],
) -> DataFrame:
    """``df`` with columns computed in Python, in one pass without a shuffle.

    ``start`` runs once per task and returns the function that turns the lists
    of values of the ``inputs`` columns into one list of values per field. A
    column of ``df`` that has the name of a new field (in any case) is
    replaced, as ``withColumn`` does.
    """
    new = {f.name.lower() for f in fields}
    kept = [c for c in df.columns if c.lower() not in new]
    columns = list(dict.fromkeys([*kept, *inputs]))
    schema = StructType([df.schema[c] for c in kept] + fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in batches:
            values = compute(*(batch.column(columns.index(c)).to_pylist() for c in inputs))
            made = [pa.array(v, type=to_arrow_type(f.dataType)) for v, f in zip(values, fields, strict=True)]
            old = [batch.column(columns.index(c)) for c in kept]
            yield pa.RecordBatch.from_arrays(old + made, names=kept + [f.name for f in fields])

    return df.select(*[F.col(f"`{c}`") for c in columns]).mapInArrow(run, schema)


def rows_where(docs: DataFrame, text_col: str, compute: Callable[[DataFrame, str], DataFrame], condition: Column) -> DataFrame:
    """Rows of ``docs`` that meet a condition on columns computed from their text.

    ``compute`` takes a frame and the name of its text column and adds columns.
    The columns of ``docs`` have neutral names meanwhile, so that none of them
    is taken for a computed one.
    """
    neutral = [f"_{i}" for i in range(len(docs.columns))]
    found = compute(docs.toDF(*neutral), neutral[docs.columns.index(text_col)])
    return found.where(condition).select(*neutral).toDF(*docs.columns)


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written under the shared checkpoint folder and read back.

    Cuts the lineage: a lost executor costs a reread, not a recomputation.
    The table is left to the retention of that folder.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/{name}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def text_bytes(df: DataFrame, text_col: str = "text") -> int:
    """Total UTF-8 length of a text column."""
    return int(df.agg(F.sum(F.octet_length(text_col))).first()[0] or 0)


def chunk_count(total_bytes: int, chunk_bytes: int = CHUNK_BYTES) -> int:
    """Chunks into which a corpus of ``total_bytes`` is dealt."""
    return max(1, math.ceil(total_bytes / chunk_bytes))


def chunk_of(id_col: str, chunks: int):
    """The chunk of a document: a hash of its id, so that it is the same on every retry."""
    return F.pmod(F.xxhash64(id_col), F.lit(chunks)).cast("int").alias("chunk")
