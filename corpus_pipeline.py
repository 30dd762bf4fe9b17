"""From raw documents to packed training sequences.

Each stage is a function of (spark, docs, folder of input tables). Its result
is written and read back before the next stage starts, so that a stage works
on all that the one before it kept, and a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from order_mart.llm.common import written
from order_mart.llm.decontaminate import without_contaminated
from order_mart.llm.encoding import tokenizer_file
from order_mart.llm.lsh_forest import without_near_duplicates
from order_mart.llm.packing import pack_documents
from order_mart.llm.quality import fit_quality, without_low_quality
from order_mart.llm.secrets import redact_secrets


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier, fitted on the labelled ones, does not reject."""
    model = fit_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return without_low_quality(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    return without_near_duplicates(docs)


def drop_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are not contaminated by benchmark passages."""
    return without_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with a placeholder in the place of each secret and n_chars to match."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training sequences: the pieces of all documents with their token ids."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark", drop_benchmark),
    ("secrets", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, folder), f"pipeline_{name}")
    return STAGES[-1][1](spark, docs, folder)
