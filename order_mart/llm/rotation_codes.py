"""Near-duplicate embeddings by randomly rotated binary codes.

A unit vector is rotated at random and kept as the signs of its components,
with one factor that corrects for what the signs lose. Signs and factor give an
unbiased estimate of the cosine with any other vector, and a bound on its
error. Only pairs whose estimate comes within that bound of the threshold are
computed again from the vectors themselves.

Vectors of one label are compared in pairs of blocks, each pair of blocks in a
task of its own, so that a large label is spread over many tasks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from order_mart.llm.common import written
from order_mart.llm.links import components

MIN_COSINE = 0.93
BLOCK_ROWS = 2048
# Standard errors by which an estimate may fall short: about one pair in 3 million at the threshold.
DEVIATIONS = 5.0
# Rows of one block compared at a time.
STRIPE = 256

FOUND = "a long, b long, n_links long"


def rotation(dimensions: int) -> np.ndarray:
    """A random orthogonal matrix, the same one in every task."""
    normal = np.random.Generator(np.random.PCG64(dimensions)).standard_normal((dimensions, dimensions))
    q, r = np.linalg.qr(normal)
    return q * np.sign(np.diag(r))


def encode(rotated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Signs of rotated unit vectors (as +-1/sqrt(d)) and their correction factors."""
    signs = np.where(rotated >= 0, 1.0, -1.0) / np.sqrt(rotated.shape[1])
    return signs, (signs * rotated).sum(axis=1)


def candidate_pairs(rotated: np.ndarray, others: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs whose cosine may reach ``least``, judged by the codes of ``rotated``."""
    signs, factor = encode(rotated)
    error = np.sqrt((1 - least**2) * np.maximum(0, 1 - factor**2) / max(1, rotated.shape[1] - 1)) / factor
    estimates = (signs / factor[:, None]).astype(np.float32) @ others.T.astype(np.float32)
    return np.nonzero(estimates >= (least - DEVIATIONS * error - 1e-5)[:, None])


def _compare(least: float):
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("vec_id")
        ids, copies, block = (table.column(c).to_numpy() for c in ("vec_id", "copies", "block"))
        vectors = np.array(table.column("embedding").to_pylist(), np.float64)
        lengths = np.linalg.norm(vectors, axis=1)
        unit = vectors / lengths[:, None]
        rotated = unit @ rotation(unit.shape[1])
        low, high = table.column("low")[0].as_py(), table.column("high")[0].as_py()
        first, second = np.flatnonzero(block == low), np.flatnonzero(block == high)
        links, group = np.zeros(len(ids), np.int64), np.arange(len(ids))
        found = []
        for k in range(0, len(first), STRIPE):
            own = first[k : k + STRIPE]
            i, j = candidate_pairs(rotated[own], rotated[second], least)
            i, j = own[i], second[j]
            if low == high:
                i, j = i[i < j], j[i < j]
            close = np.einsum("nd,nd->n", vectors[i], vectors[j]) / (lengths[i] * lengths[j]) >= least
            found.append(np.stack([i[close], j[close]]))
        i, j = np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.int64)
        np.add.at(links, i, copies[j])
        np.add.at(links, j, copies[i])
        while True:  # the smallest row that each row of these two blocks is connected with
            before = group.copy()
            np.minimum.at(group, i, group[j])
            np.minimum.at(group, j, group[i])
            group = group[group]
            if (group == before).all():
                break
        told = np.flatnonzero(links)
        return pa.table({"a": ids[told], "b": ids[group[told]], "n_links": links[told]})

    return run


def comparable():
    """True for embeddings with a label, a length above zero and finite components only."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(
        F.col("label").isNotNull() & F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0), F.lit(False)
    )


def similar_embeddings(vectors: DataFrame, least: float = MIN_COSINE, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Links between vectors of equal label with a cosine of ``least`` or more, and the groups they make.

    ``vectors``: vec_id, embedding, label. Returns for every row vec_id,
    n_links (other rows linked directly), component_id (smallest connected
    vec_id) and ``kept`` (true for that vector). What is not
    :func:`comparable`, or of another dimension, is linked with nothing.
    Equal vectors are compared once and counted as often as they occur.
    """
    kind = ["label", "dimensions"]
    usable = vectors.where(comparable()).select("vec_id", "embedding", "label", F.size("embedding").alias("dimensions"))
    single = written(
        usable.groupBy(*kind, "embedding").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies")), "vectors"
    )
    blocks = single.groupBy(*kind).agg(F.ceil(F.count("*") / block_rows).cast("int").alias("blocks"))
    dealt = single.join(blocks, kind).withColumn("block", F.pmod(F.xxhash64("first"), F.col("blocks")).cast("int"))
    met = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        *kind,
        F.least("block", "other").alias("low"),
        F.greatest("block", "other").alias("high"),
        "block",
        F.col("first").alias("vec_id"),
        "copies",
        "embedding",
    )
    found = written(met.groupBy(*kind, "low", "high").applyInArrow(_compare(least), FOUND), "vector_links")
    groups = components(found.select("a", "b")).select(F.col("id").alias("first"), "component_id")
    counts = found.groupBy(F.col("a").alias("first")).agg(F.sum("n_links").alias("linked"))
    result = single.join(counts, "first", "left").join(groups, "first", "left")
    told = usable.join(
        result.select(
            *kind, "embedding", (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component_id", "first").alias("component_id")
        ),
        [*kind, "embedding"],
    ).select("vec_id", "n_links", "component_id")
    rest = vectors.where(~comparable()).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return told.unionByName(rest).withColumn("kept", F.coalesce(F.col("component_id") == F.col("vec_id"), F.lit(True)))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of all embeddings."""
    return similar_embeddings(spark.read.parquet(f"{folder}/embeddings.parquet"))
