"""Text quality from compression: which of two dictionaries shortens a text more?

One zstandard dictionary is built from texts labelled good and one from texts
labelled bad. A text is cut into short blocks, each block is compressed with
either dictionary, and the normalised difference of the two sizes is mapped to
the probability of the good label by a logistic curve fitted on labelled texts
that were not used for the dictionaries. Blocks keep the dictionary relevant:
in one long stream the text's own history would soon take over.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField
from pyspark.sql.window import Window

from order_mart.llm.common import append_columns, documents, rows_where

BLOCK_BYTES = 512
LEVEL = 3
DICTIONARY_BYTES = 112 * 1024
# Bytes of a frame that do not depend on its content.
FRAME_BYTES = 9
# Labelled texts of each label that the model is fitted on.
SAMPLE_TEXTS = 3000
KEEP_SCORE = 0.7


@dataclass(frozen=True)
class QualityModel:
    """Two dictionaries and the calibration ``sigmoid(weights . features)``."""

    good: bytes
    bad: bytes
    weights: tuple[float, ...]

    def scorer(self):
        """A function from one text to its score; made once per task."""
        sizes = _sizer(self.good, self.bad)
        w = np.array(self.weights)
        return lambda text: float(_sigmoid(_features(text, *sizes(text)) @ w))


def _sizer(good: bytes, bad: bytes):
    def compressor(content: bytes) -> zstandard.ZstdCompressor:
        d = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        d.precompute_compress(level=LEVEL)
        return zstandard.ZstdCompressor(
            level=LEVEL, dict_data=d, write_content_size=False, write_checksum=False, write_dict_id=False
        )

    a, b = compressor(good), compressor(bad)

    def sizes(text: str | None) -> tuple[int, int]:
        data = (text or "").encode("utf-8", "replace")
        blocks = [data[i : i + BLOCK_BYTES] for i in range(0, len(data), BLOCK_BYTES)]
        return (
            sum(len(a.compress(x)) - FRAME_BYTES for x in blocks),
            sum(len(b.compress(x)) - FRAME_BYTES for x in blocks),
        )

    return sizes


def _features(text: str | None, with_good: int, with_bad: int) -> np.ndarray:
    """1, the normalised size difference, and how far either dictionary compresses the text."""
    n = len((text or "").encode("utf-8", "replace"))
    total = with_good + with_bad
    if not n or total <= 0:
        return np.array([1.0, 0.0, 0.0])
    return np.array([1.0, 10 * (with_bad - with_good) / total, min(0.0, np.log(total / (2 * n)) + 1)])


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _fit_logistic(x: np.ndarray, y: np.ndarray, share: float, ridge: float = 1e-2) -> np.ndarray:
    """Newton's method; rows are weighted so that label 1 has the given share."""
    row = np.where(y == 1, share / max(y.mean(), 1e-9), (1 - share) / max(1 - y.mean(), 1e-9))
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = _sigmoid(x @ w)
        gradient = x.T @ (row * (p - y)) + ridge * w
        hessian = (x * (row * p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w))
        step = np.linalg.solve(hessian, gradient)
        w -= step
        if np.abs(step).max() < 1e-8:
            break
    return w


def _pieces(texts: DataFrame, count: int) -> bytes:
    """A dictionary of equally long pieces of about ``count`` texts, each from anywhere in its text."""
    share = max(64, DICTIONARY_BYTES // max(1, count))
    start = F.pmod(F.xxhash64("doc_id", "text"), F.greatest(F.length("text") - share + 1, F.lit(1))) + 1
    found = texts.select("doc_id", F.substring("text", start.cast("int"), F.lit(share)).alias("piece")).collect()
    found.sort(key=lambda r: (r.doc_id * 2654435761 % 2**32, r.doc_id, r.piece))
    return b"".join(r.piece.encode("utf-8", "replace")[:share] for r in found)[:DICTIONARY_BYTES] or b" " * 8


def _measured(texts: DataFrame, good: bytes, bad: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Features and labels of whole texts, measured where the texts are."""

    def start():
        sizes = _sizer(good, bad)
        return lambda texts: list(zip(*(_features(t, *sizes(t)).tolist() for t in texts))) or [[]] * 3

    fields = [StructField(f"x{i}", DoubleType()) for i in range(3)]
    rows = append_columns(texts, ["text"], start, fields).select("quality", "x0", "x1", "x2").collect()
    found = np.array(sorted(map(tuple, rows)), float).reshape(-1, 4)
    return found[:, 1:], found[:, 0]


def fit_quality(docs: DataFrame, labels: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> QualityModel:
    """Fit on at most ``sample_texts`` labelled texts of each label (0 and 1).

    ``docs``: doc_id, text; ``labels``: doc_id, quality. Texts are chosen by a
    hash of their id. Every other one gives a piece to its dictionary; the rest
    calibrate the score by their whole texts, of which only three numbers each
    leave the tasks. Rows without a label or a text are not used; without texts
    of both labels every text scores the share of label 1 (0.5 without any label).
    """
    ranked = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
    counts = {r.quality: r["count"] for r in ranked.groupBy("quality").count().collect()}
    by_hash = (F.xxhash64("doc_id"), F.col("doc_id"))
    chosen = [ranked.where(F.col("quality") == q).orderBy(*by_hash).limit(sample_texts) for q in (0, 1)]
    place = F.row_number().over(Window.partitionBy("quality").orderBy(*by_hash))
    ids = chosen[0].unionByName(chosen[1]).select(F.col("doc_id").alias("labelled_id"), "quality", place.alias("place"))
    texts = (
        docs.select("doc_id", "text")
        .join(F.broadcast(ids), F.col("doc_id") == F.col("labelled_id"))
        .where(F.length("text") > 0)
        .select("doc_id", "quality", "text", (F.col("place") % 2 == 1).alias("in_dictionary"))
    )
    halves = {q: (min(counts.get(q, 0), sample_texts) + 1) // 2 for q in (0, 1)}
    bad, good = (_pieces(texts.where(F.col("in_dictionary") & (F.col("quality") == q)), halves[q]) for q in (0, 1))
    x, y = _measured(texts.where("NOT in_dictionary"), good, bad)
    share = counts.get(1, 0) / max(1, sum(counts.values())) if counts else 0.5
    if len(set(y)) < 2:
        odds = np.log(min(max(share, 0.01), 0.99) / (1 - min(max(share, 0.01), 0.99)))
        return QualityModel(good, bad, (float(odds), 0.0, 0.0))
    return QualityModel(good, bad, tuple(map(float, _fit_logistic(x, y, share))))


def with_quality(docs: DataFrame, model: QualityModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``score`` (probability of the good label) and ``predicted`` (1 from KEEP_SCORE on).

    A missing or empty text gets the score of a text that favours neither dictionary.
    """

    def start():
        score = model.scorer()

        def compute(texts):
            scores = [score(t) for t in texts]
            return [scores, [int(s >= KEEP_SCORE) for s in scores]]

        return compute

    fields = [StructField("score", DoubleType()), StructField("predicted", IntegerType())]
    return append_columns(docs, [text_col], start, fields)


def without_low_quality(docs: DataFrame, model: QualityModel, text_col: str = "text") -> DataFrame:
    """``docs`` without the documents that score less than KEEP_SCORE; all others are unchanged."""
    return rows_where(docs, text_col, lambda df, text: with_quality(df, model, text), F.col("predicted") == 1)


def held_out(id_col: str = "doc_id"):
    """True for the quarter of documents that is never trained on."""
    return F.crc32(F.col(id_col).cast("string")) % 4 == 2


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from the labels of three quarters of them."""
    docs = documents(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out())
    scored = with_quality(docs, fit_quality(docs, labels))
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")
