"""Hard negatives for contrastive training, by a vertical scan over dimensions.

For an anchor vector, its positives are the nearest vectors of its own label. A
hard negative is a near vector of another label whose score lies in a window
below the positive's: close enough to teach something, not so close that it is
probably mislabelled.

Rows are dealt into blocks that hold one column per dimension. An anchor reads
the columns in descending order of its own components, so that the largest
contributions come first. What the columns still unread can add, at least and at
most, follows from each column's extremes; rows whose score can no longer reach
a window, or can no longer be among its first, leave the bitmap of candidates.
The few rows left at the end have exact scores.

Each anchor meets every block once to find its positives and once to find its
negatives. A block answers with no more rows than are asked for.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from order_mart.llm.common import chunk_count, written

POSITIVES, NEGATIVES = 5, 10
# A negative's score is at least and at most this percentage of the positive's.
LOWEST, HIGHEST = 30, 90
# Components are compared as whole multiples of 1 / SCALE.
SCALE = 256
# Components beyond this size could overflow a 64-bit score.
LARGEST = 2.0**20

BLOCK_ROWS = 8192
ANCHOR_ROWS = 16384
# Columns read between two looks at the candidates.
COLUMNS_AT_ONCE = 8

# Decides which candidates stay, given the least and the greatest score each may still have.
Keep = Callable[[np.ndarray, np.ndarray], np.ndarray]


class Block:
    """Rows of one block as one column of whole numbers per dimension."""

    def __init__(self, rows: pa.Table):
        rows = rows.sort_by("vec_id")
        self.ids = rows.column("vec_id").to_numpy()
        self.labels = rows.column("label").to_numpy()
        self.columns = np.ascontiguousarray(_vectors(rows).T)
        self.least, self.most = self.columns.min(axis=1), self.columns.max(axis=1)

    def scan(self, anchor: np.ndarray, rows: np.ndarray, keep: Keep) -> tuple[np.ndarray, np.ndarray]:
        """Those of ``rows`` that ``keep`` lets through to the end, and their exact scores."""
        order = np.argsort(-np.abs(anchor), kind="stable")
        ends = np.stack([anchor * self.least, anchor * self.most])[:, order]
        # What all columns from the k-th on can add.
        low, high = (np.r_[np.cumsum(e[::-1])[::-1], 0] for e in (ends.min(axis=0), ends.max(axis=0)))
        scores = np.zeros(len(rows), np.int64)
        for k in range(0, len(order), COLUMNS_AT_ONCE):
            if not len(rows):
                break
            for d in order[k : k + COLUMNS_AT_ONCE]:
                scores += anchor[d] * self.columns[d][rows]
            read = min(k + COLUMNS_AT_ONCE, len(order))
            stay = keep(scores + low[read], scores + high[read])
            rows, scores = rows[stay], scores[stay]
        return rows, scores


def _vectors(table: pa.Table) -> np.ndarray:
    flat = table.column("embedding").combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return np.floor(SCALE * flat.astype(np.float64)).astype(np.int64).reshape(table.num_rows, -1)


def _nth(scores: np.ndarray, n: int) -> int | None:
    """The n-th greatest score, if there are so many."""
    return int(np.partition(scores, -n)[-n]) if len(scores) >= n else None


def among_first(n: int) -> Keep:
    """Candidates that may be among the ``n`` greatest scores; ties stay."""

    def keep(low: np.ndarray, high: np.ndarray) -> np.ndarray:
        least = _nth(low, n)
        return np.ones(len(low), bool) if least is None else high >= least

    return keep


def in_windows(windows: list[tuple[int, int]], n: int) -> Keep:
    """Candidates that may be among the ``n`` greatest scores of one of the windows (from, to)."""

    def keep(low: np.ndarray, high: np.ndarray) -> np.ndarray:
        stay = np.zeros(len(low), bool)
        for start, end in windows:
            certain = low[(low >= start) & (high <= end)]
            stay |= (high >= max(start, _nth(certain, n) or start)) & (low <= end)
        return stay

    return keep


def first_rows(ids: np.ndarray, scores: np.ndarray, n: int) -> np.ndarray:
    """Indices of the ``n`` greatest scores, smaller ids first where they tie."""
    return np.lexsort((ids, -scores))[:n]


NEAREST = "anchor_id long, positive_id long, positive_score long"


def _find_positives(n: int):
    def run(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        found = [np.zeros((3, 0), np.int64)]
        if rows.num_rows and anchors.num_rows:
            block = Block(rows)
            of_label = {label: np.flatnonzero(block.labels == label) for label in np.unique(block.labels)}
            for anchor_id, label, anchor in zip(
                anchors.column("vec_id").to_pylist(), anchors.column("label").to_pylist(), _vectors(anchors)
            ):
                same = of_label.get(label, np.zeros(0, np.int64))
                at, scores = block.scan(anchor, same[block.ids[same] != anchor_id], among_first(n))
                best = first_rows(block.ids[at], scores, n)
                found.append(np.stack([np.full(len(best), anchor_id), block.ids[at[best]], scores[best]]))
        return pa.table(dict(zip(("anchor_id", "positive_id", "positive_score"), np.concatenate(found, axis=1))))

    return run


NEGATIVE = f"{NEAREST}, negative_id long, negative_score long"


def score_window(positive_score: int, lowest: int, highest: int) -> tuple[int, int]:
    """The least and the greatest whole score between two percentages of a positive's."""
    return -(-lowest * positive_score // 100), highest * positive_score // 100


def _find_negatives(n: int, lowest: int, highest: int):
    def run(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        found = [np.zeros((5, 0), np.int64)]
        if rows.num_rows and anchors.num_rows:
            block = Block(rows)
            others = {label: np.flatnonzero(block.labels != label) for label in set(anchors.column("label").to_pylist())}
            for anchor_id, label, positives, anchor in zip(
                *(anchors.column(c).to_pylist() for c in ("vec_id", "label", "positives")), _vectors(anchors)
            ):
                windows = {p["score"]: score_window(p["score"], lowest, highest) for p in positives}
                at, scores = block.scan(anchor, others[label], in_windows(list(set(windows.values())), n))
                for p in positives:
                    start, end = windows[p["score"]]
                    inside = np.flatnonzero((scores >= start) & (scores <= end))
                    best = inside[first_rows(block.ids[at[inside]], scores[inside], n)]
                    told = [np.full(len(best), x) for x in (anchor_id, p["id"], p["score"])]
                    found.append(np.stack([*told, block.ids[at[best]], scores[best]]))
        names = [c.split()[0] for c in NEGATIVE.split(", ")]
        return pa.table(dict(zip(names, np.concatenate(found, axis=1))))

    return run


def usable() -> Column:
    """True for rows with an id, a label and a vector of finite components no larger than LARGEST."""
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) <= LARGEST))
    return F.coalesce(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0) & sound, F.lit(False))


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    lowest: int = LOWEST,
    highest: int = HIGHEST,
    block_rows: int = BLOCK_ROWS,
    anchor_rows: int = ANCHOR_ROWS,
) -> DataFrame:
    """For each anchor and each of its first positives, the first negatives in the positive's window.

    ``vectors``: vec_id, embedding, label; ``is_anchor`` is a condition on vec_id.
    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score
    and negative_score. Greater scores come first, then smaller ids. Rows that
    are not :func:`usable` take no part; vectors of different length never meet;
    of rows that share an id the one with the smallest label and vector stands
    for all. An anchor without positives, or a positive without negatives in its
    window (always so below a score of 0), has no rows. Other columns are ignored.
    """
    known = vectors.where(usable()).groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row"))
    rows = written(
        known.select("vec_id", "row.label", "row.embedding", F.size("row.embedding").alias("dimensions"), is_anchor.alias("is_anchor")),
        "vectors",
    )
    size = rows.agg(F.count("*").alias("rows"), F.count_if("is_anchor").alias("anchors")).first()
    blocks, slices = chunk_count(size["rows"], block_rows), chunk_count(size["anchors"], anchor_rows)
    key = ["dimensions", "block", "slice"]

    def dealt(df: DataFrame, own: str, count: int, other: str, others: int) -> DataFrame:
        """Each row in its own block or slice, once for every slice or block that it meets."""
        place = F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int").alias(own)
        return df.select("*", place, F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other))

    base = dealt(rows.select("vec_id", "label", "embedding", "dimensions"), "block", blocks, "slice", slices).groupBy(*key)
    anchors = rows.where("is_anchor").drop("is_anchor")
    near = base.cogroup(dealt(anchors, "slice", slices, "block", blocks).groupBy(*key)).applyInArrow(_find_positives(positives), NEAREST)
    by_score = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    chosen = near.withColumn("place", F.row_number().over(by_score)).where(F.col("place") <= positives)
    listed = chosen.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct(F.col("positive_id").alias("id"), F.col("positive_score").alias("score"))).alias("positives")
    )
    asked = written(anchors.join(listed, "vec_id"), "anchors")
    far = base.cogroup(dealt(asked, "slice", slices, "block", blocks).groupBy(*key)).applyInArrow(
        _find_negatives(negatives, lowest, highest), NEGATIVE
    )
    by_score = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    ranked = far.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def embedding_hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every hundredth embedding, every seventh row standing in for a mislabelled one."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    shifted = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return mine_hard_negatives(vectors.withColumn("label", shifted), F.col("vec_id") % 100 == 0)
