"""Left outer joins that hold up at scale.

Three hazards of the report's joins are handled here rather than at every call:

* **NULL keys.** A shuffle join sends every row whose key is NULL to the same
  reducer, although such rows can never match. Fact rows without a SKU or a
  product would pile up in one task. :func:`left_join` adds a bucket to the
  join key: 0 for rows with a key, a hash bucket of ``spread_by`` for rows
  without one. Rows with a key are partitioned exactly as before; keyless rows
  spread over ``NULL_BUCKETS`` tasks and come out NULL-extended.
* **Hot keys.** A key that holds a large share of the left rows (a
  best-selling product) would also land in one task. Given the hot key
  values (:func:`hot_keys` finds them from a sample), the left rows of those
  keys get a salt bucket from ``spread_by`` and the right rows of those keys
  are replicated once per salt, so each hot key is joined by ``HOT_SALTS``
  tasks. Only the hot keys' right rows are copied.
* **Broadcasts.** Only a side whose row count was checked against a bound is
  broadcast (:func:`bounded_broadcast`); beyond the bound the join stays a
  shuffle join, and adaptive execution may still broadcast it at run time or
  split skewed partitions.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Partitions over which rows with a NULL join key are spread.
NULL_BUCKETS = 64

# Tasks over which each hot key's left rows are spread.
HOT_SALTS = 32
# Hot-key detection: the share of the sample a key must hold, or the shuffle
# partitions it must fill if that is less, the fewest sampled rows that count,
# and the sampled fraction.
HOT_MIN_SHARE = 0.002
HOT_MIN_PARTITIONS = 4
HOT_MIN_SAMPLED_ROWS = 50
HOT_SAMPLE_FRACTION = 0.01

# Largest lookup that is broadcast, in rows and in bytes of its values.
BROADCAST_MAX_ROWS = 2_000_000
BROADCAST_MAX_BYTES = 256 * 1024 * 1024

_LEFT_BUCKET = "__null_bucket_left"
_RIGHT_BUCKET = "__null_bucket_right"


def bounded_broadcast(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """``df`` with a broadcast hint if it has at most ``max_rows`` rows.

    The count stops after ``max_rows + 1`` rows, so the check stays cheap for
    the small dimensions it is meant for. A larger table is returned without
    a hint and joined by shuffle.
    """
    return F.broadcast(df) if within_rows([df], max_rows)[0] else df


def within_rows(dfs: Sequence[DataFrame], max_rows: int | None = None) -> list[bool]:
    """Whether each frame is small enough to broadcast, measured in one job.

    Each frame is read only up to ``max_rows + 1`` rows; the bound defaults
    to ``BROADCAST_MAX_ROWS``. Its values may take ``BROADCAST_MAX_BYTES``.
    """
    max_rows = BROADCAST_MAX_ROWS if max_rows is None else max_rows
    capped = [df.select(F.lit(i).alias("i"), _row_bytes(df).alias("b")).limit(max_rows + 1) for i, df in enumerate(dfs)]
    tagged = reduce(lambda a, b: a.unionByName(b), capped)
    sizes = tagged.groupBy("i").agg(F.count(F.lit(1)).alias("n"), F.sum("b").alias("b")).collect()
    large = {r.i for r in sizes if r.n > max_rows or r.b > BROADCAST_MAX_BYTES}
    return [i not in large for i in range(len(dfs))]


def _row_bytes(df: DataFrame) -> Column:
    texts = [F.coalesce(F.octet_length(f.name), F.lit(0)) for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    return reduce(lambda a, b: a + b, texts, F.lit(16 * len(df.columns))).cast("bigint")


def hot_keys(
    df: DataFrame,
    columns: Sequence[str],
    sample_fraction: float | None = None,
    min_share: float | None = None,
    min_sampled_rows: int | None = None,
) -> dict[str, list]:
    """Per column, the non-NULL values that hold at least ``min_share`` of a row sample.

    One small job over a deterministic sample of ``columns``: a rollup of
    counts per (column, value), combined map-side, whose per-column subtotals
    are the largest counts of all. Only so many values can hold the share, and
    no more than these and the subtotals reach the driver. The sample
    only decides which keys get salted; no row is dropped from any result.
    Unset limits take the module's ``HOT_*`` settings.
    """
    sample_fraction = HOT_SAMPLE_FRACTION if sample_fraction is None else sample_fraction
    if min_share is None:
        partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        min_share = min(HOT_MIN_SHARE, HOT_MIN_PARTITIONS / partitions)
    min_sampled_rows = HOT_MIN_SAMPLED_ROWS if min_sampled_rows is None else min_sampled_rows
    tagged = F.array(
        *[F.struct(F.lit(i).alias("c"), F.col(c).cast("string").alias("k")) for i, c in enumerate(columns)]
    )
    counts = (
        df.select(*columns)
        .sample(fraction=sample_fraction, seed=17)
        .select(F.inline(tagged))
        .where(F.col("k").isNotNull())
        .rollup("c", "k")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("c").isNotNull() & (F.col("n") >= min_sampled_rows))
        .orderBy(F.col("n").desc())
        .limit(len(columns) * (1 + math.ceil(1 / min_share)))
    )
    rows = counts.collect()
    totals = {r.c: r.n for r in rows if r.k is None}
    types = {f.name: f.dataType for f in df.schema.fields}
    out: dict[str, list] = {c: [] for c in columns}
    for row in rows:
        if row.k is None or row.n < min_share * totals[row.c]:
            continue
        column = columns[row.c]
        integral = isinstance(types[column], (T.LongType, T.IntegerType, T.ShortType, T.ByteType))
        out[column].append(int(row.k) if integral else row.k)
    return out


def left_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[tuple[str, str]],
    condition: Column | None = None,
    spread_by: str | Column | None = None,
    hot: Sequence | None = None,
) -> DataFrame:
    """``left`` LEFT OUTER JOIN ``right`` on equal key pairs and an optional condition.

    Every left row survives; several matches give several rows. Column names
    of the two sides must be distinct. With ``spread_by`` (a left column
    or expression that differs between rows of one key), left rows whose key is NULL are spread over ``NULL_BUCKETS``
    partitions instead of one, and left rows whose (single) key is in ``hot``
    over ``HOT_SALTS`` partitions.
    """
    on = reduce(lambda a, b: a & b, [F.col(lk) == F.col(rk) for lk, rk in keys])
    if condition is not None:
        on = on & condition
    if spread_by is None:
        return left.join(right, on, "left")
    hot = list(hot or [])
    if hot and len(keys) != 1:
        raise ValueError("hot keys need a single join key")

    spread_hash = F.xxhash64(spread_by)
    spread = F.pmod(spread_hash, F.lit(NULL_BUCKETS))
    any_null = reduce(lambda a, b: a | b, [F.col(lk).isNull() for lk, _ in keys])
    left_bucket = F.when(any_null, spread)
    if hot:
        left_bucket = left_bucket.when(
            F.col(keys[0][0]).isin(hot), F.pmod(spread_hash, F.lit(HOT_SALTS))
        )
    left = left.withColumn(_LEFT_BUCKET, left_bucket.otherwise(F.lit(0)).cast("int"))
    # Right rows with a NULL key never match, so they are dropped up front and
    # every remaining right row sits in bucket 0, or in every salt bucket for a
    # hot key. The 0 is written as pmod(hash(key), 1) rather than a literal: a
    # literal would be folded into the join condition and drop out of the
    # shuffle key.
    right_keys = [F.col(rk).isNotNull() for _, rk in keys]
    right = right.where(reduce(lambda a, b: a & b, right_keys))
    zero = F.pmod(F.xxhash64(*[F.col(rk) for _, rk in keys]), F.lit(1)).cast("int")
    if hot:
        salts = F.sequence(F.lit(0), F.lit(HOT_SALTS - 1))
        buckets = F.when(F.col(keys[0][1]).isin(hot), salts).otherwise(F.array(zero))
        right = right.withColumn(_RIGHT_BUCKET, F.explode(buckets))
    else:
        right = right.withColumn(_RIGHT_BUCKET, zero)
    on = on & (F.col(_LEFT_BUCKET) == F.col(_RIGHT_BUCKET))
    return left.join(right, on, "left").drop(_LEFT_BUCKET, _RIGHT_BUCKET)
