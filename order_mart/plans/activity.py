"""Sellers and products with recent sales, from stored summaries of each day.

A day's summary is a pair of sketches of fixed size, however much was sold.
Sketches of several days merge into one that counts what any of them saw, so a
moving window costs a merge of small rows and no look at old facts.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from order_mart.operators.incremental import DEFAULT_AS_OF, DEFAULT_START
from order_mart.plans.current_items import all_facts
from order_mart.session import checkpoint_root

WINDOW_DAYS = 28
# 2^14 registers: a standard error of 0.8% and at most 16 KiB a sketch.
REGISTERS_LOG2 = 14
COUNTED = {"sellers": "seller_key", "products": "product_key"}


def store_daily_summaries(facts: DataFrame, path: str, run: int) -> None:
    """Append a summary of each creation date of ``facts`` to the table at ``path``.

    A date that is summarised again, in a run with a greater number, replaces
    its earlier summary for all readers; nothing is rewritten.
    """
    sketches = [F.hll_sketch_agg(key, F.lit(REGISTERS_LOG2)).alias(name) for name, key in COUNTED.items()]
    days = facts.where("item_created_at_dt IS NOT NULL").groupBy(F.col("item_created_at_dt").alias("day")).agg(*sketches)
    days.withColumn("run", F.lit(run).cast("bigint")).write.mode("append").parquet(path)


def active_counts(
    spark: SparkSession, path: str, first_day: dt.date, last_day: dt.date, window_days: int = WINDOW_DAYS
) -> DataFrame:
    """Per day the approximate number of sellers and products with sales in the days up to it, from the summaries alone."""
    stored = spark.read.parquet(path).where(F.col("day").between(F.lit(first_day - dt.timedelta(days=window_days - 1)), F.lit(last_day)))
    newest = stored.groupBy("day").agg(*[F.max_by(name, "run").alias(name) for name in COUNTED])
    seen_on = F.explode(F.sequence("day", F.date_add("day", window_days - 1))).alias("activity_date")
    windows = newest.select(seen_on, *COUNTED).groupBy("activity_date")
    counts = windows.agg(*[F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name) for name in COUNTED])
    every_day = spark.range(1).select(F.explode(F.sequence(F.lit(first_day), F.lit(last_day))).alias("activity_date"))
    return every_day.join(counts, "activity_date", "left").select(
        "activity_date", *[F.coalesce(name, F.lit(0)).cast("bigint").alias(name) for name in COUNTED]
    )


def active_sellers_products(
    spark: SparkSession, source_dir: str, first_day: dt.date = DEFAULT_START, last_day: dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """Summaries of all days stored in a new table under the checkpoint folder, and the daily counts read from it."""
    path = f"{checkpoint_root(spark)}/daily_activity/{uuid.uuid4().hex}"
    store_daily_summaries(all_facts(spark, source_dir).select("item_created_at_dt", *COUNTED.values()), path, run=1)
    return active_counts(spark, path, first_day, last_day)
