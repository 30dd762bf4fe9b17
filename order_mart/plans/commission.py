"""Jobs over commission periods: the one that applies to an item, and the days that no period covers.

A period without a start, without an end or ending before it starts covers no
day. SKUs compare exactly.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from order_mart.operators.incremental import DEFAULT_START, updated_since
from order_mart.operators.joins import hot_keys, left_join
from order_mart.schemas import FACT_TABLE
from order_mart.session import checkpoint_root, tune_session
from order_mart.sources.schema_check import require_valid_inputs
from order_mart.sources.tables import Inputs, load_inputs


def _inputs(spark: SparkSession, source_dir: str) -> Inputs:
    inputs = load_inputs(spark, source_dir)
    require_valid_inputs(inputs, (FACT_TABLE, "comm_sub"))
    tune_session(spark, inputs.fact_bytes())
    return inputs


def latest_periods(wanted: DataFrame, periods: DataFrame) -> DataFrame:
    """For each (sku, day) of ``wanted`` the period in force, or else the latest one before: an as-of join.

    ``wanted`` and ``periods`` may repeat rows. Pairs and periods are made
    distinct first, so that the join within a SKU is bounded by days and
    periods, however many items a SKU has. A period without an end is never in
    force; among several the latest start, then the latest end is chosen.
    """
    asked = wanted.select("sku", "day").where("sku IS NOT NULL AND day IS NOT NULL").distinct()
    begun = periods.where("sub_start_date <= coalesce(sub_end_date, sub_start_date)").select(
        F.col("sku").alias("period_sku"), "sub_start_date", "sub_end_date"
    )
    in_force = F.coalesce(F.col("sub_end_date") >= F.col("day"), F.lit(False))
    best = F.max(F.struct(in_force.alias("in_force"), "sub_start_date", F.col("sub_end_date").isNull().alias("open"), "sub_end_date"))
    candidates = asked.join(begun.distinct(), (F.col("sku") == F.col("period_sku")) & (F.col("sub_start_date") <= F.col("day")))
    return candidates.groupBy("sku", "day").agg(best.alias("period"))


def commission_period_in_force(spark: SparkSession, source_dir: str, start: dt.date = DEFAULT_START) -> DataFrame:
    """Every item row updated since ``start`` with its one commission period, or the last that lapsed before it.

    ``coverage`` tells which it is: in_force, open (the period has no end),
    lapsed, with the days since, or none.
    """
    inputs = _inputs(spark, source_dir)
    items = updated_since(inputs.facts, start).select("sales_item_key", "sku", "item_created_at_dt", "seller_commission")
    chosen = latest_periods(items.withColumnRenamed("item_created_at_dt", "day"), inputs.periods)
    chosen = chosen.select(F.col("sku").alias("chosen_sku"), F.col("day").alias("chosen_day"), "period")
    matched = left_join(
        items, chosen, [("sku", "chosen_sku"), ("item_created_at_dt", "chosen_day")], spread_by="sales_item_key"
    )
    period = F.col("period")
    lapsed = F.col("sub_end_date") < F.col("item_created_at_dt")
    return matched.withColumns(
        {"sub_start_date": period["sub_start_date"], "sub_end_date": period["sub_end_date"]}
    ).select(
        "sales_item_key",
        "sku",
        "item_created_at_dt",
        "seller_commission",
        "sub_start_date",
        "sub_end_date",
        F.when(period.isNull(), "none").when(period["open"], "open").when(lapsed, "lapsed").otherwise("in_force").alias("coverage"),
        F.when(lapsed, F.datediff("item_created_at_dt", "sub_end_date")).alias("lapsed_days"),
    )


def unusable_reason() -> Column:
    """Why a commission period covers no day, NULL if it covers some."""
    return (
        F.when(F.col("sub_start_date").isNull(), "no start")
        .when(F.col("sub_end_date").isNull(), "no end")
        .when(F.col("sub_end_date") < F.col("sub_start_date"), "ends before it starts")
    )


def covered_stretches(periods: DataFrame) -> DataFrame:
    """Per SKU the longest runs of successive covered days, by a sweep over the ends of its periods.

    Returns sku, covered_from and covered_to, next_from (the next stretch's
    first day), periods (different ones) and overlap_days (covered by several).
    Days are whole numbers meanwhile, since an end may lie at the last date there is.
    """
    usable = periods.where(unusable_reason().isNull()).select("sku", "sub_start_date", "sub_end_date").distinct()
    ends = F.array(
        F.struct(F.unix_date("sub_start_date").alias("day"), F.lit(1).alias("begun"), F.lit(0).alias("ended")),
        F.struct((F.unix_date("sub_end_date") + 1).alias("day"), F.lit(0).alias("begun"), F.lit(1).alias("ended")),
    )
    days = usable.select("sku", F.inline(ends)).groupBy("sku", "day").agg(F.sum("begun").alias("begun"), F.sum("ended").alias("ended"))
    in_time = Window.partitionBy("sku").orderBy("day")
    depth = days.withColumns({"open": F.sum(F.col("begun") - F.col("ended")).over(in_time), "until": F.lead("day").over(in_time)})
    # A stretch begins where nothing was open before.
    begins = (F.col("open") - F.col("begun") + F.col("ended") == 0).cast("int")
    numbered = depth.withColumn("stretch", F.sum(begins).over(in_time))
    stretches = numbered.groupBy("sku", "stretch").agg(
        F.min("day").alias("first"),
        F.max("day").alias("after"),
        F.sum("begun").alias("periods"),
        F.coalesce(F.sum(F.when(F.col("open") > 1, F.col("until") - F.col("day"))), F.lit(0)).alias("overlap_days"),
    )
    following = F.lead("first").over(Window.partitionBy("sku").orderBy("first"))
    return stretches.select(
        "sku",
        F.date_from_unix_date("first").alias("covered_from"),
        F.date_from_unix_date(F.col("after") - 1).alias("covered_to"),
        F.date_from_unix_date(following).alias("next_from"),
        "periods",
        F.col("overlap_days").cast("bigint").alias("overlap_days"),
    )


def commission_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per SKU its covered stretches, the gaps after them, and the items created in these gaps.

    Periods that cover no day are written aside with the reason, under
    ``commission_coverage/unusable`` of the checkpoint folder.
    """
    inputs = _inputs(spark, source_dir)
    aside = inputs.periods.withColumn("reason", unusable_reason()).where("reason IS NOT NULL")
    aside.write.parquet(f"{checkpoint_root(spark)}/commission_coverage/unusable/{uuid.uuid4().hex}")
    stretches = covered_stretches(inputs.periods)
    gaps = stretches.select(F.col("sku").alias("gap_sku"), "covered_from", "covered_to", "next_from")
    # Copies and versions of an item collapse before the join.
    items = inputs.facts.where("sku IS NOT NULL").select("sku", "item_created_at_dt", "sales_item_key").distinct()
    inside = (F.col("item_created_at_dt") > F.col("covered_to")) & (
        F.col("next_from").isNull() | (F.col("item_created_at_dt") < F.col("next_from"))
    )
    hot = hot_keys(inputs.facts, ["sku"])["sku"]
    uncovered = left_join(items, gaps, [("sku", "gap_sku")], inside, spread_by="sales_item_key", hot=hot)
    counts = (
        uncovered.where("gap_sku IS NOT NULL")
        .groupBy("gap_sku", F.col("covered_from").alias("gap_from"))
        .agg(F.count_distinct("sales_item_key").alias("uncovered_items"))
    )
    same = (F.col("sku") == F.col("gap_sku")) & (F.col("covered_from") == F.col("gap_from"))
    return stretches.join(counts, same, "left").select(
        "sku",
        "covered_from",
        "covered_to",
        "periods",
        "overlap_days",
        (F.datediff("next_from", "covered_to") - 1).cast("bigint").alias("gap_days"),
        F.coalesce("uncovered_items", F.lit(0)).alias("uncovered_items"),
    )
