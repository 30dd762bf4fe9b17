"""Jobs over the course of each item: its status over time, its path through the milestones, its time to delivery.

The fact table keeps earlier versions and exact copies of an item's row. Rows
are combined per item and update time before anything is ordered, so repeated
rows change no result and a much repeated row reaches no task whole.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from order_mart.functions import rules
from order_mart.functions.workdays import days_excl_weekend
from order_mart.operators.incremental import DEFAULT_AS_OF
from order_mart.plans.current_items import all_facts, latest, model_name, model_rank

# Milestones in the order of an item's life, each with its date columns. Two dates of one
# milestone are two visits to it if they differ.
MILESTONES = {
    "placed": ("last_placed_dt",),
    "confirmed": ("last_confirm_status_dt",),
    "in_progress": ("last_inprogress_dt",),
    "ready": ("last_ready_to_ship_dt",),
    "at_dc": ("first_at_dc_dt", "last_at_dc_dt"),
    "shipped": ("last_shipped_dt",),
    "delivered": ("first_del_status_dt", "last_del_status_dt"),
    "rejected": ("last_rej_status_dt",),
    "canceled": ("last_can_status_dt",),
    "being_returned": ("last_being_returned_dt",),
    "returned": ("last_return_status_dt",),
}


def item_status_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every status an item had, with the time from and to which it had it.

    An item's rows with one update time are one version, whose status is the
    last in code point order if they differ. Successive versions whose statuses
    differ in case only are one period. Periods leave no gaps: each ends where
    the next begins, and the current one has no end. An unknown update time
    comes before all others.
    """
    versions = all_facts(spark, source_dir).groupBy("sales_item_key", "item_updated_at_ts").agg(F.max("status").alias("status"))
    in_time = Window.partitionBy("sales_item_key").orderBy(F.asc_nulls_first("item_updated_at_ts"))
    same = F.upper("status").eqNullSafe(F.lag(F.upper("status")).over(in_time)) & (F.row_number().over(in_time) > 1)
    starts = versions.withColumn("same", same).where(~F.col("same"))
    following = F.lead("item_updated_at_ts").over(in_time)  # only an item's first period has an unknown start
    return starts.select(
        "sales_item_key",
        "status",
        F.col("item_updated_at_ts").alias("valid_from"),
        following.alias("valid_to"),
        following.isNull().alias("is_current"),
    )


def milestone_paths(spark: SparkSession, source_dir: str) -> DataFrame:
    """The milestones of items in the order they reached them: how many items took each path, and how long.

    An item counts by its latest rows, with the latest date of each milestone.
    Milestones of one day keep the order of an item's life. A path with a
    milestone that occurs twice is a loop. Items without any milestone share
    the empty path, which has no duration.
    """
    dates = [c for columns in MILESTONES.values() for c in columns]
    items = latest(all_facts(spark, source_dir), ["sales_item_key"], {c: F.max(c) for c in dates})
    visits = []
    for place, (name, columns) in enumerate(MILESTONES.items()):
        first, last = F.col(columns[0]), F.col(columns[-1])
        days = [F.coalesce(first, last)] + ([F.when(first != last, last)] if len(columns) > 1 else [])
        visits += [F.struct(day.alias("day"), F.lit(place).alias("place"), F.lit(name).alias("name")) for day in days]
    taken = F.array_sort(F.filter(F.array(*visits), lambda v: v["day"].isNotNull()))
    names = F.transform("taken", lambda v: v["name"])
    return (
        items.select(taken.alias("taken"))
        .select(
            F.array_join(names, ">").alias("path"),
            (F.size(F.array_distinct(names)) < F.size(names)).alias("has_loop"),
            F.datediff(F.get("taken", F.size("taken") - 1)["day"], F.get("taken", F.lit(0))["day"]).alias("days"),
        )
        .groupBy("path", "has_loop")
        .agg(F.count("*").alias("items"), F.avg("days").alias("avg_days"))
        .select("path", "items", "has_loop", "avg_days")
    )


def delivery_time_curve(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per fulfilment model and number of working days, the share of items not yet delivered by then.

    An item that is open on ``as_of``, or was cancelled or rejected, counts as
    undelivered for as long as it was watched and then leaves the count, so that
    slow items are not forgotten. Items created later, and closed ones of which
    no date tells when, are left out. A row stands for each number of days at
    which some item was delivered.
    """
    items = latest(
        all_facts(spark, source_dir),
        ["sales_item_key"],
        {
            "created": F.min("item_created_at_dt"),
            "delivered": F.min("last_del_status_dt"),
            "canceled": F.min("last_can_status_dt"),
            "rejected": F.min("last_rej_status_dt"),
            "closed": F.bool_and(rules.has_status("status", rules.FINAL_STATUSES)),
            "model": F.min(model_rank()),
        },
    )
    dated = F.coalesce("delivered", "canceled", "rejected").isNotNull()
    watched = items.where((F.col("created") <= F.lit(as_of)) & (dated | ~F.col("closed"))).withColumn(
        "until", F.least("canceled", "rejected", F.lit(as_of))
    )
    in_time = F.coalesce(F.col("delivered") <= F.col("until"), F.lit(False))
    ended = watched.withColumns({"in_time": in_time, "end": F.when(in_time, F.col("delivered")).otherwise(F.col("until"))})
    times = ended.select("model", "in_time", F.greatest(days_excl_weekend("created", "end"), F.lit(0)).alias("days"))
    # One row a model and number of days from here on.
    ends = times.groupBy("model", "days").agg(F.count("*").alias("items"), F.count_if("in_time").alias("delivered"))
    later = Window.partitionBy("model").orderBy(F.desc("days"))
    earlier = Window.partitionBy("model").orderBy("days")
    steps = ends.withColumn("at_risk", F.sum("items").over(later)).where("delivered > 0")
    return steps.select(
        model_name("model").alias("shipping_by_module"),
        F.col("days").cast("int").alias("days"),
        "at_risk",
        "delivered",
        F.product(1 - F.col("delivered") / F.col("at_risk")).over(earlier).alias("undelivered_share"),
    )
