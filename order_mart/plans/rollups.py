"""Aggregates over the order-item report: daily cube, seller, SLA and category views.

Each rollup reads the report's rows as they are, repeats and join-multiplied
rows included, exactly as a consumer of the staged table would. They are
built on the lazy report plan, so Catalyst prunes every report column and
duration the rollup does not use; only the joins that decide the row count
remain. All aggregates are partial (map-side) first, so a hot seller or
channel does not concentrate rows in one task; distinct counts and
distinct counts go through Spark's two-level distinct aggregation and
percentiles through per-value counts merged map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from order_mart.functions import rules
from order_mart.plans.item_views import item_store_channel
from order_mart.plans.report import ReportParams, order_item_report
from order_mart.session import tune_session
from order_mart.sources.tables import load_inputs



def report_rows(spark: SparkSession, source_dir: str, params: ReportParams = ReportParams()) -> DataFrame:
    """The order-item report over the tables in ``source_dir``.

    Shuffle partitions are sized from the fact table's bytes first.
    """
    inputs = load_inputs(spark, source_dir)
    tune_session(spark, inputs.fact_bytes())
    return order_item_report(inputs, params)


def _count_where(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def _delivered() -> Column:
    return F.col("NIS_Value") == 1


def sales_cube_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report rows, items, delivered rows and value per creation date, channel and fulfilment model."""
    return (
        report_rows(spark, source_dir)
        .groupBy("creation_date", "order_channel", "shipping_by_module")
        .agg(
            F.count(F.lit(1)).alias("report_rows"),
            F.count_distinct("sales_item_key").alias("items"),
            F.sum("NIS_Value").cast("bigint").alias("delivered_rows"),
            F.sum("price").alias("price_total"),
        )
    )


def seller_delivery_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per seller: report rows, delivered rows and their mean weekend-free delivery days."""
    return (
        report_rows(spark, source_dir)
        .groupBy("seller_id")
        .agg(
            F.count(F.lit(1)).alias("report_rows"),
            _count_where(_delivered()).alias("delivered_rows"),
            F.avg(F.when(_delivered(), F.col("creation_to_delivered_wk"))).alias(
                "avg_creation_to_delivered_wk"
            ),
        )
    )


def sla_adherence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per fulfilment model: delivered rows and how many met the customer and seller promise."""
    days = F.col("creation_to_deliver")
    return (
        report_rows(spark, source_dir)
        .where(_delivered())
        .groupBy("shipping_by_module")
        .agg(
            F.count(F.lit(1)).alias("delivered_rows"),
            F.count(days).alias("timed_rows"),
            _count_where(days <= F.col("customer_sla")).alias("met_customer_sla"),
            _count_where(days <= F.col("seller_sla")).alias("met_seller_sla"),
        )
    )


def category_lead_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per product category: delivered rows and mean placement-to-delivery working days."""
    return (
        report_rows(spark, source_dir)
        .groupBy("commercial_cat")
        .agg(
            _count_where(_delivered()).alias("delivered_rows"),
            F.avg(F.when(_delivered(), F.col("placed_to_delivered"))).alias("avg_placed_to_delivered"),
        )
    )


def _value_at_rank(column: str, q: float) -> Column:
    # The value at 1-based rank ceil(q * n) of the group's ascending values.
    return F.expr(f"percentile_disc({q}) WITHIN GROUP (ORDER BY `{column}`)").cast("int")


def lead_time_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Median and 90th percentile of creation-to-delivery days per fulfilment model.

    The percentiles are exact discrete ones (the value at rank ceil(q * n)),
    well within an approximate answer's tolerance. Spark keeps a count per
    distinct value and merges them map-side, so memory follows the few
    hundred distinct day counts, not the group's rows.
    """
    days = F.col("creation_to_delivered_wk")
    return (
        report_rows(spark, source_dir)
        .where(days.isNotNull())
        .groupBy("shipping_by_module")
        .agg(
            F.count(F.lit(1)).alias("n"),
            _value_at_rank("creation_to_delivered_wk", 0.5).alias("p50"),
            _value_at_rank("creation_to_delivered_wk", 0.9).alias("p90"),
        )
    )


def distinct_items_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct sales items per creation month and sales channel, within 5% or exact.

    The count is exact. Spark's HyperLogLog++ sketch misses a 5% bound on
    small groups (it reads 7 items as 6), while the exact count is a
    two-level aggregation (month, channel, item) then (month, channel), each
    level combined map-side, so a hot month or channel stays spread out.
    """
    return (
        report_rows(spark, source_dir)
        .groupBy(F.trunc("creation_date", "month").alias("creation_month"), "order_channel")
        .agg(F.count_distinct("sales_item_key").alias("items_approx"))
    )


def store_channel_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per retail store: extracted rows sold through it, by app, by website and unlabelled."""
    channel = F.col("order_channel")
    return (
        item_store_channel(spark, source_dir)
        .where(F.col("store_key").isNotNull())
        .groupBy("store_key", "store_name")
        .agg(
            _count_where(channel.startswith("App_")).alias("app_rows"),
            _count_where(channel.startswith("Website_")).alias("website_rows"),
            _count_where(channel.isNull()).alias("unlabelled_rows"),
        )
    )


def seller_sla_breaches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per seller: delivered rows timed against the seller promise, breaches and the worst overrun.

    A breach is a delivered row whose working days from creation to delivery
    (holidays excluded) exceed the seller's promise; rows missing either side
    are not timed.
    """
    days, promise = F.col("creation_to_deliver"), F.col("seller_sla")
    timed = days.isNotNull() & promise.isNotNull()
    return (
        report_rows(spark, source_dir)
        .where(_delivered())
        .groupBy("seller_id")
        .agg(
            F.count(F.lit(1)).alias("delivered_rows"),
            _count_where(timed).alias("timed_rows"),
            _count_where(timed & (days > promise)).alias("breached_rows"),
            F.max(F.when(timed & (days > promise), days - promise)).alias("max_overrun_days"),
        )
    )


# Ageing buckets of open items, in working days since confirmation:
# (label, lowest age, highest age), both ends included.
AGE_BUCKETS = [("0-2", 0, 2), ("3-5", 3, 5), ("6-10", 6, 10), ("11+", 11, None)]


def open_item_ageing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Open items per fulfilment model and age bucket, as of the run's as-of date."""
    return age_open_items(report_rows(spark, source_dir))


def age_open_items(report: DataFrame) -> DataFrame:
    """Open rows and items of a report per fulfilment model and age bucket.

    Open means that the status is not a final one (delivered, complete,
    returned, closed, rejected or cancelled), whatever dates are missing. Age
    is the working days from confirmation to the as-of date; never-confirmed
    items form the bucket ``unconfirmed`` and items confirmed after the as-of
    date ``future``.
    """
    age = F.col("confirmation_to_date")
    bucket = F.when(age.isNull(), F.lit("unconfirmed")).when(age < 0, F.lit("future"))
    for label, low, high in AGE_BUCKETS:
        inside = age >= low if high is None else age.between(low, high)
        bucket = bucket.when(inside, F.lit(label))
    return (
        report.where(~rules.has_status("status", rules.FINAL_STATUSES))
        .groupBy("shipping_by_module", bucket.alias("age_bucket"))
        .agg(
            F.count(F.lit(1)).alias("open_rows"),
            F.count_distinct("sales_item_key").alias("items"),
        )
    )


def cancellation_reasons(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per cancellation reason and sub-reason: cancelled rows, items and mean working days to cancel."""
    return count_cancellations(report_rows(spark, source_dir))


def count_cancellations(report: DataFrame) -> DataFrame:
    """Cancelled rows and items of a report per cancellation reason and sub-reason.

    Cancelled rows are those whose status says so, with or without a
    cancellation date; reasons are grouped as stored (NULL is a group). The
    means are of the holiday-aware working days from creation and from
    confirmation to the cancellation, over rows where the duration is known.
    """
    return (
        report.where(rules.has_status("status", rules.CANCELLED_STATUSES))
        .groupBy("last_can_status_reason", "last_can_status_sub_reason")
        .agg(
            F.count(F.lit(1)).alias("cancelled_rows"),
            F.count_distinct("sales_item_key").alias("items"),
            F.avg("creation_to_cancel").alias("avg_creation_to_cancel"),
            F.avg("confirmed_to_cancel").alias("avg_confirmed_to_cancel"),
        )
    )


def dc_weekly_flow(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per week of first DC arrival and fulfilment model: arrivals, deliveries and DC-to-delivery days.

    Weeks start on Monday. Delivered rows are those with the delivered flag;
    the mean is of the holiday-aware working days from first DC arrival to
    delivery over delivered rows where it is known.
    """
    week = F.to_date(F.date_trunc("week", F.col("first_at_dc_dt"))).alias("dc_week")
    return (
        report_rows(spark, source_dir)
        .where(F.col("first_at_dc_dt").isNotNull())
        .groupBy(week, "shipping_by_module")
        .agg(
            F.count(F.lit(1)).alias("dc_rows"),
            _count_where(_delivered()).alias("delivered_rows"),
            F.avg(F.when(_delivered(), F.col("atdc_to_delivered"))).alias("avg_atdc_to_delivered"),
        )
    )
