"""Per-item views of the extract: one slice of the report each.

Every job here takes the folder of the input tables and returns a lazy
DataFrame with one row per extract row (repeats kept) or, for the lookup
views, one row per lookup match. They are the report's rules, durations and
joins in isolation, for checking a single rule or feeding a narrower mart.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from order_mart.functions import rules
from order_mart.functions.workdays import DEFAULT_WEEKEND, WorkCalendar, working_days_between
from order_mart.operators.durations import (
    AGEING_HOLIDAY,
    AGEING_WEEKEND,
    LEAD_TIMES_HOLIDAY,
    LEAD_TIMES_WEEKEND,
    with_durations,
)
from order_mart.operators.enrich import (
    enrich,
    join_effective_dated,
    join_product,
    join_retail_stores,
    retail_store_chain,
)
from order_mart.operators.incremental import DEFAULT_AS_OF, DEFAULT_START, updated_since, updated_since_yesterday
from order_mart.operators.joins import hot_keys
from order_mart.schemas import FACT_TABLE
from order_mart.session import tune_session
from order_mart.sources.schema_check import require_valid_inputs
from order_mart.sources.tables import INPUT_TABLES, Inputs, load_inputs

_WITH_HOLIDAYS = (FACT_TABLE, "public_holidays")
_WITH_STORES = (FACT_TABLE, "retail_app_order_items", "retail_app_employees", "retail_app_stores")


def _inputs(spark: SparkSession, source_dir: str, tables: tuple[str, ...] = INPUT_TABLES) -> Inputs:
    """The inputs, after checking that the listed tables are usable."""
    inputs = load_inputs(spark, source_dir)
    require_valid_inputs(inputs, tables)
    tune_session(spark, inputs.fact_bytes())
    return inputs


def _extract(
    spark: SparkSession, source_dir: str, start: dt.date, tables: tuple[str, ...] = (FACT_TABLE,)
) -> tuple[Inputs, DataFrame]:
    inputs = _inputs(spark, source_dir, tables)
    return inputs, updated_since(inputs.facts, start)


def updated_since_yesterday_rows(
    spark: SparkSession, source_dir: str, today: dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """The extract of a daily run on ``today``: fact rows updated the day before or later."""
    return updated_since_yesterday(_inputs(spark, source_dir, (FACT_TABLE,)).facts, today)


def updated_since_rows(spark: SparkSession, source_dir: str, start: dt.date = DEFAULT_START) -> DataFrame:
    """The extract itself: all fact columns of the rows updated on or after ``start``."""
    return _extract(spark, source_dir, start)[1]


def status_classification(
    spark: SparkSession, source_dir: str, start: dt.date = DEFAULT_START
) -> DataFrame:
    """Operating date and delivered flag of each extracted item, from its final status."""
    _, facts = _extract(spark, source_dir, start)
    return facts.select(
        "sales_item_key",
        "status",
        rules.operating_date("status", "last_del_status_dt", "last_rej_status_dt").alias("operating_dt"),
        rules.delivered_flag("status").alias("NIS_Value"),
    )


def sla_terms(
    spark: SparkSession,
    source_dir: str,
    start: dt.date = DEFAULT_START,
    buffer: int = rules.SELLER_SLA_BUFFER,
) -> DataFrame:
    """The customer's delivery promise and the seller's shorter one."""
    _, facts = _extract(spark, source_dir, start)
    return facts.select(
        "sales_item_key",
        F.col("sla_max_days").alias("customer_sla"),
        rules.seller_sla("sla_max_days", buffer).alias("seller_sla"),
    )


def fulfilment_classification(
    spark: SparkSession,
    source_dir: str,
    start: dt.date = DEFAULT_START,
    own_fleet_label: str = rules.OWN_FLEET_LABEL,
    house_label_sellers: Iterable[int] = rules.HOUSE_LABEL_SELLERS,
) -> DataFrame:
    """Fulfilment model of each item: house label, own fleet, seller or third party."""
    _, facts = _extract(spark, source_dir, start)
    return facts.select(
        "sales_item_key",
        F.col("seller_key").alias("seller_id"),
        "shipping_by",
        rules.fulfilment_model("seller_key", "shipping_by", house_label_sellers, own_fleet_label).alias(
            "shipping_by_module"
        ),
    )


def fee_defaults(spark: SparkSession, source_dir: str, start: dt.date = DEFAULT_START) -> DataFrame:
    """Price and shipping fees with missing values reported as zero; other amounts as stored."""
    _, facts = _extract(spark, source_dir, start)
    return facts.select(
        "sales_item_key",
        *[rules.zero_fill(c).alias(c) for c in rules.ZERO_FILLED],
        "discount_amount",
    )


def _calendar(inputs: Inputs, weekend=DEFAULT_WEEKEND) -> WorkCalendar:
    return WorkCalendar.from_table(inputs.holidays, weekend)


def lead_times_holiday(spark: SparkSession, source_dir: str, start: dt.date = DEFAULT_START) -> DataFrame:
    """Milestone-to-milestone lead times, weekends and public holidays left out."""
    inputs, facts = _extract(spark, source_dir, start, _WITH_HOLIDAYS)
    return with_durations(facts, LEAD_TIMES_HOLIDAY, _calendar(inputs))


def ageing_holiday(
    spark: SparkSession,
    source_dir: str,
    start: dt.date = DEFAULT_START,
    as_of: dt.date = DEFAULT_AS_OF,
) -> DataFrame:
    """Working days from each milestone to the as-of date, weekends and holidays left out."""
    inputs, facts = _extract(spark, source_dir, start, _WITH_HOLIDAYS)
    return with_durations(facts, AGEING_HOLIDAY, _calendar(inputs), as_of=as_of)


def lead_times_weekend(spark: SparkSession, source_dir: str, start: dt.date = DEFAULT_START) -> DataFrame:
    """Milestone-to-milestone lead times including DC and return-to-seller paths, weekends left out."""
    _, facts = _extract(spark, source_dir, start)
    return with_durations(facts, LEAD_TIMES_WEEKEND, WorkCalendar.of(DEFAULT_WEEKEND))


def ageing_weekend(
    spark: SparkSession,
    source_dir: str,
    start: dt.date = DEFAULT_START,
    as_of: dt.date = DEFAULT_AS_OF,
) -> DataFrame:
    """Days from creation, confirmation, ready-to-ship and first DC arrival to the as-of date."""
    _, facts = _extract(spark, source_dir, start)
    return with_durations(facts, AGEING_WEEKEND, WorkCalendar.of(DEFAULT_WEEKEND), as_of=as_of)


def delivery_days_custom_calendar(
    spark: SparkSession,
    source_dir: str,
    start: dt.date = DEFAULT_START,
    weekend: Iterable[str] = ("Saturday", "Sunday"),
    holiday_years: Iterable[int] | None = (2023,),
) -> DataFrame:
    """Creation-to-delivery days under a caller-chosen weekend and holiday list.

    By default the weekend is Saturday and Sunday and the holidays are the
    calendar's dates of 2023 only.
    """
    inputs, facts = _extract(spark, source_dir, start, _WITH_HOLIDAYS)
    weekend = tuple(weekend)
    calendar = WorkCalendar.from_table(inputs.holidays, weekend, years=holiday_years)
    return facts.select(
        "sales_item_key",
        F.col("item_created_at_dt").alias("creation_date"),
        F.col("last_del_status_dt").alias("last_deliver_date"),
        working_days_between("item_created_at_dt", "last_del_status_dt", WorkCalendar.of(weekend)).alias(
            "days_wk"
        ),
        working_days_between("item_created_at_dt", "last_del_status_dt", calendar).alias("days_hol"),
    )


def _with_stores(inputs: Inputs, facts: DataFrame) -> DataFrame:
    chain = retail_store_chain(inputs.app_items, inputs.employees, inputs.stores)
    return join_retail_stores(facts, chain)


def item_store_channel(spark: SparkSession, source_dir: str, start: dt.date = DEFAULT_START) -> DataFrame:
    """Each extracted item's sales channel, with the selling store for retail-app sales."""
    inputs, facts = _extract(spark, source_dir, start, _WITH_STORES)
    return _with_stores(inputs, facts).select(
        "sales_item_key",
        "store_key",
        "store_name",
        rules.order_channel("mobile_order", "store_key", "store_name").alias("order_channel"),
        rules.device_label("mobile_order").alias("mobile_order"),
    )


def channel_delivery_days(
    spark: SparkSession, source_dir: str, start: dt.date = DEFAULT_START
) -> DataFrame:
    """Sales channel and weekend-free creation-to-delivery days of each updated item."""
    inputs, facts = _extract(spark, source_dir, start, _WITH_STORES)
    return _with_stores(inputs, facts).select(
        "sales_item_key",
        rules.order_channel("mobile_order", "store_key", "store_name").alias("order_channel"),
        working_days_between(
            "item_created_at_dt", "last_del_status_dt", WorkCalendar.of(DEFAULT_WEEKEND)
        ).alias("creation_to_delivered_wk"),
    )


def product_enrichment(spark: SparkSession, source_dir: str, start: dt.date = DEFAULT_START) -> DataFrame:
    """Product category levels and material of each extracted item."""
    inputs, facts = _extract(spark, source_dir, start, (FACT_TABLE, "product"))
    hot = hot_keys(facts, ["product_key"])["product_key"]
    return join_product(facts, inputs.product, hot=hot).select(
        "sales_item_key",
        "product_key",
        "commercial_cat",
        F.col("commercial_sub_cat").alias("commercial_subcat"),
        F.col("commercial_sub_sub_cat").alias("commercial_sub_subcat"),
        "commercial_material",
    )


def commission_period_match(
    spark: SparkSession, source_dir: str, start: dt.date = DEFAULT_START
) -> DataFrame:
    """The commission periods of each item's SKU that contain its creation date."""
    inputs, facts = _extract(spark, source_dir, start, (FACT_TABLE, "comm_sub"))
    hot = hot_keys(facts, ["sku"])["sku"]
    return join_effective_dated(facts, inputs.periods, hot=hot).select(
        "sales_item_key", "sku", "item_created_at_dt", "sub_start_date", "sub_end_date"
    )


def enriched_rows(inputs: Inputs, start: dt.date = DEFAULT_START) -> DataFrame:
    """The extract with the six lookups joined, all fact columns kept."""
    facts = updated_since(inputs.facts, start)
    return enrich(
        facts,
        inputs.app_items,
        inputs.employees,
        inputs.stores,
        inputs.product,
        inputs.legacy_ids,
        inputs.periods,
    )


def enriched_items(spark: SparkSession, source_dir: str, start: dt.date = DEFAULT_START) -> DataFrame:
    """The extract joined to the six lookups, with the keys that show each match."""
    return enriched_rows(_inputs(spark, source_dir), start).select(
        "sales_item_key",
        "app_item_key",
        "app_client_key",
        "employee_store_key",
        "store_key",
        F.col("matched_product_key").alias("product_key"),
        "legacy_id",
        "sub_sku",
        "sub_start_date",
        "sub_end_date",
    )
