"""The order-item report: one wide row per enriched, recently updated order item.

:func:`order_item_report` is one lazy plan:

    scan facts (date predicate pushed into the scan)
      -> join the six lookups (:func:`order_mart.operators.enrich.enrich`)
      -> projections: working-day numbers, business rules, renames and
       53 working-day durations

There is no Python on the executors, no collect of fact rows and one action
(the write). :func:`refresh_stage` checks the inputs and the stage's
columns, resets the stage and loads the report into it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession

from order_mart.functions import rules
from order_mart.functions.workdays import DEFAULT_WEEKEND, WorkCalendar
from order_mart.operators.durations import (
    AGEING_HOLIDAY,
    AGEING_WEEKEND,
    LEAD_TIMES_HOLIDAY,
    LEAD_TIMES_WEEKEND,
    add_day_numbers,
    duration_sql,
)
from order_mart.operators.enrich import enrich
from order_mart.operators.incremental import (
    DEFAULT_AS_OF,
    DEFAULT_START,
    updated_since,
    updated_since_yesterday,
)
from order_mart.session import tune_session
from order_mart.sources.schema_check import require_valid_inputs
from order_mart.sources.stage import StageTarget, stage_load
from order_mart.sources.tables import Inputs, load_inputs

# The report's 166 columns in order: (output name, source). A source that is
# a column name is passed through under the output name; "=" marks a column
# computed by a rule or a duration.
COMPUTED = "="
REPORT_COLUMNS: list[tuple[str, str]] = [
    ("sales_item_key", "sales_item_key"),
    ("order_key", "order_key"),
    ("creation_date", "item_created_at_dt"),
    ("item_updated_at_ts", "item_updated_at_ts"),
    ("item_updated_at_dt", "item_updated_at_dt"),
    ("operating_dt", COMPUTED),
    ("last_confirm_status_dt", "last_confirm_status_dt"),
    ("order_channel", COMPUTED),
    ("customer_sla", "sla_max_days"),
    ("seller_sla", COMPUTED),
    ("region_name", "region_name"),
    ("last_status", "last_status"),
    ("price", COMPUTED),
    ("sku", "sku"),
    ("url_key", "url_key"),
    ("seller_id", "seller_key"),
    ("seller_name", "seller_name_eg"),
    ("shipping_fees", COMPUTED),
    ("original_shipping_fees", COMPUTED),
    ("shipping_by_module", COMPUTED),
    ("shipping_by", "shipping_by"),
    ("status", "status"),
    ("commercial_cat", "commercial_cat"),
    ("commercial_subcat", "commercial_sub_cat"),
    ("commercial_sub_subcat", "commercial_sub_sub_cat"),
    ("last_status_dt", "last_status_dt"),
    ("last_actual_status_dt", "last_actual_status_dt"),
    ("last_actual_dc_status_dt", "last_actual_dc_status_dt"),
    ("last_dc_status", "last_dc_status"),
    ("last_dc_status_not_blank", "last_dc_status_not_blank"),
    ("last_status_not_blank", "last_status_not_blank"),
    ("payment_method", "payment_method"),
    ("seller_commission", "seller_commission"),
    ("NIS_Value", COMPUTED),
    ("discount_amount", "discount_amount"),
    ("sales_item_rules_applied", "sales_item_rules_applied"),
    ("coupon_rule_key", "coupon_rule_key"),
    ("coupon_code", "coupon_code"),
    ("coupon_rule_name", "coupon_rule_name"),
    ("coupon_type", "coupon_type"),
    ("coupon_rule_discount_amount", "coupon_rule_discount_amount"),
    ("coupon_rule_action", "coupon_rule_action"),
    ("last_deliver_date", "last_del_status_dt"),
    ("last_reject_date", "last_rej_status_dt"),
    ("last_return_status_dt", "last_return_status_dt"),
    ("last_cancel_date", "last_can_status_dt"),
    ("last_ready_to_ship_dt", "last_ready_to_ship_dt"),
    ("last_being_returned_dt", "last_being_returned_dt"),
    ("last_at_dc_dt", "last_at_dc_dt"),
    ("first_at_dc_dt", "first_at_dc_dt"),
    ("last_being_fixed_dt", "last_being_fixed_dt"),
    ("last_refunded_dt", "last_refunded_dt"),
    ("last_shipped_dt", "last_shipped_dt"),
    ("last_inprogress_dt", "last_inprogress_dt"),
    ("last_being_exchanged_dt", "last_being_exchanged_dt"),
    ("last_dc_canceled_dt", "last_dc_canceled_dt"),
    ("last_dc_returned_to_seller_dt", "last_dc_returned_to_seller_dt"),
    ("last_dc_scheduled_dt", "last_dc_scheduled_dt"),
    ("last_dc_returned_dt", "last_dc_returned_dt"),
    ("last_c_delivered_dt", "last_c_delivered_dt"),
    ("last_dc_received_dt", "last_dc_received_dt"),
    ("last_dc_intransit_dt", "last_dc_intransit_dt"),
    ("last_dc_rejected_dt", "last_dc_rejected_dt"),
    ("last_placed_dt", "last_placed_dt"),
    ("confirmation_to_date", COMPUTED),
    ("inprogress_to_date", COMPUTED),
    ("rts_to_date", COMPUTED),
    ("first_at_dc_to_date", COMPUTED),
    ("last_at_dc_to_date", COMPUTED),
    ("creation_to_date", COMPUTED),
    ("places_to_confirmed", COMPUTED),
    ("confirmed_to_inprogress", COMPUTED),
    ("inprogress_to_rts", COMPUTED),
    ("rts_to_delivered", COMPUTED),
    ("rts_to_atdc", COMPUTED),
    ("placed_to_delivered", COMPUTED),
    ("confirmed_to_delivered", COMPUTED),
    ("atdc_to_delivered", COMPUTED),
    ("inprogress_to_delivered", COMPUTED),
    ("atdc_to_dccanceled_wk", COMPUTED),
    ("atdc_to_dcreturned_wk", COMPUTED),
    ("atdc_to_dcscheduled_wk", COMPUTED),
    ("atdc_to_delivered_wk", COMPUTED),
    ("atdc_to_rejection_wk", COMPUTED),
    ("atdc_to_returned_wk", COMPUTED),
    ("beingreturn_to_dcreturned_wk", COMPUTED),
    ("beingreturn_to_returned_wk", COMPUTED),
    ("creation_to_atdc_wk", COMPUTED),
    ("creation_to_canceled_wk", COMPUTED),
    ("creation_to_confirmed_wk", COMPUTED),
    ("creation_to_dcreturned_wk", COMPUTED),
    ("creation_to_delivered_wk", COMPUTED),
    ("creation_to_rejection_wk", COMPUTED),
    ("creation_to_returned_wk", COMPUTED),
    ("dccancled_to_dcreturntoseller_wk", COMPUTED),
    ("dcrejected_to_dcreturntoseller_wk", COMPUTED),
    ("dcreturned_to_dcreturntoseller_wk", COMPUTED),
    ("inprogress_to_readytoship_wk", COMPUTED),
    ("inprogress_to_delivered_wk", COMPUTED),
    ("readytoship_to_atdc_wk", COMPUTED),
    ("readytoship_to_delivered_wk", COMPUTED),
    ("rejected_to_dcrejected_wk", COMPUTED),
    ("returned_to_dcreturned_wk", COMPUTED),
    ("atdc_to_today_wk", COMPUTED),
    ("beingreturned_to_returntoseller_wk", COMPUTED),
    ("confirmed_to_inprogess_wk", COMPUTED),
    ("confirmed_to_today_wk", COMPUTED),
    ("creation_to_today_wk", COMPUTED),
    ("product_key", "product_key"),
    ("mobile_order", COMPUTED),
    ("store_name", "store_name"),
    ("owner_name", "owner_name"),
    ("last_refresh_time", COMPUTED),
    ("deposit", "deposit"),
    ("creation_to_confirmed", COMPUTED),
    ("rts_to_shipped", COMPUTED),
    ("shipped_to_deliver", COMPUTED),
    ("creation_to_deliver", COMPUTED),
    ("creation_to_reject", COMPUTED),
    ("beingreturned_to_returned", COMPUTED),
    ("creation_to_cancel", COMPUTED),
    ("confirmed_to_cancel", COMPUTED),
    ("last_status_reason", "last_status_reason"),
    ("last_status_sub_reason", "last_status_sub_reason"),
    ("last_can_status_reason", "last_can_status_reason"),
    ("last_can_status_sub_reason", "last_can_status_sub_reason"),
    ("last_rej_status_reason", "last_rej_status_reason"),
    ("last_rej_status_sub_reason", "last_rej_status_sub_reason"),
    ("last_return_status_reason", "last_return_status_reason"),
    ("last_return_status_sub_reason", "last_return_status_sub_reason"),
    ("address_region", "address_region"),
    ("address_city", "address_city"),
    ("rts_to_today_wk", COMPUTED),
    ("commercial_material", "commercial_material"),
    ("shipping_value", "shipping_value"),
    ("item_value", "item_value"),
    ("is_shipping_inclusive", "is_shipping_inclusive"),
    ("parent_item_key", "parent_item_key"),
    ("creation_time", "item_created_at_ts"),
    ("last_status_time", "last_status_time"),
    ("last_status_agent", "last_status_agent"),
    ("last_deliver_time", "last_del_status_time"),
    ("last_deliver_agent", "last_del_status_agent"),
    ("last_cancel_time", "last_can_status_time"),
    ("last_cancel_agent", "last_can_status_agent"),
    ("last_reject_time", "last_rej_status_time"),
    ("last_reject_agent", "last_rej_status_agent"),
    ("last_return_status_time", "last_return_status_time"),
    ("last_return_status_agent", "last_return_status_agent"),
    ("last_confirm_status_time", "last_confirm_status_time"),
    ("last_confirm_status_agent", "last_confirm_status_agent"),
    ("last_ready_to_ship_time", "last_ready_to_ship_time"),
    ("last_ready_to_ship_agent", "last_ready_to_ship_agent"),
    ("last_being_returned_time", "last_being_returned_time"),
    ("last_being_returned_agent", "last_being_returned_agent"),
    ("first_at_dc_time", "first_at_dc_time"),
    ("first_at_dc_agent", "first_at_dc_agent"),
    ("last_shipped_time", "last_shipped_time"),
    ("last_shipped_agent", "last_shipped_agent"),
    ("last_inprogress_time", "last_inprogress_time"),
    ("last_inprogress_agent", "last_inprogress_agent"),
    ("creation_date_dt", "item_created_at_dt"),
    ("cod_fees", "cod_fees"),
    ("first_deliver_date", "first_del_status_dt"),
    ("first_deliver_time", "first_del_status_time"),
    ("first_deliver_agent", "first_del_status_agent"),
]

REPORT_COLUMN_NAMES = [name for name, _ in REPORT_COLUMNS]


@dataclass(frozen=True)
class ReportParams:
    """Parameters of one report run.

    ``start`` bounds the extract (items updated on or after it); with
    ``rolling`` the extract is instead "updated since yesterday" relative to
    ``today`` (default: the session's current date). ``as_of`` is the end
    date of the ageing columns and filters nothing. ``now`` fixes the refresh
    stamp, by default the session clock.
    """

    start: dt.date = DEFAULT_START
    as_of: dt.date = DEFAULT_AS_OF
    weekend: tuple[str | int, ...] = DEFAULT_WEEKEND
    house_label_sellers: tuple[int, ...] = rules.HOUSE_LABEL_SELLERS
    own_fleet_label: str = rules.OWN_FLEET_LABEL
    sla_buffer: int = rules.SELLER_SLA_BUFFER
    rolling: bool = False
    today: dt.date | None = None
    now: dt.datetime | None = None
    durations_holiday: tuple[tuple[str, str, str], ...] = field(
        default_factory=lambda: tuple(AGEING_HOLIDAY + LEAD_TIMES_HOLIDAY)
    )
    durations_weekend: tuple[tuple[str, str, str], ...] = field(
        default_factory=lambda: tuple(LEAD_TIMES_WEEKEND + AGEING_WEEKEND)
    )


def extract(inputs: Inputs, params: ReportParams = ReportParams()) -> DataFrame:
    """The fact rows of the run window (repeats kept)."""
    return run_window(inputs.facts, params)


def run_window(facts: DataFrame, params: ReportParams) -> DataFrame:
    """The rows of ``facts``, stored or streaming, that one run reports."""
    if params.rolling:
        return updated_since_yesterday(facts, params.today)
    return updated_since(facts, params.start)


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def report_rule_columns(params: ReportParams) -> dict[str, Column]:
    """The report's business-rule columns by name, over enriched extract rows."""
    cols: dict[str, Column] = {
        "operating_dt": rules.operating_date("status", "last_del_status_dt", "last_rej_status_dt"),
        "order_channel": rules.order_channel("mobile_order", "store_key", "store_name"),
        "seller_sla": rules.seller_sla("sla_max_days", params.sla_buffer),
        "shipping_by_module": rules.fulfilment_model(
            "seller_key", "shipping_by", params.house_label_sellers, params.own_fleet_label
        ),
        "NIS_Value": rules.delivered_flag("status"),
        "mobile_order": rules.device_label("mobile_order"),
        "last_refresh_time": rules.refresh_stamp(params.now),
    }
    for name in rules.ZERO_FILLED:
        cols[name] = rules.zero_fill(name)
    return cols


def project_report(enriched: DataFrame, params: ReportParams, calendar: WorkCalendar) -> DataFrame:
    """The 166 report columns, in order, from enriched extract rows.

    Three projections that Catalyst merges where it pays: the working-day
    number of every milestone (each computed once per row), the rule
    columns, and the final column list, given to Spark in one call.
    """
    weekend_calendar = calendar.without_holidays()
    enriched, holiday_numbers = add_day_numbers(enriched, params.durations_holiday, calendar, "hol")
    enriched, weekend_numbers = add_day_numbers(enriched, params.durations_weekend, weekend_calendar, "wk")
    rule_cols = report_rule_columns(params)
    enriched = enriched.select("*", *[c.alias(f"__rule_{n}") for n, c in rule_cols.items()])
    durations = duration_sql(params.durations_holiday, calendar, params.as_of, holiday_numbers)
    durations.update(
        duration_sql(params.durations_weekend, weekend_calendar, params.as_of, weekend_numbers)
    )
    columns = []
    for name, source in REPORT_COLUMNS:
        if source != COMPUTED:
            columns.append((name, _quoted(source)))
        elif name in rule_cols:
            columns.append((name, _quoted("__rule_" + name)))
        else:
            columns.append((name, durations[name]))
    return select_rename(enriched, columns)


def select_rename(df: DataFrame, columns: list[tuple[str, str]]) -> DataFrame:
    """Select and order the output: (output name, SQL expression) pairs, in one call.

    A pass-through column is its quoted source name; a rename is the same
    with another output name.
    """
    return df.selectExpr(*[f"{expr} AS {_quoted(name)}" for name, expr in columns])


def report_calendar(inputs: Inputs, params: ReportParams = ReportParams()) -> WorkCalendar:
    return WorkCalendar.from_table(inputs.holidays, params.weekend)


def enriched_extract(inputs: Inputs, params: ReportParams = ReportParams()) -> DataFrame:
    """The extract with all six lookups joined (rows multiplied by matches)."""
    return enrich(
        extract(inputs, params),
        inputs.app_items,
        inputs.employees,
        inputs.stores,
        inputs.product,
        inputs.legacy_ids,
        inputs.periods,
    )


def order_item_report(
    inputs: Inputs,
    params: ReportParams = ReportParams(),
    calendar: WorkCalendar | None = None,
    validate: bool = True,
) -> DataFrame:
    """The full report: extract, six left joins, rules and durations; 166 columns.

    With ``validate`` the input schemas are checked first and the run stops
    on any missing or unusable column.
    """
    if validate:
        require_valid_inputs(inputs)
    if calendar is not None:
        return project_report(enriched_extract(inputs, params), params, calendar)
    # The holiday collect runs while the enrichment's own checks (hot keys,
    # broadcast sizes) run; they are independent small jobs.
    with ThreadPoolExecutor(max_workers=1) as pool:
        pending = pool.submit(report_calendar, inputs, params)
        enriched = enriched_extract(inputs, params)
        return project_report(enriched, params, pending.result())


def refresh_stage(
    spark: SparkSession,
    location: str,
    target: StageTarget,
    stage: StageTarget,
    params: ReportParams = ReportParams(),
    fmt: str = "parquet",
    holidays: Iterable[dt.date] | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Build the report, create ``stage`` with ``target``'s columns and load it.

    The inputs and the column alignment are checked first, and either
    problem stops the run before anything is written. Each run names a fresh
    stage (see :func:`order_mart.sources.stage.run_stage`); an existing stage
    is an error and is left as it is. The target itself is never written.
    ``options`` go to the reader of the inputs, such as the URL and user of a
    database. Returns the stage as read back.
    """
    inputs = load_inputs(spark, location, fmt, options)
    tune_session(spark, inputs.fact_bytes())
    calendar = WorkCalendar.of(params.weekend, holidays) if holidays is not None else None
    report = order_item_report(inputs, params, calendar)
    return stage_load(spark, report, target, stage)
