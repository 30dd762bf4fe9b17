"""The report's output shape: names, order and types of its 166 columns."""

from __future__ import annotations

import datetime as dt

from order_mart.operators.durations import AGEING_HOLIDAY, AGEING_WEEKEND, LEAD_TIMES_HOLIDAY, LEAD_TIMES_WEEKEND
from order_mart.plans.report import REPORT_COLUMN_NAMES, ReportParams, order_item_report
from order_mart.sources.tables import load_inputs

DURATIONS = {n for n, _, _ in AGEING_HOLIDAY + LEAD_TIMES_HOLIDAY + LEAD_TIMES_WEEKEND + AGEING_WEEKEND}
MONEY = {
    "price", "shipping_fees", "original_shipping_fees", "seller_commission", "discount_amount",
    "coupon_rule_discount_amount", "deposit", "shipping_value", "item_value", "cod_fees",
}
KEYS = {"sales_item_key", "order_key", "seller_id", "coupon_rule_key", "product_key", "parent_item_key"}


def test_names_order_and_types(spark, sf001):
    report = order_item_report(load_inputs(spark, sf001), ReportParams(now=dt.datetime(2023, 6, 1, 12)))
    types = dict(report.dtypes)
    assert report.columns == REPORT_COLUMN_NAMES and len(report.columns) == 166
    assert len(DURATIONS) == 53
    for name in DURATIONS:
        assert types[name] == ("double" if name == "rts_to_today_wk" else "int"), name
    for name in MONEY:
        assert types[name] == "decimal(12,2)", name
    for name in KEYS:
        assert types[name] == "bigint", name
    for name in REPORT_COLUMN_NAMES:
        if name.endswith("_time") or name == "item_updated_at_ts":
            assert types[name] == "timestamp_ntz", name
        if name.endswith("_dt") or name.endswith("_date") and name not in DURATIONS:
            assert types[name] == "date", name
    assert types["NIS_Value"] == "int" and types["mobile_order"] == "string"
    assert report.select("last_refresh_time").distinct().collect()[0][0] == dt.datetime(2023, 6, 1, 12)


def test_window_end_filters_nothing(spark, sf001):
    inputs = load_inputs(spark, sf001)
    early = order_item_report(inputs, ReportParams(as_of=dt.date(2022, 1, 1))).count()
    late = order_item_report(inputs, ReportParams(as_of=dt.date(2030, 1, 1))).count()
    assert early == late > 0


def test_rolling_mode_keeps_yesterday_and_later(spark, sf001):
    inputs = load_inputs(spark, sf001)
    rolling = order_item_report(inputs, ReportParams(rolling=True, today=dt.date(2023, 6, 2)))
    fixed = order_item_report(inputs, ReportParams(start=dt.date(2023, 6, 1)))
    cols = [c for c in fixed.columns if c != "last_refresh_time"]
    assert rolling.count() == fixed.count() > 0
    assert rolling.select(*cols).exceptAll(fixed.select(*cols)).count() == 0
