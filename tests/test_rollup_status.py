"""Open and cancelled items are told by status, whatever dates are missing."""

from __future__ import annotations

from order_mart.plans.rollups import age_open_items, count_cancellations

# Report rows made up for the test: finished items without a date, trailing blanks, a reopened item.
ROWS = [
    (1, "Delivered ", None, None),
    (2, "canceled", None, "late"),
    (3, "CANCELLED ", 4, "late"),
    (4, "shipped", 1, "kept after reopening"),
    (5, None, 12, None),
    (6, "rejected ", 3, None),
]
SCHEMA = "sales_item_key bigint, status string, age int, reason string"


def _report(spark):
    return spark.createDataFrame(ROWS, SCHEMA).selectExpr(
        "sales_item_key", "status", "'PL' AS shipping_by_module", "age AS confirmation_to_date",
        "reason AS last_can_status_reason", "CAST(NULL AS string) AS last_can_status_sub_reason",
        "age AS creation_to_cancel", "age AS confirmed_to_cancel",
    )


def test_open_items_have_no_final_status(spark):
    got = {r.age_bucket: r.open_rows for r in age_open_items(_report(spark)).collect()}
    assert got == {"0-2": 1, "11+": 1}


def test_cancelled_items_need_no_date(spark):
    got = {r.last_can_status_reason: (r.cancelled_rows, r.avg_creation_to_cancel) for r in count_cancellations(_report(spark)).collect()}
    assert got == {"late": (2, 4.0)}
