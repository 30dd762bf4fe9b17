"""Merging runs into the reporting table, and copying a window of a stage."""

from __future__ import annotations

from order_mart.plans.publish import WINDOW_COLUMNS, merged_report, report_stage_window_copy
from order_mart.plans.rollups import report_rows
from tests.compare import normalised

SCHEMA = "sales_item_key bigint, status string"


def test_items_reported_again_replace_all_their_rows(spark):
    # Rows made up for the test: item 1 is reported again, item 2 is not and repeats.
    table = spark.createDataFrame([(1, "old"), (1, "older"), (2, "kept"), (2, "kept")], SCHEMA)
    stage = spark.createDataFrame([(1, "new"), (1, "new"), (3, "first")], SCHEMA)
    merged = merged_report(table, stage)
    expected = [(1, "new"), (1, "new"), (2, "kept"), (2, "kept"), (3, "first")]
    assert sorted(map(tuple, merged.collect())) == expected
    assert sorted(map(tuple, merged_report(merged, stage).collect())) == expected
    assert sorted(map(tuple, merged_report(merged, stage.limit(0)).collect())) == expected


def test_window_copy_holds_the_window_of_the_report(spark, sf001):
    copied = report_stage_window_copy(spark, sf001).collect()
    window = report_rows(spark, sf001).where("item_updated_at_dt <= '2023-06-01'").select(*WINDOW_COLUMNS)
    assert copied and normalised(copied) == normalised(window.collect())
