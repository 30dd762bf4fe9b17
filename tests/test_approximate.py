"""Approximate rollups stay within their stated tolerance of the exact answer."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from order_mart.plans.rollups import distinct_items_approx, lead_time_percentiles, report_rows


def test_percentiles_within_one_percent_of_rank(spark, sf01):
    report = report_rows(spark, sf01).where(F.col("creation_to_delivered_wk").isNotNull())
    values: dict = {}
    for r in report.select("shipping_by_module", "creation_to_delivered_wk").collect():
        values.setdefault(r.shipping_by_module, []).append(r.creation_to_delivered_wk)
    for row in lead_time_percentiles(spark, sf01).collect():
        group = sorted(values[row.shipping_by_module])
        n = len(group)
        assert row.n == n
        for q, got in ((0.5, row.p50), (0.9, row.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(group) if v == got]
            assert any(abs(r - target) <= 0.01 * n for r in ranks), (row.shipping_by_module, q)


def test_distinct_items_within_five_percent(spark, sf01):
    exact = {
        (r.m, r.order_channel): r.n
        for r in report_rows(spark, sf01)
        .groupBy(F.trunc("creation_date", "month").alias("m"), "order_channel")
        .agg(F.count_distinct("sales_item_key").alias("n"))
        .collect()
    }
    approx = {(r.creation_month, r.order_channel): r.items_approx for r in distinct_items_approx(spark, sf01).collect()}
    assert approx.keys() == exact.keys()
    for key, n in exact.items():
        assert abs(approx[key] - n) <= 0.05 * n
