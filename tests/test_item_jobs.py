"""Cases of the item, basket, activity and visit jobs that the tables do not show, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from order_mart.plans import activity, baskets, commission
from order_mart.session import checkpoint_root


def day(n: int) -> dt.date:
    return dt.date(2023, 1, 1) + dt.timedelta(days=n)


def test_large_orders_keep_all_their_pairs(spark):
    rng = np.random.default_rng(3)
    orders = {k: sorted(rng.choice(40, size, replace=False).tolist()) for k, size in enumerate((30, 25, 3, 2, 1))}
    orders[9] = [100, 101]  # held by one order only
    want: dict[tuple, int] = {}
    for products in orders.values():
        for pair in combinations(products, 2):
            want[pair] = want.get(pair, 0) + 1
    lines = spark.createDataFrame([(k, int(p)) for k, ps in orders.items() for p in ps] * 2 + [(3, None)], "order_key long, product_key long")
    found = {(r.product_a, r.product_b): r.orders_together for r in baskets.pair_counts(lines, part_products=4).collect()}
    assert found == {pair: n for pair, n in want.items() if n > 1}


def test_latest_commission_period_before_a_day(spark):
    periods = [("a", day(0), day(9)), ("a", day(5), day(6)), ("a", day(7), None), ("a", day(8), day(7)), ("a", None, day(30)), (None, day(0), day(9))]
    wanted = [("a", day(n)) for n in (0, 6, 8, 20)] * 2 + [("b", day(1)), (None, day(1)), ("a", None)]
    found = commission.latest_periods(
        spark.createDataFrame(wanted, "sku string, day date"),
        spark.createDataFrame(periods * 2, "sku string, sub_start_date date, sub_end_date date"),
    )
    got = {r.day: (r.period.sub_start_date, r.period.sub_end_date) for r in found.collect()}
    assert got == {day(0): (day(0), day(9)), day(6): (day(5), day(6)), day(8): (day(0), day(9)), day(20): (day(7), None)}


def test_stretches_of_covered_days(spark):
    periods = [(day(0), day(4)), (day(5), day(6)), (day(2), day(5)), (day(10), day(10)), (day(12), dt.date(9999, 12, 31))]
    frame = spark.createDataFrame([("a", *p) for p in periods * 2], "sku string, sub_start_date date, sub_end_date date")
    rows = commission.covered_stretches(frame).orderBy("covered_from").collect()
    assert [(r.covered_from, r.covered_to, r.next_from, r.periods, r.overlap_days) for r in rows] == [
        (day(0), day(6), day(10), 3, 4),
        (day(10), day(10), day(12), 1, 0),
        (day(12), dt.date(9999, 12, 31), None, 1, 0),
    ]


def test_a_day_summarised_again_replaces_its_summary(spark):
    path = f"{checkpoint_root(spark)}/activity_test/{np.random.default_rng().integers(1 << 60)}"
    sold = [(day(0), 1, 1), (day(0), 2, 1), (day(3), 2, None), (day(40), 7, 7), (None, 9, 9)]
    facts = spark.createDataFrame(sold, "item_created_at_dt date, seller_key long, product_key long")
    activity.store_daily_summaries(facts, path, run=1)
    activity.store_daily_summaries(facts.where(F.col("seller_key") == 1), path, run=2)
    rows = activity.active_counts(spark, path, day(0), day(31)).orderBy("activity_date").collect()
    assert [(r.sellers, r.products) for r in rows] == [(1, 1)] * 3 + [(2, 1)] * 25 + [(1, 0)] * 3 + [(0, 0)]
