"""Truth tables of the report's business rules, odd rows included."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from order_mart.functions import rules

D1, D2 = dt.date(2023, 2, 1), dt.date(2023, 2, 2)


def test_operating_date_and_delivered_flag(spark):
    # Statuses in the spellings the source system uses; the dates are made up.
    rows = [
        ("delivered", D1, D2, D1, 1),
        ("DELIVERED", D1, D2, D1, 1),
        ("Delivered ", D1, D2, None, 0),  # trailing blank: not trimmed
        ("complete", D1, D2, D1, 1),
        ("Returned", D1, D2, D1, 0),
        ("closed", D1, D2, D1, 0),
        ("rejected", D1, D2, D2, 0),
        ("rejected ", D1, D2, None, 0),
        ("cancelled", D1, D2, None, 0),
        (None, D1, D2, None, 0),
    ]
    df = spark.createDataFrame(rows, "status string, d date, r date, want_op date, want_nis int")
    got = df.select(
        "want_op",
        "want_nis",
        rules.operating_date("status", "d", "r").alias("op"),
        rules.delivered_flag("status").alias("nis"),
    ).collect()
    for row in got:
        assert (row.op, row.nis) == (row.want_op, row.want_nis)


def test_order_channel_and_device_label(spark):
    # Store keys and names made up for the test.
    rows = [
        (1, None, None, "App", "App"),
        (1, 7, "Nokari Mall ", "App_Nokari Mall ", "App"),
        (1, 20, None, None, "App"),  # matched store without a name
        (0, None, None, "Website", "Website"),
        (0, 9, "VIYA MALL", "Website_VIYA MALL", "Website"),
        (2, 9, "VIYA MALL", None, "Website"),
        (None, None, None, None, "Website"),
    ]
    df = spark.createDataFrame(rows, "m int, k bigint, n string, want string, want_dev string")
    got = df.select(
        "want",
        "want_dev",
        rules.order_channel("m", "k", "n").alias("ch"),
        rules.device_label("m").alias("dev"),
    ).collect()
    for row in got:
        assert (row.ch, row.dev) == (row.want, row.want_dev)


def test_seller_sla_is_not_clamped(spark):
    rows = [(None, None), (-1, -1), (0, 0), (1, -2), (3, 0), (7, 4), (30, 27)]
    df = spark.createDataFrame(rows, "s int, want int")
    assert all(r.got == r.want for r in df.select("want", rules.seller_sla("s").alias("got")).collect())


def test_fulfilment_model(spark):
    rows = [
        (2624, "Seller", "PL"),
        (2626, None, "PL"),
        (100, "Marketplace", "MDS"),
        (100, "Marketplace ", None),
        (100, "marketplace", None),
        (100, "Seller", "FDS"),
        (100, "seller", None),
        (100, "OCF", "OCF"),
        (None, None, None),
    ]
    df = spark.createDataFrame(rows, "k bigint, by string, want string")
    got = df.select("want", rules.fulfilment_model("k", "by").alias("got")).collect()
    assert all(r.got == r.want for r in got)
    other_label = df.select(rules.fulfilment_model("k", "by", own_fleet_label="seller").alias("got")).collect()
    assert [r.got for r in other_label][6] == "MDS"


def test_zero_fill_keeps_decimal_type(spark):
    df = spark.createDataFrame([(None,), (Decimal("1.50"),)], "p decimal(12,2)").select(rules.zero_fill("p").alias("p"))
    assert df.schema["p"].dataType.simpleString() == "decimal(12,2)"
    assert [float(r.p) for r in df.collect()] == [0.0, 1.5]


def test_refresh_stamp_is_whole_seconds(spark):
    fixed = dt.datetime(2023, 6, 1, 8, 30, 15, 999_000)
    row = spark.range(1).select(rules.refresh_stamp(fixed).alias("t"), rules.refresh_stamp().alias("now")).first()
    assert row.t == dt.datetime(2023, 6, 1, 8, 30, 15)
    assert row.now.microsecond == 0
