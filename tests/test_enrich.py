"""The planned join order gives exactly the rows of the written left-join chain."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from order_mart.operators import enrich as E
from order_mart.operators.incremental import updated_since
from order_mart.operators.joins import left_join
from order_mart.plans.item_views import enriched_items
from order_mart.plans.rollups import report_rows
from order_mart.sources.tables import load_inputs
from tests.compare import normalised

KEYS = [
    "sales_item_key",
    "app_item_key",
    "app_client_key",
    "employee_store_key",
    "store_key",
    "matched_product_key",
    "legacy_id",
    "sub_sku",
    "sub_start_date",
    "sub_end_date",
]


def _chain_in_written_order(inputs):
    df = updated_since(inputs.facts)
    df = E.join_retail_items(df, inputs.app_items)
    df = E.join_employees(df, inputs.employees)
    df = E.join_stores(df, inputs.stores)
    df = E.join_product(df, inputs.product)
    df = E.join_legacy_lookup(df, inputs.legacy_ids)
    return E.join_effective_dated(df, inputs.periods)


def test_planned_order_equals_written_order(spark, odd):
    inputs = load_inputs(spark, odd)
    written = _chain_in_written_order(inputs).select(*KEYS).collect()
    planned = E.enrich(
        updated_since(inputs.facts),
        inputs.app_items,
        inputs.employees,
        inputs.stores,
        inputs.product,
        inputs.legacy_ids,
        inputs.periods,
    ).select(*KEYS).collect()
    assert len(written) > len(updated_since(inputs.facts).collect())
    assert normalised(written) == normalised(planned)


def test_null_keys_are_spread_but_kept(spark):
    # Rows made up for the test: two items without a product, one with.
    left = spark.createDataFrame([(1, None), (2, None), (3, 10)], "sales_item_key bigint, product_key bigint")
    right = spark.createDataFrame([(10, "x"), (10, "y"), (None, "z")], "pk bigint, v string")
    out = left_join(left, right, [("product_key", "pk")], spread_by="sales_item_key")
    assert sorted((r.sales_item_key, r.v) for r in out.collect()) == sorted(
        [(1, None), (2, None), (3, "x"), (3, "y")], key=str
    )


def test_period_bounds_are_inclusive_and_open_ends_never_match(spark):
    # Made-up items and periods for the test.
    facts = spark.createDataFrame(
        [(1, "SK-1", dt.date(2023, 1, 10)), (2, "SK-1", dt.date(2023, 1, 31)), (3, None, dt.date(2023, 1, 10))],
        "sales_item_key bigint, sku string, item_created_at_dt date",
    )
    periods = spark.createDataFrame(
        [
            ("SK-1", dt.date(2023, 1, 1), dt.date(2023, 1, 10)),
            ("SK-1", dt.date(2023, 1, 10), dt.date(2023, 1, 31)),
            ("SK-1", dt.date(2023, 1, 1), None),
            ("sk-1", dt.date(2023, 1, 1), dt.date(2023, 12, 31)),
        ],
        "sku string, sub_start_date date, sub_end_date date",
    )
    got = E.join_effective_dated(facts, periods).groupBy("sales_item_key").agg(F.count("sub_sku").alias("n"))
    assert {r.sales_item_key: r.n for r in got.collect()} == {1: 2, 2: 1, 3: 0}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_plan_shape(spark, sf01):
    plan = report_rows(spark, sf01)._jdf.queryExecution().simpleString()
    assert "PushedFilters: [IsNotNull(item_updated_at_dt), GreaterThanOrEqual(item_updated_at_dt,2023-01-01)]" in plan
    for slow in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert slow not in plan
    assert plan.count("Exchange hashpartitioning(sales_item_key") == 1


def test_rollup_prunes_unused_columns(spark, sf01):
    from order_mart.plans.rollups import sla_adherence

    plan = sla_adherence(spark, sf01)._jdf.queryExecution().simpleString()
    scan = [line for line in plan.splitlines() if "sales_order_item_accum_facts" in line and "ReadSchema" in line]
    assert scan and "owner_name" not in scan[0] and "coupon_code" not in scan[0]


def test_enriched_items_keep_every_extract_row(spark, odd):
    inputs = load_inputs(spark, odd)
    extract_keys = {r.sales_item_key for r in updated_since(inputs.facts).select("sales_item_key").collect()}
    enriched_keys = {r.sales_item_key for r in enriched_items(spark, odd).select("sales_item_key").collect()}
    assert extract_keys == enriched_keys


def test_hot_keys_are_salted_without_changing_rows(spark):
    from order_mart.operators.joins import HOT_SALTS, hot_keys

    # Made-up rows for the test: product 7 holds most rows, a few rows lack a product.
    left = spark.createDataFrame(
        [(i, 7 if i % 10 else (None if i % 20 == 0 else i)) for i in range(4000)],
        "sales_item_key bigint, product_key bigint",
    )
    right = spark.createDataFrame([(7, "a"), (7, "b"), (10, "c"), (30, "d")], "pk bigint, v string")
    hot = hot_keys(left, ["product_key"], sample_fraction=0.5, min_sampled_rows=10)["product_key"]
    assert hot == [7]
    salted = left_join(left, right, [("product_key", "pk")], spread_by="sales_item_key", hot=hot)
    plain = left.join(right, left.product_key == right.pk, "left")
    assert normalised(salted.collect()) == normalised(plain.collect())
    buckets = (
        left.where("product_key = 7")
        .select(F.pmod(F.xxhash64("sales_item_key"), F.lit(HOT_SALTS)).alias("b"))
        .distinct()
        .count()
    )
    assert buckets == HOT_SALTS


def test_legacy_multiplicity_in_blocks(spark):
    from order_mart.operators import enrich as enrich_module

    # Made-up rows for the test: counts across a block boundary.
    df = spark.createDataFrame(
        [(1, None), (2, 0), (3, 1), (4, 3), (5, enrich_module.COPY_BLOCK + 2)],
        "sales_item_key bigint, legacy_matches bigint",
    )
    counts = {
        r.sales_item_key: (r.n, r.ids)
        for r in E.expand_legacy_matches(df)
        .groupBy("sales_item_key")
        .agg(F.count(F.lit(1)).alias("n"), F.count("legacy_id").alias("ids"))
        .collect()
    }
    block = enrich_module.COPY_BLOCK
    assert counts == {1: (1, 0), 2: (1, 0), 3: (1, 1), 4: (3, 3), 5: (block + 2, block + 2)}


def test_hot_items_of_the_lookups_stay_in_place(spark, monkeypatch):
    from order_mart.operators import joins

    # Made-up rows for the test: item 7 holds most app items and most legacy ids; 9 is in neither list of the other.
    chain = spark.createDataFrame([(7, i, i, i, "s") for i in range(200)] + [(8, 1, 1, 1, "s"), (11, 1, 1, 1, "s")], ", ".join(
        f"{c} {'string' if c == 'store_name' else 'bigint'}" for c in E.RETAIL_COLUMNS
    ))
    legacy = spark.createDataFrame([(7,)] * 300 + [(8,), (9,), (9,)], "id bigint")
    monkeypatch.setattr(joins, "HOT_SAMPLE_FRACTION", 1.0)
    hot = E.hot_lookup_items(chain.select(F.col("app_item_key").alias("item_key")), legacy)
    assert hot == {"app": [7], "legacy": [7]}
    plain, split = E.item_lookups(chain, legacy), E.item_lookups(chain, legacy, hot["app"])
    assert normalised(split.collect()) == normalised(plain.collect())
    copies = E.expand_legacy_matches(split.withColumnRenamed("lookup_item_key", "sales_item_key"), spread=True)
    assert copies.select("sales_item_key").distinct().count() == 4
    assert copies.where("sales_item_key = 7").count() == 200 * 300


def test_store_chain_without_broadcasts_gives_the_same_rows(spark, odd, monkeypatch):
    from order_mart.operators import joins

    inputs = load_inputs(spark, odd)
    broadcast = E.retail_store_chain(inputs.app_items, inputs.employees, inputs.stores).collect()
    monkeypatch.setattr(joins, "BROADCAST_MAX_ROWS", 0)
    monkeypatch.setattr(joins, "HOT_MIN_SAMPLED_ROWS", 1)
    monkeypatch.setattr(joins, "HOT_MIN_SHARE", 0.01)
    monkeypatch.setattr(joins, "HOT_SAMPLE_FRACTION", 1.0)
    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    saved = {k: spark.conf.get(k, None) for k in keys}
    try:
        for k in keys:
            spark.conf.set(k, "-1")
        items = inputs.app_items.withColumnRenamed("client_key", "app_client_key")
        assert joins.hot_keys(items, ["app_client_key"])["app_client_key"]
        chain = E.retail_store_chain(inputs.app_items, inputs.employees, inputs.stores)
        assert "BroadcastExchange" not in chain._jdf.queryExecution().simpleString()
        assert normalised(chain.collect()) == normalised(broadcast)
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_salted_shuffle_joins_equal_written_order(spark, odd, monkeypatch):
    from order_mart.operators import joins

    inputs = load_inputs(spark, odd)
    written = _chain_in_written_order(inputs).select(*KEYS).collect()
    monkeypatch.setattr(joins, "BROADCAST_MAX_ROWS", 0)
    monkeypatch.setattr(joins, "HOT_MIN_SAMPLED_ROWS", 1)
    monkeypatch.setattr(joins, "HOT_MIN_SHARE", 0.005)
    monkeypatch.setattr(joins, "HOT_SAMPLE_FRACTION", 1.0)
    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    saved = {k: spark.conf.get(k, None) for k in keys}
    try:
        for k in keys:
            spark.conf.set(k, "-1")
        extract = updated_since(inputs.facts)
        hot = joins.hot_keys(extract, list(E.FACT_JOIN_KEYS))
        assert hot["product_key"] and hot["sku"]
        planned = E.enrich(
            extract,
            inputs.app_items,
            inputs.employees,
            inputs.stores,
            inputs.product,
            inputs.legacy_ids,
            inputs.periods,
        ).select(*KEYS)
        assert "BroadcastExchange" not in planned._jdf.queryExecution().simpleString()
        assert normalised(planned.collect()) == normalised(written)
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_facts_shuffle_once_per_join_key_without_broadcasts(spark, sf01, monkeypatch):
    from order_mart.operators import joins

    monkeypatch.setattr(joins, "BROADCAST_MAX_ROWS", 0)
    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    saved = {k: spark.conf.get(k, None) for k in keys}
    try:
        for k in keys:
            spark.conf.set(k, "-1")
        plan = report_rows(spark, sf01)._jdf.queryExecution().simpleString()
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning(" in line]
    for key in ("sales_item_key#", "product_key#", "sku#"):
        assert sum(f"hashpartitioning({key}" in line for line in exchanges) == 1, key
    assert "BroadcastExchange" not in plan


def test_rows_of_one_hot_item_are_joined_in_several_tasks(spark, tmp_path):
    # Rows made up for the test: exact copies of one item.
    spark.range(2000).selectExpr("7L AS sales_item_key").write.parquet(str(tmp_path / "facts"))
    facts = spark.read.parquet(str(tmp_path / "facts")).where("sales_item_key > 0")
    lookup = spark.createDataFrame([(7, "a"), (7, "b")], "item bigint, v string")
    keys = [("sales_item_key", "item")]
    saved = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined = left_join(facts, lookup.hint("merge"), keys, spread_by=E.row_place(facts), hot=[7])
        tasks = joined.groupBy(F.spark_partition_id().alias("task"), "v").count().collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", saved)
    assert len({r.task for r in tasks}) > 3
    assert sum(r["count"] for r in tasks) == 4000
