"""Input validation, the run-window helpers and SQL over frames."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from order_mart.operators.incremental import parse_run_date, updated_since, updated_since_yesterday
from order_mart.plans.report import order_item_report
from order_mart.sources.schema_check import InputSchemaError, input_schema_check
from order_mart.sources.tables import INPUT_TABLES, jdbc_read_options, load_inputs, sql_over_frames


def test_given_tables_have_no_schema_problem(spark, sf001):
    assert input_schema_check(spark, sf001).count() == 0


def test_missing_and_unusable_columns_are_reported_and_stop_the_report(spark, sf001):
    broken = tempfile.mkdtemp(prefix="broken-inputs-")
    for table in INPUT_TABLES:
        shutil.copy(f"{sf001}/{table}.parquet", broken)
    # A made-up broken product table: no material column, and the key stored as text.
    product = os.path.join(broken, "product.parquet")
    os.remove(product)
    spark.read.parquet(f"{sf001}/product.parquet").select(
        F.col("product_key").cast("string").alias("PRODUCT_KEY"),
        "commercial_cat",
        "commercial_sub_cat",
        "commercial_sub_sub_cat",
    ).write.parquet(product)
    rows = {(r.table_name, r.column_name, r.problem, r.found_type) for r in input_schema_check(spark, broken).collect()}
    assert rows == {("product", "product_key", "type", "string"), ("product", "commercial_material", "missing", None)}
    with pytest.raises(InputSchemaError):
        order_item_report(load_inputs(spark, broken))


def test_run_dates_read_day_month_year():
    assert parse_run_date("01062023") == dt.date(2023, 6, 1)
    with pytest.raises(ValueError):
        parse_run_date("2023-06-01")


def test_window_start_only_bounds_and_nulls_drop(spark):
    # Made-up update dates for the test.
    df = spark.createDataFrame(
        [(1, dt.date(2022, 12, 31)), (2, dt.date(2023, 1, 1)), (3, None), (4, dt.date(2030, 1, 1))],
        "k int, item_updated_at_dt date",
    )
    assert sorted(r.k for r in updated_since(df, dt.date(2023, 1, 1)).collect()) == [2, 4]
    assert sorted(r.k for r in updated_since_yesterday(df, dt.date(2023, 1, 2)).collect()) == [2, 4]


def test_jdbc_options_partition_a_query_as_derived_table():
    plain = jdbc_read_options("jdbc:x://h/db", "select 1", "u", "p")
    assert plain["query"] == "select 1" and "dbtable" not in plain
    split = jdbc_read_options(
        "jdbc:x://h/db", "select * from t", "u", "p", {"column": "k", "lower": 0, "upper": 100, "partitions": 8}
    )
    assert split["dbtable"] == "(select * from t) jdbc_query" and split["numPartitions"] == "8"
    assert "query" not in split


def test_sql_over_frames(spark, sf001):
    facts = load_inputs(spark, sf001).facts
    out = sql_over_frames(spark, "SELECT COUNT(*) AS n FROM f WHERE sku IS NULL", {"f": facts})
    assert out.first().n == facts.where(F.col("sku").isNull()).count()


def test_catalog_tables_give_the_same_report(spark, sf001):
    from order_mart.plans.report import order_item_report as report

    for table in INPUT_TABLES:
        spark.read.parquet(f"{sf001}/{table}.parquet").createOrReplaceGlobalTempView(table)

    def cols(df):
        # The refresh stamp is the clock, so it is left out of the comparison.
        return df.drop("last_refresh_time")

    from_catalog = cols(report(load_inputs(spark, "global_temp", fmt="table")))
    from_files = cols(report(load_inputs(spark, sf001)))
    assert from_catalog.count() == from_files.count() > 0
    assert from_catalog.exceptAll(from_files).count() == 0
