"""After a load: copy a window of staged rows, or merge a run into the reporting table."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from order_mart.operators.incremental import DEFAULT_AS_OF, DEFAULT_START
from order_mart.plans.report import ReportParams
from order_mart.plans.rollups import report_rows
from order_mart.session import checkpoint_root
from order_mart.sources.stage import StageTarget, run_stage, window_append

WINDOW_COLUMNS = (
    "sales_item_key",
    "order_key",
    "creation_date",
    "item_updated_at_ts",
    "item_updated_at_dt",
    "operating_dt",
    "order_channel",
    "price",
    "shipping_fees",
    "status",
)


def report_stage_window_copy(
    spark: SparkSession, source_dir: str, start: dt.date = DEFAULT_START, end: dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """Stage the report of items updated since ``start`` and copy those updated up to ``end`` elsewhere.

    All columns are copied; the main ones are returned, as read from the copy.
    """
    root = f"{checkpoint_root(spark)}/window_copy/{uuid.uuid4().hex}"
    stage, copy = run_stage(f"{root}/stage", "1"), StageTarget.parquet(f"{root}/window")
    stage.write(report_rows(spark, source_dir, ReportParams(start=start)), "errorifexists")
    window_append(spark, stage, copy, start, end)
    return copy.read(spark).select(*WINDOW_COLUMNS)


def merged_report(table: DataFrame, stage: DataFrame) -> DataFrame:
    """``table`` with every item that ``stage`` reports again replaced by its staged rows.

    Repeated rows within a run stay. Merging the same stage twice, or an
    empty one, changes nothing.
    """
    again = stage.select("sales_item_key").distinct()
    kept = table.join(again, "sales_item_key", "left_anti").select(*table.columns)
    return kept.unionByName(stage.to(table.schema))
