"""Loading the report into a stage shaped like the target, and the checks that block it."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from order_mart.plans.report import REPORT_COLUMN_NAMES, refresh_stage
from order_mart.plans.rollups import report_rows
from order_mart.sources.stage import (
    StageExistsError,
    StageMismatchError,
    StageTarget,
    column_mismatches,
    stage_load,
    run_stage,
    stage_alignment,
    window_append,
)


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="stage-test-")


def _target(spark, folder, report, drop=(), rename=None):
    rename = rename or {}
    cols = [F.col(c).alias(rename.get(c, c)) for c in report.columns if c not in drop]
    target = StageTarget.parquet(os.path.join(folder, "target"))
    target.write(spark.createDataFrame([], report.select(*cols).schema), "errorifexists")
    return target


def test_mismatches_ignore_case_and_order():
    assert column_mismatches(["A", "b", "c"], ["c", "B", "a"]) == []
    assert column_mismatches(["a", "deposit"], ["A", "extra"]) == [("deposit", "report"), ("extra", "target")]


def test_alignment_check_names_only_the_missing_column(spark, sf001, folder):
    report = report_rows(spark, sf001)
    target = _target(spark, folder, report, drop=("deposit",), rename={"NIS_Value": "nis_value"})
    rows = stage_alignment(spark, report, target.read(spark)).collect()
    assert [(r.column_name, r.side) for r in rows] == [("deposit", "report")]
    with pytest.raises(StageMismatchError):
        stage_load(spark, report, target, run_stage(folder, "a"))


def test_refresh_loads_all_rows_and_never_replaces_a_stage(spark, sf001, folder):
    report = report_rows(spark, sf001)
    target = _target(spark, folder, report, rename={"NIS_Value": "nis_value"})
    stage = run_stage(os.path.join(folder, "stage"), "1")
    staged = refresh_stage(spark, sf001, target, stage)
    assert staged.columns[: len(REPORT_COLUMN_NAMES)] == [
        "nis_value" if c == "NIS_Value" else c for c in REPORT_COLUMN_NAMES
    ]
    assert staged.count() == report.count()
    assert target.read(spark).count() == 0
    with pytest.raises(StageExistsError):
        refresh_stage(spark, sf001, target, stage)


def test_empty_window_gives_empty_stage(spark, sf001, folder):
    from order_mart.plans.report import ReportParams

    report = report_rows(spark, sf001)
    target = _target(spark, folder, report)
    params = ReportParams(start=dt.date(2030, 1, 1))
    staged = refresh_stage(spark, sf001, target, run_stage(folder, "empty"), params)
    assert staged.count() == 0 and len(staged.columns) == 166


def test_window_append_copies_inclusive_window_elsewhere(spark, sf001, folder):
    report = report_rows(spark, sf001)
    target = _target(spark, folder, report)
    stage = run_stage(folder, "w")
    stage_load(spark, report, target, stage)
    destination = StageTarget.parquet(os.path.join(folder, "dest"))
    lo, hi = dt.date(2023, 3, 1), dt.date(2023, 3, 31)
    window_append(spark, stage, destination, lo, hi)
    want = report.where(F.col("item_updated_at_dt").between(lo, hi)).count()
    assert destination.read(spark).count() == want > 0
    with pytest.raises(ValueError):
        window_append(spark, stage, stage, lo, hi)
