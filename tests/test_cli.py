"""The command line runs a whole report into a fresh stage."""

from __future__ import annotations

import os
import tempfile

import pytest

from order_mart.cli import main, params_from, parse_args
from order_mart.plans.rollups import report_rows
from order_mart.sources.stage import StageExistsError, StageTarget


def test_run_dates_and_rolling_mode():
    base = ["--tables", "t", "--target", "x", "--stage-root", "s", "--run-id", "1", "--as-of", "01062023"]
    fixed = params_from(parse_args(base + ["--start", "01012023"]))
    assert (fixed.start.isoformat(), fixed.as_of.isoformat(), fixed.rolling) == ("2023-01-01", "2023-06-01", False)
    assert params_from(parse_args(base + ["--start", "yesterday"])).rolling


def test_main_loads_a_fresh_stage(spark, sf001, capsys):
    folder = tempfile.mkdtemp(prefix="cli-test-")
    report = report_rows(spark, sf001)
    target = os.path.join(folder, "target")
    StageTarget.parquet(target).write(spark.createDataFrame([], report.schema), "errorifexists")
    args = [
        "--tables", sf001, "--target", target, "--stage-root", os.path.join(folder, "stage"),
        "--run-id", "r1", "--start", "01012023", "--as-of", "01062023",
    ]
    assert main(args, spark) == 0
    assert f"staged {report.count()} rows" in capsys.readouterr().out
    with pytest.raises(StageExistsError):
        main(args, spark)
