"""Command line for a scheduled report run.

    spark-submit order_mart/cli.py --tables s3://warehouse/marts \\
        --target reporting.order_items --target-kind table \\
        --stage-root s3://warehouse/stage/order_items --run-id 2023-06-01 \\
        --start 01012023 --as-of 01062023

Checks the inputs and the target's columns, builds the report and loads it
into the fresh stage ``<stage-root>/run=<run-id>``. ``--start yesterday``
selects the rolling daily extract. Prints the staged row count.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import SparkSession

from order_mart.operators.incremental import parse_run_date
from order_mart.plans.report import ReportParams, refresh_stage
from order_mart.sources.stage import StageTarget, run_stage


def parse_args(argv: list[str]) -> argparse.Namespace:
    parser = argparse.ArgumentParser(description="Build the order-item report and load it into a stage.")
    parser.add_argument("--tables", required=True, help="folder, catalog schema or JDBC schema of the inputs")
    parser.add_argument("--format", default="parquet", choices=["parquet", "parquet-dir", "table", "jdbc"])
    parser.add_argument(
        "--option", action="append", default=[], metavar="KEY=VALUE", help="reader option, such as url or user for jdbc"
    )
    parser.add_argument("--target", required=True, help="the reporting table whose columns the stage takes")
    parser.add_argument("--target-kind", default="parquet", choices=["parquet", "table"])
    parser.add_argument("--stage-root", required=True, help="folder under which each run's stage is made")
    parser.add_argument("--run-id", required=True, help="names this run's stage; must be new")
    parser.add_argument("--start", required=True, help="ddMMyyyy, or 'yesterday' for the rolling extract")
    parser.add_argument("--as-of", required=True, help="ddMMyyyy end date of the ageing columns")
    parser.add_argument("--own-fleet-label", default=None, help="shipping_by value of the own fleet")
    return parser.parse_args(argv)


def params_from(args: argparse.Namespace) -> ReportParams:
    extra = {"own_fleet_label": args.own_fleet_label} if args.own_fleet_label else {}
    as_of = parse_run_date(args.as_of)
    if args.start.strip().lower() == "yesterday":
        return ReportParams(rolling=True, as_of=as_of, **extra)
    return ReportParams(start=parse_run_date(args.start), as_of=as_of, **extra)


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    args = parse_args(sys.argv[1:] if argv is None else argv)
    spark = spark or SparkSession.builder.appName("order_item_report").getOrCreate()
    target = StageTarget(args.target_kind, args.target)
    stage = run_stage(args.stage_root, args.run_id)
    options = dict(pair.split("=", 1) for pair in args.option)
    started = dt.datetime.now()
    staged = refresh_stage(spark, args.tables, target, stage, params_from(args), fmt=args.format, options=options)
    rows = staged.count()
    print(f"staged {rows} rows into {stage.name} in {(dt.datetime.now() - started).total_seconds():.1f}s")
    return 0


if __name__ == "__main__":
    sys.exit(main())
