"""Running channel counts survive a stop and restart, and count late rows."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from order_mart.plans.report import ReportParams
from order_mart.plans.rollups import report_rows
from order_mart.schemas import FACT_TABLE
from order_mart.sources.schema_check import InputSchemaError
from order_mart.streaming import feed
from order_mart.streaming.feed import read_channel_counts, run_channel_counts, run_report_feed


def _expected(spark, folder):
    return {
        (r.creation_date, r.order_channel): r.n
        for r in report_rows(spark, folder)
        .groupBy("creation_date", "order_channel")
        .agg(F.count(F.lit(1)).alias("n"))
        .collect()
    }


def _as_dict(df):
    return {(r.creation_date, r.order_channel): r.report_rows for r in df.collect()}


def test_restart_without_loss_or_double_counting(spark, sf001):
    landing = tempfile.mkdtemp(prefix="facts-landing-")
    state = tempfile.mkdtemp(prefix="counts-state-")
    facts = spark.read.parquet(f"{sf001}/{FACT_TABLE}.parquet")
    # Newest creations arrive first; the second wave holds long-past dates, which must still count.
    recent = facts.where(F.col("item_created_at_dt") >= "2023-03-01")
    older = facts.where((F.col("item_created_at_dt") < "2023-03-01") | F.col("item_created_at_dt").isNull())
    recent.repartition(3).write.parquet(os.path.join(landing, "wave1"))
    run_channel_counts(spark, sf001, os.path.join(landing, "wave1"), state, files_per_batch=1)
    first = _as_dict(read_channel_counts(spark, state))
    assert first and all(d >= dt.date(2023, 3, 1) for d, _ in first)

    # The stream restarts from its saved progress over the same folder with new files added.
    older.repartition(2).write.mode("append").parquet(os.path.join(landing, "wave1"))
    run_channel_counts(spark, sf001, os.path.join(landing, "wave1"), state, files_per_batch=1)
    # A third run with nothing new must not change a count.
    final = run_channel_counts(spark, sf001, os.path.join(landing, "wave1"), state, files_per_batch=1)
    assert _as_dict(final) == _expected(spark, sf001)


def test_report_feed_equals_batch_report(spark, sf001):
    state = tempfile.mkdtemp(prefix="feed-state-")
    rows = run_report_feed(spark, sf001, sf001, state, pattern=f"{FACT_TABLE}.parquet")
    batch = report_rows(spark, sf001)
    cols = [c for c in batch.columns if c != "last_refresh_time"]
    assert rows.select(*cols).exceptAll(batch.select(*cols)).count() == 0
    assert batch.select(*cols).exceptAll(rows.select(*cols)).count() == 0


def _with_fact_folder(spark, source, change=lambda facts: facts):
    """The tables of ``source`` with the fact table as a folder of three files."""
    folder = tempfile.mkdtemp(prefix="tables-")
    for name in os.listdir(source):
        if not name.startswith(FACT_TABLE):
            os.symlink(os.path.join(source, name), os.path.join(folder, name))
    facts = spark.read.parquet(f"{source}/{FACT_TABLE}.parquet")
    change(facts).repartition(3).write.parquet(f"{folder}/{FACT_TABLE}.parquet")
    return folder


def test_fact_table_may_be_a_folder_and_a_batch_may_repeat(spark, sf001, monkeypatch):
    folder, state = _with_fact_folder(spark, sf001), tempfile.mkdtemp(prefix="counts-state-")
    append = feed._append_updates

    def stopped(path):
        def write(batch, batch_id):
            append(path)(batch, batch_id)
            raise RuntimeError("stopped between write and commit")

        return write

    monkeypatch.setattr(feed, "_append_updates", stopped)
    with pytest.raises(StreamingQueryException):
        feed.streaming_channel_counts(spark, folder, state)
    monkeypatch.setattr(feed, "_append_updates", append)
    assert _as_dict(feed.streaming_channel_counts(spark, folder, state)) == _expected(spark, sf001)


def test_stream_refuses_facts_without_a_column(spark, sf001):
    folder = _with_fact_folder(spark, sf001, lambda facts: facts.drop("mobile_order"))
    with pytest.raises(InputSchemaError, match="mobile_order"):
        feed.streaming_report_feed(spark, folder)


def test_stream_honours_the_rolling_mode(spark, sf001):
    params = ReportParams(rolling=True, today=dt.date(2023, 6, 2))
    rows = run_report_feed(spark, sf001, f"{sf001}/{FACT_TABLE}.parque[t]", tempfile.mkdtemp(prefix="feed-"), params)
    assert rows.count() == report_rows(spark, sf001, params).count()
