"""The report as a stream: fact rows arrive as files, lookups stay static.

:func:`report_feed` is the report's plan over a streaming fact source: the
same extract filter, the same six left joins (stream-static, the stream on
the preserved side) and the same projection. :func:`run_report_feed` writes
it with Spark's file sink, which commits each micro-batch exactly once
through its own log.

:func:`run_channel_counts` keeps running counts of report rows per creation
date and sales channel in Spark's state store. There is no watermark: a row
for a long-past creation date still updates its count. Each micro-batch
appends the groups it changed, tagged with the batch id, to a Parquet table;
the current count of a group is its value at the highest batch id
(:func:`read_channel_counts`). A batch replayed after a failure or restart
recomputes the same values from the restored state, so appending it again
never changes the result, and nothing is ever deleted.

Progress, state and outputs live under one folder per stream, which should
be in the cluster's shared checkpoint folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from order_mart.functions.workdays import WorkCalendar
from order_mart.operators.enrich import enrich, hot_lookup_items, item_lookups, retail_store_chain
from order_mart.plans.report import ReportParams, project_report, run_window
from order_mart.schemas import FACT_TABLE, input_schema
from order_mart.session import checkpoint_root, tune_session
from order_mart.sources.schema_check import InputSchemaError, require_valid_inputs, schema_problems
from order_mart.sources.tables import INPUT_TABLES, Inputs, load_inputs

# Fact files taken into one micro-batch.
FILES_PER_BATCH = 16


def fact_stream(
    spark: SparkSession,
    folder: str,
    pattern: str = "*.parquet",
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Fact rows as a stream of the Parquet files in ``folder`` named like ``pattern``."""
    return (
        spark.readStream.schema(input_schema(FACT_TABLE))
        .option("maxFilesPerTrigger", files_per_batch)
        .option("pathGlobFilter", pattern)
        .parquet(folder)
    )


def report_feed(
    facts: DataFrame,
    inputs: Inputs,
    params: ReportParams = ReportParams(),
    calendar: WorkCalendar | None = None,
    lookups: DataFrame | None = None,
) -> DataFrame:
    """The report's rows over a streaming ``facts`` frame and static lookups.

    ``lookups`` are the joined lookups by item, if they were stored before.
    """
    calendar = calendar or WorkCalendar.from_table(inputs.holidays, params.weekend)
    enriched = enrich(
        run_window(facts, params),
        inputs.app_items,
        inputs.employees,
        inputs.stores,
        inputs.product,
        inputs.legacy_ids,
        inputs.periods,
        lookups=lookups,
    )
    return project_report(enriched, params, calendar)


def prepared_feed(
    spark: SparkSession,
    source_dir: str,
    facts_folder: str,
    state_dir: str,
    params: ReportParams,
    pattern: str,
    files_per_batch: int,
) -> DataFrame:
    """The feed over the fact files of ``facts_folder``, once all inputs have usable columns.

    The lookups by item are joined once for all batches and stored in
    ``<state_dir>/lookups``, one folder a run, since they may have changed.
    """
    tune_session(spark)
    inputs = load_inputs(spark, source_dir)
    require_valid_inputs(inputs, [t for t in INPUT_TABLES if t != FACT_TABLE])
    stored = spark.read.option("pathGlobFilter", pattern).parquet(facts_folder)
    if problems := schema_problems(FACT_TABLE, stored.schema):
        raise InputSchemaError(problems)
    chain = retail_store_chain(inputs.app_items, inputs.employees, inputs.stores)
    path = f"{state_dir}/lookups/{uuid.uuid4().hex}"
    hot = hot_lookup_items(inputs.app_items, inputs.legacy_ids)["app"]
    item_lookups(chain, inputs.legacy_ids, hot).write.parquet(path)
    facts = fact_stream(spark, facts_folder, pattern, files_per_batch)
    return report_feed(facts, inputs, params, lookups=spark.read.parquet(path))


def run_report_feed(
    spark: SparkSession,
    source_dir: str,
    facts_folder: str,
    state_dir: str,
    params: ReportParams = ReportParams(),
    pattern: str = "*.parquet",
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream the fact files of ``facts_folder`` through the report into ``<state_dir>/rows``.

    Returns the committed rows. Rerunning with the same ``state_dir`` only
    processes files that arrived since.
    """
    feed = prepared_feed(spark, source_dir, facts_folder, state_dir, params, pattern, files_per_batch)
    query = (
        feed.writeStream.format("parquet")
        .option("path", f"{state_dir}/rows")
        .option("checkpointLocation", f"{state_dir}/progress")
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(f"{state_dir}/rows")


def channel_counts_stream(feed: DataFrame) -> DataFrame:
    """Running report-row counts per creation date and sales channel (no watermark)."""
    return feed.groupBy("creation_date", "order_channel").agg(F.count(F.lit(1)).alias("report_rows"))


def _append_updates(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(path)

    return write


def run_channel_counts(
    spark: SparkSession,
    source_dir: str,
    facts_folder: str,
    state_dir: str,
    params: ReportParams = ReportParams(),
    pattern: str = "*.parquet",
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Process the fact files of ``facts_folder`` not seen yet and return the current counts.

    ``state_dir`` holds the stream's progress and state (``progress``) and the
    appended count updates (``updates``). Restarting with the same folder
    resumes after the last committed batch.
    """
    feed = prepared_feed(spark, source_dir, facts_folder, state_dir, params, pattern, files_per_batch)
    query = (
        channel_counts_stream(feed.select("creation_date", "order_channel"))
        .writeStream.outputMode("update")
        .option("checkpointLocation", f"{state_dir}/progress")
        .foreachBatch(_append_updates(f"{state_dir}/updates"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_channel_counts(spark, state_dir)


def read_channel_counts(spark: SparkSession, state_dir: str) -> DataFrame:
    """The latest count of every (creation date, channel) group written so far."""
    updates = spark.read.parquet(f"{state_dir}/updates")
    return updates.groupBy("creation_date", "order_channel").agg(
        F.max_by("report_rows", "batch_id").alias("report_rows")
    )


def _stored_facts(source_dir: str) -> str:
    # A pattern that only the fact table matches: by a plain path a stream reads folders but no single file.
    return f"{source_dir}/{FACT_TABLE}.parque[t]"


def _fresh_state_dir(spark: SparkSession, name: str) -> str:
    return f"{checkpoint_root(spark)}/{name}/{uuid.uuid4().hex}"


def streaming_channel_counts(spark: SparkSession, source_dir: str, state_dir: str | None = None) -> DataFrame:
    """Counts per creation date and channel after the whole fact table has streamed.

    The fact table of ``source_dir``, a file or a folder of them, is the
    stream. A named ``state_dir`` resumes from its progress; without one, state
    goes to a new folder under the session's checkpoint folder.
    """
    state = state_dir or _fresh_state_dir(spark, "channel_counts")
    return run_channel_counts(spark, source_dir, _stored_facts(source_dir), state)


def streaming_report_feed(spark: SparkSession, source_dir: str, state_dir: str | None = None) -> DataFrame:
    """The report's rows, produced by streaming the fact table of ``source_dir``."""
    state = state_dir or _fresh_state_dir(spark, "report_feed")
    return run_report_feed(spark, source_dir, _stored_facts(source_dir), state)
