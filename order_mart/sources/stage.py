"""Loading the report into a staging table shaped like the reporting target.

A stage is a Parquet folder, a catalog table or a JDBC table
(:class:`StageTarget`). Loading is three steps:

1. align: the report's columns and the target's must agree by name, case
   ignored (:func:`column_mismatches`); any mismatch blocks the load;
2. check that the stage is new;
3. load: the report, reordered and cast to the target's schema, becomes the
   stage in one parallel write.

Nothing is ever deleted: a stage that already exists is an error, so each
run loads a fresh stage (see :func:`run_stage`) and old stages are left to
the storage's own retention. :func:`window_append` optionally copies the
staged rows of an update window into a separate destination.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class StageMismatchError(ValueError):
    """Raised when the report's columns and the target's differ."""

    def __init__(self, mismatches: list[tuple[str, str]]):
        self.mismatches = mismatches
        super().__init__(
            "report and target columns differ: "
            + ", ".join(f"{name} (only in {side})" for name, side in mismatches)
        )


class StageExistsError(FileExistsError):
    """Raised when a stage to be created already exists."""


@dataclass(frozen=True)
class StageTarget:
    """Where a table lives: ``parquet`` path, catalog ``table`` or ``jdbc`` table."""

    kind: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def parquet(cls, path: str) -> StageTarget:
        return cls("parquet", path)

    @classmethod
    def table(cls, name: str) -> StageTarget:
        return cls("table", name)

    @classmethod
    def jdbc(cls, url: str, dbtable: str, **properties: str) -> StageTarget:
        return cls("jdbc", dbtable, {"url": url, **properties})

    def read(self, spark: SparkSession) -> DataFrame:
        if self.kind == "parquet":
            return spark.read.parquet(self.name)
        if self.kind == "table":
            return spark.read.table(self.name)
        if self.kind == "jdbc":
            return spark.read.format("jdbc").options(dbtable=self.name, **self.options).load()
        raise ValueError(f"unknown stage kind {self.kind!r}")

    def exists(self, spark: SparkSession) -> bool:
        if self.kind == "table":
            return spark.catalog.tableExists(self.name)
        try:
            self.read(spark).schema
        except AnalysisException:
            return False
        except Exception as exc:
            if self.kind == "jdbc":
                return False
            raise exc
        return True

    def write(self, df: DataFrame, mode: str) -> None:
        writer = df.write.mode(mode)
        if self.kind == "parquet":
            writer.parquet(self.name)
        elif self.kind == "table":
            writer.saveAsTable(self.name)
        elif self.kind == "jdbc":
            writer.format("jdbc").options(dbtable=self.name, **self.options).save()
        else:
            raise ValueError(f"unknown stage kind {self.kind!r}")


def run_stage(root: str, run_id: str) -> StageTarget:
    """A fresh Parquet stage for one run: ``<root>/run=<run_id>``."""
    return StageTarget.parquet(f"{root.rstrip('/')}/run={run_id}")


def column_mismatches(report: Sequence[str], target: Sequence[str]) -> list[tuple[str, str]]:
    """(name, side) for every column present on one side only, case ignored.

    ``side`` is ``report`` or ``target``; names are as spelt on their side.
    Order and types are not compared.
    """
    report_lower = {c.lower() for c in report}
    target_lower = {c.lower() for c in target}
    only_report = [(c, "report") for c in report if c.lower() not in target_lower]
    only_target = [(c, "target") for c in target if c.lower() not in report_lower]
    return only_report + only_target


MISMATCH_SCHEMA = T.StructType(
    [
        T.StructField("column_name", T.StringType(), False),
        T.StructField("side", T.StringType(), False),
    ]
)


def stage_alignment(spark: SparkSession, report: DataFrame, target: DataFrame) -> DataFrame:
    """The column mismatches between a report and its target, as a DataFrame.

    Only the two schemas are compared; no data is read. An empty result
    allows the load.
    """
    return spark.createDataFrame(column_mismatches(report.columns, target.columns), MISMATCH_SCHEMA)


def _fresh_schema(spark: SparkSession, target: StageTarget, stage: StageTarget) -> T.StructType:
    """The schema of ``target``, once it is certain that ``stage`` is another, new table."""
    if stage == target:
        raise ValueError("the stage must differ from the target")
    if stage.exists(spark):
        raise StageExistsError(f"stage {stage.name} already exists; load a fresh stage")
    return target.read(spark).schema


def stage_load(
    spark: SparkSession, report: DataFrame, target: StageTarget, stage: StageTarget
) -> DataFrame:
    """Check alignment and write the report as a new stage; returns the stage.

    The stage appears with its rows, so a failed load leaves none behind."""
    target_columns = target.read(spark).columns
    mismatches = column_mismatches(report.columns, target_columns)
    if mismatches:
        raise StageMismatchError(mismatches)
    schema = _fresh_schema(spark, target, stage)
    stage.write(report.to(schema), "errorifexists")
    return stage.read(spark)


def window_append(
    spark: SparkSession,
    stage: StageTarget,
    destination: StageTarget,
    start: dt.date,
    end: dt.date,
    column: str = "item_updated_at_dt",
) -> None:
    """Append the staged rows with ``start <= column <= end`` to ``destination``.

    Both ends are included. The destination must be another table than the
    stage: appending a stage to itself would duplicate its rows.
    """
    if destination == stage:
        raise ValueError("the destination must differ from the stage")
    rows = stage.read(spark).where(F.col(column).between(F.lit(start), F.lit(end)))
    destination.write(rows, "append")

