"""Reading the report's inputs: files, catalog tables, JDBC queries and SQL over frames.

All readers are lazy. A query built from them reads only the columns and row
groups that its plan needs: Catalyst prunes columns down to the Parquet scan
and pushes the extract's date predicate into it.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from order_mart.schemas import FACT_TABLE, INPUT_COLUMNS, spark_type
from order_mart.session import input_bytes

# Names of the inputs of the report, in join order.
INPUT_TABLES = tuple(INPUT_COLUMNS)


def table_scan(
    spark: SparkSession,
    location: str,
    name: str,
    fmt: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """One input table, chosen by location and name at run time.

    ``fmt`` is ``parquet`` (``<location>/<name>.parquet``), ``parquet-dir``
    (``<location>/<name>``), ``table`` (catalog table ``<location>.<name>``),
    or ``jdbc`` (table ``<location>.<name>`` of the database in
    ``options['url']``).
    """
    options = dict(options or {})
    if fmt == "parquet":
        return spark.read.options(**options).parquet(f"{location}/{name}.parquet")
    if fmt == "parquet-dir":
        return spark.read.options(**options).parquet(f"{location}/{name}")
    if fmt == "table":
        return spark.read.options(**options).table(f"{location}.{name}")
    if fmt == "jdbc":
        return spark.read.format("jdbc").options(dbtable=f"{location}.{name}", **options).load()
    raise ValueError(f"unknown input format {fmt!r}")


def conform(df: DataFrame, table: str) -> DataFrame:
    """The declared columns of ``table``, in declared order and type.

    Names match ignoring case. Casts are added only where a type differs, so
    for well-typed inputs this is a pure projection that Catalyst prunes.
    """
    by_lower = {f.name.lower(): f for f in df.schema.fields}
    exprs = []
    for name, kind in INPUT_COLUMNS[table]:
        field = by_lower[name.lower()]
        stored = "`" + field.name.replace("`", "``") + "`"
        if field.dataType != spark_type(kind):
            stored = f"CAST({stored} AS {kind})"
        exprs.append(f"{stored} AS `{name}`")
    # One call for the whole column list: wide tables conform in one step.
    return df.selectExpr(*exprs)


@dataclass
class Inputs:
    """The report's input tables, read on first use and conformed to their schemas."""

    spark: SparkSession
    location: str
    fmt: str = "parquet"
    options: Mapping[str, str] | None = None

    def __post_init__(self) -> None:
        self._raw: dict[str, DataFrame] = {}
        self._frames: dict[str, DataFrame] = {}
        self._fact_bytes: int | None = None

    def fact_bytes(self) -> int | None:
        """On-disk bytes of the fact table for file inputs, measured once; None otherwise."""
        paths = {
            "parquet": f"{self.location}/{FACT_TABLE}.parquet",
            "parquet-dir": f"{self.location}/{FACT_TABLE}",
        }
        if self.fmt not in paths:
            return None
        if self._fact_bytes is None:
            self._fact_bytes = input_bytes(self.spark, paths[self.fmt])
        return self._fact_bytes

    def raw(self, name: str) -> DataFrame:
        """The table as stored, before conforming; read once per ``Inputs``."""
        if name not in self._raw:
            self._raw[name] = table_scan(self.spark, self.location, name, self.fmt, self.options)
        return self._raw[name]

    def table(self, name: str) -> DataFrame:
        if name not in INPUT_COLUMNS:
            raise KeyError(f"not an input of the report: {name}")
        if name not in self._frames:
            self._frames[name] = conform(self.raw(name), name)
        return self._frames[name]

    @property
    def facts(self) -> DataFrame:
        return self.table(FACT_TABLE)

    @property
    def app_items(self) -> DataFrame:
        return self.table("retail_app_order_items")

    @property
    def employees(self) -> DataFrame:
        return self.table("retail_app_employees")

    @property
    def stores(self) -> DataFrame:
        return self.table("retail_app_stores")

    @property
    def product(self) -> DataFrame:
        return self.table("product")

    @property
    def legacy_ids(self) -> DataFrame:
        return self.table("comm_sub_old")

    @property
    def periods(self) -> DataFrame:
        return self.table("comm_sub")

    @property
    def holidays(self) -> DataFrame:
        return self.table("public_holidays")


def load_inputs(
    spark: SparkSession,
    location: str,
    fmt: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> Inputs:
    return Inputs(spark, location, fmt, options)


def jdbc_read_options(
    url: str,
    query: str,
    user: str,
    password: str,
    partitioning: Mapping[str, Any] | None = None,
    fetch_size: int = 10_000,
) -> dict[str, str]:
    """Reader options for the result of ``query`` in the database at ``url``.

    Without ``partitioning`` the query runs as one read (``query`` option).
    With ``partitioning = {column, lower, upper, partitions}`` the query is
    wrapped as a derived table so that Spark issues one range-bounded query
    per partition on ``column``; ``query`` and ``partitionColumn`` cannot be
    combined.
    """
    opts = {"url": url, "user": user, "password": password, "fetchsize": str(fetch_size)}
    if not partitioning:
        opts["query"] = query
        return opts
    missing = {"column", "lower", "upper", "partitions"} - set(partitioning)
    if missing:
        raise ValueError(f"partitioning lacks {sorted(missing)}")
    opts.update(
        dbtable=f"({query}) jdbc_query",
        partitionColumn=str(partitioning["column"]),
        lowerBound=str(partitioning["lower"]),
        upperBound=str(partitioning["upper"]),
        numPartitions=str(partitioning["partitions"]),
    )
    return opts


def jdbc_query_scan(
    spark: SparkSession,
    url: str,
    query: str,
    user: str,
    password: str,
    partitioning: Mapping[str, Any] | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """The result of an arbitrary SQL query in an external database, as a DataFrame."""
    opts = jdbc_read_options(url, query, user, password, partitioning, fetch_size)
    return spark.read.format("jdbc").options(**opts).load()


def sql_over_frames(spark: SparkSession, query: str, frames: Mapping[str, DataFrame]) -> DataFrame:
    """Register each frame as a temporary view under its alias and run ``query``."""
    for alias, frame in frames.items():
        frame.createOrReplaceTempView(alias)
    return spark.sql(query)
