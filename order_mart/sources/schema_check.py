"""Input validation before any work: required columns with usable types.

Only table metadata is read. A column is usable when its stored type can be
read as the declared one without loss (same type, or a widening such as int
to bigint or date to timestamp); names compare ignoring case and extra
columns are allowed. The report refuses to start when any problem is found.
"""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from order_mart.schemas import INPUT_COLUMNS, spark_type
from order_mart.sources.tables import Inputs, load_inputs

PROBLEM_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType(), False),
        T.StructField("column_name", T.StringType(), False),
        T.StructField("problem", T.StringType(), False),
        T.StructField("found_type", T.StringType(), True),
        T.StructField("expected_type", T.StringType(), False),
    ]
)

_INTEGRAL_DIGITS = {T.ByteType: 3, T.ShortType: 5, T.IntegerType: 10, T.LongType: 19}


class InputSchemaError(ValueError):
    """Raised when an input lacks a required column or stores it unusably."""

    def __init__(self, problems: list[tuple]):
        self.problems = problems
        lines = [f"{t}.{c}: {p} (found {f}, expected {e})" for t, c, p, f, e in problems]
        super().__init__("input schema problems:\n" + "\n".join(lines))


def can_read_as(found: T.DataType, expected: T.DataType) -> bool:
    """Whether values of ``found`` convert to ``expected`` without loss."""
    if found == expected:
        return True
    if isinstance(expected, T.StringType):
        return isinstance(found, T.StringType)
    if isinstance(expected, (T.LongType, T.IntegerType, T.ShortType)):
        if type(found) in _INTEGRAL_DIGITS and type(expected) in _INTEGRAL_DIGITS:
            return _INTEGRAL_DIGITS[type(found)] <= _INTEGRAL_DIGITS[type(expected)]
        return False
    if isinstance(expected, T.DecimalType):
        whole = expected.precision - expected.scale
        if isinstance(found, T.DecimalType):
            return found.scale <= expected.scale and found.precision - found.scale <= whole
        return type(found) in _INTEGRAL_DIGITS and _INTEGRAL_DIGITS[type(found)] <= whole
    if isinstance(expected, T.DoubleType):
        return isinstance(found, (T.FloatType, T.ByteType, T.ShortType, T.IntegerType))
    if isinstance(expected, T.TimestampNTZType):
        return isinstance(found, T.DateType)
    if isinstance(expected, T.TimestampType):
        return isinstance(found, T.DateType)
    return False


def schema_problems(table: str, schema: T.StructType | None) -> list[tuple]:
    """(table, column, problem, found type, expected type) per unusable column.

    ``schema`` is None when the table could not be read at all.
    """
    fields = {f.name.lower(): f for f in (schema.fields if schema else [])}
    problems = []
    for name, kind in INPUT_COLUMNS[table]:
        expected = spark_type(kind)
        field = fields.get(name.lower())
        if field is None:
            problems.append((table, name, "missing", None, expected.simpleString()))
        elif not can_read_as(field.dataType, expected):
            problems.append(
                (table, name, "type", field.dataType.simpleString(), expected.simpleString())
            )
    return problems


def _stored_schema(inputs: Inputs, table: str) -> T.StructType | None:
    try:
        return inputs.raw(table).schema
    except AnalysisException:
        return None


def input_schema_problems(inputs: Inputs, tables: Iterable[str] = tuple(INPUT_COLUMNS)) -> list[tuple]:
    """Problems of every listed table; the tables' footers are read concurrently."""
    tables = list(tables)
    with ThreadPoolExecutor(max_workers=max(1, len(tables))) as pool:
        schemas = list(pool.map(lambda t: _stored_schema(inputs, t), tables))
    problems = []
    for table, schema in zip(tables, schemas):
        problems.extend(schema_problems(table, schema))
    return problems


def problems_frame(spark: SparkSession, problems: list[tuple]) -> DataFrame:
    return spark.createDataFrame(problems, PROBLEM_SCHEMA)


def require_valid_inputs(inputs: Inputs, tables: Iterable[str] = tuple(INPUT_COLUMNS)) -> None:
    """Stop the run, before any data is read, if an input is unusable."""
    problems = input_schema_problems(inputs, tables)
    if problems:
        raise InputSchemaError(problems)


def input_schema_check(spark: SparkSession, location: str, fmt: str = "parquet") -> DataFrame:
    """One row per missing or unusable input column; empty when the run may start."""
    return problems_frame(spark, input_schema_problems(load_inputs(spark, location, fmt)))
