"""Helpers for writing DataFrame transformations with SQL expressions.

The tables are wide, and a SQL string takes one Py4J call where the equivalent tree of ``Column``
objects takes hundreds.
"""

from __future__ import annotations

import math
import numbers
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def literal(value: str | float | bool | None) -> str:
    """Format a Python value as a SQL literal. Floats round-trip as doubles, never decimals."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    if isinstance(value, numbers.Integral):
        return f"({value})"
    return f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"


def array_of(expressions: Iterable[str]) -> str:
    return f"array({', '.join(expressions)})"


def literal_array(values: Iterable) -> str:
    return array_of(map(literal, values))


def number_array(values: Iterable[float], element_type: str) -> str:
    """Build a long numeric array from one string, which parses much faster than `literal_array`."""
    return f"CAST(split('{','.join(map(str, values))}', ',') AS ARRAY<{element_type}>)"


def is_in(expression: str, values: Iterable) -> str:
    values_sql = ", ".join(map(literal, values))
    return f"{expression} IN ({values_sql})" if values_sql else "false"


def all_of(conditions: Iterable[str]) -> str:
    return " AND ".join(f"({condition})" for condition in conditions) or "true"


def struct_of(**fields: str) -> str:
    return (
        "named_struct("
        + ", ".join(f"'{name}', {sql}" for name, sql in fields.items())
        + ")"
    )


def over_clause(keys: Sequence[str], order_by: str = "", frame: str = "") -> str:
    """Build a window function's OVER clause, partitioned by ``keys``."""
    partition_clause = f"PARTITION BY {', '.join(keys)}" if keys else ""
    return f"OVER ({partition_clause} {'ORDER BY ' + order_by if order_by else ''} {frame})"


def _alias_expressions(expressions: Mapping[str, str]) -> list[str]:
    # Avoid aliasing a column to itself: each alias doubles the constraints Catalyst tracks.
    return [
        sql if sql == name else f"{sql} AS `{name}`"
        for name, sql in expressions.items()
    ]


def project(rows: DataFrame, /, *kept: str, **expressions: str) -> DataFrame:
    """Select the ``kept`` columns followed by the named expressions."""
    return rows.selectExpr(*kept, *_alias_expressions(expressions))


def derive(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns. Expressions can reference earlier new columns as lateral aliases."""
    replaced = [f"`{name}`" for name in rows.columns if name in expressions]
    return project(
        rows, f"* EXCEPT ({', '.join(replaced)})" if replaced else "*", **expressions
    )


def aggregate(
    rows: DataFrame, keys: Sequence[str] = (), /, **expressions: str
) -> DataFrame:
    """Group by ``keys`` and compute the named aggregates."""
    return rows.groupBy(*keys).agg(*map(expr, _alias_expressions(expressions)))


def cross_join_values(rows: DataFrame, /, **choices: Iterable) -> DataFrame:
    """Cross join ``rows`` with each small list of literal values in ``choices``."""
    for name, values in choices.items():
        rows = rows.selectExpr("*", f"explode({literal_array(values)}) AS {name}")
    return rows


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def sort_single_partition(rows: DataFrame, *keys: str) -> DataFrame:
    """Sort into one partition, so the output is a single ordered file.

    Intended for small tables whose size is bounded by the questionnaire.
    """
    return rows.repartition(1).sortWithinPartitions(*map(expr, keys))


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows without starting a Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def binary_search(array: str, value: str, max_length: int) -> dict[str, str]:
    """Build `derive` expressions for an unrolled binary search of a sorted array.

    The last column, ``reached``, counts the elements <= ``value``. Each step needed for
    ``max_length`` elements gets its own column, so the search stays in generated code.
    """
    columns, offset = {}, "0"
    for bit in reversed(range(max(1, max_length).bit_length())):
        name = f"reached_{bit}" if bit else "reached"
        step = 1 << bit
        columns[name] = (
            f"{offset} + if(get({array}, {offset} + {step - 1}) <= {value}, {step}, 0)"
        )
        offset = name
    return columns


def utc_date(timestamp: str) -> str:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    micros = f"unix_micros({timestamp})"
    day_micros = 86_400_000_000
    return f"date_from_unix_date(int(({micros} - pmod({micros}, {day_micros})) DIV {day_micros}))"
