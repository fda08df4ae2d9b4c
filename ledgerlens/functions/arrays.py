"""Expressions on array columns."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    concat,
    expr,
    from_json,
    lit,
    size,
    when,
    zip_with,
)


def nested_literal(value: Sequence | Mapping, data_type: str) -> Column:
    """Build a nested literal, passing it to the JVM in one call instead of several per element."""
    return from_json(lit(json.dumps(value)), data_type)


def double_array_literal(values: Sequence[float]) -> Column:
    """Build an array literal of finite doubles."""
    return expr(f"array({', '.join(f'{float(value)!r}D' for value in values)})")


def take_last(items: Column, length: int) -> Column:
    """Return the last ``length`` elements, or the whole array if it is shorter."""
    return when(size(items) > length, F.slice(items, -length, length)).otherwise(items)


def pad_left(items: Column, length: Column | int, pad_value: int = 0) -> Column:
    """Left-pad or left-truncate an array to exactly ``length`` elements."""
    return F.slice(concat(array_repeat(lit(pad_value), length), items), -length, length)


def squared_distance(left: Column, right: Column) -> Column:
    """Return the squared Euclidean distance between two vectors."""
    squared_diffs = zip_with(left, right, lambda a, b: (a - b) * (a - b))
    return aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)


def aggregate_elementwise(agg_func: str, column: str, dim: int) -> Column:
    """Apply a SQL aggregate such as ``avg`` element-wise to a vector column."""
    return expr(f"array({', '.join(f'{agg_func}({column}[{i}])' for i in range(dim))})")


def vector_to_columns(
    column: str, dim: int, prefix: str, start: int = 0
) -> list[Column]:
    """Expand a vector into one column per element, named ``prefix`` plus an index from ``start``."""
    return [expr(f"{column}[{i}] AS {prefix}{start + i}") for i in range(dim)]
