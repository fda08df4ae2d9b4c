"""Helpers for building test data and comparing DataFrames."""

import math
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ledgerlens.functions.vectors import to_matrix
from ledgerlens.session import BROADCAST_ROWS, ROWS_PER_TASK, create_local_df
from ledgerlens.sources.tables import SCHEMAS

START = datetime(2023, 1, 1, 10)

# Force small inputs onto the large-scale code paths: partitioned ordering and no broadcasts.
LARGE_SCALE_CONFIG = {
    ROWS_PER_TASK: "40",
    BROADCAST_ROWS: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def make_line(**overrides) -> dict:
    """Build a valid invoice line with ``overrides`` applied."""
    return {
        "invoice_no": "1",
        "stock_code": "A",
        "description": "MUG",
        "quantity": 1,
        "invoice_ts": START,
        "price": 1.0,
        "customer_id": 1,
        "country": "Nowhere",
    } | overrides


def make_ledger(spark: SparkSession, lines: list[dict]) -> DataFrame:
    """Build an invoice lines DataFrame with sequence numbers in input order."""
    rows = [(seq, *fields.values()) for seq, fields in enumerate(lines, start=1)]
    return create_local_df(spark, rows, SCHEMAS["invoice_lines"])


def make_purchase_lines(skus_by_customer: dict[int, list]) -> list[dict]:
    """Build invoice lines in which each customer buys the given SKUs at hourly intervals."""
    return [
        make_line(
            customer_id=customer_id,
            stock_code=sku,
            invoice_no=str(i // 3),
            invoice_ts=START + timedelta(hours=i),
        )
        for customer_id, skus in skus_by_customer.items()
        for i, sku in enumerate(skus)
    ]


def make_points_df(spark: SparkSession, matrix: np.ndarray) -> DataFrame:
    """Build a DataFrame with one point per matrix row, using the row index as customer ID."""
    rows = enumerate(np.asarray(matrix, dtype=float).tolist())
    return create_local_df(spark, rows, "customerid bigint, point array<double>")


def column(df: DataFrame, name: str, order_by: str = "customerid") -> np.ndarray:
    """Collect a column as a NumPy array sorted by ``order_by`` (2D for vector columns)."""
    values = df.orderBy(order_by).select(name).toArrow()[name]
    return to_matrix(values) if pa.types.is_list(values.type) else values.to_numpy()


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples in a deterministic order."""
    return sort_rows(df.select(*columns or df.columns).collect())


def sort_rows(rows) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        exact = [
            [] if value is None else [value]
            for value in row
            if not isinstance(value, float)
        ]
        rounded = [f"{value:.6e}" for value in row if isinstance(value, float)]
        return exact, rounded

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(actual: DataFrame | list, expected: DataFrame | list) -> None:
    """Assert that rows are equal within floating-point tolerance, ignoring row order."""
    actual_rows = (
        collect_rows(actual) if isinstance(actual, DataFrame) else sort_rows(actual)
    )
    if isinstance(expected, DataFrame):
        expected = expected.select(*actual.columns).collect()
    expected_rows = sort_rows(expected)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"


def _values_match(left, right) -> bool:
    if isinstance(left, list) and right is not None:
        return len(left) == len(right) and all(map(_values_match, left, right))
    if isinstance(left, float) and right is not None:
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Query the Parquet tables in ``data_dir`` with DuckDB and return column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_scanned_rows(df: DataFrame) -> int:
    """Execute ``df`` and count the rows output by its Parquet scans. The plan must not use AQE."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [leaves.apply(i) for i in range(leaves.size())]
    return sum(
        s.metrics().apply("numOutputRows").value()
        for s in scans
        if "parquet" in s.nodeName()
    )
