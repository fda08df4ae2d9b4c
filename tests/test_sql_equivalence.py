"""Compare each query that has reference SQL against it on clean, dirty and empty tables."""

import shutil
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import duckdb
import pytest

from ledgerlens.errors import NotEnoughDataError
from ledgerlens.queries import (
    anomalies,
    cleaning,
    clustering,
    customers,
    sales,
    segments,
    sequences,
)
from tests.helpers import LARGE_SCALE_CONFIG, assert_same_rows, physical_plan, run_sql

CASES = [
    pytest.param(query, getattr(module, f"{name.upper()}_SQL"), id=name)
    for module in (
        cleaning,
        customers,
        sales,
        segments,
        clustering,
        sequences,
        anomalies,
    )
    for name, query in vars(module).items()
    if hasattr(module, f"{name.upper()}_SQL") and query.__module__ == module.__name__
]

QUERIES_REQUIRING_DATA = (clustering.best_scheme_labels, sequences.next_token_windows)

# Table name -> (non-null columns, whether duplicate rows are allowed).
TABLE_CONSTRAINTS = {
    "invoice_lines": (["line_seq"], False),
    "line_updates": (["line_seq", "batch_no"], True),
    "staged_lines": (["row_seq"], False),
    "customer_groups": (["customerid", "scheme"], False),
    "outside_scores": (["customerid"], True),
    "embeddings": (["vec_id"], False),
    "lineitem": (["l_orderkey"], True),
    "orders": (["o_orderkey"], False),
    "part": (["p_partkey"], False),
}


def _copy_tables(source: str, target: Path, transform) -> str:
    with duckdb.connect() as connection:
        for name, (key_cols, allow_dups) in TABLE_CONSTRAINTS.items():
            table = connection.read_parquet(f"{source}/{name}.parquet")
            transform(table, key_cols, allow_dups).write_parquet(
                str(target / f"{name}.parquet")
            )
    shutil.copyfile(f"{source}/start_centres.parquet", target / "start_centres.parquet")
    return str(target)


@pytest.fixture(scope="module")
def damaged_data(small_data, tmp_path_factory) -> str:
    """Copy the sample tables, reordering rows and injecting nulls and duplicates where allowed."""

    def inject_dirty_data(table, key_cols, allow_dups):
        key = ", ".join(key_cols)
        columns = [
            f"if({name in key_cols} OR hash({key}, '{name}') % 23 > 0, {name}, NULL) AS {name}"
            for name in table.columns
        ]
        nulled = table.project(", ".join(columns))
        dirty = (
            nulled.union(nulled.filter(f"hash({key}) % 7 = 0"))
            if allow_dups
            else nulled
        )
        return dirty.order(f"hash({key})")

    return _copy_tables(
        small_data, tmp_path_factory.mktemp("damaged"), inject_dirty_data
    )


@pytest.fixture(scope="module")
def empty_data(small_data, tmp_path_factory) -> str:
    return _copy_tables(
        small_data, tmp_path_factory.mktemp("empty"), lambda table, *_: table.limit(0)
    )


@pytest.fixture(
    scope="module",
    params=[
        ("small_data", {}),
        ("damaged_data", LARGE_SCALE_CONFIG),
        ("empty_data", {}),
    ],
    ids=["plain", "damaged and huge", "empty"],
)
def results(request, spark):
    """Yield the data directory and a mapping from each selected query to its future.

    Queries run concurrently because Spark overhead dominates their runtime at this data size.
    """
    data_fixture, options = request.param
    data_dir = request.getfixturevalue(data_fixture)
    session = spark.newSession()
    for name, value in options.items():
        session.conf.set(name, value)

    def run_query(query):
        result_df = query(session, data_dir)
        return result_df.columns, result_df.collect(), physical_plan(result_df)

    tests = [item for item in request.session.items if item.module is request.module]
    selected_queries = dict.fromkeys(test.callspec.params["query"] for test in tests)
    with ThreadPoolExecutor(4) as pool:
        yield data_dir, {
            query: pool.submit(run_query, query) for query in selected_queries
        }


@pytest.mark.parametrize(("query", "sql"), CASES)
def test_query_matches_reference_sql(results, empty_data, query, sql):
    data_dir, futures = results
    if data_dir == empty_data and query in QUERIES_REQUIRING_DATA:
        assert isinstance(futures[query].exception(), NotEnoughDataError)
        return
    columns, rows, plan = futures[query].result()
    expected_columns, expected_rows = run_sql(sql, data_dir)
    assert columns == expected_columns
    assert_same_rows(rows, expected_rows)
    assert not any(
        node in plan for node in ("Cartesian", "NestedLoopJoin", "BatchEvalPython")
    )
