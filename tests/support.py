"""Helpers for reading and writing Parquet test data and comparing results."""

import math
import re
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from deedflow.model import SCHEMAS

Rows = list[dict]


def write_table(path: Path, table_name: str, rows: Rows) -> None:
    """Write rows to Parquet using the table's schema, filling missing columns with null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[table_name].toNullable())),
        path,
    )


def write_extract(folder: Path, tables: dict[str, Rows]) -> str:
    for name, rows in tables.items():
        write_table(folder / f"{name}.parquet", name, rows)
    return str(folder)


def _read_arrow_tables(
    folder: str, table_names: Iterable[str] = SCHEMAS
) -> dict[str, pa.Table]:
    paths = {name: Path(folder, f"{name}.parquet") for name in table_names}
    return {name: pq.read_table(path) for name, path in paths.items() if path.exists()}


def read_extract(folder: str) -> dict[str, Rows]:
    return {
        name: table.to_pylist() for name, table in _read_arrow_tables(folder).items()
    }


def collect_rows(df: DataFrame) -> Rows:
    return df.toArrow().to_pylist()


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return sorted(
        (tuple(row) for row in df.select(*columns or df.columns).collect()),
        key=_sort_key,
    )


def query_duckdb(folder: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name, table in _read_arrow_tables(folder, re.findall(r"\w+", sql)).items():
            connection.from_arrow(table).create(name)
        return pa.table(connection.sql(sql))


def _sort_key(value) -> tuple:
    if isinstance(value, dict):
        # Floating-point sums can differ by rounding error, so sort by the non-float columns first.
        return tuple(
            _sort_key(value[name])
            for name in sorted(value, key=lambda n: (isinstance(value[n], float), n))
        )
    if isinstance(value, (list, tuple)):
        return ("sequence", tuple(map(_sort_key, value)))
    return ("", 0) if value is None else (type(value).__name__, value)


def _values_match(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-11, abs_tol=1e-9)
    return a == b


def assert_same_rows(actual: Rows, expected: Iterable[dict]) -> None:
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for got, wanted in zip(actual, expected):
        assert got.keys() == wanted.keys() and all(
            _values_match(got[c], wanted[c]) for c in got
        ), f"\n{got}\n{wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, folder: str, sql: str) -> None:
    actual = df.toArrow()
    expected = query_duckdb(folder, sql)
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    for field, expected_field in zip(actual.schema, expected.schema):
        assert (
            pa.types.is_nested(field.type) or field.type == expected_field.type
        ), f"{field} != {expected_field}"
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


_case_futures: dict[str, Future] = {}


def run_cases_concurrently(
    request: pytest.FixtureRequest, check: Callable[..., None]
) -> None:
    """Run ``check`` with the current test case's parameters and propagate any failure.

    Spark planning and scheduling dominate the runtime on tiny tables, so the first case runs all selected cases
    concurrently.
    """
    if request.node.nodeid not in _case_futures:
        cases = [
            item for item in request.session.items if item.function is request.function
        ]
        with ThreadPoolExecutor(6) as pool:
            _case_futures.update(
                {
                    case.nodeid: pool.submit(check, **case.callspec.params)
                    for case in cases
                }
            )
    _case_futures[request.node.nodeid].result()


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def final_plan(df: DataFrame) -> str:
    """Run the query and return the final physical plan chosen by adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def scan_metric(df: DataFrame, metric: str) -> int:
    """Run the query and sum a metric across its file scans, such as ``numOutputRows`` or ``filesSize``."""
    return _sum_metric(df, "Scan parquet", metric)


def count_shuffled_rows(df: DataFrame) -> int:
    """Run the query and return the total number of shuffle records written."""
    return _sum_metric(df, "Exchange", "shuffleRecordsWritten")


def _sum_metric(df: DataFrame, operator: str, metric: str) -> int:
    def sum_subtree(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_subtree(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_subtree(node.plan())
        node_value = (
            node.metrics().apply(metric).value()
            if node.nodeName().startswith(operator)
            else 0
        )
        return node_value + sum(
            sum_subtree(node.children().apply(n)) for n in range(node.children().size())
        )

    df.collect()
    return sum_subtree(df._jdf.queryExecution().executedPlan())
