"""Shared helpers for test data, DuckDB queries, row comparison and query plan inspection."""

import math
import os
import re
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from terrace.session import settings

NAN, INF = math.nan, math.inf

# Reproduce large-table plans by disabling automatic broadcast joins and partition coalescing.
AT_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

# Lower the thresholds so small inputs exercise the code paths for larger tables, lookups and hot keys.
MEDIUM_TABLE_CONF = {
    "spark.terrace.small_size": "0",
    "spark.terrace.backlog_versions": "2",
}
LARGE_TABLE_CONF = MEDIUM_TABLE_CONF | {"spark.terrace.bucket_size": "1000"}
LARGE_JOIN_CONF = {
    "spark.terrace.broadcast_size": "0",
    "spark.terrace.rows_per_piece": "5",
}

Rows = DataFrame | pa.Table | Iterable[tuple]


def get_data_dir(scale_factor: str) -> str:
    """Return the test data directory for the given scale factor."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


def run_duckdb_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            source = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{source}'")
        return pa.table(connection.sql(sql))


def to_sorted_tuples(rows: Rows) -> list[tuple]:
    """Convert rows to tuples in a deterministic order."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))
    return sorted(map(tuple, rows), key=_sort_key)


def assert_same_rows(actual: Rows, expected: Rows, tolerance: float = 1e-9) -> None:
    """Assert rows are equal, ignoring order. NaN equals NaN; floats may differ by ``tolerance``."""
    if (actual_cols := _get_column_names(actual)) and (
        expected_cols := _get_column_names(expected)
    ):
        assert actual_cols == expected_cols
    actual_rows = to_sorted_tuples(actual)
    expected_rows = to_sorted_tuples(expected)
    for row, expected_row in zip(actual_rows, expected_rows):
        is_match = len(row) == len(expected_row) and all(
            _is_close(a, b, tolerance) for a, b in zip(row, expected_row)
        )
        assert (
            is_match
        ), f"got {row}, expected {expected_row} ({len(actual_rows)} and {len(expected_rows)} rows)"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def get_physical_plan(df: DataFrame) -> str:
    """Return the initial physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffles(df: DataFrame) -> int:
    """Count the shuffle exchanges in the physical plan."""
    return len(re.findall(r"\bExchange ", get_physical_plan(df)))


def get_max_codegen_method_size(df: DataFrame) -> int:
    """Return the size in bytes of the largest method generated by whole-stage codegen."""
    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        stages = df.select("*")._jdf.queryExecution().debug().codegenToSeq()
    return max(stages.apply(i)._3().maxMethodCodeSize() for i in range(stages.size()))


def get_max_task_row_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest output partition, as a measure of skew."""
    row_counts = Counter(
        partition_id
        for (partition_id,) in df.selectExpr("spark_partition_id()").collect()
    )
    return max(row_counts.values()) / row_counts.total()


def _get_column_names(rows: Rows) -> list[str] | None:
    if isinstance(rows, DataFrame):
        return rows.columns
    return rows.column_names if isinstance(rows, pa.Table) else None


def _sort_key(row: tuple) -> tuple:
    non_float_reprs = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_reprs, [
        f"{value + 0.0:.6e}" if isinstance(value, float) else "" for value in row
    ]


def _is_close(a: object, b: object, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        both_nan = math.isnan(a) and math.isnan(b)
        return both_nan or math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b
