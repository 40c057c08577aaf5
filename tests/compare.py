"""Helpers for comparing results with each other and with the jobs' reference SQL."""

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from riskloom.definitions import render_sql_definition
from riskloom.domain import LABELS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def run_reference_sql(job: str, data_dir: str) -> pa.Table:
    return run_sql(render_sql_definition(job), data_dir)


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that columns, types and rows match, ignoring row order. Floats are compared within `tolerance`."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    float_columns = [
        field.name for field in expected.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(expected.column_names, key=float_columns.__contains__)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name, actual_col, expected_col in zip(
        expected.column_names, actual.columns, expected.columns
    ):
        assert (
            actual_col.type == expected_col.type
        ), f"{name} is {actual_col.type}, expected {expected_col.type}"
        if name in float_columns:
            is_close = np.isclose(
                actual_col.fill_null(0).to_numpy(),
                expected_col.fill_null(0).to_numpy(),
                tolerance,
                tolerance,
            )
            matches = is_close & (
                actual_col.is_null().to_numpy() == expected_col.is_null().to_numpy()
            )
        else:
            matches = actual_col.equals(expected_col) or np.array(
                [
                    a == b
                    for a, b in zip(actual_col.to_pylist(), expected_col.to_pylist())
                ]
            )
        if not np.all(matches):
            row = int(np.argmin(matches))
            raise AssertionError(
                f"{name} differs in {np.sum(~matches)} rows: got {actual_col[row]} in {expected.slice(row, 1).to_pylist()}"
            )


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first, for comparison with literal expected values."""
    return sorted(
        (tuple(row) for row in df.select(*columns or "*").collect()),
        key=_nulls_first_key,
    )


def count_parquet_rows(folder: Path) -> int:
    """Count the rows in all Parquet files under a folder, including files that no table references."""
    return sum(pq.read_metadata(file).num_rows for file in folder.rglob("*.parquet"))


def count_scanned_rows(df: DataFrame) -> int:
    """Run a query and count the rows output by its scan nodes. Adaptive query execution must be disabled."""
    df.collect()
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(i).metrics().apply("numOutputRows").value()
        for i in range(scans.size())
    )


def get_shuffle_bytes_written(spark: SparkSession) -> int:
    """Return the total shuffle bytes written so far in a local session."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorSummary("driver").totalShuffleWrite()


def _nulls_first_key(row: tuple) -> list[tuple]:
    return [(value is not None, value) for value in row]


def macro_f1(predictions: pd.DataFrame) -> float:
    masks = [
        (
            predictions.true_risk_label == label,
            predictions.predicted_risk_label == label,
        )
        for label in LABELS
    ]
    return np.mean(
        [
            2 * (actual & predicted).sum() / (actual.sum() + predicted.sum())
            for actual, predicted in masks
        ]
    )
