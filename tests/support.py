"""Helpers for building test tables and comparing results, plus naive NumPy reference metrics."""

import math
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from riskframe.operators import lookup, ordering
from riskframe.queries.equivalents import load_equivalent_sql
from riskframe.sources import scratch
from riskframe.sources.scratch import materialize
from riskframe.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
    "array<double>": pa.list_(pa.float64()),
}


def arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named input table's schema; missing keys become null."""
    fields = (field.replace("`", "").split() for field in SCHEMAS[name].split(","))
    return pa.Table.from_pylist(
        rows, pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in fields])
    )


def write_tables(folder: Path, **tables: list[dict]) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(arrow_table(name, rows), folder / f"{name}.parquet")
    return str(folder)


def make_df(spark: SparkSession, **columns) -> DataFrame:
    """Create a DataFrame from lists or arrays; a scalar string becomes a constant column."""
    n_rows = max(
        len(values) for values in columns.values() if not isinstance(values, str)
    )
    data = {
        name: [x] * n_rows if isinstance(x, str) else x for name, x in columns.items()
    }
    df = spark.createDataFrame(pa.table(data))
    # Materialize large inputs: rows embedded in the query plan would be copied to every job's tasks.
    return materialize(df) if n_rows > 10_000 else df


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def run_equivalent_sql(name: str, folder: str) -> list[dict]:
    """Run the named query's SQL equivalent in DuckDB and return its rows."""
    with duckdb.connect() as connection:
        for file in Path(folder).glob("*.parquet"):
            connection.read_parquet(str(file)).create_view(file.stem)
        result = connection.execute(load_equivalent_sql(name))
        columns = [column[0] for column in result.description]
        return [dict(zip(columns, row, strict=True)) for row in result.fetchall()]


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that the rows match in any order, comparing floats with a tolerance of 1e-9."""

    def sort_key(row: dict) -> tuple:
        non_floats = [
            repr(value) for value in row.values() if not isinstance(value, float)
        ]
        return non_floats, [
            float(f"{value:.9g}") for value in row.values() if isinstance(value, float)
        ]

    def values_match(left: object, right: object) -> bool:
        both_floats = isinstance(left, float) and isinstance(right, float)
        return math.isclose(left, right, abs_tol=1e-9) if both_floats else left == right

    assert len(actual) == len(expected)
    for row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key), strict=True
    ):
        assert list(row) == list(expected_row)
        assert all(
            map(values_match, row.values(), expected_row.values())
        ), f"\n{row}\n{expected_row}"


def force_large_input_paths(monkeypatch: pytest.MonkeyPatch) -> None:
    """Force small inputs through the large-input code paths: many key ranges and salted joins."""
    monkeypatch.setattr(ordering, "ROWS_PER_RANGE", (25, 25))
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(lookup, "PROBE_FRACTION", 1.0)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def capture_materialized_plans(monkeypatch: pytest.MonkeyPatch) -> list[str]:
    """Return a list that collects each materialized table's plan, which the final query plan omits."""
    plans, original_write = [], scratch.write_table

    def write_spy(df: DataFrame, path: str) -> DataFrame:
        plans.append(get_executed_plan(df))
        return original_write(df, path)

    monkeypatch.setattr(scratch, "write_table", write_spy)
    return plans


def sigmoid(margin: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margin))


def average_precision(labels: np.ndarray, scores: np.ndarray) -> float:
    return float(
        np.mean([labels[scores >= score].mean() for score in scores[labels == 1]])
    )


def roc_auc(labels: np.ndarray, scores: np.ndarray) -> float:
    return float(
        (np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() + 1) / 2
    )


def fit_reference_logistic(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray | float = 1.0
):
    """Return the coefficients and intercept that minimise |w|^2 / 2 plus the summed per-row log loss."""
    design = np.column_stack([features, np.ones(len(labels))])
    penalty = np.diag([1.0] * (design.shape[1] - 1) + [0.0])
    beta = np.zeros(design.shape[1])
    for _ in range(100):
        p = sigmoid(design @ beta)
        hessian = penalty + design.T * (weights * p * (1 - p)) @ design
        beta -= (
            np.linalg.solve(
                hessian, penalty @ beta + design.T @ (weights * (p - labels))
            )
            / 2
        )
    return beta[:-1], beta[-1]
