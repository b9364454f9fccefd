"""Helpers for building input tables and comparing results."""

import inspect
from collections.abc import Callable, Iterable, Sequence
from datetime import date, datetime
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from driftline.sources.tables import SCHEMAS

FETCHED = datetime(2024, 5, 1)

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_input_table(name: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from ``rows`` using the named input table's schema."""
    fields = map(str.split, SCHEMAS[name].split(","))
    schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in fields])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_input_tables(
    input_dir: Path, base_dir: str | None = None, **rows: Iterable[tuple]
) -> str:
    """Write every input table as Parquet, appending ``rows`` to those from ``base_dir``, if set."""
    input_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        table = make_input_table(name, rows.get(name, ()))
        if base_dir:
            base_table = pq.read_table(f"{base_dir}/{name}.parquet").cast(table.schema)
            table = pa.concat_tables([base_table, table])
        pq.write_table(table, input_dir / f"{name}.parquet")
    return str(input_dir)


def weekdays(start: str, count: int) -> list[date]:
    """Return ``count`` consecutive weekdays (Monday to Friday) from ``start``."""
    return list(pd.bdate_range(start, periods=count).date)


def make_quote_rows(
    ticker: str, start: str, closes: Sequence[float], fetched_at: datetime = FETCHED
) -> list:
    """Build one raw quote row per closing price, on consecutive weekdays."""
    days = weekdays(start, len(closes))
    return [
        (ticker, day, close, fetched_at)
        for day, close in zip(days, closes, strict=True)
    ]


def run_sql(input_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the input tables in ``input_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{input_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(query))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table, rtol=1e-8
):
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    fields = _normalised_fields(expected)
    assert _normalised_fields(actual) == fields
    assert actual.num_rows == expected.num_rows
    float_cols = [name for name, dtype in fields if pa.types.is_floating(dtype)]
    exact_cols = [name for name in expected.column_names if name not in float_cols]
    list_cols = [name for name, dtype in fields if pa.types.is_list(dtype)]
    sort_keys = [
        (name, "ascending") for name in exact_cols + float_cols if name not in list_cols
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in exact_cols:
        pairs = zip(actual[name].to_pylist(), expected[name].to_pylist(), strict=True)
        differences = [pair for pair in pairs if pair[0] != pair[1]]
        assert not differences, f"{name}: {differences[:5]}"
    for name in float_cols:
        assert (
            actual[name].is_null().equals(expected[name].is_null())
        ), f"nulls of {name}"
        np.testing.assert_allclose(
            actual[name], expected[name], rtol, atol=1e-11, err_msg=name
        )


def _normalised_fields(table: pa.Table) -> list[tuple]:
    """Return (name, type) pairs, ignoring the nullability of list elements."""
    dtypes = [
        pa.list_(t.value_type) if pa.types.is_list(t) else t for t in table.schema.types
    ]
    return list(zip(table.column_names, dtypes, strict=True))


def collect_sorted_rows(df: DataFrame, *sort_cols: str) -> list[tuple]:
    """Collect rows as tuples, sorted by ``sort_cols`` (all columns by default)."""
    return [tuple(row) for row in df.orderBy(*(sort_cols or df.columns)).collect()]


def pairwise_auc(labels: Sequence[int], scores: Sequence[float]) -> float:
    """Compute ROC AUC directly by comparing all positive-negative pairs."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return (np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() + 1) / 2


def fit_reference_logistic(x: np.ndarray, y: np.ndarray, l2: float) -> np.ndarray:
    """Fit L2-regularised logistic regression by Newton's method; return [*weights, intercept]."""
    if not np.ptp(y):
        return np.r_[np.zeros(x.shape[1]), np.inf if y[0] else -np.inf]
    x, ridge = np.c_[x, np.ones(len(x))], np.r_[np.full(x.shape[1], l2 * len(x)), 0]
    coefficients = np.zeros(len(ridge))
    for _ in range(15):
        p = 1 / (1 + np.exp(-x @ coefficients))
        hessian = x.T * (p * (1 - p)) @ x + np.diag(ridge)
        coefficients -= np.linalg.solve(hessian, (p - y) @ x + ridge * coefficients)
    return coefficients


class JobRuns:
    """Runs each job once on an input directory and caches the result for reuse across tests."""

    def __init__(self, spark: SparkSession, input_dir: str, output_root: Path):
        self.spark = spark
        self.input_dir = input_dir
        self._outputs = output_root
        self._results: dict[Callable, pa.Table] = {}

    def table(self, job: Callable) -> pa.Table:
        """Return the job's result as an Arrow table, running the job on first use."""
        if job not in self._results:
            writes_output = "output_dir" in inspect.signature(job).parameters
            output_args = [str(self._outputs / job.__name__)] if writes_output else []
            self._results[job] = job(self.spark, self.input_dir, *output_args).toArrow()
        return self._results[job]

    def frame(self, job: Callable) -> pd.DataFrame:
        """Return the job's result as a pandas DataFrame."""
        return self.table(job).to_pandas()

    def path(self, job: Callable, name: str) -> str:
        """Return the path of the job's output ``name``, running the job if needed."""
        self.table(job)
        return str(self._outputs / job.__name__ / name)

    def stored(self, job: Callable, name: str) -> pd.DataFrame:
        """Read a Parquet table written by the job."""
        return pd.read_parquet(self.path(job, name))

    def sql(self, query: str) -> pa.Table:
        """Run a DuckDB query against the jobs' input tables."""
        return run_sql(self.input_dir, query)
