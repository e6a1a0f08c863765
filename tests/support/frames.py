"""Helpers for comparing Spark DataFrames with expected rows."""

from collections.abc import Sequence
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def to_spark(spark: SparkSession, pdf: pd.DataFrame) -> DataFrame:
    """Convert a pandas DataFrame to Spark, preserving NaN and mapping None to null."""
    return spark.createDataFrame(pa.table({name: pdf[name].to_numpy() for name in pdf}))


def collect_to_pandas(result: DataFrame | pd.DataFrame) -> pd.DataFrame:
    """Collect a Spark result to pandas, asserting that its missing values are null, never NaN."""
    if isinstance(result, pd.DataFrame):
        return result
    table = result.toArrow()
    pdf = table.to_pandas()
    for name in pdf:
        assert pdf[name].isna().sum() == table[name].null_count, f"NaN in {name}"
    return pdf


def assert_rows_equal(
    result: DataFrame | pd.DataFrame,
    expected,
    key: Sequence[str] | str | None = None,
    rtol: float = 1e-7,
    atol: float = 1e-9,
) -> None:
    """Assert that the result has the expected columns and rows, ignoring row order."""
    actual, expected = collect_to_pandas(result), pd.DataFrame(expected)
    assert len(actual) == len(expected)
    if expected.columns.empty:
        return
    assert list(actual.columns) == list(expected.columns)
    key = key or list(actual.columns)
    actual, expected = (
        pdf.sort_values(key, ignore_index=True) for pdf in (actual, expected)
    )
    for name in actual:
        actual_col = actual[name]
        expected_col = expected[name]
        assert (
            actual_col.isna().tolist() == expected_col.isna().tolist()
        ), f"nulls of {name}"
        if actual_col.dtype.kind == "f":
            np.testing.assert_allclose(
                actual_col.dropna(),
                expected_col.dropna().astype(float),
                rtol=rtol,
                atol=atol,
                err_msg=name,
            )
        else:
            assert actual_col.dropna().tolist() == expected_col.dropna().tolist(), name


def run_sql(sql: str, data_dir: str) -> pd.DataFrame:
    """Run SQL in DuckDB, with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return connection.sql(sql).to_arrow_table().to_pandas()
