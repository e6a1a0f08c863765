"""Apply NumPy solvers via ``mapInArrow`` to DataFrames that hold one small problem per row."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructField, StructType

from sparkcurves.functions.columns import quoted

_ROW_END_COLUMN = "_ends_row"


def _values(column: pa.Array) -> list:
    """Convert an Arrow column to a list, with lists as NumPy arrays, nested lists as matrices."""
    if not pa.types.is_list(column.type):
        return column.to_pylist()

    def to_ndarray(elements: pa.Array | None) -> np.ndarray | None:
        if elements is None:
            return None
        if pa.types.is_list(elements.type):
            return to_ndarray(elements.flatten()).reshape(len(elements), -1)
        return elements.to_numpy(zero_copy_only=False)

    return [to_ndarray(row.values) for row in column]


def _explode_long_array(df: DataFrame, array_col: str) -> DataFrame:
    """Explode ``array_col``, populating the other columns only on each array's last element."""
    exploded = df.withColumn("_last", F.size(array_col) - 1)
    exploded = exploded.select("*", F.posexplode(array_col).alias("_place", "_item"))
    is_last = F.col("_place") == F.col("_last")

    def mask_unless_last(field: StructField) -> Column:
        # Use empty arrays: Spark's Arrow writer takes quadratic time on consecutive null arrays.
        placeholder = F.array() if isinstance(field.dataType, ArrayType) else None
        return (
            F.when(is_last, F.col(quoted(field.name)))
            .otherwise(placeholder)
            .alias(field.name)
        )

    other_cols = [
        mask_unless_last(field) for field in df.schema if field.name != array_col
    ]
    return exploded.select(
        *other_cols, F.col("_item").alias(array_col), is_last.alias(_ROW_END_COLUMN)
    )


def _reassemble_rows(
    batches: Iterator[pa.RecordBatch], array_col: str
) -> Iterator[pa.RecordBatch]:
    """Reverse ``_explode_long_array``, buffering the elements of rows that span batches."""
    buffered = []
    for batch in batches:
        end_offsets = np.flatnonzero(
            batch[_ROW_END_COLUMN].to_numpy(zero_copy_only=False)
        )
        end_offsets += 1 + sum(map(len, buffered))
        buffered.append(batch[array_col])
        if len(end_offsets):
            elements = pa.concat_arrays(buffered)
            arrays = pa.ListArray.from_arrays(
                pa.array(np.r_[0, end_offsets], pa.int32()), elements
            )
            other_cols = batch.drop_columns([array_col]).filter(batch[_ROW_END_COLUMN])
            yield other_cols.append_column(array_col, arrays)
            buffered = [elements.slice(end_offsets[-1])]


def solve_batches(
    df: DataFrame,
    solver: Callable[..., Sequence[tuple]],
    input_cols: Sequence[str],
    output_schema: str,
    long_array_col: str | None = None,
) -> DataFrame:
    """Apply ``solver`` per Arrow batch, replacing ``input_cols`` with ``output_schema`` (DDL).

    ``solver`` takes one list per input column and returns one tuple per row. Other columns pass
    through unchanged.

    ``long_array_col`` names an input whose arrays may be large and must not be empty. It is
    exploded before transfer, so a worker holds at most one batch of elements and one full array.
    """
    passthrough_fields = [field for field in df.schema if field.name not in input_cols]
    result_schema = StructType.fromDDL(output_schema)
    passthrough_cols = [field.name for field in passthrough_fields]
    row_type = pa.struct(to_arrow_schema(result_schema))

    def solve_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (
            _reassemble_rows(batches, long_array_col) if long_array_col else batches
        ):
            # Degenerate problems produce NaN, which the solvers convert to null.
            with np.errstate(all="ignore"):
                results = pa.array(
                    solver(*[_values(batch[name]) for name in input_cols]), row_type
                )
            columns = batch.select(passthrough_cols).columns + results.flatten()
            yield pa.RecordBatch.from_arrays(
                columns, passthrough_cols + result_schema.names
            )

    input_df = _explode_long_array(df, long_array_col) if long_array_col else df
    return input_df.mapInArrow(
        solve_partition, StructType(passthrough_fields + result_schema.fields)
    )


def solve_rows(
    df: DataFrame,
    solver: Callable[..., tuple],
    input_cols: Sequence[str],
    output_schema: str,
    long_array_col: str | None = None,
) -> DataFrame:
    """Like ``solve_batches``, but call ``solver`` per row; suited to larger problems."""
    return solve_batches(
        df,
        lambda *columns: list(map(solver, *columns)),
        input_cols,
        output_schema,
        long_array_col,
    )
