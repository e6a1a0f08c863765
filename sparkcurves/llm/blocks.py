"""Helpers for processing text columns with NumPy in blocks of bounded size."""

import math
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkcurves.functions.columns import quoted
from sparkcurves.llm.arrays import lengths_to_offsets

# A block's working set is a few dozen times its text size, and should roughly fit in CPU cache.
BLOCK_BYTES = 1 << 19


def text_or_empty(name: str) -> Column:
    """Return the named column as a string, replacing null with the empty string."""
    return F.coalesce(F.col(quoted(name)).cast("string"), F.lit(""))


def unpack_binary(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary array, treating null as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array with the raw bytes of each list in ``values``."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data_buffer = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, data_buffer]
    )


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat ``values`` and their ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def block_slices(values: pa.Array, block_bytes: int = BLOCK_BYTES) -> list[slice]:
    """Slice rows into evenly sized blocks of up to about ``block_bytes``, never splitting a row."""
    is_list = pa.types.is_list(values.type)
    sizes = (pc.list_value_length if is_list else pc.binary_length)(values)
    offsets = lengths_to_offsets(sizes.fill_null(0).to_numpy())
    target_offsets = np.linspace(
        0, offsets[-1], max(math.ceil(offsets[-1] / block_bytes), 1), False
    )
    boundaries = np.unique(
        np.append(np.searchsorted(offsets, target_offsets), len(values))
    )
    return [slice(start, end) for start, end in pairwise(boundaries.tolist())]


def iter_row_blocks(
    batches: Iterator[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split record batches into blocks bounded by the data size of ``column``."""
    for batch in batches:
        for row_slice in block_slices(batch[column]):
            yield batch[row_slice]


def make_block_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    block_bytes: int = BLOCK_BYTES,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` block by block, with one result per input value."""

    def map_blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            for row_slice in block_slices(values, block_bytes):
                yield func(values[row_slice])
            # Otherwise Arrow's pool keeps the worker at its peak memory usage for all later tasks.
            pa.default_memory_pool().release_unused()

    return F.arrow_udf(map_blocks, return_type)


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of an expensive struct expression as columns, replacing any of the same name.

    The ``inline`` generator stops Catalyst from duplicating the expression in downstream filters.
    """
    fields = F.inline(F.array(struct_col))
    field_names = {name.lower() for name in df.select(fields).columns}
    other_columns = [
        quoted(name) for name in df.columns if name.lower() not in field_names
    ]
    return df.select(*other_columns, fields)
