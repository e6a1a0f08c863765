"""Deterministic, size-bounded sampling for model fitting."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_sample(
    df: DataFrame, key: str, size: int, n_rows: int | None = None
) -> DataFrame:
    """Sample approximately, and at most, ``size`` rows. Inputs within that limit are kept in full.

    The sample depends only on ``key`` and the row count, not on row order.
    """
    n_rows = df.count() if n_rows is None else n_rows
    bucket = F.pmod(F.xxhash64(key), F.lit(max(n_rows, 1)))
    return df.filter(bucket < size).orderBy(bucket, key).limit(size)
