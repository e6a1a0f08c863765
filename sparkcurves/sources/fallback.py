"""Fall back to a secondary source only when the primary source is unreadable."""

import logging
from collections.abc import Callable
from functools import partial
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from sparkcurves.errors import SourceError
from sparkcurves.sources.catalog import read_source
from sparkcurves.sources.outages import (
    SPARK_EXCEPTIONS,
    Outage,
    UnreadableSourceError,
    classify_failure,
    reading,
)

log = logging.getLogger(__name__)

Source = Literal["primary", "fallback"]


class Loaded[Result](NamedTuple):
    """The result of a load, the source it came from, and the primary's outage, if any."""

    result: Result
    source: Source
    outage: Outage | None = None


def validate_readable(df: DataFrame) -> DataFrame:
    """Scan ``df`` to surface read errors while a fallback is still possible, and return it."""
    with reading():
        df.write.format("noop").mode("append").save()
    return df


def load_with_fallback[Result](
    spark: SparkSession,
    primary: str,
    fallback: str | None,
    read_fallback: Callable[[SparkSession, str], DataFrame] = read_source,
    consume: Callable[
        [DataFrame, Source], Result
    ] = lambda df, source: validate_readable(df),
) -> Loaded[Result]:
    """Apply ``consume`` to the primary source, or to the fallback if the primary is unreadable.

    A source is unreadable if it is not in the catalog, missing, unreachable or corrupt. Any other
    failure, such as a full disk, a lost cluster or corruption in another table, is propagated.

    Args:
        spark: The Spark session.
        primary: A table name or Parquet path, as accepted by ``read_source``.
        fallback: The secondary source, accessed only if the primary is unreadable.
        read_fallback: Reads the secondary source.
        consume: Builds the result from a source's DataFrame. Corruption surfaces only when a file
            is read, so it should do a full scan. It is rerun from scratch on the fallback, so the
            sources are never mixed.

    Raises:
        SourceError: Neither source can be read.
    """
    try:
        return Loaded(
            _load_source(partial(read_source, spark, primary), consume, "primary"),
            "primary",
        )
    except UnreadableSourceError as error:
        outage = error.outage
        if fallback is None:
            raise SourceError(
                f"cannot read {primary}, which has no fallback ({outage})"
            ) from error
    log.warning("Cannot read %s (%s); falling back to %s", primary, outage, fallback)
    try:
        result = _load_source(
            partial(read_fallback, spark, fallback), consume, "fallback"
        )
    except UnreadableSourceError as error:
        details = f"{primary} ({outage}) nor {fallback} ({error.outage})"
        raise SourceError(f"can read neither {details}") from error
    return Loaded(result, "fallback", outage)


def _load_source[Result](
    read_fn: Callable[[], DataFrame],
    consume: Callable[[DataFrame, Source], Result],
    source: Source,
) -> Result:
    with reading():
        df = read_fn()
    try:
        return consume(df, source)
    except SPARK_EXCEPTIONS as error:
        # The consumer may read other files, so report an outage only if the source alone fails.
        if classify_failure(error):
            validate_readable(df)
        raise
