"""Skew-safe joins between a large DataFrame and a lookup table of per-key values."""

import json
import math
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType

from sparkcurves.functions.columns import typed_literal, quoted
from sparkcurves.workspace import materialize_with_metrics, get_shuffle_partitions

# A table with no join keys and at most this many rows is inlined into the plan as a literal.
MAX_CONSTANT_ROWS = 256
# Salting a key is not worthwhile below this many rows per task.
MIN_ROWS_PER_SALT = 5_000

# Per shuffle partition: the number of hash buckets for counting keys, and of salt values.
_BUCKETS_PER_TASK = 32
_SALTS_PER_TASK = 4
# Floating-point columns that are always read from the input or from a materialized table.
_POSITION_COLUMNS = ("x", "at")


def explode_values(
    rows: DataFrame, name: str, values: Sequence[int | float | str]
) -> DataFrame:
    """Repeat every row for each of a few parameter ``values``, held in the new column ``name``."""
    return rows.withColumn(name, F.explode(F.lit(list(values))))


def join_null_safe(
    rows: DataFrame,
    table: DataFrame,
    by: Sequence[str],
    how: str = "left",
    where: Column | None = None,
) -> DataFrame:
    """Join on same-named keys using null-safe equality; ``where`` is an extra join condition."""
    # Plain equality lets Spark reuse a partitioning, so use it unless both sides are nullable.
    nullable = {field.name for field in rows.schema if field.nullable}
    nullable &= {field.name for field in table.schema if field.nullable}
    key_aliases = {key: f"_joined{index}" for index, key in enumerate(by)}
    conditions = [
        F.expr(f"{quoted(key)} {'<=>' if key in nullable else '='} {alias}")
        for key, alias in key_aliases.items()
    ]
    if where is not None:
        conditions.append(where)
    return rows.join(table.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


class SkewSalter:
    """Salt only the hot keys: those with more rows than a single task should process.

    Keys are counted in hash buckets, so detecting skew does not shuffle the rows, and the number of
    counts collected to the driver depends only on the number of shuffle partitions.
    """

    def __init__(self, rows: DataFrame, by: Sequence[str]):
        n_partitions = get_shuffle_partitions(rows.sparkSession)
        # Equal keys must hash the same on both sides of a join, even if one side has a wider type.
        keys = [F.col(quoted(key)).try_cast(rows.schema[key].dataType) for key in by]
        bucket = F.pmod(F.hash(*keys), n_partitions * _BUCKETS_PER_TASK)
        bucket_sizes = dict(rows.groupBy(bucket).count().collect())
        self.n_rows = sum(bucket_sizes.values())
        rows_per_salt = max(
            self.n_rows / (n_partitions * _SALTS_PER_TASK), MIN_ROWS_PER_SALT
        )
        salt_counts = [1] * (n_partitions * _BUCKETS_PER_TASK)
        for bucket_id, size in bucket_sizes.items():
            salt_counts[bucket_id] = math.ceil(size / rows_per_salt)
        self._count = F.get(typed_literal(salt_counts, "array<int>"), bucket)
        self.n_split_rows = sum(
            size for size in bucket_sizes.values() if size > rows_per_salt
        )

    def is_split(self) -> Column:
        """Return whether the row's key has more than one salt value."""
        return self._count > 1

    def pick(self, *columns: str) -> Column:
        """Return one of the key's salt values, chosen by hashing ``columns``."""
        return F.pmod(F.xxhash64(*columns), self._count).cast("int")

    def each(self) -> Column:
        """Return a generator expression that emits one row for each of the key's salt values."""
        return F.explode(F.sequence(F.lit(0), self._count - 1))


def _byte_size_sql(value: str, kind: DataType) -> str:
    """Return SQL that estimates the size in bytes of a number, a string, or an array of them."""
    if isinstance(kind, StringType):
        return f"8 + nvl(octet_length({value}), 0)"
    if isinstance(kind, ArrayType):
        item_size = _byte_size_sql("item", kind.elementType)
        return (
            f"24 + nvl(aggregate({value}, 0L, (total, item) -> total + {item_size}), 0)"
        )
    return "8"


def estimate_row_bytes(table: DataFrame) -> Column:
    """Return the approximate size in bytes of each row of ``table``."""
    sizes = [
        _byte_size_sql(quoted(field.name), field.dataType) for field in table.schema
    ]
    return F.expr(" + ".join(sizes))


def can_broadcast(table: DataFrame, n_bytes: int | None = None) -> bool:
    """Check the table's measured size, not Spark's estimate, against the broadcast threshold."""
    threshold = table.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    amount, unit = re.fullmatch(
        r"(-?\d+)([kmgt]?)b?", threshold.strip().lower()
    ).groups()
    limit = int(amount) * 1024 ** ("", "k", "m", "g", "t").index(unit)
    if n_bytes is None and limit >= 0:
        n_bytes = table.agg(F.sum(estimate_row_bytes(table))).first()[0]
    return (n_bytes or 0) <= limit


def _get_identifying_columns(rows: DataFrame, by: Sequence[str]) -> list[str]:
    """Return the non-key id, label and position columns, which are safe to salt on.

    Computed floats are excluded because they could round differently when a task is retried.
    """
    return [
        quoted(name)
        for name, dtype in rows.dtypes
        if name not in by
        and (name in _POSITION_COLUMNS or not re.search("double|float|map", dtype))
    ]


def lookup(
    rows: DataFrame,
    table: DataFrame,
    by: Sequence[str],
    how: str = "left",
    where: Column | None = None,
    traffic: DataFrame | None = None,
    n_bytes: int | None = None,
    salt: Sequence[str] | None = None,
) -> DataFrame:
    """Join to a lookup table that grows with the data: broadcast it if small, else salt the join.

    Args:
        rows: The large side, which may have heavily skewed keys.
        table: The side with few rows per key. It is read twice, so it should be materialized.
        by: The join keys, compared with null-safe equality.
        how: 'left', 'inner', 'semi' or 'anti'.
        where: An extra join condition.
        traffic: Rows with the same keys as ``rows`` that are cheaper to scan for hot keys.
        n_bytes: An upper bound on the table's size, if the caller has already measured one.
        salt: Columns that distinguish rows within a key; defaults to the id, label and position
            columns. If there are none, skew handling is left to adaptive query execution.
    """
    if salt is not None and set(salt) <= set(by):
        raise ValueError("a salt made of the keys alone cannot split a key")
    if can_broadcast(table, n_bytes):
        return join_null_safe(rows, F.broadcast(table), by, how, where)
    salt = salt or _get_identifying_columns(rows, by)
    if not salt:
        return join_null_safe(rows, table, by, how, where)
    salter = SkewSalter(rows if traffic is None else traffic, by)
    salted = rows.withColumn("_lane", salter.pick(*map(quoted, by), *salt))
    replicated = table.withColumn("_lane", salter.each())
    return join_null_safe(salted, replicated, [*by, "_lane"], how, where).drop("_lane")


def materialize_with_size(table: DataFrame) -> tuple[DataFrame, int]:
    """Materialize a table and return it with its size in bytes, for passing to ``lookup``."""
    materialized, n_bytes = materialize_with_metrics(
        table, F.sum(estimate_row_bytes(table))
    )
    return materialized, n_bytes or 0


def attach(
    rows: DataFrame,
    summary: DataFrame,
    by: Sequence[str] = (),
    salt: Sequence[str] | None = None,
) -> DataFrame:
    """Left join each row to its group's rows in ``summary``, with nulls if there is no match.

    The summary is computed eagerly, and only once. Without keys it is joined to every row, as for
    an overall mean or a list of candidate models. See ``lookup`` for ``salt``.
    """
    if by:
        summary, n_bytes = materialize_with_size(summary)
        return lookup(rows, summary, by, n_bytes=n_bytes, salt=salt)
    return attach_materialized(rows, summary)


def attach_bounded(rows: DataFrame, summary: DataFrame, by: Sequence[str]) -> DataFrame:
    """Like ``attach``, for a summary bounded by a parameter, such as one row per repetition.

    The summary is broadcast without being materialized or measured, which saves several small jobs.
    """
    return join_null_safe(rows, F.broadcast(summary), by)


def attach_materialized(
    rows: DataFrame,
    summary: DataFrame,
    by: Sequence[str] = (),
    n_bytes: int | None = None,
) -> DataFrame:
    """Like ``attach``, for an already materialized summary. See ``lookup`` for ``n_bytes``."""
    if by:
        return lookup(rows, summary, by, n_bytes=n_bytes)
    json_rows = summary.select(F.to_json(F.struct("*"))).take(MAX_CONSTANT_ROWS + 1)
    if len(json_rows) > MAX_CONSTANT_ROWS:
        return _attach_sharded(rows, summary)
    records = typed_literal(
        [json.loads(text) for (text,) in json_rows], ArrayType(summary.schema)
    )
    if len(json_rows) != 1:
        return rows.select("*", F.inline_outer(records))
    # Without a generator, each column is constant-folded into a literal and has no per-row cost.
    return (
        rows.withColumn("_record", F.get(records, 0))
        .select("*", "_record.*")
        .drop("_record")
    )


def _attach_sharded(rows: DataFrame, candidates: DataFrame) -> DataFrame:
    """Cross join the rows with a large candidate table, sharded so each task gets only a subset."""
    n_shards = math.ceil(candidates.count() / MAX_CONSTANT_ROWS)
    sharded = candidates.withColumn(
        "_shard", F.pmod(F.hash(*candidates.columns), n_shards)
    )
    return (
        explode_values(rows, "_shard", range(n_shards))
        .join(sharded, "_shard")
        .drop("_shard")
    )
