"""Sinks that write a stream to a table with exactly-once semantics.

``output_path`` holds both the table and the query checkpoint, so a later call with the same path
resumes the query. Without an ``interval``, a call processes all available data and returns the
table. With a trigger interval, such as '1 minute', the query runs until it is stopped.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from sparkcurves.functions.columns import alias_columns
from sparkcurves.operators.joins import lookup
from sparkcurves.sources.keyed_table import KeyedTable
from sparkcurves.workspace import materialize, session_defaults

# Default number of hash buckets used to partition a table of running aggregates.
NUM_BUCKETS = 16

# Duplicates can arrive arbitrarily late, so deduplication state is never evicted. Keep it on disk.
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def _run_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    output_path: str,
    interval: str | None,
) -> None:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with session_defaults(spark, _ROCKSDB_STATE_CONFIG):
        query = writer.trigger(**trigger).start(
            checkpointLocation=f"{output_path}/checkpoint"
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def append(
    stream: DataFrame, output_path: str, interval: str | None = None
) -> DataFrame:
    """Append the stream's rows to a Parquet table."""
    spark = stream.sparkSession
    table_path = f"{output_path}/table"
    _run_query(
        spark,
        stream.writeStream.format("parquet").option("path", table_path),
        output_path,
        interval,
    )
    return spark.read.schema(stream.schema).parquet(table_path)


def upsert(
    stream: DataFrame,
    output_path: str,
    keys: Sequence[str],
    compute_updates: Callable[
        [DataFrame, DataFrame | None], DataFrame
    ] = lambda batch_df, previous_df: batch_df,
    output_mode: str = "update",
    interval: str | None = None,
    partition_by: str | None = None,
) -> DataFrame:
    """Upsert the rows ``compute_updates`` derives from each batch and the previous table snapshot.

    The batch ID is used as the table version, which makes writes idempotent: a batch replayed after
    a failure reads the same snapshot and overwrites its earlier attempt.
    """
    spark = stream.sparkSession
    table = KeyedTable(spark, f"{output_path}/table", keys, partition_by)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(
            compute_updates(batch_df, table.read(before=batch_id)), version=batch_id
        )

    _run_query(
        spark,
        stream.writeStream.outputMode(output_mode).foreachBatch(upsert_batch),
        output_path,
        interval,
    )
    if not table.exists():
        return compute_updates(spark.createDataFrame([], stream.schema), None)
    return table.read()


def aggregate_incrementally(
    stream: DataFrame,
    output_path: str,
    keys: Sequence[str],
    summarize: Callable[[DataFrame], DataFrame],
    merge: Mapping[str, Column],
    results: Mapping[str, Column],
    interval: str | None = None,
    num_buckets: int = NUM_BUCKETS,
) -> DataFrame:
    """Maintain running aggregates per key, along with the derived columns in ``results``.

    ``summarize`` reduces a batch to partial aggregates, and the expressions in ``merge`` combine
    them with the stored values. The table is hash-partitioned on the first key into
    ``num_buckets`` buckets; this count must not change between runs. Each batch reads only the
    affected buckets and writes only its own keys.
    """
    bucket = F.pmod(F.hash(keys[0]), F.lit(num_buckets)).alias("bucket")
    table_keys = ["bucket", *keys]

    def merge_batch(batch_df: DataFrame, previous_df: DataFrame | None) -> DataFrame:
        agg_df = summarize(materialize(batch_df)).select(bucket, *keys, *merge)
        if previous_df is not None:
            agg_df = materialize(agg_df)
            affected_buckets = [
                row.bucket for row in agg_df.select("bucket").distinct().collect()
            ]
            pruned_df = previous_df.filter(
                F.col("bucket").isin(affected_buckets)
            ).select(*agg_df.columns)
            matched_df = lookup(pruned_df, agg_df.select(*keys), keys, "semi")
            agg_df = (
                matched_df.unionByName(agg_df)
                .groupBy(*table_keys)
                .agg(*alias_columns(merge))
            )
        return agg_df.select("*", *alias_columns(results)).hint("rebalance", "bucket")

    table = upsert(
        stream,
        output_path,
        table_keys,
        merge_batch,
        "append",
        interval,
        partition_by="bucket",
    )
    return table.drop("bucket")
