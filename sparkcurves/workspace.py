"""Helpers for the shared checkpoint directory, session configuration and parallelism."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from sparkcurves.errors import WorkspaceError

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def configure_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, and set it as the checkpoint directory.

    On a cluster it must be configured through ``spark.checkpoint.dir``. Only a local session, whose
    tasks all run on one machine, falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir() or ""
    shared_dir = (spark.conf.get(SHARED_FOLDER_SETTING, None) or checkpoint_dir).rstrip(
        "/"
    )
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise WorkspaceError(
                f"set {SHARED_FOLDER_SETTING} to a folder all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="sparkcurves-")
    if shared_dir.removeprefix("file://") not in checkpoint_dir:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def unique_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path under the shared directory."""
    return f"{configure_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def resolve_output_folder(
    spark: SparkSession, output_dir: str | None, job_name: str
) -> str:
    """Return ``output_dir`` if given, otherwise a new path under the shared directory."""
    return output_dir or unique_folder_path(spark, job_name)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    configure_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_with_metrics(
    df: DataFrame, *aggregates: Column
) -> tuple[DataFrame, *tuple[Any, ...]]:
    """Materialize ``df`` and compute ``aggregates`` over all its rows in the same pass."""
    observation = Observation()
    metric_columns = [aggregate.alias(str(i)) for i, aggregate in enumerate(aggregates)]
    materialized_df = materialize(df.observe(observation, *metric_columns))
    metrics = observation.get
    return materialized_df, *(metrics[str(i)] for i in range(len(aggregates)))


@contextmanager
def session_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``settings``, skipping any key that is already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Enable shuffle file cleanup after each query, for blocks that materialize their results."""
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    return session_defaults(spark, {config_key: "true"})


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_parallelism(spark: SparkSession) -> int:
    """Return the larger of the shuffle partition count and the default parallelism."""
    return max(get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism)


def spread(df: DataFrame, *keys: Column | str, min_tasks: int = 1) -> DataFrame:
    """Repartition by ``keys`` into the full shuffle partition count, and at least one per core.

    Use this before compute-heavy work on small data. Adaptive query execution sizes partitions by
    bytes alone and would otherwise coalesce them into very few tasks. ``min_tasks`` sets a lower
    bound on the partition count.
    """
    return df.repartition(max(get_parallelism(df.sparkSession), min_tasks), *keys)


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps in parallel threads so that their small jobs share the cluster."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
