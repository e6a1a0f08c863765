"""Local SparkSession setup and helpers for tests."""

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from sparkcurves.session import create_session_builder

# Tests run many tiny jobs with heavy code generation and little data. Disable the optimising JIT
# compiler, which would compete for CPU with the other workers' sessions.
JVM_OPTIONS = (
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:TieredStopAtLevel=1",
    "-XX:+UseParallelGC",
    "-XX:ParallelGCThreads=2",
    "-Xms1536m",
    "-Xmn512m",
)


def create_local_session(temp_dir: Path) -> SparkSession:
    session = (
        create_session_builder("sparkcurves-tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "3g")
        .config("spark.driver.extraJavaOptions", " ".join(JVM_OPTIONS))
        .config("spark.buffer.pageSize", "4m")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", str(temp_dir / "shared"))
        .config("spark.sql.warehouse.dir", str(temp_dir / "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
