"""Distinguish unreadable sources from other failures using Spark's error conditions."""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import Literal, NamedTuple

from py4j.java_gateway import JavaObject, is_instance_of
from py4j.protocol import Py4JJavaError
from pyspark import SparkContext
from pyspark.errors import PySparkException

from sparkcurves.errors import SourceError

SPARK_EXCEPTIONS = (PySparkException, Py4JJavaError)

OutageKind = Literal["unknown", "missing", "corrupt", "unreachable"]

# Maps Spark error conditions to outage kinds. Unlisted subconditions use their parent's kind.
_OUTAGE_KINDS: dict[str, OutageKind] = {
    "TABLE_OR_VIEW_NOT_FOUND": "unknown",
    "SCHEMA_NOT_FOUND": "unknown",
    "CATALOG_NOT_FOUND": "unknown",
    "REQUIRES_SINGLE_PART_NAMESPACE": "unknown",
    "PATH_NOT_FOUND": "missing",
    "UNABLE_TO_INFER_SCHEMA": "missing",
    "FAILED_READ_FILE.FILE_NOT_EXIST": "missing",
    "FAILED_READ_FILE": "corrupt",
    "FAILED_JDBC": "unreachable",
}
# Spark reports any error during a read as a file failure, even these, which are unrelated to it.
_READER_ERROR_CLASSES = (
    "java.lang.VirtualMachineError",
    "java.lang.LinkageError",
    "java.lang.InterruptedException",
    "org.apache.spark.TaskKilledException",
)


class Outage(NamedTuple):
    """Why a source is unreadable, with Spark's error ``condition`` and first message line."""

    kind: OutageKind
    condition: str
    message: str

    def __str__(self) -> str:
        return f"{self.kind}: {self.message}"


class UnreadableSourceError(SourceError):
    """Raised when a source has an ``outage``, so that callers can fall back to another."""

    def __init__(self, outage: Outage):
        super().__init__(str(outage))
        self.outage = outage


def classify_failure(error: Exception) -> Outage | None:
    """Return the outage that a Spark error indicates, or ``None`` for unrelated errors."""
    causes = list(_iter_java_causes(error))
    if any(
        _is_java_instance(cause, java_class)
        for cause in causes
        for java_class in _READER_ERROR_CLASSES
    ):
        return None
    spark_causes = [
        cause
        for cause in causes
        if _is_java_instance(cause, "org.apache.spark.SparkThrowable")
    ]
    for cause in spark_causes:
        condition = cause.getCondition() or ""
        if kind := _OUTAGE_KINDS.get(condition) or _OUTAGE_KINDS.get(
            condition.partition(".")[0]
        ):
            return Outage(kind, condition, _first_message_line(cause))
    # File listing failures occur before Spark runs a job, so they have no error condition.
    if not spark_causes and any(
        _is_java_instance(cause, "java.io.IOException") for cause in causes
    ):
        return Outage(
            "unreachable",
            causes[-1].getClass().getSimpleName(),
            _first_message_line(causes[-1]),
        )
    return None


@contextmanager
def reading() -> Iterator[None]:
    """Re-raise outages as ``UnreadableSourceError``. The block must access only one source."""
    try:
        yield
    except SPARK_EXCEPTIONS as error:
        if outage := classify_failure(error):
            raise UnreadableSourceError(outage) from error
        raise


def _iter_java_causes(error: Exception) -> Iterator[JavaObject]:
    cause = getattr(error, "java_exception", None) or getattr(error, "_origin", None)
    while cause is not None:
        yield cause
        cause = cause.getCause()


def _is_java_instance(cause: JavaObject, java_class: str) -> bool:
    return is_instance_of(SparkContext._gateway, cause, java_class)


def _first_message_line(cause: JavaObject) -> str:
    return (cause.getMessage() or "").strip().partition("\n")[0]
