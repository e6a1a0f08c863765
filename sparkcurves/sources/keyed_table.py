"""Upserts and deletes on plain Parquet, for incrementally updated tables."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkcurves.operators.joins import join_null_safe
from sparkcurves.sources.publishing import (
    list_committed_versions,
    expand_glob,
    publish,
    read_version,
    get_size_bytes,
)
from sparkcurves.workspace import materialize

# After this many consecutive change sets, the next write triggers compaction.
MAX_CHANGE_SETS = 16
# Compaction starts at the oldest version whose successors total at least this fraction of its size.
COMPACTION_RATIO = 0.5


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table, unique on ``keys``, stored as a snapshot plus versioned change sets.

    An update publishes only the changed rows, so a failed job leaves the table unchanged. Rewriting
    a version replaces it, which makes micro-batch replays idempotent. Concurrent writers are not
    supported. ``partition_by`` must be one of the keys; filtering on it enables partition pruning.

    Small change sets are compacted together, and the snapshot is rewritten only when they approach
    its size. Directories superseded by compaction are no longer read or listed.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str]
    partition_by: str | None = None

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._live_folders())

    def read(self, before: int | None = None) -> DataFrame | None:
        """Read the current rows, or those prior to version ``before``; ``None`` if unwritten."""
        paths = list(self._live_folders(before).values())
        if not paths:
            return None
        df, *change_sets = (read_version(self.spark, path) for path in paths)
        if change_sets:
            changes = reduce(DataFrame.unionByName, change_sets)
            df = self._apply(
                df, self._newest(changes) if len(change_sets) > 1 else changes
            )
        return df.drop("_version", "_deleted")

    def upsert(
        self,
        rows: DataFrame,
        deleted: DataFrame | None = None,
        version: int | None = None,
    ) -> None:
        """Atomically upsert ``rows`` and delete the keys in ``deleted``."""
        prior_versions = self._live_folders(version)
        if version is None:
            version = max(prior_versions, default=-1) + 1
        changes = rows.withColumn("_deleted", F.lit(False))
        if deleted is not None and prior_versions:
            tombstones = deleted.select(*self.keys, F.lit(True).alias("_deleted"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        changes = changes.withColumn("_version", F.lit(version).cast("bigint"))
        kind = "changes" if prior_versions else "snapshot"
        if versions_to_compact := self._due_for_merging(prior_versions):
            prior_dfs = [
                read_version(self.spark, prior_versions[v]) for v in versions_to_compact
            ]
            snapshot = (
                prior_dfs.pop(0)
                if len(versions_to_compact) == len(prior_versions)
                else None
            )
            changes = self._newest(reduce(DataFrame.unionByName, [*prior_dfs, changes]))
            kind = f"since{versions_to_compact[0]}"
            if snapshot is not None:
                changes = self._apply(snapshot, materialize(changes))
                kind = "snapshot"
        publish(changes, f"{self.path}/{version:012d}-{kind}", self.partition_by)

    def _due_for_merging(self, live_versions: dict[int, str]) -> list[int]:
        """Return the versions to compact, from the oldest that is small relative to later ones."""
        if len(live_versions) > MAX_CHANGE_SETS:
            sizes = [
                get_size_bytes(self.spark, path) for path in live_versions.values()
            ]
            for i, size in enumerate(sizes):
                if sum(sizes[i + 1 :]) >= COMPACTION_RATIO * size:
                    return list(live_versions)[i:]
        return []

    def _newest(self, changes: DataFrame) -> DataFrame:
        row_num = F.row_number().over(
            Window.partitionBy(*self.keys).orderBy(F.desc("_version"))
        )
        return changes.withColumn("_age", row_num).filter("_age = 1").drop("_age")

    def _apply(self, snapshot: DataFrame, changes: DataFrame) -> DataFrame:
        unchanged = join_null_safe(
            snapshot, changes.select(*self.keys), self.keys, "anti"
        )
        return unchanged.unionByName(changes.filter("NOT _deleted"))

    def _live_folders(self, before: int | None = None) -> dict[int, str]:
        """Return the paths of the latest snapshot and subsequent change sets, keyed by version."""
        live_versions = {}
        paths = expand_glob(self.spark, f"{self.path}/*-{{snapshot,changes,since*}}")
        for path in reversed(paths):
            version, kind = path.rpartition("/")[2].split("-")
            if before is not None and int(version) >= before:
                continue
            if committed_paths := list_committed_versions(self.spark, path):
                live_versions[int(version)] = committed_paths[-1]
                if kind == "snapshot":
                    break
                if kind.startswith("since"):
                    before = int(kind.removeprefix("since"))
        return dict(sorted(live_versions.items()))
