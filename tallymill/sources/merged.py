"""A merge-on-read table that accepts batches of upserts without a full rewrite per batch."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallymill.sources import files, releases
from tallymill.sources.tables import table_path, write_table

# Compact once pending changes reach this fraction of the snapshot's size, or this many batches.
MAX_PENDING_RATIO = 0.25
MAX_WAITING_BATCHES = 32


@dataclass(frozen=True)
class MergeOnReadTable:
    """A snapshot plus subsequent change batches, each stored as a release in ``folder``.

    ``merge`` must reduce its input to one row per ``key``, independently of row order.
    A small batch writes only its own rows, and readers merge only the changed keys.
    """

    spark: SparkSession
    folder: str
    key: str
    merge: Callable[[DataFrame], DataFrame]

    def apply(self, changes_df: DataFrame, batch_id: int | None = None) -> None:
        """Atomically upsert a batch containing one row per changed key.

        Reapplying a ``batch_id`` replaces the earlier attempt, so retries are idempotent.
        """
        paths = self._parts(before=batch_id)
        with releases.publishing(self.spark, self.folder, batch_id) as release_dir:
            if not paths:
                write_table(changes_df, release_dir, "snapshot")
                return
            write_table(changes_df, release_dir, "changes")
            snapshot_path, *change_paths = *paths, table_path(release_dir, "changes")
            pending_bytes = sum(files.size(self.spark, path) for path in change_paths)
            exceeds_ratio = pending_bytes >= MAX_PENDING_RATIO * files.size(
                self.spark, snapshot_path
            )
            if exceeds_ratio or len(change_paths) >= MAX_WAITING_BATCHES:
                write_table(
                    self._combine(snapshot_path, *change_paths), release_dir, "snapshot"
                )

    def read(self) -> DataFrame:
        """Return the current table state. Later changes do not affect the returned DataFrame."""
        paths = self._parts()
        if not paths:
            raise FileNotFoundError(f"Nothing has been stored in {self.folder}")
        return self._combine(*paths)

    def _parts(self, before: int | None = None) -> list[str]:
        """Return the latest snapshot path, followed by the paths of subsequent change batches."""
        change_paths = []
        for number, release_dir in releases.iter_releases_newest_first(
            self.spark, self.folder
        ):
            if before is not None and number >= before:
                continue
            if files.exists(self.spark, table_path(release_dir, "snapshot")):
                return [table_path(release_dir, "snapshot"), *change_paths]
            change_paths.append(table_path(release_dir, "changes"))
        return []

    def _combine(self, snapshot_path: str, *change_paths: str) -> DataFrame:
        snapshot_df = self.spark.read.parquet(snapshot_path)
        if not change_paths:
            return snapshot_df
        changes_df = self.spark.read.schema(snapshot_df.schema).parquet(*change_paths)
        affected_df = snapshot_df.join(changes_df, self.key, "left_semi").unionByName(
            changes_df
        )
        return snapshot_df.join(changes_df, self.key, "left_anti").unionByName(
            self.merge(affected_df)
        )
