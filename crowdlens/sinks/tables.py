"""Keyed merge-on-read Parquet tables with upsert support.

Plain Parquet has no MERGE, and rewriting a large table for every batch is too expensive. Instead,
an upsert appends only the batch, merged to one row per key, and reads apply these changes to the
latest snapshot. The snapshot is bucketed by key, so the join shuffles only the changes. Files are
sorted by key, so that lookups can skip pages using Parquet statistics.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from crowdlens.files import Location
from crowdlens.operators.merging import MergeRule
from crowdlens.operators.pruning import prune_by_keys
from crowdlens.sinks.buckets import (
    read_bucket_count,
    choose_bucket_count,
    read_bucketed,
    write_bucketed,
)
from crowdlens.sinks.commits import Commit, CommitFolder
from crowdlens.sources.dataset import read_parquet_folders

# Commit kinds: the full table, the compacted changes since the snapshot, and a single batch.
SNAPSHOT = "snapshot"
DIGEST = "digest"
CHANGE = "change"

# Compaction rewrites the snapshot once the changes reach this fraction of its size.
_REWRITE_FRACTION = 0.25


class MergedTable:
    """A table at `path` whose rows are merged by `rule`. Reads as empty until first written."""

    # Parquet writer options.
    file_options: Mapping[str, str] = {}

    def __init__(
        self, spark: SparkSession, path: str, rule: MergeRule, compact_after: int = 16
    ):
        self.spark = spark
        self.rule = rule
        self.compact_after = compact_after
        self.folder = CommitFolder(spark, path)

    def exists(self) -> bool:
        return bool(self.folder.commits())

    def create(self, df: DataFrame | None = None) -> None:
        """Create the table, either empty or from `df` (one row per key). No-op if it exists."""
        if not self.exists():
            df = self._scan([]) if df is None else df
            estimated_bytes = (
                df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
            )
            self._write_snapshot(df, int(str(estimated_bytes)))

    def merge(self, df: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Atomically merge a batch into the table and return the rows written."""
        return self.append(self.rule.fold(df), batch_id)

    def append(self, merged_df: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Like `merge`, for a batch that is already merged to one row per key.

        A restarted stream replays its last micro-batch. Passing `batch_id` makes the write
        idempotent: the replay is detected and not written again.
        """
        last_commit = None if batch_id is None else self._last_batch()
        if last_commit and last_commit.batch_id > batch_id:
            raise ValueError(f"{self.folder.path} is ahead of the stream's checkpoint")
        if last_commit and last_commit.batch_id == batch_id:
            # The batch must still be evaluated so that the stream's state store is updated.
            merged_df.write.format("noop").mode("append").save()
            return self._scan([last_commit])
        if len(self.live_commits()) > self.compact_after:
            self.compact()
        return self._scan([self._write(CHANGE, merged_df, batch_id)])

    def read(self) -> DataFrame:
        """Return the current rows, scanning the snapshot's value columns only once.

        With an upsert rule the snapshot is not shuffled. The changes are broadcast if they are
        small relative to it and within the session's broadcast threshold. Otherwise they are
        repartitioned to match its buckets.
        """
        snapshot, changes = self._layers()
        if len(snapshot + changes) < 2:
            return self._scan(snapshot + changes)
        broadcast_threshold = self.spark._jconf.autoBroadcastJoinThreshold()
        can_broadcast = self._size(changes) <= min(
            broadcast_threshold, _REWRITE_FRACTION * self._size(snapshot)
        )
        if can_broadcast and self.rule.patch:
            return self._patched(
                self._scan(snapshot), self.rule.fold(self._scan(changes))
            )
        return self._combined(snapshot, changes)

    def find(
        self,
        filter_fn: Callable[[DataFrame], DataFrame],
        index_lookup: Callable[[list[str]], DataFrame] | None = None,
    ) -> DataFrame:
        """Return the same rows as `filter_fn(self.read())` without merging the whole table.

        The filter is first pushed down to a scan of all row versions to find candidate keys. Only
        those keys are merged, and the filter is reapplied to drop stale matches. It may reference
        first-write-wins columns or last-write-wins columns, but not both. `index_lookup` can
        replace the first scan: it takes the commit paths and returns candidate keys from an index.
        All scans read the same commits, regardless of concurrent merges.
        """
        commits = self.live_commits()
        versions_df = self._scan(commits)
        if not index_lookup and len(commits) < 2:
            return filter_fn(versions_df)
        keys_df = (
            index_lookup([commit.path for commit in commits])
            if index_lookup
            else filter_fn(versions_df)
        )
        return filter_fn(self.rule.fold(self._with_keys_of(versions_df, keys_df)))

    def unfolded(self, without_batch: int | None = None) -> DataFrame:
        """Return all row versions, unmerged. Filters on any column are pushed down to the scan.

        Pass the current micro-batch ID as `without_batch` to read the table as of before that batch.
        """
        commits = self.live_commits()
        return self._scan(
            [c for c in commits if without_batch is None or c.batch_id != without_batch]
        )

    def versions(
        self, keys_df: DataFrame, without_batch: int | None = None
    ) -> DataFrame:
        """Return all unmerged row versions for the keys in `keys_df`."""
        return self._with_keys_of(self.unfolded(without_batch), keys_df)

    def lookup(self, keys_df: DataFrame, without_batch: int | None = None) -> DataFrame:
        """Return the current rows for the keys in `keys_df`."""
        return self.rule.fold(self.versions(keys_df, without_batch))

    def compact(self) -> None:
        """Compact the changes into one digest commit, or into a new snapshot if they are large."""
        snapshot, changes = self._layers()
        if not changes:
            return
        if self._size(changes) >= _REWRITE_FRACTION * self._size(snapshot):
            merged_df = self._combined(snapshot, changes)
            size_bytes = self._size(snapshot + changes)
            new_commit = self._write_snapshot(
                merged_df, size_bytes, self._buckets(snapshot)
            )
        else:
            new_commit = self._write(DIGEST, self.rule.fold(self._scan(changes)))
        # Retain the superseded commits until the next compaction, for in-flight readers.
        self.folder.discard_own(
            keep=[*snapshot, *changes, new_commit, self._last_batch() or new_commit]
        )

    def live_commits(self) -> list[Commit]:
        """Return the commits that make up the current table. Other subdirectories are obsolete."""
        snapshot, changes = self._layers()
        return snapshot + changes

    def size(self) -> int:
        """Return the total size of the live commits in bytes."""
        return self._size(self.live_commits())

    def index(self, path: str) -> None:
        """Hook for writing indexes to a new data directory before commit. No-op by default."""

    def _with_keys_of(self, df: DataFrame, keys_df: DataFrame) -> DataFrame:
        join_keys = list(self.rule.keys)
        return prune_by_keys(df, keys_df, join_keys[0]).join(
            keys_df.select(*join_keys), join_keys, "semi"
        )

    def _paired(self, base_df: DataFrame, changes_df: DataFrame, how: str) -> DataFrame:
        """Join the base rows to their changes and apply the updates."""
        join_keys = list(self.rule.keys)
        columns = self.rule.schema.names
        aliases = {
            name: name if name in join_keys else f"changed_{name}" for name in columns
        }
        base_columns = {n: col(n) for n in columns}
        change_columns = {n: col(aliases[n]) for n in columns}
        joined_df = base_df.join(changes_df.withColumnsRenamed(aliases), join_keys, how)
        return joined_df.select(*self.rule.patch(base_columns, change_columns))

    def _patched(self, base_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        """Upsert a small set of merged changes, broadcasting them to avoid a snapshot shuffle."""
        join_keys = list(self.rule.keys)
        matched_keys_df = base_df.select(*join_keys).join(
            broadcast(changes_df.select(*join_keys)), join_keys, "semi"
        )
        return self._paired(base_df, broadcast(changes_df), "left").unionByName(
            changes_df.join(broadcast(matched_keys_df), join_keys, "anti")
        )

    def _combined(self, snapshot: list[Commit], changes: list[Commit]) -> DataFrame:
        """Merge changes of any size into the snapshot, using a bucketed join if it is bucketed."""
        rule, buckets = self.rule, self._buckets(snapshot)
        if not buckets:
            return rule.fold(self._scan(snapshot + changes)).select(*rule.schema.names)
        base_df = read_bucketed(
            self.spark, snapshot[0].path, rule.schema, rule.keys, buckets
        )
        # Keys are unique within a commit, so there are no hot keys to pre-aggregate before shuffling.
        changes_df = rule.fold(self._scan(changes).repartition(buckets, *rule.keys))
        return self._paired(base_df, changes_df, "full")

    def _buckets(self, snapshot: list[Commit]) -> int | None:
        return read_bucket_count(self.spark, snapshot[0].path) if snapshot else None

    def _last_batch(self) -> Commit | None:
        newest_first = reversed(self.folder.commits())
        return next(
            (commit for commit in newest_first if commit.batch_id is not None), None
        )

    def _layers(self) -> tuple[list[Commit], list[Commit]]:
        snapshot, changes = [], []
        for commit in self.folder.commits():
            if commit.kind == SNAPSHOT:
                snapshot, changes = [commit], []
            elif commit.kind == DIGEST:
                changes = [commit]
            else:
                changes.append(commit)
        return snapshot, changes

    def _scan(self, commits: list[Commit]) -> DataFrame:
        return read_parquet_folders(
            self.spark, self.rule.schema, [commit.path for commit in commits]
        )

    def _size(self, commits: list[Commit]) -> int:
        return sum(Location(self.spark, commit.path).size() for commit in commits)

    def _write_snapshot(
        self, df: DataFrame, size_bytes: int, current_buckets: int | None = None
    ) -> Commit:
        """Write a snapshot of about `size_bytes`. `df` may already have `current_buckets` buckets."""
        if not self.rule.patch:
            return self._write(SNAPSHOT, df)
        buckets = max(choose_bucket_count(self.spark, size_bytes), current_buckets or 0)
        partitioned_df = (
            df
            if buckets == current_buckets
            else df.repartition(buckets, *self.rule.keys)
        )
        return self._write(SNAPSHOT, partitioned_df, buckets=buckets)

    def _write(
        self,
        kind: str,
        df: DataFrame,
        batch_id: int | None = None,
        buckets: int | None = None,
    ) -> Commit:
        df, keys = df.to(self.rule.schema), self.rule.keys

        def write_files(path: str) -> None:
            if buckets:
                write_bucketed(df, path, keys, buckets, **self.file_options)
            else:
                df.sortWithinPartitions(*keys).write.options(
                    **self.file_options
                ).parquet(path)
            self.index(path)

        return self.folder.commit(kind, write_files, batch_id)
