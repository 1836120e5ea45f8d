"""Atomic writes to a directory, on any file system.

Each write goes to a new numbered subdirectory and becomes visible only once its marker exists in
`_commits`. Nothing is overwritten or renamed, so a failed write does not affect readers.
"""

import logging
from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import SparkSession

from crowdlens.files import Location, NewLocation

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Commit:
    """A completed write. `batch_id` is set if it came from a streaming micro-batch."""

    number: int
    kind: str
    batch_id: int | None
    path: str


class CommitFolder:
    """A directory of commits. Supports a single writer and any number of concurrent readers."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._markers = f"{self.path}/_commits"
        self._written: dict[Commit, tuple[NewLocation, NewLocation]] = {}

    def commits(self) -> list[Commit]:
        """List the completed commits, oldest first."""
        marker_names = Location(self.spark, self._markers).names()
        return [self._named_by(marker_name) for marker_name in sorted(marker_names)]

    def commit(
        self, kind: str, write_fn: Callable[[str], None], batch_id: int | None = None
    ) -> Commit:
        """Call `write_fn` with a new path and commit its output if it succeeds."""
        version = max((commit.number for commit in self.commits()), default=0) + 1
        batch_label = "x" if batch_id is None else batch_id
        data_dir = NewLocation(
            self.spark, f"{self.path}/{version:08d}-{kind}-{batch_label}"
        )
        write_fn(data_dir.path)
        marker = NewLocation(
            self.spark, f"{self._markers}/{data_dir.path.rpartition('/')[2]}"
        )
        marker.create_empty_file()
        commit = Commit(version, kind, batch_id, data_dir.path)
        self._written[commit] = (marker, data_dir)
        _log.info("committed %s", commit.path)
        return commit

    def discard_own(self, keep: Collection[Commit]) -> None:
        """Delete the commits written by this instance, except those in `keep`."""
        for commit in self._written.keys() - keep:
            for location in self._written.pop(commit):
                location.remove()

    def _named_by(self, marker_name: str) -> Commit:
        dir_name = marker_name.rpartition("-")[0]
        version, kind, batch_label, _ = dir_name.split("-")
        batch_id = int(batch_label) if batch_label.isdigit() else None
        return Commit(int(version), kind, batch_id, f"{self.path}/{dir_name}")
