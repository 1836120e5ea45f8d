"""File operations that the DataFrame API lacks, for any Hadoop-compatible file system."""

import shutil
import uuid
from collections.abc import Sequence
from contextlib import closing
from copy import copy
from itertools import accumulate

from pyspark.sql import Row, SparkSession

_PATH_CLASS = "org.apache.hadoop.fs.Path"
_CONCAT_CAPABILITY = "fs.capability.paths.concat"


class Location:
    """A file or folder on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.path, self._spark = path, spark
        self._path = self._java(_PATH_CLASS)(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self._system.isFile(self._path)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the folder."""
        return self._system.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """Return the names of the folder's entries, or an empty list if it does not exist."""
        if not self.exists():
            return []
        # Join the paths in the JVM to fetch them in one Py4J call instead of several per entry.
        statuses = self._system.listStatus(self._path)
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = self._java("scala.Predef").genericWrapArray(paths).mkString("\0")
        return [path.rpartition("/")[2] for path in listing.split("\0") if path]

    def number_after(self, prefix: str) -> int | None:
        """Return the integer suffix of the first entry whose name starts with `prefix`, or None."""
        suffixes = (
            name.removeprefix(prefix)
            for name in self.names()
            if name.startswith(prefix)
        )
        return next(map(int, suffixes), None)

    def has_fewer_files_than(self, count: int) -> bool:
        """Return whether this is a file or a flat folder with fewer than `count` entries."""
        statuses = self._system.listStatus(self._path)
        return len(statuses) < count and all(status.isFile() for status in statuses)

    def create_folder(self) -> None:
        self._system.mkdirs(self._path)

    def create_empty_file(self) -> None:
        self._system.create(self._path, False).close()

    def _java(self, class_name: str):
        return getattr(self._spark._jvm, class_name)

    def _is_mounted(self) -> bool:
        return self._system.getUri().getScheme() == "file"

    def _mounted_path(self) -> str:
        return self._system.makeQualified(self._path).toUri().getPath()


class NewLocation(Location):
    """A unique staging path, made of `prefix` and a random suffix.

    Anything at this path was written by the current run, so this is the only location type that
    supports deletion.
    """

    def __init__(self, spark: SparkSession, prefix: str):
        super().__init__(spark, f"{prefix}-{uuid.uuid4().hex[:16]}")

    def entry(self, name: str) -> "NewLocation":
        """Return a child path as a `NewLocation`, without adding another random suffix."""
        child = copy(self)
        Location.__init__(child, self._spark, f"{self.path}/{name}")
        return child

    def remove(self) -> None:
        self._system.delete(self._path, True)

    def write(self, content: bytes) -> None:
        """Write `content` to a new file at this path. Intended for small files."""
        with closing(self._unchecked_system().create(self._path, False)) as output:
            output.write(bytearray(content))

    def concatenate(self, header: bytes, parts: Sequence[Location]) -> None:
        """Write `header` followed by the contents of part files from the same folder.

        On a mounted disk, Spark tasks copy the parts to their byte offsets in parallel. HDFS
        concatenates their blocks without copying data. Other file systems fall back to streaming
        the parts through the driver. The part files may be deleted in the process.
        """
        parts = [part for part in parts if part.size()]
        if self._is_mounted():
            self.write(header)
            self._fill_in_parallel(len(header), parts)
        elif parts and self._system.hasPathCapability(self._path, _CONCAT_CAPABILITY):
            self.write(header)
            source_paths = self._java_array(
                self._java(_PATH_CLASS), [part._path for part in parts]
            )
            self._system.concat(self._path, source_paths)
        else:
            with closing(self._system.create(self._path, False)) as output:
                output.write(bytearray(header))
                for part in parts:
                    with closing(part._system.open(part._path)) as source:
                        source.transferTo(output)

    def publish_as(self, target: Location) -> None:
        """Rename this file or folder to `target` in one step, overwriting any existing file."""
        fs = self._unchecked_system()
        fs.mkdirs(target._path.getParent())
        if not fs.rename(self._path, target._path):
            # On HDFS and object stores, an overwriting rename requires the FileContext API.
            hadoop_fs = self._spark._jvm.org.apache.hadoop.fs
            rename_enum = hadoop_fs.Options.Rename
            context = hadoop_fs.FileContext.getFileContext(fs.getUri(), fs.getConf())
            context.rename(
                self._path,
                target._path,
                self._java_array(rename_enum, [rename_enum.OVERWRITE]),
            )

    def _fill_in_parallel(self, start_offset: int, parts: Sequence[Location]) -> None:
        target_path = self._mounted_path()
        source_paths = [part._mounted_path() for part in parts]
        offsets = list(
            accumulate((part.size() for part in parts), initial=start_offset)
        )

        def copy_part(row: Row) -> None:
            with open(source_paths[row.id], "rb") as source, open(
                target_path, "r+b"
            ) as output:
                output.seek(offsets[row.id])
                shutil.copyfileobj(source, output)

        if parts:
            self._spark.range(len(parts), numPartitions=len(parts)).foreach(copy_part)

    def _java_array(self, element_type, values: Sequence):
        array = self._spark.sparkContext._gateway.new_array(element_type, len(values))
        array[:] = values
        return array

    def _unchecked_system(self):
        """Return the file system, using the raw one on local disk to avoid checksum files."""
        return self._system.getRawFileSystem() if self._is_mounted() else self._system
