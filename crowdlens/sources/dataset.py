"""Batch and streaming access to a directory of input tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from crowdlens.files import Location
from crowdlens.schemas import INPUT_TABLES

# The typical size of a Parquet row group, the smallest unit that a task can read.
_ROW_GROUP_BYTES = 128 * 2**20
# Caps the micro-batch size, so that a failure reprocesses only part of a backlog.
_BATCH_BYTES_PER_CORE = 2**30

# The target subreddits, in crawl order, used when a dataset has no `crawl_targets` table.
DEFAULT_SUBREDDITS = [
    "golang",
    "programming",
    "datascience",
    "MachineLearning",
    "finance",
]


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    columns = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).select(*columns).limit(0)


def read_parquet_folders(
    spark: SparkSession, schema: StructType, paths: Sequence[str]
) -> DataFrame:
    """Read zero or more Parquet directories in a single scan."""
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else create_empty_df(spark, schema)
    )


def repartition_if_small(df: DataFrame, path: str) -> DataFrame:
    """Repartition `df` if the table at `path` is too small to give each core an input split."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    location = Location(df.sparkSession, path)
    if (
        location.has_fewer_files_than(num_cores)
        and location.size() < num_cores * _ROW_GROUP_BYTES
    ):
        return df.repartition(num_cores)
    return df


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
    **options: object,
) -> DataFrame:
    """Stream a single Parquet file, or the files in a directory as they arrive."""
    reader = spark.readStream.schema(schema).options(**options)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        num_cores = spark.sparkContext.defaultParallelism
        reader = reader.option("maxBytesPerTrigger", num_cores * _BATCH_BYTES_PER_CORE)
    if Location(spark, path).is_file():
        # The file source rejects a path to a single file, but accepts a glob matching only that file.
        parent_dir, separator, file_name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{file_name}}}"
    return reader.parquet(path)


class Dataset:
    """Input tables at `<folder>/<name>.parquet` (file or directory), read with declared schemas.

    `path_overrides` maps table names to paths, for tables stored outside `folder`.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        path_overrides: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self.elsewhere = path_overrides or {}

    def path(self, name: str) -> str:
        return self.elsewhere.get(name, f"{self.folder}/{name}.parquet")

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to a table stored as a directory, creating it if needed."""
        df.select(*INPUT_TABLES[name].names).write.mode("append").parquet(
            self.path(name)
        )

    def has(self, name: str) -> bool:
        return Location(self.spark, self.path(name)).exists()

    def read(self, name: str, spread: bool = False) -> DataFrame:
        """Read a table.

        Set `spread` to repartition a small table before expensive per-row work such as tokenizing.
        """
        path = self._existing_path(name)
        df = self.spark.read.schema(INPUT_TABLES[name]).parquet(path)
        return repartition_if_small(df, path) if spread else df

    def read_or_empty(self, name: str) -> DataFrame:
        """Read a table, or return an empty DataFrame if it does not exist."""
        return (
            self.read(name)
            if self.has(name)
            else create_empty_df(self.spark, INPUT_TABLES[name])
        )

    def targets(self) -> DataFrame:
        """Return the configured subreddits, or the defaults, with their `list_position`."""
        if self.has("crawl_targets"):
            return self.read("crawl_targets")
        defaults_df = self.spark.tvf.posexplode(lit(DEFAULT_SUBREDDITS))
        return defaults_df.toDF("list_position", "subreddit").to(
            INPUT_TABLES["crawl_targets"]
        )

    def stream(
        self, name: str, files_per_batch: int | None = None, spread: bool = False
    ) -> DataFrame:
        """Read a table as a file stream."""
        path = self._existing_path(name)
        df = stream_files(self.spark, path, INPUT_TABLES[name], files_per_batch)
        return repartition_if_small(df, path) if spread else df

    def _existing_path(self, name: str) -> str:
        if not self.has(name):
            raise FileNotFoundError(f"the input table {self.path(name)} does not exist")
        return self.path(name)
