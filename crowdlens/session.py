"""Spark session setup and shared storage for intermediate results."""

import atexit
import shutil
import tempfile
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from crowdlens.files import NewLocation

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# Codec for text-heavy Parquet tables, which compress much less with the default codec.
TEXT_CODEC = "zstd"

# Recommended for any session that runs these jobs. These settings do not affect results.
SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Spark's default timestamp type (INT96) has no statistics, which prevents data skipping.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Snapshot buckets are sorted on disk, so the join with the changes can skip a sort.
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
    # Micro-batches and graph iterations repeat the same plans, so compile their code only once.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Capturing a call site for every column operation accounts for a third of plan build time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_temporary_tables: ContextVar[list[NewLocation]] = ContextVar("temporary_tables")


def build_session(app_name: str = "crowdlens") -> SparkSession:
    """Get or create the CLI's session. Master and resources are configured by `spark-submit`."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=SESSION_SETTINGS)
        .getOrCreate()
    )


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session is in local mode, where all tasks share one JVM and one disk."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only local mode may leave it unset; it then gets a temporary folder for the process's life.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        shared_dir = _get_temporary_folder()
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def _get_temporary_folder() -> str:
    temp_dir = tempfile.mkdtemp(prefix="crowdlens-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_shared_location(spark: SparkSession, prefix: str) -> NewLocation:
    """Return a unique location in the shared directory, which the caller may delete."""
    return NewLocation(spark, f"{get_shared_folder(spark).rstrip('/')}/{prefix}")


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return new_shared_location(spark, prefix).path


def materialize(df: DataFrame) -> DataFrame:
    """Materialize `df` as a reliable checkpoint, which survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_as_table(
    df: DataFrame, *partition_by: str, compression: str | None = None
) -> DataFrame:
    """Materialize `df` as a Parquet table in the shared directory.

    A checkpoint inherits the size estimate of its plan, which drifts without bound over repeated
    joins and ignores the fan-out of `explode`. A written table gives the planner its actual size,
    and filters on the `partition_by` columns benefit from partition pruning.
    """
    spark = df.sparkSession
    location = new_shared_location(spark, "table")
    _temporary_tables.get([]).append(location)
    df.write.partitionBy(*partition_by).parquet(location.path, compression=compression)
    return spark.read.schema(df.schema).parquet(location.path)


@contextmanager
def temporary_tables() -> Iterator[None]:
    """Track the tables materialized inside the `with` block and delete them on exit."""
    locations: list[NewLocation] = []
    token = _temporary_tables.set(locations)
    try:
        yield
    finally:
        _temporary_tables.reset(token)
        for location in locations:
            location.remove()


def _submit(
    pool: ThreadPoolExecutor, spark: SparkSession, step: Callable[[], object]
) -> Future:
    """Submit a step that inherits the caller's job group and `temporary_tables` scope."""
    return pool.submit(copy_context().run, inheritable_thread_target(spark)(step))


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently so that straggler tasks do not leave the cluster idle.

    Waits for all steps to finish, then raises the first exception, if any.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [_submit(pool, spark, step) for step in steps]
    return [future.result() for future in futures]


@contextmanager
def working_ahead(
    spark: SparkSession,
) -> Iterator[Callable[[Callable[[], object]], Future]]:
    """Yield a function that starts a step asynchronously and returns its future.

    A step's exception is raised when its result is requested. Waits for all steps on exit.
    """
    with ThreadPoolExecutor() as pool:
        yield lambda step: _submit(pool, spark, step)


@contextmanager
def in_background(
    spark: SparkSession,
) -> Iterator[Callable[[Callable[[], object]], None]]:
    """Yield a function that queues steps to run sequentially on a background thread.

    Waits for the queue to drain on exit. If a step fails, the remaining steps are skipped and its
    exception is raised on exit.
    """
    errors: list[Exception] = []

    def run_step(step: Callable[[], object]) -> None:
        try:
            if not errors:
                step()
        except Exception as error:
            errors.append(error)

    with ThreadPoolExecutor(1) as pool:
        yield lambda step: _submit(pool, spark, lambda: run_step(step))
    if errors:
        raise errors[0]


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override session settings inside a `with` block and restore them on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
