"""Queries that simulate a deployment on archived data, with late data, failures and restarts."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdlens.functions.columns import null_to_zero
from crowdlens.functions.scores import engagement
from crowdlens.jobs.batches import get_oldest_half
from crowdlens.operators.messages import accepted_posts
from crowdlens.operators.profiles import AUTHOR_KEY
from crowdlens.operators.signals import with_parsed_signals
from crowdlens.operators.skew import join_lookup
from crowdlens.plans.common import (
    ROW_KEY,
    union_table_rows,
    load_archive_source,
    create_scratch_store,
)
from crowdlens.session import materialize_as_table, new_scratch_folder, working_ahead
from crowdlens.sinks.store import POST_TABLE, PROFILE_TABLE
from crowdlens.sources.dataset import Dataset
from crowdlens.sources.dictionary import load_named_topics
from crowdlens.sources.feeds import FolderFeed


class _SimulatedOutage(OSError):
    """An error raised deliberately for fault injection."""


def _override_table(data: Dataset, table: str, df: DataFrame) -> Dataset:
    """Return a dataset like `data` in which `table` contains only the rows of `df`."""
    partial_dataset = Dataset(
        data.spark, data.folder, {table: new_scratch_folder(data.spark, table)}
    )
    partial_dataset.append(table, df)
    return partial_dataset


def _with_older_half_of_cycles(data: Dataset) -> Dataset:
    return _override_table(
        data, "crawl_cycles", get_oldest_half(data.read("crawl_cycles"))
    )
