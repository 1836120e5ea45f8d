"""An inverted (tag, id) index for looking up posts by tag, which predicate pushdown cannot do.

Each directory of posts gets its own index, written to a hidden subdirectory before the commit.
Data and index therefore become visible atomically, and compacting the posts compacts the index.
"""

import zlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, explode

from crowdlens.files import Location
from crowdlens.functions.arrays import distinct_elements
from crowdlens.schemas import TEXT, TEXT_ARRAY, schema
from crowdlens.sources.dataset import read_parquet_folders

_TAGGED = schema(id=TEXT, tags=TEXT_ARRAY)
_ENTRY = schema(tag=TEXT, id=TEXT)
_INDEX_DIR_PREFIX = "_by_tag-"
_MIN_PARTITIONS = 8
_POST_BYTES_PER_PARTITION = 2**30


def _read_index_entries(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    posts_df = read_parquet_folders(spark, _TAGGED, folders)
    return posts_df.select(explode(distinct_elements("tags")).alias("tag"), "id")


def write_tag_index(spark: SparkSession, folder: str) -> None:
    """Write the index for a directory of posts, partitioned by tag hash and sorted by tag."""
    num_partitions = max(
        _MIN_PARTITIONS, Location(spark, folder).size() // _POST_BYTES_PER_PARTITION
    )
    (
        _read_index_entries(spark, [folder])
        .withColumn("tag_hash", crc32("tag") % num_partitions)
        # Unlike a plain repartition, rebalancing splits partitions skewed by a very common tag.
        .hint("rebalance", "tag_hash")
        .sortWithinPartitions("tag_hash", "tag", "id")
        .write.parquet(
            f"{folder}/{_INDEX_DIR_PREFIX}{num_partitions}", partitionBy="tag_hash"
        )
    )


def ids_tagged(spark: SparkSession, folders: Sequence[str], tag: str) -> DataFrame:
    """Return the `id` of each row with `tag`.

    Reads one index partition per directory, and falls back to a full scan of unindexed directories.
    """
    partitions, unindexed_folders = [], []
    for folder in folders:
        if num_partitions := Location(spark, folder).number_after(_INDEX_DIR_PREFIX):
            tag_hash = zlib.crc32(tag.encode()) % num_partitions
            partitions.append(
                Location(
                    spark,
                    f"{folder}/{_INDEX_DIR_PREFIX}{num_partitions}/tag_hash={tag_hash}",
                )
            )
        else:
            unindexed_folders.append(folder)
    index_df = read_parquet_folders(
        spark, _ENTRY, [part.path for part in partitions if part.exists()]
    )
    return (
        index_df.union(_read_index_entries(spark, unindexed_folders))
        .filter(col("tag") == tag)
        .select("id")
    )
