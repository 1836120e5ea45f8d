"""Approximate filters that prune a large table to the keys of a small one at scan time."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    call_function,
    col,
    collect_list,
    count,
    lit,
    shiftrightunsigned,
    sort_array,
    spark_partition_id,
    struct,
    xxhash64,
)

from crowdlens.functions.columns import ColumnOrName
from crowdlens.session import materialize_as_table

# Maximum size of an IN list. Longer lists cost more in planning than they save.
_MAX_LISTED_KEYS = 500
# Each key sets 5 bits in one 64-bit word. At 3 keys per word, the false positive rate is ~1/400.
_BITS_PER_KEY, _KEYS_PER_WORD = 5, 3
# The Bloom filter is sent to every task, so it is capped at 16 MB.
_MAX_WORDS = 2**21
# Data counts as skewed if any partition exceeds this multiple of the average rows per core.
_MAX_TASK_LOAD = 1.5


def _bloom_word_and_bits(value: ColumnOrName, num_words: int) -> tuple[Column, Column]:
    hashed, mask = xxhash64(value), lit(0)
    for i in range(_BITS_PER_KEY):
        bit_index = shiftrightunsigned(hashed, 6 * i).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(
            call_function("shiftleft", lit(1).cast("long"), bit_index)
        )
    return (shiftrightunsigned(hashed, 32) % num_words).cast("int"), mask


def _in_bloom_filter(
    value: Column, keys_df: DataFrame, key: str, num_words: int
) -> Column:
    """Test `value` against a Bloom filter built from `keys_df` in a scalar subquery."""
    zero_words = keys_df.sparkSession.range(num_words).select(
        "id", lit(0).alias("bits")
    )
    masks = zero_words.union(keys_df.select(*_bloom_word_and_bits(key, num_words)))
    words = masks.groupBy("id").agg(bit_or("bits").alias("bits"))
    bloom_filter = words.agg(sort_array(collect_list(struct("id", "bits")))["bits"])
    word_index, mask = _bloom_word_and_bits(
        value.cast(keys_df.schema[key].dataType), num_words
    )
    return bitwise_not(bloom_filter.scalar()[word_index]).bitwiseAND(mask) == 0


def might_contain_key(value: Column, keys_df: DataFrame, key: str) -> Column:
    """Return a predicate that matches every `key` in `keys_df`, with possible false positives.

    Small key sets use an IN list, which lets the scan skip files and pages. Larger sets use a
    min/max range for data skipping, plus a Bloom filter that drops nearly all non-matching rows
    before any shuffle. Above about six million keys, only the range filter is applied.
    """
    keys = keys_df.select(key).distinct()
    key_values = [row[0] for row in keys.limit(_MAX_LISTED_KEYS + 1).collect()]
    if len(key_values) <= _MAX_LISTED_KEYS:
        return value.isin(key_values)
    num_keys, min_key, max_key = keys.agg(count(key), F.min(key), F.max(key)).first()
    in_range = value.between(min_key, max_key)
    num_words = num_keys // _KEYS_PER_WORD
    if num_words > _MAX_WORDS:
        return in_range
    return in_range & _in_bloom_filter(value, keys_df, key, num_words)


def prune_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose `key` may be in `keys_df`. Follow with a join to drop false positives."""
    return df.filter(might_contain_key(col(key), keys_df, key))


def deduplicate_wide_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate like `df.distinct()`, shuffling only rows whose `keys` may be duplicated.

    Skewed or under-partitioned input is shuffled in full, since that also rebalances it.
    """
    partition_sizes = df.groupBy(spark_partition_id()).count()
    largest_share = partition_sizes.agg(F.max("count") / F.sum("count")).first()[0] or 1
    if largest_share * df.sparkSession.sparkContext.defaultParallelism > _MAX_TASK_LOAD:
        return df.distinct()
    key_hash = xxhash64(*keys)
    counts = df.groupBy(key_hash.alias("key_hash")).count()
    duplicate_hashes = materialize_as_table(counts.filter(col("count") > 1))
    may_be_duplicate = might_contain_key(key_hash, duplicate_hashes, "key_hash")
    return df.filter(~may_be_duplicate).union(df.filter(may_be_duplicate).distinct())
