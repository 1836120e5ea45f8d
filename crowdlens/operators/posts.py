"""Row-level post transformations: default values, author filtering, tagging and tokenisation."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, posexplode, size
from pyspark.sql.types import ArrayType

from crowdlens.functions.arrays import most_frequent
from crowdlens.functions.columns import (
    ColumnOrName,
    with_pushdown_barrier,
    or_blank,
    null_to_zero,
)
from crowdlens.functions.text import (
    STOP_WORDS,
    is_keyword,
    post_text,
    tokens,
    top_keywords,
)

TAGS_PER_POST = 10
DELETED_AUTHOR = "[deleted]"

_OPTIONAL_TEXT_COLUMNS = ("author", "title", "body", "url", "subreddit")
_OPTIONAL_COUNT_COLUMNS = ("score", "num_comments")


def with_defaults(posts: DataFrame) -> DataFrame:
    """Fill nulls with '' in the optional text columns and 0 in the optional count columns."""
    text_columns = {name: or_blank(name) for name in _OPTIONAL_TEXT_COLUMNS}
    count_columns = {name: null_to_zero(name) for name in _OPTIONAL_COUNT_COLUMNS}
    return posts.withColumns(text_columns | count_columns)


def position_in_cycle(posts: DataFrame) -> Column:
    """Return `seq` as an array column, wrapping it if it is a scalar."""
    return (
        col("seq")
        if isinstance(posts.schema["seq"].dataType, ArrayType)
        else array("seq")
    )


def has_author() -> Column:
    """Return whether a post's author is non-null, non-empty and not deleted. Never null."""
    return col("author").isNotNull() & ~col("author").isin("", DELETED_AUTHOR)


def filter_authored_posts(posts: DataFrame) -> DataFrame:
    """Keep posts that have an author, and rename `author` to `username`."""
    return posts.filter(has_author()).withColumnRenamed("author", "username")


def with_tags(
    posts: DataFrame,
    limit: int = TAGS_PER_POST,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Set `tags` to the most frequent keywords of title and body, without a shuffle."""
    return posts.withColumn("tags", top_keywords(post_text(), limit, stop_words))


def explode_tokens(df: DataFrame, keys: Sequence[str], text: ColumnOrName) -> DataFrame:
    """Explode each text into one row per token, with its 1-based `position`."""
    exploded = df.select(*keys, posexplode(tokens(text)).alias("index", "token"))
    return exploded.select(
        *keys, (col("index") + 1).cast("long").alias("position"), "token"
    )


def term_frequencies(
    df: DataFrame, keys: Sequence[str], text: ColumnOrName
) -> DataFrame:
    """Return the occurrence count and first token position of each keyword in each text."""
    return (
        explode_tokens(df, keys, text)
        .filter(is_keyword(col("token")))
        .groupBy(*keys, "token")
        .agg(count("*").alias("occurrences"), F.min("position").alias("first_position"))
    )


def keyword_summary(
    df: DataFrame, keys: Sequence[str], text: ColumnOrName, limit: int = TAGS_PER_POST
) -> DataFrame:
    """Return token counts and top keywords for any DataFrame with a text column."""
    return (
        df.select(*keys, with_pushdown_barrier(tokens(text)).alias("tokens"))
        .withColumn(
            "kept", F.filter("tokens", lambda token: is_keyword(token, STOP_WORDS))
        )
        .select(
            *keys,
            size("tokens").cast("long").alias("token_count"),
            size("kept").cast("long").alias("kept_count"),
            most_frequent(col("kept"), limit).alias("keywords"),
        )
    )
