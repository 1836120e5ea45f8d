"""Serialise posts to keyed JSON messages and deserialise them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    nullif,
    struct,
    to_json,
    try_validate_utf8,
    unix_micros,
    when,
)

from crowdlens.functions.columns import (
    bind,
    with_pushdown_barrier,
    or_blank,
    null_to_zero,
)
from crowdlens.functions.json_text import parse_json_strict
from crowdlens.functions.times import from_rfc3339, to_rfc3339
from crowdlens.operators.merging import arrival_key, crawl_order
from crowdlens.operators.posts import with_defaults
from crowdlens.schemas import MESSAGE, POST

POSITION_KEY = ("partition_id", "msg_offset")

# Schema of a message value, with fields in serialisation order.
VALUE_TYPE = """struct<
    id: string, source: string, author: string, title: string, body: string, url: string,
    score: bigint, num_comments: bigint, created_at: string, fetched_at: string,
    tags: array<string>, subreddit: string
>"""


def encode_posts(tagged_posts: DataFrame) -> DataFrame:
    """Encode each tagged post as a message keyed by its id, with an `arrival` sort key.

    An empty subreddit is omitted from the value.
    """
    value = struct(
        *("id", "source", "author", "title", "body", "url", "score", "num_comments"),
        to_rfc3339("created_at").alias("created_at"),
        to_rfc3339("fetched_at").alias("fetched_at"),
        "tags",
        nullif("subreddit", lit("")).alias("subreddit"),
    )
    return with_defaults(tagged_posts).select(
        col("id").cast("binary").alias("msg_key"),
        to_json(value, {"ignoreNullFields": "true"}).cast("binary").alias("msg_value"),
        crawl_order(tagged_posts).alias("arrival"),
    )


def _to_post_struct(fields: Column) -> Column:
    post_cols = (
        {name: or_blank(fields[name]) for name in POST.names}
        | {name: null_to_zero(fields[name]) for name in ("score", "num_comments")}
        | {name: from_rfc3339(fields[name]) for name in ("created_at", "fetched_at")}
        | {"tags": fields["tags"]}
    )
    return struct(*(value.alias(name) for name, value in post_cols.items()))


def _null_if_incomplete(post: Column) -> Column:
    has_id_and_source = (post["id"] != "") & (post["source"] != "")
    return when(
        has_id_and_source
        & post["created_at"].isNotNull()
        & post["fetched_at"].isNotNull(),
        post,
    )


def decode_messages(messages: DataFrame) -> DataFrame:
    """Add `accepted` and the post columns, which are null for rejected messages.

    A message is accepted if its value is well-typed UTF-8 JSON with an id, a source and both
    timestamps. Malformed input never raises an error. Supports batch and streaming DataFrames.
    """
    text = try_validate_utf8(col("msg_value").cast("string"))
    post = bind(
        bind(parse_json_strict(text, VALUE_TYPE)["value"], _to_post_struct),
        _null_if_incomplete,
    )
    return messages.withColumn("post", with_pushdown_barrier(post)).select(
        *MESSAGE.names, col("post").isNotNull().alias("accepted"), "post.*"
    )


def accepted_posts(messages: DataFrame) -> DataFrame:
    """Return the posts from accepted messages, with their partition, offset and send time."""
    return (
        decode_messages(messages)
        .filter("accepted")
        .select(*POSITION_KEY, "sent_at", *POST.names)
    )


def log_order() -> Column:
    """Return a message's arrival key: send time, then partition, then offset."""
    return arrival_key(unix_micros("sent_at"), *POSITION_KEY)


def topic_sizes(messages: DataFrame) -> DataFrame:
    """Count the messages written (from partition end offsets), retained and expired per topic."""
    return (
        messages.groupBy("topic", "partition_id")
        .agg(
            (F.max("msg_offset") + 1).alias("end_offset"), count("*").alias("retained")
        )
        .groupBy("topic")
        .agg(
            count("*").alias("partition_count"),
            F.sum("end_offset").alias("end_offset_total"),
            F.sum("retained").alias("retained"),
        )
        .withColumn("expired", col("end_offset_total") - col("retained"))
    )
