"""Explicit schemas for every table the library reads. Schema inference is never used."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
TEXT_ARRAY = ArrayType(TEXT)
LONG = LongType()
DOUBLE = DoubleType()
TIMESTAMP = TimestampType()
BINARY = BinaryType()
BOOLEAN = BooleanType()


def schema(*base_fields: StructField, **columns: DataType) -> StructType:
    """Build a schema from `base_fields` followed by a nullable field for each of `columns`."""
    return StructType(
        [
            *base_fields,
            *(StructField(name, data_type) for name, data_type in columns.items()),
        ]
    )


RESPONSE = schema(
    cycle_id=LONG,
    kind=TEXT,
    request_key=TEXT,
    status=IntegerType(),
    payload=TEXT,
    fetched_at=TIMESTAMP,
)
CYCLE = schema(cycle_id=LONG, started_at=TIMESTAMP, finished_at=TIMESTAMP)
TARGET = schema(subreddit=TEXT, list_position=LONG)
TOPIC_FILE = schema(file_name=TEXT, file_text=TEXT)
DOCUMENT = schema(doc_id=LONG, text=TEXT)

POST = schema(
    id=TEXT,
    source=TEXT,
    author=TEXT,
    title=TEXT,
    body=TEXT,
    url=TEXT,
    score=LONG,
    num_comments=LONG,
    tags=TEXT_ARRAY,
    subreddit=TEXT,
    created_at=TIMESTAMP,
    fetched_at=TIMESTAMP,
)
UNTAGGED_POST = schema(*(field for field in POST if field.name != "tags"))
FETCHED_POST = schema(*schema(cycle_id=LONG, seq=LONG), *UNTAGGED_POST)

# `active_hours`, `top_subreddits` and `signals` are stored as serialized JSON objects.
PROFILE = schema(
    username=TEXT,
    source=TEXT,
    post_count=LONG,
    avg_score=DOUBLE,
    total_engagement=LONG,
    top_keywords=TEXT_ARRAY,
    active_hours=TEXT,
    top_subreddits=TEXT,
    signals=TEXT,
    first_seen=TIMESTAMP,
    last_seen=TIMESTAMP,
    updated_at=TIMESTAMP,
)

MESSAGE = schema(
    partition_id=LONG,
    msg_offset=LONG,
    topic=TEXT,
    msg_key=BINARY,
    msg_value=BINARY,
    sent_at=TIMESTAMP,
)

INPUT_TABLES = {
    "api_responses": RESPONSE,
    "crawl_cycles": CYCLE,
    "crawl_targets": TARGET,
    "topic_files": TOPIC_FILE,
    "fetched_posts": FETCHED_POST,
    "stored_posts": POST,
    "stored_profiles": PROFILE,
    "message_log": MESSAGE,
    "documents": DOCUMENT,
}
