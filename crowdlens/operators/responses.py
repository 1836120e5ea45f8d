"""Validation and decoding of landed API responses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, coalesce, col, lit, struct, when

from crowdlens.functions.columns import with_pushdown_barrier, null_to_zero
from crowdlens.functions.json_text import parse_json_strict

HN_TOP = "hn_top"
HN_ITEM = "hn_item"
REDDIT_LISTING = "reddit_listing"

OK = "ok"
HTTP_ERROR = "http_error"
UNDECODABLE = "undecodable"
NO_ID = "no_id"

REQUEST_KEY = ("cycle_id", "kind", "request_key")

# Schemas of the JSON payloads returned by the Hacker News and Reddit APIs.
PAYLOAD_TYPES = {
    HN_TOP: "array<bigint>",
    HN_ITEM: """struct<
        id: bigint, score: bigint, descendants: bigint, time: bigint,
        type: string, by: string, title: string, text: string, url: string, kids: array<bigint>
    >""",
    REDDIT_LISTING: """struct<data: struct<after: string, children: array<struct<data: struct<
        id: string, author: string, title: string, selftext: string, url: string,
        subreddit: string, score: bigint, num_comments: bigint, created_utc: double
    >>>>>""",
}


def _is_http_ok() -> Column:
    return col("status").eqNullSafe(200)


def decode_responses(responses: DataFrame) -> DataFrame:
    """Add `verdict`, `entries` and a decoded column named after each response kind.

    Malformed payloads never raise, but a single type mismatch invalidates the whole payload.
    `entries` is the number of ids, items or children in a valid response.
    """
    kind = col("kind")
    parse_results = struct(
        *(
            when(
                _is_http_ok() & (kind == name), parse_json_strict("payload", schema)
            ).alias(name)
            for name, schema in PAYLOAD_TYPES.items()
        )
    )
    parsed = col("parsed")
    is_valid = coalesce(*(parsed[name]["valid"] for name in PAYLOAD_TYPES), lit(False))
    decoded = {name: parsed[name]["value"] for name in PAYLOAD_TYPES}
    verdict = (
        when(~_is_http_ok(), HTTP_ERROR)
        .when(~is_valid, UNDECODABLE)
        .when((kind == HN_ITEM) & decoded[HN_ITEM]["id"].isNull(), NO_ID)
        .otherwise(OK)
    )
    entry_count = (
        when(kind == HN_ITEM, 1)
        .when(kind == HN_TOP, array_size(decoded[HN_TOP]))
        .otherwise(array_size(decoded[REDDIT_LISTING]["data"]["children"]))
    )
    return (
        responses.withColumn("parsed", with_pushdown_barrier(parse_results))
        .withColumns({"verdict": verdict, **decoded})
        .withColumn("entries", when(is_ok(), null_to_zero(entry_count).cast("long")))
        .drop("parsed")
    )


def is_ok() -> Column:
    """Return whether a decoded response passed validation."""
    return col("verdict") == OK


def filter_accepted(decoded: DataFrame, kind: str) -> DataFrame:
    """Return the valid responses of the given kind."""
    return decoded.filter((col("kind") == kind) & is_ok())


def filter_rejected(decoded: DataFrame) -> DataFrame:
    """Return the invalid responses in raw form, with `verdict` as the rejection reason."""
    return decoded.filter(~is_ok()).select(
        *REQUEST_KEY, "status", "payload", "fetched_at", "verdict"
    )


def response_verdicts(responses: DataFrame) -> DataFrame:
    """Return one verdict per request, deduplicating after decoding to avoid shuffling payloads."""
    return (
        decode_responses(responses)
        .select(*REQUEST_KEY, "verdict", "entries")
        .distinct()
    )
