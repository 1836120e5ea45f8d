"""Transform decoded API responses into ordered batches of posts with a common schema."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat,
    isnull,
    lit,
    min_by,
    posexplode,
    struct,
    timestamp_micros,
    transform,
    unix_micros,
    when,
)

from crowdlens.functions.columns import or_blank, null_to_zero
from crowdlens.functions.times import from_epoch_seconds
from crowdlens.operators.posts import position_in_cycle, with_defaults
from crowdlens.operators.pruning import deduplicate_wide_rows
from crowdlens.operators.responses import (
    HN_ITEM,
    HN_TOP,
    REDDIT_LISTING,
    REQUEST_KEY,
    filter_accepted,
    decode_responses,
)
from crowdlens.operators.skew import join_lookup, with_running_values
from crowdlens.schemas import FETCHED_POST, UNTAGGED_POST

HACKER_NEWS = "hackernews"
REDDIT = "reddit"
STORY_LIMIT = 50


def get_finished_cycle_ids(cycles: DataFrame) -> DataFrame:
    """Return the ids of the finished cycles."""
    return cycles.filter(col("finished_at").isNotNull()).select("cycle_id")


def filter_to_cycles(df: DataFrame, cycle_ids: DataFrame) -> DataFrame:
    """Keep the rows of the given cycles, using a skew-tolerant semi join."""
    return join_lookup(df, cycle_ids, ["cycle_id"], "semi")


def decode_cycles(responses: DataFrame, cycle_ids: DataFrame) -> DataFrame:
    """Decode the responses of the given cycles, deduplicated by request key."""
    return decode_responses(
        deduplicate_wide_rows(filter_to_cycles(responses, cycle_ids), REQUEST_KEY)
    )


def _parse_hn_post(item: Column) -> Column:
    return struct(
        concat(lit("hn_"), item["id"].cast("string")).alias("id"),
        lit(HACKER_NEWS).alias("source"),
        or_blank(item["by"]).alias("author"),
        or_blank(item["title"]).alias("title"),
        or_blank(item["text"]).alias("body"),
        or_blank(item["url"]).alias("url"),
        null_to_zero(item["score"]).alias("score"),
        null_to_zero(item["descendants"]).alias("num_comments"),
        lit("").alias("subreddit"),
        from_epoch_seconds(item["time"]).alias("created_at"),
        col("fetched_at").alias("fetched_at"),
    )


def _parse_reddit_post(child: Column) -> Column:
    post = child["data"]
    return struct(
        concat(lit("reddit_"), or_blank(post["id"])).alias("id"),
        lit(REDDIT).alias("source"),
        or_blank(post["author"]).alias("author"),
        or_blank(post["title"]).alias("title"),
        or_blank(post["selftext"]).alias("body"),
        or_blank(post["url"]).alias("url"),
        null_to_zero(post["score"]).alias("score"),
        null_to_zero(post["num_comments"]).alias("num_comments"),
        or_blank(post["subreddit"]).alias("subreddit"),
        from_epoch_seconds(post["created_utc"]).alias("created_at"),
        col("fetched_at").alias("fetched_at"),
    )


def _parse_listing_posts() -> Column:
    return transform(col(REDDIT_LISTING)["data"]["children"], _parse_reddit_post)


def hn_top_ids(decoded: DataFrame, limit: int = STORY_LIMIT) -> DataFrame:
    """Return the first `limit` item ids of each top-stories snapshot, ranked from 1."""
    return (
        filter_accepted(decoded, HN_TOP)
        .filter(col("request_key") == "")
        .select("cycle_id", "fetched_at", posexplode(F.slice(HN_TOP, 1, limit)))
        .select(
            "cycle_id",
            (col("pos") + 1).alias("story_rank"),
            null_to_zero("col").alias("item_id"),
            col("fetched_at").alias("listed_at"),
        )
    )


def hn_posts(decoded: DataFrame) -> DataFrame:
    """Parse each accepted Hacker News item, ranked or not, as a post with its cycle and request."""
    return (
        filter_accepted(decoded, HN_ITEM)
        .withColumn("post", _parse_hn_post(col(HN_ITEM)))
        .select("cycle_id", "request_key", "post.*")
    )


def hn_top_stories(decoded: DataFrame, limit: int = STORY_LIMIT) -> DataFrame:
    """Return each cycle's top stories as posts. Missing items leave gaps in `story_rank`."""
    top_ids = hn_top_ids(decoded, limit).withColumn(
        "request_key", col("item_id").cast("string")
    )
    return top_ids.join(hn_posts(decoded), ["cycle_id", "request_key"]).select(
        "cycle_id", "story_rank", *UNTAGGED_POST.names
    )


def reddit_posts(decoded: DataFrame) -> DataFrame:
    """Explode the accepted listings into one post per child, with its position in the listing."""
    return (
        filter_accepted(decoded, REDDIT_LISTING)
        .select(
            "cycle_id",
            "request_key",
            posexplode(_parse_listing_posts()).alias("pos", "post"),
        )
        .select(
            "cycle_id",
            "request_key",
            (col("pos") + 1).alias("child_position"),
            "post.*",
        )
    )


def select_subreddits(decoded: DataFrame, targets: DataFrame) -> DataFrame:
    """Return the accepted listings of the configured subreddits, with their `list_position`."""
    subreddits = targets.withColumnRenamed("subreddit", "request_key")
    return filter_accepted(decoded, REDDIT_LISTING).join(subreddits, "request_key")


def build_post_batches(
    decoded: DataFrame,
    targets: DataFrame,
    story_limit: int = STORY_LIMIT,
    further_sources: Sequence[DataFrame] = (),
) -> DataFrame:
    """Return each cycle's posts numbered by `seq`: stories by rank, then listings in crawl order.

    Offsets are computed before the responses are exploded, so a window partition holds at most
    `story_limit` rows plus one per target, regardless of listing length. `further_sources` must
    already have the `FETCHED_POST` schema, and are appended in the order given.
    """
    stories = hn_top_stories(decoded, story_limit).select(
        "cycle_id",
        lit(0).alias("site"),
        col("story_rank").cast("long").alias("place"),
        array(struct(*UNTAGGED_POST.names)).alias("posts"),
    )
    listings = select_subreddits(decoded, targets).select(
        "cycle_id",
        lit(1).alias("site"),
        col("list_position").alias("place"),
        "request_key",
        _parse_listing_posts().alias("posts"),
    )
    preceding_window = (
        Window.partitionBy("cycle_id")
        .orderBy("site", "place", "request_key")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    crawled = (
        stories.unionByName(listings, allowMissingColumns=True)
        .withColumn(
            "offset", null_to_zero(F.sum(array_size("posts")).over(preceding_window))
        )
        .select("cycle_id", "offset", posexplode("posts").alias("pos", "post"))
        .select("cycle_id", (col("offset") + col("pos") + 1).alias("seq"), "post.*")
    )
    return (
        _assign_seq(union_sources([crawled, *further_sources]))
        if further_sources
        else crawled
    )


def _assign_seq(posts: DataFrame) -> DataFrame:
    counted = with_running_values(
        posts, ["cycle_id"], ["seq"], sums={"earlier": lit(1)}
    )
    return counted.withColumn("seq", col("earlier") + 1).select(*FETCHED_POST.names)


def union_sources(sources: Sequence[DataFrame]) -> DataFrame:
    """Concatenate the sources' batches within each cycle, without a shuffle.

    `seq` becomes an array sort key: the source index followed by the post's original `seq`.
    """
    positioned = (
        source.withColumn("seq", concat(array(lit(index)), position_in_cycle(source)))
        for index, source in enumerate(sources)
    )
    return with_defaults(
        reduce(DataFrame.union, (df.select(*FETCHED_POST.names) for df in positioned))
    )


def build_positioned_posts(
    decoded: DataFrame,
    targets: DataFrame,
    story_limit: int = STORY_LIMIT,
    further_sources: Sequence[DataFrame] = (),
) -> DataFrame:
    """Return the posts of `build_post_batches`, in order, with the array `seq` of `union_sources`.

    This sort key depends on no other response, so it is stable as more of the cycle's data arrives.
    """
    stories = hn_top_stories(decoded, story_limit).withColumnRenamed(
        "story_rank", "seq"
    )
    listing_posts = (
        select_subreddits(decoded, targets)
        .select(
            "cycle_id",
            "list_position",
            posexplode(_parse_listing_posts()).alias("pos", "post"),
        )
        .select("cycle_id", array("list_position", "pos").alias("seq"), "post.*")
    )
    return union_sources([stories, listing_posts, *further_sources])


def is_from_added_source() -> Column:
    """Return whether a row of `build_positioned_posts` came from one of its `further_sources`."""
    return col("seq")[0] > 1


def get_candidate_cycles(
    cycles: DataFrame, since: int | None, until: int | None
) -> DataFrame:
    """Return the finished cycles that fetches in a time range (epoch microseconds) can map to."""
    finished = cycles.filter(col("finished_at").isNotNull())
    start = unix_micros("started_at")

    def cycle_start_as_of(micros: int | None) -> Column:
        return coalesce(F.max(when(start <= lit(micros), start)), F.min(start))

    return finished.filter(
        start.between(
            *finished.agg(cycle_start_as_of(since), cycle_start_as_of(until)).first()
        )
    )


def _filter_to_cycle_time_range(
    fetched: DataFrame, cycle_starts: DataFrame, cycle_ids: DataFrame
) -> DataFrame:
    """Keep fetches from the start of the first given cycle until the one after the last starts."""
    sort_key = struct(unix_micros("fetched_at"), "host")
    fetched_at = col("fetched_at")
    selected_starts = cycle_starts.join(cycle_ids.toDF("host"), "host", "semi")
    min_key, last_start = selected_starts.agg(
        F.min(sort_key), F.max(unix_micros(fetched_at))
    ).first()
    if min_key is None:
        return fetched.limit(0)
    later_start = when(unix_micros(fetched_at) > last_start, unix_micros(fetched_at))
    global_min_key, until = cycle_starts.agg(
        F.min(sort_key), F.min(later_start)
    ).first()
    if min_key != global_min_key:
        fetched = fetched.filter(fetched_at >= timestamp_micros(lit(min_key[0])))
    return (
        fetched
        if until is None
        else fetched.filter(fetched_at < timestamp_micros(lit(until)))
    )


def align_with_cycles(
    fetched: DataFrame, cycles: DataFrame, cycle_ids: DataFrame | None = None
) -> DataFrame:
    """Deduplicate a separate crawler's fetches and as-of join them to the finished `cycles`.

    Each fetch is assigned to the latest cycle started by its fetch time, falling back to the first
    cycle. Its original `cycle_id` and `seq` form its new `seq`. The result is empty if no cycle has
    finished. If `cycle_ids` is given, only fetches assigned to those cycles are returned, and only
    their time range is read.

    The assignment uses only keys and timestamps, so the text is shuffled once, for deduplication.
    """
    key_cols = ["cycle_id", "seq"]
    cycle_ids = get_finished_cycle_ids(cycles) if cycle_ids is None else cycle_ids
    cycle_starts = cycles.filter(col("finished_at").isNotNull()).select(
        col("started_at").alias("fetched_at"), col("cycle_id").alias("host")
    )
    in_range = _filter_to_cycle_time_range(fetched, cycle_starts, cycle_ids)
    timeline = with_running_values(
        in_range.select(*key_cols, "fetched_at")
        .distinct()
        .unionByName(cycle_starts, allowMissingColumns=True),
        [],
        ["fetched_at", isnull("host"), "host", *key_cols],
        latest={"open": col("host")},
    )
    first_cycle_id = cycle_starts.agg(
        min_by("host", struct("fetched_at", "host"))
    ).first()[0]
    assignments = timeline.filter(isnull("host")).select(
        *key_cols, coalesce("open", lit(first_cycle_id)).alias("host")
    )
    assigned = in_range.dropDuplicates(key_cols).join(
        join_lookup(assignments, cycle_ids.toDF("host"), ["host"], "semi"), key_cols
    )
    position_cols = {"cycle_id": col("host"), "seq": array(*key_cols)}
    return assigned.withColumns(position_cols).select(*FETCHED_POST.names)
