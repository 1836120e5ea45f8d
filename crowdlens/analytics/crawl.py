"""Reports on crawl health and front-page rankings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    max_by,
    min_by,
)

from crowdlens.functions.columns import null_to_zero
from crowdlens.functions.times import SECOND, elapsed, utc_date
from crowdlens.operators.responses import (
    HTTP_ERROR,
    NO_ID,
    REDDIT_LISTING,
    UNDECODABLE,
    response_verdicts,
)
from crowdlens.operators.skew import with_running_values
from crowdlens.session import materialize


def subreddit_fetch_report(
    responses: DataFrame, cycles: DataFrame, targets: DataFrame
) -> DataFrame:
    """Report the fetch outcome (or 'missing') and post count per cycle and configured subreddit."""
    expected = cycles.select("cycle_id").crossJoin(targets.select("subreddit"))
    listings = response_verdicts(responses.filter(col("kind") == REDDIT_LISTING))
    fetched = listings.withColumnRenamed("request_key", "subreddit")
    return expected.join(fetched, expected.columns, "left").select(
        "cycle_id",
        "subreddit",
        coalesce("verdict", lit("missing")).alias("outcome"),
        null_to_zero("entries").alias("posts"),
    )


def crawl_health(responses: DataFrame, cycles: DataFrame) -> DataFrame:
    """Report unfinished cycles, failed responses and the longest gap, by cycle start date."""
    verdict = col("verdict")
    response_counts = (
        response_verdicts(responses)
        .groupBy("cycle_id")
        .agg(
            count("*").alias("responses"),
            count_if(verdict == HTTP_ERROR).alias("http_errors"),
            count_if(verdict.isin(UNDECODABLE, NO_ID)).alias("bad_payloads"),
        )
    )
    cycles_with_prev = with_running_values(
        cycles,
        [],
        ["started_at", "cycle_id"],
        latest={"previous_start": col("started_at")},
    )
    failure_count = F.sum("http_errors") + F.sum("bad_payloads")
    return (
        cycles_with_prev.join(response_counts, "cycle_id", "left")
        .groupBy(utc_date("started_at").alias("crawl_day"))
        .agg(
            count("*").alias("cycles"),
            count_if(col("finished_at").isNull()).alias("unfinished"),
            *(
                null_to_zero(F.sum(name)).alias(name)
                for name in response_counts.columns[1:]
            ),
            (failure_count / F.sum("responses")).alias("loss_rate"),
            F.max(elapsed("previous_start", "started_at", SECOND)).alias(
                "longest_gap_seconds"
            ),
        )
    )


def front_page_tenure(top_ids: DataFrame) -> DataFrame:
    """Report how many cycles listed each story, its best rank, and its first and last listings."""
    rank = col("story_rank")
    return (
        top_ids.groupBy("item_id", "cycle_id", "listed_at")
        .agg(F.min(rank).alias("story_rank"))
        .groupBy("item_id")
        .agg(
            count("*").alias("cycles_listed"),
            count_if(rank <= 10).alias("top_ten_cycles"),
            F.min(rank).alias("best_rank"),
            min_by(rank, "cycle_id").alias("entry_rank"),
            max_by(rank, "cycle_id").alias("last_rank"),
            min_by("listed_at", "cycle_id").alias("first_listed_at"),
            max_by("listed_at", "cycle_id").alias("last_listed_at"),
        )
    )


def front_page_churn(top_ids: DataFrame) -> DataFrame:
    """Compare each top-stories snapshot with the previous one, to help tune the crawl frequency.

    Cycles without a snapshot are skipped. The first snapshot has no predecessor and is omitted.
    """
    rank = col("story_rank")
    prev_rank = col("old_rank")
    ranks = materialize(
        top_ids.groupBy("cycle_id", "item_id").agg(F.min(rank).alias("story_rank"))
    )
    snapshots = with_running_values(
        ranks.groupBy("cycle_id").agg(count("*").alias("stories")),
        [],
        ["cycle_id"],
        latest={"previous_cycle_id": col("cycle_id"), "old_stories": col("stories")},
    ).filter(col("previous_cycle_id").isNotNull())
    prev_ranks = ranks.toDF("previous_cycle_id", "item_id", "old_rank")
    return (
        snapshots.join(ranks, "cycle_id")
        .join(prev_ranks, ["previous_cycle_id", "item_id"], "left")
        .groupBy("cycle_id", "previous_cycle_id", "stories")
        .agg(
            count_if(prev_rank.isNull()).alias("entered"),
            (F.max("old_stories") - count(prev_rank)).alias("dropped_out"),
            avg(F.abs(rank - prev_rank)).alias("mean_rank_move"),
        )
    )
