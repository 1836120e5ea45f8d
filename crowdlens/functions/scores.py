"""Engagement and signal formulas. All signals are in the range [0, 1]."""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    exp,
    greatest,
    least,
    lit,
    log,
    try_divide,
)

from crowdlens.functions.columns import ColumnOrName, bind, null_to_zero
from crowdlens.functions.text import fold_word
from crowdlens.functions.times import DAY, HOUR, elapsed

# Scoring model constants.
COMMENT_WEIGHT = 2
INFLUENCE_CEILING = 1000
VIRALITY_CEILING = 5000
RECENCY_HORIZON_DAYS = 30
FRESHNESS_DECAY_HOURS = 24
VIRALITY_CONFIDENCE = 0.8
FRESHNESS_CONFIDENCE = 0.95


def clamp_unit(value: Column) -> Column:
    """Clamp a value to [0, 1], treating null as 0."""
    return least(greatest(lit(0.0), value), lit(1.0))


def engagement() -> Column:
    """Return a post's score plus its weighted comment count, with nulls as 0. May be negative."""
    return null_to_zero("score") + COMMENT_WEIGHT * null_to_zero("num_comments")


def virality(post_engagement: Column) -> Column:
    """Normalise a post's engagement by `VIRALITY_CEILING`."""
    return clamp_unit(post_engagement / VIRALITY_CEILING)


def freshness(created_at: ColumnOrName, as_of: ColumnOrName) -> Column:
    """Score a post by age, decaying exponentially from 1 by a factor of e per day."""
    return clamp_unit(exp(-elapsed(created_at, as_of, HOUR) / FRESHNESS_DECAY_HOURS))


def influence(mean_engagement: Column) -> Column:
    """Normalise an author's mean engagement per post by `INFLUENCE_CEILING`."""
    return clamp_unit(mean_engagement / INFLUENCE_CEILING)


def recency(last_seen: ColumnOrName, as_of: ColumnOrName) -> Column:
    """Score an author's last post, decaying linearly from 1 to 0 over `RECENCY_HORIZON_DAYS`."""
    return clamp_unit(1 - elapsed(last_seen, as_of, DAY) / RECENCY_HORIZON_DAYS)


def activity_consistency(hour_counts: Column) -> Column:
    """Measure how evenly posts are distributed over the 24 hours, as normalised entropy."""
    positive_counts = F.filter(hour_counts, lambda count: count > 0)

    def compute_entropy(total: Column) -> Column:
        return aggregate(
            positive_counts,
            lit(0.0),
            lambda acc, count: acc + count / total * log(total / count),
        )

    total_posts = aggregate(positive_counts, lit(0.0), lambda acc, count: acc + count)
    return clamp_unit(bind(total_posts, compute_entropy) / math.log(24))


def topic_matches(folded_keywords: ColumnOrName, topic_words: Sequence[str]) -> Column:
    """Count the lower-cased keywords that appear in a topic's word list."""
    if not topic_words:
        return lit(0)
    folded_words = sorted({fold_word(word) for word in topic_words})
    return null_to_zero(
        array_size(F.filter(folded_keywords, lambda word: word.isin(folded_words)))
    )


def topic_affinity(match_count: Column, list_length: Column) -> Column:
    """Divide the match count by the topic's list length, including duplicates; 0 if it is empty."""
    return clamp_unit(try_divide(match_count, list_length))
