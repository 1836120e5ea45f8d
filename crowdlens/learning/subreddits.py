"""Subreddit classification for posts and subreddit recommendations for authors."""

import math
from collections.abc import Iterator
from datetime import datetime
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_union,
    asc,
    col,
    collect_list,
    count,
    desc,
    explode,
    explode_outer,
    least,
    lit,
    log,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from crowdlens.analytics.communities import (
    audience_overlap,
    has_subreddit,
    subreddit_memberships,
)
from crowdlens.functions.arrays import distinct_elements
from crowdlens.functions.columns import or_blank, null_to_zero
from crowdlens.functions.text import keyword_tokens, post_text
from crowdlens.operators.pairs import to_directed_edges
from crowdlens.operators.skew import join_lookup, top_n_per_group, with_running_values
from crowdlens.session import materialize, materialize_as_table

# Mixture weight of a subreddit's own word distribution, versus the background distribution.
_CLASS_VOCABULARY_WEIGHT = 0.1
# Approximate number of scores per block of posts, with one score per (post, subreddit) pair.
_SUMS_PER_BLOCK = 2**22
# Sentinel token added to every post and absent from real text. It carries the class priors.
_PRIOR_TOKEN = "\0"


def _post_terms() -> Column:
    return array_union(keyword_tokens(post_text()), distinct_elements("tags"))


def _fixed_point_log(ratio: Column) -> Column:
    """Return the log in integer millionths, so that sums and ties do not depend on row order."""
    return (1e6 * log(ratio)).cast("long")


def _compute_word_log_likelihoods(training: DataFrame) -> DataFrame:
    """Compute the log-likelihood score (`evidence`) of each observed (word, subreddit) pair."""
    occurrences = training.select("subreddit", explode(_post_terms()).alias("word"))
    counts = materialize(occurrences.groupBy("subreddit", "word").count())
    with_totals = counts
    for key in ("word", "subreddit"):
        totals = counts.groupBy(key).agg(F.sum("count").alias(f"{key}_total"))
        with_totals = join_lookup(with_totals, totals, [key])
    background_prob = col("word_total") / counts.agg(F.sum("count")).scalar()
    log_likelihood = _fixed_point_log(
        1 + col("lift") * (_CLASS_VOCABULARY_WEIGHT / (1 - _CLASS_VOCABULARY_WEIGHT))
    )
    with_lift = with_totals.withColumn(
        "lift", col("count") / col("subreddit_total") / background_prob
    )
    return with_lift.select("word", "subreddit", log_likelihood.alias("evidence"))


def _predict_classes(inverted_index: DataFrame, num_classes: int) -> DataFrame:
    """Return each post's highest-scoring `class_no`, breaking ties by the lowest class number.

    Each row of `inverted_index` holds the `ids` of one `block`'s posts that contain a word, plus
    that word's class scores. Rows are streamed, so a task holds only the block's score matrix.
    """
    chunk_size = 1 + _SUMS_PER_BLOCK // (num_classes + 1)

    def accumulate_scores(
        scores: np.ndarray,
        post_idx: np.ndarray,
        word_idx: np.ndarray,
        entries: pa.Array,
    ):
        """Add the sparse product of the (post, word) pairs and the words' entries to `scores`."""
        for start in range(0, len(post_idx), chunk_size):
            chunk = slice(start, start + chunk_size)
            chunk_entries = entries.take(word_idx[chunk])
            class_idx, log_likelihoods = (
                field.to_numpy() for field in chunk_entries.flatten().flatten()
            )
            row_offsets = np.repeat(
                post_idx[chunk] * num_classes, chunk_entries.value_lengths().to_numpy()
            )
            np.add.at(scores.reshape(-1), row_offsets + class_idx, log_likelihoods)

    def predict_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = pa.array([], pa.string())
        scores = np.zeros((0, num_classes), np.int64)
        for batch in batches:
            batch_ids = batch["ids"].flatten()
            word_idx = batch["ids"].value_parent_indices().to_numpy()
            ids = pa.concat_arrays([ids, batch_ids]).unique()
            scores = np.pad(scores, [(0, len(ids) - len(scores)), (0, 0)])
            accumulate_scores(
                scores,
                pc.index_in(batch_ids, ids).to_numpy(),
                word_idx,
                batch["entries"],
            )
        yield pa.record_batch({"id": ids, "class_no": scores.argmax(axis=1)})

    by_block = inverted_index.select("block", "ids", "entries").groupBy("block")
    return by_block.applyInArrow(predict_block, "id string, class_no long")


def classify_subreddit(posts: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict the subreddit of each post created at or after `cutoff`, training on earlier posts.

    Uses naive Bayes over all words, smoothed toward the word distribution of all subreddits. The
    model is a table with one packed row per word, so it has no limit on words or classes, and each
    row is sent once to each block of posts that uses the word. A post with no known words is
    assigned to the largest subreddit.
    """
    training = posts.filter((col("created_at") < cutoff) & has_subreddit())
    new_posts = posts.filter(col("created_at") >= cutoff)
    priors = training.groupBy("subreddit").agg(
        _fixed_point_log(count("*")).alias("evidence")
    )
    indexed_priors = with_running_values(
        priors, [], ["subreddit"], sums={"class_no": lit(1)}
    )
    classes = materialize_as_table(indexed_priors)
    class_index = classes.drop("evidence")
    model = materialize_as_table(
        join_lookup(_compute_word_log_likelihoods(training), class_index, ["subreddit"])
        .unionByName(classes.withColumn("word", lit(_PRIOR_TOKEN)))
        .groupBy("word")
        .agg(collect_list(struct("class_no", "evidence")).alias("entries"))
    )
    num_classes = classes.count()
    num_blocks = max(
        posts.sparkSession.sparkContext.defaultParallelism,
        math.ceil(new_posts.count() * max(num_classes, 64) / _SUMS_PER_BLOCK),
    )
    inverted_index = (
        new_posts.select(
            "id", explode_outer(array_append(_post_terms(), _PRIOR_TOKEN)).alias("word")
        )
        .groupBy(pmod(xxhash64("id"), lit(num_blocks)).alias("block"), "word")
        .agg(collect_list("id").alias("ids"))
    )
    predicted_classes = _predict_classes(
        join_lookup(inverted_index, model, ["word"], "inner"), num_classes
    )
    predictions = join_lookup(
        predicted_classes,
        class_index.toDF("predicted_subreddit", "class_no"),
        ["class_no"],
    )
    return new_posts.join(predictions, "id", "left").select(
        "id", or_blank("subreddit").alias("subreddit"), "predicted_subreddit"
    )


def _recommendation_sort_keys() -> list[Column]:
    return [desc("affinity"), desc("audience"), asc("subreddit")]


def _rank_related_subreddits(memberships: DataFrame) -> DataFrame:
    """For each `home` subreddit, rank (as `place`) the other subreddits its authors post in.

    The global popularity ranking uses the sentinel home '', which is never a subreddit name. Each
    ranking has at most one row per subreddit, regardless of the number of authors and posts.
    """
    audience_sizes = memberships.groupBy("subreddit").count()
    overlaps = audience_overlap(memberships).select(
        "subreddit_a", "subreddit_b", "shared_authors"
    )
    edges = to_directed_edges(overlaps, "subreddit_a", "subreddit_b")
    for join_key, size_col in (("src", "home_audience"), ("dst", "audience")):
        edges = join_lookup(edges, audience_sizes.toDF(join_key, size_col), [join_key])
    rank = row_number().over(
        Window.partitionBy("home").orderBy(*_recommendation_sort_keys())
    )
    related = (
        edges.select(
            "src", "dst", "audience", col("shared_authors") / col("home_audience")
        )
        .toDF("home", "subreddit", "audience", "affinity")
        .withColumn("place", rank)
    )
    popular = with_running_values(
        audience_sizes, [], [-col("count"), "subreddit"], {"ahead": lit(1)}
    )
    return related.union(
        popular.selectExpr("''", "subreddit", "count", "0D", "ahead + 1")
    )


def recommend_subreddits(
    posts: DataFrame, cutoff: datetime, top_n: int = 3
) -> DataFrame:
    """Recommend `top_n` new subreddits to each Reddit author, based on posts before `cutoff`.

    A candidate's score is the maximum, over the author's own subreddits, of their post count there
    times the fraction of that audience that also posts in the candidate. Popularity breaks ties
    and backfills short lists. Only the first `top_n` new entries of each ranking can matter, so the
    result is exact without scoring every (author, subreddit) pair: a ranking is scanned further
    only for the authors who still have fewer than `top_n` candidates from it.
    """
    memberships = materialize(
        subreddit_memberships(posts.filter(col("created_at") < cutoff))
    )
    rankings = materialize_as_table(_rank_related_subreddits(memberships))
    ranking_lengths = rankings.groupBy("home").agg(count("*").alias("length"))
    in_all_subreddits = col("count") == rankings.filter(col("home") == "").count()
    eligible_authors = (
        memberships.groupBy("username")
        .count()
        .filter(~in_all_subreddits)
        .select("username")
    )
    seeds = memberships.withColumnRenamed("subreddit", "home")
    seeds = join_lookup(seeds, eligible_authors, ["username"], "semi")
    seeds = seeds.unionByName(
        eligible_authors.withColumns({"home": lit(""), "posts": lit(0)})
    )
    seed_key = ["username", "home"]
    num_partitions = posts.sparkSession.sparkContext.defaultParallelism
    pending = join_lookup(seeds, ranking_lengths, ["home"], "inner").withColumn(
        "lacking", lit(top_n)
    )
    candidate_dfs = []
    min_rank = 1
    max_rank = 4 * top_n
    while not candidate_dfs or not pending.isEmpty():
        pending = materialize_as_table(pending)
        ranks = explode(sequence(lit(min_rank), least(lit(max_rank), "length")))
        lookup_keys = pending.repartition(num_partitions, *seed_key).withColumn(
            "place", ranks
        )
        entries = join_lookup(lookup_keys, rankings, ["home", "place"], "inner")
        new_entries = entries.join(memberships, ["username", "subreddit"], "anti")
        top_entries = top_n_per_group(new_entries, seed_key, ["place"], top_n, "rank")
        candidate_dfs.append(materialize_as_table(top_entries))
        pending = (
            pending.join(candidate_dfs[-1].groupBy(*seed_key).count(), seed_key, "left")
            .withColumn("lacking", col("lacking") - null_to_zero("count"))
            .filter((col("lacking") > 0) & (col("length") > max_rank))
            .drop("count")
        )
        min_rank, max_rank = max_rank + 1, 16 * max_rank
    candidates = (
        reduce(DataFrame.unionByName, candidate_dfs)
        .groupBy("username", "subreddit")
        .agg(
            F.max(col("posts") * col("affinity")).alias("affinity"),
            F.max("audience").alias("audience"),
        )
    )
    ranked = top_n_per_group(
        candidates, ["username"], _recommendation_sort_keys(), top_n, "pick_rank"
    )
    return ranked.select("username", "pick_rank", "subreddit")
