"""Tests for the ML models: output completeness, holdout accuracy, and no target leakage."""

import math
import random
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    lit,
    sequence,
    transform,
    when,
)

from crowdlens.learning import engagement, subreddits, vocabulary
from crowdlens.operators.signals import STANDARD_SIGNALS
from crowdlens.plans import examples, models
from crowdlens.plans.examples import FETCH_CUTOFF, POST_CUTOFF
from crowdlens.schemas import FETCHED_POST, POST
from crowdlens.session import overridden
from crowdlens.sources.dataset import Dataset
from crowdlens.sources.dictionary import DEFAULT_TOPICS
from tests.support import (
    assert_same_rows,
    time_at,
    filter_authored_rows,
    measure_shuffle_bytes,
    column,
    run_reference_sql,
    compute_engagement,
    make_df,
    post,
    records,
    read_table_rows,
)


def split_posts(data_dir: str) -> tuple[list[dict], list[dict]]:
    posts = read_table_rows(data_dir, "stored_posts")
    train_posts = [row for row in posts if row["created_at"] < POST_CUTOFF]
    return train_posts, [row for row in posts if row["created_at"] >= POST_CUTOFF]


def override_new_post_columns(posts, **overrides):
    is_new = col("created_at") >= POST_CUTOFF
    return posts.withColumns(
        {
            name: when(is_new, value).otherwise(col(name))
            for name, value in overrides.items()
        }
    )


def test_every_new_post_has_breakout_label_and_probability(spark, data_dir):
    rows = records(examples.predict_breakout_posts(spark, data_dir))
    expected = [
        (row["id"], compute_engagement(row) >= 500) for row in split_posts(data_dir)[1]
    ]
    assert sorted((row["id"], row["is_breakout"]) for row in rows) == sorted(expected)
    assert all(0 <= row["probability"] <= 1 for row in rows)


def test_breakout_model_meets_auc_and_calibration_thresholds(spark, large_sample_dir):
    scored = pd.DataFrame(
        records(examples.predict_breakout_posts(spark, large_sample_dir))
    )
    positives = scored.is_breakout.sum()
    negatives = (~scored.is_breakout).sum()
    rank_sum = scored.probability.rank()[scored.is_breakout].sum()
    auc = (rank_sum - positives * (positives + 1) / 2) / (positives * negatives)
    assert auc >= 0.66
    assert scored.probability.mean() == pytest.approx(
        scored.is_breakout.mean(), abs=0.03
    )


def test_breakout_probabilities_have_no_target_leakage(spark, sample_dir):
    posts = Dataset(spark, sample_dir).read("stored_posts")
    altered = override_new_post_columns(
        posts, score=9999, num_comments=0, fetched_at=time_at()
    )
    results = (engagement.predict_breakouts(df, POST_CUTOFF) for df in (posts, altered))
    assert_same_rows(*(records(result.drop("is_breakout")) for result in results))


def test_single_class_training_set_predicts_constant_probability(spark):
    posts = make_df(
        spark, POST, [post("old", created_at=time_at(days=-60)), post("new", score=900)]
    )
    assert column(engagement.predict_breakouts(posts, POST_CUTOFF), "probability") == [
        0
    ]


def test_every_newly_fetched_post_has_forecast(spark, data_dir):
    fetches = defaultdict(list)
    for row in read_table_rows(data_dir, "fetched_posts"):
        sort_key = row["fetched_at"], row["cycle_id"], row["seq"]
        fetches[row["id"]].append((*sort_key, compute_engagement(row)))
    expected = []
    for post_id, history in fetches.items():
        start, *_, first_engagement = min(history)
        later = [fetch for fetch in history if fetch[0] - start >= timedelta(hours=10)]
        if start >= FETCH_CUTOFF:
            expected.append(
                (post_id, first_engagement, min(later)[-1] if later else None)
            )
    rows = examples.forecast_engagement(spark, data_dir).collect()
    assert sorted(row[:3] for row in rows) == sorted(expected)
    assert all(0 <= row.forecast < math.inf for row in rows)


def test_forecast_outperforms_no_growth_baseline(spark, large_sample_dir):
    pdf = pd.DataFrame(
        records(examples.forecast_engagement(spark, large_sample_dir))
    ).dropna()
    log_values = np.log1p(pdf.drop(columns="id").clip(lower=0))
    rmsle = (log_values.sub(log_values.later_engagement, axis=0) ** 2).mean() ** 0.5
    assert rmsle.forecast <= 0.4 * rmsle.first_engagement


def test_forecast_uses_only_first_fetch(spark):
    def make_history(post_id: str, day: int, later_score: int) -> list[dict]:
        return [
            post(
                post_id,
                cycle_id=cycle,
                score=score,
                fetched_at=time_at(days=day, hours=12 * cycle),
            )
            for cycle, score in enumerate([9, later_score])
        ]

    fetches = (
        make_history("a", 5, 39) + make_history("b", 25, 0) + make_history("c", 25, 999)
    )
    fetched = make_df(spark, FETCHED_POST, fetches)
    forecasts = column(
        engagement.forecast_engagement(fetched, FETCH_CUTOFF), "forecast"
    )
    assert forecasts == pytest.approx([39, 39])


def test_every_new_post_is_assigned_subreddit_from_training_set(spark, data_dir):
    train, holdout = split_posts(data_dir)
    rows = examples.classify_subreddit(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        (r["id"], r["subreddit"] or "") for r in holdout
    )
    train_labels = {row["subreddit"] for row in train if row["subreddit"]}
    assert {row.predicted_subreddit for row in rows} <= train_labels


def test_classifier_predicts_null_without_training_data(spark):
    classified = subreddits.classify_subreddit(
        make_df(spark, POST, [post("a")]), POST_CUTOFF
    )
    assert column(classified, "predicted_subreddit") == [None]


def test_classifier_meets_accuracy_threshold_using_text_only(spark, large_sample_dir):
    posts = Dataset(spark, large_sample_dir).read("stored_posts", spread=True)
    masked = override_new_post_columns(
        posts, subreddit="hidden", author="hidden", source="hidden"
    )
    rows = subreddits.classify_subreddit(masked, POST_CUTOFF).collect()
    predicted = {row.id: row.predicted_subreddit for row in rows}
    holdout = [row for row in split_posts(large_sample_dir)[1] if row["subreddit"]]
    assert np.mean([predicted[row["id"]] == row["subreddit"] for row in holdout]) >= 0.6


def test_classifier_uses_weak_features_with_thousands_of_classes(spark):
    train_time = time_at(days=-60)
    titles = {f"s{i}": f"common own{i}" for i in range(2_000)}
    posts = [
        post(name, subreddit=name, title=titles[name], created_at=train_time)
        for name in titles
    ]
    posts.append(
        post("plain", subreddit="terse", title="common", created_at=train_time)
    )
    posts += [post("a", title="own1234 common"), post("b", title="common"), post("c")]
    classified = subreddits.classify_subreddit(make_df(spark, POST, posts), POST_CUTOFF)
    assert column(classified.orderBy("id"), "predicted_subreddit") == [
        "s1234",
        "terse",
        "s0",
    ]


def test_classifier_defaults_to_latest_posts_without_cutoff(spark, sample_dir):
    post_count = len(read_table_rows(sample_dir, "stored_posts"))
    classified = models.classify_subreddit(spark, sample_dir)
    assert classified.count() == pytest.approx(post_count / 5, rel=0.05)


def test_recommends_remaining_subreddits_to_author_active_in_nearly_all(spark):
    names = [f"s{i:04d}" for i in range(400)]
    subreddits_by_author = {
        "everywhere": names,
        "nearly": names[:-2],
        "newcomer": names[:1],
    }
    posts = [
        post(
            f"{author}/{name}",
            author=author,
            subreddit=name,
            created_at=time_at(days=-60),
        )
        for author, author_subreddits in subreddits_by_author.items()
        for name in author_subreddits
    ]
    result = subreddits.recommend_subreddits(make_df(spark, POST, posts), POST_CUTOFF)
    assert (
        column(result.orderBy("username", "pick_rank"), "subreddit")
        == names[-2:] + names[1:4]
    )


def haunts(posts: list[dict]) -> dict[str, Counter]:
    counts_by_author = defaultdict(Counter)
    for row in filter_authored_rows(posts):
        if row["source"] == "reddit" and row["subreddit"]:
            counts_by_author[row["author"]][row["subreddit"]] += 1
    return counts_by_author


def get_recommendations(spark, data_dir: str) -> dict[str, list[str]]:
    recommendations = defaultdict(list)
    for row in (
        examples.recommend_subreddits(spark, data_dir).orderBy("pick_rank").collect()
    ):
        recommendations[row.username].append(row.subreddit)
        assert row.pick_rank == len(recommendations[row.username])
    return recommendations


def test_recommendations_match_brute_force_scoring(spark, data_dir):
    counts_by_author = haunts(split_posts(data_dir)[0])
    audience = defaultdict(set)
    for author, counts in counts_by_author.items():
        for subreddit in counts:
            audience[subreddit].add(author)

    def get_rank_key(counts: Counter, name: str) -> tuple:
        affinities = (
            posts
            * (len(audience[subreddit] & audience[name]) / len(audience[subreddit]))
            for subreddit, posts in counts.items()
        )
        return -max(affinities), -len(audience[name]), name

    recommendations = get_recommendations(spark, data_dir)
    assert set(recommendations) <= set(counts_by_author)
    for author, counts in counts_by_author.items():
        ranked = sorted(
            get_rank_key(counts, name) for name in audience if name not in counts
        )
        assert recommendations[author] == [name for *_, name in ranked[:3]]


def test_recommendations_outperform_popularity_baseline(spark, large_sample_dir):
    train, holdout = map(haunts, split_posts(large_sample_dir))
    audience_sizes = Counter(
        subreddit for counts in train.values() for subreddit in counts
    )
    popular = sorted(audience_sizes, key=lambda name: (-audience_sizes[name], name))
    baseline = {
        author: [s for s in popular if s not in train[author]][:3] for author in train
    }

    def count_hits(recommended: dict) -> int:
        return sum(
            any(s in holdout[author] for s in recommended[author]) for author in train
        )

    assert count_hits(get_recommendations(spark, large_sample_dir)) >= 1.6 * count_hits(
        baseline
    )


def check_clusters_and_get_variance_ratio(spark, data_dir: str) -> float:
    """Validate assignments and centroid distances; return within-cluster / total variance."""
    profiles = run_reference_sql("scored_stored_profiles", data_dir).to_pandas()
    clustered = models.cluster_profiles(spark, data_dir).toArrow().to_pandas()
    joined = profiles.merge(clustered, on=["username", "source"], validate="1:1")
    assert len(joined) == len(profiles) == len(clustered)
    if joined.empty:
        return 0
    assert set(joined.cluster_no) <= set(range(8))
    points = joined[list(STANDARD_SIGNALS)].fillna(0)
    centroids = points.groupby(joined.cluster_no).mean()
    assigned_dist = np.linalg.norm(
        points.values - centroids.loc[joined.cluster_no].values, axis=1
    )
    nearest_dist = np.linalg.norm(
        points.values[:, None] - centroids.values, axis=2
    ).min(axis=1)
    assert joined.distance.values == pytest.approx(assigned_dist, abs=1e-9)
    assert np.mean(assigned_dist <= nearest_dist + 1e-12) >= 0.99
    return (assigned_dist**2).sum() / ((points - points.mean()) ** 2).values.sum()


def test_profiles_are_assigned_to_nearest_centroid(spark, data_dir):
    assert check_clusters_and_get_variance_ratio(spark, data_dir) < 1


def test_clusters_explain_most_of_the_variance(spark, large_sample_dir):
    assert check_clusters_and_get_variance_ratio(spark, large_sample_dir) <= 0.35


def test_discovered_topics_are_ranked_keyword_lists(spark, data_dir):
    rows_by_topic = defaultdict(list)
    for row in (
        models.discover_topics(spark, data_dir).orderBy("keyword_rank").collect()
    ):
        rows_by_topic[row.topic_no].append(row)
    num_posts = len(read_table_rows(data_dir, "stored_posts"))
    assert sorted(rows_by_topic) == (list(range(12)) if num_posts else [])
    assert (
        num_posts / 2
        <= sum(rows[0].topic_posts for rows in rows_by_topic.values())
        <= num_posts
    )
    for rows in rows_by_topic.values():
        assert len({row.keyword for row in rows}) == len(rows) == rows[-1].keyword_rank
        assert [row.weight for row in rows] == sorted(
            (row.weight for row in rows), reverse=True
        )


def test_discovered_topics_include_known_topics(spark, large_sample_dir):
    keywords = defaultdict(set)
    for row in models.discover_topics(spark, large_sample_dir).collect():
        keywords[row.topic_no].add(row.keyword)
    for topic in ("tech_interest", "finance_interest", "ai_interest"):
        assert (
            max(len(words & set(DEFAULT_TOPICS[topic])) for words in keywords.values())
            >= 7
        )


def test_topics_are_fitted_on_full_corpus_and_vocabulary(spark):
    words = transform(sequence(lit(1), lit(20)), lambda n: concat_ws("x", "id", n))
    text_columns = {"title": array_join(words, " "), "body": lit("")}
    posts = spark.range(2_000).withColumns(text_columns)
    result = vocabulary.discover_topics(posts, topics=1, keywords=10**6, passes=1)
    assert result.where("weight > 0").count() == 40_000
    assert set(column(result, "topic_posts")) == {2_000}


def test_topic_training_does_not_shuffle_model_per_token(spark):
    word_ids = transform(
        sequence(lit(1), lit(20)), lambda n: F.abs(F.hash("id", n)) % 200
    )
    words = transform(
        word_ids, lambda word_id: concat(lit("word"), word_id.cast("string"))
    )
    posts = spark.range(10_000).withColumns(
        {"title": array_join(words, " "), "body": lit("")}
    )
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        shuffle_bytes = measure_shuffle_bytes(
            spark, lambda: vocabulary.discover_topics(posts, passes=3).collect()
        )
    assert shuffle_bytes < 1200 * 10_000


def test_neighbours_match_cosine_similarity_of_full_vectors(spark):
    rng, vocab_size = random.Random(1), 300
    texts = [rng.choices(range(vocab_size), k=30) for _ in range(200)]
    counts = np.zeros((vocab_size, vocab_size))
    for text in texts:
        for distance in range(1, 5):
            np.add.at(counts, (text[:-distance], text[distance:]), 1)
    counts = (counts + counts.T) * (1 - np.eye(vocab_size))
    vectors = np.log(
        np.maximum(counts * counts.sum() / np.outer(*[counts.sum(axis=0)] * 2), 1)
    )
    assert np.count_nonzero(vectors[0]) > 64
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    similarities = vectors[1:] @ vectors[0]

    posts = [
        post(str(n), title=" ".join(f"word{w}" for w in text))
        for n, text in enumerate(texts)
    ]
    query_words = make_df(spark, "word string", [("word0",)])
    result = vocabulary.keyword_neighbours(
        make_df(spark, POST, posts), query_words, min_count=1
    )
    expected = {
        f"word{index + 1}": similarities[index]
        for index in np.argsort(-similarities)[:5]
    }
    assert dict(result.select("neighbour", "similarity").collect()) == pytest.approx(
        expected
    )


def test_neighbours_are_ranked_and_exclude_self_matches(spark, data_dir):
    similarities = defaultdict(list)
    for row in (
        examples.keyword_neighbours(spark, data_dir).orderBy("neighbour_rank").collect()
    ):
        assert row.neighbour != row.keyword and 0 < row.similarity <= 1
        similarities[row.keyword].append(row.similarity)
        assert row.neighbour_rank == len(similarities[row.keyword]) <= 5
    assert all(
        scores == sorted(scores, reverse=True) for scores in similarities.values()
    )


def test_neighbours_belong_to_same_topic_as_keyword(spark, large_sample_dir):
    topic_of = {
        word: topic for topic, words in DEFAULT_TOPICS.items() for word in words
    }
    rows = examples.keyword_neighbours(spark, large_sample_dir).collect()
    labelled = [
        row for row in rows if row.keyword in topic_of and row.neighbour in topic_of
    ]
    assert len(labelled) >= len(topic_of)
    assert (
        np.mean([topic_of[row.keyword] == topic_of[row.neighbour] for row in labelled])
        >= 0.95
    )
