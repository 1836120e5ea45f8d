"""Tests for building and scoring profiles and for loading topic dictionaries."""

import json

import pytest

from crowdlens.operators.posts import with_tags
from crowdlens.operators.profiles import (
    MAX_GATHERED_ROWS,
    cycle_profiles,
    latest_profiles,
)
from crowdlens.operators.signals import post_signals, refresh_recency, with_signals
from crowdlens.schemas import FETCHED_POST, PROFILE, TEXT_ARRAY, schema
from crowdlens.sources.dictionary import DEFAULT_TOPICS, load_topics, build_topic_table
from tests.support import (
    BASE_TIME,
    time_at,
    column,
    make_df,
    get_physical_plan,
    post,
    records,
)

TAGGED_POST_SCHEMA = schema(*FETCHED_POST, tags=TEXT_ARRAY)


@pytest.fixture(params=["gathered", "busy"])
def either_path(request, monkeypatch):
    """Run a test once with the defaults and once with every author treated as a hot key."""
    if request.param == "busy":
        monkeypatch.setattr("crowdlens.operators.profiles.MAX_GATHERED_ROWS", 0)


def compute_keywords(spark, *tag_lists) -> list[str]:
    posts = [post(str(seq), seq=seq, tags=tags) for seq, tags in enumerate(tag_lists)]
    [keywords] = column(
        cycle_profiles(make_df(spark, TAGGED_POST_SCHEMA, posts[::-1])), "top_keywords"
    )
    return keywords


def test_single_post_profile_matches_hand_computed_values(spark, either_path):
    row = post("hn_1", title="Owl Spotting [notes]", score=164, num_comments=109)
    posts = make_df(
        spark, FETCHED_POST, [row | {"created_at": time_at(seconds=-60_419)}]
    )
    [profile] = records(with_signals(cycle_profiles(with_tags(posts))))
    assert profile["top_keywords"] == ["notes", "owl", "spotting"]
    assert (profile["avg_score"], profile["active_hours"]) == (382, [("7", 1)])
    expected = {
        "influence_score": 0.382,
        "activity_consistency": 0,
        "recency": 0.976690,
    }
    assert dict(profile["signals"]) == pytest.approx(
        dict.fromkeys(DEFAULT_TOPICS, 0) | expected
    )
    assert column(post_signals(posts, BASE_TIME), "score") == pytest.approx(
        [0.0764, 0.496936]
    )


def test_profiles_respect_custom_tagging_options(spark):
    posts = make_df(
        spark, FETCHED_POST, [post("a", title="the the show show rust zig")]
    )
    tagged = with_tags(posts, limit=2, stop_words={"show"})
    assert column(cycle_profiles(tagged), "top_keywords") == [["the", "rust"]]


def test_keywords_are_deduplicated_and_truncated_in_first_seen_order(
    spark, either_path
):
    assert compute_keywords(spark, ["bbb", "aaa"], ["aaa", "ccc"], ["ccc"]) == [
        "bbb",
        "aaa",
        "ccc",
    ]
    words = [f"w{i}" for i in range(20, 0, -1)]
    assert compute_keywords(spark, words[:10], words[10:]) == words[:15]
    assert compute_keywords(spark, [], None, [None]) == []


@pytest.mark.parametrize("repeats", [30, MAX_GATHERED_ROWS - 2, MAX_GATHERED_ROWS - 1])
def test_keywords_include_new_tags_after_many_duplicates(spark, repeats):
    new_tags = [f"late{i}" for i in range(20, 0, -1)]
    actual = compute_keywords(
        spark, *[["zzz", "aaa"]] * repeats, new_tags[:3], ["aaa", *new_tags[3:]]
    )
    assert actual == ["zzz", "aaa", *new_tags[:13]]


def test_updated_at_includes_posts_without_author(spark):
    posts = [
        post("a"),
        post("b", seq=2, author="[deleted]", fetched_at=time_at(hours=3)),
    ]
    [profile] = records(cycle_profiles(make_df(spark, TAGGED_POST_SCHEMA, posts)))
    assert profile["updated_at"] == time_at(hours=3)


def test_latest_profile_keeps_only_first_seen_from_earlier_cycles(spark):
    posts = [
        post("a", cycle_id=1, seq=1, created_at=time_at(days=12)),
        post("b", cycle_id=1, seq=2, created_at=time_at(days=10)),
        post("c", cycle_id=2, seq=1, created_at=time_at(days=5)),
    ]
    [profile] = records(latest_profiles(make_df(spark, TAGGED_POST_SCHEMA, posts)))
    assert profile["post_count"] == 1
    assert (profile["first_seen"], profile["last_seen"]) == (
        time_at(days=10),
        time_at(days=5),
    )


@pytest.mark.parametrize("as_table", [False, True])
def test_custom_dictionary_overrides_topics_but_not_behaviour_signals(spark, as_table):
    topics = {
        "systems": ["Rust", "rust", "zig", "api"],
        "empty": [],
        "recency": ["other"],
    }
    topics = build_topic_table(spark, topics) if as_table else topics
    profiles = cycle_profiles(
        make_df(spark, TAGGED_POST_SCHEMA, [post("a", tags=["rust"])])
    )
    [signals] = column(with_signals(profiles, topics), "signals")
    assert dict(signals) == {
        "systems": 0.25,
        "empty": 0,
        "influence_score": 0,
        "activity_consistency": 0,
        "recency": 1,
    }


def test_refresh_updates_only_recency_signal(spark):
    signals = '{"a": 0.4362085839710631, "note": ["x"], "recency": 1}'
    stored = [
        {"signals": signals, "last_seen": time_at(days=-15)},
        {"signals": signals, "last_seen": None},
        {"signals": None, "last_seen": time_at(days=-45)},
    ]
    refreshed = refresh_recency(make_df(spark, PROFILE, stored), BASE_TIME)
    with_last_seen, without_last_seen, unscored = column(refreshed, "signals")
    assert json.loads(with_last_seen) == json.loads(signals) | {"recency": 0.5}
    assert without_last_seen == signals
    assert json.loads(unscored) == {"recency": 0}


def test_loads_dictionary_from_file(spark, tmp_path):
    path = tmp_path / "topics.json"
    path.write_text(
        '{\n "a": ["x"],\n "Wörter": ["OÙ", null],\n "a": null\n}\n', encoding="utf-8"
    )
    assert dict(load_topics(spark, str(path)).collect()) == {
        "a": [],
        "Wörter": ["OÙ", ""],
    }


@pytest.mark.parametrize(
    "content", [None, "", "{}", '{"a": ["b"', '{"a": "b"}', '["a"]']
)
def test_missing_or_invalid_dictionary_falls_back_to_defaults(spark, tmp_path, content):
    path = tmp_path / "topics.json"
    if content is not None:
        path.write_text(content)
    assert load_topics(spark, str(path)) == DEFAULT_TOPICS


def test_large_dictionary_is_used_if_valid_and_falls_back_if_invalid(spark, tmp_path):
    path = tmp_path / "topics.json"
    topics = {f"topic{n}": [f"word{n}", "x" * 9_000] for n in range(2_000)}
    path.write_text(json.dumps(topics))
    assert path.stat().st_size > 17 * 2**20
    profiles = cycle_profiles(
        make_df(spark, TAGGED_POST_SCHEMA, [post("a", tags=["word7"])])
    )
    [signals] = column(with_signals(profiles, load_topics(spark, str(path))), "signals")
    assert len(signals) == 2_003
    assert {name: score for name, score in signals if score} == {
        "topic7": 0.5,
        "recency": 1,
    }
    path.write_text(json.dumps(topics)[:-1])
    assert load_topics(spark, str(path)) is DEFAULT_TOPICS


def test_plan_size_is_independent_of_loaded_dictionary_size(spark, tmp_path):
    profiles = cycle_profiles(make_df(spark, TAGGED_POST_SCHEMA, [post("a")]))
    plan_sizes = set()
    for count in (1, 300):
        path = tmp_path / f"{count}.json"
        path.write_text(json.dumps({f"topic{n}": ["word"] for n in range(count)}))
        plan = get_physical_plan(with_signals(profiles, load_topics(spark, str(path))))
        plan_sizes.add((plan.count("\n"), plan.count("lambda")))
    assert len(plan_sizes) == 1
