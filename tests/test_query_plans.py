"""Tests for physical plan properties that affect performance at scale."""

import pytest

from crowdlens.operators.posts import with_tags
from crowdlens.operators.signals import with_signals
from crowdlens.plans.catalog import WORKED_EXAMPLES
from crowdlens.sources.dataset import Dataset
from tests.support import make_df, add_input_file, get_physical_plan, post


@pytest.mark.parametrize(
    "name",
    [
        "alltime_profiles",
        "audience_overlap",
        "document_keywords",
        "posting_hours",
        "rescore_stored_profiles",
        "tag_cooccurrence",
        "topic_leaders",
    ],
)
def test_plan_has_no_python_udfs_or_cross_joins(spark, sample_dir, name):
    plan = get_physical_plan(WORKED_EXAMPLES[name](spark, sample_dir))
    assert not any(
        operator in plan for operator in ("Python", "Cartesian", "NestedLoop")
    )


def test_tagging_tokenises_once_without_shuffle(spark, sample_dir):
    plan = get_physical_plan(
        with_tags(Dataset(spark, sample_dir).read("fetched_posts"))
    )
    assert "Exchange" not in plan
    assert plan.count("regexp_extract_all") == 1


def test_scoring_does_not_shuffle(spark):
    ddl = """top_keywords array<string>, post_count long, avg_score double,
        active_hours map<string, long>, last_seen timestamp, updated_at timestamp"""
    assert "Exchange" not in get_physical_plan(
        with_signals(make_df(spark, ddl, [{}]).coalesce(1))
    )


@pytest.mark.parametrize(
    ("name", "costly"),
    [
        ("enrich_posts", "regexp_extract_all"),
        ("document_keywords", "regexp_extract_all"),
        ("term_frequencies", "regexp_extract_all"),
        ("topic_leaders", "regexp_extract_all"),
        ("top_ai_users", "map_from_entries"),
        ("segment_profiles", "map_from_entries"),
    ],
)
def test_expensive_expressions_are_not_duplicated_in_filters(
    spark, sample_dir, name, costly
):
    assert (
        get_physical_plan(WORKED_EXAMPLES[name](spark, sample_dir)).count(f"{costly}(")
        == 1
    )


def test_lookup_predicates_are_pushed_down(spark, sample_dir, capsys):
    WORKED_EXAMPLES["lookup_posts_by_author"](spark, sample_dir).explain("formatted")
    [pushed] = [
        line for line in capsys.readouterr().out.splitlines() if "PushedFilters" in line
    ]
    for predicate in ("EqualTo(source", "EqualTo(author", "LessThan(created_at"):
        assert predicate in pushed


@pytest.mark.parametrize(
    "name",
    ["recent_posts", "rising_posts", "link_domains", "trending_tags", "message_count"],
)
def test_reports_prune_large_columns(spark, sample_dir, capsys, name):
    WORKED_EXAMPLES[name](spark, sample_dir).explain("formatted")
    scans = [
        line for line in capsys.readouterr().out.splitlines() if "ReadSchema" in line
    ]
    assert scans and not any("body" in scan or "msg_value" in scan for scan in scans)


def test_repartitions_only_tables_with_few_files(spark, tmp_path):
    dataset = Dataset(spark, tmp_path)
    add_input_file(tmp_path, "stored_posts", [post("a")])
    cores = spark.sparkContext.defaultParallelism
    assert cores == 1 or "Exchange" in get_physical_plan(
        dataset.read("stored_posts", spread=True)
    )
    for _ in range(cores):
        add_input_file(tmp_path, "stored_posts", [post("a")])
    assert "Exchange" not in get_physical_plan(
        dataset.read("stored_posts", spread=True)
    )
