"""Tests for graph queries against small in-memory reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import combinations, permutations

import numpy as np
import pytest

from crowdlens.analytics.tags import tag_communities
from crowdlens.operators.graph import connected_components, page_rank, propagate_labels
from crowdlens.plans import links, tags
from crowdlens.schemas import POST
from crowdlens.sources.dictionary import DEFAULT_TOPICS
from tests.support import (
    assert_same_rows,
    filter_authored_rows,
    make_df,
    post,
    records,
    read_table_rows,
)

EDGE_SCHEMA = "src long, dst long, weight long"


def posters_by_link(data_dir: str) -> list[list[tuple[str, str]]]:
    """Return the distinct (source, author) pairs for each link, ordered by earliest post."""
    posters = defaultdict(dict)
    posts = filter_authored_rows(read_table_rows(data_dir, "stored_posts"))
    for row in sorted(posts, key=lambda row: (row["created_at"], row["id"])):
        if row["url"]:
            posters[row["url"]][row["source"], row["author"]] = None
    return [list(authors) for authors in posters.values()]


def reference_pagerank(nodes: list, weights: Counter) -> dict:
    """Compute PageRank by solving its linear system directly."""
    index = {node: i for i, node in enumerate(nodes)}
    size = max(len(nodes), 1)
    transitions = np.zeros((size, size))
    for (src, dst), weight in weights.items():
        transitions[index[src], index[dst]] = weight
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    return dict(
        zip(
            nodes,
            np.linalg.solve(np.eye(size) - 0.85 * transitions.T, [0.15 / size] * size),
        )
    )


def test_influence_rank_matches_reference_pagerank(spark, data_dir):
    posters = posters_by_link(data_dir)
    weights = Counter((other, first) for first, *others in posters for other in others)
    followers = Counter(first for _, first in weights)
    rows = records(links.author_influence_rank(spark, data_dir))
    expected = reference_pagerank(
        sorted({node for nodes in posters for node in nodes}), weights
    )
    assert len(rows) == len(expected)
    scores = {(row["source"], row["username"]): row["rank_score"] for row in rows}
    assert scores == pytest.approx(expected, rel=1e-3)
    assert not rows or sum(scores.values()) == pytest.approx(1, abs=1e-9)
    assert all(
        row["followers"] == followers[row["source"], row["username"]] for row in rows
    )


def test_page_rank_converges_with_cyclic_rank_sink(spark):
    weights = Counter({(0, 1): 1, (1, 0): 1, **{(src, 0): 1 for src in range(2, 40)}})
    edges = make_df(
        spark, EDGE_SCHEMA, [(*edge, weight) for edge, weight in weights.items()]
    )
    ranks_df = page_rank(spark.range(42).toDF("node"), edges)
    expected = reference_pagerank(list(range(42)), weights)
    assert dict(ranks_df.collect()) == pytest.approx(expected, rel=1e-3)


def test_link_sharing_groups_match_connected_components(spark, data_dir):
    groups: dict[tuple, set] = {}
    for posters in posters_by_link(data_dir):
        component = set(posters).union(*(groups.get(node, ()) for node in posters))
        groups |= dict.fromkeys(component, component)
    columns = ("username", "source", "group_source", "group_username", "group_size")
    expected = [
        dict(zip(columns, (*node[::-1], *min(g), len(g)))) for node, g in groups.items()
    ]
    assert_same_rows(records(links.link_sharing_groups(spark, data_dir)), expected)


def test_connected_components_handles_long_chains_and_stars(spark):
    chain = random.Random(6).sample(range(1500), 1500)
    star = [(2000, leaf) for leaf in range(2001, 2500)]
    edges = make_df(
        spark, EDGE_SCHEMA, [*zip(chain, chain[1:]), *star, (3000, 3001), (3001, 3000)]
    )
    members = defaultdict(list)
    for node, component in connected_components(edges).collect():
        members[component].append(node)
    expected = [list(range(1500)), list(range(2000, 2500)), [3000, 3001]]
    assert sorted(map(sorted, members.values())) == expected


def test_topic_expansion_matches_ten_personalized_pagerank_iterations(spark, data_dir):
    neighbours = defaultdict(Counter)
    for row in read_table_rows(data_dir, "stored_posts"):
        for tag, other in permutations(set(row["tags"] or []) - {None}, 2):
            neighbours[tag][other] += 1
    expected = []
    for topic, words in DEFAULT_TOPICS.items():
        seeds = [word for word in words if word in neighbours]
        scores = {seed: 1 / len(seeds) for seed in seeds}
        for _ in range(10):
            next_scores = Counter({seed: 0.15 / len(seeds) for seed in seeds})
            for tag, score in scores.items():
                score_per_weight = 0.85 * score / neighbours[tag].total()
                next_scores.update(
                    {
                        other: n * score_per_weight
                        for other, n in neighbours[tag].items()
                    }
                )
            scores = next_scores
        expected += [
            {"topic": topic, "tag": tag, "is_seed": tag in seeds, "score": score}
            for tag, score in scores.items()
        ]
    assert_same_rows(records(tags.expand_topic_keywords(spark, data_dir)), expected)


def test_each_tag_has_one_community_named_after_most_frequent_member(spark, data_dir):
    posts = read_table_rows(data_dir, "stored_posts")
    counts = Counter(tag for row in posts for tag in set(row["tags"] or []) - {None})
    rows = records(tags.tag_communities(spark, data_dir))
    assert sorted((row["tag"], row["posts"]) for row in rows) == sorted(counts.items())
    members = defaultdict(list)
    for row in rows:
        members[row["community"]].append(row["tag"])
    assert all(row["community_size"] == len(members[row["community"]]) for row in rows)
    assert all(
        name == min(member_tags, key=lambda t: (-counts[t], t))
        for name, member_tags in members.items()
    )


def test_hub_tag_does_not_merge_communities(spark):
    topics = [[f"{prefix}{i}" for i in range(4)] for prefix in "abcdefgh"]
    tag_lists = [
        [*triple, "everywhere"] for topic in topics for triple in combinations(topic, 3)
    ] * 2
    posts = make_df(
        spark, POST, [post(str(n), tags=words) for n, words in enumerate(tag_lists)]
    )
    actual = {row.tag: row.community for row in tag_communities(posts).collect()}
    assert actual == {
        tag: topic[0] for topic in [*topics, ["everywhere"]] for tag in topic
    }


def test_communities_recover_default_topics(spark, large_sample_dir):
    rows = tags.tag_communities(spark, large_sample_dir).collect()
    community = {row.tag: row.community for row in rows}
    topic_communities = [
        {community[w] for w in words if w in community}
        for words in DEFAULT_TOPICS.values()
    ]
    assert [len(names) for names in topic_communities] == [1, 1, 1, 1]
    assert len(set.union(*topic_communities)) == 4


@pytest.mark.parametrize(
    "pairs",
    [[(n, n + 1) for n in range(12)], [(a, b) for a in range(3) for b in range(3, 6)]],
    ids=["a long chain", "two sides that would swap labels"],
)
def test_label_propagation_converges(spark, pairs):
    edges = [(a, b, 1) for pair in pairs for a, b in permutations(pair)]
    edges_df = make_df(spark, "src long, dst long, weight long", edges)
    labels = dict(propagate_labels(edges_df).collect())
    assert len(labels) == len({node for pair in pairs for node in pair})
    for node, label in labels.items():
        votes = Counter([label, *(labels[src] for src, dst, _ in edges if dst == node)])
        assert label == min(votes, key=lambda candidate: (-votes[candidate], candidate))
