"""Tests for language model counts, probability normalization and training."""

import math
import random
from bisect import bisect
from collections import Counter

import numpy as np
import pytest

from crowdlens.llm.batches import splitmix64
from crowdlens.llm.lm_scoring import fit_language_model, score_texts
from crowdlens.llm.maxent import (
    CLASSES,
    FAN_OUT,
    FEATURES,
    HASH_FACTORS,
    LEVEL_FEATURES,
    NODE_FACTOR,
    WEIGHT_UNIT,
    Softmaxes,
    sample_outcomes,
    history_features,
)
from crowdlens.llm.queries import language_model_scores
from tests.llm.odd_corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    make_documents,
    make_documents_with_ids,
    prose,
    with_conflicting_columns,
)
from tests.support import column

SMALL_MODEL_OPTIONS = {"hash_bits": 8}


def tokens(text: str | None) -> list[bytes | None]:
    return [*(text or "").encode().lower().split(), None]


def reference_score(model, counts: Counter, text: str | None) -> float:
    """Compute the log10 probability of a text, one token and one softmax at a time."""

    def encode_token(token: bytes | None) -> dict[str, int]:
        salted = [
            256 * position + byte for position, byte in enumerate(token or b"", 1)
        ]
        prefix = int.from_bytes((token or b"")[:4].ljust(4, b"\0"))
        hashed = sum(splitmix64(np.array(salted, np.int64)).tolist()) % 2**32
        return {"token": hashed, "class": bisect(model.lexicon.class_starts, prefix)}

    def get_path(token: bytes | None) -> list[tuple[int, int]]:
        code = 1024 * encode_token(token)["class"] + encode_token(token)["token"] % 1024
        return [divmod(code >> 5 * (3 - level), FAN_OUT) for level in range(4)]

    edge_counts = Counter()
    smoothed_total = counts.total() + len(counts) + 1
    for token, count in counts.items():
        edge_counts.update(dict.fromkeys(enumerate(get_path(token)), count + 1))
    log_prob = 0
    history = [{"token": CLASSES, "class": CLASSES}] * 3
    for token in tokens(text):
        log_prob += math.log10(
            1 - 1 / smoothed_total if token in counts else 1 / smoothed_total
        )
        tables = iter(model.softmaxes.weights)
        for level, (node, outcome) in enumerate(
            get_path(token) if token in counts else []
        ):
            odds = np.array(
                [edge_counts[level, (node, child)] for child in range(FAN_OUT)], float
            )
            features = FEATURES[: LEVEL_FEATURES[level]]
            for (kind, lags), factor, table in zip(
                features, HASH_FACTORS.tolist(), tables
            ):
                hashed = 0
                for lag in lags:
                    hashed = (hashed + history[-lag][kind]) * factor % 2**32
                row = (hashed >> 16) + (node * NODE_FACTOR >> 16)
                odds *= np.exp(table[row % len(table)] * WEIGHT_UNIT)
            log_prob += math.log10(odds[outcome] / odds.sum())
        history.append(encode_token(token))
    return log_prob


@pytest.mark.parametrize("common_tokens", [3, 100_000])
def test_counts_and_scores_match_reference_for_any_common_token_limit(
    spark, common_tokens
):
    train_texts = [*EDGE_CASE_TEXTS, *map(prose, range(5))]
    model = fit_language_model(
        make_documents(spark, train_texts),
        common_tokens=common_tokens,
        **SMALL_MODEL_OPTIONS,
    )
    counts = Counter(token for text in train_texts for token in tokens(text))
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, prose(9), LONG_TEXT]),
        (3, "x"),
        (None, "unseen words"),
    ]
    scored = score_texts(
        with_conflicting_columns(make_documents_with_ids(spark, rows)), model
    ).collect()
    assert Counter(row.doc_id for row in scored) == Counter(
        doc_id for doc_id, _ in rows
    )
    for row in scored:
        doc_tokens = tokens(dict(rows)[row.doc_id])
        smoothed_total = counts.total() + len(counts) + 1
        assert row[1:4] == (
            len(doc_tokens),
            sum(token in counts for token in doc_tokens),
            counts.total(),
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((counts[t] + 1) / smoothed_total) for t in doc_tokens)
        )
        assert -math.inf < row.score < 0
        if len(doc_tokens) < 1_000:
            assert row.score == pytest.approx(
                reference_score(model, counts, dict(rows)[row.doc_id])
            )


def test_text_probabilities_sum_to_one(spark):
    model = fit_language_model(
        make_documents(spark, ["", "a", "a b", "b"] * 200), **SMALL_MODEL_OPTIONS
    )
    texts = frontier = [""]
    for _ in range(6):
        frontier = [
            f"{text} {word}" for text in frontier for word in ("a", "b", "unknown")
        ]
        texts = texts + frontier
    total = sum(
        10**score
        for score in column(score_texts(make_documents(spark, texts), model), "score")
    )
    assert 0.99 < total < 1 + 1e-6


def test_outcomes_are_sampled_in_proportion_to_odds():
    odds = np.arange(FAN_OUT, dtype=np.float32) % 5
    odds[8:16] = 0
    samples = sample_outcomes(
        np.tile(odds, (200_000, 1)), np.random.default_rng(0).random(200_000)
    )
    frequencies = np.bincount(samples, minlength=FAN_OUT) / len(samples)
    assert frequencies == pytest.approx(odds / odds.sum(), abs=0.002)
    assert not frequencies[odds == 0].any()


def test_observed_minus_expected_counts_equal_log_likelihood_gradient():
    rng = np.random.default_rng(0)
    model = Softmaxes.unigram(rng.dirichlet(np.ones(CLASSES**2)), hash_bits=2)
    codes = rng.choice(rng.integers(0, CLASSES**2, 5), 100_000)
    features = history_features(
        codes.astype(np.uint32), codes, np.array([0, len(codes)])
    )
    counts = np.zeros((2, model.weights.size), np.int32)
    model.count(features, codes, np.arange(len(codes)), counts)
    gradient = (counts[0] - counts[1]).reshape(model.weights.shape)
    perturbation = np.sign(gradient).astype(np.int16)
    gain = Softmaxes(model.code_shares, perturbation).log10_gains(
        features, codes
    ).sum() * math.log(10)
    assert gain == pytest.approx(
        (gradient * perturbation).sum() * WEIGHT_UNIT, rel=0.02
    )


def test_model_is_independent_of_task_count(spark):
    docs = make_documents(
        spark, [prose(seed, lang=["en", "de"][seed % 2]) for seed in range(400)]
    )
    weights_1, weights_8, weights_32 = (
        fit_language_model(
            docs.repartition(tasks), tasks=tasks, steps=2, **SMALL_MODEL_OPTIONS
        ).softmaxes.weights
        for tasks in (1, 8, 32)
    )
    assert (
        weights_1.any()
        and np.array_equal(weights_1, weights_8)
        and np.array_equal(weights_1, weights_32)
    )


def test_distributed_training_learns_skip_gram_feature(spark):
    rng = random.Random(1)
    fillers = (f"x{rng.randrange(9)} y{rng.randrange(9)}" for _ in range(60_000))
    lines = [f"open{n % 4} {filler} close{n % 4}" for n, filler in enumerate(fillers)]
    model = fit_language_model(make_documents(spark, lines).repartition(3), tasks=3)
    scored_df = score_texts(
        make_documents(spark, ["open1 x2 y3 close1", "open1 x2 y3 close2"]), model
    )
    correct, incorrect = scored_df.orderBy("doc_id").collect()
    assert correct.base_score == pytest.approx(incorrect.base_score)
    assert correct.score == pytest.approx(-math.log10(4 * 9 * 9), abs=0.3)
    assert incorrect.score < correct.score - 1.5


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, sample_dir):
    rows = language_model_scores(spark, sample_dir).filter("held_out").collect()
    gain = sum(row.score - row.base_score for row in rows) / sum(
        row.n_tokens for row in rows
    )
    assert gain > 0.2


def test_all_tokens_are_unknown_with_empty_training_set(spark):
    model = fit_language_model(make_documents(spark, []), **SMALL_MODEL_OPTIONS)
    [row] = score_texts(make_documents(spark, ["a b"]), model).collect()
    assert row[1:] == pytest.approx((3, 0, 0, 0, 0), abs=1e-6)


def test_rare_context_token_disambiguates_rare_tokens_in_same_class(spark):
    lines = [f"signal{n % 8} answer{n % 2}" for n in range(40_000)]
    model = fit_language_model(
        make_documents(spark, lines), common_tokens=1, **SMALL_MODEL_OPTIONS
    )
    assert model.lexicon.tokens.to_pylist() == [b""]
    scored_df = score_texts(
        make_documents(spark, ["signal0 answer0", "signal1 answer0"]), model
    )
    correct, incorrect = scored_df.orderBy("doc_id").collect()
    assert correct.base_score == pytest.approx(incorrect.base_score)
    assert incorrect.score < correct.score - 1
