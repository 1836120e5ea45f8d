"""Tests for the byte-level quality classifier: gradients, chunk coverage and held-out accuracy."""

import numpy as np
import pyarrow as pa
import pytest

from crowdlens.llm.quality import (
    CHUNK_BYTES,
    CHUNK_STRIDE,
    FILTER_WIDTH,
    Chunks,
    QualityModel,
    fit_quality_model,
    quality_score,
    init_model,
)
from crowdlens.llm.queries import quality_scores
from tests.llm.odd_corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    make_documents,
    make_documents_with_ids,
    prose,
    with_conflicting_columns,
)
from tests.support import column, make_df, read_table_rows

LABEL_SCHEMA = "doc_id long, quality int"


def junk(seed: int, words: int = 80) -> str:
    return prose(seed, words).replace(" ", "### ")


@pytest.fixture(scope="module")
def model(spark) -> QualityModel:
    rows = [(n, junk(n) if n % 2 else prose(n)) for n in range(40)]
    docs = with_conflicting_columns(
        make_documents_with_ids(spark, [*rows, rows[0], (None, "x"), (50, None)])
    )
    labels = [
        *((n, 1 - n % 2) for n in range(40)),
        (0, 1),
        (None, 0),
        (50, None),
        (99, 1),
    ]
    return fit_quality_model(docs, make_df(spark, LABEL_SCHEMA, labels), steps=60)


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    model = QualityModel(*(w + rng.normal(0, 0.1, w.shape) for w in init_model(rng)))
    texts = pa.array([rng.bytes(200), rng.bytes(150)])
    labels = np.array([0.0, 1.0])

    def compute_loss(weights: QualityModel) -> float:
        return -np.log(np.abs(1 - labels - weights.probabilities(texts))).mean()

    gradients = model.gradient(Chunks(texts).symbols(slice(None)), labels)
    for name, weights, gradient in zip(model._fields, model, gradients):
        perturbation = rng.normal(0, 1e-7, weights.shape)
        loss_delta = compute_loss(
            model._replace(**{name: weights + perturbation})
        ) - compute_loss(model)
        assert loss_delta == pytest.approx((gradient * perturbation).sum(), rel=1e-3)


@pytest.mark.parametrize(
    "size", [FILTER_WIDTH, CHUNK_BYTES, CHUNK_BYTES + 1, 248, 249, 1000]
)
def test_chunks_cover_every_window(size):
    text = np.random.default_rng(size).bytes(size)
    symbols = Chunks(pa.array([text])).symbols(slice(None))
    chunks = [bytes(row[row < 256].tolist()) for row in symbols]
    windows = (
        text[start : start + FILTER_WIDTH] for start in range(size - FILTER_WIDTH + 1)
    )
    assert all(any(window in chunk for chunk in chunks) for window in windows)


def test_held_out_recall_meets_per_class_thresholds(spark, sample_dir):
    labels = {
        row["doc_id"]: row["quality"] for row in read_table_rows(sample_dir, "labels")
    }
    rows = quality_scores(spark, sample_dir).collect()
    assert len(rows) == len(read_table_rows(sample_dir, "documents"))
    held_out = [
        (labels[r.doc_id], r.predicted)
        for r in rows
        if r.held_out and r.doc_id in labels
    ]
    for label, min_recall in ((0, 0.9), (1, 0.98)):
        assert (
            np.mean(
                [
                    predicted == label
                    for actual, predicted in held_out
                    if actual == label
                ]
            )
            >= min_recall
        )


def reference_probability(model: QualityModel, text: str | None) -> float:
    symbols = list((text or "").encode())
    symbols += [256] * (CHUNK_BYTES - len(symbols))
    last_start = len(symbols) - CHUNK_BYTES
    activations = []
    for start in [*range(0, last_start, CHUNK_STRIDE), last_start]:
        offsets = range(start, start + CHUNK_BYTES - FILTER_WIDTH + 1)
        windows = [
            model.embedding[symbols[i : i + FILTER_WIDTH]].ravel() for i in offsets
        ]
        max_pooled = [
            max(weights @ window for window in windows) for weights in model.filters
        ]
        hidden = (max_pooled + model.filter_bias) @ model.hidden + model.hidden_bias
        activations.append(np.maximum(hidden, 0))
    return 1 / (
        1 + np.exp(-np.mean(activations, axis=0) @ model.output - model.output_bias[0])
    )


def test_scores_match_reference_forward_pass(spark, model):
    texts = [*EDGE_CASE_TEXTS, f"{prose(80, 30)} {junk(81, 25)}"]
    expected = [reference_probability(model, text) for text in texts]
    scores = column(make_documents(spark, texts), quality_score(model))
    assert scores == pytest.approx(expected, abs=1e-5)


def test_training_samples_throughout_long_texts(spark):
    # The texts share a prefix and differ only beyond the length limit for a sampled text.
    texts = [
        f"{prose(0, 12_000)} {(junk if n % 2 else prose)(n, 20_000)}" for n in range(6)
    ]
    labels = make_df(spark, LABEL_SCHEMA, [(n, 1 - n % 2) for n in range(4)])
    model = fit_quality_model(make_documents(spark, texts), labels, steps=100)
    clean_score, junk_score = column(
        make_documents(spark, texts[4:]), quality_score(model)
    )
    assert clean_score > 0.9 and junk_score < 0.1


def test_detects_junk_after_clean_prefix(spark, model):
    texts = [prose(70), junk(71), f"{prose(70, 1000)} {junk(71, 9000)}"]
    clean_score, junk_score, mixed_score = column(
        make_documents(spark, texts), quality_score(model)
    )
    assert clean_score > 0.9 and junk_score < 0.1 and mixed_score < 0.5


def test_batch_and_individual_scores_match_for_edge_case_texts(spark, model):
    texts = [*EDGE_CASE_TEXTS, LONG_TEXT]
    scores = column(make_documents(spark, texts), quality_score(model))
    assert all(0 <= score <= 1 for score in scores) and scores[0] == scores[1]
    assert scores == pytest.approx(
        [model.probabilities(pa.array([t or ""]))[0] for t in texts]
    )


@pytest.mark.parametrize(("labels", "expected"), [([], 0.5), ([(0, 1), (1, 1)], 0.75)])
def test_falls_back_to_smoothed_prior_with_fewer_than_two_classes(
    spark, labels, expected
):
    docs = make_documents(spark, ["a", "b"])
    constant_model = fit_quality_model(docs, make_df(spark, LABEL_SCHEMA, labels))
    assert column(docs, quality_score(constant_model)) == pytest.approx([expected] * 2)
