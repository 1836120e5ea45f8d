"""Tests comparing transfer matrix chains with the plain lattice and brute-force segmentation."""

import base64
import random
import time
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from crowdlens.llm.language_id import log_likelihoods
from crowdlens.llm.lattice import Lattice, Vocabulary
from crowdlens.llm.long_words import expected_piece_counts, word_marginals
from crowdlens.llm.piece_encoding import sample_pieces, decode_pieces
from tests.llm.odd_corpus import prose
from tests.llm.segmentations import all_segmentations

# Synthetic: a run of dashes, prose without spaces, in- and out-of-vocabulary text, invalid UTF-8.
WORDS = [
    b" " + b"-" * 2_500,
    b" short",
    prose(1, 500, "de").replace(" ", "").encode(),
    "".join(random.Random(0).choices("中文🦖é=", k=1_500)).encode(),
    random.Random(1).randbytes(3_000),
]


def test_marginals_and_expected_counts_match_plain_lattice(vocabulary):
    weights = np.random.default_rng(0).normal(-4, 2, (len(vocabulary), 3))
    words = pa.array(WORDS)
    word_counts = np.arange(1, len(WORDS) + 1)
    lattice = Lattice(vocabulary, words)
    assert word_marginals(vocabulary, words, weights) == pytest.approx(
        lattice.log_marginals(weights)
    )
    expected = lattice.expected_counts(weights[:, 0], word_counts)
    assert np.allclose(
        expected_piece_counts(vocabulary, words, weights[:, 0], word_counts), expected
    )


def test_sampling_across_chunk_boundaries_matches_segmentation_weights(monkeypatch):
    monkeypatch.setattr("crowdlens.llm.piece_encoding.LONG_WORD_BYTES", 5)
    monkeypatch.setattr("crowdlens.llm.long_words._LINK_BYTES", 4)
    pieces = [*(bytes([value]) for value in range(256)), b" ", b"-", b"--"]
    small_vocab = Vocabulary(
        pieces, list(range(256)), np.log([*[1] * 256, 1, 0.5, 0.9])
    )
    text, num_samples = "-" * 10, 10_000
    paths = all_segmentations(small_vocab, text)
    weights = np.exp([small_vocab.log_weights[path].sum() for path in paths])
    seeds = np.random.default_rng(1).integers(-(2**62), 2**62, num_samples)
    sampled = sample_pieces(small_vocab, pa.array([text] * num_samples), seeds, 1)
    counts = Counter(map(tuple, sampled.to_pylist()))
    frequencies = [counts[tuple(path)] / num_samples for path in paths]
    assert sum(frequencies) == pytest.approx(1)
    assert frequencies == pytest.approx(weights / weights.sum(), abs=0.008)


def test_long_words_round_trip_and_encode_independently_of_batch(vocabulary):
    texts = [b" ".join(WORDS), *WORDS]
    batch_pieces = sample_pieces(
        vocabulary, pa.array(texts), np.full(len(texts), 7), 0.5
    )
    assert decode_pieces(vocabulary, batch_pieces).to_pylist() == texts
    assert (
        sample_pieces(vocabulary, pa.array(texts[3:4]), np.array([7]), 0.5)[0]
        == batch_pieces[3]
    )


def test_megabyte_of_dashes_is_processed_within_time_limit(vocabulary):
    texts = pa.array([b"-" * 2**20])
    start_time = time.process_time()
    assert (
        decode_pieces(vocabulary, sample_pieces(vocabulary, texts, np.array([1]), 0.5))
        == texts
    )
    assert np.isfinite(
        log_likelihoods(vocabulary, vocabulary.log_weights[:, None], texts)
    ).all()
    assert time.process_time() - start_time < 30


def test_peak_memory_is_bounded_for_text_without_spaces(vocabulary):
    texts = pa.array([base64.b64encode(random.Random(0).randbytes(1_536)) * 4_096])
    tracemalloc.start()
    try:
        sample_pieces(vocabulary, texts, np.array([1]), 0.5)
        log_likelihoods(vocabulary, vocabulary.log_weights[:, None], texts)
        assert tracemalloc.get_traced_memory()[1] < 200 * 2**20
    finally:
        tracemalloc.stop()
