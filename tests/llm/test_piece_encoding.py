"""Tests for segmentation sampling: distribution, reproducibility and round-trip decoding."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from crowdlens.llm.piece_encoding import (
    decode_text,
    sample_pieces,
    decode_pieces,
    with_pieces,
)
from crowdlens.llm.tokenizer_files import read_tokenizer_file
from tests.llm.odd_corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    make_documents,
    make_documents_with_ids,
    prose,
    with_conflicting_columns,
)
from tests.llm.segmentations import all_segmentations
from tests.support import column, make_df


@pytest.mark.parametrize(
    ("text", "alpha"), [("there", 0.0), ("in 🦖it", 0.1), ("an an", 0.05)]
)
def test_segmentations_are_sampled_in_proportion_to_their_weight(
    vocabulary, text, alpha
):
    num_samples = 40_000
    paths = all_segmentations(vocabulary, text)
    weights = np.exp([alpha * vocabulary.log_weights[path].sum() for path in paths])
    seeds = np.random.default_rng(1).integers(-(2**63), 2**63, num_samples)
    sampled = sample_pieces(vocabulary, pa.array([text] * num_samples), seeds, alpha)
    counts = Counter(map(tuple, sampled.to_pylist()))
    frequencies = [counts[tuple(path)] / num_samples for path in paths]
    assert len(paths) > 5 and sum(frequencies) == pytest.approx(1)
    assert frequencies == pytest.approx(weights / weights.sum(), abs=0.008)


def test_large_alpha_selects_highest_weight_segmentation(vocabulary):
    paths = all_segmentations(vocabulary, "thouring")
    [actual] = sample_pieces(
        vocabulary, pa.array(["thouring"]), np.array([7]), 500
    ).to_pylist()
    assert actual == max(paths, key=lambda path: vocabulary.log_weights[path].sum())


@settings(database=None, deadline=None)
@given(
    st.lists(st.text().map(str.encode) | st.text(" ▁a\n").map(str.encode) | st.binary())
)
def test_round_trip_preserves_arbitrary_bytes(vocabulary, texts):
    pieces = sample_pieces(
        vocabulary, pa.array(texts, pa.binary()), np.arange(len(texts)), 0.2
    )
    assert decode_pieces(vocabulary, pieces).to_pylist() == texts


def test_edge_case_decoding_matches_input_and_sentencepiece(spark, vocabulary):
    texts = [*EDGE_CASE_TEXTS, LONG_TEXT, "a" * 5_000, " " * 100]
    encoded_df = with_pieces(
        with_conflicting_columns(make_documents(spark, texts)), vocabulary
    )
    rows = encoded_df.withColumn("decoded", decode_text(vocabulary)).collect()
    processor = SentencePieceProcessor(
        model_proto=read_tokenizer_file(None, "piece_bpe_32k.model")
    )
    assert len(rows) == len(texts)
    for row in rows:
        assert row.decoded == processor.decode(row.piece_ids) == (row.text or "")
        assert (
            row.lossless and row.n_pieces == len(row.piece_ids) and row.score == "other"
        )


def test_sampling_depends_on_key_and_seed_but_not_on_other_rows(spark, vocabulary):
    def collect_piece_ids(rows: list[tuple], seed: int = 0) -> list[list[int]]:
        return column(
            with_pieces(make_documents_with_ids(spark, rows), vocabulary, seed=seed),
            "piece_ids",
        )

    text = prose(1, 200)
    _, first, second, null_key, duplicate = collect_piece_ids(
        [(9, "x y"), *((k, text) for k in (1, 2, None, 1))]
    )
    assert (
        collect_piece_ids([(1, text), (None, text)]) == [first, null_key]
        and duplicate == first
    )
    assert second != first != collect_piece_ids([(1, text)], seed=1)[0]


def test_decoding_tolerates_null_and_invalid_piece_ids(spark, vocabulary):
    lead_byte_id = int(vocabulary.byte_pieces[0xC3])
    rows = [(None,), ([1, None, -5, 10**6, 2],), ([lead_byte_id],)]
    df = make_df(spark, "piece_ids array<int>", rows)
    assert column(df, decode_text(vocabulary)) == ["", "", "�"]
