"""Language identification with unigram models over a shared, fixed subword vocabulary.

Each language has its own piece probabilities, and therefore its own most likely segmentation. The
likelihood of a text in a language is summed over all segmentations using the forward algorithm.
The probabilities are fitted by expectation-maximisation over the distinct words of the corpus.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from crowdlens.functions.columns import ColumnOrName, or_blank
from crowdlens.llm.batches import (
    apply_text_udf,
    struct_array,
    sum_lists,
    slice_text_batches,
    to_utf8_bytes,
)
from crowdlens.llm.lattice import Vocabulary, pretokenize
from crowdlens.llm.long_words import expected_piece_counts, word_marginals
from crowdlens.llm.rows import with_struct_fields
from crowdlens.session import materialize_as_table, temporary_tables

UNDETERMINED = "und"

_MODELS_PER_PASS = 8
_WHITESPACE_TO_SPACE = bytes.maketrans(b"\t\n\v\f\r", b"     ")


class LanguageIdentifier(NamedTuple):
    """Piece log probabilities with one column per language (128 kB each for 32,000 pieces)."""

    vocabulary: Vocabulary
    languages: list[str]
    log_priors: np.ndarray
    log_weights: np.ndarray


def _tokenize(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts into lowercase words, treating line breaks and tabs as spaces."""
    normalized = (
        data.translate(_WHITESPACE_TO_SPACE)
        for data in texts.cast(pa.binary()).to_pylist()
    )
    lowercased = (data.decode(errors="replace").lower() for data in normalized)
    words, offsets = pretokenize(pa.array(lowercased, pa.string()))
    return words.dictionary_encode(), offsets


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        words, offsets = _tokenize(batch["text"])
        languages = batch["lang"].dictionary_encode()
        language_ids = np.repeat(
            languages.indices.to_numpy().astype(np.int64), np.diff(offsets)
        )
        packed_keys, counts = np.unique(
            language_ids << 32 | words.indices.to_numpy(), return_counts=True
        )
        yield pa.record_batch(
            {
                "lang": languages.dictionary.take(packed_keys >> 32),
                "text": words.dictionary.take(packed_keys & 0xFFFFFFFF),
                "count": counts,
            }
        )


def _expected_counts(
    word_counts_df: DataFrame, model: LanguageIdentifier
) -> np.ndarray:
    """Run the E-step. At most one row per piece and language is collected to the driver."""

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(model.log_weights.shape)
        for batch in slice_text_batches(batches):
            languages = batch["lang"].dictionary_encode()
            for language_id, language in enumerate(languages.dictionary.to_pylist()):
                language_rows = batch.filter(
                    languages.indices.to_numpy() == language_id
                )
                column = model.languages.index(language)
                log_weights = model.log_weights[:, column].astype(float)
                word_counts = language_rows["count"].to_numpy()
                counts[:, column] += expected_piece_counts(
                    model.vocabulary, language_rows["text"], log_weights, word_counts
                )
        flat_indices = np.flatnonzero(counts)
        yield pa.record_batch(
            {"cell": flat_indices, "count": counts.flat[flat_indices]}
        )

    partial_counts_df = word_counts_df.mapInArrow(
        compute_partial_counts, "cell long, count double"
    )
    totals = (
        partial_counts_df.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros(model.log_weights.shape)
    counts.flat[totals["cell"].to_numpy()] = totals["count"].to_numpy()
    return counts


def fit_language_identifier(
    docs: DataFrame,
    vocabulary: Vocabulary,
    lang_col: str = "lang",
    text_col: str = "text",
    iterations: int = 3,
    smoothing: float = 0.01,
    max_languages: int = 500,
) -> LanguageIdentifier:
    """Fit a unigram model per language on the full text of all rows with a non-null `lang_col`.

    Duplicate rows count each time; null and empty texts are ignored. `smoothing` is the fraction of
    each language's probability mass that is spread uniformly over all pieces. The model is sent to
    every task (64 MB for 500 languages), so more than `max_languages` distinct labels are treated
    as dirty data and raise a ValueError.
    """
    labelled_df = docs.select(
        col(lang_col).cast("string").alias("lang"),
        to_utf8_bytes(text_col).alias("text"),
    )
    partial_counts_df = labelled_df.dropna().mapInArrow(
        _count_words, "lang string, text binary, count long"
    )
    with temporary_tables():
        word_counts_df = materialize_as_table(
            partial_counts_df.groupBy("lang", "text").agg(F.sum("count").alias("count"))
        )
        word_totals = dict(
            sorted(
                word_counts_df.groupBy("lang")
                .sum("count")
                .limit(max_languages + 1)
                .collect()
            )
        )
        if len(word_totals) > max_languages:
            raise ValueError(
                f"the column {lang_col} names more than {max_languages} languages"
            )
        uniform_prob = 1 / len(vocabulary)
        model = LanguageIdentifier(
            vocabulary,
            languages=list(word_totals),
            log_priors=np.log(
                [total / sum(word_totals.values()) for total in word_totals.values()]
            ),
            log_weights=np.full(
                (len(vocabulary), len(word_totals)), np.log(uniform_prob), np.float32
            ),
        )
        for _ in range(iterations if word_totals else 0):
            counts = _expected_counts(word_counts_df, model)
            probs = (1 - smoothing) * counts / counts.sum(
                axis=0
            ) + smoothing * uniform_prob
            model = model._replace(log_weights=np.log(probs).astype(np.float32))
    return model


def log_likelihoods(
    vocabulary: Vocabulary, log_weights: np.ndarray, texts: pa.Array
) -> np.ndarray:
    """Return the log-likelihood per text and weight column, marginalised over all segmentations."""
    words, offsets = _tokenize(texts)
    word_ids, columns = words.indices.to_numpy(), []
    for start in range(0, log_weights.shape[1], _MODELS_PER_PASS):
        weights_chunk = log_weights[:, start : start + _MODELS_PER_PASS].copy()
        word_log_probs = word_marginals(vocabulary, words.dictionary, weights_chunk)
        columns += [
            sum_lists(log_probs[word_ids], offsets) for log_probs in word_log_probs.T
        ]
    return np.stack(columns, axis=1)


def predict_language(model: LanguageIdentifier, text: ColumnOrName = "text") -> Column:
    """Return a struct with the most likely language of the full text, `lang_pred`, and its `score`.

    The score is that language's posterior probability. The normalisation includes a uniform
    background model, so text in a script not seen in training scores close to 0. Ties are broken
    alphabetically. Returns 'und' with score 0 if the text is null or has no letters, or if the
    model has no languages.
    """
    labels = np.array([*model.languages, UNDETERMINED], object)
    vocab_size = len(model.vocabulary)
    log_weights = np.column_stack(
        [model.log_weights, np.full(vocab_size, -np.log(vocab_size), np.float32)]
    )
    log_priors = np.append(model.log_priors, model.log_priors.min(initial=0))

    def predict_batch(batch: pa.RecordBatch) -> pa.Array:
        log_joint = (
            log_likelihoods(model.vocabulary, log_weights, batch["text"]) + log_priors
        )
        best_indices = log_joint[:, :-1].argmax(axis=1)
        scores = np.exp(
            log_joint[:, :-1].max(axis=1) - np.logaddexp.reduce(log_joint, axis=1)
        )
        has_letters = batch["lettered"].to_numpy(zero_copy_only=False)
        return struct_array(
            lang_pred=pa.array(
                labels[np.where(has_letters, best_indices, -1)], pa.string()
            ),
            score=np.where(has_letters, scores, 0.0),
        )

    if not model.languages:
        return struct(lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score"))
    has_letters = or_blank(text).rlike(r"\p{L}")
    return apply_text_udf(
        predict_batch,
        "struct<lang_pred: string, score: double>",
        text,
        lettered=has_letters,
    )


def with_language(
    docs: DataFrame, model: LanguageIdentifier, text_col: str = "text"
) -> DataFrame:
    """Add the fields of `predict_language` as columns, replacing any with the same names."""
    return with_struct_fields(docs, predict_language(model, text_col))
