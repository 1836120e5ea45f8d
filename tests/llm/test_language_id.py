"""Test language identification: forward-backward sums, edge cases and held-out accuracy."""

import numpy as np
import pyarrow as pa
import pytest

from crowdlens.llm.language_id import (
    fit_language_identifier,
    log_likelihoods,
    with_language,
)
from crowdlens.llm.lattice import Lattice
from crowdlens.llm.queries import document_languages
from tests.llm.odd_corpus import (
    LONG_TEXT,
    make_documents,
    prose,
    with_conflicting_columns,
)
from tests.llm.segmentations import all_segmentations
from tests.support import column, make_df, read_table_rows

LABELLED_SCHEMA = "lang string, text string"


@pytest.fixture(scope="module")
def model(spark, vocabulary):
    rows = [
        (lang, prose(seed, lang=lang)) for lang in ("en", "de") for seed in range(10)
    ]
    edge_case_rows = [rows[0], (None, "Это русский текст"), ("fr", None), ("es", "")]
    labelled_df = with_conflicting_columns(
        make_df(spark, LABELLED_SCHEMA, rows + edge_case_rows).coalesce(2)
    )
    return fit_language_identifier(labelled_df, vocabulary)


def test_likelihood_sums_over_all_segmentations(vocabulary):
    weights = np.random.default_rng(1).normal(-6, 2, (len(vocabulary), 11))
    texts = ["there is", "schön 🦖", "a  b", "中文"]
    expected = [
        np.logaddexp.reduce(
            [weights[p].sum(axis=0) for p in all_segmentations(vocabulary, t)]
        )
        for t in texts
    ]
    actual = log_likelihoods(vocabulary, weights, pa.array(texts))
    assert actual == pytest.approx(np.array(expected))


def test_expected_counts_weight_segmentations_by_posterior(vocabulary):
    weights = np.random.default_rng(2).normal(-3, 1, len(vocabulary))
    expected = np.zeros(len(vocabulary))
    for word, count in (("there", 3), ("ün🦖d", 2)):
        paths = all_segmentations(vocabulary, word)
        likelihoods = np.exp([weights[path].sum() for path in paths])
        for path, posterior in zip(paths, likelihoods / likelihoods.sum()):
            np.add.at(expected, path, count * posterior)
    lattice = Lattice(vocabulary, pa.array([" there", " ün🦖d"]))
    assert np.allclose(lattice.expected_counts(weights, np.array([3, 2])), expected)


def test_training_ignores_rows_without_label_or_text(model):
    assert model.languages == ["de", "en"]
    assert np.exp(model.log_weights.astype(float)).sum(axis=0) == pytest.approx(
        [1, 1], abs=1e-4
    )


def test_raises_when_labels_exceed_max_languages(spark, vocabulary):
    labelled_df = make_df(spark, LABELLED_SCHEMA, [(str(i), "text") for i in range(4)])
    with pytest.raises(ValueError, match="more than 3 languages"):
        fit_language_identifier(labelled_df, vocabulary, max_languages=3)


def test_handles_edge_case_texts(spark, model):
    expected = {
        None: "und",
        "": "und",
        "12 !! 🚀": "und",
        prose(50).upper(): "en",
        f"{prose(51, 50)}\n{prose(52, 5_000, 'de')}": "de",
    }
    texts = [*expected, "Это совсем другой язык", LONG_TEXT]
    docs_df = with_conflicting_columns(make_documents(spark, texts))
    *rows, unseen_lang_row, long_text_row = with_language(docs_df, model).collect()
    assert [row.lang_pred for row in rows] == list(expected.values())
    assert [row.score for row in rows] == pytest.approx([0, 0, 0, 1, 1])
    assert unseen_lang_row.lang_pred in model.languages and unseen_lang_row.score < 0.01
    assert 0 <= long_text_row.score <= 1


def test_ties_resolve_to_first_language_alphabetically(spark, vocabulary):
    labelled_df = make_df(spark, LABELLED_SCHEMA, [("b", prose(1)), ("a", prose(1))])
    model = fit_language_identifier(labelled_df, vocabulary, iterations=1)
    [row] = with_language(make_documents(spark, [prose(1)]), model).collect()
    assert (row.lang_pred, row.score) == ("a", pytest.approx(0.5))


def test_empty_training_set_predicts_undetermined(spark, vocabulary):
    model = fit_language_identifier(make_df(spark, LABELLED_SCHEMA, []), vocabulary)
    assert column(
        with_language(make_documents(spark, ["word"]), model), "lang_pred"
    ) == ["und"]


def test_accuracy_on_held_out_documents(spark, sample_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows(sample_dir, "documents")
    }
    rows = document_languages(spark, sample_dir).collect()
    assert len(rows) == len(labels)
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        >= 0.98
    )
