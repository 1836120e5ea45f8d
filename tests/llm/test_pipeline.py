"""End-to-end pipeline tests on a corpus with documents for each filter stage to reject."""

import pytest

import corpus_pipeline
from crowdlens.files import Location
from crowdlens.llm.corpus import read_table
from crowdlens.llm.piece_encoding import decode_text
from crowdlens.session import materialize_as_table, get_shared_folder
from tests.llm.odd_corpus import prose, with_conflicting_columns, write_corpus
from tests.support import column

BENCHMARK_ITEM = prose(500, 30)
CLEAN_DOCS = {n: prose(n, lang=["en", "de"][n % 2]) for n in range(40)} | {
    40: prose(40, 20_000)
}
REJECTED_DOCS_BY_STAGE = {
    "language_id": {100: None, 101: "", 102: "12 34 !!", 103: "Это совсем другой язык"},
    "quality_classifier": {n: prose(n).replace(" ", "### ") for n in range(200, 212)},
    "simhash_near_dedup": {
        300: CLEAN_DOCS[3],
        301: f"{CLEAN_DOCS[40]} the",
        None: CLEAN_DOCS[5],
    },
    "benchmark_decontamination": {400: f"{prose(400)} {BENCHMARK_ITEM} {prose(401)}"},
    "sentencepiece_encoding": {},
}


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory) -> str:
    low_quality_docs = REJECTED_DOCS_BY_STAGE["quality_classifier"]
    languages = {n: ["en", "de"][n % 2] for n in CLEAN_DOCS} | dict.fromkeys(
        low_quality_docs, "en"
    )
    rejected_rows = [
        row
        for stage_docs in REJECTED_DOCS_BY_STAGE.values()
        for row in stage_docs.items()
    ]
    rows = [*CLEAN_DOCS.items(), (0, CLEAN_DOCS[0]), *rejected_rows]
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        documents=[
            {"doc_id": n, "text": text, "lang": languages.get(n)} for n, text in rows
        ],
        labels=[
            {"doc_id": n, "quality": int(n < 200)}
            for n in [*range(30), *range(200, 208)]
        ],
        benchmark=[{"item_id": 1, "text": BENCHMARK_ITEM}],
    )


def test_each_stage_drops_expected_documents_and_preserves_schema(spark, corpus_dir):
    docs = with_conflicting_columns(read_table(spark, corpus_dir, "documents"))
    input_dtypes = docs.dtypes
    assert [name for name, _ in corpus_pipeline.STAGES] == list(REJECTED_DOCS_BY_STAGE)
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        output_df = materialize_as_table(stage(spark, docs, corpus_dir))
        assert set(column(docs, "doc_id")) - set(column(output_df, "doc_id")) == set(
            REJECTED_DOCS_BY_STAGE[name]
        )
        docs = output_df


def test_output_decodes_to_clean_documents(spark, corpus_dir, vocabulary):
    shared_dir = Location(spark, get_shared_folder(spark))
    names_before = set(shared_dir.names())
    result = corpus_pipeline.run(spark, corpus_dir)
    assert len(set(shared_dir.names()) - names_before) == 1
    decoded = result.select("doc_id", decode_text(vocabulary)).collect()
    assert sorted(map(tuple, decoded)) == sorted(CLEAN_DOCS.items())


def test_keeps_only_requested_languages(spark, corpus_dir):
    docs = read_table(spark, corpus_dir, "documents").filter("doc_id < 200")
    filtered_df = corpus_pipeline.keep_known_languages(spark, docs, corpus_dir, ["de"])
    assert sorted(column(filtered_df, "doc_id")) == list(range(1, 40, 2))


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []
