"""Tests for the stage runner: persisted outputs, cleanup and resuming a failed run."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col

from crowdlens.llm.stages import run_stages
from crowdlens.session import materialize_as_table, get_shared_folder
from tests.llm.odd_corpus import write_corpus
from tests.support import column


@pytest.fixture(scope="module")
def corpus_dir(tmp_path_factory) -> str:
    rows = [{"doc_id": n, "text": f"text {n}"} for n in range(10)]
    return write_corpus(tmp_path_factory.mktemp("corpus"), documents=rows)


def keep_even(spark, docs, corpus):
    return materialize_as_table(docs).filter("doc_id % 2 = 0")


def keep_small(spark, docs, corpus):
    return docs.filter("doc_id < 5")


def fail_midway(spark, docs, corpus):
    return docs.filter(assert_true(col("doc_id") != 8).isNull())


def test_restart_skips_completed_stages(spark, corpus_dir, tmp_path):
    with pytest.raises(PySparkException):
        run_stages(
            spark, [("even", keep_even), ("small", fail_midway)], corpus_dir, tmp_path
        )
    stages = [("even", fail_midway), ("small", keep_small)]
    results = run_stages(spark, stages, corpus_dir, tmp_path)
    assert [result[:3] for result in results] == [("even", 10, 5), ("small", 5, 3)]
    assert sorted(column(spark.read.parquet(results[-1].path), "doc_id")) == [0, 2, 4]
    assert run_stages(spark, stages, corpus_dir, tmp_path) == results


def test_intermediate_tables_are_removed(spark, corpus_dir, tmp_path):
    shared_dir = Path(get_shared_folder(spark))
    tables_before = set(shared_dir.glob("table-*"))
    run_stages(spark, [("even", keep_even)], corpus_dir, tmp_path)
    assert set(shared_dir.glob("table-*")) == tables_before


@pytest.mark.parametrize("name", ["small", "not-a-name"])
def test_rejects_mismatched_output_dir_and_invalid_stage_name(
    spark, corpus_dir, tmp_path, name
):
    run_stages(spark, [("even", keep_even)], corpus_dir, tmp_path)
    with pytest.raises(
        ValueError, match="other stages" if name == "small" else "identifiers"
    ):
        run_stages(spark, [(name, keep_small)], corpus_dir, tmp_path)


def test_empty_corpus_completes_all_stages(spark, tmp_path):
    stages = [("even", keep_even), ("small", keep_small)]
    results = run_stages(spark, stages, write_corpus(tmp_path), tmp_path / "output")
    assert [result[:3] for result in results] == [("even", 0, 0), ("small", 0, 0)]
