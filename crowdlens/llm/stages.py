"""Run pipeline stages over a corpus, with checkpoints so that a restarted job can resume."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from crowdlens.llm.corpus import read_table
from crowdlens.session import new_shared_location, temporary_tables
from crowdlens.sinks.commits import CommitFolder

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


class StageResult(NamedTuple):
    """A stage's input and output row counts and the path of its Parquet output."""

    name: str
    rows_in: int
    rows_out: int
    path: str


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    corpus_dir: str,
    output_dir: str,
) -> list[StageResult]:
    """Run the stages in order on the documents in `corpus_dir`, checkpointing each result.

    Each result is committed atomically to `output_dir`, then the stage's intermediate tables are
    dropped. Stages that are already committed are skipped, so use a new directory if the corpus or
    settings change. Raises ValueError if the directory was written by different stages.
    """
    names = [name for name, _ in stages]
    if not all(map(str.isidentifier, names)):
        raise ValueError(f"stage names must be identifiers: {names}")
    commit_folder = CommitFolder(spark, output_dir)
    commits = commit_folder.commits()
    if (committed_names := [commit.kind for commit in commits]) != names[
        : len(commits)
    ]:
        raise ValueError(
            f"{output_dir} holds the results of other stages: {committed_names}"
        )

    docs = read_table(spark, corpus_dir, "documents", spread=True)
    results = []
    for index, (name, stage) in enumerate(stages):
        if index == len(commits):
            with temporary_tables():
                commits.append(
                    commit_folder.commit(
                        name, stage(spark, docs, corpus_dir).write.parquet
                    )
                )
        rows_in = results[-1].rows_out if results else docs.count()
        docs = spark.read.parquet(commits[index].path)
        results.append(StageResult(name, rows_in, docs.count(), commits[index].path))
    return results


def apply_stages(
    spark: SparkSession, stages: Sequence[tuple[str, Stage]], corpus_dir: str
) -> DataFrame:
    """Run the stages and return the final output, the only data left in the shared directory.

    Each stage reads the previous stage's Parquet output. That output and the stage's own
    intermediate tables are deleted as soon as the stage has written its result.
    """
    docs = read_table(spark, corpus_dir, "documents", spread=True)
    previous_output = None
    for _, stage in stages:
        stage_output = new_shared_location(spark, "stage")
        with temporary_tables():
            stage(spark, docs, corpus_dir).write.parquet(stage_output.path)
        if previous_output:
            previous_output.remove()
        docs = spark.read.parquet(stage_output.path)
        previous_output = stage_output
    return docs
