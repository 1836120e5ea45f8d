"""From raw documents to training sequences: language, quality, duplicates, benchmarks, pieces.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the corpus directory containing the
`documents`, `labels` and `benchmark` tables used as training and reference data. Every stage except
the last is a filter: it returns a subset of the rows in `docs` and preserves all columns,
regardless of their names. Every stage returns an empty DataFrame for empty input.
"""

import argparse
from collections.abc import Collection
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession

from crowdlens.functions.columns import bind
from crowdlens.llm.corpus import read_table
from crowdlens.llm.decontamination import drop_contaminated
from crowdlens.llm.language_id import fit_language_identifier, predict_language
from crowdlens.llm.lattice import load_vocabulary
from crowdlens.llm.piece_encoding import with_pieces
from crowdlens.llm.quality import fit_quality_model, quality_score
from crowdlens.llm.simhash import drop_near_duplicates
from crowdlens.llm.stages import apply_stages, run_stages
from crowdlens.session import build_session

MIN_LANGUAGE_SCORE = 0.5
MIN_QUALITY_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Keep documents predicted to be in one of `languages` with at least `MIN_LANGUAGE_SCORE`.

    `languages` defaults to all languages labelled in the corpus. Texts that are null or contain no
    letters are dropped. A row's own `lang` value is not used in its prediction.
    """
    labelled_docs = read_table(spark, sf_dir, "documents", spread=True)
    model = fit_language_identifier(labelled_docs, load_vocabulary())
    allowed = list(model.languages if languages is None else languages)

    def is_allowed_language(prediction: Column) -> Column:
        return prediction["lang_pred"].isin(allowed) & (
            prediction["score"] >= MIN_LANGUAGE_SCORE
        )

    return docs.filter(bind(predict_language(model), is_allowed_language))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the quality classifier, or all documents if there are no labels.

    Null text is scored as an empty string. Duplicate rows are either all kept or all dropped.
    """
    labels = read_table(spark, sf_dir, "labels")
    model = fit_quality_model(read_table(spark, sf_dir, "documents"), labels)
    return docs.filter(quality_score(model) >= MIN_QUALITY_SCORE)


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the one with the lowest id in each near-duplicate cluster.

    Null and blank texts form one cluster, null ids sort last, and identical rows collapse to one.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a word 10-gram from a benchmark item, or an entire shorter item.

    Each row is checked on its own text, regardless of its id. Null and empty texts are kept.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document into sampled piece ids. Null or empty text yields no pieces.

    Duplicate rows get identical pieces. All input columns except `doc_id` are dropped.
    """
    encoded = with_pieces(docs, load_vocabulary())
    return encoded.select("doc_id", "piece_ids", "n_pieces", "lossless")


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", keep_one_per_class),
    ("benchmark_decontamination", keep_uncontaminated),
    ("sentencepiece_encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus documents. Each reads the previous stage's Parquet output."""
    return apply_stages(spark, STAGES, sf_dir)


def main() -> None:
    """Run the pipeline as a resumable job and print each stage's input and output row counts."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument(
        "output", help="folder for the stages' results; name it again to resume"
    )
    parser.add_argument(
        "--languages", nargs="+", help="languages to keep; by default, all known"
    )
    args = parser.parse_args()
    overrides = {"language_id": partial(keep_known_languages, languages=args.languages)}
    stages = list((dict(STAGES) | overrides).items())
    spark = build_session("corpus pipeline")
    for name, rows_in, rows_out, path in run_stages(
        spark, stages, args.corpus, args.output
    ):
        print(f"{name}: kept {rows_out} of {rows_in} in {path}")


if __name__ == "__main__":
    main()
