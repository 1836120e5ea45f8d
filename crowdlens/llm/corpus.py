"""Schemas and a reader for the tables in a corpus directory."""

from pyspark.sql import DataFrame, SparkSession

from crowdlens.sources.dataset import Dataset, repartition_if_small

TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>",
}


def read_table(
    spark: SparkSession, corpus_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read `<corpus_dir>/<name>.parquet`. If `spread`, repartition a small table across cores."""
    path = Dataset(spark, corpus_dir).path(name)
    df = spark.read.schema(TABLES[name]).parquet(path)
    return repartition_if_small(df, path) if spread else df
