"""Small synthetic corpora for the tests."""

import random
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from crowdlens.llm.corpus import TABLES
from tests.support import make_arrow_table, make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "x",
    "two words",
    "Two  WORDS\n",
    "12 345 !!!",
    "É é İ ß 中文没有空格 🚀 a b ▁ ﻿ \0 <s> <|endoftext|>",
    "  leading and trailing  ",
    "same text in two rows",
    "same text in two rows",
]
LONG_TEXT = " ".join(f"w{i % 9_973}" for i in range(400_000)) + " the very end"

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "id key row copy term count token score shard slot fingerprint n_pieces".split()
)

_SYLLABLES = {
    "en": "the ing er an th sh ou wh".split(),
    "de": "sch ung keit ge ü ß pf ein".split(),
}


def prose(seed: int, words: int = 80, lang: str = "en") -> str:
    rng = random.Random(seed)
    tokens = (
        "".join(rng.choices(_SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(words)
    )
    return " ".join(tokens)


def make_documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return make_documents_with_ids(spark, list(enumerate(texts)))


def make_documents_with_ids(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return make_df(spark, "doc_id long, text string", rows).coalesce(2)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("other") for name in [*CONFLICTING_COLUMN_NAMES, "dotted.name"]}
    )


def write_corpus(output_dir: Path, **tables: list[dict]) -> str:
    """Write all corpus tables as Parquet, leaving unspecified tables empty."""
    for name, schema_ddl in TABLES.items():
        table = make_arrow_table(StructType.fromDDL(schema_ddl), tables.get(name, []))
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)
