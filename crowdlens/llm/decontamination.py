"""Detect and remove training documents that contain benchmark passages."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    greatest,
    lit,
    sort_array,
    struct,
)

from crowdlens.functions.columns import or_blank, null_to_zero
from crowdlens.llm.phrase_index import (
    WINDOW_WORDS,
    build_index,
    find_passages,
    indexed_documents,
)
from crowdlens.llm.rows import document_identity, join_by_lookup_size


def measure_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    key_col: str = "doc_id",
    text_col: str = "text",
    window: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Measure each document's overlap with the benchmark passages matched by `find_passages`.

    Returns one row per row of `docs`, including those with null or duplicate keys. The columns are
    the key, `n_words`, `n_hit` (words covered by any passage), `item_ids` (distinct strings in
    ascending order) and `contaminated`.

    Null text has zero words, a null item id is reported as '', duplicate items count once, and
    other columns are ignored. If the benchmark is empty, no document is contaminated.
    """
    index = build_index(docs, key_col, text_col)
    doc_keys = ["segment", "place"]
    doc_window = Window.partitionBy(*doc_keys).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    hits = (
        find_passages(index, benchmark, window, slop)
        .withColumn(
            "new_words", greatest(col("end") - greatest("start", prev_max_end), lit(0))
        )
        .groupBy(*doc_keys)
        .agg(
            F.sum("new_words").alias("n_hit"),
            collect_set(or_blank(col("item_id").cast("string"))).alias("item_ids"),
        )
    )
    return (
        indexed_documents(index)
        .join(hits, doc_keys, "left")
        .select(
            col("key").alias(key_col),
            "n_words",
            null_to_zero("n_hit").alias("n_hit"),
            coalesce(sort_array("item_ids"), array()).alias("item_ids"),
            col("n_hit").isNotNull().alias("contaminated"),
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    key_col: str = "doc_id",
    text_col: str = "text",
    window: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Drop rows whose text matches any `window`-word n-gram of the benchmark, keeping all columns.

    Each row is checked against its own text, even if its key is null or duplicated. Rows with null
    text are kept.
    """
    index = build_index(docs, document_identity(key_col, text_col), text_col)
    contaminated_keys = (
        find_passages(index, benchmark, window, slop).select("key").distinct()
    )
    keyed_docs = docs.select(
        document_identity(key_col, text_col).alias("key"), struct("*").alias("row")
    )
    return join_by_lookup_size(keyed_docs, contaminated_keys, "key", "anti").select(
        "row.*"
    )
