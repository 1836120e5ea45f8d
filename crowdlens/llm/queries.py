"""Queries that run each corpus operator on the full tables of an input folder.

Models are trained on all but one fold of the documents. The `held_out` column flags that fold in
the results, so that they show how well each model performs on unseen text.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
)

from crowdlens.llm.batches import to_utf8_bytes
from crowdlens.llm.corpus import read_table
from crowdlens.llm.decontamination import measure_contamination
from crowdlens.llm.graph_search import find_nearest_neighbours
from crowdlens.llm.html_extraction import fit_block_classifier, extract_main_text
from crowdlens.llm.language_id import fit_language_identifier, with_language
from crowdlens.llm.lattice import load_vocabulary
from crowdlens.llm.lm_scoring import fit_language_model, score_texts
from crowdlens.llm.neighbour_graph import build_neighbour_graph
from crowdlens.llm.piece_encoding import with_pieces
from crowdlens.llm.quality import fit_quality_model, quality_score
from crowdlens.llm.rows import low_footprint_execution, with_struct_fields
from crowdlens.llm.sharding import build_uniform_layout, assign_shard, with_shards
from crowdlens.llm.simhash import near_duplicate_classes
from crowdlens.llm.token_alignment import (
    summarise_alignment,
    count_links,
    align_with_link_counts,
)
from crowdlens.llm.token_counts import count_tokens, length_histogram
from crowdlens.llm.tokenizer_pair import encode_both, load_tokenizer_pair
from crowdlens.session import materialize_as_table


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents", spread=True)


def _in_fold(fold: int, num_folds: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def token_length_histogram(
    spark: SparkSession, folder: str, ranks_path: str | None = None
) -> DataFrame:
    """Count documents by token length, with the quantile and truncated total at each length."""
    return length_histogram(
        _read_documents(spark, folder), count_tokens("text", ranks_path)
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of being high quality, and its predicted label."""
    held_out = _in_fold(1, 3)
    labels = read_table(spark, folder, "labels").filter(~held_out)
    model = fit_quality_model(read_table(spark, folder, "documents"), labels)
    scored = _read_documents(spark, folder).select(
        "doc_id", held_out.alias("held_out"), quality_score(model).alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def sampled_pieces(
    spark: SparkSession, folder: str, model_path: str | None = None
) -> DataFrame:
    """Sample a segmentation of each document and check that it decodes to the original text."""
    encoded = with_pieces(_read_documents(spark, folder), load_vocabulary(model_path))
    return encoded.select("doc_id", "piece_ids", "n_pieces", "lossless")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under the maximum-entropy and unigram models."""
    docs = _read_documents(spark, folder).withColumn("held_out", _in_fold(2, 7))
    model = fit_language_model(docs.filter(~col("held_out")))
    return score_texts(docs, model, ["doc_id", "held_out"])


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the minimum id among its near duplicates."""
    clusters = near_duplicate_classes(_read_documents(spark, folder))
    return clusters.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def shard_assignments(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's placement among 16 shards, and its shard once a 17th adds a region.

    The sharding strategy (`law`) is 'key': assignment depends only on the id and the layout, so
    identical texts may go to different shards. `size` is the text's length in bytes plus one for a
    separator, and `text_crc32` is the checksum of the text's bytes.
    """
    doc_metadata = read_table(spark, folder, "documents").select(
        "doc_id",
        (length(to_utf8_bytes("text")).cast("long") + 1).alias("size"),
        crc32(to_utf8_bytes("text")).alias("text_crc32"),
        lit("key").alias("law"),
    )
    sharded = with_shards(doc_metadata, build_uniform_layout(16))
    return sharded.withColumn(
        "grown_shard", assign_shard("doc_id", build_uniform_layout(17))
    )


def document_languages(
    spark: SparkSession, folder: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's predicted language and its probability."""
    docs = _read_documents(spark, folder).withColumn("held_out", _in_fold(2, 4))
    model = fit_language_identifier(
        docs.filter(~col("held_out")), load_vocabulary(model_path)
    )
    return with_language(docs, model).select("doc_id", "held_out", "lang_pred", "score")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page, with its length in code points."""
    pages = read_table(spark, folder, "pages", spread=True)
    texts = pages.select(
        "page_id", "url", extract_main_text(fit_block_classifier()).alias("text")
    )
    return texts.withColumn("n_chars", length("text").cast("long"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words in benchmark passages, with a digest of the matched item ids."""
    contamination = measure_contamination(
        _read_documents(spark, folder), read_table(spark, folder, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 20 neighbours by inner product of each embedding whose id is divisible by 20."""
    embeddings = read_table(spark, folder, "embeddings")
    queries = embeddings.filter(col("vec_id") % 20 == 0)
    return find_nearest_neighbours(build_neighbour_graph(embeddings), queries, k=20)


def token_alignments(
    spark: SparkSession,
    folder: str,
    a_path: str | None = None,
    b_path: str | None = None,
) -> DataFrame:
    """Summarise each document's token alignment between two tokenizers, with link frequencies."""
    pair = load_tokenizer_pair(a_path, b_path)
    tokens = _read_documents(spark, folder).select(
        "doc_id", encode_both(pair).alias("tokens")
    )
    with low_footprint_execution(spark):
        encoded = materialize_as_table(tokens)
        summary = summarise_alignment(
            pair, align_with_link_counts(pair, count_links(encoded, pair))
        )
        return materialize_as_table(with_struct_fields(encoded, summary).drop("tokens"))


# DuckDB equivalent of `benchmark_overlap`, which compares all windows by brute force.
BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL SELECT false, doc_id, text FROM documents
), worded AS MATERIALIZED (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), placed AS (
    SELECT is_item, id, len(words) AS size, unnest(words) AS word,
           generate_subscripts(words, 1) AS place
    FROM worded
), runs AS MATERIALIZED (
    SELECT is_item, id, size, place, list(word) OVER (
        PARTITION BY is_item, id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
    FROM placed
), windows AS MATERIALIZED (
    SELECT id AS item_id, run FROM runs WHERE is_item AND len(run) = least(size, 10)
), hits AS (
    SELECT runs.id, item_id, unnest(range(place, place + width)) AS place
    FROM runs
    JOIN (SELECT DISTINCT len(run) AS width FROM windows) ON len(runs.run) >= width
    JOIN windows ON runs.run[:width] = windows.run
    WHERE NOT is_item
), totals AS (
    SELECT id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS items
    FROM hits GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       n_hit IS NOT NULL AS contaminated
FROM worded LEFT JOIN totals USING (id)
WHERE NOT is_item
"""
