"""I-Match fingerprints with randomised lexicons, implemented with built-in Spark functions only.

A signature is the hash of a document's sorted, distinct terms that appear in a lexicon (Chowdhury
et al., 2002). Changing a single term changes the signature, so a fingerprint also includes
signatures for random subsets of the lexicon (Kolcz, Chowdhury and Alspector, 2004). Subset sizes
halve successively: large subsets tolerate small edits to short texts, and small subsets tolerate
large edits to long texts.

Each fingerprint has a second part, computed the same way over a wider IDF band that includes the
common terms. This keeps near-duplicates similar even when their cluster is large enough to make
its own terms common.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_except,
    array_max,
    array_remove,
    array_size,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    element_at,
    explode_outer,
    flatten,
    getbit,
    least,
    lit,
    log,
    lpad,
    posexplode_outer,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from crowdlens.functions.columns import ColumnOrName, bind, or_blank, null_to_zero
from crowdlens.functions.text import tokens
from crowdlens.llm.rows import join_by_lookup_size
from crowdlens.session import materialize_as_table

# IDF range of terms with a document frequency between 1/5,000 and 1/2 of the distinct texts.
IDF_BAND = (math.log(2), math.log(5_000))

_SIGNATURE_DIGITS = 12
_SEPARATOR, _BAND_SEPARATOR = ":", "/"


def _hash_terms(text: ColumnOrName) -> Column:
    """Return the 64-bit hashes of a text's distinct, lowercased alphanumeric tokens."""
    return array_distinct(transform(tokens(text), lambda token: xxhash64(token)))


def build_idf_lexicon(
    docs: DataFrame, text_col: str = "text", band: tuple[float, float] = IDF_BAND
) -> DataFrame:
    """Build a lexicon of hashed terms and their IDF, excluding terms too rare for `band`.

    Returns `term`, `idf` and `common`, which flags terms whose IDF is below the band. The `idf` is
    ln(distinct texts / distinct texts containing the term), so exact duplicates cannot make a term
    common. A term is excluded only if it is too rare among both distinct texts and rows, so a
    heavily duplicated text keeps its unique terms. Null text is treated as an empty string.

    The lexicon size is bounded regardless of corpus size: each of the two counts admits at most
    exp(band[1]) times the mean number of terms per text.
    """
    hashed_docs = docs.select(or_blank(text_col).alias("text")).withColumn(
        "hash", xxhash64("text")
    )
    text_counts = materialize_as_table(
        hashed_docs.groupBy("hash").agg(count("*").alias("copies"))
    )
    n_rows, n_texts = text_counts.agg(null_to_zero(F.sum("copies")), count("*")).first()
    duplicates = join_by_lookup_size(
        hashed_docs, text_counts.filter(col("copies") > 1), "hash", "inner"
    )
    # Count every row, then subtract the duplicates, to avoid shuffling all texts.
    term = explode_outer(_hash_terms("text")).alias("term")
    term_counts = hashed_docs.select(term, lit(1).alias("rows"), lit(1).alias("texts"))
    corrections = duplicates.dropDuplicates(["hash"]).select(
        term, lit(0), 1 - col("copies")
    )
    idf = log(lit(n_texts) / F.sum("texts")).alias("idf")
    row_idf = log(lit(n_rows) / F.sum("rows")).alias("row_idf")
    return (
        term_counts.union(corrections)
        .groupBy("term")
        .agg(idf, row_idf)
        .filter(col("term").isNotNull() & (least("idf", "row_idf") <= band[1]))
        .select("term", "idf", (col("idf") < band[0]).alias("common"))
    )


def _format_signature(hash_value: Column) -> Column:
    high_bits = shiftrightunsigned(hash_value, 64 - 4 * _SIGNATURE_DIGITS)
    return lpad(F.hex(high_bits), _SIGNATURE_DIGITS, "0")


def _split_terms_by_bits(terms: Column, start_bit: Column, n_halvings: int) -> Column:
    """Split terms into `n_halvings` disjoint subsets using consecutive bits of their hashes.

    Subset i holds the terms that have bit `start_bit + i` set and are not in an earlier subset.
    """

    def split_last_subset(subsets: Column, bit: Column) -> Column:
        def filter_by_bit(bit_value: int) -> Column:
            return F.filter(
                element_at(subsets, -1), lambda term: getbit(term, bit) == bit_value
            )

        return concat(
            F.slice(subsets, 1, size(subsets) - 1),
            array(filter_by_bit(1), filter_by_bit(0)),
        )

    bits = sequence(start_bit, start_bit + n_halvings - 1)
    return F.slice(aggregate(bits, array(terms), split_last_subset), 1, n_halvings)


def _compute_signatures(terms: Column, subsets: Column) -> Column:
    """Concatenate the signature of the sorted `terms` with the signature of each subset.

    The first signature falls back to the text hash if `terms` is empty.
    """
    full_signature = _format_signature(
        when(size(terms) > 0, xxhash64(terms)).otherwise(col("_text_hash"))
    )
    subset_signatures = transform(
        subsets,
        lambda subset: when(
            size(subset) > 0, _format_signature(xxhash64(subset))
        ).otherwise(""),
    )
    return concat_ws(_SEPARATOR, full_signature, subset_signatures)


def compute_fingerprints(
    docs: DataFrame,
    lexicon: DataFrame,
    key_cols: Sequence[str] = ("doc_id",),
    text_col: str = "text",
    n_chains: int = 6,
    n_halvings: int = 10,
    seed: int = 0,
) -> DataFrame:
    """Return `key_cols` and a `fingerprint` per document, using a `build_idf_lexicon` lexicon.

    A fingerprint consists of hexadecimal signatures joined by ':', starting with the signature for
    the full lexicon. Each of the `n_chains` chains then adds `n_halvings` subsets (half of the
    lexicon, a quarter and so on), selected by hashing each term with `seed`. A subset containing
    none of the document's terms has an empty signature. A text with no lexicon terms uses its own
    hash as the signature, so it only matches exact duplicates.

    The signatures for the wider band follow a '/'. The same lexicons are used for every text,
    regardless of which terms it contains.

    Null text is treated as an empty string, null keys are treated like any other key, duplicate
    rows produce one row, and other columns are ignored. Input already partitioned by a subset of
    the keys is not shuffled again.
    """
    if min(n_chains, n_halvings) < 1 or n_chains * n_halvings > 64:
        raise ValueError(
            "the chains need from 1 to 64 halvings in all, one for each bit of a hash"
        )
    seeded_hash = xxhash64(lit(seed), "term")
    term_lookup = lexicon.select("term", seeded_hash, "common").toDF(
        "_term", "_listed", "_is_common"
    )

    def collect_terms(condition: Column) -> Column:
        return array_distinct(collect_list(when(condition, col("_listed"))))

    is_common = col("_is_common")
    occurrences = docs.select(
        *key_cols,
        xxhash64(or_blank(text_col)).alias("_text_hash"),
        _hash_terms(text_col).alias("_terms"),
    ).select(
        *key_cols, "_text_hash", posexplode_outer("_terms").alias("_place", "_term")
    )
    doc_terms = (
        join_by_lookup_size(occurrences, term_lookup, "_term", "left")
        # Always keep each document's first row, so documents with no lexicon terms are not dropped.
        .filter(col("_listed").isNotNull() | (null_to_zero("_place") == 0))
        .groupBy("_text_hash", *key_cols)
        .agg(
            collect_terms(~is_common).alias("_in_band"),
            collect_terms(is_common).alias("_common"),
        )
        .withColumn("_terms", sort_array(concat("_in_band", "_common")))
    )
    terms = col("_terms")
    start_bits = lit(list(range(0, n_chains * n_halvings, n_halvings)))
    subsets = flatten(
        transform(start_bits, lambda bit: _split_terms_by_bits(terms, bit, n_halvings))
    )
    # Splitting is the expensive step, so derive the narrow band's subsets from the wider band's.
    narrow_subsets = transform(
        "_subsets", lambda subset: array_except(subset, "_common")
    )
    narrow_signatures = _compute_signatures(sort_array("_in_band"), narrow_subsets)
    fingerprint = concat_ws(
        _BAND_SEPARATOR, narrow_signatures, _compute_signatures(terms, col("_subsets"))
    )
    return doc_terms.withColumn("_subsets", subsets).select(
        *key_cols, fingerprint.alias("fingerprint")
    )


def fingerprint_similarity(first: ColumnOrName, second: ColumnOrName) -> Column:
    """Return the fraction of matching signatures, taking the maximum over the two bands.

    Signatures that are empty in both fingerprints are ignored.
    """
    bands = (split(fingerprint, _BAND_SEPARATOR) for fingerprint in (first, second))
    return array_max(zip_with(*bands, _signature_match_ratio))


def _signature_match_ratio(first: Column, second: Column) -> Column:
    matches = zip_with(
        split(first, _SEPARATOR),
        split(second, _SEPARATOR),
        lambda left, right: when((left != "") | (right != ""), left == right),
    )
    return bind(
        array_compact(matches),
        lambda flags: try_divide(
            array_size(array_remove(flags, False)), array_size(flags)
        ),
    )
