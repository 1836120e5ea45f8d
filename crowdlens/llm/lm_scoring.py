"""Train a hashed maximum-entropy language model on a corpus, and score texts with it.

Texts are split on ASCII whitespace, with A-Z lowercased and an end token appended. The model
predicts a token's code from its history (see `maxent`): first its class, a lexicographic range of
tokens, and then the word within the class, identified by a hash of its bytes. As in any hashed
model, colliding words (one pair in a million) share their weights, but their add-one counts still
distinguish them. The probabilities of all training tokens plus "unknown" therefore sum to 1.

Token counts are exact and stored in a table. Only the counts of the most common tokens are shipped
to tasks with the weights; the rest are looked up with a join.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    floor,
    inline,
    least,
    length,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    struct,
    substring,
    when,
    xxhash64,
)

from crowdlens.functions.columns import null_to_zero
from crowdlens.llm.batches import (
    SLICE_BYTES,
    binary_array,
    enumerate_lists,
    flatten_binary_array,
    list_array,
    splitmix64,
    apply_text_udf,
    split_words,
    struct_array,
    sum_lists,
    slice_text_batches,
    to_utf8_bytes,
)
from crowdlens.llm.maxent import (
    CLASSES,
    CODES_PER_CLASS,
    Softmaxes,
    gradient_step,
    history_features,
)
from crowdlens.llm.rows import low_footprint_execution, write_step
from crowdlens.operators.skew import join_lookup, with_running_values
from crowdlens.session import materialize_as_table, temporary_tables

_WHITE_SPACE = b" \t\n\v\f\r"
# Longer tokens are never treated as common, which bounds the size of the lookup sent to tasks.
_MAX_COMMON_TOKEN_BYTES = 64
# Length of the token prefix that determines its class.
_CLASS_PREFIX_BYTES = 4
# Number of blocks the weights are split into for gradient aggregation.
_GRADIENT_BLOCKS = 256
# Tasks flush their 32-bit counts after each gigabyte of text, well before they could overflow.
_SLICES_PER_COUNT = 2**30 // SLICE_BYTES


def _hash_tokens(tokens: pa.Array) -> np.ndarray:
    """Return a 32-bit hash of each token's bytes."""
    data, offsets = flatten_binary_array(tokens)
    _, positions = enumerate_lists(np.diff(offsets))
    return sum_lists(splitmix64(256 * (positions + 1) + data), offsets).astype(
        np.uint32
    )


def _prefix_sort_keys(tokens: pa.Array) -> np.ndarray:
    """Encode each token's zero-padded prefix as an integer that preserves byte order."""
    data, offsets = flatten_binary_array(tokens)
    data = np.append(data, np.uint8(0))
    prefixes = np.zeros(len(tokens), np.int64)
    for position in range(_CLASS_PREFIX_BYTES):
        indices = offsets[:-1] + position
        prefixes = prefixes << 8 | data[np.where(indices < offsets[1:], indices, -1)]
    return prefixes


def _encode_tokens(
    class_starts: np.ndarray, tokens: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    hashes = _hash_tokens(tokens)
    classes = class_starts.searchsorted(_prefix_sort_keys(tokens), "right")
    return hashes, (classes * CODES_PER_CLASS + hashes % CODES_PER_CLASS).astype(
        np.int32
    )


class Lexicon(NamedTuple):
    """Class boundaries and a lookup table of the most common tokens.

    The last element of `counts`, `hashes` and `codes` is a placeholder for all other tokens.
    """

    class_starts: np.ndarray
    tokens: pa.Array
    counts: np.ndarray
    hashes: np.ndarray
    codes: np.ndarray

    def describe(self, tokens: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each token's index in the lookup table (-1 if absent), hash and code."""
        indices = pc.index_in(tokens, self.tokens).fill_null(-1).to_numpy()
        hashes = self.hashes[indices]
        codes = self.codes[indices]
        rare = np.flatnonzero(indices < 0)
        hashes[rare], codes[rare] = _encode_tokens(self.class_starts, tokens.take(rare))
        return indices, hashes, codes


class LanguageModel(NamedTuple):
    """A trained model: a table of exact token `counts` plus bounded-size in-memory state."""

    counts: DataFrame
    train_tokens: int
    distinct_tokens: int
    lexicon: Lexicon
    softmaxes: Softmaxes


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all tokens and per-text offsets. The end token is empty, so no word can match it."""
    words, offsets = split_words(texts, _WHITE_SPACE)
    data, byte_offsets = flatten_binary_array(words)
    tokens = binary_array(
        data, np.insert(byte_offsets, offsets[1:], byte_offsets[offsets[1:]])
    )
    return tokens, offsets + np.arange(len(offsets))


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches, 2 * SLICE_BYTES):
        tokens, _ = _tokenize(batch["text"])
        yield pa.record_batch(tokens.value_counts().flatten(), ["token", "count"])


def _compute_class_boundaries(counts: DataFrame, total_mass: int) -> np.ndarray:
    """Return the start prefix of each class after the first, splitting the token mass evenly."""
    prefix = substring("token", 1, _CLASS_PREFIX_BYTES).alias("prefix")
    mass = col("count") + 1
    masses = materialize_as_table(counts.groupBy(prefix).agg(F.sum(mass).alias("mass")))
    ranked = with_running_values(masses, [], ["prefix"], sums={"before": col("mass")})
    quantile = (col("before") + col("mass") / 2) / max(total_mass, 1)
    min_prefixes = ranked.groupBy(floor(quantile * CLASSES).alias("number")).agg(
        F.min("prefix")
    )
    class_ids, prefixes = min_prefixes.toArrow().sort_by("number").columns
    starts = np.append(
        _prefix_sort_keys(prefixes.combine_chunks()), 256**_CLASS_PREFIX_BYTES
    )
    return starts[np.searchsorted(class_ids.to_numpy(), np.arange(1, CLASSES))]


def _build_lexicon(counts: DataFrame, total_mass: int, limit: int) -> Lexicon:
    short_tokens = counts.filter(length("token") <= _MAX_COMMON_TOKEN_BYTES)
    top_tokens = short_tokens.orderBy(desc("count"), "token").limit(limit).toArrow()
    tokens = top_tokens["token"].combine_chunks()
    class_starts = _compute_class_boundaries(counts, total_mass)
    columns = top_tokens["count"].to_numpy(), *_encode_tokens(class_starts, tokens)
    return Lexicon(
        class_starts, tokens, *(np.pad(column, (0, 1)) for column in columns)
    )


def _compute_code_masses(counts: DataFrame, class_starts: np.ndarray) -> np.ndarray:
    """Sum the add-one token counts for each of the roughly one million codes."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            _, codes = _encode_tokens(class_starts, batch["text"])
            yield pa.record_batch({"code": codes, "count": batch["count"]})

    encoded = counts.withColumnRenamed("token", "text").mapInArrow(
        encode, "code int, count long"
    )
    codes, masses = (
        encoded.groupBy("code").agg(F.sum(col("count") + 1)).toArrow().columns
    )
    return np.bincount(codes.to_numpy(), masses.to_numpy(), CLASSES * CODES_PER_CLASS)


def _sum_gradients(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the partial counts per block in one streaming pass and yield each gradient step."""
    sums = {}
    for batch in batches:
        for block, dtype, counts in zip(
            *(column.to_pylist() for column in batch.columns)
        ):
            sums[block] = sums.get(block, np.int64(0)) + np.frombuffer(counts, dtype)
    for block, counts in sums.items():
        step = gradient_step(*counts.reshape(2, -1)).astype(np.float16)
        yield pa.record_batch({"block": [block], "step": [step.tobytes()]})


def _run_training_step(
    texts: DataFrame, lexicon: Lexicon, model: Softmaxes, rate: float
) -> Softmaxes:
    """Take one gradient step over `texts`, summing the per-task counts with a shuffle."""

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        indexed_slices = enumerate(slice_text_batches(batches))
        for _, slices in groupby(
            indexed_slices, lambda entry: entry[0] // _SLICES_PER_COUNT
        ):
            counts = np.zeros((2, model.weights.size), np.int32)
            for _, batch in slices:
                tokens, offsets = _tokenize(batch["text"])
                _, hashes, codes = lexicon.describe(tokens)
                row_indices, positions = enumerate_lists(np.diff(offsets))
                seeds = batch["seed"].to_numpy()[row_indices] + positions
                model.count(
                    history_features(hashes, codes, offsets), codes, seeds, counts
                )
            for block, block_counts in enumerate(
                np.array_split(counts, _GRADIENT_BLOCKS, axis=1)
            ):
                dtype = np.min_scalar_type(block_counts.max()).name
                payload = block_counts.astype(dtype).tobytes()
                yield pa.record_batch(
                    {"block": [block], "kind": [dtype], "counts": [payload]}
                )

    partial_counts = texts.mapInArrow(
        compute_partial_counts, "block long, kind string, counts binary"
    ).repartition("block")
    blocks = partial_counts.mapInArrow(
        _sum_gradients, "block long, step binary"
    ).toArrow()
    step = flatten_binary_array(blocks.sort_by("block")["step"].combine_chunks())[
        0
    ].view(np.float16)
    return model.moved(step.reshape(model.weights.shape), rate) if len(step) else model


def fit_language_model(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    hash_bits: int = 13,
    steps: int = 8,
    rate: float = 1.5,
    common_tokens: int = 2**17,
    tasks: int | None = None,
) -> LanguageModel:
    """Count all tokens and train the model for one epoch, split into `steps` mini-batches.

    A hash of each row's `key` and text assigns it to a step and seeds its sampling. Gradients are
    integer sums, so the model does not depend on the partitioning or the number of `tasks`.
    `hash_bits` (at most 16) sizes the weights and `common_tokens` sizes the lookup table shipped
    with them, 21 MB in total by default. `common_tokens` does not affect scores.

    Null text is treated as empty and yields only the end token. Duplicate rows count each time.
    With empty input, every token is "unknown", which then has probability 1.
    """
    texts = docs.select(
        to_utf8_bytes(text).alias("text"),
        xxhash64(key, to_utf8_bytes(text)).alias("seed"),
    )
    with low_footprint_execution(docs.sparkSession):
        partial_counts = texts.select("text").mapInArrow(
            _count_tokens, "token binary, count long"
        )
        counts = materialize_as_table(
            partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
        )
    n_tokens, n_distinct = counts.agg(null_to_zero(F.sum("count")), count("*")).first()

    with low_footprint_execution(docs.sparkSession), temporary_tables():
        lexicon = _build_lexicon(counts, n_tokens + n_distinct, common_tokens)
        code_probs = _compute_code_masses(counts, lexicon.class_starts) / max(
            n_tokens + n_distinct, 1
        )
        softmaxes = Softmaxes.unigram(code_probs, hash_bits)
        # Each task emits counts for all weights, so give it enough tokens to amortize that cost.
        max_tasks = math.ceil(16 * n_tokens / steps / softmaxes.weights.size)
        tasks = tasks or min(
            max_tasks, docs.sparkSession.sparkContext.defaultParallelism
        )
        texts_by_step = materialize_as_table(
            texts.withColumn("step", pmod("seed", lit(steps))), "step"
        )
        for step in range(steps if n_tokens else 0):
            batch = texts_by_step.filter(col("step") == step).coalesce(tasks)
            softmaxes = _run_training_step(batch, lexicon, softmaxes, rate)
    return LanguageModel(counts, n_tokens, n_distinct, lexicon, softmaxes)


def score_texts(
    docs: DataFrame,
    model: LanguageModel,
    keys: Sequence[str] = ("doc_id",),
    text: str = "text",
) -> DataFrame:
    """Return each row's `keys` with the log10 probabilities of its full text.

    `score` comes from the model and `base_score` from an add-one unigram baseline. `n_tokens`
    includes the end token, `n_known` counts the tokens seen in training, and `train_tokens` is the
    total number of training tokens.

    Null text is treated as empty. Each input row produces one output row, even with null or
    duplicate keys. Other columns are ignored.
    """
    lexicon = model.lexicon
    softmaxes = model.softmaxes

    def score_batch(batch: pa.RecordBatch) -> pa.Array:
        tokens, offsets = _tokenize(batch["text"])
        indices, hashes, codes = lexicon.describe(tokens)
        gains = softmaxes.log10_gains(history_features(hashes, codes, offsets), codes)
        # Defer rare tokens to the join, which identifies the unknown ones; those get no gain.
        rare = np.flatnonzero(indices < 0)
        deferred = struct_array(
            token=tokens.take(rare), gain=gains[rare].astype(np.float32)
        )
        return struct_array(
            n_tokens=np.diff(offsets),
            log_counts=sum_lists(np.log10(lexicon.counts + 1).take(indices), offsets),
            gain=sum_lists(np.where(indices < 0, 0, gains), offsets),
            rare=list_array(deferred, np.searchsorted(rare, offsets)),
        )

    result_schema = """struct<n_tokens: long, log_counts: double, gain: double,
        rare: array<struct<token: binary, gain: float>>>"""
    partial_scores = apply_text_udf(score_batch, result_schema, text)
    scored = docs.select(struct(*keys).alias("keys"), partial_scores.alias("own"))
    # Materialize the row IDs so they stay stable across task retries.
    row_id = monotonically_increasing_id().alias("row")
    scored = write_step(scored.select("keys", "own.*", row_id))
    rare_tokens = scored.select("row", inline("rare"))
    rare_sums = (
        join_lookup(rare_tokens, model.counts, ["token"])
        .groupBy("row")
        .agg(
            count_if(col("count").isNull()).alias("unknown"),
            F.sum(log10(col("count") + 1)).alias("rare_log_counts"),
            F.sum(when(col("count").isNotNull(), col("gain"))).alias("rare_gain"),
        )
    )
    n_tokens = col("n_tokens")
    log_total = math.log10(model.train_tokens + model.distinct_tokens + 1)
    base_score = (
        col("log_counts") + null_to_zero("rare_log_counts") - n_tokens * log_total
    )
    return scored.join(rare_sums, "row", "left").select(
        "keys.*",
        n_tokens,
        (n_tokens - null_to_zero("unknown")).alias("n_known"),
        lit(model.train_tokens).cast("long").alias("train_tokens"),
        base_score.alias("base_score"),
        least(base_score + col("gain") + null_to_zero("rare_gain"), lit(0.0)).alias(
            "score"
        ),
    )
