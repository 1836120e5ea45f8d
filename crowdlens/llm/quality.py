"""A byte-level quality classifier based on a small convolutional network.

Each document is split into overlapping chunks. A chunk's bytes are embedded, convolved with learned
filters and max-pooled, and a hidden layer maps the pooled activations to chunk features. The model
can thus detect both the presence of patterns, such as runs of symbols, and their absence, such as a
lack of varied prose. The features are averaged over all chunks to give one probability per
document.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    concat,
    floor,
    length,
    lit,
    sequence,
    substr,
    when,
    xxhash64,
)

from crowdlens.functions.columns import ColumnOrName
from crowdlens.llm.batches import (
    enumerate_lists,
    flatten_binary_array,
    sizes_to_offsets,
    apply_text_udf,
    sum_lists,
    to_utf8_bytes,
)

CHUNK_BYTES, CHUNK_STRIDE = 128, 120
FILTER_WIDTH = 6

_EMBEDDING, _FILTERS, _HIDDEN = 8, 32, 32
# Padding token for texts shorter than one chunk.
_PADDING = 256
_CHUNKS_PER_BLOCK = 32
_TEXTS_PER_STEP, _CHUNKS_PER_TEXT = 32, 8
_LEARNING_RATE = 0.01


class Chunks:
    """Overlapping chunks of a batch of texts. Each text's last chunk is aligned to its end."""

    def __init__(self, texts: pa.Array):
        data, offsets = flatten_binary_array(texts)
        max_starts = np.maximum(np.diff(offsets) - CHUNK_BYTES, 0)
        self.counts = 1 - (-max_starts // CHUNK_STRIDE)
        self.offsets = sizes_to_offsets(self.counts)
        text_idx, ordinals = enumerate_lists(self.counts)
        self._starts = offsets[text_idx] + np.minimum(
            ordinals * CHUNK_STRIDE, max_starts[text_idx]
        )
        self._ends = offsets[text_idx + 1]
        self._symbols = np.append(data, np.uint16(_PADDING))

    def symbols(self, chunk_idx: slice | np.ndarray) -> np.ndarray:
        """Return one padded row of byte tokens per selected chunk."""
        positions = self._starts[chunk_idx, None] + np.arange(CHUNK_BYTES)
        return self._symbols[
            np.where(positions < self._ends[chunk_idx, None], positions, -1)
        ]


class QualityModel(NamedTuple):
    """The network's weights, about 20 kB."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def responses(self, tokens: np.ndarray) -> np.ndarray:
        """Return the convolution output, with shape (filters, chunks, positions)."""
        embedded = self.embedding.take(tokens, axis=0).reshape(len(tokens), -1)
        kernel_dim = FILTER_WIDTH * _EMBEDDING
        windows = sliding_window_view(embedded, kernel_dim, axis=1)[:, ::_EMBEDDING]
        return (self.filters @ windows.reshape(-1, kernel_dim).T).reshape(
            _FILTERS, len(tokens), -1
        )

    def describe(self, pooled: np.ndarray) -> np.ndarray:
        """Compute each chunk's hidden-layer features from its max-pooled activations."""
        return np.maximum(
            (pooled + self.filter_bias) @ self.hidden + self.hidden_bias, 0
        )

    def combine(self, mean_features: np.ndarray) -> np.ndarray:
        """Apply the sigmoid output layer to get the probability of label 1."""
        return 0.5 + 0.5 * np.tanh((mean_features @ self.output + self.output_bias) / 2)

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Predict each text's probability of label 1, using all of its chunks."""
        chunks = Chunks(texts)
        pooled = np.empty((chunks.offsets[-1], _FILTERS))
        for block_start in range(0, len(pooled), _CHUNKS_PER_BLOCK):
            block = slice(block_start, block_start + _CHUNKS_PER_BLOCK)
            pooled[block] = self.responses(chunks.symbols(block)).max(axis=2).T
        feature_sums = sum_lists(self.describe(pooled), chunks.offsets)
        return self.combine(feature_sums / chunks.counts[:, None])

    def gradient(self, tokens: np.ndarray, labels: np.ndarray) -> "QualityModel":
        """Compute the mean log loss gradient, given a fixed count of consecutive chunks per text."""
        chunks_per_text = len(tokens) // len(labels)
        activations = self.responses(tokens)
        max_idx = activations.argmax(axis=2)[..., None]
        pooled = np.take_along_axis(activations, max_idx, axis=2)[..., 0].T
        features = self.describe(pooled)
        mean_features = features.reshape(len(labels), chunks_per_text, -1).mean(axis=1)

        d_logit = (self.combine(mean_features) - labels) / len(labels)
        d_hidden = np.outer(
            d_logit.repeat(chunks_per_text) / chunks_per_text, self.output
        ) * (features > 0)
        d_pooled = self.hidden @ d_hidden.T
        # Max pooling propagates the gradient only to the argmax window.
        max_tokens = tokens[
            np.arange(len(tokens))[:, None], max_idx + np.arange(FILTER_WIDTH)
        ]
        windows = self.embedding.take(max_tokens, axis=0).reshape(
            _FILTERS, len(tokens), -1
        )
        d_tokens = (d_pooled[..., None] * self.filters[:, None]).reshape(-1, _EMBEDDING)
        d_embedding = [
            np.bincount(max_tokens.ravel(), grad, _PADDING + 1) for grad in d_tokens.T
        ]
        return QualityModel(
            embedding=np.stack(d_embedding, axis=1),
            filters=(d_pooled[:, None] @ windows)[:, 0],
            filter_bias=d_pooled.sum(axis=1),
            hidden=(pooled + self.filter_bias).T @ d_hidden,
            hidden_bias=d_hidden.sum(axis=0),
            output=d_logit @ mean_features,
            output_bias=d_logit.sum(keepdims=True),
        )


def init_model(rng: np.random.Generator) -> QualityModel:
    """Initialize random weights, with a zero output layer so that every text scores 0.5."""

    def init_weights(num_rows: int, num_cols: int, fan_in: int) -> np.ndarray:
        return rng.normal(0, fan_in**-0.5, (num_rows, num_cols)).astype(np.float32)

    kernel_dim = FILTER_WIDTH * _EMBEDDING
    return QualityModel(
        embedding=init_weights(_PADDING + 1, _EMBEDDING, 1),
        filters=init_weights(_FILTERS, kernel_dim, kernel_dim),
        filter_bias=np.full(_FILTERS, -2, np.float32),
        hidden=init_weights(_FILTERS, _HIDDEN, _FILTERS),
        hidden_bias=np.zeros(_HIDDEN, np.float32),
        output=np.zeros(_HIDDEN, np.float32),
        output_bias=np.zeros(1, np.float32),
    )


def _train(texts: pa.Array, labels: np.ndarray, steps: int, seed: int) -> QualityModel:
    """Train with Adam on class-balanced batches, resampling each text's chunks at every step."""
    rng = np.random.default_rng(seed)
    model, chunks = init_model(rng), Chunks(texts)
    neg_idx = np.flatnonzero(labels == 0)
    pos_idx = np.flatnonzero(labels == 1)
    moments = [(np.zeros_like(weights), np.zeros_like(weights)) for weights in model]
    for step in range(1, steps + 1) if len(neg_idx) and len(pos_idx) else ():
        batch = np.concatenate(
            [rng.choice(idx, _TEXTS_PER_STEP // 2) for idx in (neg_idx, pos_idx)]
        )
        text_idx = batch.repeat(_CHUNKS_PER_TEXT)
        chunk_idx = rng.integers(chunks.offsets[text_idx], chunks.offsets[text_idx + 1])
        grads = model.gradient(chunks.symbols(chunk_idx), labels[batch])
        lr = _LEARNING_RATE * min(1, 2 * (1 - step / steps))
        for weights, grad, (avg, avg_sq) in zip(model, grads, moments):
            avg += 0.1 * (grad - avg)
            avg_sq += 0.01 * (grad**2 - avg_sq)
            weights -= (
                lr * avg / (1 - 0.9**step) / (np.sqrt(avg_sq / (1 - 0.99**step)) + 1e-6)
            )
    # Balanced batches imply a uniform class prior, so add the observed log odds to the bias.
    model.output_bias[0] += np.log((len(pos_idx) + 1) / (len(neg_idx) + 1))
    return model


def _subsample_chunks(data: Column, max_bytes: int) -> Column:
    """Concatenate evenly spaced chunks of `data` if it exceeds `max_bytes`, else return it as is."""
    num_chunks = max(1, max_bytes // CHUNK_STRIDE)

    def append_chunk(acc: Column, chunk_idx: Column) -> Column:
        start = floor(chunk_idx * (length(data) / num_chunks)).cast("int")
        return concat(acc, substr(data, start + 1, lit(CHUNK_STRIDE)))

    subsampled = aggregate(
        sequence(lit(0), lit(num_chunks - 1)), lit(b""), append_chunk
    )
    return when(length(data) > max_bytes, subsampled).otherwise(data)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    key: str = "doc_id",
    text: str = "text",
    max_rows: int = 4_000,
    max_text_bytes: int = 2**16,
    steps: int = 500,
    seed: int = 0,
) -> QualityModel:
    """Train the classifier on a bounded sample of the documents labelled 0 or 1 in `labels`.

    The sample is the `max_rows` labelled keys with the lowest hashes. Texts longer than
    `max_text_bytes` are reduced to that size by taking evenly spaced chunks, so the sample never
    exceeds `max_rows * max_text_bytes` bytes. Other label values, null keys and labels with no
    matching document are ignored. Duplicate keys are deduplicated to their minimum label and text.
    With fewer than two classes, the model predicts the smoothed rate of label 1 for every text.
    """
    texts = docs.select(col(key).alias("key"), to_utf8_bytes(text).alias("text"))
    sampled_labels = (
        labels.select(col(key).alias("key"), col(label).cast("float").alias("label"))
        .filter(col("label").isin(0, 1))
        .groupBy("key")
        .agg(F.min("label").alias("label"))
        .join(texts.select("key"), "key", "semi")
        .orderBy(xxhash64(lit(seed), "key"), "key")
        .limit(max_rows)
    )
    sample = (
        texts.join(broadcast(sampled_labels), "key")
        .withColumn("text", _subsample_chunks(col("text"), max_text_bytes))
        .groupBy("key", "label")
        .agg(F.min("text").alias("text"))
        .toArrow()
        .sort_by("key")
    )
    return _train(
        sample["text"].combine_chunks(), sample["label"].to_numpy(), steps, seed
    )


def quality_score(model: QualityModel, text: ColumnOrName = "text") -> Column:
    """Return the probability of label 1 for a full text of any length, without a shuffle.

    The score depends only on the text. A null text is scored as empty: a single chunk of padding.
    """
    return apply_text_udf(
        lambda batch: pa.array(model.probabilities(batch["text"])), "double", text
    )
