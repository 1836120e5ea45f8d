"""Reproducible, lossless sampling of SentencePiece segmentations.

Forward filtering sums the weights of all paths into each node of the piece lattice. Backward
sampling then starts at the end and samples each piece in proportion to the paths through it, which
gives an exact sample over all segmentations (Kudo, 2018). Every random number is a hash of the
row's key and a position in its text, so results do not depend on partitioning or task retries.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, lit, make_valid_utf8, xxhash64

from crowdlens.llm.batches import (
    SPACE,
    binary_array,
    bounded_slices,
    enumerate_lists,
    flatten_binary_array,
    list_array,
    sizes_to_offsets,
    apply_text_udf,
    struct_array,
    uniform_from_seeds,
)
from crowdlens.llm.lattice import NO_PIECE, Lattice, Vocabulary, pretokenize
from crowdlens.llm.long_words import LATTICE_BYTES, LONG_WORD_BYTES, MatrixChains
from crowdlens.llm.rows import with_struct_fields

_SPANS_PER_BLOCK = 2**15
_IDS_PER_BLOCK = 2**20


class _LatticeSampler:
    """Samples paths through a lattice using its forward sums."""

    def __init__(self, lattice: Lattice, log_weights: np.ndarray):
        self.lattice = lattice
        self.log_weights = log_weights
        self.lengths = lattice.vocabulary.lengths
        self.shorter = lattice.vocabulary.shorter
        self.sums = lattice.forward(log_weights)

    def _pieces_into(self, nodes: np.ndarray, uniform: np.ndarray) -> np.ndarray:
        """Sample each node's incoming piece by evaluating the inverse CDF at `uniform`."""
        sampled = self.lattice.ending[nodes]
        rows, pieces = np.arange(len(nodes)), sampled
        while len(rows):
            log_mass = (
                self.sums[nodes - self.lengths[pieces]] + self.log_weights[pieces]
            )
            uniform = uniform - np.exp(log_mass - self.sums[nodes])
            pieces = self.shorter[pieces]
            active = np.flatnonzero((uniform >= 0) & (pieces != NO_PIECE))
            rows = rows[active]
            nodes = nodes[active]
            pieces = pieces[active]
            uniform = uniform[active]
            sampled[rows] = pieces
        return sampled

    def walk(
        self, spans: np.ndarray, seeds: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Sample one path per span, yielding (indexes into `spans`, end byte offsets, pieces)."""
        rows = np.arange(len(spans))
        end_offsets = self.lattice.sizes[spans]
        start_nodes = self.lattice.first[spans]
        while len(rows):
            uniform = uniform_from_seeds(seeds[rows] + end_offsets)
            pieces = self._pieces_into(start_nodes[rows] + end_offsets, uniform)
            yield rows, end_offsets, pieces
            end_offsets = end_offsets - self.lengths[pieces]
            active = np.flatnonzero(end_offsets > 0)
            rows = rows[active]
            end_offsets = end_offsets[active]


def _sample_words(
    vocabulary: Vocabulary, log_weights: np.ndarray, words: pa.Array, seeds: np.ndarray
) -> np.ndarray:
    """Segment short words and return the sampled piece ending at each byte, or NO_PIECE."""
    encoded = words.dictionary_encode()
    lattice = Lattice(vocabulary, encoded.dictionary)
    word_ids = encoded.indices.to_numpy()
    sampler = _LatticeSampler(lattice, log_weights)
    word_idx, positions = enumerate_lists(np.diff(lattice.word_spans)[word_ids])
    spans = lattice.word_spans[word_ids[word_idx]] + positions
    starts = sizes_to_offsets(lattice.sizes[spans])
    span_seeds = (seeds - flatten_binary_array(words)[1][:-1])[word_idx] + starts[:-1]

    piece_by_last_byte = np.full(starts[-1], NO_PIECE, np.int32)
    for block_start in range(0, len(spans), _SPANS_PER_BLOCK):
        block = slice(block_start, block_start + _SPANS_PER_BLOCK)
        for rows, end_offsets, pieces in sampler.walk(spans[block], span_seeds[block]):
            piece_by_last_byte[starts[block_start + rows] + end_offsets - 1] = pieces
    return piece_by_last_byte


def _sample_boundary_pieces(
    vocabulary: Vocabulary, log_weights: np.ndarray, words: pa.Array, seeds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sample the pieces that split long words into short ones; return their ids and end offsets."""
    offsets = flatten_binary_array(words)[1]
    long_word_idx = np.flatnonzero(np.diff(offsets) > LONG_WORD_BYTES)
    chains = MatrixChains(vocabulary, words.take(long_word_idx))
    weights = chains.symbol_weights(log_weights)
    samples = [np.zeros((2, 0), np.int64)]
    for chain_idx, word_idx in enumerate(long_word_idx):
        path = chains.draw(chain_idx, weights, seeds[word_idx])
        samples.append(
            np.stack([path, offsets[word_idx] + np.cumsum(chains.lengths[path])])[
                :, 1::2
            ]
        )
    return tuple(np.hstack(samples))


def sample_pieces(
    vocabulary: Vocabulary, texts: pa.Array, seeds: np.ndarray, alpha: float
) -> pa.Array:
    """Sample one list of piece ids per text, using that text's 64-bit seed."""
    (words, text_word_offsets), log_weights = (
        pretokenize(texts),
        alpha * vocabulary.log_weights,
    )
    data, word_offsets = flatten_binary_array(words)
    text_offsets = word_offsets[text_word_offsets]

    def get_seeds(positions: np.ndarray) -> np.ndarray:
        text_idx = np.searchsorted(text_offsets, positions, "right") - 1
        return seeds[text_idx] + (positions - text_offsets[text_idx])

    boundary_ids, boundary_ends = _sample_boundary_pieces(
        vocabulary, log_weights, words, get_seeds(word_offsets[:-1])
    )
    boundary_starts = boundary_ends - vocabulary.lengths[boundary_ids]
    word_offsets = np.sort(
        np.concatenate([word_offsets, boundary_starts, boundary_ends]), kind="stable"
    )

    ids = np.empty(len(data), np.int32)
    id_offsets = np.zeros(len(text_offsets), np.int64)
    for block in bounded_slices(np.diff(word_offsets), LATTICE_BYTES):
        start = word_offsets[block.start]
        stop = word_offsets[block.stop]
        block_words = binary_array(
            data[start:stop], word_offsets[block.start : block.stop + 1] - start
        )
        piece_by_last_byte = _sample_words(
            vocabulary, log_weights, block_words, get_seeds(word_offsets[block])
        )
        for i in range(*np.searchsorted(boundary_starts, [start, stop])):
            boundary_view = piece_by_last_byte[
                boundary_starts[i] - start : boundary_ends[i] - start
            ]
            boundary_view[:-1], boundary_view[-1] = NO_PIECE, boundary_ids[i]
        ends = np.flatnonzero(piece_by_last_byte != NO_PIECE)
        ids[id_offsets[-1] : id_offsets[-1] + len(ends)] = piece_by_last_byte[ends]
        id_offsets += np.searchsorted(ends, text_offsets - start)
    return list_array(ids[: id_offsets[-1]], id_offsets)


def decode_pieces(vocabulary: Vocabulary, piece_lists: pa.Array) -> pa.Array:
    """Decode each list of piece ids to bytes, stripping the leading space added by encoding."""
    all_ids = piece_lists.flatten()
    parts = [np.zeros(0, np.uint8)]
    id_offsets = sizes_to_offsets(piece_lists.value_lengths().fill_null(0).to_numpy())
    offsets = np.zeros_like(id_offsets)
    for block_start in range(0, len(all_ids), _IDS_PER_BLOCK):
        ids = all_ids[block_start : block_start + _IDS_PER_BLOCK]
        is_valid = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(vocabulary)))
        piece_bytes = vocabulary.spellings.take(
            pc.if_else(is_valid, ids, None)
        ).fill_null(b"")
        part, piece_offsets = flatten_binary_array(piece_bytes)
        parts.append(part)
        offsets += piece_offsets[np.clip(id_offsets - block_start, 0, len(ids))]
    data = np.concatenate(parts)
    has_prefix = np.diff(offsets) > 0
    has_prefix[has_prefix] = data[offsets[:-1][has_prefix]] == SPACE
    return binary_array(
        np.delete(data, offsets[:-1][has_prefix]),
        offsets - sizes_to_offsets(has_prefix),
    )


def with_pieces(
    docs: DataFrame,
    vocabulary: Vocabulary,
    key: str = "doc_id",
    text: str = "text",
    alpha: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """Add sampled `piece_ids`, their count `n_pieces`, and the round-trip check `lossless`.

    A segmentation is sampled in proportion to its probability raised to the power `alpha`: 0
    samples uniformly, and large values give the most likely one. Use a different `seed` per epoch.

    Texts are encoded in full, without a shuffle. A null text is treated as empty and has no pieces.
    A null key is hashed into the seed like any other value, and duplicate rows get identical
    pieces. Existing columns with the same names as the output columns are replaced.
    """

    def encode(batch: pa.RecordBatch) -> pa.Array:
        pieces = sample_pieces(
            vocabulary, batch["text"], batch["seed"].to_numpy(), alpha
        )
        return struct_array(
            piece_ids=pieces,
            n_pieces=pieces.value_lengths().cast(pa.int64()),
            lossless=pc.equal(decode_pieces(vocabulary, pieces), batch["text"]),
        )

    schema = "struct<piece_ids: array<int>, n_pieces: long, lossless: boolean>"
    return with_struct_fields(
        docs, apply_text_udf(encode, schema, text, seed=xxhash64(lit(seed), key))
    )


def decode_text(vocabulary: Vocabulary, piece_ids: str = "piece_ids") -> Column:
    """Decode a column of piece id lists to text; a null or empty list decodes to ''.

    Null, control and unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """

    def decode(piece_lists: pa.Array) -> pa.Array:
        return decode_pieces(vocabulary, piece_lists)

    return make_valid_utf8(arrow_udf(decode, "binary")(piece_ids).cast("string"))
