"""Lattices of all segmentations of words into the pieces of a SentencePiece vocabulary.

No piece crosses a word boundary, so a text's lattice is the concatenation of its words' lattices,
and each distinct word in a batch slice is processed once. Computation is vectorised across words,
one byte position at a time; `long_words` handles words for which that would be too slow.
"""

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from crowdlens.llm.batches import (
    SPACE,
    binary_array,
    flatten_binary_array,
    sizes_to_offsets,
    sum_lists,
)
from crowdlens.llm.tokenizer_files import read_tokenizer_file

NO_PIECE = -1

# Most trie traversals end within this many bytes, so these levels use a table to avoid hashing.
_LOOKUP_TABLE_BYTES = 3


class Vocabulary:
    """Piece byte strings indexed by id, with the word boundary marker stored as a plain space.

    Out-of-vocabulary characters, including a literal boundary marker, fall back to byte pieces.
    """

    def __init__(
        self, piece_bytes: list[bytes], byte_pieces: list[int], log_weights: np.ndarray
    ):
        self.spellings = pa.array(piece_bytes, pa.binary())
        self.lengths = np.array([len(piece) for piece in piece_bytes])
        self.byte_pieces = np.array(byte_pieces)
        self.log_weights = log_weights
        fallback_ids = set(byte_pieces)
        piece_to_id = {
            piece: piece_id
            for piece_id, piece in enumerate(piece_bytes)
            if piece_id not in fallback_ids
        }
        piece_to_id.pop(b"", None)

        def find_longest_suffix(piece: bytes) -> int:
            suffixes = (piece[start:] for start in range(1, len(piece)))
            return next(
                (piece_to_id[suffix] for suffix in suffixes if suffix in piece_to_id),
                NO_PIECE,
            )

        # Suffix links: following `shorter` from the longest piece ending at a position yields all
        # other pieces ending there.
        self.shorter = np.array([find_longest_suffix(piece) for piece in piece_bytes])
        suffixes = sorted(
            {piece[start:] for piece in piece_to_id for start in range(len(piece))}
        )
        suffixes.sort(key=len)
        nodes = {suffix: node for node, suffix in enumerate([b"", *suffixes])}
        self._trie = pd.Index(
            [256 * nodes[suffix[1:]] + suffix[0] for suffix in suffixes]
        )
        self._node_pieces = np.array(
            [piece_to_id.get(suffix, NO_PIECE) for suffix in nodes]
        )
        self._tabled_nodes = sum(len(suffix) < _LOOKUP_TABLE_BYTES for suffix in nodes)

    def __len__(self) -> int:
        return len(self.lengths)

    def _children(self, transitions: np.ndarray) -> np.ndarray:
        """Return the child trie node for each transition (256 * node + byte), or 0 if none."""
        return self._trie.get_indexer(transitions) + 1

    @cached_property
    def _tabled_children(self) -> np.ndarray:
        return self._children(np.arange(256 * self._tabled_nodes))

    @cached_property
    def suffix_pieces(self) -> dict[bytes, int]:
        """A mapping from each piece suffix to its own piece id, or NO_PIECE if it has none."""
        suffixes = [b""]
        for transition in self._trie:
            suffixes.append(bytes([transition % 256]) + suffixes[transition // 256])
        return dict(zip(suffixes, self._node_pieces.tolist()))

    def longest_pieces(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the id of the longest piece ending at each byte, by scanning words backwards."""
        longest = self.byte_pieces[data]
        has_previous = np.ones(len(data), bool)
        has_previous[offsets[:-1]] = False
        positions = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        depth = 0
        while len(positions):
            get_children = (
                self._tabled_children.take
                if depth < _LOOKUP_TABLE_BYTES
                else self._children
            )
            nodes = get_children(256 * nodes + data[positions])
            pieces = self._node_pieces[nodes]
            matched = np.flatnonzero(pieces != NO_PIECE)
            longest[positions[matched] + depth] = pieces[matched]
            active = np.flatnonzero((nodes > 0) & has_previous[positions])
            positions = positions[active] - 1
            nodes = nodes[active]
            depth = depth + 1
        return longest


def load_vocabulary(model_path: str | None = None) -> Vocabulary:
    """Load a SentencePiece model that has byte fallback. Its normaliser is not applied.

    Unigram model scores are already log probabilities. BPE model scores are only integer ranks, so
    those pieces are assigned probabilities by rank using Zipf's law.
    """
    model = SentencePieceProcessor(
        model_proto=read_tokenizer_file(model_path, "piece_bpe_32k.model")
    )
    byte_pieces = [model.piece_to_id(f"<0x{value:02X}>") for value in range(256)]
    if not all(model.is_byte(byte_pieces)):
        raise ValueError(
            "lossless encoding needs a SentencePiece model with byte fallback"
        )
    ids = list(range(model.get_piece_size()))
    piece_bytes = [piece.replace("▁", " ").encode() for piece in model.id_to_piece(ids)]
    is_special = np.any(
        [model.is_control(ids), model.is_unknown(ids), model.is_unused(ids)], axis=0
    )
    for piece_id in np.flatnonzero(is_special):
        piece_bytes[piece_id] = b""
    for value, piece_id in enumerate(byte_pieces):
        piece_bytes[piece_id] = bytes([value])
    scores = np.array(model.get_score(ids))
    if np.array_equal(scores, scores.round()):
        zipf = 1 / np.arange(1, len(ids) + 1)
        scores = np.log(zipf / zipf.sum())
    return Vocabulary(piece_bytes, byte_pieces, scores)


def pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words, keeping leading spaces, and return the words and per-text offsets.

    As in SentencePiece, each non-empty text is prefixed with one space. No bytes are dropped.
    """
    data, offsets = flatten_binary_array(texts)
    is_non_empty = np.diff(offsets) > 0
    data = np.insert(data, offsets[:-1][is_non_empty], SPACE)
    offsets = offsets + sizes_to_offsets(is_non_empty)
    is_space = data == SPACE
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return binary_array(data, boundaries), np.searchsorted(boundaries, offsets)


def _log_add_exp(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Compute `np.logaddexp` for finite values using only functions that NumPy vectorises."""
    maximum = np.maximum(a, b)
    return maximum + np.log(1 + np.exp(np.minimum(a, b) - maximum))


class Lattice:
    """Segmentation lattices for a batch of words.

    Each word is split into spans at positions that no piece crosses, so that text without spaces
    can still be processed in parallel. A span has a `first` node followed by one node after each
    byte, up to its `last` node. `ending` holds the longest piece ending at each node.
    """

    def __init__(self, vocabulary: Vocabulary, words: pa.Array):
        self.vocabulary = vocabulary
        data, offsets = flatten_binary_array(words)
        longest = vocabulary.longest_pieces(data, offsets)
        positions = np.arange(len(data))
        earliest_starts = np.minimum.accumulate(
            (positions + 1 - vocabulary.lengths[longest])[::-1]
        )[::-1]
        span_starts = np.flatnonzero(earliest_starts == positions)
        self.word_spans = np.searchsorted(span_starts, offsets)
        self.sizes = np.diff(span_starts, append=len(data))
        self.first = span_starts + np.arange(len(span_starts))
        self.last = self.first + self.sizes
        self.ending = np.insert(longest, span_starts, NO_PIECE)

    def _levels(self, backwards: bool = False) -> Iterator[np.ndarray]:
        """Yield nodes grouped by depth: 1, 2, ... bytes from the start of their spans."""
        starts_by_size = self.first[np.argsort(-self.sizes, kind="stable")]
        spans_per_depth = np.cumsum(np.bincount(self.sizes)[::-1])[::-1]
        depths = range(1, len(spans_per_depth))
        for depth in reversed(depths) if backwards else depths:
            yield starts_by_size[: spans_per_depth[depth]] + depth

    def _edges(
        self, nodes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the incoming edges of `nodes` as (sources, pieces, targets), longest first."""
        pieces = self.ending[nodes]
        while len(nodes):
            yield nodes - self.vocabulary.lengths[pieces], pieces, nodes
            pieces = self.vocabulary.shorter[pieces]
            active = np.flatnonzero(pieces != NO_PIECE)
            nodes, pieces = nodes[active], pieces[active]

    def forward(self, log_weights: np.ndarray) -> np.ndarray:
        """Return each node's forward score: the log total weight of paths from its span's start.

        `log_weights` has one value per piece, or one row per piece to score several models at once.
        """
        log_alpha = np.zeros(
            (len(self.ending), *log_weights.shape[1:]), log_weights.dtype
        )
        for nodes in self._levels():
            for rank, (sources, pieces, targets) in enumerate(self._edges(nodes)):
                path_scores = log_alpha.take(sources, axis=0) + log_weights.take(
                    pieces, axis=0
                )
                log_alpha[targets] = (
                    _log_add_exp(log_alpha.take(targets, axis=0), path_scores)
                    if rank
                    else path_scores
                )
        return log_alpha

    def log_marginals(self, log_weights: np.ndarray) -> np.ndarray:
        """Return each word's log probability, marginalised over all its segmentations."""
        return sum_lists(
            self.forward(log_weights).take(self.last, axis=0), self.word_spans
        )

    def expected_counts(
        self, log_weights: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each piece, weighting the words by `word_counts`."""
        log_alpha = self.forward(log_weights)
        node_counts = np.zeros(len(log_alpha))
        piece_counts = np.zeros(len(log_weights))
        node_counts[self.last] = np.repeat(word_counts, np.diff(self.word_spans))
        for nodes in self._levels(backwards=True):
            for sources, pieces, targets in self._edges(nodes):
                edge_probs = np.exp(
                    log_alpha[sources] + log_weights[pieces] - log_alpha[targets]
                )
                edge_counts = node_counts[targets] * edge_probs
                node_counts[sources] += edge_counts
                np.add.at(piece_counts, pieces, edge_counts)
        return piece_counts
