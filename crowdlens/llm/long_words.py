"""Segmentation lattices for arbitrarily long words, such as a run of dashes or unspaced text.

A regular lattice advances one byte at a time, which takes too much time and memory for such words.
They are instead split at boundary bytes a few hundred bytes apart. In any segmentation, exactly one
piece covers each boundary byte, and the span between two covering pieces is segmented independently
like a short word. A long word thus becomes a chain of small transfer matrices, alternating between
spans and covering pieces, so marginals and sampling remain exact. Duplicate chunks are processed
only once.
"""

from collections.abc import Callable, Iterator
from functools import lru_cache, reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from crowdlens.llm.batches import bounded_slices, uniform_from_seeds
from crowdlens.llm.lattice import NO_PIECE, Lattice, Vocabulary

LONG_WORD_BYTES = 2048
LATTICE_BYTES = 2**20
_LINK_BYTES = 512
# LRU cache size for transfer matrices. Caching speeds up repetitive words.
_REMEMBERED = 1024


def _forward_step(sums: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return np.logaddexp.reduce(sums[:, None] + weights, axis=0)


class MatrixChains:
    """Long words represented as chains of matrices of symbol IDs: a piece, a span or NO_PIECE.

    Spans are stored in `stretches`, and their IDs follow the piece IDs. Rows are start positions
    and columns are end positions, so the columns of one matrix are the rows of the next.
    """

    def __init__(self, vocabulary: Vocabulary, words: pa.Array):
        self.vocabulary, self._numbers = vocabulary, {}
        builders = lru_cache(_REMEMBERED)(self._covering), lru_cache(_REMEMBERED)(
            self._between
        )
        self.chains = [list(self._links(word.as_py(), *builders)) for word in words]
        self.stretches = pa.array(iter(self._numbers), pa.binary())
        self.lengths = np.append(vocabulary.lengths, pc.binary_length(self.stretches))
        del self._numbers

    def _links(
        self, word: bytes, build_pieces: Callable, build_spans: Callable
    ) -> Iterator[np.ndarray]:
        max_len = int(self.vocabulary.lengths.max())
        start = 0
        rights = (0,)
        step = max(_LINK_BYTES, 2 * max_len)
        for boundary in range(step, len(word) - max_len, step):
            lefts, next_rights, pieces = build_pieces(
                word[boundary - max_len : boundary + max_len], max_len
            )
            yield from (build_spans(word[start:boundary], rights, lefts), pieces)
            start, rights = boundary, next_rights
        yield build_spans(word[start:], rights, (0,))

    def _covering(
        self, context: bytes, position: int
    ) -> tuple[tuple, tuple, np.ndarray]:
        """Return the left extents, right extents and ID matrix of the pieces covering a byte."""
        matches, by_suffix = {}, self.vocabulary.suffix_pieces
        for right in range(1, position + 1):
            left = 0
            while (
                piece := by_suffix.get(context[position - left : position + right])
            ) is not None:
                if piece != NO_PIECE:
                    matches[left, right] = piece
                left += 1
        matches = matches or {(0, 1): self.vocabulary.byte_pieces[context[position]]}
        lefts, rights = (tuple(sorted(set(extents))) for extents in zip(*matches))
        piece_ids = [
            [matches.get((left, right), NO_PIECE) for right in rights] for left in lefts
        ]
        return lefts, rights, np.array(piece_ids, np.int32)

    def _between(self, chunk: bytes, rights: tuple, lefts: tuple) -> np.ndarray:
        """Return the ID matrix of the spans between the covering pieces at a chunk's two ends."""
        spans = (chunk[right : len(chunk) - left] for right in rights for left in lefts)
        span_ids = [
            self._numbers.setdefault(span, len(self._numbers)) for span in spans
        ]
        return np.reshape(span_ids, (len(rights), -1)) + len(self.vocabulary)

    def symbol_weights(self, log_weights: np.ndarray) -> np.ndarray:
        """Compute the log weight of every symbol from the piece log weights."""
        marginals = word_marginals(self.vocabulary, self.stretches, log_weights)
        return np.concatenate(
            [log_weights, marginals, np.full_like(log_weights[:1], -np.inf)]
        )

    def log_marginals(self, log_weights: np.ndarray) -> list[np.ndarray]:
        """Return each word's log probability, marginalized over all segmentations."""
        weights = self.symbol_weights(log_weights)
        initial = np.zeros_like(log_weights[:1])
        weighted_chains = (
            (weights[symbols] for symbols in chain) for chain in self.chains
        )
        return [
            reduce(_forward_step, matrices, initial)[0] for matrices in weighted_chains
        ]

    def _backwards(
        self, word_index: int, weights: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield a word's matrices in reverse, with each entry's probability given its column."""
        chain = self.chains[word_index]
        sums = list(
            accumulate(
                (weights[symbols] for symbols in chain),
                _forward_step,
                initial=np.zeros(1),
            )
        )
        for i in reversed(range(len(chain))):
            yield chain[i], np.exp(sums[i][:, None] + weights[chain[i]] - sums[i + 1])

    def draw(self, word_index: int, weights: np.ndarray, seed: int) -> np.ndarray:
        """Sample a path of symbols through one word, using `weights` from `symbol_weights`."""
        path, column = [], 0
        uniforms = uniform_from_seeds(~(seed + np.arange(len(self.chains[word_index]))))
        for (symbols, probs), uniform in zip(
            self._backwards(word_index, weights), uniforms
        ):
            cdf = np.cumsum(probs[:, column])
            row = np.searchsorted(cdf, uniform * cdf[-1], "right")
            path.append(symbols[row, column])
            column = row
        return np.array(path[::-1])

    def expected_counts(
        self, log_weights: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each piece, weighting the words by `word_counts`."""
        weights = self.symbol_weights(log_weights)
        counts = np.zeros(len(weights))
        for word_index, state_counts in enumerate(word_counts):
            for symbols, probs in self._backwards(word_index, weights):
                np.add.at(counts, symbols, edge_counts := probs * state_counts)
                state_counts = edge_counts.sum(axis=1)
        piece_counts, span_counts = np.split(counts[:-1], [len(log_weights)])
        return piece_counts + expected_piece_counts(
            self.vocabulary, self.stretches, log_weights, span_counts
        )


def _build_lattices(vocabulary: Vocabulary, words: pa.Array) -> Iterator[tuple]:
    """Yield word indices with a bounded-size lattice (short words) or chains (long words)."""
    sizes = pc.binary_length(words).to_numpy()
    short = np.flatnonzero(sizes <= LONG_WORD_BYTES)
    long = np.flatnonzero(sizes > LONG_WORD_BYTES)
    for batch in bounded_slices(sizes[short], LATTICE_BYTES):
        yield short[batch], Lattice(vocabulary, words.take(short[batch]))
    if len(long):
        yield long, MatrixChains(vocabulary, words.take(long))


def word_marginals(
    vocabulary: Vocabulary, words: pa.Array, log_weights: np.ndarray
) -> np.ndarray:
    """Return each word's log probability over all segmentations, under one or more models."""
    marginals = np.empty((len(words), *log_weights.shape[1:]))
    for indices, lattice in _build_lattices(vocabulary, words):
        marginals[indices] = lattice.log_marginals(log_weights)
    return marginals


def expected_piece_counts(
    vocabulary: Vocabulary,
    words: pa.Array,
    log_weights: np.ndarray,
    word_counts: np.ndarray,
) -> np.ndarray:
    """Return the expected count of each piece in words of any length, weighted by `word_counts`."""
    counts = np.zeros(len(log_weights))
    for indices, lattice in _build_lattices(vocabulary, words):
        counts += lattice.expected_counts(log_weights, word_counts[indices])
    return counts
