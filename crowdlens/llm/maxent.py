"""Numerical routines for a hashed maximum-entropy language model (Mikolov et al., 2011).

Tokens are predicted by a four-level hierarchical softmax, with one level per digit of the token's
code: two for its class and two for the word within that class. The logits at each level are the log
unigram probabilities plus one row of weights per history feature. Rows are indexed by hashing the
feature with the preceding digits, so the model size is independent of the corpus.
"""

import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import zstandard

from crowdlens.llm.batches import enumerate_lists, splitmix64, sizes_to_offsets

FAN_OUT = 32
CLASSES = CODES_PER_CLASS = FAN_OUT**2

# Lookback offsets for each context: a bigram, a trigram and two skip bigrams.
_CONTEXT_OFFSETS = ((1,), (1, 2), (2,), (3,))
# Each context yields a token feature and a class feature; the latter helps with rare tokens.
FEATURES = tuple(
    (kind, lags) for kind in ("token", "class") for lags in _CONTEXT_OFFSETS
)
# Number of features used at each softmax level. The word levels use only the token features.
LEVEL_FEATURES = (8, 8, 4, 4)

# Weights are 16-bit fixed-point multiples of this unit, clipped so their sum cannot overflow.
WEIGHT_UNIT = 2.0**-10
_MAX_WEIGHT = 2**15 // len(FEATURES) - 1

# Table lookups run on blocks of tokens and the softmax on smaller sub-blocks, so that both fit in
# the CPU cache.
_TOKENS_PER_BLOCK = 2**15
_TOKENS_PER_SOFTMAX = 2**11
# Each feature has its own multiplier, so tokens that collide in one are separated by the others.
HASH_FACTORS = splitmix64(np.arange(1, len(FEATURES) + 1)).astype(np.uint32) | 1
NODE_FACTOR = 0x9E3779B1
# Sampling has two stages: pick a chunk of this many outcomes, then an outcome within the chunk.
_CHUNK_SIZE = 8
_CHUNK_BOUNDARY_MATRIX = np.tri(FAN_OUT + 1, FAN_OUT, -1, np.float32)[
    ::_CHUNK_SIZE
].copy()
_CUMSUM_MATRIX = np.tri(_CHUNK_SIZE, dtype=np.float32)[:-1]
# Probability floor for codes with no known token, which keeps their logarithm finite.
_EPSILON = 1e-23
# Damping added to each weight's curvature so that a single token cannot cause a large update.
_PRIOR_CURVATURE = 4


def history_features(
    hashes: np.ndarray, codes: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return a 16-bit hash per feature and token, left-padding each text with a start symbol."""
    _, positions = enumerate_lists(np.diff(offsets))
    symbols = {"token": hashes, "class": (codes // CODES_PER_CLASS).astype(np.uint32)}
    features = np.empty((len(FEATURES), len(codes)), np.uint16)
    for feature, (kind, lags), factor in zip(features, FEATURES, HASH_FACTORS):
        hashed = np.zeros(len(codes), np.uint32)
        for lag in lags:
            hashed += np.where(
                positions >= lag, np.roll(symbols[kind], lag), np.uint32(CLASSES)
            )
            hashed *= factor
        feature[:] = hashed >> 16
    return features


def sample_outcomes(odds: np.ndarray, uniforms: np.ndarray) -> np.ndarray:
    """Sample one column per row of the unnormalized `odds` by inverting the CDF at `uniforms`."""
    rows = np.arange(len(odds))
    boundaries = _CHUNK_BOUNDARY_MATRIX @ odds.T
    thresholds = boundaries[-1] * uniforms
    chunks = (
        (boundaries[1:-1] < thresholds).sum(axis=0, dtype=np.uint8).astype(np.int64)
    )
    thresholds -= boundaries.take(chunks * len(odds) + rows)
    chunk_odds = odds.reshape(-1, _CHUNK_SIZE).take(
        rows * (FAN_OUT // _CHUNK_SIZE) + chunks, axis=0
    )
    return chunks * _CHUNK_SIZE + (_CUMSUM_MATRIX @ chunk_odds.T < thresholds).sum(
        axis=0, dtype=np.uint8
    )


def gradient_step(observed: np.ndarray, expected: np.ndarray) -> np.ndarray:
    """Return each weight's log-likelihood gradient divided by its estimated curvature."""
    return (observed - expected) / ((observed + expected) / 2 + _PRIOR_CURVATURE)


def _parts(count: int, size: int) -> Iterator[slice]:
    return (slice(start, start + size) for start in range(0, count, size))


class _LevelDecisions(NamedTuple):
    """The tokens at a branching node of one level, with their row in each table and their odds."""

    level: int
    tokens: np.ndarray
    outcomes: np.ndarray
    rows: dict[int, np.ndarray]
    odds: Iterator[tuple[slice, np.ndarray]]


@dataclass
class Softmaxes:
    """Hierarchical softmax parameters: the unigram probability of each code and learned weights.

    Weights are stored as multiples of `WEIGHT_UNIT`, with one table per level and feature.
    """

    code_shares: np.ndarray
    weights: np.ndarray

    @classmethod
    def unigram(cls, code_probs: np.ndarray, hash_bits: int) -> "Softmaxes":
        """Create a unigram model with zero weights and 2 ** `hash_bits` rows per table."""
        shape = sum(LEVEL_FEATURES), 2**hash_bits, FAN_OUT
        return cls(
            np.float32(np.maximum(code_probs, _EPSILON)), np.zeros(shape, np.int16)
        )

    def __getstate__(self) -> bytes:
        """Compress the state, since executors keep each step's copy on disk for a while."""
        return zstandard.compress(pickle.dumps((self.code_shares, self.weights)), 1)

    def __setstate__(self, state: bytes) -> None:
        self.code_shares, self.weights = pickle.loads(zstandard.decompress(state))

    def moved(self, step: np.ndarray, rate: float) -> "Softmaxes":
        """Return the model after a `gradient_step`, splitting `rate` among a level's features."""
        scales = np.float32(
            rate / WEIGHT_UNIT / np.repeat(LEVEL_FEATURES, LEVEL_FEATURES)
        )
        updated = np.empty_like(self.weights)
        for table, scale in enumerate(scales):
            unrounded = self.weights[table] + step[table] * scale
            updated[table] = np.rint(unrounded).clip(-_MAX_WEIGHT, _MAX_WEIGHT)
        return Softmaxes(self.code_shares, updated)

    @cached_property
    def _priors(self) -> list[np.ndarray]:
        node_counts = (FAN_OUT**level for level in range(len(LEVEL_FEATURES)))
        return [
            self.code_shares.reshape(count, FAN_OUT, -1).sum(axis=2)
            for count in node_counts
        ]

    @cached_property
    def _forks(self) -> list[np.ndarray]:
        """Per-level mask of nodes with several branches to known tokens; others need no softmax."""
        return [
            (priors > _EPSILON * CLASSES**2).sum(axis=1) > 1 for priors in self._priors
        ]

    def _decisions(
        self, features: np.ndarray, codes: np.ndarray
    ) -> Iterator[_LevelDecisions]:
        table_size = self.weights.shape[1]
        table_offsets = sizes_to_offsets(LEVEL_FEATURES)
        for level, n_features in enumerate(LEVEL_FEATURES):
            prefixes = codes // FAN_OUT ** (len(LEVEL_FEATURES) - 1 - level)
            tokens = np.flatnonzero(self._forks[level].take(prefixes // FAN_OUT))
            prefixes = prefixes.take(tokens).astype(np.int64)
            nodes = prefixes // FAN_OUT
            rows = features[:n_features].take(tokens, axis=1)
            rows += (nodes * NODE_FACTOR >> 16).astype(np.uint16)
            rows &= table_size - 1
            rows_by_table = dict(enumerate(rows, table_offsets[level]))
            odds = self._odds(self._priors[level], nodes, rows_by_table)
            yield _LevelDecisions(
                level, tokens, prefixes & (FAN_OUT - 1), rows_by_table, odds
            )

    def _odds(
        self, priors: np.ndarray, nodes: np.ndarray, rows_by_table: dict
    ) -> Iterator[tuple]:
        """Yield token slices with their unnormalized odds. Each yield overwrites the last array."""
        logit_buffers = np.empty((2, _TOKENS_PER_BLOCK, FAN_OUT), np.int16)
        odds_buffers = np.empty((2, _TOKENS_PER_SOFTMAX, FAN_OUT), np.float32)
        (first_table, first_rows), *other_tables = rows_by_table.items()
        for block in _parts(len(nodes), _TOKENS_PER_BLOCK):
            logits, scratch = logit_buffers[:, : len(nodes[block])]
            # Indices are always in range; mode="clip" lets NumPy write directly into `out`.
            self.weights[first_table].take(
                first_rows[block], axis=0, out=logits, mode="clip"
            )
            for table, rows in other_tables:
                logits += self.weights[table].take(
                    rows[block], axis=0, out=scratch, mode="clip"
                )
            for sub_block in _parts(len(logits), _TOKENS_PER_SOFTMAX):
                token_slice = slice(
                    block.start + sub_block.start, block.start + sub_block.stop
                )
                odds, node_priors = odds_buffers[:, : len(nodes[token_slice])]
                odds[:] = logits[sub_block]
                np.exp(np.multiply(odds, WEIGHT_UNIT, out=odds), out=odds)
                odds *= priors.take(
                    nodes[token_slice], axis=0, out=node_priors, mode="clip"
                )
                yield token_slice, odds

    def log10_gains(self, features: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Return log10(P(token | history) / P(token)) for each token."""
        gains = 1 / self.code_shares.take(codes).astype(float)
        for decisions in self._decisions(features, codes):
            for token_slice, odds in decisions.odds:
                target_odds = odds.take(
                    np.arange(0, odds.size, FAN_OUT) + decisions.outcomes[token_slice]
                )
                gains[decisions.tokens[token_slice]] *= target_odds / np.einsum(
                    "ij->i", odds
                )
        return np.log10(gains)

    def count(
        self,
        features: np.ndarray,
        codes: np.ndarray,
        seeds: np.ndarray,
        counts: np.ndarray,
    ) -> None:
        """Add each weight's observed and expected counts to the two halves of `counts` in place.

        Their difference is the gradient. One outcome, sampled from the model with the token's seed,
        gives an unbiased estimate of the expectation, so a token updates only two cells per row.
        """
        random_bits = splitmix64(seeds).view(np.uint16).reshape(len(seeds), -1)
        table_counts = counts.reshape(2, len(self.weights), -1)
        for decisions in self._decisions(features, codes):
            uniforms = (
                random_bits[:, decisions.level].take(decisions.tokens) + np.float32(0.5)
            ) / 2**16
            sampled, row_starts, indices = np.empty((3, len(uniforms)), np.int64)
            for token_slice, odds in decisions.odds:
                sampled[token_slice] = sample_outcomes(odds, uniforms[token_slice])
            for table, rows in decisions.rows.items():
                np.multiply(rows, FAN_OUT, out=row_starts, dtype=np.int64)
                for acc, outcomes in zip(
                    table_counts[:, table], (decisions.outcomes, sampled)
                ):
                    np.add.at(
                        acc,
                        np.add(row_starts, outcomes, out=indices),
                        acc.dtype.type(1),
                    )
