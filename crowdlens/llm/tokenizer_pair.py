"""Encode texts with two public tokenizers at once: a byte-level BPE (A) and a SentencePiece (B).

Texts are split into chunks at token boundaries guaranteed by both tokenizers, and each task encodes
a distinct chunk only once. This yields the same ids as encoding the whole text at a fraction of the
cost, and neither library has to hold a long document in memory.
"""

import json
import os
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from crowdlens.functions.columns import ColumnOrName
from crowdlens.llm.batches import (
    SPACE,
    binary_array,
    bounded_slices,
    flatten_binary_array,
    list_array,
    sizes_to_offsets,
    apply_text_udf,
    struct_array,
    sum_lists,
)
from crowdlens.llm.tokenizer_files import read_tokenizer_file

ENCODED_FIELDS = "a_ids: array<int>, b_ids: array<int>"

# Appending this to a serialised SentencePiece model disables `normalizer_spec.add_dummy_prefix`.
_NO_DUMMY_PREFIX_PROTO = b"\x1a\x02\x18\x00"
# The last UTF-8 byte of each non-ASCII whitespace character.
_MULTIBYTE_SPACE_LAST_BYTES = [*range(0x80, 0x8B), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF]
_BYTES_PER_CALL = 2**15
_BYTES_PER_SLICE = 2**20
_REMEMBERED_BYTES = 2**21


class TokenizerPair(NamedTuple):
    """Both tokenizers, their id-to-bytes lookups, and the byte pairs that are safe to split."""

    a: Tokenizer
    b: SentencePieceProcessor
    a_bytes: pa.Array
    b_bytes: pa.Array
    cuts: np.ndarray


def _byte_level_token_bytes(tokenizer: Tokenizer) -> list[bytes]:
    """Return each token's bytes. Printable Latin-1 maps to itself, U+0100 onwards to the rest."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != SPACE
    ]
    non_printable = sorted(set(range(256)) - set(printable))
    to_latin1 = {256 + index: byte for index, byte in enumerate(non_printable)}
    tokens = (
        tokenizer.id_to_token(token_id) or ""
        for token_id in range(tokenizer.get_vocab_size())
    )
    return [token.translate(to_latin1).encode("latin-1", "replace") for token in tokens]


def _sentencepiece_token_bytes(model: SentencePieceProcessor) -> list[bytes]:
    def id_to_bytes(token_id: int) -> bytes:
        piece = model.id_to_piece(token_id)
        if model.is_byte(token_id):
            return bytes.fromhex(piece.removeprefix("<0x").removesuffix(">"))
        return piece.replace("▁", " ").encode()

    return [id_to_bytes(token_id) for token_id in range(model.get_piece_size())]


def _build_safe_split_table(b_tokens: list[bytes]) -> np.ndarray:
    """Flag the byte pairs that A's pattern always splits and that no token of B contains."""
    is_letter, is_digit, is_space = (
        np.array([predicate(bytes([byte])) for byte in range(256)])
        for predicate in (bytes.isalpha, bytes.isdigit, bytes.isspace)
    )
    is_ascii = np.arange(256) < 128
    maybe_space = is_space | np.isin(range(256), _MULTIBYTE_SPACE_LAST_BYTES)
    can_split = np.outer(is_letter, is_ascii & ~is_letter) | np.outer(
        is_digit, is_ascii & ~is_digit
    )
    can_split |= np.outer(~maybe_space, is_space)
    for left, right in {pair for token in b_tokens for pair in zip(token, token[1:])}:
        can_split[left, right] = False
    return can_split


def load_tokenizer_pair(
    a_path: str | None = None, b_path: str | None = None
) -> TokenizerPair:
    """Load A from a tokenizer.json with the byte-level split pattern, B from a SentencePiece model.

    Neither may normalise the text, since tokens are aligned by their bytes.
    """
    a_data = read_tokenizer_file(a_path, "byte_bpe_50k.json")
    config = json.loads(a_data)
    expected = {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}
    if (
        config["normalizer"]
        or not expected.items() <= (config["pre_tokenizer"] or {}).items()
    ):
        raise ValueError("tokenizer A must be a byte-level BPE without a normalizer")
    b_data = read_tokenizer_file(b_path, "piece_bpe_32k.model") + _NO_DUMMY_PREFIX_PROTO
    a = Tokenizer.from_buffer(a_data)
    b = SentencePieceProcessor(model_proto=b_data)
    a_tokens = _byte_level_token_bytes(a)
    b_tokens = _sentencepiece_token_bytes(b)
    if b"".join(b_tokens[token_id] for token_id in b.encode(" a  a ")) != b" a  a ":
        raise ValueError("tokenizer B must keep white space as it is")
    return TokenizerPair(
        a, b, pa.array(a_tokens), pa.array(b_tokens), _build_safe_split_table(b_tokens)
    )


def _split_into_chunks(
    texts: pa.Array, can_split: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Return the chunks of the space-prefixed texts and per-text offsets. '' yields no chunks."""
    data, offsets = flatten_binary_array(texts)
    sizes = np.diff(offsets)
    data = np.insert(data, offsets[:-1][sizes > 0], SPACE)
    offsets = sizes_to_offsets(sizes + (sizes > 0))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = can_split[data[:-1], data[1:]]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return binary_array(data, boundaries), np.searchsorted(boundaries, offsets)


def _encode_chunks(pair: TokenizerPair, chunks: pa.Array) -> tuple[pa.Array, pa.Array]:
    # A task has one core, and the setting for special tokens does not survive pickling.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    pair.a.encode_special_tokens = True
    ids_type = pa.list_(pa.int32())
    a_ids = [pa.array([], ids_type)]
    b_ids = [pa.array([], ids_type)]
    for batch_slice in bounded_slices(
        pc.binary_length(chunks).to_numpy(), _BYTES_PER_CALL
    ):
        texts = [
            chunk.decode(errors="replace") for chunk in chunks[batch_slice].to_pylist()
        ]
        encodings = pair.a.encode_batch_fast(texts, add_special_tokens=False)
        a_ids.append(pa.array([encoding.ids for encoding in encodings], ids_type))
        b_ids.append(pa.array(pair.b.encode(texts, num_threads=1), ids_type))
    return pa.concat_arrays(a_ids), pa.concat_arrays(b_ids)


def _round_trip_mismatches(
    chunks: pa.Array, ids: pa.Array, token_bytes: pa.Array
) -> np.ndarray:
    """Return a mask of the chunks whose tokens do not decode to the original bytes."""
    data, token_offsets = flatten_binary_array(token_bytes.take(ids.values))
    decoded = binary_array(data, token_offsets[ids.offsets.to_numpy()])
    return pc.not_equal(decoded, chunks).to_numpy(zero_copy_only=False)


class _ChunkEncoder:
    """Chunk encoder with a bounded cache of the first chunks seen, typically the most frequent."""

    def __init__(self, pair: TokenizerPair):
        self.pair, self.known = pair, None

    def encode(self, chunks: pa.Array) -> pa.Array:
        """Encode distinct chunks as structs of ids, with `faulty` marking a failed round trip."""
        cache = self._encoded(chunks[:0]) if self.known is None else self.known
        chunk_indices = (
            pc.index_in(cache.field("chunk"), chunks).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(chunks), -1)
        cache_indices[chunk_indices[chunk_indices >= 0]] = np.flatnonzero(
            chunk_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(cache) + np.arange(len(misses))
        updated_cache = pa.concat_arrays([cache, self._encoded(chunks.take(misses))])
        if (
            len(flatten_binary_array(updated_cache.field("chunk"))[0])
            <= _REMEMBERED_BYTES
        ):
            self.known = updated_cache
        return updated_cache.take(cache_indices)

    def _encoded(self, chunks: pa.Array) -> pa.Array:
        pair = self.pair
        a_ids, b_ids = _encode_chunks(pair, chunks)
        is_faulty = _round_trip_mismatches(
            chunks, a_ids, pair.a_bytes
        ) | _round_trip_mismatches(chunks, b_ids, pair.b_bytes)
        return struct_array(chunk=chunks, a_ids=a_ids, b_ids=b_ids, faulty=is_faulty)


def encode_both(pair: TokenizerPair, text: ColumnOrName = "text") -> Column:
    """Encode the text, prefixed with a space, as a struct of `a_ids` and `b_ids`.

    Special tokens are treated as plain text. Both lists are empty if the text is null or empty, or
    if either tokenizer fails to round-trip it byte for byte, as with a text containing U+2581.
    """
    encoder = _ChunkEncoder(pair)

    def encode_batch(batch: pa.RecordBatch) -> pa.Array:
        chunks, offsets = _split_into_chunks(batch["text"], pair.cuts)
        dict_array = chunks.dictionary_encode()
        encoded = encoder.encode(dict_array.dictionary)
        indices = dict_array.indices.to_numpy()
        is_faulty = encoded.field("faulty").to_numpy(zero_copy_only=False)
        is_valid = ~sum_lists(is_faulty[indices], offsets)
        sizes = np.diff(offsets)
        valid_indices = indices[np.repeat(is_valid, sizes)]
        valid_offsets = sizes_to_offsets(sizes * is_valid)

        def concat_ids_by_text(field_name: str) -> pa.Array:
            chunk_ids = encoded.field(field_name).take(valid_indices)
            return list_array(
                chunk_ids.values, chunk_ids.offsets.to_numpy()[valid_offsets]
            )

        return struct_array(
            a_ids=concat_ids_by_text("a_ids"), b_ids=concat_ids_by_text("b_ids")
        )

    return apply_text_udf(
        encode_batch, f"struct<{ENCODED_FIELDS}>", text, _BYTES_PER_SLICE
    )
