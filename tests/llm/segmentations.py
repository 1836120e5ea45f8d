"""Brute-force reference implementation of text segmentation."""

from collections.abc import Iterator

from crowdlens.llm.lattice import Vocabulary


def all_segmentations(vocabulary: Vocabulary, text: str) -> list[list[int]]:
    """Return every segmentation of the space-prefixed text, each as a list of piece IDs."""
    fallback_ids = set(vocabulary.byte_pieces)
    pieces = enumerate(vocabulary.spellings.to_pylist())
    piece_to_id = {piece.decode(): i for i, piece in pieces if i not in fallback_ids}

    def segment(suffix: str) -> Iterator[list[int]]:
        if not suffix:
            yield []
        elif suffix[0] not in piece_to_id:
            head = [int(vocabulary.byte_pieces[byte]) for byte in suffix[0].encode()]
            yield from (head + tail for tail in segment(suffix[1:]))
        for size in range(1, len(suffix) + 1):
            if suffix[:size] in piece_to_id:
                yield from (
                    [piece_to_id[suffix[:size]], *tail]
                    for tail in segment(suffix[size:])
                )

    return list(segment(f" {text}"))
