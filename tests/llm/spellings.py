"""Reference implementation that groups spelling variants by pairwise comparison."""

from collections import defaultdict
from os.path import commonprefix


def is_one_edit_apart(left: str, right: str) -> bool:
    shorter, longer = sorted([left, right], key=len)
    prefix_len = len(commonprefix([shorter, longer]))
    return (
        shorter != longer
        and longer[prefix_len + 1 :]
        == shorter[prefix_len + (len(shorter) == len(longer)) :]
    )


def expected_variant_rows(counts: dict[str, int], ratio: int = 10) -> list[tuple]:
    """Return the expected (word, form, root, n, n_near, form_n) rows in sorted order."""
    words_by_length = defaultdict(list)
    for word in counts:
        words_by_length[len(word)].append(word)

    def find_neighbours(word: str) -> list[str]:
        candidates = (
            other
            for delta in (-1, 0, 1)
            for other in words_by_length[len(word) + delta]
        )
        return [other for other in candidates if is_one_edit_apart(word, other)]

    neighbours = {word: find_neighbours(word) for word in counts}
    corrections = {}
    for word, variants in neighbours.items():
        most_frequent = min(
            variants, key=lambda variant: (-counts[variant], variant), default=None
        )
        corrections[word] = (
            most_frequent
            if counts.get(most_frequent, 0) >= ratio * counts[word]
            else None
        )

    def find_root(word: str) -> str:
        return find_root(corrections[word]) if corrections[word] else word

    return sorted(
        (
            word,
            form,
            find_root(word),
            counts[word],
            len(neighbours[word]),
            counts.get(form),
        )
        for word, form in corrections.items()
    )
