"""Tokenisation and keyword extraction."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    lit,
    lower,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
)

from crowdlens.functions.arrays import most_frequent
from crowdlens.functions.columns import ColumnOrName, or_blank

# English stop words. Shorter ones are already excluded by MIN_KEYWORD_BYTES.
STOP_WORDS = (
    "and are but can could did does for from had has have may not she should that the they this "
    "was will with would you"
).split()
MIN_KEYWORD_BYTES = 3

# Equivalent to [\p{L}\p{Nd}], but about twice as fast.
_TOKEN_PATTERN = r"\p{javaLetterOrDigit}+"


def fold_case(text: ColumnOrName) -> Column:
    """Lower-case each code point independently.

    `lower` alone would expand a dotted capital I into two code points, and would choose the form
    of sigma by its position in the word.
    """
    normalised = replace(replace(text, lit("İ"), lit("i")), lit("Σ"), lit("σ"))
    return lower(normalised)


def fold_word(word: str) -> str:
    """Lower-case a Python string, such as a dictionary entry, the same way as `fold_case`."""
    return "".join(character.lower()[0] for character in word)


def post_text() -> Column:
    """Concatenate a post's title and full body into the text used for tagging."""
    return concat_ws(" ", "title", "body")


def tokens(text: ColumnOrName) -> Column:
    """Split text into lower-cased runs of Unicode letters and decimal digits; empty for null."""
    return regexp_extract_all(fold_case(or_blank(text)), lit(_TOKEN_PATTERN), 0)


def is_keyword(token: Column, stop_words: Collection[str] = STOP_WORDS) -> Column:
    """Return whether a token meets the minimum length in UTF-8 bytes and is not a stop word."""
    return (octet_length(token) >= MIN_KEYWORD_BYTES) & ~token.isin(list(stop_words))


def keyword_tokens(
    text: ColumnOrName, stop_words: Collection[str] = STOP_WORDS
) -> Column:
    """Return the tokens that qualify as keywords, preserving order and duplicates."""
    return F.filter(tokens(text), lambda token: is_keyword(token, stop_words))


def top_keywords(
    text: ColumnOrName, limit: int, stop_words: Collection[str] = STOP_WORDS
) -> Column:
    """Return the `limit` most frequent keywords in the text."""
    return most_frequent(keyword_tokens(text, stop_words), limit)


def link_host(url: ColumnOrName) -> Column:
    """Extract the lower-cased host of an HTTP(S) URL without a leading 'www.'; '' for others."""
    host = regexp_extract(url, r"(?i)^https?://([^/?#:]*)", 1)
    return regexp_replace(fold_case(host), r"^www\.", "")
