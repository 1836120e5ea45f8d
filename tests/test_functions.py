"""Tests for column expressions against hand-computed values and pure Python references."""

import json
import math
import random
import unicodedata
from collections import Counter
from datetime import UTC, date, datetime
from fractions import Fraction
from itertools import groupby

import pytest
from pyspark.sql.functions import col, lit, unix_seconds

from crowdlens.functions import json_text, scores, text, times
from crowdlens.functions.columns import fraction_sort_keys_desc
from tests.support import BASE_TIME, time_at, column, make_df


def outcomes(spark, data_type: str, inputs, expression) -> dict:
    """Evaluate an expression over column `x` and map each input to its result."""
    df = make_df(spark, f"x {data_type}", [(value,) for value in inputs])
    return dict(zip(inputs, column(df, expression)))


def test_top_keywords_match_hand_computed_values(spark):
    expected = {
        "Rust rust RUST api API zig cloud": ["rust", "api", "cloud", "zig"],
        "AI is the Go of ML": [],
        "Don't GPT-4 snake_case": ["case", "don", "gpt", "snake"],
        "où 中 ab": ["où", "中"],
        "İSTANBUL ΟΔΟΣ": ["istanbul", "οδοσ"],
        "it&#x27;s <a href>2024</a>": ["2024", "href", "x27"],
        "kkk jjj iii hhh ggg fff eee ddd ccc bbb aaa": [
            3 * letter for letter in "abcdefghij"
        ],
        "𝒳 ｚ ²³⁴ ⅣⅤ": ["ｚ", "𝒳"],
        "": [],
        None: [],
    }
    assert outcomes(spark, "string", expected, text.top_keywords("x", 10)) == expected


def test_top_keywords_match_python_reference_on_random_text(spark):
    def is_word_char(character: str) -> bool:
        category = unicodedata.category(character)
        return category.startswith("L") or category == "Nd"

    def reference_keywords(document: str) -> list[str]:
        tokens = (
            "".join(chars)
            for is_word, chars in groupby(text.fold_word(document), is_word_char)
            if is_word
        )
        counts = Counter(
            w for w in tokens if len(w.encode()) > 2 and w not in text.STOP_WORDS
        )
        return sorted(counts, key=lambda word: (-counts[word], word.encode()))[:10]

    rng = random.Random(3)
    alphabet = "theTHE1   _-'İıΣςßẞǅéé中𝒳🚀²٤\n"
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(400))) for _ in range(300)]
    actual = outcomes(spark, "string", texts, text.top_keywords("x", 10))
    assert actual == {document: reference_keywords(document) for document in texts}


def test_top_keywords_does_not_truncate_long_text(spark):
    long_text = " ".join(f"word{i}" for i in range(150_000)) + " zzz zzz"
    actual = outcomes(spark, "string", [long_text], text.top_keywords("x", 2))
    assert actual[long_text] == ["zzz", "word0"]


def test_link_host_extracts_normalized_hostname(spark):
    expected = {
        "HTTPS://WWW.Site.example:8080/a": "site.example",
        "http://www.www.example#top": "www.example",
        "https://wwwx.example?q": "wwwx.example",
        "ftp://site.example": "",
        "see https://site.example": "",
        None: None,
    }
    assert outcomes(spark, "string", expected, text.link_host("x")) == expected


def test_parse_json_strict_rejects_malformed_json_and_type_mismatches(spark):
    valid_docs = [
        '{"n": 1}',
        ' {"n": -0, "other": [{}]}\n',
        "null",
        "{}",
        '{"xs": [1, null], "d": 1}',
    ]
    # Synthetic documents, deliberately corrupted for this test.
    invalid_docs = [
        *[
            None,
            "",
            " ",
            "7",
            '"text"',
            "[]",
            '[{"n": 1}]',
            "{'n': 1}",
            "{n: 1}",
            '﻿{"n": 1}',
        ],
        *['{"n": 1', '{"n": 1}}', '{"n": 1} {}', '{"n": 1}, "more": null', '{"n": 1,}'],
        *[
            '{"n": 1.0}',
            '{"n": 1e2}',
            '{"n": "1"}',
            '{"n": ""}',
            '{"n": 01}',
            '{"n": true}',
        ],
        *[
            '{"n": 9223372036854775808}',
            '{"d": NaN}',
            '{"d": "NaN"}',
            '{"other": Infinity}',
        ],
        *[
            '{"xs": {}}',
            '{"xs": [1, "2"]}',
            '{"other": "a\nb"}',
            '{"other": "\\q"}',
            "{} // end",
        ],
    ]
    parsed = json_text.parse_json_strict(
        "x", "struct<n: bigint, d: double, xs: array<bigint>>"
    )
    expected = dict.fromkeys(valid_docs, True) | dict.fromkeys(invalid_docs, False)
    assert outcomes(spark, "string", expected, parsed["valid"]) == expected


def test_parse_json_strict_rejects_envelope_injection(spark):
    # Synthetic documents crafted to close the parser's JSON envelope early.
    injection_docs = [
        '[1]},"parts":{"value":[2]',
        '[1],"crowdlens:end-of-document":null}} junk',
        "[1]}}",
    ]
    is_valid = json_text.parse_json_strict("x", "array<bigint>")["valid"]
    assert not any(outcomes(spark, "string", injection_docs, is_valid).values())


def test_parse_number_map_keeps_last_value_per_key_if_numeric(spark):
    expected = {
        '{"a": 1, "b": "2", "c": null, "d": [3], "e": true, "f": 1e-5}': [
            ("a", 1),
            ("f", 1e-5),
        ],
        '{"a": 1, "b": 2, "a": 0.1, "b": "gone"}': [("a", 0.1)],
        '{"a": 1} and more': [],
        None: [],
    }
    assert (
        outcomes(spark, "string", expected, json_text.parse_number_map("x")) == expected
    )


def test_doubles_round_trip_through_json_exactly(spark):
    rng = random.Random(5)
    numbers = [rng.random() * 10 ** -rng.randrange(12) for _ in range(500)]
    texts = [json.dumps({"a": number}) for number in numbers]
    actual = outcomes(spark, "string", texts, json_text.parse_number_map("x")["a"])
    assert list(actual.values()) == numbers


def test_format_json_object_sorts_shorter_keys_first(spark):
    expected = {
        '{"10":2,"8":1}': '{"8": 1, "10": 2}',
        '{"é":1,"zz":2,"a\\"":3,"zz":4}': '{"a\\"": 3, "zz": 4, "é": 1}',
        "[1]": "{}",
        None: "{}",
    }
    assert (
        outcomes(spark, "string", expected, json_text.format_json_object("x"))
        == expected
    )


def test_to_rfc3339_uses_utc_and_trims_trailing_fractional_zeros(spark):
    expected = {
        time_at(hours=8, minutes=5, seconds=0.25): "2025-03-01T08:05:00.25Z",
        time_at(seconds=10): "2025-03-01T00:00:10Z",
        time_at(): "2025-03-01T00:00:00Z",
        time_at(microseconds=-1): "2025-02-28T23:59:59.999999Z",
        time_at(days=8, hours=2, minutes=30): "2025-03-09T02:30:00Z",
    }
    assert outcomes(spark, "timestamp", expected, times.to_rfc3339("x")) == expected


def test_from_rfc3339_parses_only_valid_timestamps(spark):
    expected = {
        "2025-03-01T00:00:00.000001999Z": time_at(microseconds=1),
        "2025-03-01t05:30:00+05:30": BASE_TIME,
        "2025-03-01T00:00:00": None,
        "2025-03-01T00:00:00Z\n": None,
        "2025-03-01": None,
        "2025-02-30T00:00:00Z": None,
        "2025-03-01T24:00:00Z": None,
    }
    assert outcomes(spark, "string", expected, times.from_rfc3339(col("x"))) == expected


def test_utc_date_parts_handle_pre_epoch_timestamps(spark):
    df = make_df(
        spark, "x timestamp", [(datetime(1969, 12, 31, 23, 59, 59, 9, tzinfo=UTC),)]
    )
    assert column(df, times.utc_hour("x")) == [23]
    assert column(df, times.utc_date("x")) == [date(1969, 12, 31)]
    assert column(df, times.utc_week("x")) == [date(1969, 12, 29)]


def test_from_epoch_seconds_preserves_large_values_and_clamps_out_of_range(spark):
    limit = times.MAX_EPOCH_SECONDS
    expected = {
        1.74e12: 1_740_000_000_000,
        -1e11: -(10**11),
        1e300: limit,
        -math.inf: -limit,
    }
    timestamp = times.from_epoch_seconds(col("x"))
    for expression in (timestamp, times.from_rfc3339(times.to_rfc3339(timestamp))):
        assert outcomes(spark, "double", expected, unix_seconds(expression)) == expected


def test_activity_consistency(spark):
    expected = {(5,): 0, (): 0, (1, 1): 0.218104, (2, 0, 1): 0.200284, (3,) * 24: 1}
    actual = outcomes(
        spark, "array<bigint>", expected, scores.activity_consistency(col("x"))
    )
    assert actual == pytest.approx(expected, abs=1e-6)
    assert repr(actual[(5,)]) == "0.0"


def test_recency_decays_linearly_and_freshness_exponentially(spark):
    now = lit(BASE_TIME)
    recency = {
        time_at(days=-15): 0.5,
        time_at(hours=-36): 0.95,
        time_at(days=-30): 0,
        time_at(days=1): 1,
    }
    freshness = {
        time_at(hours=-24): 1 / math.e,
        time_at(days=4000): 1,
        time_at(days=-20_000): 0,
    }
    assert outcomes(
        spark, "timestamp", recency, scores.recency("x", now)
    ) == pytest.approx(recency)
    actual = outcomes(spark, "timestamp", freshness, scores.freshness("x", now))
    assert actual == pytest.approx(freshness)


def test_fraction_sort_keys_are_exact_beyond_double_precision(spark):
    base = 2 * 10**12
    pairs = [
        (base + 1, base),
        (base, base - 1),
        (base + 2, base + 1),
        (7, 2),
        (0, 5),
        (1, 3),
    ]
    df = make_df(spark, "n bigint, d bigint", pairs)
    sorted_df = df.orderBy(*fraction_sort_keys_desc(col("n"), col("d")))
    assert [tuple(row) for row in sorted_df.collect()] == sorted(
        pairs, key=lambda p: -Fraction(*p)
    )
