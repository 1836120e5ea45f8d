"""Strict JSON parsing, and helpers for the JSON objects that store profile counts and signals."""

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    coalesce,
    concat,
    create_map,
    from_json,
    length,
    lit,
    map_concat,
    map_entries,
    map_from_entries,
    map_keys,
    octet_length,
    schema_of_variant,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)

from crowdlens.functions.columns import ColumnOrName, bind

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
# Randomised per process so that a document cannot close the envelope early by injecting its keys.
_PARTS_KEY, _END_KEY = (f"key_{secrets.token_hex(16)}" for _ in range(2))


def parse_json_strict(json_col: ColumnOrName, value_type: str) -> Column:
    """Parse JSON as the given Spark type into a (`valid`, `value`) struct. Never raises.

    On its own, `from_json` ignores trailing text, accepts an object as a single-element array and
    cannot distinguish `null` from a parse error. Wrapping the document in an envelope prevents
    this: it is valid only if it is immediately followed by the envelope's sentinel key.
    """
    prefix = f'{{"{_PARTS_KEY}":{{"value":'
    suffix = f',"{_END_KEY}":null}}}}'
    schema = f"{_PARTS_KEY} map<string, {value_type}>, corrupt string"
    parsed = from_json(
        concat(lit(prefix), json_col, lit(suffix)), schema, _STRICT_JSON_OPTIONS
    )

    def unwrap_envelope(envelope: Column) -> Column:
        parts = envelope[_PARTS_KEY]
        has_expected_keys = map_keys(parts).eqNullSafe(lit(["value", _END_KEY]))
        is_valid = envelope["corrupt"].isNull() & has_expected_keys
        return struct(
            is_valid.alias("valid"), when(is_valid, parts["value"]).alias("value")
        )

    return bind(parsed, unwrap_envelope)


def parse_object_members(json_col: ColumnOrName) -> Column:
    """Parse a JSON object into (key, variant value) pairs, preserving order and duplicate keys.

    Return an empty array if the input is not a valid JSON object.
    """
    members = map_entries(parse_json_strict(json_col, "map<string, variant>")["value"])
    return coalesce(members, array())


def deduplicate_keys(members: Column) -> Column:
    """Deduplicate object members by key, keeping the last occurrence."""

    def deduplicate(entries: Column) -> Column:
        def keep_last(keys: Column) -> Column:
            return when(size(array_distinct(keys)) == size(keys), entries).otherwise(
                F.filter(
                    entries,
                    lambda entry, index: ~array_contains(
                        F.slice(keys, index + 2, size(keys)), entry["key"]
                    ),
                )
            )

        return bind(entries["key"], keep_last)

    return bind(members, deduplicate)


def parse_object_entries(json_col: ColumnOrName) -> Column:
    """Parse a JSON object into (key, variant value) entries, keeping the last value per key."""
    return deduplicate_keys(parse_object_members(json_col))


def parse_number_map(json_col: ColumnOrName) -> Column:
    """Parse a JSON object's numeric entries into a map. Return an empty map for invalid input."""

    def cast_numeric_value(member: Column) -> Column:
        is_number = schema_of_variant(member["value"]).rlike("^(BIGINT|DECIMAL|DOUBLE)")
        return member.withField(
            "value", when(is_number, member["value"].cast("double"))
        )

    # Fast path: nearly all objects contain only numbers, which parse much faster than variants.
    numeric_members = map_entries(
        parse_json_strict(json_col, "map<string, double>")["value"]
    )
    fallback_members = transform(parse_object_members(json_col), cast_numeric_value)
    members = deduplicate_keys(coalesce(numeric_members, fallback_members))
    return map_from_entries(
        F.filter(members, lambda member: member["value"].isNotNull())
    )


def _quote_json_string(text: Column) -> Column:
    return bind(
        to_json(array(text)),
        lambda encoded: encoded.substr(lit(2), length(encoded) - 2),
    )


def format_json_object(json_col: ColumnOrName) -> Column:
    """A JSON object rewritten like {"8": 1, "10": 2}: shorter keys first, then in byte order."""
    members = transform(
        parse_object_entries(json_col),
        lambda entry: struct(
            octet_length(entry["key"]).alias("length"),
            entry["key"].alias("key"),
            concat(
                _quote_json_string(entry["key"]), lit(": "), to_json(entry["value"])
            ).alias("text"),
        ),
    )
    return concat(lit("{"), array_join(sort_array(members)["text"], ", "), lit("}"))


def set_json_number(json_col: ColumnOrName, key: str, number: Column) -> Column:
    """Set `key` to `number` in a JSON object, preserving all other entries."""
    other_entries = F.filter(
        parse_object_entries(json_col), lambda entry: entry["key"] != key
    )
    replacement = create_map(lit(key), number.cast("variant"))
    return to_json(map_concat(map_from_entries(other_entries), replacement))
