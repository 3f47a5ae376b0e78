"""Strict JSON validation that runs entirely in the JVM.

Spark's JSON functions stop reading after the first value, so they accept ``{}x`` or two documents in
one file. This module wraps the input in a larger document with random sentinels that the input cannot predict.
The parser finds the sentinels in the expected positions only if the entire input is well-formed.
"""

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    coalesce,
    concat,
    from_json,
    get,
    json_object_keys,
    lit,
    map_entries,
    map_keys,
    octet_length,
    regexp_replace,
    reverse,
    size,
    struct,
    substr,
    substring,
    transform,
    when,
)

from rainshed.functions.binding import evaluate_once

_NO_LIMIT = str(2**31 - 1)
_OPTIONS = {"allowSingleQuotes": "false"} | dict.fromkeys(
    ("maxNestingDepth", "maxNumLen", "maxStringLen"), _NO_LIMIT
)
_STRICT_OPTIONS = _OPTIONS | {
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_rejected",
}
_SENTINEL = secrets.randbits(63)
_STRING_CONTENT = r'[^"\\]*+(?:\\.[^"\\]*+)*+'
_STRING_LITERAL = f'"({_STRING_CONTENT})"'

# The parser rejects member names longer than this, and the limit is not configurable.
_MAX_NAME_LENGTH = 50_000
_LONG_NAME = (
    rf'"(?:[^"\\]|\\.){{{_MAX_NAME_LENGTH // 4}}}+{_STRING_CONTENT}"[ \t\r\n]*+:'
)
_UP_TO_LONG_NAME = (
    rf'\G((?:[^"]++|(?!{_LONG_NAME})"{_STRING_CONTENT}")*+)("{_STRING_CONTENT}")'
)


def _rewrite_long_names(text: Column) -> Column:
    """Split each member with an oversized name into ``_name`` and ``_value`` members, without affecting validity."""
    shortened = regexp_replace(text, _UP_TO_LONG_NAME, '$1"_name":$2,"_value"')
    return when(octet_length(text) > _MAX_NAME_LENGTH, shortened).otherwise(text)


def parse_strict_object(text: Column, fields: str) -> Column:
    """Validate and parse a JSON object in a single pass.

    Return a struct of ``fields`` (DDL), or null if the text is not exactly one object, contains
    NaN, Infinity or an oversized member name, or has a type mismatch in one of the fields.
    """
    sentinel_json = f'{{"_seal":{_SENTINEL}}}'
    wrapped = concat(
        lit(f'{{"_enclosed":[{sentinel_json},'), text, lit(f",{sentinel_json}]}}")
    )
    schema = f"_enclosed array<struct<{fields}, _seal bigint>>, _rejected string"

    def unwrap(parsed: Column) -> Column:
        before, value, after = (
            get(parsed["_enclosed"], position) for position in range(3)
        )
        is_valid = (
            parsed["_rejected"].isNull()
            & (before["_seal"] == _SENTINEL)
            & (after["_seal"] == _SENTINEL)
        )
        return when(is_valid, value.dropFields("_seal"))

    return evaluate_once(from_json(wrapped, schema, _STRICT_OPTIONS), unwrap)


def _is_single_json_value(text: Column) -> Column:
    """Check that the text parses both as a member value and as array content, which only a single value does."""

    def parses_to_sentinel(prefix: str, inner: Column, suffix: str) -> Column:
        wrapped = concat(
            lit(f'{{"_enclosed":{prefix}'),
            inner,
            lit(f'{suffix},"_seal":{_SENTINEL}}}'),
        )
        return from_json(wrapped, "_seal bigint", _OPTIONS)["_seal"].eqNullSafe(
            _SENTINEL
        )

    # Invalidate +INF, -INF and +Infinity, which the parser accepts as numbers. This is harmless inside strings.
    masked = regexp_replace(_rewrite_long_names(text), r"INF|\+Infinity", "?")
    return evaluate_once(
        masked,
        lambda inner: parses_to_sentinel("", inner, "")
        & parses_to_sentinel("[", inner, "]"),
    )


def is_json(text: Column) -> Column:
    """Check whether the text is exactly one JSON value of any type. The result is never null.

    Surrounding whitespace, ``NaN``, ``Infinity`` and ``-Infinity`` are allowed.
    """
    return parse_strict_object(
        text, "_unread string"
    ).isNotNull() | _is_single_json_value(text)


def parse_permissive_object(text: Column, fields: str) -> Column:
    """Parse ``fields`` (DDL) from valid JSON, returning null for fields that are missing or have the wrong type."""
    return from_json(_rewrite_long_names(text), fields, _OPTIONS)


def parse_object_if_valid(text: Column, fields: str) -> Column:
    """Parse ``fields`` (DDL) like :func:`parse_permissive_object`, or return null if the text is not valid JSON."""
    return coalesce(
        parse_strict_object(text, fields),
        when(is_json(text), parse_permissive_object(text, fields)),
    )


def member_names(text: Column) -> Column:
    """Return a valid JSON object's member names, excluding oversized ones, or null for non-objects."""
    # json_object_keys is faster, but needs a fallback for NaN, Infinity and oversized names.
    return coalesce(
        json_object_keys(text),
        map_keys(parse_permissive_object(text, "map<string,string>")),
    )


def prefix_strings(text: Column) -> Column:
    """Prefix every string in valid JSON with ``s``, so that ``"17"`` and ``17`` stay distinct when parsed as text."""
    return regexp_replace(text, _STRING_LITERAL, '"s$1"')


def typed_members(prefixed_json: Column) -> Column:
    """Return the members of a JSON object preprocessed by :func:`prefix_strings`, or null for non-objects.

    Each member is a struct of ``name``, ``json_type`` and ``value``. The value keeps its prefixes, so it can be
    passed back in to read nested objects. Duplicate names resolve to the last occurrence.
    """

    def build_member(entry: Column) -> Column:
        first_char = substring(entry["value"], 1, 1)
        json_type = (
            when(first_char.isNull(), "null")
            .when(first_char == "s", "string")
            .when(first_char == "{", "object")
            .when(first_char == "[", "array")
            .when(first_char.isin("t", "f"), "boolean")
            .otherwise("number")
        )
        name = substr(entry["key"], lit(2))
        return struct(
            name.alias("name"),
            json_type.alias("json_type"),
            entry["value"].alias("value"),
        )

    def deduplicate_by_name(entries: Column) -> Column:
        names = entries["key"]
        all_unique = size(array_distinct(names)) == size(names)
        deduplicated = F.filter(
            entries,
            lambda entry, index: array_position(names, entry["key"]) == index + 1,
        )
        return when(all_unique, entries).otherwise(deduplicated)

    def restore_names(entries: Column) -> Column:
        def restore_key(entry: Column, index: Column) -> Column:
            name = when(
                entry["key"] == "_value", get(entries, index - 1)["value"]
            ).otherwise(entry["key"])
            return entry.withField("key", name)

        return F.filter(
            transform(entries, restore_key), lambda entry: entry["key"] != "_name"
        )

    entries = evaluate_once(
        map_entries(parse_permissive_object(prefixed_json, "map<string,string>")),
        restore_names,
    )
    return transform(evaluate_once(reverse(entries), deduplicate_by_name), build_member)
