"""Strict JSON parsing on top of ``from_json``.

Objects are parsed into maps, which preserve duplicate keys in their original order.
``from_json`` ignores trailing content, so it would accept ``{} junk``. To reject this, the input
is wrapped in an array that ends with a sentinel object, and is valid only if the sentinel is parsed.
``from_json`` would also convert decimals to doubles, so they are encoded as strings with markers.
The sentinel and markers include a checksum of the input, so the input cannot forge them.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    concat,
    exists,
    from_json,
    get,
    get_json_object,
    isnull,
    lit,
    octet_length,
    regexp_replace,
    replace,
    schema_of_variant,
    sha2,
    size,
    substring,
    substring_index,
    to_json,
    transform,
    transform_values,
    try_element_at,
    when,
)

from footfall.functions.text import literal_map

_WHITESPACE_CHARS = " \t\r\n"
_WHITESPACE = r"[ \t\r\n]"
_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_SENTINEL_KEY = "seal"
_CHECKSUM_LENGTH = 32
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Matches up to the next boundary between concatenated objects, ignoring string contents.
_UP_TO_NEXT_OBJECT = (
    rf'\G((?:[^"}}]++|{_STRING}|\}}(?!{_WHITESPACE}*+\{{))*+\}}{_WHITESPACE}*+)(?=\{{)'
)

# Matches up to the next numeric value that is not a plain integer, ignoring string contents.
_INTEGER = r"(?:0|-?[1-9]\d*+)(?![.eE\d])"
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
_UP_TO_NEXT_DECIMAL = (
    rf'\G((?:[^"\d-]++|{_STRING}|{_INTEGER})*+)({_NUMBER})(?!{_WHITESPACE}*+:)'
)

# Maps Spark variant types to JSON type names.
_JSON_TYPES = {
    "STRING": "string",
    "BIGINT": "number",
    "DECIMAL": "number",
    "DOUBLE": "number",
    "BOOLEAN": "boolean",
    "VOID": "null",
    "OBJECT": "object",
    "ARRAY": "array",
}


def trim_json(text: Column) -> Column:
    """Trim leading and trailing JSON whitespace."""
    return btrim(text, lit(_WHITESPACE_CHARS))


def is_enclosed(text: Column) -> Column:
    """Return whether trimmed text is wrapped in ``{}`` or ``[]``, without validating the contents."""
    return (text.startswith("{") & text.endswith("}")) | (
        text.startswith("[") & text.endswith("]")
    )


def _bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return transform(array(value), func)[0]


def _checksum(text: Column | str) -> Column:
    return substring(sha2(text, 256), 1, _CHECKSUM_LENGTH)


def _sentinel_json(checksum: Column) -> Column:
    return concat(lit(f',{{"{_SENTINEL_KEY}":"'), checksum, lit('"}'))


def _is_sentinel(element: Column, checksum: Column) -> Column:
    return element[_SENTINEL_KEY].cast("string") == checksum


def _parse_with_sentinel(
    objects: Column | str, checksum: Column, value_type: str
) -> Column:
    array_json = concat(lit("["), objects, _sentinel_json(checksum), lit("]"))
    return from_json(
        array_json, f"array<map<string,{value_type}>>", _STRICT_JSON_OPTIONS
    )


def _mark_decimals(text: Column | str, checksum: Column) -> Column:
    replacement = concat(lit('$1"'), checksum, lit("$2 "), checksum, lit('"'))
    return regexp_replace(text, _UP_TO_NEXT_DECIMAL, replacement)


def _restore_decimals(value: Column, checksum: Column) -> Column:
    """Strip the markers from a parsed value to restore its original decimal literals."""
    prefix = checksum
    suffix = concat(lit(" "), checksum)
    quote = lit('"')
    for marker in (concat(suffix, quote), suffix, concat(quote, prefix), prefix):
        value = replace(value, marker)
    return value


def _parse_array_objects(text: Column, checksum: Column) -> Column:
    def strip_sentinel(parsed: Column) -> Column:
        last = try_element_at(parsed, lit(-1))
        is_well_formed = _is_sentinel(last, checksum) & ~exists(parsed, isnull)
        return when(is_well_formed, F.slice(parsed, 1, size(parsed) - 1))

    def parse(inner_text: Column) -> Column:
        objects = _bind(
            _parse_with_sentinel(inner_text, checksum, "string"), strip_sentinel
        )
        return when(inner_text == "", array()).otherwise(objects)

    # Slice by bytes, since a character-based substring has to scan the whole string.
    inner_bytes = substring(text.cast("binary"), 2, octet_length(text) - 2)
    return _bind(trim_json(inner_bytes.cast("string")), parse)


def _parse_concatenated_objects(text: Column, checksum: Column) -> Column:
    """Parse concatenated objects, adding a sentinel after each to detect commas between them."""
    separator = concat(_sentinel_json(checksum), lit(","))

    def parse(delimited: Column) -> Column:
        expected_count = (octet_length(delimited) - octet_length(text)) / octet_length(
            separator
        ) + 1

        def strip_sentinels(parsed: Column) -> Column:
            objects = F.filter(parsed, lambda _, i: i % 2 == 0)
            sentinels = F.filter(
                parsed,
                lambda element, i: (i % 2 == 1) & _is_sentinel(element, checksum),
            )
            is_well_formed = (size(sentinels) == expected_count) & (
                size(parsed) == 2 * size(sentinels)
            )
            return when(is_well_formed, objects)

        return _bind(
            _parse_with_sentinel(delimited, checksum, "string"), strip_sentinels
        )

    replacement = concat(lit("$1"), separator)
    return _bind(regexp_replace(text, _UP_TO_NEXT_OBJECT, replacement), parse)


def parse_json_objects(body: Column) -> Column:
    """Parse a JSON array of objects or concatenated JSON objects; return null for other input.

    Each object becomes a string-to-string map, with non-string values as JSON text. Numbers
    keep their original digits.
    """

    def parse(text: Column, checksum: Column) -> Column:
        def restore_fields(fields: Column) -> Column:
            return transform_values(
                fields, lambda _, value: _restore_decimals(value, checksum)
            )

        def restore_objects(objects: Column) -> Column:
            return when(
                text.contains(checksum), transform(objects, restore_fields)
            ).otherwise(objects)

        array_case = when(
            text.startswith("[") & text.endswith("]"),
            _parse_array_objects(text, checksum),
        )
        objects = array_case.when(
            text.startswith("{"), _parse_concatenated_objects(text, checksum)
        )
        return _bind(objects, restore_objects)

    def mark_and_parse(checksum: Column) -> Column:
        return _bind(
            _mark_decimals(trim_json(body), checksum),
            lambda text: parse(text, checksum),
        )

    return _bind(_checksum(body), mark_and_parse)


def parse_object_members(text: Column | str) -> Column:
    """Parse a single well-formed JSON object into a map of variants; return null for other input.

    Looking up a duplicate key returns its first value.
    """

    def parse(checksum: Column) -> Column:
        def strip_sentinel(parsed: Column) -> Column:
            is_well_formed = (size(parsed) == 2) & _is_sentinel(
                get(parsed, 1), checksum
            )
            return when(is_well_formed, get(parsed, 0))

        return _bind(_parse_with_sentinel(text, checksum, "variant"), strip_sentinel)

    return _bind(_checksum(text), parse)


def string_value(value: Column) -> Column:
    """Return a variant's string value, or an empty string for other types."""
    return when(schema_of_variant(value) == "STRING", value.cast("string")).otherwise(
        ""
    )


def int_value(value: Column) -> Column:
    """Return a variant's value if it is an integer literal that fits in 32 bits, else null."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast("int"))


def json_type(value: Column) -> Column:
    """Return a variant's JSON type: string, number, boolean, null, object or array."""
    spark_type = substring_index(
        substring_index(schema_of_variant(value), "<", 1), "(", 1
    )
    return literal_map(_JSON_TYPES)[spark_type]


def member_json(text: Column | str, members: Column, name: str) -> Column:
    """Return a member of the object in ``text`` as JSON text, or null if it is missing.

    Variants sort keys and normalize numbers, so affected values are extracted from the raw text.
    """

    def extract_from_text(checksum: Column) -> Column:
        return _restore_decimals(
            get_json_object(_mark_decimals(text, checksum), f"$.{name}"), checksum
        )

    is_string_or_null = schema_of_variant(members[name]).isin("STRING", "VOID")
    variant_case = when(is_string_or_null, to_json(members[name]))
    return variant_case.when(
        members[name].isNotNull(), _bind(_checksum(text), extract_from_text)
    )
