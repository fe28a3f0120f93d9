"""Column expressions for strings, URLs and IP addresses."""

import string
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    create_map,
    get,
    lit,
    md5,
    regexp_extract,
    regexp_replace,
    split,
    substring_index,
    translate,
    try_url_decode,
    when,
)

_UUID = r"^\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}\z"
_IPV4 = r"^((?:\d{1,3}\.){3})\d{1,3}\z"
_BAD_PERCENT_ESCAPE = r"%(?!\p{XDigit}{2})"
_REPLACEMENT_CHARACTER = "\N{REPLACEMENT CHARACTER}"


def or_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def if_empty(text: Column, fallback: Column | str) -> Column:
    """Return ``text``, or ``fallback`` if it is null or empty."""
    return when(text != "", text).otherwise(fallback)


def literal_map(mapping: Mapping[str, str]) -> Column:
    """Build a map literal. Looking up a missing key returns null."""
    return create_map(*[lit(text) for pair in mapping.items() for text in pair])


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only, so that non-ASCII letters cannot be folded into ASCII."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def is_uuid(text: Column) -> Column:
    return text.rlike(_UUID)


def deterministic_uuid(*key_columns: Column | str) -> Column:
    """Derive a UUID from a row's key columns, so the id is stable across load retries."""
    return regexp_replace(
        md5(concat_ws(":", *key_columns)),
        "(.{8})(.{4}).(.{3}).(.{3})(.{12})",
        "$1-$2-3$3-8$4-$5",
    )


def url_path(url: Column | str) -> Column:
    """Return the part of the URL before the first ``?``."""
    return substring_index(url, "?", 1)


def url_query(url: Column | str) -> Column:
    """Return the part of the URL after the first ``?``, or an empty string if there is none."""
    return or_empty(get(split(url, r"\?", 2), 1))


def query_parameter(query: Column | str, name: str) -> Column:
    """Return a parameter's first value, URL-decoded. Fall back to the raw value if decoding fails."""
    raw_value = regexp_extract(query, rf"(?:^|&)\Q{name}\E=([^&]*)", 1)
    decoded = try_url_decode(raw_value)
    # Spark decodes invalid UTF-8 bytes to the replacement character instead of failing.
    has_invalid_utf8 = decoded.contains(_REPLACEMENT_CHARACTER) & ~raw_value.rlike(
        f"(?i)%EF%BF%BD|{_REPLACEMENT_CHARACTER}"
    )
    return when(
        raw_value.rlike(_BAD_PERCENT_ESCAPE) | has_invalid_utf8, raw_value
    ).otherwise(decoded)


def ipv4_prefix(ip: Column) -> Column:
    """Zero the last octet of an IPv4 address; return an empty string for other input."""
    return when(ip.rlike(_IPV4), regexp_replace(ip, _IPV4, "$1\\0")).otherwise("")
