"""Parse and encode URL query strings.

Spark's `parse_url` returns only the first value of a repeated key and fails on a URL with any
malformed escape. Browsers send both, so values are extracted with regular expressions instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def query_string(url: Column | str) -> Column:
    """Extract the query string, or return an empty string if the URL is null or has no query."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"\A[^?#]*+\?([^#]*)", 1)


def decode_component(text: Column) -> Column:
    """Decode a form-encoded value. Malformed escapes are preserved and invalid UTF-8 becomes U+FFFD."""
    well_formed = F.regexp_replace(text, "%(?![0-9A-Fa-f]{2})", "%25")
    # Java replaces an encoded surrogate with a single U+FFFD, whereas Unicode recommends one per byte.
    decoded = F.url_decode(F.regexp_replace(well_formed, "(?i)%ED(?=%[AB])", "%FF"))
    return F.when(text.contains("%") | text.contains("+"), decoded).otherwise(text)


def encode_component(text: Column) -> Column:
    """Form-encode a value. Only letters, digits and '-._~' are left unescaped, and a space becomes '+'."""
    return F.replace(
        F.replace(F.url_encode(text), F.lit("*"), F.lit("%2A")),
        F.lit("%7E"),
        F.lit("~"),
    )


def _value_pattern(key: str) -> str:
    """Build a regex that captures a non-empty value of `key`, allowing percent-encoded characters in the key."""
    key_pattern = "".join(f"(?:{char}|(?i:%{ord(char):02X}))" for char in key)
    return rf"(?:\A|&){key_pattern}=([^&]+)"


def query_values(query: Column | str, key: str) -> Column:
    """Return all non-empty values of `key`, decoded, preserving order and duplicates."""
    return F.transform(
        F.regexp_extract_all(query, F.lit(_value_pattern(key)), 1), decode_component
    )


def first_query_value(query: Column | str, key: str) -> Column:
    """Return the first non-empty value of `key`, decoded, or null if there is none."""
    return F.get(query_values(query, key), 0)
