"""Corpus table definitions and column expressions shared by the text operators."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from downbeat.sources.logs import Source

DOCUMENTS = Source(
    "documents", "doc_id long, text string, lang string, source string, n_chars long"
)
PAGES = Source("pages", "page_id long, url string, html string")
LABELS = Source("labels", "doc_id long, quality int, toxic int")
BENCHMARK = Source("benchmark", "item_id long, text string")

DOCUMENT_KEY = "struct<doc_id: long, text_hash: long>"
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def clean_text(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def document_key() -> Column:
    """Build a join key from the document id and text hash, so joins work even with null or duplicate ids."""
    # Match the stored key type exactly: a cast in the join would prevent reuse of the existing partitioning.
    return F.struct("doc_id", F.xxhash64(clean_text())).cast(DOCUMENT_KEY)


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only. Pure ASCII text uses `lower`, which is equivalent and much faster."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def url_host(url: Column) -> Column:
    """Extract the lowercased host, between the first `://` and the next `/`, `?` or `#`. Empty if there is no `://`."""
    return lower_ascii(F.regexp_extract(url, _HOST_AND_PATH, 1))


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to `?` or `#`. Empty if there is no `://`."""
    return F.regexp_extract(url, _HOST_AND_PATH, 2)
