"""Package name normalization and search patterns."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's trim removes only U+0020. U+3000 is the highest whitespace code point in Unicode.
WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))
UNKNOWN = "unknown"


def normalize_name(name: Column | str) -> Column:
    """Trim and lowercase a user-supplied name."""
    return F.lower(F.btrim(name, F.lit(WHITESPACE)))


def matches_any_name(name: str, raw_names: Iterable[str]) -> Column:
    """Build a predicate matching any of the normalized user-supplied names. Supports predicate pushdown."""
    return F.col(name).isin([normalize_name(F.lit(raw_name)) for raw_name in raw_names])


def normalize_package_name(name: Column | str) -> Column:
    """Normalize a name as installers do (PEP 503): lowercase it and collapse runs of '-', '_' and '.' to '-'."""
    return F.regexp_replace(F.lower(name), "[-_.]+", "-")


def fill_unknown(value: Column | str) -> Column:
    """Replace nulls with `UNKNOWN` so that reports show missing values as a separate category."""
    return F.coalesce(value, F.lit(UNKNOWN))


def search_regex(term: Column | str) -> Column:
    """Build a prefix-match regex from `term`, treating '_' and '%' as wildcards.

    Each '%' becomes an atomic group that commits to the first match of the text after it.
    LIKE is prone to catastrophic backtracking, so a malicious term with many '%' could stall a task.
    """
    escaped = F.regexp_replace(term, r"[\p{Punct}&&[^_%]]", r"\\$0")
    pattern = F.regexp_replace(F.translate(escaped, "_", "."), "%+([^%]*)", "(?>.*?$1)")
    return F.concat(F.lit(r"(?s)\A"), pattern)
