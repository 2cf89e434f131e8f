"""Column expressions for tokenisation, keyword matching and category encoding."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    create_map,
    lit,
    lower,
    regexp_extract_all,
    substring,
    try_element_at,
    upper,
)

from foreglass.functions.columns import ColumnOrName, as_column

# A token is a run of two or more letters, digits or underscores, in any Unicode script.
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"


def has_text(text: ColumnOrName) -> Column:
    """Return true unless the text is null or empty. Whitespace-only text counts as non-empty."""
    text = as_column(text)
    return text.isNotNull() & (text != "")


def tokens(text: ColumnOrName) -> Column:
    """Split text into lowercase tokens, preserving order. Null text yields an empty array."""
    lowercased = lower(coalesce(as_column(text), lit("")))
    return regexp_extract_all(lowercased, lit(TOKEN_PATTERN), 0)


def preview(text: ColumnOrName, length: int) -> Column:
    """Return the first ``length`` characters of the text, for display alongside a result."""
    return substring(as_column(text), 1, length)


def keyword_flag(text: ColumnOrName, keyword: str) -> Column:
    """Return 1 if the text contains the keyword (case-insensitive), else 0."""
    return coalesce(
        lower(as_column(text)).contains(keyword.lower()).cast("int"), lit(0)
    )


def encode_category(category: ColumnOrName, codes: Mapping[str, object]) -> Column:
    """Encode a category using a small lookup map. Unknown categories become null."""
    lookup_map = create_map(*[lit(item) for pair in codes.items() for item in pair])
    return try_element_at(lookup_map, as_column(category))


def canonical_category(
    text: ColumnOrName, aliases: Mapping[str, str], default: str
) -> Column:
    """Map aliases to canonical names, ignoring case but not whitespace. Null and unmatched values get ``default``."""
    uppercase_aliases = {alias.upper(): name for alias, name in aliases.items()}
    return coalesce(
        encode_category(upper(as_column(text)), uppercase_aliases), lit(default)
    )
