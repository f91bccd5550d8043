"""Text and number helpers used by ingest, search and the live view."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regular expression for a maximal run of Unicode letters and digits;
# brand and model matching compares these tokens case-insensitively.
TOKEN_PATTERN = r"[\p{L}\p{N}]+"


def strip_text(col: Column) -> Column:
    """Remove surrounding white space (spaces, tabs, newlines), unlike ``trim``."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def remove_spaces(col: Column) -> Column:
    """Delete every space character, e.g. ``'7 250 $'`` -> ``'7250$'``."""
    return F.replace(col, F.lit(" "), F.lit(""))


def first_integer(col: Column) -> Column:
    """The first run of digits with an optional sign, as a double; NULL if none."""
    return F.regexp_substr(col, F.lit(r"[+-]?[0-9]+")).try_cast("double")


def numeric_attribute(col: Column) -> Column:
    """A labelled numeric attribute: spaces deleted, then the first integer."""
    return first_integer(remove_spaces(col))


def tokens(col: Column) -> Column:
    """Lower-cased letter/digit tokens of a text column (NULL stays NULL)."""
    return F.regexp_extract_all(F.lower(col), F.lit(TOKEN_PATTERN), 0)


def split_list(col: Column) -> Column:
    """Split a comma list, trimming white space around entries; drop empty ones."""
    parts = F.split(col, r"\s*,\s*")
    return F.filter(F.transform(parts, lambda p: strip_text(p)), lambda p: p != F.lit(""))


def decimal_number(col: Column) -> Column:
    """Text read as a double when it is a decimal number, NaN or Infinity.

    Surrounding spaces are ignored; anything else (words, hex, empty) is NULL.
    """
    text = F.trim(col)
    pattern = r"^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity)$"
    return F.when(text.rlike(pattern), text.try_cast("double"))


def no_nan(col: Column) -> Column:
    """NaN becomes NULL; other values pass."""
    return F.when(~F.isnan(col), col)


def link_fingerprint(link: Column) -> Column:
    """Listing identity: lowercase hex SHA-256 of the stripped link."""
    return F.sha2(strip_text(link), 256)
