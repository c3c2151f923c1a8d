"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def clean_text(col: Column) -> Column:
    """Remove leading and trailing spaces; an empty result becomes NULL.

    Only the space character is removed (Spark's ``trim``), so tabs and other
    whitespace survive, and case and Unicode are left alone.
    """
    return F.nullif(F.trim(col), F.lit(""))


def is_blank(col: Column) -> Column:
    """True for a non-NULL value that is empty after removing spaces."""
    return col.isNotNull() & (F.trim(col) == F.lit(""))


def repair_utf8(col: Column) -> Column:
    """Replace every invalid UTF-8 byte sequence with U+FFFD.

    Valid text is returned unchanged, so applying it twice equals applying it
    once.  This stands in for a warehouse load option that accepts bad bytes.
    """
    return F.make_valid_utf8(col)
