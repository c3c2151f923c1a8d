"""Numeric casts that tolerate dirty input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The branch names a choice-typed number can carry, in resolution order.
CHOICE_BRANCHES = ("double", "int", "long", "float", "decimal")


# Digits with an optional sign, fraction and exponent; no suffixes and no names such as NaN.
_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def lenient_integer(col: Column, type_name: str = "bigint") -> Column:
    """Cast text to an integer type the way a non-ANSI cast would.

    Spaces are removed and a trailing fraction is dropped ('12.7' gives 12,
    '4' gives 4); anything else that does not parse gives NULL.
    """
    text = F.trim(col.cast("string"))
    whole = F.regexp_replace(text, r"^([+-]?\d+)\.\d*$", "$1")
    return whole.try_cast(type_name)


def lenient_double(col: Column) -> Column:
    """Text or number to double; spaces are ignored, and anything but a plain number gives NULL."""
    text = F.trim(col.cast("string"))
    return F.when(text.rlike(_NUMBER), text.try_cast("double"))


def lenient_boolean(col: Column) -> Column:
    """Text to boolean ('true', 'false', 't', 'yes', '1', ...); failures give NULL."""
    return F.trim(col.cast("string")).try_cast("boolean")


def choice_double(text: Column) -> Column:
    """Resolve a number that may arrive as a choice object to one double.

    ``text`` is the JSON text of the value: a number or numeric text gives its
    value; an object gives its first non-NULL branch among double, int, long,
    float and decimal; anything else gives NULL.
    """
    schema = "struct<" + ",".join(f"`{b}`:string" for b in CHOICE_BRANCHES) + ">"
    branches = F.from_json(text, schema)
    from_object = F.coalesce(*[lenient_double(branches[b]) for b in CHOICE_BRANCHES])
    is_object = F.ltrim(text).startswith("{")
    return F.when(is_object, from_object).otherwise(lenient_double(text))


def plain_double(text: Column) -> Column:
    """Only a plain number or numeric text; object-shaped values give NULL."""
    return F.when(~F.ltrim(text).startswith("{"), lenient_double(text))
