"""Rows from JSON lists: one row per object, with typed fields.

The list is parsed once into a variant, which keeps text, numbers and objects
apart, so a text that merely looks like an object is not taken for one.
A list with a key repeated inside one object does not parse as a variant; it is
written anew with the key's last value, and its fractions as doubles.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _with_last_values(text: str | None) -> str | None:
    try:
        return None if text is None else json.dumps(json.loads(text))
    except (ValueError, RecursionError):
        return None


def explode_objects(rows: DataFrame, source: str, position: str, item: str) -> DataFrame:
    """One row per object in the JSON list ``source``, with its place in the list from 1.

    Elements that are not objects give no row but count as places; text that
    is not a list gives no row.
    """
    parsed = F.try_parse_json(source)
    rewritten = F.udf(_with_last_values, "string", useArrow=False)
    again = F.try_parse_json(rewritten(F.when(parsed.isNull(), F.col(source))))
    elements = F.posexplode(F.coalesce(parsed, again).try_cast("array<variant>")).alias(position, item)
    return (rows.select("*", elements)
            .filter(F.schema_of_variant(item).startswith("OBJECT"))
            .withColumn(position, F.col(position) + 1))


def _kind(item: str, path: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(item, path, "variant"))


def item_text(item: str, path: str) -> Column:
    """Text at ``path`` unchanged, or the JSON text of any other value; NULL when absent or null."""
    return F.try_variant_get(item, path, "string")


def item_flag(item: str, path: str) -> Column:
    """True or false at ``path``; any other value, text included, gives NULL."""
    return F.when(_kind(item, path) == "BOOLEAN", F.try_variant_get(item, path, "boolean"))


def item_whole_number(item: str, path: str) -> Column:
    """A whole number at ``path``; fractions, text and numbers beyond a bigint give NULL."""
    text = item_text(item, path)
    return F.when((_kind(item, path) != "STRING") & text.rlike(r"^-?\d+$"), text.try_cast("bigint"))
