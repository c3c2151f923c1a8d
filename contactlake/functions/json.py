"""JSON expressions: nested values as text, key lookups and path reads.

Every helper looks at the input column's Spark type, decided on the driver
from the schema, so one job copes with a field that arrives as a struct in
one delivery and as JSON text in the next.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType

from contactlake.functions.text import clean_text

STRING_MAP = "map<string,string>"


def is_nested(dtype: DataType | None) -> bool:
    """True for struct, array and map types."""
    return isinstance(dtype, (StructType, ArrayType, MapType))


def nested_json_text(col: Column | None, dtype: DataType | None,
                     absent: str | None = "null") -> Column:
    """JSON text of a struct, array or map value.

    A missing field, a NULL value or a scalar (including text that merely
    looks like JSON) is absent and gives ``absent``: the text 'null' by
    default, SQL NULL when ``absent`` is None.
    """
    text = F.to_json(col) if col is not None and is_nested(dtype) else F.lit(None).cast("string")
    return text if absent is None else F.coalesce(text, F.lit(absent))


def json_or_text(col: Column | None, dtype: DataType | None) -> Column:
    """JSON text of a nested value, or the cleaned text of a string value.

    NULL, blank text and any other type give NULL.
    """
    if col is None:
        return F.lit(None).cast("string")
    if is_nested(dtype):
        return F.to_json(col)
    if isinstance(dtype, StringType):
        return clean_text(col)
    return F.lit(None).cast("string")


def string_map(col: Column | None, dtype: DataType | None) -> Column:
    """A ``map<string,string>`` view of a map, a struct or JSON object text.

    Malformed text and JSON that is not an object give NULL.  Nested values
    become their JSON text; keys keep their case.
    """
    if col is None:
        return F.lit(None).cast(STRING_MAP)
    if isinstance(dtype, StringType):
        return F.from_json(col, STRING_MAP)
    if isinstance(dtype, MapType):
        return F.from_json(F.to_json(col), STRING_MAP)
    if isinstance(dtype, StructType):
        return F.from_json(F.to_json(col), STRING_MAP)
    return F.lit(None).cast(STRING_MAP)


def map_value(m: Column, key: str) -> Column:
    """Value of ``key`` in a string map, case-sensitively; NULL when absent."""
    return F.try_element_at(m, F.lit(key))


def map_value_ignore_case(m: Column, key: str) -> Column:
    """Value of the first key equal to ``key`` ignoring case; NULL when absent."""
    wanted = key.lower()
    matches = F.map_values(F.map_filter(m, lambda k, _v: F.lower(k) == F.lit(wanted)))
    return F.get(matches, 0)


def json_text_of(col: Column | None, dtype: DataType | None) -> Column:
    """JSON text of any value: nested values are serialised, strings pass as is."""
    if col is None:
        return F.lit(None).cast("string")
    if is_nested(dtype):
        return F.to_json(col)
    if isinstance(dtype, StringType):
        return col
    return col.cast("string")


def json_path(col: Column | None, dtype: DataType | None, path: str) -> Column:
    """Text at a JSONPath such as ``$['connect:Subtype'].ValueString``."""
    if col is None:
        return F.lit(None).cast("string")
    return F.get_json_object(json_text_of(col, dtype), path)


def canonical_json(text: Column) -> Column:
    """JSON text in one form for all texts of the same meaning.

    Members are sorted, blanks outside strings go, and a NULL member is left
    out like an absent one.  Text that is not JSON stays as it is.
    """
    plain = F.coalesce(F.to_json(F.try_parse_json(text)), text)
    member = r'"[^"\\]*(?:\\.[^"\\]*)*":null'
    later = F.regexp_replace(plain, "," + member + r"(?=[,}])", "")
    return F.when(plain.contains(":null"), F.regexp_replace(later, r"(?<=\{)" + member + ",?", "")).otherwise(plain)


def parse_json_list_of_maps(col: Column | None, dtype: DataType | None) -> Column:
    """Parse text as an array of string maps and re-encode it.

    Malformed text or a bare object gives NULL.
    """
    if col is None:
        return F.lit(None).cast("string")
    return F.to_json(F.from_json(json_text_of(col, dtype), "array<map<string,string>>"))
