"""Resolve dotted struct paths against a drifting schema.

A feed's documents gain, lose and re-case fields over time.  Paths are
resolved on the driver against ``df.schema`` (metadata only), ignoring case
with the first match winning, so the select that follows is a plain
projection that Catalyst can prune down to the nested fields actually read.
A missing step, or a step through something that is not a struct, resolves
to nothing and the caller substitutes a typed NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructField, StructType


def _find(fields: Sequence[StructField], name: str) -> StructField | None:
    wanted = name.lower()
    for field in fields:
        if field.name.lower() == wanted:
            return field
    return None


def resolve_path(schema: StructType, path: str) -> tuple[Column | None, DataType | None]:
    """Column and type at a dotted path, matching each step ignoring case."""
    steps = path.split(".")
    field = _find(schema.fields, steps[0])
    if field is None:
        return None, None
    col, dtype = F.col(f"`{field.name}`"), field.dataType
    for step in steps[1:]:
        if not isinstance(dtype, StructType):
            return None, None
        field = _find(dtype.fields, step)
        if field is None:
            return None, None
        col, dtype = col.getField(field.name), field.dataType
    return col, dtype


def first_element(col: Column | None, dtype: DataType | None) -> tuple[Column | None, DataType | None]:
    """Unwrap an array to its first element; other values pass through."""
    if col is not None and isinstance(dtype, ArrayType):
        return F.get(col, 0), dtype.elementType
    return col, dtype


def step_into(col: Column | None, dtype: DataType | None, name: str) -> tuple[Column | None, DataType | None]:
    """One more struct step from an already resolved column, ignoring case."""
    if col is None or not isinstance(dtype, StructType):
        return None, None
    field = _find(dtype.fields, name)
    if field is None:
        return None, None
    return col.getField(field.name), field.dataType


def typed_null(type_name: str) -> Column:
    """A NULL of the given Spark type."""
    return F.lit(None).cast(type_name)


def flatten(df: DataFrame, mapping: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Select ``(output_name, spark_type, dotted_path)`` triples in one projection.

    Values are cast with ``try_cast``; missing paths become typed NULLs.
    """
    cols = []
    for name, type_name, path in mapping:
        col, _ = resolve_path(df.schema, path)
        cols.append((col.try_cast(type_name) if col is not None else typed_null(type_name)).alias(name))
    return df.select(*cols)
