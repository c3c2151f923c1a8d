"""Schema shaping: nested values as text, name normalisation, target alignment."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType


class NameCollisionError(ValueError):
    """Two different column names normalise to the same name."""


def stringify_nested(df: DataFrame) -> DataFrame:
    """Every top-level struct, array and map column as JSON text, in one select.

    NULL fields inside a struct are left out of its JSON text.
    """
    cols = []
    for field in df.schema.fields:
        col = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (StructType, ArrayType, MapType)):
            col = F.to_json(col)
        cols.append(col.alias(field.name))
    return df.select(*cols)


def normalize_names(df: DataFrame, renames: Mapping[str, str] | None = None) -> DataFrame:
    """Lower-case the top-level column names, then apply ``renames`` (keyed by
    the lower-case name).  Fails when two columns end with the same name."""
    renames = {k.lower(): v for k, v in (renames or {}).items()}
    targets = {}
    for name in df.columns:
        lowered = name.lower()
        target = renames.get(lowered, lowered)
        if target in targets:
            raise NameCollisionError(f"columns {targets[target]!r} and {name!r} both become {target!r}")
        targets[target] = name
    return df.select(*[F.col(f"`{src}`").alias(dst) for dst, src in targets.items()])


def align_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Shape ``df`` to ``schema``: columns it lacks become typed NULLs, present
    ones are cast with ``try_cast`` (failures become NULL), extras are dropped,
    and the order follows ``schema``."""
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        type_name = field.dataType.simpleString()
        if field.name in present:
            cols.append(F.col(f"`{field.name}`").try_cast(type_name).alias(field.name))
        else:
            cols.append(F.lit(None).cast(type_name).alias(field.name))
    return df.select(*cols)
