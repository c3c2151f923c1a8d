"""Keep one row per key: ``row_number() = 1`` over a key window.

Spark plans ``row_number() = 1`` with a partial ``WindowGroupLimit`` before
the shuffle, so every map task forwards at most one row per key.  A hot key
(one contact holding a large share of all versions) therefore costs one row
per task in the exchange rather than all of its versions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "__rank"


def keep_first(df: DataFrame, keys: Sequence[str | Column], order: Sequence[Column]) -> DataFrame:
    """The first row of every key group under ``order``; other rows are dropped."""
    window = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn(_RANK, F.row_number().over(window))
            .filter(F.col(_RANK) == 1)
            .drop(_RANK))


def drop_missing_keys(df: DataFrame, key: str) -> DataFrame:
    """Drop rows whose (already cleaned) key is NULL."""
    return df.filter(F.col(key).isNotNull())
