"""Load rules that merge a deduplicated batch into a keyed target.

Each rule is a pure function ``(target, batch, key) -> new target``; none
deletes a row and replaying the same batch changes nothing.  The joins are
plain equi-joins, so Spark (with AQE) broadcasts the batch side when its
runtime size is under the broadcast threshold and sort-merges otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def insert_new(target: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Insert batch rows whose key the target lacks; the first load of a key is final."""
    fresh = batch.filter(F.col(key).isNotNull()).join(target.select(key), key, "left_anti")
    return target.unionByName(fresh.select(*target.columns))


def unseen_versions(target: DataFrame, batch: DataFrame, key: str, ts: str) -> DataFrame:
    """Batch rows whose ``(key, ts)`` pair the target lacks (NULL equals NULL)."""
    seen = target.select(F.col(key).alias("__k"), F.col(ts).alias("__t"))
    cond = (F.col(key) == F.col("__k")) & F.col(ts).eqNullSafe(F.col("__t"))
    return batch.filter(F.col(key).isNotNull()).join(seen, cond, "left_anti")


def append_versions(target: DataFrame, batch: DataFrame, key: str, ts: str) -> DataFrame:
    """Keep history: insert batch rows whose ``(key, ts)`` pair is unseen."""
    return target.unionByName(unseen_versions(target, batch, key, ts).select(*target.columns))


def merge_newer(target: DataFrame, batch: DataFrame, key: str, ts: str, kept: Sequence[str] = ()) -> DataFrame:
    """Newer version wins: the batch row replaces the whole target row when the
    target time is NULL or the batch time is strictly later; new keys are
    inserted.  Ties keep the target; when both times are NULL the batch wins.
    A replaced row keeps its own values of the columns ``kept`` (its partition, say).
    """
    cols = target.columns
    t, b = target.alias("t"), batch.filter(F.col(key).isNotNull()).alias("b")
    joined = t.join(b, F.col(f"t.{key}") == F.col(f"b.{key}"), "full_outer")
    take_batch = F.col(f"b.{key}").isNotNull() & (
        F.col(f"t.{key}").isNull() | F.col(f"t.{ts}").isNull()
        | F.coalesce(F.col(f"b.{ts}") > F.col(f"t.{ts}"), F.lit(False)))
    new = [F.when(F.col(f"t.{key}").isNull(), F.col(f"b.`{c}`")).otherwise(F.col(f"t.`{c}`")) if c in kept
           else F.col(f"b.`{c}`") for c in cols]
    row = F.when(take_batch, F.struct(*[value.alias(c) for value, c in zip(new, cols)])) \
        .otherwise(F.struct(*[F.col(f"t.`{c}`").alias(c) for c in cols]))
    return joined.select(row.alias("__row")).select("__row.*")


def upsert(target: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Overwrite every matched target row with the batch row (even an older one or
    one with NULLs) and insert the rest."""
    fresh = batch.filter(F.col(key).isNotNull())
    kept = target.join(fresh.select(key), key, "left_anti").select(*target.columns)
    return kept.unionByName(fresh.select(*target.columns))
