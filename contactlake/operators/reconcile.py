"""Reconciliation between a source feed and the table it was loaded into."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contactlake.functions.json import canonical_json


def reconcile_latest(source_latest: DataFrame, target: DataFrame, key: str,
                     expected: str = "expected_timestamp", actual: str = "last_update_timestamp") -> DataFrame:
    """Status counts of a full outer join between the source's latest time per
    key and every target row.

    MISSING_FROM_FLATTENED: no target row; EXTRA_IN_FLATTENED: no source key;
    TIMESTAMP_MISMATCH: both times present and different; otherwise
    LATEST_MATCHES (a NULL time on either side counts as a match).  A key with
    two target rows counts twice.
    """
    s = source_latest.select(F.col(key).alias("__s_key"), F.col(expected).alias("__expected"))
    t = target.select(F.col(key).alias("__t_key"), F.col(actual).alias("__actual"))
    joined = s.join(t, F.col("__s_key") == F.col("__t_key"), "full_outer")
    status = (F.when(F.col("__t_key").isNull(), "MISSING_FROM_FLATTENED")
              .when(F.col("__s_key").isNull(), "EXTRA_IN_FLATTENED")
              .when(F.col("__expected").isNotNull() & F.col("__actual").isNotNull()
                    & (F.col("__expected") != F.col("__actual")), "TIMESTAMP_MISMATCH")
              .otherwise("LATEST_MATCHES"))
    return (joined.groupBy(status.alias("validation_status"))
            .agg(F.count(F.lit(1)).alias("contact_count"))
            .orderBy("validation_status"))


def reconcile_loaded(source_latest: DataFrame, target: DataFrame, key: str,
                     expected: str = "expected_timestamp", actual: str = "last_update_timestamp") -> DataFrame:
    """Status counts for keys present on both sides.

    DUPLICATE (tested first): the key has several target rows; LATEST MATCHES:
    the greatest target time equals the source time, both present; otherwise
    TIMESTAMP MISMATCH (a NULL on either side is a mismatch).
    """
    t = (target.filter(F.col(key).isNotNull()).groupBy(key)
         .agg(F.count(F.lit(1)).alias("__rows"), F.max(actual).alias("__actual")))
    joined = source_latest.select(key, F.col(expected).alias("__expected")).join(t, key, "inner")
    status = (F.when(F.col("__rows") > 1, "DUPLICATE")
              .when(F.coalesce(F.col("__actual") == F.col("__expected"), F.lit(False)), "LATEST MATCHES")
              .otherwise("TIMESTAMP MISMATCH"))
    return (joined.groupBy(status.alias("validation_status"))
            .agg(F.count(F.lit(1)).alias("contact_count"))
            .orderBy("validation_status"))


def offset_rows(source_recent: DataFrame, target: DataFrame, key: str, ts: str, hours: int) -> DataFrame:
    """Per joined row: source UTC time, expected local time (source + ``hours``),
    loaded time and MATCH or MISMATCH (NULL is a mismatch)."""
    s = source_recent.select(key, F.col(ts).alias("source_utc"))
    t = target.select(key, F.col(ts).alias("flattened_timestamp"))
    joined = s.join(t, key, "inner")
    expected = F.timestamp_add("HOUR", F.lit(hours), F.col("source_utc"))
    status = F.when(F.coalesce(F.col("flattened_timestamp") == expected, F.lit(False)), "MATCH") \
        .otherwise("MISMATCH")
    return joined.select(key, "source_utc", expected.alias("expected_sast"), "flattened_timestamp",
                         status.alias("validation_status"))


def offset_summary(rows: DataFrame) -> DataFrame:
    """Joined-row counts per validation status of ``offset_rows``."""
    return (rows.groupBy("validation_status").agg(F.count(F.lit(1)).alias("record_count"))
            .orderBy("validation_status"))


def comparable_rows(rows: DataFrame, key: str, columns: Sequence[str], json_columns: Sequence[str]) -> DataFrame:
    """The key and ``columns`` in a form in which equal values are equal bytes, and a digest of them.

    JSON text is brought into one form, and times lose their fractions of a second.
    """
    types = dict(rows.dtypes)

    def value(name: str) -> Column:
        if name in json_columns:
            return canonical_json(F.col(name))
        return F.date_format(name, "yyyy-MM-dd HH:mm:ss") if types[name].startswith("timestamp") else F.col(name)

    alike = rows.select(key, *[value(name).alias(name) for name in columns])
    # A hash passes over NULL, so which values are NULL is hashed too.
    return alike.withColumn("__digest", F.xxhash64(*columns, *[F.col(name).isNull() for name in columns]))


def differing_keys(source: DataFrame, loaded: DataFrame, key: str) -> DataFrame:
    """Keys whose loaded rows are not all equal to the source row, with a status.

    Both sides hold ``comparable_rows``, the source one row per key.  Only keys
    and digests are shuffled; a key's repeated rows are reduced to their least and
    greatest digest before that.
    """
    sides = (source.select(key, F.col("__digest").alias("s"), F.lit(None).cast("bigint").alias("l"))
             .unionByName(loaded.select(key, F.lit(None).cast("bigint").alias("s"), F.col("__digest").alias("l"))))
    found = sides.groupBy(key).agg(F.max("s").alias("s"), F.min("l").alias("low"), F.max("l").alias("high"))
    status = (F.when(F.col("low").isNull(), "MISSING_FROM_FLATTENED").when(F.col("s").isNull(), "EXTRA_IN_FLATTENED")
              .when((F.col("low") != F.col("s")) | (F.col("high") != F.col("s")), "ROW_MISMATCH"))
    return found.select(key, status.alias("status")).where("status IS NOT NULL")


def differing_columns(source: DataFrame, loaded: DataFrame, keys: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Per key of ``keys``, the columns in which any loaded row differs from the source row, in the order of ``columns``.

    Whole rows are read and joined for these keys only.
    """
    wanted = keys.select(key)
    left = source.join(wanted, key, "left_semi").select(F.col(key).alias("__key"), F.struct(*columns).alias("__source"))
    joined = loaded.join(wanted, key, "left_semi").join(left, F.col(key) == F.col("__key"))
    unequal = F.array_compact(F.array(*[
        F.when(~F.col(name).eqNullSafe(F.col("__source")[name]), F.lit(name)) for name in columns]))
    found = joined.select(key, unequal.alias("names")).groupBy(key).agg(F.flatten(F.collect_set("names")).alias("names"))
    ordered = F.filter(F.array(*map(F.lit, columns)), lambda name: F.array_contains("names", name))
    return found.select(key, ordered.alias("differing_columns"))
