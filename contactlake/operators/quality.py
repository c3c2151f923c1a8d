"""Data-quality checks over loaded tables.

Each check is one pass over the table: wide aggregates are computed in a
single ``agg`` (partial aggregation on every task, one row to merge) and
turned into one row per column with ``stack`` only at the end.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from contactlake.functions.text import is_blank


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def string_columns(df: DataFrame) -> list[str]:
    """Names of the string-typed columns, in table order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def schema_frame(spark: SparkSession, df: DataFrame, prefix: str) -> DataFrame:
    """One row per column of ``df``: position from 1, name and simple type."""
    rows = [(i, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields, start=1)]
    return spark.createDataFrame(
        rows, f"ordinal_position int, {prefix}_column string, {prefix}_type string")


def schema_diff(spark: SparkSession, a: DataFrame, b: DataFrame) -> DataFrame:
    """Positions where the two tables' column name or type differ, or where a
    column exists on one side only.  Identical schemas give zero rows."""
    left, right = schema_frame(spark, a, "a"), schema_frame(spark, b, "b")
    joined = left.join(right, "ordinal_position", "full_outer")
    differs = ~(F.col("a_column").eqNullSafe(F.col("b_column"))
                & F.col("a_type").eqNullSafe(F.col("b_type")))
    return (joined.filter(differs)
            .select("ordinal_position", "a_column", "a_type", "b_column", "b_type")
            .orderBy("ordinal_position"))


def columns_like(spark: SparkSession, df: DataFrame, pattern: str) -> DataFrame:
    """Columns whose name matches a SQL LIKE pattern, with position and type."""
    return (schema_frame(spark, df, "a").filter(F.col("a_column").like(pattern))
            .select("ordinal_position", F.col("a_column").alias("column_name"), F.col("a_type").alias("data_type"))
            .orderBy("ordinal_position"))


def duplicate_keys(df: DataFrame, key: str, count_name: str = "record_count") -> DataFrame:
    """Keys seen more than once, most frequent first, then by key."""
    return (df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(count_name))
            .filter(F.col(count_name) > 1)
            .orderBy(F.col(count_name).desc(), F.col(key).asc()))


def column_population(df: DataFrame) -> DataFrame:
    """Total rows and non-NULL count for every column, one row per column in
    table order, from a single aggregate."""
    names = list(df.columns)
    row = df.agg(F.count(F.lit(1)).alias("__total_rows"),
                 *[F.count(F.col(_quoted(n))).alias(f"__c{i}") for i, n in enumerate(names)])
    parts = [f"{_sql_string(name)}, {i + 1}, __c{i}" for i, name in enumerate(names)]
    out = row.selectExpr("__total_rows",
                         f"stack({len(names)}, {', '.join(parts)}) as (column_name, ordinal_position, non_null_count)")
    return out.select("column_name", F.col("ordinal_position").cast("int").alias("ordinal_position"),
                      F.col("__total_rows").alias("total_rows"), "non_null_count")


def blank_counts(df: DataFrame, names: Sequence[str], aliases: Sequence[str]) -> DataFrame:
    """One wide row: non-NULL values that are empty after removing spaces.
    An empty table gives zeros."""
    return df.agg(*[F.coalesce(F.count_if(is_blank(F.col(_quoted(n)))), F.lit(0)).cast("bigint").alias(a)
                    for n, a in zip(names, aliases)])


def blank_profile(df: DataFrame) -> DataFrame:
    """``(column_name, empty_value_count)`` for every string column that has
    blank values, by count descending, then name."""
    names = string_columns(df)
    if not names:
        return df.sparkSession.createDataFrame([], "column_name string, empty_value_count bigint")
    row = blank_counts(df, names, [f"__b{i}" for i in range(len(names))])
    parts = [f"{_sql_string(name)}, __b{i}" for i, name in enumerate(names)]
    out = row.selectExpr(f"stack({len(names)}, {', '.join(parts)}) as (column_name, empty_value_count)")
    return (out.filter(F.col("empty_value_count") > 0)
            .orderBy(F.col("empty_value_count").desc(), F.col("column_name").asc()))


def latest_per_key(df: DataFrame, key: str, ts: str, ts_name: str = "expected_timestamp",
                   count_name: str | None = "record_count") -> DataFrame:
    """Greatest ``ts`` per non-NULL key, optionally with the key's row count.

    A plain aggregate: partial ``max``/``count`` on every task, so a hot key
    contributes one partial row per task to the shuffle.
    """
    aggs = [F.max(ts).alias(ts_name)]
    if count_name:
        aggs.append(F.count(F.lit(1)).alias(count_name))
    return df.filter(F.col(key).isNotNull()).groupBy(key).agg(*aggs)


def top_rows(df: DataFrame, order: Sequence[Column], n: int, columns: Sequence[str]) -> DataFrame:
    """The first ``n`` rows under a total order (a top-k report)."""
    return df.orderBy(*order).limit(n).select(*columns)


def constraint_violations(df: DataFrame, key: str, widths: dict[str, int]) -> DataFrame:
    """NULL keys and strings wider (in UTF-8 bytes) than their column allows.

    One row per ``(column_name, violation)`` with a count above zero.
    """
    aggs = [F.count_if(F.col(key).isNull()).alias("__null_key")]
    names = [n for n in df.columns if n in widths]
    aggs += [F.count_if(F.octet_length(F.col(n)) > widths[n]).alias(f"__w{i}") for i, n in enumerate(names)]
    row = df.agg(*aggs)
    parts = [f"'{key}', 'null_key', __null_key"]
    parts += [f"'{n}', 'too_wide', __w{i}" for i, n in enumerate(names)]
    out = row.selectExpr(f"stack({len(parts)}, {', '.join(parts)}) as (column_name, violation, violation_count)")
    return out.filter(F.col("violation_count") > 0).orderBy("column_name", "violation")


def stack_results(*frames: DataFrame) -> DataFrame:
    """UNION ALL of check results that share column names."""
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out
