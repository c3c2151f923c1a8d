"""Helpers the operators share: written intermediate tables, running totals, free column names."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contactlake.session import new_work_folder

# Whether Spark deletes a query's shuffle files when it ends, not when the driver next collects garbage.
_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet to the cluster's shared folder and read it back.

    The result is computed once, its lineage ends at the files, and every
    executor can read it again after another one is lost.  What was shuffled to
    compute it is not needed after that, so its disk space is freed at once.
    """
    spark = df.sparkSession
    path = new_work_folder(spark, purpose)
    before = spark.conf.get(_FREE_SHUFFLES, None)
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(_FREE_SHUFFLES)
        else:
            spark.conf.set(_FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def small_batches(df: DataFrame, rows: int = 500) -> DataFrame:
    """``df``, after limiting how many of its rows go to a Python worker at once.

    Texts have no longest length, and the usual 10,000 of them can take more
    memory than a worker has.  The limit holds for the whole session.
    """
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(rows))
    return df


def free_name(columns: Iterable[str], wanted: str) -> str:
    """``wanted``, with underscores added until no column has that name in any case."""
    taken = {column.lower() for column in columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def join_equal(left: DataFrame, right: DataFrame, columns: list[str], how: str = "inner") -> DataFrame:
    """Join on equal ``columns``, where NULL equals NULL; they are returned once, from ``left``."""
    renamed = right.withColumnsRenamed({column: f"{column}__right" for column in columns})
    condition = F.lit(True)
    for column in columns:
        condition = condition & F.col(column).eqNullSafe(F.col(f"{column}__right"))
    return left.join(renamed, condition, how).drop(*[f"{column}__right" for column in columns])


def total_before(rows: DataFrame, groups: list[str], key: str, value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the group's rows that come earlier by ``key``.

    ``key`` is a 64-bit hash.  Its upper 12 bits cut every group into 4,096
    consecutive slices, so a group of any size is summed by many tasks: one
    total per slice, a running total of the slices, and a running total inside
    each slice.  Rows with equal keys are ordered by ``value``.
    """
    sliced = rows.withColumn("slice", F.shiftright(key, 52))
    totals = sliced.groupBy(*groups, "slice").agg(F.sum(value).alias("slice_total"))
    earlier = Window.partitionBy(*groups).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*groups, "slice", F.coalesce(F.sum("slice_total").over(earlier), F.lit(0)).alias("offset"))
    inside = Window.partitionBy(*groups, "slice").orderBy(key, value).rowsBetween(Window.unboundedPreceding, -1)
    counted = sliced.withColumn("inside", F.coalesce(F.sum(value).over(inside), F.lit(0)))
    return (join_equal(counted, offsets, [*groups, "slice"])
            .select(*rows.columns, (F.col("inside") + F.col("offset")).alias(name)))
