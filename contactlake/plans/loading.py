"""Staged loads: batch metrics, staging, the load rule and publishing.

A load run receives the typed batch (before deduplication), reports its
counts in one aggregate, stops without writing when nothing valid arrived,
overwrites the staging table with the deduplicated batch, and publishes the
target produced by the feed's load rule.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from contactlake.operators import merge
from contactlake.operators.shape import align_schema
from contactlake.sources import documents, key_index, tables

log = logging.getLogger(__name__)


@dataclass
class LoadResult:
    """The target after a load, the batch counts and whether anything was written."""
    target: DataFrame
    metrics: dict
    written: bool


def batch_counts(typed: DataFrame, key: str) -> dict:
    """Rows read, missing keys, valid rows, distinct keys and duplicates, in one pass."""
    row = typed.agg(F.count(F.lit(1)).alias("rows_read"),
                    F.count_if(F.col(key).isNull()).alias("missing_keys"),
                    F.count_distinct(F.col(key)).alias("distinct_keys")).first()
    return _metrics(row["rows_read"], row["missing_keys"], row["distinct_keys"])


def _metrics(rows_read: int, missing: int, distinct: int) -> dict:
    return {"rows_read": rows_read, "missing_keys": missing, "valid_rows": rows_read - missing,
            "distinct_keys": distinct, "duplicates_removed": rows_read - missing - distinct}


def stage_batch(typed: DataFrame, key: str, dedupe: Callable[[DataFrame], DataFrame],
                staging: str) -> tuple[DataFrame | None, dict]:
    """Deduplicate the batch into the table ``staging`` and count it on the way.

    Rows read and missing keys are gathered with ``observe`` while the staging
    table is written, and distinct keys are the staged rows (one per key), so
    the batch is parsed and shuffled once.  Columns that the staging table
    lacks are added to it.  An empty batch (no row with a key)
    is detected by a short-circuiting check and writes nothing.
    """
    valid = typed.filter(F.col(key).isNotNull())
    if valid.isEmpty():
        return None, batch_counts(typed, key)
    observation = Observation("load_batch")
    observed = typed.observe(observation, F.count(F.lit(1)).alias("rows_read"),
                             F.count_if(F.col(key).isNull()).alias("missing_keys"))
    batch = dedupe(observed.filter(F.col(key).isNotNull()))
    held = tables.ensure_table(typed.sparkSession, staging, batch.schema)
    if held.columns != batch.columns:
        tables.add_missing_columns(typed.sparkSession, [staging], batch.schema)
        batch = align_schema(batch, typed.sparkSession.table(staging).schema)
    staged = tables.replace_table(batch, staging)
    seen = observation.get
    metrics = _metrics(seen["rows_read"], seen["missing_keys"], staged.count())
    log.info("load batch counts: %s", metrics)
    return staged, metrics


def staging_of(target: str) -> str:
    """The catalog name of the table that batches for ``target`` are staged in."""
    return f"{target}_staging"


def _open_target(spark: SparkSession, target: str, schema: StructType, partition_by: str | None = None) -> DataFrame:
    """The target table, created if absent, with every column of ``schema``."""
    tables.ensure_table(spark, target, schema, partition_by)
    added = tables.add_missing_columns(spark, [target], schema)
    if added:
        log.info("columns added to %s: %s", target, added)
    return tables.current_table(spark, target)


def staged_load(spark: SparkSession, typed: DataFrame, key: str, dedupe: Callable[[DataFrame], DataFrame],
                rule: Callable[[DataFrame, DataFrame, str], DataFrame], target: str,
                insert_only: bool = False, sample: Callable[[DataFrame], DataFrame] | None = None,
                dry_run: bool = False) -> LoadResult:
    """Run one load of ``typed`` into the catalog table ``target``, created if absent.

    Fields that the target lacks become new columns, NULL in its old rows.
    With ``dry_run`` the staging table is filled and the target is left alone.
    """
    staged, metrics = stage_batch(typed, key, dedupe, staging_of(target))
    if staged is None or dry_run:
        return LoadResult(tables.ensure_table(spark, target, dedupe(typed).schema), metrics, False)
    current = _open_target(spark, target, staged.schema)
    if sample is not None:
        log.info("staged sample: %s", [r.asDict() for r in sample(staged).collect()])
    staged = align_schema(staged, current.schema)
    if insert_only:
        return LoadResult(tables.append_rows(staged.join(current.select(key), key, "left_anti"), target), metrics, True)
    return LoadResult(tables.replace_table(rule(current, staged, key), target), metrics, True)


def with_partition(schema: StructType, partition_by: str) -> StructType:
    """``schema`` with the string partition column last."""
    return StructType([f for f in schema.fields if f.name != partition_by] + [StructField(partition_by, StringType())])


def partitioned_load(spark: SparkSession, typed: DataFrame, key: str, dedupe: Callable[[DataFrame], DataFrame],
                     rule: Callable[[DataFrame, DataFrame, str], DataFrame], target: str,
                     partition_by: str, new_partition: Callable[[DataFrame], Column],
                     insert_only: bool = False, dry_run: bool = False, version: str | None = None) -> LoadResult:
    """A staged load that reads and rewrites only the partitions the batch touches.

    The target is partitioned by ``partition_by``, a value that stays with a
    key once it is first loaded: a batch row for a known key goes to that
    key's partition, and all rows of a new key get the lowest ``new_partition``
    among them.  The target's key index says where known keys are, and only its
    buckets for the batch's keys are read.  A key that an earlier load left in several partitions is
    compared with all of them.  Updates therefore never move a key, every touched
    partition still holds all its other rows, and partitions the batch does not
    touch are not rewritten.  With ``insert_only`` rows of unseen keys are
    appended and no file is rewritten; naming a ``version`` column as well
    appends every unseen (key, version) pair.
    The list of touched partition values is collected to the driver; it is
    bounded by the partitions of one batch (folder days, say), not by rows.
    Fields that the target lacks become new columns, NULL in its old rows.
    With ``dry_run`` the staging table is filled and the target is left alone.
    """
    staged, metrics = stage_batch(typed, key, dedupe, staging_of(target))
    if staged is None or dry_run:
        schema = with_partition(dedupe(typed).schema, partition_by)
        return LoadResult(tables.ensure_table(spark, target, schema, partition_by), metrics, False)
    current = _open_target(spark, target, with_partition(staged.schema, partition_by), partition_by)
    key_index.ensure_index(spark, target, key, partition_by)
    held = key_index.partitions_of(staged, target, key, partition_by)
    known = held.groupBy(key).agg(F.min(partition_by).alias("__known"))
    first = staged.groupBy(key).agg(F.min(new_partition(staged).cast("string")).alias("__first"))
    located = (staged.join(first, key).join(known, key, "left")
               .withColumn(partition_by, F.coalesce("__known", "__first")))
    placed = align_schema(located, current.schema)
    touched = [r[0] for r in (held if insert_only else placed.select(partition_by).union(held.select(partition_by)))
               .select(partition_by).distinct().collect()]
    affected = current.filter(tables.in_partitions(partition_by, touched))
    if insert_only:
        fresh = (merge.unseen_versions(affected, placed, key, version) if version
                 else placed.join(affected.select(key), key, "left_anti"))
    else:
        fresh = rule(affected, placed, key)
    # The index must name a key's partition before the target holds the key.
    key_index.note_keys(located.where(F.col("__known").isNull()).select(key, partition_by).distinct(), target, key)
    if insert_only:
        return LoadResult(tables.append_rows(fresh.hint("rebalance", partition_by), target), metrics, True)
    return LoadResult(tables.replace_partitions(fresh, target, partition_by), metrics, True)


def document_batch_metrics(docs: DataFrame, typed: DataFrame, key: str) -> DataFrame:
    """One row of counts for a raw batch: rows read, rows rejected for a missing
    path date, accepted rows without a key, valid rows, distinct keys and the
    duplicates deduplication will remove.

    ``typed`` holds the accepted rows after typing.  Accepted and rejected rows
    are stacked and counted in a single aggregate.
    """
    rejected = documents.rejected_documents(docs).select(F.lit(False).alias("__accepted"),
                                                         F.lit(None).cast("string").alias("__key"))
    accepted = typed.select(F.lit(True).alias("__accepted"), F.col(key).alias("__key"))
    both = accepted.unionByName(rejected)
    acc = F.col("__accepted")
    row = both.agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(~acc).alias("rejected_partitions"),
        F.count_if(acc & F.col("__key").isNull()).alias("missing_keys"),
        F.count_if(acc & F.col("__key").isNotNull()).alias("valid_rows"),
        F.count_distinct(F.when(acc, F.col("__key"))).alias("distinct_keys"),
    )
    return row.withColumn("duplicates_removed", F.col("valid_rows") - F.col("distinct_keys"))
