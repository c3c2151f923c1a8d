"""Which partition of a table each of its keys lies in.

A load has to know where the target holds the keys of its batch.  The index
of table ``t`` is the table ``t_keys``, partitioned by a hash of the key, so a
load reads only the buckets of its own keys and never the target's key column.

Keys are noted before their rows are published.  After a run that ended in
between, the index names partitions that lack the key, never the reverse, and
the next load puts the key where the index says.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from contactlake.sources import tables

# One bucket should hold up to some 100 MB of keys; give large tables more buckets when they are created.
BUCKETS = 64
_BUCKET, _PROPERTY = "key_bucket", "key_buckets"


def index_name(table: str) -> str:
    """The catalog name of the table's key index."""
    return f"{table}_keys"


def ensure_index(spark: SparkSession, table: str, key: str, partition_by: str, buckets: int = BUCKETS) -> None:
    """Create the key index of ``table`` if absent, from the keys that the table holds."""
    name = index_name(table)
    if spark.catalog.tableExists(name):
        return
    schema = StructType([spark.table(table).schema[key], spark.table(table).schema[partition_by]]).add(_BUCKET, IntegerType())
    tables.ensure_table(spark, name, schema, _BUCKET)
    spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ('{_PROPERTY}' = '{buckets}')")
    note_keys(spark.table(table).select(key, partition_by).distinct(), table, key)


def _bucket(spark: SparkSession, table: str, key: str) -> Column:
    buckets = spark.sql(f"SHOW TBLPROPERTIES {index_name(table)} ('{_PROPERTY}')").first()["value"]
    return F.pmod(F.xxhash64(key), F.lit(int(buckets))).cast("int")


def note_keys(keys: DataFrame, table: str, key: str) -> None:
    """Add ``keys`` (key and partition) to the index."""
    found = keys.where(F.col(key).isNotNull()).withColumn(_BUCKET, _bucket(keys.sparkSession, table, key))
    tables.append_rows(found.hint("rebalance", _BUCKET), index_name(table))


def partitions_of(batch: DataFrame, table: str, key: str, partition_by: str) -> DataFrame:
    """The partitions that may hold keys of ``batch``, as distinct (key, partition) rows.

    Only the buckets of these keys are read; their numbers, at most as many
    as there are buckets, go through the driver.
    """
    spark = batch.sparkSession
    buckets = [row[0] for row in batch.select(_bucket(spark, table, key)).distinct().collect()]
    index = tables.current_table(spark, index_name(table)).where(F.col(_BUCKET).isin(buckets))
    return index.select(key, partition_by).join(batch.select(key), key, "left_semi").distinct()
