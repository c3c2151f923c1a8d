"""A file layout in which both the rows of one key and those of one day lie close together.

Rows are sorted by a number whose bits come in turn from a hash of the key and
from the day.  Every Parquet row group then holds a small range of both, so a
search for either skips most of the table by the statistics in the files'
footers.  A table sorted by one of the two is read whole for the other.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_KEY, _DAY = "key_place", "day"
_BITS = 16
ROW_GROUP_BYTES = 32 << 20


def _key_place(key: Column) -> Column:
    """The first 16 bits of the key's hash."""
    return F.shiftrightunsigned(F.xxhash64(key), 64 - _BITS).cast("int")


def _spread(value: Column) -> Column:
    """A 16-bit number with a zero before each of its bits."""
    for shift, mask in ((8, 0x00FF00FF), (4, 0x0F0F0F0F), (2, 0x33333333), (1, 0x55555555)):
        value = value.bitwiseOR(F.shiftleft(value, shift)).bitwiseAND(F.lit(mask))
    return value


def write_clustered(rows: DataFrame, path: str, key: str, moment: str, row_group_bytes: int = ROW_GROUP_BYTES) -> None:
    """Write ``rows`` to the new folder ``path``, clustered by ``key`` and the day of ``moment``.

    Days are stretched over 16 bits, so that their bits weigh as much as the
    key's for a table of a month or of ten years.  Rows of one key and day are told
    apart by a hash of the whole row, so a key with very many rows is spread
    over several files.  NULL keys lie together, and rows without a time lie with the first day.
    ``rows`` are read three times, for the range of days, the cuts between files
    and the files, so they should come from a written table.
    """
    dated = rows.withColumn(_KEY, _key_place(F.col(key))).withColumn(_DAY, F.to_date(moment))
    first, last = dated.agg(F.min(F.unix_date(_DAY)), F.max(F.unix_date(_DAY))).first()
    days = max((last or 0) - (first or 0), 1)
    day_place = F.coalesce(F.floor((F.unix_date(_DAY) - F.lit(first or 0)) * ((1 << _BITS) - 1) / days), F.lit(0)).cast("long")
    place = F.shiftleft(_spread(F.col(_KEY).cast("long")), 1).bitwiseOR(_spread(day_place))
    order = [F.col("__place"), F.col("__row")]
    (dated.withColumn("__place", place).withColumn("__row", F.xxhash64(*rows.columns))
     .repartitionByRange(*order).sortWithinPartitions(*order).drop("__place", "__row")
     .write.option("parquet.block.size", row_group_bytes).parquet(path))


def rows_of_key(spark: SparkSession, path: str, key: str, value: str) -> DataFrame:
    """All rows with one key."""
    return spark.read.parquet(path).where((F.col(_KEY) == _key_place(F.lit(value))) & (F.col(key) == value)).drop(_KEY, _DAY)


def rows_of_day(spark: SparkSession, path: str, day: dt.date) -> DataFrame:
    """All rows of one day."""
    return spark.read.parquet(path).where(F.col(_DAY) == F.lit(day)).drop(_KEY, _DAY)
