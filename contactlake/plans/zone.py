"""Preprocessing runs: raw records to the date-partitioned Parquet zone."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from contactlake.sources import documents, tables

log = logging.getLogger(__name__)


class LineageError(RuntimeError):
    """Raised before any write when accepted rows lack their source file."""


def zone_schema(columns: list[str]) -> StructType:
    """An all-string schema for zone columns (partition values stay strings)."""
    return StructType([StructField(c, StringType()) for c in columns])


def read_zone(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """The zone with its declared all-string schema, so partition values stay
    zero-padded strings instead of being inferred as integers."""
    return spark.read.schema(zone_schema(columns)).parquet(path)


def run_preprocess(docs: DataFrame, preprocess: Callable[[DataFrame], DataFrame], zone_path: str,
                   require_lineage: bool = False) -> bool:
    """Preprocess ``docs`` and append the accepted rows to the zone.

    Rows without a path date are listed in ``<zone>_rejected`` and never
    written to the zone.  With ``require_lineage`` a row without a source file
    fails its task, so the write job aborts before committing anything, in
    the same pass that writes (no separate counting pass over the raw
    records), and the rejected files are listed after it.  Returns whether zone
    rows were written.
    """
    rows = preprocess(docs)
    accepted = not rows.isEmpty()
    if accepted:
        _write_accepted(rows, zone_path, require_lineage)
    rejected = documents.rejected_documents(docs).select("source_file").distinct()
    if not rejected.isEmpty():
        rejected.write.mode("append").parquet(zone_path.rstrip("/") + "_rejected")
        log.info("rejected files without a path date were listed next to the zone")
    return accepted


def _write_accepted(rows: DataFrame, zone_path: str, require_lineage: bool) -> None:
    if require_lineage:
        rows = rows.filter(F.coalesce(F.assert_true(F.nullif(F.trim("source_file"), F.lit("")).isNotNull(),
                                                    _LINEAGE_MESSAGE), F.lit(True)))
    try:
        tables.write_partitioned(rows, zone_path)
    except Exception as error:
        if _LINEAGE_MESSAGE in str(error):
            raise LineageError("an accepted row has no source file; the write was aborted") from error
        raise


_LINEAGE_MESSAGE = "accepted row without a source file"
