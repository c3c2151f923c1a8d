"""Streaming preprocess: each new raw document file is read once.

The file stream source remembers which files it has processed in the query's
checkpoint, and the Parquet file sink commits each micro-batch atomically
through its metadata log, so a restart, or a rerun with no new files, adds
no rows and loses none (readers of the sink folder see committed files only).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from contactlake.sources.documents import DOCUMENT_SCHEMA, percent_decoded
from contactlake.sources.tables import ZONE_PARTITIONS


def document_stream(spark: SparkSession, folder: str, glob: str, max_files_per_trigger: int | None = None,
                    recursive: bool = False) -> DataFrame:
    """New ``(source_file, body)`` Parquet files under ``folder`` matching ``glob``, as a stream.

    With ``recursive`` files in sub-folders (for example one per delivery) are
    found too.
    """
    reader = spark.readStream.schema(DOCUMENT_SCHEMA).option("pathGlobFilter", glob)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def json_file_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New raw JSON-lines files under ``folder`` (searched recursively) as ``(source_file, body)``."""
    reader = (spark.readStream.schema("value string").option("recursiveFileLookup", "true")
              .option("pathGlobFilter", "*.json"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = reader.text(folder)
    return raw.select(percent_decoded(F.col("_metadata.file_path")).alias("source_file"), F.col("value").alias("body"))


def require_source_file(rows: DataFrame) -> DataFrame:
    """Fail the micro-batch, before its files are committed, if any row lacks a source file."""
    present = F.nullif(F.trim(F.col("source_file")), F.lit("")).isNotNull()
    return rows.filter(F.coalesce(F.assert_true(present, "accepted row without a source file"), F.lit(True)))


def start_preprocess(stream: DataFrame, preprocess: Callable[[DataFrame], DataFrame], zone_path: str,
                     checkpoint: str, require_lineage: bool = False, available_now: bool = True,
                     processing_time: str = "30 minutes") -> StreamingQuery:
    """Start the streaming preprocess into the partitioned Parquet zone."""
    rows = preprocess(stream)
    if require_lineage:
        rows = require_source_file(rows)
    writer = (rows.writeStream.format("parquet").partitionBy(*ZONE_PARTITIONS)
              .option("path", zone_path).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()
