"""Incremental loads driven by a file stream.

Each micro-batch of new zone files is typed, deduplicated and merged into the
target with the feed's load rule inside ``foreachBatch``.  Micro-batches run
one at a time, and the checkpoint records a batch only after its publish, so
a failed run replays that batch; the load rules are idempotent, so a replay
changes nothing.  Late files are simply new files: they are picked up by the
next trigger, and "newer version wins" rules ignore stale versions.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from contactlake.plans.loading import partitioned_load, staged_load
from contactlake.plans.zone import zone_schema

log = logging.getLogger(__name__)


def zone_stream(spark: SparkSession, zone_path: str, columns: list[str],
                max_files_per_trigger: int | None = None) -> DataFrame:
    """New files of a partitioned zone, as a stream with a declared schema."""
    reader = spark.readStream.schema(zone_schema(columns))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(zone_path)


def start_load(stream: DataFrame, parse: Callable[[DataFrame], DataFrame], key: str,
               dedupe: Callable[[DataFrame], DataFrame], rule, target: str,
               checkpoint: str, insert_only: bool = False, available_now: bool = True,
               processing_time: str = "30 minutes", partition_by: str | None = None,
               new_partition: Callable[[DataFrame], Column] | None = None) -> StreamingQuery:
    """Start a streaming load: every micro-batch goes through a staged load into the table ``target``.

    With ``partition_by`` each micro-batch rewrites only the target partitions
    it touches (see ``partitioned_load``).
    """

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if partition_by:
            result = partitioned_load(spark, parse(batch), key, dedupe, rule, target,
                                      partition_by, new_partition, insert_only=insert_only)
        else:
            result = staged_load(spark, parse(batch), key, dedupe, rule, target, insert_only=insert_only)
        log.info("micro-batch %s: %s", batch_id, result.metrics)

    writer = stream.writeStream.foreachBatch(load_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()
