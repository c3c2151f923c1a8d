"""Streaming jobs: file-by-file preprocessing and the incremental evaluation and contact loads.

Each job runs its stream to completion over the files present
(``availableNow``) and returns the sink's committed rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from contactlake.jobs import contacts as contact_jobs
from contactlake.jobs import evaluations as evaluation_jobs
from contactlake.jobs import settings
from contactlake.operators import merge
from contactlake.plans import analyses, evaluations
from contactlake.plans import contacts as contact_plan
from contactlake.plans.loading import with_partition
from contactlake.plans.zone import read_zone, run_preprocess
from contactlake.session import new_table_name, new_work_folder, read_table
from contactlake.sources.tables import current_table, ensure_table
from contactlake.streaming import files, incremental


def _now() -> dt.datetime:
    """The load time of a micro-batch, in UTC."""
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def stream_evaluation_files(spark: SparkSession, root: str) -> DataFrame:
    """Raw evaluation files streamed into the zone, each file once, lineage enforced."""
    work = new_work_folder(spark, "evaluation-stream")
    files.start_preprocess(
        files.document_stream(spark, root, "evaluation_documents*.parquet"), evaluations.preprocess,
        f"{work}/zone", f"{work}/checkpoint", require_lineage=True).awaitTermination()
    return read_zone(spark, f"{work}/zone", evaluations.ZONE_COLUMNS).select(*evaluations.ZONE_COLUMNS)


def stream_analysis_files(spark: SparkSession, root: str) -> DataFrame:
    """Raw analysis files streamed into the zone, each file once."""
    work = new_work_folder(spark, "analysis-stream")
    files.start_preprocess(
        files.document_stream(spark, root, "analysis_documents*.parquet"), analyses.preprocess,
        f"{work}/zone", f"{work}/checkpoint").awaitTermination()
    return read_zone(spark, f"{work}/zone", analyses.ZONE_COLUMNS).select(*analyses.ZONE_COLUMNS)


def stream_evaluations_upsert(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New preprocessed evaluation files upserted micro-batch by micro-batch;
    each micro-batch rewrites only the target partitions it touches."""
    work, target = new_work_folder(spark, "evaluation-upsert-stream"), new_table_name("evaluations")
    run_preprocess(read_table(spark, root, "evaluation_documents"), evaluations.preprocess, f"{work}/zone",
                   require_lineage=True)
    incremental.start_load(
        incremental.zone_stream(spark, f"{work}/zone", evaluations.ZONE_COLUMNS, max_files_per_trigger),
        lambda batch: evaluations.parse(batch, _now()), evaluations.KEY,
        evaluations.latest_evaluations, merge.upsert, target, f"{work}/checkpoint",
        partition_by=evaluation_jobs.PARTITION,
        new_partition=evaluation_jobs.first_folder_date).awaitTermination()
    empty = evaluations.parse(read_zone(spark, f"{work}/zone", evaluations.ZONE_COLUMNS).limit(0), settings.AS_OF)
    schema = with_partition(empty.schema, evaluation_jobs.PARTITION)
    return ensure_table(spark, target, schema, evaluation_jobs.PARTITION).select(*evaluations.EVALUATION_COLUMN_NAMES)


def stream_contacts_merge(spark: SparkSession, root: str, target: str, checkpoint: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Contact deliveries merged micro-batch by micro-batch into the contact
    table ``target`` with "newer version wins".

    Every micro-batch is flattened, reduced to the latest version per contact
    and merged into the start dates it touches; a late file is just a new
    file, and a stale version in it loses to the newer one already loaded.
    Rows carry the time of the micro-batch that loaded them.  ``checkpoint``
    names the folder to resume from; without one the stream starts afresh.
    """
    work = new_work_folder(spark, "contact-stream")
    records = read_table(spark, root, "contact_records")
    reader = spark.readStream.schema(records.schema).option("pathGlobFilter", "contact_records*.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    incremental.start_load(
        reader.parquet(root), lambda batch: contact_plan.flatten_contacts(batch, _now(), version_hash=True),
        contact_plan.KEY, lambda batch: contact_plan.latest_contacts(batch).select(*contact_plan.CONTACT_COLUMN_NAMES),
        contact_jobs.newer_wins, target, checkpoint or f"{work}/checkpoint",
        partition_by=contact_jobs.PARTITION, new_partition=contact_jobs.start_date).awaitTermination()
    return current_table(spark, target).select(*contact_plan.CONTACT_COLUMN_NAMES)
