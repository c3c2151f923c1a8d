"""Jobs over the raw conversation-analysis records."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from contactlake.jobs import settings
from contactlake.operators import merge
from contactlake.plans import analyses as plan
from contactlake.plans.loading import document_batch_metrics, staged_load
from contactlake.plans.zone import run_preprocess, zone_schema
from contactlake.session import new_table_name, new_work_folder, pack_small_files, read_table
from contactlake.sources import documents, partitions, tables

DOCUMENTS = "analysis_documents"


def _docs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, DOCUMENTS)


def _typed(spark: SparkSession, root: str, as_of: dt.datetime = settings.AS_OF) -> DataFrame:
    return plan.fields(plan.preprocess(_docs(spark, root)), as_of)


def preprocess_analyses(spark: SparkSession, root: str) -> DataFrame:
    """Raw analysis records into a fresh date-partitioned Parquet zone; returns the zone."""
    zone = new_work_folder(spark, "analysis-zone")
    run_preprocess(_docs(spark, root), plan.preprocess, zone)
    return tables.read_or_empty(spark, zone, zone_schema(plan.ZONE_COLUMNS)).select(*plan.ZONE_COLUMNS)


def _recent_docs(docs: DataFrame, as_of: dt.datetime, days: int, tz: str) -> DataFrame:
    """Only records in the last ``days`` date folders (today included) in ``tz``."""
    dated = documents.with_path_partitions(docs)
    keep = partitions.day_filter(partitions.lookback_dates(as_of, days - 1, tz))
    return dated.filter(keep).select("source_file", "body")


def preprocess_analyses_recent(spark: SparkSession, root: str, as_of: dt.datetime = settings.INCREMENTAL_AS_OF,
                               days: int = 4, tz: str = settings.LOCAL_TZ) -> DataFrame:
    """Preprocess only the analysis folders of today and the three previous days."""
    zone = new_work_folder(spark, "analysis-recent-zone")
    run_preprocess(_recent_docs(_docs(spark, root), as_of, days, tz), plan.preprocess, zone)
    return tables.read_or_empty(spark, zone, zone_schema(plan.ZONE_COLUMNS)).select(*plan.ZONE_COLUMNS)


def analysis_fields(spark: SparkSession, root: str) -> DataFrame:
    """Preprocessed analyses typed into the 18 warehouse columns, before deduplication."""
    return _typed(spark, root)


def latest_analyses(spark: SparkSession, root: str) -> DataFrame:
    """One analysis per contact: latest folder date and source recording."""
    return plan.latest_analyses(_typed(spark, root))


def transcript_turns(spark: SparkSession, root: str) -> DataFrame:
    """One row per spoken or written turn of every analysed contact, for search and text analysis."""
    return plan.transcript_turns(latest_analyses(spark, root))


def read_analysis_tree(spark: SparkSession, folder: str) -> DataFrame:
    """The accepted analyses among the files below ``folder``, each with its path there.

    Each file is one record.  Small files are read together, up to 128 MiB a
    task, and files that the path rules exclude are not parsed.
    """
    pack_small_files(spark, open_cost_bytes=64 * 1024)
    return plan.preprocess(documents.read_file_tree(spark, folder), keep_path=True)


def analysis_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """A content fingerprint per typed analysis row, independent of load time."""
    typed = _typed(spark, root)
    return typed.select("contact_id", "source_file", plan.fingerprint(typed).alias("row_fingerprint"))


def repair_text(spark: SparkSession, root: str) -> DataFrame:
    """Typed analysis rows with every string made valid UTF-8."""
    return plan.repair_text(_typed(spark, root))


def batch_metrics_analyses(spark: SparkSession, root: str) -> DataFrame:
    """Rows read, bad partitions, missing contact ids, valid rows and duplicates, in one pass."""
    docs = _docs(spark, root)
    return document_batch_metrics(docs, plan.fields(plan.preprocess(docs), settings.AS_OF), plan.KEY)


def insert_new_analyses(spark: SparkSession, root: str) -> DataFrame:
    """Later analyses inserted for contacts not yet loaded; loaded contacts keep their first."""
    return plan.latest_analyses(_typed(spark, root), first=partitions.on_or_before(settings.SPLIT_DATE))


def run_load(spark: SparkSession, zone: DataFrame, target: str, as_of: dt.datetime) -> DataFrame:
    """Typed zone rows deduplicated, staged and inserted into the table ``target`` if new."""
    typed = plan.fields(zone, as_of)
    result = staged_load(spark, typed, plan.KEY, plan.latest_analyses, merge.insert_new, target, insert_only=True,
                         sample=plan.safe_sample)
    return result.target


def load_analyses(spark: SparkSession, root: str, as_of: dt.datetime = settings.AS_OF) -> DataFrame:
    """Whole analysis job into an empty target: preprocess, type, dedupe, insert new."""
    work = new_work_folder(spark, "analysis-load")
    run_preprocess(_docs(spark, root), plan.preprocess, f"{work}/zone")
    zone = tables.read_or_empty(spark, f"{work}/zone", zone_schema(plan.ZONE_COLUMNS))
    return run_load(spark, zone, new_table_name("analyses"), as_of).select(*plan.ANALYSIS_COLUMNS)


def load_analyses_lookback(spark: SparkSession, root: str, as_of: dt.datetime = settings.INCREMENTAL_AS_OF,
                           days: int = 1, tz: str = "UTC") -> DataFrame:
    """Incremental analysis load of today's and yesterday's partitions (UTC dates)."""
    work = new_work_folder(spark, "analysis-lookback")
    run_preprocess(_recent_docs(_docs(spark, root), as_of, days + 1, tz), plan.preprocess, f"{work}/zone")
    zone = tables.read_or_empty(spark, f"{work}/zone", zone_schema(plan.ZONE_COLUMNS))
    zone = zone.filter(partitions.lookback_days(as_of, days, tz))
    return run_load(spark, zone, new_table_name("analyses"), as_of).select(*plan.ANALYSIS_COLUMNS)


def safe_sample_analyses(spark: SparkSession, root: str) -> DataFrame:
    """A small sample of loaded analyses with operational columns only."""
    return plan.safe_sample(load_analyses(spark, root))


def _duck_customer(field: str) -> str:
    return ("nullif(trim(CASE WHEN json_type(doc, '$.CustomerMetadata') = 'VARCHAR' "
            f"THEN json_extract_string(json_extract_string(doc, '$.CustomerMetadata'), '$.{field}') "
            f"ELSE json_extract_string(doc, '$.CustomerMetadata.{field}') END, ' '), '')")


def _duck_field(name: str) -> str:
    source = {f.lower(): f for f in plan.TOP_FIELDS}[name]
    return f"nullif(trim(json_extract_string(doc, '$.{source}'), ' '), '')"


_DUCK_ANALYSIS_DOCS = r"""
WITH docs AS (
  SELECT source_file AS path, body::JSON AS doc,
         regexp_extract(source_file, '/(\d{4})/(\d{2})/(\d{2})/[^/]+\.json$', 1) AS year,
         regexp_extract(source_file, '/(\d{4})/(\d{2})/(\d{2})/[^/]+\.json$', 2) AS month,
         regexp_extract(source_file, '/(\d{4})/(\d{2})/(\d{2})/[^/]+\.json$', 3) AS day
  FROM analysis_documents
  WHERE source_file LIKE '%.json'
    AND regexp_matches(source_file, '/(\d{4})/(\d{2})/(\d{2})/[^/]+\.json$')
    AND NOT regexp_matches(source_file, '(^|/)(pre-processed|processing-failed|redacted|ivr|temporary)/')
    AND json_valid(body) AND json_type(body) = 'OBJECT')
"""

# DuckDB statement of analysis_fields.
ANALYSIS_FIELDS_SQL = _DUCK_ANALYSIS_DOCS + "SELECT " + ", ".join(
    f"{_duck_customer('InputS3Uri')} AS source_file" if c == "source_file"
    else f"{_duck_customer('ContactId')} AS contact_id" if c == "contact_id"
    else f"TIMESTAMPTZ '{settings.AS_OF:%Y-%m-%d %H:%M:%S}+00' AS processed_at" if c == "processed_at"
    else f"nullif(trim({c}, ' '), '') AS {c}" if c in ("year", "month", "day")
    else f"{_duck_field(c)} AS {c}"
    for c in plan.ANALYSIS_COLUMNS) + " FROM docs"

# DuckDB statement of latest_analyses; rows that tie on all four are copies.
LATEST_ANALYSES_SQL = f"""
SELECT * FROM ({ANALYSIS_FIELDS_SQL}) AS typed WHERE contact_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY contact_id ORDER BY year DESC NULLS LAST, month DESC NULLS LAST,
                           day DESC NULLS LAST, source_file DESC NULLS LAST) = 1
"""

# DuckDB statement of transcript_turns, for turns whose fields are text and whole numbers.
TRANSCRIPT_TURNS_SQL = f"""
SELECT contact_id, place::INT AS turn_position, channel, json_extract_string(turn, '$.Id'),
       json_extract_string(turn, '$.ParticipantId'), json_extract_string(turn, '$.BeginOffsetMillis')::BIGINT,
       json_extract_string(turn, '$.EndOffsetMillis')::BIGINT, json_extract_string(turn, '$.Sentiment'),
       json_extract_string(turn, '$.Content')
FROM (SELECT *, unnest(json_extract(transcript, '$[*]')) AS turn, generate_subscripts(json_extract(transcript, '$[*]'), 1) AS place
      FROM ({LATEST_ANALYSES_SQL}) AS latest) AS listed
"""

# DuckDB statement of batch_metrics_analyses.
BATCH_METRICS_ANALYSES_SQL = r"""
WITH read_rows AS (
  SELECT regexp_matches(source_file, '/(\d{4})/(\d{2})/(\d{2})/[^/]+\.json$') AS dated,
         CASE WHEN json_type(body::JSON, '$.CustomerMetadata') = 'VARCHAR'
              THEN nullif(trim(json_extract_string(json_extract_string(body, '$.CustomerMetadata'), '$.ContactId'), ' '), '')
              ELSE nullif(trim(json_extract_string(body, '$.CustomerMetadata.ContactId'), ' '), '') END AS contact_id
  FROM analysis_documents
  WHERE source_file LIKE '%.json'
    AND NOT regexp_matches(source_file, '(^|/)(pre-processed|processing-failed|redacted|ivr|temporary)/')
    AND json_valid(body) AND json_type(body) = 'OBJECT')
SELECT count(*) AS rows_read,
       count(*) FILTER (WHERE NOT dated) AS rejected_partitions,
       count(*) FILTER (WHERE dated AND contact_id IS NULL) AS missing_keys,
       count(*) FILTER (WHERE dated AND contact_id IS NOT NULL) AS valid_rows,
       count(DISTINCT contact_id) FILTER (WHERE dated) AS distinct_keys,
       count(*) FILTER (WHERE dated AND contact_id IS NOT NULL)
         - count(DISTINCT contact_id) FILTER (WHERE dated) AS duplicates_removed
FROM read_rows
"""
