"""Jobs over the raw evaluation records."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contactlake.jobs import settings
from contactlake.operators import merge, quality
from contactlake.plans import contacts as contact_plan
from contactlake.plans import evaluations as plan
from contactlake.plans.loading import document_batch_metrics, partitioned_load, staged_load
from contactlake.plans.zone import run_preprocess, zone_schema
from contactlake.session import new_table_name, new_work_folder, read_table
from contactlake.sources import documents, partitions, tables

DOCUMENTS = "evaluation_documents"


def _docs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, DOCUMENTS)


def _parsed(spark: SparkSession, root: str, score_rule: str = "choice",
            as_of: dt.datetime = settings.AS_OF) -> DataFrame:
    return plan.parse(plan.preprocess(_docs(spark, root)), as_of, score_rule)


def preprocess_evaluations(spark: SparkSession, root: str) -> DataFrame:
    """Raw evaluation records into a fresh date-partitioned Parquet zone; returns the zone."""
    zone = new_work_folder(spark, "evaluation-zone")
    run_preprocess(_docs(spark, root), plan.preprocess, zone, require_lineage=True)
    return tables.read_or_empty(spark, zone, zone_schema(plan.ZONE_COLUMNS)).select(*plan.ZONE_COLUMNS)


def lineage_guard(spark: SparkSession, root: str) -> DataFrame:
    """Accepted rows checked and rows lacking a source file; preprocessing
    refuses to write when any lacks one."""
    return plan.lineage_check(plan.preprocess(_docs(spark, root)))


def evaluation_metadata(spark: SparkSession, root: str) -> DataFrame:
    """Every accepted record typed into the 33 warehouse columns."""
    return _parsed(spark, root)


def strict_timestamps(spark: SparkSession, root: str) -> DataFrame:
    """The three evaluation times parsed strictly to UTC instants."""
    return _parsed(spark, root).select("source_file", "evaluation_id", *plan.TIMESTAMP_COLUMNS)


def evaluation_scores(spark: SparkSession, root: str) -> DataFrame:
    """The score percentage resolved from its mixed shapes to one double."""
    return _parsed(spark, root).select("source_file", "evaluation_id", "evaluation_score_percentage")


def latest_evaluations(spark: SparkSession, root: str) -> DataFrame:
    """The latest version of every evaluation."""
    return plan.latest_evaluations(_parsed(spark, root))


def evaluation_answers(spark: SparkSession, root: str) -> DataFrame:
    """One row per answered question of every current evaluation, for coaching and form reviews."""
    return plan.answers(latest_evaluations(spark, root))


def duplicate_evaluations(spark: SparkSession, root: str) -> DataFrame:
    """Evaluation ids parsed more than once, most frequent first."""
    return quality.duplicate_keys(_parsed(spark, root), plan.KEY)


def constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    """NULL keys and over-wide strings among parsed evaluations, before loading."""
    return quality.constraint_violations(_parsed(spark, root), plan.KEY, plan.column_widths())


def batch_metrics_evaluations(spark: SparkSession, root: str) -> DataFrame:
    """Rows read, bad partitions, missing keys, valid rows and duplicates, in one pass."""
    docs = _docs(spark, root)
    typed = plan.parse(plan.preprocess(docs), settings.AS_OF)
    return document_batch_metrics(docs, typed, plan.KEY)


def upsert_evaluations(spark: SparkSession, root: str) -> DataFrame:
    """Later evaluations upserted over the early ones: matched rows are overwritten.

    A late row wins whenever its evaluation has one, so both halves are parsed
    and ranked in one pass instead of being joined.
    """
    return plan.latest_evaluations(_parsed(spark, root), first=~partitions.on_or_before(settings.SPLIT_DATE))


def load_evaluations_insert_only(spark: SparkSession, root: str) -> DataFrame:
    """Earlier load rule: the first load of an evaluation is final.

    The early folder dates are loaded first, then the later ones; each load
    reads its own partitions of the zone and appends evaluations not yet there.
    """
    work, target = new_work_folder(spark, "evaluation-insert"), new_table_name("evaluations")
    run_preprocess(_docs(spark, root), plan.preprocess, f"{work}/zone", require_lineage=True)
    zone = tables.read_or_empty(spark, f"{work}/zone", zone_schema(plan.ZONE_COLUMNS))
    early = partitions.on_or_before(settings.SPLIT_DATE)
    for dates in (early, ~early):
        typed = plan.parse(zone.filter(dates), settings.AS_OF, "plain")
        result = staged_load(spark, typed, plan.KEY, plan.latest_evaluations_fingerprinted, merge.insert_new,
                             target, insert_only=True)
    return result.target.select(*plan.EVALUATION_COLUMN_NAMES)


# Partition of the evaluation table: the folder date of an evaluation's first load.
PARTITION = "partition_date"


def first_folder_date(rows: DataFrame) -> Column:
    """Partition value for an evaluation first loaded from ``rows``: its folder date."""
    return F.concat_ws("-", F.col("year"), F.col("month"), F.col("day"))


def run_load(spark: SparkSession, zone: DataFrame, target: str, as_of: dt.datetime) -> DataFrame:
    """Typed zone rows deduplicated, staged and upserted into the table ``target``,
    rewriting only the partitions the batch touches."""
    typed = plan.parse(zone, as_of)
    result = partitioned_load(spark, typed, plan.KEY, plan.latest_evaluations, merge.upsert,
                              target, PARTITION, first_folder_date)
    return result.target


def load_evaluations(spark: SparkSession, root: str, as_of: dt.datetime = settings.AS_OF) -> DataFrame:
    """Whole evaluation job into an empty target: preprocess, type, dedupe, upsert."""
    work = new_work_folder(spark, "evaluation-load")
    run_preprocess(_docs(spark, root), plan.preprocess, f"{work}/zone", require_lineage=True)
    zone = tables.read_or_empty(spark, f"{work}/zone", zone_schema(plan.ZONE_COLUMNS))
    return run_load(spark, zone, new_table_name("evaluations"), as_of).select(*plan.EVALUATION_COLUMN_NAMES)


def load_evaluations_lookback(spark: SparkSession, root: str, as_of: dt.datetime = settings.INCREMENTAL_AS_OF,
                              days: int = 1, tz: str = settings.LOCAL_TZ) -> DataFrame:
    """Incremental evaluation load of today's and yesterday's partitions (local dates)."""
    work = new_work_folder(spark, "evaluation-lookback")
    recent = partitions.lookback_days(as_of, days, tz)
    run_preprocess(documents.with_path_partitions(_docs(spark, root)).filter(recent).select("source_file", "body"),
                   plan.preprocess, f"{work}/zone", require_lineage=True)
    zone = tables.read_or_empty(spark, f"{work}/zone", zone_schema(plan.ZONE_COLUMNS)).filter(recent)
    return run_load(spark, zone, new_table_name("evaluations"), as_of).select(*plan.EVALUATION_COLUMN_NAMES)


def evaluated_contacts(spark: SparkSession, root: str) -> DataFrame:
    """Each current evaluation with the current state of the contact it scored."""
    evaluations = plan.latest_evaluations(_parsed(spark, root)).select(
        "evaluation_id", "contact_id", "evaluation_score_percentage", "evaluation_submit_timestamp")
    flat = contact_plan.flatten_contacts(read_table(spark, root, "contact_records"),
                                         settings.AS_OF, version_hash=True)
    current = contact_plan.latest_contacts(flat).select(
        F.col("contact_id").alias("__contact"), "channel", "queue_name", "agent_username", "initiation_timestamp")
    out_cols = ["evaluation_id", "contact_id", "evaluation_score_percentage", "evaluation_submit_timestamp",
                "channel", "queue_name", "agent_username", "initiation_timestamp"]
    # Evaluations without a contact skip the join: a NULL key would send all of
    # them to one task.
    linked = evaluations.filter(F.col("contact_id").isNotNull())
    joined = linked.join(current, linked["contact_id"] == current["__contact"], "left").select(*out_cols)
    unlinked = evaluations.filter(F.col("contact_id").isNull()).select(
        *evaluations.columns, *[F.lit(None).cast(f.dataType).alias(f.name) for f in current.schema.fields
                                if f.name != "__contact"]).select(*out_cols)
    return joined.unionByName(unlinked)


def register_evaluation_zone(spark: SparkSession, root: str, table: str = "evaluation_zone") -> DataFrame:
    """Preprocess into a fresh zone and expose it as one catalog table."""
    work = new_work_folder(spark, "evaluation-register")
    run_preprocess(_docs(spark, root), plan.preprocess, f"{work}/zone", require_lineage=True)
    name = f"{table}_{work.rsplit('-', 1)[-1][:12]}"
    return tables.register_partitions(spark, name, f"{work}/zone")


# DuckDB statement of lineage_guard.
LINEAGE_GUARD_SQL = r"""
SELECT count(*) AS rows_checked,
       count(*) FILTER (WHERE source_file IS NULL OR trim(source_file) = '') AS missing_source_file,
       count(*) FILTER (WHERE source_file IS NULL OR trim(source_file) = '') = 0 AS passed
FROM evaluation_documents
WHERE source_file LIKE '%.json'
  AND regexp_matches(source_file, '/(\d{4})/(\d{2})/(\d{2})/[^/]+\.json$')
  AND NOT regexp_matches(source_file, '(^|/)(pre-processed|processing-failed|redacted|ivr|temporary)/')
  AND json_valid(body) AND json_type(body) = 'OBJECT'
"""

# Accepted evaluation records with their trimmed key, as DuckDB SQL.
_ACCEPTED_KEYS_SQL = r"""
SELECT source_file,
       regexp_matches(source_file, '/(\d{4})/(\d{2})/(\d{2})/[^/]+\.json$') AS dated,
       nullif(trim(json_extract_string(body, '$.evaluationId'), ' '), '') AS evaluation_id
FROM evaluation_documents
WHERE source_file LIKE '%.json'
  AND NOT regexp_matches(source_file, '(^|/)(pre-processed|processing-failed|redacted|ivr|temporary)/')
  AND json_valid(body) AND json_type(body) = 'OBJECT'
"""

# DuckDB statement of duplicate_evaluations.
DUPLICATE_EVALUATIONS_SQL = f"""
SELECT evaluation_id, count(*) AS record_count
FROM ({_ACCEPTED_KEYS_SQL}) AS read_rows
WHERE dated AND evaluation_id IS NOT NULL
GROUP BY evaluation_id HAVING count(*) > 1
ORDER BY record_count DESC, evaluation_id
"""

# DuckDB statement of batch_metrics_evaluations.
BATCH_METRICS_EVALUATIONS_SQL = f"""
SELECT count(*) AS rows_read,
       count(*) FILTER (WHERE NOT dated) AS rejected_partitions,
       count(*) FILTER (WHERE dated AND evaluation_id IS NULL) AS missing_keys,
       count(*) FILTER (WHERE dated AND evaluation_id IS NOT NULL) AS valid_rows,
       count(DISTINCT evaluation_id) FILTER (WHERE dated) AS distinct_keys,
       count(*) FILTER (WHERE dated AND evaluation_id IS NOT NULL)
         - count(DISTINCT evaluation_id) FILTER (WHERE dated) AS duplicates_removed
FROM ({_ACCEPTED_KEYS_SQL}) AS read_rows
"""


def _duck_evaluation_columns() -> str:
    strict = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:?\d{2})?$"
    cols = []
    for name, type_name, kind, source in plan.EVALUATION_COLUMNS:
        if kind == "top" and name in ("metadata", "sections", "questions"):
            value = f"nullif(trim(json_extract(doc, '$.{source}')::VARCHAR, ' '), '')" if name != "metadata" \
                else "nullif(trim(meta::VARCHAR, ' '), '')"
        elif kind == "top":
            value = f"nullif(trim(json_extract_string(doc, '$.{source}'), ' '), '')"
        elif kind == "zone":
            value = f"nullif(trim({source}, ' '), '')"
        elif kind == "clock":
            value = f"TIMESTAMPTZ '{settings.AS_OF:%Y-%m-%d %H:%M:%S}+00'"
        elif kind == "score":
            p = "json_extract(meta, '$.score.percentage')"
            branches = ", ".join(f"try_cast(json_extract_string({p}, '$.{b}') AS DOUBLE)"
                                 for b in ("double", "int", "long", "float", "decimal"))
            value = (f"CASE WHEN json_type({p}) = 'OBJECT' THEN coalesce({branches}) "
                     f"ELSE try_cast(trim(json_extract_string(meta, '$.score.percentage')) AS DOUBLE) END")
        else:
            raw = f"json_extract_string(meta, '$.{source}')"
            if type_name == "string":
                value = f"nullif(trim({raw}, ' '), '')"
            elif type_name == "int":
                value = f"try_cast(regexp_replace(trim({raw}), '^([+-]?\\d+)\\.\\d*$', '\\1') AS INTEGER)"
            elif type_name == "boolean":
                value = f"try_cast(trim({raw}) AS BOOLEAN)"
            else:
                text = f"regexp_replace({raw}, '^\\s+|\\s+$', '', 'g')"
                zoned = f"CASE WHEN regexp_matches({text}, '(Z|[+-]\\d{{2}}:?\\d{{2}})$') THEN {text} ELSE {text} || 'Z' END"
                value = f"CASE WHEN regexp_matches({text}, '{strict}') THEN try_cast({zoned} AS TIMESTAMPTZ) END"
        cols.append(f"{value} AS {name}")
    return ", ".join(cols)


_DUCK_EVALUATION_DOCS = r"""
WITH docs AS (
  SELECT source_file, body::JSON AS doc,
         regexp_extract(source_file, '/(\d{4})/(\d{2})/(\d{2})/[^/]+\.json$', 1) AS year,
         regexp_extract(source_file, '/(\d{4})/(\d{2})/(\d{2})/[^/]+\.json$', 2) AS month,
         regexp_extract(source_file, '/(\d{4})/(\d{2})/(\d{2})/[^/]+\.json$', 3) AS day
  FROM evaluation_documents
  WHERE source_file LIKE '%.json'
    AND regexp_matches(source_file, '/(\d{4})/(\d{2})/(\d{2})/[^/]+\.json$')
    AND NOT regexp_matches(source_file, '(^|/)(pre-processed|processing-failed|redacted|ivr|temporary)/')
    AND json_valid(body) AND json_type(body) = 'OBJECT'),
typed_docs AS (
  SELECT *, CASE WHEN json_type(doc, '$.metadata') = 'VARCHAR' THEN json_extract_string(doc, '$.metadata')::JSON
                 ELSE json_extract(doc, '$.metadata') END AS meta
  FROM docs)
"""

# DuckDB statement of evaluation_metadata.
EVALUATION_METADATA_SQL = _DUCK_EVALUATION_DOCS + f"SELECT {_duck_evaluation_columns()} FROM typed_docs"

# DuckDB statement of evaluation_scores.
EVALUATION_SCORES_SQL = (f"SELECT source_file, evaluation_id, evaluation_score_percentage "
                         f"FROM ({EVALUATION_METADATA_SQL}) AS typed")

# DuckDB statement of strict_timestamps.
STRICT_TIMESTAMPS_SQL = (f"SELECT source_file, evaluation_id, evaluation_start_timestamp, "
                         f"evaluation_submit_timestamp, evaluation_acknowledged_timestamp "
                         f"FROM ({EVALUATION_METADATA_SQL}) AS typed")

# DuckDB statement of latest_evaluations.
LATEST_EVALUATIONS_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY evaluation_id ORDER BY
      evaluation_submit_timestamp DESC NULLS LAST, evaluation_start_timestamp DESC NULLS LAST,
      year DESC NULLS LAST, month DESC NULLS LAST, day DESC NULLS LAST, source_file DESC NULLS LAST) AS rn
  FROM ({EVALUATION_METADATA_SQL}) AS typed WHERE evaluation_id IS NOT NULL) AS ranked
WHERE rn = 1
"""


# DuckDB statement of constraint_violations.
CONSTRAINT_VIOLATIONS_SQL = (
    "SELECT column_name, violation, violation_count FROM ("
    + " UNION ALL ".join(
        [f"SELECT 'evaluation_id' AS column_name, 'null_key' AS violation, "
         f"count(*) FILTER (WHERE evaluation_id IS NULL) AS violation_count FROM ({EVALUATION_METADATA_SQL}) AS t"]
        + [f"SELECT '{name}', 'too_wide', count(*) FILTER (WHERE octet_length(encode({name})) > {width}) "
           f"FROM ({EVALUATION_METADATA_SQL}) AS t"
           for name, width in plan.column_widths().items()])
    + ") AS counts WHERE violation_count > 0 ORDER BY column_name, violation")

# DuckDB statement of evaluation_answers, for questions whose fields are text.
EVALUATION_ANSWERS_SQL = f"""
SELECT evaluation_id, place::INT AS question_position, agent_id, evaluation_definition_title,
       json_extract_string(question, '$.questionRefId'), json_extract_string(question, '$.sectionRefId'),
       json_extract_string(question, '$.questionText'), json_extract_string(question, '$.answer.value.text'),
       json_extract_string(question, '$.answer.notApplicable')::BOOLEAN,
       json_extract_string(question, '$.score.percentage')::DOUBLE
FROM (SELECT *, unnest(json_extract(questions, '$[*]')) AS question, generate_subscripts(json_extract(questions, '$[*]'), 1) AS place
      FROM ({LATEST_EVALUATIONS_SQL}) AS latest) AS listed
"""
