"""Quality evaluations: preprocess raw files, type the 33 columns, keep the
latest version of each evaluation and load it.

An evaluation is resubmitted over time, so the same ``evaluationId`` arrives
in several files.  Preprocessing keeps every accepted record with nested
values as JSON text; typing reads ``metadata`` (an object, or JSON text of
one) once with a declared schema; the latest version wins by submit time,
start time, folder date and file.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contactlake.functions import (cheap_tiebreak, choice_double, clean_text, instant_literal,
                                   lenient_boolean, lenient_integer, map_value_ignore_case,
                                   plain_double, row_fingerprint, strict_instant)
from contactlake.operators.dedupe import drop_missing_keys, keep_first
from contactlake.operators.items import explode_objects, item_flag, item_text
from contactlake.sources.documents import accepted_documents

KEY = "evaluation_id"

# Top-level fields of an evaluation record, in zone column order.
TOP_FIELDS = ["schemaVersion", "evaluationId", "metadata", "sections", "questions"]
ZONE_COLUMNS = TOP_FIELDS + ["source_file", "year", "month", "day"]

# The warehouse evaluation table in column order: (column, Spark type, kind,
# source).  top reads a top-level field; meta reads a metadata field
# case-sensitively; score reads metadata.score.percentage.
EVALUATION_COLUMNS = [
    ("schema_version", "string", "top", "schemaVersion"),
    ("evaluation_id", "string", "top", "evaluationId"),
    ("contact_id", "string", "meta", "contactId"),
    ("account_id", "string", "meta", "accountId"),
    ("instance_id", "string", "meta", "instanceId"),
    ("agent_id", "string", "meta", "agentId"),
    ("evaluation_definition_title", "string", "meta", "evaluationDefinitionTitle"),
    ("evaluator", "string", "meta", "evaluator"),
    ("evaluation_definition_id", "string", "meta", "evaluationDefinitionId"),
    ("evaluation_definition_version", "int", "meta", "evaluationDefinitionVersion"),
    ("evaluation_start_timestamp", "timestamp", "meta", "evaluationStartTimestamp"),
    ("evaluation_submit_timestamp", "timestamp", "meta", "evaluationSubmitTimestamp"),
    ("evaluation_score_percentage", "double", "score", "score"),
    ("creator", "string", "meta", "creator"),
    ("auto_evaluated", "boolean", "meta", "autoEvaluated"),
    ("resubmitted", "boolean", "meta", "resubmitted"),
    ("evaluation_source", "string", "meta", "evaluationSource"),
    ("evaluation_type", "string", "meta", "evaluationType"),
    ("calibration_session_id", "string", "meta", "calibrationSessionId"),
    ("evaluated_participant_id", "string", "meta", "evaluatedParticipantId"),
    ("evaluated_participant_role", "string", "meta", "evaluatedParticipantRole"),
    ("evaluation_acknowledger_comment", "string", "meta", "evaluationAcknowledgerComment"),
    ("evaluation_acknowledged_timestamp", "timestamp", "meta", "evaluationAcknowledgedTimestamp"),
    ("evaluation_acknowledged_by_user_name", "string", "meta", "evaluationAcknowledgedByUserName"),
    ("evaluation_acknowledged_by_user_id", "string", "meta", "evaluationAcknowledgedByUserId"),
    ("metadata", "string", "top", "metadata"),
    ("sections", "string", "top", "sections"),
    ("questions", "string", "top", "questions"),
    ("source_file", "string", "zone", "source_file"),
    ("processed_at", "timestamp", "clock", ""),
    ("year", "string", "zone", "year"),
    ("month", "string", "zone", "month"),
    ("day", "string", "zone", "day"),
]
EVALUATION_COLUMN_NAMES = [c[0] for c in EVALUATION_COLUMNS]
TIMESTAMP_COLUMNS = [c[0] for c in EVALUATION_COLUMNS if c[1] == "timestamp" and c[2] == "meta"]

# Warehouse column widths in bytes; other strings allow 65535 and the three
# JSON columns are unlimited.
COLUMN_WIDTHS = {
    "schema_version": 100, "account_id": 100, "instance_id": 100, "evaluated_participant_role": 100,
    "contact_id": 256, "evaluation_source": 256, "evaluation_type": 256, "evaluated_participant_id": 256,
    "evaluation_id": 500, "agent_id": 500, "evaluation_definition_title": 500, "evaluator": 500,
    "evaluation_definition_id": 500, "creator": 500, "calibration_session_id": 500,
    "year": 10, "month": 10, "day": 10,
}
UNLIMITED = {"metadata", "sections", "questions"}
DEFAULT_WIDTH = 65535

_META_SCHEMA = "struct<" + ",".join(f"`{c[3]}`:string" for c in EVALUATION_COLUMNS if c[2] in ("meta", "score")) + ">"
_DOC, _META = "__doc", "__meta"


def column_widths() -> dict[str, int]:
    """Byte width of every width-limited string column of the evaluation table."""
    widths = {}
    for name, type_name, _, _ in EVALUATION_COLUMNS:
        if type_name == "string" and name not in UNLIMITED:
            widths[name] = COLUMN_WIDTHS.get(name, DEFAULT_WIDTH)
    return widths


def preprocess(docs: DataFrame) -> DataFrame:
    """Accepted raw records to zone rows: top-level scalars keep their text,
    nested values become JSON text, and the path and its date are kept."""
    accepted = accepted_documents(docs, parsed_as=_DOC)
    fields = [map_value_ignore_case(F.col(_DOC), f).alias(f) for f in TOP_FIELDS]
    return accepted.select(*fields, "source_file", "year", "month", "day")


def lineage_check(zone_rows: DataFrame) -> DataFrame:
    """One row: rows checked, rows without a source file, and whether all have one."""
    missing = F.count_if(clean_text(F.col("source_file")).isNull())
    return zone_rows.agg(F.count(F.lit(1)).alias("rows_checked"), missing.alias("missing_source_file")) \
        .withColumn("passed", F.col("missing_source_file") == 0)


def _typed(kind: str, source: str, type_name: str) -> Column:
    if kind in ("top", "zone"):
        value = F.col(source)
    else:
        value = F.col(_META).getField(source)
    if type_name == "string":
        return clean_text(value)
    if type_name == "int":
        return lenient_integer(value, "int")
    if type_name == "boolean":
        return lenient_boolean(value)
    if type_name == "timestamp":
        return strict_instant(value)
    raise ValueError(type_name)


def parse(zone_rows: DataFrame, processed_at: dt.datetime, score_rule: str = "choice") -> DataFrame:
    """Zone rows to the 33 typed warehouse columns, one row per input row.

    ``score_rule`` is "choice" (resolve object-shaped scores) or "plain" (only
    a plain number counts, as the earlier insert-only job did).
    """
    meta = F.from_json(F.col("metadata"), _META_SCHEMA)
    staged = zone_rows.withColumn(_META, meta)
    percentage = F.get_json_object(F.col(_META).getField("score"), "$.percentage")
    resolve = choice_double if score_rule == "choice" else plain_double
    cols = []
    for name, type_name, kind, source in EVALUATION_COLUMNS:
        if kind == "score":
            value = resolve(percentage)
        elif kind == "clock":
            value = instant_literal(processed_at)
        else:
            value = _typed(kind, source, type_name)
        cols.append(value.cast(type_name).alias(name))
    return staged.select(*cols)


def _recency_order() -> list[Column]:
    return [F.col("evaluation_submit_timestamp").desc_nulls_last(),
            F.col("evaluation_start_timestamp").desc_nulls_last(),
            F.col("year").desc_nulls_last(), F.col("month").desc_nulls_last(), F.col("day").desc_nulls_last(),
            F.col("source_file").desc_nulls_last()]


def content_columns() -> list[str]:
    """Evaluation columns that describe the record, i.e. all but the load time."""
    return [c for c in EVALUATION_COLUMN_NAMES if c != "processed_at"]


def latest_evaluations(parsed: DataFrame, first: Column | None = None) -> DataFrame:
    """One row per evaluation: latest submit, then start time, folder date, file.

    Rows for which ``first`` is true win over all others of their evaluation.
    """
    keyed = drop_missing_keys(parsed, KEY)
    order = ([] if first is None else [first.desc()]) + _recency_order() + [cheap_tiebreak(content_columns()).desc()]
    return keep_first(keyed, [KEY], order)


def latest_evaluations_fingerprinted(parsed: DataFrame) -> DataFrame:
    """As ``latest_evaluations``, with exact ties broken by a SHA-256 row fingerprint."""
    keyed = drop_missing_keys(parsed, KEY)
    order = _recency_order() + [row_fingerprint(content_columns()).desc()]
    return keep_first(keyed, [KEY], order)


def answers(typed: DataFrame) -> DataFrame:
    """One row per answered question of each evaluation, in the stored order."""
    kept = typed.select(KEY, "agent_id", "evaluation_definition_title", "questions")
    return explode_objects(kept, "questions", "question_position", "question").select(
        KEY, "question_position", "agent_id", "evaluation_definition_title",
        item_text("question", "$.questionRefId").alias("question_ref_id"),
        item_text("question", "$.sectionRefId").alias("section_ref_id"),
        item_text("question", "$.questionText").alias("question_text"),
        item_text("question", "$.answer.value.text").alias("answer_text"),
        item_flag("question", "$.answer.notApplicable").alias("not_applicable"),
        choice_double(item_text("question", "$.score.percentage")).alias("score_percentage"))
