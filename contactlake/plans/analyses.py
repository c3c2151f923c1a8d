"""Conversation analyses: preprocess raw files, type the 18 warehouse
columns, keep one analysis per contact and insert new contacts only.

An analysis names its contact inside ``CustomerMetadata`` (an object or JSON
text of one), and the recording it analysed in ``InputS3Uri``, which becomes
``source_file``.  The first load of a contact is final.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contactlake.functions import clean_text, instant_literal, map_value_ignore_case, repair_utf8, row_fingerprint
from contactlake.operators.dedupe import drop_missing_keys, keep_first
from contactlake.operators.items import explode_objects, item_text, item_whole_number
from contactlake.sources.documents import accepted_documents

KEY = "contact_id"

# Top-level fields of an analysis record, in zone column order.
TOP_FIELDS = ["AccountId", "Categories", "Channel", "ContentMetadata", "ConversationCharacteristics",
              "CustomModels", "CustomerMetadata", "JobStatus", "LanguageCode", "Participants",
              "Transcript", "Version"]
ZONE_COLUMNS = TOP_FIELDS + ["year", "month", "day"]

# The warehouse analysis table in column order.
ANALYSIS_COLUMNS = ["accountid", "categories", "channel", "contentmetadata", "conversationcharacteristics",
                    "custommodels", "customermetadata", "jobstatus", "languagecode", "participants",
                    "transcript", "version", "source_file", "contact_id", "processed_at",
                    "year", "month", "day"]
STRING_COLUMNS = [c for c in ANALYSIS_COLUMNS if c != "processed_at"]

# Columns that may be logged or shown: operational fields only, never
# transcript, participant or metadata text.
SAFE_COLUMNS = ["accountid", "channel", "jobstatus", "languagecode", "version", "source_file",
                "contact_id", "processed_at", "year", "month", "day"]

_DOC, _CM = "__doc", "__customer_metadata"


def preprocess(docs: DataFrame, keep_path: bool = False) -> DataFrame:
    """Accepted raw records to zone rows: the twelve top-level fields (scalars
    keep their text, nested values become JSON text) and the path date.
    The source path comes first with ``keep_path`` and is left out otherwise."""
    accepted = accepted_documents(docs, parsed_as=_DOC)
    fields = [map_value_ignore_case(F.col(_DOC), f).alias(f) for f in TOP_FIELDS]
    return accepted.select(*(["source_file"] if keep_path else []), *fields, "year", "month", "day")


def fields(zone_rows: DataFrame, processed_at: dt.datetime) -> DataFrame:
    """Zone rows to the 18 typed warehouse columns, one per input row; NULL keys kept."""
    names = {f.lower(): f for f in zone_rows.columns}
    cm = F.from_json(F.col(names["customermetadata"]), "struct<ContactId:string,InputS3Uri:string>")
    staged = zone_rows.withColumn(_CM, cm)
    cols = []
    for name in ANALYSIS_COLUMNS:
        if name == "source_file":
            value = clean_text(F.col(_CM).getField("InputS3Uri"))
        elif name == "contact_id":
            value = clean_text(F.col(_CM).getField("ContactId"))
        elif name == "processed_at":
            value = instant_literal(processed_at)
        else:
            value = clean_text(F.col(names[name]))
        cols.append(value.alias(name))
    return staged.select(*cols)


def fingerprint(rows: DataFrame):
    """SHA-256 of a typed row without its load time."""
    return row_fingerprint([c for c in ANALYSIS_COLUMNS if c != "processed_at"])


def latest_analyses(typed: DataFrame, first: Column | None = None) -> DataFrame:
    """One analysis per contact: latest folder date, then source recording, then
    the row fingerprint, so only identical rows can tie.

    Rows for which ``first`` is true win over all others of their contact.
    """
    keyed = drop_missing_keys(typed, KEY)
    preferred = [] if first is None else [first.desc()]
    order = preferred + [F.col("year").desc_nulls_last(), F.col("month").desc_nulls_last(), F.col("day").desc_nulls_last(),
             F.col("source_file").desc_nulls_last(), fingerprint(keyed).desc()]
    return keep_first(keyed, [KEY], order)


def transcript_turns(typed: DataFrame) -> DataFrame:
    """One row per turn of each analysis's transcript, in the stored order."""
    turns = explode_objects(typed.select(KEY, "channel", "transcript"), "transcript", "turn_position", "turn")
    return turns.select(
        KEY, "turn_position", "channel", item_text("turn", "$.Id").alias("turn_id"),
        item_text("turn", "$.ParticipantId").alias("participant_id"),
        item_whole_number("turn", "$.BeginOffsetMillis").alias("begin_offset_millis"),
        item_whole_number("turn", "$.EndOffsetMillis").alias("end_offset_millis"),
        item_text("turn", "$.Sentiment").alias("sentiment"), item_text("turn", "$.Content").alias("content"))


def repair_text(typed: DataFrame) -> DataFrame:
    """Every string column made valid UTF-8 (invalid bytes become U+FFFD)."""
    return typed.select(*[repair_utf8(F.col(c)).alias(c) if c in STRING_COLUMNS else F.col(c)
                          for c in typed.columns])


def safe_sample(rows: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` rows by contact id, with allow-listed columns only."""
    allowed = [c for c in SAFE_COLUMNS if c in rows.columns]
    return rows.select(*allowed).orderBy(F.col(KEY).asc_nulls_last(), *[F.col(c).asc_nulls_last() for c in allowed]).limit(n)
