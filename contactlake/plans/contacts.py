"""Contact trace records: flatten, score, deduplicate and load.

A contact (call, chat or task) is delivered again every time it changes, so
the raw table holds many versions per ``ContactId``.  The plan flattens each
nested document into the 137-column warehouse row, scores how complete each
version is, keeps the best version per ``(contact_id, last_update_timestamp)``
and then the latest version per contact, and merges that into the target
with "newer version wins".
"""

from __future__ import annotations

import datetime as dt
import functools
import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructType

from contactlake.functions import (cheap_tiebreak, clean_text, json_path, lenient_boolean,
                                   lenient_double, lenient_integer, map_value, nested_json_text,
                                   parse_json_list_of_maps, string_map, to_local_wall_time,
                                   utc_wall_time, wall_time_literal)
from contactlake.functions.json import STRING_MAP
from contactlake.operators.dedupe import drop_missing_keys, keep_first
from contactlake.operators.flatten import first_element, resolve_path, step_into

KEY = "contact_id"
UPDATED = "last_update_timestamp"
LOADED = "etl_loaded_timestamp"

# The warehouse contact table, in DDL order: (column, Spark type, kind, source).
# Kinds: text/long/double/bool/ts read a struct path (dots ignore case);
# attr, call_data and tag read a key case-sensitively; segment reads a JSONPath
# of SegmentAttributes; json keeps a nested value whole as JSON text; refs
# parses References; level reads LevelN.GroupName of Agent.HierarchyGroups.
CONTACT_COLUMNS = [
    ("aws_account_id", "string", "text", "AWSAccountId"),
    ("aws_contact_trace_record_format_version", "string", "text", "AWSContactTraceRecordFormatVersion"),
    ("contact_id", "string", "text", "ContactId"),
    ("contact_association_id", "string", "text", "ContactAssociationId"),
    ("initial_contact_id", "string", "text", "InitialContactId"),
    ("previous_contact_id", "string", "text", "PreviousContactId"),
    ("next_contact_id", "string", "text", "NextContactId"),
    ("related_contact_id", "string", "text", "RelatedContactId"),
    ("instance_arn", "string", "text", "InstanceARN"),
    ("channel", "string", "text", "Channel"),
    ("initiation_method", "string", "text", "InitiationMethod"),
    ("disconnect_reason", "string", "text", "DisconnectReason"),
    ("answering_machine_detection_status", "string", "text", "AnsweringMachineDetectionStatus"),
    ("agent_connection_attempts", "bigint", "long", "AgentConnectionAttempts"),
    ("initiation_timestamp", "timestamp_ntz", "ts", "InitiationTimestamp"),
    ("connected_to_system_timestamp", "timestamp_ntz", "ts", "ConnectedToSystemTimestamp"),
    ("disconnect_timestamp", "timestamp_ntz", "ts", "DisconnectTimestamp"),
    ("scheduled_timestamp", "timestamp_ntz", "ts", "ScheduledTimestamp"),
    ("transfer_completed_timestamp", "timestamp_ntz", "ts", "TransferCompletedTimestamp"),
    ("last_update_timestamp", "timestamp_ntz", "ts", "LastUpdateTimestamp"),
    ("agent_arn", "string", "text", "Agent.ARN"),
    ("agent_active_region", "string", "text", "Agent.ActiveRegion"),
    ("agent_username", "string", "text", "Agent.Username"),
    ("agent_after_contact_work_duration", "bigint", "long", "Agent.AfterContactWorkDuration"),
    ("agent_after_contact_work_start_timestamp", "timestamp_ntz", "ts", "Agent.AfterContactWorkStartTimestamp"),
    ("agent_after_contact_work_end_timestamp", "timestamp_ntz", "ts", "Agent.AfterContactWorkEndTimestamp"),
    ("agent_initiated_hold_duration", "bigint", "long", "Agent.AgentInitiatedHoldDuration"),
    ("agent_interaction_duration", "bigint", "long", "Agent.AgentInteractionDuration"),
    ("agent_connected_to_agent_timestamp", "timestamp_ntz", "ts", "Agent.ConnectedToAgentTimestamp"),
    ("agent_customer_hold_duration", "bigint", "long", "Agent.CustomerHoldDuration"),
    ("agent_longest_hold_duration", "bigint", "long", "Agent.LongestHoldDuration"),
    ("agent_number_of_holds", "bigint", "long", "Agent.NumberOfHolds"),
    ("agent_voice_enhancement_mode", "string", "text", "Agent.VoiceEnhancementMode"),
    ("agent_device_operating_system", "string", "text", "Agent.DeviceInfo.OperatingSystem"),
    ("agent_device_platform_name", "string", "text", "Agent.DeviceInfo.PlatformName"),
    ("agent_device_platform_version", "string", "text", "Agent.DeviceInfo.PlatformVersion"),
    ("agent_routing_profile_arn", "string", "text", "Agent.RoutingProfile.ARN"),
    ("agent_routing_profile_name", "string", "text", "Agent.RoutingProfile.Name"),
    ("campaign_id", "string", "text", "Campaign.CampaignId"),
    ("customer_endpoint_address", "string", "text", "CustomerEndpoint.Address"),
    ("customer_endpoint_type", "string", "text", "CustomerEndpoint.Type"),
    ("system_endpoint_address", "string", "text", "SystemEndpoint.Address"),
    ("system_endpoint_type", "string", "text", "SystemEndpoint.Type"),
    ("transferred_to_endpoint_address", "string", "text", "TransferredToEndpoint.Address"),
    ("transferred_to_endpoint_type", "string", "text", "TransferredToEndpoint.Type"),
    ("queue_arn", "string", "text", "Queue.ARN"),
    ("queue_name", "string", "text", "Queue.Name"),
    ("queue_duration", "bigint", "long", "Queue.Duration"),
    ("queue_enqueue_timestamp", "timestamp_ntz", "ts", "Queue.EnqueueTimestamp"),
    ("queue_dequeue_timestamp", "timestamp_ntz", "ts", "Queue.DequeueTimestamp"),
    ("recording_deletion_reason", "string", "text", "Recording.DeletionReason"),
    ("recording_location", "string", "text", "Recording.Location"),
    ("recording_status", "string", "text", "Recording.Status"),
    ("recording_type", "string", "text", "Recording.Type"),
    ("contact_lens_enabled", "boolean", "bool", "ContactLens.ConversationalAnalytics.Configuration.Enabled"),
    ("contact_lens_language_locale", "string", "text", "ContactLens.ConversationalAnalytics.Configuration.LanguageLocale"),
    ("contact_lens_redaction_behavior", "string", "text", "ContactLens.ConversationalAnalytics.Configuration.RedactionConfiguration.Behavior"),
    ("contact_lens_redaction_mask_mode", "string", "text", "ContactLens.ConversationalAnalytics.Configuration.RedactionConfiguration.MaskMode"),
    ("contact_lens_redaction_policy", "string", "text", "ContactLens.ConversationalAnalytics.Configuration.RedactionConfiguration.Policy"),
    ("contact_lens_sentiment_behavior", "string", "text", "ContactLens.ConversationalAnalytics.Configuration.SentimentConfiguration.Behavior"),
    ("quality_agent_audio_score", "double", "double", "QualityMetrics.Agent.Audio.QualityScore"),
    ("quality_customer_audio_score", "double", "double", "QualityMetrics.Customer.Audio.QualityScore"),
    ("attribute_analytics_provider", "string", "attr", "AnalyticsProvider"),
    ("attribute_caller_cif_key", "string", "attr", "CallerCifKey"),
    ("attribute_caller_id_number", "string", "attr", "CallerIdNumber"),
    ("attribute_caller_id_type", "string", "attr", "CallerIdType"),
    ("attribute_caller_name", "string", "attr", "CallerName"),
    ("attribute_caller_phone_number", "string", "attr", "CallerPhoneNumber"),
    ("attribute_contact_flow_id", "string", "attr", "ContactFlowId"),
    ("attribute_context_manager_session_id", "string", "attr", "ContextManagerSessionId"),
    ("attribute_customer_number", "string", "attr", "CustomerNumber"),
    ("attribute_is_analytics_enabled", "string", "attr", "IsAnalyticsEnabled"),
    ("attribute_is_authenticated", "string", "attr", "IsAuthenticated"),
    ("attribute_is_chat_analytics_enabled", "string", "attr", "IsChatAnalyticsEnabled"),
    ("attribute_is_identified", "string", "attr", "IsIdentified"),
    ("attribute_is_screen_recording_enabled", "string", "attr", "IsScreenRecordingEnabled"),
    ("attribute_is_speech_analytics_enabled", "string", "attr", "IsSpeechAnalyticsEnabled"),
    ("attribute_is_survey_enabled", "string", "attr", "IsSurveyEnabled"),
    ("attribute_survey_id", "string", "attr", "SurveyId"),
    ("attribute_account_no", "string", "attr", "accountNo"),
    ("attribute_all_linked_accounts", "string", "attr", "allLinkedAccounts"),
    ("attribute_chosen_account_object", "string", "attr", "chosenAccountObject"),
    ("attribute_cif_key", "string", "attr", "cifKey"),
    ("attribute_client_group", "string", "attr", "clientGroup"),
    ("attribute_contact_flow_name", "string", "attr", "contactFlowName"),
    ("attribute_customer_id", "string", "attr", "customerId"),
    ("attribute_eval_return_code", "string", "attr", "evalReturnCode"),
    ("attribute_from_telephone_banking", "string", "attr", "fromTelephoneBanking"),
    ("attribute_home_language_code", "string", "attr", "homeLanguageCode"),
    ("attribute_id_number", "string", "attr", "idNumber"),
    ("attribute_pin_type", "string", "attr", "pinType"),
    ("attribute_registration_status", "string", "attr", "registrationStatus"),
    ("attribute_sbu_segment", "string", "attr", "sbuSegment"),
    ("attribute_send_to", "string", "attr", "sendTo"),
    ("attribute_status_fica", "string", "attr", "statusFICA"),
    ("attribute_fic_complete", "string", "attr", "FicComplete"),
    ("call_data_default_ani", "string", "call_data", "defaultANI"),
    ("call_data_cif_key", "string", "call_data", "cifKey"),
    ("call_data_id_number", "string", "call_data", "idNumber"),
    ("call_data_connection_status", "string", "call_data", "connectionStatus"),
    ("call_data_source_no", "string", "call_data", "sourceNo"),
    ("call_data_destination_no", "string", "call_data", "destinationNo"),
    ("call_data_queue_name", "string", "call_data", "queueName"),
    ("call_data_connection_id", "string", "call_data", "connectionId"),
    ("call_data_context_id", "string", "call_data", "contextId"),
    ("call_data_is_identified", "string", "call_data", "isIdentified"),
    ("call_data_is_authenticated", "string", "call_data", "isAuthenticated"),
    ("tag_billing_cost_center", "string", "tag", "BillingCostCenter"),
    ("tag_billing_department", "string", "tag", "BillingDepartment"),
    ("tag_billing_division", "string", "tag", "BillingDivision"),
    ("tag_speech_analytics", "string", "tag", "SpeechAnalytics"),
    ("tag_aws_connect_instance_id", "string", "tag", "aws:connect:instanceId"),
    ("tag_aws_connect_system_endpoint", "string", "tag", "aws:connect:systemEndpoint"),
    ("segment_connect_subtype", "string", "segment", "$['connect:Subtype'].ValueString"),
    ("segment_purpose_analytics_reference", "string", "segment", "$['connect:Purpose'].ValueMap.analytics.ValueList[0].ValueString"),
    ("segment_purpose_contact_search_reference", "string", "segment", "$['connect:Purpose'].ValueMap.contact-attributes-search.ValueList[0].ValueString"),
    ("last_paused_timestamp", "timestamp_ntz", "ts", "LastPausedTimestamp"),
    ("last_resumed_timestamp", "timestamp_ntz", "ts", "LastResumedTimestamp"),
    ("total_pause_count", "bigint", "long", "TotalPauseCount"),
    ("total_pause_duration_in_seconds", "bigint", "long", "TotalPauseDurationInSeconds"),
    ("agent_hierarchy_groups", "string", "json", "Agent.HierarchyGroups"),
    ("agent_state_transitions", "string", "json", "Agent.StateTransitions"),
    ("contact_lens_analytics_modes", "string", "json", "ContactLens.ConversationalAnalytics.Configuration.ChannelConfiguration.AnalyticsModes"),
    ("contact_lens_redaction_entities", "string", "json", "ContactLens.ConversationalAnalytics.Configuration.RedactionConfiguration.Entities"),
    ("contact_lens_summary_configuration", "string", "json", "ContactLens.ConversationalAnalytics.Configuration.SummaryConfiguration"),
    ("quality_agent_audio_issues", "string", "json", "QualityMetrics.Agent.Audio.PotentialQualityIssues"),
    ("quality_customer_audio_issues", "string", "json", "QualityMetrics.Customer.Audio.PotentialQualityIssues"),
    ("media_streams", "string", "json", "MediaStreams"),
    ("recordings", "string", "json", "Recordings"),
    ("references_data", "string", "refs", "References"),
    ("source_file", "string", "file", "source_file"),
    ("etl_loaded_timestamp", "timestamp_ntz", "loaded", ""),
    ("agent_hierarchy_level_1_group_name", "string", "level", "1"),
    ("agent_hierarchy_level_2_group_name", "string", "level", "2"),
    ("agent_hierarchy_level_3_group_name", "string", "level", "3"),
    ("agent_hierarchy_level_4_group_name", "string", "level", "4"),
    ("agent_hierarchy_level_5_group_name", "string", "level", "5"),
]

CONTACT_COLUMN_NAMES = [c[0] for c in CONTACT_COLUMNS]
TIMESTAMP_COLUMNS = [c[0] for c in CONTACT_COLUMNS if c[2] == "ts"]
SCALAR_COLUMNS = CONTACT_COLUMN_NAMES[:14] + ["total_pause_count", "total_pause_duration_in_seconds"]
ATTRIBUTE_COLUMNS = [c[0] for c in CONTACT_COLUMNS if c[2] in ("attr", "call_data")]
TAG_SEGMENT_COLUMNS = [c[0] for c in CONTACT_COLUMNS if c[2] in ("tag", "segment")]
JSON_COLUMNS = [c[0] for c in CONTACT_COLUMNS if c[2] in ("json", "refs")]
LEVEL_COLUMNS = [c[0] for c in CONTACT_COLUMNS if c[2] == "level"]

# The six agent and queue fields whose presence makes a version "complete".
COMPLETENESS_FIELDS = ["agent_arn", "agent_username", "agent_routing_profile_name",
                       "queue_arn", "queue_name", "queue_duration"]

HIERARCHY_PATH = "Agent.HierarchyGroups"

# Column holding the raw-record hash used as the final tie-break of rankings.
VERSION_HASH = "__version_hash"

_ATTRS, _CALL_DATA, _TAGS = "__attributes", "__call_data", "__tags"


def _scalar(col: Column | None, dtype, kind: str) -> Column:
    if col is None:
        return F.lit(None)
    if isinstance(dtype, (StructType, ArrayType, MapType)):
        return F.lit(None)  # a nested value where a plain one belongs
    if kind == "text":
        return clean_text(col.cast("string"))
    if kind == "long":
        return col.try_cast("bigint") if not isinstance(dtype, StringType) else lenient_integer(col)
    if kind == "double":
        return lenient_double(col) if isinstance(dtype, StringType) else col.try_cast("double")
    if kind == "bool":
        return lenient_boolean(col) if isinstance(dtype, StringType) else col.try_cast("boolean")
    if kind == "ts":
        if isinstance(dtype, StringType):
            return utc_wall_time(col)
        return col.try_cast("timestamp_ntz")
    raise ValueError(kind)


def hierarchy_level(schema: StructType, level: int) -> Column:
    """``LevelN.GroupName`` of the hierarchy object (or of its first element
    when it arrives as an array), trimmed, blank as NULL."""
    col, dtype = resolve_path(schema, HIERARCHY_PATH)
    if isinstance(dtype, StringType):
        parsed = F.try_parse_json(col)
        text = F.coalesce(F.try_variant_get(parsed, f"$.Level{level}.GroupName", "string"),
                          F.try_variant_get(parsed, f"$[0].Level{level}.GroupName", "string"))
        return clean_text(text)
    col, dtype = first_element(col, dtype)
    col, dtype = step_into(col, dtype, f"Level{level}")
    col, dtype = step_into(col, dtype, "GroupName")
    if col is None or not isinstance(dtype, StringType):
        return F.lit(None).cast("string")
    return clean_text(col)


def _column(schema: StructType, spec, loaded_at) -> Column:
    name, type_name, kind, source = spec
    if kind in ("text", "long", "double", "bool", "ts"):
        col, dtype = resolve_path(schema, source)
        value = _scalar(col, dtype, kind)
    elif kind == "attr":
        value = clean_text(map_value(F.col(_ATTRS), source))
    elif kind == "call_data":
        value = clean_text(map_value(F.col(_CALL_DATA), source))
    elif kind == "tag":
        value = clean_text(map_value(F.col(_TAGS), source))
    elif kind == "segment":
        value = clean_text(json_path(*resolve_path(schema, "SegmentAttributes"), source))
    elif kind == "json":
        value = nested_json_text(*resolve_path(schema, source))
    elif kind == "refs":
        value = F.coalesce(parse_json_list_of_maps(*resolve_path(schema, source)), F.lit("null"))
    elif kind == "file":
        col, _ = resolve_path(schema, source)
        value = col if col is not None else F.col("_metadata.file_path")
    elif kind == "loaded":
        value = wall_time_literal(loaded_at)
    elif kind == "level":
        value = hierarchy_level(schema, int(source))
    else:
        raise ValueError(kind)
    return value.try_cast(type_name).alias(name) if kind != "loaded" else value.cast(type_name).alias(name)


def flatten_contacts(records: DataFrame, loaded_at: dt.datetime,
                     columns: list[str] | None = None, version_hash: bool = False, kept: Sequence[Column] = ()) -> DataFrame:
    """Raw contact records to warehouse rows, one per input row, in DDL order.

    ``columns`` restricts the output to a subset (in DDL order); Catalyst
    then reads only the nested fields those columns need.  ``version_hash``
    adds ``VERSION_HASH``, a 64-bit hash of the whole raw record that the
    version rankings use as their final tie-break; because it is computed
    from the raw record, a ranking does not force every parsed column to be
    computed, and jobs that keep a few columns of the winning version parse
    only those.  ``kept`` are further columns of the raw record to append.
    """
    schema = records.schema
    wanted = tuple(c for c in CONTACT_COLUMN_NAMES if columns is None or c in set(columns))
    maps, projection = _projection(schema.json(), loaded_at, wanted, _session_key(records))
    source = records.withColumns(dict(maps)) if maps else records
    if maps:
        source = source.withColumn(_CALL_DATA, F.from_json(map_value(F.col(_ATTRS), "callData"), STRING_MAP))
    extra = [raw_record_hash(schema).alias(VERSION_HASH)] if version_hash else []
    return source.select(*projection, *extra, *kept)


def _session_key(df: DataFrame) -> str:
    """The application the cached Column objects belong to."""
    try:
        return df.sparkSession.sparkContext.applicationId
    except Exception:
        return ""  # Spark Connect columns are plain expression trees, valid in any session


def raw_record_hash(schema: StructType) -> Column:
    """xxhash64 of every raw top-level field (maps hashed through their JSON text)."""
    parts = []
    for field in schema.fields:
        col = F.col(f"`{field.name}`")
        parts.append(F.to_json(col) if isinstance(field.dataType, MapType) else col)
    return F.xxhash64(*parts)


@functools.lru_cache(maxsize=64)
def _projection(schema_json: str, loaded_at: dt.datetime, wanted: tuple[str, ...], application: str):
    """Build the flatten projection once per schema, clock and column set.

    Column expressions here are unresolved (they name columns), so the same
    objects serve every DataFrame with this schema; building them costs
    thousands of calls into the JVM, which repeated jobs and streaming
    micro-batches then skip.
    """
    schema = StructType.fromJson(json.loads(schema_json))
    specs = [s for s in CONTACT_COLUMNS if s[0] in wanted]
    kinds = {s[2] for s in specs}
    maps = []
    if kinds & {"attr", "call_data", "tag"}:
        maps = [(_ATTRS, string_map(*resolve_path(schema, "Attributes"))),
                (_TAGS, string_map(*resolve_path(schema, "Tags")))]
    return tuple(maps), tuple(_column(schema, s, loaded_at) for s in specs)


def completeness_score() -> Column:
    """0-6: how many of the agent and queue fields are present after cleaning."""
    return sum((F.col(c).isNotNull().cast("int") for c in COMPLETENESS_FIELDS), F.lit(0))


def dedupe_versions(flat: DataFrame) -> DataFrame:
    """One row per ``(contact_id, last_update_timestamp)``, by latest file and
    then latest load, without regard to completeness.  Distinct versions
    survive and NULL update times form one group."""
    cols = flat.columns
    keyed = drop_missing_keys(flat, KEY)
    order = [F.col("source_file").desc_nulls_last(), F.col(LOADED).desc_nulls_last(), _tiebreak(cols).desc()]
    return keep_first(keyed, [KEY, UPDATED], order).select(*cols)


def _tiebreak(cols: list[str]) -> Column:
    if VERSION_HASH in cols:
        return F.col(VERSION_HASH)
    return cheap_tiebreak([c for c in cols if c != LOADED])


def complete_version_order(cols: list[str]) -> list[Column]:
    """Ranking among copies of one version: most complete, latest file, latest
    load, then a hash (of the raw record when the frame carries it)."""
    return [completeness_score().desc(), F.col("source_file").desc_nulls_last(),
            F.col(LOADED).desc_nulls_last(), _tiebreak(cols).desc()]


def latest_version_order(cols: list[str]) -> list[Column]:
    """Ranking among all versions of one contact: latest update (NULLs last),
    then as among copies of one version."""
    return [F.col(UPDATED).desc_nulls_last()] + complete_version_order(cols)


def dedupe_complete_versions(flat: DataFrame) -> DataFrame:
    """One row per ``(contact_id, last_update_timestamp)``: the most complete
    version, then the latest file, then the latest load.  Distinct versions
    survive and NULL update times form one group."""
    cols = flat.columns
    return keep_first(drop_missing_keys(flat, KEY), [KEY, UPDATED], complete_version_order(cols)).select(*cols)


def latest_contacts(flat: DataFrame) -> DataFrame:
    """One row per contact: latest update time (NULLs last), then the most
    complete version, latest file and latest load.

    This is the two-step "best version per update time, then latest update"
    fused into a single window, so it costs one exchange instead of two.
    """
    cols = flat.columns
    return keep_first(drop_missing_keys(flat, KEY), [KEY], latest_version_order(cols)).select(*cols)


def stage_ranks(flat: DataFrame) -> DataFrame:
    """Every flattened row with its completeness score and two flags: whether it
    is the kept copy of its version, and whether it is the contact's latest
    version.  Both rankings come from one pass over the rows."""
    cols = flat.columns
    keyed = drop_missing_keys(flat, KEY)
    version_rank = F.row_number().over(Window.partitionBy(KEY, UPDATED).orderBy(*complete_version_order(cols)))
    latest_rank = F.row_number().over(Window.partitionBy(KEY).orderBy(*latest_version_order(cols)))
    return keyed.select(*[c for c in cols if c != VERSION_HASH],
                        completeness_score().cast("int").alias("completeness_score"),
                        (version_rank == 1).alias("is_kept_version"), (latest_rank == 1).alias("is_latest"))


def to_local_times(flat: DataFrame, tz: str, columns: list[str]) -> DataFrame:
    """Shift the named UTC wall-time columns once to local wall time in ``tz``."""
    return flat.select(*[to_local_wall_time(F.col(c), tz).alias(c) if c in columns else F.col(c)
                         for c in flat.columns])


LOCAL_TIME_COLUMNS = TIMESTAMP_COLUMNS + [LOADED]
