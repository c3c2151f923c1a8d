"""Jobs over the raw contact trace records."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contactlake.functions import clean_text, wall_time_literal
from contactlake.jobs import settings
from contactlake.operators import merge
from contactlake.operators.chains import chain_roots
from contactlake.operators.flatten import resolve_path
from contactlake.operators.quality import latest_per_key
from contactlake.plans import contacts as plan
from contactlake.plans.loading import partitioned_load
from contactlake.session import new_work_folder, read_table
from contactlake.sources import clustered, key_index, partitions, tables

RECORDS = "contact_records"


def _records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, RECORDS)


def _flat(spark: SparkSession, root: str, columns: list[str] | None = None,
          as_of: dt.datetime = settings.AS_OF, version_hash: bool = False) -> DataFrame:
    return plan.flatten_contacts(_records(spark, root), as_of, columns, version_hash)


def _ranked_columns(df: DataFrame) -> DataFrame:
    return df.select(*plan.CONTACT_COLUMN_NAMES)


def flatten_contacts(spark: SparkSession, root: str, as_of: dt.datetime = settings.AS_OF) -> DataFrame:
    """All 137 warehouse columns for every raw version, in table order."""
    return _flat(spark, root, as_of=as_of)


def dedupe_complete_versions(spark: SparkSession, root: str, as_of: dt.datetime = settings.AS_OF) -> DataFrame:
    """The most complete version per (contact, update time)."""
    return _ranked_columns(plan.dedupe_complete_versions(_flat(spark, root, as_of=as_of, version_hash=True)))


def latest_contacts(spark: SparkSession, root: str, as_of: dt.datetime = settings.AS_OF) -> DataFrame:
    """The current state of every contact: one row per contact_id."""
    return _ranked_columns(plan.latest_contacts(_flat(spark, root, as_of=as_of, version_hash=True)))


def contact_scalar_cleaning(spark: SparkSession, root: str) -> DataFrame:
    """Top-level scalars trimmed, blank to NULL, bigints copied."""
    return _flat(spark, root, ["source_file"] + plan.SCALAR_COLUMNS) \
        .select("source_file", *plan.SCALAR_COLUMNS)


def contact_timestamps(spark: SparkSession, root: str) -> DataFrame:
    """The fourteen contact times parsed leniently to UTC wall time."""
    return _flat(spark, root, ["contact_id", "source_file"] + plan.TIMESTAMP_COLUMNS) \
        .select("contact_id", "source_file", *plan.TIMESTAMP_COLUMNS)


def contact_attributes(spark: SparkSession, root: str) -> DataFrame:
    """The 34 known attributes and 11 embedded call-data keys as columns."""
    return _flat(spark, root, ["contact_id", "source_file"] + plan.ATTRIBUTE_COLUMNS) \
        .select("contact_id", "source_file", *plan.ATTRIBUTE_COLUMNS)


def segment_and_tag_fields(spark: SparkSession, root: str) -> DataFrame:
    """The six tags and three segment-attribute paths as columns."""
    return _flat(spark, root, ["contact_id", "source_file"] + plan.TAG_SEGMENT_COLUMNS) \
        .select("contact_id", "source_file", *plan.TAG_SEGMENT_COLUMNS)


def hierarchy_levels(spark: SparkSession, root: str) -> DataFrame:
    """The hierarchy JSON and its five group names."""
    cols = ["contact_id", "source_file", "agent_hierarchy_groups"] + plan.LEVEL_COLUMNS
    return _flat(spark, root, cols).select(*cols)


def contact_nested_json(spark: SparkSession, root: str) -> DataFrame:
    """The ten nested fields carried whole as JSON text."""
    return _flat(spark, root, ["contact_id", "source_file"] + plan.JSON_COLUMNS) \
        .select("contact_id", "source_file", *plan.JSON_COLUMNS)


def local_times(spark: SparkSession, root: str, tz: str = settings.LOCAL_TZ) -> DataFrame:
    """Event and load times shifted once from UTC to local wall time."""
    shifted = plan.TIMESTAMP_COLUMNS + ["etl_loaded_timestamp"]
    flat = _flat(spark, root, ["contact_id", "source_file"] + shifted).select("contact_id", "source_file", *shifted)
    return plan.to_local_times(flat, tz, shifted)


def completeness_scores(spark: SparkSession, root: str) -> DataFrame:
    """How many of the six agent and queue fields each version carries."""
    flat = _flat(spark, root, ["contact_id", "source_file", "last_update_timestamp"] + plan.COMPLETENESS_FIELDS)
    return flat.select("contact_id", "source_file", "last_update_timestamp",
                       plan.completeness_score().cast("int").alias("completeness_score"))


def latest_update_per_contact(spark: SparkSession, root: str) -> DataFrame:
    """Greatest source update time and row count per contact."""
    flat = _flat(spark, root, ["contact_id", "last_update_timestamp"])
    return latest_per_key(flat, "contact_id", "last_update_timestamp")


def latest_recent_contacts(spark: SparkSession, root: str, as_of: dt.datetime = settings.AS_OF,
                           days: int = 1) -> DataFrame:
    """Latest update per contact among versions updated in the last ``days``."""
    since = as_of - dt.timedelta(days=days)
    flat = _flat(spark, root, ["contact_id", "last_update_timestamp"])
    recent = flat.filter(F.col("last_update_timestamp") >= wall_time_literal(since))
    return latest_per_key(recent, "contact_id", "last_update_timestamp",
                          ts_name="last_update_timestamp", count_name=None)


def approx_daily_contacts(spark: SparkSession, root: str, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct contacts started per day and channel.

    A HyperLogLog sketch per group (2**14 buckets, about 0.8% relative
    standard error, at most 16 KB each).  Small groups stay in the sketch's
    exact list mode, the partial sketches merge map-side, and the sketches
    could be stored to roll days up into weeks with ``hll_union``.
    """
    flat = _flat(spark, root, ["contact_id", "initiation_timestamp", "channel"])
    started = flat.filter(F.col("contact_id").isNotNull() & F.col("initiation_timestamp").isNotNull())
    return (started.groupBy(F.to_date("initiation_timestamp").alias("initiation_date"), "channel")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("contact_id", lg_config_k)).cast("bigint")
                 .alias("approx_contacts")))


def batch_metrics_contacts(spark: SparkSession, root: str) -> DataFrame:
    """Rows read, missing keys, valid rows, versions and contacts kept, in one pass."""
    flat = _flat(spark, root, ["contact_id", "last_update_timestamp"])
    key, ts = F.col("contact_id"), F.col("last_update_timestamp")
    row = flat.agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(key.isNull()).alias("missing_keys"),
        F.count_distinct(F.when(key.isNotNull(), F.struct(key, ts))).alias("versions_kept"),
        F.count_distinct(key).alias("contacts_kept"),
    )
    return row.select(
        "rows_read", "missing_keys",
        (F.col("rows_read") - F.col("missing_keys")).alias("valid_rows"),
        "versions_kept", "contacts_kept",
        (F.col("rows_read") - F.col("missing_keys") - F.col("contacts_kept")).alias("duplicates_removed"),
    )


def trace_contact(spark: SparkSession, root: str, contact_id: str = settings.TRACE_CONTACT_ID,
                  as_of: dt.datetime = settings.AS_OF) -> DataFrame:
    """One contact's rows at each stage: source, flattened, deduplicated, latest.

    The contact is selected on the raw rows first, its versions are flattened
    and ranked once, and every row is then listed under each stage it reaches.
    """
    wanted = contact_id.strip()
    raw = _records(spark, root)
    key_col, _ = resolve_path(raw.schema, "ContactId")
    mine = raw.filter(clean_text(key_col) == F.lit(wanted)) if key_col is not None else raw.limit(0)
    ranked = plan.stage_ranks(plan.flatten_contacts(mine, as_of, version_hash=True))
    stages = F.array(F.lit(0), F.lit(1), F.when(F.col("is_kept_version"), F.lit(2)),
                     F.when(F.col("is_latest"), F.lit(3)))
    names = F.element_at(F.array(*[F.lit(s) for s in ("source", "flattened", "deduplicated", "latest")]),
                         F.col("__stage") + 1)
    listed = ranked.select(F.explode(stages).alias("__stage"), "contact_id", "last_update_timestamp",
                           "source_file", "completeness_score").filter(F.col("__stage").isNotNull())
    return (listed.orderBy("__stage", F.col("last_update_timestamp").desc_nulls_last(),
                           F.col("source_file").desc_nulls_last())
            .select(names.alias("stage"), "contact_id", "last_update_timestamp", "source_file",
                    "completeness_score"))


def write_history(spark: SparkSession, root: str, path: str, as_of: dt.datetime = settings.AS_OF) -> None:
    """Write every distinct contact version to the new folder ``path``, laid out for ``contact_history`` and ``day_history``.

    The records are parsed once, into a work folder that the layout is then made from.
    """
    work = new_work_folder(spark, "versions")
    dedupe_complete_versions(spark, root, as_of).write.parquet(work)
    clustered.write_clustered(spark.read.parquet(work), path, plan.KEY, plan.UPDATED)


def contact_history(spark: SparkSession, path: str, contact_id: str = settings.TRACE_CONTACT_ID) -> DataFrame:
    """Every version of one contact, newest first; reads the few row groups that may hold it."""
    return clustered.rows_of_key(spark, path, plan.KEY, contact_id.strip()).orderBy(F.col(plan.UPDATED).desc_nulls_last())


def day_history(spark: SparkSession, path: str, day: dt.date = settings.SPLIT_DATE) -> DataFrame:
    """Every contact version of one day, of whatever contact; reads the few row groups that may hold that day."""
    return clustered.rows_of_day(spark, path, day)


def contact_chains(spark: SparkSession, root: str) -> DataFrame:
    """Each current contact's chain root and depth along previous-contact links."""
    current = plan.latest_contacts(_flat(spark, root, version_hash=True))
    return chain_roots(current.select("contact_id", "previous_contact_id"))


# Partition of the contact table: the start date of a contact's first load.
PARTITION = "partition_date"


def start_date(rows: DataFrame) -> Column:
    """Partition value for a contact first loaded from ``rows``: its start date."""
    return F.coalesce(F.date_format("initiation_timestamp", "yyyy-MM-dd"), F.lit("undated"))


def create_target(loaded: DataFrame, target: str) -> str:
    """Write rows that are already loaded as the new contact table ``target``, partitioned by start date."""
    rows = loaded.select(*plan.CONTACT_COLUMN_NAMES)
    dated = rows.withColumn(PARTITION, start_date(rows))
    tables.ensure_table(loaded.sparkSession, target, dated.schema, PARTITION)
    tables.replace_partitions(dated, target, PARTITION)
    key_index.ensure_index(loaded.sparkSession, target, plan.KEY, PARTITION)
    return target


def _load(spark: SparkSession, raw: DataFrame, target: str, dedupe, as_of: dt.datetime, lookback: Column | None = None,
          tz: str | None = None, history: bool = False) -> DataFrame:
    """Load raw versions into the contact table ``target`` of the catalog, created if absent.

    Only the start dates that the batch touches are rewritten; a history load
    rewrites nothing.
    """
    if lookback is not None:
        raw = raw.filter(lookback)
    typed = plan.flatten_contacts(raw, as_of, version_hash=True)
    if tz:
        typed = plan.to_local_times(typed, tz, plan.LOCAL_TIME_COLUMNS)
    result = partitioned_load(spark, typed, plan.KEY, lambda batch: _ranked_columns(dedupe(batch)), newer_wins,
                              target, PARTITION, start_date, insert_only=history,
                              version=plan.UPDATED if history else None)
    return result.target.select(*plan.CONTACT_COLUMN_NAMES)


def newer_wins(target: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """The load rule of the contact table; a replaced row stays in its partition."""
    return merge.merge_newer(target, batch, key, plan.UPDATED, kept=[PARTITION])


def load_contacts(spark: SparkSession, root: str, target: str, as_of: dt.datetime = settings.AS_OF,
                  tz: str | None = None) -> DataFrame:
    """Current-state load of every raw version into the table ``target``:
    latest version per contact, then "newer version wins".  With ``tz`` the
    event and load times are stored as local wall time."""
    return _load(spark, _records(spark, root), target, plan.latest_contacts, as_of, tz=tz)


def load_contacts_lookback(spark: SparkSession, root: str, target: str, as_of: dt.datetime = settings.AS_OF,
                           hours: int = 24) -> DataFrame:
    """Incremental current-state load of the current and the previous ``hours``
    delivery hours only."""
    return _load(spark, _records(spark, root), target, plan.latest_contacts, as_of, partitions.lookback_hours(as_of, hours))


def backfill_contacts(spark: SparkSession, root: str, target: str, start: dt.datetime = settings.BACKFILL_START,
                      hours: int = 48, as_of: dt.datetime = settings.AS_OF) -> DataFrame:
    """Reload the delivery hours ``[start, start + hours)`` after an outage;
    stale versions in them lose to newer ones already loaded."""
    return _load(spark, _records(spark, root), target, plan.latest_contacts, as_of, partitions.backfill_hours(start, hours))


def load_contact_history(spark: SparkSession, root: str, target: str, as_of: dt.datetime = settings.AS_OF,
                         prefer_complete: bool = True) -> DataFrame:
    """History load: every unseen (contact, update time) version is appended once."""
    dedupe = plan.dedupe_complete_versions if prefer_complete else plan.dedupe_versions
    return _load(spark, _records(spark, root), target, dedupe, as_of, history=True)


def late_hours(deliveries: DataFrame, arrival: str, hours: int = 24) -> DataFrame:
    """Folder hours that received files after the loads had stopped reading them.

    A load reads the folders of its own hour and of ``hours`` before; ``arrival`` is the
    column with the hour in which a row's file arrived.
    """
    folder = partitions.folder_hour()
    late = deliveries.filter(F.col(arrival) > F.timestamp_add("HOUR", F.lit(hours), folder))
    flat = plan.flatten_contacts(late, settings.AS_OF, ["contact_id", "source_file"], kept=[folder.alias("folder_hour"), F.col(arrival).alias("arrival")])
    return flat.groupBy("folder_hour").agg(
        F.count(F.lit(1)).alias("late_rows"), F.count_distinct("source_file").alias("late_files"),
        F.count_distinct("contact_id").alias("late_contacts"), F.max("arrival").alias("last_arrival_hour"))


def recover_late_hours(spark: SparkSession, deliveries: DataFrame, arrival: str, target: str, hours: int = 24,
                       as_of: dt.datetime = settings.AS_OF) -> DataFrame:
    """Backfill the contact table ``target`` from exactly the folder hours with late files; returns these hours.

    The list of hours goes through the driver.  Without late files the table is left alone.
    """
    report = new_work_folder(spark, "late-hours")
    late_hours(deliveries, arrival, hours).write.parquet(report)
    found = spark.read.parquet(report)
    listed = [row[0] for row in found.select("folder_hour").collect()]
    if listed:
        _load(spark, deliveries, target, plan.latest_contacts, as_of, partitions.in_hours(listed))
    return found


# DuckDB statements of the contact jobs, used to check the Spark jobs.
def _duck_text(expr: str) -> str:
    return f"nullif(trim({expr}, ' '), '')"


def _duck_time(expr: str) -> str:
    return f"try_cast(try_cast({expr} AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP)"


def _duck_source(spec) -> str:
    name, _, kind, source = spec
    path = ".".join(f'"{part}"' for part in source.split("."))
    if kind == "text":
        return _duck_text(path)
    if kind == "ts":
        return _duck_time(path)
    if kind == "attr":
        return _duck_text(f"json_extract_string(attrs, '$.\"{source}\"')")
    if kind == "call_data":
        return _duck_text(f"json_extract_string(call_data, '$.\"{source}\"')")
    if kind == "tag":
        return _duck_text(f"\"Tags\"['{source}']")
    if kind == "segment":
        parts = source.replace("$['connect:Subtype']", '$."connect:Subtype"') \
            .replace("$['connect:Purpose']", '$."connect:Purpose"') \
            .replace("contact-attributes-search", '"contact-attributes-search"')
        return _duck_text(f"json_extract_string(segments, '{parts}')")
    return path


_DUCK_OBJECT = "CASE WHEN json_valid({0}) AND json_type({0}) = 'OBJECT' THEN {0}::JSON END"

_DUCK_RECORDS = (
    "WITH parsed AS (SELECT *, " + _DUCK_OBJECT.format('"Attributes"') + " AS attrs, "
    + _DUCK_OBJECT.format('"SegmentAttributes"') + " AS segments FROM contact_records), "
    "records AS (SELECT *, " + _DUCK_OBJECT.format("json_extract_string(attrs, '$.callData')")
    + " AS call_data FROM parsed) ")


def _duck_select(names: list[str], where: str = "") -> str:
    specs = {spec[0]: spec for spec in plan.CONTACT_COLUMNS}
    cols = ", ".join(f"{_duck_source(specs[n])} AS {n}" if n != "source_file" else "source_file" for n in names)
    return _DUCK_RECORDS + f"SELECT {cols} FROM records {where}"


CONTACT_SCALAR_CLEANING_SQL = _duck_select(["source_file"] + plan.SCALAR_COLUMNS)
CONTACT_TIMESTAMPS_SQL = _duck_select(["contact_id", "source_file"] + plan.TIMESTAMP_COLUMNS)
CONTACT_ATTRIBUTES_SQL = _duck_select(["contact_id", "source_file"] + plan.ATTRIBUTE_COLUMNS)
SEGMENT_AND_TAG_FIELDS_SQL = _duck_select(["contact_id", "source_file"] + plan.TAG_SEGMENT_COLUMNS)

_DUCK_VERSIONS = _duck_select(["contact_id", "source_file", "last_update_timestamp"] + plan.COMPLETENESS_FIELDS)

COMPLETENESS_SCORES_SQL = (
    "SELECT contact_id, source_file, last_update_timestamp, CAST("
    + " + ".join(f"({c} IS NOT NULL)::INT" for c in plan.COMPLETENESS_FIELDS)
    + f" AS INTEGER) AS completeness_score FROM ({_DUCK_VERSIONS}) AS v")

LATEST_UPDATE_PER_CONTACT_SQL = (
    "SELECT contact_id, max(last_update_timestamp) AS expected_timestamp, count(*) AS record_count "
    f"FROM ({_DUCK_VERSIONS}) AS v WHERE contact_id IS NOT NULL GROUP BY contact_id")

LATEST_RECENT_CONTACTS_SQL = (
    "SELECT contact_id, max(last_update_timestamp) AS last_update_timestamp "
    f"FROM ({_DUCK_VERSIONS}) AS v WHERE contact_id IS NOT NULL "
    f"AND last_update_timestamp >= TIMESTAMP '{settings.AS_OF:%Y-%m-%d %H:%M:%S}' - INTERVAL 1 DAY "
    "GROUP BY contact_id")

BATCH_METRICS_CONTACTS_SQL = (
    "SELECT count(*) AS rows_read, count(*) FILTER (WHERE contact_id IS NULL) AS missing_keys, "
    "count(*) FILTER (WHERE contact_id IS NOT NULL) AS valid_rows, "
    "count(DISTINCT struct_pack(k := contact_id, t := last_update_timestamp)) FILTER (WHERE contact_id IS NOT NULL) "
    "AS versions_kept, count(DISTINCT contact_id) AS contacts_kept, "
    "count(*) FILTER (WHERE contact_id IS NOT NULL) - count(DISTINCT contact_id) AS duplicates_removed "
    f"FROM ({_DUCK_VERSIONS}) AS v")

LOCAL_TIMES_SQL = (
    "SELECT contact_id, source_file, "
    + ", ".join(f"{c} + INTERVAL 2 HOUR AS {c}" for c in plan.TIMESTAMP_COLUMNS)
    + f", TIMESTAMP '{settings.AS_OF:%Y-%m-%d %H:%M:%S}' + INTERVAL 2 HOUR AS etl_loaded_timestamp "
    + f"FROM ({_duck_select(['contact_id', 'source_file'] + plan.TIMESTAMP_COLUMNS)}) AS utc")

HIERARCHY_LEVEL_NAMES_SQL = (
    "WITH h AS (SELECT source_file, " + _duck_text('"ContactId"') + " AS contact_id, "
    "CASE WHEN Agent.HierarchyGroups IS NULL THEN NULL ELSE to_json(Agent.HierarchyGroups) END AS groups "
    "FROM contact_records) SELECT contact_id, source_file, "
    + ", ".join(_duck_text(f"coalesce(json_extract_string(groups, '$.Level{i}.GroupName'), "
                           f"json_extract_string(groups, '$[0].Level{i}.GroupName'))") + f" AS {c}"
                for i, c in enumerate(plan.LEVEL_COLUMNS, start=1))
    + " FROM h")


def _duck_nested(path: str) -> str:
    col = ".".join(f'"{part}"' for part in path.split("."))
    return f"coalesce(CAST(to_json({col}) AS VARCHAR), 'null')"


# DuckDB statement of contact_nested_json (its JSON text keeps NULL fields,
# which Spark's to_json leaves out, so compare it with NULL fields dropped).
CONTACT_NESTED_JSON_SQL = (
    "SELECT " + _duck_text('"ContactId"') + " AS contact_id, source_file, "
    + ", ".join(f"{_duck_nested(source)} AS {name}" for name, _, kind, source in plan.CONTACT_COLUMNS
                if kind == "json")
    + ", coalesce(CASE WHEN json_valid(\"References\") AND json_type(\"References\") = 'ARRAY' "
      "THEN CAST(\"References\"::JSON AS VARCHAR) END, 'null') AS references_data FROM contact_records")
