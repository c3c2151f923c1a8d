"""Checks over the loaded contact table, alone or against the raw feed.

These are the acceptance checks a data team runs after every load: schema
parity with the staging twin, coverage, duplicates, latest-version
reconciliation, hierarchy population and consistency, blank values and the
local-time offset.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contactlake.functions import clean_text, wall_time_literal
from contactlake.functions.text import is_blank
from contactlake.jobs import contacts as contact_jobs
from contactlake.jobs import settings
from contactlake.operators import quality, reconcile
from contactlake.operators.dedupe import keep_first
from contactlake.plans import contacts as plan
from contactlake.session import new_work_folder, read_table, shared_folder
from contactlake.sources import file_rows, tables

TABLE = "contact_table"


def _table(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, TABLE)


def _source_latest(spark: SparkSession, root: str) -> DataFrame:
    flat = plan.flatten_contacts(read_table(spark, root, "contact_records"), settings.AS_OF,
                                 ["contact_id", "last_update_timestamp"])
    return quality.latest_per_key(flat, "contact_id", "last_update_timestamp")


def schema_diff(spark: SparkSession, root: str) -> DataFrame:
    """Column-by-position differences between the loaded table and the flattened feed."""
    flat = plan.flatten_contacts(read_table(spark, root, "contact_records"), settings.AS_OF)
    return quality.schema_diff(spark, _table(spark, root), flat)


def load_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct contacts, start-time range, latest update and latest load."""
    return _table(spark, root).agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct("contact_id").alias("distinct_contacts"),
        F.min("initiation_timestamp").alias("earliest_contact"),
        F.max("initiation_timestamp").alias("latest_contact"),
        F.max("last_update_timestamp").alias("latest_update"),
        F.max("etl_loaded_timestamp").alias("latest_etl_load"),
    )


def duplicate_contacts(spark: SparkSession, root: str) -> DataFrame:
    """Contacts loaded more than once, most frequent first."""
    return quality.duplicate_keys(_table(spark, root), "contact_id")


def hierarchy_population(spark: SparkSession, root: str) -> DataFrame:
    """Total rows and populated hierarchy JSON and level columns."""
    return _table(spark, root).agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count("agent_hierarchy_groups").alias("hierarchy_json_count"),
        *[F.count(c).alias(f"level_{i}_count") for i, c in enumerate(plan.LEVEL_COLUMNS, start=1)],
    )


def hierarchy_blank_counts(spark: SparkSession, root: str) -> DataFrame:
    """Blank hierarchy level names; all should be zero."""
    return quality.blank_counts(_table(spark, root), plan.LEVEL_COLUMNS,
                                [f"level_{i}_blank_count" for i in range(1, 6)])


def _expected_level(parsed, level: int):
    name = F.coalesce(F.try_variant_get(parsed, f"$.Level{level}.GroupName", "string"),
                      F.try_variant_get(parsed, f"$[0].Level{level}.GroupName", "string"))
    return clean_text(name)


def hierarchy_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose stored level names disagree with names recomputed from the
    stored hierarchy JSON (NULL equals NULL; comparison is exact).

    The JSON text is parsed once per row into a variant; the ten name
    lookups then read the parsed value.
    """
    rows = (_table(spark, root).filter(F.col("agent_hierarchy_groups").isNotNull())
            .withColumn("__groups", F.try_parse_json("agent_hierarchy_groups")))
    pairs = []
    for i, actual in enumerate(plan.LEVEL_COLUMNS, start=1):
        pairs.append((_expected_level(F.col("__groups"), i).alias(f"expected_level_{i}"),
                      F.col(actual).alias(f"actual_level_{i}")))
    cols = [c for pair in pairs for c in pair]
    out = rows.select("contact_id", *cols)
    differs = None
    for i in range(1, 6):
        d = ~F.col(f"expected_level_{i}").eqNullSafe(F.col(f"actual_level_{i}"))
        differs = d if differs is None else differs | d
    return out.filter(differs)


def blank_profile(spark: SparkSession, root: str) -> DataFrame:
    """Blank-value counts for every string column that has any."""
    return quality.blank_profile(_table(spark, root))


def column_population(spark: SparkSession, root: str) -> DataFrame:
    """Total rows and non-NULL count for every column, in table order."""
    return quality.column_population(_table(spark, root))


def populated_hierarchy_rows(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    """A sample of loaded contacts with at least one hierarchy level name."""
    cols = ["contact_id", "agent_hierarchy_groups"] + plan.LEVEL_COLUMNS
    rows = _table(spark, root).filter(F.coalesce(*[F.col(c) for c in plan.LEVEL_COLUMNS]).isNotNull())
    order = [F.col("contact_id").asc_nulls_last(), F.col("etl_loaded_timestamp").asc_nulls_last(),
             F.col("agent_hierarchy_groups").asc_nulls_last()] + [F.col(c).asc_nulls_last() for c in plan.LEVEL_COLUMNS]
    return quality.top_rows(rows, order, n, cols)


def latest_loaded_rows(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    """The most recently loaded rows under a total order."""
    order = [F.col("etl_loaded_timestamp").desc_nulls_last(), F.col("contact_id").asc_nulls_last(),
             F.col("last_update_timestamp").desc_nulls_last(), F.col("source_file").asc_nulls_last()]
    return quality.top_rows(_table(spark, root), order, n,
                            ["contact_id", "last_update_timestamp", "etl_loaded_timestamp", "source_file"])


def reconcile_latest(spark: SparkSession, root: str) -> DataFrame:
    """Status counts of source-latest against every loaded row."""
    return reconcile.reconcile_latest(_source_latest(spark, root), _table(spark, root), "contact_id")


def reconcile_loaded(spark: SparkSession, root: str) -> DataFrame:
    """Status counts for contacts present on both sides."""
    return reconcile.reconcile_loaded(_source_latest(spark, root), _table(spark, root), "contact_id")


def _offset_rows(spark: SparkSession, root: str, as_of: dt.datetime, hours: int) -> DataFrame:
    flat = plan.flatten_contacts(read_table(spark, root, "contact_records"), as_of,
                                 ["contact_id", "initiation_timestamp", "last_update_timestamp"])
    since = wall_time_literal(as_of - dt.timedelta(days=1))
    recent = flat.filter(F.col("contact_id").isNotNull() & (F.col("initiation_timestamp") >= since))
    latest = keep_first(recent, ["contact_id"], [F.col("last_update_timestamp").desc_nulls_last(),
                                                 F.col("initiation_timestamp").desc_nulls_last()])
    return reconcile.offset_rows(latest, _table(spark, root), "contact_id", "initiation_timestamp", hours)


# Columns that say how a row was loaded, not what it holds.
LINEAGE_COLUMNS = ["source_file", "etl_loaded_timestamp"]


def reconcile_rows(spark: SparkSession, root: str) -> DataFrame:
    """Contacts whose loaded rows differ from their current source row in any column, with the columns' names.

    The comparable source rows are written once.  Rows are compared by digest,
    and whole rows are joined only for the contacts whose digests differ.
    """
    loaded = _table(spark, root)
    columns = [name for name in loaded.columns if name not in [plan.KEY, *LINEAGE_COLUMNS]]
    work = new_work_folder(spark, "reconcile-rows")
    reconcile.comparable_rows(contact_jobs.latest_contacts(spark, root), plan.KEY, columns, plan.JSON_COLUMNS).write.parquet(f"{work}/source")
    source = spark.read.parquet(f"{work}/source")
    alike = reconcile.comparable_rows(loaded, plan.KEY, columns, plan.JSON_COLUMNS)
    reconcile.differing_keys(source, alike, plan.KEY).write.parquet(f"{work}/keys")
    keys = spark.read.parquet(f"{work}/keys")
    names = reconcile.differing_columns(source, alike, keys.where("status = 'ROW_MISMATCH'"), plan.KEY, columns)
    return keys.join(names, plan.KEY, "left").select(
        plan.KEY, "status", F.coalesce("differing_columns", F.array().cast("array<string>")).alias("differing_columns"))


def check_local_offset(spark: SparkSession, root: str, as_of: dt.datetime = settings.AS_OF,
                       hours: int = 2, n: int = 100) -> DataFrame:
    """Newest recent contacts with source UTC, expected local and loaded start times."""
    rows = _offset_rows(spark, root, as_of, hours)
    order = [F.col("source_utc").desc_nulls_last(), F.col("contact_id").asc_nulls_last(),
             F.col("flattened_timestamp").asc_nulls_last()]
    return rows.orderBy(*order).limit(n)


def check_local_offset_summary(spark: SparkSession, root: str, as_of: dt.datetime = settings.AS_OF,
                               hours: int = 2) -> DataFrame:
    """MATCH / MISMATCH counts for the local-time offset check."""
    return reconcile.offset_summary(_offset_rows(spark, root, as_of, hours))


def _row_checks(rows: DataFrame) -> DataFrame:
    """Per loaded row what the acceptance checks need: key, update time, blank level names, wrong level names."""
    blanks = [F.coalesce(is_blank(F.col(name)), F.lit(False)).cast("int") for name in plan.LEVEL_COLUMNS]
    wrong = [~_expected_level(F.col("__groups"), i).eqNullSafe(F.col(name)) for i, name in enumerate(plan.LEVEL_COLUMNS, start=1)]
    return rows.withColumn("__groups", F.try_parse_json("agent_hierarchy_groups")).select(
        *[name for name in rows.columns if name == file_rows.FILE], "contact_id", "last_update_timestamp",
        reduce(Column.__add__, blanks).alias("blank_levels"),
        (F.col("agent_hierarchy_groups").isNotNull() & reduce(Column.__or__, wrong)).alias("wrong_levels"))


def _report(spark: SparkSession, root: str, loaded: DataFrame, rows: DataFrame) -> DataFrame:
    """The seven checks of the table ``loaded``, from its ``_row_checks``.

    Rows are added up per contact first, and all counts but that of the latest
    versions follow from these sums.  Every check always runs, whatever another
    one found.
    """
    contacts = rows.groupBy("contact_id").agg(F.count(F.lit(1)).alias("rows"), F.sum("blank_levels").alias("blanks"),
                                              F.count_if("wrong_levels").alias("wrong"))
    sums = contacts.agg(*[F.coalesce(value, F.lit(0)).alias(name) for name, value in {
        "coverage": F.sum("rows") - F.count("contact_id"),
        "duplicates": F.count_if(F.col("contact_id").isNotNull() & (F.col("rows") > 1)),
        "wrong": F.sum("wrong"), "blanks": F.sum("blanks")}.items()])
    counted = sums.selectExpr("""stack(5, 2, 'coverage', coverage, 3, 'duplicates', duplicates, 5, 'hierarchy_population', 0L,
        6, 'hierarchy_consistency', wrong, 7, 'hierarchy_blanks', blanks) AS (place, check_name, detail_count)""")
    flat = plan.flatten_contacts(read_table(spark, root, "contact_records"), settings.AS_OF)
    schema = quality.schema_diff(spark, loaded, flat).agg(F.count(F.lit(1)).alias("detail_count"))
    statuses = reconcile.reconcile_latest(_source_latest(spark, root), rows, "contact_id")
    latest = statuses.where("validation_status != 'LATEST_MATCHES'").agg(F.coalesce(F.sum("contact_count"), F.lit(0)).alias("detail_count"))
    checks = quality.stack_results(counted, schema.select(F.lit(1).alias("place"), F.lit("schema_match").alias("check_name"), "detail_count"),
                                   latest.select(F.lit(4).alias("place"), F.lit("latest").alias("check_name"), "detail_count"))
    return checks.orderBy("place").select("check_name", (F.col("detail_count") == 0).alias("passed"), "detail_count")


def acceptance_report(spark: SparkSession, root: str) -> DataFrame:
    """The seven acceptance checks of the loaded contact table, each reported as pass or fail."""
    loaded = _table(spark, root)
    return _report(spark, root, loaded, _row_checks(loaded))


def accept_load(spark: SparkSession, root: str, target: str) -> DataFrame:
    """``acceptance_report`` of the catalog table ``target``, to be run after each load.

    Only files that loads have written since the last report are read; what the
    checks need of all others is kept from then.
    """
    rows = file_rows.kept_rows(spark, target, "checks", _row_checks)
    return _report(spark, root, spark.table(target).drop(contact_jobs.PARTITION), rows)


def create_contact_tables(spark: SparkSession, root: str, replace: bool = False,
                          target: str = "contact_target", staging: str = "contact_staging") -> DataFrame:
    """Create the contact target table and its identically shaped staging twin.

    Both take the loaded table's columns, names, order and types; ``contact_id``
    is declared NOT NULL.  Existing tables and their rows are left untouched
    unless ``replace``.  Returns one row per (table_role, column).  Parquet
    tables do not store NOT NULL, so the report gives the declared
    nullability, which the load path enforces by dropping NULL keys.
    """
    schema = _table(spark, root).schema
    base = f"{shared_folder(spark)}/contactlake/tables"
    tables.create_table(spark, target, schema, f"{base}/{target}", required=["contact_id"], replace=replace)
    tables.create_like(spark, staging, target, f"{base}/{staging}", replace=replace)
    rows = []
    for role, name in (("target", target), ("staging", staging)):
        for i, field in enumerate(spark.table(name).schema.fields, start=1):
            rows.append((role, i, field.name, field.dataType.simpleString(), field.name != "contact_id"))
    return spark.createDataFrame(
        rows, "table_role string, ordinal_position int, column_name string, data_type string, nullable boolean")


# DuckDB statements of the loaded-table checks, used to check the Spark jobs.
LOAD_COVERAGE_SQL = """
SELECT count(*) AS total_rows, count(DISTINCT contact_id) AS distinct_contacts,
       min(initiation_timestamp) AS earliest_contact, max(initiation_timestamp) AS latest_contact,
       max(last_update_timestamp) AS latest_update, max(etl_loaded_timestamp) AS latest_etl_load
FROM contact_table
"""

DUPLICATE_CONTACTS_SQL = """
SELECT contact_id, count(*) AS record_count FROM contact_table
WHERE contact_id IS NOT NULL GROUP BY contact_id HAVING count(*) > 1
ORDER BY record_count DESC, contact_id
"""

HIERARCHY_POPULATION_SQL = """
SELECT count(*) AS total_rows, count(agent_hierarchy_groups) AS hierarchy_json_count,
       count(agent_hierarchy_level_1_group_name) AS level_1_count,
       count(agent_hierarchy_level_2_group_name) AS level_2_count,
       count(agent_hierarchy_level_3_group_name) AS level_3_count,
       count(agent_hierarchy_level_4_group_name) AS level_4_count,
       count(agent_hierarchy_level_5_group_name) AS level_5_count
FROM contact_table
"""

HIERARCHY_BLANK_COUNTS_SQL = """
SELECT count(*) FILTER (WHERE trim(agent_hierarchy_level_1_group_name, ' ') = '') AS level_1_blank_count,
       count(*) FILTER (WHERE trim(agent_hierarchy_level_2_group_name, ' ') = '') AS level_2_blank_count,
       count(*) FILTER (WHERE trim(agent_hierarchy_level_3_group_name, ' ') = '') AS level_3_blank_count,
       count(*) FILTER (WHERE trim(agent_hierarchy_level_4_group_name, ' ') = '') AS level_4_blank_count,
       count(*) FILTER (WHERE trim(agent_hierarchy_level_5_group_name, ' ') = '') AS level_5_blank_count
FROM contact_table
"""

HIERARCHY_CONSISTENCY_SQL = "WITH e AS (SELECT contact_id, " + ", ".join(
    f"nullif(trim(coalesce(json_extract_string(try_cast(agent_hierarchy_groups AS JSON), '$.Level{i}.GroupName'), "
    f"json_extract_string(try_cast(agent_hierarchy_groups AS JSON), '$[0].Level{i}.GroupName')), ' '), '') "
    f"AS expected_level_{i}, agent_hierarchy_level_{i}_group_name AS actual_level_{i}"
    for i in range(1, 6)) + " FROM contact_table WHERE agent_hierarchy_groups IS NOT NULL) SELECT * FROM e WHERE " + \
    " OR ".join(f"expected_level_{i} IS DISTINCT FROM actual_level_{i}" for i in range(1, 6))

LATEST_LOADED_ROWS_SQL = """
SELECT contact_id, last_update_timestamp, etl_loaded_timestamp, source_file FROM contact_table
ORDER BY etl_loaded_timestamp DESC NULLS LAST, contact_id ASC NULLS LAST,
         last_update_timestamp DESC NULLS LAST, source_file ASC NULLS LAST
LIMIT 100
"""

POPULATED_HIERARCHY_ROWS_SQL = """
SELECT contact_id, agent_hierarchy_groups, agent_hierarchy_level_1_group_name, agent_hierarchy_level_2_group_name,
       agent_hierarchy_level_3_group_name, agent_hierarchy_level_4_group_name, agent_hierarchy_level_5_group_name
FROM contact_table
WHERE coalesce(agent_hierarchy_level_1_group_name, agent_hierarchy_level_2_group_name,
               agent_hierarchy_level_3_group_name, agent_hierarchy_level_4_group_name,
               agent_hierarchy_level_5_group_name) IS NOT NULL
ORDER BY contact_id, etl_loaded_timestamp, agent_hierarchy_groups, agent_hierarchy_level_1_group_name,
         agent_hierarchy_level_2_group_name, agent_hierarchy_level_3_group_name,
         agent_hierarchy_level_4_group_name, agent_hierarchy_level_5_group_name
LIMIT 100
"""

COLUMN_POPULATION_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS column_name, {i} AS ordinal_position, count(*) AS total_rows, "
    f"count(\"{name}\") AS non_null_count FROM contact_table"
    for i, name in enumerate(plan.CONTACT_COLUMN_NAMES, start=1))

BLANK_PROFILE_SQL = "SELECT * FROM (" + "\nUNION ALL\n".join(
    f"SELECT '{name}' AS column_name, count(*) FILTER (WHERE trim(\"{name}\", ' ') = '') AS empty_value_count "
    f"FROM contact_table"
    for name, type_name, _, _ in plan.CONTACT_COLUMNS if type_name == "string") + \
    ") AS counts WHERE empty_value_count > 0 ORDER BY empty_value_count DESC, column_name"

_DUCK_SOURCE_LATEST = f"({contact_jobs.LATEST_UPDATE_PER_CONTACT_SQL})"

RECONCILE_LATEST_SQL = f"""
SELECT CASE WHEN t.contact_id IS NULL THEN 'MISSING_FROM_FLATTENED'
            WHEN s.contact_id IS NULL THEN 'EXTRA_IN_FLATTENED'
            WHEN s.expected_timestamp IS NOT NULL AND t.last_update_timestamp IS NOT NULL
                 AND s.expected_timestamp <> t.last_update_timestamp THEN 'TIMESTAMP_MISMATCH'
            ELSE 'LATEST_MATCHES' END AS validation_status,
       count(*) AS contact_count
FROM {_DUCK_SOURCE_LATEST} AS s
FULL OUTER JOIN contact_table t ON s.contact_id = t.contact_id
GROUP BY 1 ORDER BY 1
"""

RECONCILE_LOADED_SQL = f"""
WITH t AS (SELECT contact_id, count(*) AS row_count, max(last_update_timestamp) AS actual_timestamp
           FROM contact_table WHERE contact_id IS NOT NULL GROUP BY contact_id)
SELECT CASE WHEN t.row_count > 1 THEN 'DUPLICATE'
            WHEN t.actual_timestamp = s.expected_timestamp THEN 'LATEST MATCHES'
            ELSE 'TIMESTAMP MISMATCH' END AS validation_status,
       count(*) AS contact_count
FROM {_DUCK_SOURCE_LATEST} AS s JOIN t ON s.contact_id = t.contact_id
GROUP BY 1 ORDER BY 1
"""
