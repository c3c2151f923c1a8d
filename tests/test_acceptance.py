"""The acceptance checks pass on a clean table and find faults planted in it."""

import os

import pytest
from pyspark.sql import functions as F

from contactlake.jobs import contacts, warehouse
from contactlake.session import new_work_folder
from tests.compare import loaded_copy


@pytest.fixture(scope="module")
def clean(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    table = contacts.latest_contacts(spark, root).withColumn(
        "initiation_timestamp", F.expr("initiation_timestamp + INTERVAL 2 HOURS"))
    path = f"{new_work_folder(spark, 'clean-contacts')}/table"
    table.write.parquet(path)
    return spark.read.parquet(path)


def _folder(spark, data_dir, table):
    """A folder whose loaded table is ``table``, beside the raw records."""
    folder = new_work_folder(spark, "acceptance")
    table.write.parquet(f"{folder}/contact_table.parquet")
    os.symlink(f"{data_dir}/sf0.001/contact_records.parquet", f"{folder.removeprefix('file:')}/contact_records.parquet")
    return folder


# Made-up faults, each with the checks that must fail and their counts.
FAULTS = {
    "none": (lambda t, one: t, {}),
    "duplicate": (lambda t, one: t.unionByName(t.filter(one)), {"coverage": 1, "duplicates": 1}),
    "stale": (lambda t, one: t.withColumn("last_update_timestamp", F.when(
        one, F.expr("last_update_timestamp - INTERVAL 1 DAY")).otherwise(F.col("last_update_timestamp"))), {"latest": 1}),
    "blank_level": (lambda t, one: t.withColumn("agent_hierarchy_level_1_group_name", F.when(one, F.lit(" ")).otherwise(
        F.col("agent_hierarchy_level_1_group_name"))), {"hierarchy_consistency": 1, "hierarchy_blanks": 1}),
    "type": (lambda t, one: t.withColumn("queue_duration", F.col("queue_duration").cast("string")), {"schema_match": 1}),
}


@pytest.mark.parametrize("fault", list(FAULTS))
def test_acceptance_report_finds_planted_faults(spark, data_dir, clean, fault):
    plant, expected = FAULTS[fault]
    one = F.col("contact_id") == clean.agg(F.min("contact_id")).first()[0]
    report = warehouse.acceptance_report(spark, _folder(spark, data_dir, plant(clean, one))).collect()
    assert len(report) == 7
    assert {r["check_name"]: r["detail_count"] for r in report if not r["passed"]} == expected


def test_local_offset_finds_a_time_that_was_not_shifted(spark, data_dir, clean):
    root = _folder(spark, data_dir, clean)
    rows = warehouse.check_local_offset(spark, root).collect()
    assert rows and {r["validation_status"] for r in rows} == {"MATCH"}
    unshifted = clean.withColumn("initiation_timestamp", F.when(
        F.col("contact_id") == rows[0]["contact_id"], F.lit(rows[0]["source_utc"])).otherwise(F.col("initiation_timestamp")))
    summary = warehouse.check_local_offset_summary(spark, _folder(spark, data_dir, unshifted)).collect()
    assert {r["validation_status"]: r["record_count"] for r in summary}["MISMATCH"] == 1


def _files(frame):
    return {row.in_file for row in frame.select("in_file").distinct().collect()}


def test_a_later_report_reads_new_files_only(spark, data_dir, monkeypatch):
    root = f"{data_dir}/sf0.001"
    target = loaded_copy(spark, root)
    read = []

    def noted(rows, narrow=warehouse._row_checks):
        read.append(rows)
        return narrow(rows)

    monkeypatch.setattr(warehouse, "_row_checks", noted)
    warehouse.accept_load(spark, root, target)
    before = _files(read[-1])
    contacts.load_contacts_lookback(spark, root, target)
    report = warehouse.accept_load(spark, root, target).collect()
    after = _files(read[-1])
    assert after and not after & before and len(after) < len(before)
    whole = _folder(spark, data_dir, spark.table(target).drop(contacts.PARTITION))
    monkeypatch.undo()
    assert report == warehouse.acceptance_report(spark, whole).collect()
    assert warehouse.accept_load(spark, root, target).collect() == report
