"""Searches by contact and by day find all rows and read a small part of the table."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from contactlake.jobs import contacts
from contactlake.session import new_work_folder
from contactlake.sources import clustered


def _rows_read(frame):
    """Rows that the scan of ``frame`` took from the files, after whole row groups were skipped."""
    frame.collect()
    plan = frame._jdf.queryExecution().executedPlan()
    while plan.children().size():
        plan = plan.children().apply(0)
    return plan.metrics().apply("numOutputRows").value()


@pytest.fixture(scope="module")
def written(spark):
    """Made-up rows: 100,000 of 5,000 contacts over 64 days; one contact has a third of them; some keys and times are NULL."""
    rows = spark.range(100_000).select(
        F.when(F.col("id") % 3 == 0, "hot").when(F.col("id") % 1000 != 1, F.concat(F.lit("c"), F.pmod(F.xxhash64("id"), F.lit(5000)))).alias("key"),
        F.when(F.col("id") % 1000 != 2, F.timestamp_add("HOUR", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(64 * 24)), F.lit(dt.datetime(2024, 5, 1)))).alias("at"),
        F.col("id").alias("value"))
    path = new_work_folder(spark, "clustered")
    clustered.write_clustered(rows, path, "key", "at", row_group_bytes=16 << 10)
    return rows, path


def test_nothing_is_lost(spark, written):
    rows, path = written
    assert spark.read.parquet(path).select(rows.columns).exceptAll(rows).isEmpty()
    assert spark.read.parquet(path).count() == 100_000


@pytest.mark.parametrize("key", ["c17", "hot", "absent"])
def test_search_by_key(spark, written, key):
    rows, path = written
    found = clustered.rows_of_key(spark, path, "key", key)
    assert {*found.collect()} == {*rows.where(F.col("key") == key).collect()}
    if key != "hot":
        assert _rows_read(found) < 25_000


def test_search_by_day(spark, written):
    rows, path = written
    found = clustered.rows_of_day(spark, path, dt.date(2024, 5, 20))
    want = rows.where(F.to_date("at") == F.lit(dt.date(2024, 5, 20)))
    assert found.count() > 1000 and found.exceptAll(want).isEmpty() and found.count() == want.count()
    assert _rows_read(found) < 25_000


def test_empty_table(spark):
    path = new_work_folder(spark, "clustered")
    clustered.write_clustered(spark.createDataFrame([], "key string, at timestamp"), path, "key", "at")
    assert clustered.rows_of_key(spark, path, "key", "a").collect() == []


def test_contact_history_holds_every_version(spark, data_dir):
    path = new_work_folder(spark, "history")
    root = f"{data_dir}/odd"
    contacts.write_history(spark, root, path)
    versions = contacts.dedupe_complete_versions(spark, root)
    some = versions.where("contact_id IS NOT NULL").groupBy("contact_id").count().orderBy(F.desc("count")).first()
    assert contacts.contact_history(spark, path, some["contact_id"]).count() == some["count"]
    day = versions.agg(F.max(F.to_date("last_update_timestamp"))).first()[0]
    assert contacts.day_history(spark, path, day).count() == versions.where(F.to_date("last_update_timestamp") == F.lit(day)).count()
