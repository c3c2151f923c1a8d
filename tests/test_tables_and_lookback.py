"""Catalog tables of the jobs, and the incremental contact load."""

import datetime as dt

from pyspark.sql import functions as F

from contactlake.jobs import contacts, evaluations, warehouse
from contactlake.jobs.settings import AS_OF
from tests.compare import as_multiset, loaded_copy, spark_rows


def test_contact_tables_keep_their_rows_unless_replaced(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    names = {"target": "kept_contacts", "staging": "kept_contacts_staging"}
    warehouse.create_contact_tables(spark, root, **names)
    spark.read.parquet(f"{root}/contact_table.parquet").limit(3).write.insertInto("kept_contacts")
    report = warehouse.create_contact_tables(spark, root, **names)
    assert spark.table("kept_contacts").count() == 3
    assert spark.table("kept_contacts").schema == spark.table("kept_contacts_staging").schema
    assert report.count() == 2 * len(spark.table("kept_contacts").columns)
    warehouse.create_contact_tables(spark, root, replace=True, **names)
    assert spark.table("kept_contacts").count() == spark.table("kept_contacts_staging").count() == 0


def test_registered_zone_holds_the_preprocessed_rows(spark, data_dir):
    root = f"{data_dir}/odd"
    want = evaluations.preprocess_evaluations(spark, root)
    got = evaluations.register_evaluation_zone(spark, root).select(*want.columns)
    assert as_multiset(spark_rows(got)) == as_multiset(spark_rows(want))


def test_lookback_load_takes_only_recent_deliveries(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    loaded = contacts.load_contacts_lookback(spark, root, loaded_copy(spark, root), hours=24)
    hours = {f"{AS_OF - dt.timedelta(hours=back):%Y%m%d%H}" for back in range(25)}
    records = spark.read.parquet(f"{root}/contact_records.parquet")
    recent = {r[0] for r in records.filter(F.concat("year", "month", "day", "hour").isin(list(hours)))
              .select("source_file").distinct().collect()}
    before = {r[0] for r in spark.read.parquet(f"{root}/contact_table.parquet").select("source_file").distinct().collect()}
    taken = {r[0] for r in loaded.select("source_file").distinct().collect()}
    assert recent and taken & recent and taken <= recent | before
