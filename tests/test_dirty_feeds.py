"""Values and records that a real feed can hold and the sample tables do not; all of them are made up."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from contactlake.functions.numbers import choice_double
from contactlake.functions.timestamps import utc_wall_time
from contactlake.operators import merge
from contactlake.plans import contacts
from contactlake.plans.loading import partitioned_load, staged_load
from contactlake.plans.zone import LineageError, run_preprocess
from contactlake.session import new_table_name, new_work_folder
from contactlake.sources import documents, key_index, tables


def test_times_and_numbers_of_other_forms(spark):
    noon = dt.datetime(2024, 5, 1, 12)
    cases = {"2024-05-01T12:00:00+02": dt.datetime(2024, 5, 1, 10), "2024-05-01T12:00:00-0130": dt.datetime(2024, 5, 1, 13, 30),
             "2024-05-01 12:00:00": noon, "12345": None, "2024": None, "noon": None}
    rows = spark.createDataFrame([(text,) for text in cases], "text string")
    assert {r[0]: r[1] for r in rows.select("text", utc_wall_time(F.col("text"))).collect()} == cases
    cases = {"5f": None, "NaN": None, "5.5": 5.5, "-1e2": -100.0, '{"double":"7d"}': None, '{"int":7}': 7.0}
    rows = spark.createDataFrame([(text,) for text in cases], "text string")
    assert {r[0]: r[1] for r in rows.select("text", choice_double(F.col("text"))).collect()} == cases


def test_only_whole_json_objects_are_read(spark):
    bodies = {'{"a":1}': True, ' {"a":1}\n': True, '{"a":1} x': False, "{'a':'1'}": False, "[1]": False}
    docs = spark.createDataFrame([(f"raw/2024/05/01/{n}.json", body) for n, body in enumerate(bodies)], documents.DOCUMENT_SCHEMA)
    want = sorted(body for body, read in bodies.items() if read)
    for parsed_as in (None, "fields"):
        assert sorted(r.body for r in documents.accepted_documents(docs, parsed_as).collect()) == want


def test_drifted_contact_fields_become_null(spark):
    records = spark.sql("SELECT 'c' ContactId, named_struct('n', 1) AgentConnectionAttempts, 1e30D TotalPauseCount, 'f' source_file")
    row = contacts.flatten_contacts(records, dt.datetime(2024, 5, 1)).first()
    assert (row.contact_id, row.agent_connection_attempts, row.total_pause_count) == ("c", None, None)


def _newer(target, batch, key):
    return merge.merge_newer(target, batch, key, "at")


def _load(spark, target, rows):
    batch = spark.createDataFrame(rows, "id int, at int")
    return partitioned_load(spark, batch, "id", lambda b: b, _newer, target, "part", lambda b: (F.col("id") % 3).cast("string"))


def _rows(df):
    return {(r.id, r.at) for r in df.select("id", "at").collect()}


def test_interrupted_publish_shows_whole_partitions_and_a_replay_completes_it(spark, monkeypatch):
    target = new_table_name("publish_test")
    _load(spark, target, [(n, 1) for n in range(9)])
    opened = spark.table(target)
    whole, switched = tables.switch_partition, []

    def broken(spark, name, partition_by, folder):
        if name == target and switched:
            raise OSError("made up: the cluster went away between two partitions")
        if name == target:
            switched.append(folder)
        whole(spark, name, partition_by, folder)

    batch = [(n, 2) for n in range(9)] + [(9, 1), (10, 1)]
    monkeypatch.setattr(tables, "switch_partition", broken)
    with pytest.raises(OSError):
        _load(spark, target, batch)
    monkeypatch.setattr(tables, "switch_partition", whole)
    # One partition is new as a whole, the others are old as a whole.
    seen = _rows(tables.current_table(spark, target))
    assert seen == {(n, 2 if n % 3 == 0 else 1) for n in range(9)} | {(9, 1)}
    assert _rows(_load(spark, target, batch).target) == {(n, 2) for n in range(9)} | {(9, 1), (10, 1)}
    # A query planned before the load still finds its files.
    assert opened.count() > 0


def test_unpartitioned_table_is_switched_at_once(spark, monkeypatch):
    target = new_table_name("whole_table")
    load = lambda rows: staged_load(spark, spark.createDataFrame(rows, "id int, at int"), "id", lambda b: b, _newer, target)
    load([(1, 1), (2, 1)])
    written = tables.replace_table

    def broken(df, name):
        if name == target:
            df.write.parquet(tables._new_version(spark, name))
            raise OSError("made up: the cluster went away before the switch")
        return written(df, name)

    monkeypatch.setattr(tables, "replace_table", broken)
    with pytest.raises(OSError):
        load([(2, 2), (3, 1)])
    monkeypatch.setattr(tables, "replace_table", written)
    assert _rows(tables.current_table(spark, target)) == {(1, 1), (2, 1)}
    assert _rows(load([(2, 2), (3, 1)]).target) == {(1, 1), (2, 2), (3, 1)}


def test_load_reads_only_the_index_buckets_of_its_keys(spark):
    target = new_table_name("bucket_test")
    _load(spark, target, [(n, 1) for n in range(300)])
    index = spark.table(f"{target}_keys")
    assert {r.id: r.part for r in index.collect()} == {n: str(n % 3) for n in range(300)}
    batch = spark.createDataFrame([(7,), (900,)], "id int")
    found = key_index.partitions_of(batch, target, "id", "part")
    assert [tuple(r) for r in found.collect()] == [(7, "1")]
    buckets = {file.split("/")[-2] for file in index.inputFiles()}
    wanted = {f"key_bucket={r[0]}" for r in batch.select(F.pmod(F.xxhash64("id"), F.lit(64))).collect()}
    plan = found._jdf.queryExecution().executedPlan().toString()
    listed = re.search(r"key_bucket#\d+ (?:IN \(([\d,]+)\)|= (\d+))", plan)
    assert {f"key_bucket={n}" for n in (listed.group(1) or listed.group(2)).split(",")} == wanted and len(buckets) > 50
    # Another partition's files stay, and the result is that of a plain merge.
    before = set(spark.table(target).where("part <> '1'").inputFiles())
    result = _load(spark, target, [(7, 5), (901, 1)]).target
    assert _rows(result) == {(n, 5 if n == 7 else 1) for n in range(300)} | {(901, 1)}
    assert set(result.where("part <> '1'").inputFiles()) == before


def test_new_fields_become_columns_of_target_and_staging(spark):
    target = new_table_name("drift_test")
    _load(spark, target, [(1, 1), (2, 1)])
    wider = spark.createDataFrame([(2, "x", 3, 2.5), (4, "y", 1, None)], "id int, note string, at int, score double")

    def load():
        return partitioned_load(spark, wider, "id", lambda b: b, _newer, target, "part", lambda b: (F.col("id") % 3).cast("string")).target

    for _ in range(2):
        result = load()
        assert result.columns == ["id", "at", "note", "score", "part"]
        assert spark.table(f"{target}_staging").columns == ["id", "at", "note", "score"]
        assert sorted(map(tuple, result.drop("part").collect())) == [(1, 1, None, None), (2, 3, "x", 2.5), (4, 1, "y", None)]


def test_versions_in_several_partitions_are_not_appended_again(spark):
    target = new_table_name("history_test")
    held = spark.createDataFrame([("c", 1, "a"), ("c", 2, "b"), ("d", 1, "b")], "id string, at int, part string")
    tables.ensure_table(spark, target, held.schema, "part")
    tables.append_rows(held, target)

    def load(rows):
        return partitioned_load(spark, spark.createDataFrame(rows, "id string, at int"), "id", lambda b: b, None, target, "part",
                                lambda b: F.lit("z"), insert_only=True, version="at")

    for version in (("c", 2), ("c", 1), ("c", 3)):
        result = load([version])
    assert sorted((r.id, r.at) for r in result.target.collect()) == [("c", 1), ("c", 2), ("c", 3), ("d", 1)]


def test_nothing_is_written_when_a_source_file_is_missing(spark):
    work = new_work_folder(spark, "lineage-test")
    docs = spark.createDataFrame([("undated.json", "{}"), ("raw/2024/05/01/a.json", "{}")], documents.DOCUMENT_SCHEMA)
    lost = lambda rows: documents.accepted_documents(rows).withColumn("source_file", F.lit(" "))
    with pytest.raises(LineageError):
        run_preprocess(docs, lost, f"{work}/zone", require_lineage=True)
    assert tables.read_or_empty(spark, f"{work}/zone_rejected", docs.select("source_file").schema).isEmpty()


def test_replaced_table_is_empty_and_registered_months_keep_their_zero(spark):
    work = new_work_folder(spark, "ddl-test")
    schema = spark.range(0).schema
    tables.create_table(spark, "replace_test", schema, f"{work}/t")
    spark.range(3).write.insertInto("replace_test")
    tables.create_table(spark, "replace_test", schema, f"{work}/t")
    assert spark.table("replace_test").count() == 3
    tables.create_table(spark, "replace_test", schema, f"{work}/t", replace=True)
    assert spark.table("replace_test").count() == 0
    spark.sql("SELECT 1 a, '2024' year, '05' month, '01' day").write.partitionBy("year", "month", "day").parquet(f"{work}/zone")
    assert tables.register_partitions(spark, "months_test", f"{work}/zone").first().month == "05"
