"""Raw file reading, table DDL and schema shaping."""

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql.types import LongType, StringType, StructField, StructType

from contactlake.operators.shape import NameCollisionError, align_schema, normalize_names, stringify_nested
from contactlake.plans import evaluations as eval_plan
from contactlake.plans.loading import staged_load
from contactlake.operators import merge
from contactlake.session import new_table_name, new_work_folder
from contactlake.sources import documents, tables


def _write(path, lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")


@pytest.fixture(scope="module")
def raw_tree():
    # Made-up raw evaluation zone: JSON files, audio, a marker, excluded folders and an undated folder.
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rec = lambda i: json.dumps({"schemaVersion": "4.0", "evaluationId": f"e-{i}", "metadata": {"score": {"percentage": i}}})
    _write(f"{root}/2024/05/19/a.json", [rec(1), rec(2)])
    _write(f"{root}/2024/05/20/b.json", [rec(3)])
    _write(f"{root}/2024/05/20/redacted/c.json", [rec(4)])
    _write(f"{root}/2024/05/20/d.wav", ["RIFF"])
    _write(f"{root}/2024/05/20/_SUCCESS", [""])
    _write(f"{root}/misc/e.json", [rec(5)])
    _write(f"{root}/2024/05/20/f.json", ['{"evaluationId": "e-6", "metadata": '])
    return root


def test_read_json_tree_skips_non_json_and_keeps_paths(spark, raw_tree):
    docs = documents.read_json_tree(spark, raw_tree)
    files = {os.path.basename(r["source_file"]) for r in docs.collect()}
    assert files == {"a.json", "b.json", "c.json", "e.json", "f.json"}
    zone = eval_plan.preprocess(docs)
    assert sorted(r["evaluationId"] for r in zone.collect()) == ["e-1", "e-2", "e-3"]
    rejected = documents.rejected_documents(docs).collect()
    assert [os.path.basename(r["source_file"]) for r in rejected] == ["e.json"]


def test_read_recent_days_skips_absent_folders(spark, raw_tree):
    docs = documents.read_recent_days(spark, raw_tree, dt.datetime(2024, 5, 20, 12), days=4)
    files = sorted(os.path.basename(r["source_file"]) for r in docs.collect())
    assert files == ["a.json", "a.json", "b.json", "c.json", "f.json"]
    assert documents.read_recent_days(spark, raw_tree, dt.datetime(2023, 1, 1), days=2) is None


def test_stringify_nested(spark):
    df = spark.createDataFrame([(1, ("x", None), [1, 2], {"k": "v"})], "id int, s struct<a:string,b:string>, l array<int>, m map<string,string>")
    row = stringify_nested(df).collect()[0]
    assert row["id"] == 1 and json.loads(row["s"]) == {"a": "x"} and row["l"] == "[1,2]"
    assert json.loads(row["m"]) == {"k": "v"}


def test_normalize_names(spark):
    df = spark.createDataFrame([("1", "2")], "SchemaVersion string, EvaluationId string")
    out = normalize_names(df, {"schemaversion": "schema_version", "evaluationid": "evaluation_id"})
    assert out.columns == ["schema_version", "evaluation_id"]
    with pytest.raises(NameCollisionError):
        normalize_names(spark.createDataFrame([("1", "2")], "Id string, ID string"))


def test_align_schema(spark):
    df = spark.createDataFrame([("12", "x", "extra")], "n string, s string, z string")
    target = StructType([StructField("s", StringType()), StructField("n", LongType()), StructField("m", LongType())])
    out = align_schema(df, target)
    assert out.columns == ["s", "n", "m"]
    assert tuple(out.collect()[0]) == ("x", 12, None)
    bad = align_schema(spark.createDataFrame([("x",)], "n string"), target).collect()[0]
    assert bad["n"] is None


def test_create_like_and_add_columns(spark):
    work = new_work_folder(spark, "ddl-test")
    schema = StructType([StructField("contact_id", StringType()), StructField("n", LongType())])
    tables.create_table(spark, "ddl_target", schema, f"{work}/t", required=["contact_id"])
    tables.create_like(spark, "ddl_staging", "ddl_target", f"{work}/s")
    spark.sql("INSERT INTO ddl_target VALUES ('a', 1)")
    tables.create_table(spark, "ddl_target", schema, f"{work}/t")
    assert spark.table("ddl_target").count() == 1
    tables.add_columns(spark, ["ddl_target", "ddl_staging"], [("note", "string")])
    assert spark.table("ddl_target").columns == ["contact_id", "n", "note"]
    assert spark.table("ddl_staging").columns == ["contact_id", "n", "note"]
    assert spark.table("ddl_target").collect()[0]["note"] is None


def test_dry_run_leaves_target_alone(spark, data_dir):
    root = f"{data_dir}/odd"
    typed = eval_plan.parse(eval_plan.preprocess(spark.read.parquet(f"{root}/evaluation_documents.parquet")),
                            dt.datetime(2024, 5, 31, 23, 59, 59))
    target = new_table_name("dry_run")
    result = staged_load(spark, typed, "evaluation_id", eval_plan.latest_evaluations, merge.upsert,
                         target, dry_run=True)
    assert not result.written and result.target.count() == 0
    assert spark.table(f"{target}_staging").count() > 0


def test_partitioned_dry_run_leaves_target_alone(spark, data_dir):
    from contactlake.jobs import evaluations as jobs
    from contactlake.plans.loading import partitioned_load
    root = f"{data_dir}/odd"
    typed = eval_plan.parse(eval_plan.preprocess(spark.read.parquet(f"{root}/evaluation_documents.parquet")),
                            dt.datetime(2024, 5, 31, 23, 59, 59))
    target = new_table_name("partitioned_dry_run")
    result = partitioned_load(spark, typed, "evaluation_id", eval_plan.latest_evaluations, merge.upsert,
                              target, jobs.PARTITION, jobs.first_folder_date,
                              dry_run=True)
    assert not result.written and result.target.count() == 0
    assert spark.table(f"{target}_staging").count() > 0


def test_json_file_stream_reads_each_file_once(spark, raw_tree):
    from contactlake.plans.zone import read_zone
    from contactlake.session import pack_small_files
    from contactlake.streaming import files
    pack_small_files(spark, 64 * 1024 * 1024, 1024 * 1024)
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == str(64 * 1024 * 1024)
    work = new_work_folder(spark, "json-stream")

    def run():
        query = files.start_preprocess(files.json_file_stream(spark, raw_tree), eval_plan.preprocess,
                                       f"{work}/zone", f"{work}/checkpoint", require_lineage=True)
        query.awaitTermination()
        return sorted(r["evaluationId"] for r in read_zone(spark, f"{work}/zone", eval_plan.ZONE_COLUMNS).collect())

    assert run() == ["e-1", "e-2", "e-3"]
    # Made-up late delivery for the test.
    _write(f"{raw_tree}/2024/05/21/late.json", [json.dumps({"evaluationId": "e-7", "metadata": {}})])
    assert run() == ["e-1", "e-2", "e-3", "e-7"]
    assert run() == ["e-1", "e-2", "e-3", "e-7"]


def test_register_partitions_merges_schemas_and_finds_new_days(spark):
    work = new_work_folder(spark, "register-test")
    zone = f"{work}/zone"
    first = spark.createDataFrame([("a", "2024", "05", "01")], "v string, year string, month string, day string")
    tables.write_partitioned(first, zone)
    table = tables.register_partitions(spark, "zone_register_test", zone)
    assert table.count() == 1
    later = spark.createDataFrame([("b", 7, "2024", "05", "02")], "v string, n int, year string, month string, day string")
    tables.write_partitioned(later, zone)
    table = tables.register_partitions(spark, "zone_register_test", zone)
    assert table.count() == 2
    merged = spark.read.option("mergeSchema", "true").parquet(zone)
    assert "n" in merged.columns


def test_columns_like(spark, data_dir):
    from contactlake.operators.quality import columns_like
    table = spark.read.parquet(f"{data_dir}/sf0.001/contact_table.parquet")
    rows = columns_like(spark, table, "%hierarchy%").collect()
    assert [r["column_name"] for r in rows] == ["agent_hierarchy_groups"] + [
        f"agent_hierarchy_level_{i}_group_name" for i in range(1, 6)]
    assert rows[0]["ordinal_position"] == 121 and rows[0]["data_type"] == "string"


def test_every_reader_names_a_file_alike(spark):
    from contactlake.sources import documents
    from contactlake.streaming import files
    folder = new_work_folder(spark, "file-names")
    # A made-up file whose name has a blank, a plus sign and an accent.
    name = "a b+\u00e9.json"
    place = folder.removeprefix("file:") + "/2024/05/01"
    os.makedirs(place)
    with open(f"{place}/{name}", "w") as out:
        out.write("{}")
    query = (files.json_file_stream(spark, folder).writeStream.format("memory").queryName("file_names").trigger(availableNow=True).start())
    query.awaitTermination()
    found = [documents.read_json_tree(spark, folder), documents.read_file_tree(spark, folder), spark.table("file_names")]
    assert [df.first()["source_file"].endswith(f"2024/05/01/{name}") for df in found] == [True] * 3
