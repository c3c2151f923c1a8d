"""Whole loads, replays and stream restarts over the odd tables."""

from contactlake.jobs import analyses, evaluations, streams
from contactlake.operators import merge
from contactlake.plans import analyses as analysis_plan
from contactlake.plans import evaluations as eval_plan
from contactlake.plans.loading import staged_load
from contactlake.session import new_table_name, new_work_folder
from tests.compare import as_multiset, loaded_copy, spark_rows


def test_load_evaluations_equals_latest(spark, data_dir):
    root = f"{data_dir}/odd"
    loaded = evaluations.load_evaluations(spark, root)
    latest = evaluations.latest_evaluations(spark, root).select(*eval_plan.EVALUATION_COLUMN_NAMES)
    assert as_multiset(spark_rows(loaded)) == as_multiset(spark_rows(latest))


def test_load_analyses_equals_latest_and_second_run_adds_nothing(spark, data_dir):
    root = f"{data_dir}/odd"
    loaded = analyses.load_analyses(spark, root)
    latest = analyses.latest_analyses(spark, root).select(*analysis_plan.ANALYSIS_COLUMNS)
    assert as_multiset(spark_rows(loaded)) == as_multiset(spark_rows(latest))
    target = new_table_name("replay_test")
    typed = analysis_plan.fields(analysis_plan.preprocess(spark.read.parquet(f"{root}/analysis_documents.parquet")),
                                 eval_plan_as_of())
    for _ in range(2):
        result = staged_load(spark, typed, "contact_id", analysis_plan.latest_analyses, merge.insert_new,
                             target, insert_only=True)
    assert result.target.count() == latest.count()


def eval_plan_as_of():
    from contactlake.jobs import settings
    return settings.AS_OF


def test_upsert_replay_keeps_target(spark, data_dir):
    root = f"{data_dir}/odd"
    typed = eval_plan.parse(eval_plan.preprocess(spark.read.parquet(f"{root}/evaluation_documents.parquet")),
                            eval_plan_as_of())
    target = new_table_name("upsert_replay")
    first = staged_load(spark, typed, "evaluation_id", eval_plan.latest_evaluations, merge.upsert, target)
    before = as_multiset(spark_rows(first.target))
    second = staged_load(spark, typed, "evaluation_id", eval_plan.latest_evaluations, merge.upsert, target)
    assert as_multiset(spark_rows(second.target)) == before


def test_empty_batch_writes_nothing(spark):
    typed = spark.createDataFrame([(None, "x")], "evaluation_id string, v string")
    result = staged_load(spark, typed, "evaluation_id", lambda df: df, merge.upsert, new_table_name("empty_batch"))
    assert not result.written and result.target.count() == 0


def test_streamed_zones_equal_batch_zones(spark, data_dir):
    root = f"{data_dir}/odd"
    streamed = streams.stream_evaluation_files(spark, root)
    batch = evaluations.preprocess_evaluations(spark, root)
    assert as_multiset(spark_rows(streamed)) == as_multiset(spark_rows(batch))
    streamed_cl = streams.stream_analysis_files(spark, root)
    batch_cl = analyses.preprocess_analyses(spark, root)
    assert as_multiset(spark_rows(streamed_cl)) == as_multiset(spark_rows(batch_cl))


def test_stream_upsert_key_set(spark, data_dir):
    root = f"{data_dir}/odd"
    keys = {r[0] for r in streams.stream_evaluations_upsert(spark, root).select("evaluation_id").collect()}
    want = {r[0] for r in evaluations.latest_evaluations(spark, root).select("evaluation_id").collect()}
    assert keys == want


def test_lineage_guard_refuses_to_write(spark):
    import pytest
    from contactlake.plans.zone import LineageError, run_preprocess
    from contactlake.sources.tables import read_or_empty
    # Made-up zone rows whose source file is blank.
    blank = spark.createDataFrame([("e-1", " ", "2024", "05", "01")],
                                  "evaluationId string, source_file string, year string, month string, day string")
    docs = spark.createDataFrame([], "source_file string, body string")
    work = new_work_folder(spark, "lineage-test")
    with pytest.raises(LineageError):
        run_preprocess(docs, lambda _docs: blank, f"{work}/zone", require_lineage=True)
    assert read_or_empty(spark, f"{work}/zone", blank.schema).count() == 0


def test_stream_contacts_merge_equals_batch_load(spark, data_dir):
    from contactlake.jobs import contacts
    root = f"{data_dir}/odd"
    streamed = streams.stream_contacts_merge(spark, root, loaded_copy(spark, root)).select("contact_id", "last_update_timestamp")
    batch = contacts.load_contacts(spark, root, loaded_copy(spark, root)).select("contact_id", "last_update_timestamp")
    assert as_multiset(spark_rows(streamed)) == as_multiset(spark_rows(batch))


def test_late_file_is_picked_up_once(spark, data_dir):
    from contactlake.plans.zone import read_zone
    from contactlake.streaming import files
    docs = spark.read.parquet(f"{data_dir}/odd/evaluation_documents.parquet")
    early = docs.filter("source_file < 'ce-raw/2024/05/16'")
    late = docs.filter("source_file >= 'ce-raw/2024/05/16'")
    work = new_work_folder(spark, "late-file")
    early.write.parquet(f"{work}/incoming/batch-1")

    def run():
        query = files.start_preprocess(files.document_stream(spark, f"{work}/incoming", "*.parquet", recursive=True),
                                       eval_plan.preprocess, f"{work}/zone", f"{work}/checkpoint")
        query.awaitTermination()
        return read_zone(spark, f"{work}/zone", eval_plan.ZONE_COLUMNS)

    first = spark_rows(run())
    assert as_multiset(first) == as_multiset(spark_rows(eval_plan.preprocess(early)))
    late.write.parquet(f"{work}/incoming/batch-2")
    second = spark_rows(run())
    assert as_multiset(second) == as_multiset(spark_rows(eval_plan.preprocess(docs)))
    assert as_multiset(spark_rows(run())) == as_multiset(second)


def test_partitioned_load_rewrites_only_touched_partitions(spark, data_dir):
    from pyspark.sql import functions as F
    from contactlake.jobs import evaluations as jobs
    from contactlake.plans.loading import partitioned_load
    root = f"{data_dir}/odd"
    zone = eval_plan.preprocess(spark.read.parquet(f"{root}/evaluation_documents.parquet"))
    early = eval_plan.parse(zone.filter("concat(year, month, day) <= '20240515'"), eval_plan_as_of())
    late = eval_plan.parse(zone.filter("concat(year, month, day) > '20240515'"), eval_plan_as_of())
    target = new_table_name("partitioned_load")

    def load(batch):
        return partitioned_load(spark, batch, "evaluation_id", eval_plan.latest_evaluations, merge.upsert,
                                target, jobs.PARTITION, jobs.first_folder_date).target

    def listing():
        out = {}
        for file in sorted(spark.table(target).inputFiles()):
            out.setdefault(file.split("/")[-2], []).append(file)
        return out

    load(early)
    before = listing()
    batch_ids = {r[0] for r in eval_plan.latest_evaluations(late).select("evaluation_id").collect()}
    result = load(late)
    touched = {f"{jobs.PARTITION}={r[0]}" for r in result.filter(F.col("evaluation_id").isin(list(batch_ids)))
               .select(jobs.PARTITION).distinct().collect()}
    after = listing()
    for name, files in before.items():
        if name not in touched:
            assert after[name] == files
    want = merge.upsert(eval_plan.latest_evaluations(early), eval_plan.latest_evaluations(late), "evaluation_id")
    got = result.drop(jobs.PARTITION)
    assert as_multiset(spark_rows(got.select(*want.columns))) == as_multiset(spark_rows(want))
    keys = [r[0] for r in got.select("evaluation_id").collect()]
    assert len(keys) == len(set(keys))


def test_observed_counts_equal_a_separate_count(spark, data_dir):
    from contactlake.plans.loading import batch_counts, stage_batch
    root = f"{data_dir}/odd"
    typed = eval_plan.parse(eval_plan.preprocess(spark.read.parquet(f"{root}/evaluation_documents.parquet")),
                            eval_plan_as_of())
    staged, metrics = stage_batch(typed, "evaluation_id", eval_plan.latest_evaluations, new_table_name("observed_counts"))
    assert metrics == batch_counts(typed, "evaluation_id")
    assert staged.count() == metrics["distinct_keys"]
