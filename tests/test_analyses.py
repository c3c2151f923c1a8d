"""Analysis jobs: sample allow-list, text repair and fingerprint laws."""

import datetime as dt

from pyspark.sql import functions as F

from contactlake.jobs import analyses as jobs
from contactlake.plans import analyses as plan


def test_safe_sample_shows_only_allowed_columns(spark, data_dir):
    rows = jobs.safe_sample_analyses(spark, f"{data_dir}/odd").collect()
    assert 0 < len(rows) <= 10
    assert set(rows[0].asDict()) <= set(plan.SAFE_COLUMNS)
    assert not {"transcript", "participants", "customermetadata"} & set(rows[0].asDict())
    ids = [r["contact_id"] for r in rows]
    assert ids == sorted(ids)


def test_repair_text_is_idempotent_on_real_rows(spark, data_dir):
    once = jobs.repair_text(spark, f"{data_dir}/odd")
    twice = plan.repair_text(once)
    assert sorted(map(str, once.collect())) == sorted(map(str, twice.collect()))


def test_fingerprint_ignores_the_load_clock(spark, data_dir):
    zone = plan.preprocess(spark.read.parquet(f"{data_dir}/odd/analysis_documents.parquet"))
    a = plan.fields(zone, dt.datetime(2024, 5, 31))
    b = plan.fields(zone, dt.datetime(2030, 1, 1))
    fa = sorted(r[0] for r in a.select(plan.fingerprint(a)).collect())
    fb = sorted(r[0] for r in b.select(plan.fingerprint(b)).collect())
    assert fa == fb and all(len(f) == 64 and f == f.lower() for f in fa)
    distinct_rows = a.drop("processed_at").distinct().count()
    assert a.select(plan.fingerprint(a).alias("f")).agg(F.count_distinct("f")).first()[0] == distinct_rows


def test_recent_preprocess_and_lookback_loads_equal_filtered_full_runs(spark, data_dir):
    from contactlake.jobs import evaluations
    from contactlake.plans import evaluations as eval_plan
    from tests.compare import as_multiset, spark_rows
    root = f"{data_dir}/sf0.01"
    days = F.concat("year", "month", "day")
    full = jobs.preprocess_analyses(spark, root)
    recent = jobs.preprocess_analyses_recent(spark, root)
    want = full.filter(days.isin("20240517", "20240518", "20240519", "20240520"))
    assert as_multiset(spark_rows(recent)) == as_multiset(spark_rows(want))
    as_of = dt.datetime(2024, 5, 20, 12, 30)
    lookback = jobs.load_analyses_lookback(spark, root)
    zone = plan.preprocess(spark.read.parquet(f"{root}/analysis_documents.parquet"))
    expected = plan.latest_analyses(plan.fields(zone.filter(days.isin("20240519", "20240520")), as_of))
    assert as_multiset(spark_rows(lookback)) == as_multiset(spark_rows(expected.select(*plan.ANALYSIS_COLUMNS)))
    eval_lookback = evaluations.load_evaluations_lookback(spark, root)
    ezone = eval_plan.preprocess(spark.read.parquet(f"{root}/evaluation_documents.parquet"))
    eexpected = eval_plan.latest_evaluations(eval_plan.parse(ezone.filter(days.isin("20240519", "20240520")), as_of))
    assert as_multiset(spark_rows(eval_lookback)) == \
        as_multiset(spark_rows(eexpected.select(*eval_plan.EVALUATION_COLUMN_NAMES)))
