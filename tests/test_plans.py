"""Physical plans: partial top-1 before the shuffle, partition pruning, no Python UDFs."""

import datetime as dt

from contactlake.jobs import contacts, evaluations
from contactlake.plans import evaluations as eval_plan
from contactlake.plans.zone import read_zone, run_preprocess
from contactlake.session import new_work_folder, read_table
from contactlake.sources import partitions


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_dedupe_limits_before_the_exchange(spark, data_dir):
    text = plan_text(contacts.latest_contacts(spark, f"{data_dir}/sf0.001"))
    assert "WindowGroupLimit" in text
    lines = text.splitlines()
    exchange = next(i for i, line in enumerate(lines) if "Exchange" in line)
    assert any("WindowGroupLimit" in line for line in lines[exchange + 1:])


def test_no_python_udfs_in_plans(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    for df in (contacts.latest_contacts(spark, root), evaluations.latest_evaluations(spark, root)):
        text = plan_text(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_lookback_prunes_partitions(spark, data_dir):
    work = new_work_folder(spark, "plan-test")
    run_preprocess(read_table(spark, f"{data_dir}/sf0.001", "evaluation_documents"), eval_plan.preprocess,
                   f"{work}/zone")
    zone = read_zone(spark, f"{work}/zone", eval_plan.ZONE_COLUMNS)
    recent = zone.filter(partitions.lookback_days(dt.datetime(2024, 5, 20, 12, 30), 1, "Africa/Johannesburg"))
    text = recent._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in text and "PartitionFilters: []" not in text
    days = {(r["year"], r["month"], r["day"]) for r in recent.select("year", "month", "day").collect()}
    assert days <= {("2024", "05", "19"), ("2024", "05", "20")}


def test_flatten_reads_only_needed_columns(spark, data_dir):
    df = contacts.latest_update_per_contact(spark, f"{data_dir}/sf0.001")
    text = plan_text(df)
    read_schema = next(line for line in text.splitlines() if "ReadSchema" in line or "FileScan" in line)
    assert "Attributes" not in read_schema and "MediaStreams" not in read_schema


def test_one_hash_exchange_per_deduplication(spark, data_dir):
    for df in (contacts.latest_contacts(spark, f"{data_dir}/sf0.001"),
               evaluations.latest_evaluations(spark, f"{data_dir}/sf0.001")):
        text = plan_text(df)
        assert text.count("Exchange hashpartitioning") == 1
