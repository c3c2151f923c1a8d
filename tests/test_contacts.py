"""Contact flattening and version selection on built rows and on the odd tables."""

import datetime as dt

from pyspark.sql import functions as F

from contactlake.functions import wall_time_literal
from contactlake.jobs import contacts as jobs
from contactlake.jobs import streams
from contactlake.operators.dedupe import keep_first
from contactlake.plans import contacts as plan
from contactlake.session import new_table_name, new_work_folder
from tests.compare import loaded_copy

AS_OF = dt.datetime(2024, 5, 31, 23, 59, 59)


def test_flatten_resolves_case_and_fills_missing(spark):
    # Made-up contact documents: lower-case key field, no Agent at all, hierarchy as an array of one.
    schema = ("contactid string, LastUpdateTimestamp string, source_file string, "
              "Queue struct<ARN:string, Name:string, Duration:string>, "
              "Extra struct<HierarchyGroups: array<struct<Level1: struct<GroupName:string>>>>")
    rows = [(" c-1 ", "2024-01-02T10:00:00Z", "f1", (" arn ", "  ", "12.7"), ([((" Sales ",),)],))]
    flat = plan.flatten_contacts(spark.createDataFrame(rows, schema), AS_OF)
    assert flat.columns == plan.CONTACT_COLUMN_NAMES
    row = flat.collect()[0]
    assert row["contact_id"] == "c-1"
    assert row["agent_arn"] is None and row["agent_hierarchy_groups"] == "null"
    assert row["queue_arn"] == "arn" and row["queue_name"] is None and row["queue_duration"] == 12
    assert row["last_update_timestamp"] == dt.datetime(2024, 1, 2, 10)
    assert row["etl_loaded_timestamp"] == AS_OF
    assert row["references_data"] == "null"


def test_hierarchy_array_of_one(spark):
    schema = "ContactId string, source_file string, Agent struct<HierarchyGroups: array<struct<Level1: struct<GroupName:string>, Level2: struct<GroupName:string>>>>"
    rows = [("c", "f", ([((" Sales ",), (" ",))],))]
    flat = plan.flatten_contacts(spark.createDataFrame(rows, schema), AS_OF)
    row = flat.collect()[0]
    assert row["agent_hierarchy_level_1_group_name"] == "Sales"
    assert row["agent_hierarchy_level_2_group_name"] is None
    assert row["agent_hierarchy_level_3_group_name"] is None


def test_flatten_matches_loaded_table_schema(spark, data_dir):
    for folder in ("sf0.001", "odd"):
        flat = jobs.flatten_contacts(spark, f"{data_dir}/{folder}")
        table = spark.read.parquet(f"{data_dir}/{folder}/contact_table.parquet")
        assert [(f.name, f.dataType) for f in flat.schema] == [(f.name, f.dataType) for f in table.schema]


def _versions(spark, rows):
    schema = ("contact_id string, last_update_timestamp timestamp_ntz, source_file string, "
              "etl_loaded_timestamp timestamp_ntz, agent_arn string, agent_username string, "
              "agent_routing_profile_name string, queue_arn string, queue_name string, queue_duration bigint")
    return spark.createDataFrame(rows, schema)


def test_same_time_more_complete_version_wins(spark):
    t = dt.datetime(2024, 1, 2, 10)
    full = ("c", t, "f1", AS_OF, "a", "u", "r", "q", "n", 5)
    sparse = ("c", t, "f2", AS_OF, None, None, None, "q", "n", 5)
    out = plan.dedupe_complete_versions(_versions(spark, [sparse, full])).collect()
    assert len(out) == 1 and out[0]["source_file"] == "f1"


def test_newer_sparse_version_beats_older_complete(spark):
    t = dt.datetime(2024, 1, 2, 10)
    older = ("c", t, "f1", AS_OF, "a", "u", "r", "q", "n", 5)
    newer = ("c", t + dt.timedelta(minutes=1), "f2", AS_OF, None, None, None, None, None, None)
    null_time = ("c", None, "f3", AS_OF, "a", "u", "r", "q", "n", 5)
    out = plan.latest_contacts(_versions(spark, [older, newer, null_time])).collect()
    assert [r["source_file"] for r in out] == ["f2"]


def test_fused_window_equals_two_steps(spark, data_dir):
    for folder in ("sf0.001", "odd"):
        flat = jobs.flatten_contacts(spark, f"{data_dir}/{folder}")
        fused = plan.latest_contacts(flat)
        step = keep_first(plan.dedupe_complete_versions(flat), ["contact_id"],
                          [F.col("last_update_timestamp").desc_nulls_last(),
                           plan.completeness_score().desc(), F.col("source_file").desc_nulls_last()])
        key = ["contact_id", "last_update_timestamp", "source_file"]
        assert sorted(map(str, fused.select(key).collect())) == sorted(map(str, step.select(key).collect()))


def test_latest_update_per_contact_brute_force(spark, data_dir):
    root = f"{data_dir}/odd"
    flat = jobs.flatten_contacts(spark, root).select("contact_id", "last_update_timestamp").collect()
    want = {}
    for r in flat:
        if r["contact_id"] is None:
            continue
        best, n = want.get(r["contact_id"], (None, 0))
        ts = r["last_update_timestamp"]
        want[r["contact_id"]] = (ts if best is None or (ts is not None and ts > best) else best, n + 1)
    got = {r["contact_id"]: (r["expected_timestamp"], r["record_count"])
           for r in jobs.latest_update_per_contact(spark, root).collect()}
    assert got == want


def test_local_times_are_two_hours_ahead(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    utc = jobs.contact_timestamps(spark, root).collect()
    local = jobs.local_times(spark, root).collect()
    for a, b in zip(utc, local):
        for c in plan.TIMESTAMP_COLUMNS:
            assert (a[c] is None and b[c] is None) or b[c] - a[c] == dt.timedelta(hours=2)


def test_approx_daily_contacts_within_five_percent(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    flat = jobs.flatten_contacts(spark, root).filter("contact_id is not null and initiation_timestamp is not null")
    exact = {(r[0], r[1]): r[2] for r in flat.groupBy(F.to_date("initiation_timestamp"), "channel")
             .agg(F.count_distinct("contact_id")).collect()}
    approx = {(r[0], r[1]): r[2] for r in jobs.approx_daily_contacts(spark, root).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_history_dedupe_by_file_only(spark):
    t = dt.datetime(2024, 1, 2, 10)
    full = ("c", t, "f1", AS_OF, "a", "u", "r", "q", "n", 5)
    sparse = ("c", t, "f2", AS_OF, None, None, None, None, None, None)
    other = ("c", None, "f0", AS_OF, None, None, None, None, None, None)
    out = plan.dedupe_versions(_versions(spark, [full, sparse, other])).collect()
    assert sorted(r["source_file"] for r in out) == ["f0", "f2"]


def test_backfill_reads_only_its_window(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    loaded = spark.read.parquet(f"{root}/contact_table.parquet")
    backfilled = jobs.backfill_contacts(spark, root, loaded_copy(spark, root), start=dt.datetime(2024, 5, 30), hours=48)
    new_rows = backfilled.filter(F.col("etl_loaded_timestamp") == wall_time_literal(AS_OF)).collect()
    assert new_rows, "the window holds deliveries"
    assert all(r["source_file"] >= "raw/ctr/2024/05/30" for r in new_rows)
    assert backfilled.count() >= loaded.count()


def test_local_time_load_shifts_times(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    utc = {r["contact_id"]: r for r in jobs.load_contacts(spark, root, loaded_copy(spark, root)).collect()}
    local = {r["contact_id"]: r for r in jobs.load_contacts(spark, root, loaded_copy(spark, root), tz="Africa/Johannesburg").collect()}
    shifted = [k for k, r in local.items()
               if r["etl_loaded_timestamp"] == AS_OF + dt.timedelta(hours=2) and r["initiation_timestamp"]]
    assert shifted
    for k in shifted:
        if utc[k]["etl_loaded_timestamp"] == AS_OF:
            assert local[k]["initiation_timestamp"] - utc[k]["initiation_timestamp"] == dt.timedelta(hours=2)


def test_trace_contact_equals_stage_by_stage(spark, data_dir):
    for folder in ("sf0.01", "odd"):
        root = f"{data_dir}/{folder}"
        flat = jobs.flatten_contacts(spark, root)
        wanted = jobs.settings.TRACE_CONTACT_ID
        mine = flat.filter(F.col("contact_id") == wanted)
        stages = [("source", mine), ("flattened", mine), ("deduplicated", plan.dedupe_complete_versions(mine)),
                  ("latest", plan.latest_contacts(mine))]
        want = []
        for stage, frame in stages:
            want += [(stage, r["contact_id"], r["last_update_timestamp"], r["source_file"], r["score"])
                     for r in frame.select("*", plan.completeness_score().alias("score")).collect()]
        got = [tuple(r) for r in jobs.trace_contact(spark, root).collect()]
        assert sorted(map(str, got)) == sorted(map(str, want))
        order = {"source": 0, "flattened": 1, "deduplicated": 2, "latest": 3}
        assert [order[r[0]] for r in got] == sorted(order[r[0]] for r in got)


def test_hierarchy_levels_from_json_text(spark):
    # Made-up contact rows whose hierarchy arrives as JSON text instead of a struct.
    schema = "ContactId string, source_file string, Agent struct<HierarchyGroups: string>"
    rows = [("c1", "f", ('{"Level1":{"GroupName":" Sales "},"Level3":{"GroupName":"  "}}',)),
            ("c2", "f", ('[{"Level2":{"GroupName":"North"}}]',)),
            ("c3", "f", ('{"Level1":',)), ("c4", "f", ("null",)), ("c5", "f", None)]
    flat = plan.flatten_contacts(spark.createDataFrame(rows, schema), AS_OF, ["contact_id"] + plan.LEVEL_COLUMNS)
    got = {r["contact_id"]: tuple(r)[1:] for r in flat.collect()}
    assert got["c1"] == ("Sales", None, None, None, None)
    assert got["c2"] == (None, "North", None, None, None)
    assert got["c3"] == got["c4"] == got["c5"] == (None,) * 5


def _key_rows(rows):
    return sorted(str((r["contact_id"], r["last_update_timestamp"], r["source_file"])) for r in rows)


def test_load_contacts_matches_newer_wins_by_hand(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    target = spark.read.parquet(f"{root}/contact_table.parquet").collect()
    batch = {r["contact_id"]: r for r in jobs.latest_contacts(spark, root).collect()}
    want, seen = [], set()
    for t in target:
        b = batch.get(t["contact_id"])
        seen.add(t["contact_id"])
        newer = b is not None and (t["last_update_timestamp"] is None or (
            b["last_update_timestamp"] is not None and b["last_update_timestamp"] > t["last_update_timestamp"]))
        want.append(b if newer else t)
    want += [b for k, b in batch.items() if k not in seen]
    assert _key_rows(jobs.load_contacts(spark, root, loaded_copy(spark, root)).collect()) == _key_rows(want)


def test_load_contact_history_appends_unseen_versions(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    target = spark.read.parquet(f"{root}/contact_table.parquet").collect()
    versions = {(r["contact_id"], r["last_update_timestamp"]) for r in target}
    batch = jobs.dedupe_complete_versions(spark, root).collect()
    want = list(target) + [b for b in batch if (b["contact_id"], b["last_update_timestamp"]) not in versions]
    assert _key_rows(jobs.load_contact_history(spark, root, loaded_copy(spark, root)).collect()) == _key_rows(want)


def _files(spark, target, where="true"):
    return set(spark.table(target).where(where).inputFiles())


def test_contact_in_two_partitions_leaves_no_stale_row_and_others_keep_their_files(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    newest = jobs.latest_contacts(spark, root).filter("initiation_timestamp IS NOT NULL").limit(1).collect()[0]
    old = dt.datetime(2001, 1, 1)
    # Made-up rows: the contact was loaded under two start dates, another one under a third.
    rows = spark.createDataFrame([(newest["contact_id"], dt.datetime(2001, 1, 2)), (newest["contact_id"], dt.datetime(2001, 1, 3)),
                                  ("another contact", dt.datetime(2001, 1, 4))], "contact_id string, initiation_timestamp timestamp_ntz")
    loaded = spark.read.parquet(f"{root}/contact_table.parquet").limit(0).unionByName(
        rows.withColumn("last_update_timestamp", wall_time_literal(old)), allowMissingColumns=True)
    target = jobs.create_target(loaded, new_table_name("two_partitions"))
    untouched = _files(spark, target, "partition_date = '2001-01-04'")
    result = jobs.load_contacts(spark, root, target)
    assert {r[0] for r in result.filter(F.col("contact_id") == newest["contact_id"]).select("last_update_timestamp").collect()} \
        == {newest["last_update_timestamp"]}
    assert untouched and _files(spark, target, "partition_date = '2001-01-04'") == untouched


def test_history_load_keeps_every_file_and_replays_to_nothing(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    target = loaded_copy(spark, root)
    before = _files(spark, target)
    first = jobs.load_contact_history(spark, root, target).count()
    assert before < _files(spark, target)
    assert jobs.load_contact_history(spark, root, target).count() == first


def test_stream_resumes_from_its_checkpoint_and_stamps_its_own_time(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    target, checkpoint = loaded_copy(spark, root), new_work_folder(spark, "stream-checkpoint")
    started = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    streamed = streams.stream_contacts_merge(spark, root, target, checkpoint)
    times = streamed.agg(F.max("etl_loaded_timestamp"), F.count("*")).first()
    assert times[0] >= started
    files = _files(spark, target)
    again = streams.stream_contacts_merge(spark, root, target, checkpoint)
    assert again.count() == times[1] and _files(spark, target) == files
