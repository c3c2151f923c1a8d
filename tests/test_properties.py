"""Property tests: timestamp round trips and load-rule laws on generated batches."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from contactlake.functions import strict_instant, utc_wall_time
from contactlake.operators import merge

SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

moments = st.datetimes(min_value=dt.datetime(2000, 1, 1), max_value=dt.datetime(2099, 12, 31))
offsets = st.integers(min_value=-14 * 4, max_value=14 * 4).map(lambda q: q * 15)


def _render(moment: dt.datetime, offset_minutes: int, style: int) -> str:
    local = moment + dt.timedelta(minutes=offset_minutes)
    sign = "-" if offset_minutes < 0 else "+"
    hh, mm = divmod(abs(offset_minutes), 60)
    base = local.strftime("%Y-%m-%dT%H:%M:%S") + (f".{local.microsecond:06d}" if local.microsecond else "")
    if style == 0:
        return base + (f"{sign}{hh:02d}:{mm:02d}" if offset_minutes else "Z")
    if style == 1:
        return base + f"{sign}{hh:02d}{mm:02d}"
    return base.replace("T", " ") + (f"{sign}{hh:02d}:{mm:02d}" if offset_minutes else "")


@SETTINGS
@given(st.lists(st.tuples(moments, offsets, st.integers(0, 2)), min_size=1, max_size=20))
def test_lenient_and_strict_parse_round_trip(spark, cases):
    texts = [_render(m, o, s) for m, o, s in cases]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(utc_wall_time(F.col("t")).alias("wall"), strict_instant(F.col("t")).alias("instant")).collect()
    for (moment, _, _), row in zip(cases, rows):
        assert row["wall"] == moment
        instant = row["instant"]
        if instant.tzinfo is None:
            instant = instant.replace(tzinfo=dt.timezone.utc)
        assert instant == moment.replace(tzinfo=dt.timezone.utc)


keys = st.sampled_from(["a", "b", "c", "d"])
times = st.one_of(st.none(), st.integers(0, 5).map(lambda h: dt.datetime(2024, 1, 1, h)))
batches = st.lists(st.tuples(keys, times), max_size=8).map(lambda rows: list({k: (k, t) for k, t in rows}.values()))


def _frame(spark, rows, side):
    return spark.createDataFrame([(k, t, side) for k, t in rows], "k string, ts timestamp_ntz, side string")


def _rows(df):
    return sorted(str((r["k"], r["ts"], r["side"])) for r in df.collect())


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(batches, batches)
def test_rules_are_idempotent_and_keep_keys_unique(spark, target_rows, batch_rows):
    target, batch = _frame(spark, target_rows, "t"), _frame(spark, batch_rows, "b")
    for rule in (lambda t, b: merge.upsert(t, b, "k"), lambda t, b: merge.insert_new(t, b, "k"),
                 lambda t, b: merge.merge_newer(t, b, "k", "ts")):
        once = rule(target, batch)
        assert _rows(rule(once, batch)) == _rows(once)
        ks = [r["k"] for r in once.collect()]
        assert len(ks) == len(set(ks)) and set(ks) == {k for k, _ in target_rows} | {k for k, _ in batch_rows}


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(keys, times.filter(lambda t: t is not None)), min_size=1, max_size=5))
def test_newer_wins_final_times_do_not_depend_on_order(spark, versions):
    def run(order):
        current = _frame(spark, [], "t")
        for k, t in order:
            current = merge.merge_newer(current, _frame(spark, [(k, t)], "b"), "k", "ts")
        return sorted((r["k"], r["ts"]) for r in current.collect())
    assert run(versions) == run(list(reversed(versions)))
    latest = {}
    for k, t in versions:
        latest[k] = max(latest.get(k, t), t)
    assert run(versions) == sorted(latest.items())


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=40), min_size=1, max_size=30))
def test_parsers_never_fail_on_junk(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(utc_wall_time(F.col("t")).alias("a"), strict_instant(F.col("t")).alias("b")).collect()
    assert len(rows) == len(texts)


def test_hot_contact_keeps_its_latest_version(spark):
    from contactlake.plans import contacts as plan
    # Made-up versions: one contact holds a third of all rows.
    base = dt.datetime(2024, 5, 1)
    rows = [("hot", base + dt.timedelta(minutes=i), f"f{i:05d}") for i in range(3000)]
    rows += [(f"c{i}", base + dt.timedelta(minutes=i % 7), f"g{i:05d}") for i in range(6000)]
    schema = "contact_id string, last_update_timestamp timestamp_ntz, source_file string"
    flat = spark.createDataFrame(rows, schema).repartition(8)
    for c in plan.COMPLETENESS_FIELDS:
        flat = flat.withColumn(c, F.lit(None).cast("string"))
    flat = flat.withColumn("etl_loaded_timestamp", F.lit(None).cast("timestamp_ntz"))
    latest = plan.latest_contacts(flat)
    got = {r["contact_id"]: r["source_file"] for r in latest.collect()}
    assert len(got) == 6001
    assert got["hot"] == "f02999"
    text = latest._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in text
