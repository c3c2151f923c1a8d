"""The four load rules against the survival table, and replay properties."""

import datetime as dt

import pytest

from contactlake.operators import merge

T = dt.datetime(2024, 1, 2, 10)
LATER, EARLIER = T + dt.timedelta(hours=1), T - dt.timedelta(hours=1)

# (key, target time, batch time); "absent" means the side lacks the key.
CASES = {
    "k_batch_only": ("absent", T),
    "k_target_only": (T, "absent"),
    "k_later": (T, LATER),
    "k_equal": (T, T),
    "k_earlier": (T, EARLIER),
    "k_batch_null": (T, None),
    "k_target_null": (None, T),
    "k_both_null": (None, None),
}

# Expected surviving sides per rule: "t", "b" or "tb" (both kept).
EXPECTED = {
    "insert_new": {"k_batch_only": "b", "k_target_only": "t", "k_later": "t", "k_equal": "t",
                   "k_earlier": "t", "k_batch_null": "t", "k_target_null": "t", "k_both_null": "t"},
    "append_versions": {"k_batch_only": "b", "k_target_only": "t", "k_later": "tb", "k_equal": "t",
                        "k_earlier": "tb", "k_batch_null": "tb", "k_target_null": "tb", "k_both_null": "t"},
    "merge_newer": {"k_batch_only": "b", "k_target_only": "t", "k_later": "b", "k_equal": "t",
                    "k_earlier": "t", "k_batch_null": "t", "k_target_null": "b", "k_both_null": "b"},
    "upsert": {"k_batch_only": "b", "k_target_only": "t", "k_later": "b", "k_equal": "b",
               "k_earlier": "b", "k_batch_null": "b", "k_target_null": "b", "k_both_null": "b"},
}

SCHEMA = "k string, ts timestamp_ntz, side string"


def frames(spark):
    target = [(k, t, "t") for k, (t, _) in CASES.items() if t != "absent"]
    batch = [(k, b, "b") for k, (_, b) in CASES.items() if b != "absent"]
    return spark.createDataFrame(target, SCHEMA), spark.createDataFrame(batch, SCHEMA)


def apply(rule, target, batch):
    if rule == "append_versions":
        return merge.append_versions(target, batch, "k", "ts")
    if rule == "merge_newer":
        return merge.merge_newer(target, batch, "k", "ts")
    return getattr(merge, rule)(target, batch, "k")


@pytest.mark.parametrize("rule", list(EXPECTED))
def test_survival_table(spark, rule):
    target, batch = frames(spark)
    out = apply(rule, target, batch)
    assert out.columns == ["k", "ts", "side"]
    got = {}
    for row in out.collect():
        got[row["k"]] = "".join(sorted(got.get(row["k"], "") + row["side"], reverse=True))
    assert got == EXPECTED[rule]


@pytest.mark.parametrize("rule", list(EXPECTED))
def test_replaying_a_batch_changes_nothing(spark, rule):
    target, batch = frames(spark)
    once = apply(rule, target, batch)
    twice = apply(rule, once, batch)
    assert sorted(map(str, once.collect())) == sorted(map(str, twice.collect()))


def test_merge_newer_final_time_ignores_batch_order(spark):
    rows = [("a", T), ("a", LATER), ("a", EARLIER), ("b", None), ("b", T)]
    empty = spark.createDataFrame([], SCHEMA)
    results = []
    for order in (rows, list(reversed(rows))):
        current = empty
        for k, ts in order:
            current = merge.merge_newer(current, spark.createDataFrame([(k, ts, "x")], SCHEMA), "k", "ts")
        results.append(sorted(str((r["k"], r["ts"])) for r in current.collect()))
    assert results[0] == results[1]
