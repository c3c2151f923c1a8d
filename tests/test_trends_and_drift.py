"""Concurrent contacts, category trends, schema drift and whole-row reconciliation against plain Python."""

import datetime as dt
import json
import random
from collections import defaultdict

from pyspark.sql import functions as F

from contactlake.functions.json import canonical_json
from contactlake.jobs import analyses, contacts, reports, warehouse
from contactlake.operators import drift, reconcile
from contactlake.operators.concurrency import concurrency
from contactlake.plans import contacts as contact_plan

HALF_HOUR = dt.timedelta(minutes=30)
EPOCH = dt.datetime(1970, 1, 1)


def _plain_concurrency(spans):
    """Every interval looked at on its own."""
    out = {}
    for group, start, end in spans:
        at = EPOCH + (start - EPOCH) // HALF_HOUR * HALF_HOUR
        while at < end:
            inside = [(s, e) for g, s, e in spans if g == group and s < at + HALF_HOUR and e > at]
            moments = [max(s, at) for s, _ in inside]
            out[(group, at)] = (len(inside), max(sum(s <= m < e for s, e in inside) for m in moments),
                                round(sum((min(e, at + HALF_HOUR) - max(s, at)).total_seconds() for s, e in inside), 6))
            at += HALF_HOUR
    return out


def _found(df):
    return {(r[0], r[1]): (r[2], r[3], round(r[4], 6)) for r in df.collect()}


def test_concurrency_of_made_up_spans(spark):
    draw, day = random.Random(3), dt.datetime(2024, 5, 1)
    spans = []
    for _ in range(300):
        start = day + dt.timedelta(minutes=draw.choice([0, 15, 30, draw.randrange(3000)]), microseconds=draw.choice([0, 0, 500001]))
        spans.append((draw.choice(["a", "b", None]), start, start + draw.choice([HALF_HOUR, dt.timedelta(microseconds=1), dt.timedelta(minutes=draw.randrange(1, 400))])))
    spans += [("old", dt.datetime(1969, 12, 31, 23, 50), dt.datetime(1970, 1, 1, 0, 10)), ("b", day, day + dt.timedelta(days=9))]
    rows = spark.createDataFrame(spans, "g string, s timestamp_ntz, e timestamp_ntz")
    assert _found(concurrency(rows, "g", "s", "e")) == _plain_concurrency(spans)


def test_concurrent_contacts_of_the_loaded_table(spark, data_dir):
    root, times = f"{data_dir}/odd", defaultdict(list)
    for row in spark.read.parquet(f"{root}/contact_table.parquet").select("channel", "contact_id", "initiation_timestamp", "disconnect_timestamp").collect():
        if row[2] and row[3]:
            times[((row[0] or "").strip(" ") or None, row[1])].append(row[2:])
    spans = [(channel, min(s for s, _ in rows), max(e for _, e in rows)) for (channel, _), rows in times.items()]
    assert _found(reports.concurrent_contacts(spark, root)) == _plain_concurrency([span for span in spans if span[1] < span[2]])


def test_category_trends_equal_a_plain_count(spark, data_dir):
    root = f"{data_dir}/odd"
    totals, seen = defaultdict(int), defaultdict(list)
    for row in analyses.latest_analyses(spark, root).select("year", "month", "day", "categories", "conversationcharacteristics").collect():
        date = "-".join(row[:3])
        totals[date] += 1
        mood = json.loads(row[4] or "{}")
        for step in ("Sentiment", "OverallSentiment", "CUSTOMER"):
            mood = mood.get(step) if isinstance(mood, dict) else None
        mood = mood if isinstance(mood, (int, float)) and not isinstance(mood, bool) else None
        names = json.loads(row[3] or "{}").get("MatchedCategories") or []
        for name in {name.strip(" ") for name in names if isinstance(name, str)} - {""}:
            seen[(date, name)].append(mood)
    want = {}
    for (date, name), moods in seen.items():
        known = [m for m in moods if m is not None]
        want[(date, name)] = (len(moods), round(len(moods) / totals[date], 9), round(sum(known) / len(known), 9) if known else None)
    got = {(r[0], r[1]): (r[2], round(r[3], 9), None if r[4] is None else round(r[4], 9)) for r in reports.category_trends(spark, root).collect()}
    assert got == want and want


def _walk(path, value):
    kinds = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null", int: "integer", float: "double"}
    items = value.items() if isinstance(value, dict) else enumerate(value) if isinstance(value, list) else ()
    for name, item in items:
        below = f"{path}['{name}']" if isinstance(value, dict) else f"{path}[*]"
        yield below, kinds[type(item)]
        yield from _walk(below, item)


def test_drift_of_planted_types(spark):
    # Made-up bodies: a field that changes its type, repeated rows, a file with two rows, and text that is not JSON.
    rows = [("a", '{"x": 1, "y": [{"z": "1"}, null]}', "2024", "05", "02"), ("b", '{"x": 1.0, "y": []}', "2024", "05", "01"),
            ("b", '{"x": 1e2, "é.\'": {"x": true}}', "2024", "05", "01"), ("c", '{"x": "{\\"q\\": 1}"}', "2024", "04", "30"), ("d", "{broken", "2024", "01", "01")]
    schema = "source_file string, body string, year string, month string, day string"
    want = defaultdict(lambda: ["9", set()])
    for file, body, *date in rows[:-1]:
        for found in _walk("$", json.loads(body)):
            want[found] = [min(want[found][0], "-".join(date)), want[found][1] | {file}]
    expected = {key: (first, len(files)) for key, (first, files) in want.items()}
    for repeats in (1, 3):
        found = drift.schema_drift(spark.createDataFrame(rows * repeats, schema)).collect()
        assert {(r[0], r[1]): (r[2], r[3]) for r in found} == expected
    assert drift.schema_drift(spark.createDataFrame([], schema)).collect() == []


def test_json_forms(spark):
    # Made-up JSON: order, blanks, NULL members at every place, and strings that look like members.
    same = ['{"b": 1, "a": {"x": null, "y": [null, {"k": null}]}}', '{"a":{"y":[null,{}]},"b":1}', '{"n":null,"a":{"y":[null,{"k":null,"l":null}]},"m":null,"b":1,"z":null}']
    other = ['{"a":{"y":[{}]},"b":1}', '{"a":"\\"n\\":null","b":1}', "null", "not JSON", None]
    rows = spark.createDataFrame([(t,) for t in same + other], "t string").select(canonical_json(F.col("t"))).collect()
    forms = [row[0] for row in rows]
    assert len(set(forms[:3])) == 1 and len(set(forms)) == 1 + len(other)
    assert json.loads(forms[4]) == json.loads(other[1]) and forms[-2:] == other[-2:]


def test_whole_rows_with_planted_faults(spark):
    # Made-up rows: equal, repeated, one of two copies changed, a changed name, NULL against blank, and rows of one side only.
    schema = "id string, name string, at timestamp_ntz, doc string, n long"
    t, later = dt.datetime(2024, 5, 1, 10, 0, 0, 5), dt.datetime(2024, 5, 1, 10, 0, 0)
    source = [("same", "x", t, '{"a":1}', 1), ("twice", "x", t, "null", None), ("name", "x", t, "null", 1), ("null", None, None, "null", 1), ("new", "x", t, "null", 1),
              ("moved", None, t, "null", 5)]
    loaded = [("same", "x", later, '{ "b":null, "a": 1}', 1), ("same", "x", later, '{"a":1}', 1), ("twice", "x", t, "null", None), ("twice", "x", t, "[]", 2),
              ("name", "y", t, "null", 1), ("null", "", None, "null", 1), ("gone", "x", t, "null", 1), ("moved", "5", t, "null", None)]
    names = ["name", "at", "doc", "n"]
    a, b = (reconcile.comparable_rows(spark.createDataFrame(rows, schema), "id", names, ["doc"]) for rows in (source, loaded))
    keys = reconcile.differing_keys(a, b, "id")
    assert {tuple(r) for r in keys.collect()} == {("twice", "ROW_MISMATCH"), ("name", "ROW_MISMATCH"), ("null", "ROW_MISMATCH"), ("moved", "ROW_MISMATCH"),
                                                  ("new", "MISSING_FROM_FLATTENED"), ("gone", "EXTRA_IN_FLATTENED")}
    found = reconcile.differing_columns(a, b, keys.where("status = 'ROW_MISMATCH'"), "id", names).collect()
    assert {r[0]: r[1] for r in found} == {"twice": ["doc", "n"], "name": ["name"], "null": ["name"], "moved": ["name", "n"]}


def test_whole_rows_of_the_loaded_table(spark, data_dir):
    root = f"{data_dir}/odd"

    def dropped(value):
        if isinstance(value, dict):
            return {k: dropped(v) for k, v in value.items() if v is not None}
        return [dropped(v) for v in value] if isinstance(value, list) else value

    def plain(row):
        out = {}
        for name, value in row.asDict().items():
            if name in contact_plan.JSON_COLUMNS and value is not None:
                value = json.dumps(dropped(json.loads(value)), sort_keys=True)
            out[name] = value.replace(microsecond=0) if isinstance(value, dt.datetime) else value
        return out

    source = {row["contact_id"]: plain(row) for row in contacts.latest_contacts(spark, root).collect()}
    table = spark.read.parquet(f"{root}/contact_table.parquet")
    want = {key: ("MISSING_FROM_FLATTENED", ()) for key in source}
    differing = defaultdict(set)
    for row in map(plain, table.collect()):
        key = row["contact_id"]
        if key not in source:
            want[key] = ("EXTRA_IN_FLATTENED", ())
            continue
        differing[key] |= {name for name in row if name not in ("source_file", "etl_loaded_timestamp") and row[name] != source[key][name]}
        want[key] = ("ROW_MISMATCH", tuple(name for name in table.columns if name in differing[key]))
    want = {key: value for key, value in want.items() if value != ("ROW_MISMATCH", ())}
    assert {r[0]: (r[1], tuple(r[2])) for r in warehouse.reconcile_rows(spark, root).collect()} == want


def test_late_hours_of_made_up_deliveries(spark, data_dir):
    hour = dt.datetime(2024, 5, 3, 7)
    record = spark.read.parquet(f"{data_dir}/sf0.001/contact_records.parquet").limit(1).drop("year", "month", "day", "hour", "source_file", "ContactId")
    # Made-up deliveries: folder hour, arrival in hours after it, file and contact.
    rows = [(hour, 24, "f1", "a"), (hour, 25, "f2", " a "), (hour, 25, "f2", " a "), (hour, 40, "f3", " "), (hour, -3, "f4", "b"),
            (hour + dt.timedelta(hours=1), 24, "f5", "c")]
    made = spark.createDataFrame([(f"{h:%Y}", f"{h:%m}", f"{h:%d}", f"{h:%H}", h + dt.timedelta(hours=late), file, contact) for h, late, file, contact in rows],
                                 "year string, month string, day string, hour string, arrived timestamp_ntz, source_file string, ContactId string")
    found = contacts.late_hours(record.crossJoin(made), "arrived").collect()
    assert [tuple(r) for r in found] == [(hour, 3, 2, 1, hour + dt.timedelta(hours=40))]
