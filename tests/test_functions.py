import datetime as dt

import pytest
from pyspark.sql import functions as F

from contactlake.functions import (choice_double, clean_text, is_readable, has_path_date, lenient_integer,
                                   map_value, parse_json_list_of_maps, path_day, path_month, path_year,
                                   plain_double, repair_utf8, strict_instant, string_map, utc_wall_time)
from pyspark.sql.types import StringType


def one_column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_clean_text_trims_spaces_only(spark):
    got = one_column(spark, [" a ", "  ", "", "\ta\t", None, "é 😀 "], clean_text)
    assert got == ["a", None, None, "\ta\t", None, "é 😀"]


def test_lenient_timestamps(spark):
    values = ["2024-05-01T10:00:00Z", "2024-05-01T10:00:00.123Z", "2024-05-01 10:00:00",
              "2024-05-01T12:00:00+02:00", "2024-05-01T12:00:00+0200", "2024-05-01", " 2024-05-01T10:00:00Z ",
              "2024-05-00T10:00:00Z", "2024-13-01T10:00:00Z", "not available", "", None]
    got = one_column(spark, values, utc_wall_time)
    ten = dt.datetime(2024, 5, 1, 10, 0, 0)
    assert got == [ten, ten.replace(microsecond=123000), ten, ten, ten, dt.datetime(2024, 5, 1), ten,
                   None, None, None, None, None]


def test_strict_timestamps(spark):
    values = ["2024-01-02T10:00:00+0200", "2024-01-02T10:00:00Z", "2024-01-02 10:00:00", "2024-01-02",
              "YYYY-MM-DDThh:mm:ss.sssZ", "[not submitted]", "2024-13-45T00:00:00Z", "", None,
              "2024-01-02T10:00:00.5-01:30"]
    got = one_column(spark, values, strict_instant)
    utc = dt.timezone.utc
    want = [dt.datetime(2024, 1, 2, 8, tzinfo=utc), dt.datetime(2024, 1, 2, 10, tzinfo=utc),
            dt.datetime(2024, 1, 2, 10, tzinfo=utc), None, None, None, None, None, None,
            dt.datetime(2024, 1, 2, 11, 30, 0, 500000, tzinfo=utc)]
    got = [g.replace(tzinfo=utc) if g is not None and g.tzinfo is None else g for g in got]
    assert got == want


def test_choice_double_and_plain_double(spark):
    values = ["86.5", '{"int":40}', '{"double":86.5}', '{"long":7,"int":3}', "{}", None, '"91.5"', "true",
              "100"]
    assert one_column(spark, values, choice_double) == [86.5, 40.0, 86.5, 3.0, None, None, None, None, 100.0]
    assert one_column(spark, values, plain_double) == [86.5, None, None, None, None, None, None, None, 100.0]


def test_lenient_integer(spark):
    assert one_column(spark, ["12.7", "x", " 5 ", "4", "-3.0", None, ""],
                      lenient_integer) == [12, None, 5, 4, -3, None, None]


def test_path_rules(spark):
    rows = [("ce-raw/2024/01/02/a.json", "{}"), ("ce-raw/2024/01/02/redacted/a.json", "{}"),
            ("ce-raw/2024/01/02/a.wav", None), ("ce-raw/2024/01/02/_SUCCESS", ""),
            ("ce-raw/misc/a.json", "{}"), ("ce-raw/2024/01/02/sub/a.json", "{}"),
            ("ce-raw/2024/01/02/b.json", '{"a":'), ("ce-raw/2024/01/02/c.json", "[1]"),
            ("x/pre-processed/2024/01/02/a.json", "{}"), ("x/2024/13/45/a.json", "{}")]
    df = spark.createDataFrame(rows, "source_file string, body string")
    out = df.select(is_readable(F.col("source_file"), F.col("body")).alias("read"),
                    has_path_date(F.col("source_file")).alias("dated"), path_year(F.col("source_file")),
                    path_month(F.col("source_file")), path_day(F.col("source_file"))).collect()
    assert [r["read"] for r in out] == [True, False, False, False, True, True, False, False, False, True]
    assert [r["dated"] for r in out] == [True, False, False, False, False, False, True, True, True, True]
    assert tuple(out[0])[2:] == ("2024", "01", "02")
    assert tuple(out[4])[2:] == ("", "", "")
    assert tuple(out[9])[2:] == ("2024", "13", "45")


def test_string_map_lookups(spark):
    # Made-up attribute documents for the test.
    rows = ['{"CallerName":" Sipho ","callerName":"x","aws:connect:instanceId":"i-1","nested":{"a":[1]}}',
            '{"CallerName":', "[1,2]", None]
    df = spark.createDataFrame([(r,) for r in rows], "attrs string")
    m = string_map(F.col("attrs"), StringType())
    out = df.select(map_value(m, "CallerName"), map_value(m, "aws:connect:instanceId"),
                    map_value(m, "nested"), map_value(m, "CALLERNAME")).collect()
    assert tuple(out[0]) == (" Sipho ", "i-1", '{"a":[1]}', None)
    assert all(v is None for row in out[1:] for v in row)


def test_references_parse(spark):
    rows = ['[{"Name":"caseLink","Type":"URL","Value":"https://cases.invalid/c/1"}]',
            '{"Name":"case","Type":"URL"}', '[{"Name":"case"', None, "[]"]
    got = one_column(spark, rows, lambda c: parse_json_list_of_maps(c, StringType()))
    assert got[1:4] == [None, None, None]
    assert got[0] is not None and '"caseLink"' in got[0]
    assert got[4] == "[]"


def test_repair_utf8_is_idempotent(spark):
    df = spark.createDataFrame([(bytearray(b"ok \xff\xfe text"),), (bytearray("é 😀".encode()),)], "b binary")
    text = df.select(F.col("b").cast("string").alias("t"))
    once = text.select(repair_utf8(F.col("t")).alias("t"))
    twice = once.select(repair_utf8(F.col("t")).alias("t"))
    assert once.collect() == twice.collect()
    assert once.collect()[1]["t"] == "é 😀"
    assert "�" in once.collect()[0]["t"]


@pytest.mark.parametrize("days,expected", [(1, ["2024-01-01", "2023-12-31"]), (0, ["2024-01-01"])])
def test_lookback_dates_cross_year(days, expected):
    from contactlake.sources.partitions import lookback_dates
    got = [d.isoformat() for d in lookback_dates(dt.datetime(2024, 1, 1, 10), days)]
    assert got == expected


def test_lookback_rejects_negative():
    from contactlake.sources.partitions import lookback_dates, lookback_hours
    with pytest.raises(ValueError):
        lookback_dates(dt.datetime(2024, 1, 1), -1)
    with pytest.raises(ValueError):
        lookback_hours(dt.datetime(2024, 1, 1), 0)


def test_local_today_in_johannesburg():
    from contactlake.sources.partitions import local_today
    assert local_today(dt.datetime(2024, 5, 19, 22, 30), "Africa/Johannesburg") == dt.date(2024, 5, 20)


def test_reassemble_text_in_blocks_matches_one_pass(spark):
    from contactlake.operators.audit import reassemble_text
    # Made-up statement text split into padded chunks, stored out of order and with one repeated chunk.
    text = "SELECT " + ", ".join(f"col_{i}" for i in range(300)) + " FROM t"
    chunks = [(7, i, text[i * 20:(i + 1) * 20].ljust(20)) for i in range((len(text) + 19) // 20)]
    rows = list(reversed(chunks)) + [chunks[3], (8, 0, "  DROP TABLE x;  ")]
    df = spark.createDataFrame(rows, "query bigint, sequence int, text string")
    want = {7: "".join(c[2].strip() for c in chunks), 8: "DROP TABLE x;"}
    for block_size in (1, 3, 1024):
        got = {r["query"]: r["full_sql"] for r in reassemble_text(df, block_size=block_size).collect()}
        assert got == want


def test_one_transaction_views(spark, data_dir):
    from contactlake.jobs import audit
    root = f"{data_dir}/sf0.01"
    everything = audit.transaction_statements(spark, root).collect()
    xid = everything[0]["xid"]
    one = audit.transaction_statements(spark, root, xid=xid).collect()
    assert sorted(map(str, one)) == sorted(str(r) for r in everything if r["xid"] == xid)
    assert [r["starttime"] for r in one] == sorted(r["starttime"] for r in one)
    activity = audit.transaction_activity(spark, root, xid=xid).collect()
    assert {r["query"] for r in one} <= {r["query"] for r in activity}
    assert {r["xid"] for r in activity} == {xid}
    assert [r["starttime"] for r in activity] == sorted(r["starttime"] for r in activity)


def test_local_time_shift_crosses_midnight(spark):
    from contactlake.functions import to_local_wall_time
    df = spark.createDataFrame([("2024-01-02T23:00:00Z",), (None,)], "t string")
    got = [r[0] for r in df.select(to_local_wall_time(utc_wall_time(F.col("t")), "Africa/Johannesburg")).collect()]
    assert got == [dt.datetime(2024, 1, 3, 1, 0), None]


@pytest.mark.parametrize("text,lenient,strict", [
    ("2024-01-02T10:00", dt.datetime(2024, 1, 2, 10, 0), None),
    ("2024-01-02T10:00:00.1234567Z", dt.datetime(2024, 1, 2, 10, 0, 0, 123456), dt.datetime(2024, 1, 2, 10, 0, 0, 123456)),
    ("2024-01-02 10:00:00 +02:00", dt.datetime(2024, 1, 2, 8, 0), None),
    ("2024-02-30T10:00:00Z", None, None),
    ("[not submitted]", None, None),
])
def test_strict_and_lenient_boundaries(spark, text, lenient, strict):
    row = spark.createDataFrame([(text,)], "t string").select(
        utc_wall_time(F.col("t")).alias("a"), strict_instant(F.col("t")).alias("b")).first()
    assert row["a"] == lenient
    got = row["b"].replace(tzinfo=None) if row["b"] is not None else None
    assert got == strict
