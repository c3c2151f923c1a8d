"""JSON lists of dirty elements become rows only for their objects."""

import json

from contactlake.operators.items import explode_objects, item_flag, item_text, item_whole_number


def test_only_objects_give_rows_and_fields_keep_their_kind(spark):
    # Made up: elements of every JSON kind, and fields of the wrong kind.
    items = [{"t": " a 😀 ", "n": 12, "b": True}, "text", '{"t": "looks like an object"}', 7, None, [{"t": "inner"}],
             {"t": {"x": 1}, "n": "12", "b": "true"}, {"T": "other case", "n": 1.5, "b": None},
             {"t": None, "n": 99999999999999999999, "b": 0}, {"t": 5, "n": -3, "b": False}, {"t": 5, "n": -3, "b": False}, {}]
    rows = spark.createDataFrame([(1, json.dumps(items)), (2, "[]"), (3, None), (4, "not json"), (5, '{"t": "no list"}')],
                                 "id int, list string")
    got = explode_objects(rows, "list", "place", "item").select(
        "id", "place", item_text("item", "$.t"), item_whole_number("item", "$.n"), item_flag("item", "$.b"))
    assert sorted(map(tuple, got.collect()), key=lambda row: row[:2]) == [
        (1, 1, " a 😀 ", 12, True), (1, 7, '{"x":1}', None, None), (1, 8, None, None, None),
        (1, 9, None, None, None), (1, 10, "5", -3, False), (1, 11, "5", -3, False), (1, 12, None, None, None)]


def test_an_object_with_a_repeated_key_keeps_its_list(spark):
    # Made up: one object names a key twice.
    rows = spark.createDataFrame([(1, '[{"t": "a"}, {"t": "b", "t": "c"}, {"t": "d"}]')], "id int, list string")
    found = explode_objects(rows, "list", "place", "item")
    texts = found.select("id", "place", item_text("item", "$.t").alias("text"))
    want = [(1, 1, "a"), (1, 2, "c"), (1, 3, "d")]
    assert sorted(map(tuple, texts.collect())) == want
    assert sorted(map(tuple, texts.join(texts.select("id").distinct(), "id").where("text is not null").collect())) == want
