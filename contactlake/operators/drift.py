"""Which fields a JSON feed holds, of which types, and since when."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TYPES = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null", int: "integer", float: "double"}


def json_paths(text: str) -> set[tuple[str, str]]:
    """Every path below the top of a JSON text with the type of its value; none for text that is not JSON."""
    try:
        waiting = [("$", json.loads(text))]
    except (ValueError, RecursionError):
        return set()
    found = set()
    while waiting:
        path, value = waiting.pop()
        if isinstance(value, dict):
            inside = [(f"{path}['{name}']", item) for name, item in value.items()]
        else:
            inside = [(f"{path}[*]", item) for item in value]
        found.update((path, _TYPES[type(item)]) for path, item in inside)
        waiting.extend(pair for pair in inside if isinstance(pair[1], (dict, list)))
    return found


def _count_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents counted per path, type and date; those of a file with several rows keep its name."""
    for batch in batches:
        seen = Counter()
        for body, date, file in zip(*(batch.column(name).to_pylist() for name in ("body", "folder_date", "file"))):
            seen.update((path, kind, date, file) for path, kind in json_paths(body))
        columns = list(zip(*[(*key, 0 if key[3] else count) for key, count in seen.items()])) or [[]] * 5
        yield pa.RecordBatch.from_arrays(
            [pa.array(values, pa.int64() if at == 4 else pa.string()) for at, values in enumerate(columns)],
            ["json_path", "value_type", "folder_date", "file", "single"])


def schema_drift(accepted: DataFrame) -> DataFrame:
    """Each path and type that occurs in ``body``, with its first folder date and the number of files.

    ``accepted`` has source_file, body, year, month and day.  Files that have one row
    are counted where they are read; only files with several rows are compared by name.
    """
    repeated = accepted.groupBy("source_file").count().where("count > 1").select("source_file", F.col("source_file").alias("file"))
    rows = accepted.join(repeated, "source_file", "left").select("body", F.concat_ws("-", "year", "month", "day").alias("folder_date"), "file")
    found = rows.mapInArrow(_count_paths, "json_path string, value_type string, folder_date string, file string, single long")
    return found.groupBy("json_path", "value_type").agg(
        F.min("folder_date").alias("first_folder_date"), (F.sum("single") + F.count_distinct("file")).alias("files"))
