"""Helpers to compare Spark results with DuckDB results or plain Python."""

import datetime as dt
import json
import math

import duckdb

from contactlake.jobs import contacts
from contactlake.session import new_table_name


def canonical_json(text: str):
    """JSON text in a canonical form, so text columns compare by parsed value."""
    if text[:1] in ("{", "["):
        try:
            return json.dumps(json.loads(text), sort_keys=True, ensure_ascii=False)
        except ValueError:
            return text
    return text


def normalise(value):
    if isinstance(value, str):
        return canonical_json(value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    return value


def spark_rows(df):
    return [tuple(normalise(v) for v in row) for row in df.collect()]


def duck_rows(sql: str, root: str, tables):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in tables:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return [tuple(normalise(v) for v in row) for row in con.execute(sql).fetchall()]


def as_multiset(rows):
    return sorted(rows, key=lambda r: tuple((v is None, str(type(v)), v if v is not None else 0) for v in r))


def loaded_copy(spark, root):
    """A contact table to load into, holding the rows of ``contact_table``."""
    loaded = spark.read.parquet(f"{root}/contact_table.parquet")
    return contacts.create_target(loaded, new_table_name("loaded_copy"))
