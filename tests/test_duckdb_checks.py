"""Each job with a DuckDB statement must return the same rows as that statement."""

import pytest

from contactlake.jobs import  contacts
from tests.compare import duck_rows

TABLES = ["contact_records", "contact_table", "evaluation_documents", "analysis_documents",
          "query_log", "query_text", "db_sessions", "db_users"]


def _drop_nulls(value):
    if isinstance(value, dict):
        return {k: _drop_nulls(v) for k, v in value.items() if v is not None}
    if isinstance(value, list):
        return [_drop_nulls(v) for v in value]
    return value


def _json_rows(rows):
    import json
    out = []
    for row in rows:
        out.append(tuple(json.dumps(_drop_nulls(json.loads(v)), sort_keys=True)
                         if isinstance(v, str) and v[:1] in "{[n" and v != "" else v for v in row))
    return sorted(out, key=repr)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_nested_json_matches_duckdb_without_null_fields(spark, data_dir, folder):
    from contactlake.jobs import contacts
    root = f"{data_dir}/{folder}"
    got = [tuple(r) for r in contacts.contact_nested_json(spark, root).collect()]
    want = duck_rows(contacts.CONTACT_NESTED_JSON_SQL, root, TABLES)
    assert _json_rows(got) == _json_rows(want)
