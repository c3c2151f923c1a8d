"""Evaluation jobs against brute-force versions over the odd tables."""

from contactlake.jobs import contacts, evaluations
from contactlake.plans import evaluations as plan


def test_evaluated_contacts_one_row_per_evaluation(spark, data_dir):
    root = f"{data_dir}/odd"
    out = evaluations.evaluated_contacts(spark, root).collect()
    latest = evaluations.latest_evaluations(spark, root).collect()
    assert sorted(r["evaluation_id"] for r in out) == sorted(r["evaluation_id"] for r in latest)
    current = {r["contact_id"]: r for r in contacts.latest_contacts(spark, root).collect()}
    for row in out:
        contact = current.get(row["contact_id"]) if row["contact_id"] is not None else None
        assert row["channel"] == (contact["channel"] if contact else None)
        assert row["initiation_timestamp"] == (contact["initiation_timestamp"] if contact else None)


def test_constraint_violations_brute_force(spark, data_dir):
    root = f"{data_dir}/odd"
    rows = evaluations.evaluation_metadata(spark, root).collect()
    widths = plan.column_widths()
    want = {}
    for r in rows:
        if r["evaluation_id"] is None:
            want[("evaluation_id", "null_key")] = want.get(("evaluation_id", "null_key"), 0) + 1
        for name, width in widths.items():
            if r[name] is not None and len(r[name].encode("utf-8")) > width:
                want[(name, "too_wide")] = want.get((name, "too_wide"), 0) + 1
    got = {(r["column_name"], r["violation"]): r["violation_count"]
           for r in evaluations.constraint_violations(spark, root).collect()}
    assert got == want


def test_latest_evaluation_is_the_greatest_version(spark, data_dir):
    root = f"{data_dir}/odd"
    rows = [r for r in evaluations.evaluation_metadata(spark, root).collect() if r["evaluation_id"] is not None]

    def rank(r):
        keys = [r["evaluation_submit_timestamp"], r["evaluation_start_timestamp"], r["year"], r["month"], r["day"],
                r["source_file"]]
        return tuple((k is not None, k if k is not None else 0) for k in keys)

    best = {}
    for r in rows:
        if r["evaluation_id"] not in best or rank(r) > rank(best[r["evaluation_id"]]):
            best[r["evaluation_id"]] = r
    got = {r["evaluation_id"]: rank(r) for r in evaluations.latest_evaluations(spark, root).collect()}
    assert got == {k: rank(v) for k, v in best.items()}


def test_metadata_as_object_or_text_gives_the_same_row(spark):
    import datetime as dt
    import json
    from contactlake.plans import analyses as analysis_plan
    # Made-up evaluation and analysis records, once with nested objects and once with JSON text.
    meta = {"contactId": " c-1 ", "evaluationDefinitionVersion": "4", "score": {"percentage": {"int": 40}},
            "evaluationSubmitTimestamp": "2024-01-02T10:00:00+0200", "autoEvaluated": False}
    as_object = json.dumps({"schemaVersion": "4.0", "evaluationId": "e-1", "metadata": meta})
    as_text = json.dumps({"schemaVersion": "4.0", "evaluationId": "e-1", "metadata": json.dumps(meta)})
    docs = spark.createDataFrame([("ce-raw/2024/01/02/a.json", as_object), ("ce-raw/2024/01/02/b.json", as_text)],
                                 "source_file string, body string")
    rows = plan.parse(plan.preprocess(docs), dt.datetime(2024, 5, 31)).drop("source_file", "metadata").collect()
    assert rows[0] == rows[1]
    assert rows[0]["contact_id"] == "c-1" and rows[0]["evaluation_score_percentage"] == 40.0
    assert rows[0]["evaluation_definition_version"] == 4 and rows[0]["auto_evaluated"] is False
    customer = {"ContactId": " k-9 ", "InputS3Uri": "s3://x/y.wav"}
    a_object = json.dumps({"AccountId": "1", "CustomerMetadata": customer, "Transcript": []})
    a_text = json.dumps({"AccountId": "1", "CustomerMetadata": json.dumps(customer), "Transcript": []})
    adocs = spark.createDataFrame([("cl-raw/2024/01/02/a.json", a_object), ("cl-raw/2024/01/02/b.json", a_text)],
                                  "source_file string, body string")
    typed = analysis_plan.fields(analysis_plan.preprocess(adocs), dt.datetime(2024, 5, 31)) \
        .drop("customermetadata").collect()
    assert typed[0] == typed[1] and typed[0]["contact_id"] == "k-9" and typed[0]["source_file"] == "s3://x/y.wav"


def _by_key(rows, key):
    return {r[key]: r["source_file"] for r in rows}


def test_split_merges_by_hand(spark, data_dir):
    from contactlake.jobs import analyses
    from contactlake.plans import analyses as analysis_plan
    root = f"{data_dir}/odd"
    typed = evaluations.evaluation_metadata(spark, root).collect()
    early = [r for r in typed if r["year"] + r["month"] + r["day"] <= "20240515"]
    late = [r for r in typed if r["year"] + r["month"] + r["day"] > "20240515"]

    def latest(rows):
        best = {}
        for r in rows:
            if r["evaluation_id"] is None:
                continue
            keys = [r["evaluation_submit_timestamp"], r["evaluation_start_timestamp"], r["year"], r["month"],
                    r["day"], r["source_file"]]
            rank = tuple((k is not None, k if k is not None else 0) for k in keys)
            if r["evaluation_id"] not in best or rank > best[r["evaluation_id"]][0]:
                best[r["evaluation_id"]] = (rank, r)
        return {k: v[1]["source_file"] for k, v in best.items()}

    target, batch = latest(early), latest(late)
    upserted = {**target, **batch}
    inserted = {**batch, **target}
    assert _by_key(evaluations.upsert_evaluations(spark, root).collect(), "evaluation_id") == upserted
    assert set(_by_key(evaluations.load_evaluations_insert_only(spark, root).collect(), "evaluation_id")) == \
        set(inserted)
    fields = analysis_plan.ANALYSIS_COLUMNS
    rows = analyses.analysis_fields(spark, root).collect()
    early_keys = {r["contact_id"] for r in rows if r["contact_id"] and r["year"] + r["month"] + r["day"] <= "20240515"}
    got = analyses.insert_new_analyses(spark, root).collect()
    assert got and list(got[0].asDict()) == fields
    assert {r["contact_id"] for r in got} == {r["contact_id"] for r in rows if r["contact_id"]}
    for r in got:
        dated = r["year"] + r["month"] + r["day"] <= "20240515"
        assert dated or r["contact_id"] not in early_keys
