"""Licence mentions: places of phrases, overlaps and odd texts."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from contactlake.llm.license_signatures import signatures
from contactlake.llm.licenses import _gate, license_mentions

PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved", "a b a": "aba"}


def _words(text):
    lower = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def _places(text):
    words = _words(text)
    return sorted((i, i + len(p) - 1, label) for phrase, label in PHRASES.items() for p in [phrase.split()]
                  for i in range(len(words)) if words[i:i + len(p)] == p)


def _plain_mentions(text):
    """Every signature on the whole text; then of equal places the first, and none within a longer one."""
    joined = " " + " ".join(_words(text))
    found = [(m.start(), m.end(), rank, label) for rank, (label, _, expression, _) in enumerate(signatures())
             for m in re.finditer(f" {expression}(?![^ ])", joined)]
    first_word = lambda at: joined[:at].count(" ")
    spans = [(first_word(a), first_word(b) - 1, rank, label) for a, b, rank, label in found]
    spans += [(a, b, 10**6, None) for a, b, _ in _places(text)]
    return sorted((a, b, label) for a, b, rank, label in spans if label and not any(
        c <= a and b <= d and (c, -d, r) < (a, -b, rank) for c, d, r, _ in spans))


def _check(df):
    for row in license_mentions(df, phrases=PHRASES).select("text", "n_words", "mentions").collect():
        assert row["n_words"] == len(_words(row["text"]))
        places = [(m["first"], m["last"], m["label"], m["phrase"]) for m in row["mentions"]]
        assert sorted(p[:3] for p in places if p[3]) == _places(row["text"])
        assert sorted(p[:3] for p in places if not p[3]) == _plain_mentions(row["text"])


def test_documents_against_a_plain_search(spark, data_dir):
    _check(spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet"))


def test_odd_texts(spark):
    # Made-up notices: overlaps, repeats, other scripts, versions, nothing between words, and a very long text.
    texts = [None, "", " .,; ", "A b a b A", "CC-BY cc by,cc\tby", "licensed under the Apache License, Version 2.0",
             "GNU Lesser General Public License v2.1 or later. GNU GPL", "Creative Commons Attribution-ShareAlike 4.0 International",
             "all rights reserved all rights reservedé", "Copyright (c) 2019 MIT License. SPDX-License-Identifier: MIT",
             "the MİT license, the BSD 3-clause license, public\x00domain", "CC BY-SA 4.0 / cc by-nc " * 150]
    df = spark.createDataFrame([(t, 1, "x") for t in texts * 2], "text string, N_words int, license_text string")
    _check(df)
    found = {row["text"]: {m["label"] for m in row["mentions"]} for row in license_mentions(df).collect()}
    assert found[texts[5]] == {"apache-2.0"}
    assert found[texts[6]] == {"lgpl-2.1-or-later", "gpl"}
    assert found[texts[7]] == {"cc-by-sa-4.0"}
    assert license_mentions(df.limit(0)).collect() == []
    assert license_mentions(df).where(F.size("mentions") > 0).count() == 14


def test_short_form_of_a_licence_name(spark):
    df = spark.createDataFrame([("Under the OSET Public License 2.1",), ("Under the OSET Foundation Public License",)], "text string")
    assert [[m["label"] for m in row["mentions"]] for row in license_mentions(df).collect()] == [["oset-pl-2.1"]] * 2


def test_every_match_holds_its_keyword():
    for label, keyword, expression, sure in signatures():
        @settings(max_examples=3, deadline=None, database=None, suppress_health_check=list(HealthCheck))
        @given(st.from_regex(re.compile(expression, re.ASCII), fullmatch=True))
        def holds(text):
            assert f" {keyword}" in f" {text}" and _gate(keyword, expression) in f" {text}"
        if "spdx" not in keyword:
            holds()
        assert 0 < sure <= 1 and "," not in label and "'" not in expression
