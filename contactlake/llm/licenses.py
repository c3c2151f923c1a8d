"""Licences and rights notices in texts, found with built-in functions only."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contactlake.llm.license_signatures import signatures
from contactlake.llm.tables import free_name

# Everything in ASCII but letters and digits stands between words.
_BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Parts that many signatures need; a text without them and without the other keywords is not looked at further.
_SHARED = ["licen", "copyright", "rights reserved", "permission", "redistribut", "gpl", "gnu", "cc "]
# Control characters never stand in words, so they can mark where a match begins and ends.
_OPEN, _CLOSE = "\x01", "\x02"
_BLOCK = 256


def _listed(phrases: dict[str, str]) -> list[dict]:
    """Signatures in order.  A phrase matches at its first word, so that it may overlap itself; ``words`` is its length."""
    rules = [{"label": label, "keyword": keyword, "gate": _gate(keyword, expression), "expression": f" {expression}(?![^ ])",
              "words": 0, "sure": sure} for label, keyword, expression, sure in signatures()]
    for phrase, label in phrases.items():
        first, *rest = phrase.split(" ")
        follows = "".join(f" {word}" for word in rest)
        rules.append({"label": label, "keyword": phrase, "gate": _gate(phrase, phrase), "expression": f" {first}(?={follows}(?![^ ]))",
                      "words": 1 + len(rest), "sure": 0.5})
    return [{"rank": rank, **rule} for rank, rule in enumerate(rules)]


def _gate(keyword: str, expression: str) -> str:
    """Text that every match holds: one that many signatures share if possible, else the keyword."""
    needed = expression
    while "(?:" in needed:
        needed = re.sub(r"\(\?:[^()]*\)\??", "|", needed)
    return next((part for part in _SHARED if part in needed or part in keyword), keyword)


def _constant(rules: list[dict]) -> Column:
    """The signatures as one constant array, which Spark builds once and not for each row."""
    rows = [f"named_struct('rank', {rule['rank']}, 'label', '{rule['label']}', 'keyword', '{rule['keyword']}', "
            f"'expression', r'{rule['expression']}', 'words', {rule['words']}, 'sure', {rule['sure']}D)" for rule in rules]
    return F.expr(f"array({', '.join(rows)})")


def _places(text: Column, rule: Column) -> Column:
    """First and last word of each match of ``rule`` in ``text``, as an array.

    A match begins with the space before its first word, so the opening mark ends the word before.
    """
    marked = F.split(F.regexp_replace(text, rule["expression"], F.lit(f"{_OPEN}$0{_CLOSE}")), " ")
    numbered = F.transform(marked, lambda word, at: F.struct(word.alias("word"), at.alias("at")))
    opening = F.filter(numbered, lambda item: item["word"].contains(_OPEN))
    closing = F.filter(numbered, lambda item: item["word"].contains(_CLOSE))
    return F.zip_with(opening, closing, lambda a, b: F.struct(
        a["at"].alias("first"), (1 - b["at"] - F.greatest(rule["words"] - 1, F.lit(0))).alias("minus_last"), rule["rank"].alias("rank"),
        rule["label"].alias("label"), (rule["words"] > 0).alias("phrase"), rule["sure"].alias("sure")))


def _reach_before(found: Column) -> Column:
    """For each match in order, the last word that any earlier match reaches; NULL for the first match.

    Matches are taken in blocks, so the work does not grow with the square of their number.
    """
    ends = F.transform(found, lambda match: -match["minus_last"])
    blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(ends) - 1) / _BLOCK).cast("int")),
                         lambda block: F.slice(ends, block * _BLOCK + 1, _BLOCK))
    tops = F.transform(blocks, lambda block: F.array_max(block))
    return F.flatten(F.transform(blocks, lambda block, number: F.transform(block, lambda _, at: F.greatest(
        F.array_max(F.slice(tops, 1, number)), F.array_max(F.slice(block, 1, at))))))


def license_mentions(docs: DataFrame, text_column: str = "text", phrases: dict[str, str] | None = None) -> DataFrame:
    """Add columns n_words and mentions to each document.

    Hundreds of ordered signatures are tried, each only on texts that hold its
    keyword.  Of matches on the same words the first signature's stays, and a
    match within the words of a longer one goes.  ``phrases`` (words in lower
    case to label) are looked for as well; they go with no longer match, and
    all their places are listed.  ``mentions`` holds, by place, the first and last word
    (from 0), the label, whether it is one of ``phrases``, and how sure it is.

    Words are letters, digits and everything beyond ASCII, and A-Z count as
    a-z.  NULL and blank texts have no words and no mentions.  Each row is
    judged by itself, so repeated rows and ids need no care; an input column
    that has the name of a new one is replaced.
    """
    rules = _listed(phrases or {})
    keywords = sorted({rule["keyword"] for rule in rules})
    words, text, held, listed, found, before = [
        free_name(docs.columns, f"license_{step}") for step in ("words", "text", "held", "rules", "found", "before")]
    lower = F.translate(F.regexp_replace(F.coalesce(text_column, F.lit("")), _BETWEEN, " "), _UPPER, _LOWER)
    gate = F.lit(False)
    for part in sorted({rule["gate"] for rule in rules}):
        gate = gate | F.col(words).contains(part)
    candidates = F.filter(_constant(rules),
                          lambda rule: F.array_contains(held, rule["keyword"]) & F.rlike(F.col(text), rule["expression"]))
    kept = F.filter(F.arrays_zip(F.col(found).alias("match"), F.col(before).alias("reach")),
                    lambda item: item["match"]["phrase"] | F.coalesce(item["reach"] < -item["match"]["minus_last"], F.lit(True)))
    mentions = F.transform(kept, lambda item: F.struct(
        item["match"]["first"].alias("first"), (-item["match"]["minus_last"]).alias("last"), item["match"]["label"].alias("label"),
        item["match"]["phrase"].alias("phrase"), item["match"]["sure"].alias("sure")))
    none = F.array().cast("array<struct<first: int, last: int, label: string, phrase: boolean, sure: double>>")
    scanned = (docs.withColumn(words, F.concat(F.lit(" "), F.trim(lower))).withColumn(text, F.when(gate, F.col(words)))
               .withColumn(held, F.when(F.col(text).isNotNull(), F.filter(F.array(*map(F.lit, keywords)), lambda keyword: F.contains(F.col(text), F.concat(F.lit(" "), keyword)))))
               .withColumn(listed, F.when(F.size(held) > 0, candidates))
               .withColumn(found, F.when(F.size(listed) > 0, F.sort_array(F.flatten(F.transform(listed, lambda rule: _places(F.col(text), rule))))))
               .withColumn(before, F.when(F.col(found).isNotNull(), _reach_before(F.col(found)))))
    # One space goes before each word.
    count = F.when(F.col(words) == " ", 0).otherwise(F.regexp_count(words, F.lit(" ")))
    # A condition on a column that explode makes is not pushed below it, where Spark would repeat the whole search in it.
    once = F.explode(F.array(F.when(F.col(before).isNotNull(), mentions).otherwise(none)))
    given = [column for column in docs.columns if column.lower() not in ("n_words", "mentions")]
    return scanned.select(*[F.col(f"`{column}`") for column in given], count.cast("long").alias("n_words"), once.alias("mentions"))
