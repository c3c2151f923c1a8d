"""Texts for filling in the middle: cuts, forms and the way back."""

import hashlib
import re

from contactlake.llm.infilling import fill_in_middle, lanes, line_widths, restored, seek


def _expected(doc_id, text, seed=7, cut_percent=100, suffix_first=50):
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    low, high = sorted((h1 % (len(lines) + 1), h2 % (len(lines) + 1)))
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h3 % 100 >= cut_percent:
        return (len(lines), "plain", None, None, text)
    prefix, middle, suffix = "".join(lines[:low]), "".join(lines[low:high]), "".join(lines[high:])
    if h4 % 100 < suffix_first:
        return (len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}")
    return (len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}")


def _check(df, rows, **options):
    made = fill_in_middle(df, **options)
    found = made.select("doc_id", "text", "lines", "form", "prefix_chars", "middle_chars", "output", restored("output", "form").alias("back"))
    seen = sorted((tuple(row) for row in found.collect()), key=repr)
    share = {"cut_percent": options.get("cut_percent", 100), "suffix_first": options.get("suffix_first_percent", 50)}
    assert seen == sorted(((i, t, *_expected(i, t, **share), t or "") for i, t in rows), key=repr)
    return seen


def test_documents_are_cut_as_stated_and_come_back(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    seen = _check(docs, [(row["doc_id"], row["text"]) for row in docs.collect()])
    assert {row[3] for row in seen} == {"spm", "psm"} | ({"plain"} if any(not row[1] for row in seen) else set())


def test_odd_texts(spark):
    # Made-up texts: no lines, only line feeds, marks or parts of marks inside, emoji, other line ends, one long text.
    texts = [None, "", "\n", "\n\n\n", "one line", "a\nb", "a\nb\n", "x<P>y\nz", "x<\nS>\n<M\n>", "😀\né\r\n ü\n", "<\n<S\nP>\n", "line\n" * 50000]
    rows = [(i, t) for t in texts for i in (None, 1, 2, 3, 4, 5, 5)]
    df = spark.createDataFrame([(*row, "x", 1) for row in rows], "doc_id int, text string, Output string, line_cuts int")
    _check(df, rows)
    _check(df, rows, cut_percent=40, suffix_first_percent=0)
    assert fill_in_middle(df.limit(0)).collect() == []


def test_skip_list_reaches_every_rank():
    for count in (0, 1, 15, 16, 17, 300, 5000):
        widths = [i * 7 % 11 + 1 for i in range(count)]
        built = lanes(widths)
        assert [seek(built, rank) for rank in range(count + 1)] == [sum(widths[:rank]) for rank in range(count + 1)]
        assert len(built) <= 4
    assert [line_widths(t) for t in ("", "a", "a\n", "\n\nab")] == [[], [1], [2], [1, 1, 2]]
