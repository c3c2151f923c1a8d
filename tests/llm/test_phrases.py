"""Phrase mining against a plain count in Python."""

import re
from collections import Counter

import numpy as np
import pytest

from contactlake.llm import phrases
from contactlake.llm.trie import Trie


def _pieces(text):
    lower = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    return [re.findall(r"[^\x20\x09]+", piece) for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower)]


def plain_collocations(rows, min_count, top, longest=3):
    """The same result from whole-corpus counters."""
    counts, totals = {}, Counter()
    for text, lang in rows:
        lang = lang or "und"
        for words in _pieces(text):
            totals[lang] += len(words)
            for n in range(1, longest + 1):
                counts.setdefault(lang, Counter()).update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, seen in counts.items():
        found = {p: a for p, a in seen.items() if len(p) > 1 and a >= min_count}
        scored = []
        for p, a in found.items():
            held = [b for q, b in found.items() if len(q) > len(p) and any(q[i:i + len(p)] == p for i in range(len(q)))]
            if any(100 * b >= 50 * a for b in held):
                continue
            score, _, l, r = min((1000000 * a * a // (seen[p[:k]] * seen[p[k:]]), k, seen[p[:k]], seen[p[k:]]) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:top], start=1):
            out.append((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return sorted(out)


def _mined(df, **options):
    return sorted(tuple(row) for row in phrases.collocations(df, **options).collect())


def test_equal_to_a_plain_count_on_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    rows = [(row["text"], row["lang"]) for row in docs.collect()]
    assert _mined(docs) == plain_collocations(rows, 10, 2000)


@pytest.mark.parametrize("shard_phrases", [1 << 20, 7])
@pytest.mark.parametrize("longest", [2, 4])
def test_odd_rows_and_several_tries(spark, shard_phrases, longest):
    # Made-up texts: repeated words, NULLs, blanks, separators in a row, other scripts and a language name inside another.
    rows = [("To be or not to be,  to\tbe; TO BE!", "en"), ("to be or not", "en"), (None, "en"), ("", None), (" . , ", "en"),
            ("a a a a a a a", "e"), ("être ou ne pas être ou ne pas", "fr"), ("être ou ne pas\nêtre ou", "fr"), ("to be", None),
            ("to be to be to be", None), ("\x00 b \x00 b \x00 b", "e"), ("be or not to be or not", "en")] * 2
    df = spark.createDataFrame([(*row, 1, "x") for row in rows], "text string, lang string, seen int, phrase string")
    expected = plain_collocations(rows, 3, 5, longest)
    assert _mined(df, min_count=3, top=5, longest=longest, shard_phrases=shard_phrases) == expected
    assert len(expected) > 5


def test_empty_table_has_no_phrases(spark):
    assert _mined(spark.createDataFrame([], "text string, lang string")) == []


def test_long_text_is_cut_at_piece_ends(monkeypatch):
    import pyarrow as pa
    monkeypatch.setattr(phrases, "_CUT_BYTES", 40)
    text = "one two three. four five, six seven " * 30 + "eight " * 40
    cut = [phrases.split_pieces(data) for data in phrases._runs(pa.array([text, "nine"]))]
    words = [bytes(p.data[s:e]).decode() for p in cut for s, e in zip(p.starts, p.ends)]
    assert words == re.findall(r"[a-z]+", text) + ["nine"]
    assert len(cut) > 20


def test_scores_are_exact_beyond_64_bits(spark):
    table = spark.createDataFrame([(3 * 10**12, 4 * 10**12, 7 * 10**12)], "seen long, left_1 long, right_1 long")
    assert table.select(phrases._score("left_1", "right_1")).first()[0] == 10**6 * 9 * 10**24 // (28 * 10**24)


def test_trie_finds_its_phrases_only():
    draw = np.random.default_rng(1)
    keys = sorted({bytes(draw.integers(97, 101, draw.integers(1, 9)).astype(np.uint8)) for _ in range(3000)})
    asked = [bytes(draw.integers(97, 101, draw.integers(0, 9)).astype(np.uint8)) for _ in range(3000)]

    def joined(texts):
        ends = np.cumsum([len(t) for t in texts])
        return np.frombuffer(b"".join(texts), np.uint8), np.append(0, ends[:-1]), ends

    trie = Trie(*joined(keys))
    place = {key: i for i, key in enumerate(keys)}
    assert trie.entries(trie.walk(*joined(asked))).tolist() == [place.get(text, -1) for text in asked]
