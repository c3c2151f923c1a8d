"""Phrases whose words occur together more often than apart, per language.

Words, pairs and longer phrases are counted in turn.  A phrase can only be
frequent if its first and its last words are, all but one of each, so the
frequent phrases of one length are put into a trie and sent to all tasks.  There, every
position of a text is looked up at once, and only windows that begin and end
with frequent phrases are counted and shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contactlake.llm.tables import small_batches, staged
from contactlake.llm.trie import Trie
from contactlake.llm.words import slices

MIN_COUNT = 10
LONGEST = 3
# A phrase is left out if a longer one holds it in at least this many of 100 occurrences.
INSIDE_PERCENT = 50
TOP = 2000
# Phrases sent to the tasks at once; their trie takes some 100 bytes each.
SHARD_PHRASES = 1 << 20
# Longer texts are cut at the ends of pieces, which no phrase crosses.
_CUT_BYTES = 4 << 20

_PARTS = 64

# What a byte does: 0 belongs to a word, 1 separates words, 2 ends a piece.
_ROLE = np.zeros(256, np.uint8)
_ROLE[[0x20, 0x09]] = 1
_ROLE[[*b".,;:!?", *range(0x0A, 0x0E)]] = 2
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


@dataclass
class Pieces:
    """Words of several texts: ``data[starts[i]:ends[i]]`` is word i, of piece ``piece[i]``; one space follows each word."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    piece: np.ndarray

    def windows(self, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First word, start and end of every run of ``words`` words within a piece."""
        last = np.arange(words - 1, len(self.starts))
        first = last - (words - 1)
        inside = self.piece[first] == self.piece[last]
        first, last = first[inside], last[inside]
        return first, self.starts[first], self.ends[last]


def split_pieces(data: np.ndarray) -> Pieces:
    """Words of UTF-8 ``data`` in which every text ends with a line feed."""
    role = _ROLE[data]
    wordy = role == 0
    # The first separator after a word stays, as a space.
    kept = wordy | np.append(False, wordy[:-1])
    place = np.cumsum(kept)
    starts = np.flatnonzero(wordy & ~np.append(False, wordy[:-1]))
    ends = np.flatnonzero(~wordy & np.append(False, wordy[:-1]))
    piece = np.cumsum(role == 2)[starts]
    return Pieces(np.where(wordy, _LOWER[data], np.uint8(32))[kept], place[starts] - 1, place[ends] - 1, piece)


def _runs(texts: pa.Array) -> Iterator[np.ndarray]:
    """The texts' bytes, about a megabyte at a time, with a line feed after each text."""
    for part in slices(texts):
        data = np.frombuffer("\n".join([*part.to_pylist(), ""]).encode(), np.uint8)
        while len(data) > _CUT_BYTES:
            stops = np.flatnonzero(_ROLE[data[:_CUT_BYTES]] == 2)
            stop = stops[-1] if len(stops) else _CUT_BYTES + int(np.argmax(_ROLE[data[_CUT_BYTES:]] == 2))
            yield data[:stop + 1]
            data = data[stop + 1:]
        yield data


def _gather(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """``data[starts[i]:ends[i]]`` as an Arrow column of text."""
    offsets = np.append(0, np.cumsum(ends - starts))
    from_ = np.repeat(starts - offsets[:-1], ends - starts) + np.arange(offsets[-1])
    return pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[from_]))


def _shard(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, shards: int) -> np.ndarray:
    """Which of ``shards`` tries a phrase belongs to, from the sum of its bytes."""
    total = np.append(0, np.cumsum(data, dtype=np.int64))
    return (total[ends] - total[starts]) * 0x9E3779B1 % (1 << 32) * shards >> 32


@dataclass
class Shard:
    """Frequent phrases of one length: their trie, and by phrase number the counts of the phrase and of its parts.

    ``lefts[i]`` are the counts of phrase i's first 1, 2, ... words and of
    all of them; ``rights[i]`` those of all its words and of ever fewer last ones.
    """

    trie: Trie
    lefts: np.ndarray
    rights: np.ndarray
    number: int
    shards: int

    def candidates(self, pieces: Pieces, language: int, words: int) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the windows of ``words`` words whose two parts of one word less may both be frequent.

        A part that belongs to another shard is unknown here and may be.  A
        window is taken by the shard of its first part.
        """
        first, starts, ends = pieces.windows(words - 1)
        part = np.full(len(pieces.starts), -1)
        part[first] = self.trie.entries(self.trie.walk(pieces.data, starts, ends, language))
        mine = np.ones(len(pieces.starts), bool)
        if self.shards > 1:
            mine[first] = _shard(pieces.data, starts, ends, self.shards) == self.number
        first, starts, ends = pieces.windows(words)
        kept = (part[first] >= 0) & ((part[first + 1] >= 0) | ~mine[first + 1])
        return starts[kept], ends[kept]

    def parts(self, phrases: pa.Array, language: int, words: int) -> dict[str, np.ndarray]:
        """How often the parts of each phrase occur, by cut; -1 for parts of other shards and for rare ones."""
        data, starts, ends = _bytes(phrases)
        blanks = starts[0] + np.flatnonzero(data[starts[0]:ends[-1]] == 32).reshape(len(starts), words - 1)
        head = self.trie.entries(self.trie.walk(data, starts, blanks[:, -1], language))
        tail = self.trie.entries(self.trie.walk(data, blanks[:, 0] + 1, ends, language))
        return {**{f"left_{cut}": np.where(head >= 0, self.lefts[head, cut - 1], -1) for cut in range(1, words)},
                **{f"right_{cut}": np.where(tail >= 0, self.rights[tail, cut - 1], -1) for cut in range(1, words)}}


def _parts(words: int) -> list[str]:
    return [f"{side}_{cut}" for cut in range(1, words) for side in ("left", "right")]


def _shards(frequent: DataFrame, words: int, shard_phrases: int) -> Iterator[Shard]:
    """Tries of the frequent phrases of ``words`` words, each of about ``shard_phrases`` phrases."""
    shards = -(-frequent.count() // shard_phrases)
    keyed = frequent.select(F.concat(F.encode("lang", "utf-8"), F.lit(b"\xff"), F.encode("phrase", "utf-8")).alias("key"),
                            F.encode("phrase", "utf-8").alias("phrase"), "seen", *_parts(words))
    for number in range(shards):
        def own(batches: Iterator[pa.RecordBatch], number: int = number) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array(_shard(*_bytes(batch.column("phrase")), shards) == number))

        rows = (keyed.mapInArrow(own, keyed.schema) if shards > 1 else keyed).drop("phrase").toArrow().sort_by("key")
        counts = {name: rows[name].to_numpy() for name in rows.column_names[1:]}
        lefts = np.stack([*[counts[f"left_{cut}"] for cut in range(1, words)], counts["seen"]], axis=1)
        rights = np.stack([counts["seen"], *[counts[f"right_{cut}"] for cut in range(1, words)]], axis=1)
        yield Shard(Trie(*_bytes(rows["key"].combine_chunks())), lefts, rights, number, shards)


def _bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(column.buffers()[2] or b"", np.uint8), offsets[:-1], offsets[1:]


def _by_language(batch: pa.RecordBatch, shard: Shard | None) -> Iterator[tuple[str, int, pa.RecordBatch]]:
    """The rows of each language, with the state at which its phrases begin; without languages that the trie lacks."""
    for language in batch.column("lang").unique().to_pylist():
        key = np.frombuffer(language.encode() + b"\xff", np.uint8)
        root = int(shard.trie.walk(key, np.array([0]), np.array([len(key)]))[0]) if shard else 0
        if root >= 0:
            yield language, root, batch.filter(pc.equal(batch.column("lang"), language))


def _count(texts: DataFrame, words: int, sent: Broadcast | None) -> DataFrame:
    """Phrases of ``words`` words with their partial counts; all words where there is no trie yet."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = sent.value if sent else None
        for batch in batches:
            for language, root, rows in _by_language(batch, shard):
                for data in _runs(rows.column("text")):
                    pieces = split_pieces(data)
                    starts, ends = shard.candidates(pieces, root, words) if shard else (pieces.starts, pieces.ends)
                    coded = _gather(pieces.data, starts, ends).dictionary_encode()
                    seen = np.bincount(coded.indices.to_numpy(), minlength=len(coded.dictionary))
                    yield pa.RecordBatch.from_pydict({"lang": pa.array([language] * len(seen), pa.string()),
                                                      "phrase": coded.dictionary.cast(pa.string()), "seen": pa.array(seen, pa.int64())})

    return texts.mapInArrow(count, "lang string, phrase string, seen long")


def _with_parts(phrases: DataFrame, words: int, sent: Broadcast) -> DataFrame:
    """``phrases`` with the counts of those of their parts that the shard holds."""
    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, root, rows in _by_language(batch, sent.value):
                found = sent.value.parts(rows.column("phrase"), root, words)
                yield pa.RecordBatch.from_pydict({**{name: rows.column(name) for name in ("lang", "phrase", "seen")},
                                                  **{name: pa.array(found[name], pa.int64()) for name in _parts(words)}})

    return phrases.mapInArrow(look_up, "lang string, phrase string, seen long, " + ", ".join(f"{name} long" for name in _parts(words)))


def frequent_phrases(docs: DataFrame, text_column: str = "text", lang_column: str = "lang", longest: int = LONGEST,
                     min_count: int = MIN_COUNT, shard_phrases: int = SHARD_PHRASES) -> list[DataFrame]:
    """Written tables of all words, and of the phrases of 2 to ``longest`` words that occur ``min_count`` times or more.

    Columns: lang, phrase, seen, and for each cut after k words left_k and
    right_k, how often the parts occur.
    """
    texts = small_batches(docs).select(F.coalesce(lang_column, F.lit("und")).alias("lang"),
                                       F.coalesce(text_column, F.lit("")).alias("text"))
    tables = []
    for words in range(1, longest + 1):
        if words == 1:
            tables.append(staged(_count(texts, 1, None).groupBy("lang", "phrase").agg(F.sum("seen").alias("seen")), "words"))
            continue
        context = docs.sparkSession.sparkContext
        shards = [context.broadcast(shard) for shard in _shards(tables[-1].where(F.col("seen") >= min_count), words - 1, shard_phrases)]
        counted = [_count(texts, words, sent) for sent in shards] or [_count(texts.limit(0), words, None)]
        summed = reduce(DataFrame.unionByName, counted).groupBy("lang", "phrase").agg(F.sum("seen").alias("seen"))
        frequent = staged(summed.where(F.col("seen") >= min_count), f"phrases-of-{words}")
        # Only frequent phrases are given the counts of their parts, which would otherwise be shuffled with every window.
        found = [_with_parts(frequent, words, sent) for sent in shards] or [frequent.select("*", *[F.lit(-1).alias(name) for name in _parts(words)])]
        merged = reduce(DataFrame.unionByName, found)
        if len(found) > 1:
            merged = merged.groupBy("lang", "phrase", "seen").agg(*[F.max(name).alias(name) for name in _parts(words)])
        known = reduce(Column.__and__, [F.col(name) >= 0 for name in _parts(words)])
        tables.append(staged(merged.where(known), f"parts-of-{words}"))
    return tables


def collocations(docs: DataFrame, text_column: str = "text", lang_column: str = "lang", longest: int = LONGEST,
                 min_count: int = MIN_COUNT, inside_percent: int = INSIDE_PERCENT, top: int = TOP,
                 shard_phrases: int = SHARD_PHRASES) -> DataFrame:
    """The ``top`` phrases of each language by how much oftener their parts occur together than alone.

    Texts are split into pieces at ``. , ; : ! ?`` and line ends, and pieces
    into words at blanks; A-Z count as a-z.  A phrase of 2 to ``longest`` words
    that occurs at least ``min_count`` times is cut in two where its score, in
    millionths, is lowest: seen * seen / (left * right).  Phrases that mostly
    stand inside a longer one are left out.

    NULL texts have no words, a NULL language counts as ``und``, repeated rows
    count each time and an empty table gives no rows.  Only the two named
    columns are read.
    """
    words, *phrases = frequent_phrases(docs, text_column, lang_column, longest, min_count, shard_phrases)
    scored = None
    for length, table in enumerate(phrases, start=2):
        cuts = F.array(*[F.struct(_score(f"left_{cut}", f"right_{cut}").alias("score"), F.lit(cut).alias("cut"),
                                  F.col(f"left_{cut}").alias("l"), F.col(f"right_{cut}").alias("r")) for cut in range(1, length)])
        rows = table.select("lang", "phrase", F.col("seen").alias("a"), F.array_min(cuts).alias("cut"))
        for longer, holders in enumerate(phrases[length - 1:], start=length + 1):
            rows = _standing_alone(rows, holders, length, longer, inside_percent)
        rows = rows.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
        scored = rows if scored is None else scored.unionByName(rows)
    # The phrases of a large language are ranked in parts first; one task sees only the best of each part.
    best = scored.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(_PARTS)))
    for groups in (["lang", "part"], ["lang"]):
        order = Window.partitionBy(*groups).orderBy(F.desc("score"), F.desc("a"), "phrase")
        best = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    totals = words.groupBy("lang").agg(F.sum("seen").alias("n"))
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def _score(left: str, right: str) -> Column:
    """Whole millionths of seen * seen / (left * right), in decimals, which hold 38 digits."""
    exact = {name: f"CAST({name} AS DECIMAL(15, 0))" for name in ("seen", left, right)}
    return F.expr(f"({exact['seen']} * {exact['seen']} * 1000000) DIV ({exact[left]} * {exact[right]})")


def _standing_alone(rows: DataFrame, holders: DataFrame, length: int, longer: int, inside_percent: int) -> DataFrame:
    """``rows`` without phrases that a phrase of ``longer`` words holds in ``inside_percent`` of their occurrences or more."""
    split = F.split("phrase", " ")
    parts = F.array(*[F.array_join(F.slice(split, at, length), " ") for at in range(1, longer - length + 2)])
    held = (holders.select("lang", F.explode(parts).alias("phrase"), "seen")
            .groupBy("lang", "phrase").agg(F.max("seen").alias("held")))
    return rows.join(held, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("held") < inside_percent * F.col("a"), F.lit(True))).drop("held")
