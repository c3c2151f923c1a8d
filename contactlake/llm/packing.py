"""Pack tokenised documents into fixed windows with minimum bin slack."""

from __future__ import annotations

import json
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from re import compile as pattern

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contactlake.llm.tables import small_batches, staged
from contactlake.llm.words import slices

WINDOW_TOKENS = 1024
END_ID = 0
# How byte-level vocabularies cut text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_JOINED_SPACE = pattern(r"\s ")


class WordTokenizer(dict):
    """Token ids, as little-endian 32-bit integers, of a byte-level BPE file made for the ``tokenizers`` library.

    A token never reaches over a space that follows a visible character, so
    texts are cut there, and the ids of words seen before are looked up.
    Texts with a space after other white space are encoded whole.
    """

    MOST = 300_000

    def __init__(self, path: str):
        super().__init__()
        with open(path, encoding="utf-8") as file:
            model = json.load(file)
        visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [byte for byte in range(256) if byte not in visible]
        alphabet = {chr(byte): byte for byte in visible} | {chr(256 + n): byte for n, byte in enumerate(others)}
        special = {token["content"]: token["id"] for token in model["added_tokens"]}
        vocabulary = {bytes(alphabet[c] for c in token): id for token, id in model["model"]["vocab"].items()
                      if token not in special}
        self.encoding = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=vocabulary, special_tokens=special)

    def __missing__(self, text: str) -> bytes:
        if len(self) >= self.MOST:
            self.clear()
        ids = self[text] = self.whole(text)
        return ids

    def whole(self, text: str) -> bytes:
        return np.array(self.encoding.encode(text, allowed_special="all"), "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        if _JOINED_SPACE.search(text):
            return self.whole(text)
        first, *rest = text.split(" ")
        return self[first] + b"".join(map(self.__getitem__, map(" ".__add__, rest)))


@lru_cache(maxsize=2)
def _tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def tokenize(docs: DataFrame, tokenizer_file: str, window: int = WINDOW_TOKENS, id_column: str = "doc_id",
             text_column: str = "text", keep_ids: bool = False) -> DataFrame:
    """Cut every document's token ids, and the id 0 after them, into pieces of ``window`` ids and a rest.

    Returns per piece the document's id, ``start``, ``length``, ``ids_crc32``
    (of the ids as little-endian 32-bit integers), ``doc_tokens``, the ``task``
    that cut it, its ``turn`` among the task's pieces of that length and, with
    ``keep_ids``, the ``ids``.  A NULL text counts as empty and has one id.
    """
    fields = [docs.select(id_column).schema[0], *[T.StructField(name, T.LongType()) for name in
              ("start", "length", "ids_crc32", "doc_tokens", "task", "turn")]]
    if keep_ids:
        fields.append(T.StructField("ids", T.BinaryType()))
    end = np.array([END_ID], "<u4").tobytes()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(tokenizer_file)
        task, turns = TaskContext.get().partitionId(), Counter()
        for batch in batches:
            at = 0
            for part in slices(batch.column(1)):
                rows, cut = [], []
                for row, text in enumerate(part, start=at):
                    ids = tokenizer.encode(text.as_py() or "") + end
                    for start in range(0, len(ids), 4 * window):
                        piece = ids[start:start + 4 * window]
                        length = len(piece) // 4
                        rows.append(row)
                        cut.append((start // 4, length, zlib.crc32(piece), len(ids) // 4, task, turns[length],
                                    *([piece] if keep_ids else [])))
                        turns[length] += 1
                at += len(part)
                columns = list(zip(*cut))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows, pa.int64())), *[pa.array(c, pa.int64()) for c in columns[:6]],
                     *[pa.array(c, pa.binary()) for c in columns[6:]]], names=[f.name for f in fields])

    return small_batches(docs).select(id_column, text_column).mapInArrow(pieces, T.StructType(fields))


@dataclass
class Pattern:
    """``repeats`` equal sequences, each holding ``counts[length]`` pieces of a length, longest first."""

    repeats: int
    counts: dict[int, int]


def fill_patterns(lengths: dict[int, int], window: int) -> list[Pattern]:
    """Deal pieces, given as counts by length, to windows: each window gets the set of lengths that fills it best.

    The longest piece left opens a window.  A bitset holds which sums the other
    lengths can make; the largest that fits is traced back to counts by length.
    The same set is then used until one of its lengths runs out, so the work
    depends on the number of different lengths and not on that of pieces.
    """
    left = {length: count for length, count in sorted(lengths.items(), reverse=True) if count}
    patterns = []
    while left:
        longest = next(iter(left))
        room = window - longest
        mask = (1 << room + 1) - 1
        sums, steps = 1, []
        for length, count in left.items():
            if length > room:
                continue
            steps.append((length, sums))
            count = min(count - (length == longest), room // length)
            size = 1
            while count > 0:
                size = min(size, count)
                sums |= sums << size * length & mask
                count -= size
                size *= 2
            if sums >> room:
                steps.append((0, sums))
                break
        used, rest = Counter({longest: 1}), sums.bit_length() - 1
        for length, before in reversed(steps):
            while length and not before >> rest & 1:
                used[length] += 1
                rest -= length
        repeats = min(left[length] // count for length, count in used.items())
        patterns.append(Pattern(repeats, dict(sorted(used.items(), reverse=True))))
        for length, count in used.items():
            left[length] -= repeats * count
            if not left[length]:
                del left[length]
    return patterns


def pack_documents(docs: DataFrame, tokenizer_file: str, window: int = WINDOW_TOKENS, id_column: str = "doc_id",
                   text_column: str = "text", keep_ids: bool = False) -> DataFrame:
    """Place every piece of every tokenised document in a sequence of at most ``window`` tokens.

    Whole windows make sequences of their own; ``fill_patterns`` combines the
    rests.  It sees only how many pieces have each length, at most ``window``
    numbers.  Pieces of a length are numbered task by task, and the number
    decides the sequence.  Only counts per task and length are summed up for
    that, so the ids are written once and not shuffled while those counts are
    small enough to broadcast.

    Returns per piece its document's id, ``start``, ``length``, ``ids_crc32``,
    ``doc_tokens``, with ``keep_ids`` the ``ids``, ``sequence_id`` and ``offset``.  Rows
    that repeat an id are packed each; an empty table gives an empty result.
    """
    pieces = staged(tokenize(docs, tokenizer_file, window, id_column, text_column, keep_ids), "pieces")
    lengths = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    slots: dict[int, list[tuple[int, int, int, int]]] = {length: [] for length in lengths}
    dealt, sequence = Counter(), 0
    for fill in fill_patterns(lengths, window):
        offset = 0
        for length, count in fill.counts.items():
            slots[length].append((dealt[length], sequence, count, offset))
            dealt[length] += fill.repeats * count
            offset += length * count
        sequence += fill.repeats
    ranges = {length: np.array(rows, np.int64) for length, rows in slots.items()}

    @F.arrow_udf("struct<sequence_id: bigint, offset: bigint>")
    def place(length: pa.Array, number: pa.Array) -> pa.Array:
        length, number = length.to_numpy(), number.to_numpy()
        sequence, offset = np.zeros(len(length), np.int64), np.zeros(len(length), np.int64)
        for size in np.unique(length):
            rows = np.flatnonzero(length == size)
            found = ranges[size][np.searchsorted(ranges[size][:, 0], number[rows], side="right") - 1]
            turn = number[rows] - found[:, 0]
            sequence[rows] = found[:, 1] + turn // found[:, 2]
            offset[rows] = found[:, 3] + turn % found[:, 2] * size
        return pa.StructArray.from_arrays([pa.array(sequence), pa.array(offset)], ["sequence_id", "offset"])

    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    dealt_before = staged(pieces.groupBy("length", "task").count().select(
        "length", "task", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before")), "piece-counts")
    numbered = pieces.join(dealt_before, ["length", "task"])
    kept = [column for column in pieces.columns if column not in ("task", "turn")]
    return numbered.withColumn("place", place("length", F.col("before") + F.col("turn"))).select(*kept, "place.*")
