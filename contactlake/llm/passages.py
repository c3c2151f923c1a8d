"""Find long passages that documents share, exactly or with small changes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contactlake.llm.tables import small_batches, staged
from contactlake.llm.words import mixed, slices, split_words, word_hashes

SEED_WORDS = 5
MIN_WORDS = 50
SIMILARITY = 0.8
# What a word between two runs of a chain costs, on either side; a matched word counts 1.
GAP_COST = 0.1
# Words on either side of a chain in which its passage may go on, and the most between two of its runs.
MARGIN = 30
# Share of a passage's words that its seeds cover at least; a fifth of the words changed at random leaves about 0.6.
COVERED = 0.4
# Runs are compared within stretches of so many words of the document where they first occur.
BLOCK = 64
# Seeds are dealt into 2**12 groups by their first bits; of each group 2**16 bits tell which seeds are repeated.
GROUP_BITS = 12
FILTER_BITS = 28
_FACTOR = 0x9E3779B97F4A7C15


def _sequences(hashes: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of every sequence of ``length`` neighbouring words, from the words' hashes."""
    if len(hashes) < length:
        return np.zeros(0, np.uint64)
    with np.errstate(over="ignore"):
        powers, inverse = (np.cumprod(np.full(len(hashes), factor, np.uint64)) for factor in (_FACTOR, pow(_FACTOR, -1, 1 << 64)))
        total = np.append(np.uint64(0), np.cumsum(hashes * powers))
        return mixed((total[length:] - total[:-length]) * inverse[:len(total) - length] + np.uint64(length))


def _all_seeds(texts: pa.Array, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes, each text's first word, each word's text, the hashes of all seeds, and which of them lie in one long enough text."""
    words = split_words(texts)
    counts = np.diff(words.first)
    hashes, owner = word_hashes(words), np.repeat(np.arange(len(counts)), counts)
    seeds = _sequences(hashes, SEED_WORDS)
    begins = owner[:len(seeds)]
    return hashes, words.first, owner, seeds, (np.arange(len(seeds)) + SEED_WORDS <= words.first[1:][begins]) & (counts[begins] >= min_words)


def _shared_seeds(texts: pa.Array, min_words: int, repeated: np.ndarray) -> tuple[np.ndarray, ...]:
    """Text number, word number and hash of every repeated seed.

    Where a seed comes again within ``min_words`` words, as in repeated lines or one word over and over, its hash tells
    the how manieth it is: such stretches then match in order, and not every place with the same one.
    """
    _, first, owner, seeds, inside = _all_seeds(texts, min_words)
    bit = seeds >> np.uint64(64 - FILTER_BITS)
    places = np.flatnonzero(inside & (repeated[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1).astype(bool))
    found, texts_of = seeds[places], owner[places]
    order = np.argsort(found, kind="stable")
    again = np.zeros(len(order), bool)
    again[1:] = (np.diff(found[order]) == 0) & (np.diff(texts_of[order]) == 0) & (np.diff(places[order]) < min_words)
    index = np.arange(len(order))
    number = (index - np.maximum.accumulate(np.where(again, 0, index))) % min_words
    later = order[number > 0]
    found[later] = mixed(found[later] + number[number > 0].astype(np.uint64))
    return texts_of, places - first[texts_of], found


def _repeated(rows: DataFrame, min_words: int) -> np.ndarray:
    """One bit for each value of the first ``FILTER_BITS`` bits of a hash: whether a seed with it occurs twice or more.

    Seeds that occur once are most of a corpus, and are left out by these bits before any join.  The more
    repeated seeds there are, the more others pass; the join then drops them.
    """
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for part in slices(batch.column(0)):
                *_, seeds, inside = _all_seeds(part, min_words)
                held.append(seeds[inside] >> np.uint64(32 - GROUP_BITS))
                size += len(held[-1])
                if size > 1 << 22:
                    yield packed(held)
                    held, size = [], 0
        if held:
            yield packed(held)

    def packed(held: list[np.ndarray]) -> pa.RecordBatch:
        values, times = np.unique(np.concatenate(held), return_counts=True)
        values = np.repeat(values, np.minimum(times, 2))
        edges = np.searchsorted(values, np.arange((1 << GROUP_BITS) + 1, dtype=np.uint64) << np.uint64(32))
        seeds = pa.Array.from_buffers(pa.binary(), 1 << GROUP_BITS, [None, pa.py_buffer((4 * edges).astype(np.int32)), pa.py_buffer(values.astype("<u4"))])
        return pa.RecordBatch.from_arrays([pa.array(np.arange(1 << GROUP_BITS, dtype=np.int32)), seeds], names=["part", "seeds"])

    def compare(group: pa.Table) -> pa.Table:
        values = np.sort(np.frombuffer(b"".join(group["seeds"].to_pylist()), "<u4"))
        bits = np.zeros(1 << FILTER_BITS - GROUP_BITS, bool)
        bits[values[1:][values[1:] == values[:-1]] >> np.uint32(32 + GROUP_BITS - FILTER_BITS)] = True
        return pa.table({"part": group["part"][:1], "bits": [np.packbits(bits, bitorder="little").tobytes()]})

    result = np.zeros((1 << GROUP_BITS, 1 << FILTER_BITS - GROUP_BITS - 3), np.uint8)
    dealt = rows.select("text").mapInArrow(deal, "part int, seeds binary")
    for row in staged(dealt.groupBy("part").applyInArrow(compare, "part int, bits binary"), "repeated").toLocalIterator():
        result[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    return result.ravel()


def _runs(places: np.ndarray, others: np.ndarray, sizes: np.ndarray) -> list[tuple[int, int, int, int]]:
    """Start and end, in either text, of the stretches that overlapping or touching matches cover, by start."""
    places, others = places.astype(np.int64), others.astype(np.int64)
    order = np.lexsort((places, places - others))
    place, shift, end = places[order], (places - others)[order], (places + sizes)[order]
    turn = np.append(True, shift[1:] != shift[:-1])
    base = np.cumsum(turn) << 32
    reach = np.maximum.accumulate(end + base) - base
    begin = np.flatnonzero(turn | np.append(True, place[1:] > reach[:-1]))
    ends = np.maximum.reduceat(end, begin)
    return sorted(zip(place[begin].tolist(), ends.tolist(), (place - shift)[begin].tolist(), (ends - shift[begin]).tolist()))


def chain(places: np.ndarray, others: np.ndarray, sizes: np.ndarray) -> list[list[tuple[int, int, int, int]]]:
    """Chains of runs that go forward in both texts; a run is its start and end in either text, and is in one chain.

    A run continues the chain with the best score that ends at most ``MARGIN`` words before it in both texts, less the
    cost of the words between.
    """
    runs, score, link, near = _runs(places, others, sizes), [], [], []
    for index, (start, end, first_start, first_end) in enumerate(runs):
        near = [at for at in near if runs[at][1] >= start - MARGIN]
        value, before = 0, -1
        for at in near:
            a, b, c, d = runs[at]
            if a < start and b < end and c < first_start and d < first_end and first_start - d <= MARGIN:
                gain = score[at] - GAP_COST * (max(start - b, 0) + max(first_start - d, 0)) - max(b - start, d - first_start, 0)
                value, before = max((value, before), (gain, at))
        score.append(end - start + value)
        link.append(before)
        near.append(index)
    chains, used = [], set()
    for at in sorted(range(len(runs)), key=score.__getitem__, reverse=True):
        found = []
        while at >= 0 and at not in used:
            used.add(at)
            found.append(runs[at])
            at = link[at]
        if found:
            chains.append(found[::-1])
    return chains


def _common_words(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places, in either text, of a longest common subsequence of words."""
    if np.array_equal(left, right):
        return np.arange(len(left)), np.arange(len(left))
    positions: dict[int, int] = {}
    for index, word in enumerate(left.tolist()):
        positions[word] = positions.get(word, 0) | 1 << index
    full = (1 << len(left)) - 1
    rows = [full]
    for word in right.tolist():
        hit = rows[-1] & positions.get(word, 0)
        rows.append((rows[-1] + hit | rows[-1] - hit) & full)
    pairs, i, j = [], len(left), len(right)
    while i and j:
        if rows[j] >> i - 1 & 1:
            i -= 1
        else:
            j -= 1
            if rows[j] >> i - 1 & 1:
                i -= 1
                pairs.append((i, j))
    found = np.array(pairs[::-1], np.int64).reshape(-1, 2)
    return found[:, 0], found[:, 1]


def align(left: np.ndarray, right: np.ndarray, left_core: tuple[int, int], right_core: tuple[int, int], min_words: int = MIN_WORDS,
          similarity: float = SIMILARITY) -> list[tuple[int, int, int, int, float]]:
    """Extend a chain's core at both ends while the texts agree, and return the similar passages in it.

    Similarity is twice the length of the longest common subsequence of words
    over the length of both.  Where the whole is not similar enough, the stretch
    that agrees least is taken out, and what lies on either side is tried alone.
    """
    def reach(a: np.ndarray, b: np.ndarray) -> int:
        size = min(len(a), len(b))
        gain = np.cumsum(np.where(a[:size] == b[:size], 1, -2))
        return int(gain.argmax()) + 1 if size and gain.max() > 0 else 0

    back = reach(left[:left_core[0]][::-1], right[:right_core[0]][::-1])
    ahead = reach(left[left_core[1]:], right[right_core[1]:])
    a, b, c, d = left_core[0] - back, left_core[1] + ahead, right_core[0] - back, right_core[1] + ahead
    if b - a < min_words:
        return []
    ours, theirs = _common_words(left[a:b], right[c:d])
    # A passage is similar enough when its common words, each worth this much, outweigh the others, which cost 1 each.
    worth = 2 * (1 - similarity) / similarity
    lost = np.diff(ours) + np.diff(theirs) - 2 - worth
    found, parts = [], [(0, len(ours) - 1)]
    while parts:
        low, high = parts.pop()
        if high < low or ours[high] - ours[low] + 1 < min_words:
            continue
        alike = 2 * (high - low + 1) / (ours[high] - ours[low] + theirs[high] - theirs[low] + 2)
        if alike >= similarity:
            found.append((a + int(ours[low]), a + int(ours[high]) + 1, c + int(theirs[low]), c + int(theirs[high]) + 1, float(alike)))
            continue
        total = np.append(0, np.cumsum(lost[low:high]))
        least = np.minimum.accumulate(total[:-1])
        end = int((total[1:] - least).argmax())
        begin = int(total[:end + 1].argmin())
        parts += [(low, low + begin), (low + end + 1, high)]
    return sorted(found)


def shared_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_words: int = MIN_WORDS,
                    similarity: float = SIMILARITY) -> DataFrame:
    """Passages of ``min_words`` words or more that also stand, nearly alike, in an earlier document.

    Every sequence of five words (A-Z in lower case) that occurs in several documents is a seed.  A seed is matched with
    its first occurrence, by id, only, so a passage in a million documents gives a million matches.  Matches of two
    documents are joined to runs, runs chained, and chains aligned.  Where seeds of one passage first occur in different
    documents, that does not show the document that has all of them: such stretches are matched with every earlier
    document whose runs lead to the same first occurrences (``_further_matches``).

    Returns the id, ``start_word`` and ``end_word`` (exclusive), ``first_id`` with ``first_start`` and ``first_end``, and
    ``similarity``.  Of several earlier documents with a passage, at least one is named.  NULL and short texts share
    nothing, nor do passages repeated inside one text.  Rows that repeat an id are one document, of which one row's text
    is aligned; rows without an id are left out.
    """
    rows = small_batches(docs).select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).where("id is not null and text is not null")
    id_type = rows.schema["id"].dataType
    repeated = _repeated(rows, min_words)

    def find_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for part in slices(batch.column(1)):
                owner, place, seed = _shared_seeds(part, min_words, repeated)
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(owner + at)), pa.array(place.astype(np.int32)), pa.array(seed.view(np.int64))],
                                                 names=["id", "place", "seed"])
                at += len(part)

    seeds = rows.mapInArrow(find_seeds, T.StructType([T.StructField("id", id_type), T.StructField("place", T.IntegerType()), T.StructField("seed", T.LongType())]))
    earlier = Window.partitionBy("seed").orderBy("id", "place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    matches = (seeds.select("id", "place", F.first("id").over(earlier).alias("first_id"), F.first("place").over(earlier).alias("first_place"))
               .where("id != first_id").withColumn("size", F.lit(SEED_WORDS)))
    runs = staged(_chained(matches, id_type, min_words, similarity), "runs")
    further = staged(_chained(_further_matches(runs, id_type, min_words), id_type, min_words, similarity, COVERED * min_words), "further-runs")
    more = _spans(further).where(F.col("matched") >= COVERED * min_words)
    # Copies of one document match alike; the earliest stands for them.
    same = Window.partitionBy("id", "start", "end", "sure").orderBy("first_id", "first_start")
    more = more.withColumn("turn", F.row_number().over(same)).where("turn = 1 or not sure")
    spans = ["start", "end", "first_start", "first_end"]
    chains = staged(_spans(runs).where(F.col("end") - F.col("start") > SEED_WORDS).select("id", "first_id", *spans)
                    .union(more.select("id", "first_id", *spans)).distinct(), "chains")
    cut = staged(_cut(rows, chains, id_type), "passages")
    left = cut.withColumnsRenamed({"words": "left_words"})
    right = cut.withColumnsRenamed({"id": "first_id", "start": "first_start", "end": "first_end", "words": "right_words"})
    both = chains.join(left, ["id", "start", "end"]).join(right, ["first_id", "first_start", "first_end"])

    @F.arrow_udf("array<struct<start: int, end: int, first_start: int, first_end: int, similarity: double>>")
    def aligned(left: pa.Array, right: pa.Array, start: pa.Array, end: pa.Array, first_start: pa.Array, first_end: pa.Array) -> pa.Array:
        found, ends = [], [0]
        for a, b, s, e, fs, fe in zip(left, right, start.to_pylist(), end.to_pylist(), first_start.to_pylist(), first_end.to_pylist()):
            before, first_before = min(s, MARGIN), min(fs, MARGIN)
            for one in align(np.frombuffer(a.as_buffer(), "<u4"), np.frombuffer(b.as_buffer(), "<u4"), (before, before + e - s),
                             (first_before, first_before + fe - fs), min_words, similarity):
                found.append((one[0] + s - before, one[1] + s - before, one[2] + fs - first_before, one[3] + fs - first_before, one[4]))
            ends.append(len(found))
        columns = list(zip(*found)) or [[]] * 5
        passages = pa.StructArray.from_arrays([*[pa.array(c, pa.int32()) for c in columns[:4]], pa.array(columns[4], pa.float64())], [*spans, "similarity"])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), passages)

    found = both.select("id", "first_id", F.explode(aligned("left_words", "right_words", *spans)).alias("found")).select("id", "first_id", "found.*")
    # Two chains of the same documents can lead to one passage; the longest is kept.
    wider = Window.partitionBy("id", "first_id").orderBy("start", F.desc("end"), "first_start", F.desc("first_end")).rowsBetween(Window.unboundedPreceding, -1)
    return (found.withColumn("reach", F.max("end").over(wider)).where("reach is null or reach < end")
            .select(F.col("id").alias(id_column), F.col("start").alias("start_word"), F.col("end").alias("end_word"),
                    "first_id", "first_start", "first_end", "similarity"))


def _chained(matches: DataFrame, id_type: T.DataType, min_words: int, similarity: float, least: float = 0) -> DataFrame:
    """The runs that the matches of two documents make, each with its chain's number and whether that is surely a passage.

    Documents whose matches have fewer than ``least`` words in all are left out.
    """
    names = ("place", "first_place", "size")
    lists = (matches.groupBy("id", "first_id").agg(*[F.collect_list(name).alias(name) for name in names], F.sum("size").alias("matched"))
             .where(F.col("matched") >= least).drop("matched"))
    fields = [T.StructField("id", id_type), T.StructField("first_id", id_type), *[T.StructField(name, T.IntegerType()) for name in ("start", "end", "first_start", "chain")],
              T.StructField("sure", T.BooleanType())]

    def find_chains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owner, found, sure = [], [], []
            for row, lists in enumerate(zip(*batch.columns[2:])):
                for number, runs in enumerate(chain(*[one.values.to_numpy() for one in lists])):
                    size, other = runs[-1][1] - runs[0][0], runs[-1][3] - runs[0][2]
                    # Overlapping runs count once.
                    matched = size - sum(max(after[0] - run[1], 0) for run, after in zip(runs, runs[1:]))
                    matched -= sum(max(run[3] - after[2], 0) for run, after in zip(runs, runs[1:]))
                    owner += [row] * len(runs)
                    found += [(*run[:3], number) for run in runs]
                    sure += [size >= min_words and 2 * matched >= similarity * (size + other)] * len(runs)
            columns = np.array(found, np.int32).reshape(-1, 4).T
            picked = pa.array(owner, pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0).take(picked), batch.column(1).take(picked), *map(pa.array, columns), pa.array(sure, pa.bool_())],
                                             names=[f.name for f in fields])

    return lists.mapInArrow(find_chains, T.StructType(fields))


def _spans(runs: DataFrame) -> DataFrame:
    """Every chain's start and end in either text, and how many words its runs have."""
    size = F.col("end") - F.col("start")
    return runs.groupBy("id", "first_id", "chain", "sure").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.min("first_start").alias("first_start"),
        F.max(F.col("first_start") + size).alias("first_end"), F.sum(size).alias("matched"))


def _further_matches(runs: DataFrame, id_type: T.DataType, min_words: int) -> DataFrame:
    """Matches with all earlier documents, for stretches whose seeds first occur in several places.

    Two documents share a seed exactly when their runs lead to the same first occurrence, so the runs tell all that they
    share.  Chains meet where ``min_words`` words have enough words in runs, of two chains or more; such a stretch is open
    while some of these words are in no sure passage.  Its runs are compared with those of other stretches where chains
    meet, and with all runs of the documents that it leads to.  Any other document has nothing there that the first
    occurrences do not have.
    """
    columns = ["first_id", "start", "end", "first_start"]
    fields = [T.StructField("id", id_type), *[runs.schema[name] for name in columns], T.StructField("open", T.BooleanType())]
    listed = runs.groupBy("id").agg(F.collect_list(F.struct(*columns, "chain", "sure")).alias("runs"))

    def find_meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                own = batch.column(1)[row].values
                start, end, number, sure = (own.field(name).to_numpy(zero_copy_only=False) for name in ("start", "end", "chain", "sure"))
                partner = own.field("first_id").dictionary_encode().indices.to_numpy().astype(np.int64)
                _, label = np.unique(partner << 32 | number, return_inverse=True)
                low, high = np.full(label.max() + 1, 1 << 30), np.zeros(label.max() + 1, np.int64)
                np.minimum.at(low, label, start)
                np.maximum.at(high, label, end)
                size = int(end.max()) + min_words
                cover = lambda a, b: np.cumsum(np.bincount(a, minlength=size + 1) - np.bincount(b, minlength=size + 1))[:size] > 0
                covered, known = cover(start, end), cover(low[label[sure]], high[label[sure]])
                within = lambda marks: np.diff(np.append(0, np.cumsum(marks))[np.maximum(np.stack([np.arange(size) - min_words + 1, np.arange(size) + 1]), 0)], axis=0)[0]
                begun, over = np.cumsum(np.bincount(low, minlength=size)), np.cumsum(np.bincount(high, minlength=size))
                chains = begun - over[np.maximum(np.arange(size) - min_words + 1, 0)]
                meet = (within(covered) >= COVERED * min_words) & (chains > 1)
                if meet.any():
                    inside, still_open = (reached(np.flatnonzero(last), start, end, size) for last in (meet, meet & (within(covered & ~known) > 0)))
                    picked = own.take(pa.array(np.flatnonzero(inside)))
                    ids = batch.column(0).take(pa.array(np.full(len(picked), row)))
                    yield pa.RecordBatch.from_arrays([ids, *[picked.field(name) for name in columns], pa.array(still_open[inside])], names=[f.name for f in fields])

    def reached(last: np.ndarray, start: np.ndarray, end: np.ndarray, size: int) -> np.ndarray:
        """Which runs have a word in one of the stretches of ``min_words`` words that end at ``last``."""
        steps = np.bincount(np.maximum(last - min_words + 1, 0), minlength=size + 1) - np.bincount(last + 1, minlength=size + 1)
        marked = np.append(0, np.cumsum(np.cumsum(steps) > 0))
        return marked[end] > marked[start]

    first_end = F.col("first_start") + F.col("end") - F.col("start")
    blocks = F.explode(F.sequence(F.floor(F.col("first_start") / BLOCK), F.floor((first_end - 1) / BLOCK))).alias("block")
    shift = (F.col("start") - F.col("first_start")).alias("shift")
    meetings = staged(listed.mapInArrow(find_meetings, T.StructType(fields)), "meetings")
    own = meetings.where("open")
    ours = own.select("id", "first_id", "first_start", first_end.alias("first_end"), shift, blocks)
    others = lambda rows: rows.select(F.col("id").alias("other_id"), "first_id", F.col("first_start").alias("other_start"), first_end.alias("other_end"),
                                      shift.alias("other_shift"), blocks)
    led_to = own.select("id", F.col("first_id").alias("other_id")).distinct()
    begin = F.greatest("first_start", "other_start", F.col("block") * BLOCK)
    size = F.least("first_end", "other_end", (F.col("block") + 1) * BLOCK) - begin
    compared = [ours.join(others(meetings), ["first_id", "block"]), ours.join(led_to.join(others(runs), "other_id"), ["id", "first_id", "block"])]
    shared = [rows.where((F.col("other_id") < F.col("id")) & (size > 0)).select(
        "id", F.col("other_id").alias("first_id"), (begin + F.col("shift")).cast("int").alias("place"), (begin + F.col("other_shift")).cast("int").alias("first_place"),
        size.cast("int").alias("size")) for rows in compared]
    return shared[0].union(shared[1]).union(own.select("id", "first_id", "start", "first_start", F.col("end") - F.col("start")))


def _cut(rows: DataFrame, chains: DataFrame, id_type: T.DataType) -> DataFrame:
    """The words, as 32-bit hashes, of every span that a chain has in either text, with the margin around it."""
    spans = chains.select("id", "start", "end").union(chains.select("first_id", "first_start", "first_end")).distinct()
    wanted = spans.groupBy("id").agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))
    fields = [T.StructField("id", id_type), T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType()), T.StructField("words", T.BinaryType())]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for part in slices(batch.column(1)):
                words = split_words(part)
                hashes = (word_hashes(words) >> np.uint64(32)).astype("<u4")
                owner, found = [], []
                for row in range(len(part)):
                    low, high = words.first[row], words.first[row + 1]
                    for start, end in zip(batch.column(2)[at + row].as_py(), batch.column(3)[at + row].as_py()):
                        owner.append(at + row)
                        found.append((start, end, hashes[max(low, low + start - MARGIN):min(high, low + end + MARGIN)].tobytes()))
                at += len(part)
                starts, ends, data = list(zip(*found)) or [[]] * 3
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(owner, pa.int64())), pa.array(starts, pa.int32()), pa.array(ends, pa.int32()), pa.array(data, pa.binary())],
                                                 names=[f.name for f in fields])

    one_each = rows.join(wanted, "id").select("id", "text", "starts", "ends")
    return one_each.mapInArrow(cut, T.StructType(fields)).dropDuplicates(["id", "start", "end"])
