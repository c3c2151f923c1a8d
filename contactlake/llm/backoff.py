"""Score texts with a Katz backoff language model of the whole corpus."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contactlake.llm.tables import small_batches, staged
from contactlake.llm.words import slices, split_words, word_hashes

# Words and pairs of at least this share of all tokens are sent to every task: 100,000 of each at most.
COMMON_SHARE = 1e-5
# The token after each text's last word; it also comes before the first.
END = np.uint64(1)
# Counts up to this one are discounted.
DISCOUNTED = 5


def good_turing(sizes: dict[int, int]) -> tuple[list[float], float]:
    """Factors for counts 0 to ``DISCOUNTED`` (the first is unused), and what they free, as a number of tokens.

    ``sizes[r]`` is how many n-grams occur r times.  Where there are too few of
    them for the estimate, counts lose half a token each.
    """
    n = [sizes.get(r, 0) for r in range(DISCOUNTED + 2)]
    if all(n[1:]):
        tail = (DISCOUNTED + 1) * n[-1] / n[1]
        factors = [1.0] + [((r + 1) * n[r + 1] / (r * n[r]) - tail) / (1 - tail) if tail < 1 else 0.0 for r in range(1, DISCOUNTED + 1)]
        if all(0 < factor < 1 for factor in factors[1:]):
            return factors, sum((1 - factors[r]) * r * n[r] for r in range(1, DISCOUNTED + 1))
    factors = [1.0] + [1 - 0.5 / r for r in range(1, DISCOUNTED + 1)]
    return factors, sum(0.5 * n[r] for r in range(1, DISCOUNTED + 1))


@dataclass
class BackoffModel:
    """Words and word pairs as one table partitioned by key, and its frequent rows for every task.

    A word's ``share`` is the log10 of its own probability, its ``weight`` that of
    what it leaves to words not seen after it.  A pair's ``share`` is how far its
    log10 probability is above the sum of the two.  ``common`` (sorted keys),
    ``counts`` and ``values`` (share and weight together) are the frequent rows;
    ``unseen`` is the probability of a new word, ``unseen_total`` of all of them.
    """

    table: DataFrame
    tokens: int
    types: int
    common: np.ndarray
    counts: np.ndarray
    values: np.ndarray
    unseen: float
    unseen_total: float


def _pair_keys(before: np.ndarray, words: np.ndarray) -> np.ndarray:
    return (before << np.uint64(1) | before >> np.uint64(63)) ^ words


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the texts' words, each text followed by ``END``, and where each text begins."""
    words = split_words(texts)
    return np.insert(word_hashes(words), words.first[1:], END), words.first + np.arange(len(words.first))


def train(docs: DataFrame, text_column: str = "text") -> BackoffModel:
    """Count all words and all pairs of neighbouring words of all texts, and smooth the counts.

    Words are told apart by 64-bit hashes.  A NULL text counts as empty.
    """
    texts = small_batches(docs).select(F.col(text_column).alias("text"))

    def counter(count: Callable[[list[np.ndarray]], pa.RecordBatch]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held, size = [], 0
            for batch in batches:
                for part in slices(batch.column(0)):
                    held.append(_tokens(part)[0])
                    size += len(held[-1])
                    if size > 1 << 22:
                        yield count(held)
                        held, size = [], 0
            if held:
                yield count(held)
        return run

    words = staged(texts.mapInArrow(counter(_counted), "word bigint, seen bigint").groupBy("word").agg(F.sum("seen").alias("seen")), "words")
    tokens, types = words.agg(F.coalesce(F.sum("seen"), F.lit(0)), F.count("*")).first()
    pairs = staged(texts.mapInArrow(counter(_counted_pairs), "history bigint, word bigint, seen bigint")
                   .groupBy("history", "word").agg(F.sum("seen").alias("seen")), "pairs")
    sizes, pair_sizes = ({row["seen"]: row["count"] for row in table.where(F.col("seen") <= DISCOUNTED + 1).groupBy("seen").count().collect()}
                         for table in (words, pairs))
    factors, freed = good_turing(sizes)
    pair_factors, _ = good_turing(pair_sizes)
    # The freed share goes to words not seen yet; their number is estimated from the words seen once and twice.
    unseen_types = max(1.0, sizes.get(1, 0) ** 2 / (2 * max(sizes.get(2, 0), 1)))
    total = tokens - freed + max(freed, 0.5)
    unseen_total = max(freed, 0.5) / total

    least = COMMON_SHARE * tokens
    own = words.select("word", F.col("seen").alias("word_seen"), (_discounted("seen", factors) / total).alias("own"))
    lowered = _looked_up(pairs, own, "word", least)
    histories = lowered.groupBy("history").agg(F.sum("seen").alias("followed"), F.sum(_discounted("seen", pair_factors)).alias("kept"), F.sum("own").alias("lower"))
    # After a word whose pairs are all too frequent to be discounted, one more token is left to other words.
    followed = F.col("followed") + F.when(F.col("followed") - F.col("kept") < 1e-6, 1).otherwise(0)
    weights = histories.select(F.col("history").alias("word"), followed.alias("followed"), F.log10((followed - F.col("kept")) / followed / (1 - F.col("lower"))).alias("weight"))
    known = staged(own.join(weights, "word"), "word-weights")
    before = known.select(F.col("word").alias("history"), "word_seen", "followed", "weight")
    both = _looked_up(_looked_up(pairs, before, "history", least), own, "word", least)
    key = F.shiftleft("history", 1).bitwiseOR(F.shiftrightunsigned("history", 63)).bitwiseXOR(F.col("word"))
    above = F.log10(_discounted("seen", pair_factors) / F.col("followed")) - F.col("weight") - F.log10("own")
    table = staged(known.select(F.col("word").alias("key"), F.col("word_seen").alias("seen"), F.log10("own").alias("share"), "weight")
                   .union(both.select(key, "seen", above, F.lit(0.0))), "model")

    rows = table.where((F.col("seen") >= least) | (F.col("key") == int(END.view(np.int64)))).toPandas()
    common = rows["key"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(common)
    counts, values = rows["seen"].to_numpy(np.int64), (rows["share"] + rows["weight"]).to_numpy(np.float64)
    if not len(order):
        common, order, counts, values = np.array([END]), np.zeros(1, np.int64), np.zeros(1, np.int64), np.full(1, np.log10(unseen_total))
    return BackoffModel(table, tokens, types, common[order], counts[order], values[order], unseen_total / unseen_types, unseen_total)


def _discounted(seen: str, factors: list[float]) -> Column:
    return F.col(seen) * F.coalesce(F.get(F.array(*[F.lit(float(factor)) for factor in factors]), F.least(F.col(seen), F.lit(DISCOUNTED + 1)).cast("int")), F.lit(1.0))


def _looked_up(rows: DataFrame, words: DataFrame, key: str, least: float) -> DataFrame:
    """Add what ``words`` has for ``key``; words seen ``least`` times are sent to every task, so no key of the join is hot."""
    frequent = F.broadcast(words.where(F.col("word_seen") >= least).drop("word_seen"))
    rare = words.where(F.col("word_seen") < least).drop("word_seen")
    return rows.join(frequent, key).unionByName(rows.join(frequent.select(key), key, "left_anti").join(rare, key))


def _counted(held: list[np.ndarray]) -> pa.RecordBatch:
    words, seen = np.unique(np.concatenate(held), return_counts=True)
    return pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(seen)], names=["word", "seen"])


def _counted_pairs(held: list[np.ndarray]) -> pa.RecordBatch:
    words = np.concatenate(held)
    before = np.append(END, words[:-1])
    _, first, seen = np.unique(_pair_keys(before, words), return_index=True, return_counts=True)
    return pa.RecordBatch.from_arrays([pa.array(before[first].view(np.int64)), pa.array(words[first].view(np.int64)), pa.array(seen)], names=["history", "word", "seen"])


def score_texts(docs: DataFrame, model: BackoffModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The log10 probability of every text under ``model``, and under word counts plus one half.

    A token has the discounted share of its pair with the word before it; where
    that pair is new, its own share times what the word before leaves to others.
    Frequent words and pairs are looked up in the task, all others, counted per
    text, by a join with the table; each of them is rare, so no key of the join is hot.

    Returns the id, ``n_tokens`` (with the end), ``n_known``, ``train_tokens``,
    ``base_score`` and ``score``.  A NULL text counts as empty.  Rows that
    repeat an id are added up.
    """
    common, counts, values = model.common, model.counts, model.values
    floor = np.log10(model.tokens + 0.5 * (model.types + 1))
    fields = [T.StructField("id", docs.schema[id_column].dataType), *[T.StructField(n, T.LongType()) for n in ("key", "words", "pairs", "tokens", "known")],
              T.StructField("base", T.DoubleType()), T.StructField("score", T.DoubleType())]

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for part in slices(batch.column(1)):
                hashes, first = _tokens(part)
                size = len(hashes)
                owner = np.tile(np.repeat(np.arange(len(part)), np.diff(first)), 2)
                keys = np.append(hashes, _pair_keys(np.append(END, hashes[:-1]), hashes))
                place = np.minimum(np.searchsorted(common, keys), len(common) - 1)
                found = common[place] == keys
                seen = np.where(found, counts[place], 0)[:size]
                add = lambda numbers: np.bincount(owner[:len(numbers)], numbers, len(part))
                ids, none = batch.column(0).slice(at, len(part)), np.zeros(len(part), np.int64)
                at += len(part)
                # One row per text; its key is a number that spreads the rows and is looked up in vain.
                yield _rows(fields, ids, np.arange(len(part)) * 7919 + size, none, none, np.diff(first), add(seen > 0).astype(np.int64),
                            add(np.where(found[:size], np.log10(seen + 0.5) - floor, 0)), add(np.where(found, values[place], 0)))
                order = np.flatnonzero(~found)
                order = order[np.lexsort((keys[order], owner[order]))]
                new = np.ones(len(order), bool)
                new[1:] = (keys[order][1:] != keys[order][:-1]) | (owner[order][1:] != owner[order][:-1])
                begin = np.flatnonzero(new)
                times, none, single = np.diff(np.append(begin, len(order))), np.zeros(len(begin), np.int64), order[begin] < size
                yield _rows(fields, ids.take(pa.array(owner[order][begin])), keys[order][begin].view(np.int64), times * single, times * ~single, none, none,
                            none.astype(np.float64), none.astype(np.float64))

    looked = docs.select(id_column, text_column).mapInArrow(look_up, T.StructType(fields))
    joined = looked.join(model.table, "key", "left").withColumn("seen", F.coalesce("seen", F.lit(0)))
    value = F.coalesce(F.col("share") + F.col("weight"), F.when(F.col("words") > 0, float(np.log10(model.unseen))).otherwise(0.0))
    parts = joined.select("id", "tokens", (F.col("known") + F.when(F.col("seen") > 0, F.col("words")).otherwise(0)).alias("known"),
                          (F.col("base") + F.col("words") * (F.log10(F.col("seen") + 0.5) - float(floor))).alias("base"),
                          (F.col("score") + (F.col("words") + F.col("pairs")) * value).alias("score"))
    sums = parts.groupBy("id").agg(*[F.sum(name).alias(name) for name in ("tokens", "known", "base", "score")])
    return sums.select(F.col("id").alias(id_column), F.col("tokens").alias("n_tokens"), F.col("known").alias("n_known"),
                       F.lit(model.tokens).cast("long").alias("train_tokens"), F.col("base").alias("base_score"), "score")


def _rows(fields: list[T.StructField], ids: pa.Array, *columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([ids, *map(pa.array, columns)], names=[field.name for field in fields])
