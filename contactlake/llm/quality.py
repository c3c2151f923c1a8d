"""Quality classifier: logistic regression on hashed word n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contactlake.llm.tables import small_batches, staged
from contactlake.llm.words import Words, mixed, slices, split_words, word_hashes

BITS = 18
SAMPLE_DOCS = 4000
# Bytes by kind: capital, small and other letters, digits; marks stand for themselves.
_KIND = np.arange(256, dtype=np.uint8)
_KIND[ord("A"):ord("Z") + 1] = ord("A")
_KIND[ord("a"):ord("z") + 1] = ord("a")
_KIND[ord("0"):ord("9") + 1] = ord("0")
_KIND[128:] = ord("a")


def _shapes(words: Words) -> np.ndarray:
    """Hashes of the words' shapes: kinds of characters without repeats, such as ``Aa.`` for a capitalised last word."""
    kinds = _KIND[words.data]
    kept = np.ones(len(kinds), bool)
    kept[1:] = kinds[1:] != kinds[:-1]
    kept[words.starts] = True
    place = np.append(0, np.cumsum(kept))
    return word_hashes(Words(kinds[kept], place[words.starts], place[words.ends], words.first))


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of every word of the texts, one row per word, and the texts' first words.

    A word gives itself, the pair with the word before, its shape and the pair
    of shapes; a word that repeats the one before has a shape of its own.
    """
    words = split_words(texts, lower=False)
    if not len(words.starts):
        return np.zeros((0, 4), np.int64), words.first
    plain, shape = word_hashes(words), _shapes(words)
    opening = np.zeros(len(plain), bool)
    opening[words.first[:-1][words.first[:-1] < len(plain)]] = True
    before = np.where(opening, np.uint64(1), np.roll(plain, 1))
    shape = np.where(before == plain, np.uint64(2), shape)
    shape_before = np.where(opening, np.uint64(1), np.roll(shape, 1))
    with np.errstate(over="ignore"):
        columns = [plain, mixed(plain + np.uint64(3) * before), shape + np.uint64(5), mixed(shape + np.uint64(7) * shape_before)]
    return np.stack([mixed(c) >> np.uint64(64 - BITS) for c in columns], axis=1).astype(np.int64), words.first


@dataclass
class QualityModel:
    """Weights by feature number, and the constant term."""

    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probability of label 1: the dot product of the weights and the share each feature has in the text's words."""
        found, first = features(texts)
        counts = np.diff(first)
        totals = np.zeros(len(counts))
        full = np.flatnonzero(counts)
        if len(full):
            totals[full] = np.add.reduceat(self.weights[found].sum(axis=1), first[full]) / counts[full]
        return 1 / (1 + np.exp(-(totals + self.bias)))


def fit(examples: list[tuple[np.ndarray, np.ndarray, int]], epochs: int = 6, rate: float = 0.6, l1: float = 0.02,
        l2: float = 0.1) -> QualityModel:
    """Follow the regularised leader: each weight is the closed-form minimum of the past gradients and penalties.

    ``examples`` are feature numbers, their values and the label, 0 or 1.
    """
    pull, squares = np.zeros(1 << BITS), np.zeros(1 << BITS)
    bias = np.zeros(3)  # weight, pull, squares

    def weigh(pull: np.ndarray, squares: np.ndarray) -> np.ndarray:
        return np.where(np.abs(pull) > l1, -(pull - np.sign(pull) * l1) / (np.sqrt(squares) / rate + l2), 0.0)

    order = np.random.default_rng(5)
    for _ in range(epochs):
        for index in order.permutation(len(examples)):
            numbers, values, label = examples[index]
            weights = weigh(pull[numbers], squares[numbers])
            error = 1 / (1 + np.exp(-(weights @ values + bias[0]))) - label
            gradient = error * values
            grown = squares[numbers] + gradient ** 2
            pull[numbers] += gradient - (np.sqrt(grown) - np.sqrt(squares[numbers])) / rate * weights
            squares[numbers] = grown
            bias[1] += error - (np.sqrt(bias[2] + error ** 2) - np.sqrt(bias[2])) / rate * bias[0]
            bias[2] += error ** 2
            bias[0] = -bias[1] / (np.sqrt(bias[2]) / rate + l2)
    return QualityModel(weigh(pull, squares).astype(np.float32), float(bias[0]))


def train(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
          label_column: str = "quality", sample_docs: int = SAMPLE_DOCS) -> QualityModel:
    """Learn from about ``sample_docs`` labelled documents, chosen by a hash of the id.

    Labels other than 0 and 1, and documents without a label or with both, are left out.
    Features are made where the documents are; only those of the sample reach
    the driver.  Without labelled documents every text scores 0.5.
    """
    marked = (labels.select(F.col(id_column).alias("id"), F.col(label_column).alias("label")).where("label in (0, 1)")
              .groupBy("id").agg(F.min("label").alias("label"), F.max("label").alias("highest")).where("label = highest").drop("highest"))
    known = max(marked.count(), 1)
    draw = F.pmod(F.xxhash64("id", F.lit(3)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    sample = staged(marked.where(draw < sample_docs / known), "labelled-sample")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 64):
                part = batch.slice(start, 64)
                found, first = features(part.column(0))
                rows = [np.unique(found[a:b].ravel(), return_counts=True) for a, b in zip(first[:-1], first[1:])]
                yield pa.RecordBatch.from_pydict({
                    "numbers": pa.array([n.astype("<i4").tobytes() for n, _ in rows], pa.binary()),
                    "share": pa.array([(c / max(c.sum() / 4, 1)).astype("<f4").tobytes() for _, c in rows], pa.binary()),
                    "label": part.column(1).cast(pa.int32())})

    # The sample has a bounded number of rows, so it is sent to the documents and not the other way round.
    drawn = small_batches(docs).select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).join(F.broadcast(sample), "id")
    rows = drawn.select("text", "label").mapInArrow(count, "numbers binary, share binary, label int").collect()
    rows.sort(key=lambda row: (row["numbers"], row["share"], row["label"]))
    return fit([(np.frombuffer(row["numbers"], "<i4"), np.frombuffer(row["share"], "<f4").astype(float), row["label"]) for row in rows])


def quality_score(text: str, model: QualityModel) -> Column:
    """Probability, 0 to 1, that a text is of good quality; a NULL or blank text gets the model's constant term."""
    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(np.concatenate([model.scores(part) for part in slices(texts, 1 << 19)] or [np.zeros(0)]))

    return score(text)
