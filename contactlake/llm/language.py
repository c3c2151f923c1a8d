"""Language identification with Kneser-Ney character models."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contactlake.llm.tables import free_name, small_batches
from contactlake.llm.words import mixed, slices

ORDER = 4
SAMPLE_DOCS = 400
# With fewer calibration texts, a language takes the widest limit of all.
FEW_DOCS = 30
UNKNOWN = "und"
# The control character that stands between texts.
MARK = 1
_SCORED = "struct<lang_pred: string, score: double, cross_entropy: double, accepted: boolean>"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """By code point: a letter's lower-case form, a space for anything else; the mark between texts stands for itself."""
    table = np.full(0x110000, 32, np.uint32)
    for code in range(0x110000):
        if chr(code).isalpha():
            table[code] = ord(chr(code).lower()[0])
    table[MARK] = MARK
    return table


def _characters(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Letters of the texts with single spaces between words, and where each text begins.

    ``ORDER`` - 1 marks come before each text, so no n-gram reaches into the one before.
    """
    mark = chr(MARK) * (ORDER - 1)
    codes = _letters()[np.frombuffer((mark + mark.join(texts)).encode("utf-32-le", "surrogatepass"), np.uint32)]
    kept = np.ones(len(codes), bool)
    kept[1:] = (codes[1:] != 32) | (codes[:-1] != 32)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts)) + ORDER - 1
    return codes[kept], np.append(0, np.cumsum(kept))[np.cumsum(lengths) - lengths]


def _keys(codes: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """64-bit hashes of the n-grams of ``length`` characters that end at ``ends``."""
    with np.errstate(over="ignore"):
        total, power = np.full(len(ends), length, np.uint64), np.uint64(1)
        for back in range(length):
            power *= np.uint64(0x9E3779B97F4A7C15)
            total += (codes[ends - back].astype(np.uint64) + np.uint64(1)) * power
    return mixed(total)


@dataclass
class _Table:
    """Sorted hashes with one row of numbers, one for each language, per hash."""

    keys: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, grams: list[str], values: np.ndarray) -> _Table:
        codes = np.frombuffer("".join(grams).encode("utf-32-le"), np.uint32)
        length = len(grams[0]) if grams else 1
        keys = _keys(codes, np.arange(length - 1, len(codes), length), length)
        order = np.argsort(keys)
        return cls(keys[order], values[order].astype(np.float32))

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(self.keys):
            return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
        place = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return place, self.keys[place] == keys


@dataclass
class LanguageModel:
    """Interpolated Kneser-Ney models of several languages over shared hash tables.

    ``grams[n]`` has log probabilities of n-grams seen in any language,
    ``contexts[n]`` the log weights that go to the next shorter n-gram.
    ``typical`` and ``limit`` calibrate rejection, see ``accepts``.
    """

    languages: list[str]
    grams: dict[int, _Table]
    contexts: dict[int, _Table]
    floor: np.ndarray
    typical: np.ndarray
    limit: np.ndarray

    def log_probabilities(self, codes: np.ndarray, ends: np.ndarray, length: int = ORDER) -> np.ndarray:
        if length == 0:
            return np.broadcast_to(self.floor, (len(ends), len(self.languages)))
        place, found = self.grams[length].find(_keys(codes, ends, length))
        result = self.grams[length].values[place] if len(self.grams[length].keys) else np.zeros((len(ends), len(self.languages)), np.float32)
        missing = np.flatnonzero(~found)
        if len(missing):
            shorter = self.log_probabilities(codes, ends[missing], length - 1)
            place, found = self.contexts[length].find(_keys(codes, ends[missing] - 1, length - 1))
            result[missing] = shorter + np.where(found[:, None], self.contexts[length].values[place], 0)
        return result

    def cross_entropies(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Mean negative log probability per character by text and language, and the texts' numbers of characters."""
        sums, counts = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts), np.int64)
        codes, starts = _characters(texts)
        letters = np.add.reduceat((codes > 32).astype(np.int64), starts)
        ends = np.flatnonzero(codes != MARK)
        first = np.searchsorted(ends, np.append(starts, len(codes)))
        counts = np.where(letters > 0, np.diff(first), 0)
        full = np.flatnonzero(np.diff(first))
        if len(full):
            sums[full] = np.add.reduceat(self.log_probabilities(codes, ends), first[full], axis=0, dtype=np.float64)
        return -sums / np.maximum(counts, 1)[:, None], counts

    def excess(self, entropy: np.ndarray, best: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """How far a text is above its language's typical cross-entropy; a short text may be further off by chance."""
        return (entropy - self.typical[best]) * np.sqrt(np.minimum(counts, 1000))


def _gram_counts(texts: list[str]) -> Counter:
    codes, _ = _characters(texts)
    windows = np.lib.stride_tricks.sliding_window_view(codes, ORDER)[codes[ORDER - 1:] != MARK]
    grams = np.ascontiguousarray(windows).view(f"<U{ORDER}").ravel()
    return Counter(dict(zip(*(x.tolist() for x in np.unique(grams, return_counts=True)))))


def _kneser_ney(counts: pd.Series) -> dict[int, tuple[dict[str, float], dict[str, float]]]:
    """Probabilities of the n-grams and weights of their contexts, by length, from counts of the longest."""
    tables = {ORDER: counts}
    for length in range(ORDER - 1, 0, -1):
        # A shorter n-gram counts once for each character seen before it.
        tables[length] = pd.Series(tables[length + 1].index.str[1:]).value_counts()
    shorter, result = None, {}
    for length in range(1, ORDER + 1):
        table = tables[length]
        ones, twos = int((table == 1).sum()), int((table == 2).sum())
        discount = ones / (ones + 2 * twos) if ones and twos else 0.5
        context = table.index.str[:-1]
        by_context = table.groupby(context).agg(["sum", "size"])
        weight = discount * by_context["size"] / by_context["sum"]
        lower = table.index.str[1:].map(shorter) if length > 1 else 1 / 0x110000
        probability = (table - discount) / by_context["sum"].loc[context].to_numpy() + weight.loc[context].to_numpy() * lower
        shorter = pd.Series(probability.to_numpy(), table.index)
        result[length] = shorter.to_dict(), weight.to_dict()
    return result


def train(docs: DataFrame, text_column: str = "text", lang_column: str = "lang", sample_docs: int = SAMPLE_DOCS) -> LanguageModel:
    """Learn one model per language from about ``sample_docs`` labelled texts each, and calibrate on as many others.

    The sample is chosen by a hash of the text, so reruns agree.  Only counts of
    distinct n-grams of these texts reach the driver.  A language with fewer texts
    is split in the same way, and at least one of them is learned from.  Rows without
    a language or text are left out; without any labelled row the model knows no language.
    """
    rows = small_batches(docs).select(F.col(lang_column).alias("lang"), F.col(text_column).alias("text")).where("lang is not null")
    draw, coin = (F.pmod(F.xxhash64("text", F.lit(seed)), F.lit(1 << 30)) / F.lit(float(1 << 30)) for seed in (11, 12))
    found = rows.where("text is not null").groupBy("lang").agg(F.count("*").alias("size"), F.min(coin).alias("lowest")).collect()
    sizes = {row["lang"]: row["size"] for row in found}
    languages = sorted(sizes)
    if not languages:
        none = np.zeros(0)
        return LanguageModel([], {}, {}, none, none, none)
    by_language = lambda values: F.element_at(F.create_map(*[F.lit(x) for pair in values.items() for x in pair]), F.col("lang"))
    share = by_language({name: 2 * sample_docs / size for name, size in sizes.items()})
    learned = coin <= by_language({row["lang"]: max(0.5, row["lowest"]) for row in found})
    drawn = rows.where("text is not null").where(draw < share).withColumn("learned", learned)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.to_pandas()
            for lang, part in texts.groupby("lang"):
                found = _gram_counts(part["text"].tolist())
                yield pa.RecordBatch.from_pydict({"lang": [lang] * len(found), "gram": list(found), "seen": list(found.values())})

    seen = (drawn.where("learned").select("lang", "text").mapInArrow(count, "lang string, gram string, seen bigint")
            .groupBy("lang", "gram").agg(F.sum("seen").alias("seen")).toPandas())
    models = {lang: _kneser_ney(part.set_index("gram")["seen"].sort_index()) for lang, part in seen.groupby("lang")}
    languages = sorted(models)
    model = LanguageModel(languages, {}, {}, np.full(len(languages), -np.log(0x110000)), np.zeros(len(languages)),
                          np.full(len(languages), np.inf))
    for length in range(1, ORDER + 1):
        weights = sorted(set().union(*(models[lang][length][1] for lang in languages)))
        logs = np.log(np.array([[models[lang][length][1].get(gram, 1.0) for lang in languages] for gram in weights]))
        if length > 1:
            model.contexts[length] = _Table.of(weights, logs)
        else:
            model.contexts[1] = _Table(np.full(1, _keys(np.zeros(1, np.uint32), np.zeros(1, np.int64), 0)[0]), logs.astype(np.float32))
        grams = sorted(set().union(*(models[lang][length][0] for lang in languages)))
        table = np.full((len(grams), len(languages)), np.nan)
        for column, lang in enumerate(languages):
            table[:, column] = pd.Series(grams).map(models[lang][length][0])
        # A language that lacks an n-gram of the others gives it what its shorter one has, times the context's weight.
        codes = np.frombuffer("".join(grams).encode("utf-32-le"), np.uint32)
        model.grams[length] = _Table(np.zeros(0, np.uint64), np.zeros((0, len(languages)), np.float32))
        backed = model.log_probabilities(codes, np.arange(length - 1, len(codes), length), length)
        model.grams[length] = _Table.of(grams, np.where(np.isnan(table), backed, np.log(table)))

    others = drawn.where("not learned").select("lang", "text", _score("text", model).alias("found")).where("lang = found.lang_pred")
    usual = {row["lang"]: row["usual"] for row in others.groupBy("lang").agg(F.median("found.cross_entropy").alias("usual")).collect()}
    if not usual:
        return model
    model.typical = np.array([usual.get(lang, max(usual.values())) for lang in languages])
    reach = F.sqrt(F.least(F.length("text"), F.lit(1000)))
    widest = {row["lang"]: (row["widest"], row["size"]) for row in others.groupBy("lang").agg(
        F.max((F.col("found.cross_entropy") - by_language(usual)) * reach).alias("widest"), F.count("*").alias("size")).collect()}
    if sum(size for _, size in widest.values()) >= FEW_DOCS:
        pooled = max(excess for excess, _ in widest.values())
        own = {lang: excess for lang, (excess, size) in widest.items() if size >= FEW_DOCS}
        model.limit = np.array([4 * own.get(lang, pooled) for lang in languages])
    return model


def _score(text: str, model: LanguageModel) -> Column:
    names = np.array([*model.languages, UNKNOWN], object)

    @F.arrow_udf(_SCORED)
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            parts = []
            for part in slices(batch, 1 << 18):
                texts = [text or "" for text in part.to_pylist()]
                if not model.languages:
                    parts.append((np.zeros(len(texts), int), np.zeros(len(texts)), np.zeros(len(texts)), np.zeros(len(texts), bool)))
                    continue
                entropies, counts = model.cross_entropies(texts)
                best = entropies.argmin(axis=1)
                lowest = entropies.min(axis=1)
                share = 1 / np.exp(-(entropies - lowest[:, None]) * counts[:, None]).sum(axis=1)
                known = counts > 0
                accepted = known & (model.excess(lowest, best, counts) <= model.limit[best])
                parts.append((np.where(known, best, len(names) - 1), np.where(known, share, 0.0), np.where(known, lowest, 0.0), accepted))
            best, share, lowest, accepted = (np.concatenate(x) for x in zip(*parts)) if parts else (np.zeros(0, int), *[np.zeros(0)] * 2, np.zeros(0, bool))
            yield pa.StructArray.from_arrays([pa.array(names[best], pa.string()), pa.array(share), pa.array(lowest), pa.array(accepted)],
                                             ["lang_pred", "score", "cross_entropy", "accepted"])

    return score(text)


def identify(docs: DataFrame, model: LanguageModel, text_column: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score``, ``cross_entropy`` and ``accepted`` to every document.

    The language with the lowest cross-entropy per character of the whole text
    wins; ``score`` is its share of the likelihood under equal priors.  A text is
    not accepted if its cross-entropy lies over four times as far above the usual
    one of its language as in any calibration text; mixed languages pass, other
    languages and random letters do not.  Only a model with fewer than ``FEW_DOCS``
    calibration texts in all languages accepts any text with a letter.  A NULL text or one without a
    letter is ``und`` with score 0, and not accepted.  The documents keep all their
    columns; where one has the name of a result, the result's name gets an underscore.
    """
    found = free_name(docs.columns, "found")
    results = [F.col(found)[name].alias(free_name(docs.columns, name)) for name in ("lang_pred", "score", "cross_entropy", "accepted")]
    return docs.withColumn(found, _score(text_column, model)).select(*docs.columns, *results)


def keep_identified(docs: DataFrame, model: LanguageModel, text_column: str = "text") -> DataFrame:
    """The documents whose language the model accepts, with their own columns only."""
    return docs.where(_score(text_column, model)["accepted"])
