"""From raw documents to packed training sequences, one table after another."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from contactlake.llm import exact, language, mixing, packing, simhash
from contactlake.llm.tables import staged
from contactlake.session import read_table


def identify_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep documents that are written in one of the labelled languages."""
    return language.keep_identified(docs, language.train(docs))


def drop_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each text."""
    return exact.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Order documents for training; small sources are repeated in part, and none loses documents."""
    sizes = mixing.source_sizes(docs)
    schedule, share = mixing.tempered_schedule(sizes)
    return mixing.training_order(docs, mixing.mix_sources(docs, schedule, share, sizes=sizes))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Place the documents' tokens, with the ids themselves, in sequences of 1,024."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), keep_ids=True)


STAGES = [
    ("identify language", identify_language),
    ("drop copies", drop_copies),
    ("drop near copies", drop_near_copies),
    ("mix sources", mix_sources),
    ("pack sequences", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each result is written before the next stage reads it."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
