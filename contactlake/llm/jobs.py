"""Runnable jobs of the text operators: ``job(spark, root)`` over a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contactlake.llm import backoff, exact, infilling, language, licenses, mixing, packing, passages, phrases, quality, simhash
from contactlake.session import read_table


def _fold(id_column: str = "doc_id") -> Column:
    """Fold 0 to 4 of a document, from a checksum of its id."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % 5


def duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the row that stays of those with the same text."""
    return exact.exact_duplicates(read_table(spark, root, "documents"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its fingerprint (16 hex digits) and near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_table(spark, root, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The words to take of every document when sources weigh 3, 1 and 2 in turn and half as many words again are wanted."""
    docs = read_table(spark, root, "documents")
    sizes = mixing.source_sizes(docs)
    return mixing.mix_sources(docs, mixing.repeating_weights(sizes, [3, 1, 2]), sizes=sizes)


def packed_documents(spark: SparkSession, root: str, tokenizer_file: str | None = None) -> DataFrame:
    """Every document's tokens placed in sequences of at most 1,024."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack_documents(read_table(spark, root, "documents"), tokenizer_file)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, by models that have not seen the documents of fold 0."""
    docs = read_table(spark, root, "documents")
    model = language.train(docs.where(_fold() != 0))
    found = language.identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", (_fold() == 0).alias("held_out"), "lang_pred", "score", "cross_entropy", "accepted")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality score of every document, by a model that has not seen the labels of fold 0."""
    docs = read_table(spark, root, "documents")
    model = quality.train(docs, read_table(spark, root, "labels").where(_fold() != 0))
    scored = docs.select("doc_id", (_fold() == 0).alias("held_out"), quality.quality_score("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def text_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """How probable every document is to a language model of all documents outside fold 1."""
    docs = read_table(spark, root, "documents")
    scores = backoff.score_texts(docs, backoff.train(docs.where(_fold() != 1)))
    return scores.select("doc_id", (_fold() == 1).alias("held_out"), *scores.columns[1:])


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every passage of 50 words or more that also stands in an earlier document."""
    return passages.shared_passages(read_table(spark, root, "documents"))


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 phrases of each language whose words occur together most oftener than apart."""
    return phrases.collocations(read_table(spark, root, "documents"))


def infilling_documents(spark: SparkSession, root: str) -> DataFrame:
    """How every document is cut to train filling in the middle, with digests of the new text and of the text read back from it."""
    made = infilling.fill_in_middle(read_table(spark, root, "documents").select("doc_id", "text"))
    return made.select("doc_id", F.col("lines").alias("n"), "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(infilling.restored("output", "form"), 256).alias("restored_sha256"))


# Phrases whose places are all listed, with their labels.
RIGHTS_PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licences and rights notices of every document, and where its common phrases stand."""
    found = licenses.license_mentions(read_table(spark, root, "documents").select("doc_id", "text"), phrases=RIGHTS_PHRASES)
    base = F.filter("mentions", lambda mention: mention["phrase"])
    return found.select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"), F.array_min(base["first"]).cast("long").alias("first_word"),
        F.array_max(base["first"]).cast("long").alias("last_word"), _joined(base["label"]).alias("base_labels"),
        _joined(F.col("mentions.label")).alias("labels"), F.coalesce(F.array_max("mentions.sure"), F.lit(0.0)).alias("score"))


def _joined(labels: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(labels)), ",")
