"""Near-duplicate documents by SimHash fingerprints and multi-index hashing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contactlake.llm.components import components
from contactlake.llm.tables import small_batches, staged
from contactlake.llm.words import slices, split_words

SHINGLE_WORDS = 3
MAX_BITS = 2


def _text_fingerprints(texts: pa.Array, words: int) -> np.ndarray:
    """64-bit fingerprints: a bit is set if it is set in over half of the text's shingle hashes."""
    split = split_words(texts)
    counts = np.diff(split.first)
    shingles = np.where(counts > 0, np.maximum(counts - words + 1, 1), 0)
    result = np.zeros(len(texts), np.uint64)
    if not shingles.any():
        return result
    owner = np.repeat(np.arange(len(texts)), shingles)
    begin = np.cumsum(shingles) - shingles
    first = split.first[owner] + np.arange(len(owner)) - begin[owner]
    last = np.minimum(first + words, split.first[owner + 1]) - 1
    view, digest = memoryview(split.data), xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(view[a:b], 42) for a, b in zip(split.starts[first].tolist(), split.ends[last].tolist())),
                         "<u8", len(owner))
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    full = np.flatnonzero(shingles)
    ones = np.add.reduceat(bits, begin[full], axis=0, dtype=np.int64)
    result[full] = np.packbits(2 * ones > shingles[full, None], axis=1, bitorder="little").view("<u8").ravel()
    return result


def simhash(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
            words: int = SHINGLE_WORDS) -> DataFrame:
    """The id and 64-bit SimHash ``fingerprint`` (as a signed integer) of every document.

    Shingles are ``words`` neighbouring words, repeats included, with A-Z in
    lower case; a text with fewer words is one shingle.  A NULL text or one
    without words has fingerprint 0.
    """
    @F.arrow_udf("long")
    def fingerprint(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = [_text_fingerprints(part, words).view(np.int64) for part in slices(texts)]
            yield pa.array(np.concatenate(parts or [np.zeros(0, np.int64)]))

    return small_batches(docs).select(F.col(id_column), fingerprint(text_column).alias("fingerprint"))


def near_duplicates(fingerprints: DataFrame, id_column: str = "doc_id", max_bits: int = MAX_BITS) -> DataFrame:
    """Add ``component_id``: the smallest id reachable over fingerprints that differ in ``max_bits`` bits or fewer.

    Each distinct fingerprint is looked up in an index under every value that
    is at most one bit away in its upper or its lower 32-bit segment.  Two
    fingerprints differ in at most two bits exactly if they share such a value,
    and at most 65 fingerprints can share one, so neither a large group of
    near copies nor a common fingerprint makes the number of candidates grow
    faster than the number of documents.  Neighbours under a value are linked
    after their whole distance is checked, and links are followed to connected
    components.

    ``max_bits`` is 2 or less.  Rows with a NULL id get their group's
    ``component_id`` but name no group; without other ids it is NULL.  Repeated
    rows stay repeated.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError("max_bits must be 0, 1 or 2")
    rows = fingerprints.select(F.col(id_column).alias("id"), "fingerprint")
    classes = rows.groupBy("fingerprint").agg(F.min("id").alias("low"))
    flips = F.array(F.lit(0).cast("long"), *[F.shiftleft(F.lit(1).cast("long"), bit) for bit in range(64)])
    probes = (classes.where("low is not null").select("fingerprint", "low", F.explode(flips).alias("flip"))
              .select("fingerprint", "low", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("value")))
    # Under one value, a fingerprint one bit away comes next to the value itself, or to another one bit away.
    order = Window.partitionBy("value").orderBy(F.col("fingerprint") != F.col("value"), "low")
    centre = F.first(F.struct("fingerprint", "low")).over(order.rowsBetween(Window.unboundedPreceding, 0))
    links = (probes.withColumn("centre", centre)
             .where(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("centre.fingerprint"))).between(1, max_bits))
             .select(F.col("low").alias("a"), F.col("centre.low").alias("b")))
    found = components(links)
    labels = (classes.join(found, classes["low"] == found["node"], "left")
              .select(F.col("fingerprint").alias("class"), F.coalesce("component", "low").alias("component_id")))
    return (rows.join(labels, rows["fingerprint"] == labels["class"])
            .select(F.col("id").alias(id_column), "fingerprint", "component_id"))


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                          words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``near_duplicates`` of the documents' SimHash fingerprints, each text read once."""
    return near_duplicates(staged(simhash(docs, id_column, text_column, words), "fingerprints"), id_column, max_bits)


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The document with the smallest id of each near-duplicate group, with all its columns.

    Groups are made of texts, not ids: texts of different groups each stay,
    also with a NULL id or the same one.  A document with a NULL id stands for
    its group only if no other has an id.  Rows that repeat both id and text are
    returned once.
    """
    text_hash = F.xxhash64(docs[text_column])
    row = F.struct(docs[id_column].isNull().alias("unnamed"), docs[id_column].alias("id"), text_hash.alias("text_hash"))
    prints = staged(simhash(docs.select(row.alias("row"), text_column), "row", text_column), "fingerprints")
    lowest = prints.groupBy("fingerprint").agg(F.min("row").alias("row"))
    groups = near_duplicates(lowest.select(F.col("fingerprint").alias("member"), "fingerprint"), "member")
    kept = lowest.join(groups, "fingerprint").groupBy("component_id").agg(F.min("row").alias("row")).select("row.id", "row.text_hash")
    same = docs[id_column].eqNullSafe(kept["id"]) & (text_hash == kept["text_hash"])
    return docs.join(kept, same, "left_semi").dropDuplicates([id_column, text_column])
