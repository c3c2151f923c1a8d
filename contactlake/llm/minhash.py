"""Document fingerprints by one-permutation MinHash."""

from __future__ import annotations

import zlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contactlake.llm.tables import free_name

SHINGLE_WORDS = 5
BINS = 128
PACKED_BITS = 8
# Tries of an empty bin at its own list of bins; after them it takes the filled bin with the lowest hash.
_TRIES = 6


def minhash(docs: DataFrame, text_columns: dict[str, str], words: int = SHINGLE_WORDS) -> DataFrame:
    """Add a fingerprint column for each text column: ``{"text": "fingerprint"}``.

    Each shingle of ``words`` neighbouring words (split at white space, A-Z in
    lower case) is hashed once; the upper bits choose one of 128 bins, and the
    smallest hash of a bin stays.  An empty bin borrows from another one: it
    tries bins in an order of its own until one is filled, so two texts that
    fill the same bins borrow alike.  The lowest 8 bits of the 128 values, as
    hex digits, are the fingerprint.

    A text with fewer words is one shingle.  NULL and blank texts have the
    fingerprint of the empty shingle, equal among themselves.
    """
    for text, name in text_columns.items():
        steps = [free_name([*docs.columns, name], f"minhash_{step}") for step in ("words", "hashes", "sorted", "bins")]
        docs = _fingerprint(docs, text, name, words, *steps).drop(*steps)
    return docs


def _fingerprint(docs: DataFrame, text: str, name: str, words: int, split: str, hashes: str, ordered: str, bins: str) -> DataFrame:
    lower = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    shift = 64 - (BINS - 1).bit_length()
    # One value per bin that is larger than any hash in it marks the bin's end, so that every bin has an entry.
    ends = F.array(*[F.lit(((bin + 1) << shift) - 1 - (1 << 64 if bin >= BINS // 2 else 0)) for bin in range(BINS)])
    shingles = F.transform(F.sequence(F.lit(0), F.greatest(F.size(split) - words, F.lit(0))),
                           lambda at: F.xxhash64(*[F.get(split, at + step) for step in range(words)]))
    bin_of = lambda value: F.shiftrightunsigned(value, shift)
    first = F.filter(ordered, lambda value, at: (at == 0) | (bin_of(value) != bin_of(F.get(ordered, at - 1))))
    empty = lambda value: F.shiftleft(value, 64 - shift) == F.lit(-(1 << (64 - shift)))
    found = F.regexp_extract_all(lower, F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0))
    docs = (docs.withColumn(split, F.transform(found, lambda word: F.xxhash64(word)))
            .withColumn(hashes, shingles).withColumn(ordered, F.sort_array(F.concat(hashes, ends)))
            .withColumn(bins, F.transform(first, lambda value: F.when(~empty(value), value))))
    tries = [F.array(*[F.lit(zlib.crc32(b"%d %d" % (bin, step)) % BINS) for bin in range(BINS)]) for step in range(_TRIES)]
    borrowed = lambda value, at: F.coalesce(value, *[F.get(bins, F.get(order, at)) for order in tries], _lowest(bins, at))
    low_bits = lambda value: F.lpad(F.hex(value.bitwiseAND(F.lit((1 << PACKED_BITS) - 1))), PACKED_BITS // 4, "0")
    packed = F.transform(F.transform(bins, borrowed), low_bits)
    return docs.withColumn(name, F.lower(F.array_join(packed, "")))


def _lowest(bins: str, wanted: Column) -> Column:
    """The value of the filled bin whose number, hashed with the ``wanted`` one, is lowest."""
    ranked = F.transform(bins, lambda value, bin: F.when(value.isNotNull(), F.struct(F.xxhash64(wanted, bin).alias("rank"), value.alias("value"))))
    return F.array_min(ranked)["value"]


def likeness(left: str | Column, right: str | Column) -> Column:
    """Estimated share of common shingles of two texts, 0 to 1, from their fingerprints.

    Unequal values agree in their lowest bits by chance once in 256 times; the
    share of equal values is corrected for that.
    """
    digits = F.lit("." * (PACKED_BITS // 4))
    equal = F.zip_with(F.regexp_extract_all(left, digits, F.lit(0)), F.regexp_extract_all(right, digits, F.lit(0)),
                       lambda a, b: (a == b).cast("int"))
    share = F.aggregate(equal, F.lit(0), lambda total, one: total + one) / F.lit(float(BINS))
    chance = 2.0 ** -PACKED_BITS
    return F.greatest(F.lit(0.0), (share - chance) / (1 - chance))
