"""Exact deduplication by naming text blocks with integers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contactlake.llm.tables import free_name, join_equal, staged

BLOCK_CHARS = 8192


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     block_chars: int = BLOCK_CHARS, key: Callable[..., Column] = F.xxhash64) -> DataFrame:
    """Group documents whose texts are identical, and keep the largest id of each group.

    Texts are cut into blocks of ``block_chars`` characters.  Equal blocks get
    one integer name, different blocks different ones; then adjacent names are
    paired and the pairs named in the same way, until each document has a
    single name.  A name is a 64-bit ``key`` of the value and, among different
    values that share a key, the value's rank in sorted order, so names never
    collide and do not depend on the run.  Each distinct text crosses the
    network once per map task at most; from then on only names move.

    Returns one row per input row: the id, ``keep_id`` (id of the row that
    stays), ``group_size``, ``kept`` and ``text_sha256``.  A NULL text counts as
    empty.  If the row that stays is repeated, one copy is kept.  A NULL id
    stays only in a group without other ids.  Other columns are not looked at;
    an empty table gives an empty result.
    """
    whole = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    blocks = F.when(F.col("text") == "", F.array(F.lit(""))).otherwise(
        F.regexp_extract_all("text", F.lit("(?s).{1,%d}" % block_chars), F.lit(0)))
    cut = (whole.select("id", F.unhex(F.sha2("text", 256)).alias("digest"), blocks.alias("blocks"))
           .select("id", "digest", F.size("blocks").alias("blocks"), F.posexplode("blocks").alias("place", "block")))
    # Rows that repeat both id and text become one, with their number.
    cells = staged(_named(cut, ["block"], key).groupBy("id", "digest", "blocks", "place", "name")
                   .agg(F.count("*").alias("copies")), "names")
    single, rest = [cells.where("blocks = 1")], cells.where("blocks > 1")
    width = cells.agg(F.max("blocks")).first()[0] or 1
    while width > 1:
        half = F.floor(F.col("place") / 2).cast("int")
        side = [F.max(F.when(F.col("place") % 2 == n, F.col("name"))).alias(f"side{n}") for n in (0, 1)]
        pairs = rest.groupBy("id", "digest", "blocks", "copies", half.alias("place")).agg(*side)
        rest = staged(_named(pairs, ["side0", "side1"], key).select(*cells.columns), "names")
        width = (width + 1) // 2
    single.append(rest)
    texts = single[0].unionByName(single[1])
    groups = texts.groupBy("blocks", "name").agg(F.max("id").alias("keep_id"), F.sum("copies").alias("group_size"))
    joined = texts.join(groups, ["blocks", "name"])
    return (joined.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
            .select(F.col("id").alias(id_column), "keep_id", "group_size",
                    (F.col("id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))


def drop_exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row of ``docs`` for each distinct text, with all its columns: the row ``exact_duplicates`` keeps."""
    kept = (exact_duplicates(docs, id_column, text_column).where("kept")
            .select(F.col(id_column).alias("kept_id"), F.unhex("text_sha256").alias("kept_digest")))
    digest = free_name(docs.columns, "digest")
    hashed = docs.withColumn(digest, F.unhex(F.sha2(F.coalesce(text_column, F.lit("")), 256)))
    match = hashed[id_column].eqNullSafe(kept["kept_id"]) & (hashed[digest] == kept["kept_digest"])
    return hashed.join(kept, match, "left_semi").dropDuplicates([id_column, digest]).drop(digest)


def _named(cells: DataFrame, columns: list[str], key: Callable[..., Column]) -> DataFrame:
    """Replace the value in ``columns`` by its ``name``: a struct of key and rank."""
    keyed = cells.withColumn("key", key(*columns))
    values = keyed.select("key", *columns).distinct()
    shared = staged(values.groupBy("key").count().where("count > 1").select("key"), "shared-keys")
    if shared.isEmpty():
        named = keyed.withColumn("rank", F.lit(0))
    else:
        ranks = values.join(shared, "key").withColumn(
            "rank", F.row_number().over(Window.partitionBy("key").orderBy(*columns)))
        named = join_equal(keyed, ranks, ["key", *columns], "left").fillna(0, "rank")
    return named.withColumn("name", F.struct("key", "rank")).drop("key", "rank", *columns)
