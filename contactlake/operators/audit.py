"""Warehouse audit log: statement text, users, sessions and transactions.

The log stores each statement's SQL in fixed-width chunks, in no particular
row order.  Reassembly sorts the chunks of each statement by sequence and
joins the trimmed chunks, the same lossy rule the warehouse's own
reconstruction uses: spaces that fall at a chunk edge are lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def reassemble_text(chunks: DataFrame, key: str = "query", seq: str = "sequence", text: str = "text",
                    out: str = "full_sql", block_size: int = 1024) -> DataFrame:
    """One row per statement with its chunks trimmed and joined in sequence order.

    Repeated copies of a chunk count once.  The text is built in two levels so
    that no task collects an unbounded group: runs of ``block_size``
    consecutive chunks are joined first (in parallel, even within one very
    long statement), then the blocks of each statement are joined in order.
    """
    block = F.floor(F.col(seq) / F.lit(block_size)).alias("__block")
    parts = F.array_sort(F.collect_set(F.struct(F.col(seq).alias("s"), F.trim(F.col(text)).alias("t"))))
    blocks = (chunks.groupBy(F.col(key), block)
              .agg(F.array_join(F.transform(parts, lambda p: p["t"]), "").alias("__text")))
    ordered = F.array_sort(F.collect_list(F.struct(F.col("__block").alias("b"), F.col("__text").alias("t"))))
    return blocks.groupBy(key).agg(F.array_join(F.transform(ordered, lambda p: p["t"]), "").alias(out))


def attribute_activity(log: DataFrame, users: DataFrame, sessions: DataFrame, xid: int | None = None) -> DataFrame:
    """Every logged statement with its user and the session that ran it.

    A reused process number matches every session that had it; no match
    leaves the session fields NULL.  With ``xid`` only that transaction's
    statements are returned, in start-time order.
    """
    if xid is not None:
        log = log.filter(F.col("xid") == F.lit(xid))
    joined = (log.join(users, log["userid"] == users["usesysid"], "left")
              .join(sessions, log["pid"] == sessions["process"], "left"))
    out = joined.select(log["query"], log["xid"], log["starttime"], log["userid"], users["usename"],
                        log["pid"], sessions["remotehost"], sessions["remoteport"], sessions["application_name"])
    return out.orderBy("starttime", "query") if xid is not None else out


def statements(log: DataFrame, chunks: DataFrame, users: DataFrame, xid: int | None = None) -> DataFrame:
    """Every statement that has text, with its transaction, times, user and SQL.

    With ``xid`` only that transaction's statements are rebuilt (the chunks
    are narrowed to its statements before reassembly), in start-time order.
    """
    if xid is not None:
        log = log.filter(F.col("xid") == F.lit(xid))
        chunks = chunks.join(log.select("query"), "query", "left_semi")
    text = reassemble_text(chunks)
    joined = log.join(text, "query", "inner").join(users, log["userid"] == users["usesysid"], "left")
    out = joined.select("starttime", "endtime", "xid", "query", "userid", "usename", "aborted", "full_sql")
    return out.orderBy("starttime", "query") if xid is not None else out


def dropped_table_audit(log: DataFrame, chunks: DataFrame, users: DataFrame, sessions: DataFrame) -> DataFrame:
    """All statements of every transaction that dropped a table, with who ran
    them and from where."""
    stmts = statements(log, chunks, users).join(log.select("query", "pid"), "query")
    is_drop = F.upper(F.ltrim(F.col("full_sql"))).startswith("DROP TABLE")
    xids = stmts.filter(is_drop).select("xid").distinct()
    mine = stmts.join(xids, "xid", "left_semi")
    joined = mine.join(sessions, mine["pid"] == sessions["process"], "left")
    return joined.select("xid", "query", "starttime", "usename", "remotehost", "application_name",
                         "aborted", "full_sql")
