"""Jobs over the warehouse audit log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contactlake.operators import audit
from contactlake.session import read_table


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def reassemble_query_text(spark: SparkSession, root: str) -> DataFrame:
    """Each logged statement rebuilt from its text chunks."""
    return audit.reassemble_text(_t(spark, root, "query_text"))


def transaction_activity(spark: SparkSession, root: str, xid: int | None = None) -> DataFrame:
    """Every statement attributed to its user and session (one transaction's,
    in time order, when ``xid`` is given)."""
    return audit.attribute_activity(_t(spark, root, "query_log"), _t(spark, root, "db_users"),
                                    _t(spark, root, "db_sessions"), xid)


def transaction_statements(spark: SparkSession, root: str, xid: int | None = None) -> DataFrame:
    """Every statement with its transaction, times, user, abort flag and SQL
    (one transaction's, in time order, when ``xid`` is given)."""
    return audit.statements(_t(spark, root, "query_log"), _t(spark, root, "query_text"),
                            _t(spark, root, "db_users"), xid)


def dropped_table_audit(spark: SparkSession, root: str) -> DataFrame:
    """Who dropped tables, from where, and what else their transactions ran."""
    return audit.dropped_table_audit(_t(spark, root, "query_log"), _t(spark, root, "query_text"),
                                     _t(spark, root, "db_users"), _t(spark, root, "db_sessions"))


# DuckDB statement of reassemble_query_text, used to check the Spark job.
REASSEMBLE_QUERY_TEXT_SQL = """
SELECT query, string_agg(trim(text), '' ORDER BY sequence) AS full_sql
FROM (SELECT DISTINCT query, sequence, text FROM query_text) AS chunks
GROUP BY query
"""

# DuckDB statement of transaction_activity.
TRANSACTION_ACTIVITY_SQL = """
SELECT l.query, l.xid, l.starttime, l.userid, u.usename, l.pid, s.remotehost, s.remoteport, s.application_name
FROM query_log l
LEFT JOIN db_users u ON l.userid = u.usesysid
LEFT JOIN db_sessions s ON l.pid = s.process
"""

# DuckDB statement of transaction_statements.
TRANSACTION_STATEMENTS_SQL = """
WITH text AS (
  SELECT query, string_agg(trim(text), '' ORDER BY sequence) AS full_sql
  FROM (SELECT DISTINCT query, sequence, text FROM query_text) AS chunks GROUP BY query)
SELECT l.starttime, l.endtime, l.xid, l.query, l.userid, u.usename, l.aborted, t.full_sql
FROM query_log l
JOIN text t ON l.query = t.query
LEFT JOIN db_users u ON l.userid = u.usesysid
"""

# DuckDB statement of dropped_table_audit.
DROPPED_TABLE_AUDIT_SQL = """
WITH text AS (
  SELECT query, string_agg(trim(text), '' ORDER BY sequence) AS full_sql
  FROM (SELECT DISTINCT query, sequence, text FROM query_text) AS chunks GROUP BY query),
stmts AS (
  SELECT l.xid, l.query, l.starttime, l.pid, l.aborted, u.usename, t.full_sql
  FROM query_log l JOIN text t ON l.query = t.query
  LEFT JOIN db_users u ON l.userid = u.usesysid),
drops AS (SELECT DISTINCT xid FROM stmts WHERE upper(ltrim(full_sql)) LIKE 'DROP TABLE%')
SELECT s.xid, s.query, s.starttime, s.usename, d.remotehost, d.application_name, s.aborted, s.full_sql
FROM stmts s
LEFT JOIN db_sessions d ON s.pid = d.process
WHERE s.xid IN (SELECT xid FROM drops)
"""
