"""Table sinks: the partitioned Parquet zone, catalog tables and publishing.

Files of a table are never changed.  New rows of a partition, or of a whole
table, are written once, to a new folder, and the catalog is then told to read
that folder.  A reader finds a partition as it was or as it is, and a query
that began before goes on with the old files.  Old folders stay until the
storage's own rules expire them.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

ZONE_PARTITIONS = ("year", "month", "day")


def write_partitioned(df: DataFrame, path: str, by: Sequence[str] = ZONE_PARTITIONS) -> None:
    """Append Parquet files under ``by`` partition folders, few files to each.

    Rows are brought together by partition first; adaptive execution splits a
    large partition over several tasks.
    """
    df.hint("rebalance", *by).write.mode("append").partitionBy(*by).parquet(path)


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The Parquet table at ``path``, or an empty frame of ``schema`` when it does not exist yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


# Folder below a table's own one that holds what was written after the table was created.
_VERSIONS = "_versions"


def ensure_table(spark: SparkSession, name: str, schema: StructType, partition_by: str | None = None) -> DataFrame:
    """Open the catalog table ``name``, creating it empty first if absent."""
    parts = f" PARTITIONED BY ({partition_by})" if partition_by else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({_column_ddl(schema, ())}) USING parquet{parts}")
    return current_table(spark, name)


def current_table(spark: SparkSession, name: str) -> DataFrame:
    """The table as the catalog has it now, also after another session changed it."""
    spark.catalog.refreshTable(name)
    return spark.table(name)


def _new_version(spark: SparkSession, name: str) -> str:
    described = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").first()
    return f"{described['data_type'].split(f'/{_VERSIONS}/')[0]}/{_VERSIONS}/{uuid.uuid4().hex}"


def replace_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` (which may read the table) and let the unpartitioned table ``name`` hold its rows only."""
    spark, folder = df.sparkSession, _new_version(df.sparkSession, name)
    df.select(*spark.table(name).columns).write.parquet(folder)
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{folder}'")
    return current_table(spark, name)


def replace_partitions(df: DataFrame, name: str, partition_by: str) -> DataFrame:
    """Write ``df`` and let each partition that it has rows for hold those rows only.

    ``df`` may read the table.  Partitions are switched one after another, each
    at once.  If a run ends in between, the rest keeps its old rows, and a
    second run of the same load switches them too.
    """
    spark, folder = df.sparkSession, _new_version(df.sparkSession, name)
    df.select(*spark.table(name).columns).hint("rebalance", partition_by).write.partitionBy(partition_by).parquet(folder)
    files = spark.read.schema(df.schema).parquet(folder).inputFiles()
    written = sorted({unquote(file).rsplit("/", 1)[0] for file in files})
    held = {row[0] for row in spark.sql(f"SHOW PARTITIONS {name}").collect()}
    fresh = [_partition(place, partition_by) for place in written if place.rsplit("/", 1)[1] not in held]
    if fresh:
        spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(f'{spec} LOCATION {place}' for spec, place in fresh)}")
    for place in written:
        if place.rsplit("/", 1)[1] in held:
            switch_partition(spark, name, partition_by, place)
    return current_table(spark, name)


def switch_partition(spark: SparkSession, name: str, partition_by: str, folder: str) -> None:
    """Let one partition of the table be read from ``folder``, whose last part names it (``column=value``)."""
    partition, place = _partition(folder, partition_by)
    spark.sql(f"ALTER TABLE {name} {partition} SET LOCATION {place}")


def _partition(folder: str, partition_by: str) -> tuple[str, str]:
    """The partition that a folder is named for and the folder itself, as SQL."""
    value = unquote(folder.rsplit("/", 1)[1].split("=", 1)[1])
    text = "NULL" if value == "__HIVE_DEFAULT_PARTITION__" else _quoted(value)
    return f"PARTITION ({partition_by} = {text})", _quoted(folder)


def _quoted(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def in_partitions(column: str, values: list) -> Column:
    """Rows whose partition value is one of ``values`` (prunes the scan)."""
    present = [v for v in values if v is not None]
    cond = F.col(column).isin(present) if present else F.lit(False)
    return cond | F.col(column).isNull() if None in values else cond


def append_rows(df: DataFrame, name: str) -> DataFrame:
    """Add rows to the catalog table ``name``; no file is rewritten."""
    df.select(*df.sparkSession.table(name).columns).write.insertInto(name)
    return current_table(df.sparkSession, name)


def _column_ddl(schema: StructType, required: Sequence[str]) -> str:
    parts = []
    for field in schema.fields:
        null = " NOT NULL" if field.name in required else ""
        parts.append(f"`{field.name}` {field.dataType.simpleString()}{null}")
    return ", ".join(parts)


def create_table(spark: SparkSession, name: str, schema: StructType, location: str,
                 required: Sequence[str] = (), replace: bool = False) -> None:
    """Create a Parquet table; an existing one is kept unless ``replace``.

    A replacing table is empty and gets a fresh folder under ``location``; the
    files of the old one are left alone.
    """
    location = _replaced(spark, name, location) if replace else location
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({_column_ddl(schema, required)}) USING parquet LOCATION '{location}'")


def _replaced(spark: SparkSession, name: str, location: str) -> str:
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    return f"{location.rstrip('/')}/{uuid.uuid4().hex}"


def create_like(spark: SparkSession, name: str, like: str, location: str, replace: bool = False) -> None:
    """Create a table with exactly the columns of ``like`` (a staging twin)."""
    location = _replaced(spark, name, location) if replace else location
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} LIKE {like} USING parquet LOCATION '{location}'")


def add_columns(spark: SparkSession, tables: Sequence[str], columns: Sequence[tuple[str, str]]) -> None:
    """Append nullable columns to each table; existing rows read NULL."""
    ddl = ", ".join(f"`{n}` {t}" for n, t in columns)
    for table in tables:
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({ddl})")


def add_missing_columns(spark: SparkSession, tables: Sequence[str], schema: StructType) -> list[str]:
    """Append to each table the columns of ``schema`` that it lacks, in their order; returns all names added.

    Columns that a table has are never dropped, renamed, retyped or moved.
    """
    added = []
    for table in tables:
        held = {column.lower() for column in spark.table(table).columns}
        missing = [(field.name, field.dataType.simpleString()) for field in schema.fields if field.name.lower() not in held]
        if missing:
            add_columns(spark, [table], missing)
            current_table(spark, table)
        added += [name for name, _ in missing if name not in added]
    return added


def register_partitions(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Expose a partitioned Parquet zone as one catalog table.

    Compatible file schemas are merged, and partition folders that appeared
    since the last run are picked up.  Partition values are text, so month
    ``05`` stays ``05``.
    """
    if not spark.catalog.tableExists(name):
        files = spark.read.option("mergeSchema", "true").parquet(path).schema
        columns = [field for field in files.fields if field.name not in ZONE_PARTITIONS]
        days = [StructField(column, StringType()) for column in ZONE_PARTITIONS]
        spark.sql(f"CREATE TABLE {name} ({_column_ddl(StructType(columns + days), ())}) USING parquet "
                  f"OPTIONS (mergeSchema true) PARTITIONED BY ({', '.join(ZONE_PARTITIONS)}) LOCATION '{path}'")
    spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)
    return spark.table(name)
