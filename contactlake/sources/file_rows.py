"""What a job found out about a table's files, kept so that each file is read once.

Files of a table never change.  A narrow row made from each of a file's rows
therefore stays right for as long as the table has the file.  Totals and
distinct counts over these rows equal those over the table, while only files
written since the last run are read.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from contactlake.sources import tables

FILE = "in_file"
_RUN = "noted_in"


def kept_rows(spark: SparkSession, table: str, purpose: str, narrow: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``narrow`` applied to the catalog table ``table``, where only files not seen before are read.

    ``narrow`` maps rows one by one and keeps the column ``in_file``.  Its
    results stay in the catalog table ``<table>_<purpose>``, one partition a run,
    which becomes visible at once when all of it is written, so an interrupted
    run leaves nothing behind that counts.  Rows of files that the table no
    longer has are passed over.  Runs for the same table must not overlap.

    The names of the table's files go through the driver, where Spark's own
    list of them lies already.
    """
    rows = tables.current_table(spark, table)
    # Local files are listed as file:///x, but their rows say file:/x.
    files = spark.createDataFrame([(re.sub("^file:/+", "file:/", file),) for file in rows.inputFiles()], f"{FILE} string")
    named = rows.withColumn(FILE, F.col("_metadata.file_path"))
    store = f"{table}_{purpose}"
    known = tables.ensure_table(spark, store, StructType([*narrow(named).schema.fields]).add(_RUN, StringType()), _RUN)
    fresh = [row[0] for row in files.join(known, FILE, "left_anti").collect()]
    if fresh:
        unseen = narrow(named.where(F.col("_metadata.file_path").isin(fresh)))
        tables.replace_partitions(unseen.withColumn(_RUN, F.lit(uuid.uuid4().hex)), store, _RUN)
    return tables.current_table(spark, store).join(files, FILE, "left_semi").drop(FILE, _RUN)
