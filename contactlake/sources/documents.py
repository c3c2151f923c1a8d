"""The raw document zone: JSON records under ``.../YYYY/MM/DD/<name>.json``.

Raw zones mix the feed's JSON files with audio, ``_SUCCESS`` markers, earlier
output and redacted copies.  A record is *read* when its file is a ``.json``
file outside the excluded folders and the record is a JSON object; it is
*accepted* when the file also sits in a dated folder, and *rejected*
otherwise, so that no row is written without a date partition.

Records are handled as ``(source_file, body)`` rows.  ``read_json_tree``
produces that shape from files; a catalog table of delivered records has it
already.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Sequence

from pyspark.errors import AnalysisException

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contactlake.functions import has_path_date, is_readable, path_day, path_month, path_year
from contactlake.functions.json import STRING_MAP
from contactlake.functions.paths import framed_as_object, in_excluded_folder, is_json_file
from contactlake.sources.partitions import recent_day_folders

DOCUMENT_SCHEMA = "source_file string, body string"


def read_json_tree(spark: SparkSession, paths: Sequence[str] | str, glob: str = "*.json") -> DataFrame:
    """JSON-lines files under ``paths``, searched recursively, as ``(source_file, body)``.

    ``pathGlobFilter`` keeps audio and marker files from being opened at all;
    folder exclusions are applied later on the path column.  Small files are
    packed into tasks by ``spark.sql.files.maxPartitionBytes`` and
    ``spark.sql.files.openCostInBytes``.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    raw = (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", glob)
           .text(paths))
    return raw.select(percent_decoded(F.col("_metadata.file_path")).alias("source_file"), F.col("value").alias("body"))


def read_file_tree(spark: SparkSession, folder: str, glob: str = "*.json") -> DataFrame:
    """Files below ``folder``, one record each whatever its line breaks, as ``(source_file, body)``.

    ``source_file`` is the path below ``folder``.  Names that a store cannot
    hold as they are (colons, say) may be stored percent-encoded; the result
    has them decoded.
    """
    files = (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", glob)
             .option("wholetext", "true").text(folder))
    inside = f"/{folder.rstrip('/').rsplit('/', 1)[-1]}/"
    below = F.get(F.split(percent_decoded(F.col("_metadata.file_path")), re.escape(inside), 2), 1)
    return files.select(percent_decoded(below).alias("source_file"), F.col("value").alias("body"))


def percent_decoded(path: Column) -> Column:
    """``path`` with its percent codes decoded; plus signs stay, and so does a path that has no valid codes."""
    return F.coalesce(F.try_url_decode(F.replace(path, F.lit("+"), F.lit("%2B"))), path)


def read_recent_days(spark: SparkSession, root: str, as_of: dt.datetime, days: int = 4, tz: str = "UTC",
                     glob: str = "*.json") -> DataFrame | None:
    """Raw records from the folders ``root/YYYY/MM/DD`` of today and the
    ``days - 1`` previous days in ``tz``.

    Each folder is read on its own and the reads are unioned, so a folder that
    does not exist yet (no delivery that day) is skipped instead of failing
    the whole read.  Returns None when none of the folders exists.
    """
    out = None
    for folder in recent_day_folders(root, as_of, days, tz):
        try:
            part = read_json_tree(spark, folder, glob)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            continue
        out = part if out is None else out.unionByName(part)
    return out


def with_path_partitions(docs: DataFrame) -> DataFrame:
    """Add ``year``, ``month``, ``day`` from the path ('' when it has no date)."""
    path = F.col("source_file")
    return docs.withColumns({"year": path_year(path), "month": path_month(path), "day": path_day(path)})


def readable(docs: DataFrame) -> Column:
    """True for records that are read: JSON files outside excluded folders holding a JSON object."""
    return is_readable(F.col("source_file"), F.col("body"))


def accepted_documents(docs: DataFrame, parsed_as: str | None = None) -> DataFrame:
    """Read records whose file sits in a dated folder, with the path's date.

    With ``parsed_as`` the body is parsed once into a string map under that
    column name, and that parse doubles as the "is a JSON object" test (it is
    NULL for malformed text and for JSON that is not an object), so large
    bodies are parsed a single time.
    """
    path = F.col("source_file")
    if parsed_as is None:
        return with_path_partitions(docs.filter(readable(docs) & has_path_date(path)))
    on_path = docs.filter(F.coalesce(is_json_file(path), F.lit(False))
                          & ~F.coalesce(in_excluded_folder(path), F.lit(False)) & has_path_date(path))
    parsed = on_path.filter(framed_as_object(F.col("body"))).withColumn(
        parsed_as, F.from_json("body", STRING_MAP))
    return with_path_partitions(parsed.filter(F.col(parsed_as).isNotNull()))


def rejected_documents(docs: DataFrame) -> DataFrame:
    """Read records whose path has no date: listed, never written."""
    return with_path_partitions(docs.filter(~has_path_date(F.col("source_file")) & readable(docs)))


def path_partitions(docs: DataFrame) -> DataFrame:
    """Every record with its path date ('' when absent) and whether it has one."""
    return with_path_partitions(docs).select(
        "source_file", "year", "month", "day", (F.col("year") != "").alias("has_partition"))


def source_manifest(docs: DataFrame) -> DataFrame:
    """Distinct read source files with their partition values and status."""
    read = with_path_partitions(docs.filter(readable(docs)))
    status = F.when(F.col("year") != "", F.lit("accepted")).otherwise(F.lit("rejected"))
    return read.select("source_file", "year", "month", "day", status.alias("status")).distinct()


def top_level_keys(docs: DataFrame) -> DataFrame:
    """Distinct top-level keys of the read records."""
    return (docs.filter(readable(docs))
            .select(F.explode(F.json_object_keys("body")).alias("source_name")).distinct())
