"""Raw-zone path rules: which files are read and which date folder they sit in."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Folders whose files are never read: earlier output, failures, redacted
# copies, IVR audio and temporary files.
EXCLUDED_FOLDERS = ("pre-processed", "processing-failed", "redacted", "ivr", "temporary")

# A dated file: .../YYYY/MM/DD/<name>.json at the end of the path.
DATED_FILE = r"/(\d{4})/(\d{2})/(\d{2})/[^/]+\.json$"

_EXCLUDED = "(^|/)(" + "|".join(f.replace("-", r"\-") for f in EXCLUDED_FOLDERS) + ")/"


def is_json_file(path: Column) -> Column:
    """True when the path names a .json file."""
    return path.endswith(".json")


def in_excluded_folder(path: Column) -> Column:
    """True when any folder on the path is one of the excluded folders."""
    return path.rlike(_EXCLUDED)


def path_year(path: Column) -> Column:
    """The year folder of a dated file path, '' when the path has no date."""
    return F.regexp_extract(path, DATED_FILE, 1)


def path_month(path: Column) -> Column:
    """The month folder of a dated file path, '' when the path has no date."""
    return F.regexp_extract(path, DATED_FILE, 2)


def path_day(path: Column) -> Column:
    """The day folder of a dated file path, '' when the path has no date."""
    return F.regexp_extract(path, DATED_FILE, 3)


def has_path_date(path: Column) -> Column:
    """True when the path ends in a YYYY/MM/DD folder and a .json name."""
    return path.rlike(DATED_FILE)


def framed_as_object(body: Column) -> Column:
    """True when the text opens like a JSON object and ends with a brace.

    JSON parsers let single quotes and text after an object pass; records with
    them are not read.
    """
    return body.rlike(r"\A\s*\{\s*[\"}]") & body.rlike(r"\}\s*\z")


def is_readable(path: Column, body: Column) -> Column:
    """A JSON file outside the excluded folders whose record is a JSON object."""
    return (F.coalesce(is_json_file(path), F.lit(False))
            & ~F.coalesce(in_excluded_folder(path), F.lit(False))
            & F.json_object_keys(body).isNotNull() & framed_as_object(body))
