"""Timestamp parsing and time-zone expressions.

All results are independent of the session time zone: offsets written in the
text are applied arithmetically, and text without a zone is read as UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A date, or a date and time with or without a zone, allowing whitespace around the text.
_LENIENT = r"^\s*\d{4}-\d{2}-\d{2}(?:[T ]\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?\s*(Z|[+-]\d{2}(?::?\d{2})?)?)?\s*$"

# Strict ISO form: date, 'T' or space, HH:MM:SS, optional fraction, optional zone.
_STRICT = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:?\d{2})?$"


def _trim_ws(col: Column) -> Column:
    return F.regexp_replace(col.cast("string"), r"^\s+|\s+$", "")


def _offset_seconds(zone: Column) -> Column:
    """Seconds east of UTC for a zone suffix: '', 'Z', '+hh', '+hh:mm' or '+hhmm'."""
    sign = F.when(zone.startswith("-"), F.lit(-1)).otherwise(F.lit(1))
    hours = F.substring(zone, 2, 2).try_cast("int")
    minutes = F.when(F.length(zone) == 3, F.lit(0)).otherwise(F.substring(zone, -2, 2).try_cast("int"))
    return F.when((zone == "") | (zone == "Z"), F.lit(0)).otherwise(sign * (hours * 3600 + minutes * 60))


def utc_wall_time(col: Column) -> Column:
    """Lenient parse to UTC wall time (``timestamp_ntz``).

    Accepts '...Z', fractional seconds, 'T' or a space, a bare date
    (midnight) and an offset such as '+02:00' or '+02', which is converted to
    UTC.  Blank text, anything of another form and impossible dates give NULL.
    """
    text = col.cast("string")
    zone = F.regexp_extract(text, _LENIENT, 1)
    # Casting to timestamp_ntz reads the wall time and ignores any zone
    # suffix; the offset is then subtracted explicitly.
    wall = F.when(text.rlike(_LENIENT), _try_cast(text, "timestamp_ntz"))
    shift = _offset_seconds(zone)
    return F.when(shift == 0, wall).otherwise(F.timestamp_add("SECOND", -shift, wall))


def _try_cast(col: Column, type_name: str) -> Column:
    return col.try_cast(type_name)


def strict_instant(col: Column) -> Column:
    """Strict parse to an instant (``timestamp``).

    Only a full ISO date-time counts; text without a zone is read as UTC.
    Bare dates, placeholders such as 'YYYY-MM-DD...', text starting with '[',
    impossible dates and blanks give NULL.
    """
    text = _trim_ws(col)
    zoned = F.regexp_extract(text, r"(Z|[+-]\d{2}:?\d{2})$", 1) != ""
    with_zone = F.when(zoned, text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(_STRICT), _try_cast(with_zone, "timestamp"))


def to_local_wall_time(col: Column, tz: str) -> Column:
    """Shift a UTC wall time (``timestamp_ntz``) once to local wall time in ``tz``."""
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), col)


def instant_literal(moment) -> Column:
    """A ``timestamp`` literal for a UTC clock value (a naive datetime means UTC)."""
    return F.lit(moment.strftime("%Y-%m-%dT%H:%M:%S.%f") + "Z").cast("timestamp")


def wall_time_literal(moment) -> Column:
    """A ``timestamp_ntz`` literal holding the wall time of ``moment``."""
    return F.lit(moment.strftime("%Y-%m-%dT%H:%M:%S.%f")).cast("timestamp_ntz")
