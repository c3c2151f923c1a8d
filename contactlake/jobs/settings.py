"""Default run parameters of the jobs.

Jobs take the clock as a parameter (``as_of``) so that reruns are
repeatable; these defaults describe the May 2024 extract the jobs are
usually pointed at.  Override them per run.
"""

import datetime as dt

# Reporting clock: end of the extract month, UTC.
AS_OF = dt.datetime(2024, 5, 31, 23, 59, 59)

# Clock of an incremental run in the middle of the month, UTC.
INCREMENTAL_AS_OF = dt.datetime(2024, 5, 20, 12, 30, 0)

# First delivery hour of the default backfill window (48 hours), UTC.
BACKFILL_START = dt.datetime(2024, 5, 29, 0, 0, 0)

# Last folder date of the initial load when a later batch is merged into it.
SPLIT_DATE = dt.date(2024, 5, 15)

# South African local time, used by the local-time checks.
LOCAL_TZ = "Africa/Johannesburg"

# The long-running task contact used to demonstrate the stage trace.
TRACE_CONTACT_ID = "d4f0b3c2-9e71-4a58-b6c3-0a1f2e3d4c5b"
