"""Row fingerprints used as the last, deterministic tie-break."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_fingerprint(cols: Sequence[str]) -> Column:
    """SHA-256 (64 lower-case hex characters) of the named columns' values.

    Column names are part of the hashed text, so rows that differ in any of
    the columns get different fingerprints.  Leave load-time columns out so
    the value does not change between runs.
    """
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in cols])), 256)


def cheap_tiebreak(cols: Sequence[str]) -> Column:
    """A 64-bit hash of the columns: a cheap deterministic final sort key."""
    return F.xxhash64(*[F.col(c) for c in cols])
