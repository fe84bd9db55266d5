"""Column expressions shared by batch and streaming jobs.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
Dates and cut-offs are computed from epoch microseconds, so results do not
depend on the session time zone.
"""

from playlake.functions.time import (
    audit_time,
    lookback_cutoff,
    run_start,
    timestamp_literal,
    to_millis,
    utc_date,
    year_bounds,
)
from playlake.functions.keys import row_key

__all__ = [
    "audit_time",
    "lookback_cutoff",
    "row_key",
    "run_start",
    "timestamp_literal",
    "to_millis",
    "utc_date",
    "year_bounds",
]
