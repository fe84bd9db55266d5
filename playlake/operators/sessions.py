"""Folding events into one row per session."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake import schemas
from playlake.operators.events import session_columns

SESSION_KEY = ["player_id", "session_id"]
FIRST_EVENT_DATE = "FIRST_EVENT_DATE"


def fold_sessions(rows: DataFrame, **more: Column) -> DataFrame:
    """Fold session-shaped rows per ``(player_id, session_id)``.

    First start, last end, the highest status (0 only if every row was a
    start), the greatest country in binary order and the latest event date.
    NULL keys group together.  Every aggregate is associative, so Spark
    combines rows map-side before the shuffle and a busy player or session
    never sends all of its rows to one task.  The same expression serves as the
    state of the streaming fold.  ``more`` names further aggregates.
    """
    return rows.groupBy(*SESSION_KEY).agg(
        F.max("country").alias("country"),
        F.min("start_ts").alias("start_ts"),
        F.max("end_ts").alias("end_ts"),
        F.max("session_status").alias("session_status"),
        F.min("DL_INSERT_TS").alias("DL_INSERT_TS"),
        F.max("DL_UPDATE_TS").alias("DL_UPDATE_TS"),
        F.max("EVENT_DATE").alias("EVENT_DATE"),
        *[aggregate.alias(name) for name, aggregate in more.items()],
    ).select(*schemas.names(schemas.SESSIONS), *more)


def sessionize(raw: DataFrame, audit: Column, with_first_date: bool = False) -> DataFrame:
    """Raw events to sessions: reshape each event, then fold.

    ``with_first_date`` adds the earliest event date as ``FIRST_EVENT_DATE``.
    """
    more = {FIRST_EVENT_DATE: F.min("EVENT_DATE")} if with_first_date else {}
    return fold_sessions(session_columns(raw, audit), **more)
