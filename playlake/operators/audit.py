"""Sessions whose row in the sessions table disagrees with the raw events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.operators.events import END, START
from playlake.operators.sessions import SESSION_KEY


def session_issues(raw: DataFrame, sessions: DataFrame) -> DataFrame:
    """``player_id, session_id, issue, table_rows, raw_start_ts, raw_end_ts``, a row for each issue.

    - ``missing``: there are raw events, but no row in the sessions table;
    - ``repeated``: the table has several rows for the session;
    - ``lost_start``: the start is known, but no row has it;
    - ``still_open``: the end is known, but all rows are open.

    A session that only the table has is right, since raw events reach less far back.  Both inputs go
    through one aggregation on the key, so NULL keys are equal, and rows that repeat multiply nothing.
    """
    nothing = F.lit(None)
    events = raw.select(
        *SESSION_KEY,
        F.when(F.col("event") == START, F.col("ts")).alias("raw_start_ts"),
        F.when(F.col("event") == END, F.col("ts")).alias("raw_end_ts"),
        F.lit(1).alias("events"),
        F.lit(0).alias("rows"),
        nothing.cast("timestamp").alias("start_ts"),
        nothing.cast("int").alias("session_status"),
    )
    rows = sessions.select(
        *SESSION_KEY,
        nothing.cast("timestamp").alias("raw_start_ts"),
        nothing.cast("timestamp").alias("raw_end_ts"),
        F.lit(0).alias("events"),
        F.lit(1).alias("rows"),
        "start_ts",
        "session_status",
    )
    both = events.union(rows).groupBy(*SESSION_KEY).agg(
        F.min("raw_start_ts").alias("raw_start_ts"),
        F.max("raw_end_ts").alias("raw_end_ts"),
        F.max("events").alias("events"),
        F.sum("rows").alias("table_rows"),
        F.count("start_ts").alias("starts"),
        F.max("session_status").alias("status"),
    )
    known = F.col("table_rows") > 0
    issues = F.array_compact(F.array(
        F.when((F.col("events") > 0) & ~known, "missing"),
        F.when(F.col("table_rows") > 1, "repeated"),
        F.when(known & F.col("raw_start_ts").isNotNull() & (F.col("starts") == 0), "lost_start"),
        F.when(known & F.col("raw_end_ts").isNotNull() & (F.col("status") == 0), "still_open"),
    ))
    return both.select(*SESSION_KEY, F.explode(issues).alias("issue"), "table_rows", "raw_start_ts", "raw_end_ts")
