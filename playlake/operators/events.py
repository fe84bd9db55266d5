"""Operators on landed and raw events."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake import schemas
from playlake.functions import row_key, utc_date

START, END = "start", "end"


def _date(value) -> dt.date:
    return dt.date.fromisoformat(value) if isinstance(value, str) else value


def enrich(events: DataFrame, audit: Column, keep=()) -> DataFrame:
    """Landed events in raw shape: audit times, UTC event date and row key.

    Values are kept exactly as landed (not trimmed or recased); a NULL ``ts``
    gives a NULL ``EVENT_DATE``.  Columns listed in ``keep`` are carried along.
    """
    return events.select(
        "country",
        "event",
        "player_id",
        "session_id",
        "ts",
        audit.alias("DL_INSERT_TS"),
        audit.alias("DL_UPDATE_TS"),
        utc_date("ts").alias("EVENT_DATE"),
        row_key().alias("UNIQUE_ID_ROW"),
        *keep,
    )


def dated(raw: DataFrame) -> DataFrame:
    """Rows that have an event date; the others can never be loaded."""
    return raw.where(F.col("EVENT_DATE").isNotNull())


def on_date(raw: DataFrame, day) -> DataFrame:
    """One event date's rows; on a partitioned table only that partition is read."""
    return raw.where(F.col("EVENT_DATE") == F.lit(_date(day)))


def in_date_range(raw: DataFrame, first=None, last=None) -> DataFrame:
    """Rows with ``first <= EVENT_DATE <= last`` (either bound optional)."""
    cond = F.col("EVENT_DATE").isNotNull()
    if first is not None:
        cond = cond & (F.col("EVENT_DATE") >= F.lit(_date(first)))
    if last is not None:
        cond = cond & (F.col("EVENT_DATE") <= F.lit(_date(last)))
    return raw.where(cond)


def session_columns(raw: DataFrame, audit: Column) -> DataFrame:
    """Each event reshaped into the sessions table's columns.

    ``start_ts`` is set on an exact ``start``, ``end_ts`` on an exact ``end``;
    any other event, NULL included, counts as completing the session.
    """
    is_start = F.col("event") == F.lit(START)
    is_end = F.col("event") == F.lit(END)
    return raw.select(
        "country",
        "player_id",
        "session_id",
        F.when(is_start, F.col("ts")).alias("start_ts"),
        F.when(is_end, F.col("ts")).alias("end_ts"),
        F.when(is_start, F.lit(0)).otherwise(F.lit(1)).cast("int").alias("session_status"),
        audit.alias("DL_INSERT_TS"),
        audit.alias("DL_UPDATE_TS"),
        utc_date("ts").alias("EVENT_DATE"),
    )


def feed(raw: DataFrame, kind: str, audit: Column) -> DataFrame:
    """Events of one exact kind in the shape that feeds a serving table."""
    return raw.where(F.col("event") == F.lit(kind)).select(
        utc_date("ts").alias("event_date"),
        "country",
        audit.alias("cs_insert_ts"),
        "player_id",
        "session_id",
        "ts",
    )


def event_dates(raw: DataFrame) -> DataFrame:
    """Distinct event dates as ``yyyy-MM-dd`` text, ascending."""
    return (
        raw.where(F.col("EVENT_DATE").isNotNull())
        .select(F.date_format("EVENT_DATE", "yyyy-MM-dd").alias("event_date"))
        .distinct()
        .orderBy("event_date")
    )


def quality_counts(events: DataFrame) -> DataFrame:
    """Counts of landed rows the loaders drop or misread, in one aggregation.

    Rows are first grouped on the five event columns (NULLs equal), which gives
    the number of distinct rows; every other count depends only on those
    columns, so it is summed per group weighted by the group size.
    """
    cols = schemas.names(schemas.LANDING_EVENT)
    odd = F.col("event").isNull() | ~F.col("event").isin(START, END)

    def weighted(cond):
        return F.sum(F.when(cond, F.col("n")).otherwise(F.lit(0))).cast("long")

    return (
        events.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(
            F.sum("n").cast("long").alias("rows"),
            weighted(F.col("ts").isNull()).alias("null_ts"),
            weighted(odd).alias("odd_event"),
            weighted(F.col("session_id").isNull()).alias("null_session"),
            weighted(F.col("player_id").isNull()).alias("null_player"),
            F.count(F.lit(1)).cast("long").alias("distinct_rows"),
        )
        .select(
            F.coalesce("rows", F.lit(0).cast("long")).alias("rows"),
            F.coalesce("null_ts", F.lit(0).cast("long")).alias("null_ts"),
            F.coalesce("odd_event", F.lit(0).cast("long")).alias("odd_event"),
            F.coalesce("null_session", F.lit(0).cast("long")).alias("null_session"),
            F.coalesce("null_player", F.lit(0).cast("long")).alias("null_player"),
            (F.coalesce("rows", F.lit(0).cast("long")) - F.col("distinct_rows")).alias("repeated"),
        )
    )
