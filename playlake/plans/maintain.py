"""Keeping the sessions and serving tables current in batch."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake import schemas
from playlake.functions import audit_time
from playlake.operators.events import feed, session_columns
from playlake.operators.merge import (
    MergeReport,
    end_events_spec,
    insert_into_table,
    merge_into_table,
    session_merge_spec,
    start_events_spec,
    update_only_spec,
)
from playlake.operators.serving import ServingKind, null_key_rows, serving_rows, upsert_serving
from playlake.operators.sessions import SESSION_KEY, fold_sessions, sessionize
from playlake.sources.tables import (
    COMPLETED_LAYOUT,
    SESSIONS_LAYOUT,
    Layout,
    finish_publishing,
    overwrite_table,
    publish,
    read_table,
)

log = logging.getLogger("playlake.maintain")


def landed_sessions(landed: DataFrame, now=None) -> DataFrame:
    """Landed events with a time, folded into one row per session."""
    return sessionize(landed.where(F.col("ts").isNotNull()), audit_time(now))


def merge_landed_sessions(
    spark: SparkSession,
    sessions_path: str,
    landed: DataFrame,
    now=None,
    fill_late_start: bool = False,
    count_table: bool = False,
) -> MergeReport:
    """Fold landed events and merge them into the sessions table."""
    return merge_into_table(
        spark, sessions_path, landed_sessions(landed, now), session_merge_spec(fill_late_start),
        SESSIONS_LAYOUT, count_table=count_table,
    )


def update_sessions_only(spark: SparkSession, sessions_path: str, landed: DataFrame, now=None) -> MergeReport:
    """Overwrite known sessions with the folded landed rows; insert nothing."""
    spec = update_only_spec(schemas.names(schemas.SESSIONS))
    return merge_into_table(spark, sessions_path, landed_sessions(landed, now), spec, SESSIONS_LAYOUT)


def _kind_sessions(landed: DataFrame, kind: str, now) -> DataFrame:
    rows = landed.where((F.col("event") == F.lit(kind)) & F.col("ts").isNotNull())
    return fold_sessions(session_columns(rows, audit_time(now)))


def merge_start_events(spark: SparkSession, sessions_path: str, landed: DataFrame, now=None) -> MergeReport:
    """Set country and start on known sessions; insert new open sessions."""
    return merge_into_table(
        spark, sessions_path, _kind_sessions(landed, "start", now), start_events_spec(), SESSIONS_LAYOUT
    )


def merge_end_events(spark: SparkSession, sessions_path: str, landed: DataFrame, now=None) -> MergeReport:
    """Close known sessions; insert sessions known only by their end."""
    return merge_into_table(
        spark, sessions_path, _kind_sessions(landed, "end", now), end_events_spec(), SESSIONS_LAYOUT
    )


def rebuild_sessions(spark: SparkSession, raw: DataFrame, sessions_path: str, now=None) -> None:
    """Replace the sessions table with the fold of every raw event.

    The sessions stream keeps its checkpoint inside the table folder, so the
    overwrite resets the checkpoint together with the data.
    """
    overwrite_table(spark, sessionize(raw, audit_time(now)), sessions_path, SESSIONS_LAYOUT)


@dataclass
class UpsertReport:
    dropped_null_key: int
    dates_rewritten: list


def upsert_events(
    spark: SparkSession, path: str, events: DataFrame, kind: ServingKind, layout: Layout, now=None
) -> UpsertReport:
    """Upsert events of the kind (landed or raw) into a serving table."""
    audit = audit_time(now)
    dropped = events.agg(null_key_rows(kind)).first()[0]
    rows = serving_rows(events, kind, audit)
    report = UpsertReport(dropped, upsert_serving(spark, path, rows, kind, layout))
    log.warning("upsert into %s: %d %s events dropped for a NULL key part", path, dropped, kind.event)
    return report


def fill_completed_countries(spark: SparkSession, path: str, started: DataFrame) -> int:
    """Give completed sessions without a country that of their start; returns how many got one.

    The start has the same player and session; of several the latest counts, then the greatest
    country.  A country that is there stays, and so does every other column.  Only dates with a
    filled row are written anew, so a second run changes nothing.
    """
    finish_publishing(spark, path, COMPLETED_LAYOUT)
    table = read_table(spark, path, schemas.SERVING)
    latest = F.max(F.struct("ts", "country"))["country"]
    starts = started.dropna(subset=SESSION_KEY).groupBy(*SESSION_KEY).agg(latest.alias("start_country"))
    found = table.where("country is null").join(starts, SESSION_KEY).where("start_country is not null")
    filled = {row[0]: row[1] for row in found.groupBy("event_date").count().collect()}
    if filled:
        concerned = table.where(F.col("event_date").isin(list(filled))).join(starts, SESSION_KEY, "left")
        country = F.coalesce("country", "start_country")
        rows = concerned.withColumn("country", country).select(*COMPLETED_LAYOUT.columns)
        publish(spark, path, rows, COMPLETED_LAYOUT, set(filled))
    return sum(filled.values())


def feed_rows(raw: DataFrame, kind: str, now=None) -> DataFrame:
    """Raw events of one kind in feed shape with a fresh insert time."""
    return feed(raw, kind, audit_time(now))


UPSERT_MODES = ("append", "update", "overwrite")


def upsert_into_table(
    spark: SparkSession,
    incoming: DataFrame,
    path: str,
    layout: Layout,
    unique_id: str,
    insert_ts_column: str = "DL_INSERT_TS",
    mode: str = "append",
):
    """One entry point for the three ways a lake table takes new rows.

    ``append``: insert rows whose ``unique_id`` the table lacks; existing rows
    never change.  ``update``: rows with a matching ``unique_id`` take every
    incoming column except ``insert_ts_column`` (whole-name match); unmatched
    input is ignored.  ``overwrite``: replace data and schema.  Any other mode
    is refused.
    """
    if mode == "append":
        return insert_into_table(spark, path, incoming, layout, unique_id)
    if mode == "update":
        spec = update_only_spec(layout.columns, key=unique_id, preserve=(insert_ts_column,))
        return merge_into_table(spark, path, incoming, spec, layout)
    if mode == "overwrite":
        overwrite_table(spark, incoming, path, layout)
        return None
    raise ValueError(f"mode must be one of {UPSERT_MODES}, got {mode!r}")
