"""Ready-to-run jobs over a data folder.

Each job takes ``(spark, folder)``, where ``folder`` holds the project's
tables as ``<name>.parquet``, and returns a DataFrame.  Jobs that change
tables first copy the tables they change into a fresh lake folder under the
shared root (``spark.checkpoint.dir``), since the folder's files are inputs,
and return the changed table read back.  Every job reads its tables whole.

Parameters below are the defaults the jobs were specified with.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from playlake import schemas
from playlake.functions import audit_time, run_start
from playlake.operators import cohorts, insights, monitoring
from playlake.operators import events as ev
from playlake.operators.audit import session_issues
from playlake.operators.merge import insert_into_table
from playlake.operators.profiles import player_profiles
from playlake.operators.returning import forecast_returns
from playlake.operators.running import page_index, peak_concurrent
from playlake.operators.sessions import sessionize
from playlake.operators.sharing import shared_accounts
from playlake.plans import ingest, maintain
from playlake.plans.erasure import erase_players
from playlake.plans.pipeline import lake_paths, run_pipeline
from playlake.plans.quality import check_tables, record_checks
from playlake.plans.refresh import refresh_lake
from playlake.sources.landing import conform, parse_lines
from playlake.sources.tables import (
    COMPLETED_LAYOUT,
    Layout,
    RAW_LAYOUT,
    SESSIONS_LAYOUT,
    STARTED_LAYOUT,
    append_table,
    overwrite_table,
    read_table,
    register_table,
    reset_table,
    write_table,
)
from playlake.sources.workspace import folder_table, new_workspace, shared_root
from playlake.streaming import jobs as streams

# Parameters of the jobs.
REPORT_YEAR = 2016
DEMO_ANCHOR = dt.datetime(2016, 11, 7, tzinfo=dt.timezone.utc)
STARTED_LOOKUP_ANCHOR = dt.datetime(2016, 9, 30, tzinfo=dt.timezone.utc)
LOOKUP_COUNTRY = "IT"
LOOKUP_HOURS = 24
SELECTED_DAY = dt.date(2016, 9, 20)
BACKFILL_FIRST = dt.date(2016, 10, 1)
BACKFILL_LAST = dt.date(2016, 10, 31)
DEBUG_DATE_SLICE = (4, 3)
FORECAST_FROM = dt.datetime(2016, 12, 15, tzinfo=dt.timezone.utc)
INTERRUPTED_BEFORE = dt.date(2016, 11, 1)


def _clock(now):
    """The audit ``now`` of a job: the given instant, else the run start."""
    return now if now is not None else run_start()


def _table(spark, folder, name) -> DataFrame:
    return folder_table(spark, folder, name)


def _lake_copy(spark, folder, name, layout, workspace) -> str:
    """Copy a folder table into a partitioned lake table; return its path."""
    path = f"{workspace}/{name}"
    write_table(_table(spark, folder, name), path, layout)
    return path


def _counts(spark: SparkSession, **counts: int) -> DataFrame:
    """One row of counts."""
    schema = StructType([StructField(name, LongType(), False) for name in counts])
    return spark.createDataFrame([tuple(counts.values())], schema)


# ---------------------------------------------------------------- loads


def _load(spark, folder, label, now=None, **options) -> tuple:
    now = _clock(now)
    ws = new_workspace(spark, label)
    raw_path = _lake_copy(spark, folder, "raw_session_events", RAW_LAYOUT, ws)
    report = ingest.load_events(spark, raw_path, _table(spark, folder, "session_events"), now=now, **options)
    return raw_path, report


def load_landing_to_raw(spark: SparkSession, folder: str, now=None) -> DataFrame:
    """Landed events into the raw table; only new row keys go in."""
    raw_path, _ = _load(spark, folder, "load-landing", now)
    return read_table(spark, raw_path, schemas.RAW_EVENTS)


def load_landing_debug_dates(spark: SparkSession, folder: str, now=None) -> DataFrame:
    """Debug load: only the fifth to seventh landed event dates."""
    raw_path, _ = _load(spark, folder, "load-debug", now, date_slice=DEBUG_DATE_SLICE)
    return read_table(spark, raw_path, schemas.RAW_EVENTS)


def backfill_date_range(spark: SparkSession, folder: str, now=None) -> DataFrame:
    """Load only October 2016 of the landed events, idempotently."""
    raw_path, _ = _load(spark, folder, "backfill", now, first=BACKFILL_FIRST, last=BACKFILL_LAST)
    return read_table(spark, raw_path, schemas.RAW_EVENTS)


def raw_load_counts(spark: SparkSession, folder: str, now=None) -> DataFrame:
    """Rows read, dropped for a missing date, inserted and skipped by a load."""
    _, report = _load(spark, folder, "load-counts", now)
    return _counts(spark, **vars(report))


def load_landing_lines_to_raw(spark: SparkSession, folder: str, now=None) -> DataFrame:
    """Parse JSON landing lines and load them with the insert-only rule."""
    now = _clock(now)
    ws = new_workspace(spark, "load-lines")
    raw_path = _lake_copy(spark, folder, "raw_session_events", RAW_LAYOUT, ws)
    ingest.load_lines(spark, raw_path, _table(spark, folder, "landing_lines"), now=now)
    return read_table(spark, raw_path, schemas.RAW_EVENTS)


def refresh_lake_from_landing(spark: SparkSession, folder: str, now=None) -> DataFrame:
    """The daily run over all four tables of a lake; the sessions table."""
    ws = new_workspace(spark, "refresh")
    paths = {
        "raw": _lake_copy(spark, folder, "raw_session_events", RAW_LAYOUT, ws),
        "sessions": _lake_copy(spark, folder, "player_sessions", SESSIONS_LAYOUT, ws),
        "started": _lake_copy(spark, folder, "started_sessions", STARTED_LAYOUT, ws),
        "completed": _lake_copy(spark, folder, "completed_sessions", COMPLETED_LAYOUT, ws),
    }
    refresh_lake(spark, paths, _table(spark, folder, "session_events"), now=_clock(now))
    return read_table(spark, paths["sessions"], schemas.SESSIONS)


def resume_landing_load_after_stop(spark: SparkSession, folder: str, now=None) -> DataFrame:
    """A load stopped after the dates before November 2016, then run again.

    Dates already written are not written again: their keys are present, so
    the second run inserts only rows whose first date is later.
    """
    now = _clock(now)
    ws = new_workspace(spark, "resume-load")
    raw_path = _lake_copy(spark, folder, "raw_session_events", RAW_LAYOUT, ws)
    landed = _table(spark, folder, "session_events")
    ingest.load_events(spark, raw_path, landed, now=now, last=INTERRUPTED_BEFORE - dt.timedelta(days=1))
    ingest.load_events(spark, raw_path, landed, now=now)
    return read_table(spark, raw_path, schemas.RAW_EVENTS)


def write_raw_partitioned(spark: SparkSession, folder: str, now=None) -> DataFrame:
    """Enriched landed events written as a new raw table, read back."""
    ws = new_workspace(spark, "write-raw")
    path = f"{ws}/raw_session_events"
    ingest.write_raw_table(_table(spark, folder, "session_events"), path, now=_clock(now))
    return read_table(spark, path, schemas.RAW_EVENTS)


def time_ordered_partitions(spark: SparkSession, folder: str, now=None) -> DataFrame:
    """The raw table rewritten with each date's rows in time order, read back."""
    ws = new_workspace(spark, "ordered-raw")
    path = _lake_copy(spark, folder, "raw_session_events", RAW_LAYOUT, ws)
    return read_table(spark, path, schemas.RAW_EVENTS)


def conform_events_to_raw_schema(spark: SparkSession, folder: str, now=None) -> DataFrame:
    """Landed events with exactly the raw table's columns and types."""
    return conform(_table(spark, folder, "session_events"), schemas.RAW_EVENTS)


def register_lake_tables(spark: SparkSession, folder: str, now=None) -> DataFrame:
    """Register raw events and sessions in SQL; rows per date through SQL."""
    ws = new_workspace(spark, "register")
    raw_path = _lake_copy(spark, folder, "raw_session_events", RAW_LAYOUT, ws)
    sessions_path = _lake_copy(spark, folder, "player_sessions", SESSIONS_LAYOUT, ws)
    register_table(spark, "lake.raw_session_events", raw_path, RAW_LAYOUT)
    register_table(spark, "lake.player_sessions", sessions_path, SESSIONS_LAYOUT)
    return spark.sql(
        "SELECT 'lake.raw_session_events' AS table_name, EVENT_DATE, COUNT(*) AS row_count "
        "FROM lake.raw_session_events GROUP BY EVENT_DATE "
        "UNION ALL "
        "SELECT 'lake.player_sessions' AS table_name, EVENT_DATE, COUNT(*) AS row_count "
        "FROM lake.player_sessions GROUP BY EVENT_DATE"
    )


def parse_landing_lines(spark: SparkSession, folder: str, now=None) -> DataFrame:
    """Landing lines parsed under the event schema; bad fields become NULL."""
    return parse_lines(_table(spark, folder, "landing_lines"), "line", keep=("line_id",))


def landing_quality_counts(spark: SparkSession, folder: str, now=None) -> DataFrame:
    """Landed rows the loaders drop or misread."""
    return ev.quality_counts(_table(spark, folder, "session_events"))


def enrich_events(spark: SparkSession, folder: str, now=None) -> DataFrame:
    """Landed events with audit times, event date and row key."""
    return ev.enrich(_table(spark, folder, "session_events"), audit_time(_clock(now)))


def events_on_date(spark: SparkSession, folder: str, now=None) -> DataFrame:
    """The raw rows of 2016-09-20, from that date's partition alone."""
    raw_path = _lake_copy(spark, folder, "raw_session_events", RAW_LAYOUT, new_workspace(spark, "on-date"))
    return ev.on_date(read_table(spark, raw_path, schemas.RAW_EVENTS), SELECTED_DAY)


def distinct_event_dates(spark: SparkSession, folder: str, now=None) -> DataFrame:
    """Distinct raw event dates as text, ascending."""
    return ev.event_dates(_table(spark, folder, "raw_session_events"))


def session_columns(spark: SparkSession, folder: str, now=None) -> DataFrame:
    """Raw events reshaped into the sessions table's columns."""
    return ev.session_columns(_table(spark, folder, "raw_session_events"), audit_time(_clock(now)))


def session_rollup(spark: SparkSession, folder: str, now=None) -> DataFrame:
    """Raw events folded into one row per player and session."""
    return sessionize(_table(spark, folder, "raw_session_events"), audit_time(_clock(now)))


def sessions_from_landing(spark: SparkSession, folder: str, now=None) -> DataFrame:
    """Landed events with a time, folded into sessions."""
    return maintain.landed_sessions(_table(spark, folder, "session_events"), _clock(now))


def start_feed(spark: SparkSession, folder: str, now=None) -> DataFrame:
    """Raw start events in the started feed shape."""
    return maintain.feed_rows(_table(spark, folder, "raw_session_events"), ev.START, _clock(now))


def end_feed(spark: SparkSession, folder: str, now=None) -> DataFrame:
    """Raw end events in the completed feed shape."""
    return maintain.feed_rows(_table(spark, folder, "raw_session_events"), ev.END, _clock(now))


def merge_insert_only(spark: SparkSession, folder: str, now=None) -> DataFrame:
    """Enriched landed events whose row key is new, appended to the raw table."""
    ws = new_workspace(spark, "merge-insert")
    raw_path = _lake_copy(spark, folder, "raw_session_events", RAW_LAYOUT, ws)
    insert_into_table(spark, raw_path, enrich_events(spark, folder, now), RAW_LAYOUT)
    return read_table(spark, raw_path, schemas.RAW_EVENTS)


def merge_insert_only_counts(spark: SparkSession, folder: str, now=None) -> DataFrame:
    """Rows read, already known and inserted by one insert-only merge."""
    ws = new_workspace(spark, "merge-insert-counts")
    raw_path = _lake_copy(spark, folder, "raw_session_events", RAW_LAYOUT, ws)
    r = insert_into_table(spark, raw_path, enrich_events(spark, folder, now), RAW_LAYOUT, count_table=True)
    known = r.incoming_rows - r.rows_inserted
    return _counts(
        spark, target_rows=r.target_rows, incoming_rows=r.incoming_rows, rows_matched=known,
        rows_inserted=r.rows_inserted, rows_after=r.rows_after,
    )


# --------------------------------------------------------------- analytics


def _sessions(spark, folder) -> DataFrame:
    return _table(spark, folder, "player_sessions")


def scan_sessions_table(spark: SparkSession, folder: str, now=None) -> DataFrame:
    """The partitioned sessions table read by location, kept for reuse."""
    ws = new_workspace(spark, "scan-sessions")
    path = _lake_copy(spark, folder, "player_sessions", SESSIONS_LAYOUT, ws)
    return read_table(spark, path, schemas.SESSIONS).cache()


def session_count(spark: SparkSession, folder: str, now=None) -> DataFrame:
    """Number of sessions."""
    return insights.session_count(_sessions(spark, folder))


def completed_per_country(spark: SparkSession, folder: str, now=None) -> DataFrame:
    """Completed sessions per country."""
    return insights.completed_by(_sessions(spark, folder), "country")


def completed_per_player(spark: SparkSession, folder: str, now=None) -> DataFrame:
    """Completed sessions per player."""
    return insights.completed_by(_sessions(spark, folder), "player_id")


def started_per_country_in_year(spark: SparkSession, folder: str, now=None) -> DataFrame:
    """Sessions started in 2016 per country."""
    return insights.started_by_country(_sessions(spark, folder), REPORT_YEAR)


def top_countries(spark: SparkSession, folder: str, now=None) -> DataFrame:
    """Ten countries with most completed sessions."""
    return insights.top_completed(_sessions(spark, folder), "country")


def top_players(spark: SparkSession, folder: str, now=None) -> DataFrame:
    """Ten players with most completed sessions."""
    return insights.top_completed(_sessions(spark, folder), "player_id")


def top_country_in_year(spark: SparkSession, folder: str, now=None) -> DataFrame:
    """The country that started most sessions in 2016."""
    return insights.top_started_country(_sessions(spark, folder), REPORT_YEAR)


def insights_report(spark: SparkSession, folder: str, now=None) -> DataFrame:
    """The five analytical answers in one job."""
    return insights.insights_report(_sessions(spark, folder), REPORT_YEAR)


def top_countries_from_landing(spark: SparkSession, folder: str, now=None) -> DataFrame:
    """Ten countries with most completed sessions, from landed events alone."""
    landed = maintain.landed_sessions(_table(spark, folder, "session_events"), _clock(now))
    return insights.top_completed(landed, "country")


# ------------------------------------------------------------------ merges


def _merged_sessions(spark, folder, label, merge, now=None, **options) -> tuple:
    ws = new_workspace(spark, label)
    path = _lake_copy(spark, folder, "player_sessions", SESSIONS_LAYOUT, ws)
    report = merge(spark, path, _table(spark, folder, "session_events"), now=_clock(now), **options)
    return path, report


def merge_sessions(spark: SparkSession, folder: str, now=None) -> DataFrame:
    """Folded landed sessions merged into the sessions table."""
    path, _ = _merged_sessions(spark, folder, "merge-sessions", maintain.merge_landed_sessions, now)
    return read_table(spark, path, schemas.SESSIONS)


def merge_sessions_fill_late_start(spark: SparkSession, folder: str, now=None) -> DataFrame:
    """The session merge that also fills late start times and countries."""
    path, _ = _merged_sessions(
        spark, folder, "merge-fill", maintain.merge_landed_sessions, now, fill_late_start=True
    )
    return read_table(spark, path, schemas.SESSIONS)


def merge_sessions_counts(spark: SparkSession, folder: str, now=None) -> DataFrame:
    """Rows read, updated and inserted by one session merge."""
    _, r = _merged_sessions(
        spark, folder, "merge-counts", maintain.merge_landed_sessions, now, count_table=True
    )
    return _counts(
        spark, target_rows=r.target_rows, incoming_rows=r.incoming_rows, rows_updated=r.rows_updated,
        rows_inserted=r.rows_inserted, rows_after=r.rows_after,
    )


def merge_update_only(spark: SparkSession, folder: str, now=None) -> DataFrame:
    """Known sessions overwritten by folded landed sessions; nothing inserted."""
    path, _ = _merged_sessions(spark, folder, "merge-update", maintain.update_sessions_only, now)
    return read_table(spark, path, schemas.SESSIONS)


def merge_start_events(spark: SparkSession, folder: str, now=None) -> DataFrame:
    """Landed starts merged into the sessions table."""
    path, _ = _merged_sessions(spark, folder, "merge-starts", maintain.merge_start_events, now)
    return read_table(spark, path, schemas.SESSIONS)


def merge_end_events(spark: SparkSession, folder: str, now=None) -> DataFrame:
    """Landed ends merged into the sessions table."""
    path, _ = _merged_sessions(spark, folder, "merge-ends", maintain.merge_end_events, now)
    return read_table(spark, path, schemas.SESSIONS)


def top_countries_after_merge(spark: SparkSession, folder: str, now=None) -> DataFrame:
    """Ten countries with most completed sessions after the session merge."""
    path, _ = _merged_sessions(spark, folder, "merge-top", maintain.merge_landed_sessions, now)
    return insights.top_completed(read_table(spark, path, schemas.SESSIONS), "country")


def started_per_country_after_merge(spark: SparkSession, folder: str, now=None) -> DataFrame:
    """Sessions started in 2016 per country after merging with late starts filled."""
    path, _ = _merged_sessions(
        spark, folder, "merge-started", maintain.merge_landed_sessions, now, fill_late_start=True
    )
    return insights.started_by_country(read_table(spark, path, schemas.SESSIONS), REPORT_YEAR)


def overwrite_sessions_table(spark: SparkSession, folder: str, now=None) -> DataFrame:
    """Replace the sessions table with its own completed rows, minus audit columns."""
    ws = new_workspace(spark, "overwrite")
    path = _lake_copy(spark, folder, "player_sessions", SESSIONS_LAYOUT, ws)
    slim = StructType([f for f in schemas.SESSIONS.fields if f.name not in ("DL_INSERT_TS", "DL_UPDATE_TS")])
    layout = Layout(slim, "EVENT_DATE", ("session_id",))
    completed = read_table(spark, path, schemas.SESSIONS).where(F.col("session_status") == 1)
    overwrite_table(spark, completed.select(*schemas.names(slim)), path, layout)
    return spark.read.parquet(path).select(*schemas.names(slim))


def rebuild_sessions_from_raw(spark: SparkSession, folder: str, now=None) -> DataFrame:
    """The sessions table rebuilt as the fold of every raw event."""
    ws = new_workspace(spark, "rebuild")
    path = _lake_copy(spark, folder, "player_sessions", SESSIONS_LAYOUT, ws)
    maintain.rebuild_sessions(spark, _table(spark, folder, "raw_session_events"), path, now=_clock(now))
    return read_table(spark, path, schemas.SESSIONS)


# ----------------------------------------------------------------- serving


def _upserted(spark, folder, name, kind, layout, label, now=None) -> str:
    ws = new_workspace(spark, label)
    path = _lake_copy(spark, folder, name, layout, ws)
    maintain.upsert_events(spark, path, _table(spark, folder, "session_events"), kind, layout, now=_clock(now))
    return path


# --------------------------------------------------------------- streaming


def _streamed_lake(spark, folder, label) -> tuple:
    ws = new_workspace(spark, label)
    paths = lake_paths(ws)
    write_table(_table(spark, folder, "raw_session_events"), paths["raw"], RAW_LAYOUT)
    return ws, paths


def stream_raw_events(spark: SparkSession, folder: str, now=None) -> DataFrame:
    """The raw table read as a stream that starts before any partition exists."""
    ws = new_workspace(spark, "stream-raw")
    raw_path, out_path = f"{ws}/raw_session_events", f"{ws}/streamed_rows"
    reset_table(spark, raw_path, RAW_LAYOUT)
    query = (
        streams.stream_events(spark, raw_path)
        .writeStream.format("parquet")
        .option("path", out_path)
        .option("checkpointLocation", f"{ws}/_checkpoints/streamed_rows")
        .start()
    )
    try:
        query.processAllAvailable()
        append_table(_table(spark, folder, "raw_session_events"), raw_path, RAW_LAYOUT)
        query.processAllAvailable()
    finally:
        query.stop()
    return read_table(spark, out_path, schemas.RAW_EVENTS)


def stream_session_rollup(spark: SparkSession, folder: str, now=None) -> DataFrame:
    """The streaming fold; each session's last emitted row."""
    ws, paths = _streamed_lake(spark, folder, "stream-rollup")
    emitted = f"{ws}/emitted"

    def keep(batch: DataFrame, batch_id: int) -> None:
        # One folder per micro-batch, overwritten if the batch is replayed.
        batch.write.mode("overwrite").parquet(f"{emitted}/batch_id={batch_id}")

    writer = (
        streams.session_rollup_stream(spark, paths["raw"], _clock(now))
        .writeStream.outputMode("update")
        .foreachBatch(keep)
        .option("checkpointLocation", f"{ws}/_checkpoints/rollup")
        .trigger(availableNow=True)
    )
    with streams.disk_backed_state(spark):
        query = writer.start()
    query.awaitTermination()
    rows = spark.read.parquet(emitted)
    latest = rows.groupBy("player_id", "session_id").agg(F.max("batch_id").alias("batch_id"))
    last = rows.join(latest, [rows.player_id.eqNullSafe(latest.player_id),
                              rows.session_id.eqNullSafe(latest.session_id),
                              rows.batch_id == latest.batch_id], "left_semi")
    return last.select(*schemas.names(schemas.SESSIONS))


def stream_raw_to_sessions(spark: SparkSession, folder: str, now=None) -> DataFrame:
    """Raw stream folded and merged into an initially empty sessions table."""
    _, paths = _streamed_lake(spark, folder, "stream-sessions")
    reset_table(spark, paths["sessions"], SESSIONS_LAYOUT)
    query = streams.maintain_sessions(spark, paths["raw"], paths["sessions"], now=_clock(now), trigger="availableNow")
    query.awaitTermination()
    return read_table(spark, paths["sessions"], schemas.SESSIONS)


def _serving_stream(spark, folder, label, name, start, now=None) -> DataFrame:
    _, paths = _streamed_lake(spark, folder, label)
    layout = STARTED_LAYOUT if name == "started" else COMPLETED_LAYOUT
    reset_table(spark, paths[name], layout)
    query = start(spark, paths["raw"], paths[name], now=_clock(now))
    streams.stop_after_first_batch(query)
    streams.log.warning("%s stream dropped %d events with a NULL key part", name, streams.dropped_null_keys(query))
    return read_table(spark, paths[name], schemas.SERVING)


def stream_raw_to_started(spark: SparkSession, folder: str, now=None) -> DataFrame:
    """Raw start events streamed into an initially empty started table."""
    return _serving_stream(spark, folder, "stream-started", "started", streams.maintain_started, now)


def stream_raw_to_completed(spark: SparkSession, folder: str, now=None) -> DataFrame:
    """Raw end events streamed into an initially empty completed table."""
    return _serving_stream(spark, folder, "stream-completed", "completed", streams.maintain_completed, now)


def run_end_to_end(spark: SparkSession, folder: str, now=None) -> DataFrame:
    """Reset, load landed events, fan out to all tables; the sessions table."""
    ws = new_workspace(spark, "end-to-end")
    pipeline = run_pipeline(spark, _table(spark, folder, "session_events"), ws, now=_clock(now))
    pipeline.drain_and_stop()
    return read_table(spark, pipeline.paths["sessions"], schemas.SESSIONS)


# ------------------------------------------------------------- monitoring


def landing_lag_report(spark: SparkSession, folder: str, now=None) -> DataFrame:
    """Per landing file: rows, rows without a time, late rows, largest lag."""
    return monitoring.landing_lag(_table(spark, folder, "session_events"))


def daily_active_players(spark: SparkSession, folder: str, now=None) -> DataFrame:
    """Per raw event date: events, players, players who completed a session."""
    return monitoring.daily_active_players(_table(spark, folder, "raw_session_events"))


def session_length_by_country(spark: SparkSession, folder: str, now=None) -> DataFrame:
    """Per country: completed session count and mean / median / p90 length."""
    return monitoring.session_length_by_country(_sessions(spark, folder))


def stale_open_sessions(spark: SparkSession, folder: str, now=None) -> DataFrame:
    """Per country: open sessions, and those started over a day before the newest event."""
    return monitoring.stale_open_sessions(_sessions(spark, folder))


def stream_landing_to_raw(spark: SparkSession, folder: str, now=None) -> DataFrame:
    """Landed events streamed into the raw table, each new key from its first landing file."""
    ws = new_workspace(spark, "stream-landing")
    raw_path = _lake_copy(spark, folder, "raw_session_events", RAW_LAYOUT, ws)
    query = streams.ingest_landed_events(
        spark, f"{folder}/session_events.parquet", raw_path, now=_clock(now), trigger="availableNow"
    )
    query.awaitTermination()
    return read_table(spark, raw_path, schemas.RAW_EVENTS)


def stream_starts_per_hour(spark: SparkSession, folder: str, now=None) -> DataFrame:
    """Started sessions per country and hour, counted from the stream of landed events."""
    counts_path = f"{new_workspace(spark, 'stream-starts')}/starts_per_hour"
    query = streams.count_starts(spark, f"{folder}/session_events.parquet", counts_path, trigger="availableNow")
    query.awaitTermination()
    return streams.starts_per_hour(spark, counts_path)


# ------------------------------------------------------- reports and upkeep


def peak_concurrent_sessions(spark: SparkSession, folder: str, now=None) -> DataFrame:
    """Per country and day: the most sessions in progress at once, and when first."""
    return peak_concurrent(_sessions(spark, folder))


def started_page_index(spark: SparkSession, folder: str, now=None) -> DataFrame:
    """The pages of 100 rows in which each country's starts are handed out."""
    return page_index(_table(spark, folder, "started_sessions"))


def weekly_player_retention(spark: SparkSession, folder: str, now=None) -> DataFrame:
    """Players of each weekly cohort who start sessions in later weeks."""
    return cohorts.weekly_retention(cohorts.all_starts(_sessions(spark, folder), _table(spark, folder, "session_events")))


def audit_sessions_against_raw(spark: SparkSession, folder: str, now=None) -> DataFrame:
    """Sessions that are missing, repeated, without their start or wrongly open."""
    return session_issues(_table(spark, folder, "raw_session_events"), _sessions(spark, folder))


def build_player_profiles(spark: SparkSession, folder: str, now=None) -> DataFrame:
    """Activity, play time, longest streak and home country of every player."""
    return player_profiles(_sessions(spark, folder))


def predict_returning_players(spark: SparkSession, folder: str, now=None) -> DataFrame:
    """How likely every known player is to play again within two weeks, and whether they did."""
    starts = cohorts.all_starts(_sessions(spark, folder), _table(spark, folder, "session_events"))
    return forecast_returns(starts, FORECAST_FROM)


def detect_account_sharing(spark: SparkSession, folder: str, now=None) -> DataFrame:
    """Sessions that began while the same player was playing in another country."""
    return shared_accounts(_sessions(spark, folder))


def check_lake_quality(spark: SparkSession, folder: str, now=None) -> DataFrame:
    """Rows that break the rules of the four tables; every run is added to a history.

    The history is ``playlake/quality-history`` under the shared root and outlives the run.
    """
    names = ["raw_session_events", "player_sessions", "started_sessions", "completed_sessions"]
    results = check_tables({name: _table(spark, folder, name) for name in names})
    history = f"{shared_root(spark)}/playlake/quality-history"
    return record_checks(results, history, _clock(now)).drop("checked_at")


def fill_completed_countries(spark: SparkSession, folder: str, now=None) -> DataFrame:
    """The completed table after its missing countries were taken from the starts."""
    path = _lake_copy(spark, folder, "completed_sessions", COMPLETED_LAYOUT, new_workspace(spark, "fill-countries"))
    maintain.fill_completed_countries(spark, path, _table(spark, folder, "started_sessions"))
    return read_table(spark, path, schemas.SERVING)


def quarantine_landing_lines(spark: SparkSession, folder: str, now=None) -> DataFrame:
    """Landing lines that can't be loaded, with the reason; the others become parsed events."""
    ws = new_workspace(spark, "quarantine")
    ingest.quarantine_lines(_table(spark, folder, "landing_lines"), f"{ws}/accepted", f"{ws}/quarantine")
    return spark.read.parquet(f"{ws}/quarantine")


def erase_players_from_lake(spark: SparkSession, folder: str, now=None) -> DataFrame:
    """Erase the players that lookup requests name from all four tables; what was removed."""
    ws = new_workspace(spark, "erase")
    players = _table(spark, folder, "lookup_requests")
    tables = {
        "raw_session_events": RAW_LAYOUT,
        "player_sessions": SESSIONS_LAYOUT,
        "started_sessions": STARTED_LAYOUT,
        "completed_sessions": COMPLETED_LAYOUT,
    }
    rows = []
    for name, layout in tables.items():
        report = erase_players(spark, _lake_copy(spark, folder, name, layout, ws), players, layout)
        rows.append((name, *vars(report).values()))
    columns = "rows_before bigint, rows_erased bigint, players_erased bigint, rows_after bigint"
    return spark.createDataFrame(rows, f"table_name string, {columns}")
