"""Loading landed events into the date-partitioned raw events table.

The raw table only grows: a load adds new files and never rewrites old ones,
so streams reading the table see each event exactly once.  A load
is one set-based job over all of its dates, and behaves exactly like loading
the dates one by one in ascending order: an event goes in when its row key is
new, on the first date its key appears.  Loading the same input again adds
nothing.  An interrupted load is finished by simply running it again: rows of
which a part was already in place are completed before any key is looked up.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from typing import Optional

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake import schemas
from playlake.functions import audit_time
from playlake.operators.events import dated, enrich, in_date_range
from playlake.operators.merge import new_keys_first_date
from playlake.sources.landing import judge_lines, parse_lines
from playlake.sources.tables import RAW_LAYOUT, add_rows, finish_publishing, read_table, write_table

log = logging.getLogger("playlake.ingest")


@dataclass
class LoadReport:
    """What one load did.  ``rows_read = rows_null_date + rows_inserted + rows_skipped``."""

    rows_read: int
    rows_null_date: int
    rows_inserted: int
    rows_skipped: int


def nth_event_dates(enriched: DataFrame, offset: int, n: int) -> DataFrame:
    """The distinct event dates at positions ``offset+1 .. offset+n``, ascending."""
    return (
        dated(enriched).select("EVENT_DATE").distinct().orderBy("EVENT_DATE").offset(offset).limit(n)
    )


def new_events(
    spark: SparkSession,
    raw_path: str,
    landed: DataFrame,
    now=None,
    first=None,
    last=None,
    date_slice: Optional[tuple] = None,
) -> DataFrame:
    """The rows that :func:`load_events` adds to the raw table at ``raw_path``.

    First completes a load that was stopped while its rows were put in place.
    """
    finish_publishing(spark, raw_path, RAW_LAYOUT)
    enriched = enrich(landed, audit_time(now))
    candidates = in_date_range(enriched, first, last)
    if date_slice is not None:
        chosen = nth_event_dates(enriched, *date_slice)
        # At most ``n`` rows, so broadcasting it is always safe.
        candidates = candidates.join(F.broadcast(chosen), "EVENT_DATE", "left_semi")
    return new_keys_first_date(read_table(spark, raw_path, schemas.RAW_EVENTS), candidates)


def load_events(
    spark: SparkSession,
    raw_path: str,
    landed: DataFrame,
    now=None,
    first=None,
    last=None,
    date_slice: Optional[tuple] = None,
) -> LoadReport:
    """Load landed events (landing columns) into the raw table at ``raw_path``.

    ``first``/``last`` restrict the load to a closed date range;
    ``date_slice=(offset, n)`` keeps only the distinct dates at those
    positions (the debug load uses ``(4, 3)``: the fifth to seventh dates).
    Rows without an event date are never loaded and are counted instead.
    Rows are written partitioned by date and ordered by time within a date.
    """
    new = new_events(spark, raw_path, landed, now, first, last, date_slice)
    counts = landed.agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("ts").isNull()).alias("null_ts")
    ).first()
    inserted = add_rows(spark, raw_path, new, RAW_LAYOUT)
    report = LoadReport(
        rows_read=counts["rows"],
        rows_null_date=counts["null_ts"],
        rows_inserted=inserted,
        rows_skipped=counts["rows"] - counts["null_ts"] - inserted,
    )
    level = logging.WARNING if report.rows_null_date else logging.INFO
    log.log(level, "load into %s: %s (rows without a date are never loaded)", raw_path, report)
    return report


def load_lines(spark: SparkSession, raw_path: str, lines: DataFrame, now=None) -> tuple:
    """Parse JSON landing lines and load them; returns the load report and the
    number of parsed lines without a valid event time."""
    events = parse_lines(lines, "line", keep=())
    report = load_events(spark, raw_path, events, now=now)
    return report, report.rows_null_date


def quarantine_lines(lines: DataFrame, accepted_path: str, quarantine_path: str) -> dict:
    """Write good lines as parsed events and bad ones with their reason; returns lines per reason.

    ``lines`` has ``line_id, landing_file, line``.  Every line goes to exactly one of the two tables,
    both from one pass of the parser.  Running again replaces both.
    """
    judged = judge_lines(lines).persist(StorageLevel.DISK_ONLY)
    try:
        bad = judged.where("reason is not null").select("line_id", "landing_file", "line", "reason")
        bad.write.mode("overwrite").parquet(quarantine_path)
        judged.where("reason is null").drop("line", "reason").write.mode("overwrite").parquet(accepted_path)
        counts = {row[0]: row[1] for row in judged.groupBy("reason").count().collect()}
    finally:
        judged.unpersist()
    accepted = counts.pop(None, 0)
    log.warning("%d lines accepted into %s, set aside in %s: %s", accepted, accepted_path, quarantine_path, counts)
    return counts


def write_raw_table(landed: DataFrame, path: str, now=None) -> None:
    """Write enriched events as a new raw table; fails if ``path`` holds one.

    Rows without an event date are left out; repeats are all written.
    """
    write_table(dated(enrich(landed, audit_time(now))), path, RAW_LAYOUT)
