"""The daily run: new events into the raw table, and from there into all other tables.

The new rows are worked out once and stored beside the raw table.  Every table is then brought up to
date from the stored rows, in steps that give the same table when repeated.  A run that was stopped,
at whatever point, leaves its stored rows; the next run first completes its steps with them, and
then loads what has landed since.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake import schemas
from playlake.operators.events import session_columns
from playlake.operators.merge import insert_new
from playlake.operators.serving import COMPLETED, STARTED, serving_rows, upsert_serving
from playlake.operators.sessions import SESSION_KEY, fold_sessions
from playlake.plans.ingest import new_events
from playlake.sources.tables import (
    COMPLETED_LAYOUT,
    RAW_LAYOUT,
    SESSIONS_LAYOUT,
    STARTED_LAYOUT,
    add_rows,
    finish_publishing,
    marked_folders,
    new_scratch,
    publish,
    read_table,
    remove_own_folder,
    set_mark,
)

log = logging.getLogger("playlake.refresh")

#: Folder beside the raw table's partitions that holds the new rows of a run.
PENDING = "refresh"
#: Marks of stored rows: they are complete, and all tables have them.
STORED, APPLIED = "_stored", "_applied"


@dataclass
class RefreshReport:
    """Rows that a run added to the raw table, and stopped runs that it completed first."""

    rows_loaded: int
    runs_completed: int


def refresh_lake(spark: SparkSession, paths: dict, landed: DataFrame, now=None) -> RefreshReport:
    """Load landed events into the raw table and bring the other tables up to date with them.

    ``paths`` names the ``raw``, ``sessions``, ``started`` and ``completed`` tables.  Only events
    that the raw table takes reach the others.  Running again on the same events changes no table.
    """
    stopped = marked_folders(spark, paths["raw"], PENDING, STORED, APPLIED)
    for folder in stopped:
        finish_publishing(spark, paths["raw"], RAW_LAYOUT)
        new = read_table(spark, folder, schemas.RAW_EVENTS)
        # All rows of a run go in together, so their keys are in the table either all or not at all.
        missing = insert_new(read_table(spark, paths["raw"], schemas.RAW_EVENTS), new)
        apply_new_events(spark, paths, new, missing)
        set_mark(spark, folder, APPLIED)
    folder = new_scratch(paths["raw"], PENDING)
    new_events(spark, paths["raw"], landed, now).write.parquet(folder)
    set_mark(spark, folder, STORED)
    new = read_table(spark, folder, schemas.RAW_EVENTS)
    report = RefreshReport(new.count(), len(stopped))
    if report.rows_loaded:
        apply_new_events(spark, paths, new, new)
    remove_own_folder(spark, folder)
    log.warning("refresh of %s: %s", paths["raw"], report)
    return report


def apply_new_events(spark: SparkSession, paths: dict, new: DataFrame, missing: DataFrame) -> None:
    """Bring all four tables up to date with stored new raw rows, of which the raw table lacks ``missing``."""
    add_rows(spark, paths["raw"], missing, RAW_LAYOUT)
    extend_sessions(spark, paths["sessions"], new)
    loaded_at = F.col("DL_INSERT_TS")
    upsert_serving(spark, paths["started"], serving_rows(new, STARTED, loaded_at), STARTED, STARTED_LAYOUT)
    upsert_serving(spark, paths["completed"], serving_rows(new, COMPLETED, loaded_at), COMPLETED, COMPLETED_LAYOUT)


def extend_sessions(spark: SparkSession, path: str, new: DataFrame) -> None:
    """Fold new raw events into the sessions they belong to, which become one row each.

    A session keeps its earliest start, latest end, highest status, greatest country and first insert time;
    other rows stay as they are.  Only partitions with a row of such a session are rewritten.
    """
    finish_publishing(spark, path, SESSIONS_LAYOUT)
    table = read_table(spark, path, schemas.SESSIONS)
    events = session_columns(new, F.col("DL_INSERT_TS"))
    keys = events.select(*[F.col(key).alias(f"new_{key}") for key in SESSION_KEY]).distinct()
    same = [F.col(key).eqNullSafe(F.col(f"new_{key}")) for key in SESSION_KEY]
    old = table.join(keys, same, "left_semi")
    dates = {row[0] for row in old.select("EVENT_DATE").distinct().collect()}
    concerned = table.where(F.col("EVENT_DATE").isin([date for date in dates if date]) | F.col("EVENT_DATE").isNull())
    # New events have no insert time of their own unless the session is new.
    unknown = F.lit(None).cast("timestamp")
    parts = old.withColumn("loaded_at", unknown).unionByName(
        events.withColumn("loaded_at", F.col("DL_INSERT_TS")).withColumn("DL_INSERT_TS", unknown)
    )
    folded = fold_sessions(parts, loaded_at=F.max("loaded_at")).select(
        *[c for c in schemas.names(schemas.SESSIONS) if not c.startswith("DL_")],
        F.coalesce("DL_INSERT_TS", "loaded_at").alias("DL_INSERT_TS"),
        F.col("loaded_at").alias("DL_UPDATE_TS"),
    )
    kept = concerned.join(keys, same, "left_anti")
    if None not in dates:
        kept = kept.where(F.col("EVENT_DATE").isNotNull())
    publish(spark, path, kept.unionByName(folded), SESSIONS_LAYOUT, dates)
