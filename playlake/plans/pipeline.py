"""The whole pipeline: reset tables, load landed events, fan them out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playlake.functions import run_start
from playlake.plans.ingest import load_events
from playlake.sources.tables import (
    COMPLETED_LAYOUT,
    RAW_LAYOUT,
    SESSIONS_LAYOUT,
    STARTED_LAYOUT,
    reset_table,
)
from playlake.streaming.jobs import (
    SERVING_REFRESH,
    Pipeline,
    maintain_completed,
    maintain_sessions,
    maintain_started,
)


def lake_paths(root: str) -> dict:
    root = root.rstrip("/")
    return {
        "raw": f"{root}/raw_session_events",
        "sessions": f"{root}/player_sessions",
        "started": f"{root}/started_sessions",
        "completed": f"{root}/completed_sessions",
    }


def run_pipeline(
    spark: SparkSession,
    landed: DataFrame,
    root: str,
    now=None,
    sessions_trigger=None,
    serving_trigger=SERVING_REFRESH,
) -> Pipeline:
    """Reset the four tables under ``root``, load ``landed`` and start the streams.

    The raw load runs first, so each stream's first micro-batch already sees
    the loaded events; streams keep running and pick up later appends on
    their next trigger.  Returns the handles of all three streams.
    """
    now = now or run_start()
    paths = lake_paths(root)
    reset_table(spark, paths["raw"], RAW_LAYOUT)
    reset_table(spark, paths["sessions"], SESSIONS_LAYOUT)
    reset_table(spark, paths["started"], STARTED_LAYOUT)
    reset_table(spark, paths["completed"], COMPLETED_LAYOUT)
    report = load_events(spark, paths["raw"], landed, now=now)
    return Pipeline(
        sessions=maintain_sessions(spark, paths["raw"], paths["sessions"], now=now, trigger=sessions_trigger),
        started=maintain_started(spark, paths["raw"], paths["started"], now=now, trigger=serving_trigger),
        completed=maintain_completed(spark, paths["raw"], paths["completed"], now=now, trigger=serving_trigger),
        load_report=report,
        paths=paths,
    )
