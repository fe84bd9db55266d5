"""The scheduled quality check of the lake's tables, with a history of its results."""

from __future__ import annotations

import functools
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.functions import timestamp_literal
from playlake.operators.quality import raw_rules, serving_rules, session_rules

RESULT = "table_name string, rule string, rows_checked bigint, rows_failed bigint"


def check_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """``table_name, rule, rows_checked, rows_failed`` for the four tables, given by name."""
    sessions = tables["player_sessions"]
    results = {
        "raw_session_events": raw_rules(tables["raw_session_events"]),
        "player_sessions": session_rules(sessions),
        "started_sessions": serving_rules(tables["started_sessions"], sessions),
        "completed_sessions": serving_rules(tables["completed_sessions"], sessions),
    }
    named = [rows.select(F.lit(name).alias("table_name"), "*") for name, rows in results.items()]
    return functools.reduce(DataFrame.union, named)


def record_checks(results: DataFrame, history: str, now) -> DataFrame:
    """Add the results with the time ``now`` to the history; returns them as stored.

    Each run has a folder of its own, ``run=<id>``, and one file in it, so a run that stops leaves
    either all of its results or none, and no run touches an earlier one.
    """
    path = f"{history}/run={uuid.uuid4().hex}"
    results.withColumn("checked_at", timestamp_literal(now)).repartition(1).write.parquet(path)
    return read_checks(results.sparkSession, path)


def read_checks(spark: SparkSession, path: str) -> DataFrame:
    """Stored results of one run, or of all runs if ``path`` is the history."""
    return spark.read.schema(f"{RESULT}, checked_at timestamp").parquet(path)
