"""The analytical questions asked of the sessions table.

Totals are plain aggregations (combined map-side); top-k answers use
``orderBy(...).limit(k)``, which Spark runs as a per-task top-k followed by
one small merge, and only the k surviving rows are then numbered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlake.functions import year_bounds
from playlake.sources.workspace import shared_root

TOP_N = 10


def session_count(sessions: DataFrame) -> DataFrame:
    """All sessions, open or completed, repeats and NULL ids counted."""
    return sessions.agg(F.count(F.lit(1)).cast("long").alias("sessions"))


def completed_by(sessions: DataFrame, column: str) -> DataFrame:
    """Completed sessions per value of ``column``: the sum of the status.

    Values compare exactly; NULL is its own group and zero totals stay.
    """
    suffix = "country" if column == "country" else "player"
    return sessions.groupBy(column).agg(
        F.sum("session_status").cast("long").alias(f"completed_sessions_per_{suffix}")
    )


def started_in_year(sessions: DataFrame, year: int) -> DataFrame:
    """Sessions whose start lies in ``year`` (UTC), as a pushable range."""
    lo, hi = year_bounds(year)
    return sessions.where((F.col("start_ts") >= lo) & (F.col("start_ts") < hi))


def started_by_country(sessions: DataFrame, year: int) -> DataFrame:
    """Sessions started in ``year`` per country; NULL starts do not count."""
    return (
        started_in_year(sessions, year)
        .groupBy("country")
        .agg(F.count(F.lit(1)).cast("long").alias("started_sessions_per_country"))
    )


def _ranked(totals: DataFrame, value: str, label: str, n: int) -> DataFrame:
    order = [F.col(value).desc(), F.col(label).asc_nulls_first()]
    top = totals.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), label, value)


def top_completed(sessions: DataFrame, column: str, n: int = TOP_N) -> DataFrame:
    """The ``n`` values of ``column`` with most completed sessions, ranked.

    Ordered by total descending, then the value ascending with NULL first.
    """
    totals = completed_by(sessions, column)
    return _ranked(totals, totals.columns[1], column, n)


def top_started_country(sessions: DataFrame, year: int) -> DataFrame:
    """The country that started most sessions in ``year``; ties to the lower.

    No row when nothing started in the year.
    """
    return (
        started_by_country(sessions, year)
        .orderBy(F.col("started_sessions_per_country").desc(), F.col("country").asc_nulls_first())
        .limit(1)
        .select("country")
    )


def insights_report(sessions: DataFrame, year: int = 2016, n: int = TOP_N) -> DataFrame:
    """The five analytical answers as ``(question, rank, label, value)`` rows.

    One scan of the table feeds a single grouping-sets aggregation: per
    country (completed and started-in-year totals) and per player (completed
    totals).  That aggregate is checkpointed to the session's checkpoint
    folder (shared storage), so the answers read the small checkpoint rather
    than re-scanning the table once per answer, and its lineage is cut.
    """
    shared_root(sessions.sparkSession)
    lo, hi = year_bounds(year)
    in_year = (F.col("start_ts") >= lo) & (F.col("start_ts") < hi)
    rows = sessions.select(
        "country",
        "player_id",
        F.col("session_status").cast("long").alias("status"),
        F.when(in_year, F.lit(1)).otherwise(F.lit(0)).alias("started"),
    )
    sets = (
        rows.groupingSets([["country"], ["player_id"]], "country", "player_id")
        .agg(
            F.grouping_id().alias("gid"),
            F.sum("status").cast("long").alias("completed"),
            F.sum("started").cast("long").alias("started"),
        )
        .checkpoint(eager=True)
    )
    # grouping_id bits: country is the high bit, player_id the low bit.
    per_country = sets.where(F.col("gid") == 1)
    per_player = sets.where(F.col("gid") == 2)

    def question(name: str, df: DataFrame, label: Column, value: str) -> DataFrame:
        return df.select(
            F.lit(name).alias("question"),
            F.col("rank").cast("int").alias("rank"),
            label.cast("string").alias("label"),
            F.col(value).cast("long").alias("value"),
        )

    count_row = session_count(sessions).select(F.lit(1).alias("rank"), F.col("sessions"))
    countries = _ranked(per_country.select("country", "completed"), "completed", "country", n)
    players = _ranked(per_player.select("player_id", "completed"), "completed", "player_id", n)
    leader = _ranked(
        per_country.where(F.col("started") > 0).select("country", "started"), "started", "country", 1
    )
    return (
        question("sessions", count_row, F.lit(None), "sessions")
        .unionByName(question("completed_per_country", countries, F.col("country"), "completed"))
        .unionByName(question("completed_per_player", players, F.col("player_id"), "completed"))
        .unionByName(question("top_started_country", leader, F.col("country"), "started"))
    )
