"""Health of the lake's inputs and of play itself."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# An event landing more than this long after it happened counts as late.
LATE_AFTER_SECONDS = 24 * 3600


def landing_lag(landed: DataFrame, late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Per landing file: rows, rows without a time, late rows and the largest lag.

    Lag is ``landed_at - ts``, reported in whole seconds (rounded down);
    events stamped after their file landed (clock skew) have a negative lag
    and are not late.
    """
    lag_micros = F.unix_micros("landed_at") - F.unix_micros("ts")
    return landed.groupBy("landing_file").agg(
        F.min("landed_at").alias("landed_at"),
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.count_if(F.col("ts").isNull()).cast("long").alias("null_ts"),
        F.count_if(lag_micros > F.lit(late_after_seconds * 1_000_000)).cast("long").alias("late_rows"),
        F.floor(F.max(lag_micros) / F.lit(1_000_000)).cast("long").alias("max_lag_seconds"),
    )


def daily_active_players(raw: DataFrame) -> DataFrame:
    """Per event date: events, distinct players, and distinct players with an end.

    Distinct counts are exact: rows are first reduced to one per (date,
    player), so a player with millions of events is one row per date before
    the second aggregation.
    """
    per_player = (
        raw.where(F.col("EVENT_DATE").isNotNull())
        .groupBy("EVENT_DATE", "player_id")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.max(F.when(F.col("event") == F.lit("end"), F.lit(1)).otherwise(F.lit(0))).alias("ended"),
        )
    )
    return per_player.groupBy("EVENT_DATE").agg(
        F.sum("events").cast("long").alias("events"),
        F.count("player_id").cast("long").alias("players"),
        F.count(F.when(F.col("ended") == 1, F.col("player_id"))).cast("long").alias("completing_players"),
    )


def session_length_by_country(sessions: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per country: completed sessions with both times, their mean and quantile lengths.

    Sessions whose end precedes their start (clock skew) are counted apart
    and left out of the lengths.  Quantiles use Spark's mergeable
    approximate-percentile sketch (relative rank error about 1/accuracy), so
    a busy country is summarised map-side instead of being sorted in one task.
    """
    timed = sessions.where(
        (F.col("session_status") == 1) & F.col("start_ts").isNotNull() & F.col("end_ts").isNotNull()
    ).select("country", (F.unix_micros("end_ts") - F.unix_micros("start_ts")).alias("micros"))
    seconds = F.col("micros") / F.lit(1_000_000.0)
    ok = F.col("micros") >= 0
    quantiles = F.percentile_approx(F.when(ok, seconds), [0.5, 0.9], accuracy)
    return (
        timed.groupBy("country")
        .agg(
            F.count_if(ok).cast("long").alias("sessions"),
            F.count_if(~ok).cast("long").alias("skewed"),
            F.avg(F.when(ok, seconds)).alias("mean_seconds"),
            quantiles.alias("_q"),
        )
        .select(
            "country",
            "sessions",
            "skewed",
            "mean_seconds",
            F.col("_q")[0].alias("p50_seconds"),
            F.col("_q")[1].alias("p90_seconds"),
        )
    )


def stale_open_sessions(sessions: DataFrame, stale_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Per country: open sessions, and those started long before the latest event.

    An open session whose start is more than ``stale_after_seconds`` before
    the newest start or end in the table has most likely lost its end event.
    The newest time is one scalar, read once; counting is one aggregation.
    """
    newest = sessions.agg(F.max(F.greatest("start_ts", "end_ts"))).first()[0]
    open_rows = sessions.where(F.col("session_status") == 0)
    if newest is None:
        cutoff = F.lit(None).cast("timestamp")
    else:
        cutoff = F.lit(newest) - F.make_dt_interval(secs=F.lit(stale_after_seconds))
    return open_rows.groupBy("country").agg(
        F.count(F.lit(1)).cast("long").alias("open_sessions"),
        F.count_if(F.col("start_ts") < cutoff).cast("long").alias("stale_sessions"),
    )
