"""One row per player, for support, marketing and analysts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlake.functions import utc_date
from playlake.operators.sessions import SESSION_KEY

MICROS_PER_SECOND = 1_000_000


def player_profiles(sessions: DataFrame) -> DataFrame:
    """Activity, play time, longest daily streak and home country of every player.

    Rows of the same player and session are one session with its earliest start, latest end, highest
    status and greatest country, so repeats change nothing; rows without a player are left out.
    ``play_seconds`` counts sessions that end after their start, ``longest_streak`` is the most dates in
    a row with a start, and ``home_country`` the country of most sessions (of equal ones the first).
    Sessions, countries and dates are combined before each shuffle, and the one window holds a
    player's dates, not their sessions.
    """
    folded = sessions.where("player_id is not null").groupBy(*SESSION_KEY).agg(
        F.min("start_ts").alias("start_ts"),
        F.max("end_ts").alias("end_ts"),
        F.max("session_status").alias("session_status"),
        F.max("country").alias("country"),
    )
    played = F.when(F.col("end_ts") > F.col("start_ts"), F.unix_micros("end_ts") - F.unix_micros("start_ts"))
    totals = folded.groupBy("player_id").agg(
        F.count("*").alias("sessions"),
        F.count_if(F.col("session_status") == 1).alias("completed"),
        F.min(F.least("start_ts", "end_ts")).alias("first_seen"),
        F.max(F.greatest("start_ts", "end_ts")).alias("last_seen"),
        (F.coalesce(F.sum(played), F.lit(0)) / F.lit(MICROS_PER_SECOND)).cast("double").alias("play_seconds"),
    )
    homes = (
        folded.where("country is not null")
        .groupBy("player_id", "country")
        .agg((-F.count("*")).alias("fewer"))
        .groupBy("player_id")
        .agg(F.min(F.struct("fewer", "country"))["country"].alias("home_country"))
    )
    dates = folded.where("start_ts is not null").select("player_id", utc_date("start_ts").alias("date")).distinct()
    # Dates that follow one another are equally far from their places in the player's list.
    place = F.row_number().over(Window.partitionBy("player_id").orderBy("date"))
    streaks = (
        dates.withColumn("streak", F.unix_date("date") - place)
        .groupBy("player_id", "streak")
        .agg(F.count("*").alias("days"))
        .groupBy("player_id")
        .agg(F.sum("days").alias("active_days"), F.max("days").alias("longest_streak"))
    )
    none = F.lit(0).cast("long")
    return totals.join(streaks, "player_id", "left").join(homes, "player_id", "left").select(
        *totals.columns,
        F.coalesce("active_days", none).alias("active_days"),
        F.coalesce("longest_streak", none).alias("longest_streak"),
        "home_country",
    )
