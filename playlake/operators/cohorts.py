"""How long players keep coming back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlake.functions import utc_date
from playlake.operators.events import START


def monday(ts: str) -> Column:
    """The Monday of a timestamp's UTC week."""
    day = utc_date(ts)
    return F.date_sub(day, F.weekday(day))


def all_starts(sessions: DataFrame, landed: DataFrame) -> DataFrame:
    """``player_id, ts`` of every start, in the sessions table or landed since."""
    known = sessions.select("player_id", F.col("start_ts").alias("ts"))
    return known.union(landed.where(F.col("event") == START).select("player_id", "ts"))


def weekly_retention(starts: DataFrame) -> DataFrame:
    """``cohort_week, weeks_later, players, cohort_players`` from ``player_id, ts`` of all starts.

    A player's cohort is the week of their first start; rows without a player or a time are left
    out.  Starts are first reduced to one row for each player and week, before the shuffle too, so
    neither repeated events nor a busy player weigh more.
    """
    weeks = starts.dropna().select("player_id", monday("ts").alias("week")).distinct()
    first = F.min("week").over(Window.partitionBy("player_id"))
    later = (F.datediff("week", "cohort_week") / 7).cast("int")
    counts = (
        weeks.withColumn("cohort_week", first)
        .groupBy("cohort_week", later.alias("weeks_later"))
        .agg(F.count("*").alias("players"))
    )
    # Every player of a cohort is there in its first week.
    of_cohort = Window.partitionBy("cohort_week").orderBy("weeks_later")
    return counts.withColumn("cohort_players", F.first("players").over(of_cohort))
