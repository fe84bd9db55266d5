"""Who will play again within two weeks, learned from how it went in the weeks before."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.functions import timestamp_literal

MICROS_PER_DAY = 86_400_000_000
HORIZON_DAYS = 14
#: Earlier moments, each a horizon before the next, from which the forecast learns.
LESSONS = 4
CASE = ["active_days", "known_days", "idle_days"]


def cases(starts: DataFrame, cutoff) -> DataFrame:
    """``player_id, lesson, returned`` and the numbers of ``CASE``: each player as known at the
    cutoff (lesson 0) and at earlier moments.

    Starts are first reduced to a player's days, so neither repeated events nor a busy player weigh
    more, and a group holds at most one row for each day and lesson.
    """
    before = F.unix_micros(timestamp_literal(cutoff)) - F.unix_micros("ts") - 1
    day = F.floor(before / F.lit(MICROS_PER_DAY)).cast("int")
    days = starts.dropna().select("player_id", day.alias("day")).distinct().where(F.col("day") >= -HORIZON_DAYS)
    latest = F.least(F.lit(LESSONS), F.floor(F.col("day") / F.lit(HORIZON_DAYS)).cast("int") + 1)
    told = days.withColumn("lesson", F.explode(F.sequence(F.lit(0), latest)))
    ago = F.col("day") - F.col("lesson") * HORIZON_DAYS
    return (
        told.groupBy("player_id", "lesson")
        .agg(
            F.count_if(ago >= 0).alias("active_days"),
            F.max(ago).alias("known_days"),
            F.min(F.when(ago >= 0, ago)).alias("idle_days"),
            F.max(ago < 0).alias("returned"),
        )
        .where("active_days > 0")
    )


def with_features(table: DataFrame) -> DataFrame:
    """How often a player came back since the first day, and how long they have been away."""
    rate = F.log((F.col("active_days") - 0.5) / (F.col("known_days") + HORIZON_DAYS))
    numbers = table.withColumn("rate", rate).withColumn("away", F.log1p("idle_days"))
    return VectorAssembler(inputCols=["rate", "away"], outputCol="features").transform(numbers)


def forecast_returns(starts: DataFrame, cutoff) -> DataFrame:
    """``player_id, return_probability, returned`` for players with a start before ``cutoff``.

    ``starts`` has ``player_id`` and ``ts``; rows without either are left out.  ``returned`` says
    whether the player has a start in the 14 days from the cutoff on.  The probability comes from a
    logistic model of earlier lessons, whose outcomes were known by the cutoff.  Equal cases
    are counted first, so the model learns from all players but reads few rows.  One made-up case of
    each outcome keeps it defined where there is nothing to learn from.
    """
    known = cases(starts, cutoff)
    lessons = known.where("lesson > 0").groupBy(*CASE, "returned").agg(F.count("*").alias("players"))
    neutral = starts.sparkSession.createDataFrame(
        [(1, 0, 0, True, 1), (1, 0, 0, False, 1)],
        "active_days long, known_days int, idle_days int, returned boolean, players long",
    )
    counted = lessons.union(neutral).withColumn("label", F.col("returned").cast("double"))
    model = LogisticRegression(weightCol="players").fit(with_features(counted))
    asked = model.transform(with_features(known.where("lesson = 0")))
    return asked.select(
        "player_id", vector_to_array("probability")[1].alias("return_probability"), "returned"
    )
