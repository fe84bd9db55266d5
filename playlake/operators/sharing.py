"""Signs of shared accounts: one player in several countries at once."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.operators.running import with_running_sum

MICROS_PER_HOUR = 3_600_000_000


def clean_country(country: Column) -> Column:
    """In capitals, without spaces and zero-width spaces."""
    return F.translate(country, string.ascii_lowercase + " \u200b", string.ascii_uppercase)


def shared_accounts(sessions: DataFrame) -> DataFrame:
    """``player_id, session_id, country, start_ts, other_countries``: sessions that began in one
    country while the same player was playing in others.

    A session runs from ``start_ts`` until just before ``end_ts``; rows without a player, a country or
    a later end are left out.  Sessions are not compared in pairs.  Along each player's time, a country is
    on while any session there runs, and the number of countries that are on is read at each start.
    Both counts are running sums over slices of an hour.  Rows are dealt by player, country and hour
    before they are counted, so a player of any number of sessions is spread over many tasks.
    """
    usable = sessions.select(
        "player_id", "session_id", clean_country(F.col("country")).alias("country"), "start_ts", "end_ts"
    ).where("player_id IS NOT NULL AND country <> '' AND end_ts > start_ts")
    abroad = usable.groupBy("player_id").agg(F.min("country").alias("a"), F.max("country").alias("z"))
    usable = usable.join(abroad.where("a <> z"), "player_id", "left_semi")

    begin = F.struct(F.unix_micros("start_ts").alias("at"), F.lit(1).alias("change"))
    end = F.struct(F.unix_micros("end_ts").alias("at"), F.lit(-1).alias("change"))
    points = usable.select("player_id", "country", F.explode(F.array(begin, end)).alias("point")).select(
        "player_id", "country", F.floor(F.col("point.at") / F.lit(MICROS_PER_HOUR)).alias("hour"), "point.*"
    )
    # Without this, the rows stay dealt by player alone, as the join above left them.
    dealt = points.repartition("player_id", "country", "hour")
    changes = dealt.groupBy("player_id", "country", "hour", "at").agg(F.sum("change").alias("change"))
    running = with_running_sum(changes, ["player_id", "country"], "hour", ["at"], "change")
    turned = (F.col("running") > 0).cast("int") - (F.col("running") > F.col("change")).cast("int")
    countries = running.groupBy("player_id", "hour", "at").agg(F.sum(turned).alias("turned"))
    levels = with_running_sum(countries, ["player_id"], "hour", ["at"], "turned")
    several = levels.where("running > 1").select(
        "player_id", F.timestamp_micros("at").alias("start_ts"), (F.col("running") - 1).alias("other_countries")
    )
    starts = usable.select("player_id", "session_id", "country", "start_ts")
    return starts.join(several, ["player_id", "start_ts"]).select(
        "player_id", "session_id", "country", "start_ts", "other_countries"
    ).distinct()
