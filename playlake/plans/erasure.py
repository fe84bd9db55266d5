"""Erasing players from the lake's tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.sources.tables import Layout, finish_publishing, publish, read_table


@dataclass
class ErasureReport:
    """Rows of one table before and after, rows erased, and listed players who had any."""

    rows_before: int
    rows_erased: int
    players_erased: int
    rows_after: int


def erase_players(spark: SparkSession, path: str, players: DataFrame, layout: Layout) -> ErasureReport:
    """Erase all rows of the players in ``players`` (``player_id``) from the table at ``path``.

    Ids must be equal to the letter; rows without a player stay.  Only partitions that hold
    such rows are written anew, so files of other dates stay untouched.  After a stop, run it again:
    a replacement that had begun is completed first.

    A running stream keeps players in its own state.  Stop the streams before, and start
    them with new checkpoints and tables after.
    """
    finish_publishing(spark, path, layout)
    table = read_table(spark, path, layout.schema)
    listed = players.select("player_id").dropna().distinct()
    before = table.count()
    found = (
        table.join(listed, "player_id", "left_semi")
        .groupBy("player_id", layout.partition)
        .count()
        .persist()
    )
    try:
        dates = {row[0]: row[1] for row in found.groupBy(layout.partition).agg(F.sum("count")).collect()}
        erased = found.select("player_id").distinct().count()
    finally:
        found.unpersist()
    if dates:
        date = F.col(layout.partition)
        concerned = date.isin([value for value in dates if value])
        if None in dates:
            concerned = concerned | date.isNull()
        kept = table.where(concerned).join(listed, "player_id", "left_anti").select(*layout.columns)
        publish(spark, path, kept, layout, set(dates))
    after = read_table(spark, path, layout.schema).count()
    return ErasureReport(before, sum(dates.values()), erased, after)
