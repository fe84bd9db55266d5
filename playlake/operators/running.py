"""Running sums over groups of any size, and what is built on them.

A window over a whole group puts all of its rows in one task.  Here a group is cut into slices of its
order.  Each slice's total is worked out first, then the sum of all slices before it, and this
enters the slice as its first row.  So a window holds either one slice, or one row for each slice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlake.functions import utc_date

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_DAY = 86_400_000_000
PAGE_SIZE = 100


def with_running_sum(rows: DataFrame, group: list, part: str, order: list, value: str) -> DataFrame:
    """``rows`` with ``running``: the sum of ``value`` over the group up to and with each row.

    ``part`` numbers the slices of a group, and ``order`` gives the order within a slice.  NULLs in
    ``group`` are a group of their own.
    """
    earlier = Window.partitionBy(*group).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    carried = rows.groupBy(*group, part).agg(F.sum(value).alias(value)).select(
        *group, part, F.coalesce(F.sum(value).over(earlier), F.lit(0)).alias(value), F.lit(0).alias("own")
    )
    together = rows.withColumn("own", F.lit(1)).unionByName(carried, allowMissingColumns=True)
    upto = Window.partitionBy(*group, part).orderBy("own", *order).rowsBetween(Window.unboundedPreceding, 0)
    return together.withColumn("running", F.sum(value).over(upto)).where("own = 1").drop("own")


def minute(micros: Column) -> Column:
    return F.floor(micros / F.lit(MICROS_PER_MINUTE))


def peak_concurrent(sessions: DataFrame) -> DataFrame:
    """``country, day, peak_sessions, peak_at``: the most sessions in progress at once.

    A session is in progress from ``start_ts`` until just before ``end_ts``; rows without both, or
    with an end that is not later, are left out.  Each day is taken by itself: a session that
    was running at midnight counts as starting there.  Changes at the same instant are summed before
    the shuffle, and a busy country is cut by day and minute.
    """
    begins, ends = F.unix_micros("start_ts"), F.unix_micros("end_ts")
    last_day = utc_date(F.timestamp_micros(ends - 1))
    daily = sessions.where("end_ts > start_ts").select(
        "country",
        begins.alias("begins"),
        ends.alias("ends"),
        F.explode(F.sequence(utc_date("start_ts"), last_day)).alias("day"),
    )
    midnight = F.unix_date("day").cast("long") * F.lit(MICROS_PER_DAY)
    begin = F.struct(F.greatest("begins", midnight).alias("at"), F.lit(1).alias("change"))
    end = F.struct(F.col("ends").alias("at"), F.lit(-1).alias("change"))
    within = F.col("ends") < midnight + F.lit(MICROS_PER_DAY)
    points = daily.select(
        "country", "day", F.explode(F.when(within, F.array(begin, end)).otherwise(F.array(begin))).alias("point")
    )
    changes = (
        points.groupBy("country", "day", F.col("point.at").alias("at"))
        .agg(F.sum("point.change").alias("change"))
        .withColumn("minute", minute(F.col("at")))
    )
    levels = with_running_sum(changes, ["country", "day"], "minute", ["at"], "change")
    peak = F.max(F.struct(F.col("running"), (-F.col("at")).alias("early")))
    return levels.groupBy("country", "day").agg(peak.alias("peak")).select(
        "country",
        "day",
        F.col("peak.running").alias("peak_sessions"),
        F.timestamp_micros(-F.col("peak.early")).alias("peak_at"),
    )


def page_index(started: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """``country, page, row_count`` and the first and last row of each page of a country's starts.

    Pages have ``page_size`` rows, newest first, then by ``session_id``; only the last may be
    shorter.  With a page's bounds a lookup reads that page alone, by its range of ``ts``.
    """
    rows = started.select(
        "country", "ts", "session_id", F.lit(1).alias("one"), (-minute(F.unix_micros("ts"))).alias("slice")
    )
    numbered = with_running_sum(rows, ["country"], "slice", [F.desc("ts"), "session_id"], "one")
    page = F.floor((F.col("running") - 1) / F.lit(page_size)).cast("long") + 1
    row = F.struct("running", "ts", "session_id")
    pages = numbered.groupBy("country", page.alias("page")).agg(
        F.count("*").alias("row_count"), F.min(row).alias("first"), F.max(row).alias("last")
    )
    return pages.select(
        "country",
        "page",
        "row_count",
        F.col("first.ts").alias("first_ts"),
        F.col("first.session_id").alias("first_session_id"),
        F.col("last.ts").alias("last_ts"),
        F.col("last.session_id").alias("last_session_id"),
    )
