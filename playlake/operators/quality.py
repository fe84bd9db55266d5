"""Rules that readers of the lake's tables rely on, and how many rows break them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.functions import row_key, utc_date
from playlake.operators.events import END, START


def country_code() -> Column:
    return F.col("country").isNull() | F.col("country").rlike(r"\A[A-Z]{2}\z")


def date_of_time() -> Column:
    return F.col("event_date").eqNullSafe(utc_date("ts"))


def count_failures(table: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """``rule, rows_checked, rows_failed`` from one pass; a rule that gives NULL fails.

    An empty table has a row for each rule too.
    """
    failed = [F.count_if(~F.coalesce(holds, F.lit(False))).alias(rule) for rule, holds in rules.items()]
    counts = table.agg(F.count("*").alias("rows_checked"), *failed)
    each = F.array(*(F.struct(F.lit(rule).alias("rule"), F.col(rule).alias("rows_failed")) for rule in rules))
    return counts.select("rows_checked", F.inline(each)).select("rule", "rows_checked", "rows_failed")


def count_keys(rule: str, keys: DataFrame, holds: Column) -> DataFrame:
    """The same for a rule on keys, each with the number of its ``rows``."""
    failed = F.when(~holds, F.col("rows")).otherwise(0)
    total = [F.coalesce(F.sum(n), F.lit(0)).alias(name) for name, n in
             (("rows_checked", F.col("rows")), ("rows_failed", failed))]
    return keys.agg(*total).select(F.lit(rule).alias("rule"), "rows_checked", "rows_failed")


def raw_rules(raw: DataFrame) -> DataFrame:
    """Events are starts or ends, and key, date and country have the form that loads give them."""
    return count_failures(raw, {
        "known_event": F.col("event").isin(START, END),
        "row_key": F.col("UNIQUE_ID_ROW").eqNullSafe(row_key()),
        "event_date": date_of_time(),
        "country_code": country_code(),
    })


def session_rules(sessions: DataFrame) -> DataFrame:
    """One row for each session, which ends after its start and is completed if it has an end.

    All rows that share a session id fail, and so do those without one.
    """
    rows = count_failures(sessions, {
        "time_order": F.coalesce(F.col("end_ts") >= F.col("start_ts"), F.lit(True)),
        "status": F.col("session_status") == F.col("end_ts").isNotNull().cast("int"),
        "country_code": country_code(),
    })
    keys = sessions.groupBy("session_id").agg(F.count("*").alias("rows"))
    return rows.union(count_keys("unique_session", keys, F.col("session_id").isNotNull() & (F.col("rows") == 1)))


def serving_rules(serving: DataFrame, sessions: DataFrame) -> DataFrame:
    """Rows belong to a session of the sessions table; date and country have their form.

    Rows are counted by session before the two tables meet, so a session with very many rows is one.
    """
    rows = count_failures(serving, {"event_date": date_of_time(), "country_code": country_code()})
    known = sessions.select("session_id").distinct().withColumn("known", F.lit(True))
    keys = serving.groupBy("session_id").agg(F.count("*").alias("rows")).join(known, "session_id", "left")
    return rows.union(count_keys("known_session", keys, F.col("known").isNotNull()))
