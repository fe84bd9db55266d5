"""The forecast of returning players, against what happened and on made-up rows."""

import datetime as dt
import os

from pyspark.sql import functions as F

from playlake.operators.returning import forecast_returns
from playlake.plans import queries as jobs
from tests.conftest import data_dir

CUTOFF = dt.datetime(2016, 12, 15, tzinfo=dt.timezone.utc)


def test_forecast_ranks_returning_players_higher(spark):
    rows = jobs.predict_returning_players(spark, os.path.join(data_dir(), "sf0.01")).collect()
    assert len({row.player_id for row in rows}) == len(rows)
    back = [row.return_probability for row in rows if row.returned]
    gone = [row.return_probability for row in rows if not row.returned]
    assert min(len(back), len(gone)) >= 300
    higher = sum((a > b) + (a == b) / 2 for a in back for b in gone)
    assert higher >= 0.65 * len(back) * len(gone)
    assert abs(sum(back + gone) / len(rows) - len(back) / len(rows)) < 0.1


def test_later_starts_change_no_forecast_and_bounds_are_exact(spark):
    micro, day = dt.timedelta(microseconds=1), dt.timedelta(days=1)
    rows = [(f"p{k}", CUTOFF - (1 + k * n % 70) * day) for k in range(40) for n in range(1 + k % 6)]
    rows += [("last", CUTOFF - micro), (None, CUTOFF - day), ("p1", None)]
    later = [("p1", CUTOFF), ("p2", CUTOFF + 14 * day - micro), ("p3", CUTOFF + 14 * day), ("new", CUTOFF)]
    first, second = (
        {row.player_id: row for row in forecast_returns(
            spark.createDataFrame(table, "player_id string, ts timestamp"), CUTOFF).collect()}
        for table in (rows, rows * 2 + later)
    )
    assert first.keys() == second.keys() == {f"p{k}" for k in range(40)} | {"last"}
    assert all(abs(first[p].return_probability - second[p].return_probability) < 1e-9 for p in first)
    assert not any(row.returned for row in first.values())
    assert {p for p, row in second.items() if row.returned} == {"p1", "p2"}


def test_without_lessons_the_forecast_is_even(spark):
    starts = spark.createDataFrame([("p", CUTOFF - dt.timedelta(hours=1))], "player_id string, ts timestamp")
    [row] = forecast_returns(starts, CUTOFF).collect()
    assert abs(row.return_probability - 0.5) < 1e-6 and row.returned is False
    assert forecast_returns(starts.where(F.lit(False)), CUTOFF).isEmpty()
