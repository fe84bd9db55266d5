"""Session lengths: exact counts and means, quantiles within the sketch's error."""

import os

import pytest

from playlake.plans import expected_sql as sql
from playlake.plans import queries as jobs
from tests.compare import duck, rows_of_sql
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_session_lengths_per_country(spark, folder):
    path = os.path.join(data_dir(), folder)
    got = {r["country"]: r for r in jobs.session_length_by_country(spark, path).collect()}
    _, want = rows_of_sql(path, sql.SESSION_LENGTH_COUNTS_SQL)
    assert set(got) == {w[0] for w in want}
    lengths = {}
    rows = duck(path).execute(
        "SELECT country, (epoch_us(end_ts) - epoch_us(start_ts)) / 1e6 FROM player_sessions "
        "WHERE session_status = 1 AND start_ts IS NOT NULL AND end_ts IS NOT NULL AND end_ts >= start_ts"
    ).fetchall()
    for country, seconds in rows:
        lengths.setdefault(country, []).append(seconds)
    for country, sessions, skewed, mean in want:
        row = got[country]
        assert (row["sessions"], row["skewed"]) == (sessions, skewed)
        if not sessions:
            assert row["p50_seconds"] is None
            continue
        assert row["mean_seconds"] == pytest.approx(mean)
        values = sorted(lengths[country])
        for q, column in ((0.5, "p50_seconds"), (0.9, "p90_seconds")):
            value = row[column]
            assert value in values
            # No more than q of the values lie strictly below the answer.
            below = sum(v < value for v in values) / len(values)
            at_or_below = sum(v <= value for v in values) / len(values)
            assert below <= q + 1e-9 <= at_or_below + 1e-9
