"""Signs of shared accounts, and the quality check with its history; all rows are made up."""

import datetime as dt
import random

from playlake import schemas
from playlake.operators.sharing import shared_accounts
from playlake.plans.quality import check_tables, read_checks, record_checks

DAY = dt.datetime(2016, 9, 1, tzinfo=dt.timezone.utc)


def at(minutes):
    return None if minutes is None else DAY + dt.timedelta(minutes=minutes)


def session(country, player, name, start, end, status=1):
    return (country, player, name, at(start), at(end), status, None, None, DAY.date())


def test_sessions_in_two_countries_at_once(spark):
    rows = [
        session("it", "p", "a", 0, 60), session("I T\u200b", "p", "b", 30, 90), session("FI", "p", "c", 60, 70),
        session("FI", "p", "d", 90, 95), session("SE", "p", None, 90, 99), session("DE", "p", "x", 91, 91),
        session(" ", "p", "e", 40, 50), session("NO", None, "f", 40, 50), session("NO", "q", "g", 40, 50),
    ]
    found = shared_accounts(spark.createDataFrame(rows * 2, schemas.SESSIONS)).collect()
    assert sorted((r.session_id or "", r.country, r.other_countries) for r in found) == [
        ("", "SE", 1), ("c", "FI", 1), ("d", "FI", 1),
    ]


def test_sharing_equals_comparing_all_pairs(spark):
    draw = random.Random(4)
    rows = []
    for k in range(300):
        start = draw.randrange(600)
        rows.append(session(draw.choice(["IT", "FI", "SE", "NO"]), f"p{k % 4 // 2}", f"s{k}", start, start + draw.randrange(12)))
    want = set()
    for country, player, name, start, end, *_ in rows:
        others = {r[0] for r in rows if r[1] == player and r[0] != country and r[3] <= start < r[4]}
        if others and end > start:
            want.add((player, name, country, len(others)))
    found = shared_accounts(spark.createDataFrame(rows, schemas.SESSIONS)).collect()
    assert {(r.player_id, r.session_id, r.country, r.other_countries) for r in found} == want
    assert len(found) == len(want) > 20


def test_quality_history_keeps_earlier_runs_and_empty_tables(spark, tmp_path):
    empty = {
        "raw_session_events": spark.createDataFrame([], schemas.RAW_EVENTS),
        "player_sessions": spark.createDataFrame([], schemas.SESSIONS),
        "started_sessions": spark.createDataFrame([], schemas.SERVING),
        "completed_sessions": spark.createDataFrame([], schemas.SERVING),
    }
    history = str(tmp_path / "history")
    first = record_checks(check_tables(empty), history, at(0)).collect()
    assert len(first) == 14 and all((r.rows_checked, r.rows_failed) == (0, 0) for r in first)
    rows = [session("IT\n", "p", "a", 5, 1), session("IT", "p", "a", None, None), session(None, "p", None, 1, None, None)]
    tables = empty | {"player_sessions": spark.createDataFrame(rows, schemas.SESSIONS)}
    second = record_checks(check_tables(tables), history, at(1)).where("table_name = 'player_sessions'").collect()
    assert {r.rule: (r.rows_checked, r.rows_failed) for r in second} == {
        "unique_session": (3, 3), "time_order": (3, 1), "status": (3, 2), "country_code": (3, 1),
    }
    assert {r.checked_at.timestamp() for r in read_checks(spark, history).collect()} == {at(0).timestamp(), at(1).timestamp()}
    assert read_checks(spark, history).count() == 28
