"""Quarantine, erasure, live counts and running sums beyond what the reference SQL covers."""

import datetime as dt
import json
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from playlake import schemas
from playlake.operators.running import peak_concurrent, with_running_sum
from playlake.plans.erasure import erase_players
from playlake.plans.ingest import quarantine_lines
from playlake.plans.maintain import fill_completed_countries
from playlake.sources.tables import COMPLETED_LAYOUT, SESSIONS_LAYOUT, read_table, write_table
from playlake.sources.workspace import folder_table
from playlake.streaming import jobs as streams
from tests.conftest import data_dir
from tests.fixtures import ts
from tests.test_landing_parser import _expected


def is_object(line):
    try:
        return isinstance(json.loads(line), dict)
    except ValueError:
        return False


def reason(line):
    country, event, player, session, time = _expected(line)
    checks = [
        ("empty", line == ""),
        ("not_json", not is_object(line)),
        ("no_time", time is None),
        ("unknown_event", event not in ("start", "end")),
        ("no_session", session is None),
        ("no_player", player is None),
    ]
    return next((name for name, bad in checks if bad), None)


def test_every_line_is_accepted_or_set_aside(spark, tmp_path):
    # Lines made up for the test, beside those of the tables.
    good = '{"event": "start", "player_id": "p", "session_id": "s", "ts": "2016-09-05T10:00:00Z"}'
    made = ["", "[]", good, good[:-1], good + good, good.replace('"p"', "null"), good.replace("start", "START"),
            good.replace('"s"', "null"), "{}"]
    rows = [(-k, "made", line) for k, line in enumerate(made, 1)]
    lines = folder_table(spark, os.path.join(data_dir(), "odd"), "landing_lines")
    lines = lines.unionByName(spark.createDataFrame(rows, schemas.LANDING_LINES))
    accepted, aside = str(tmp_path / "accepted"), str(tmp_path / "aside")
    counts = quarantine_lines(lines, accepted, aside)
    want = {row.line_id: (row.landing_file, row.line, reason(row.line)) for row in lines.collect()}
    assert counts == Counter(why for _, _, why in want.values() if why)
    bad = {row.line_id: (row.landing_file, row.line, row.reason) for row in spark.read.parquet(aside).collect()}
    assert bad == {line_id: row for line_id, row in want.items() if row[2]}
    taken = spark.read.parquet(accepted)
    assert taken.columns == ["line_id", "landing_file", "country", "event", "player_id", "session_id", "ts"]
    assert sorted(row.line_id for row in taken.collect()) == sorted(want.keys() - bad.keys())


def test_erasure_leaves_other_files_and_finds_nothing_twice(spark, tmp_path):
    path = str(tmp_path / "sessions")
    rows = [(None, player, f"s{k}", None, None, 0, None, None, dt.date(2016, 9, 1 + k % 3))
            for k, player in enumerate(["a", "b", None, "a", "A", " a", "a", "b", "c"])]
    write_table(spark.createDataFrame(rows + rows[4:5], schemas.SESSIONS), path, SESSIONS_LAYOUT)
    before = set(read_table(spark, path, schemas.SESSIONS).inputFiles())
    listed = spark.createDataFrame([("a",), ("a",), ("x",), (None,)], "player_id string")
    report = erase_players(spark, path, listed, SESSIONS_LAYOUT)
    assert (report.rows_before, report.rows_erased, report.players_erased, report.rows_after) == (10, 3, 1, 7)
    after = read_table(spark, path, schemas.SESSIONS)
    untouched = {file for file in before if "2016-09-01" not in file}
    assert untouched and untouched <= set(after.inputFiles())
    assert Counter(row.player_id for row in after.collect()) == {"b": 2, None: 1, "A": 2, " a": 1, "c": 1}
    assert erase_players(spark, path, listed, SESSIONS_LAYOUT).rows_erased == 0


def test_countries_are_filled_once(spark, tmp_path):
    path, day = str(tmp_path / "completed"), dt.date(2016, 9, 1)
    ends = [(None, "p", "s", 1), (None, "p", None, 2), ("FI", "p", "s", 3), (None, "q", "s", 4), (None, None, "s", 5)]
    rows = [(country, player, session, ts(f"2016-09-01 10:00:0{k}"), day, None) for country, player, session, k in ends]
    write_table(spark.createDataFrame(rows, schemas.SERVING), path, COMPLETED_LAYOUT)
    starts = [("IT", "p", "s", 1), ("AT", "p", "s", 2), ("DE", "p", "s", 2), ("SE", "p", None, 3), ("NO", None, "s", 3)]
    rows = [(country, player, session, ts(f"2016-09-01 09:00:0{k}"), day, None) for country, player, session, k in starts]
    started = spark.createDataFrame(rows, schemas.SERVING)
    assert fill_completed_countries(spark, path, started) == 1
    found = read_table(spark, path, schemas.SERVING).orderBy("ts").collect()
    assert [row.country for row in found] == ["DE", None, "FI", None, None]
    assert fill_completed_countries(spark, path, started) == 0


def test_starts_are_counted_once_over_restarts_and_any_split(spark, tmp_path):
    in_heap = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", in_heap)
    landed, counts = str(tmp_path / "landed"), str(tmp_path / "counts")
    rows = [("IT", "start", "p", f"s{k % 9}", ts(f"2016-10-0{k % 3 + 1} 1{k % 2}:30:00"), "f", ts("2016-10-05 00:00:00"))
            for k in range(40)]
    rows += [("IT", kind, "p", session, at, "f", None) for kind, session, at in
             [("end", "e", rows[0][4]), ("start", None, rows[0][4]), ("start", "e", None)]]
    events = spark.createDataFrame(rows, schemas.LANDED_EVENTS)
    for part in range(3):  # a stop and a restart after each arrival
        events.where(F.pmod(F.hash("session_id", "ts"), F.lit(3)) <= part).repartition(2).write.mode("append").parquet(landed)
        query = streams.count_starts(spark, landed, counts, trigger="availableNow", files_per_batch=1)
        query.awaitTermination()
    want = Counter(at.replace(minute=0) for at in {(row[3], row[4]): row[4] for row in rows[:40]}.values())
    found = streams.starts_per_hour(spark, counts).select("country", F.unix_seconds("hour"), "starts").collect()
    assert sorted(map(tuple, found)) == sorted(("IT", int(hour.timestamp()), n) for hour, n in want.items())
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass").endswith("HDFSBackedStateStoreProvider")


def test_running_sums_go_on_from_slice_to_slice(spark):
    rows = [(group, k // 7, k, k % 5 - 1) for group in ("a", None, "b") for k in range(50)]
    table = spark.createDataFrame(rows, "name string, slice int, place int, value int")
    found = with_running_sum(table, ["name"], "slice", ["place"], "value").collect()
    assert len(found) == len(rows)
    assert all(row.running == sum(k % 5 - 1 for k in range(row.place + 1)) for row in found)


def test_no_window_holds_a_whole_country(spark):
    """Each window is over the slices of a group, or over the rows of one slice."""
    sessions = spark.createDataFrame([], schemas.SESSIONS)
    plan = peak_concurrent(sessions)._jdf.queryExecution().optimizedPlan().toString()
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert len(windows) == 2
    over_rows = [line for line in windows if "at#" in line]
    assert over_rows and all("minute#" in line.split("], [")[1] for line in over_rows)


@pytest.mark.parametrize("kind", ["missing", "given"])
def test_empty_tables_give_empty_reports(spark, kind):
    rows = [] if kind == "missing" else [("IT", "p", "s", ts("2016-10-01 10:00:00"), None, 0, None, None, None)]
    assert peak_concurrent(spark.createDataFrame(rows, schemas.SESSIONS)).isEmpty()
