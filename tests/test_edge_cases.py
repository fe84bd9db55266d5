"""Edge cases of loading, folding, merging, serving and lookups."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from playlake import schemas
from playlake.functions import audit_time
from playlake.operators import insights, merge
from playlake.operators.merge import (
    MergeConflictError,
    merge_into_table,
    session_merge_spec,
    update_only_spec,
)
from playlake.operators.sessions import sessionize
from playlake.plans import ingest, maintain
from playlake.sources.tables import (
    COMPLETED_LAYOUT,
    RAW_LAYOUT,
    SESSIONS_LAYOUT,
    STARTED_LAYOUT,
    read_table,
    reset_table,
    write_table,
)
from playlake.streaming import jobs as streams
from tests.conftest import FIXED_NOW
from tests.fixtures import edge_batches, ts

ANCHOR = dt.datetime(2016, 11, 7, tzinfo=dt.timezone.utc)


def _lake(spark, root):
    paths = {n: os.path.join(root, n) for n in ("raw", "sessions", "started", "completed")}
    reset_table(spark, paths["raw"], RAW_LAYOUT)
    reset_table(spark, paths["sessions"], SESSIONS_LAYOUT)
    reset_table(spark, paths["started"], STARTED_LAYOUT)
    reset_table(spark, paths["completed"], COMPLETED_LAYOUT)
    return paths


def _run_batches(spark, paths):
    """Deliver the edge batches in order: load, then let each stream catch up."""
    for batch in edge_batches(spark):
        ingest.load_events(spark, paths["raw"], batch, now=FIXED_NOW)
        streams.maintain_sessions(
            spark, paths["raw"], paths["sessions"], now=FIXED_NOW, trigger="availableNow"
        ).awaitTermination()
        for start, name in ((streams.maintain_started, "started"), (streams.maintain_completed, "completed")):
            start(spark, paths["raw"], paths[name], now=FIXED_NOW, trigger="availableNow").awaitTermination()


@pytest.fixture(scope="module")
def delivered(spark, tmp_path_factory):
    paths = _lake(spark, str(tmp_path_factory.mktemp("edge")))
    _run_batches(spark, paths)
    return paths


def _by_session(df):
    return {r["session_id"]: r for r in df.collect()}


def test_raw_load_skips_known_keys_and_undated_rows(spark, delivered):
    raw = read_table(spark, delivered["raw"], schemas.RAW_EVENTS)
    assert raw.count() == 11
    assert raw.where(F.col("ts") == F.lit(ts("2016-11-07 11:00:00"))).count() == 0
    assert raw.where(F.col("session_id") == "s8").count() == 0
    assert raw.where(F.col("session_id") == "s3").count() == 2


def test_streamed_sessions_fill_late_starts(spark, delivered):
    sessions = _by_session(read_table(spark, delivered["sessions"], schemas.SESSIONS))
    assert sorted(sessions) == ["s1", "s2", "s3", "s4", "s5", "s6", "s7"]
    assert sorted(s for s, r in sessions.items() if r["session_status"] == 0) == ["s3", "s6"]
    assert sessions["s2"]["EVENT_DATE"] == dt.date(2016, 11, 6)
    assert sessions["s4"]["country"] == "IT"
    assert sessions["s4"]["start_ts"] == dt.datetime(2016, 11, 6, 8, 0)


def test_session_moving_date_leaves_old_partition(spark, delivered):
    files = read_table(spark, delivered["sessions"], schemas.SESSIONS).where(F.col("session_id") == "s2")
    assert files.count() == 1
    dates = [r[0] for r in read_table(spark, delivered["sessions"], schemas.SESSIONS)
             .select("EVENT_DATE").distinct().collect()]
    assert dt.date(2016, 11, 5) in dates  # s1 is still there


def test_reports_on_streamed_sessions(spark, delivered):
    sessions = read_table(spark, delivered["sessions"], schemas.SESSIONS)
    top = [(r["country"], r["completed_sessions_per_country"])
           for r in insights.top_completed(sessions, "country").orderBy("rank").collect()]
    assert top == [(None, 2), ("FI", 2), ("IT", 1)]
    players = [(r["player_id"], r["completed_sessions_per_player"])
               for r in insights.top_completed(sessions, "player_id").orderBy("rank").collect()]
    assert players == [("p1", 2), ("p2", 2), ("p3", 1)]
    started = {r["country"]: r["started_sessions_per_country"]
               for r in insights.started_by_country(sessions, 2016).collect()}
    assert started == {"FI": 2, "IT": 2}
    assert [r["country"] for r in insights.top_started_country(sessions, 2016).collect()] == ["FI"]


def test_plain_merge_of_cumulative_rows_loses_late_start(spark, tmp_path):
    """The plain session merge of cumulative rows keeps a late start out."""
    path = str(tmp_path / "sessions")
    reset_table(spark, path, SESSIONS_LAYOUT)
    seen = None
    for batch in edge_batches(spark):
        seen = batch if seen is None else seen.unionByName(batch)
        folded = sessionize(seen.where(F.col("ts").isNotNull()).select(
            "country", "event", "player_id", "session_id", "ts"), audit_time(FIXED_NOW))
        touched = batch.select("player_id", "session_id").distinct()
        incoming = folded.join(touched, ["player_id", "session_id"], "left_semi")
        merge_into_table(spark, path, incoming, session_merge_spec(False), SESSIONS_LAYOUT)
    sessions = read_table(spark, path, schemas.SESSIONS)
    s4 = _by_session(sessions)["s4"]
    assert s4["country"] is None and s4["start_ts"] is None
    top = {r["country"]: r["completed_sessions_per_country"]
           for r in insights.top_completed(sessions, "country").collect()}
    assert top == {None: 3, "FI": 2, "IT": 0}


def _sessions_table(spark, path, rows):
    df = spark.createDataFrame(rows, schemas.SESSIONS)
    write_table(df, path, SESSIONS_LAYOUT)


def _session(sid, date, status=1, player="p1", start=None, end=None, country="FI"):
    """A made-up sessions-table row for the tests."""
    stamp = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)
    return (country, player, sid, start, end, status, stamp, stamp, date)


def test_two_incoming_rows_for_one_target_row_fail_and_write_nothing(spark, tmp_path):
    path = str(tmp_path / "sessions")
    _sessions_table(spark, path, [_session("shared", dt.date(2016, 11, 5))])
    incoming = spark.createDataFrame(
        [_session("shared", dt.date(2016, 11, 6), player="p1"),
         _session("shared", dt.date(2016, 11, 6), player="p2")],
        schemas.SESSIONS,
    )
    with pytest.raises(MergeConflictError):
        merge_into_table(spark, path, incoming, session_merge_spec(), SESSIONS_LAYOUT)
    after = read_table(spark, path, schemas.SESSIONS).collect()
    assert len(after) == 1 and after[0]["EVENT_DATE"] == dt.date(2016, 11, 5)


def test_older_incoming_row_is_inserted_beside_target(spark, tmp_path):
    path = str(tmp_path / "sessions")
    _sessions_table(spark, path, [_session("s", dt.date(2016, 11, 6))])
    incoming = spark.createDataFrame([_session("s", dt.date(2016, 11, 5), status=0)], schemas.SESSIONS)
    report = merge_into_table(spark, path, incoming, session_merge_spec(), SESSIONS_LAYOUT, count_table=True)
    assert (report.rows_updated, report.rows_inserted, report.rows_after) == (0, 1, 2)


def test_only_session_of_a_partition_moves_and_partition_is_removed(spark, tmp_path):
    path = str(tmp_path / "sessions")
    _sessions_table(spark, path, [_session("s", dt.date(2016, 11, 5), status=0)])
    incoming = spark.createDataFrame([_session("s", dt.date(2016, 11, 6))], schemas.SESSIONS)
    report = merge_into_table(spark, path, incoming, session_merge_spec(), SESSIONS_LAYOUT)
    assert report.partitions_removed == [dt.date(2016, 11, 5)]
    assert not os.path.exists(os.path.join(path, "EVENT_DATE=2016-11-05"))
    rows = read_table(spark, path, schemas.SESSIONS).collect()
    assert len(rows) == 1 and rows[0]["EVENT_DATE"] == dt.date(2016, 11, 6)


def test_update_only_writes_nulls_and_keeps_insert_time(spark, tmp_path):
    path = str(tmp_path / "sessions")
    _sessions_table(spark, path, [_session("s", dt.date(2016, 11, 5), country="FI")])
    later = dt.datetime(2021, 1, 1, tzinfo=dt.timezone.utc)
    incoming = spark.createDataFrame(
        [(None, "p1", "s", None, None, 1, later, later, dt.date(2016, 11, 5)),
         ("SE", "p9", "unknown", None, None, 1, later, later, dt.date(2016, 11, 5))],
        schemas.SESSIONS,
    )
    spec = update_only_spec(schemas.names(schemas.SESSIONS))
    merge_into_table(spark, path, incoming, spec, SESSIONS_LAYOUT)
    rows = read_table(spark, path, schemas.SESSIONS).collect()
    assert len(rows) == 1
    assert rows[0]["country"] is None
    assert rows[0]["DL_INSERT_TS"] == dt.datetime(2020, 1, 1)
    assert rows[0]["DL_UPDATE_TS"] == dt.datetime(2021, 1, 1)


def test_start_and_end_merges_commute(spark, tmp_path):
    landed = spark.createDataFrame(
        [("IT", "start", "p1", "s", ts("2016-11-05 10:00:00")),
         (None, "end", "p1", "s", ts("2016-11-05 11:00:00"))],
        schemas.LANDING_EVENT,
    )
    results = []
    for order in (("start", "end"), ("end", "start")):
        path = str(tmp_path / "-".join(order))
        reset_table(spark, path, SESSIONS_LAYOUT)
        for kind in order:
            merge = maintain.merge_start_events if kind == "start" else maintain.merge_end_events
            merge(spark, path, landed, now=FIXED_NOW)
        results.append([tuple(r) for r in read_table(spark, path, schemas.SESSIONS).collect()])
    assert results[0] == results[1]
    row = results[0][0]
    assert row[0] == "IT" and row[5] == 1


def test_audit_time_is_helsinki_wall_clock_in_seconds(spark):
    now = dt.datetime(2024, 1, 31, 0, 0, 0, 700000, tzinfo=dt.timezone.utc)
    value = spark.range(1).select(audit_time(now).alias("a")).collect()[0]["a"]
    assert value == dt.datetime(2024, 1, 31, 2, 0, 0)


def test_upsert_dispatch_modes(spark, tmp_path):
    path = str(tmp_path / "sessions")
    _sessions_table(spark, path, [_session("a", dt.date(2016, 11, 5))])
    new = spark.createDataFrame(
        [_session("a", dt.date(2016, 11, 5), country="SE"), _session("b", dt.date(2016, 11, 5))],
        schemas.SESSIONS,
    )
    maintain.upsert_into_table(spark, new, path, SESSIONS_LAYOUT, "session_id", mode="append")
    rows = {r["session_id"]: r["country"] for r in read_table(spark, path, schemas.SESSIONS).collect()}
    assert rows == {"a": "FI", "b": "FI"}
    maintain.upsert_into_table(spark, new, path, SESSIONS_LAYOUT, "session_id", mode="update")
    rows = {r["session_id"]: r["country"] for r in read_table(spark, path, schemas.SESSIONS).collect()}
    assert rows == {"a": "SE", "b": "FI"}
    maintain.upsert_into_table(spark, new.limit(1), path, SESSIONS_LAYOUT, "session_id", mode="overwrite")
    assert read_table(spark, path, schemas.SESSIONS).count() == 1
    with pytest.raises(ValueError):
        maintain.upsert_into_table(spark, new, path, SESSIONS_LAYOUT, "session_id", mode="merge")


def test_serving_stream_counts_null_key_drops(spark, tmp_path):
    raw, started = str(tmp_path / "raw"), str(tmp_path / "started")
    reset_table(spark, raw, RAW_LAYOUT)
    reset_table(spark, started, STARTED_LAYOUT)
    events = spark.createDataFrame(
        [("IT", "start", "p1", "s1", ts("2016-11-05 10:00:00")),
         (None, "start", "p1", "s2", ts("2016-11-05 10:00:00"))],
        schemas.LANDING_EVENT,
    )
    ingest.load_events(spark, raw, events, now=FIXED_NOW)
    query = streams.maintain_started(spark, raw, started, now=FIXED_NOW)
    streams.stop_after_first_batch(query)
    assert streams.dropped_null_keys(query) == 1
    assert read_table(spark, started, schemas.SERVING).count() == 1


def test_inserts_leave_existing_files_of_their_date_untouched(spark, tmp_path):
    import glob

    path = str(tmp_path / "sessions")
    _sessions_table(spark, path, [_session("a", dt.date(2016, 11, 5)), _session("b", dt.date(2016, 11, 6))])
    before = {f: os.path.getmtime(f) for f in glob.glob(os.path.join(path, "EVENT_DATE=*", "*.parquet"))}
    incoming = spark.createDataFrame(
        [_session("a", dt.date(2016, 11, 5), country="SE"), _session("c", dt.date(2016, 11, 6))],
        schemas.SESSIONS,
    )
    report = merge_into_table(spark, path, incoming, session_merge_spec(), SESSIONS_LAYOUT)
    assert report.partitions_rewritten == [dt.date(2016, 11, 5)]
    after = glob.glob(os.path.join(path, "EVENT_DATE=2016-11-06", "*.parquet"))
    kept = [f for f in before if "EVENT_DATE=2016-11-06" in f]
    assert all(f in after and os.path.getmtime(f) == before[f] for f in kept)
    assert len(after) == len(kept) + 1
    rows = {r["session_id"]: r["EVENT_DATE"] for r in read_table(spark, path, schemas.SESSIONS).collect()}
    assert rows == {"a": dt.date(2016, 11, 5), "b": dt.date(2016, 11, 6), "c": dt.date(2016, 11, 6)}


def test_merge_into_an_empty_table_joins_nothing(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "sessions")
    reset_table(spark, path, SESSIONS_LAYOUT)
    for step in ("assert_single_match", "unmatched_incoming"):
        monkeypatch.setattr(merge, step, None)
    first, second = dt.date(2016, 9, 1), dt.date(2016, 9, 2)
    rows = [_session("s1", first), _session("s1", second), _session(None, second)]
    incoming = spark.createDataFrame(rows, schemas.SESSIONS)
    report = merge_into_table(spark, path, incoming, session_merge_spec(), SESSIONS_LAYOUT)
    assert (report.incoming_rows, report.rows_updated, report.rows_inserted) == (3, 0, 3)
    stored = read_table(spark, path, schemas.SESSIONS)
    assert sorted(stored.collect(), key=repr) == sorted(incoming.collect(), key=repr)


def test_only_rows_of_keys_with_several_places_are_brought_together(spark, monkeypatch):
    rows = [("a", 1, "x"), ("a", 2, "y"), ("b", 1, "x"), ("b", 1, "x"), ("c", None, "x"), ("d", None, "x"), ("d", 3, "y")]
    landed = spark.createDataFrame(rows, "key string, day int, file string")
    several, single = merge.split_by_key(landed, ["key"], F.count_distinct("file") > 1)
    assert {row.key for row in several.collect()} == {"a", "d"}
    assert {row.key for row in single.collect()} == {"b", "c"}
    known = spark.createDataFrame([("c",)], "key string")
    want = [("a", 1, "x"), ("b", 1, "x"), ("b", 1, "x"), ("d", None, "x")]
    for most in (merge.SENT_HASHES, 0):  # with 0, all rows are ranked
        monkeypatch.setattr(merge, "SENT_HASHES", most)
        for order in (["day"], ["day", "file"]):
            found = merge.first_of_new_keys(known, landed, "key", order)
            assert sorted(map(tuple, found.collect()), key=repr) == sorted(want, key=repr)
