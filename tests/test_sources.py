"""Landing files, schema conforming and lake table operations."""

import bz2
import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from playlake import schemas
from playlake.operators.events import dated
from playlake.plans import ingest
from playlake.sources.landing import conform, read_landing_files
from playlake.sources.tables import (
    RAW_LAYOUT,
    SESSIONS_LAYOUT,
    overwrite_table,
    read_table,
    register_table,
    reset_table,
    write_table,
)
from tests.conftest import FIXED_NOW

# Made-up landing lines: one valid, one with an invalid time, one cut short,
# one without a time, one empty, one with escapes and an offset.
LINES = [
    '{"country": "IT", "event": "start", "player_id": "p1", "session_id": "s1", "ts": "2016-11-05T10:00:00.123456Z"}',
    '{"country": null, "event": "end", "player_id": "p1", "session_id": "s1", "ts": "nope"}',
    '{"country": "FI", "event": "start", "player_id": "p2", "sess',
    '{"event": "end", "player_id": "p2", "session_id": "s2"}',
    "",
    '{"ts": "2016-11-05 12:00:00+02:00", "country": "\\u0049T", "extra": {"a": 1}, "event": "start", '
    '"player_id": "p3", "session_id": "s3"}',
]


@pytest.fixture
def landing_file(tmp_path):
    path = tmp_path / "landing" / "events-0000.jsonl.bz2"
    path.parent.mkdir()
    path.write_bytes(bz2.compress(("\n".join(LINES) + "\n").encode()))
    return str(path.parent)


def test_bz2_landing_file_nulls_bad_fields(spark, landing_file):
    rows = read_landing_files(spark, landing_file).collect()
    assert len(rows) == 5
    assert sum(r["ts"] is None for r in rows) == 3
    cut = [r for r in rows if r["player_id"] is None]
    assert len(cut) == 1 and cut[0]["country"] is None
    first = [r for r in rows if r["session_id"] == "s1" and r["event"] == "start"][0]
    assert first["ts"] == dt.datetime(2016, 11, 5, 10, 0, 0, 123456)
    third = [r for r in rows if r["session_id"] == "s3"][0]
    assert third["country"] == "IT"
    assert third["ts"] == dt.datetime(2016, 11, 5, 10, 0, 0)


def test_only_dated_lines_load(spark, landing_file, tmp_path):
    raw = str(tmp_path / "raw")
    reset_table(spark, raw, RAW_LAYOUT)
    report = ingest.load_events(spark, raw, read_landing_files(spark, landing_file), now=FIXED_NOW)
    assert (report.rows_read, report.rows_null_date, report.rows_inserted) == (5, 3, 2)
    again = ingest.load_events(spark, raw, read_landing_files(spark, landing_file), now=FIXED_NOW)
    assert again.rows_inserted == 0 and again.rows_skipped == 2


def test_conform_fills_drops_and_nulls_bad_values(spark):
    df = spark.createDataFrame([("IT", "x", "not a time")], "country string, extra string, ts string")
    out = conform(df, schemas.RAW_EVENTS)
    assert out.schema == schemas.RAW_EVENTS
    row = out.collect()[0]
    assert row["country"] == "IT" and row["ts"] is None and row["UNIQUE_ID_ROW"] is None


def test_new_table_refuses_existing_location(spark, tmp_path):
    path = str(tmp_path / "raw")
    df = spark.createDataFrame(
        [("IT", "start", "p", "s", dt.datetime(2016, 1, 1, tzinfo=dt.timezone.utc))], schemas.LANDING_EVENT
    )
    ingest.write_raw_table(df, path, now=FIXED_NOW)
    with pytest.raises(AnalysisException):
        ingest.write_raw_table(df, path, now=FIXED_NOW)
    assert read_table(spark, path, schemas.RAW_EVENTS).count() == 1
    assert "EVENT_DATE=2016-01-01" in os.listdir(path)


def test_overwrite_from_the_same_table_replaces_data_and_schema(spark, tmp_path):
    path = str(tmp_path / "sessions")
    stamp = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)
    rows = [("FI", "p", f"s{i}", None, None, i % 2, stamp, stamp, dt.date(2016, 1, 1 + i)) for i in range(4)]
    write_table(spark.createDataFrame(rows, schemas.SESSIONS), path, SESSIONS_LAYOUT)
    from pyspark.sql.types import StructType
    from playlake.sources.tables import Layout

    slim = StructType([f for f in schemas.SESSIONS.fields if not f.name.startswith("DL_")])
    layout = Layout(slim, "EVENT_DATE", ())
    same = read_table(spark, path, schemas.SESSIONS).where(F.col("session_status") == 1)
    overwrite_table(spark, same.select(*schemas.names(slim)), path, layout)
    back = spark.read.parquet(path)
    assert sorted(back.columns) == sorted(schemas.names(slim))
    assert back.count() == 2


def test_registration_is_idempotent_and_sees_new_partitions(spark, tmp_path):
    path = str(tmp_path / "raw")
    df = spark.createDataFrame(
        [("IT", "start", "p", "s", dt.datetime(2016, 1, 1, tzinfo=dt.timezone.utc))], schemas.LANDING_EVENT
    )
    ingest.write_raw_table(df, path, now=FIXED_NOW)
    register_table(spark, "lake_test.raw_events", path, RAW_LAYOUT)
    register_table(spark, "lake_test.raw_events", path, RAW_LAYOUT)
    assert spark.sql("SELECT count(*) FROM lake_test.raw_events").first()[0] == 1
    later = df.withColumn("ts", F.lit(dt.datetime(2016, 1, 2, tzinfo=dt.timezone.utc)))
    ingest.load_events(spark, path, later.withColumn("session_id", F.lit("t")), now=FIXED_NOW)
    register_table(spark, "lake_test.raw_events", path, RAW_LAYOUT)
    counts = spark.sql("SELECT EVENT_DATE, count(*) FROM lake_test.raw_events GROUP BY 1").collect()
    assert len(counts) == 2


def test_dated_drops_rows_without_date(spark):
    df = spark.createDataFrame([(None,), (dt.date(2016, 1, 1),)], "EVENT_DATE date")
    assert dated(df).count() == 1


def test_registration_follows_a_new_location(spark, tmp_path):
    events = spark.createDataFrame(
        [("IT", "start", "p", "s", dt.datetime(2016, 1, 1, tzinfo=dt.timezone.utc)),
         ("IT", "end", "p", "s", dt.datetime(2016, 1, 2, tzinfo=dt.timezone.utc))],
        schemas.LANDING_EVENT,
    )
    first, second = str(tmp_path / "first"), str(tmp_path / "second")
    ingest.write_raw_table(events.limit(1), first, now=FIXED_NOW)
    ingest.write_raw_table(events, second, now=FIXED_NOW)
    register_table(spark, "lake_move.raw_events", first, RAW_LAYOUT)
    assert spark.sql("SELECT count(*) FROM lake_move.raw_events").first()[0] == 1
    register_table(spark, "lake_move.raw_events", second, RAW_LAYOUT)
    assert spark.sql("SELECT count(*) FROM lake_move.raw_events").first()[0] == 2
    assert read_table(spark, first, schemas.RAW_EVENTS).count() == 1
