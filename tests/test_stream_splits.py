"""The sessions stream ends at the batch fold however its input is split."""

import os

from pyspark.sql import functions as F

from playlake import schemas
from playlake.plans import expected_sql as sql
from playlake.sources.tables import RAW_LAYOUT, SESSIONS_LAYOUT, append_table, read_table, reset_table
from playlake.sources.workspace import folder_table
from playlake.streaming import jobs as streams
from tests.compare import assert_same_rows
from tests.conftest import FIXED_NOW, data_dir


def test_many_small_micro_batches_in_reverse_date_order(spark, tmp_path):
    folder = os.path.join(data_dir(), "odd")
    raw = folder_table(spark, folder, "raw_session_events")
    raw_path, sessions_path = str(tmp_path / "raw"), str(tmp_path / "sessions")
    reset_table(spark, raw_path, RAW_LAYOUT)
    reset_table(spark, sessions_path, SESSIONS_LAYOUT)
    days = sorted(r[0] for r in raw.select("EVENT_DATE").distinct().collect())
    # Later days land first, so ends often arrive before their starts.
    for day in reversed(days[-6:]):
        append_table(raw.where(F.col("EVENT_DATE") == F.lit(day)), raw_path, RAW_LAYOUT, spread=False)
    append_table(raw.where(F.col("EVENT_DATE") < F.lit(days[-6])), raw_path, RAW_LAYOUT)
    query = streams.maintain_sessions(
        spark, raw_path, sessions_path, now=FIXED_NOW, trigger="availableNow", files_per_batch=2
    )
    query.awaitTermination()
    assert len(query.recentProgress) > 3
    assert_same_rows(read_table(spark, sessions_path, schemas.SESSIONS), folder, sql.RAW_SESSIONS_SQL, now=FIXED_NOW)


def test_sessions_stream_on_rocksdb_state(spark, tmp_path):
    folder = os.path.join(data_dir(), "sf0.001")
    raw_path, sessions_path = str(tmp_path / "raw"), str(tmp_path / "sessions")
    append_table(folder_table(spark, folder, "raw_session_events"), raw_path, RAW_LAYOUT)
    reset_table(spark, sessions_path, SESSIONS_LAYOUT)
    query = streams.maintain_sessions(spark, raw_path, sessions_path, now=FIXED_NOW, trigger="availableNow")
    query.awaitTermination()
    assert_same_rows(read_table(spark, sessions_path, schemas.SESSIONS), folder, sql.RAW_SESSIONS_SQL, now=FIXED_NOW)
    # The session itself keeps state in memory; only RocksDB reports such figures.
    metrics = query.recentProgress[0].stateOperators[0].customMetrics
    assert any(name.startswith("rocksdb") for name in metrics)
