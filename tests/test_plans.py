"""The physical plans have the shape a large cluster needs."""

import datetime as dt
import os
import re

from pyspark.sql import functions as F

from playlake import schemas
from playlake.operators import insights
from playlake.operators.events import on_date
from playlake.sources.tables import RAW_LAYOUT, read_table, write_table
from playlake.sources.workspace import folder_table
from tests.conftest import data_dir


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _folder():
    return os.path.join(data_dir(), "sf0.001")


def test_one_date_reads_one_partition(spark, tmp_path):
    path = str(tmp_path / "raw")
    write_table(folder_table(spark, _folder(), "raw_session_events"), path, RAW_LAYOUT)
    plan = _plan(on_date(read_table(spark, path, schemas.RAW_EVENTS), dt.date(2016, 9, 20)))
    assert "PartitionFilters: [isnotnull(EVENT_DATE" in plan and "2016-09-20" in plan


def test_year_filter_reaches_the_parquet_reader(spark):
    sessions = folder_table(spark, _folder(), "player_sessions")
    plan = _plan(insights.started_by_country(sessions, 2016))
    assert "PushedFilters: [IsNotNull(start_ts), GreaterThanOrEqual(start_ts" in plan


def test_two_column_report_reads_two_columns(spark):
    sessions = folder_table(spark, _folder(), "player_sessions")
    plan = _plan(insights.completed_by(sessions, "country"))
    assert "ReadSchema: struct<country:string,session_status:int>" in plan


def test_top_k_uses_take_ordered(spark):
    sessions = folder_table(spark, _folder(), "player_sessions")
    totals = insights.completed_by(sessions, "player_id")
    plan = _plan(totals.orderBy(F.col("completed_sessions_per_player").desc()).limit(10))
    assert "TakeOrderedAndProject" in plan


def test_raw_files_are_time_ordered_within_each_date(spark, tmp_path):
    import glob

    import pyarrow.parquet as pq

    path = str(tmp_path / "raw")
    write_table(folder_table(spark, _folder(), "raw_session_events"), path, RAW_LAYOUT)
    files = glob.glob(os.path.join(path, "EVENT_DATE=*", "*.parquet"))
    assert files
    for name in files:
        times = pq.read_table(name, columns=["ts"]).column("ts").to_pylist()
        assert times == sorted(times), name


def test_session_merge_plans_no_full_outer_join(spark):
    from playlake.operators.merge import merged_rows, session_merge_spec
    from playlake.plans.maintain import landed_sessions

    folder = _folder()
    target = folder_table(spark, folder, "player_sessions")
    incoming = landed_sessions(folder_table(spark, folder, "session_events"))
    plan = _plan(merged_rows(target, incoming, session_merge_spec(), schemas.names(schemas.SESSIONS)))
    assert "FullOuter" not in plan
    assert "LeftOuter" in plan and "LeftAnti" in plan


def test_one_players_sessions_are_compared_in_many_tasks(spark):
    from playlake.operators.sharing import shared_accounts

    plan = _plan(shared_accounts(folder_table(spark, _folder(), "player_sessions")))
    # Dealt by player alone, as the join before leaves them, one task would have all rows of a player.
    assert re.search(r"hashpartitioning\(player_id#\d+, country#\d+, hour#\d+L, \d+\), REPARTITION_BY_COL", plan)


def test_repeats_of_landed_keys_are_dropped_before_the_shuffle(spark):
    from playlake.functions import audit_time
    from playlake.operators.events import enrich
    from playlake.operators.merge import new_keys_first_date
    from playlake.streaming.jobs import new_keys_first_file

    raw = folder_table(spark, _folder(), "raw_session_events")
    landed = enrich(folder_table(spark, _folder(), "session_events"), audit_time(None), keep=("landed_at", "landing_file"))
    for new in (new_keys_first_date(raw, landed), new_keys_first_file(raw, landed)):
        assert "WindowGroupLimit" in _plan(new)
