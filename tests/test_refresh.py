"""Loads and refreshes that are stopped part-way and run again."""

import os

import pytest

from playlake import schemas
from playlake.plans import ingest, refresh
from playlake.plans.pipeline import lake_paths
from playlake.sources import tables
from playlake.sources.tables import COMPLETED_LAYOUT, RAW_LAYOUT, SESSIONS_LAYOUT, STARTED_LAYOUT, read_table, write_table
from playlake.sources.workspace import folder_table
from tests.conftest import FIXED_NOW, data_dir

TABLES = {
    "raw": ("raw_session_events", RAW_LAYOUT),
    "sessions": ("player_sessions", SESSIONS_LAYOUT),
    "started": ("started_sessions", STARTED_LAYOUT),
    "completed": ("completed_sessions", COMPLETED_LAYOUT),
}


class StoppedError(RuntimeError):
    """Stands for the loss of the driver."""


def stop_at(call: int, function):
    """``function``, but the given call of it stops the run."""
    calls = []

    def run(*arguments, **options):
        calls.append(1)
        if len(calls) == call:
            raise StoppedError
        return function(*arguments, **options)

    return run


def some_days(spark, folder, table, date):
    """The rows of a few days, which keeps the tables' partitions few."""
    return folder_table(spark, folder, table).where(f"{date} between '2016-09-28' and '2016-10-03'")


def landed_events(spark, folder):
    return some_days(spark, folder, "session_events", "cast(ts as date)")


def lake(spark, folder, root):
    paths = lake_paths(str(root))
    for name, (table, layout) in TABLES.items():
        write_table(some_days(spark, folder, table, layout.partition), paths[name], layout)
    return paths


def contents(spark, paths):
    return {name: sorted(map(repr, read_table(spark, path, TABLES[name][1].schema).collect())) for name, path in paths.items()}


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_dir(), "odd")


@pytest.fixture(scope="module")
def refreshed(spark, folder, tmp_path_factory):
    """The four tables after a refresh that nothing stopped."""
    paths = lake(spark, folder, tmp_path_factory.mktemp("whole"))
    before = contents(spark, paths)
    refresh.refresh_lake(spark, paths, landed_events(spark, folder), now=FIXED_NOW)
    after = contents(spark, paths)
    assert all(before[name] != after[name] for name in paths)
    report = refresh.refresh_lake(spark, paths, landed_events(spark, folder))
    assert report.rows_loaded == 0 and contents(spark, paths) == after
    return after


@pytest.mark.parametrize("where,name,call", [
    (tables, "_move_files", 2),  # a part of the raw rows is in place
    (refresh, "extend_sessions", 1),
    (tables, "_replace_partitions", 1),  # sessions are staged, none is replaced
    (refresh, "upsert_serving", 1),
    (refresh, "upsert_serving", 2),
    (refresh, "remove_own_folder", 1),
])
def test_a_stopped_refresh_can_be_repeated(spark, folder, refreshed, tmp_path, monkeypatch, where, name, call):
    paths = lake(spark, folder, tmp_path)
    landed = landed_events(spark, folder)
    with monkeypatch.context() as patch:
        patch.setattr(where, name, stop_at(call, getattr(where, name)))
        with pytest.raises(StoppedError):
            refresh.refresh_lake(spark, paths, landed, now=FIXED_NOW)
    report = refresh.refresh_lake(spark, paths, landed, now=FIXED_NOW)
    assert report.runs_completed == 1
    assert contents(spark, paths) == refreshed


def test_a_load_stopped_between_its_files_can_be_repeated(spark, folder, refreshed, tmp_path, monkeypatch):
    """Rows without a session id share one key, so a part of them must not hide the rest."""
    path = str(tmp_path / "raw")
    write_table(some_days(spark, folder, "raw_session_events", "EVENT_DATE"), path, RAW_LAYOUT)
    landed = landed_events(spark, folder)
    with monkeypatch.context() as patch:
        patch.setattr(tables, "_move_files", stop_at(3, tables._move_files))
        with pytest.raises(StoppedError):
            ingest.load_events(spark, path, landed, now=FIXED_NOW)
    report = ingest.load_events(spark, path, landed, now=FIXED_NOW)
    assert report.rows_inserted == 0
    assert sorted(map(repr, read_table(spark, path, schemas.RAW_EVENTS).collect())) == refreshed["raw"]


def test_a_run_that_is_not_stopped_looks_up_its_keys_once(spark, tmp_path, monkeypatch):
    paths = lake_paths(str(tmp_path))
    for part, (name, layout) in TABLES.items():
        write_table(folder_table(spark, os.path.join(data_dir(), "sf0.001"), name), paths[part], layout)
    landed = folder_table(spark, os.path.join(data_dir(), "sf0.001"), "session_events")
    monkeypatch.setattr(refresh, "insert_new", stop_at(1, refresh.insert_new))
    before = read_table(spark, paths["raw"], schemas.RAW_EVENTS).count()
    loaded = refresh.refresh_lake(spark, paths, landed, now=FIXED_NOW).rows_loaded
    assert loaded and read_table(spark, paths["raw"], schemas.RAW_EVENTS).count() == before + loaded
