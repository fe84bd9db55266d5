"""Publishing rows replaces exactly the named partitions and appends the rest."""

import datetime as dt
import os
import uuid

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from playlake import schemas
from playlake.sources import tables
from playlake.sources.tables import SESSIONS_LAYOUT, finish_publishing, publish, read_table, write_table

DAYS = [dt.date(2016, 11, d) for d in range(1, 6)]
STAMP = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)


def _row(sid, day):
    # A made-up session row for the test.
    return ("FI", "p", sid, None, None, 1, STAMP, STAMP, day)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    old_days=st.lists(st.sampled_from(DAYS[:4]), min_size=1, max_size=6),
    replace=st.sets(st.sampled_from(DAYS)),
    new_days=st.lists(st.sampled_from(DAYS), max_size=6),
)
def test_publish_replaces_named_partitions_only(spark, tmp_path_factory, old_days, replace, new_days):
    path = str(tmp_path_factory.mktemp("publish") / uuid.uuid4().hex)
    old = [_row(f"old{i}", d) for i, d in enumerate(old_days)]
    write_table(spark.createDataFrame(old, schemas.SESSIONS), path, SESSIONS_LAYOUT)
    new = [_row(f"new{i}", d) for i, d in enumerate(new_days)]
    cleared = publish(spark, path, spark.createDataFrame(new, schemas.SESSIONS), SESSIONS_LAYOUT, replace)
    got = sorted((r["session_id"], r["EVENT_DATE"]) for r in read_table(spark, path, schemas.SESSIONS).collect())
    want = sorted([(r[2], r[8]) for r in old if r[8] not in replace] + [(r[2], r[8]) for r in new])
    assert got == want
    assert cleared == sorted(d for d in replace if d not in new_days)
    for day in cleared:
        assert not os.path.exists(os.path.join(path, f"EVENT_DATE={day.isoformat()}"))


@pytest.mark.parametrize("step", ["_replace_partitions", "_clear_partition", "_move_files", "remove_own_folder"])
@pytest.mark.parametrize("after", [False, True])
def test_a_stopped_publish_is_completed(spark, tmp_path, monkeypatch, step, after):
    path = str(tmp_path / "table")
    old = [_row("moves", DAYS[0]), _row("stays", DAYS[0]), _row("leaves", DAYS[1]), _row("undated", None)]
    write_table(spark.createDataFrame([*old, _row("other", DAYS[2])], schemas.SESSIONS), path, SESSIONS_LAYOUT)
    new = [_row("stays", DAYS[0]), _row("moves", DAYS[2]), _row("leaves", DAYS[3]), _row("undated", DAYS[3])]
    done = getattr(tables, step)

    def stop(*args):
        if after:
            done(*args)
        raise InterruptedError

    with monkeypatch.context() as patch:
        patch.setattr(tables, step, stop)
        with pytest.raises(InterruptedError):
            publish(spark, path, spark.createDataFrame(new, schemas.SESSIONS), SESSIONS_LAYOUT,
                    {DAYS[0], DAYS[1], None})
    removed = step == "remove_own_folder" and after
    assert finish_publishing(spark, path, SESSIONS_LAYOUT) == (0 if removed else 1)
    assert finish_publishing(spark, path, SESSIONS_LAYOUT) == 0
    got = sorted((r["session_id"], r["EVENT_DATE"]) for r in read_table(spark, path, schemas.SESSIONS).collect())
    assert got == sorted([(r[2], r[8]) for r in new] + [("other", DAYS[2])])


def test_replaced_files_keep_the_order_of_the_layout(spark, tmp_path):
    path = str(tmp_path / "table")
    rows = [("FI", f"p{k:03}", f"s{k * 37 % 100:03}", None, None, 1, STAMP, STAMP, DAYS[0]) for k in range(100)]
    table = spark.createDataFrame(rows, schemas.SESSIONS)
    write_table(table, path, SESSIONS_LAYOUT)
    publish(spark, path, table.repartition(5), SESSIONS_LAYOUT, {DAYS[0]})
    for name in spark.read.parquet(path).inputFiles():
        found = [row.session_id for row in spark.read.parquet(name).collect()]
        assert found == sorted(found)
