"""Laws the loads and merges obey, checked on generated inputs."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from playlake import schemas
from playlake.functions import audit_time
from playlake.operators.events import enrich
from playlake.operators.merge import (
    insert_new,
    merge_into_table,
    new_keys_first_date,
    session_upsert_spec,
)
from playlake.operators.sessions import sessionize
from playlake.sources.tables import SESSIONS_LAYOUT, read_table, reset_table
from playlake.sources.workspace import new_workspace
from tests.conftest import FIXED_NOW

BASE = dt.datetime(2016, 11, 1, tzinfo=dt.timezone.utc)

# Generated events: few players, sessions and days so keys and dates repeat;
# NULL ids and odd event names included.
events = st.lists(
    st.tuples(
        st.sampled_from(["start", "end", "pause", None]),
        st.sampled_from(["p1", "p2", None]),
        st.sampled_from(["s1", "s2", "s3", None]),
        st.sampled_from(["IT", "FI", None]),
        st.integers(min_value=0, max_value=4 * 24 * 60),
    ),
    min_size=1,
    max_size=25,
)

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))


def _frame(spark, rows):
    data = [(c, e, p, s, BASE + dt.timedelta(minutes=m)) for e, p, s, c, m in rows]
    return spark.createDataFrame(data, schemas.LANDING_EVENT)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@SETTINGS
@given(rows=events)
def test_first_date_load_equals_date_by_date_inserts(spark, rows):
    enriched = enrich(_frame(spark, rows), audit_time(FIXED_NOW))
    empty = spark.createDataFrame([], schemas.RAW_EVENTS)
    at_once = _rows(new_keys_first_date(empty, enriched))
    table = []
    for day in sorted({r["EVENT_DATE"] for r in enriched.select("EVENT_DATE").collect()}):
        target = spark.createDataFrame(table, schemas.RAW_EVENTS)
        batch = enriched.where(F.col("EVENT_DATE") == F.lit(day))
        table += [tuple(r) for r in insert_new(target, batch).collect()]
    assert at_once == sorted(table, key=repr)


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=events, cut=st.integers(min_value=0, max_value=25))
def test_cumulative_upserts_equal_the_batch_fold_for_any_split(spark, rows, cut):
    audit = audit_time(FIXED_NOW)
    landed = _frame(spark, rows)
    path = new_workspace(spark, "prop-sessions")
    reset_table(spark, path, SESSIONS_LAYOUT)
    spec = session_upsert_spec(schemas.names(schemas.SESSIONS))
    # Deliver the later part first, then everything, as a stream's state would.
    later = _frame(spark, rows[cut:]) if rows[cut:] else None
    for part in ([later] if later is not None else []) + [landed]:
        merge_into_table(spark, path, sessionize(part, audit), spec, SESSIONS_LAYOUT)
    # Replaying the last merge changes nothing.
    merge_into_table(spark, path, sessionize(landed, audit), spec, SESSIONS_LAYOUT)
    assert _rows(read_table(spark, path, schemas.SESSIONS)) == _rows(sessionize(landed, audit))


@SETTINGS
@given(rows=events, seeded=events)
def test_first_date_load_into_a_seeded_table_equals_date_by_date_inserts(spark, rows, seeded):
    audit = audit_time(FIXED_NOW)
    enriched = enrich(_frame(spark, rows), audit)
    table = [tuple(r) for r in enrich(_frame(spark, seeded), audit).where(F.col("EVENT_DATE").isNotNull()).collect()]
    start = spark.createDataFrame(table, schemas.RAW_EVENTS)
    at_once = _rows(new_keys_first_date(start, enriched))
    inserted = []
    for day in sorted({r["EVENT_DATE"] for r in enriched.select("EVENT_DATE").collect() if r["EVENT_DATE"]}):
        target = spark.createDataFrame(table + inserted, schemas.RAW_EVENTS)
        batch = enriched.where(F.col("EVENT_DATE") == F.lit(day))
        inserted += [tuple(r) for r in insert_new(target, batch).collect()]
    assert at_once == sorted(inserted, key=repr)
