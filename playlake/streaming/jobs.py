"""Streams that keep the sessions and serving tables current.

Each stream reads the append-only raw table with the file source, so every
new file is read exactly once, and applies a batch merge to each micro-batch
in ``foreachBatch``.  Every query has its own checkpoint; the merges are
idempotent (a replayed micro-batch writes the same rows again), so a restart
after a failure ends in the same tables.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Optional

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playlake import schemas
from playlake.functions import audit_time, to_millis
from playlake.operators.events import enrich
from playlake.operators.merge import first_of_new_keys, merge_into_table, session_upsert_spec
from playlake.operators.serving import COMPLETED, STARTED, ServingKind, null_key_rows, serving_rows, upsert_serving
from playlake.operators.sessions import FIRST_EVENT_DATE, sessionize
from playlake.sources.tables import (
    CODEC,
    COMPLETED_LAYOUT,
    RAW_LAYOUT,
    SESSIONS_LAYOUT,
    STARTED_LAYOUT,
    Layout,
    add_rows,
    finish_publishing,
    is_folder,
    read_table,
    remove_own_folder,
)

SERVING_REFRESH = "30 seconds"

# State on disk; a micro-batch saves its changes rather than a copy of all state.
DISK_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

log = logging.getLogger("playlake.streaming")


def dropped_null_keys(query: StreamingQuery) -> int:
    """Events a serving stream dropped for a NULL key part, over its progress so far."""
    total = 0
    for progress in query.recentProgress:
        for metrics in (progress.observedMetrics or {}).values():
            total += int(metrics["null_key_rows"] or 0)
    return total


def stream_events(spark: SparkSession, raw_path: str, files_per_batch: Optional[int] = None) -> DataFrame:
    """The raw table as a stream: existing rows first, then every append.

    The partition column is declared last, where the file source puts it, so
    values never shift columns when partitions appear after the stream
    started on an empty table; the declared order is restored afterwards.
    ``files_per_batch`` caps the files each micro-batch takes.
    """
    schema = schemas.partition_last(schemas.RAW_EVENTS, schemas.RAW_PARTITION)
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(raw_path).select(*schemas.names(schemas.RAW_EVENTS))


@contextmanager
def disk_backed_state(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state in RocksDB, whatever the session has set.

    Late events are never dropped, so state keeps an entry per session or start for ever, which at
    scale outgrows executor memory in Spark's default in-heap store.  A query copies
    the session's settings when it starts, and keeps the store it first ran with.
    """
    before = {name: spark.conf.get(name, None) for name in DISK_STATE_CONF}
    for name, value in DISK_STATE_CONF.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def checkpoint_in(table_path: str, name: str) -> str:
    """A query's checkpoint kept inside the table it maintains.

    Overwriting the table therefore resets the checkpoint with it.
    """
    return f"{table_path.rstrip('/')}/_checkpoints/{name}"


def _materialized(batch: DataFrame, table_path: str, batch_id: int) -> tuple:
    """Write a micro-batch under the table and read it back.

    The merge reads its input several times; a written copy cuts the lineage
    back to the stream (and its state store), so the batch is computed once
    and survives the loss of executors.  Named by batch id, a replayed batch
    overwrites its own copy.
    """
    path = f"{table_path.rstrip('/')}/_incoming/batch-{batch_id}"
    batch.write.mode("overwrite").parquet(path, compression=CODEC)
    return batch.sparkSession.read.schema(batch.schema).parquet(path), path


def _trigger(writer, trigger):
    if trigger is None:
        return writer
    if trigger == "availableNow":
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def session_rollup_stream(
    spark: SparkSession,
    raw_path: str,
    now=None,
    with_first_date: bool = False,
    files_per_batch: Optional[int] = None,
) -> DataFrame:
    """Stateful fold of the raw stream per ``(player_id, session_id)``.

    In update mode each micro-batch emits the cumulative row of every session
    it touched.  There is no watermark: late events are never dropped, and
    state keeps one entry per session.
    """
    return sessionize(stream_events(spark, raw_path, files_per_batch), audit_time(now), with_first_date)


def maintain_sessions(
    spark: SparkSession,
    raw_path: str,
    sessions_path: str,
    now=None,
    trigger=None,
    checkpoint: Optional[str] = None,
    query_name: Optional[str] = None,
    files_per_batch: Optional[int] = None,
) -> StreamingQuery:
    """Keep the sessions table equal to the fold of all raw events.

    Each emitted cumulative row replaces the row of its player and session,
    so the table ends the same whatever the micro-batch split and order: a
    start that arrives after its end still fills the start time and country,
    and a session moving to a later date leaves its old partition.

    A stored session row is dated on the latest date of some of its events,
    so never before its first event's date: each micro-batch reads only the
    partitions from the earliest first-event date among its sessions, which
    for a live stream is a few recent days rather than the whole table.
    """
    checkpoint = checkpoint or checkpoint_in(sessions_path, "sessions")
    spec = session_upsert_spec(schemas.names(schemas.SESSIONS))

    def apply(batch: DataFrame, batch_id: int) -> None:
        copy, path = _materialized(batch, sessions_path, batch_id)
        earliest = copy.agg(F.min(FIRST_EVENT_DATE)).first()[0]
        merge_into_table(
            batch.sparkSession, sessions_path, copy.drop(FIRST_EVENT_DATE), spec, SESSIONS_LAYOUT,
            target_from=earliest,
        )
        remove_own_folder(batch.sparkSession, path)

    writer = (
        session_rollup_stream(spark, raw_path, now, with_first_date=True, files_per_batch=files_per_batch)
        .writeStream.outputMode("update")
        .foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
    )
    if query_name:
        writer = writer.queryName(query_name)
    with disk_backed_state(spark):
        return _trigger(writer, trigger).start()


def maintain_serving(
    spark: SparkSession,
    raw_path: str,
    table_path: str,
    kind: ServingKind,
    layout: Layout,
    now=None,
    trigger=SERVING_REFRESH,
    checkpoint: Optional[str] = None,
    query_name: Optional[str] = None,
) -> StreamingQuery:
    """Feed events of one kind from the raw stream into a serving table.

    Rows with a NULL key part are dropped and counted in the query's
    observed metric ``null_key_rows``.  The default trigger refreshes the
    table every 30 seconds.
    """
    name = "started" if kind is STARTED else "completed"
    checkpoint = checkpoint or checkpoint_in(table_path, name)
    audit = audit_time(now)
    events = stream_events(spark, raw_path).observe(
        f"{name}_feed", null_key_rows(kind).alias("null_key_rows")
    )
    rows = serving_rows(events, kind, audit)

    def apply(batch: DataFrame, batch_id: int) -> None:
        upsert_serving(batch.sparkSession, table_path, batch, kind, layout)

    writer = rows.writeStream.outputMode("append").foreachBatch(apply).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    return _trigger(writer, trigger).start()


def maintain_started(spark, raw_path, table_path, now=None, trigger=SERVING_REFRESH, checkpoint=None):
    """Start events into the started serving table."""
    return maintain_serving(spark, raw_path, table_path, STARTED, STARTED_LAYOUT, now, trigger, checkpoint)


def maintain_completed(spark, raw_path, table_path, now=None, trigger=SERVING_REFRESH, checkpoint=None):
    """End events into the completed serving table."""
    return maintain_serving(spark, raw_path, table_path, COMPLETED, COMPLETED_LAYOUT, now, trigger, checkpoint)


def new_keys_first_file(target: DataFrame, incoming: DataFrame, key: str = "UNIQUE_ID_ROW") -> DataFrame:
    """Incoming rows of keys that the target lacks, each from the first file that landed with it.

    Loading the files one after another gives the same rows.
    """
    return first_of_new_keys(target, incoming, key, ["landed_at", "landing_file"]).drop("landed_at", "landing_file")


def stream_landed(spark: SparkSession, landed_path: str, files_per_batch: Optional[int] = None) -> DataFrame:
    """Landed events, a folder of Parquet files or a single one, as a stream."""
    reader = spark.readStream.schema(schemas.LANDED_EVENTS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    folder, _, name = landed_path.rstrip("/").rpartition("/")
    if not is_folder(spark, landed_path):
        reader, landed_path = reader.option("pathGlobFilter", name), folder
    return reader.parquet(landed_path)


def count_starts(
    spark: SparkSession,
    landed_path: str,
    counts_path: str,
    trigger=None,
    checkpoint: Optional[str] = None,
    files_per_batch: Optional[int] = None,
) -> StreamingQuery:
    """Keep counts of started sessions per country and hour; :func:`starts_per_hour` reads them.

    A start that arrives again, in whatever file, has the key of a known one (session, time to the
    millisecond, country) and is not counted.  Keys are kept for ever, so none is dropped for being
    late.  Each micro-batch writes the number of its new starts to a folder of its own, and a
    replayed one writes the same folder again, so a restart counts nothing twice.
    """
    starts = stream_landed(spark, landed_path, files_per_batch).where(F.col("event") == STARTED.event)
    keys = starts.select("session_id", to_millis("ts").alias("ts"), "country").dropna()

    def apply(batch: DataFrame, batch_id: int) -> None:
        hour = F.timestamp_seconds(F.floor(F.unix_seconds("ts") / 3600) * 3600)
        counts = batch.groupBy("country", hour.alias("hour")).agg(F.count("*").alias("starts"))
        counts.write.mode("overwrite").parquet(f"{counts_path.rstrip('/')}/batch={batch_id}")

    writer = (
        keys.dropDuplicates(list(STARTED.key))
        .writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint or checkpoint_in(counts_path, "starts"))
    )
    with disk_backed_state(spark):
        return _trigger(writer, trigger).start()


def starts_per_hour(spark: SparkSession, counts_path: str) -> DataFrame:
    """``country, hour, starts`` from all finished micro-batches of :func:`count_starts`."""
    counts = spark.read.schema("country string, hour timestamp, starts bigint").parquet(counts_path)
    return counts.groupBy("country", "hour").agg(F.sum("starts").alias("starts"))


def ingest_landed_events(
    spark: SparkSession,
    landed_path: str,
    raw_path: str,
    now=None,
    trigger=None,
    checkpoint: Optional[str] = None,
    files_per_batch: Optional[int] = None,
) -> StreamingQuery:
    """Load landed events, kept with their landing file and time, into the raw table.

    A micro-batch takes every Parquet file that has arrived (or ``files_per_batch``), with the
    rows of many landing files.  A key that the table has is not loaded again; a new one is loaded
    from the first landing file that carries it.  The checkpoint records finished files, so a
    restart goes on after them, and a replayed batch adds nothing.
    """
    checkpoint = checkpoint or checkpoint_in(raw_path, "landed")
    landed = stream_landed(spark, landed_path, files_per_batch)
    events = enrich(landed, audit_time(now), keep=("landed_at", "landing_file"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        # The batch is a plain read of landed files, so reading it twice is cheaper than a copy.
        finish_publishing(batch.sparkSession, raw_path, RAW_LAYOUT)
        target = read_table(batch.sparkSession, raw_path, schemas.RAW_EVENTS)
        add_rows(batch.sparkSession, raw_path, new_keys_first_file(target, batch), RAW_LAYOUT)

    dated = events.where(F.col("EVENT_DATE").isNotNull())
    writer = dated.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()


def stop_after_first_batch(query: StreamingQuery) -> None:
    """Stop a query once its first micro-batch has finished, however long that takes.

    Raises if the query ends before that.

    For a query started over input that is already complete: the file source
    takes every file present at start into its first batch, so this avoids
    waiting for the next processing-time trigger just to see no new data.
    """
    try:
        while not query.recentProgress and query.isActive:
            time.sleep(0.1)
        if query.exception() is not None:
            raise query.exception()
        if not query.recentProgress:
            raise RuntimeError(f"stream {query.name or query.id} ended before its first micro-batch")
    finally:
        query.stop()
    log.info("stream %s stopped after %d micro-batches", query.name or query.id, len(query.recentProgress))


@dataclass
class Pipeline:
    """Handles of the three maintenance streams of a pipeline run."""

    sessions: StreamingQuery
    started: StreamingQuery
    completed: StreamingQuery
    load_report: object = None
    paths: dict = field(default_factory=dict)

    @property
    def queries(self) -> list:
        return [self.sessions, self.started, self.completed]

    def drain_and_stop(self) -> None:
        """Process everything already loaded, then stop every stream."""
        for q in self.queries:
            stop_after_first_batch(q)
