"""Keyed merges of lake tables, expressed as joins.

Parquet tables have no ``MERGE INTO``, so a merge is planned as ordinary
joins: an anti join for insert-only loads; for updates, a left outer join of
target rows with the input and per-column ``when`` expressions, plus the
input rows that match nothing as inserts.  Only partitions holding a matched
target row are read and rewritten; other new rows are appended (see
``publish``).

One spec type backs every update-style merge: which keys match, whether the
incoming event date must not be older than the target's, which columns a match
overwrites and whether unmatched incoming rows are inserted.
"""

from __future__ import annotations

import functools
import logging
import operator
from dataclasses import dataclass, field
from typing import Callable, Optional

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playlake.sources.tables import Layout, add_rows, finish_publishing, publish, read_table


log = logging.getLogger("playlake.merge")

#: Hashes of keys that may be sent to all tasks, 32 MB.
SENT_HASHES = 4_000_000


class MergeConflictError(ValueError):
    """Several incoming rows would update the same target row."""


_T, _I = "t__", "i__"


def t(name: str) -> Column:
    """A target column inside a merge."""
    return F.col(f"`{_T}{name}`")


def i(name: str) -> Column:
    """An incoming column inside a merge."""
    return F.col(f"`{_I}{name}`")


def _side(df: DataFrame, prefix: str, columns=None) -> DataFrame:
    """``df`` with every column renamed ``<prefix><name>``.

    Both sides of a merge often descend from one table, so distinct names
    keep every join condition unambiguous.
    """
    cols = columns if columns is not None else df.columns
    return df.select(*[F.col(f"`{c}`").alias(f"{prefix}{c}") for c in cols])


@dataclass
class MergeSpec:
    """How incoming rows meet target rows.

    ``on``: key columns; plain equality unless ``null_safe`` (then NULL keys
    match NULL keys).  ``newer_or_same``: a partition column; when set, a match
    also needs ``i.col >= t.col``.  ``update``: a function returning
    ``{column: expression over t()/i()}`` applied on a match (``None``: matches
    change nothing).  ``insert``: whether unmatched incoming rows are inserted.
    """

    on: tuple
    null_safe: bool = False
    newer_or_same: Optional[str] = None
    update: Optional[Callable[[], dict]] = None
    insert: bool = True


@dataclass
class MergeReport:
    """What one merge did; the sizes of the table are there only if they were asked for."""

    target_rows: Optional[int] = None
    incoming_rows: int = 0
    rows_updated: int = 0
    rows_inserted: int = 0
    rows_after: Optional[int] = None
    partitions_rewritten: list = field(default_factory=list)
    partitions_removed: list = field(default_factory=list)


def match_condition(spec: MergeSpec) -> Column:
    parts = [t(k).eqNullSafe(i(k)) if spec.null_safe else t(k) == i(k) for k in spec.on]
    if spec.newer_or_same:
        parts.append(i(spec.newer_or_same) >= t(spec.newer_or_same))
    return functools.reduce(operator.and_, parts)


def _keys_equal(left: str, right: str, on, null_safe: bool) -> Column:
    def eq(k):
        a, b = F.col(f"`{left}{k}`"), F.col(f"`{right}{k}`")
        return a.eqNullSafe(b) if null_safe else a == b

    return functools.reduce(operator.and_, [eq(k) for k in on])


def unmatched_incoming(target: DataFrame, incoming: DataFrame, spec: MergeSpec) -> DataFrame:
    """Incoming rows that match no target row.

    Target keys are first reduced to one row per key (with the earliest
    partition value when the match needs ``i >= t`` on it), combined
    map-side, so a key repeated in the table costs one row and the anti join
    carries no hot key.
    """
    on = list(spec.on)
    if spec.newer_or_same:
        g = spec.newer_or_same
        per_key = target.groupBy(*on).agg(F.min(g).alias(g))
    else:
        per_key = target.select(*on).distinct()
    cond = _keys_equal(_I, _T, on, spec.null_safe)
    if spec.newer_or_same:
        cond = cond & (i(spec.newer_or_same) >= t(spec.newer_or_same))
    columns = incoming.columns
    return (
        _side(incoming, _I)
        .join(_side(per_key, _T), cond, "left_anti")
        .select(*[i(c).alias(c) for c in columns])
    )


def merged_rows(
    target: DataFrame, incoming: DataFrame, spec: MergeSpec, columns: list, inserts: DataFrame = None
) -> DataFrame:
    """Target rows after the merge, plus inserted rows, with an ``_action`` column.

    ``_action`` is ``update``, ``insert`` or ``keep``.  Target rows meet the
    incoming rows in a left outer join (so Spark's adaptive execution can
    split a skewed target partition); an incoming row that matches two
    target rows updates both.  ``inserts`` are the incoming rows that match
    nothing (computed with :func:`unmatched_incoming` when not given).

    Under plain equality a target row with a NULL key part can never match,
    so such rows bypass the join instead of all landing in the one task that
    NULL keys hash to.
    """
    target = target.select(*columns)
    incoming = incoming.select(*columns)
    if spec.insert and inserts is None:
        inserts = unmatched_incoming(target, incoming, spec)
    bypass = None
    if not spec.null_safe:
        keyed = functools.reduce(operator.and_, [F.col(k).isNotNull() for k in spec.on])
        bypass = target.where(~keyed).withColumn("_action", F.lit("keep"))
        target, incoming = target.where(keyed), incoming.where(keyed)
    tt = _side(target.withColumn("_in_t", F.lit(True)), _T)
    ii = _side(incoming.withColumn("_in_i", F.lit(True)), _I)
    joined = tt.join(ii, match_condition(spec), "left_outer")
    matched = i("_in_i").isNotNull()
    updates = spec.update() if spec.update else {}
    out = [F.when(matched, updates.get(c, t(c))).otherwise(t(c)).alias(c) for c in columns]
    action = F.when(matched, "update").otherwise("keep")
    rows = joined.select(*out, action.alias("_action"))
    if bypass is not None:
        rows = rows.unionByName(bypass)
    if spec.insert:
        rows = rows.unionByName(inserts.select(*columns).withColumn("_action", F.lit("insert")))
    return rows


def assert_single_match(target: DataFrame, incoming: DataFrame, spec: MergeSpec) -> None:
    """Fail if any target row would be matched by two or more incoming rows.

    A target row is matched twice exactly when some key's second-newest
    incoming row still satisfies the match (without a date condition: when
    the key occurs twice in the input at all).  Those second rows come from
    a per-key ``row_number`` filtered to 2, which Spark limits inside every
    task, so a key repeated many times sends at most two rows per task.  The
    few second rows are then semi-joined with the table.
    """
    on = list(spec.on)
    g = spec.newer_or_same
    keep = on + ([g] if g else [])
    order = F.col(g).desc_nulls_last() if g else F.lit(1)
    rows = incoming.select(*keep)
    if not spec.null_safe:
        rows = rows.dropna(subset=on)
    w = Window.partitionBy(*on).orderBy(order)
    second = rows.withColumn("_n", F.row_number().over(w)).where(F.col("_n") == 2).drop("_n")
    if g:
        second = second.where(F.col(g).isNotNull())
    if not second.take(1):
        return
    clash = _side(target.select(*keep), _T).join(_side(second, _I), match_condition(spec), "left_semi")
    if clash.take(1):
        raise MergeConflictError("several incoming rows match one target row; nothing was written")


def _matches(target: DataFrame, incoming: DataFrame, spec: MergeSpec, part: str) -> tuple:
    """Rows per partition of matched target rows, of incoming rows and of those to be written; the inserts
    (persisted) and their number.  Fails if a target row is matched twice."""
    assert_single_match(target, incoming, spec)
    keys = list(dict.fromkeys(list(spec.on) + [part]))
    # Target rows whose key the input carries; the input's distinct keys
    # are small, so Spark broadcasts them and only scans the table.
    related = (
        _side(target.select(*keys), _T)
        .join(_side(incoming.select(*spec.on).distinct(), _I),
              _keys_equal(_T, _I, spec.on, spec.null_safe), "left_semi")
        .select(*[t(k).alias(k) for k in keys])
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    inserts, inserted = None, 0
    try:
        ik = _side(incoming.select(*keys), _I)
        t_dates = (
            _side(related, _T).join(ik, match_condition(spec), "left_semi")
            .groupBy(t(part)).count().collect()
        )
        i_dates = ik.groupBy(i(part)).count().collect()
        # Without inserts, only input rows that match something are written.
        moved = i_dates if spec.insert else (
            ik.join(_side(related, _T), match_condition(spec), "left_semi")
            .groupBy(i(part)).count().collect()
        )
        if spec.insert:
            inserts = unmatched_incoming(related, incoming, spec).persist(StorageLevel.MEMORY_AND_DISK)
            inserted = inserts.count()
    finally:
        related.unpersist()
    return t_dates, i_dates, moved, inserts, inserted


def merge_into_table(
    spark: SparkSession,
    path: str,
    incoming: DataFrame,
    spec: MergeSpec,
    layout: Layout,
    target_from=None,
    count_table: bool = False,
) -> MergeReport:
    """Merge ``incoming`` into the partitioned table at ``path``.

    Steps: complete a publish that was stopped; check that no target row is matched twice (else nothing is
    written); find the partitions holding matched target rows; merge only
    those; publish them (clearing any that became empty) and add every other
    new row, such as inserts, as new files in its partition.  Finding matched rows joins the table's key columns
    with the (normally small) input, which Spark broadcasts when its size
    allows, so the table itself is not shuffled.

    ``target_from``: a partition value below which no target row can match
    (the caller knows it); older partitions are then not read at all.
    ``count_table``: also report the table's size before and after.
    """
    columns = layout.columns
    part = layout.partition
    finish_publishing(spark, path, layout)
    whole = read_table(spark, path, layout.schema)
    if target_from is None:
        target = whole
    else:
        target = whole.where((F.col(part) >= F.lit(target_from)) | F.col(part).isNull())
    incoming = incoming.select(*columns).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if spec.insert and target.isEmpty():
            # Nothing can match: every incoming row goes in as it is, without a join.
            t_dates, inserts = [], incoming
            i_dates = moved = incoming.groupBy(part).count().collect()
            inserted = sum(r["count"] for r in i_dates)
        else:
            t_dates, i_dates, moved, inserts, inserted = _matches(target, incoming, spec, part)
        report = MergeReport(
            target_rows=whole.count() if count_table else None,
            incoming_rows=sum(r["count"] for r in i_dates),
            rows_updated=sum(r["count"] for r in t_dates),
            rows_inserted=inserted,
        )
        # Only partitions holding a matched target row are rewritten; rows for
        # any other partition (inserts, rows moving to a new date) are added
        # as new files there.
        rewrite = {r[0] for r in t_dates}
        try:
            if rewrite or inserted or any(r["count"] for r in moved):
                values = [v for v in rewrite if v is not None]
                in_rewrite = F.col(part).isin(values) if values else F.lit(False)
                if None in rewrite:
                    in_rewrite = in_rewrite | F.col(part).isNull()
                new = merged_rows(target.where(in_rewrite), incoming, spec, columns, inserts).drop("_action")
                report.partitions_removed = publish(spark, path, new, layout, rewrite)
                report.partitions_rewritten = sorted(values)
        finally:
            if inserts is not None:
                inserts.unpersist()
        if count_table:
            report.rows_after = read_table(spark, path, layout.schema).count()
        log.warning(
            "merge into %s: incoming %d, updated %d, inserted %d, removed %s",
            path, report.incoming_rows, report.rows_updated, report.rows_inserted, report.partitions_removed,
        )
        return report
    finally:
        incoming.unpersist()


def new_keys_first_date(
    target: DataFrame,
    incoming: DataFrame,
    key: str = "UNIQUE_ID_ROW",
    date: str = "EVENT_DATE",
) -> DataFrame:
    """Dated incoming rows that an in-order, date-by-date load would insert.

    A row goes in when its key is absent from the target and it lies on the
    earliest date its key has in the input; all rows on that date go in,
    repeats included.

    Only rows of keys that occur on several dates are brought together by key.
    """
    return first_of_new_keys(target, incoming.where(F.col(date).isNotNull()), key, [date])


def first_of_new_keys(target: DataFrame, incoming: DataFrame, key: str, order: list) -> DataFrame:
    """For each key that the target lacks, all incoming rows that come first in ``order``.

    Only target keys that the input carries are looked up (a semi join that
    Spark broadcasts when the input's keys are small, so the table is scanned
    but not shuffled), and they are de-duplicated before the anti join.  A
    target without rows is not looked at.
    """
    firsts = first_of_keys(incoming.where(F.col(key).isNotNull()), key, order)
    if not target.isEmpty():
        keys = incoming.select(key).dropna().distinct()
        known = target.select(key).join(keys, key, "left_semi").distinct()
        firsts = firsts.join(known, key, "left_anti")
    return firsts.select(*incoming.columns)


def first_of_keys(rows: DataFrame, key: str, order: list) -> DataFrame:
    """For each key, all rows that come first in ``order``.

    Nearly all keys have a single place in the order, so only rows of the others are ranked.  Spark
    already drops later ones inside every task before the shuffle.
    """
    place = F.struct(*order) if len(order) > 1 else F.col(order[0])
    # A missing value comes first, but min and max pass over it.
    differ = (F.min(place) < F.max(place)) | F.bool_or(place.isNull())
    several, single = split_by_key(rows, [key], differ)
    rank = F.rank().over(Window.partitionBy(key).orderBy(*order))
    firsts = several.withColumn("_place", rank).where("_place = 1").drop("_place")
    return firsts if single is None else firsts.unionByName(single)


def split_by_key(rows: DataFrame, keys: list, together: Column) -> tuple:
    """Rows of keys that have to be looked at together, and all others.

    ``together`` is an aggregate over the rows of a key.  It is worked out for hashes of the keys, which are
    much smaller than the rows, so that rows of other keys need not be shuffled.  A key that only shares
    its hash with such a key comes along.  With too many such keys all rows do, and the others are None.
    """
    hashes = (
        rows.groupBy(F.xxhash64(*keys).alias("_hash")).agg(together.alias("_together")).where("_together").select("_hash")
    )
    if hashes.count() > SENT_HASHES:
        return rows, None
    same = F.xxhash64(*keys) == F.col("_hash")
    return rows.join(F.broadcast(hashes), same, "left_semi"), rows.join(F.broadcast(hashes), same, "left_anti")


def insert_new(target: DataFrame, incoming: DataFrame, key: str = "UNIQUE_ID_ROW") -> DataFrame:
    """Incoming rows whose key no target row has; repeats in the input all stay.

    Only target keys that occur in the input are looked up: the table's key
    column is semi-joined with the input's keys (broadcast by Spark when they
    are small, so the table is scanned but not shuffled), and the matches are
    de-duplicated before the anti join, so a key repeated in the table does
    not make a hot join partition.
    """
    keys = incoming.select(key).distinct()
    known = target.select(key).join(keys, key, "left_semi").distinct()
    return incoming.join(known, key, "left_anti").select(*incoming.columns)


def insert_into_table(
    spark: SparkSession,
    path: str,
    incoming: DataFrame,
    layout: Layout,
    key: str = "UNIQUE_ID_ROW",
    count_table: bool = False,
) -> MergeReport:
    """Add the incoming rows whose key the table lacks; its own rows never change.

    Can be repeated after a stop at any point: a part of the rows that was already in place is
    completed first, and then their keys are known.
    """
    finish_publishing(spark, path, layout)
    target = read_table(spark, path, layout.schema)
    report = MergeReport(
        target_rows=target.count() if count_table else None,
        incoming_rows=incoming.count(),
        rows_inserted=add_rows(spark, path, insert_new(target, incoming, key), layout),
    )
    if count_table:
        report.rows_after = read_table(spark, path, layout.schema).count()
    log.warning("insert into %s: incoming %d, inserted %d", path, report.incoming_rows, report.rows_inserted)
    return report


def session_merge_spec(fill_late_start: bool = False) -> MergeSpec:
    """Folded sessions into the sessions table.

    Match on ``session_id`` when the incoming date is not older; a match takes
    the end, status, update time and date.  With ``fill_late_start`` a missing
    start time and country are also filled, so a start that arrives after its
    end still reaches the table.
    """

    def update():
        cols = {
            "end_ts": i("end_ts"),
            "session_status": i("session_status"),
            "DL_UPDATE_TS": i("DL_UPDATE_TS"),
            "EVENT_DATE": i("EVENT_DATE"),
        }
        if fill_late_start:
            cols["start_ts"] = F.coalesce(t("start_ts"), i("start_ts"))
            cols["country"] = F.coalesce(t("country"), i("country"))
        return cols

    return MergeSpec(on=("session_id",), newer_or_same="EVENT_DATE", update=update, insert=True)


def update_only_spec(columns: list, key: str = "session_id", preserve=("DL_INSERT_TS",)) -> MergeSpec:
    """Matched rows take every incoming column except ``preserve``; no inserts.

    Preserved columns are compared by whole name, and an incoming NULL still
    overwrites the target value.
    """
    keep = set(preserve)

    def update():
        return {c: i(c) for c in columns if c not in keep}

    return MergeSpec(on=(key,), update=update, insert=False)


def start_events_spec() -> MergeSpec:
    """Start events: a match sets country, start time and update time."""

    def update():
        return {"country": i("country"), "start_ts": i("start_ts"), "DL_UPDATE_TS": i("DL_UPDATE_TS")}

    return MergeSpec(on=("session_id",), update=update, insert=True)


def end_events_spec() -> MergeSpec:
    """End events: a match sets end time, completed status and update time."""

    def update():
        return {
            "end_ts": i("end_ts"),
            "session_status": F.lit(1).cast("int"),
            "DL_UPDATE_TS": i("DL_UPDATE_TS"),
        }

    return MergeSpec(on=("session_id",), update=update, insert=True)


def session_upsert_spec(columns: list) -> MergeSpec:
    """Cumulative session rows replace the row of the same player and session.

    Used by the streaming fold, whose every emitted row already holds the fold
    of all events seen so far; NULL keys match NULL keys so a session with a
    missing id is still one row.
    """

    def update():
        return {c: i(c) for c in columns if c != "DL_INSERT_TS"}

    return MergeSpec(on=("player_id", "session_id"), null_safe=True, update=update, insert=True)
