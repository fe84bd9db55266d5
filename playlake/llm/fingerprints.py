"""Near copies by 64-bit fingerprints that differ in few bits.

A fingerprint is mapped to the numbers of set bits in its segments.  The Manhattan distance of two
such points is never greater than the number of bits in which the fingerprints differ, so only
points within the greatest distance allowed can belong to linked fingerprints.

Those are found on a grid.  The coordinates lie in groups.  Points at a distance of at most three
agree in all but three groups, so each point enters one cell for each choice of the other groups,
and every pair in question meets in a cell.  There the distance is checked, and then the bits.
A cell gives only as many links as are needed to connect what it connects, not all its pairs.

A cell with too many points, as a huge group of near copies makes, is left out and its points go to
a finer grid: single bits as segments, and more groups.  In the finest one a cell can't be too full.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.llm.batches import map_parts, written
from playlake.llm.components import connect

SHINGLE_WORDS = 3
SEED = 42
#: Fingerprints are linked if they differ in at most this many bits.
BITS = 3
#: Most points of a cell.
FULL = 4096
#: Bits of a segment and number of groups, from the first grid to the finest.  In the last one
#: three of sixteen groups are free, which leaves 12 bits, or 4096 fingerprints.
GRIDS = [(2, 6), (1, 8), (1, 12), (1, 16)]
#: Hashes whose bits are counted at once.
COUNTED = 1 << 16
#: Points compared at once with all others of a cell.
TOGETHER = 64

EVEN = np.uint64(0x5555555555555555)
ONE = np.uint64(1)
MIXERS = [np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)]


def fingerprint(text: bytes | None) -> int:
    """Each bit is set if it is in over half of the hashes of the text's shingles."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = [end - 1 for end in accumulate(len(word) + 1 for word in words)]
    starts = [0, *(end + 1 for end in ends[:-1])]
    last = ends[min(SHINGLE_WORDS, len(words)) - 1 :]
    shingles = map(joined.__getitem__, map(slice, starts, last))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64, len(last))
    counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), COUNTED):
        some = hashes[start : start + COUNTED].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(some, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.uint64)[0])


def segment_counts(fingerprints: np.ndarray, width: int) -> np.ndarray:
    """The numbers of set bits in all segments, each written as so many ones from its lowest bit.

    In this form the bits in which two results differ are the points' Manhattan distance.
    """
    if width == 1:
        return fingerprints
    first, second = fingerprints & EVEN, (fingerprints >> ONE) & EVEN
    return first | second | ((first & second) << ONE)


def grid_cells(fingerprints: np.ndarray, width: int, groups: int) -> np.ndarray:
    """One row of cells for each choice of groups that may not differ."""
    counts = segment_counts(fingerprints, width)
    edges = [64 // width * k // groups * width for k in range(groups + 1)]
    masks = [(1 << end) - (1 << start) for start, end in zip(edges, edges[1:])]
    cells = []
    for number, chosen in enumerate(combinations(masks, groups - BITS)):
        own = (counts & np.uint64(sum(chosen))) + np.uint64(number * int(MIXERS[1]) % (1 << 64))
        own = (own ^ (own >> np.uint64(32))) * MIXERS[0]
        cells.append(own ^ (own >> np.uint64(29)))
    return np.stack(cells)


def near(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Whether fingerprints are linked: first the bound, then the bits where it allows a link."""
    distance = np.bitwise_count(segment_counts(first, 2) ^ segment_counts(second, 2))
    return (distance <= BITS) & (np.bitwise_count(first ^ second) <= BITS)


def connecting_links(members: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links from one member to all others that links within ``members`` lead to."""
    while len(members) > 1:
        leader, front, members = members[0], members[:1], members[1:]
        while len(front) and len(members):
            reached = np.zeros(len(members), bool)
            for start in range(0, len(front), TOGETHER):
                reached |= near(members[:, None], front[None, start : start + TOGETHER]).any(axis=1)
            front, members = members[reached], members[~reached]
            yield np.full(len(front), leader), front


def links_in_cells(cells: np.ndarray, members: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links within cells, whose members follow one another."""
    found = []
    starts = np.flatnonzero(np.diff(cells, prepend=~cells[:1]))
    sizes = np.diff(starts, append=len(cells))
    for size in (2, 3):  # nearly all cells; taken together
        at = starts[sizes == size]
        for i, j in combinations(range(size), 2):
            linked = near(members[at + i], members[at + j])
            found.append((members[at + i][linked], members[at + j][linked]))
    for start, size in zip(starts[sizes > 3], sizes[sizes > 3], strict=True):
        found += connecting_links(members[start : start + size])
    return tuple(np.concatenate([np.empty(0, np.uint64), *(x[k] for x in found)]) for k in (0, 1))


def linked_in(cells: DataFrame) -> DataFrame:
    """Links ``a, b`` that connect the members of each cell."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = np.empty((2, 0), np.uint64)
        for batch in batches:
            if not batch.num_rows:
                continue
            new = [batch.column(k).to_numpy().view(np.uint64) for k in (0, 1)]
            rows = np.concatenate([rest, np.stack(new)], axis=1)
            # The last cell may go on in the next batch.
            whole = int(np.searchsorted(rows[0].view(np.int64), rows[0].view(np.int64)[-1]))
            yield as_links(*links_in_cells(*rows[:, :whole]))
            rest = rows[:, whole:]
        yield as_links(*links_in_cells(*rest))

    def as_links(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    ordered = cells.repartition("cell").sortWithinPartitions("cell", "fingerprint")
    return ordered.mapInArrow(run, "a long, b long").distinct()


def fingerprint_links(fingerprints: DataFrame) -> DataFrame:
    """Links ``a, b`` that connect all of the distinct ``fingerprint`` values that are linked."""
    found = []
    for width, groups in GRIDS:

        def cells_of(part: pa.RecordBatch, width=width, groups=groups) -> dict[str, list]:
            values = part.column(0).to_numpy()
            cells = grid_cells(values.view(np.uint64), width, groups)
            return {"cell": pa.array(cells.ravel().view(np.int64)), "fingerprint": np.tile(values, len(cells))}

        cells = map_parts(fingerprints, [F.col("fingerprint")], cells_of, "cell long, fingerprint long")
        if (width, groups) == GRIDS[-1]:
            return union([*found, linked_in(cells)])
        full = written(cells.groupBy("cell").count().where(F.col("count") > FULL).select("cell"))
        if not full.limit(1).count():
            return union([*found, linked_in(cells)])
        found.append(written(linked_in(cells.join(full, "cell", "left_anti"))))
        fingerprints = written(cells.join(full, "cell", "left_semi").select("fingerprint").distinct())


def union(tables: list[DataFrame]) -> DataFrame:
    together = tables[0]
    for table in tables[1:]:
        together = together.union(table)
    return together


def link_fingerprints(documents: DataFrame) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``documents``.

    ``fingerprint`` is the fingerprint of the text's shingles of three words as 16 hexadecimal
    digits, and ``component_id`` the smallest ``doc_id`` that links lead to, itself included.  A
    text of fewer words is one shingle.  One without words, or a null one, has fingerprint zero
    and is linked like any other.  Repeated rows are copies.  A row without a ``doc_id`` counts as
    a text; its component is null only if all texts connected with it have none.  An empty table gives no
    rows.  Columns other than ``doc_id`` and ``text`` are not read.
    """

    def run(part: pa.RecordBatch) -> dict[str, list]:
        made = np.array([fingerprint(text) for text in part.column(1).to_pylist()], np.uint64)
        return {"doc_id": part.column(0), "fingerprint": pa.array(made.view(np.int64))}

    columns = [F.col("doc_id").cast("long"), F.col("text").cast("binary")]
    rows = written(map_parts(documents, columns, run, "doc_id long, fingerprint long"))
    # Exact copies are one fingerprint from here on.
    distinct = written(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first")))
    names = connect(written(fingerprint_links(distinct))).withColumnRenamed("node", "fingerprint")
    linked = distinct.join(names, "fingerprint")
    smallest = linked.groupBy("component").agg(F.min("first").alias("component_id"))
    moved = linked.join(smallest, "component").select("fingerprint", "component_id")
    known = distinct.join(moved, "fingerprint", "left").select(
        "fingerprint", F.coalesce("component_id", "first").alias("component_id")
    )
    return rows.join(known, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
