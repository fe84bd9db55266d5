"""Ranked search for texts by their terms, reading impact-sorted lists without random access.

The documents lie in shards.  In a shard each asked term has a list of the documents that hold
it, the greatest impact on the score first.  A search reads the lists of its terms side by side.
What a document has collected so far is the lower end of its score; what the unread part of the
other lists could still add makes the upper end.  Reading goes on until no document whose upper
end reaches the best ones has an open score, so membership, ties and scores are all exact.  The
best documents of the shards are then merged.

Scores are integers.  A term's weight is ``floor(1000 * ln((2N + 2) / (2df + 1)))``, with N the
documents that have terms and df those with this one.  It is multiplied by
``10**9 * tf // (1000 * tf + 20 * m)``, where ``m`` is ``50 + 50 * n * N // L``: 100 for a document
of average length, by its n terms and all L.
"""

from __future__ import annotations

import math
from collections import defaultdict
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlake.llm.batches import map_parts, written

#: Maps ASCII letters to lower case and every other ASCII character but digits to a space.
TERM_BYTES = bytes(
    ord(chr(c).lower()) if c > 127 or chr(c).isalnum() else 32 for c in range(128)
) + bytes(range(128, 256))
#: Terms of items that are searched in one pass over the documents.
TOGETHER = 1_000_000
#: Terms that the documents of a shard have, repeats included, on average.
SHARD_TERMS = 4_000_000
#: Documents read from each list at first; each further read takes four times as many.
FIRST_READ = 256
#: Groups in which the best documents of many shards are merged before the last merge.
MERGERS = 64
#: Stands for a term in the row that describes a part's documents.
HEADER = -1


def terms_of(text: bytes | None) -> list[bytes]:
    """Runs of letters, digits and characters beyond ASCII, with A-Z in lower case."""
    return (text or b"").translate(TERM_BYTES).split()


def asked_terms(items: DataFrame) -> DataFrame:
    """Distinct ``item_id, term``."""

    def run(part: pa.RecordBatch) -> dict[str, list]:
        terms = [list(set(terms_of(text))) for text in part.column(1).to_pylist()]
        owners = np.repeat(np.arange(len(terms)), [*map(len, terms)])
        return {"item_id": part.column(0).take(pa.array(owners)), "term": [*chain(*terms)]}

    kind = items.schema["item_id"].dataType.simpleString()
    columns = [F.col("item_id"), F.col("text").cast("binary")]
    return map_parts(items, columns, run, f"item_id {kind}, term binary").distinct()


def term_lists(documents: DataFrame, terms: list[bytes]) -> DataFrame:
    """``part, term, n_docs, n_terms, docs, counts``: which documents of a part hold which terms.

    ``term`` is a position in ``terms``; ``docs`` and ``counts`` hold positions in the part and
    occurrences as 32-bit integers.  One more row for each part has the ids and numbers of terms
    of its documents as 64-bit integers.
    """
    asked = documents.sparkSession.sparkContext.broadcast(pa.array(terms, pa.binary()))

    def run(part: pa.RecordBatch) -> dict[str, list]:
        words = [terms_of(text) for text in part.column(2).to_pylist()]
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        found = pc.index_in(pa.array(chain(*words), pa.binary()), value_set=asked.value)
        known = found.is_valid().to_numpy(zero_copy_only=False)
        owner = np.repeat(np.arange(len(words)), sizes)[known]
        place = found.drop_null().to_numpy().astype(np.int64) * len(words) + owner
        place, counts = np.unique(place, return_counts=True)
        term, docs = np.divmod(place, len(words))
        starts = np.flatnonzero(np.diff(term, prepend=-1))
        lists = [np.split(x.astype(np.int32), starts[1:]) if len(x) else [] for x in (docs, counts)]
        ids = part.column(1).to_numpy(zero_copy_only=False).astype(np.int64)
        return {
            "part": [part.column(0)[0].as_py()] * (len(starts) + 1),
            "term": [HEADER, *term[starts].tolist()],
            "n_docs": [int((sizes > 0).sum()), *map(len, lists[0])],
            "n_terms": [int(sizes.sum())] + [0] * len(starts),
            "docs": [ids.tobytes(), *(x.tobytes() for x in lists[0])],
            "counts": [sizes.tobytes(), *(x.tobytes() for x in lists[1])],
        }

    columns = [F.monotonically_increasing_id(), F.col("doc_id").cast("long"), F.col("text").cast("binary")]
    schema = "part long, term int, n_docs long, n_terms long, docs binary, counts binary"
    return map_parts(documents.where("doc_id is not null"), columns, run, schema)


def best_documents(
    lists: list[tuple[np.ndarray, np.ndarray]], ids: np.ndarray, results: int
) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the best documents, given ``(documents, impacts)`` for each term.

    Each list has the greatest impact first.  Equal scores go by id.
    """
    low = np.zeros(len(ids), np.int64)
    read = [0] * len(lists)
    step = FIRST_READ
    while True:
        for k, (docs, impacts) in enumerate(lists):
            new = slice(read[k], read[k] + step)
            low[docs[new]] += impacts[new]
            read[k] = min(read[k] + step, len(docs))
        # A document may still get the next impact of every list that has not named it.
        ahead = [int(x[1][at]) if at < len(x[1]) else 0 for x, at in zip(lists, read, strict=True)]
        high = low + sum(ahead)
        for (docs, _), at, impact in zip(lists, read, ahead, strict=True):
            if impact:
                high[docs[:at]] -= impact
        least = int(np.partition(low, -results)[-results]) if len(low) > results else 0
        least = max(least, 1)
        if not np.any((high >= least) & (high > low)):
            found = np.flatnonzero(low >= least)
            order = np.lexsort((ids[found], -low[found]))[:results]
            return ids[found[order]], low[found[order]]
        step *= 4


def impact_lists(
    shard: pa.Table, weights: np.ndarray, n_docs: int, n_terms: int
) -> tuple[dict[int, tuple[np.ndarray, np.ndarray]], np.ndarray]:
    """For each term the shard's documents by falling impact, and the documents' ids."""
    rows = [shard.column(name).to_pylist() for name in ("part", "term", "docs", "counts")]
    ids, lengths, first = [np.empty(0, np.int64)], [], {}
    for part, term, docs, counts in zip(*rows, strict=True):
        if term == HEADER:
            first[part] = len(lengths)
            ids.append(np.frombuffer(docs, np.int64))
            # Python's integers, since the product may be greater than 64 bits.
            lengths += [50 + 50 * n * n_docs // max(n_terms, 1) for n in np.frombuffer(counts, np.int64).tolist()]
    lengths = np.array(lengths, np.int64)
    found = defaultdict(list)
    for part, term, docs, counts in zip(*rows, strict=True):
        if term != HEADER:
            found[term].append((np.frombuffer(docs, np.int32) + first[part], np.frombuffer(counts, np.int32)))
    lists = {}
    for term, several in found.items():
        docs = np.concatenate([x[0] for x in several]).astype(np.int64)
        counts = np.concatenate([x[1] for x in several]).astype(np.int64)
        impacts = weights[term] * (10**9 * counts // (1000 * counts + 20 * lengths[docs]))
        order = np.argsort(-impacts, kind="stable")
        lists[term] = docs[order], impacts[order]
    return lists, np.concatenate(ids)


def search_shards(index: DataFrame, items: dict, terms: list[bytes], kind: str, results: int) -> DataFrame:
    """``item_id, doc_id, score`` of each shard's best documents for each item."""
    spark = index.sparkSession
    # One row for each asked term, and one for all documents.
    totals = {row.term: row for row in index.groupBy("term").agg(
        F.sum("n_docs").alias("n_docs"), F.sum("n_terms").alias("n_terms")).collect()}
    n_docs, n_terms = (totals[HEADER].n_docs, totals[HEADER].n_terms) if totals else (0, 0)
    weights = np.zeros(len(terms), np.int64)
    for term, row in totals.items():
        if term != HEADER:
            weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * row.n_docs + 1)))
    asked = spark.sparkContext.broadcast((list(items.items()), weights))
    item_kind = spark.createDataFrame([], f"item_id {kind}")

    def search(shard: pa.Table) -> pa.Table:
        asked_items, weight = asked.value
        lists, ids = impact_lists(shard, weight, n_docs, n_terms)
        found = []
        for number, (_, wanted) in enumerate(asked_items):
            own = [lists[term] for term in wanted if term in lists]
            if own:
                docs, scores = best_documents(own, ids, results)
                found.append((np.full(len(docs), number), docs, scores))
        number, docs, scores = (
            np.concatenate([np.empty(0, np.int64), *(x[k] for x in found)]) for k in range(3)
        )
        names = pa.array([item for item, _ in asked_items], item_type)
        return pa.table({"item_id": names.take(pa.array(number)), "doc_id": docs, "score": scores})

    from pyspark.sql.pandas.types import to_arrow_type

    item_type = to_arrow_type(item_kind.schema["item_id"].dataType)
    shard = F.pmod(F.xxhash64("part"), F.lit(n_terms // SHARD_TERMS + 1))
    return (
        index.withColumn("shard", shard)
        .groupBy("shard")
        .applyInArrow(search, f"item_id {kind}, doc_id long, score long")
    )


def ranked(found: DataFrame, results: int, *groups: str) -> DataFrame:
    """The best rows of each group, with their ``rank``."""
    order = Window.partitionBy("item_id", *groups).orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= results)


def search_texts(documents: DataFrame, items: DataFrame, results: int = 50) -> DataFrame:
    """``item_id, rank, doc_id, score``: each item's best documents, the best first.

    Reads ``doc_id, text`` and ``item_id, text``.  Only scores above 0 count; equal ones go by
    ``doc_id``.  Each row of ``documents`` is a document, also if it repeats another; rows without
    a ``doc_id`` take no part.  Rows with the same ``item_id`` are one item with the terms of all,
    and so are those without one.  Null or empty texts have no terms: such documents are not
    found, such items find nothing, and empty tables give no rows.
    """
    kind = items.schema["item_id"].dataType.simpleString()
    asked = written(asked_terms(items))
    passes = asked.count() // TOGETHER + 1
    found = []
    for number in range(passes):
        rows = asked.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == number).collect()
        terms = sorted({bytes(row.term) for row in rows})
        places = {term: place for place, term in enumerate(terms)}
        own = defaultdict(list)
        for row in rows:
            own[row.item_id].append(places[bytes(row.term)])
        index = written(term_lists(documents, terms))
        found.append(search_shards(index, own, terms, kind, results))
    together = found[0]
    for more in found[1:]:
        together = together.union(more)
    # Many shards are merged in two steps, so that no task gets all results of an item.
    some = ranked(together.withColumn("merger", F.pmod(F.xxhash64("doc_id"), F.lit(MERGERS))), results, "merger")
    return ranked(some.drop("rank", "merger"), results).select("item_id", "rank", "doc_id", "score")
