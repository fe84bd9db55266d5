"""Benchmark passages in training documents, found with an index for each shard.

A shard is a batch of documents.  Its words are numbered by the benchmark's vocabulary;
stretches in which a benchmark phrase could lie are put into an FM-index, all phrases are
searched in it at once, and the places found are merged into the spans to remove.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.llm.batches import map_parts, map_rows, with_texts
from playlake.llm.fm_index import FmIndex, expand

#: Words in a phrase; a shorter benchmark text is one phrase.
PHRASE_WORDS = 10
#: Benchmark words that are searched, and sent to the executors, at once.
BLOCK_WORDS = 2_000_000

#: ASCII letters (lower-cased), digits and all bytes of other characters; the rest parts words.
WORD_BYTES = bytes(
    b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower()
)
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(WORD_BYTES).split()


@dataclass(frozen=True)
class Phrases:
    """Numbered words, and the distinct phrases of each length with the items they are from."""

    numbers: dict[bytes, int]
    tables: list[tuple[np.ndarray, np.ndarray, np.ndarray]]  # phrases, first item, items
    items: list[str]
    shortest: int


def number_phrases(texts: list[tuple[str, list[bytes]]]) -> Phrases:
    numbers: dict[bytes, int] = {}
    by_length: dict[int, dict[tuple[int, ...], set[int]]] = {}
    items = sorted({item for item, _ in texts})
    place = {item: k for k, item in enumerate(items)}
    for item, words in texts:
        row = [numbers.setdefault(word, len(numbers) + 1) for word in words]
        length = min(len(row), PHRASE_WORDS)
        for start in range(len(row) - length + 1):
            phrase = tuple(row[start : start + length])
            by_length.setdefault(length, {}).setdefault(phrase, set()).add(place[item])
    tables = []
    for phrases in by_length.values():
        owners = [sorted(found) for found in phrases.values()]
        first = np.concatenate([[0], np.cumsum([len(found) for found in owners])])
        tables.append((np.array(list(phrases)), first, np.concatenate(owners)))
    return Phrases(numbers, tables, items, min(by_length, default=0))


def phrase_blocks(benchmark: DataFrame) -> Iterator[Phrases]:
    """The benchmark's phrases in blocks of at most ``BLOCK_WORDS`` words or one text."""
    block, size = [], 0
    for item, text in benchmark.select("item_id", "text").toLocalIterator():
        if words := words_of(text):
            if block and size + len(words) > BLOCK_WORDS:
                yield number_phrases(block)
                block, size = [], 0
            block.append((str(item), words))
            size += len(words)
    if block:
        yield number_phrases(block)


@dataclass
class Hits:
    """What was found in one document: word spans without overlaps, and items."""

    n_words: int
    spans: list[tuple[int, int]]
    items: list[str]


def search_texts(texts: list[str | None], phrases: Phrases) -> list[Hits]:
    """Benchmark phrases in the texts of one shard."""
    find = phrases.numbers.get
    rows = [[find(word, 0) for word in words_of(text)] for text in texts]
    found = [Hits(len(row), [], []) for row in rows]
    sizes = np.array([len(row) + 1 for row in rows])
    begins = np.cumsum(sizes) - sizes
    numbers = np.zeros(int(sizes.sum()), np.int64)
    for begin, row in zip(begins, rows, strict=True):
        numbers[begin : begin + len(row)] = row

    edges = np.diff((numbers > 0).astype(np.int8), prepend=0, append=0)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    long_enough = ends - starts >= phrases.shortest
    # Each stretch keeps the 0 behind it.
    places, _ = expand(starts[long_enough], ends[long_enough] + 1)
    if not len(places):
        return found

    index = FmIndex(numbers[places])
    cover = np.zeros(len(numbers) + 1, np.int64)
    for table, first_item, items in phrases.tables:
        which, first, last = index.search(table)
        suffixes, source = expand(first, last)
        at = places[index.locate(suffixes)]
        np.add.at(cover, at, 1)
        np.add.at(cover, at + table.shape[1], -1)
        document = np.searchsorted(begins, at, side="right") - 1
        pairs = np.unique(document * len(table) + which[source])
        phrase = pairs % len(table)
        owned, pair = expand(first_item[phrase], first_item[phrase + 1])
        for key in np.unique(pairs[pair] // len(table) * len(phrases.items) + items[owned]):
            document, item = divmod(int(key), len(phrases.items))
            found[document].items.append(phrases.items[item])

    edges = np.diff((np.cumsum(cover) > 0).astype(np.int8), prepend=0)
    for start, end in zip(np.flatnonzero(edges == 1), np.flatnonzero(edges == -1), strict=True):
        document = int(np.searchsorted(begins, start, side="right")) - 1
        begin = int(begins[document])
        found[document].spans.append((int(start) - begin, int(end) - begin))
    return found


def cut_words(text: str, spans: list[tuple[int, int]]) -> str:
    """The text without the words in the spans and what lies between them."""
    words = [match.span() for match in WORD.finditer(text)]
    pieces, at = [], 0
    for start, end in spans:
        pieces.append(text[at : words[start][0]])
        at = words[end - 1][1]
    return "".join([*pieces, text[at:]])


def united(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The spans in order, with those that meet or overlap merged."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(out[-1][1], end)
        else:
            out.append((start, end))
    return out


def with_last(blocks: Iterator[Phrases]) -> Iterator[tuple[Phrases, bool]]:
    """Each block and whether it is the last one; without blocks, an empty one."""
    block = next(blocks, None) or number_phrases([])
    for following in blocks:
        yield block, False
        block = following
    yield block, True


FOUND = "doc_id long, n_words long, spans array<struct<start:int,end:int>>, items array<string>"


def find_contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark passages in every document.

    Returns ``doc_id, n_words, spans, items``: the word count, the spans of words (from 0, end
    not included) that lie in a benchmark phrase, and the ids of the benchmark texts concerned,
    as text.  A null text has no words.  Repeated rows give repeated results; equal or null item
    ids count as one item; an empty benchmark finds nothing, an empty table gives no rows.  Only
    ``doc_id`` and ``text`` are read, and ``item_id`` and ``text`` of the benchmark.

    Each further block of a benchmark over ``BLOCK_WORDS`` words is one more pass, which starts
    from the checkpoint of the pass before it.
    """
    context = documents.sparkSession.sparkContext
    state = documents.select(
        F.col("doc_id").cast("long"),
        "text",
        F.lit(None).cast("array<struct<start:int,end:int>>").alias("spans"),
        F.lit(None).cast("array<string>").alias("items"),
    )
    for phrases, is_last in with_last(phrase_blocks(benchmark)):
        shared = context.broadcast(phrases)

        def search(part: pa.RecordBatch, shared=shared, is_last=is_last) -> dict[str, list]:
            texts, spans, items = (part.column(k).to_pylist() for k in (1, 2, 3))
            hits = search_texts(texts, shared.value)
            for hit, more_spans, more_items in zip(hits, spans, items, strict=True):
                if more_spans or more_items:
                    hit.spans = united(hit.spans + [(x["start"], x["end"]) for x in more_spans])
                    hit.items = sorted({*hit.items, *more_items})
            columns = {
                "doc_id": part.column(0),
                "n_words": [hit.n_words for hit in hits],
                "spans": [[{"start": a, "end": b} for a, b in hit.spans] for hit in hits],
                "items": [hit.items for hit in hits],
            }
            return columns if is_last else columns | {"text": texts}

        columns = [F.col(name) for name in ("doc_id", "text", "spans", "items")]
        state = map_parts(state, columns, search, FOUND + ", text string" * (not is_last))
        if not is_last:
            state = state.checkpoint()
    return state


def remove_contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` without the passages of the benchmark; all columns and rows stay.

    The words of a passage are cut out with what lies between them.  Null and clean texts stay
    as they are.  Of a benchmark over ``BLOCK_WORDS`` words, the spans of all blocks are collected
    on the original text and cut at the end.
    """
    context = documents.sparkSession.sparkContext
    spans_name = "spans"
    while spans_name in map(str.lower, documents.columns):
        spans_name += "_"
    no_spans = F.lit(None).cast("array<struct<start:int,end:int>>")
    state = documents.withColumn(spans_name, no_spans)
    for phrases, is_last in with_last(phrase_blocks(benchmark)):
        shared = context.broadcast(phrases)

        def search(part: pa.RecordBatch, shared=shared, is_last=is_last) -> pa.RecordBatch:
            texts = part.column("text").to_pylist()
            spans = [
                united(hit.spans + [(x["start"], x["end"]) for x in before or ()])
                for hit, before in zip(
                    search_texts(texts, shared.value), part.column(spans_name).to_pylist(), strict=True
                )
            ]
            if is_last:
                pairs = zip(texts, spans, strict=True)
                return with_texts(part, [cut_words(text, x) if x else text for text, x in pairs])
            rows = [[{"start": a, "end": b} for a, b in x] for x in spans]
            k = part.schema.get_field_index(spans_name)
            column = pa.array(rows, part.schema.field(k).type)
            return pa.RecordBatch.from_arrays(
                [*part.columns[:k], column, *part.columns[k + 1 :]], schema=part.schema
            )

        state = map_rows(state, search)
        if not is_last:
            state = state.checkpoint()
    return state.drop(spans_name)
