"""Variant spellings of words, by blocked products of letter counts.

One inserted, deleted or replaced letter changes the letter counts of a word by a squared distance
of one or two.  The squared distances of many words to many others come from one matrix product of
their letter counts, taken over words of equal and adjacent lengths.  Only pairs within two are
compared letter by letter.

To keep the products small, the alphabet is cut into four parts.  One edit changes the counts of at
most two parts, so two words in question agree in the counts of two parts at least.  Each word
enters one cell for each choice of two parts, and products are taken within cells.  A cell with very
many words is dealt in blocks, each pair of which is a cell of its own.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.llm.batches import map_parts, written

#: Words have this many letters at least, and this many occurrences.
LETTERS = 7
OCCURRENCES = 2
#: A form occurs this many times as often as the words it stands for.
OFTENER = 10
#: Most words of a cell, and words whose distances to others are taken at once.
BLOCK = 20_000
ROWS = 256
#: Words up to this length are compared many pairs at a time.
SHORT = 48
PARTS = 4

#: Latin letters of texts as bytes: A-Z in lower case, others but U+00C0 to U+00FF as spaces.
LETTER_BYTES = bytes(
    ord(chr(c).lower()) if c < 128 and chr(c).isalpha() else c if c >= 0xC0 else 32 for c in range(256)
)
#: The common letters first, so that dealing them out in turn makes equal parts.
BY_FREQUENCY = b"etaoinshrdlucmfwypvbgkjqxz"
PART_OF = np.arange(256) % PARTS
PART_OF[np.frombuffer(BY_FREQUENCY, np.uint8)] = np.arange(26) % PARTS
#: A column of the letter counts for each letter.
COLUMN_OF = np.maximum(np.arange(256) - 0xC0 + 26, 0)
COLUMN_OF[ord("a") : ord("z") + 1] = np.arange(26)
COLUMNS = 26 + 64
DRAWS = np.random.default_rng(7).integers(1, 1 << 62, 256, np.int64) | 1


def words_of(text: str | None) -> list[bytes]:
    """Maximal runs of Latin letters that may be words, in Latin-1."""
    runs = (text or "").encode("latin-1", "replace").translate(LETTER_BYTES).split()
    return [run for run in runs if len(run) >= LETTERS]


def count_words(documents: DataFrame) -> DataFrame:
    """``word, n`` for every word with enough letters and occurrences in all texts."""

    def run(part: pa.RecordBatch) -> dict[str, list]:
        counts: Counter = Counter()
        for text in part.column(0).to_pylist():
            counts.update(words_of(text))
        return {"word": [word.decode("latin-1") for word in counts], "n": [*counts.values()]}

    found = map_parts(documents, [F.col("text")], run, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= OCCURRENCES)


def letters_of(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All letters of the words, and the words they belong to."""
    owners = np.repeat(np.arange(len(words)), [*map(len, words)])
    return np.frombuffer(b"".join(words), np.uint8), owners


def part_keys(words: list[bytes]) -> np.ndarray:
    """A number for the letter counts of each part of the alphabet (row) in each word."""
    letters, owners = letters_of(words)
    keys = np.zeros((PARTS, len(words)), np.int64)
    np.add.at(keys, (PART_OF[letters], owners), DRAWS[letters])
    return keys


def cell_words(words: DataFrame) -> DataFrame:
    """``cell, choice, word, n``: every word once for each choice of parts."""

    def run(part: pa.RecordBatch) -> dict[str, list]:
        keys = part_keys([word.encode("latin-1") for word in part.column(0).to_pylist()])
        pairs = [*combinations(range(PARTS), 2)]
        cells = [(keys[i] * DRAWS[0] + keys[j]) * DRAWS[1] + k for k, (i, j) in enumerate(pairs)]
        return {
            "cell": pa.array(np.concatenate(cells)),
            "choice": np.repeat(np.arange(len(pairs)), part.num_rows),
            "word": pa.concat_arrays([part.column(0)] * len(pairs)),
            "n": pa.concat_arrays([part.column(1)] * len(pairs)),
        }

    columns = [F.col("word"), F.col("n")]
    return map_parts(words, columns, run, "cell long, choice int, word string, n long")


def in_blocks(cells: DataFrame) -> DataFrame:
    """``cells`` with ``first, second``: the blocks that are compared there.

    A cell of up to ``BLOCK`` words is one block.  The words of a larger one are dealt out, and each
    pair of its blocks is compared apart, in a task of its own if need be.
    """
    large = cells.groupBy("cell").count().where(F.col("count") > BLOCK)
    large = written(large.select("cell", (F.col("count") / BLOCK).cast("int").alias("last")))
    whole = F.lit(0)
    if not large.limit(1).count():
        return cells.select("*", whole.alias("first"), whole.alias("second"), whole.alias("block"))
    dealt = cells.join(large, "cell", "left").withColumn("last", F.coalesce("last", whole))
    own = F.pmod(F.xxhash64("word"), F.col("last") + 1).cast("int")
    others = F.explode(F.sequence(whole, F.col("last"))).alias("other")
    met = dealt.select("*", own.alias("block"), others)
    first, second = F.least("block", "other"), F.greatest("block", "other")
    return met.select(*cells.columns, first.alias("first"), second.alias("second"), "block")


def letter_counts(words: list[bytes]) -> np.ndarray:
    letters, owners = letters_of(words)
    place = owners * COLUMNS + COLUMN_OF[letters]
    counts = np.bincount(place, minlength=len(words) * COLUMNS).reshape(-1, COLUMNS)
    # Sums of squares beyond 24 bits need the longer form.
    return counts.astype(np.float32 if max(map(len, words)) < 4096 else np.float64)


def one_edit(first: bytes, second: bytes) -> bool:
    """Whether exactly one inserted, deleted or replaced letter leads from one word to the other."""
    if len(first) > len(second):
        first, second = second, first
    if first == second or len(second) - len(first) > 1:
        return False
    same = next((k for k, (a, b) in enumerate(zip(first, second)) if a != b), len(first))
    return first[same + (len(first) == len(second)) :] == second[same + 1 :]


class Cell:
    """Words that are compared with each other, the shortest first."""

    def __init__(self, words: list[bytes], blocks: np.ndarray, apart: bool, choice: int) -> None:
        """With ``apart`` only words of different blocks are compared."""
        order = sorted(range(len(words)), key=lambda k: len(words[k]))
        self.order = np.array(order)
        self.words = [words[k] for k in order]
        self.blocks, self.apart = blocks[self.order], apart
        self.lengths = np.array([*map(len, self.words)])
        self.counts = letter_counts(self.words)
        self.squares = (self.counts**2).sum(axis=1)
        self.choice = choice
        self.short = int(np.searchsorted(self.lengths, SHORT, "right"))
        if self.short:
            width = int(self.lengths[self.short - 1])
            some = self.words[: self.short]
            self.left = letters_in_rows([word.ljust(width, b"\0") for word in some], width)
            self.right = letters_in_rows([word.rjust(width, b"\0") for word in some], width)

    def alike(self, start: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of one of the next ``ROWS`` words and a later one within a squared distance of two."""
        end = min(start + ROWS, len(self.words))
        last = int(np.searchsorted(self.lengths, self.lengths[end - 1] + 1, "right"))
        distance = self.counts[start:end] @ self.counts[start:last].T
        distance *= -2
        distance += self.squares[start:end, None]
        distance += self.squares[None, start:last]
        i, j = np.nonzero((distance > 0.5) & (distance < 2.5))
        later = j > i
        i, j = i[later] + start, j[later] + start
        # One edit keeps the length with two changed counts, or changes it with one.
        fits = self.lengths[j] - self.lengths[i] == (distance[i - start, j - start] < 1.5)
        return i[fits], j[fits]

    def near_pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of near words, as places in the words given."""
        found = [(np.empty(0, np.int64), np.empty(0, np.int64))]
        for start in range(0, len(self.words), ROWS):
            i, j = self.alike(start)
            if self.apart:
                other = self.blocks[i] != self.blocks[j]
                i, j = i[other], j[other]
            few = j < self.short
            kept = np.zeros(len(i), bool)
            kept[few] = self._short_edits(i[few], j[few])
            for at in np.flatnonzero(~few):
                kept[at] = one_edit(self.words[i[at]], self.words[j[at]])
            found.append((i[kept], j[kept]))
        i, j = (np.concatenate([x[k] for x in found]) for k in (0, 1))
        if len(i):
            # A pair that meets in several cells counts in the first one only.
            a, b = (part_keys([self.words[k] for k in x]) for x in (i, j))
            same, first = a == b, np.full(len(i), -1)
            for number, (p, q) in reversed([*enumerate(combinations(range(PARTS), 2))]):
                first[same[p] & same[q]] = number
            i, j = i[first == self.choice], j[first == self.choice]
        return self.order[i], self.order[j]

    def _short_edits(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Whether one edit leads from each word to the other, which is not shorter."""
        if not len(i):
            return np.zeros(0, bool)
        other = self.left[i] != self.left[j]
        replaced = other.sum(axis=1) == 1
        head = other.argmax(axis=1)
        tail = (self.right[i] != self.right[j])[:, ::-1].argmax(axis=1)
        return np.where(self.lengths[i] == self.lengths[j], replaced, head + tail >= self.lengths[i])


def letters_in_rows(words: list[bytes], width: int) -> np.ndarray:
    return np.frombuffer(b"".join(words), np.uint8).reshape(-1, width)


def near_words(cells: DataFrame) -> DataFrame:
    """``word, near, n``: each pair of near words both ways, with the occurrences of ``near``."""
    keys = ["cell", "first", "second"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = pa.Table.from_batches([batch])
            rows = pa.concat_tables([rest, rows]).combine_chunks() if rest else rows
            starts = cell_starts(rows)
            yield from pairs_in(rows, starts)
            rest = rows.slice(starts[-1])
        if rest:
            yield from pairs_in(rest, np.array([0, rest.num_rows]))

    def cell_starts(rows: pa.Table) -> np.ndarray:
        values = np.stack([rows.column(key).to_numpy() for key in keys])
        return np.flatnonzero(np.concatenate([[True], (values[:, 1:] != values[:, :-1]).any(axis=0)]))

    def pairs_in(rows: pa.Table, starts: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Pairs of all cells between the first and the last of ``starts``."""
        words = [word.encode("latin-1") for word in rows.column("word").to_pylist()]
        blocks, choices = (rows.column(name).to_numpy() for name in ("block", "choice"))
        apart = rows.column("first").to_numpy() != rows.column("second").to_numpy()
        found = [(np.empty(0, np.int64), np.empty(0, np.int64))]
        for start, end in zip(starts, starts[1:]):
            if end - start > 1:
                cell = Cell(words[start:end], blocks[start:end], apart[start], choices[start])
                i, j = cell.near_pairs()
                found.append((i + start, j + start))
        i, j = (np.concatenate([x[k] for x in found]) for k in (0, 1))
        word, near = pa.array(np.concatenate([i, j])), pa.array(np.concatenate([j, i]))
        made = pa.table([rows["word"].take(word), rows["word"].take(near), rows["n"].take(near)], ["word", "near", "n"])
        yield from made.to_batches()

    ordered = cells.repartition(*keys).sortWithinPartitions(*keys)
    return ordered.mapInArrow(run, "word string, near string, n long")


def group_spellings(documents: DataFrame) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every word of the texts.

    Words are runs of Latin letters (A-Z in lower case) of at least seven letters that occur at
    least twice; ``n`` counts their occurrences, repeated rows included.  Two words are near if one
    inserted, deleted or replaced letter leads from one to the other; ``n_near`` counts near words.
    ``form`` is the near word that occurs most often (of equal ones the first in code-point
    order), if it occurs ten times as often as the word, and ``form_n`` its occurrences; otherwise
    both are null.  ``root`` is where forms lead in the end: the word itself if it has no form.  Null and
    empty texts have no words.  Only ``text`` is read.
    """
    words = written(count_words(documents))
    pairs = near_words(in_blocks(written(cell_words(words))))
    best = F.min(F.struct((-F.col("n")).alias("least"), "near"))
    near = pairs.groupBy(F.col("word").alias("of")).agg(F.count("*").alias("n_near"), best.alias("best"))
    joined = words.join(near, words.word == near.of, "left")
    stands = -F.col("best.least") >= OFTENER * F.col("n")
    formed = written(joined.select(
        "word",
        F.when(stands, F.col("best.near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(stands, -F.col("best.least")).alias("form_n"),
    ))
    return with_roots(formed)


def with_roots(formed: DataFrame) -> DataFrame:
    """Adds ``root``.  Each round doubles the forms followed; every form is ten times as frequent."""
    steps = written(formed.where("form is not null").select("word", F.col("form").alias("root")))
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = written(steps.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")
        ))
        steps = moved.select("word", "root")
        if not moved.where("moved").limit(1).count():
            break
    roots = formed.join(steps, "word", "left").withColumn("root", F.coalesce("root", "word"))
    return roots.select("word", "form", "root", "n", "n_near", "form_n")
