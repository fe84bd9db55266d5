"""Byte-pair encoding and decoding with an automaton of the merges.

The automaton reads pieces.  At first it has one state and an arc for each
symbol.  The merges are then applied to it one after another; the gadget for a
merge of ``a`` and ``b`` into ``ab``

- adds an arc ``ab`` wherever an ``a`` arc led to a state with a ``b`` arc,
- lets ``ab`` lead where ``b`` led, with the arcs that state has at that time,
- takes the ``b`` arc from the state behind ``a``.

What is left accepts exactly the piece sequences that the merges produce, one for
each word.  A state depends on the last piece alone, so the arcs are kept in three
tables that share what states have in common: which piece a new piece starts and
ends with, and at which merge an arc was taken away.  No table of all arcs is
built: whether a state has an arc is worked out from these when it is first asked,
and encoding goes back a piece where a path can't go on.
"""

from __future__ import annotations

import functools
import struct

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.llm.batches import SMALL_PART_BYTES, map_parts, sha256_hex
from playlake.llm.vocabulary import (
    RecentlyUsed,
    Vocabulary,
    chunks_of,
    read_vocabulary,
    to_piece,
    tokenizer_text,
    words_of,
)

#: Encoded chunks, words inside chunks, and transitions that a Python worker keeps before it
#: starts afresh; together they take about 150 MB.
KEPT_CHUNKS = 160_000
KEPT_WORDS = 40_000
KEPT_ARCS = 300_000
#: Symbols after which most longest matches are settled.
AHEAD = 6
NEVER = 1 << 60


class MergeAutomaton:
    """The automaton of a list of merges, with the vocabulary's ids as arc labels."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.ids = ids = vocabulary.ids
        self.labels = {number: to_piece(piece) for piece, number in ids.items()}
        self.starts_with: dict[int, int] = {}
        self.ends_with: dict[int, int] = {}
        self.made_at: dict[int, int] = {}
        self.taken_at: dict[tuple[int, int], int] = {}
        for time, (a, b) in enumerate(vocabulary.merges):
            self.add_merge(ids[a], ids[b], ids[a + b], time)
        self.shorter = self._shorter_pieces()
        self.steps = self._steps()
        self.lengths = {number: len(piece) for piece, number in ids.items()}
        self.open: dict[int, bool] = {}
        self.matched: dict[str, int] = {}

    def add_merge(self, a: int, b: int, merged: int, time: int) -> None:
        """The merge gadget: one new arc everywhere, one arc less behind ``a``."""
        self.starts_with[merged], self.ends_with[merged] = a, b
        self.made_at[merged] = time
        self.taken_at[a, b] = time

    def _shorter_pieces(self) -> dict[int, int]:
        """For each piece the next shorter piece that it begins with, or -1."""
        shorter = {}
        for piece, number in self.ids.items():
            cuts = (piece[:n] for n in range(len(piece) - 1, 0, -1))
            shorter[number] = next((self.ids[cut] for cut in cuts if cut in self.ids), -1)
        return shorter

    def _steps(self) -> dict[str, int]:
        """All beginnings of pieces, with the longest piece that each begins with."""
        steps: dict[str, int] = {}
        for piece in self.ids:
            for n in range(1, len(piece) + 1):
                if piece[:n] not in steps:
                    steps[piece[:n]] = self.ids.get(piece[:n], steps.get(piece[: n - 1], -1))
        return steps

    def has_arc(self, last: int, following: int) -> bool:
        """Whether the state behind piece ``last`` has an arc ``following``."""
        a, a_until = last, NEVER
        while True:
            b, b_until = following, NEVER
            while True:
                time = self.taken_at.get((a, b), NEVER)
                # Of equal merges the left one comes first, hence the unequal comparisons.
                if time < a_until and time <= b_until and time != NEVER:
                    return False
                if b not in self.starts_with:
                    break
                b_until, b = self.made_at[b], self.starts_with[b]
            if a not in self.ends_with:
                return True
            a_until, a = self.made_at[a], self.ends_with[a]

    def longest(self, word: str, start: int) -> int:
        """The longest piece that the word has at ``start``, or -1."""
        ahead = word[start : start + AHEAD]
        end, steps, found = start + 1, self.steps, -1
        while end <= len(word) and (step := steps.get(word[start:end])) is not None:
            found, end = step, end + 1
        if len(ahead) < AHEAD or ahead not in steps:  # what follows can't change the match
            if len(self.matched) >= KEPT_ARCS:
                self.matched.clear()
            self.matched[ahead] = found
        return found

    def encode(self, word: str) -> list[int]:
        """The labels on the only path for a word of symbols."""
        if (whole := self.ids.get(word)) is not None and self._is_whole(whole):
            return [whole]
        path: list[int] = []
        starts: list[int] = []
        matched, lengths, open_arcs, size = self.matched, self.lengths, self.open, len(word)
        at, label = 0, self.longest(word, 0)
        while True:
            if path:
                from_state = path[-1] << 32
                while label != -1:
                    if (is_open := open_arcs.get(from_state + label)) is None:
                        if len(open_arcs) >= KEPT_ARCS:
                            open_arcs.clear()
                        is_open = open_arcs[from_state + label] = self.has_arc(path[-1], label)
                    if is_open:
                        break
                    label = self.shorter[label]
            if label == -1:
                if not path:
                    raise ValueError("the vocabulary lacks a symbol of the word")
                label, at = self.shorter[path.pop()], starts.pop()
                continue
            path.append(label)
            starts.append(at)
            at += lengths[label]
            if at == size:
                return path
            if (label := matched.get(word[at : at + AHEAD])) is None:
                label = self.longest(word, at)

    def _is_whole(self, label: int) -> bool:
        """Whether the merges do make this piece from its symbols: its halves must join."""
        if label not in self.starts_with:
            return True
        a, b = self.starts_with[label], self.ends_with[label]
        return self._is_whole(a) and self._is_whole(b) and self._joins(a, b)

    def _joins(self, a: int, b: int) -> bool:
        """Whether no earlier merge crosses the border between the two pieces."""
        time = self.taken_at[a, b]
        left, left_until = a, NEVER
        while True:
            right, right_until = b, NEVER
            while True:
                crossing = self.taken_at.get((left, right), NEVER)
                if crossing < time and crossing < left_until and crossing <= right_until:
                    return False
                if right not in self.starts_with:
                    break
                right_until, right = self.made_at[right], self.starts_with[right]
            if left not in self.ends_with:
                return True
            left_until, left = self.made_at[left], self.ends_with[left]


class Codec:
    """Encodes whole texts to ids and back to the text of the pieces."""

    def __init__(self, content: str) -> None:
        vocabulary = read_vocabulary(content)
        self.special = vocabulary.special
        self.names = {number: text for text, number in self.special.items()}
        self.automaton = MergeAutomaton(vocabulary)
        self.names |= self.automaton.labels
        self.chunks = RecentlyUsed(KEPT_CHUNKS)
        self.words = RecentlyUsed(KEPT_WORDS)

    def _word(self, word: str) -> tuple[bytes, str]:
        path = self.automaton.encode(word)
        return struct.pack(f"<{len(path)}I", *path), self.decode(path)

    def _part(self, word: str) -> tuple[bytes, str]:
        if (made := self.words.get(word)) is None:
            made = self._word(word)
            self.words.put(word, made)
        return made

    def _chunk(self, chunk: str) -> tuple[bytes, str]:
        words = words_of(chunk)
        # A chunk of one word is kept as a chunk only.
        whole = self._word(words[0]) if len(words) == 1 else joined([*map(self._part, words)])
        self.chunks.put(chunk, whole)
        return whole

    def decode(self, path: list[int]) -> str:
        """The arc labels of a path, with spaces between them."""
        return " ".join([self.names[label] for label in path])

    def _segments(self, text: str) -> list[tuple[str, int | None]]:
        """The text cut at special tokens, which keep an id of their own."""
        if not any(token in text for token in self.special):
            return [(text, None)]
        pattern = _special_pattern(tuple(self.special))
        return [(part, self.special.get(part)) for part in pattern.split(text)]

    def encode(self, text: str) -> tuple[bytes, str]:
        """The ids as little-endian 32-bit integers, and the decoded text."""
        made = []
        for part, special in self._segments(text):
            if special is not None:
                made.append((struct.pack("<I", special), part))
                continue
            recent, find = self.chunks.recent, self.chunks.get
            made += [recent.get(c) or find(c) or self._chunk(c) for c in chunks_of(part)]
        return joined(made)


def joined(made: list[tuple[bytes, str]]) -> tuple[bytes, str]:
    return b"".join([x[0] for x in made]), " ".join([x[1] for x in made if x[0]])


@functools.cache
def _special_pattern(tokens: tuple[str, ...]):
    import re

    return re.compile("(" + "|".join(map(re.escape, sorted(tokens, key=len, reverse=True))) + ")")


@functools.lru_cache(maxsize=2)
def codec(content: str) -> Codec:
    """One codec for each tokenizer file and task; with what it has encoded it takes 150 MB."""
    return Codec(content)


def encode_texts(
    documents: DataFrame, tokenizer: str | None = None, with_ids: bool = True
) -> DataFrame:
    """Token ids of every text, with digests of the ids and of the decoded text.

    Returns ``doc_id, n_tokens, ids_sha256, decoded_sha256`` and, unless
    ``with_ids`` is false, ``token_ids`` (array).  A null or empty text has no tokens.
    Repeated rows give repeated results; an empty table gives none; columns other
    than ``doc_id`` and ``text`` are not read.  ``tokenizer`` is the file's path.
    """
    spark = documents.sparkSession
    content = spark.sparkContext.broadcast(tokenizer_text(spark, tokenizer))

    def encode(part: pa.RecordBatch) -> dict[str, list]:
        import numpy as np

        own = codec(content.value)
        made = [own.encode(text or "") for text in part.column(1).to_pylist()]
        columns = {
            "doc_id": part.column(0),
            "n_tokens": [len(ids) // 4 for ids, _ in made],
            "ids_sha256": [sha256_hex(ids) for ids, _ in made],
            "decoded_sha256": [sha256_hex(text.encode()) for _, text in made],
        }
        if with_ids:
            columns["token_ids"] = [np.frombuffer(ids, "<u4").astype("i4") for ids, _ in made]
        return columns

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return map_parts(
        documents,
        [F.col("doc_id").cast("long"), F.col("text")],
        encode,
        schema + ", token_ids array<int>" * with_ids,
        part_bytes=SMALL_PART_BYTES,
        finish=codec.cache_clear,
    )
