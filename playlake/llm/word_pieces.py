"""Counts of greedy word pieces, found in one pass without building the pieces.

Greedy longest-match splitting takes the longest piece at each position.  The
automaton is the vocabulary's trie with failure links.  When no arc fits the next
symbol, the link leads to the state for what is left after the pieces that are now
certain, and the number of those pieces is stored with the link.  So each symbol is
read once, however long the word is.
"""

from __future__ import annotations

import functools

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.llm.batches import map_parts
from playlake.llm.vocabulary import (
    RecentlyUsed,
    chunks_of,
    read_vocabulary,
    tokenizer_text,
    words_of,
)

KEPT_CHUNKS = 200_000
NONE = -1


class PieceCounter:
    """The trie of a vocabulary with a failure link and a piece count for each state."""

    def __init__(self, pieces: list[str]) -> None:
        self.arcs: list[dict[str, int]] = [{}]
        ends: set[int] = set()
        parents: list[tuple[int, str]] = [(0, "")]
        for piece in pieces:
            state = 0
            for symbol in piece:
                if symbol not in self.arcs[state]:
                    self.arcs[state][symbol] = len(self.arcs)
                    self.arcs.append({})
                    parents.append((state, symbol))
                state = self.arcs[state][symbol]
            ends.add(state)
        self.links, self.popped = [NONE] * len(self.arcs), [0] * len(self.arcs)
        level = list(self.arcs[0].values())
        while level:  # by depth, as links lead to states nearer the root
            for state in level:
                self._link(state, *parents[state], state in ends)
            level = [below for state in level for below in self.arcs[state].values()]
        self.chunks: RecentlyUsed[int] = RecentlyUsed(KEPT_CHUNKS)

    def _link(self, state: int, parent: int, symbol: str, is_piece: bool) -> None:
        if is_piece:
            self.links[state], self.popped[state] = 0, 1
            return
        target, popped = self.links[parent], self.popped[parent]
        while target != NONE and symbol not in self.arcs[target]:
            popped += self.popped[target]
            target = self.links[target]
        if target != NONE:
            self.links[state], self.popped[state] = self.arcs[target][symbol], popped

    def count(self, word: str) -> int | None:
        """The number of pieces of a word; None if greedy splitting gets stuck."""
        arcs, links, popped = self.arcs, self.links, self.popped
        state = pieces = 0
        for symbol in word:
            while (following := arcs[state].get(symbol)) is None:
                if links[state] == NONE:
                    return None
                pieces += popped[state]
                state = links[state]
            state = following
        while state:
            if links[state] == NONE:
                return None
            pieces += popped[state]
            state = links[state]
        return pieces

    def count_text(self, text: str) -> int:
        """Pieces of all words of a text; a word that can't be split counts as one."""
        total, find = 0, self.chunks.get
        for chunk in chunks_of(text):
            if (pieces := find(chunk)) is None:
                counts = [self.count(word) for word in words_of(chunk)]
                pieces = sum(1 if n is None else n for n in counts)
                self.chunks.put(chunk, pieces)
            total += pieces
        return total


@functools.lru_cache(maxsize=2)
def counter(content: str) -> PieceCounter:
    """One counter for each tokenizer file and Python worker."""
    return PieceCounter(list(read_vocabulary(content).ids))


def count_word_pieces(documents: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``doc_id`` and ``n_pieces`` (long) of every text, by greedy longest match.

    A null or empty text has no pieces.  Repeated rows give repeated results; an empty
    table gives none; columns other than ``doc_id`` and ``text`` are not read.
    ``tokenizer`` is the path of the file that holds the vocabulary.
    """
    spark = documents.sparkSession
    content = spark.sparkContext.broadcast(tokenizer_text(spark, tokenizer))

    def count(part: pa.RecordBatch) -> dict[str, list]:
        own = counter(content.value)
        texts = part.column(1).to_pylist()
        return {"doc_id": part.column(0), "n_pieces": [own.count_text(x or "") for x in texts]}

    columns = [F.col("doc_id").cast("long"), F.col("text")]
    return map_parts(documents, columns, count, "doc_id long, n_pieces long")
