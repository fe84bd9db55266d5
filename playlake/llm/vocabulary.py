"""Public tokenizer files with word-end pieces, and the words they are applied to.

The files hold a byte-level vocabulary in which pieces that end a word carry
``</w>``.  Here such a last character is one symbol of its own: the byte's
character shifted by ``LAST``.
"""

from __future__ import annotations

import json
import os
import unicodedata
from dataclasses import dataclass
from typing import Generic, TypeVar

import regex
from pyspark.sql import SparkSession

T = TypeVar("T")
LAST = 0x400
END = "</w>"
SPACES_KEPT = "\x1c\x1d\x1e\x1f"  # str.split() takes these for white space, the tokenizer does not


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    table = {b: chr(b) for b in shown}
    rest = (b for b in range(256) if b not in table)
    table.update({b: chr(256 + i) for i, b in enumerate(rest)})
    return [table[b] for b in range(256)]


BYTE_CHARACTERS = dict(enumerate(byte_characters()))
LAST_SYMBOLS = {chr(b): chr(b + LAST) for b in range(33, 127)}
#: Longer chunks of text are not kept, so that what is kept stays small.
LONG_KEY = 100
PRE_SPLIT = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+"
)


@dataclass(frozen=True)
class Vocabulary:
    """Piece ids by symbol string, merges in order, and special tokens by text."""

    ids: dict[str, int]
    merges: list[tuple[str, str]]
    special: dict[str, int]


def to_symbols(piece: str) -> str:
    """A piece of the file as a string of symbols."""
    if piece.endswith(END) and len(piece) > len(END):
        body = piece[: -len(END)]
        return body[:-1] + chr(ord(body[-1]) + LAST)
    return piece


def to_piece(symbols: str) -> str:
    """The inverse of ``to_symbols``."""
    last = ord(symbols[-1])
    return symbols[:-1] + chr(last - LAST) + END if last >= LAST else symbols


def read_vocabulary(content: str) -> Vocabulary:
    """Parse the JSON text of a tokenizer file."""
    file = json.loads(content)
    merges = [m.split(" ") if isinstance(m, str) else m for m in file["model"]["merges"]]
    return Vocabulary(
        {to_symbols(piece): number for piece, number in file["model"]["vocab"].items()},
        [(to_symbols(a), to_symbols(b)) for a, b in merges],
        {token["content"]: token["id"] for token in file["added_tokens"]},
    )


def tokenizer_text(spark: SparkSession, path: str | None) -> str:
    """The tokenizer file as text; by default ``word_bpe_49k.json`` in ``TOKENIZER_DIR``."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    if "://" not in path:
        path = "file://" + os.path.abspath(path)
        with open(path.removeprefix("file://"), encoding="utf-8") as file:
            return file.read()
    return spark.read.text(path, wholetext=True).first()[0]


class RecentlyUsed(Generic[T]):
    """Results by key, of which about the latest ``size`` to twice as many stay."""

    def __init__(self, size: int) -> None:
        self.size, self.recent, self.older = size, dict[str, T](), dict[str, T]()

    def get(self, key: str) -> T | None:
        if (found := self.recent.get(key)) is None:
            if (found := self.older.get(key)) is not None:
                self.put(key, found)
        return found

    def put(self, key: str, value: T) -> None:
        if len(key) > LONG_KEY:
            return
        if len(self.recent) >= self.size:
            # The dictionaries stay the same objects, as callers hold on to them.
            self.older.clear()
            self.older.update(self.recent)
            self.recent.clear()
        self.recent[key] = value


def words_of(chunk: str) -> list[str]:
    """The pre-split words of a text without white space, each as a symbol string."""
    if chunk.isascii():
        if chunk.isalpha():
            word = chunk.lower()
            if len(word) > 1:
                return [word[:-1] + LAST_SYMBOLS[word[-1]]]
            return [LAST_SYMBOLS[word]]
        if chunk.isprintable():
            found = PRE_SPLIT.findall(chunk.lower())
            return [word[:-1] + LAST_SYMBOLS[word[-1]] for word in found]
    lowered = unicodedata.normalize("NFC", chunk).replace("Σ", "σ").lower()
    words = []
    for word in PRE_SPLIT.findall(lowered):
        shown = word.encode().decode("latin-1").translate(BYTE_CHARACTERS)
        words.append(shown[:-1] + chr(ord(shown[-1]) + LAST))
    return words


def chunks_of(text: str) -> list[str]:
    """The text cut at white space; no pre-split word crosses it."""
    if any(space in text for space in SPACES_KEPT):
        return regex.split(r"\p{White_Space}+", text)
    return text.split()
