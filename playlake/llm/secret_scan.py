"""Secrets in texts, also inside nested encodings.

A worklist holds the layers of a text, at first the text itself.  Each layer is
scanned.  Then its percent and Unicode escapes are decoded, all together, into a new layer,
and so is every stretch of base64, also with compressed data inside, until no new layer
turns up.  A layer that the same stretch gave before is not read again, which ends cycles.
Findings in a layer are mapped back to the stretch of the text that they came from.
"""

from __future__ import annotations

import base64
import bz2
import lzma
import re
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.llm.batches import map_parts, sha256_hex

KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
SHORTEST_VALUE = 12

# A percent sign that was escaped again and again (%2525...) is one escape.
PERCENT = re.compile(r"%(?:25)*([0-9A-Fa-f]{2})")
ESCAPES = re.compile(r"(?:%(?:25)*[0-9A-Fa-f]{2})+|(?:\\u[0-9A-Fa-f]{4}|\\x[0-9A-Fa-f]{2})+")
LETTER = "[A-Za-z0-9+/_-]"
LINE_BREAK = re.compile(r"[\x20\t]*+(?:\r?\n|(?:\\r)?\\n)[\x20\t]*+")
#: Base64, also wrapped into lines; line breaks may be escaped, as in JSON.
BASE64 = re.compile(
    rf"(?<!{LETTER})(?={LETTER}{{20}}|{LETTER}++{LINE_BREAK.pattern})"
    rf"(?=(?:(?:{LINE_BREAK.pattern})?+{LETTER}){{20}})"
    rf"{LETTER}++(?:{LINE_BREAK.pattern}{LETTER}++)*+={{0,2}}"
)
SEPARATOR = re.compile("[/_-]")
PACKED = re.compile(r"\x1f\x8b\x08|\x78[\x01\x5e\x9c\xda]|BZh[1-9]|\xfd7zXZ\x00")

#: Compressed data of any size is read in blocks.  An encoded stretch inside it that goes on
#: from one block to the next is kept whole up to this size; a longer one is reported as refused.
LARGEST_LAYER = 64 << 20
#: Characters that are read again with the next block, for what lies across its start.
OVERLAP = 4096
#: Compressed bytes taken at once; damaged data is read up to the last such piece before the damage.
TAKEN = 64
#: Memory for opening xz data; its highest preset takes 65 MB.
XZ_MEMORY = 128 << 20

Step = Callable[[int, int], tuple[int, int]]


class Finding(NamedTuple):
    start: int
    kind: int
    end: int


class Layer(NamedTuple):
    """A decoded text, and the way back: from a stretch of it to one of the layer around it, and on."""

    text: str
    way: tuple[Step, tuple] | None
    is_data: bool = False  # each character stands for a byte

    def place(self, first: int, last: int) -> tuple[int, int]:
        """Where a stretch lies in the whole text."""
        way = self.way
        while way:
            step, way = way
            first, last = step(first, last)
        return first, last


def scan(text: str) -> list[Finding]:
    """Secrets that are in plain sight, by start and then by kind."""
    found = []
    if "=" in text or ":" in text:
        for match in ASSIGN.finditer(text):
            if match.end(1) - match.start(1) >= SHORTEST_VALUE:
                found.append(Finding(match.start(), 0, match.end()))
    if "AKIA" in text:
        found += [Finding(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [Finding(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def from_escapes(escaped: str) -> str:
    if escaped[0] == "%":
        return bytes.fromhex("".join(PERCENT.findall(escaped))).decode("utf-8", "replace")
    codes = [int(code, 16) for code in re.findall(r"[0-9A-Fa-f]{4}|(?<=x)[0-9A-Fa-f]{2}", escaped)]
    units = b"".join(code.to_bytes(2, "little") for code in codes)
    return units.decode("utf-16-le", "replace")


def unescape(layer: Layer) -> Layer | None:
    """The whole layer with its escapes decoded, if it has any; findings keep their exact place."""
    pieces: list[str] = []
    marks: list[tuple[int, int, int]] = []  # decoded offset, offset in the layer, escaped
    size = at = 0
    if "%" not in layer.text and "\\" not in layer.text:
        return None
    for match in ESCAPES.finditer(layer.text):
        for text, offset, escaped in (
            (layer.text[at : match.start()], at, False),
            (from_escapes(match[0]), match.start(), True),
        ):
            marks.append((size, offset, escaped))
            pieces.append(text)
            size += len(text)
        at = match.end()
    if not marks:
        return None
    marks.append((size, at, False))
    pieces.append(layer.text[at:])

    def step(first: int, last: int) -> tuple[int, int]:
        i = bisect_right(marks, (first, 1 << 62, True)) - 1
        j = bisect_right(marks, (last - 1, 1 << 62, True)) - 1
        begin = marks[i][1] + (0 if marks[i][2] else first - marks[i][0])
        stop = marks[j + 1][1] if marks[j][2] else marks[j][1] + last - marks[j][0]
        return begin, stop

    return Layer("".join(pieces), (step, layer.way))


def opener_for(head: bytes):
    if head[:2] == b"\x1f\x8b" or head[:1] == b"\x78":
        return zlib.decompressobj(wbits=47)
    if head[:3] == b"BZh":
        return bz2.BZ2Decompressor()
    if head == b"\xfd7zXZ\x00":
        return lzma.LZMADecompressor(lzma.FORMAT_XZ, XZ_MEMORY)
    return None


class Stream:
    """Compressed data at a place in ``data``, with all members that follow each other."""

    def __init__(self, data: bytes, start: int):
        self.data, self.start, self.end = data, start, start
        self.size = 0
        self.is_open = self.is_refused = False  # the data ends too early; it needs too much memory

    def pieces(self) -> Iterator[bytes]:
        at = self.start
        while opener := opener_for(self.data[at : at + 6]):
            while not opener.eof:
                taken = self.data[at : at + TAKEN] if getattr(opener, "needs_input", True) else b""
                if not taken and getattr(opener, "needs_input", True):
                    self.is_open = True
                    return
                at += len(taken)
                try:
                    piece = opener.decompress(taken, 1 << 20)
                except (zlib.error, OSError, EOFError):
                    return
                except lzma.LZMAError as error:
                    self.is_refused = "limit" in str(error)
                    self.end = len(self.data) if self.is_refused else self.end
                    return
                self.end = at - len(opener.unused_data)
                self.size += len(piece)
                yield piece
            at = self.end
            while self.data[at : at + 1] == b"\0":  # padding between members
                at += 1


def streams(text: str) -> Iterator[Stream]:
    """The compressed stretches in data, read once to know their ends."""
    start = PACKED.search(text)
    data = text.encode("latin-1") if start else b""
    while start:
        stream = Stream(data, start.start())
        for _ in stream.pieces():
            pass
        if stream.size or stream.is_refused:
            yield stream
        # Few letters of other data look like a start, so only what gave something is passed over.
        start = PACKED.search(text, stream.end if stream.size else start.end())


def open_end(text: str) -> int:
    """Where the part of a block begins that has to be read with the next block."""
    near = max(0, len(text) - OVERLAP)
    begins = [run.start() for run in BASE64.finditer(text) if run.end() > near]
    begins += [stream.start for stream in streams(text) if stream.is_open]
    return min([near, *begins])


def blocks(stream: Stream, largest: int) -> Iterator[tuple[str, bool]]:
    """What a stream holds, in overlapping blocks, and whether one cuts too long a stretch."""
    held, enough = bytearray(), largest // 4
    for piece in stream.pieces():
        held += piece
        if len(held) >= enough:
            text = held.decode("latin-1")
            cut = open_end(text)
            is_cut = len(text) - cut >= max(largest, 2 * OVERLAP)
            if is_cut:
                cut = len(text) - OVERLAP
            if cut > len(text) // 2:
                yield text, is_cut
                del held[:cut]
            enough = len(held) + largest // 4
    yield held.decode("latin-1"), False


def from_base64(letters: str) -> bytes:
    if len(letters) % 4 == 1:
        letters = letters[:-1]
    return base64.b64decode(letters + "=" * (-len(letters) % 4), b"-_")


def part_starts(line: str, offset: int) -> list[tuple[int, int]]:
    """For each shift, where encoded data can start in a line: at its first letter or behind a separator.

    Each start is given among the letters of all lines, of which ``offset`` come before, and in the line.
    """
    starts = {offset % 4: (offset, 0)}
    for match in SEPARATOR.finditer(line):
        at = offset + match.end()
        starts.setdefault(at % 4, (at, match.end()))
        if len(starts) == 4:
            break
    return [starts.get(shift, (offset, 0)) for shift in range(4)]


def decode_run(text: str, begin: int, end: int) -> Iterator[tuple[bytes, Step]]:
    """What a run of base64 letters holds if data starts at its first, second, third or fourth letter.

    Data that starts anywhere in the run, as behind a path or a prefix, is in one of the four.
    A stretch of it is mapped back to the lines that it lies in, from where data can start.
    """
    lines, offsets, starts = [], [], []
    breaks = [m.span() for m in LINE_BREAK.finditer(text, begin, end)]
    firsts, lasts = [begin, *(b for _, b in breaks)], [*(a for a, _ in breaks), end]
    size = 0
    for first, last in zip(firsts, lasts, strict=True):
        lines.append(text[first:last])
        offsets.append(size)
        starts.append(part_starts(lines[-1], size))
        size += last - first
    letters = "".join(lines).rstrip("=").replace("+", "-").replace("/", "_")

    for shift in range(4):

        def step(first: int, last: int, shift=shift) -> tuple[int, int]:
            letter = shift + first * 4 // 3
            i = bisect_right(offsets, letter) - 1
            j = bisect_right(offsets, shift + (last * 4 - 1) // 3) - 1
            at, start = starts[i][shift]
            return firsts[i] + (start if at <= letter else 0), lasts[j]

        yield from_base64(letters[shift:]), step


def unwrap(layer: Layer, largest: int, refused: set[tuple[int, int]]) -> Iterator[Layer]:
    """The layers inside a layer; places of what can't be read whole are added to ``refused``."""
    for run in BASE64.finditer(layer.text):
        for data, step in decode_run(layer.text, *run.span()):
            # Secrets are ASCII, so each byte can stand for a character, whatever is around them.
            yield Layer(data.decode("latin-1"), (step, layer.way), True)
    for stream in streams(layer.text) if layer.is_data else ():
        span = stream.start, stream.end
        if stream.is_refused:
            refused.add(layer.place(*span))
        for text, is_cut in blocks(stream, largest):
            if is_cut:
                refused.add(layer.place(*span))
            yield Layer(text, (lambda first, last, span=span: span, layer.way), True)


def unescaped(layer: Layer | None) -> Iterator[Layer]:
    """The layer, then with its escapes decoded, for as long as it has any."""
    while layer:
        yield layer
        layer = unescape(layer)


def search(
    text: str, largest: int
) -> tuple[list[Finding], set[Finding], set[tuple[int, int]]]:
    """Findings in plain sight, all findings, and the places of what can't be read whole."""
    plain = scan(text)
    found, refused, seen = set(plain), set(), set()
    work = [unescaped(Layer(text, None))]
    while work:
        layer = next(work[-1], None)
        if layer is None:
            work.pop()
            continue
        if layer.way:
            digest = sha256_hex(layer.text.encode("utf-8", "surrogatepass"))
            key = digest, layer.place(0, len(layer.text))
            if not layer.text or key in seen:
                continue
            seen.add(key)
            for start, kind, end in scan(layer.text):
                first, last = layer.place(start, end)
                found.add(Finding(first, kind, last))
        inner = unwrap(layer, largest, refused)
        work.append(each for stretch in inner for each in unescaped(stretch))
    return plain, found, refused


def find_secrets(
    text: str, largest: int = LARGEST_LAYER
) -> tuple[list[Finding], list[Finding], int]:
    """Findings in plain sight, all findings, and how many encoded stretches were refused."""
    plain, found, refused = search(text, largest)
    return plain, sorted(found), len(refused)


def joined(findings: list[Finding]) -> str:
    return ",".join([f"{KINDS[kind]}:{start}:{end}" for start, kind, end in findings])


def merged(findings: list[Finding]) -> list[tuple[int, int]]:
    """The stretches that findings cover, without overlaps."""
    out: list[tuple[int, int]] = []
    for start, _, end in findings:
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(out[-1][1], end)
        else:
            out.append((start, end))
    return out


def redact(text: str, mark: str = "[secret]") -> str:
    """The text with every finding, and every stretch that can't be read whole, replaced by ``mark``."""
    pieces, at = [], 0
    _, found, refused = search(text, LARGEST_LAYER)
    for start, end in merged(sorted([*found, *(Finding(a, 0, b) for a, b in refused)])):
        pieces += [text[at:start], mark]
        at = end
    return "".join([*pieces, text[at:]]) if pieces else text


def scan_texts(documents: DataFrame) -> DataFrame:
    """Secrets of every text: counts of those in plain sight, and all spans.

    Returns ``doc_id, n_assign, n_access, n_hex, base_sha256, spans, n_refused``.
    ``spans`` lists ``kind:start:end`` in code points of the text, ``base_sha256`` is the
    digest of such a list of those in plain sight, and ``n_refused`` counts compressed
    stretches that need more than ``XZ_MEMORY``, or hold an encoded stretch over ``LARGEST_LAYER``.  A null text counts as empty.
    Repeated rows give repeated results; an empty table gives none; columns other than
    ``doc_id`` and ``text`` are not read.
    """

    def run(part: pa.RecordBatch) -> dict[str, list]:
        made = [find_secrets(text or "") for text in part.column(1).to_pylist()]
        counts = [[sum(f.kind == k for f in plain) for plain, _, _ in made] for k in range(3)]
        return {
            "doc_id": part.column(0),
            "n_assign": counts[0],
            "n_access": counts[1],
            "n_hex": counts[2],
            "base_sha256": [sha256_hex(joined(plain).encode()) for plain, _, _ in made],
            "spans": [joined(found) for _, found, _ in made],
            "n_refused": [refused for _, _, refused in made],
        }

    return map_parts(
        documents,
        [F.col("doc_id").cast("long"), F.col("text")],
        run,
        "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string,"
        " spans string, n_refused long",
    )
