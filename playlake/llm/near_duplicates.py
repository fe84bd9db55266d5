"""Documents whose sets of word shingles are alike, by an exact set-similarity join.

Two sets that are alike share tokens at the beginning of their sorted tokens.  Tokens are
sorted rare ones first.  With prefixes that are extended by one token, two alike sets share at
least two tokens there, so

- a rare token is indexed by itself,
- frequent tokens are indexed as combinations of two, which far fewer sets have in common.

A set with many frequent tokens in its prefix, like those of a large group of near copies, would
have too many combinations.  It is indexed by single frequent tokens, and so are the others
against it.

Sets that have an entry in common are candidates.  First each set is compared with one leader
of each entry, which joins groups of near copies with few comparisons.  Then only candidates that
are not yet connected are compared, so no pair is left out that could change a component.  A text
that is somewhat like every text of a large group, but linked with none, shares entries with all of
them; sketches of both sets rule such pairs out within the join, before they become rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlake.llm.batches import SMALL_PART_BYTES, map_parts, written
from playlake.llm.components import connect

SHINGLE_WORDS = 5
#: Sets are linked if ``100 * common >= PERCENT * together``.
PERCENT = 75
#: A token is frequent if this many sets have it, counting only parts where a few have it.
FREQUENT = 200
FEW = 2
COUNTED_BYTES = 2 * SMALL_PART_BYTES
#: The most frequent tokens that are told to all tasks; it only affects how tokens are sorted.
MOST_FREQUENT = 100_000
#: A set with more frequent tokens than this in its prefix is not indexed by combinations.
COMBINED = 8
#: A sketch has this many numbers of 64 bits.
SKETCH = 16
#: Ids that may be sent to all tasks, 16 MB.
SENT_IDS = 1_000_000
PLAIN, COMBINING, SINGLE = 0, 1, 2

ODD = [np.uint64(x | 1) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9,
                                  0xD6E8FEB86659FD93, 0xA0761D6478BD642F)]


def mixed(numbers: np.ndarray) -> np.ndarray:
    numbers = (numbers ^ (numbers >> np.uint64(32))) * ODD[1]
    return (numbers ^ (numbers >> np.uint64(29))) * ODD[2]


def shingles(text: str | None) -> np.ndarray:
    """The distinct hashed shingles of a text, in order."""
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    if len(words) < SHINGLE_WORDS:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words))], np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    count = len(words) - SHINGLE_WORDS + 1
    together = np.zeros(count, np.uint64)
    for k in range(SHINGLE_WORDS):
        together += hashes[k : k + count] * ODD[k]
    return np.unique(mixed(together))


def set_key(tokens: np.ndarray) -> int | None:
    """A number that equal sets share; none for an empty set."""
    if not len(tokens):
        return None
    key = mixed(np.array([tokens.sum(), mixed(tokens).sum(), len(tokens)], np.uint64) * ODD[3])
    return int((key * np.array(ODD[:3])).sum().astype(np.int64))


def outline(tokens: np.ndarray) -> bytes:
    """How many tokens fall into each of 2**k bins, about as many bins as tokens."""
    bins = 1 << max(3, int(len(tokens)).bit_length())
    counts = np.bincount((tokens & np.uint64(bins - 1)).astype(np.int64), minlength=bins)
    return np.minimum(counts, 255).astype(np.uint8).tobytes()


def sketch(tokens: np.ndarray) -> np.ndarray:
    """For each of ``64 * SKETCH`` bins, a bit that is set if an odd number of tokens falls into it.

    A token that two sets have in common changes the same bit of both, so their sketches differ in no
    more bits than there are tokens that only one of the sets has.
    """
    bins = 64 * SKETCH
    counts = np.bincount((tokens % np.uint64(bins)).astype(np.int64), minlength=bins)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.int64)


def most_in_common(first: bytes, second: bytes) -> int:
    """No two sets with these outlines have more tokens in common."""
    a, b = (np.frombuffer(x, np.uint8).astype(np.int64) for x in (first, second))
    if 255 in a or 255 in b:
        return 1 << 40
    size = min(len(a), len(b))
    return int(np.minimum(a.reshape(-1, size).sum(axis=0), b.reshape(-1, size).sum(axis=0)).sum())


def index_entries(tokens: np.ndarray, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Entries of a set, and for each ``4 * rest + role``.

    ``rest`` counts the tokens from the entry's first one on, which bounds what two sets can have
    in common if nothing before it is.  ``frequent`` has the frequent tokens, in order.
    """
    size = len(tokens)
    length = min(size, size - -(-PERCENT * size // 100) + 2)
    if len(frequent):
        at = np.minimum(np.searchsorted(frequent, tokens), len(frequent) - 1)
        often = frequent[at] == tokens
        split = size - int(often.sum())
        tokens = np.concatenate([tokens[~often], tokens[often]])
    else:
        split = size
    prefix, rest = tokens[:length], 4 * (size - np.arange(length))
    number = length - split
    if number <= 0:
        return prefix, rest + PLAIN
    role = SINGLE if number > COMBINED else COMBINING
    entries, rests = [prefix], [rest + np.where(np.arange(length) < split, PLAIN, role)]
    if role == COMBINING and number > 1:
        i, j = np.triu_indices(number, 1)
        entries.append(mixed(prefix[split + i] * ODD[3] + prefix[split + j] * ODD[4]))
        rests.append(rest[split + i] + PLAIN)
    return np.concatenate(entries), np.concatenate(rests)


def frequent_tokens(documents: DataFrame) -> np.ndarray:
    """The most frequent tokens, from counts over all documents."""

    def count(part: pa.RecordBatch) -> dict[str, list]:
        unique = {set_key(tokens): tokens for tokens in map(shingles, part.column(0).to_pylist())}
        tokens, counts = np.unique(np.concatenate(list(unique.values())), return_counts=True)
        often = counts >= FEW
        return {"token": pa.array(tokens[often].view(np.int64)), "n": pa.array(counts[often])}

    counts = map_parts(documents, [F.col("text")], count, "token long, n long", COUNTED_BYTES)
    often = counts.groupBy("token").agg(F.sum("n").alias("n")).where(F.col("n") >= FREQUENT)
    rows = often.orderBy(F.desc("n"), "token").limit(MOST_FREQUENT).collect()
    return np.sort(np.array([row.token for row in rows], np.int64).view(np.uint64))


def describe(documents: DataFrame, frequent: np.ndarray) -> DataFrame:
    """``doc_id, n_shingles, key, outline, sketch, entries`` of every document.

    Of equal sets in one batch only the first has an outline, a sketch and entries.
    """
    shared = documents.sparkSession.sparkContext.broadcast(frequent)

    def run(part: pa.RecordBatch) -> dict[str, list]:
        sets = [shingles(text) for text in part.column(1).to_pylist()]
        keys = [set_key(tokens) for tokens in sets]
        seen: set[int | None] = {None}
        outlines, sketches, entries, rests, offsets = [], [], [], [], [0]
        for key, tokens in zip(keys, sets, strict=True):
            outlines.append(None if key in seen else outline(tokens))
            sketches.append(None if key in seen else sketch(tokens))
            if key not in seen:
                seen.add(key)
                found, rest = index_entries(tokens, shared.value)
                entries.append(found)
                rests.append(rest)
                offsets.append(offsets[-1] + len(found))
            else:
                offsets.append(offsets[-1])
        flat = np.concatenate([np.empty(0, np.uint64), *entries]).view(np.int64)
        rest = np.concatenate([np.empty(0, np.int64), *rests]).astype(np.int32)
        pairs = pa.StructArray.from_arrays([pa.array(flat), pa.array(rest)], ["entry", "rest"])
        return {
            "doc_id": part.column(0),
            "n_shingles": [len(tokens) for tokens in sets],
            "key": keys,
            "outline": outlines,
            "sketch": sketches,
            "entries": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pairs),
        }

    return map_parts(
        documents,
        [F.col("doc_id").cast("long"), F.col("text")],
        run,
        "doc_id long, n_shingles long, key long, outline binary,"
        " sketch array<long>, entries array<struct<entry:long,rest:int>>",
        SMALL_PART_BYTES,
    )


def enough(common: str, first: str, second: str) -> str:
    """SQL for whether sets of these sizes with so much in common are linked."""
    return f"{100 + PERCENT} * {common} >= {PERCENT} * ({first} + {second})"


def may_match(left: str, right: str) -> str:
    """SQL for whether two holders of an entry can be alike, from their rests, sizes and roles."""
    rest = f"least(shiftright({left}.rest, 2), shiftright({right}.rest, 2))"
    both = f"({left}.rest & 3) = {COMBINING} and ({right}.rest & 3) = {COMBINING}"
    return f"{left}.key <> {right}.key and not ({both}) and " + enough(
        rest, f"{left}.n_shingles", f"{right}.n_shingles"
    )


def sketches_allow(left: str, right: str) -> str:
    """SQL for whether two sets can be alike, from the bits in which their sketches differ."""
    apart = " + ".join(f"bit_count({left}.sketch[{k}] ^ {right}.sketch[{k}])" for k in range(SKETCH))
    both = f"({left}.n_shingles + {right}.n_shingles)"
    return f"{100 + PERCENT} * ({both} - ({apart})) >= {2 * PERCENT} * {both}"


def shared_entries(sets: DataFrame) -> DataFrame:
    """``entry, rest, key, n_shingles, leader`` for entries that several sets have."""
    holders = sets.select("key", "n_shingles", F.inline("entries"))
    place = F.struct(F.xxhash64("key").alias("draw"), "key", "n_shingles", "rest")
    # Only entries with frequent tokens are known to have many holders; they are combined
    # before the shuffle and joined back, while the others are settled within one sort.
    often = (F.col("rest").bitwiseAND(3)) != PLAIN
    of_entry = Window.partitionBy("entry")
    few = (
        holders.where(~often)
        .withColumn("leader", F.min(place).over(of_entry))
        .withColumn("last", F.max("key").over(of_entry))
        .withColumn("first", F.min("key").over(of_entry))
        .where("first <> last")
        .drop("first", "last")
    )
    many = holders.where(often)
    # A set with single entries may be compared with all; it leads before others do.
    order = F.struct((F.col("rest").bitwiseAND(3) != SINGLE).alias("later"), place.alias("place"))
    leaders = many.groupBy("entry").agg(F.min(order)["place"].alias("leader"))
    return few.unionByName(many.join(leaders, "entry"))


def pairs_of(joined: DataFrame) -> DataFrame:
    """Distinct unordered pairs of keys."""
    low, high = F.least("x.key", "y.key"), F.greatest("x.key", "y.key")
    return joined.select(low.alias("a"), high.alias("b")).distinct()


def near_pairs(pairs: DataFrame, outlines: DataFrame) -> DataFrame:
    """The pairs whose outlines allow enough tokens in common."""
    a = outlines.select(F.col("key").alias("a"), F.col("n_shingles").alias("na"), F.col("outline").alias("oa"))
    b = outlines.select(F.col("key").alias("b"), F.col("n_shingles").alias("nb"), F.col("outline").alias("ob"))

    def bound(part: pa.RecordBatch) -> dict[str, list]:
        kept = [
            (100 + PERCENT) * most_in_common(first, second) >= PERCENT * (na + nb)
            for first, second, na, nb in zip(
                *(part.column(k).to_pylist() for k in (2, 3, 4, 5)), strict=True
            )
        ]
        kept = pa.array(kept, pa.bool_())
        return {"a": part.column(0).filter(kept), "b": part.column(1).filter(kept)}

    columns = [F.col(name) for name in ("a", "b", "oa", "ob", "na", "nb")]
    return map_parts(pairs.join(a, "a").join(b, "b"), columns, bound, "a long, b long")


def join_ids(documents: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """``documents`` with (``left_semi``) or without (``left_anti``) the given ``doc_id`` values.

    Up to ``SENT_IDS`` ids are sent to all tasks, so that the texts need not be shuffled.
    """
    ids = ids.select("doc_id").distinct().checkpoint()
    few = ids.count() <= SENT_IDS
    return documents.join(F.broadcast(ids) if few else ids, "doc_id", how)


def verified(pairs: DataFrame, documents: DataFrame, holders: DataFrame) -> DataFrame:
    """The pairs whose sets are linked, by comparing the sets themselves."""
    asked = pairs.select(F.col("a").alias("key")).union(pairs.select("b")).distinct()
    wanted = holders.join(asked, "key").select("doc_id")

    def whole(part: pa.RecordBatch) -> dict[str, list]:
        sets = [shingles(text) for text in part.column(0).to_pylist()]
        return {"key": [set_key(x) for x in sets], "tokens": [x.tobytes() for x in sets]}

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    texts = join_ids(texts, wanted, "left_semi")
    sets = written(map_parts(texts, [F.col("text")], whole, "key long, tokens binary", SMALL_PART_BYTES))

    def compare(part: pa.RecordBatch) -> dict[str, list]:
        kept = []
        for first, second in zip(part.column(2), part.column(3), strict=True):
            x, y = (np.frombuffer(z.as_buffer(), np.uint64) for z in (first, second))
            common = len(x) + len(y) - len(np.unique(np.concatenate([x, y])))
            kept.append((100 + PERCENT) * common >= PERCENT * (len(x) + len(y)))
        kept = pa.array(kept, pa.bool_())
        return {"a": part.column(0).filter(kept), "b": part.column(1).filter(kept)}

    a = sets.select(F.col("key").alias("a"), F.col("tokens").alias("ta"))
    b = sets.select(F.col("key").alias("b"), F.col("tokens").alias("tb"))
    columns = [F.col(name) for name in ("a", "b", "ta", "tb")]
    return map_parts(pairs.join(a, "a").join(b, "b"), columns, compare, "a long, b long")


def link_near_duplicates(documents: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``documents``.

    ``n_shingles`` is the number of distinct shingles of five words (a shorter text is one),
    and ``component_id`` the smallest ``doc_id`` that links lead to, itself included.  A text
    without words, or a null one, has none and is linked with nothing.  Repeated rows count
    as copies.  A row without an id is linked through others only, and has no component if
    no row with an id is connected to it.  An empty table gives no rows.  Columns other than
    ``doc_id`` and ``text`` are not read.
    """
    frequent = frequent_tokens(documents)
    described = written(describe(documents, frequent))
    rows = described.select("doc_id", "n_shingles", "key")
    sets = described.where("outline is not null").dropDuplicates(["key"])
    outlines = sets.select("key", "n_shingles", "outline")
    holders = rows.where("key is not null").groupBy("key").agg(F.min("doc_id").alias("doc_id"))

    entries = written(shared_entries(sets))
    led = entries.select(F.struct("key", "n_shingles", "rest").alias("x"), F.col("leader").alias("y"))
    first = near_pairs(pairs_of(led.where(may_match("x", "y"))), outlines).checkpoint()
    links = verified(first, documents, holders).checkpoint()
    names = connect(links)

    named = entries.drop("leader").join(names, entries.key == names.node, "left")
    named = named.withColumn("component", F.coalesce("component", "key")).drop("node")
    named = written(named)
    sizes = named.groupBy("entry", "component").agg(F.count("*").alias("n"))
    split = sizes.groupBy("entry").agg(
        F.max_by("component", F.struct("n", "component")).alias("largest"), F.count("*").alias("parts")
    )
    split = split.where("parts > 1").select("entry", "largest")
    parted = written(named.join(split, "entry").join(sets.select("key", "sketch"), "key"))
    apart = parted.where("component <> largest").alias("x").join(parted.alias("y"), "entry")
    apart = apart.where("x.component <> y.component").where(may_match("x", "y")).where(sketches_allow("x", "y"))
    rest = pairs_of(apart).join(first, ["a", "b"], "left_anti")
    more = near_pairs(rest, outlines).checkpoint()
    if more.limit(1).count():
        links = links.union(verified(more, documents, holders)).checkpoint()
        names = connect(links)

    found = rows.join(names, rows.key == names.node, "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "key").alias("component")
    )
    smallest = found.where("component is not null").groupBy("component").agg(
        F.min("doc_id").alias("component_id")
    )
    return found.join(smallest, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def keep_one_of_each(documents: DataFrame) -> DataFrame:
    """``documents`` with one document of each component, the one with the smallest id.

    All columns stay.  Rows with the same id and text are one document; texts that share an id
    are documents of their own.  Rows without an id stay, since nothing tells them apart.
    """
    ids = documents.groupBy("doc_id").count().where("doc_id is not null and count > 1")
    if ids.limit(1).count():
        return keep_one_of_each_text(documents)
    linked = link_near_duplicates(documents).where("component_id <> doc_id")
    return join_ids(documents, linked, "left_anti").select(documents.columns)


def keep_one_of_each_text(documents: DataFrame) -> DataFrame:
    """:func:`keep_one_of_each` for ids that occur with several texts.

    The texts are numbered in the order of their ids, and the numbers take the place of ids.
    """
    number = "number"
    while number in documents.columns:
        number += "_"
    order = ["doc_id", F.xxhash64("text")]
    texts = documents.where("doc_id is not null").dropDuplicates(["doc_id", "text"])
    texts = texts.repartitionByRange(*order).sortWithinPartitions(*order)
    texts = written(texts.withColumn(number, F.monotonically_increasing_id()))
    linked = link_near_duplicates(texts.select(F.col(number).alias("doc_id"), "text"))
    copies = linked.where("component_id <> doc_id").select(F.col("doc_id").alias(number))
    kept = texts.join(copies, number, "left_anti").select(documents.columns)
    return documents.where("doc_id is null").unionByName(kept)
