"""Allow and block rules for URLs, with a blocked Bloom filter before an exact join.

A rule lists a canonical URL: a host and the beginning of a path.  It fits the host and
all its subdomains, for every path with that beginning.  Each URL is expanded to the
listed forms that would fit it.  A Bloom filter, whose bits for one entry all lie in one
64-bit block, passes those that may be listed, and an exact join with the list drops the
few that are not.  All of it is DataFrame operations.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Listed URLs for each block of 64 bits.
ENTRIES_PER_BLOCK = 4
#: The filter has at most so many blocks, 64 MB as rows.  A longer list is still judged
#: exactly, with more entries in a block and more rows for the exact join.
MOST_BLOCKS = 1 << 22
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.coalesce(F.when(at > 0, F.expr("substring(url, instr(url, '://') + 3)")), F.lit(""))


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """Add ``host`` (A-Z lower-cased) and ``path``; both empty without ``://``."""
    rest = after_scheme(F.col("url"))
    return pages.select(
        "*",
        F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER).alias("host"),
        F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1).alias("path"),
    )


def block_and_mask(listed: str, blocks: int) -> tuple[Column, Column]:
    """The block of an entry, and its four bits there."""
    key = F.xxhash64(F.col(listed))
    mixed = F.xxhash64(F.col(listed), F.lit(1))
    places = [F.shiftrightunsigned(mixed, 6 * k).bitwiseAND(63).cast("int") for k in range(4)]
    bits = [F.call_function("shiftleft", F.lit(1).cast("long"), place) for place in places]
    return F.pmod(key, F.lit(blocks)), functools.reduce(Column.bitwiseOR, bits)


def bloom_filter(rules: DataFrame, blocks: int) -> DataFrame:
    """One row for each block in use: ``block`` and its ``bits``."""
    block, mask = block_and_mask("listed", blocks)
    return rules.groupBy(block.alias("block")).agg(F.bit_or(mask).alias("bits"))


def candidates(urls: DataFrame, path_lengths: list[int]) -> DataFrame:
    """``host, path, listed``: every listed form that would fit a URL."""
    parts = F.split("host", r"\.")
    from_part = F.transform(
        F.sequence(F.lit(1), F.size(parts)),
        lambda k: F.array_join(F.slice(parts, k, F.size(parts)), "."),
    )
    lengths = F.filter(
        F.array(*[F.lit(n) for n in path_lengths]), lambda n: n <= F.length("path")
    )
    beginnings = F.transform(lengths, lambda n: F.substring(F.col("path"), F.lit(1), n))
    hosts = urls.select("host", "path", F.explode(from_part).alias("part"))
    return hosts.select("host", "path", F.explode(beginnings).alias("begins"), "part").select(
        "host", "path", F.concat("part", "begins").alias("listed")
    )


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every page.

    ``rules`` has ``host``, ``path`` and ``verdict`` (``allow`` or ``block``).  The longest
    rule that fits decides; if the same URL is listed twice, ``block`` does.  Without one,
    ``rule`` is null and the verdict is ``otherwise``.  A null URL has an empty host and
    path.  Repeated pages give repeated rows; an empty table gives none; without rules all
    get ``otherwise``.  Columns other than ``page_id`` and ``url`` are not read.
    """
    listed = rules.groupBy(F.concat("host", "path").alias("listed"), "path").agg(
        F.max("verdict").alias("verdict")
    )
    counts = listed.groupBy(F.length("path").alias("length")).count().collect()
    lengths = sorted(row["length"] for row in counts if row["length"] is not None)
    total = sum(row["count"] for row in counts)
    blocks = min(MOST_BLOCKS, max(1, -(-total // ENTRIES_PER_BLOCK)))

    parsed = with_host_and_path(pages.select("page_id", "url")).drop("url")
    if not lengths:
        return parsed.select(
            "*", F.lit(None).cast("string").alias("rule"), F.lit(otherwise).alias("verdict")
        )
    block, mask = block_and_mask("listed", blocks)
    possible = candidates(parsed.select("host", "path").distinct(), lengths)
    possible = possible.select("*", block.alias("block"), mask.alias("mask"))
    hits = possible.join(F.broadcast(bloom_filter(listed, blocks)), "block").where(
        F.col("bits").bitwiseAND(F.col("mask")) == F.col("mask")
    )
    exact = hits.select("host", "path", "listed").join(listed.drop("path"), "listed")
    decided = exact.groupBy("host", "path").agg(
        F.max(F.struct(F.length("listed"), "listed", "verdict")).alias("best")
    )
    return parsed.join(decided, ["host", "path"], "left").select(
        "page_id",
        "host",
        "path",
        F.col("best.listed").alias("rule"),
        F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict"),
    )
