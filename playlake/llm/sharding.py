"""Documents dealt into shards of equal row counts, with linked documents together.

Balanced label propagation: at first a document's shard follows from a hash of its id.
Documents are linked if they have the same ``link`` value.  In each round, documents ask
to move to the shard that holds most of their neighbours, and as many are let in as that
shard has room for.  Neighbours that start in one shard move as one unit, so a link shared
by a third of all rows is no more than one small row for each shard.  At last, documents
are put in the order of their shards and the order is cut into equal parts, which moves
only the few that the quotas left over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROUNDS = 4
#: Room that a shard has beyond its equal part while documents move.
SLACK = 0.1


def propagate(units: DataFrame, shards: int, free: dict[int, float]) -> DataFrame:
    """One round: ``units`` (``link, start, rows, shard``) with new shards.

    ``free`` is the room in each shard.  Which of too many units get in is decided by a hash.
    """
    there = units.groupBy("link", "shard").agg(F.sum("rows").alias("rows"))
    spread = F.pmod(F.xxhash64("link", "shard"), F.lit(1 << 20))
    wanted = there.groupBy("link").agg(
        F.max(F.struct("rows", spread.alias("tie"), "shard"))["shard"].alias("wanted")
    )
    asking = units.join(wanted, "link")
    moves = F.col("wanted") != F.col("shard")
    flows = asking.where(moves).groupBy("shard", "wanted").agg(F.sum("rows").alias("rows")).collect()
    shares = []
    for k in range(shards):
        # Room is also made by those that ask to leave.
        room = free[k] + sum(row["rows"] for row in flows if row["shard"] == k)
        demand = sum(row["rows"] for row in flows if row["wanted"] == k)
        shares.append(min(1.0, max(0.0, room) / max(demand, 1)))
    share = F.element_at(F.array(*map(F.lit, shares)), F.col("wanted") + 1)
    drawn = F.pmod(F.xxhash64("link", "start", "shard"), F.lit(10_000)) / 10_000
    shard = F.when(moves & (drawn < share), F.col("wanted")).otherwise(F.col("shard"))
    return asking.select("link", "start", "rows", shard.alias("shard"))


def assign_shards(rows: DataFrame, shards: int = 16, rounds: int = ROUNDS) -> DataFrame:
    """``rows`` with ``shard`` (from 0) and ``slot`` (from 0, without gaps, in each shard).

    ``rows`` has ``doc_id`` and ``link``; a null link links nothing.  Row counts of the shards
    are at most one apart.  Equal ids with equal links start together.  An empty table gives
    none.  Intermediate tables are small and are kept by ``checkpoint()``.
    """
    start = F.pmod(F.xxhash64("doc_id"), F.lit(shards)).cast("int")
    placed = rows.withColumn("start", start)
    units = placed.where("link is not null").groupBy("link", "start").agg(F.count("*").alias("rows"))
    linked = units.groupBy("link").agg(F.sum("rows").alias("total")).where("total > 1").select("link")
    units = units.join(linked, "link").withColumn("shard", F.col("start")).checkpoint()
    loads = {row["start"]: row["count"] for row in placed.groupBy("start").count().collect()}
    total = sum(loads.values())
    capacity = total / shards * (1 + SLACK)
    first = {row["shard"]: row["n"] for row in _loads(units)}
    for _ in range(rounds):
        now = {row["shard"]: row["n"] for row in _loads(units)}
        free = {
            k: capacity - loads.get(k, 0) + first.get(k, 0) - now.get(k, 0) for k in range(shards)
        }
        units = propagate(units, shards, free).checkpoint()

    moved = units.where("shard <> start").select("link", "start", "shard")
    ordered = (
        placed.join(moved, ["link", "start"], "left")
        .withColumn("label", F.coalesce("shard", "start"))
        .drop("shard", "start")
        .repartitionByRange("label", "link", "doc_id")
        .sortWithinPartitions("label", "link", "doc_id")
        .withColumn("at", F.monotonically_increasing_id())
        .checkpoint()  # the ranges are drawn anew whenever they are computed
    )
    part, within = F.shiftright("at", 33), F.col("at").bitwiseAND((1 << 33) - 1)
    before, offsets = 0, []
    for row in ordered.groupBy(part.alias("part")).count().orderBy("part").collect():
        offsets.append((row["part"], before))
        before += row["count"]
    starts = ordered.sparkSession.createDataFrame(offsets or [(0, 0)], "part long, before long")
    ranked = ordered.withColumn("part", part).join(F.broadcast(starts), "part")
    ranked = ranked.withColumn("rank", F.col("before") + within)
    ranked = ranked.withColumn("shard", F.expr(f"rank * {shards} div {max(total, 1)}").cast("int"))
    first_rank = F.expr(f"(shard * {total}L + {shards - 1}) div {shards}")
    return ranked.withColumn("slot", F.col("rank") - first_rank).drop(
        "at", "part", "before", "rank", "label"
    )


def _loads(units: DataFrame) -> list:
    return units.groupBy("shard").agg(F.sum("rows").alias("n")).collect()


def shard_documents(documents: DataFrame, shards: int = 16) -> DataFrame:
    """Shards of documents, with equal texts as links.

    Returns ``doc_id, size, text_crc32, law, shard, slot, grown_shard``: the text's UTF-8
    bytes plus one, its checksum, the law ``rows`` (row counts at most one apart), the place,
    and null, since a further shard would change all places.  A null text has no bytes and is
    linked with nothing.  Columns other than ``doc_id`` and ``text`` are not read.
    """
    text = F.col("text").cast("binary")
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1
    checksum = F.coalesce(F.crc32(text), F.lit(0).cast("long"))
    rows = documents.select(
        F.col("doc_id").cast("long"),
        size.alias("size"),
        checksum.alias("text_crc32"),
        F.when(text.isNotNull(), F.xxhash64(text, size, checksum)).alias("link"),
    )
    return assign_shards(rows, shards).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
