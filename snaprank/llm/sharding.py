"""Spread documents over shards so that linked ones meet and the shards stay even.

Documents are linked through hubs (equal texts, a shared host): all documents of a hub are
neighbours. In each pass a document wants to join the shard that holds most of its strongest
hub. A shard admits as many hubs as its quota has room for; only the last pass turns nobody
away. In the end all documents are lined up by shard and hub and cut into runs of equal length,
which evens out the last differences. Where a cut parts a hub, the smaller part changes places with
documents that have no links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaprank.sources.storage import materialize

SHARDS = 40
PASSES = 4
#: Rows a shard may hold during the passes, relative to an even share.
QUOTA = 1.05


def _wishes(placed: DataFrame, links: DataFrame) -> DataFrame:
    """For each linked document that would rather be elsewhere: (id, hub, shard, wish)."""
    votes = links.join(placed, "id").groupBy("hub", "shard").agg(F.count("id").alias("n"))
    # Ties go to a shard by chance, or the last shards would be wished for most.
    chance = F.xxhash64("hub", "shard").alias("chance")
    leading = votes.groupBy("hub").agg(F.max(F.struct("n", chance, "shard")).alias("top"))
    strongest = links.join(leading, "hub").groupBy("id").agg(
        F.max(F.struct("top.n", "top.chance", "top.shard", "hub")).alias("goal")
    )
    return placed.join(strongest, "id").filter(F.col("goal.shard") != F.col("shard")).select(
        "id", "goal.hub", "shard", F.col("goal.shard").alias("wish")
    )


def _moved(placed: DataFrame, links: DataFrame, number: int, room: float) -> DataFrame:
    """One pass: documents move to the shard they wish for as far as quotas allow."""
    wishes = materialize(_wishes(placed, links), "wishes")
    sizes = placed.groupBy("shard").agg(F.count("id").alias("n"))
    leaving = wishes.groupBy("shard").agg(F.count("id").alias("leaving"))
    coming = wishes.groupBy(F.col("wish").alias("shard")).agg(F.count("id").alias("coming"))
    # One row per shard. Counting on all wishes to leave would overfill a shard if others
    # turn them down, so only half of them make room.
    open_share = sizes.join(leaving, "shard", "left").join(coming, "shard").select(
        F.col("shard").alias("wish"),
        ((F.lit(room) - F.col("n") + F.coalesce("leaving", F.lit(0)) / 2) / F.col("coming"))
        .alias("share"),
    )
    draw = F.pmod(F.xxhash64("hub", F.lit(number)), F.lit(1 << 20)) / F.lit(1 << 20)
    admitted = wishes.join(F.broadcast(open_share), "wish").filter(draw < F.col("share"))
    return placed.join(admitted.select("id", "wish"), "id", "left").select(
        "id", F.coalesce("wish", "shard").alias("shard")
    )


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """`rows` with their `rank` in the given order, from 0. No task sees more than its own range."""
    lined = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    place = F.monotonically_increasing_id()
    lined = lined.select("*", F.shiftright(place, 33).alias("part"), F.expr(
        "monotonically_increasing_id() & 8589934591").alias("at"))
    lined = materialize(lined, "lined_up")  # numbered once, so that no rerun deals differently
    before, starts = 0, []
    for row in lined.groupBy("part").count().orderBy("part").collect():  # one row per task
        starts.append((row["part"], before))
        before += row["count"]
    starts = rows.sparkSession.createDataFrame(starts, "part long, before long")
    rank = (F.col("before") + F.col("at")).alias("rank")
    return lined.join(F.broadcast(starts), "part").select(*rows.columns, rank)


def _reunited(places: DataFrame) -> DataFrame:
    """Bring hubs together that lie in several shards: (id, shard, slot) from (id, hub, shard, slot).

    Members outside the shard that holds most of their hub swap places with unlinked documents
    there, as far as it has any, so that shards keep their sizes.
    """
    parts = places.filter("hub is not null").groupBy("hub", "shard").agg(F.count("id").alias("n"))
    homes = parts.groupBy("hub").agg(
        F.max(F.struct("n", "shard"))["shard"].alias("home"), F.count("shard").alias("parts")
    ).filter("parts > 1")
    strays = places.join(homes, "hub").filter("shard <> home")
    strays = _numbered(strays.select("id", "home", "shard", "slot"), ["home", "id"])
    unlinked = places.filter("hub is null").join(
        F.broadcast(strays.select(F.col("home").alias("shard")).distinct()), "shard", "left_semi"
    )
    unlinked = _numbered(unlinked.select("id", F.col("shard").alias("home"), "slot"), ["home", "id"])

    def within_home(rows: DataFrame) -> DataFrame:
        first = rows.groupBy("home").agg(F.min("rank").alias("first"))  # one row per shard
        return rows.join(F.broadcast(first), "home").withColumn("turn", F.expr("rank - first"))

    pairs = within_home(strays).alias("s").join(within_home(unlinked).alias("u"), ["home", "turn"])
    pairs = pairs.select(
        F.explode(F.array(
            F.struct(F.col("s.id"), F.col("home").alias("shard"), F.col("u.slot")),
            F.struct(F.col("u.id"), F.col("s.shard"), F.col("s.slot")),
        )).alias("moved")
    ).select(F.col("moved.id").alias("id"), "moved")
    return places.join(pairs, "id", "left").select(
        "id", F.coalesce("moved.shard", "shard").alias("shard"),
        F.coalesce("moved.slot", "slot").alias("slot"),
    )


def balanced_shards(
    ids: DataFrame, links: DataFrame, shards: int = SHARDS, passes: int = PASSES
) -> DataFrame:
    """Shard and slot of every document: (id, shard, slot).

    `ids` has one column of unique ids, `links` pairs (id, hub) of any number per document; a
    null hub links nothing. Shards differ by one document at most, and slots count from 0
    within each. A document of several hubs counts with the first at the final cut. An empty table gives no rows.
    """
    ids = ids.toDF("id")
    links = links.toDF("id", "hub").filter("hub is not null").distinct()
    shared = links.groupBy("hub").count().filter("count > 1").select("hub")
    links = materialize(links.join(shared, "hub", "left_semi"), "hub_links")
    placed = ids.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int"))
    placed = materialize(placed, "placed")
    total = placed.count()
    for number in range(passes):
        room = total if number == passes - 1 else QUOTA * total / shards
        moved = _moved(placed, links, number, room)
        placed = materialize(moved, "placed")

    main = links.groupBy("id").agg(F.min("hub").alias("hub"))
    lined = _numbered(placed.join(main, "id", "left"), ["shard", "hub", "id"])
    cut = F.expr(f"rank * {shards} div {max(total, 1)}").cast("int")
    first = F.expr(f"(shard * {max(total, 1)}L + {shards - 1}) div {shards}")
    places = lined.withColumn("shard", cut).select(
        "id", "hub", "shard", (F.col("rank") - first).alias("slot")
    )
    return _reunited(materialize(places, "places"))


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents in 40 shards with equal numbers of rows and equal texts side by side.

    A repeated row comes out once. Of different texts under one doc_id, the shortest counts."""
    text = F.coalesce("text", F.lit(""))
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.when(F.col("text").isNotNull(), F.xxhash64("text")).alias("hub"),
    )
    docs = docs.groupBy("doc_id").agg(F.min(F.struct("size", "text_crc32", "hub")).alias("doc"))
    docs = docs.select("doc_id", "doc.*")
    docs = materialize(docs, "document_sizes")
    shards = balanced_shards(docs.select("doc_id"), docs.select("doc_id", "hub"))
    return docs.join(shards, docs["doc_id"] == shards["id"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
