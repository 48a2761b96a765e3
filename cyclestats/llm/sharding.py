"""Shards of nearly equal size, cut from the documents' order by sampled splitters.

Documents are put in order of their texts' hashes, so equal texts stand side by side. Samples
drawn by size give splitters at even quantiles, which part the order into ranges; ranges that
still hold too many rows are subdivided the same way, also inside a text with countless copies.
Running totals within each range and over all ranges then tell where every document stands, and
the shards are cut at equal steps of that scale.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cyclestats.llm.components import stored

#: Ranges that an overfull range is parted into, and the draws per new range that place them.
SPLITS = 64
DRAWS = 64
#: Rows of a range that one task puts in order.
RANGE_ROWS = 20_000
#: A text's copies stay in one shard unless they take more than this part of a shard.
WHOLE = 0.02

_ORDER = ["key", "doc_id", "row"]


def _splitters(ranged: DataFrame, overfull: DataFrame) -> DataFrame:
    """Splitters of each overfull range (range, cuts), at even quantiles of the bytes in it."""
    draws = SPLITS * DRAWS
    chance = F.xxhash64("row", "range").bitwiseAND((1 << 53) - 1) / F.lit(float(1 << 53))
    drawn = (
        ranged.join(overfull, "range")
        .where(chance < draws * F.col("size") / F.col("bytes"))
        .withColumn("weight", F.greatest("size", F.col("bytes") / draws))
    )
    whole = Window.partitionBy("range")
    before = F.sum("weight").over(whole.orderBy(*_ORDER)) - F.col("weight")
    return (
        drawn.withColumn("part", F.floor(SPLITS * before / F.sum("weight").over(whole)))
        .groupBy("range", "part")
        .agg(F.min(F.struct(*_ORDER)).alias("cut"))
        .where("part > 0")
        .groupBy("range")
        .agg(F.collect_list("cut").alias("cuts"))
    )


def _in_ranges(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The records with their `range`, numbered in order, and the ranges' bytes and rows."""
    ranged = records.withColumn("range", F.lit(0).cast("long"))
    while True:
        loads = stored(
            ranged.groupBy("range").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")), "loads"
        )
        overfull = loads.where(F.col("rows") > RANGE_ROWS)
        if overfull.isEmpty():
            return ranged, loads
        cuts = stored(_splitters(ranged, overfull), "splitters")
        passed = F.size(F.filter("cuts", lambda cut: cut <= F.struct(*_ORDER)))
        part = F.when(F.col("cuts").isNull(), 0).otherwise(passed)
        ranged = stored(
            ranged.join(cuts, "range", "left").withColumn("range", F.col("range") * SPLITS + part).drop("cuts"),
            "ranges",
        )


def _cuts(placed: DataFrame, total: int, shards: int) -> list[int]:
    """Where shards 1, 2, ... start: the edge next to each even step of a text's or row's bytes."""
    first, last = (F.floor(at * shards / total) for at in (F.col("at"), F.col("at") + F.col("size")))
    crossed = placed.where((first < last) & (first < shards - 1)).select(
        "key", "at", "size", F.explode(F.sequence(first + 1, F.least(last, F.lit(shards - 1)))).alias("shard")
    )
    copies = (
        placed.join(F.broadcast(crossed.select("key").distinct()), "key")  # a row per shard at most
        .groupBy("key")
        .agg(F.min("at").alias("start"), F.max(F.col("at") + F.col("size")).alias("end"))
    )
    cuts = []
    for row in crossed.join(copies, "key").orderBy("shard").collect():
        edges = (row.start, row.end)
        if row.end - row.start > WHOLE * total / shards:
            edges = (row.at, row.at + row.size)
        cuts.append(min(edges, key=lambda edge: abs(edge - row.shard * total / shards)))
    return cuts


def shard_documents(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Deals documents out to `shards` shards with nearly equal sums of sizes.

    Returns doc_id, size (UTF-8 bytes of the text plus 1), text_crc32, shard (from 0) and slot (the
    place in the shard, without gaps from 0) for every row. Sums differ by less than WHOLE of a
    shard or the largest document, whichever is more. Equal texts share a shard unless their copies
    take more than WHOLE of it. A null text counts as empty; repeated rows each get their own slot;
    null ids come first; an empty table gives no rows; other columns are ignored.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    records = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("key"),
        F.monotonically_increasing_id().alias("row"),
    )
    ranged, loads = _in_ranges(stored(records, "records"))
    total = loads.agg(F.sum("bytes")).first()[0] or 1
    in_order = Window.orderBy("range")  # one row per range, so far fewer than documents
    offsets = loads.select(
        "range",
        (F.sum("bytes").over(in_order) - F.col("bytes")).alias("bytes_before"),
        (F.sum("rows").over(in_order) - F.col("rows")).alias("rows_before"),
    )
    inside = Window.partitionBy("range").orderBy(*_ORDER)
    placed = stored(
        ranged.join(stored(offsets, "offsets"), "range").select(
            "doc_id",
            "size",
            "text_crc32",
            "key",
            (F.col("bytes_before") + F.sum("size").over(inside) - F.col("size")).alias("at"),
            (F.col("rows_before") + F.row_number().over(inside) - 1).alias("rank"),
        ),
        "placed",
    )
    shard: Column = F.lit(0)
    for cut in _cuts(placed, total, shards):
        shard += (F.col("at") >= cut).cast("int")
    sharded = placed.withColumn("shard", shard)
    starts = sharded.groupBy("shard").agg(F.min("rank").alias("start"))  # a row per shard
    return sharded.join(F.broadcast(starts), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("rank") - F.col("start")).alias("slot")
    )
