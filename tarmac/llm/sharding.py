"""Deals documents into shards of near equal size on a consistent-hash ring.

Every shard has many points (virtual nodes) on a ring, and a key belongs to the first
point clockwise of its hash.  Loads are bounded: a shard that is full passes further keys
on to the next point clockwise whose shard has room.  So no shard holds more than
``1 + slack`` times the mean, and when shards are added or taken away, only keys near
the changed points and the overflow move.

The ring is divided into 65,536 cells.  Their loads are summed in one aggregate; the walk
round the ring takes place over those sums, whose number no corpus changes.
"""

from __future__ import annotations

from bisect import bisect_left

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tarmac.llm.text import checkpointed, free_name

CELLS = 1 << 16


def deal_cells(loads: dict[int, int], shards: int, virtual_nodes: int = 128, slack: float = 0.002) -> dict[int, int]:
    """The shard of each cell, given the cells' loads.

    Cells are placed in an order fixed by their hash, so that reruns agree.  A cell that
    fits nowhere (its load is a good part of a whole shard) goes to the emptiest shard.
    """
    ring = sorted((xxh64_intdigest(f"{shard}/{node}") % CELLS, shard) for shard in range(shards) for node in range(virtual_nodes))
    points = [point for point, _ in ring]
    limit = (1 + slack) * sum(loads.values()) / shards
    filled = [0] * shards
    home = {}
    for cell in sorted(loads, key=lambda c: (xxh64_intdigest(str(c)), c)):
        start = bisect_left(points, cell)
        clockwise = (ring[(start + i) % len(ring)][1] for i in range(len(ring)))
        roomy = (shard for shard in clockwise if filled[shard] + loads[cell] <= limit)
        home[cell] = next(roomy, None)
        if home[cell] is None:
            home[cell] = min(range(shards), key=lambda shard: (filled[shard], shard))
        filled[home[cell]] += loads[cell]
    return home


def _cell(key: str, text: str) -> Column:
    """Ring cell of a key; rows without a key are spread by their text."""
    hashed = F.when(F.col(key).isNull(), F.xxhash64(text)).otherwise(F.xxhash64(key))
    return F.shiftrightunsigned(hashed, 48).cast("int")


def text_size(text: str) -> Column:
    """Bytes a text takes in a shard: its UTF-8 bytes and an 8-byte length."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 8).cast("bigint")


def _homes(celled: DataFrame, shards: int, **options) -> DataFrame:
    """``cell``, ``shard`` and ``first_slot``, the number of rows in earlier cells of the shard."""
    sums = celled.groupBy("cell").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("rows")).collect()
    home = deal_cells({r["cell"]: r["size"] for r in sums}, shards, **options)
    next_slot, rows = [0] * shards, []
    for r in sorted(sums, key=lambda r: r["cell"]):
        shard = home[r["cell"]]
        rows.append((r["cell"], shard, next_slot[shard]))
        next_slot[shard] += r["rows"]
    return F.broadcast(celled.sparkSession.createDataFrame(rows, "cell int, shard int, first_slot bigint"))


def assign_shards(docs: DataFrame, shards: int = 24, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """``docs`` with ``shard``, from 0; rows do not move between executors.

    Rows with equal keys share a shard.  NULL texts have the size of an empty one.  A column
    already called ``shard`` stays, and the new one gets an underscore.
    """
    name, cell = free_name(docs, "shard"), free_name(docs, "__cell")
    homes = _homes(docs.select(_cell(key, text).alias("cell"), text_size(text).alias("size")), shards, **options)
    homes = homes.select(F.col("cell").alias(cell), F.col("shard").alias(name))
    return docs.withColumn(cell, _cell(key, text)).join(homes, cell).drop(cell)


def shard_report(docs: DataFrame, shards: int = 24) -> DataFrame:
    """Per row: size, checksum, shard, and its place in the shard, gapless from 0."""
    celled = checkpointed(docs.select(
        "doc_id", text_size("text").alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), _cell("doc_id", "text").alias("cell")
    ))
    order = Window.partitionBy("cell").orderBy("doc_id", "text_crc32", "size")
    placed = celled.withColumn("place", F.row_number().over(order)).join(_homes(celled, shards), "cell")
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        (F.col("first_slot") + F.col("place") - 1).alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )
