"""Assign rows to shards on a consistent-hash ring with bounded loads.

The ring has a fixed number of cells. Each shard owns many of them through its
virtual nodes, and a row belongs to the next virtual node clockwise of its key's
cell. No shard takes more than its capacity: rows that meet a full shard
continue clockwise to the next one with room. Capacities differ by one row at
most and add up to the number of rows, so the shards' sizes do too. When shards
are added, a row only moves if its node, or one that had pushed it on, changed.

Only row counts per cell reach the driver, which walks round the ring once: as
many numbers as the ring has cells, whatever the size of the table. It returns
which part of each cell goes where, and the place of that part in its shard, so
rows are numbered within their shard without sorting any shard.

Defined results for odd rows: a NULL text has no bytes and checksum 0. A NULL
key is a key like any other. Rows that repeat a key are neighbours in its cell.
"""

from __future__ import annotations

from bisect import bisect_left

import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caselens.llm.common import work_table

#: Bits of the key's hash that name its cell.
CELL_BITS = 16
VIRTUAL_NODES = 512
#: What a row takes besides its text, in bytes.
ROW_BYTES = 16


def ring(shards: int, virtual_nodes: int = VIRTUAL_NODES) -> list[tuple[int, int]]:
    """(cell, shard) of every virtual node, clockwise."""
    nodes = [(xxhash.xxh64_intdigest(f"{s}/{v}"), s) for s in range(shards) for v in range(virtual_nodes)]
    return [(h >> (64 - CELL_BITS), s) for h, s in sorted(nodes)]


def place_cells(counts: dict[int, int], shards: int, virtual_nodes: int = VIRTUAL_NODES) -> list[tuple[int, int, int, int, int]]:
    """(cell, from, to, shard, slot): rows ``from`` up to ``to`` of the cell go to ``shard``, starting at ``slot``."""
    nodes, total = ring(shards, virtual_nodes), sum(counts.values())
    room = [total // shards + (s < total % shards) for s in range(shards)]
    taken, after = [0] * shards, list(range(len(nodes)))  # after: where to look for room, shortened as shards fill

    def with_room(i: int) -> int:
        path = []
        while taken[nodes[i][1]] >= room[nodes[i][1]] or after[i] != i:
            path.append(i)
            i = after[i] if after[i] != i else (i + 1) % len(nodes)
        for j in path:
            after[j] = i
        return i

    placed = []
    for cell in sorted(counts):
        at, i = 0, bisect_left(nodes, (cell, -1)) % len(nodes)
        while at < counts[cell]:
            i = with_room(i)
            shard = nodes[i][1]
            n = min(counts[cell] - at, room[shard] - taken[shard])
            placed.append((cell, at, at + n, shard, taken[shard]))
            taken[shard] += n
            at += n
    return placed


def sharded(rows: DataFrame, key: Column, shards: int, virtual_nodes: int = VIRTUAL_NODES) -> DataFrame:
    """``rows`` with ``shard`` and ``slot``, the row's number in its shard from 0."""
    dealt = work_table(
        rows.drop("shard", "slot").select(F.struct("*").alias("row"), F.xxhash64(key).alias("hash")).withColumn(
            "cell", F.shiftrightunsigned("hash", 64 - CELL_BITS).cast("int")
        ),
        "ring-cells",
    )
    counts = {r["cell"]: r["count"] for r in dealt.groupBy("cell").count().collect()}  # at most 2 ** CELL_BITS rows
    placed = rows.sparkSession.createDataFrame(
        place_cells(counts, shards, virtual_nodes), "at_cell int, first long, last long, shard int, base long"
    )
    number = F.row_number().over(Window.partitionBy("cell").orderBy("hash", F.xxhash64("row"))) - 1
    here = (F.col("cell") == F.col("at_cell")) & (F.col("number") >= F.col("first")) & (F.col("number") < F.col("last"))
    return dealt.withColumn("number", number).join(F.broadcast(placed), here).select(
        "row.*", "shard", (F.col("base") + F.col("number") - F.col("first")).alias("slot")
    )


def sharded_documents(docs: DataFrame, shards: int) -> DataFrame:
    """Size, text checksum, shard and slot of every document. Only these few numbers are moved."""
    text = F.encode(F.coalesce(F.col("text"), F.lit("")), "utf-8")
    sizes = docs.select("doc_id", (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return sharded(sizes, F.col("doc_id"), shards)


def write_shards(docs: DataFrame, path: str, shards: int, key: str = "doc_id") -> None:
    """Write the rows to one folder for each shard."""
    sharded(docs, F.col(key), shards).write.partitionBy("shard").parquet(path)
