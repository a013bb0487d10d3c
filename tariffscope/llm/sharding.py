"""Shards from a consistent-hash ring with virtual nodes and bounded loads."""

from __future__ import annotations

import bisect
import hashlib

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tariffscope.llm.storage import stored

#: Equal arcs of the ring; rows of an arc move together. A fixed number, whatever the data's size.
ARCS = 1 << 16
VIRTUAL_NODES = 512


def ring_shards(docs: DataFrame, n_shards: int, slack: float = 0.0005,
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return ``(id, size, text_crc32, shard, slot)``, one row per row of ``docs``.

    Ids are hashed to arcs of a ring on which every shard has many points. An arc belongs to
    the first point clockwise whose shard still has room; a shard is full at ``1 + slack``
    times the mean load. Loads are bytes: the UTF-8 text plus 16 per row. So shards are
    almost equally large, and another number of shards moves only the arcs next to new
    points and those that no longer fit. If an arc (a huge text) fits nowhere, the emptiest shard takes it.

    Only the arcs' totals reach the driver, at most ``ARCS`` rows. ``slot`` numbers the rows
    of a shard from 0 without gaps. A null text has no bytes; rows with equal ids share an arc.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = stored(docs.select(
        F.col(id_col).alias("id"), (F.octet_length(text) + F.lit(16)).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.pmod(F.xxhash64(id_col), F.lit(ARCS)).cast("int").alias("arc")), "sizes")
    loads = rows.groupBy("arc").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
    shard_of = assign_arcs({r["arc"]: r["size"] for r in loads}, n_shards, slack)
    used, plan = [0] * n_shards, []
    for r in sorted(loads):
        plan.append((r["arc"], shard_of[r["arc"]], used[shard_of[r["arc"]]]))
        used[shard_of[r["arc"]]] += r["n"]
    arcs = docs.sparkSession.createDataFrame(plan, "arc int, shard int, first long")
    place = F.row_number().over(Window.partitionBy("arc").orderBy("id", "text_crc32", "size")) - 1
    return (rows.withColumn("place", place).join(F.broadcast(arcs), "arc")
            .select(F.col("id").alias(id_col), "size", "text_crc32", "shard", (F.col("first") + F.col("place")).alias("slot")))


def assign_arcs(loads: dict[int, int], n_shards: int, slack: float) -> dict[int, int]:
    """The shard of each arc; the largest arcs choose first, so that small ones fill the gaps."""
    points = sorted((int.from_bytes(hashlib.blake2b(f"{s}:{v}".encode(), digest_size=8).digest()) % ARCS, s)
                    for s in range(n_shards) for v in range(VIRTUAL_NODES))
    places, owners = [p for p, _ in points], [s for _, s in points]
    room = [sum(loads.values()) / n_shards * (1 + slack)] * n_shards
    chosen = {}
    for arc in sorted(loads, key=lambda a: (-loads[a], a)):
        at, load, tried = bisect.bisect_left(places, arc), loads[arc], set()
        while len(tried) < n_shards:
            shard = owners[at % len(owners)]
            if shard not in tried and room[shard] >= load:
                break
            tried.add(shard)
            at += 1
        else:
            shard = max(range(n_shards), key=lambda s: (room[s], -s))
        room[shard] -= load
        chosen[arc] = shard
    return chosen
