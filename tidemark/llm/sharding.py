"""Shards of near equal size through a fixed number of virtual slots.

A record's slot never changes. Only the slot-to-shard map does: each version of it is a small table, made from the slots'
sizes, and a new version moves no more slots than it must.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.workspace import saved
from tidemark.sources.tables import path_exists

SLOTS = 4096
#: Bytes that a record takes besides its text.
RECORD_BYTES = 8
MAP_SCHEMA = "version int, slot int, shard int"


def slotted(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", slots: int = SLOTS) -> DataFrame:
    """``docs`` with ``_slot`` and ``_size``. Rows that share an id but not a text get slots of their own."""
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    return docs.withColumns({
        "_slot": F.pmod(F.xxhash64(F.col(id_column).cast("string"), text), F.lit(slots)).cast("int"),
        "_size": F.octet_length(text).cast("long") + RECORD_BYTES,
    })


def rebalanced(old: dict[int, int], sizes: dict[int, int], shards: int, slots: int = SLOTS) -> dict[int, int]:
    """``old``, which may be empty, edited for new sizes or another number of shards.

    A shard above its equal share gives up its smallest slots until it fits, a shard that no longer exists gives up all;
    slots without a shard then go, the largest first, to the shard with the fewest bytes.
    """
    share = sum(sizes.values()) / shards
    held = {s: 0 for s in range(shards)}
    slot_map, free = {}, []
    for slot in sorted(range(slots), key=lambda s: (-sizes.get(s, 0), s)):
        shard = old.get(slot)
        if shard in held and held[shard] + sizes.get(slot, 0) <= share:
            slot_map[slot] = shard
            held[shard] += sizes.get(slot, 0)
        else:
            free.append(slot)
    for slot in free:
        shard = min(held, key=lambda s: (held[s], s))
        slot_map[slot] = shard
        held[shard] += sizes.get(slot, 0)
    return slot_map


def store_map(spark: SparkSession, path: str, slot_map: dict[int, int]) -> int:
    """Add ``slot_map`` as the next version of the table at ``path`` and return its number; old versions stay."""
    version = (stored_map(spark, path)[0] or 0) + 1
    rows = [(version, slot, shard) for slot, shard in sorted(slot_map.items())]
    spark.createDataFrame(rows, MAP_SCHEMA).coalesce(1).write.mode("append").parquet(path)
    return version


def stored_map(spark: SparkSession, path: str, version: int | None = None) -> tuple[int | None, dict[int, int]]:
    """A stored version of the map, by default the newest; ``(None, {})`` if there is none."""
    if not path_exists(spark, path):
        return None, {}
    versions = spark.read.schema(MAP_SCHEMA).parquet(path)
    version = version or versions.agg(F.max("version")).first()[0]
    return version, {r["slot"]: r["shard"] for r in versions.where(F.col("version") == version).collect()}


def sharded(docs: DataFrame, shards: int, id_column: str = "doc_id", text_column: str = "text", slots: int = SLOTS, map_path: str | None = None) -> DataFrame:
    """Each record's shard, and its place among the records of that shard, counted from 0 without gaps.

    Columns: the id, ``size``, ``text_crc32``, ``shard``, ``place`` and ``virtual_slot``. A null text has no bytes; null
    and repeated ids are records like others. The newest slot-to-shard map at ``map_path`` is edited for the sizes that the
    slots have now, and stored as its next version. An empty table gives an empty result.
    """
    crc = F.crc32(F.coalesce(F.col(text_column).cast("string"), F.lit("")).cast("binary"))
    rows = saved(slotted(docs, id_column, text_column, slots).select(F.col(id_column), F.col("_size").alias("size"), crc.alias("text_crc32"), "_slot", "_size"))
    counts = {r["_slot"]: (r["n"], r["bytes"]) for r in rows.groupBy("_slot").agg(F.count("*").alias("n"), F.sum("_size").alias("bytes")).collect()}
    old = stored_map(docs.sparkSession, map_path)[1] if map_path else {}
    slot_map = rebalanced(old, {s: b for s, (_, b) in counts.items()}, shards, slots)
    if map_path and slot_map != old:
        store_map(docs.sparkSession, map_path, slot_map)
    before, table = dict.fromkeys(range(shards), 0), []
    for slot, shard in sorted(slot_map.items()):
        table.append((slot, shard, before[shard]))
        before[shard] += counts.get(slot, (0, 0))[0]
    places = docs.sparkSession.createDataFrame(table, "_slot int, shard int, before long")
    nth = F.row_number().over(Window.partitionBy("_slot").orderBy(id_column, "text_crc32"))
    return rows.withColumn("nth", nth).join(F.broadcast(places), "_slot").select(
        id_column, "size", "text_crc32", "shard", (F.col("before") + F.col("nth") - 1).alias("place"), F.col("_slot").alias("virtual_slot")
    )
