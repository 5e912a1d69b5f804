"""Sharding through a fixed number of virtual slots.

A record belongs to a slot by hash, and a small versioned map says which shard holds each
slot. Rebalancing edits the map: it moves a few slots and leaves all others where they are.
Copies of one text share a slot, unless they weigh so much that they must be spread.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockwatch.llm.common import numbered, saved

SLOTS = 8192
RECORD_BYTES = 8        # stored beside each text
HEAVY_SHARE = 32        # copies that make up more than this part of an equal shard are spread


def sized(docs: DataFrame) -> DataFrame:
    """``doc_id, size, text_crc32, text_hash`` per document; a null text has no bytes."""
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", (F.octet_length(text) + RECORD_BYTES).cast("long").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"),
                       F.xxhash64(text).alias("text_hash"))


def with_slots(records: DataFrame, shards: int, slots: int = SLOTS) -> DataFrame:
    """Add ``virtual_slot``: by text, or by document where one text outweighs a slot.

    At most ``HEAVY_SHARE * shards`` texts can be that heavy, so their list stays small.
    """
    total = records.agg((F.sum("size") / (HEAVY_SHARE * shards)).alias("most"))
    heavy = (records.groupBy("text_hash").agg(F.sum("size").alias("bytes"))
             .join(F.broadcast(total), F.col("bytes") > F.col("most"))
             .select("text_hash", F.lit(True).alias("heavy")))
    key = F.when(F.col("heavy"), F.xxhash64("doc_id", "text_hash")).otherwise(F.col("text_hash"))
    return (records.join(F.broadcast(heavy), "text_hash", "left")
            .withColumn("virtual_slot", F.pmod(F.xxhash64(key), F.lit(slots)).cast("int"))
            .drop("heavy"))


def first_map(spark, shards: int, slots: int = SLOTS) -> DataFrame:
    """Version 0 of the map, ``version, virtual_slot, shard``: slots dealt out in turn."""
    return spark.range(slots).select(
        F.lit(0).alias("version"), F.col("id").cast("int").alias("virtual_slot"),
        (F.col("id") % shards).cast("int").alias("shard"))


def store_map(slot_map: DataFrame, folder: str) -> None:
    """Add a version of the map to the versions kept in ``folder``."""
    slot_map.coalesce(1).write.mode("append").partitionBy("version").parquet(folder)


def latest_map(spark: SparkSession, folder: str) -> DataFrame:
    """The newest version kept in ``folder``."""
    versions = spark.read.schema("virtual_slot int, shard int, version int").parquet(folder)
    newest = versions.agg(F.max("version")).first()[0]
    return versions.where(F.col("version") == newest).select("version", "virtual_slot", "shard")


def rebalanced(slot_map: DataFrame, loads: DataFrame, shards: int) -> DataFrame:
    """The next version of ``slot_map``, edited so that all shards hold nearly equal bytes.

    ``loads`` holds ``virtual_slot, bytes``. A shard keeps its slots, heaviest first, as far
    as they fit its equal share; the other slots go, heaviest first, to the shard with the
    fewest bytes. Shards may have been added or removed since the last version. All state is
    one row per slot, whose number is fixed, so the edit is one expression over an array.
    """
    slots = (slot_map.join(loads, "virtual_slot", "left")
             .select("version", "virtual_slot", "shard",
                     F.coalesce("bytes", F.lit(0)).cast("long").alias("bytes")))
    share = F.broadcast(slots.agg((F.sum("bytes") / shards).alias("share")))
    kept = F.expr("sum(bytes) OVER (PARTITION BY shard ORDER BY bytes DESC, virtual_slot "
                  "ROWS UNBOUNDED PRECEDING)")
    marked = (slots.withColumn("upto", kept).join(share)
              .withColumn("stays", (F.col("upto") <= F.col("share")) & (F.col("shard") < shards)))
    state = marked.agg(
        F.max("version").alias("version"),
        F.sort_array(F.collect_list(F.when(~F.col("stays"), F.struct("bytes", "virtual_slot"))),
                     asc=False).alias("moving"),
        *[F.coalesce(F.sum(F.when(F.col("stays") & (F.col("shard") == s), F.col("bytes"))),
                     F.lit(0)).alias(f"load_{s}") for s in range(shards)])
    placed = F.expr(f"""
        aggregate(moving,
          struct(array({', '.join(f'load_{s}' for s in range(shards))}) AS loads,
                 CAST(array() AS array<int>) AS shards),
          (done, slot) -> named_struct(
            'loads', transform(done.loads, (b, i) -> b + if(
                i + 1 = array_position(done.loads, array_min(done.loads)), slot.bytes, 0L)),
            'shards', concat(done.shards, array(
                CAST(array_position(done.loads, array_min(done.loads)) - 1 AS int)))),
          done -> done.shards)""")
    moved = (state.withColumn("to", placed)
             .select(F.posexplode("to").alias("n", "to"), "moving")
             .select(F.expr("moving[n].virtual_slot").alias("virtual_slot"), "to"))
    return (marked.join(F.broadcast(moved), "virtual_slot", "left")
            .select((F.col("version") + 1).alias("version"), "virtual_slot",
                    F.coalesce("to", "shard").alias("shard")))


def assign(docs: DataFrame, shards: int, slot_map: DataFrame | None = None,
           map_folder: str | None = None) -> DataFrame:
    """One row per document: ``doc_id, size, text_crc32, virtual_slot, map_version, shard, slot``.

    ``slot_map`` is the last version (see ``latest_map``; none: slots dealt out in turn); the bytes
    per slot give the next one, which is applied and, with ``map_folder``, kept there. ``slot`` numbers the documents of a
    shard from 0. Repeated rows each take a place; an empty table gives no rows.
    """
    records = saved(with_slots(saved(sized(docs), "records"), shards), "slotted")
    loads = records.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"))
    current = slot_map if slot_map is not None else first_map(docs.sparkSession, shards)
    edited = saved(rebalanced(current, loads, shards), "slot-map")
    if map_folder is not None:
        store_map(edited, map_folder)
    placed = records.join(F.broadcast(edited), "virtual_slot") \
                    .withColumnRenamed("version", "map_version")
    return places(placed, "shard").select("doc_id", "size", "text_crc32", "virtual_slot",
                                          "map_version", "shard", "slot")


def places(rows: DataFrame, group: str, *order: Column) -> DataFrame:
    """Add ``slot``: the place of each row in its group, from 0 without gaps."""
    order = order or (F.asc_nulls_last("doc_id"), F.asc("text_hash"))
    ranked = numbered(rows, F.asc(group), *order, name="_row")
    first = ranked.groupBy(group).agg(F.min("_row").alias("_first"))
    return (ranked.join(F.broadcast(first), group)
            .withColumn("slot", F.col("_row") - F.col("_first")).drop("_row", "_first"))
