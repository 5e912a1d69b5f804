"""Pure merges behind the three write rules: upsert, type-1 dimension update and
insert-if-absent.  Each takes the stored rows and the incoming rows and returns the
merged rows with a column telling where each row came from; writers persist them."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


FILTER_BITS = 1 << 26  # of the filter over stored keys; broadcast as one number per 64 bits


def upsert(current: DataFrame, incoming: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Incoming rows replace stored rows of the same key, whatever their timestamps.

    Output: one row per key of either side plus ``change`` = ``inserted`` (only
    incoming), ``updated`` (both, even if equal) or ``kept`` (only stored).
    ``incoming`` must hold one row per key.

    Planned as a union and one grouped ``max_by`` keyed on the merge key: a single
    shuffle with map-side partial aggregation, so a hot key cannot pile up.
    """
    return upsert_marked(current, incoming, keys).drop("differs")


def upsert_marked(current: DataFrame, incoming: DataFrame, keys: Sequence[str]) -> DataFrame:
    """As :func:`upsert`, with ``differs``: whether the key's row is not what was stored."""
    cols = [c for c in current.columns]
    tagged = (current.select(*cols, F.lit(0).alias("_src"))
              .unionByName(incoming.select(*cols, F.lit(1).alias("_src"))))
    non_key = [c for c in cols if c not in keys]
    merged = tagged.groupBy(*keys).agg(
        F.max_by(F.struct(*non_key), F.col("_src")).alias("_row"),
        F.max("_src").alias("_new"), F.count(F.lit(1)).alias("_n"),
        (~F.min(F.struct(*non_key)).eqNullSafe(F.max(F.struct(*non_key)))).alias("_unequal"))
    change = (F.when(F.col("_n") > 1, F.lit("updated"))
              .when(F.col("_new") == 1, F.lit("inserted")).otherwise(F.lit("kept")))
    return merged.select(*[F.col(c) if c in keys else F.col(f"_row.{c}").alias(c) for c in cols],
                         change.alias("change"),
                         (F.col("_unequal") | (change == "inserted")).alias("differs"))


def stamp(incoming: DataFrame, as_of: datetime, column: str = "updated_at") -> DataFrame:
    """Stamp every incoming dimension row with the load time, changed or not."""
    return incoming.withColumn(column, F.lit(as_of).cast("timestamp"))


def append_absent(current: DataFrame, incoming: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Stored rows plus incoming rows whose key is not stored yet; the stored row wins.

    Output carries ``origin`` = ``stored`` or ``appended``.
    """
    cols = current.columns
    new = incoming.select(*cols).join(current.select(*keys), list(keys), "left_anti")
    return (current.withColumn("origin", F.lit("stored"))
            .unionByName(new.select(*cols).withColumn("origin", F.lit("appended"))))


def possibly_stored(current: DataFrame, incoming: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``incoming`` with ``_seen``: false only for keys that are certainly not in ``current``.

    Every stored key sets one of ``FILTER_BITS`` bits (a Bloom filter with one hash), so the
    broadcast filter has a fixed size, however many keys are stored.
    """
    return _marked(current.select(F.xxhash64(*keys).alias("_hash")), incoming, keys)


def _marked(hashes: DataFrame, incoming: DataFrame, keys: Sequence[str]) -> DataFrame:
    place = F.pmod(F.xxhash64(*keys), F.lit(FILTER_BITS))
    word, bit = F.floor(place / 64).alias("_word"), F.expr("shiftleft(1L, CAST(_place % 64 AS INT))")
    bits = (hashes.select(F.pmod("_hash", F.lit(FILTER_BITS)).alias("_place")).select(F.floor(F.col("_place") / 64).alias("_word"),
                                                         bit.alias("_bit"))
            .groupBy("_word").agg(F.bit_or("_bit").alias("_bits")))
    return (incoming.select("*", place.alias("_place"), word).join(F.broadcast(bits), "_word", "left")
            .withColumn("_seen", F.coalesce(F.col("_bits").bitwiseAND(bit) != 0, F.lit(False)))
            .select(*incoming.columns, "_seen"))


def copies_apart(rows: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """``rows`` that certainly are the only ones of their key, and all others.

    Only the others must be shuffled whole to choose among copies; to find them, a hash of each
    key is shuffled. ``rows`` are read three times; pass stored ones.
    """
    repeated = (rows.select(F.xxhash64(*keys).alias("_hash")).groupBy("_hash")
                .agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_hash"))
    marked = _marked(repeated, rows, keys)
    return marked.where("NOT _seen").drop("_seen"), marked.where("_seen").drop("_seen")


def new_rows(current: DataFrame, incoming: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Incoming rows whose key is not in ``current``: what an insert-if-absent adds.

    Only rows that may be stored take part in the join, so new rows are not shuffled for it.
    ``incoming`` is read twice; pass rows that are computed already.
    """
    marked = possibly_stored(current, incoming, keys)
    return marked.where("NOT _seen").drop("_seen").unionByName(
        marked.where("_seen").drop("_seen").join(current.select(*keys), list(keys), "left_anti"))


def earliest_landing(fetches: DataFrame, keys: Sequence[str] = ("source", "extracted_at")
                     ) -> DataFrame:
    """Per archive key: the payload of the earliest landing, ties by smallest fetch_id."""
    single, copied = copies_apart(fetches.select(*keys, "landed_at", "fetch_id", "payload"), keys)
    pick = F.min(F.struct("landed_at", "fetch_id", "payload")).alias("p")
    return single.select(*keys, "payload").unionByName(
        copied.groupBy(*keys).agg(pick).select(*keys, F.col("p.payload").alias("payload")))
