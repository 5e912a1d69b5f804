"""Exact deduplication that stays even when one text makes up much of the corpus.

Texts are equal when identical after lower-casing A-Z. Each task first merges its own
copies; a text held by very many rows is then merged in salted parts and the winners of
the parts once more. Every merge groups by the text itself, so two texts are never taken
for one because their digests agree.
"""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOT_ROWS = 1_000   # texts with more rows are merged in salted parts
HOT_SHARE = 0.001  # ... if they also hold this share of the rows, so at most 1/HOT_SHARE texts
SALTS = 64


def folded(text: Column) -> Column:
    """``text`` with A-Z lower-cased and nothing else changed; null becomes empty."""
    text = F.coalesce(text, F.lit(""))
    ascii_only = F.length(text) == F.octet_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def groups(docs: DataFrame, digest: Callable[[Column], Column] = sha256,
           hot_rows: int = HOT_ROWS) -> DataFrame:
    """One row per distinct text: ``digest, check, keep_id, group_size``.

    ``keep_id`` is the largest ``doc_id`` (null only if all are null). ``check`` is a second
    hash, by which rows find their text should digests ever agree.
    """
    rows = docs.select("doc_id", folded(F.col("text")).alias("body")) \
               .withColumn("digest", digest(F.col("body")))
    counts = rows.groupBy("digest").agg(F.count(F.lit(1)).alias("n"))
    total = F.broadcast(docs.agg((F.count(F.lit(1)) * HOT_SHARE).alias("least")))
    hot = counts.join(total, (F.col("n") > hot_rows) & (F.col("n") > F.col("least"))) \
                .select("digest")
    winner = [F.max("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("n")]
    cold = rows.join(F.broadcast(hot), "digest", "left_anti").groupBy("digest", "body").agg(*winner)
    parts = rows.join(F.broadcast(hot), "digest", "left_semi") \
                .withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS))) \
                .groupBy("digest", "body", "salt").agg(*winner)
    merged = parts.groupBy("digest", "body").agg(F.max("doc_id").alias("doc_id"),
                                                 F.sum("n").alias("n"))
    return cold.unionByName(merged).select(
        "digest", F.xxhash64("body").alias("check"), F.col("doc_id").alias("keep_id"),
        F.col("n").alias("group_size"))


def decisions(docs: DataFrame, digest: Callable[[Column], Column] = sha256,
              hot_rows: int = HOT_ROWS) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, digest``.

    Null and empty texts form one group. Of rows that share both ``doc_id`` and text, one
    is kept at most, so every group keeps exactly one row. An empty table gives no rows.
    """
    body = folded(F.col("text"))
    members = docs.select("doc_id", digest(body).alias("digest"), F.xxhash64(body).alias("check")) \
                  .groupBy("doc_id", "digest", "check").agg(F.count(F.lit(1)).alias("n"))
    return (members.join(groups(docs, digest, hot_rows), ["digest", "check"])
            .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("n").cast("int"))))
            .select("doc_id", "keep_id", "group_size",
                    (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1))
                    .alias("kept"), "digest"))


def deduplicated(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns.

    Where a whole row key repeats (same ``doc_id``, same text), one of the rows stays.
    """
    body = folded(F.col("text"))
    stay = groups(docs).select(F.col("digest").alias("_digest"), F.col("check").alias("_check"),
                               F.col("keep_id").alias("_keep"))
    keyed = docs.withColumn("_digest", sha256(body)).withColumn("_check", F.xxhash64(body))
    repeats = keyed.groupBy("doc_id", "_digest", "_check").agg(F.count(F.lit(1)).alias("_n")) \
                   .filter("_n > 1").select(F.col("doc_id").alias("_keep"), "_digest", "_check")
    kept = keyed.join(stay, ["_digest", "_check"]) \
                .filter(F.col("doc_id").eqNullSafe(F.col("_keep")))
    same = kept["_keep"].eqNullSafe(repeats["_keep"]) & (kept["_digest"] == repeats["_digest"]) \
        & (kept["_check"] == repeats["_check"])
    single = kept.join(repeats, same, "left_anti")
    one_of = kept.join(repeats, same, "left_semi").dropDuplicates(["_keep", "_digest", "_check"])
    return single.unionByName(one_of).select(*docs.columns)
