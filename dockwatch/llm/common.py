"""Helpers that several corpus operators share: saved intermediate tables, row numbers, batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockwatch.session import saved
from dockwatch.sources.tables import table_path

WORDS = r"[^\x20\x09-\x0D]+"
ROW_BITS = 33  # monotonically_increasing_id keeps the row within its partition in these bits


def read_corpus(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of a corpus folder."""
    return spark.read.parquet(table_path(tables_dir, name))


def numbered(df: DataFrame, *order: Column, name: str = "row_no", purpose: str = "numbered"
             ) -> DataFrame:
    """Number the rows from 0 without gaps in the given order, over many partitions.

    Rows are range-partitioned and sorted; a row's number is its place in its partition
    plus the rows of the partitions before. Only one count per partition meets in one
    task. Pass narrow rows: they are saved once.
    """
    placed = saved(df.repartitionByRange(*order).sortWithinPartitions(*order)
                   .withColumn("_place", F.monotonically_increasing_id()), purpose)
    part = F.shiftright("_place", ROW_BITS)
    counts = placed.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    before = counts.select("_part", F.expr(
        "sum(_rows) OVER (ORDER BY _part ROWS UNBOUNDED PRECEDING) - _rows").alias("_before"))
    return (placed.withColumn("_part", part).join(F.broadcast(before), "_part")
            .withColumn(name, F.col("_before") + F.col("_place").bitwiseAND((1 << ROW_BITS) - 1))
            .drop("_place", "_part", "_before"))


def one_per_key(rows: DataFrame, copies: str, keys: list[str]) -> DataFrame:
    """``rows`` with one row per key, where column ``copies`` says how many rows share it.

    Only rows that have copies are shuffled to drop them.
    """
    return rows.filter(F.col(copies) == 1).unionByName(
        rows.filter(F.col(copies) > 1).dropDuplicates(keys))


def whole_groups(batches: Iterable[pa.RecordBatch], key: str, rows: int) -> Iterator[pa.Table]:
    """Cut sorted Arrow batches into tables of about ``rows`` rows that never split a key."""
    held: list[pa.RecordBatch] = []
    count = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        count += batch.num_rows
        if count < rows:
            continue
        table = pa.Table.from_batches(held)
        keys = table[key]
        last = keys[-1]
        cut = table.num_rows
        step = 1
        while cut > 0 and keys[max(0, cut - step)] == last:  # gallop back over the last key
            cut = max(0, cut - step)
            step *= 2
        while cut < table.num_rows and keys[cut] != last:
            cut += 1
        if cut > 0:
            yield table.slice(0, cut)
        rest = table.slice(cut)
        held, count = rest.to_batches(), 0 if cut == 0 else rest.num_rows
    if held:
        yield pa.Table.from_batches(held)
