"""Stored and landed tables, read with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockwatch import schemas
from dockwatch.operators.merge import copies_apart


class SchemaMismatch(ValueError):
    """A stored table's schema differs from the declared one."""


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of a tables folder with its declared schema (no inference)."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(tables_dir, name))


def read_checked(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a table and fail if its stored column names or types differ from the declared ones.

    The stored schema comes from the Parquet footers, so the check costs no scan.
    """
    declared = schemas.TABLES[name]
    stored = spark.read.parquet(table_path(tables_dir, name)).schema
    want = [(f.name, f.dataType) for f in declared.fields]
    have = [(f.name, f.dataType) for f in stored.fields]
    if want != have:
        raise SchemaMismatch(f"{name}: stored schema {have} differs from declared {want}")
    return read_table(spark, tables_dir, name)


def distinct_fetches(payloads: DataFrame) -> DataFrame:
    """One row per fetch: rows with equal ``fetch_id`` are copies of one landing.

    Pass narrow rows where possible, not whole payloads: all of them are shuffled.
    """
    return payloads.dropDuplicates(["fetch_id"])


def distinct_readings(records: DataFrame) -> DataFrame:
    """One row per reading: rows with equal ``ingest_seq`` are re-deliveries.

    Only readings that were delivered again are shuffled whole.
    """
    single, copied = copies_apart(records, ["ingest_seq"])
    return single.unionByName(copied.dropDuplicates(["ingest_seq"]))


def warehouse_scan(weather: DataFrame, stations: DataFrame, status: DataFrame) -> DataFrame:
    """Row and distinct-key counts of the three stored tables, one row per table."""
    def summary(df: DataFrame, name: str, key: tuple[str, ...]) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("row_count"),
                      F.count_distinct(F.struct(*key)).alias("key_count")) \
                 .select(F.lit(name).alias("table_name"), "row_count", "key_count")
    return (summary(weather, "weather_store", schemas.KEYS["weather_store"])
            .unionByName(summary(stations, "station_store", schemas.KEYS["station_store"]))
            .unionByName(summary(status, "status_store", schemas.KEYS["status_store"])))
