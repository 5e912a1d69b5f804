"""The warehouse: partitioned Parquet tables with create-if-missing, keyed merges and
append-only writes.

Every table is partitioned by a function of its key (the local date of a weather
hour, the UTC date of a snapshot or payload, a hash bucket of a station id), so
a merge reads and rewrites only the partitions its incoming rows touch: the
few partition values of a batch become a partition filter on the scan.

Writes replace partitions with ``partitionOverwriteMode=dynamic``: new files are
staged and swapped in at job commit, so a lost executor only retries tasks.  A
crash during the swap itself is not atomic; users who need that can run the
same pure merges on a transactional table format.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from dockwatch import schemas
from dockwatch.functions.timefmt import utc_date
from dockwatch.operators import merge
from dockwatch.session import saved

DIM_BUCKETS = 16
PACKED = {"compression": "zstd"}  # of tables and intermediate rows: payloads take about half the space

QUARANTINE_FORECAST = schemas.struct(("fetch_id", schemas.L), ("city", schemas.S),
                                     ("extracted_at", schemas.TS), ("reason", schemas.S))
QUARANTINE_WEATHER = schemas.struct(*[(f.name, f.dataType) for f in schemas.WEATHER_FACT.fields],
                                    ("reason", schemas.S))
QUARANTINE_STATION_FEED = schemas.struct(
    ("fetch_id", schemas.L), ("source", schemas.S), ("network_id", schemas.S),
    ("extracted_at", schemas.TS), ("reason", schemas.S))
QUARANTINE_READING = schemas.struct(("fetch_id", schemas.L), ("position", schemas.I),
                                    ("network", schemas.S), ("snapshot_at", schemas.TS),
                                    ("station_id", schemas.S), ("reason", schemas.S))
LIVE_STATUS = schemas.struct(
    ("station_id", schemas.S), ("network", schemas.S), ("snapshot_at", schemas.TS),
    ("available_bikes", schemas.I), ("available_docks", schemas.I), ("occupancy_pct", schemas.D),
    ("availability_state", schemas.S), ("ingest_seq", schemas.L))
# What gates and counts are recomputed from; attributes of stations are in the dimension.
READING_LEDGER = schemas.struct(
    ("ingest_seq", schemas.L), ("network", schemas.S), ("station_id", schemas.S),
    ("snapshot_at", schemas.TS), ("source_updated_at", schemas.TS), ("available_bikes", schemas.I),
    ("available_ebikes", schemas.I), ("available_docks", schemas.I), ("occupancy_pct", schemas.D),
    ("availability_state", schemas.S))
RUN_GATE = schemas.struct(
    ("network", schemas.S), ("snapshot_at", schemas.TS), ("stations", schemas.L),
    ("passed", schemas.B), ("message", schemas.S), ("empty_stations", schemas.L),
    ("full_stations", schemas.L), ("avg_occupancy_pct", schemas.D))
EMPTY_COUNTS = schemas.struct(
    ("network", schemas.S), ("window_start", schemas.TS), ("readings", schemas.L),
    ("empty_readings", schemas.L), ("unavailable_readings", schemas.L))
FORECAST_LATEST = schemas.struct(
    *[(f.name, f.dataType) for f in schemas.WEATHER_FACT.fields],
    ("landed_at", schemas.TS), ("fetch_id", schemas.L), ("position", schemas.I))
GATE_REPORT = schemas.struct(
    ("fetch_id", schemas.L), ("source", schemas.S), ("network_id", schemas.S),
    ("extracted_at", schemas.TS), ("station_count", schemas.I), ("stations", schemas.L),
    ("passed", schemas.B), ("message", schemas.S), ("empty_stations", schemas.L),
    ("full_stations", schemas.L), ("avg_occupancy_pct", schemas.D))


@dataclass(frozen=True)
class TableSpec:
    schema: T.StructType
    key: tuple[str, ...]
    partition: str
    partition_expr: Callable[[], Column]


def _date_of(col: str) -> Callable[[], Column]:
    return lambda: utc_date(F.col(col))


def _month_of(col: str) -> Callable[[], Column]:
    return lambda: F.trunc(utc_date(F.col(col)), "month")


SPECS: dict[str, TableSpec] = {
    # The weather fact holds one row per city and hour: months keep its files large.
    "weather_fact": TableSpec(schemas.WEATHER_FACT, ("city", "observed_at"), "observed_month",
                              lambda: F.trunc(F.to_date("observed_at"), "month")),
    "station_dim": TableSpec(schemas.STATION_DIM, ("station_id",), "station_bucket",
                             lambda: F.pmod(F.xxhash64("station_id"), F.lit(DIM_BUCKETS))),
    # The run behind each dimension row, so that a late older run does not replace it.
    "station_run": TableSpec(schemas.struct(("station_id", schemas.S), ("snapshot_at", schemas.TS)),
                             ("station_id",), "station_bucket",
                             lambda: F.pmod(F.xxhash64("station_id"), F.lit(DIM_BUCKETS))),
    "status_fact": TableSpec(schemas.STATUS_FACT, ("station_id", "snapshot_at"),
                             "snapshot_date", _date_of("snapshot_at")),
    "raw_payload": TableSpec(schemas.RAW_PAYLOAD, ("source", "extracted_at"), "extracted_date",
                             _date_of("extracted_at")),
    # One row per run or rejected fetch: small tables, partitioned by month.
    "run_audit": TableSpec(schemas.RUN_AUDIT, ("source", "started_at"), "started_month",
                           _month_of("started_at")),
    "gate_report": TableSpec(GATE_REPORT, ("fetch_id",), "extracted_month",
                             _month_of("extracted_at")),
    "forecast_quarantine": TableSpec(QUARANTINE_FORECAST, ("fetch_id",), "extracted_month",
                                     _month_of("extracted_at")),
    "station_feed_quarantine": TableSpec(QUARANTINE_STATION_FEED, ("fetch_id",),
                                         "extracted_month", _month_of("extracted_at")),
    "weather_quarantine": TableSpec(QUARANTINE_WEATHER, ("city", "observed_at", "extracted_at"),
                                    "observed_month",
                                    lambda: F.trunc(F.to_date("observed_at"), "month")),
    "reading_quarantine": TableSpec(QUARANTINE_READING, ("fetch_id", "position"),
                                    "snapshot_date", _date_of("snapshot_at")),
    "repair_quarantine": TableSpec(
        schemas.struct(("ingest_seq", schemas.L), ("network", schemas.S), ("snapshot_at", schemas.TS),
                       ("station_id", schemas.S), ("reason", schemas.S)),
        ("ingest_seq",), "snapshot_date", _date_of("snapshot_at")),
    # State tables of the streaming jobs.
    "live_status": TableSpec(LIVE_STATUS, ("station_id",), "station_bucket",
                             lambda: F.pmod(F.xxhash64("station_id"), F.lit(DIM_BUCKETS))),
    "reading_ledger": TableSpec(READING_LEDGER, ("ingest_seq",), "snapshot_date",
                                _date_of("snapshot_at")),
    "run_gate": TableSpec(RUN_GATE, ("network", "snapshot_at"), "snapshot_month",
                          _month_of("snapshot_at")),
    "empty_counts": TableSpec(EMPTY_COUNTS, ("network", "window_start"), "window_month",
                              _month_of("window_start")),
    "forecast_latest": TableSpec(FORECAST_LATEST, ("city", "observed_at"), "observed_month",
                                 lambda: F.trunc(F.to_date("observed_at"), "month")),
}


class Warehouse:
    """A folder of partitioned Parquet tables named in :data:`SPECS`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _full_schema(self, name: str) -> T.StructType:
        spec = SPECS[name]
        ptype = T.IntegerType() if spec.partition == "station_bucket" else T.DateType()
        return T.StructType(spec.schema.fields + [T.StructField(spec.partition, ptype, True)])

    def init(self, names: Sequence[str] | None = None) -> None:
        """Create each table if it is missing; safe to repeat (``mode('ignore')``)."""
        for name in names or SPECS:
            spec = SPECS[name]
            empty = self.spark.createDataFrame([], self._full_schema(name))
            empty.write.mode("ignore").partitionBy(spec.partition).parquet(self.path(name))

    def read(self, name: str, keep_partition: bool = False) -> DataFrame:
        """Read a table with its declared schema; a table never written reads as empty."""
        schema = self._full_schema(name)
        try:
            df = self.spark.read.schema(schema).parquet(self.path(name))
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" not in str(exc):
                raise
            df = self.spark.createDataFrame([], schema)
        return df if keep_partition else df.drop(SPECS[name].partition)

    def with_partition(self, name: str, df: DataFrame) -> DataFrame:
        spec = SPECS[name]
        return df.select(*[F.col(f.name) for f in spec.schema.fields]) \
                 .withColumn(spec.partition, spec.partition_expr())

    def touched(self, name: str, incoming: DataFrame) -> DataFrame:
        """Stored rows of the partitions that ``incoming`` touches, with the partition column.

        The distinct partition values of a batch are few (days, months or hash
        buckets; at most one per day of the batch's time span), so they are
        collected and applied as a partition filter: the scan lists and reads only
        those partitions (``PartitionFilters`` in the plan).
        """
        spec = SPECS[name]
        values = [r[0] for r in self.with_partition(name, incoming).select(spec.partition)
                  .distinct().collect()]
        return self.read(name, keep_partition=True).where(F.col(spec.partition).isin(values))

    def _balanced(self, name: str, rows: DataFrame) -> DataFrame:
        """Rows with their partition column, rebalanced so that AQE writes files of the
        advisory size: a hot partition value is split over several tasks and small
        ones are merged, instead of one task (or one tiny file per task) per value."""
        spec = SPECS[name]
        return self.with_partition(name, rows).hint("rebalance", spec.partition)

    def replace_partitions(self, name: str, rows: DataFrame) -> None:
        """Overwrite exactly the partitions present in ``rows`` (dynamic overwrite)."""
        spec = SPECS[name]
        (self._balanced(name, rows).write.mode("overwrite").options(**PACKED)
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy(spec.partition).parquet(self.path(name)))

    def append(self, name: str, rows: DataFrame) -> None:
        spec = SPECS[name]
        (self._balanced(name, rows).write.mode("append").options(**PACKED)
         .partitionBy(spec.partition).parquet(self.path(name)))

    # ------------------------------------------------------------------ write rules
    def upsert(self, name: str, incoming: DataFrame) -> DataFrame:
        """Keyed upsert: incoming rows replace stored rows of their key.

        Returns the incoming keys with ``change`` (``inserted`` or ``updated``),
        materialised by a reliable checkpoint before the table is rewritten. Partitions in
        which every row stays as it was are not rewritten.
        """
        spec = SPECS[name]
        incoming = saved(incoming.select(*spec.schema.names), "incoming", **PACKED)
        current = self.touched(name, incoming).drop(spec.partition)
        merged = saved(merge.upsert_marked(current, incoming, spec.key), "merged", **PACKED)
        part = spec.partition_expr()
        changed = [r[0] for r in merged.where("differs").select(part).distinct().collect()]
        if changed:
            self.replace_partitions(name, merged.where(part.isin(changed)))
        return merged.where(F.col("change") != "kept").select(*spec.key, "change")

    def insert_absent(self, name: str, incoming: DataFrame, keep: bool = False,
                      distinct: bool = False) -> DataFrame | None:
        """Insert-if-absent: appends incoming rows whose key is not stored; stored rows win.
        Of incoming rows with one key the least by its columns, in their order, is stored.

        The incoming rows are computed once, and of them only copies of a key are shuffled to
        choose one.  Appending reads only the touched partitions'
        keys and never rewrites stored files.  With ``keep`` the appended rows are
        checkpointed first and returned, so the result does not change once they are stored.
        ``distinct`` rows have one row per key and can be read again at little cost: they are
        neither saved nor searched for copies.
        """
        spec = SPECS[name]
        cols = [f.name for f in spec.schema.fields]
        one_each = incoming = incoming.select(*cols)
        if not distinct:
            incoming = saved(incoming, "incoming", **PACKED)
            single, copied = merge.copies_apart(incoming, spec.key)
            one_each = single.unionByName(copied.groupBy(*spec.key).agg(
                F.min(F.struct(*cols)).alias("row")).select("row.*"))
        current = self.touched(name, incoming).select(*spec.key)
        fresh = merge.new_rows(current, one_each, spec.key)
        if keep:
            fresh = saved(fresh, "fresh", **PACKED)
        self.append(name, fresh)
        return fresh if keep else None

    def keep_greatest(self, name: str, incoming: DataFrame, order: Sequence[Column]) -> None:
        """Per key keep the row that is greatest by ``order``, stored or incoming.

        Order-independent and idempotent, so a replayed or reordered micro-batch
        leaves the same table.
        """
        spec = SPECS[name]
        cols = [f.name for f in spec.schema.fields]
        non_key = [c for c in cols if c not in spec.key]
        incoming = saved(incoming.select(*cols), "incoming", **PACKED)
        current = self.touched(name, incoming).select(*cols)
        both = current.unionByName(incoming.select(*cols))
        best = (both.groupBy(*spec.key)
                .agg(F.max(F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)],
                                    *non_key)).alias("_r"))
                .select(*spec.key, *[F.col(f"_r.{c}").alias(c) for c in non_key]))
        self.replace_partitions(name, saved(best, "best", **PACKED))

    def table_report(self) -> DataFrame:
        """One row per warehouse table: name, key, partition column and row count."""
        parts = [self.read(name).agg(F.count(F.lit(1)).alias("row_count"))
                 .select(F.lit(name).alias("table_name"),
                         F.lit(",".join(spec.key)).alias("key_columns"),
                         F.lit(spec.partition).alias("partition_column"), "row_count")
                 for name, spec in SPECS.items()]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def seed(self, tables_dir: str,
             names: Sequence[str] = ("weather_fact", "station_dim", "status_fact")
             ) -> "Warehouse":
        """Bootstrap warehouse tables from a folder of stored tables (the weather fact,
        the station dimension and the snapshot fact)."""
        from dockwatch.sources.tables import read_table
        stored = {"weather_fact": "weather_store", "station_dim": "station_store",
                  "status_fact": "status_store"}
        for name in names:
            self.replace_partitions(name, read_table(self.spark, tables_dir, stored[name]))
        return self
