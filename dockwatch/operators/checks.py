"""Quality checks on station runs and required columns, fused into one per-run aggregate.

A run is one fetch of one network: every reading of it shares ``network`` and
``snapshot_at``.  The checks are computed together in two partial aggregations
(per run and station, then per run), so a hot network or a huge run
pre-aggregates on the map side instead of landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockwatch.functions.numeric import mean_tenths_half_even, minutes_between, tenths
from dockwatch.schemas import REQUIRED_READING_COLUMNS

MIN_STATIONS = 100
STALENESS_LIMIT_MINUTES = 180.0

MSG_NO_WEATHER = "No weather records were extracted."
MSG_NO_STATIONS = "No bike-share station records were extracted."
MSG_NEGATIVE = "Station availability cannot be negative."
MSG_DUPLICATES = "Duplicate station snapshots detected."
MSG_REQUIRED = "Station readings are missing required values."
MSG_UNREADABLE = "Unreadable station payload."

RUN_KEYS = ("network", "snapshot_at")
COUNTED = ("available_bikes", "available_ebikes", "available_docks", "occupancy_pct")


class QualityGateError(ValueError):
    """A batch or run failed a quality check."""


def msg_min_stations(minimum: int, n: Column) -> Column:
    return F.format_string(f"Expected at least {minimum} stations; received %d.", n)


def msg_stale(age: Column) -> Column:
    return F.format_string("Bike-share source is stale (%d minutes old).",
                           F.bround(age, 0).cast("bigint"))


def run_stats(snapshots: DataFrame, run_keys: Sequence[str] = RUN_KEYS,
              required: Sequence[str] = ()) -> DataFrame:
    """Per-run counts behind every check.

    ``snapshots`` holds derived readings (see ``readings.derive``).  Output per
    run: ``stations`` (readings), ``negative_readings``, ``duplicate_readings``
    (readings minus distinct station keys, NULL ids forming one key),
    ``empty_stations``, ``full_stations``, ``occupancy_tenths``,
    ``newest_source_at`` and ``missing_required`` (readings with a NULL in any
    of ``required``).
    """
    negative = F.least(*COUNTED) < 0
    missing = F.lit(False)
    for c in required:
        missing = missing | F.col(c).isNull()
    per_station = (snapshots.groupBy(*run_keys, "station_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(negative).alias("neg"),
        F.count_if(F.col("available_bikes") == 0).alias("empty"),
        F.count_if(F.col("available_docks") == 0).alias("full"),
        F.sum(tenths(F.col("occupancy_pct"))).alias("occ"),
        F.max("source_updated_at").alias("newest"),
        F.count_if(missing).alias("miss")))
    return per_station.groupBy(*run_keys).agg(
        F.sum("n").alias("stations"),
        F.sum("neg").alias("negative_readings"),
        (F.sum("n") - F.count(F.lit(1))).alias("duplicate_readings"),
        F.sum("empty").alias("empty_stations"),
        F.sum("full").alias("full_stations"),
        F.sum("occ").alias("occupancy_tenths"),
        F.max("newest").alias("newest_source_at"),
        F.sum("miss").alias("missing_required"))


def by_run(snapshots: DataFrame) -> DataFrame:
    """Distinct derived readings, dealt out by run.

    Copies of a reading belong to the same run, and a run is small. So one shuffle by run serves
    the removal of copies and every count of :func:`run_stats`.
    """
    return (snapshots.select("ingest_seq", *RUN_KEYS, "station_id", "source_updated_at", *COUNTED)
            .repartition(*RUN_KEYS).dropDuplicates([*RUN_KEYS, "ingest_seq"]))


def _age(stats: DataFrame, clock: Column | None) -> Column:
    now = F.col("snapshot_at") if clock is None else clock
    return minutes_between(now, F.col("newest_source_at"))


def check_min_stations(stats: DataFrame, minimum: int = MIN_STATIONS) -> DataFrame:
    passed = F.col("stations") >= minimum
    return stats.select(*RUN_KEYS, "stations", passed.alias("passed"),
                        F.when(~passed, msg_min_stations(minimum, F.col("stations")))
                        .alias("message"))


def check_non_negative(stats: DataFrame) -> DataFrame:
    passed = F.col("negative_readings") == 0
    return stats.select(*RUN_KEYS, "negative_readings", passed.alias("passed"),
                        F.when(~passed, F.lit(MSG_NEGATIVE)).alias("message"))


def check_duplicate_keys(stats: DataFrame) -> DataFrame:
    passed = F.col("duplicate_readings") == 0
    return stats.select(*RUN_KEYS, "duplicate_readings", passed.alias("passed"),
                        F.when(~passed, F.lit(MSG_DUPLICATES)).alias("message"))


def freshness_passed(age: Column, limit: float) -> Column:
    """Fails only when the newest source update is more than ``limit`` minutes old;
    a limit of 0 or less switches the check off, and a run with no update time passes."""
    if limit <= 0:
        return F.lit(True)
    return F.coalesce(~(age > F.lit(float(limit))), F.lit(True))


def check_freshness(stats: DataFrame, limit: float = STALENESS_LIMIT_MINUTES,
                    clock: Column | None = None) -> DataFrame:
    """Freshness per run; the clock is the run's own ``snapshot_at`` unless one is given."""
    age = _age(stats, clock)
    passed = freshness_passed(age, limit)
    return stats.select(*RUN_KEYS, "newest_source_at", age.alias("age_minutes"),
                        passed.alias("passed"), F.when(~passed, msg_stale(age)).alias("message"))


def avg_occupancy() -> Column:
    return mean_tenths_half_even(F.col("occupancy_tenths"), F.col("stations"))


def quality_summary(stats: DataFrame) -> DataFrame:
    return stats.select(*RUN_KEYS, "stations", "empty_stations", "full_stations",
                        avg_occupancy().alias("avg_occupancy_pct"))


def first_failure(minimum: int = MIN_STATIONS, freshness_limit: float = 0.0,
                  clock: Column | None = None, with_required: bool = False,
                  stats: DataFrame | None = None) -> Column:
    """Message of the first failing check, in the order: minimum count, negative values,
    duplicate keys, freshness, and (for loads) missing required values; NULL if none fails."""
    age = minutes_between(F.col("snapshot_at") if clock is None else clock,
                          F.col("newest_source_at"))
    expr = (F.when(F.col("stations") < minimum, msg_min_stations(minimum, F.col("stations")))
            .when(F.col("negative_readings") > 0, F.lit(MSG_NEGATIVE))
            .when(F.col("duplicate_readings") > 0, F.lit(MSG_DUPLICATES))
            .when(~freshness_passed(age, freshness_limit), msg_stale(age)))
    if with_required:
        expr = expr.when(F.col("missing_required") > 0, F.lit(MSG_REQUIRED))
    return expr


def gate(stats: DataFrame, minimum: int = MIN_STATIONS, freshness_limit: float = 0.0,
         clock: Column | None = None, with_required: bool = False,
         run_keys: Sequence[str] = RUN_KEYS) -> DataFrame:
    """The gate verdict per run: ``passed``, the first failure's ``message`` and, for
    passing runs only, the quality summary."""
    msg = first_failure(minimum, freshness_limit, clock, with_required)
    ok = msg.isNull()
    return stats.select(
        *run_keys, "stations", ok.alias("passed"), msg.alias("message"),
        F.when(ok, F.col("empty_stations")).alias("empty_stations"),
        F.when(ok, F.col("full_stations")).alias("full_stations"),
        F.when(ok, avg_occupancy()).alias("avg_occupancy_pct"))


def quality_gate(snapshots: DataFrame, minimum: int = MIN_STATIONS,
                 freshness_limit: float = 0.0) -> DataFrame:
    """Judge every run of derived readings (freshness off by default)."""
    return gate(run_stats(snapshots), minimum, freshness_limit)


def raise_on_rejection(report: DataFrame) -> None:
    """Raising wrapper: fail with the message of the first rejected run, if any."""
    bad = report.where(~F.col("passed")).orderBy(*[c for c in RUN_KEYS if c in report.columns]) \
                .select("message").limit(1).collect()
    if bad:
        raise QualityGateError(bad[0]["message"])


def check_not_null(readings: DataFrame,
                   columns: Sequence[str] = REQUIRED_READING_COLUMNS) -> DataFrame:
    """NULL count of each required column (empty text is not NULL), one row per column."""
    counts = readings.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return (counts.unpivot([], list(columns), "column_name", "null_readings")
            .withColumn("passed", F.col("null_readings") == 0))


def check_foreign_key(snapshots: DataFrame, dimension: DataFrame) -> DataFrame:
    """Station ids of the readings unknown to the dimension (exact text match), with their
    reading count and earliest snapshot.  Aggregates first, then anti-joins the small result."""
    per_station = (snapshots.where(F.col("station_id").isNotNull())
                   .groupBy("station_id")
                   .agg(F.count(F.lit(1)).alias("readings"),
                        F.min("snapshot_at").alias("first_snapshot_at")))
    return per_station.join(dimension.select("station_id"), "station_id", "left_anti")


def check_non_empty(weather_rows: DataFrame, station_readings: DataFrame) -> DataFrame:
    """Whether each feed yielded any record: one row for weather, one for stations."""
    w = weather_rows.agg(F.count(F.lit(1)).alias("records")).select(
        F.lit("weather").alias("feed"), "records", F.lit(MSG_NO_WEATHER).alias("m"))
    s = station_readings.agg(F.count(F.lit(1)).alias("records")).select(
        F.lit("stations").alias("feed"), "records", F.lit(MSG_NO_STATIONS).alias("m"))
    both = w.unionByName(s)
    passed = F.col("records") > 0
    return both.select("feed", "records", passed.alias("passed"),
                       F.when(~passed, F.col("m")).alias("message"))


def require_non_empty(df: DataFrame, message: str) -> None:
    """Stop a feed's load when its batch yields no records."""
    if df.isEmpty():
        raise QualityGateError(message)
