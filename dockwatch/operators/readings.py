"""Station reading transforms: time parsing, count coercion, occupancy, state, dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockwatch.functions.numeric import loose_flag, loose_int, occupancy_pct
from dockwatch.functions.timefmt import parse_instant_lenient, parse_instant_strict

SNAPSHOT_COLUMNS = ("station_id", "network", "snapshot_at", "source_updated_at",
                    "available_bikes", "available_ebikes", "available_docks", "is_renting",
                    "is_returning", "occupancy_pct", "availability_state")
DIMENSION_COLUMNS = ("station_id", "network", "city", "station_name", "latitude", "longitude",
                     "capacity")


def availability_state(bikes, docks, renting, returning):
    """``unavailable`` unless renting and returning; else ``full`` without docks; else
    ``empty`` without bikes; else ``healthy``.  No bikes and no docks is ``full``."""
    return (F.when(~(renting & returning), F.lit("unavailable"))
            .when(docks == 0, F.lit("full"))
            .when(bikes == 0, F.lit("empty"))
            .otherwise(F.lit("healthy")))


def derive(readings: DataFrame) -> DataFrame:
    """All derived reading columns in one projection.

    Input: loose readings (text counts, flags and times).  The loose columns are
    replaced in place by parsed instants, integer counts and boolean flags, and
    ``occupancy_pct`` and ``availability_state`` are added; every other column
    (ids, names, coordinates, ``ingest_seq`` or ``fetch_id``) passes through.
    Decoded feeds carry ``snapshot_at`` as an instant already; it is kept as it is.
    """
    decoded_times = dict(readings.dtypes)["snapshot_at"] == "timestamp"
    typed = readings.withColumns({
        "snapshot_at": F.col("snapshot_at") if decoded_times
        else parse_instant_strict(F.col("snapshot_at")),
        "source_updated_at": parse_instant_lenient(F.col("source_updated_at")),
        "capacity": loose_int(F.col("capacity")),
        "available_bikes": loose_int(F.col("available_bikes")),
        "available_ebikes": loose_int(F.col("available_ebikes")),
        "available_docks": loose_int(F.col("available_docks")),
        "is_renting": loose_flag(F.col("is_renting")),
        "is_returning": loose_flag(F.col("is_returning")),
    })
    return typed.withColumns({
        "occupancy_pct": occupancy_pct(F.col("available_bikes"), F.col("capacity")),
        "availability_state": availability_state(F.col("available_bikes"),
                                                 F.col("available_docks"),
                                                 F.col("is_renting"), F.col("is_returning")),
    })


def station_parse_times(readings: DataFrame) -> DataFrame:
    return derive(readings).select("ingest_seq", "snapshot_at", "source_updated_at")


def station_coerce_counts(readings: DataFrame) -> DataFrame:
    return derive(readings).select("ingest_seq", "capacity", "available_bikes",
                                   "available_ebikes", "available_docks")


def station_occupancy(readings: DataFrame) -> DataFrame:
    return derive(readings).select("ingest_seq", "available_bikes", "capacity", "occupancy_pct")


def station_state(readings: DataFrame) -> DataFrame:
    return derive(readings).select("ingest_seq", "is_renting", "is_returning", "available_bikes",
                                   "available_docks", "availability_state")


def station_snapshots(readings: DataFrame) -> DataFrame:
    """The availability snapshot of every reading; repeated (station_id, snapshot_at) kept."""
    return derive(readings).select("ingest_seq", "station_id", "network", "snapshot_at",
                                   "source_updated_at", "available_bikes", "available_ebikes",
                                   "available_docks", "is_renting", "is_returning",
                                   "occupancy_pct", "availability_state")


def latest_first_reading(derived: DataFrame, with_run: bool = False) -> DataFrame:
    """Per station: the reading of its latest run, ties broken by the smallest ingest_seq.

    A grouped ``max`` over (snapshot_at, -ingest_seq, attributes) - one partial
    aggregation instead of ranking every reading.  ``with_run`` adds the run's ``snapshot_at``.
    """
    pick = F.max(F.struct(F.col("snapshot_at"), (-F.col("ingest_seq")).alias("neg_seq"),
                          *[F.col(c) for c in DIMENSION_COLUMNS[1:]])).alias("d")
    return (derived.where(F.col("station_id").isNotNull())
            .groupBy("station_id").agg(pick)
            .select("station_id", *[F.col(f"d.{c}").alias(c) for c in DIMENSION_COLUMNS[1:]],
                    *["d.snapshot_at"] * with_run))


def station_dimension(readings: DataFrame) -> DataFrame:
    """Current attributes per station: the first reading of the station's latest run."""
    return latest_first_reading(derive(readings))


def complete_dimension(dimension: DataFrame) -> DataFrame:
    """Dimension rows that may be stored: stations whose chosen reading has a name and
    both coordinates."""
    return dimension.where(F.col("station_name").isNotNull() & F.col("latitude").isNotNull()
                           & F.col("longitude").isNotNull())
