"""Decoding landed forecast payloads into hourly rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockwatch.functions.jsontext import with_body
from dockwatch.sources.tables import distinct_fetches

_ARRAYS = ("time", "temperature_2m", "precipitation", "weather_code")
# Elements are read as text, so that one odd value does not hide the whole list.
_BODY = f"hourly struct<{', '.join(f'{name}: array<string>' for name in _ARRAYS)}>"


def _with_body(fetches: DataFrame) -> DataFrame:
    return with_body(fetches, _BODY)


def _reject_reason() -> Column:
    """Why a forecast body cannot be decoded, or NULL when it can."""
    arrays = [F.col("_body.hourly")[a] for a in _ARRAYS]
    missing, unequal = F.lit(False), F.lit(False)
    for a in arrays:
        missing = missing | a.isNull()
        unequal = unequal | (F.size(a) != F.size(arrays[0]))
    return (F.when(~F.coalesce("_valid", F.lit(False)), F.lit("invalid_json"))
            .when(missing, F.lit("missing_hourly"))
            .when(unequal, F.lit("unequal_arrays")))


def forecast_quarantine(payloads: DataFrame) -> DataFrame:
    """Every distinct forecast fetch that cannot be decoded, with the first reason that applies:
    ``invalid_json``, ``missing_hourly`` or ``unequal_arrays``."""
    return distinct_fetches(_with_body(payloads)
                            .withColumn("reason", _reject_reason())
                            .where(F.col("reason").isNotNull())
                            .select("fetch_id", "city", "extracted_at", "reason"))


def forecast_decode(payloads: DataFrame) -> DataFrame:
    """One row per element of the parallel hourly arrays of every decodable fetch.

    Copies of a fetch count once.  Fetches with invalid JSON, without the four
    arrays, or with arrays of unequal length give no rows (see
    :func:`forecast_quarantine`).  NULL elements stay NULL, and so does text that is no number.
    """
    return decoded_hours(payloads).dropDuplicates(["fetch_id", "position"])


def decoded_hours(payloads: DataFrame) -> DataFrame:
    """As :func:`forecast_decode`, but copies of a fetch keep their rows.

    For whatever picks one row per hour anyway: nothing is shuffled to find the copies.
    """
    h = F.col("_body.hourly")
    zipped = F.arrays_zip(*[h[a].alias(a) for a in _ARRAYS])
    return (_with_body(payloads)
            .where(_reject_reason().isNull())
            .select("fetch_id", "city", "extracted_at", "landed_at",
                    F.posexplode(zipped).alias("position", "e"))
            .select("fetch_id", "position", "city",
                    F.col("e.time").alias("observed_at"),
                    F.col("e.temperature_2m").try_cast("double").alias("temperature_c"),
                    F.col("e.precipitation").try_cast("double").alias("precipitation_mm"),
                    F.col("e.weather_code").try_cast("double").try_cast("int").alias("weather_code"),
                    "extracted_at", "landed_at"))


def forecast_union_locations(decoded: DataFrame, sites: DataFrame) -> DataFrame:
    """Decoded rows of the configured locations only (exact city match), all repeats kept,
    with each site's coordinates.  ``sites`` is a small configuration table."""
    loc = sites.select("city", "latitude", "longitude").dropDuplicates(["city"])
    return decoded.join(loc, "city", "inner").select(
        "fetch_id", "position", "city", "observed_at", "temperature_c", "precipitation_mm",
        "weather_code", "extracted_at", "landed_at", "latitude", "longitude")
