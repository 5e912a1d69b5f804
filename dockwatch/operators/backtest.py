"""Backtest of the availability forecast: would the history so far have told the coming week?

For every week, a forecast is learnt from earlier weeks alone and compared with what happened.
All weeks are done at once: sums per week add up to what was known before each of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockwatch.functions.timefmt import local_hour, utc_date

LOCAL_TZ = "Europe/Brussels"
STATION_WEIGHT = 5.0  # snapshots for which a station's own mean counts beside those of the hour


def _known_before(weekly: DataFrame, keys: list[str]) -> DataFrame:
    """Snapshots and bikes of the weeks before each week, per ``keys``."""
    earlier = Window.partitionBy(*keys).orderBy("week_start").rowsBetween(Window.unboundedPreceding, -1)
    return weekly.select(*keys, "week_start", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("n"),
                         F.coalesce(F.sum("bikes").over(earlier), F.lit(0)).alias("bikes"))


def forecast_backtest(status: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """Per network and week: mean absolute error of the forecast and of each station's plain mean.

    The forecast for a station and local hour is its mean at that hour in earlier weeks, drawn
    towards its mean over all hours while there are few such snapshots. Scored are the snapshots
    of stations seen in an earlier week, so the first week gives no rows. Weeks run from Monday
    to Sunday, UTC. The number of weeks bounds every window.
    """
    week = F.date_trunc("week", utc_date(F.col("snapshot_at"))).cast("date")
    rows = status.select("network", "station_id", "available_bikes", week.alias("week_start"),
                         local_hour(F.col("snapshot_at"), tz).alias("hour"))

    def weekly(*keys: str) -> DataFrame:
        return rows.groupBy(*keys, "week_start").agg(F.count(F.lit(1)).alias("n"),
                                                     F.sum("available_bikes").alias("bikes"))

    station = _known_before(weekly("station_id"), ["station_id"]).where("n > 0").select(
        "station_id", "week_start", (F.col("bikes") / F.col("n")).alias("usual"))
    hourly = _known_before(weekly("station_id", "hour"), ["station_id", "hour"])
    forecast = (F.col("bikes") + STATION_WEIGHT * F.col("usual")) / (F.col("n") + STATION_WEIGHT)

    def error(expected: Column) -> Column:
        return F.avg(F.abs(F.col("available_bikes") - expected))

    return (rows.join(hourly, ["station_id", "hour", "week_start"]).join(station, ["station_id", "week_start"])
            .groupBy("network", "week_start")
            .agg(F.count(F.lit(1)).alias("snapshots"), error(F.col("usual")).alias("baseline_mae"),
                 error(forecast).alias("model_mae")))
