"""Hourly weather transforms: parsing, last-arrival dedup, rain flag, calendar, demand score."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockwatch.functions.numeric import half_even
from dockwatch.functions.timefmt import COMMUTE_HOURS, parse_local_hour, weekday_name

# Demand score parameters: base score, commute bonus, rain penalty per mm, penalty cap, floor.
DEMAND_BASE = 100
COMMUTE_BONUS = 20
RAIN_PENALTY_PER_MM = 12
RAIN_PENALTY_CAP = 55
DEMAND_FLOOR = 20

FACT_COLUMNS = ("city", "observed_at", "temperature_c", "precipitation_mm", "weather_code",
                "is_rainy", "day_of_week", "hour", "estimated_mobility_demand", "extracted_at")


def _precip(col: Column) -> Column:
    """Precipitation with NaN treated as missing (NaN > 0 is true in Spark)."""
    return F.when(~F.isnan(col), col)


def rain_flag(precipitation: Column) -> Column:
    """Rainy when precipitation is above 0; NULL or negative is false, never NULL."""
    return F.coalesce(_precip(precipitation) > 0, F.lit(False))


def demand_score(hour: Column, precipitation: Column, *, base: int = DEMAND_BASE,
                 bonus: int = COMMUTE_BONUS, per_mm: float = RAIN_PENALTY_PER_MM,
                 cap: float = RAIN_PENALTY_CAP, floor: int = DEMAND_FLOOR,
                 commute_hours: tuple[int, ...] = COMMUTE_HOURS) -> Column:
    """``max(floor, round_half_even(base + bonus*commute - min(per_mm*mm, cap)))``.

    The penalty is clipped only from above, so negative precipitation raises the
    score.  NULL precipitation gives NULL: Spark's ``least`` would skip the NULL
    and silently charge the full cap.
    """
    p = _precip(precipitation)
    commute = F.when(hour.isin(*commute_hours), F.lit(bonus)).otherwise(F.lit(0))
    raw = F.lit(base) + commute - F.least(p * F.lit(per_mm), F.lit(float(cap)))
    return F.when(p.isNotNull(), F.greatest(F.lit(float(floor)), half_even(raw, 0)))


def weather_parse_times(decoded: DataFrame) -> DataFrame:
    """Observed hour text to wall-clock ``timestamp_ntz``, strictly; ``extracted_at`` stays UTC."""
    return decoded.select("fetch_id", "position", "city",
                          parse_local_hour(F.col("observed_at")).alias("observed_at"),
                          "extracted_at")


def weather_dedup_last(decoded: DataFrame) -> DataFrame:
    """The last-arriving row per (city, observed_at): greatest landed_at, then fetch_id,
    then position, even when its extracted_at is older.

    Written as a grouped ``max`` over a struct that leads with the ordering
    columns, so that it is planned as a partial (map-side) aggregation rather
    than a full sort of every row per key; hot keys pre-aggregate before the shuffle.
    """
    winner = F.max(F.struct("landed_at", "fetch_id", "position", "temperature_c",
                            "precipitation_mm", "weather_code", "extracted_at")).alias("w")
    return (decoded.withColumn("observed_at", parse_local_hour(F.col("observed_at")))
            .groupBy("city", "observed_at").agg(winner)
            .select("city", "observed_at", "w.temperature_c", "w.precipitation_mm",
                    "w.weather_code", "w.extracted_at", "w.fetch_id"))


def weather_rain_flag(decoded: DataFrame) -> DataFrame:
    return decoded.select("fetch_id", "position", "precipitation_mm",
                          rain_flag(F.col("precipitation_mm")).alias("is_rainy"))


def weather_calendar(decoded: DataFrame) -> DataFrame:
    ts = parse_local_hour(F.col("observed_at"))
    return decoded.select("fetch_id", "position", ts.alias("observed_at"),
                          weekday_name(ts).alias("day_of_week"), F.hour(ts).alias("hour"))


def weather_demand_score(decoded: DataFrame) -> DataFrame:
    hour = F.hour(parse_local_hour(F.col("observed_at")))
    return decoded.select("fetch_id", "position", hour.alias("hour"), "precipitation_mm",
                          demand_score(hour, F.col("precipitation_mm"))
                          .alias("estimated_mobility_demand"))


def derive_fact(deduped: DataFrame) -> DataFrame:
    """Adds rain flag, calendar fields and demand score to deduplicated hours."""
    ts, p = F.col("observed_at"), F.col("precipitation_mm")
    return deduped.select(
        "city", "observed_at", "temperature_c", "precipitation_mm", "weather_code",
        rain_flag(p).alias("is_rainy"), weekday_name(ts).alias("day_of_week"),
        F.hour(ts).alias("hour"), demand_score(F.hour(ts), p).alias("estimated_mobility_demand"),
        "extracted_at")


def weather_fact(decoded: DataFrame, *, ordered: bool = True) -> DataFrame:
    """The hourly weather fact: one row per (city, observed_at), last arrival winning.

    Rows with NULL values are kept, with a NULL score when precipitation is NULL.
    ``ordered`` sorts by city and observed_at for display; writers skip it.
    """
    fact = derive_fact(weather_dedup_last(decoded))
    return fact.orderBy("city", "observed_at") if ordered else fact


def complete_rows(fact: DataFrame) -> DataFrame:
    """Fact rows with no NULL column: the only ones a load may store."""
    cond = F.lit(True)
    for c in FACT_COLUMNS:
        cond = cond & F.col(c).isNotNull()
    return fact.where(cond)


def incomplete_rows(fact: DataFrame) -> DataFrame:
    """Fact rows holding a NULL, set aside rather than stored."""
    cond = F.lit(False)
    for c in FACT_COLUMNS:
        cond = cond | F.col(c).isNull()
    return fact.where(cond)
