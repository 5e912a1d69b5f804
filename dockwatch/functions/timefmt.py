"""Parsing of feed times and local wall-clock helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Format of the forecast hour stamps: local wall-clock time without a zone.
FORECAST_HOUR_FORMAT = "yyyy-MM-dd'T'HH:mm"

# Full English weekday names, Sunday first, as Spark's dayofweek numbers them (1 = Sunday).
WEEKDAY_NAMES = ("Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday")

# Local hours that earn the commute bonus in the demand score.
COMMUTE_HOURS = (7, 8, 9, 16, 17, 18)

_LAST_SECOND = 253_402_300_799  # end of the year 9999


def parse_local_hour(text: Column) -> Column:
    """Strictly parse ``yyyy-MM-ddTHH:mm`` as a wall-clock ``timestamp_ntz``.

    ANSI mode makes any other form an error.  NTZ values are never shifted by
    a time zone, so a repeated autumn hour stays the same value.
    """
    return F.to_timestamp_ntz(text, F.lit(FORECAST_HOUR_FORMAT))


# ISO-8601 date and time with an offset (or Z), fractional seconds optional.
_ISO_INSTANT = (r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?"
                r"(Z|z|[+-]\d{2}(:?\d{2})?)$")


def parse_instant_strict(text: Column) -> Column:
    """ISO-8601 text with an offset as an instant; text of any other form is an error."""
    return F.when(text.isNull() | text.rlike(_ISO_INSTANT), text.cast("timestamp")) \
            .otherwise(F.raise_error(F.concat(F.lit("not an ISO-8601 instant: "), text)))


def parse_instant_lenient(text: Column) -> Column:
    """ISO-8601 date and time with an offset or Z as that instant; digits (not 0) as epoch
    seconds up to the year 9999; NULL for anything else (NULL, empty, 0, a date or a time
    alone, junk)."""
    t = F.trim(text)
    digits = t.rlike(r"^\d+$")
    epoch = t.try_cast("bigint")
    return (F.when(digits, F.when((epoch > 0) & (epoch <= _LAST_SECOND), F.timestamp_seconds(epoch)))
            .when(t.rlike(_ISO_INSTANT), F.try_to_timestamp(t)))


def weekday_name(local: Column) -> Column:
    """Full English weekday name of the date of a wall-clock value, with no zone shift."""
    return F.element_at(F.array(*[F.lit(n) for n in WEEKDAY_NAMES]), F.dayofweek(F.to_date(local)))


def utc_date(instant: Column) -> Column:
    """UTC calendar date of an instant (independent of the session zone)."""
    return F.date_from_unix_date(F.floor(F.unix_micros(instant) / F.lit(86_400_000_000)).cast("int"))


def local_micros(instant: Column, tz: str) -> Column:
    """Wall-clock microseconds of an instant in ``tz``, counted like epoch micros."""
    return F.unix_micros(F.from_utc_timestamp(instant, tz))


def local_wall_clock(instant: Column, tz: str) -> Column:
    """The wall-clock time of an instant in ``tz`` as ``timestamp_ntz``."""
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), instant.cast("timestamp_ntz"))


def local_hour(instant: Column, tz: str) -> Column:
    """Hour 0-23 of an instant's wall-clock time in ``tz``."""
    return F.pmod(F.floor(local_micros(instant, tz) / F.lit(3_600_000_000)), F.lit(24)).cast("int")


def local_minute_of_day(instant: Column, tz: str) -> Column:
    """Minutes after local midnight of an instant in ``tz``."""
    return F.pmod(F.floor(local_micros(instant, tz) / F.lit(60_000_000)), F.lit(1440)).cast("int")


def local_date(instant: Column, tz: str) -> Column:
    """Local calendar date of an instant in ``tz``."""
    return F.date_from_unix_date(
        F.floor(local_micros(instant, tz) / F.lit(86_400_000_000)).cast("int"))
