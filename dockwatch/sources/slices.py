"""Working through landed payloads in slices of bounded size, in the order of a time column."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLICE_BYTES = 64 << 30  # payload text handled at once by default
HOUR = 3_600_000_000


def time_slices(payloads: DataFrame, time_column: str, most_bytes: int = SLICE_BYTES
                ) -> list[tuple[int, int]]:
    """Consecutive ranges of epoch hours (end exclusive) that hold all rows of ``payloads``.

    A range holds at most ``most_bytes`` of payload text, unless a single hour holds more. Rows
    without a time count as the first hour. Only one figure per hour comes to the driver.
    """
    hour = F.floor(F.coalesce(F.unix_micros(time_column), F.lit(0)) / HOUR)
    sizes = (payloads.groupBy(hour.alias("hour"))
             .agg(F.coalesce(F.sum(F.octet_length("payload")), F.lit(0)).alias("size"))
             .orderBy("hour").collect())
    starts: list[int] = []
    held = 0
    for row in sizes:
        if not starts or held + row["size"] > most_bytes:
            starts.append(row["hour"])
            held = 0
        held += row["size"]
    return list(zip(starts, [*starts[1:], sizes[-1]["hour"] + 1])) if starts else []


def in_slices(payloads: DataFrame, time_column: str, most_bytes: int = SLICE_BYTES
              ) -> Iterator[tuple[int, DataFrame]]:
    """The rows of each slice, oldest first, with the epoch hour at which the slice ends."""
    at = F.coalesce(F.unix_micros(time_column), F.lit(0))
    for start, end in time_slices(payloads, time_column, most_bytes):
        yield end, payloads.where((at >= start * HOUR) & (at < end * HOUR))
