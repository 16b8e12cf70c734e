"""Epoch-second conversions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400

# Largest epoch second a timestamp can hold (microseconds in a signed long).
MAX_EPOCH_SECONDS = (2**63 - 1) // 1_000_000

# Seconds up to the last day a date can hold (days in a signed int), less the
# two days that a time-zone offset could add.
MAX_DAY_SECONDS = (2**31 - 3) * SECONDS_PER_DAY

# Starts of the years 1 and 9600, and the length of 400 calendar years, after
# which dates and weekdays repeat.
YEAR_1 = -62_135_596_800
YEAR_9600 = 240_779_520_000
CALENDAR_CYCLE = 146_097 * SECONDS_PER_DAY


def publish_time(epoch_seconds: Column) -> Column:
    """The instant ``epoch_seconds`` after 1970-01-01 00:00:00 UTC.

    ``timestamp_seconds`` builds the instant directly, so the session time
    zone plays no part and no wall-clock hour is lost or repeated (unlike
    ``from_unixtime(...).cast("timestamp")``, which formats in the session
    zone and parses back).  Seconds beyond what a timestamp can hold give
    null instead of failing the job.
    """
    fits = epoch_seconds.between(-MAX_EPOCH_SECONDS, MAX_EPOCH_SECONDS)
    return F.when(fits, F.timestamp_seconds(epoch_seconds))


def _offset_seconds(epoch_seconds: Column, zone: int | str) -> Column:
    """Seconds that ``zone`` is ahead of UTC at an instant.

    Instants too early or late for a timestamp take the offset of the first
    year, or of the same day some whole 400-year calendar cycles earlier.
    """
    if isinstance(zone, int):
        return F.lit(zone * 3600)
    instant = (
        F.when(epoch_seconds < YEAR_1, F.lit(YEAR_1))
        .when(epoch_seconds >= YEAR_9600, F.pmod(epoch_seconds - YEAR_9600, F.lit(CALENDAR_CYCLE)) + YEAR_9600)
        .otherwise(epoch_seconds)
    )
    return F.unix_seconds(F.from_utc_timestamp(F.timestamp_seconds(instant), zone)) - instant


def publish_day(epoch_seconds: Column, zone: int | str = 0) -> Column:
    """Calendar date of an epoch-second instant in a time zone.

    ``zone`` is a number of whole hours ahead of UTC, an offset such as
    ``+05:30`` or a region's name, whose offset at that instant (daylight
    saving included) counts.  The shifted seconds are floor-divided by the
    day length (``pmod`` keeps negative epochs on the right day), so the
    session's own zone plays no part.  Every day that a date can hold is
    covered, also those beyond the range of timestamps.
    """
    fits = epoch_seconds.between(-MAX_DAY_SECONDS, MAX_DAY_SECONDS)
    seconds = F.when(fits, epoch_seconds)
    shifted = seconds + _offset_seconds(seconds, zone)
    whole_days = (shifted - F.pmod(shifted, F.lit(SECONDS_PER_DAY))) / F.lit(
        SECONDS_PER_DAY
    )
    return F.date_from_unix_date(whole_days.cast("int"))
