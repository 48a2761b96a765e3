"""Wall-clock time helpers that never depend on the session time zone.

Trip times are New York wall-clock values held as ``timestamp_ntz``. Spark's ``date_trunc``
and ``from_utc_timestamp`` return zoned timestamps, whose meaning follows the session zone,
so these helpers use part-wise construction and ``convert_timezone`` instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cyclestats.config import NEW_YORK

EPOCH_NTZ = "1970-01-01 00:00:00"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whole_seconds_between(start, end) -> Column:
    """``end - start`` in seconds, each end first truncated to the whole second.

    ``unix_timestamp`` of a ``timestamp_ntz`` reads the wall clock as UTC, so the result is
    the plain wall-clock difference: 08:00:00.9 to 08:01:01.1 gives 61.
    """
    return F.unix_timestamp(_col(end)) - F.unix_timestamp(_col(start))


def hour_floor(ts) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour, keeping the ``timestamp_ntz`` type."""
    t = _col(ts)
    return F.make_timestamp_ntz(
        F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0)
    )


def day_floor(ts) -> Column:
    """Calendar date of a wall-clock timestamp."""
    return F.to_date(_col(ts))


def utc_hour(year, month, day, hour) -> Column:
    """Timestamp of a UTC hour given as parts; NULL when they form no valid date and hour."""
    return F.try_make_timestamp_ntz(
        _col(year), _col(month), _col(day), _col(hour), F.lit(0), F.lit(0)
    )


def utc_to_local(ts, zone: str = NEW_YORK) -> Column:
    """UTC wall-clock ``timestamp_ntz`` to the wall-clock time of ``zone`` (with DST)."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), _col(ts))


def local_to_utc(ts, zone: str = NEW_YORK) -> Column:
    """Wall-clock time of ``zone`` to UTC wall-clock time.

    A time in the hour that the autumn clock change repeats is taken as the earlier instant
    (daylight time).
    """
    return F.convert_timezone(F.lit(zone), F.lit("UTC"), _col(ts))


def event_time(ts) -> Column:
    """A zoned timestamp for watermarks, carrying the wall-clock value as if it were UTC.

    Structured Streaming watermarks need a zoned ``timestamp``; this mapping is monotonic and
    independent of the session zone, which is all a watermark needs.
    """
    return F.timestamp_seconds(F.unix_timestamp(_col(ts)))
