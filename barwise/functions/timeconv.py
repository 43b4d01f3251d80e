"""Exchange-time conversions that never depend on the session time zone.

Tokyo is UTC+9 with no daylight saving, so conversions are fixed-offset
arithmetic on wall-clock ``TIMESTAMP_NTZ`` values or on epoch microseconds.
Nothing here reads ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, TimestampNTZType

# Exchange offset from UTC, in minutes (Asia/Tokyo, no daylight saving).
EXCHANGE_OFFSET_MINUTES = 540

_EPOCH = _dt.date(1970, 1, 1)

# Bar start text: date, 'T' or space, time, optional fraction, optional zone
# ('Z', or +hh:mm / -hh:mm, colon optional).
_BAR_TIME_PATTERN = (
    r"^\s*(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(?:\.\d+)?\s*(Z|z|[+-]\d{2}:?\d{2})?\s*$"
)


def _epoch_ntz() -> Column:
    # A DATE literal cast to TIMESTAMP_NTZ is midnight wall time, with no zone involved.
    return F.lit(_EPOCH).cast("timestamp_ntz")


def day_start(day: _dt.date) -> Column:
    """Midnight of ``day`` as a ``TIMESTAMP_NTZ`` literal, independent of the session zone."""
    return F.lit(day).cast("timestamp_ntz")


def trade_date(ts: Column | str) -> Column:
    """Calendar date of an exchange-local wall time, with no zone conversion."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.to_date(col.cast("timestamp_ntz"))


def to_exchange_time(text: Column | str) -> Column:
    """Parse a bar-start string into Tokyo wall time (``TIMESTAMP_NTZ``).

    A zone suffix ('Z' or an offset) is converted to UTC+9; text without a
    zone is already Tokyo wall time.  Fractional seconds are truncated.
    Text that is not a valid date and time gives null.
    """
    col = F.col(text) if isinstance(text, str) else text
    day = F.regexp_extract(col, _BAR_TIME_PATTERN, 1)
    clock = F.regexp_extract(col, _BAR_TIME_PATTERN, 2)
    zone = F.regexp_extract(col, _BAR_TIME_PATTERN, 3)
    wall = F.when(day != "", F.concat_ws(" ", day, clock)).try_cast("timestamp_ntz")
    digits = F.regexp_replace(zone, ":", "")
    sign = F.when(F.substring(digits, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    offset_minutes = (
        F.when(zone == "", F.lit(EXCHANGE_OFFSET_MINUTES))
        .when(F.upper(zone) == "Z", F.lit(0))
        .otherwise(
            sign
            * (
                F.substring(digits, 2, 2).cast("int") * F.lit(60)
                + F.substring(digits, 4, 2).cast("int")
            )
        )
    )
    shift = F.lit(EXCHANGE_OFFSET_MINUTES) - offset_minutes
    return F.timestamp_add("MINUTE", shift, wall)


def epoch_micros(ts: Column | str, data_type: DataType) -> Column:
    """Microseconds since the epoch of an instant.

    ``TIMESTAMP`` values are instants already; ``TIMESTAMP_NTZ`` values are
    read as UTC wall time.  Either way the session zone is not consulted.
    """
    col = F.col(ts) if isinstance(ts, str) else ts
    if isinstance(data_type, TimestampNTZType):
        return F.timestamp_diff("MICROSECOND", _epoch_ntz(), col)
    return F.unix_micros(col)


def micros_to_wall(micros: Column) -> Column:
    """Epoch-microsecond count as a ``TIMESTAMP_NTZ`` wall time."""
    return F.timestamp_add("MICROSECOND", micros, _epoch_ntz())


def exchange_micros(ts: Column | str, data_type: DataType) -> Column:
    """Epoch microseconds of the exchange wall time of an instant (UTC+9)."""
    return epoch_micros(ts, data_type) + F.lit(EXCHANGE_OFFSET_MINUTES * 60 * 1_000_000)
