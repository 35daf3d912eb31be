"""Date and time expressions on epoch seconds, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    date_from_unix_date,
    expr,
    from_utc_timestamp,
    lit,
    pmod,
    timestamp_add,
    timestamp_seconds,
    to_utc_timestamp,
    unix_date,
    unix_seconds,
    when,
)

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

SHOP_ZONE = "+08:00"

# Overflow limits on the magnitude of epoch seconds for, respectively: expressing window ends in
# milliseconds, subtracting two times, and converting to a Spark timestamp.
MAX_WINDOW_SECONDS = 2**63 // 1000 - 10**10
MAX_EPOCH_SECONDS = 2**62 - 10**12
_MAX_TIMESTAMP_SECONDS = 9 * 10**12


def floor_to(seconds: Column, step: int) -> Column:
    """Round `seconds` down to a multiple of `step`, including for times before the epoch."""
    return seconds - pmod(seconds, step)


def hour_end_ms() -> Column:
    """Return `window_end_ms`, the exclusive end of the UTC hour of `ts`, in epoch milliseconds."""
    return ((floor_to(col("ts"), HOUR) + HOUR) * 1000).alias("window_end_ms")


def to_clamped_timestamp(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp, clamping to the supported range."""
    return timestamp_seconds(_clamp(seconds, _MAX_TIMESTAMP_SECONDS))


def local_epoch_seconds(zone: str = SHOP_ZONE) -> Column:
    """Convert `ts` to wall-clock time in `zone`, as seconds since 1970-01-01 00:00 local time."""
    timestamp = to_clamped_timestamp(col("ts"))
    offset = unix_seconds(from_utc_timestamp(timestamp, zone)) - unix_seconds(timestamp)
    return _clamp(col("ts"), 2**63 - 3 * DAY) + offset


def day_number(zone: str = SHOP_ZONE) -> Column:
    """Return `day_no`, the date of `ts` in `zone` (offset or region), as days since 1970-01-01."""
    return call_function(
        "div", floor_to(local_epoch_seconds(zone), DAY), lit(DAY)
    ).alias("day_no")


def local_day(zone: str = SHOP_ZONE) -> Column:
    """Return `local_day`, the date of `ts` in `zone`.

    The result is null outside Spark's date range, about five million years from the epoch.
    """
    return date_from_unix_date(day_number(zone).try_cast("int")).alias("local_day")


def local_hour(zone: str = SHOP_ZONE) -> Column:
    """Return `local_hour`, the hour of day (0 to 23) of `ts` in `zone`."""
    return (pmod(local_epoch_seconds(zone), DAY) / HOUR).cast("int").alias("local_hour")


def day_start(day: Column, zone: str = SHOP_ZONE) -> Column:
    """Return the start of the date `day` in `zone`, in epoch seconds."""
    midnight = timestamp_seconds(unix_date(day).cast("bigint") * DAY)
    return unix_seconds(to_utc_timestamp(midnight, zone))


def format_utc(seconds: Column) -> Column:
    """Format epoch seconds as 'yyyy-MM-dd HH:mm:ss' in UTC, or as the raw number if out of range."""
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    formatted = timestamp_add("SECOND", seconds, epoch).cast("string")
    is_in_range = seconds.between(-_MAX_TIMESTAMP_SECONDS, _MAX_TIMESTAMP_SECONDS)
    return when(is_in_range, formatted).otherwise(seconds.cast("string"))


def _clamp(seconds: Column, limit: int) -> Column:
    return (
        when(seconds > limit, limit).when(seconds < -limit, -limit).otherwise(seconds)
    )
