"""Clocks and timestamp expressions that are independent of the session time zone."""

from collections.abc import Callable
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    convert_timezone,
    expr,
    lit,
    struct,
    timestamp_add,
    unix_micros,
)

type Clock = Callable[[], datetime | None]

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_WALL_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
MICROS_PER_SECOND = 1_000_000


def system_clock() -> datetime:
    """Return the current time in UTC."""
    return datetime.now(UTC)


def fixed_clock(timestamp: datetime | None) -> Clock:
    """Return a clock fixed at `timestamp`, for rerunning past cycles."""
    return lambda: timestamp


def timestamp_literal(timestamp: datetime | None) -> Column:
    """Return a timestamp literal, or null if `timestamp` is None."""
    return lit(timestamp).cast("timestamp_ltz")


def get_max_timestamp(df: DataFrame, column: str) -> datetime | None:
    """Return the maximum value of a timestamp column, in UTC."""
    micros = df.agg(unix_micros(F.max(column))).first()[0]
    return None if micros is None else _EPOCH + timedelta(microseconds=micros)


def to_local_time(timestamp: Column, time_zone: str = "UTC") -> Column:
    """Convert a timestamp to local time (TIMESTAMP_NTZ) in `time_zone`."""
    utc_ntz = timestamp_add("MICROSECOND", unix_micros(timestamp), expr(_WALL_EPOCH))
    return convert_timezone(lit("UTC"), lit(time_zone), utc_ntz)


def micros_between(start: Column, end: Column) -> Column:
    """Return the elapsed microseconds between two timestamps."""
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed whole seconds between two timestamps."""
    return call_function("div", micros_between(start, end), lit(MICROS_PER_SECOND))


def descending_time_key(timestamp_ntz: Column) -> Column:
    """Return an ascending sort key that orders TIMESTAMP_NTZ values latest first, with nulls last."""
    return struct(
        timestamp_ntz.isNull().alias("unknown"),
        (expr(_WALL_EPOCH) - timestamp_ntz).alias("age"),
    )
