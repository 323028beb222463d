"""Calendar arithmetic on local timestamps, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricelens.functions.columns import ColumnOrName, as_column

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def to_day(timestamp: ColumnOrName = "observed_at") -> Column:
    return as_column(timestamp).cast("date")


def week_start(timestamp: ColumnOrName = "observed_at") -> Column:
    """Truncate a timestamp to the Monday of its week."""
    return F.trunc(to_day(timestamp), "week")


def month_start(timestamp: ColumnOrName = "observed_at") -> Column:
    """Truncate a timestamp to the first day of its month."""
    return F.trunc(to_day(timestamp), "month")


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the wall-clock difference in microseconds, treating every day as 24 hours."""
    seconds = (as_column(end) - as_column(start)).cast("decimal(18,6)")
    return (seconds * 1_000_000).cast("bigint")


def wall_clock_micros(timestamp: ColumnOrName) -> Column:
    """Convert a local timestamp to wall-clock microseconds since 1970-01-01."""
    return micros_between(F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"), timestamp)


def period_index(micros: Column, period_micros: int) -> Column:
    """Return the index of the tumbling window of length ``period_micros`` containing ``micros``."""
    return F.call_function(
        "div", micros - F.pmod(micros, F.lit(period_micros)), F.lit(period_micros)
    )
