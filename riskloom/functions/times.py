"""Helpers for ``timestamp_ntz`` values, independent of the session time zone and locale."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, get, lit

SECONDS_PER_HOUR = 3600
HOURS_PER_DAY = 24
DAY_NAMES = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")

_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def parse_time(column: str) -> Column:
    """Strictly parse a ``yyyy-MM-dd HH:mm:ss`` timestamp; return null if it is invalid."""
    return expr(
        f"IF({column} RLIKE r'{_TIMESTAMP_PATTERN}', try_cast({column} AS timestamp_ntz), NULL)"
    )


def hours_between(start: str, end: str) -> Column:
    """Return elapsed hours. Avoids ``timestamp_diff``, which applies the session time zone."""
    return expr(f"bigint({end} - {start}) / {SECONDS_PER_HOUR}")


def epoch_second(timestamp: str) -> Column:
    """Return the number of seconds since the Unix epoch."""
    return expr(f"bigint({timestamp} - TIMESTAMP_NTZ '1970-01-01 00:00:00')")


def day_name(day_of_week: str) -> Column:
    """Return the abbreviated name for a weekday index (Monday = 0)."""
    return get(lit(list(DAY_NAMES)), day_of_week)


def fractional_hour_of_day(elapsed_seconds: str) -> Column:
    """Convert elapsed seconds to a fractional hour of day in [0, 24)."""
    return expr(f"pmod({elapsed_seconds} / {SECONDS_PER_HOUR}, {HOURS_PER_DAY})")
