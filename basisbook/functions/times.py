"""Timestamp and date helpers.

All timestamps are TIMESTAMP_NTZ values interpreted as UTC. Unlike several Spark built-ins, these
helpers do not depend on the session time zone, so results are the same in any session.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    call_function,
    lit,
    month,
    pmod,
    trunc,
    unix_micros,
    when,
    year,
)

from basisbook.functions import ColumnOrName, as_column

_EPOCH = datetime(1970, 1, 1)
_MICROSECOND = timedelta(microseconds=1)
_MILLISECOND = timedelta(milliseconds=1)

_ISO_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_ISO_TIME_PATTERN = r"[T ]\d\d:\d\d:\d\d(\.\d+)?"
_ISO_ZONE_PATTERN = r"(Z|[+-]\d\d(:?\d\d)?)"


def timestamp_lit(timestamp: datetime) -> Column:
    """Create a TIMESTAMP_NTZ literal from a naive datetime interpreted as UTC."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def duration_to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // _MICROSECOND


def to_epoch_micros(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return call_function(
        "div", as_column(timestamp) - timestamp_lit(_EPOCH), lit(_MICROSECOND)
    )


def from_epoch_micros(micros: ColumnOrName) -> Column:
    """Convert epoch microseconds to a timestamp."""
    return timestamp_lit(_EPOCH) + lit(_MICROSECOND) * as_column(micros)


def from_epoch_millis(millis: ColumnOrName) -> Column:
    """Convert epoch milliseconds to a timestamp, returning null outside the years 1 to 9999."""
    millis = as_column(millis)
    min_millis, max_millis = (
        (bound - _EPOCH) // _MILLISECOND for bound in (datetime.min, datetime.max)
    )
    micros = millis.cast("long") * 1000 + (millis % 1 * 1000).cast("long")
    return when(millis.between(min_millis, max_millis), from_epoch_micros(micros))


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse an ISO-8601 string as a UTC timestamp, returning null if it is missing or malformed."""
    text = as_column(text)
    has_offset = text.rlike(
        rf"\A{_ISO_DATE_PATTERN}{_ISO_TIME_PATTERN}{_ISO_ZONE_PATTERN}\z"
    )
    is_naive = text.rlike(rf"\A{_ISO_DATE_PATTERN}({_ISO_TIME_PATTERN})?\z")
    utc_timestamp = from_epoch_micros(unix_micros(text.try_cast("timestamp_ltz")))
    return when(has_offset, utc_timestamp).when(
        is_naive, text.try_cast("timestamp_ntz")
    )


def to_calendar_date(timestamp: ColumnOrName) -> Column:
    """Cast a timestamp to its calendar date."""
    return as_column(timestamp).cast("date")


def truncate_to_month(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp or date to the first day of its month."""
    return trunc(to_calendar_date(timestamp), "month")


def to_year_month(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp or date to a YYYYMM integer, such as 202506."""
    return year(timestamp) * 100 + month(timestamp)


def floor_to_multiple(number: Column, step: Column | int) -> Column:
    """Round `number` down to the nearest multiple of `step`."""
    return number - pmod(number, lit(step))


def truncate_to_hour(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of its hour."""
    return from_epoch_micros(
        floor_to_multiple(
            to_epoch_micros(timestamp), duration_to_micros(timedelta(hours=1))
        )
    )


def classify_holding_term(acquired_at: ColumnOrName, sold_at: ColumnOrName) -> Column:
    """Return 'long' if sold after the first anniversary of the acquisition date, else 'short'.

    Returns null if either timestamp is null.
    """
    is_long_term = to_calendar_date(sold_at) > add_months(
        to_calendar_date(acquired_at), 12
    )
    return when(is_long_term, "long").when(~is_long_term, "short")
