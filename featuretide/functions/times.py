"""UTC timestamp parsing and arithmetic, independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    expr,
    floor,
    lit,
    pmod,
    substring,
    timestamp_add,
    timestamp_micros,
    unix_micros,
    unix_seconds,
    when,
)

from featuretide.functions.columns import ColumnOrName, to_column
from featuretide.functions.numbers import integer_divide
from featuretide.settings import DAY

MICROS_PER_SECOND = 1_000_000
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)

# Producers write yyyy-MM-ddTHH:mm:ss with an optional Z; the store writes yyyy-MM-dd HH:mm:ss.
SENDER_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ?\z"
STORE_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
TIME_LENGTH = len("yyyy-MM-dd HH:mm:ss")


def _parse_timestamp(text: ColumnOrName, pattern: str) -> Column:
    utc_text = concat(substring(text, 1, TIME_LENGTH), lit("Z"))
    return when(to_column(text).rlike(pattern), utc_text.try_cast("timestamp"))


def parse_sender_time(text: ColumnOrName) -> Column:
    """Strictly parse a timestamp in the producer format, returning null if it is invalid."""
    return _parse_timestamp(text, SENDER_TIME_PATTERN)


def parse_store_time(text: ColumnOrName) -> Column:
    """Strictly parse a timestamp in the feature store format, returning null if it is invalid."""
    return _parse_timestamp(text, STORE_TIME_PATTERN)


def format_store_time(moment: ColumnOrName) -> Column:
    epoch = expr("timestamp_ntz'1970-01-01 00:00:00'")
    return timestamp_add("SECOND", unix_seconds(moment), epoch).cast("string")


def epoch_micros(moment: datetime | date) -> int:
    """Return Unix time in microseconds, treating dates as midnight and naive datetimes as UTC."""
    if not isinstance(moment, datetime):
        moment = datetime.combine(moment, time.min)
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=timezone.utc)
    return (moment - EPOCH) // timedelta(microseconds=1)


def instant(moment: datetime | date) -> Column:
    return timestamp_micros(lit(epoch_micros(moment)))


def add_seconds(moment: ColumnOrName, seconds: int | Column) -> Column:
    return timestamp_micros(
        unix_micros(moment) + lit(seconds).cast("long") * MICROS_PER_SECOND
    )


def floor_time(moment: ColumnOrName, seconds: int | Column) -> Column:
    """Round a timestamp down to the start of its epoch-aligned interval of length ``seconds``."""
    micros = unix_micros(moment)
    return timestamp_micros(
        micros - pmod(micros, lit(seconds).cast("long") * MICROS_PER_SECOND)
    )


def utc_date(moment: ColumnOrName) -> Column:
    return date_from_unix_date(floor(unix_seconds(moment) / DAY).cast("int"))


def seconds_between_truncated(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return whole seconds from ``start`` to ``end``, truncated toward zero."""
    return integer_divide(unix_micros(end) - unix_micros(start), lit(MICROS_PER_SECOND))


def seconds_between_floored(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return whole seconds from ``start`` to ``end``, rounded toward negative infinity."""
    return unix_seconds(timestamp_micros(unix_micros(end) - unix_micros(start)))
