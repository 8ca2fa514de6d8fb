"""Column expressions for wall-clock timestamps.

All timestamps are ``TIMESTAMP_NTZ``. This module avoids ``date_format``, ``date_trunc`` and
``unix_micros``, which implicitly convert through the session time zone, so results do not depend
on that setting.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    convert_timezone,
    format_string,
    lit,
    make_dt_interval,
    raise_error,
    regexp_extract,
    regexp_replace,
    to_timestamp_ntz,
    trunc,
    try_to_timestamp,
    when,
)

# Source time zone of broker timestamps and target time zone of the ledger.
BROKER_ZONE = "America/Chicago"
LEDGER_ZONE = "America/New_York"

PERIODS = ("day", "week", "month")

_LOCAL_TIMESTAMP_PATTERN = (
    r"(?!0000)\d{4}-\d\d-\d\d[ T](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?"
)
_ZONE_SUFFIX_PATTERN = r"(?:Z|[+-]\d\d:\d\d)"


def minutes_interval(minutes: int) -> Column:
    """Return an interval of the given number of minutes."""
    return make_dt_interval(mins=lit(minutes))


def parse_local_timestamp(text: Column, time_format: str | None = None) -> Column:
    """Parse a timezone-naive timestamp string, returning null for any other input.

    The string must match ``yyyy-MM-dd HH:mm:ss`` exactly (a ``T`` separator and up to six
    fractional digits are allowed) unless a Spark datetime pattern is given as ``time_format``.
    """
    if time_format is None:
        return when(
            text.rlike(rf"\A{_LOCAL_TIMESTAMP_PATTERN}\z"),
            text.try_cast("timestamp_ntz"),
        )
    pattern = lit(time_format)
    return when(
        try_to_timestamp(text, pattern).isNotNull(), to_timestamp_ntz(text, pattern)
    )


def _next_hour_duration(broker_time: Column) -> Column:
    """Return the elapsed UTC time between ``broker_time`` and one wall-clock hour later.

    Spark shifts timestamps in a DST gap forward and resolves ambiguous ones to their first
    occurrence, so the duration is under an hour in a gap and over an hour when ambiguous.
    """

    def to_utc(timestamp: Column) -> Column:
        return convert_timezone(lit(BROKER_ZONE), lit("UTC"), timestamp)

    return to_utc(broker_time + minutes_interval(60)) - to_utc(broker_time)


def to_ledger_time(broker_time: Column) -> Column:
    """Convert a broker timestamp to the ledger time zone, or to null in a DST gap or overlap."""
    converted = convert_timezone(lit(BROKER_ZONE), lit(LEDGER_ZONE), broker_time)
    return when(_next_hour_duration(broker_time) == minutes_interval(60), converted)


def time_verdict(text: Column, time_format: str | None = None) -> Column:
    """Validate a broker timestamp, returning ``ok`` or the reason it cannot be converted.

    The reasons are ``missing``, ``zoned``, ``malformed``, ``gap`` (in a DST gap) and
    ``ambiguous`` (in a DST overlap).
    """
    timestamp = parse_local_timestamp(text, time_format)
    text_without_zone = regexp_extract(text, rf"\A(.*){_ZONE_SUFFIX_PATTERN}\z", 1)
    return (
        when(_next_hour_duration(timestamp) == minutes_interval(60), "ok")
        .when(_next_hour_duration(timestamp) < minutes_interval(60), "gap")
        .when(timestamp.isNotNull(), "ambiguous")
        .when(text.isNull() | (text == ""), "missing")
        .when(
            parse_local_timestamp(text_without_zone, time_format).isNotNull(), "zoned"
        )
        .otherwise("malformed")
    )


def read_broker_time(
    text: Column, strict: bool = False, time_format: str | None = None
) -> Column:
    """Parse a broker timestamp into ledger time. Invalid input is null, or raises if ``strict``."""
    timestamp = to_ledger_time(parse_local_timestamp(text, time_format))
    if not strict:
        return timestamp
    message = format_string(
        "Unusable fill time (%s): %s", time_verdict(text, time_format), text
    )
    return coalesce(timestamp, raise_error(message))


def format_time(ts: Column) -> Column:
    """Show a time as ``MM/dd/yyyy HH:mm:ss``, cutting off any fraction."""
    return regexp_replace(
        ts.cast("string"), r"^\+?(\d+)-(\d+)-(\d+) (.{8}).*", "$2/$3/$1 $4"
    )


def parse_formatted_date(text: Column) -> Column:
    """Parse the date from a string produced by :func:`format_time`."""
    return regexp_replace(text, r"^(\d+)/(\d+)/(\d+) .*", "$3-$1-$2").cast("date")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact wall-clock seconds from ``start`` to ``end``, including the fraction."""
    return (end - start).cast("decimal(18,6)")


def floor_to_seconds(timestamp: Column, bucket_seconds: int) -> Column:
    """Round ``timestamp`` down to a multiple of ``bucket_seconds`` since midnight."""
    midnight = timestamp.cast("date").cast("timestamp_ntz")
    elapsed = (timestamp - midnight).cast("bigint")
    return midnight + (elapsed - elapsed % bucket_seconds).cast("interval second")


def period_start(timestamp: Column, period: str) -> Column:
    """Truncate ``timestamp`` to the start date of its day, week (Monday) or month."""
    if period not in PERIODS:
        raise ValueError(f"period must be one of {', '.join(PERIODS)}, not {period!r}")
    date = timestamp.cast("date")
    return date if period == "day" else trunc(date, period)
