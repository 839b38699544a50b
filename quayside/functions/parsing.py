"""Parse raw strings into typed values. Invalid input yields null regardless of session ANSI mode or time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    ceil,
    date_from_unix_date,
    expr,
    extract,
    floor,
    hour,
    lit,
    make_dt_interval,
    minute,
    pmod,
    trim,
    try_to_date,
    unix_date,
    when,
)

# Placeholder that some exporters write for missing values.
NULL_MARKER = "null"

# Spark datetime format and regex for catalogue dates such as "March 5, 2019".
LONG_DATE_FORMAT = "MMMM d, yyyy"
LONG_DATE_PATTERN = "[A-Za-z]+ [0-9]{1,2}, (?!0000)[0-9]{4}"

# Regexes for timestamps like "2021-03-05 14:07:09" and monetary amounts like "-12.50".
TIMESTAMP_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
AMOUNT_PATTERN = "-?[0-9]{1,12}([.][0-9]{1,2})?"

SECONDS_PER_DAY = 86_400


def _null_unless_matches(text: Column, pattern: str) -> Column:
    # Require a full match: Spark's casts accept padding and other formats, and "$" would allow a trailing newline.
    return when(text.rlike(rf"\A(?:{pattern})\z"), text)


def replace_null_marker(text: Column) -> Column:
    """Replace values that exactly match ``NULL_MARKER`` with null."""
    return when(text != NULL_MARKER, text)


def is_blank(text: Column) -> Column:
    """Check whether the text is empty or contains only spaces."""
    return trim(text) == ""


def parse_written_date(text: Column) -> Column:
    """Parse a date like "March 5, 2019", ignoring case and surrounding spaces."""
    return try_to_date(
        _null_unless_matches(trim(text), LONG_DATE_PATTERN), LONG_DATE_FORMAT
    )


def parse_timestamp(text: Column) -> Column:
    """A time without zone, written exactly like "2021-03-05 14:07:09"."""
    return _null_unless_matches(text, TIMESTAMP_PATTERN).try_cast("timestamp_ntz")


def parse_integer(text: Column, data_type: str = "int") -> Column:
    """Parse an optionally signed integer within the range of ``data_type``."""
    return _null_unless_matches(text, "[+-]?[0-9]+").try_cast(data_type)


def parse_digits(text: Column, max_digits: int) -> Column:
    """Parse an unsigned integer of at most ``max_digits`` digits."""
    return _null_unless_matches(text, f"[0-9]{{1,{max_digits}}}").try_cast("bigint")


def parse_amount(text: Column) -> Column:
    """Parse a monetary amount with at most two decimal places and no currency symbol or thousands separator."""
    return _null_unless_matches(text, AMOUNT_PATTERN).try_cast("decimal(14,2)")


def parse_epoch_day(text: Column) -> Column:
    """Parse Unix epoch seconds as a UTC date. Millisecond timestamps exceed the 10-digit limit and yield null."""
    return date_from_unix_date(
        floor(parse_digits(text, 10) / SECONDS_PER_DAY).cast("int")
    )


def epoch_second(timestamp: Column) -> Column:
    """Convert a ``timestamp_ntz`` to Unix epoch seconds, rounding up."""
    days = unix_date(timestamp.cast("date")).cast("bigint")
    second_of_day = (
        hour(timestamp) * 3_600
        + minute(timestamp) * 60
        + ceil(extract(lit("second"), timestamp)).cast("int")
    )
    return days * SECONDS_PER_DAY + second_of_day


def time_at_second(seconds: Column) -> Column:
    """Convert Unix epoch seconds to a ``timestamp_ntz``."""
    days = floor(seconds / SECONDS_PER_DAY).cast("int")
    return expr("TIMESTAMP_NTZ '1970-01-01'") + make_dt_interval(
        days, secs=pmod(seconds, SECONDS_PER_DAY)
    )
