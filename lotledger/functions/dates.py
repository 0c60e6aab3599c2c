"""Date conversion from epoch seconds, timestamps and ISO-8601 strings, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotledger.functions.text import extract_first_match

_SECONDS_PER_DAY = 86_400
# The first second of year 1 and the last second of year 9999.
_MIN_EPOCH_SECONDS = -62_135_596_800
_MAX_EPOCH_SECONDS = 253_402_300_799

_TIME_PATTERN = r"(?:[01]\d|2[0-3])(?::?[0-5]\d(?::?[0-5]\d(?:[.,]\d+)?)?)?"
_OPTIONAL_TIME_PATTERN = rf"(?:[Tt ]{_TIME_PATTERN}(?:Z|[+-]{_TIME_PATTERN})?)?\z"
_CALENDAR_DATE_PATTERN = r"^(?!0000)(\d{4}-\d\d-\d\d|\d{8})" + _OPTIONAL_TIME_PATTERN
_WEEK_DATE_PATTERN = (
    r"^(?!0000)(\d{4}-W\d\d-[1-7]|\d{4}W\d\d[1-7])" + _OPTIONAL_TIME_PATTERN
)


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def epoch_to_date(seconds: Column, time_zone: str = "UTC") -> Column:
    """Convert epoch seconds to a date in ``time_zone``; null if the local or UTC date is outside years 1 to 9999."""
    timestamp = F.timestamp_seconds(
        F.when(seconds.between(_MIN_EPOCH_SECONDS, _MAX_EPOCH_SECONDS), seconds)
    )
    if time_zone == "UTC":
        return to_utc_date(timestamp)
    local_time = F.from_utc_timestamp(timestamp, time_zone)
    return to_utc_date(
        F.when(
            F.unix_seconds(local_time).between(_MIN_EPOCH_SECONDS, _MAX_EPOCH_SECONDS),
            local_time,
        )
    )


def written_date(text: Column | str) -> Column:
    """Parse the date part of an ISO-8601 date or datetime string, ignoring any UTC offset."""
    date_text = F.regexp_replace(
        extract_first_match(text, _CALENDAR_DATE_PATTERN),
        r"^(\d{4})(\d\d)(\d\d)",
        "$1-$2-$3",
    )
    return F.coalesce(
        date_text.try_cast("date"),
        _parse_week_date(extract_first_match(text, _WEEK_DATE_PATTERN)),
    )


def _parse_week_date(text: Column) -> Column:
    """Parse an ISO week date (week 1 contains 4 January); null if the week does not exist in that year."""

    def digits_to_date(digits: Column) -> Column:
        january_4 = F.make_date((digits / 1000).cast("int"), F.lit(1), F.lit(4))
        week = (digits / 10).cast("int") % 100
        parsed_date = F.date_add(
            january_4, (week - 1) * 7 + digits % 10 - 1 - F.weekday(january_4)
        )
        return F.when(F.weekofyear(parsed_date) == week, parsed_date)

    return F.transform(
        F.array(F.translate(text, "-W", "").cast("int")), digits_to_date
    )[0]


def parse_strict_date(text: Column | str) -> Column:
    """Parse a valid date in exact YYYY-MM-DD format; null otherwise."""
    return extract_first_match(text, r"^(?!0000)(\d{4}-\d\d-\d\d)\z").try_cast("date")
