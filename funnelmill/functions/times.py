"""Times as whole UTC seconds since 1970. Nothing here depends on the session's time zone."""

import re
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    expr,
    floor,
    regexp_replace,
    substring,
    to_unix_timestamp,
    when,
)

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY

# The shapes of yyyy-MM-dd and yyyy-MM-dd HH:mm:ss. The calendar has no year 0.
DATE_PATTERN = r"(?!0000)\d\d\d\d-\d\d-\d\d"
TIME_PATTERN = DATE_PATTERN + r" \d\d:\d\d:\d\d"
DATE_LENGTH = len("yyyy-MM-dd")
TIME_LENGTH = len("yyyy-MM-dd HH:mm:ss")

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def epoch_seconds(wall_clock: Column) -> Column:
    """Seconds since 1970 of a ``timestamp_ntz`` that is meant as UTC; a fraction is dropped."""
    return to_unix_timestamp(wall_clock)


def epoch_to_timestamp_ntz(epoch_s: Column) -> Column:
    """The UTC ``timestamp_ntz`` of a second."""
    return expr(_EPOCH) + epoch_s.cast("interval second")


def parse_time(text: Column) -> Column:
    """The second that text starts with, or null unless that is a real ``yyyy-MM-dd HH:mm:ss``.

    Whatever follows the seconds, such as a fraction or a zone, is ignored.
    """
    start = substring(text, 1, TIME_LENGTH).try_cast("timestamp_ntz")
    return when(text.rlike(f"^{TIME_PATTERN}"), epoch_seconds(start))


def repair_time_format(text: Column) -> Column:
    """A time without leading spaces, with a month and day of two digits, and with a space for a ``T`` after them."""
    repairs = {
        "^ +": "",
        r"^(\d{4})-(\d)-": "$1-0$2-",
        r"^(\d{4}-\d\d)-(\d)(?!\d)": "$1-0$2",
        r"^(\d{4}-\d\d-\d\d)T": "$1 ",
    }
    for pattern, replacement in repairs.items():
        text = regexp_replace(text, pattern, replacement)
    return text


def parse_day(text: Column) -> Column:
    """The date that text spells, or null unless it is real and exactly ``yyyy-MM-dd``."""
    return when(text.rlike(rf"^{DATE_PATTERN}\z"), text.try_cast("date"))


def time_text(epoch_s: Column) -> Column:
    """A second written as ``yyyy-MM-dd HH:mm:ss``."""
    return epoch_to_timestamp_ntz(epoch_s).cast("string")


def bucket_index(number: Column, width: int) -> Column:
    """Which stretch of ``width`` consecutive integers a number lies in, also below zero."""
    return floor(number / width)


def epoch_to_date(epoch_s: Column) -> Column:
    """The UTC date of a second."""
    return date_from_unix_date(bucket_index(epoch_s, DAY).cast("int"))


def real_day(day: str | date | None) -> date:
    """Check a date that was passed as an argument."""
    if re.fullmatch(DATE_PATTERN, str(day), re.ASCII):
        try:
            return date.fromisoformat(str(day))
        except ValueError as error:
            raise ValueError(f"{day!r} is not a day of the calendar") from error
    raise ValueError(f"expected a date written yyyy-MM-dd, got {day!r}")


def day_start_seconds(day: str | date) -> int:
    """The first second of a day."""
    return (real_day(day) - date(1970, 1, 1)).days * DAY


@dataclass(frozen=True)
class DateRange:
    """The days from ``first`` to ``last``, both included. It is empty if they are reversed."""

    first: date
    last: date

    @classmethod
    def parse(cls, first: str | date | None, last: str | date | None) -> "DateRange":
        """Check two dates that were passed as arguments."""
        return cls(real_day(first), real_day(last))

    def covers_text(self, day: str) -> bool:
        """Whether a day written ``yyyy-MM-dd`` is in the range."""
        return str(self.first) <= day <= str(self.last)

    def covers(self, day: Column) -> Column:
        """Whether a date column is in the range; null for null."""
        return day.between(expr(f"DATE '{self.first}'"), expr(f"DATE '{self.last}'"))
