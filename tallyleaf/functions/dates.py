"""Timestamp parsing and date part extraction, independent of session time zone and locale."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyleaf.functions.basics import name_at

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

# Spark's cast validates the date, but also accepts '2021', padded text and time zone suffixes.
_ISO_DATETIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d(?: \d\d:\d\d:\d\d(?:\.\d{1,6})?)?\z"


def parse_timestamp(text: Column, pattern: str | None = None) -> Column:
    """Parse text as ``timestamp_ntz``, returning null if it is invalid.

    Without a Spark datetime ``pattern``, the text must be a valid date in exactly ``yyyy-MM-dd``
    format, optionally followed by a space, ``HH:mm:ss`` and up to six fractional digits.
    """
    if pattern is None:
        return F.when(text.rlike(_ISO_DATETIME_PATTERN), text.try_cast("timestamp_ntz"))
    is_parseable = F.try_to_timestamp(text, F.lit(pattern)).isNotNull()
    return F.when(is_parseable, F.to_timestamp_ntz(text, F.lit(pattern)))


@dataclass(frozen=True)
class DateRules:
    """Fallback Spark datetime ``patterns``, tried in order on text that is not in ISO format.

    With ``strict``, an unparseable date fails the job instead of becoming null.
    """

    patterns: Sequence[str] = ()
    strict: bool = False

    def parse(self, text: Column) -> Column:
        """Return the first successfully parsed timestamp, or null if every format fails."""
        return F.coalesce(
            *[parse_timestamp(text, pattern) for pattern in (None, *self.patterns)]
        )


def is_unparseable_date(text: Column, rules: DateRules = DateRules()) -> Column:
    """Return whether the text is non-null but cannot be parsed as a date."""
    return text.isNotNull() & rules.parse(text).isNull()


def date_month(moment: Column) -> Column:
    """Return the month, from 1 to 12."""
    return F.month(moment)


def weekday_name(moment: Column) -> Column:
    """Return the full English name of the weekday."""
    return name_at(WEEKDAYS, F.weekday(moment))


def epoch_seconds(moment: Column) -> Column:
    """Return seconds since the Unix epoch, rounded down, assuming 86,400 seconds per day."""
    days = F.unix_date(moment.cast("date")).cast("bigint")
    return (
        days * 86_400
        + F.hour(moment) * 3_600
        + F.minute(moment) * 60
        + F.second(moment)
    )
