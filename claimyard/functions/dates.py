"""Column expressions for claim date and time formats. Feed values are reformatted as strings and never validated."""

from __future__ import annotations

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimyard.functions.text import digits


def compact_date(text: Column) -> Column:
    """'01/18/2024 10:30' becomes '20240118'; other shapes lose only their time, and text without a digit gives ''."""
    date_part = F.substring_index(text, " ", 1)
    reordered = F.regexp_replace(
        date_part, r"(?s)\A(\d\d)/(\d\d)/(\d{4}[^/]*).*", "$3$1$2"
    )
    return F.when(text.rlike(r"\d"), reordered).otherwise("")


def date_digits(text: Column) -> Column:
    """Extract the digits before the first space, in their original order."""
    return digits(F.substring_index(text, " ", 1))


def parse_compact_date(text: Column) -> Column:
    """Parse a YYYYMMDD string as a date, or return null if it is invalid."""
    iso_date = F.regexp_replace(text, r"\A(\d{4})(\d\d)", "$1-$2-")
    return F.when(text.rlike(r"\A(?!0000)\d{8}\z"), iso_date.try_cast("date"))


def statement_period(start: Column, end: Column) -> Column:
    """Format a statement period as 'start-end'; an empty end defaults to the start."""
    return F.concat_ws("-", start, period_end(start, end))


def period_end(start: Column, end: Column) -> Column:
    """Return the statement end date, falling back to the start date if it is empty."""
    return F.when(end == "", start).otherwise(end)


def hour_minute(text: Column) -> Column:
    """Extract HHMM from HHMM, HHMMSS or YYYYMMDDHHMMSS, ignoring punctuation; other text is returned unchanged."""
    time_digits = digits(text)
    num_digits = F.length(time_digits)
    return (
        F.when(num_digits == 4, time_digits)
        .when(num_digits.isin(6, 14), time_digits.substr(-6, 4))
        .otherwise(text)
    )


def format_admission_timestamp(date: Column, hour: Column) -> Column:
    """Concatenate the date, the hour and '00' for the minutes."""
    return F.concat(date, hour, F.lit("00"))


def age_days(timestamp: Column, run_date: datetime.date) -> Column:
    """Return the number of days from the timestamp's date to the run date; negative for future dates."""
    return F.datediff(F.lit(run_date), timestamp.cast("date"))
