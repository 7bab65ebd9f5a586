"""Column expressions for date parsing, date ranges and date bucketing."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-M-d with optional zero padding. Spark's cast alone would also accept "2017" or "2017-1-5 noon".
DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"

DateCriterion = Callable[[Column], Column]

# Bucketing expressions by date grain. Weeks are keyed by their Monday; weekdays start at Monday = 1.
DATE_GRAINS: dict[str, DateCriterion] = {
    "year": lambda day: F.date_format(day, "yyyy"),
    "quarter": lambda day: F.concat(
        F.date_format(day, "yyyy"), F.lit("-Q"), F.quarter(day)
    ),
    "year_month": lambda day: F.date_format(day, "yyyy-MM"),
    "week": lambda day: F.trunc(day, "week"),
    "day": lambda day: day,
    "day_of_month": lambda day: F.date_format(day, "dd"),
    "weekday": lambda day: F.weekday(day) + 1,
}


def parse_day(text: Column) -> Column:
    """Parse ``text`` as a yyyy-M-d date, returning null if the format or date is invalid."""
    return F.when(text.rlike(DATE_PATTERN), text.try_cast("date"))


def month_start(day: Column | str) -> Column:
    """Truncate ``day`` to the first day of its month."""
    return F.trunc(day, "month")


def hour_start(timestamp: Column | str) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour, regardless of the session time zone."""
    return F.timestamp_add(
        "hour", F.hour(timestamp), F.to_date(timestamp).cast("timestamp_ntz")
    )


def explode_date_range(start_date: Column | date, end_date: Column | date) -> Column:
    """Generate one row per date in the inclusive range, or no rows if the range is reversed."""
    start_date = F.lit(start_date)
    end_date = F.lit(end_date)
    return F.explode(F.when(start_date <= end_date, F.sequence(start_date, end_date)))
