"""Date expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    date_add,
    floor,
    greatest,
    lit,
    reverse,
    split,
    when,
)

_DAY_FIRST_PATTERN = r"\A[0-9]{1,2}-[0-9]{1,2}-(?!0000)[0-9]{4}\z"


def parse_day_first(text: Column) -> Column:
    """Parse a day-first date such as ``31-12-2020`` or ``5-3-2021``; return null if invalid."""
    year_first = array_join(reverse(split(text, "-")), "-")
    return when(text.rlike(_DAY_FIRST_PATTERN), year_first.try_cast("date"))


def is_weekday(day: Column | str) -> Column:
    """Return whether the date falls on Monday to Friday."""
    return F.weekday(day) < 5


def add_weekdays(day: Column, n_days: Column) -> Column:
    """Add ``n_days`` weekdays (Monday to Friday) to ``day``. Holidays are not skipped."""
    weekday = F.weekday(day)
    days_past_friday = greatest(weekday - 4, lit(0))
    n_weekends = floor((weekday - days_past_friday + n_days) / 5).cast("int")
    return date_add(day, n_days - days_past_friday + 2 * n_weekends)
