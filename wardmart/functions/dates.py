"""Date parsing and date arithmetic."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE_PART_PATTERNS = {
    "{year}": "(?<year>(?!0000)[0-9]{4})",
    "{month}": "(?<month>1[0-2]|0?[1-9])",
    "{day}": "(?<day>[0-9]{1,2})",
}


@dataclass(frozen=True)
class DateFormat:
    """A date format, defined as a regex with {year}, {month} and {day} placeholders.

    The year has four ASCII digits and is not 0000; month and day have one or two.
    """

    name: str
    layout: str

    def read(self, text: Column) -> Column:
        """Parse stripped text that fully matches this format as a Gregorian date, or return null."""
        pattern = rf"(?s)\A(?:{self.layout})\z"
        for placeholder, part_pattern in _DATE_PART_PATTERNS.items():
            pattern = pattern.replace(placeholder, part_pattern)
        iso_text = text
        if self.layout != "{year}-{month}-{day}":
            iso_text = F.regexp_replace(text, pattern, "${year}-${month}-${day}")
        return F.when(F.rlike(text, F.lit(pattern)), iso_text.try_cast("date"))


ISO = DateFormat("ymd_dash", "{year}-{month}-{day}")
DAY_FIRST = DateFormat("dmy_slash", "{day}/{month}/{year}")
MONTH_FIRST = DateFormat("mdy_slash", "{month}/{day}/{year}")

# Formats accepted during a load, in order of precedence: 03/04/2024 parses as 3 April.
STANDARD_FORMATS = (
    ISO,
    DAY_FIRST,
    MONTH_FIRST,
    DateFormat("dmy_dash", "{day}-{month}-{year}"),
)

# Additional formats that are safe to accept when reprocessing rejected records.
LENIENT_FORMATS = (
    DateFormat("ymd_slash", "{year}/{month}/{day}"),
    DateFormat("dmy_dot", r"{day}\.{month}\.{year}"),
    DateFormat("ymd_digits", r"(?=[0-9]{8}\z){year}{month}{day}"),
    DateFormat("ymd_time", "{year}-{month}-{day}[ T].*"),
)


def parse_date(
    text: Column, formats: Sequence[DateFormat] = STANDARD_FORMATS
) -> Column:
    """Parse stripped text with the first format that yields a valid date, or return null."""
    return F.coalesce(*(fmt.read(text) for fmt in formats))


def date_form(text: Column, formats: Sequence[DateFormat] = STANDARD_FORMATS) -> Column:
    """Return the name of the format `parse_date` uses for the stripped text, or null if none."""
    return F.coalesce(
        *(F.when(fmt.read(text).isNotNull(), fmt.name) for fmt in formats)
    )


def is_ambiguous(text: Column) -> Column:
    """Check whether stripped text parses to different valid dates day-first and month-first."""
    return F.coalesce(DAY_FIRST.read(text) != MONTH_FIRST.read(text), F.lit(False))


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of days from `start` to `end`, negative if `end` is earlier."""
    return F.datediff(end, start).cast("bigint")


def length_of_stay(
    admission_date: Column | str, discharge_date: Column | str
) -> Column:
    """Return the number of days from admission to discharge, or 0 if the dates are reversed."""
    return F.greatest(days_between(admission_date, discharge_date), F.lit(0))


def truncate_to_month(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")


def get_months_in_offset_range(
    dates: Iterable[date], min_offset: int, max_offset: int
) -> set[date]:
    """Return the months spanned by `min_offset` to `max_offset` days (inclusive) after each date."""
    ordinals = {
        day.toordinal() + offset
        for day in dates
        for offset in range(min_offset, max_offset + 1)
    }
    return {
        date.fromordinal(n).replace(day=1)
        for n in ordinals
        if 1 <= n <= date.max.toordinal()
    }


def isin_dates(column: str, dates: Iterable[date]) -> Column:
    """Check whether the column's value is in `dates`, using SQL date literals.

    `Column.isin` cannot handle Python dates before the year 1000, which typos can produce.
    """
    literals = ", ".join(f"DATE'{day.isoformat()}'" for day in sorted(dates))
    return F.expr(f"{column} IN ({literals})") if literals else F.lit(False)
