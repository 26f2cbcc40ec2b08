"""Parse transaction timestamps from strings whose format varies by row.

Timestamps are local wall-clock times at the point of sale, so this module uses ``timestamp_ntz``: zone suffixes
are dropped, 02:30 during a DST transition is valid, and the session time zone has no effect.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, regexp_replace, rlike, when

_SPACE = r"\p{IsWhite_Space}"
# Matches the years 1678 to 2261. Anything else is a point-of-sale sentinel, such as 0001-01-01 or 9999-12-31.
_YEAR = r"(?<year>2[01]\d\d|1[7-9]\d\d|167[89]|16[89]\d|22[0-5]\d|226[01])"
_HOUR_MINUTE = r"(?:[01]\d|2[0-3]):[0-5]\d"
_SECONDS = r"(?::[0-5]\d(?:\.\d{1,9})?)?"
_TIME = rf"(?:[T ](?<time>{_HOUR_MINUTE}{_SECONDS})(?:Z|[+-]{_HOUR_MINUTE})?)?"

_ISO_PATTERN = rf"\A{_YEAR}-\d\d-\d\d(?:[T ]{_HOUR_MINUTE}{_SECONDS})?\z"
_YEAR_FIRST = rf"{_YEAR}(?<mark>[-/.]?)(?<month>\d\d)\k<mark>(?<day>\d\d)"
_MONTH_FIRST = rf"(?<month>1[0-2]|0?\d)/(?<day>\d\d?)/{_YEAR}"
_DAY_FIRST = rf"(?<day>\d\d)/(?<month>\d\d?)/{_YEAR}"
_ISO_REPLACEMENT = "${year}-${month}-${day} ${time}"


def read_iso_date(text: str) -> Column:
    """Parse a feed date: ``YYYY-MM-DD`` (also with ``/``, ``.`` or no separator) and an optional time."""
    return _parse_date(text, (_YEAR_FIRST,))


def read_stored_date(text: str) -> Column:
    """Parse a stored date: any feed format, ``M/D/YYYY``, or ``D/M/YYYY`` if the first number is above 12."""
    return _parse_date(text, (_YEAR_FIRST, _MONTH_FIRST, _DAY_FIRST))


def _parse_date(text: str, date_patterns: tuple[str, ...]) -> Column:
    """Normalize to ISO format using the first matching pattern, then cast. ISO input is cast directly."""
    column = expr(text)
    normalized = when(rlike(column, lit(_ISO_PATTERN)), column)
    for date_pattern in date_patterns:
        pattern = rf"\A{_SPACE}*+{date_pattern}{_TIME}{_SPACE}*+\z"
        normalized = normalized.when(
            rlike(column, lit(pattern)),
            regexp_replace(column, pattern, _ISO_REPLACEMENT),
        )
    return normalized.try_cast("timestamp_ntz")


def strip_space(text: str) -> Column:
    """Trim Unicode whitespace from both ends. The lookbehind keeps matching linear on long runs of whitespace."""
    return regexp_replace(expr(text), rf"\A{_SPACE}++|(?<!{_SPACE}){_SPACE}++\z", "")


def format_seconds(moment: str) -> Column:
    """Format a timestamp as ``YYYY-MM-DD HH:MM:SS``, truncating fractional seconds.

    Avoids ``date_format``, which would convert through the session time zone.
    """
    return expr(format_seconds_sql(moment))


def format_seconds_sql(moment: str) -> str:
    """Return ``format_seconds`` as a SQL string."""
    return f"substring(CAST({moment} AS STRING), 1, 19)"


def day_of(moment: str) -> Column:
    """Return the calendar date of a timestamp."""
    return expr(f"CAST({moment} AS DATE)")


def month_of(moment: str) -> Column:
    """Return the first day of the month."""
    return expr(f"trunc(CAST({moment} AS DATE), 'month')")


def midnight_of(moment: str) -> Column:
    """Return the start of the day for a date or timestamp."""
    return expr(f"CAST(CAST({moment} AS DATE) AS TIMESTAMP_NTZ)")


def hour_start_of(moment: str) -> Column:
    """Truncate a timestamp to the wall-clock hour."""
    return expr(
        f"CAST(CAST({moment} AS DATE) AS TIMESTAMP_NTZ) + make_dt_interval(0, hour({moment}))"
    )


def wall_clock_seconds(moment: str) -> Column:
    """Return whole wall-clock seconds since 1970-01-01 00:00, ignoring time zones and DST."""
    return expr(
        f"unix_date(CAST({moment} AS DATE)) * 86400L + hour({moment}) * 3600 + minute({moment}) * 60 + second({moment})"
    )
