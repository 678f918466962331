"""Date arithmetic in UTC, independent of the session time zone."""

from datetime import date

SECONDS_PER_DAY = 86_400
MICROS_PER_DAY = SECONDS_PER_DAY * 1_000_000


def epoch_day(timestamp: str) -> str:
    """Return a timestamp's UTC date as days since 1970-01-01."""
    return f"CAST(floor(unix_seconds({timestamp}) / {SECONDS_PER_DAY}) AS INT)"


def utc_day(timestamp: str) -> str:
    """Return the UTC date of a timestamp."""
    return f"date_from_unix_date({epoch_day(timestamp)})"


def utc_month(timestamp: str) -> str:
    """Return the first day of a timestamp's UTC month."""
    return f"trunc({utc_day(timestamp)}, 'month')"


def epoch_month(day: str) -> str:
    """Convert a date to months since January 1970, so that months can be subtracted."""
    return f"(12 * (year({day}) - 1970) + month({day}) - 1)"


def epoch_month_to_date(month_index: str) -> str:
    """Convert an `epoch_month` value to the first day of that month."""
    return f"add_months(DATE '1970-01-01', {month_index})"


def date_literal(day: date) -> str:
    return f"DATE '{day.isoformat()}'"


def utc_midnight(day: date) -> str:
    """Return a timestamp literal for the start of a UTC day. Comparisons with it support predicate pushdown."""
    return f"TIMESTAMP '{day.isoformat()} 00:00:00Z'"


def days_before(day: date, timestamp: str) -> str:
    """Return the number of UTC calendar days from a timestamp to `day`."""
    return f"datediff({date_literal(day)}, {utc_day(timestamp)})"


def add_seconds(timestamp: str, seconds: str) -> str:
    """Add elapsed seconds to a timestamp, unaffected by daylight saving time. Return null on overflow."""
    return f"timestamp_micros(try_add(unix_micros({timestamp}), try_multiply({seconds}, 1000000L)))"
