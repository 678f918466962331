"""Default job options for the 2025 year-end close. No result depends on the current time, so runs are reproducible."""

from datetime import UTC, date, datetime, time

REPORT_DATE = date(2026, 1, 1)
LOAD_TIME = datetime.combine(REPORT_DATE, time.min, UTC)

LAST_HALF_YEAR_START = date(2025, 7, 1)
LAST_QUARTER_START = date(2025, 10, 1)
LAST_MONTH_START = date(2025, 12, 1)

SEED = 42
