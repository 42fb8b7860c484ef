"""Reporting dates used by the predefined queries."""

from datetime import date, datetime

# The first month and the last complete day of business activity.
FIRST_MONTH = date(2023, 1, 1)
AS_OF = date(2026, 8, 31)
CURRENT_MONTH = date(2026, 8, 1)
PREVIOUS_MONTH = date(2026, 7, 1)
TRAILING_YEAR_START = date(2025, 9, 1)

# Signups before this date have a complete first-order observation window by AS_OF.
MATURE_BEFORE = date(2026, 6, 1)

# UTC times of the build after AS_OF and the build after the following week's uploads.
BUILD_TIME = datetime(2026, 9, 1)
PUSH_BUILD_TIME = datetime(2026, 9, 8)

# The SQL extracts run at month end and again on the ninth of the next month.
SQL_REFRESH_DAYS = (date(2026, 7, 31), date(2026, 8, 9))

# Monday cutoffs between consecutive incremental order loads.
LOAD_BOUNDARIES = (date(2026, 8, 24), date(2026, 8, 31))

# The range of adoption months with a full quarter of data before and after, and the last such quarter.
PASS_STUDY_MONTHS = (date(2023, 4, 1), date(2026, 5, 1))
PASS_STUDY_QUARTER = date(2026, 1, 1)

# The first-order model is trained on signups before the cutoff and evaluated on a later date range.
TRAINING_SIGNUPS_BEFORE = date(2025, 10, 1)
SCORED_SIGNUPS = (date(2026, 1, 1), date(2026, 5, 31))

# Start of the eight complete weeks before AS_OF.
FORECAST_START = date(2026, 7, 6)
