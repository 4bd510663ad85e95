"""Default date parameters for jobs.

Jobs never read the system clock, so reruns are deterministic.
"""

from datetime import date, datetime

DEFAULT_REPORT_DATE = date(2024, 4, 3)
SCRIPTED_REPORT_DATE = date(2024, 3, 7)
HOLDOUT_START_DATE = date(2024, 4, 1)
FORECAST_START_DATE = date(2024, 5, 1)
SCHEDULED_DATES = (date(2024, 7, 3), date(2024, 7, 17), date(2024, 7, 31))

# The `recorded_at` cutoffs at which a historical backfill commits each batch.
LOAD_CUTOFFS = (datetime(2024, 1, 1), datetime(2024, 4, 3))
