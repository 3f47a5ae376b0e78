"""Default parameters that the predefined snapshot queries pass to jobs and reports."""

from datetime import UTC, date, datetime

MAIN_BUCKET = "lake_main"
REPORT_DAY = date(2025, 1, 15)
REPORT_MONTH = (date(2025, 1, 1), date(2025, 1, 31))
SCHEDULED_DAYS = (date(2025, 1, 1), date(2025, 2, 4))

REFERENCE_TIME = datetime(2025, 2, 6, tzinfo=UTC)
AS_OF_TIME = datetime(2025, 2, 1, tzinfo=UTC)
TRAINING_CUTOFF = datetime(2025, 1, 27, tzinfo=UTC)
LOAD_CUTOFFS = (
    datetime(2025, 1, 16, tzinfo=UTC),
    datetime(2025, 1, 25, tzinfo=UTC),
    None,
)
