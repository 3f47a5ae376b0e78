"""Exceptions raised by jobs."""

from datetime import date


class CheckFailed(Exception):
    """Raised when a data check fails. Downstream steps are skipped."""


class QualityGateError(CheckFailed):
    """Raised when a batch is empty or contains an invalid row. Nothing is written."""

    def __init__(self, metrics: dict):
        super().__init__(f"The quality gate stayed closed: {metrics}")
        self.metrics = metrics


class ScanBudgetExceededError(CheckFailed):
    """Raised before execution when a query would exceed its scan budget."""


class StatementFailed(Exception):
    """Raised when a statement in a SQL script fails. The remaining statements are skipped."""


class DaysFailed(Exception):
    """Raised when some days of a backfill fail to load. All other days are loaded and recorded."""

    def __init__(self, days: list[date]):
        super().__init__(f"These days could not be loaded: {', '.join(map(str, days))}")
        self.days = days
