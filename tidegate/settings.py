"""Configurable ingestion settings and the limits shared by all runs."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime

OVERLAP_MINUTES = 10
FRESHNESS_THRESHOLD_MINUTES = 1440
RUN_LIMIT_MINUTES = 90
RETRIES = 3
RETRY_DELAY_SECONDS = 300
REPORT_DAYS = 7

Clock = Callable[[], datetime]


def utc_now() -> datetime:
    """Return the current UTC time.

    This is the default clock. Jobs accept a clock so that a run can be reproduced as of any time.
    """
    return datetime.now(UTC)


@dataclass(frozen=True)
class IngestSettings:
    """Settings for incremental ingestion.

    Attributes:
        initial_start: Start of a source's first extraction window. Must be timezone-aware.
        overlap_minutes: Lookback before the watermark, used to capture late-arriving rows.
        freshness_threshold_minutes: Maximum age of the latest row before a run reports a warning.
        quarantine_malformed_sync: Also extract rows with a malformed sync timestamp so that they
            are quarantined. Requires a full scan of the source's sync column.
        run_limit_minutes: How long an abandoned run in ``running`` status blocks other runs on its
            source. An active run blocks them for its entire duration.
    """

    initial_start: datetime
    overlap_minutes: int = OVERLAP_MINUTES
    freshness_threshold_minutes: int = FRESHNESS_THRESHOLD_MINUTES
    quarantine_malformed_sync: bool = True
    run_limit_minutes: int = RUN_LIMIT_MINUTES

    def __post_init__(self) -> None:
        if self.initial_start.utcoffset() is None:
            raise ValueError("initial_start needs a time zone")
        for name in (
            "overlap_minutes",
            "freshness_threshold_minutes",
            "run_limit_minutes",
        ):
            if getattr(self, name) < 0:
                raise ValueError(f"{name} cannot be negative")
