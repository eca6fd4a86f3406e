"""Structured logging restricted to fields known not to contain source data."""

from __future__ import annotations

import json
import logging
from datetime import datetime

from tidegate.settings import utc_now

# Allowlist of fields that may appear in a published log line.
SAFE_FIELDS = (
    "batch_id",
    "source_name",
    "error_type",
    "window_start",
    "window_end",
    "schema_column_count",
    "extracted_count",
    "loaded_count",
    "duplicate_count",
    "rejected_count",
    "quality_warning_count",
    "duration_seconds",
)

logger = logging.getLogger("tidegate")


class RunLog:
    """Logs a job's events as JSON lines, each including the job's context fields."""

    def __init__(self, **context: object) -> None:
        self._context = context

    def info(self, event: str, **fields: object) -> None:
        logger.info(self._line("INFO", event, fields))

    def error(self, event: str, **fields: object) -> None:
        logger.error(self._line("ERROR", event, fields))

    def _line(self, level: str, event: str, fields: dict[str, object]) -> str:
        all_fields = self._context | fields
        record = {
            name: all_fields[name]
            for name in SAFE_FIELDS
            if all_fields.get(name) is not None
        }
        record |= {"event": event, "level": level, "timestamp": utc_now()}
        return json.dumps(
            record,
            default=datetime.isoformat,
            ensure_ascii=False,
            separators=",:",
            sort_keys=True,
        )
