"""Run timestamps and run IDs.

Jobs never read the wall clock. They take ``now`` and use it to timestamp their rows. Rerunning a
job with the same ``now``, inputs and settings counts as a retry, not a new run.
"""

import hashlib
from datetime import UTC, datetime

# Default as-of time for jobs. Scheduled runs pass their own.
DEFAULT_NOW = datetime(2026, 9, 1, 12, tzinfo=UTC)


def as_utc(now: datetime) -> datetime:
    """Convert ``now`` to UTC. Naive datetimes are assumed to be in UTC already."""
    return now.astimezone(UTC) if now.tzinfo else now.replace(tzinfo=UTC)


def run_id(step: str, now: datetime, *key_parts: object) -> str:
    """Build a deterministic run ID from ``step``, ``now`` and a hash of any ``key_parts``."""
    digest = (
        f"-{hashlib.sha256(repr(key_parts).encode()).hexdigest()[:12]}"
        if key_parts
        else ""
    )
    return f"{step}-{as_utc(now):%Y%m%dT%H%M%S}{digest}"
