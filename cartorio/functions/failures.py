"""Circuit breaker rules: conditions on failure events that abort a run."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col

from cartorio.functions.labels import label

THRESHOLD_WINDOW = timedelta(minutes=10)
CASCADE_WINDOW = timedelta(minutes=5)

# Number of failures of one type within THRESHOLD_WINDOW that aborts a run.
THRESHOLDS = {
    "disk_space": 1,
    "permissions": 1,
    "memory": 2,
    "system_resource": 2,
    "processing_failure": 3,
    "download_failure": 15,
}
DEFAULT_THRESHOLD = 5

# Minimum number of events, failure types and components within CASCADE_WINDOW for a cascading failure.
CASCADE_EVENTS = 5
CASCADE_TYPES = 2
CASCADE_COMPONENTS = 2

SEVERE_LEVELS = ("critical", "fatal")
SYSTEM_FAILURES = ("disk_space", "memory", "permissions")

# Lowercase error message substrings that identify each type of system failure.
_SYSTEM_ERROR_KEYWORDS = {
    "disk_space": ("no space left", "quota exceeded", "quotaexceeded"),
    "permissions": (
        "permission denied",
        "accessdenied",
        "accesscontrolexception",
        "read-only file system",
    ),
    "memory": ("outofmemory",),
}


def classify_write_error(error: Exception) -> str:
    """Return the failure type of a write error, based on its message."""
    message = str(error).lower()
    matches = (
        failure_type
        for failure_type, keywords in _SYSTEM_ERROR_KEYWORDS.items()
        if any(keyword in message for keyword in keywords)
    )
    return next(matches, "processing_failure")


def microseconds(duration: timedelta) -> int:
    """Convert a duration to microseconds, the unit of Spark timestamps."""
    return duration // timedelta(microseconds=1)


def threshold() -> Column:
    """Look up the threshold for an event's failure type."""
    return label(col("failure_type"), THRESHOLDS, DEFAULT_THRESHOLD)


def is_severe() -> Column:
    """Check whether an event is severe enough to abort a run on its own."""
    return col("criticality").isin(*SEVERE_LEVELS)


def is_system_failure() -> Column:
    """Check whether an event is a system failure (disk, memory or permissions) rather than a data error."""
    return col("failure_type").isin(*SYSTEM_FAILURES)


def is_cascade(
    event_count: Column, type_count: Column, component_count: Column
) -> Column:
    """Check whether the event, failure type and component counts all reach the cascading failure thresholds."""
    return (
        (event_count >= CASCADE_EVENTS)
        & (type_count >= CASCADE_TYPES)
        & (component_count >= CASCADE_COMPONENTS)
    )
