"""Column expressions used across the jobs; all are built-in Spark functions."""

from tickpanel.functions.columns import (
    BAR_FILE_RE,
    DAILY_FILE_RE,
    TIME_RE,
    bar_file_date,
    cutoff_micros,
    daily_file_date,
    event_ts,
    finite,
    is_missing,
    safe_div,
    time_micros,
)

__all__ = [
    "BAR_FILE_RE",
    "DAILY_FILE_RE",
    "TIME_RE",
    "bar_file_date",
    "cutoff_micros",
    "daily_file_date",
    "event_ts",
    "finite",
    "is_missing",
    "safe_div",
    "time_micros",
]
