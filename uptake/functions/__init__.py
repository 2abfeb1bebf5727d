"""Column helpers (pure Spark expressions)."""

from uptake.functions.columns import (
    ceil_div,
    date_lit,
    like_pattern,
    month_start,
    python_minor,
    surrogate_key,
    ts_lit,
    utc_from_iso,
    week_start,
)

__all__ = [
    "ceil_div", "date_lit", "like_pattern", "month_start", "python_minor",
    "surrogate_key", "ts_lit", "utc_from_iso", "week_start",
]
