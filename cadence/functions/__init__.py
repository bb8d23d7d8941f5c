"""Column expressions shared by every plan."""

from cadence.functions.columns import (
    is_human,
    is_release,
    lead_hours,
    lead_seconds,
    month_start,
    release_match,
    repo_owner,
    utc_day,
    week_start,
)
