"""Structured Streaming: running reports over arriving person-fact files."""

from crashlens.streaming.daily import daily_totals, start_daily_totals
from crashlens.streaming.feed import (
    DEPARTMENT_TOTALS,
    DISTINCT_ACCIDENTS,
    WEATHER_SEVERITY,
    RunningReport,
    department_totals,
    distinct_accidents_by_department,
    read_feed_stream,
    read_snapshot,
    run_to_completion,
    start_live_reports,
    start_report,
    weather_severity,
)
from crashlens.streaming.live import replay_live

__all__ = [
    "DEPARTMENT_TOTALS",
    "DISTINCT_ACCIDENTS",
    "WEATHER_SEVERITY",
    "RunningReport",
    "daily_totals",
    "department_totals",
    "distinct_accidents_by_department",
    "read_feed_stream",
    "read_snapshot",
    "replay_live",
    "run_to_completion",
    "start_daily_totals",
    "start_live_reports",
    "start_report",
    "weather_severity",
]
