"""Live totals per accident day that become final, with rows that come too late set aside.

A row is late if its file arrived more than a fixed number of days after the accident.  That
depends on the row alone, not on what the stream has seen before, so totals and late rows are the
same however files are grouped into batches, and a day's totals no longer change once the wait is over.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crashlens.operators.profiles import count_where
from crashlens.plans.facts import KILLED
from crashlens.plans.feed import lag_days
from crashlens.sources.schemas import PERSON_FEED
from crashlens.streaming.feed import RunningReport, start_report

WAIT_DAYS = 30
# Delivered files that carry their name and arrival time in every row.
DATED_FEED_SCHEMA = PERSON_FEED.schema


def is_late(wait_days: int = WAIT_DAYS) -> Column:
    """Whether a row arrived after the wait; one without an accident date, or dated after its arrival, is on time."""
    return F.coalesce(lag_days() > wait_days, F.lit(False))


def daily_totals(wait_days: int = WAIT_DAYS) -> RunningReport:
    """Per accident day (NULL a day): persons and deaths that came in time, and the number of late rows."""

    def totals(feed: DataFrame) -> DataFrame:
        late = is_late(wait_days)
        return feed.groupBy("date_accident").agg(
            count_where(~late).alias("n_persons"), count_where(~late & (F.col("grav") == KILLED)).alias("n_killed"),
            count_where(late).alias("n_late"))

    return RunningReport("daily_totals", totals, lambda: [F.col("date_accident").asc_nulls_last()])


def start_daily_totals(stream: DataFrame, totals_path: str, late_path: str, checkpoint_root: str, wait_days: int = WAIT_DAYS,
                       trigger: dict | None = None) -> list[StreamingQuery]:
    """Start two queries over one feed: snapshots of the daily totals, and a Parquet table of the late rows.

    Each keeps its progress in its own checkpoint.  After a stop or failure, start them again with the same
    folders: every row is counted once, and every late row is stored once, unchanged.
    """
    trigger = trigger or {"processingTime": "5 seconds"}
    totals = start_report(stream, daily_totals(wait_days), f"{checkpoint_root}/totals", totals_path, trigger)
    late = (stream.where(is_late(wait_days)).writeStream.format("parquet").outputMode("append").queryName("late_rows")
            .option("path", late_path).option("checkpointLocation", f"{checkpoint_root}/late").trigger(**trigger).start())
    return [totals, late]
