"""Batch views of the delivered person feed: file sizes, lateness and reconciliation with batch facts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.operators.profiles import combine, count_rows, count_where
from crashlens.plans.facts import KILLED, PERSON_FACTS_CTE

MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / MICROS_PER_DAY).cast("int"))


def feed_file_sizes(feed: DataFrame) -> DataFrame:
    """Per delivered file: latest arrival time, rows (repeats included) and deaths."""
    return feed.groupBy("file_name").agg(
        F.max("arrived_at").alias("arrived_at"),
        count_rows().alias("n_rows"),
        count_where(F.col("grav") == KILLED).alias("n_killed"),
    )


def lag_days() -> Column:
    """Whole days between the accident and the file's UTC arrival date."""
    return F.datediff(utc_date("arrived_at"), F.col("date_accident"))


def feed_lateness_profile(feed: DataFrame) -> DataFrame:
    """Rows and deaths per number of whole days between the accident and the file's UTC arrival date."""
    return feed.groupBy(lag_days().alias("lag_days")).agg(
        count_rows().alias("n_rows"), count_where(F.col("grav") == KILLED).alias("n_killed")
    )


def feed_batch_reconciliation(feed: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Persons per department in the feed versus the batch person facts (NULL a department)."""
    from_feed = feed.groupBy("dep").agg(count_rows().alias("n_feed")).withColumn("n_batch", F.lit(0).cast("long"))
    from_batch = combine(outcomes, ["dep"], ["n_persons"]).select(
        "dep", F.lit(0).cast("long").alias("n_feed"), F.col("n_persons").alias("n_batch")
    )
    both = combine(from_feed.unionByName(from_batch), ["dep"], ["n_feed", "n_batch"])
    return both.withColumn("difference", F.col("n_feed") - F.col("n_batch"))


# Reference SQL (DuckDB dialect) over the tables registered as views under their names.
# ``timezone('UTC', ts)`` gives the UTC wall-clock time of an instant.

FEED_FILE_SIZES_SQL = """SELECT file_name, timezone('UTC', max(arrived_at)) AS arrived_at, count(*) AS n_rows,
       count(*) FILTER (WHERE grav = 2) AS n_killed
FROM person_feed GROUP BY file_name"""

FEED_LATENESS_PROFILE_SQL = """SELECT CAST(datediff('day', date_accident, CAST(timezone('UTC', arrived_at) AS DATE)) AS INTEGER)
         AS lag_days, count(*) AS n_rows, count(*) FILTER (WHERE grav = 2) AS n_killed
FROM person_feed GROUP BY ALL"""

FEED_BATCH_RECONCILIATION_SQL = f"""WITH {PERSON_FACTS_CTE},
both_sides AS (SELECT dep, 1 AS f, 0 AS b FROM person_feed UNION ALL SELECT dep, 0, 1 FROM person_facts)
SELECT dep, CAST(sum(f) AS BIGINT) AS n_feed, CAST(sum(b) AS BIGINT) AS n_batch,
       CAST(sum(f) - sum(b) AS BIGINT) AS difference
FROM both_sides GROUP BY dep"""
