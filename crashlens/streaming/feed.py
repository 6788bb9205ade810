"""Running aggregates over person-fact files as they arrive.

Files land in a folder (one delivered file per trigger by default); Spark's file
source remembers which files it has read in the query's checkpoint, and the
aggregation keeps its running state there too, so a stopped query restarts where
it left off: files already counted are not counted again and none is skipped.

The aggregation definitions are plain DataFrame functions, used unchanged on a
batch DataFrame and on a stream, so the final stream snapshot can be checked
against the batch result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from crashlens.functions.rates import exact_percent
from crashlens.operators.profiles import count_rows, count_where
from crashlens.plans.facts import KILLED
from crashlens.session import listing_in_few_tasks, small_state
from crashlens.sources.files import remove_own_folder
from crashlens.sources.schemas import PERSON_FACTS_SCHEMA

# Relative standard deviation of the distinct-accident estimate (HyperLogLog++).
DISTINCT_RSD = 0.01


def read_feed_stream(spark: SparkSession, landing: str, schema: StructType = PERSON_FACTS_SCHEMA,
                     max_files_per_trigger: int = 1) -> DataFrame:
    """Stream of headed comma-separated files under ``landing`` (searched recursively), declared schema."""
    reader = (
        spark.readStream.schema(schema)
        .option("header", True)
        .option("escape", '"')
        .option("dateFormat", "yyyy-MM-dd")
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", "*.csv")
    )
    # The folder is listed already here.
    with listing_in_few_tasks(spark):
        return reader.csv(landing)


def department_totals(facts: DataFrame) -> DataFrame:
    """Persons and deaths per department (NULL a department)."""
    return facts.groupBy("dep").agg(
        count_rows().alias("n_persons"), count_where(F.col("grav") == KILLED).alias("n_killed")
    )


def weather_severity(facts: DataFrame) -> DataFrame:
    """Persons, deaths and exactly rounded fatality rate per weather condition."""
    totals = facts.groupBy("atm").agg(
        count_rows().alias("n_persons"), count_where(F.col("grav") == KILLED).alias("n_killed")
    )
    return totals.withColumn("pct_killed", exact_percent("n_killed", "n_persons"))


def distinct_accidents_by_department(facts: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct accidents (HyperLogLog++, repeats never inflate it) and exact persons per department.

    The sketch keeps a fixed-size state per department, however many accidents arrive.
    """
    return facts.groupBy("dep").agg(
        F.approx_count_distinct("Num_Acc", rsd).alias("n_accidents"), count_rows().alias("n_persons")
    )


@dataclass(frozen=True)
class RunningReport:
    """A named running aggregate and the order in which its snapshots are listed."""

    name: str
    build: Callable[[DataFrame], DataFrame]
    order: Callable[[], list[Column]]


DEPARTMENT_TOTALS = RunningReport(
    "department_totals", department_totals, lambda: [F.col("n_persons").desc(), F.col("dep").asc_nulls_last()]
)
WEATHER_SEVERITY = RunningReport(
    "weather_severity", weather_severity,
    lambda: [F.col("pct_killed").desc_nulls_last(), F.col("atm").asc_nulls_last()],
)
DISTINCT_ACCIDENTS = RunningReport(
    "distinct_accidents_by_department", distinct_accidents_by_department,
    lambda: [F.col("n_accidents").desc(), F.col("dep").asc_nulls_last()],
)


# Reports that run side by side print one snapshot at a time.
_console = Lock()


def _snapshot_writer(path: str, report: RunningReport, keep: int, console_rows: int) -> Callable[[DataFrame, int], None]:
    written: list[str] = []

    def write(batch: DataFrame, epoch_id: int) -> None:
        # The whole result so far, as one file in a folder of its own: it appears at once or
        # not at all.  A replayed epoch writes the same again.
        folder, spark = f"{path}/epoch={epoch_id}", batch.sparkSession
        # A shuffle before the single file lets all tasks share the work of updating the state.
        batch.repartition(1).write.mode("overwrite").parquet(folder)
        if console_rows:
            snapshot = spark.read.schema(batch.schema).parquet(folder).orderBy(*report.order())
            with _console:
                print(f"{report.name}, batch {epoch_id}")
                snapshot.show(console_rows, truncate=False)
        written.append(folder)
        # The last ones stay for those who are reading them.
        while len(written) > keep:
            remove_own_folder(spark, written.pop(0))

    return write


def start_report(
    stream: DataFrame,
    report: RunningReport,
    checkpoint: str,
    snapshot_path: str | None = None,
    trigger: dict | None = None,
    query_name: str | None = None,
    console_rows: int | None = None,
    keep_snapshots: int = 3,
) -> StreamingQuery:
    """Start one running report in complete mode, checkpointed at ``checkpoint``.

    With ``snapshot_path`` every batch adds a Parquet snapshot of the whole result, numbered
    by its epoch, and of those that this run wrote, the last ``keep_snapshots`` stay.  The first
    ``console_rows`` of every sorted snapshot are printed (by default 10 without a
    ``snapshot_path``, else none).  ``trigger`` is passed to ``DataStreamWriter.trigger``
    (default: every 5 seconds).
    """
    result = report.build(stream)
    if snapshot_path is None:
        result = result.orderBy(*report.order())
    writer = (
        result.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .queryName(query_name or report.name)
        .trigger(**(trigger or {"processingTime": "5 seconds"}))
    )
    if snapshot_path is not None:
        writer = writer.foreachBatch(_snapshot_writer(snapshot_path, report, keep_snapshots, console_rows or 0))
    else:
        writer = writer.format("console").option("numRows", 10 if console_rows is None else console_rows).option("truncate", False)
    # The result fits one file, so it has few groups.
    with small_state(stream.sparkSession):
        return writer.start()


def run_to_completion(stream: DataFrame, report: RunningReport, checkpoint: str, snapshot_path: str) -> None:
    """Process every file available now (resuming from the checkpoint), then stop."""
    with listing_in_few_tasks(stream.sparkSession):
        query = start_report(stream, report, checkpoint, snapshot_path, trigger={"availableNow": True})
        query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_snapshot(spark: SparkSession, snapshot_path: str, report: RunningReport) -> DataFrame:
    """The latest snapshot written by a running report, listed in the report's order."""
    snapshots = spark.read.parquet(snapshot_path)
    latest = snapshots.agg(F.max("epoch")).first()[0]
    return snapshots.where(F.col("epoch") == latest).drop("epoch").orderBy(*report.order())


def start_live_reports(spark: SparkSession, landing: str, checkpoint_root: str,
                       reports: Sequence[RunningReport] = (DEPARTMENT_TOTALS, WEATHER_SEVERITY),
                       trigger: dict | None = None, snapshot_root: str | None = None,
                       max_files_per_trigger: int = 1, console_rows: int | None = None) -> list[StreamingQuery]:
    """Start several named running reports over one file source, each with its own checkpoint.

    Snapshots are printed to the console, written below ``snapshot_root``, or both, as
    :func:`start_report` does.  Stop them
    with ``query.stop()``; restarting with the same folders resumes each one.
    """
    stream = read_feed_stream(spark, landing, max_files_per_trigger=max_files_per_trigger)
    queries = []
    for report in reports:
        snapshot = f"{snapshot_root}/{report.name}" if snapshot_root else None
        queries.append(start_report(stream, report, f"{checkpoint_root}/{report.name}", snapshot, trigger, console_rows=console_rows))
    return queries
