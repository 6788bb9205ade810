"""A whole live run: person facts are cut into files, which enter a watched folder while two reports run over it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.sources.files import make_folder, move_into
from crashlens.sources.tables import export_shards
from crashlens.streaming.feed import DEPARTMENT_TOTALS, WEATHER_SEVERITY, read_snapshot, start_live_reports

# Name of each report in the result, and the column it groups by.
LIVE_REPORTS = {"department": (DEPARTMENT_TOTALS, "dep"), "weather": (WEATHER_SEVERITY, "atm")}


def replay_live(facts: DataFrame, folder: str, n_files: int = 10, console_rows: int = 10) -> DataFrame:
    """Deliver person facts file by file to a report per department and one per weather condition.

    ``folder`` is a new folder for the files, checkpoints and snapshots of this run.  After each
    file, both reports print the first ``console_rows`` of their result so far.  Returns the final results:
    report, group_value (as text; NULL a group), n_persons, n_killed, and pct_killed for weather.
    """
    spark, landing = facts.sparkSession, f"{folder}/landing"
    export_shards(facts, f"{folder}/files", n_files)
    make_folder(spark, landing)
    reports = [report for report, _ in LIVE_REPORTS.values()]
    queries = start_live_reports(spark, landing, f"{folder}/checkpoint", reports, {"processingTime": "0 seconds"},
                                 f"{folder}/snapshot", console_rows=console_rows)
    try:
        for file in sorted(spark.read.text(f"{folder}/files").inputFiles()):
            move_into(spark, file, landing)
            for query in queries:
                query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    results = []
    for name, (report, key) in LIVE_REPORTS.items():
        final = read_snapshot(spark, f"{folder}/snapshot/{report.name}", report)
        rate = F.col("pct_killed") if "pct_killed" in final.columns else F.lit(None).cast("double")
        results.append(final.select(F.lit(name).alias("report"), F.col(key).cast("string").alias("group_value"), "n_persons", "n_killed",
                                    rate.alias("pct_killed")))
    return results[0].unionByName(results[1])
