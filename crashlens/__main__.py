"""Run one job from the command line.

    python -m crashlens severity_by_weather /data/road-injuries            # print the result
    python -m crashlens gold_build /data/road-injuries --rows 10
    python -m crashlens person_facts /data/road-injuries --output /lake/person_facts

or take published text files through cleaning to the reports:

    python -m crashlens published_files /data/2022 --silver /lake/silver --gold /lake/gold \\
        --file accidents=caracteristiques-2022.csv --file roads=lieux-2022.csv

The tables folder holds one Parquet table per name (accidents, roads, vehicles, persons,
person_feed).  Jobs that write layers put them under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from crashlens import runs
from crashlens.plans.pipeline import published_files_run
from crashlens.sources.tables import write_table

PUBLISHED = "published_files"


def available_jobs() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(runs, inspect.isfunction)
        if fn.__module__ == runs.__name__ and not name.startswith("_")
    }


def main(argv: list[str] | None = None) -> None:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="python -m crashlens", description="Run a crashlens job.")
    parser.add_argument("job", choices=sorted([*jobs, PUBLISHED]))
    parser.add_argument("tables", help="folder holding the Parquet tables, or the published files")
    parser.add_argument("--output", help="write the result as Parquet here (replacing it) instead of printing")
    parser.add_argument("--rows", type=int, default=20, help="rows to print")
    parser.add_argument("--silver", help="folder for the cleaned tables")
    parser.add_argument("--gold", help="folder for the reports")
    parser.add_argument("--file", action="append", default=[], metavar="TABLE=NAME", help="name of a table's published file")
    parser.add_argument("--encoding", default="ISO-8859-1", help="encoding of the published files")
    args = parser.parse_args(argv)
    if args.job == PUBLISHED and not (args.silver and args.gold):
        parser.error("published_files needs --silver and --gold")

    spark = SparkSession.builder.appName(f"crashlens {args.job}").getOrCreate()
    if args.job == PUBLISHED:
        files = dict(f.split("=", 1) for f in args.file)
        result = published_files_run(spark, args.tables, args.silver, args.gold, files, args.encoding)
    else:
        result = jobs[args.job](spark, args.tables)
    if args.output:
        write_table(result, args.output)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
