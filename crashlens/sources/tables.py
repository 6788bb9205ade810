"""Reading and writing tables: typed delimited text, Parquet, partitioned layouts and shards.

Readers always pass the declared schema, so nothing is inferred: department codes
such as ``"01"`` stay text, and a field that does not fit its type loads as NULL.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from crashlens.session import fresh_folder
from crashlens.sources.schemas import RAW_TABLES, SILVER_TABLES, TableSpec


def table_path(folder: str, name: str, suffix: str = ".parquet") -> str:
    return f"{folder.rstrip('/')}/{name}{suffix}"


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Parquet scan with a declared schema: columns bind by name, partition values keep their declared type."""
    return spark.read.schema(schema).parquet(path)


def read_delimited(
    spark: SparkSession,
    path: str,
    spec: TableSpec,
    sep: str = ";",
    encoding: str = "ISO-8859-1",
    header: bool = True,
    mode: str = "PERMISSIVE",
    enforce_schema: bool = True,
    multi_line: bool = False,
    quote: str = '"',
    escape: str = '"',
) -> DataFrame:
    """Typed scan of delimited text.

    A quoted field may hold separators, and quotes written twice; ``escape="\\\\"`` reads
    files that put a backslash before them.  Blanks around a value belong to it.

    Columns bind by position to ``spec.schema``; an empty field is NULL, and in the
    default PERMISSIVE mode a value that does not fit its type becomes NULL instead
    of failing.  ``mode="FAILFAST"`` makes malformed rows raise instead.  Files are
    split across tasks unless ``multi_line=True`` (needed only when quoted fields hold
    line breaks, and then each file is read by one task).
    """
    return (
        spark.read.schema(spec.schema)
        .option("header", header)
        .option("sep", sep)
        .option("encoding", encoding)
        .option("nullValue", "")
        .option("mode", mode)
        .option("enforceSchema", enforce_schema)
        .option("multiLine", multi_line)
        .option("quote", quote)
        .option("escape", escape)
        .csv(path)
    )


def apply_renames(df: DataFrame, spec: TableSpec) -> DataFrame:
    renames = {old: new for old, new in spec.renames.items() if old in df.columns}
    return df.withColumnsRenamed(renames) if renames else df


def read_raw(spark: SparkSession, folder: str, name: str, fmt: str = "parquet", **csv_options) -> DataFrame:
    """One raw table as stored, with its declared schema and original column names."""
    spec = RAW_TABLES[name]
    if fmt == "parquet":
        return read_parquet(spark, table_path(folder, name), spec.schema)
    if fmt == "csv":
        return read_delimited(spark, table_path(folder, name, ".csv"), spec, **csv_options)
    raise ValueError(f"unsupported raw format {fmt!r}")


def load_bronze(spark: SparkSession, folder: str, fmt: str = "parquet", **csv_options) -> dict[str, DataFrame]:
    """The four raw tables by name, with the accident key exposed as ``Num_Acc``."""
    return {
        name: apply_renames(read_raw(spark, folder, name, fmt, **csv_options), spec)
        for name, spec in RAW_TABLES.items()
    }


# Names of the published files, without the year that some editions add.
PUBLISHED_FILES = {"accidents": "caracteristiques.csv", "roads": "lieux.csv", "vehicles": "vehicules.csv", "persons": "usagers.csv"}


def has_open_quotes(spark: SparkSession, path: str) -> bool:
    """Whether a line has an odd number of quotes, as one has where a quoted field goes on in the next line."""
    quotes = F.length(F.regexp_replace("value", '[^"]', ""))
    return not spark.read.text(path).where(quotes % 2 == 1).isEmpty()


def load_published_files(spark: SparkSession, folder: str, files: Mapping[str, str] = PUBLISHED_FILES,
                         encoding: str = "ISO-8859-1", multi_line: bool | None = None) -> dict[str, DataFrame]:
    """The four raw tables from published text files, whatever their names.

    ``files`` names the file of each table; those left out have their usual name.
    ``multi_line`` tells whether quoted fields hold line breaks; such a file is read by one
    task, others are split across tasks.  By default, each file is searched for them.
    """
    files, loaded = {**PUBLISHED_FILES, **files}, {}
    for name, spec in RAW_TABLES.items():
        path = f"{folder.rstrip('/')}/{files[name]}"
        broken = has_open_quotes(spark, path) if multi_line is None else multi_line
        loaded[name] = apply_renames(read_delimited(spark, path, spec, encoding=encoding, multi_line=broken), spec)
    return loaded


# Names the partition of empty text, which Spark would store as that of NULL.
EMPTY_TEXT = "__EMPTY_TEXT__"


def read_silver(spark: SparkSession, silver: str, name: str) -> DataFrame:
    """A silver table read back with its declared schema (``dep`` stays text, an empty one too)."""
    spec = SILVER_TABLES[name]
    columns = [F.replace(c, F.lit(EMPTY_TEXT), F.lit("")).alias(c) if c in spec.partition_by else F.col(c) for c in spec.columns]
    return read_parquet(spark, f"{silver.rstrip('/')}/{name}", spec.schema).select(*columns)


def write_table(df: DataFrame, path: str, partition_by: Iterable[str] = (), mode: str = "overwrite") -> None:
    """Write Parquet, replacing earlier output at ``path`` whole.

    For a partitioned layout the rows are first rebalanced on the partition columns:
    each task then writes few partition directories, and adaptive execution splits a
    dominant partition value over several tasks (and merges small ones) so that no
    task or file grows with the skew.  Empty text in a partition column is stored as ``EMPTY_TEXT``.
    """
    partition_by = list(partition_by)
    texts = [c for c in partition_by if df.schema[c].dataType == StringType()]
    df = df.withColumns({c: F.when(F.col(c) == "", EMPTY_TEXT).otherwise(F.col(c)) for c in texts}) if texts else df
    writer_df = df.hint("rebalance", *partition_by) if partition_by else df
    # Also where sessions overwrite single partitions by default, old ones must go.
    writer = writer_df.write.mode(mode).option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_tables(outputs: Sequence[tuple[DataFrame, str, Sequence[str]]], max_parallel: int = 8) -> None:
    """Write several independent tables, each as :func:`write_table` (frame, path, partition columns).

    The writes are submitted as concurrent Spark jobs, so the driver-side work of one
    (planning, committing files) overlaps with the tasks of the others.  The first
    failure is raised once all writes have finished.
    """
    if not outputs:
        return
    with ThreadPoolExecutor(max_workers=max(1, min(max_parallel, len(outputs)))) as pool:
        futures = [pool.submit(write_table, df, path, tuple(parts)) for df, path, parts in outputs]
    for future in futures:
        future.result()


def kept(df: DataFrame, label: str) -> DataFrame:
    """Write an intermediate result to the shared working folder and return the written table.

    Later steps then neither repeat its work nor lose it with an executor.
    """
    path = fresh_folder(df.sparkSession, label)
    df.write.parquet(path)
    return read_parquet(df.sparkSession, path, df.schema)


def export_shards(df: DataFrame, path: str, n_shards: int = 10) -> None:
    """Comma-separated UTF-8 text in ``n_shards`` headed files, rows spread round-robin.

    Dates are written as yyyy-MM-dd and NULL as an empty field; earlier output is replaced.
    With few rows, some files hold the header alone.
    """
    (
        df.repartition(n_shards)
        .write.mode("overwrite")
        .option("header", True)
        .option("dateFormat", "yyyy-MM-dd")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    # Spark writes no file for a task without rows.
    spark = df.sparkSession
    missing = n_shards - len(spark.read.text(path).inputFiles())
    if missing > 0:
        names = spark.range(0, missing, 1, missing).select(*[F.lit(c).alias(c) for c in df.columns])
        names.write.mode("append").option("header", False).csv(path)


def read_shards(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read files written by :func:`export_shards` back with a declared schema."""
    return spark.read.schema(schema).option("header", True).option("dateFormat", "yyyy-MM-dd").option("escape", '"').csv(path)


def row_counts(tables: Mapping[str, DataFrame], name_column: str = "table_name",
               count_column: str = "n_rows") -> DataFrame:
    """One row per named table with its row count, computed as one distributed job."""
    parts = [df.select(F.lit(name).alias(name_column)) for name, df in tables.items()]
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    return union.groupBy(name_column).agg(F.count(F.lit(1)).alias(count_column))
