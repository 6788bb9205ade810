"""Creating, moving and removing files on any file system that Spark can write to."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _located(spark: SparkSession, path: str):
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), target


def path_exists(spark: SparkSession, path: str) -> bool:
    system, target = _located(spark, path)
    return system.exists(target)


def make_folder(spark: SparkSession, path: str) -> None:
    system, target = _located(spark, path)
    system.mkdirs(target)


def move_into(spark: SparkSession, file: str, folder: str) -> None:
    """Move a file into an existing folder of the same file system, where it appears whole."""
    system, source = _located(spark, file)
    if not system.rename(source, spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/{source.getName()}")):
        raise OSError(f"could not move {file} into {folder}")


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller made itself in this run."""
    system, target = _located(spark, path)
    system.delete(target, True)
