"""Runnable jobs: each takes a session and the folder holding the landed tables.

A job reads the raw tables it needs (``<folder>/<table>.parquet``), runs the
library's operators on them and returns the result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The landed table ``name`` under ``folder``, as it is split on disk."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def streamed(spark: SparkSession, folder: str, name: str) -> tuple[str, str | None]:
    """Where a stream finds the landed table ``name`` under ``folder``: a folder, and which of its files.

    A table is a folder of files, all of which count, or a single file beside those of other tables.
    """
    path = f"{folder.rstrip('/')}/{name}.parquet"
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return (path, None) if files.isDirectory(place) else (folder, f"{name}.parquet")
