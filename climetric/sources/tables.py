"""Readers for the stored tables the jobs consume.

Every table is a Parquet dataset named ``<folder>/<name>.parquet``. Readers
project only the columns a job needs, so Catalyst prunes the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def readings(spark: SparkSession, folder: str) -> DataFrame:
    """Raw observations: Date, City, five measures, source_file, loaded_at."""
    return read_table(spark, folder, "readings")


def places(spark: SparkSession, folder: str) -> DataFrame:
    """Registry of cities with state, coordinates and temperature offset."""
    return read_table(spark, folder, "places")


def states(spark: SparkSession, folder: str) -> DataFrame:
    """Fixed list of states with their climate zone."""
    return read_table(spark, folder, "states")


def landing_files(spark: SparkSession, folder: str) -> DataFrame:
    """Listing of the landing folder: file_path, size_bytes, modified_at."""
    return read_table(spark, folder, "landing_files")


def landing_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Text of the landing files: file_path, line_no, line."""
    return read_table(spark, folder, "landing_lines")
