"""File sinks: dated Parquet snapshots and per-key CSV exports.

Snapshots are written with Spark's commit protocol: data files appear only
when the job commits, so a run stopped midway leaves no readable data file,
and ``mode('overwrite')`` on the dated folder replaces only that date.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climetric.operators.cleaning import attach_group_stat

log = logging.getLogger("climetric.files")


def snapshot_name(execution_date: str) -> str:
    return f"weather_summary_{execution_date}"


def snapshot_path(output_dir: str, execution_date: str) -> str:
    return f"{output_dir.rstrip('/')}/{snapshot_name(execution_date)}"


def write_snapshot(df: DataFrame, output_dir: str, execution_date: str,
                   sort_keys: tuple[str, ...] = (), num_files: int = 1) -> str:
    """Write ``df`` as the dated snapshot ``<output_dir>/weather_summary_<date>``.

    With ``sort_keys`` the rows are sorted within the file; ``num_files`` range
    partitions keep the order across several files (one by default).
    """
    path = snapshot_path(output_dir, execution_date)
    out = (df.repartitionByRange(num_files, *sort_keys) if sort_keys and num_files > 1
           else df.repartition(num_files))
    if sort_keys:
        out = out.sortWithinPartitions(*sort_keys)
    out.write.mode("overwrite").parquet(path)
    log.info("snapshot written: %s", path)
    return path


def snapshot_check(spark: SparkSession, output_dir: str, execution_date: str) -> DataFrame:
    """One row describing this date's snapshot: name, data files, rows.

    Raises when the folder is missing or holds no data file; a snapshot with
    zero rows is reported, not failed. Only this date's folder is read.
    """
    path = snapshot_path(output_dir, execution_date)
    try:
        snapshot = spark.read.parquet(path)
    except Exception as exc:
        raise FileNotFoundError(f"snapshot missing: {path}") from exc
    data_files = [f for f in snapshot.inputFiles() if f.rsplit("/", 1)[-1].endswith(".parquet")]
    if not data_files:
        raise FileNotFoundError(f"snapshot has no data file: {path}")
    total = snapshot.count()
    log.info("snapshot %s: %d data files, %d rows", path, len(data_files), total)
    return spark.createDataFrame(
        [(snapshot_name(execution_date), len(data_files), total)],
        "snapshot string, data_files bigint, total_rows bigint")


def export_csv_by_key(df: DataFrame, output_dir: str, key: str, key_expr,
                      rows_per_file: int = 1_000_000) -> str:
    """Write ``df`` as CSV with a header under ``<output_dir>/<key>=<value>/`` folders.

    A key with many rows is spread over several files (about ``rows_per_file``
    each) instead of one task: rows get a salt below the key's file count,
    taken from a per-key row count.
    """
    keyed = df.withColumn(key, key_expr)
    counts = keyed.groupBy(key).agg(
        F.greatest(F.lit(1), F.ceil(F.count(F.lit(1)) / F.lit(rows_per_file)))
        .cast("int").alias("__files"))
    salted = attach_group_stat(keyed, counts, [key], how="left", null_safe=True)
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns], F.monotonically_increasing_id()),
                  F.col("__files"))
    out = salted.withColumn("__salt", salt).repartition(key, "__salt").drop("__salt", "__files")
    out.write.mode("overwrite").partitionBy(key).csv(
        output_dir, header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    return output_dir
