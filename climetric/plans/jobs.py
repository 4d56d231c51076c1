"""Scheduled and submitted jobs: the monthly summary job, the daily run, loads,
merges, exports and the sample-data bootstrap.

Jobs that write take their output folder as an argument; the ``(spark,
data_dir)`` forms used for stored tables put their output in a fresh folder
under the session's checkpoint folder.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from climetric.operators import cleaning, summary, synthetic
from climetric.plans import sql_parts
from climetric.schema import CITY, FIXED_COLUMNS, LOADED_AT, SUMMARY_KEYS
from climetric.session import materialize, scratch_path, table_exists
from climetric.sources import files as file_sinks
from climetric.sources import landing, tables

log = logging.getLogger("climetric.jobs")

DEFAULT_EXECUTION_DATE = "2025-06-30"


def summarise_fixed_rows(rows: DataFrame, observation: Observation | None = None) -> DataFrame:
    """Clean fixed-schema rows and summarise them per (Year, Month, City)."""
    clean = cleaning.clean_observations(rows.select(*FIXED_COLUMNS), observation=observation)
    return summary.monthly_summary(clean)


def run_summary_job(files: DataFrame, lines: DataFrame, output_dir: str,
                    execution_date: str, num_files: int = 1) -> str:
    """Read the landing CSV files by position, clean, summarise and write the dated
    snapshot. Logs rows read and kept; any error is logged and re-raised."""
    try:
        # The text is parsed once; the means and the summary read typed rows.
        rows = materialize(landing.fixed_schema_read(
            cleaning.semi_join_keys(lines, landing.input_files(files), ["file_path"])), "typed-rows")
        counts = Observation("stage_row_counts")
        monthly = summarise_fixed_rows(rows, counts)
        metrics = counts.get
        log.info("rows read: %d, rows kept: %d", metrics["rows_read"], metrics["rows_kept"])
        return file_sinks.write_snapshot(monthly, output_dir, execution_date,
                                         sort_keys=SUMMARY_KEYS, num_files=num_files)
    except Exception:
        log.exception("monthly summary job failed")
        raise


def summary_job_main(spark: SparkSession, input_dir: str, output_dir: str,
                     execution_date: str) -> str:
    """The submitted job over a real landing folder of CSV files."""
    files, lines = landing.read_landing_folder(spark, input_dir)
    return run_summary_job(files, lines, output_dir, execution_date)


def _read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).orderBy(*SUMMARY_KEYS)


def monthly_summary_job(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                        execution_date: str = DEFAULT_EXECUTION_DATE) -> DataFrame:
    """The summary job over the stored landing tables; returns the written snapshot."""
    out = output_dir or scratch_path(spark, "summary-job")
    files, lines = tables.landing_files(spark, data_dir), tables.landing_lines(spark, data_dir)
    path = run_summary_job(files, lines, out, execution_date)
    return _read_snapshot(spark, path)


def snapshot_output_check(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                          execution_date: str = DEFAULT_EXECUTION_DATE) -> DataFrame:
    """Run the summary job for a date, then check that date's snapshot."""
    out = output_dir or scratch_path(spark, "summary-job")
    files, lines = tables.landing_files(spark, data_dir), tables.landing_lines(spark, data_dir)
    run_summary_job(files, lines, out, execution_date)
    return file_sinks.snapshot_check(spark, out, execution_date)


def run_daily(files: DataFrame, lines: DataFrame, output_dir: str, run_date: dt.date) -> DataFrame:
    """The daily run: check inputs, audit, summarise, publish, verify.

    Fails before any output when there is no CSV input; audit issues only warn.
    """
    spark = files.sparkSession
    inputs = landing.landing_input_check(files)
    if inputs.limit(1).count() == 0:
        raise FileNotFoundError("landing folder holds no CSV input file")
    landing.log_quality_report(landing.quality_report(files, lines))
    execution_date = run_date.isoformat()
    path = run_summary_job(files, lines, output_dir, execution_date)
    file_sinks.snapshot_check(spark, output_dir, execution_date)
    return _read_snapshot(spark, path)


def weather_daily_run(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                      run_date: dt.date = dt.date(2025, 6, 30)) -> DataFrame:
    """The daily run over the stored landing tables."""
    out = output_dir or scratch_path(spark, "daily-run")
    try:
        files = tables.landing_files(spark, data_dir)
        lines = tables.landing_lines(spark, data_dir)
    except Exception as exc:
        raise FileNotFoundError(f"landing folder missing under {data_dir}") from exc
    return run_daily(files, lines, out, run_date)


def daily_run_main(spark: SparkSession, input_dir: str, output_dir: str,
                   run_date: dt.date) -> DataFrame:
    """The daily run over a real landing folder."""
    files, lines = landing.read_landing_folder(spark, input_dir)
    return run_daily(files, lines, output_dir, run_date)


# Incremental load ---------------------------------------------------------------------------

def loaded_table(spark: SparkSession, target_dir: str) -> DataFrame:
    """The committed rows of an incremental target: for each file, the rows of the
    batch that loaded its latest version."""
    manifest = spark.read.parquet(f"{target_dir}/manifest")
    latest = (manifest.groupBy("file_path")
              .agg(F.max_by("batch_id", F.struct("modified_at", "committed_at")).alias("batch_id")))
    rows = spark.read.parquet(f"{target_dir}/rows")
    return (rows.join(latest, ["file_path", "batch_id"], "left_semi")
            .select("file_path", "line_no", *FIXED_COLUMNS, LOADED_AT))


def incremental_load(files: DataFrame, lines: DataFrame, target_dir: str) -> DataFrame:
    """Load new or changed landing CSV files into a typed raw table.

    Rows of each run go to their own batch folder; the run commits by writing
    its manifest entries (file, version, batch) as one file afterwards. A run
    stopped before that commit leaves an unreferenced batch, which readers
    ignore and the next run redoes, so no row is lost or duplicated. A changed
    file's newer batch supersedes its earlier rows; files that leave the
    listing keep theirs.
    """
    spark = files.sparkSession
    target_dir = target_dir.rstrip("/")
    inputs = landing.input_files(files).select("file_path", "modified_at")
    if table_exists(spark, f"{target_dir}/manifest"):
        versions = (spark.read.parquet(f"{target_dir}/manifest")
                    .groupBy("file_path").agg(F.max("modified_at").alias("__loaded")))
        pending = (inputs.join(versions, "file_path", "left")
                   .where(F.col("__loaded").isNull() | (F.col("modified_at") > F.col("__loaded")))
                   .select("file_path", "modified_at"))
    else:
        pending = inputs
    pending = materialize(pending, "pending-files")
    batch_id = uuid.uuid4().hex
    if pending.limit(1).count() > 0:
        arrived = landing.fixed_schema_read(cleaning.semi_join_keys(lines, pending, ["file_path"]))
        batch_rows = (cleaning.attach_group_stat(arrived, pending, ["file_path"], how="inner")
                      .withColumn(LOADED_AT, F.col("modified_at")).drop("modified_at"))
        batch_rows.write.parquet(f"{target_dir}/rows/batch_id={batch_id}")
        (pending.withColumn("batch_id", F.lit(batch_id))
         .withColumn("committed_at", F.current_timestamp())
         .coalesce(1).write.mode("append").parquet(f"{target_dir}/manifest"))
        log.info("incremental load committed batch %s", batch_id)
    elif not table_exists(spark, f"{target_dir}/manifest"):
        return landing.fixed_schema_read(lines.limit(0)).withColumn(
            LOADED_AT, F.current_timestamp()).select("file_path", "line_no", *FIXED_COLUMNS,
                                                     LOADED_AT)
    return loaded_table(spark, target_dir)


def incremental_landing_load(spark: SparkSession, data_dir: str,
                             target_dir: str | None = None) -> DataFrame:
    """One incremental load of the stored landing tables into a target table."""
    target = target_dir or scratch_path(spark, "landing-load")
    return incremental_load(tables.landing_files(spark, data_dir),
                            tables.landing_lines(spark, data_dir), target)


# Summary merge --------------------------------------------------------------------------------

def _city_partition(city) -> object:
    return F.concat(F.lit("c"), F.hex(city))


def _micros(instant: dt.datetime) -> int:
    """Microseconds since the epoch; a naive instant is taken as UTC."""
    if instant.tzinfo is None:
        instant = instant.replace(tzinfo=dt.timezone.utc)
    delta = instant - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def merge_monthly_summary(raw: DataFrame, cutoff: dt.datetime, table_dir: str) -> None:
    """Merge the summary of cities whose readings changed up to ``cutoff`` into a
    table partitioned by city; other cities' files are untouched.

    A changed city is recomputed from all its visible history and replaces its
    partition (updates, inserts and deletes of its keys at once). A cutoff at
    or before the last applied one changes nothing.
    """
    spark = raw.sparkSession
    table_dir = table_dir.rstrip("/")
    state_path = f"{table_dir}/_cutoffs"
    cutoff_us = _micros(cutoff)
    previous = None
    if table_exists(spark, state_path):
        previous = spark.read.parquet(state_path).agg(F.max("cutoff_us")).first()[0]
        if previous is not None and cutoff_us <= previous:
            log.info("cutoff %s already applied", cutoff)
            return
    loaded_us = F.unix_micros(F.col(LOADED_AT))
    visible = raw.where(loaded_us <= F.lit(cutoff_us))
    arrived = visible if previous is None else visible.where(loaded_us > F.lit(previous))
    changed = arrived.where(F.col(CITY).isNotNull()).select(CITY)
    rows = cleaning.semi_join_keys(visible, changed, [CITY])
    monthly = summary.monthly_summary(cleaning.clean_observations(rows))
    (monthly.withColumn("city_part", _city_partition(F.col(CITY)))
     .repartition("city_part")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("city_part").parquet(f"{table_dir}/summary"))
    (spark.createDataFrame([(cutoff_us,)], "cutoff_us bigint")
     .write.mode("append").parquet(state_path))


def upsert_monthly_summary(spark: SparkSession, data_dir: str,
                           cutoffs: Sequence[dt.datetime] | None = None,
                           table_dir: str | None = None) -> DataFrame:
    """Apply each cutoff in turn to a persistent summary table and return it.

    By default the cutoffs are 1 January of 2005, 2012 and 2019 and the newest load time,
    which replays the whole load history in four steps.
    """
    table = table_dir or scratch_path(spark, "summary-table")
    raw = tables.readings(spark, data_dir)
    steps = cutoffs or [dt.datetime(y, 1, 1, tzinfo=dt.timezone.utc) for y in (2005, 2012, 2019)]
    if not cutoffs:
        newest = raw.agg(F.max(F.unix_micros(F.col(LOADED_AT)))).first()[0] or 0
        steps.append(dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=newest))
    for cutoff in steps:
        merge_monthly_summary(raw, cutoff, table)
    return (spark.read.parquet(f"{table}/summary").drop("city_part")
            .select(*SUMMARY_KEYS, "AvgTemperature", "TotalRainfall", "AvgHumidity"))


# Exports and samples ------------------------------------------------------------------------

def export_by_city(raw: DataFrame, output_dir: str) -> DataFrame:
    """Write the seven raw columns as CSV under ``city_key=<lower-cased city>/`` and
    return the files read back as text, with the key of each row's folder."""
    spark = raw.sparkSession
    file_sinks.export_csv_by_key(raw.select(*FIXED_COLUMNS), output_dir, "city_key",
                                 F.lower(F.col(CITY)))
    schema = ", ".join(f"{c} string" for c in FIXED_COLUMNS) + ", city_key string"
    # Unquoted empty fields are nulls; a quoted empty field is an empty text.
    back = (spark.read.schema(schema).option("header", "true").option("nullValue", "\u0001")
            .csv(output_dir))
    back = back.select(*[F.when(F.col(c) != "\u0001", F.col(c)).alias(c) for c in back.columns])
    # An empty key and a null key share the default partition folder; the
    # exported City text tells them apart.
    key = F.when(F.col("city_key").isNull() & (F.col(CITY) == ""), F.lit("")).otherwise(
        F.col("city_key"))
    return back.select(key.alias("city_key"), *FIXED_COLUMNS)


def csv_export_by_city(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    out = output_dir or scratch_path(spark, "csv-export")
    return export_by_city(tables.readings(spark, data_dir), out)


def bootstrap_sample_data(places: DataFrame, output_dir: str, seed: int = 42) -> DataFrame:
    """Generate the synthetic set for every registered city and export one CSV folder
    per lower-cased city. Runs only when called; nothing falls back to it."""
    generated = synthetic.synthetic_weather(places, seed)
    file_sinks.export_csv_by_key(generated, output_dir, "city_key", F.lower(F.col(CITY)))
    return generated


def sample_data_bootstrap(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                          seed: int = 42) -> DataFrame:
    out = output_dir or scratch_path(spark, "sample-data")
    return bootstrap_sample_data(tables.places(spark, data_dir), out, seed)


# What each job returns, stated in SQL over the stored tables -----------------------------------

_SUMMARY_FROM_LANDING = ("WITH" + sql_parts.FIXED_READ + ","
                         + sql_parts.monthly_rows("fixed", extra=""))

MONTHLY_SUMMARY_JOB_SQL = _SUMMARY_FROM_LANDING + " SELECT * FROM monthly ORDER BY Year, Month, City"

WEATHER_DAILY_RUN_SQL = MONTHLY_SUMMARY_JOB_SQL

SNAPSHOT_OUTPUT_CHECK_SQL = _SUMMARY_FROM_LANDING + f"""
SELECT '{file_sinks.snapshot_name(DEFAULT_EXECUTION_DATE)}' AS snapshot, 1::BIGINT AS data_files,
       count(*)::BIGINT AS total_rows FROM monthly"""

INCREMENTAL_LANDING_LOAD_SQL = "WITH" + sql_parts.FIXED_READ + """
SELECT fx.*, lf.modified_at AS loaded_at
FROM fixed fx JOIN landing_files lf ON fx.file_path = lf.file_path"""

UPSERT_MONTHLY_SUMMARY_SQL = "WITH" + sql_parts.monthly_rows(
    "(SELECT * FROM readings WHERE loaded_at <= TIMESTAMPTZ '2026-01-01 00:00:00+00')"
) + " SELECT * FROM monthly"
