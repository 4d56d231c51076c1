"""Streaming jobs over arriving readings and landing files.

Each job takes a streaming DataFrame (``readings_stream`` or
``landing_listing_stream``), an output folder and a checkpoint folder, runs
what is available and stops. Progress, state and sink commits live in the
checkpoint, so a stopped job restarts where it left off without losing or
repeating rows. What a job must remember of earlier batches is in the tables it
writes; only event-time counts keep streaming state, a row per open window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from climetric.functions.dates import parse_observation_date
from climetric.operators.cleaning import attach_group_stat, semi_join_keys
from climetric.operators.quality import utc_day
from climetric.schema import (
    CITY, DATE, HUMIDITY, LOADED_AT, MEASURES, MONTH, NULL_THRESHOLD_PCT, RAINFALL,
    READINGS_COLUMNS, READINGS_SCHEMA, REQUIRED_COLUMNS, SOURCE_FILE, SUMMARY_KEYS,
    TEMPERATURE, YEAR,
)
from climetric.sources import landing
from climetric.streaming.sinks import KeyedTable, for_each_batch, run_available, state_on_disk

LISTING_SCHEMA = "file_path string, size_bytes bigint, modified_at timestamp"


def readings_stream(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    """Readings arriving as Parquet files in ``folder``, oldest files first."""
    return (spark.readStream.schema(READINGS_SCHEMA)
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(folder))


def landing_listing_stream(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    """Arrivals of landing files, as Parquet listing rows appended to ``folder``."""
    return (spark.readStream.schema(LISTING_SCHEMA)
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(folder))


def _canonical(df: DataFrame) -> DataFrame:
    """NaN and negative zero written one way, so equal rows have equal state keys."""
    return df.withColumns({
        m: F.when(F.isnan(m), F.lit(float("nan")))
        .when(F.col(m) == 0, F.lit(0.0)).otherwise(F.col(m)) for m in MEASURES})


# Landing ingest ------------------------------------------------------------------------------

def stream_landing_ingest(listing: DataFrame, lines: DataFrame, target: str,
                          checkpoint: str) -> DataFrame:
    """Parse each arriving input file with the fixed schema into the raw table.

    Every micro-batch of new listing rows is parsed from ``lines`` and written
    to its own batch folder (``loaded_at`` = the file's ``modified_at``); a
    replayed batch overwrites its folder, so each file lands exactly once.
    """
    spark = listing.sparkSession
    table = KeyedTable(target, ["file_path", "line_no"])

    def ingest(batch: DataFrame, batch_id: int) -> None:
        files = batch.where(landing.is_input_file(F.col("file_path"))).select(
            "file_path", "modified_at")
        arrived = semi_join_keys(lines, files, ["file_path"])
        rows = (attach_group_stat(landing.fixed_schema_read(arrived), files, ["file_path"],
                                  how="inner")
                .withColumn(LOADED_AT, F.col("modified_at")).drop("modified_at"))
        table.write_batch(rows, batch_id)

    run_available(listing.writeStream.foreachBatch(for_each_batch(ingest)), checkpoint)
    return table.read(spark)


# Dedup ---------------------------------------------------------------------------------------

def stream_dedup_readings(readings: DataFrame, target: str, checkpoint: str) -> DataFrame:
    """Pass each distinct nine-column row on once, the first time it is seen.

    The rows passed on are themselves the memory of what was seen. Equal rows have equal
    load times, so a batch is compared only with stored rows from its own span of load
    times; a feed in load order has few of them. A replayed batch does not see its own
    rows and overwrites them.
    """
    spark = readings.sparkSession
    table = KeyedTable(target, READINGS_COLUMNS, compact_every=0)
    loaded = F.unix_micros(F.col(LOADED_AT))

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = _canonical(batch.select(*READINGS_COLUMNS)).withColumn("__seen", F.lit(False))
        if table.exists(spark):
            first, last = batch.agg(F.min(loaded), F.max(loaded)).first()
            span = F.col(LOADED_AT).between(*[F.timestamp_micros(F.lit(t).cast("long")) for t in (first, last)])
            rows = rows.unionByName(table.written(spark, before=batch_id).where(span)
                                    .withColumn("__seen", F.lit(True)))
        table.write_batch(rows.groupBy(*READINGS_COLUMNS).agg(F.max("__seen").alias("__seen"))
                          .where(~F.col("__seen")).drop("__seen"), batch_id)

    run_available(readings.writeStream.foreachBatch(handle), checkpoint)
    return table.written(spark)


# Arrival counts ------------------------------------------------------------------------------

def stream_arrival_counts(readings: DataFrame, target: str, checkpoint: str,
                          lag_days: int = 7) -> DataFrame:
    """Rows per city in tumbling hours of load time, and how many of them are late.

    Each micro-batch counts its own rows per (hour, City) and adds them to the
    stored counts of those keys, so no row is ever dropped however late it
    arrives, and no streaming state grows with the number of hours.
    """
    spark = readings.sparkSession
    table = KeyedTable(target, ["WindowStart", CITY])

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_observation_date(F.col(DATE))
        late = parsed.isNotNull() & (F.datediff(utc_day(F.col(LOADED_AT)), parsed) > lag_days)
        counts = (batch.groupBy(F.window(LOADED_AT, "1 hour").start.alias("WindowStart"), CITY)
                  .agg(F.count(F.lit(1)).alias("rows"), F.count_if(late).alias("late_rows")))
        table.add_counts(counts, batch_id)

    run_available(readings.writeStream.foreachBatch(handle), checkpoint)
    return table.read(spark)


# Event-time daily counts ---------------------------------------------------------------------

def stream_event_time_daily_counts(readings: DataFrame, target: str, checkpoint: str,
                                   allowed_lateness: str = "30 days") -> DataFrame:
    """Kept rows per city and observation day, emitted once the watermark on the
    observation day passes; rows later than ``allowed_lateness`` are dropped."""
    spark = readings.sparkSession
    parsed = parse_observation_date(F.col(DATE))
    # The observation day as the instant of its UTC midnight, so day windows
    # match calendar days whatever the session time zone.
    kept = (readings.where(parsed.isNotNull() & F.col(CITY).isNotNull())
            .withColumn("__event", F.timestamp_seconds(F.unix_date(parsed).cast("long") * 86400)))
    day = F.date_from_unix_date(F.floor(F.unix_seconds(F.col("__w.start")) / 86400).cast("int"))
    counts = (kept.withWatermark("__event", allowed_lateness)
              .groupBy(F.window("__event", "1 day").alias("__w"), CITY)
              .agg(F.count(F.lit(1)).alias("rows"))
              .select(day.alias(DATE), CITY, "rows"))
    with state_on_disk(spark):
        run_available(counts.writeStream.format("parquet").outputMode("append"), checkpoint, target)
    return spark.read.schema(f"{DATE} date, {CITY} string, rows bigint").parquet(target)


# Quality alerts ------------------------------------------------------------------------------

def _file_counts(readings: DataFrame) -> DataFrame:
    return readings.groupBy(SOURCE_FILE).agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col(c).isNull()).alias("missing_" + c) for c in REQUIRED_COLUMNS])


def _per_column(stats: DataFrame) -> DataFrame:
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"),
                                 F.col("missing_" + c).alias("missing"))
                        for c in REQUIRED_COLUMNS])
    long = stats.select(SOURCE_FILE, "rows", F.inline(entries))
    return long.select(SOURCE_FILE, "column_name", "rows",
                       (F.lit(100.0) * F.col("missing") / F.col("rows")).alias("missing_pct"))


def stream_quality_alerts(readings: DataFrame, target: str, checkpoint: str,
                          threshold_pct: float = NULL_THRESHOLD_PCT) -> DataFrame:
    """Per source file and required column, alert when the share of nulls is above
    the threshold.

    Each batch stores its own counts per file, and readers total them; a file-column pair
    that crosses the threshold for the first time is appended to an alert log. The
    result is the pairs above the threshold over all rows seen.
    """
    spark = readings.sparkSession
    stats = KeyedTable(f"{target}/file_counts", [SOURCE_FILE])
    alerts = KeyedTable(f"{target}/alerts", [SOURCE_FILE, "column_name"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        stats.add_counts(_file_counts(batch), batch_id)
        over = (_per_column(stats.read(spark, before=batch_id + 1))
                .where(F.col("missing_pct") > F.lit(threshold_pct)))
        if alerts.exists(spark):
            known = alerts.read(spark, before=batch_id).select(SOURCE_FILE, "column_name")
            # The log grows with the feed, so it is not gathered in one place to be broadcast.
            over = over.join(known.hint("merge"), [SOURCE_FILE, "column_name"], "left_anti")
        alerts.write_batch(over.withColumn("alerted_batch", F.lit(batch_id)), batch_id)

    run_available(readings.writeStream.foreachBatch(handle), checkpoint)
    return (_per_column(stats.read(spark))
            .where(F.col("missing_pct") > F.lit(threshold_pct)))


# Monthly summary -----------------------------------------------------------------------------

def _month_partials(readings: DataFrame) -> DataFrame:
    parsed = parse_observation_date(F.col(DATE))
    kept = readings.where(parsed.isNotNull() & F.col(CITY).isNotNull()).select(
        CITY, F.year(parsed).alias(YEAR), F.month(parsed).alias(MONTH),
        TEMPERATURE, RAINFALL, HUMIDITY)
    sums = []
    for m, p in ((TEMPERATURE, "t"), (RAINFALL, "r"), (HUMIDITY, "h")):
        sums += [F.sum(m).alias(p + "_sum"), F.count(m).alias(p + "_n")]
    return kept.groupBy(CITY, YEAR, MONTH).agg(*sums, F.count(F.lit(1)).alias("rows"))


def summary_from_partials(partials: DataFrame) -> DataFrame:
    """The monthly summary from per-month sums and counts: a month's filled mean is
    its sum plus its nulls times the city mean, over its rows."""
    city = Window.partitionBy(CITY)
    joined = partials.withColumns({
        p + "_mean": F.when(F.sum(p + "_n").over(city) > 0,
                            F.sum(p + "_sum").over(city) / F.sum(p + "_n").over(city))
        for p in ("t", "r", "h")})

    def filled_sum(p: str):
        nulls = F.col("rows") - F.col(p + "_n")
        return (F.when(F.col(p + "_mean").isNull(), F.lit(None).cast("double"))
                .when(nulls == 0, F.col(p + "_sum"))
                .otherwise(F.coalesce(F.col(p + "_sum"), F.lit(0.0)) + nulls * F.col(p + "_mean")))

    return joined.select(
        YEAR, MONTH, CITY,
        (filled_sum("t") / F.col("rows")).alias("AvgTemperature"),
        filled_sum("r").alias("TotalRainfall"),
        (filled_sum("h") / F.col("rows")).alias("AvgHumidity"))


def stream_monthly_summary(readings: DataFrame, target: str, checkpoint: str) -> DataFrame:
    """Keep the monthly per-city summary current as readings arrive.

    Each batch stores its own sums and counts per (City, Year, Month), and readers total
    them. It then recomputes every month of the cities it touched (a late row moves its
    city's means, hence all its months), which are upserted into the summary table by
    (Year, Month, City).
    """
    spark = readings.sparkSession
    partials = KeyedTable(f"{target}/partials", [CITY, YEAR, MONTH])
    monthly = KeyedTable(f"{target}/summary", list(SUMMARY_KEYS))

    def handle(added: DataFrame, batch_id: int) -> None:
        partials.add_counts(added, batch_id)
        current = semi_join_keys(partials.read(spark, before=batch_id + 1), added, [CITY])
        monthly.write_batch(summary_from_partials(current), batch_id)

    run_available(readings.writeStream.foreachBatch(for_each_batch(handle, _month_partials)), checkpoint)
    return monthly.read(spark).select(*SUMMARY_KEYS, "AvgTemperature", "TotalRainfall",
                                      "AvgHumidity")
