"""Data-quality operators over raw readings: copies, late rows, bad values, names.

Everything here reduces rows with an aggregate before any join: repeated rows
collapse in the map-side partial aggregate, and joins to the registry happen
on one row per distinct city.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from climetric.functions.text import name_key
from climetric.operators.cleaning import attach_group_stat, kept_observations, spread_by_content
from climetric.schema import (
    CITY, DATE, HUMIDITY, LOADED_AT, MEASURES, PLAUSIBLE_RANGES, RAINFALL,
    READINGS_COLUMNS, SOURCE_FILE, TEMPERATURE,
)


def canonical_nan(df: DataFrame) -> DataFrame:
    """Give every NaN the same bit pattern so that NaN equals NaN in grouping."""
    return df.withColumns({
        m: F.when(F.isnan(m), F.lit(float("nan"))).otherwise(F.col(m))
        for m in MEASURES if m in df.columns})


def dedup_readings(raw: DataFrame) -> DataFrame:
    """One row per distinct raw row over all nine columns, with its number of copies."""
    return (spread_by_content(canonical_nan(raw.select(*READINGS_COLUMNS)))
            .groupBy(*READINGS_COLUMNS).agg(F.count(F.lit(1)).alias("copies")))


def latest_reading_per_city_day(raw: DataFrame) -> DataFrame:
    """The most recently loaded kept row per (City, Date), and the number of kept rows.

    ``max_by`` is a partial aggregate, so a city-day with a huge number of
    rows is reduced on the map side like any other.
    """
    kept = kept_observations(raw, extra=(SOURCE_FILE, LOADED_AT))
    payload = F.struct(*MEASURES, SOURCE_FILE, LOADED_AT)
    latest = kept.groupBy(CITY, DATE).agg(
        F.max_by(payload, F.col(LOADED_AT)).alias("__latest"),
        F.count(F.lit(1)).alias("rows"),
    )
    return latest.select(CITY, DATE, *[F.col("__latest." + c).alias(c)
                                       for c in (*MEASURES, SOURCE_FILE, LOADED_AT)], "rows")


def range_failures(ranges: dict[str, tuple[float, float]] = PLAUSIBLE_RANGES) -> Column:
    """Names of the measures outside their inclusive range or NaN, in measure order."""
    checks = []
    for m in MEASURES:
        low, high = ranges[m]
        bad = F.isnan(m) | (F.col(m) < F.lit(low)) | (F.col(m) > F.lit(high))
        checks.append(F.when(F.col(m).isNotNull() & bad, F.lit(m)))
    return F.filter(F.array(*checks), lambda x: x.isNotNull())


def split_by_range(raw: DataFrame,
                   ranges: dict[str, tuple[float, float]] = PLAUSIBLE_RANGES
                   ) -> tuple[DataFrame, DataFrame]:
    """(plausible rows, failing rows with ``failed``); nulls pass, NaN fails."""
    flagged = raw.select(*READINGS_COLUMNS, range_failures(ranges).alias("failed"))
    passing = flagged.where(F.size("failed") == 0).drop("failed")
    failing = flagged.where(F.size("failed") > 0)
    return passing, failing


def city_name_variants(raw: DataFrame) -> DataFrame:
    """Names that differ only by case, spacing or Unicode form, with their row counts.

    The names are reduced to one row per distinct spelling before the key
    (a small Python helper) is computed.
    """
    spellings = (raw.where(F.col(CITY).isNotNull())
                 .groupBy(CITY).agg(F.count(F.lit(1)).alias("rows"))
                 .withColumn("city_key", name_key(F.col(CITY))))
    return (spellings.groupBy("city_key")
            .agg(F.array_sort(F.collect_list(CITY)).alias("spellings"),
                 F.sum("rows").cast("bigint").alias("rows"))
            .where(F.size("spellings") >= 2))


def measure_completeness_by_city(raw: DataFrame) -> DataFrame:
    """Per kept city and measure: rows, nulls, NaNs, null share, and whether unfillable."""
    kept = kept_observations(raw)
    counts = kept.groupBy(CITY).agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col(m).isNull()).alias("nulls_" + m) for m in MEASURES],
        *[F.count_if(F.isnan(m)).alias("nans_" + m) for m in MEASURES],
    )
    per_measure = F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col("nulls_" + m).alias("nulls"),
                 F.col("nans_" + m).alias("nans"))
        for m in MEASURES])
    long = counts.select(CITY, "rows", F.inline(per_measure))
    return long.select(
        CITY, "measure", "rows", "nulls", "nans",
        (F.col("nulls") / F.col("rows")).alias("null_share"),
        (F.col("nulls") == F.col("rows")).alias("unfillable"),
    )


def utc_day(ts: Column) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def late_arrivals(raw: DataFrame, lag_days: int = 7) -> DataFrame:
    """Kept rows loaded more than ``lag_days`` days (UTC) after the day they describe."""
    kept = kept_observations(raw, extra=(SOURCE_FILE, LOADED_AT))
    lag = F.datediff(utc_day(F.col(LOADED_AT)), F.col(DATE))
    return (kept.select(CITY, DATE, LOADED_AT, SOURCE_FILE, lag.alias("lag_days_actual"))
            .where(F.col("lag_days_actual") > F.lit(lag_days)))


def unknown_city_readings(raw: DataFrame, places: DataFrame) -> DataFrame:
    """Reading cities absent from the registry, with rows, load span and a close match."""
    per_city = (raw.where(F.col(CITY).isNotNull()).groupBy(CITY).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min(LOADED_AT).alias("first_loaded"),
        F.max(LOADED_AT).alias("last_loaded")))
    registry = places.select(CITY).distinct()
    unknown = per_city.join(registry, CITY, "left_anti").withColumn("__key", name_key(F.col(CITY)))
    registry_keys = (registry.select(F.col(CITY).alias("close_match"),
                                     name_key(F.col(CITY)).alias("__key"))
                     .groupBy("__key").agg(F.min("close_match").alias("close_match")))
    return (unknown.join(registry_keys, "__key", "left")
            .select(CITY, "rows", "close_match", "first_loaded", "last_loaded"))


def duplicate_rows_by_file(raw: DataFrame) -> DataFrame:
    """Per source file: rows, distinct rows, exact copies, and re-sent rows."""
    content = [c for c in READINGS_COLUMNS if c != LOADED_AT]
    distinct9 = (canonical_nan(raw.select(*READINGS_COLUMNS))
                 .groupBy(*READINGS_COLUMNS).agg(F.count(F.lit(1)).alias("n")))
    distinct8 = distinct9.groupBy(*content).agg(
        F.count(F.lit(1)).alias("versions"), F.sum("n").alias("n"))
    per_file = distinct8.groupBy(SOURCE_FILE).agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.sum("versions").cast("bigint").alias("distinct_rows"),
        F.count(F.lit(1)).alias("distinct_content"))
    return per_file.select(
        SOURCE_FILE, "rows", "distinct_rows",
        (F.col("rows") - F.col("distinct_rows")).alias("exact_copies"),
        (F.col("distinct_rows") - F.col("distinct_content")).alias("resent_rows"))


def _finite(column: str) -> Column:
    return F.when(~F.isnan(column), F.col(column))


def temperature_outliers(raw: DataFrame, z_limit: float = 3.0) -> DataFrame:
    """Kept readings more than ``z_limit`` sample standard deviations from the city mean."""
    kept = (kept_observations(raw, extra=(SOURCE_FILE,))
            .withColumn(TEMPERATURE, _finite(TEMPERATURE))
            .where(F.col(TEMPERATURE).isNotNull()))
    stats = kept.groupBy(CITY).agg(
        F.avg(TEMPERATURE).alias("__mean"), F.stddev_samp(TEMPERATURE).alias("__sd"),
        F.count(F.lit(1)).alias("__n"))
    stats = stats.where((F.col("__n") >= 2) & (F.col("__sd") > 0))
    joined = attach_group_stat(kept, stats, [CITY], how="inner")
    z = (F.col(TEMPERATURE) - F.col("__mean")) / F.col("__sd")
    return (joined.where(F.abs(F.col(TEMPERATURE) - F.col("__mean"))
                         > F.lit(z_limit) * F.col("__sd"))
            .select(CITY, DATE, TEMPERATURE, z.alias("z"), SOURCE_FILE))


def humidity_rainfall_correlation(raw: DataFrame) -> DataFrame:
    """Per kept city: the number of humidity-rainfall pairs and their Pearson correlation."""
    kept = kept_observations(raw)
    h, r = _finite(HUMIDITY), _finite(RAINFALL)
    pair = h.isNotNull() & r.isNotNull()
    ph, pr = F.when(pair, h), F.when(pair, r)
    stats = kept.groupBy(CITY).agg(
        F.count_if(pair).alias("pairs"),
        F.covar_samp(ph, pr).alias("__cov"),
        F.stddev_samp(ph).alias("__sh"), F.stddev_samp(pr).alias("__sr"))
    defined = (F.col("pairs") >= 3) & (F.col("__sh") > 0) & (F.col("__sr") > 0)
    corr = F.try_divide(F.col("__cov"), F.col("__sh") * F.col("__sr"))
    return stats.select(CITY, "pairs", F.when(defined, corr).alias("Correlation"))



def resolve_city_names(raw: DataFrame, places: DataFrame) -> DataFrame:
    """Readings with each City replaced by the registry city it names once case,
    spacing and Unicode form are ignored; names that match no registry city, or
    more than one, stay as written.

    The mapping is built from distinct names on both sides (a small Python
    helper computes the name key) and joined back by exact City.
    """
    names = raw.where(F.col(CITY).isNotNull()).select(CITY).distinct().withColumn(
        "__key", name_key(F.col(CITY)))
    registry = (places.select(F.col(CITY).alias("__canonical"))
                .withColumn("__key", name_key(F.col("__canonical")))
                .groupBy("__key").agg(F.min("__canonical").alias("__canonical"),
                                      F.count(F.lit(1)).alias("__n"))
                .where(F.col("__n") == 1).drop("__n"))
    mapping = names.join(registry, "__key").select(CITY, "__canonical")
    joined = attach_group_stat(raw, mapping, [CITY])
    return joined.withColumn(CITY, F.coalesce("__canonical", CITY)).select(*raw.columns)
