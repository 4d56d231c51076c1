"""Daily series per city: rolling means, running totals, spells, gaps and trends.

Every operator first reduces the rows to one row per city and day. Windows are
then partitioned by city over at most one row per calendar day, so a window
partition is bounded by the length of the record, not by how many stations or
copies a city sends.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from climetric.functions.dates import days_in_month
from climetric.schema import CITY, DATE, MONTH, RAINFALL, TEMPERATURE, YEAR


def _day_number(date: Column) -> Column:
    return F.unix_date(date)


def _finite(column: str) -> Column:
    return F.when(~F.isnan(column), F.col(column))


def _plausible_temperature() -> Column:
    t = F.col(TEMPERATURE)
    return F.when(~F.isnan(TEMPERATURE) & t.between(-60.0, 60.0), t)


def rolling_7day_temperature(clean: DataFrame, days: int = 7) -> DataFrame:
    """Trailing mean of daily mean filled temperature over ``days`` calendar days."""
    daily = clean.groupBy(CITY, DATE).agg(F.avg(TEMPERATURE).alias("DayTemperature"))
    w = (Window.partitionBy(CITY).orderBy(_day_number(F.col(DATE)))
         .rangeBetween(-(days - 1), 0))
    return daily.select(CITY, DATE, "DayTemperature",
                        F.avg("DayTemperature").over(w).alias("Rolling7"),
                        F.count(F.lit(1)).over(w).cast("int").alias("days_used"))


def rainfall_year_to_date(clean: DataFrame) -> DataFrame:
    """Daily filled rainfall and its running total from 1 January, per city."""
    daily = clean.groupBy(CITY, DATE).agg(F.sum(RAINFALL).alias("DayRainfall"))
    w = (Window.partitionBy(CITY, F.year(DATE)).orderBy(DATE)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.select(CITY, DATE, "DayRainfall", F.sum("DayRainfall").over(w).alias("YtdRainfall"))


def monsoon_rainfall_share(clean: DataFrame, months: tuple[int, int] = (6, 9)) -> DataFrame:
    """Share of each city's yearly filled rainfall that falls in the monsoon months."""
    in_season = F.col(MONTH).between(months[0], months[1])
    yearly = clean.groupBy(CITY, YEAR).agg(
        F.sum(F.when(in_season, F.col(RAINFALL))).alias("MonsoonRainfall"),
        F.sum(RAINFALL).alias("TotalRainfall"))
    total = F.col("TotalRainfall")
    share = F.when(total.isNotNull() & (total != 0),
                   F.coalesce(F.col("MonsoonRainfall"), F.lit(0.0)) / total)
    return yearly.select(CITY, YEAR, "MonsoonRainfall", "TotalRainfall", share.alias("Share"))


def _islands(days: DataFrame, partition: str = CITY) -> DataFrame:
    """Label runs of consecutive calendar days per partition with ``__island``."""
    w = Window.partitionBy(partition).orderBy(DATE)
    return days.withColumn("__island", _day_number(F.col(DATE)) - F.row_number().over(w))


def longest_dry_spell(kept: DataFrame) -> DataFrame:
    """Per city and year of its first day, the longest run of consecutive dry days."""
    r = _finite(RAINFALL)
    daily = kept.groupBy(CITY, DATE).agg(
        F.count(r).alias("__n"), F.min(r).alias("__lo"), F.max(r).alias("__hi"))
    dry = daily.where((F.col("__n") > 0) & (F.col("__lo") == 0) & (F.col("__hi") == 0))
    spells = (_islands(dry.select(CITY, DATE)).groupBy(CITY, "__island")
              .agg(F.min(DATE).alias("StartDate"), F.count(F.lit(1)).cast("int").alias("__len")))
    return (spells.groupBy(CITY, F.year("StartDate").alias(YEAR))
            .agg(F.max("__len").alias("LongestDays"),
                 F.min_by("StartDate", F.struct(-F.col("__len"), F.col("StartDate")))
                 .alias("StartDate")))


def heat_spell_runs(kept: DataFrame, threshold: float = 35.0, min_days: int = 3) -> DataFrame:
    """Runs of at least ``min_days`` consecutive days whose high reaches ``threshold``."""
    daily = (kept.groupBy(CITY, DATE).agg(F.max(_plausible_temperature()).alias("__high"))
             .where(F.col("__high") >= F.lit(threshold)))
    runs = _islands(daily).groupBy(CITY, "__island").agg(
        F.min(DATE).alias("StartDate"), F.max(DATE).alias("EndDate"),
        F.count(F.lit(1)).cast("int").alias("Days"), F.max("__high").alias("Peak"))
    return runs.where(F.col("Days") >= F.lit(min_days)).select(
        CITY, "StartDate", "EndDate", "Days", "Peak")


def monthly_coverage(kept: DataFrame) -> DataFrame:
    """Days observed out of days in the month, per (Year, Month, City)."""
    observed = kept.select(YEAR, MONTH, CITY, DATE).distinct()
    counts = observed.groupBy(YEAR, MONTH, CITY).agg(
        F.count(F.lit(1)).cast("int").alias("days_observed"))
    dim = days_in_month(F.col(YEAR), F.col(MONTH))
    return counts.select(YEAR, MONTH, CITY, "days_observed", dim.alias("days_in_month"),
                         (F.col("days_observed") / dim).alias("coverage"))


def city_day_gaps(kept: DataFrame) -> DataFrame:
    """Ranges of days without kept rows inside each city's first-to-last span."""
    observed = kept.select(CITY, DATE).distinct()
    w = Window.partitionBy(CITY).orderBy(DATE)
    following = observed.withColumn("__next", F.lead(DATE).over(w))
    gaps = following.where(F.datediff("__next", DATE) > 1)
    return gaps.select(
        CITY, F.date_add(DATE, 1).alias("GapStart"), F.date_sub("__next", 1).alias("GapEnd"),
        (F.datediff("__next", DATE) - 1).cast("int").alias("Days"))


def city_coverage_span(kept: DataFrame, places: DataFrame) -> DataFrame:
    """Per city: first and last day, distinct days, rows, and whether it is registered."""
    daily = kept.groupBy(CITY, DATE).agg(F.count(F.lit(1)).alias("__rows"))
    span = daily.groupBy(CITY).agg(
        F.min(DATE).alias("FirstDate"), F.max(DATE).alias("LastDate"),
        F.count(F.lit(1)).alias("days"), F.sum("__rows").cast("bigint").alias("rows"))
    registry = places.select(CITY).distinct().withColumn("in_registry", F.lit(True))
    return (span.join(registry, CITY, "left")
            .select(CITY, "FirstDate", "LastDate", "days", "rows",
                    F.coalesce("in_registry", F.lit(False)).alias("in_registry")))


def year_over_year_change(yearly: DataFrame) -> DataFrame:
    """Change of annual mean temperature and total rainfall from the previous year."""
    cur = yearly.select(CITY, YEAR, "AvgTemperature", "TotalRainfall")
    prev = yearly.select(CITY, (F.col(YEAR) + 1).alias(YEAR),
                         F.col("AvgTemperature").alias("__pt"),
                         F.col("TotalRainfall").alias("__pr"))
    joined = cur.join(prev, [CITY, YEAR], "left")
    return joined.select(
        CITY, YEAR, "AvgTemperature",
        (F.col("AvgTemperature") - F.col("__pt")).alias("DeltaTemperature"),
        "TotalRainfall",
        (F.col("TotalRainfall") - F.col("__pr")).alias("DeltaRainfall"))


def temperature_trend(yearly: DataFrame, min_years: int = 10) -> DataFrame:
    """Least-squares slope of annual mean temperature on year, per decade."""
    usable = yearly.where(F.col("AvgTemperature").isNotNull() & ~F.isnan("AvgTemperature"))
    fitted = usable.groupBy(CITY).agg(
        (F.regr_slope("AvgTemperature", YEAR) * 10).alias("SlopePerDecade"),
        F.count(F.lit(1)).cast("int").alias("years"),
        F.min(YEAR).alias("FirstYear"), F.max(YEAR).alias("LastYear"))
    return fitted.where(F.col("years") >= F.lit(min_years))


def daily_records(kept: DataFrame) -> DataFrame:
    """Record high and low per city and calendar day, with the earliest year set.

    Each day is reduced to plain extremes first; only those are compared with their years.
    """
    t, year = _plausible_temperature(), F.col(YEAR)
    days = (kept.where(t.isNotNull()).groupBy(CITY, MONTH, F.dayofmonth(DATE).alias("Day"), YEAR)
            .agg(F.max(t).alias("__high"), F.min(t).alias("__low")))
    records = days.groupBy(CITY, MONTH, "Day").agg(
        F.max(F.struct(F.col("__high").alias("v"), (-year).alias("y"))).alias("__hi"),
        F.min(F.struct(F.col("__low").alias("v"), year.alias("y"))).alias("__lo"))
    return records.select(
        CITY, MONTH, "Day",
        F.col("__hi.v").alias("RecordHigh"), (-F.col("__hi.y")).alias("HighYear"),
        F.col("__lo.v").alias("RecordLow"), F.col("__lo.y").alias("LowYear"))


def interpolate_temperature_gaps(kept: DataFrame) -> DataFrame:
    """A gap-free daily series per city: observed day means, and straight lines
    between the nearest valued days across gaps."""
    daily = (kept.groupBy(CITY, DATE).agg(F.avg(_finite(TEMPERATURE)).alias(TEMPERATURE))
             .where(F.col(TEMPERATURE).isNotNull()))
    w = Window.partitionBy(CITY).orderBy(DATE)
    segments = daily.select(CITY, DATE, TEMPERATURE,
                            F.lead(DATE).over(w).alias("__next"),
                            F.lead(TEMPERATURE).over(w).alias("__next_t"))
    observed = segments.select(CITY, DATE, TEMPERATURE, F.lit(False).alias("interpolated"))
    gaps = segments.where(F.datediff("__next", DATE) > 1).select(
        CITY, DATE, TEMPERATURE, "__next", "__next_t",
        F.explode(F.sequence(F.date_add(DATE, 1), F.date_sub("__next", 1))).alias("__day"))
    span = F.datediff("__next", DATE)
    step = F.datediff("__day", DATE)
    filled = gaps.select(
        CITY, F.col("__day").alias(DATE),
        (F.col(TEMPERATURE) + (F.col("__next_t") - F.col(TEMPERATURE)) * step / span)
        .alias(TEMPERATURE),
        F.lit(True).alias("interpolated"))
    return observed.unionByName(filled)
