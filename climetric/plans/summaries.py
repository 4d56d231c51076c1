"""Jobs over the readings table: the clean table and the summaries built on it.

Each job takes a SparkSession and the folder holding the tables, and returns a
lazy DataFrame (the cleaning step materialises the small per-city means first).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climetric.operators import cleaning, quality, summary
from climetric.plans import sql_parts
from climetric.schema import CLEAN_COLUMNS, LOADED_AT, SUMMARY_KEYS
from climetric.session import scratch_path
from climetric.sources import tables


def clean_observations(spark: SparkSession, data_dir: str,
                       output_dir: str | None = None) -> DataFrame:
    """Parsed, filtered and gap-filled observations, written as a table and read back.

    The table is not partitioned: its readers take whole history (the means
    span all dates), and a partitioned write would sort every task's rows.
    """
    out = output_dir or scratch_path(spark, "clean-observations")
    cleaning.clean_observations(tables.readings(spark, data_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out).select(*CLEAN_COLUMNS)


def city_measure_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city, the means used to fill gaps, and its kept rows."""
    return cleaning.city_measure_means(tables.readings(spark, data_dir))


def rejected_rows(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Rows cleaning drops, with the reason, written to a quarantine table and read back."""
    out = output_dir or scratch_path(spark, "rejected-rows")
    cleaning.rejected_rows(tables.readings(spark, data_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows read, kept, and dropped for the date or the city."""
    return cleaning.stage_row_counts(tables.readings(spark, data_dir))


def monthly_city_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """After filling gaps with each city's mean: monthly mean temperature, total
    rainfall and mean humidity per city, ordered by Year, Month, City."""
    clean = cleaning.clean_observations(tables.readings(spark, data_dir))
    return summary.ordered_summary(summary.monthly_summary(clean))


def yearly_city_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = cleaning.clean_observations(tables.readings(spark, data_dir))
    return summary.yearly_summary(clean).select(
        "Year", "City", "AvgTemperature", "TotalRainfall", "AvgHumidity", "rows", "days")


def summary_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = cleaning.clean_observations(tables.readings(spark, data_dir))
    return summary.summary_rollup(clean)


def city_monthly_climatology(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = cleaning.clean_observations(tables.readings(spark, data_dir))
    return summary.city_monthly_climatology(clean)


def monthly_temperature_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = cleaning.clean_observations(tables.readings(spark, data_dir))
    return summary.monthly_temperature_anomaly(
        summary.monthly_summary(clean), summary.city_monthly_climatology(clean))


def state_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = cleaning.clean_observations(tables.readings(spark, data_dir))
    return summary.state_monthly_summary(
        clean, tables.places(spark, data_dir), tables.states(spark, data_dir))


def daily_national_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = cleaning.clean_observations(tables.readings(spark, data_dir))
    return summary.daily_national_summary(clean)


def monthly_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    kept = cleaning.kept_observations(tables.readings(spark, data_dir))
    return summary.monthly_extremes(kept)


def monthly_temperature_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    kept = cleaning.kept_observations(tables.readings(spark, data_dir))
    return summary.monthly_temperature_stats(kept)


def monthly_temperature_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = cleaning.clean_observations(tables.readings(spark, data_dir))
    return summary.monthly_temperature_pivot(summary.monthly_summary(clean))


def monthly_city_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = cleaning.clean_observations(tables.readings(spark, data_dir))
    return summary.monthly_city_rank(summary.monthly_summary(clean))


def hottest_month_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = cleaning.clean_observations(tables.readings(spark, data_dir))
    return summary.hottest_month_per_city(summary.monthly_summary(clean))


def wettest_days_top_k(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    kept = cleaning.kept_observations(tables.readings(spark, data_dir))
    return summary.wettest_days_top_k(kept, k)


def resolved_monthly_city_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly summary after resolving city name variants (case, spacing,
    Unicode form) to their registry city, so one city's rows are no longer split
    over several spellings; unmatched names stay as written."""
    raw = quality.resolve_city_names(tables.readings(spark, data_dir), tables.places(spark, data_dir))
    return summary.ordered_summary(summary.monthly_summary(cleaning.clean_observations(raw)))


def late_row_revisions(spark: SparkSession, data_dir: str,
                       published_at: dt.datetime = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
                       ) -> DataFrame:
    """How rows loaded after ``published_at`` revise the monthly summary published
    at that instant: every (Year, Month, City) that was added, removed or revised,
    with the published and current figures side by side.

    Both summaries are complete recomputations (a late row moves its city's
    means and so every month of that city); they meet in one full outer join
    on the summary keys. Figures are compared to nine decimals.
    """
    raw = tables.readings(spark, data_dir)
    published = raw.where(F.col(LOADED_AT) <= F.lit(published_at))
    figures = ("AvgTemperature", "TotalRainfall", "AvgHumidity")
    old = (summary.monthly_summary(cleaning.clean_observations(published))
           .select(*SUMMARY_KEYS, *[F.col(c).alias("Published" + c) for c in figures],
                   F.lit(True).alias("__in_old")))
    new = (summary.monthly_summary(cleaning.clean_observations(raw))
           .select(*SUMMARY_KEYS, *[F.col(c).alias("Current" + c) for c in figures],
                   F.lit(True).alias("__in_new")))
    both = old.join(new, list(SUMMARY_KEYS), "full_outer")
    in_old = F.coalesce("__in_old", F.lit(False))
    in_new = F.coalesce("__in_new", F.lit(False))
    differs = F.lit(False)
    for c in figures:
        differs = differs | ~F.round("Published" + c, 9).eqNullSafe(F.round("Current" + c, 9))
    change = F.when(~in_old, F.lit("added")).when(~in_new, F.lit("removed")).otherwise(F.lit("revised"))
    return (both.where(~in_old | ~in_new | differs)
            .select(*SUMMARY_KEYS, change.alias("change"),
                    *["Published" + c for c in figures], *["Current" + c for c in figures]))


# What each job returns, stated in SQL over the stored tables -----------------------------------

CLEAN_OBSERVATIONS_SQL = "WITH" + sql_parts.CLEAN_ROWS + """
SELECT City, Date, Temperature, Rainfall, Humidity, WindSpeed, Pressure, Year, Month FROM clean"""

CITY_MEASURE_MEANS_SQL = "WITH" + sql_parts.KEPT_ROWS + """
SELECT City, avg(Temperature) AS mean_temperature, avg(Rainfall) AS mean_rainfall,
       avg(Humidity) AS mean_humidity, avg(WindSpeed) AS mean_wind_speed,
       avg(Pressure) AS mean_pressure, count(*) AS rows
FROM kept GROUP BY City"""

REJECTED_ROWS_SQL = "WITH" + sql_parts.PARSED_READINGS + """
SELECT Date, City, Temperature, Rainfall, Humidity, WindSpeed, Pressure, source_file, loaded_at,
       CASE WHEN Date IS NULL THEN 'missing_date' WHEN parsed_date IS NULL THEN 'unparseable_date'
            ELSE 'missing_city' END AS reason
FROM parsed WHERE parsed_date IS NULL OR City IS NULL"""

STAGE_ROW_COUNTS_SQL = "WITH" + sql_parts.PARSED_READINGS + """
SELECT count(*) AS rows_read,
       count(*) FILTER (WHERE parsed_date IS NOT NULL AND City IS NOT NULL) AS rows_kept,
       count(*) FILTER (WHERE parsed_date IS NULL) AS rows_dropped_date,
       count(*) FILTER (WHERE parsed_date IS NOT NULL AND City IS NULL) AS rows_dropped_city
FROM parsed"""

MONTHLY_CITY_SUMMARY_SQL = "WITH" + sql_parts.MONTHLY_SUMMARY + """
SELECT * FROM monthly ORDER BY Year, Month, City"""

YEARLY_CITY_SUMMARY_SQL = "WITH" + sql_parts.YEARLY_SUMMARY + " SELECT * FROM yearly"

SUMMARY_ROLLUP_SQL = "WITH" + sql_parts.CLEAN_ROWS + """
SELECT CASE GROUPING(City, Year, Month) WHEN 0 THEN 'month' WHEN 1 THEN 'year'
            WHEN 3 THEN 'city' ELSE 'all' END AS level,
       City, Year, Month, avg(Temperature) AS AvgTemperature, sum(Rainfall) AS TotalRainfall,
       avg(Humidity) AS AvgHumidity, count(*) AS rows
FROM clean GROUP BY ROLLUP (City, Year, Month)"""

_CLIMATOLOGY = """, totals AS (
  SELECT City, Month, Year, sum(Rainfall) AS total FROM clean GROUP BY City, Month, Year
), climatology AS (
  SELECT c.City, c.Month, c.NormTemperature, t.NormRainfall, c.NormHumidity, t.years
  FROM (SELECT City, Month, avg(Temperature) AS NormTemperature, avg(Humidity) AS NormHumidity
        FROM clean GROUP BY City, Month) c
  JOIN (SELECT City, Month, avg(total) AS NormRainfall, count(*) AS years
        FROM totals GROUP BY City, Month) t ON c.City = t.City AND c.Month = t.Month
)"""

CITY_MONTHLY_CLIMATOLOGY_SQL = "WITH" + sql_parts.CLEAN_ROWS + _CLIMATOLOGY + """
SELECT * FROM climatology"""

MONTHLY_TEMPERATURE_ANOMALY_SQL = "WITH" + sql_parts.MONTHLY_SUMMARY + _CLIMATOLOGY + """, a AS (
  SELECT m.Year, m.Month, m.City, m.AvgTemperature, c.NormTemperature,
         m.AvgTemperature - c.NormTemperature AS Anomaly
  FROM monthly m JOIN climatology c ON m.City = c.City AND m.Month = c.Month
)
SELECT *, CAST(rank() OVER (PARTITION BY City ORDER BY coalesce(isnan(Anomaly), false),
                                                       round(Anomaly, 9) DESC NULLS LAST) AS INTEGER) AS rank_in_city
FROM a"""

STATE_MONTHLY_SUMMARY_SQL = "WITH" + sql_parts.CLEAN_ROWS + """, reg AS (
  SELECT p.City, p.state_code, s.climate_zone
  FROM places p LEFT JOIN states s ON p.state_code = s.state_code
)
SELECT r.state_code, max(r.climate_zone) AS climate_zone, c.Year, c.Month,
       avg(c.Temperature) AS AvgTemperature, sum(c.Rainfall) AS TotalRainfall,
       avg(c.Humidity) AS AvgHumidity, count(DISTINCT c.City) AS cities
FROM clean c LEFT JOIN reg r ON c.City = r.City
GROUP BY r.state_code, c.Year, c.Month"""

DAILY_NATIONAL_SUMMARY_SQL = "WITH" + sql_parts.CLEAN_ROWS + """
SELECT Date, avg(Temperature) AS AvgTemperature, sum(Rainfall) AS TotalRainfall,
       count(DISTINCT City) AS cities, count(*) AS rows
FROM clean GROUP BY Date"""

MONTHLY_EXTREMES_SQL = "WITH" + sql_parts.KEPT_ROWS + """
SELECT Year, Month, City,
       min(Temperature) FILTER (WHERE NOT isnan(Temperature)) AS MinTemperature,
       max(Temperature) FILTER (WHERE NOT isnan(Temperature)) AS MaxTemperature,
       max(Rainfall) FILTER (WHERE NOT isnan(Rainfall)) AS MaxRainfall,
       max(WindSpeed) FILTER (WHERE NOT isnan(WindSpeed)) AS MaxWindSpeed
FROM kept GROUP BY Year, Month, City"""

MONTHLY_TEMPERATURE_STATS_SQL = "WITH" + sql_parts.KEPT_ROWS + """
SELECT Year, Month, City,
       count(Temperature) FILTER (WHERE NOT isnan(Temperature)) AS n,
       stddev_samp(Temperature) FILTER (WHERE NOT isnan(Temperature)) AS StdTemperature,
       median(Temperature) FILTER (WHERE NOT isnan(Temperature)) AS MedianTemperature
FROM kept GROUP BY Year, Month, City"""

MONTHLY_TEMPERATURE_PIVOT_SQL = "WITH" + sql_parts.MONTHLY_SUMMARY + """
SELECT City, Year, """ + ", ".join(
    f"max(AvgTemperature) FILTER (WHERE Month = {m}) AS m{m:02d}" for m in range(1, 13)) + """
FROM monthly GROUP BY City, Year"""

MONTHLY_CITY_RANK_SQL = "WITH" + sql_parts.MONTHLY_SUMMARY + """
SELECT Year, Month, City, AvgTemperature,
       CAST(rank() OVER (PARTITION BY Year, Month ORDER BY round(AvgTemperature, 9) DESC) AS INTEGER) AS rank,
       count(*) OVER (PARTITION BY Year, Month) AS cities
FROM monthly WHERE AvgTemperature IS NOT NULL AND NOT isnan(AvgTemperature)"""

HOTTEST_MONTH_PER_CITY_SQL = "WITH" + sql_parts.MONTHLY_SUMMARY + """
SELECT City, Year, Month, AvgTemperature
FROM monthly WHERE AvgTemperature IS NOT NULL AND NOT isnan(AvgTemperature)
QUALIFY round(AvgTemperature, 9) = max(round(AvgTemperature, 9)) OVER (PARTITION BY City)"""

WETTEST_DAYS_TOP_K_SQL = "WITH" + sql_parts.KEPT_ROWS + """, days AS (
  SELECT City, Date, max(Rainfall) FILTER (WHERE NOT isnan(Rainfall)) AS Rainfall
  FROM kept GROUP BY City, Date
), ranked AS (
  SELECT City, Date, Rainfall, CAST(rank() OVER (ORDER BY Rainfall DESC) AS INTEGER) AS rank
  FROM days WHERE Rainfall IS NOT NULL
)
SELECT * FROM ranked WHERE rank <= 10"""

_NAME_KEY = ("lower(regexp_replace(regexp_replace(nfc_normalize({c}), '^\\s+|\\s+$', '', 'g'),"
             " '\\s+', ' ', 'g'))")

RESOLVED_MONTHLY_CITY_SUMMARY_SQL = f"""
WITH names AS (SELECT DISTINCT City FROM readings WHERE City IS NOT NULL),
reg AS (
  SELECT {_NAME_KEY.format(c='City')} AS k, min(City) AS canonical FROM places
  GROUP BY k HAVING count(*) = 1
), mapping AS (
  SELECT n.City, r.canonical FROM names n JOIN reg r ON {_NAME_KEY.format(c='n.City')} = r.k
), resolved AS (
  SELECT r.* REPLACE (coalesce(m.canonical, r.City) AS City)
  FROM readings r LEFT JOIN mapping m ON r.City = m.City
),""" + sql_parts.monthly_rows("resolved") + " SELECT * FROM monthly ORDER BY Year, Month, City"

_PUBLISHED = "(SELECT * FROM readings WHERE loaded_at <= TIMESTAMPTZ '2024-01-01 00:00:00+00')"

LATE_ROW_REVISIONS_SQL = f"""
WITH o AS (SELECT * FROM (WITH{sql_parts.monthly_rows(_PUBLISHED)} SELECT * FROM monthly)),
n AS (SELECT * FROM (WITH{sql_parts.monthly_rows()} SELECT * FROM monthly)),
j AS (
  SELECT coalesce(o.Year, n.Year) AS Year, coalesce(o.Month, n.Month) AS Month,
         coalesce(o.City, n.City) AS City, o.City IS NOT NULL AS in_old, n.City IS NOT NULL AS in_new,
         o.AvgTemperature AS PublishedAvgTemperature, o.TotalRainfall AS PublishedTotalRainfall,
         o.AvgHumidity AS PublishedAvgHumidity, n.AvgTemperature AS CurrentAvgTemperature,
         n.TotalRainfall AS CurrentTotalRainfall, n.AvgHumidity AS CurrentAvgHumidity
  FROM o FULL OUTER JOIN n ON o.Year = n.Year AND o.Month = n.Month AND o.City = n.City
)
SELECT Year, Month, City,
       CASE WHEN NOT in_old THEN 'added' WHEN NOT in_new THEN 'removed' ELSE 'revised' END AS change,
       PublishedAvgTemperature, PublishedTotalRainfall, PublishedAvgHumidity,
       CurrentAvgTemperature, CurrentTotalRainfall, CurrentAvgHumidity
FROM j
WHERE NOT in_old OR NOT in_new
   OR round(PublishedAvgTemperature, 9) IS DISTINCT FROM round(CurrentAvgTemperature, 9)
   OR round(PublishedTotalRainfall, 9) IS DISTINCT FROM round(CurrentTotalRainfall, 9)
   OR round(PublishedAvgHumidity, 9) IS DISTINCT FROM round(CurrentAvgHumidity, 9)"""
