"""Jobs over readings (and the registry) that audit, trace and analyse the record.

Each job takes a SparkSession and the folder holding the tables and returns a
DataFrame; jobs whose purpose is to set rows apart also write them as tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from climetric.operators import cleaning, geo, quality, summary, timeseries
from climetric.plans import sql_parts
from climetric.schema import MEASURES, PLAUSIBLE_RANGES
from climetric.session import scratch_path
from climetric.sources import tables


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.readings(spark, data_dir)


def _kept(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.kept_observations(_raw(spark, data_dir))


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_observations(_raw(spark, data_dir))


def dedup_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.dedup_readings(_raw(spark, data_dir))


def latest_reading_per_city_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.latest_reading_per_city_day(_raw(spark, data_dir))


def reading_range_quarantine(spark: SparkSession, data_dir: str,
                             output_dir: str | None = None) -> DataFrame:
    """Write plausible and failing rows to two tables; return the failing table."""
    out = (output_dir or scratch_path(spark, "range-quarantine")).rstrip("/")
    passing, failing = quality.split_by_range(_raw(spark, data_dir))
    passing.write.mode("overwrite").parquet(f"{out}/plausible")
    failing.write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


def city_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.city_name_variants(_raw(spark, data_dir))


def measure_completeness_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.measure_completeness_by_city(_raw(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str, lag_days: int = 7) -> DataFrame:
    return quality.late_arrivals(_raw(spark, data_dir), lag_days)


def unknown_city_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.unknown_city_readings(_raw(spark, data_dir), tables.places(spark, data_dir))


def duplicate_rows_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_rows_by_file(_raw(spark, data_dir))


def temperature_outliers(spark: SparkSession, data_dir: str, z_limit: float = 3.0) -> DataFrame:
    return quality.temperature_outliers(_raw(spark, data_dir), z_limit)


def humidity_rainfall_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.humidity_rainfall_correlation(_raw(spark, data_dir))


def nearby_city_pairs(spark: SparkSession, data_dir: str, radius_km: float = 50.0) -> DataFrame:
    return geo.nearby_city_pairs(tables.places(spark, data_dir), radius_km)


def neighbor_temperature_check(spark: SparkSession, data_dir: str, radius_km: float = 50.0,
                               limit: float = 8.0) -> DataFrame:
    return geo.neighbor_temperature_check(_raw(spark, data_dir), tables.places(spark, data_dir),
                                          radius_km, limit)


def station_regions(spark: SparkSession, data_dir: str, radius_km: float = 50.0) -> DataFrame:
    return geo.station_regions(tables.places(spark, data_dir), radius_km)


def city_offset_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.city_offset_estimate(_raw(spark, data_dir), tables.places(spark, data_dir))


def seasonal_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.seasonal_residuals(_clean(spark, data_dir), tables.places(spark, data_dir))


def iterative_neighbor_fill(spark: SparkSession, data_dir: str, radius_km: float = 50.0) -> DataFrame:
    return geo.iterative_neighbor_fill(_raw(spark, data_dir), tables.places(spark, data_dir),
                                       radius_km)


def rolling_7day_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.rolling_7day_temperature(_clean(spark, data_dir))


def rainfall_year_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.rainfall_year_to_date(_clean(spark, data_dir))


def monsoon_rainfall_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.monsoon_rainfall_share(_clean(spark, data_dir))


def longest_dry_spell(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.longest_dry_spell(_kept(spark, data_dir))


def heat_spell_runs(spark: SparkSession, data_dir: str, threshold: float = 35.0,
                    min_days: int = 3) -> DataFrame:
    return timeseries.heat_spell_runs(_kept(spark, data_dir), threshold, min_days)


def monthly_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.monthly_coverage(_kept(spark, data_dir))


def city_day_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.city_day_gaps(_kept(spark, data_dir))


def city_coverage_span(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.city_coverage_span(_kept(spark, data_dir), tables.places(spark, data_dir))


def year_over_year_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.year_over_year_change(summary.yearly_summary(_clean(spark, data_dir)))


def temperature_trend(spark: SparkSession, data_dir: str, min_years: int = 10) -> DataFrame:
    return timeseries.temperature_trend(summary.yearly_summary(_clean(spark, data_dir)), min_years)


def daily_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.daily_records(_kept(spark, data_dir))


def interpolate_temperature_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.interpolate_temperature_gaps(_kept(spark, data_dir))


# What each job returns, stated in SQL over the stored tables -----------------------------------

_RAW = "Date, City, Temperature, Rainfall, Humidity, WindSpeed, Pressure, source_file, loaded_at"

DEDUP_READINGS_SQL = f"SELECT {_RAW}, count(*) AS copies FROM readings GROUP BY ALL"

READING_RANGE_QUARANTINE_SQL = f"""
SELECT * FROM (
  SELECT {_RAW}, list_filter([
    {", ".join(f"CASE WHEN {m} IS NOT NULL AND (isnan({m}) OR {m} < {lo} OR {m} > {hi}) THEN '{m}' END"
               for m, (lo, hi) in PLAUSIBLE_RANGES.items())}
  ], lambda x: x IS NOT NULL) AS failed
  FROM readings
) WHERE len(failed) > 0"""

CITY_NAME_VARIANTS_SQL = f"""
WITH names AS (
  SELECT City, count(*) AS n FROM readings WHERE City IS NOT NULL GROUP BY City
), keyed AS (
  SELECT {sql_parts.NAME_KEY.format(c='City')} AS city_key, City, n FROM names
)
SELECT city_key, list_sort(list(City)) AS spellings, sum(n)::BIGINT AS rows
FROM keyed GROUP BY city_key HAVING count(*) >= 2"""

MEASURE_COMPLETENESS_BY_CITY_SQL = "WITH" + sql_parts.KEPT_ROWS + """, c AS (
  SELECT City, count(*) AS rows, """ + ", ".join(
    f"count(*) FILTER (WHERE {m} IS NULL) AS n_{m}, count(*) FILTER (WHERE isnan({m})) AS nan_{m}"
    for m in MEASURES) + """
  FROM kept GROUP BY City
)
""" + "\nUNION ALL\n".join(
    f"SELECT City, '{m}' AS measure, rows, n_{m} AS nulls, nan_{m} AS nans, n_{m} / rows AS null_share, "
    f"n_{m} = rows AS unfillable FROM c" for m in MEASURES)

LATE_ARRIVALS_SQL = "WITH" + sql_parts.KEPT_ROWS + """, l AS (
  SELECT City, Date, loaded_at, source_file,
         CAST(date_diff('day', Date, CAST(timezone('UTC', loaded_at) AS DATE)) AS INTEGER) AS lag_days_actual
  FROM kept
)
SELECT * FROM l WHERE lag_days_actual > 7"""

UNKNOWN_CITY_READINGS_SQL = f"""
WITH u AS (
  SELECT City, count(*) AS rows, min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded
  FROM readings WHERE City IS NOT NULL AND City NOT IN (SELECT City FROM places)
  GROUP BY City
), pk AS (
  SELECT {sql_parts.NAME_KEY.format(c='City')} AS k, min(City) AS close_match FROM places GROUP BY k
)
SELECT u.City, u.rows, pk.close_match, u.first_loaded, u.last_loaded
FROM u LEFT JOIN pk ON {sql_parts.NAME_KEY.format(c='u.City')} = pk.k"""

DUPLICATE_ROWS_BY_FILE_SQL = f"""
WITH d9 AS (SELECT {_RAW}, count(*) AS n FROM readings GROUP BY ALL),
d8 AS (
  SELECT source_file, count(*) AS c8 FROM (
    SELECT DISTINCT Date, City, Temperature, Rainfall, Humidity, WindSpeed, Pressure, source_file
    FROM readings) GROUP BY source_file
), per AS (
  SELECT source_file, sum(n)::BIGINT AS rows, count(*) AS distinct_rows FROM d9 GROUP BY source_file
)
SELECT per.source_file, rows, distinct_rows, rows - distinct_rows AS exact_copies,
       distinct_rows - c8 AS resent_rows
FROM per JOIN d8 ON per.source_file = d8.source_file"""

TEMPERATURE_OUTLIERS_SQL = "WITH" + sql_parts.KEPT_ROWS + """, v AS (
  SELECT * FROM kept WHERE Temperature IS NOT NULL AND NOT isnan(Temperature)
), s AS (
  SELECT City, avg(Temperature) AS mu, stddev_samp(Temperature) AS sd, count(*) AS n
  FROM v GROUP BY City
)
SELECT v.City, v.Date, v.Temperature, (v.Temperature - s.mu) / s.sd AS z, v.source_file
FROM v JOIN s ON v.City = s.City
WHERE s.n >= 2 AND s.sd > 0 AND abs(v.Temperature - s.mu) > 3 * s.sd"""

HUMIDITY_RAINFALL_CORRELATION_SQL = "WITH" + sql_parts.KEPT_ROWS + """, p AS (
  SELECT City, coalesce(NOT isnan(Humidity) AND NOT isnan(Rainfall), false) AS pair,
         Humidity, Rainfall FROM kept
), q AS (
  SELECT City, pair, CASE WHEN pair THEN Humidity END AS h, CASE WHEN pair THEN Rainfall END AS r FROM p
)
SELECT City, count(*) FILTER (WHERE pair) AS pairs,
       CASE WHEN count(*) FILTER (WHERE pair) >= 3 AND var_pop(h) > 0 AND var_pop(r) > 0
            THEN corr(h, r) END AS Correlation
FROM q GROUP BY City"""

NEARBY_CITY_PAIRS_SQL = "WITH" + sql_parts.NEARBY_PAIRS + " SELECT * FROM pairs"

NEIGHBOR_TEMPERATURE_CHECK_SQL = "WITH" + sql_parts.KEPT_ROWS + "," + sql_parts.NEARBY_PAIRS + """, days AS (
  SELECT City, Date, avg(Temperature) FILTER (WHERE NOT isnan(Temperature)) AS T
  FROM kept WHERE City IN (SELECT City FROM places) GROUP BY City, Date
), vals AS (SELECT * FROM days WHERE T IS NOT NULL
), nm AS (
  SELECT e.City, v.Date, avg(v.T) AS NeighborMean, count(*) AS neighbors
  FROM edges e JOIN vals v ON v.City = e.Neighbor GROUP BY e.City, v.Date
)
SELECT d.City, d.Date, d.T AS Temperature, nm.NeighborMean, CAST(nm.neighbors AS INTEGER) AS neighbors
FROM vals d JOIN nm ON d.City = nm.City AND d.Date = nm.Date
WHERE abs(d.T - nm.NeighborMean) > 8"""

STATION_REGIONS_SQL = "WITH RECURSIVE" + sql_parts.NEARBY_PAIRS + """, reach(City, Other) AS (
  SELECT City, City FROM places
  UNION SELECT r.City, e.Neighbor FROM reach r JOIN edges e ON r.Other = e.City
)
SELECT City, min(Other) AS RegionId, count(*) AS region_size FROM reach GROUP BY City"""

_BASELINE = "(20 + 10 * sin(2 * pi() * dayofyear({d}) / 365))"

CITY_OFFSET_ESTIMATE_SQL = "WITH" + sql_parts.KEPT_ROWS + f""", v AS (
  SELECT City, Temperature - {_BASELINE.format(d='Date')} AS dev FROM kept
  WHERE City IN (SELECT City FROM places) AND NOT isnan(Temperature)
    AND Temperature BETWEEN -60 AND 60
)
SELECT v.City, avg(dev) AS EstimatedOffset, p.temp_offset AS RegistryOffset,
       avg(dev) - p.temp_offset AS Drift, count(*) AS n
FROM v JOIN places p ON v.City = p.City GROUP BY v.City, p.temp_offset"""

SEASONAL_RESIDUALS_SQL = "WITH" + sql_parts.CLEAN_ROWS + f"""
SELECT c.City, c.Date, c.Temperature, {_BASELINE.format(d='c.Date')} AS Baseline,
       c.Temperature - {_BASELINE.format(d='c.Date')} - p.temp_offset AS Residual
FROM clean c JOIN places p ON c.City = p.City"""

ROLLING_7DAY_TEMPERATURE_SQL = "WITH" + sql_parts.CLEAN_ROWS + """, d AS (
  SELECT City, Date, avg(Temperature) AS DayTemperature FROM clean GROUP BY City, Date
)
SELECT City, Date, DayTemperature, avg(DayTemperature) OVER w AS Rolling7,
       CAST(count(*) OVER w AS INTEGER) AS days_used
FROM d WINDOW w AS (PARTITION BY City ORDER BY Date
                    RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)"""

RAINFALL_YEAR_TO_DATE_SQL = "WITH" + sql_parts.CLEAN_ROWS + """, d AS (
  SELECT City, Date, sum(Rainfall) AS DayRainfall FROM clean GROUP BY City, Date
)
SELECT City, Date, DayRainfall,
       sum(DayRainfall) OVER (PARTITION BY City, year(Date) ORDER BY Date
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS YtdRainfall
FROM d"""

MONSOON_RAINFALL_SHARE_SQL = "WITH" + sql_parts.CLEAN_ROWS + """, y AS (
  SELECT City, Year, sum(Rainfall) FILTER (WHERE Month BETWEEN 6 AND 9) AS MonsoonRainfall,
         sum(Rainfall) AS TotalRainfall
  FROM clean GROUP BY City, Year
)
SELECT City, Year, MonsoonRainfall, TotalRainfall,
       CASE WHEN TotalRainfall IS NOT NULL AND TotalRainfall <> 0
            THEN coalesce(MonsoonRainfall, 0) / TotalRainfall END AS Share
FROM y"""

_ISLANDS = """
  SELECT *, date_diff('day', DATE '1970-01-01', Date)
            - row_number() OVER (PARTITION BY City ORDER BY Date) AS g FROM {src}"""

LONGEST_DRY_SPELL_SQL = "WITH" + sql_parts.KEPT_ROWS + """, d AS (
  SELECT City, Date,
         count(Rainfall) FILTER (WHERE NOT isnan(Rainfall)) AS n,
         min(Rainfall) FILTER (WHERE NOT isnan(Rainfall)) AS lo,
         max(Rainfall) FILTER (WHERE NOT isnan(Rainfall)) AS hi
  FROM kept GROUP BY City, Date
), dry AS (SELECT City, Date FROM d WHERE n > 0 AND lo = 0 AND hi = 0
), isl AS (""" + _ISLANDS.format(src="dry") + """
), spells AS (
  SELECT City, min(Date) AS StartDate, count(*) AS len FROM isl GROUP BY City, g
)
SELECT City, CAST(year(StartDate) AS INTEGER) AS Year, CAST(len AS INTEGER) AS LongestDays, StartDate
FROM spells
QUALIFY row_number() OVER (PARTITION BY City, year(StartDate) ORDER BY len DESC, StartDate) = 1"""

HEAT_SPELL_RUNS_SQL = "WITH" + sql_parts.KEPT_ROWS + """, d AS (
  SELECT City, Date,
         max(Temperature) FILTER (WHERE NOT isnan(Temperature) AND Temperature BETWEEN -60 AND 60) AS high
  FROM kept GROUP BY City, Date
), hot AS (SELECT * FROM d WHERE high >= 35.0
), isl AS (""" + _ISLANDS.format(src="hot") + """
)
SELECT City, min(Date) AS StartDate, max(Date) AS EndDate, CAST(count(*) AS INTEGER) AS Days,
       max(high) AS Peak
FROM isl GROUP BY City, g HAVING count(*) >= 3"""

MONTHLY_COVERAGE_SQL = "WITH" + sql_parts.KEPT_ROWS + """
SELECT Year, Month, City, CAST(count(DISTINCT Date) AS INTEGER) AS days_observed,
       CAST(dayofmonth(last_day(min(Date))) AS INTEGER) AS days_in_month,
       count(DISTINCT Date) / dayofmonth(last_day(min(Date))) AS coverage
FROM kept GROUP BY Year, Month, City"""

CITY_DAY_GAPS_SQL = "WITH" + sql_parts.KEPT_ROWS + """, d AS (SELECT DISTINCT City, Date FROM kept
), l AS (SELECT City, Date, lead(Date) OVER (PARTITION BY City ORDER BY Date) AS nx FROM d)
SELECT City, CAST(Date + 1 AS DATE) AS GapStart, CAST(nx - 1 AS DATE) AS GapEnd,
       CAST(nx - Date - 1 AS INTEGER) AS Days
FROM l WHERE nx - Date > 1"""

CITY_COVERAGE_SPAN_SQL = "WITH" + sql_parts.KEPT_ROWS + """
SELECT City, min(Date) AS FirstDate, max(Date) AS LastDate, count(DISTINCT Date) AS days,
       count(*) AS rows, City IN (SELECT City FROM places) AS in_registry
FROM kept GROUP BY City"""

YEAR_OVER_YEAR_CHANGE_SQL = "WITH" + sql_parts.YEARLY_SUMMARY + """
SELECT c.City, c.Year, c.AvgTemperature, c.AvgTemperature - p.AvgTemperature AS DeltaTemperature,
       c.TotalRainfall, c.TotalRainfall - p.TotalRainfall AS DeltaRainfall
FROM yearly c LEFT JOIN yearly p ON c.City = p.City AND c.Year = p.Year + 1"""

TEMPERATURE_TREND_SQL = "WITH" + sql_parts.YEARLY_SUMMARY + """
SELECT City, regr_slope(AvgTemperature, Year) * 10 AS SlopePerDecade,
       CAST(count(*) AS INTEGER) AS years, min(Year) AS FirstYear, max(Year) AS LastYear
FROM yearly WHERE AvgTemperature IS NOT NULL AND NOT isnan(AvgTemperature)
GROUP BY City HAVING count(*) >= 10"""

DAILY_RECORDS_SQL = "WITH" + sql_parts.KEPT_ROWS + """, v AS (
  SELECT City, Month, CAST(dayofmonth(Date) AS INTEGER) AS Day, Year, Temperature AS T
  FROM kept WHERE NOT isnan(Temperature) AND Temperature BETWEEN -60 AND 60
), w AS (
  SELECT *, max(T) OVER p AS mx, min(T) OVER p AS mn
  FROM v WINDOW p AS (PARTITION BY City, Month, Day)
)
SELECT City, Month, Day, max(mx) AS RecordHigh, min(Year) FILTER (WHERE T = mx) AS HighYear,
       min(mn) AS RecordLow, min(Year) FILTER (WHERE T = mn) AS LowYear
FROM w GROUP BY City, Month, Day"""

INTERPOLATE_TEMPERATURE_GAPS_SQL = "WITH" + sql_parts.KEPT_ROWS + """, d AS (
  SELECT City, Date, avg(Temperature) FILTER (WHERE NOT isnan(Temperature)) AS T
  FROM kept GROUP BY City, Date
), v AS (SELECT * FROM d WHERE T IS NOT NULL
), l AS (
  SELECT City, Date, T, lead(Date) OVER w AS nx, lead(T) OVER w AS nt
  FROM v WINDOW w AS (PARTITION BY City ORDER BY Date)
), g AS (
  SELECT City, Date, T, nx, nt,
         CAST(unnest(generate_series(CAST(Date + 1 AS TIMESTAMP), CAST(nx - 1 AS TIMESTAMP),
                                     INTERVAL 1 DAY)) AS DATE) AS day
  FROM l WHERE nx - Date > 1
)
SELECT City, Date, T AS Temperature, false AS interpolated FROM v
UNION ALL
SELECT City, day, T + (nt - T) * (day - Date) / (nx - Date), true FROM g"""
