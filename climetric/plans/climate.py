"""Jobs that watch the climate: heat events, drought, level breaks, rain maps, period figures."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from climetric.operators import cleaning, heat_events, monthly_series, period_store, rain_grid
from climetric.plans import observations, sql_parts
from climetric.plans.curation import CURATED_DAYS, curated_daily_observations
from climetric.session import scratch_path
from climetric.sources import tables


def _kept(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.kept_observations(tables.readings(spark, data_dir))


def regional_heat_events(spark: SparkSession, data_dir: str, radius_km: float = 50.0) -> DataFrame:
    """Heat spells of nearby cities joined into regional events."""
    return heat_events.regional_heat_events(_kept(spark, data_dir), tables.places(spark, data_dir), radius_km)


def drought_index(spark: SparkSession, data_dir: str, min_years: int = 8) -> DataFrame:
    """Three-month standardised precipitation index of every city and month."""
    return monthly_series.drought_index(_kept(spark, data_dir), min_years)


def temperature_level_breaks(spark: SparkSession, data_dir: str, min_months: int = 12) -> DataFrame:
    """Stretches between lasting jumps of each city's temperature level."""
    return monthly_series.temperature_level_breaks(_kept(spark, data_dir), min_months)


def gridded_daily_rainfall(spark: SparkSession, data_dir: str, step: float = 0.5, radius_km: float = 100.0,
                           output_dir: str | None = None) -> DataFrame:
    """Daily rainfall on a regular grid, written to ``rain_grid`` under the output folder."""
    out = (output_dir or scratch_path(spark, "rain-grid")).rstrip("/")
    days = curated_daily_observations(spark, data_dir, out)
    grid = rain_grid.gridded_daily_rainfall(days, tables.places(spark, data_dir), step, radius_km)
    grid.write.mode("overwrite").parquet(f"{out}/rain_grid")
    return spark.read.parquet(f"{out}/rain_grid")


def period_temperature_store(spark: SparkSession, data_dir: str,
                             periods: Sequence[tuple[int, int]] | None = None,
                             output_dir: str | None = None) -> DataFrame:
    """Build the monthly store under the output folder and answer the periods from it."""
    out = (output_dir or scratch_path(spark, "period-store")).rstrip("/")
    store = period_store.monthly_store(_kept(spark, data_dir), tables.places(spark, data_dir))
    store.write.mode("overwrite").parquet(f"{out}/monthly_store")
    return period_store.period_temperatures(spark.read.parquet(f"{out}/monthly_store"), periods)


# What each job returns, stated in SQL over the stored tables -----------------------------------

REGIONAL_HEAT_EVENTS_SQL = (
    "WITH RECURSIVE " + sql_parts.NEARBY_PAIRS + ", runs AS (" + observations.HEAT_SPELL_RUNS_SQL + """
), spells AS (
  SELECT *, StartDate || ' ' || City AS spell FROM runs WHERE City IN (SELECT City FROM places)
), links AS (
  SELECT a.spell, b.spell AS other FROM spells a JOIN edges e ON e.City = a.City
  JOIN spells b ON b.City = e.Neighbor AND a.StartDate <= b.EndDate AND b.StartDate <= a.EndDate
), reach(spell, other) AS (
  SELECT spell, spell FROM spells
  UNION SELECT r.spell, l.other FROM reach r JOIN links l ON r.other = l.spell
), events AS (SELECT spell, min(other) AS event FROM reach GROUP BY spell)
SELECT min(StartDate) AS StartDate, event[12:] AS FirstCity, max(EndDate) AS EndDate,
       CAST(max(EndDate) - min(StartDate) + 1 AS INTEGER) AS Days, count(DISTINCT City) AS cities,
       sum(Days)::BIGINT AS city_days, max(Peak) AS Peak
FROM spells JOIN events USING (spell) GROUP BY event""")

GRIDDED_DAILY_RAINFALL_SQL = "WITH" + CURATED_DAYS + """, grid AS (
  SELECT i * 0.5::DOUBLE AS latitude, j * 0.5::DOUBLE AS longitude
  FROM range(-180, 181) a(i), range(-360, 360) b(j)
), near AS (
  SELECT a.City, b.latitude, b.longitude, """ + sql_parts.DISTANCE_KM + """ AS km
  FROM places a JOIN grid b ON abs(a.latitude - b.latitude) < 1 WHERE km <= 100
)
SELECT Date, latitude AS Latitude, longitude AS Longitude,
       coalesce(avg(Rainfall) FILTER (WHERE km = 0),
                sum(Rainfall / (km * km)) FILTER (WHERE km > 0) / sum(1 / (km * km)) FILTER (WHERE km > 0)) AS Rainfall,
       count(*) AS cities
FROM curated JOIN near USING (City) WHERE Rainfall IS NOT NULL GROUP BY ALL"""
