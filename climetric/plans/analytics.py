"""Exploration and modelling jobs: sketches, samples, forecasts, imputation,
clustering, anomaly scores and decomposition."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climetric.operators import cleaning, models, sketches, summary
from climetric.schema import LOADED_AT, READINGS_COLUMNS, SOURCE_FILE
from climetric.sources import tables


def approx_monthly_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    kept = cleaning.kept_observations(tables.readings(spark, data_dir))
    return sketches.approx_monthly_quantiles(kept)


def approx_daily_city_count(spark: SparkSession, data_dir: str) -> DataFrame:
    kept = cleaning.kept_observations(tables.readings(spark, data_dir))
    return sketches.approx_daily_city_count(kept)


def heavy_hitter_cities(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    return sketches.heavy_hitter_cities(tables.readings(spark, data_dir), share)


def stratified_reading_sample(spark: SparkSession, data_dir: str, fraction: float = 0.01,
                              seed: int = 42) -> DataFrame:
    """A reproducible sample of the stored readings."""
    return sketches.stratified_sample(tables.readings(spark, data_dir), fraction, seed).select(*READINGS_COLUMNS)


def _monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = cleaning.clean_observations(tables.readings(spark, data_dir))
    return summary.monthly_summary(clean)


def temperature_forecast(spark: SparkSession, data_dir: str, target_year: int = 2024) -> DataFrame:
    return models.temperature_forecast(_monthly(spark, data_dir), target_year)


def humidity_model_imputation(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    kept = cleaning.kept_observations(tables.readings(spark, data_dir))
    return models.humidity_model_imputation(kept, seed)


def climate_clusters(spark: SparkSession, data_dir: str, k: int = 6, seed: int = 42) -> DataFrame:
    clean = cleaning.clean_observations(tables.readings(spark, data_dir))
    return models.climate_clusters(summary.city_monthly_climatology(clean), k, seed)


def reading_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    kept = cleaning.kept_observations(tables.readings(spark, data_dir),
                                      extra=(SOURCE_FILE, LOADED_AT))
    return models.reading_anomaly_scores(kept)


def regional_seasonal_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    kept = cleaning.kept_observations(tables.readings(spark, data_dir))
    return models.seasonal_decomposition(kept)


# What each job returns, stated in SQL over the stored tables -----------------------------------

HEAVY_HITTER_CITIES_SQL = """
SELECT City, count(*) AS rows, count(*) / sum(count(*)) OVER () AS Share
FROM readings GROUP BY City QUALIFY Share >= 0.01"""
