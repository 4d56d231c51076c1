"""Reproducible synthetic daily weather for a set of keys (cities).

Rows come from a generator per key (``sequence`` of days exploded), never
from pairing tables, and every random value is a keyed draw: the same seed
gives the same table whatever the cluster layout.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climetric.functions.synthetic import (
    bounded_noise, inject_null, seasonal_baseline, seasonal_exponential,
)
from climetric.operators.cleaning import attach_group_stat
from climetric.schema import CITY, DATE, HUMIDITY, PRESSURE, RAINFALL, TEMPERATURE, WIND_SPEED

# Parameters of the sample weather: seasonal curve, draws and null rate.
BASE_LEVEL = 20.0
SEASONAL_AMPLITUDE = 10.0
TEMPERATURE_NOISE_SD = 3.0
MONSOON_MONTHS = (6, 9)
RAIN_MEAN_MONSOON = 5.0
RAIN_MEAN_DRY = 0.5
HUMIDITY_MEAN, HUMIDITY_SD, HUMIDITY_RANGE = 60.0, 15.0, (30.0, 95.0)
WIND_MEAN, WIND_SD = 10.0, 5.0
PRESSURE_MEAN, PRESSURE_SD = 1013.0, 20.0
NULL_RATE = 0.02
SAMPLE_START = dt.date(1999, 1, 1)
SAMPLE_END = dt.date(2024, 12, 31)


def key_date_grid(keys: DataFrame, start: dt.date, end: dt.date, date: str = DATE) -> DataFrame:
    """Every key row paired with every day of the inclusive range, as a generator.

    Keys are first expanded to months and spread over the cluster by (key,
    month); days are generated within each month, so no single task produces
    a key's whole range or the whole table.
    """
    first = F.greatest(F.col("__month"), F.lit(start))
    last = F.least(F.last_day("__month"), F.lit(end))
    months = keys.withColumn("__month", F.explode(F.sequence(
        F.trunc(F.lit(start), "month"), F.lit(end), F.expr("INTERVAL 1 MONTH"))))
    spread = months.repartition(*keys.columns, "__month")
    return (spread.withColumn(date, F.explode(F.sequence(first, last, F.expr("INTERVAL 1 DAY"))))
            .drop("__month"))


def apply_key_offset(df: DataFrame, offsets: DataFrame, key: str, column: str,
                     offset: str) -> DataFrame:
    """Add each key's constant from ``offsets`` (one row per key) to ``column``.

    A row whose key has no offset fails the job rather than passing unchanged.
    """
    joined = attach_group_stat(df, offsets.select(key, F.col(offset).alias("__offset")), [key])
    missing = F.raise_error(F.concat(F.lit("no offset for key: "), F.col(key).cast("string")))
    return joined.withColumn(
        column, F.when(F.col("__offset").isNull(), missing).otherwise(F.col(column) + F.col("__offset"))
    ).drop("__offset")


def synthetic_weather(places: DataFrame, seed: int = 42, start: dt.date = SAMPLE_START,
                      end: dt.date = SAMPLE_END) -> DataFrame:
    """Daily weather for every registered city over [start, end].

    Temperature follows the seasonal curve plus the city's offset and normal
    noise; rainfall is exponential with a monsoon mean; humidity is clipped
    normal; wind is normal clipped below at 0; pressure is normal. Temperature,
    rainfall and humidity are each null with probability 0.02.
    """
    grid = key_date_grid(places.select(CITY), start, end, "__day")
    keys = [F.col(CITY), F.col("__day")]
    month = F.month("__day")
    baseline = grid.withColumn(
        TEMPERATURE, seasonal_baseline(F.col("__day"), BASE_LEVEL, SEASONAL_AMPLITUDE))
    grid = apply_key_offset(baseline, places, CITY, TEMPERATURE, "temp_offset")
    temperature = bounded_noise(seed, keys, TEMPERATURE, F.col(TEMPERATURE), TEMPERATURE_NOISE_SD)
    rainfall = seasonal_exponential(seed, keys, RAINFALL, month, MONSOON_MONTHS,
                                    RAIN_MEAN_MONSOON, RAIN_MEAN_DRY)
    humidity = bounded_noise(seed, keys, HUMIDITY, HUMIDITY_MEAN, HUMIDITY_SD, *HUMIDITY_RANGE)
    wind = bounded_noise(seed, keys, WIND_SPEED, WIND_MEAN, WIND_SD, low=0.0)
    pressure = bounded_noise(seed, keys, PRESSURE, PRESSURE_MEAN, PRESSURE_SD)
    return grid.select(
        F.date_format("__day", "yyyy-MM-dd").alias(DATE),
        CITY,
        inject_null(temperature, seed, keys, "null:" + TEMPERATURE, NULL_RATE).alias(TEMPERATURE),
        inject_null(rainfall, seed, keys, "null:" + RAINFALL, NULL_RATE).alias(RAINFALL),
        inject_null(humidity, seed, keys, "null:" + HUMIDITY, NULL_RATE).alias(HUMIDITY),
        wind.alias(WIND_SPEED),
        pressure.alias(PRESSURE),
    )
