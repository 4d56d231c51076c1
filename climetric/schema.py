"""Column names, schemas and fixed vocabularies shared by every job.

The observation model is a flat table of daily readings per city. Columns bind
by these names throughout the library; operators take them as defaults so that
other keyed, dated tables can reuse the same code.
"""

from __future__ import annotations

from pyspark.sql import types as T

DATE = "Date"
CITY = "City"
TEMPERATURE = "Temperature"
RAINFALL = "Rainfall"
HUMIDITY = "Humidity"
WIND_SPEED = "WindSpeed"
PRESSURE = "Pressure"
YEAR = "Year"
MONTH = "Month"
SOURCE_FILE = "source_file"
LOADED_AT = "loaded_at"

# The five measures, in the order the input files carry them.
MEASURES: tuple[str, ...] = (TEMPERATURE, RAINFALL, HUMIDITY, WIND_SPEED, PRESSURE)

# The seven positional columns of a landing CSV file.
FIXED_COLUMNS: tuple[str, ...] = (DATE, CITY) + MEASURES

# Columns every landing file must name in its header for the audit to pass.
REQUIRED_COLUMNS: tuple[str, ...] = (DATE, CITY, TEMPERATURE, RAINFALL, HUMIDITY)

# The header a well-formed landing file starts with.
FIXED_HEADER = ",".join(FIXED_COLUMNS)

# Field texts that the header-based audit reads as missing values
# (the default missing-value tokens of common CSV readers).
MISSING_TOKENS: tuple[str, ...] = (
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "n/a", "nan", "null",
)

# Physically plausible ranges, inclusive, used by the range checks.
PLAUSIBLE_RANGES: dict[str, tuple[float, float]] = {
    TEMPERATURE: (-60.0, 60.0),
    RAINFALL: (0.0, 1000.0),
    HUMIDITY: (0.0, 100.0),
    WIND_SPEED: (0.0, 400.0),
    PRESSURE: (850.0, 1100.0),
}

# The per-file null-share limit of the landing audit, in percent.
NULL_THRESHOLD_PCT = 10.0

RAW_FIXED_SCHEMA = T.StructType(
    [T.StructField(DATE, T.StringType()), T.StructField(CITY, T.StringType())]
    + [T.StructField(m, T.DoubleType()) for m in MEASURES]
)

READINGS_SCHEMA = T.StructType(
    RAW_FIXED_SCHEMA.fields
    + [T.StructField(SOURCE_FILE, T.StringType()), T.StructField(LOADED_AT, T.TimestampType())]
)

READINGS_COLUMNS: tuple[str, ...] = tuple(f.name for f in READINGS_SCHEMA.fields)

CLEAN_COLUMNS: tuple[str, ...] = (CITY, DATE) + MEASURES + (YEAR, MONTH)

SUMMARY_SCHEMA = T.StructType([
    T.StructField(YEAR, T.IntegerType()),
    T.StructField(MONTH, T.IntegerType()),
    T.StructField(CITY, T.StringType()),
    T.StructField("AvgTemperature", T.DoubleType()),
    T.StructField("TotalRainfall", T.DoubleType()),
    T.StructField("AvgHumidity", T.DoubleType()),
])

SUMMARY_KEYS: tuple[str, ...] = (YEAR, MONTH, CITY)
