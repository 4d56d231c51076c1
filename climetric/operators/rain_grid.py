"""Daily rainfall on a regular grid, from the cities around each grid point."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climetric.functions.geo import EARTH_RADIUS_KM, haversine_km
from climetric.operators.cleaning import attach_group_stat
from climetric.schema import CITY, DATE, RAINFALL


def grid_points_near(places: DataFrame, step: float, radius_km: float) -> DataFrame:
    """City, Latitude, Longitude and ``km`` of every grid point within the radius.

    Grid points are whole multiples of ``step`` degrees. Each city makes its own points from
    the box around it: a circle on the sphere reaches asin(sin r / cos latitude) degrees to
    either side, and all the way round where it holds a pole.
    """
    reach = math.degrees(radius_km / EARTH_RADIUS_KM) + 1e-9
    lat, lon = F.col("latitude"), F.col("longitude")
    beside = F.when(F.abs(lat) + reach < 90, F.degrees(F.asin(F.least(
        F.lit(1.0), F.lit(math.sin(math.radians(min(reach, 90.0)))) / F.cos(F.radians(lat))))) + 1e-9
    ).otherwise(F.lit(180.0))

    def multiples(low, high):
        first, last = F.ceil(low / F.lit(step)).cast("long"), F.floor(high / F.lit(step)).cast("long")
        return F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<bigint>"))

    # A circle across the date line goes on from the other side.
    turns = [multiples(F.greatest(lon - beside + turn, F.lit(-180.0)),
                       F.least(lon + beside + turn, F.lit(180.0))) for turn in (-360.0, 0.0, 360.0)]
    points = (places.select(
        CITY, lat, lon, beside.alias("__beside"),
        F.explode(multiples(F.greatest(lat - reach, F.lit(-90.0)), F.least(lat + reach, F.lit(90.0)))).alias("i"))
        .select(CITY, "latitude", "longitude", (F.col("i") * F.lit(step)).alias("Latitude_"),
                F.explode(F.array_distinct(F.concat(*turns))).alias("j"))
        .withColumn("Longitude_", F.col("j") * F.lit(step)).where(F.col("Longitude_") < 180.0))
    km = haversine_km(lat, lon, F.col("Latitude_"), F.col("Longitude_"))
    return (points.select(CITY, F.col("Latitude_").alias("Latitude"), F.col("Longitude_").alias("Longitude"),
                          km.alias("km")).where(F.col("km") <= radius_km))


def gridded_daily_rainfall(days: DataFrame, places: DataFrame, step: float = 0.5,
                           radius_km: float = 100.0) -> DataFrame:
    """Rainfall per day and grid point, each city weighted by 1 / distance squared.

    ``days`` has one row per City and Date. Cities exactly on a point decide alone. Points
    without a city in reach that day give no row.
    """
    stations = days.where(F.col(RAINFALL).isNotNull()).select(CITY, DATE, RAINFALL)
    spread = attach_group_stat(stations, grid_points_near(places, step, radius_km), [CITY], how="inner")
    rain, weight = F.col(RAINFALL), F.when(F.col("km") > 0, 1 / (F.col("km") * F.col("km")))
    cells = spread.groupBy(DATE, "Latitude", "Longitude").agg(
        F.avg(F.when(F.col("km") == 0, rain)).alias("on_point"),
        F.sum(rain * weight).alias("weighted"), F.sum(weight).alias("weights"),
        F.min(rain).alias("least"), F.max(rain).alias("most"), F.count(F.lit(1)).alias("cities"))
    # Rounding must not carry the mean past the values it is made of.
    mean = F.greatest("least", F.least("most", F.col("weighted") / F.col("weights")))
    return cells.select(DATE, "Latitude", "Longitude",
                        F.coalesce("on_point", mean).alias(RAINFALL), "cities")
