"""Neighbourhood operators over the city registry.

Pairs of nearby cities are found with a spatial grid join, not by pairing
every city with every other: each city is placed in a cube of a 3-D grid over
the unit sphere whose side equals the chord of the search radius, and it only
meets cities in its own and the 26 adjacent cubes. The exact great-circle
distance then filters the candidates.
"""

from __future__ import annotations

import itertools

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from climetric.functions.geo import EARTH_RADIUS_KM, haversine_km
from climetric.functions.synthetic import seasonal_baseline
from climetric.operators.cleaning import (
    BROADCAST_BYTE_LIMIT, attach_group_stat, kept_observations, semi_join_keys,
)
from climetric.schema import CITY, DATE, TEMPERATURE
from climetric.operators.graph import connected_components
from climetric.session import materialize, materialize_measured


def _unit_vector(lat: Column, lon: Column) -> tuple[Column, Column, Column]:
    phi, lam = F.radians(lat), F.radians(lon)
    return F.cos(phi) * F.cos(lam), F.cos(phi) * F.sin(lam), F.sin(phi)


def _with_cell(df: DataFrame, side: float) -> DataFrame:
    x, y, z = _unit_vector(F.col("latitude"), F.col("longitude"))
    return df.withColumns({
        "__cx": F.floor(x / F.lit(side)).cast("long"),
        "__cy": F.floor(y / F.lit(side)).cast("long"),
        "__cz": F.floor(z / F.lit(side)).cast("long"),
    })


def nearby_city_pairs(places: DataFrame, radius_km: float = 50.0,
                      earth_radius_km: float = EARTH_RADIUS_KM) -> DataFrame:
    """Unordered pairs of distinct registered cities within ``radius_km`` (CityA < CityB)."""
    # Chord length (on the unit sphere) of the search radius; never below it.
    angle = min(radius_km / earth_radius_km, math.pi)
    side = max(2.0 * math.sin(angle / 2.0), 1e-9)
    cities = _with_cell(places.select(CITY, "latitude", "longitude"), side)
    offsets = F.array(*[F.lit(o) for o in (-1, 0, 1)])
    probes = (cities
              .withColumn("__dx", F.explode(offsets))
              .withColumn("__dy", F.explode(offsets))
              .withColumn("__dz", F.explode(offsets))
              .select(F.col(CITY).alias("CityA"), F.col("latitude").alias("__lat_a"),
                      F.col("longitude").alias("__lon_a"),
                      (F.col("__cx") + F.col("__dx")).alias("__cx"),
                      (F.col("__cy") + F.col("__dy")).alias("__cy"),
                      (F.col("__cz") + F.col("__dz")).alias("__cz")))
    targets = cities.select(F.col(CITY).alias("CityB"), F.col("latitude").alias("__lat_b"),
                            F.col("longitude").alias("__lon_b"), "__cx", "__cy", "__cz")
    candidates = probes.join(targets, ["__cx", "__cy", "__cz"]).where(
        F.col("CityA") < F.col("CityB"))
    distance = haversine_km(F.col("__lat_a"), F.col("__lon_a"), F.col("__lat_b"),
                            F.col("__lon_b"), earth_radius_km)
    return (candidates.select("CityA", "CityB", distance.alias("DistanceKm"))
            .where(F.col("DistanceKm") <= F.lit(radius_km)))


def directed_edges(pairs: DataFrame) -> DataFrame:
    """Both directions of every pair, as (City, Neighbor)."""
    forward = pairs.select(F.col("CityA").alias(CITY), F.col("CityB").alias("Neighbor"))
    backward = pairs.select(F.col("CityB").alias(CITY), F.col("CityA").alias("Neighbor"))
    return forward.unionByName(backward)


def city_day_temperature(raw: DataFrame) -> DataFrame:
    """Mean temperature per kept (City, Date), ignoring null and NaN; null if none."""
    kept = kept_observations(raw)
    value = F.when(~F.isnan(TEMPERATURE), F.col(TEMPERATURE))
    return kept.groupBy(CITY, DATE).agg(F.avg(value).alias(TEMPERATURE))


def neighbor_temperature_check(raw: DataFrame, places: DataFrame, radius_km: float = 50.0,
                               limit: float = 8.0) -> DataFrame:
    """Registered city-days whose temperature is more than ``limit`` from the mean of
    the same-day values of cities within ``radius_km``."""
    spark = raw.sparkSession
    # Every city is also linked to itself, so that one aggregate gives its own value as well.
    pairs = directed_edges(nearby_city_pairs(places, radius_km))
    own = places.select(CITY, F.col(CITY).alias("Neighbor")).join(pairs.select(CITY), CITY, "left_semi")
    edges, _, size = materialize_measured(pairs.unionByName(own), "neighbours")
    if size <= BROADCAST_BYTE_LIMIT:
        edges = F.broadcast(edges)
    # All rows of a day lie in one partition. So the values of neighbours meet there, and the
    # many rows of cities with their neighbours' values are never moved.
    linked = places.select(CITY).join(pairs.select(CITY), CITY, "left_semi").distinct()
    rows = kept_observations(raw.select(CITY, DATE, TEMPERATURE)).where(
        F.col(TEMPERATURE).isNotNull() & ~F.isnan(TEMPERATURE)).select(CITY, DATE, TEMPERATURE)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    days = (semi_join_keys(rows, linked, [CITY]).repartition(parts, DATE)
            .groupBy(F.col(CITY).alias("Neighbor"), DATE).agg(F.avg(TEMPERATURE).alias("__nt")))
    itself = F.col(CITY) == F.col("Neighbor")
    return (days.join(edges, "Neighbor").groupBy(CITY, DATE)
            .agg(F.max(F.when(itself, F.col("__nt"))).alias(TEMPERATURE),
                 F.avg(F.when(~itself, F.col("__nt"))).alias("NeighborMean"),
                 F.count_if(~itself).cast("int").alias("neighbors"))
            .where(F.abs(F.col(TEMPERATURE) - F.col("NeighborMean")) > F.lit(limit))
            .select(CITY, DATE, TEMPERATURE, "NeighborMean", "neighbors"))


def station_regions(places: DataFrame, radius_km: float = 50.0) -> DataFrame:
    """Connected components of the nearby-city graph, labelled by their smallest City."""
    edges = directed_edges(nearby_city_pairs(places, radius_km)).select(CITY, "Neighbor")
    linked = connected_components(edges)
    labels = materialize(places.select(CITY).distinct()
                         .join(linked, F.col(CITY) == F.col("node"), "left")
                         .select(CITY, F.coalesce("component", CITY).alias("RegionId")))
    sizes = labels.groupBy("RegionId").agg(F.count(F.lit(1)).alias("region_size"))
    return labels.join(sizes, "RegionId").select(CITY, "RegionId", "region_size")


def registered_temperatures(raw: DataFrame, places: DataFrame) -> DataFrame:
    """Kept rows of registered cities with a plausible temperature (-60 to 60)."""
    kept = kept_observations(raw)
    plausible = (F.col(TEMPERATURE).isNotNull() & ~F.isnan(TEMPERATURE)
                 & F.col(TEMPERATURE).between(-60.0, 60.0))
    return (kept.where(plausible)
            .join(places.select(CITY).distinct(), CITY, "left_semi"))


def city_offset_estimate(raw: DataFrame, places: DataFrame) -> DataFrame:
    """Each registered city's mean departure from the seasonal baseline, against the
    offset the registry records."""
    values = registered_temperatures(raw, places)
    estimate = values.groupBy(CITY).agg(
        F.avg(F.col(TEMPERATURE) - seasonal_baseline(F.col(DATE))).alias("EstimatedOffset"),
        F.count(F.lit(1)).alias("n"))
    joined = estimate.join(places.select(CITY, F.col("temp_offset").alias("RegistryOffset")), CITY)
    return joined.select(CITY, "EstimatedOffset", "RegistryOffset",
                         (F.col("EstimatedOffset") - F.col("RegistryOffset")).alias("Drift"), "n")


def seasonal_residuals(clean: DataFrame, places: DataFrame) -> DataFrame:
    """Filled temperature minus the seasonal baseline and the city's registered offset."""
    offsets = places.select(CITY, "temp_offset")
    joined = attach_group_stat(clean.select(CITY, DATE, TEMPERATURE), offsets, [CITY],
                               how="inner")
    baseline = seasonal_baseline(F.col(DATE))
    return joined.select(CITY, DATE, TEMPERATURE, baseline.alias("Baseline"),
                         (F.col(TEMPERATURE) - baseline - F.col("temp_offset")).alias("Residual"))


def iterative_neighbor_fill(raw: DataFrame, places: DataFrame, radius_km: float = 50.0) -> DataFrame:
    """Fill registered city-days that have rows but no usable temperature from the
    same-day mean of nearby cities, round after round, until nothing new is filled.

    Columns: City, Date, Temperature, filled_round (0 when observed, null when
    it could not be filled), NeighborCount (neighbours used for the fill).
    """
    registry = places.select(CITY).distinct()
    days = city_day_temperature(raw).join(registry, CITY, "left_semi")
    edges = materialize(directed_edges(nearby_city_pairs(places, radius_km)))
    state = materialize(days.select(
        CITY, DATE, TEMPERATURE,
        F.when(F.col(TEMPERATURE).isNotNull(), F.lit(0)).alias("filled_round"),
        F.lit(None).cast("bigint").alias("NeighborCount")))
    for round_no in itertools.count(1):
        known = state.where(F.col(TEMPERATURE).isNotNull()).select(
            F.col(CITY).alias("Neighbor"), DATE, F.col(TEMPERATURE).alias("__nt"))
        gaps = state.where(F.col(TEMPERATURE).isNull()).select(CITY, DATE)
        fills = (gaps.join(edges, CITY).join(known, ["Neighbor", DATE])
                 .groupBy(CITY, DATE).agg(F.avg("__nt").alias("__fill"),
                                          F.count(F.lit(1)).alias("__n")))
        fills = materialize(fills)
        if fills.limit(1).count() == 0:
            break
        state = materialize(
            state.join(fills, [CITY, DATE], "left").select(
                CITY, DATE,
                F.coalesce(TEMPERATURE, "__fill").alias(TEMPERATURE),
                F.when(F.col("__fill").isNotNull() & F.col(TEMPERATURE).isNull(),
                       F.lit(round_no)).otherwise(F.col("filled_round")).alias("filled_round"),
                F.coalesce("NeighborCount", "__n").alias("NeighborCount")))
    return state
