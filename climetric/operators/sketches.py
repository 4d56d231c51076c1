"""Approximate and sampled views of the readings: quantiles, distinct counts,
heavy hitters and a reproducible stratified sample.

Sketch aggregates (quantile summaries, HyperLogLog) merge partial states, so
they run map-side like any other aggregate and keep bounded memory per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climetric.functions.synthetic import keyed_uniform
from climetric.operators.cleaning import spread_by_content
from climetric.schema import CITY, DATE, MONTH, TEMPERATURE, YEAR
from climetric.session import materialize

# Quantile summaries keep rank error below n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def approx_monthly_quantiles(kept: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per (Year, Month, City): exact count and approximate median and 90th percentile
    of temperature (null and NaN ignored); each quantile is an actual value."""
    value = F.when(~F.isnan(TEMPERATURE), F.col(TEMPERATURE))
    stats = (kept.where(value.isNotNull())
             .groupBy(YEAR, MONTH, CITY)
             .agg(F.count(F.lit(1)).alias("n"),
                  F.percentile_approx(value, [0.5, 0.9], accuracy).alias("__q")))
    return stats.select(YEAR, MONTH, CITY, "n", F.col("__q")[0].alias("P50"),
                        F.col("__q")[1].alias("P90"))


def approx_daily_city_count(kept: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per day: estimated distinct reporting cities (HyperLogLog++) and exact rows."""
    return kept.groupBy(DATE).agg(
        F.approx_count_distinct(CITY, rsd).alias("Cities"),
        F.count(F.lit(1)).alias("rows"))


def heavy_hitter_cities(raw: DataFrame, share: float = 0.01) -> DataFrame:
    """Cities (null as its own group) whose share of all rows is at least ``share``.

    Counts come from one partial aggregate, so they are exact; the total is a
    sum over the per-city counts, one row per city.
    """
    counts = materialize(raw.groupBy(CITY).agg(F.count(F.lit(1)).alias("rows")), "city-rows")
    total = counts.agg(F.sum("rows")).first()[0] or 0
    return (counts.withColumn("Share", F.col("rows") / F.lit(float(total)))
            .where(F.col("Share") >= F.lit(share))
            .select(CITY, "rows", "Share"))


def stratified_sample(df: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    The draw is a keyed hash of the seed, the row's values and, among equal rows, the
    copy's number, so the same rows give the same sample however they are stored or
    spread over the cluster. Every group, whatever its size, is sampled at the same rate.
    """
    values = [F.col(c) for c in df.columns]
    copies = spread_by_content(df).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__copies"))
    numbered = copies.withColumn("__copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("__copies"))))
    u = keyed_uniform(seed, [*values, F.col("__copy")], "sample")
    return numbered.where(u < F.lit(float(fraction))).select(*df.columns)
