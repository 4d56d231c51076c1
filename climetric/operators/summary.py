"""Summaries of the clean table: monthly, yearly, rolled-up, per state, per day.

Aggregates that roll up further (years, cities, states, the whole country)
first reduce the rows to month-level partial sums and counts, one row per city
and month. Every coarser level is computed from that small table, so the big
table is scanned once and joins with the registry happen after the reduction.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from climetric.schema import (
    CITY, DATE, HUMIDITY, MONTH, RAINFALL, SUMMARY_KEYS, TEMPERATURE, WIND_SPEED, YEAR,
)


def monthly_summary(clean: DataFrame, keys: Sequence[str] = SUMMARY_KEYS) -> DataFrame:
    """Per (Year, Month, City): mean temperature, total rainfall, mean humidity.

    Values are not rounded; an all-null rainfall total stays null.
    """
    return clean.groupBy(*keys).agg(
        F.avg(TEMPERATURE).alias("AvgTemperature"),
        F.sum(RAINFALL).alias("TotalRainfall"),
        F.avg(HUMIDITY).alias("AvgHumidity"),
    )


def ordered_summary(summary: DataFrame, keys: Sequence[str] = SUMMARY_KEYS) -> DataFrame:
    """The summary sorted ascending by its (unique, non-null) keys."""
    return summary.orderBy(*keys)


def month_partials(clean: DataFrame) -> DataFrame:
    """One row per (City, Year, Month) with sums and non-null counts of the measures.

    Sums keep NaN, so a NaN anywhere below spreads to every level built on top.
    """
    return clean.groupBy(CITY, YEAR, MONTH).agg(
        F.sum(TEMPERATURE).alias("t_sum"), F.count(TEMPERATURE).alias("t_n"),
        F.sum(RAINFALL).alias("r_sum"), F.count(RAINFALL).alias("r_n"),
        F.sum(HUMIDITY).alias("h_sum"), F.count(HUMIDITY).alias("h_n"),
        F.count(F.lit(1)).alias("rows"),
    )


def _merged_figures(prefix: str = "") -> list:
    """Mean temperature, total rainfall and mean humidity from summed partials."""
    def ratio(s: str, n: str):
        return F.when(F.sum(prefix + n) > 0, F.sum(prefix + s) / F.sum(prefix + n))
    return [
        ratio("t_sum", "t_n").alias("AvgTemperature"),
        F.when(F.sum(prefix + "r_n") > 0, F.sum(prefix + "r_sum")).alias("TotalRainfall"),
        ratio("h_sum", "h_n").alias("AvgHumidity"),
        F.sum(prefix + "rows").cast("bigint").alias("rows"),
    ]


def yearly_summary(clean: DataFrame) -> DataFrame:
    """Per (Year, City): mean temperature, total rainfall, mean humidity, rows, days."""
    per_day = clean.groupBy(YEAR, CITY, DATE).agg(
        F.sum(TEMPERATURE).alias("t_sum"), F.count(TEMPERATURE).alias("t_n"),
        F.sum(RAINFALL).alias("r_sum"), F.count(RAINFALL).alias("r_n"),
        F.sum(HUMIDITY).alias("h_sum"), F.count(HUMIDITY).alias("h_n"),
        F.count(F.lit(1)).alias("rows"),
    )
    return per_day.groupBy(YEAR, CITY).agg(
        *_merged_figures(), F.count(F.lit(1)).alias("days"))


def summary_rollup(clean: DataFrame) -> DataFrame:
    """Figures per city-month with subtotals per city-year, per city and overall."""
    level = (
        F.when(F.grouping_id() == 0, F.lit("month"))
        .when(F.grouping_id() == 1, F.lit("year"))
        .when(F.grouping_id() == 3, F.lit("city"))
        .otherwise(F.lit("all"))
    )
    rolled = month_partials(clean).rollup(CITY, YEAR, MONTH).agg(
        *_merged_figures(), level.alias("level"))
    return rolled.select("level", CITY, YEAR, MONTH, "AvgTemperature", "TotalRainfall",
                         "AvgHumidity", "rows")


def city_monthly_climatology(clean: DataFrame) -> DataFrame:
    """Long-term normals per city and calendar month.

    NormTemperature and NormHumidity average every row of that calendar month;
    NormRainfall averages the yearly monthly totals that are not null.
    """
    months = month_partials(clean).withColumn(
        "TotalRainfall", F.when(F.col("r_n") > 0, F.col("r_sum")))
    return months.groupBy(CITY, MONTH).agg(
        F.when(F.sum("t_n") > 0, F.sum("t_sum") / F.sum("t_n")).alias("NormTemperature"),
        F.avg("TotalRainfall").alias("NormRainfall"),
        F.when(F.sum("h_n") > 0, F.sum("h_sum") / F.sum("h_n")).alias("NormHumidity"),
        F.count(F.lit(1)).alias("years"),
    )


def monthly_temperature_anomaly(summary: DataFrame, climatology: DataFrame) -> DataFrame:
    """Each city-month's departure from the city's normal for that calendar month.

    rank_in_city orders a city's months by anomaly, largest first, NaN last.
    """
    norms = climatology.select(CITY, MONTH, "NormTemperature")
    joined = summary.select(YEAR, MONTH, CITY, "AvgTemperature").join(norms, [CITY, MONTH], "left")
    anomaly = F.col("AvgTemperature") - F.col("NormTemperature")
    w = Window.partitionBy(CITY).orderBy(F.isnan("Anomaly").asc_nulls_last(),
                                         _rank_key("Anomaly").desc_nulls_last())
    return (joined.withColumn("Anomaly", anomaly)
            .withColumn("rank_in_city", F.rank().over(w))
            .select(YEAR, MONTH, CITY, "AvgTemperature", "NormTemperature", "Anomaly",
                    "rank_in_city"))


def state_monthly_summary(clean: DataFrame, places: DataFrame, states: DataFrame) -> DataFrame:
    """Monthly figures per state and climate zone; unknown cities form a null state."""
    registry = (places.select(CITY, "state_code")
                .join(states.select("state_code", "climate_zone"), "state_code", "left"))
    months = month_partials(clean).join(registry, CITY, "left")
    return months.groupBy("state_code", YEAR, MONTH).agg(
        F.first("climate_zone", ignorenulls=True).alias("climate_zone"),
        *_merged_figures()[:3],
        F.countDistinct(CITY).alias("cities"),
    ).select("state_code", "climate_zone", YEAR, MONTH, "AvgTemperature", "TotalRainfall",
             "AvgHumidity", "cities")


def daily_national_summary(clean: DataFrame) -> DataFrame:
    """One row per day: mean temperature, total rainfall, reporting cities, rows."""
    per_city = clean.groupBy(DATE, CITY).agg(
        F.sum(TEMPERATURE).alias("t_sum"), F.count(TEMPERATURE).alias("t_n"),
        F.sum(RAINFALL).alias("r_sum"), F.count(RAINFALL).alias("r_n"),
        F.count(F.lit(1)).alias("rows"),
    )
    return per_city.groupBy(DATE).agg(
        F.when(F.sum("t_n") > 0, F.sum("t_sum") / F.sum("t_n")).alias("AvgTemperature"),
        F.when(F.sum("r_n") > 0, F.sum("r_sum")).alias("TotalRainfall"),
        F.count(F.lit(1)).alias("cities"),
        F.sum("rows").cast("bigint").alias("rows"),
    )


def _value(column: str):
    """The column's value, or null when it is NaN."""
    return F.when(~F.isnan(column), F.col(column))


def monthly_extremes(kept: DataFrame) -> DataFrame:
    """Per (Year, Month, City) from raw values: temperature range, wettest, windiest."""
    return kept.groupBy(YEAR, MONTH, CITY).agg(
        F.min(_value(TEMPERATURE)).alias("MinTemperature"),
        F.max(_value(TEMPERATURE)).alias("MaxTemperature"),
        F.max(_value(RAINFALL)).alias("MaxRainfall"),
        F.max(_value(WIND_SPEED)).alias("MaxWindSpeed"),
    )


def monthly_temperature_stats(kept: DataFrame) -> DataFrame:
    """Per (Year, Month, City): count, sample standard deviation and exact median.

    The exact median keeps a map of distinct values and their counts per group,
    so its memory follows the number of distinct readings, not the row count.
    """
    v = _value(TEMPERATURE)
    return kept.groupBy(YEAR, MONTH, CITY).agg(
        F.count(v).alias("n"),
        F.stddev_samp(v).alias("StdTemperature"),
        F.median(v).alias("MedianTemperature"),
    )


def monthly_temperature_pivot(summary: DataFrame) -> DataFrame:
    """One row per (City, Year) with columns m01 to m12 of monthly mean temperature."""
    wide = (summary.groupBy(CITY, YEAR)
            .pivot(MONTH, list(range(1, 13)))
            .agg(F.first("AvgTemperature")))
    return wide.select(CITY, YEAR, *[F.col(str(m)).alias(f"m{m:02d}") for m in range(1, 13)])


# Ranks compare values to this many decimals, so that values equal in exact
# arithmetic tie even when floating-point sums differ in the last bits.
RANK_DECIMALS = 9


def _rank_key(column: str):
    return F.round(F.col(column), RANK_DECIMALS)


def _ranked_summary(summary: DataFrame) -> DataFrame:
    return summary.where(F.col("AvgTemperature").isNotNull() & ~F.isnan("AvgTemperature"))


def monthly_city_rank(summary: DataFrame) -> DataFrame:
    """Cities ranked by mean temperature within each month, warmest first."""
    ranked = _ranked_summary(summary)
    w = Window.partitionBy(YEAR, MONTH)
    return ranked.select(
        YEAR, MONTH, CITY, "AvgTemperature",
        F.rank().over(w.orderBy(_rank_key("AvgTemperature").desc())).alias("rank"),
        F.count(F.lit(1)).over(w).alias("cities"),
    )


def hottest_month_per_city(summary: DataFrame) -> DataFrame:
    """Every (City, Year, Month) whose mean temperature is the city's highest."""
    ranked = _ranked_summary(summary)
    best = F.max(_rank_key("AvgTemperature")).over(Window.partitionBy(CITY))
    return (ranked.withColumn("__best", best)
            .where(_rank_key("AvgTemperature") == F.col("__best"))
            .select(CITY, YEAR, MONTH, "AvgTemperature"))


def wettest_days_top_k(kept: DataFrame, k: int = 10) -> DataFrame:
    """The k wettest city-days by raw daily rainfall, keeping every tie of the k-th.

    The k-th value comes from a distributed top-k; only city-days at or above
    it are ranked, through the at most k distinct values among them.
    """
    days = (kept.groupBy(CITY, DATE).agg(F.max(_value(RAINFALL)).alias(RAINFALL))
            .where(F.col(RAINFALL).isNotNull()))
    kth = days.select(RAINFALL).orderBy(F.col(RAINFALL).desc()).limit(k).agg(
        F.min(RAINFALL).alias("kth")).first()
    if kth is None or kth["kth"] is None:
        return days.select(CITY, DATE, RAINFALL, F.lit(1).alias("rank")).limit(0)
    top = days.where(F.col(RAINFALL) >= F.lit(kth["kth"]))
    counts = top.groupBy(RAINFALL).agg(F.count(F.lit(1)).alias("n"))
    above = F.sum("n").over(Window.orderBy(F.col(RAINFALL).desc())
                            .rowsBetween(Window.unboundedPreceding, -1))
    ranks = counts.select(RAINFALL, (F.coalesce(above, F.lit(0)) + 1).cast("int").alias("rank"))
    return top.join(F.broadcast(ranks), RAINFALL).select(CITY, DATE, RAINFALL, "rank")
